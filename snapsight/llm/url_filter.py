"""Rule-based URL filtering, falling back to logistic regression on character n-grams.

Parsing, training and scoring are DataFrame expressions; no Python runs on the executors.
"""

import json
import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    from_json,
    get,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    transform,
    translate,
    when,
    zeroifnull,
)

from snapsight.workspace import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)

_MOMENTUM = 0.7
# AdaGrad's initial sum of squared gradients, so that tiny gradients produce only small updates.
_INITIAL_ACCUMULATOR = 3e-6
_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}."
            )

    @property
    def name(self) -> str:
        """The host and path, e.g. ``example.org/news/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the host and path."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model: one weight per n-gram hash bucket and a log-odds intercept."""

    weights: tuple[float, ...]
    intercept: float = 0.0

    def block_probability(self, host: Column, path: Column) -> Column:
        """Predict the probability that the URL should be blocked."""
        return self._probability(_ngram_slots(host, path, len(self.weights)))

    def _probability(self, indices: Column) -> Column:
        # A single constant-folded string literal is much cheaper than one literal per weight.
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")
        weight_sum = aggregate(
            indices, lit(0.0), lambda acc, idx: acc + get(weights, idx)
        )
        return 1 / (1 + exp(-self.intercept - weight_sum * _ngram_value(indices)))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Parse a URL into host and path. Both are empty if the URL is null or has no ``://``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#`` and has A-Z lower-cased. The path
    follows the host up to ``?`` or ``#``.
    """
    filled_url = coalesce(url, lit(""))
    host, path = (
        regexp_extract(filled_url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fit_url_model(
    labelled_df: DataFrame,
    *,
    url_col: str = "url",
    label_col: str = "blocked",
    num_features: int = 1 << 16,
    steps: int = 12,
    reg_param: float = 1e-5,
) -> UrlModel:
    """Fit the model by full-batch gradient descent with AdaGrad and momentum.

    The intercept is the log-odds of the labels. Rows with a null label are ignored, and the input
    is not deduplicated. If there are no labelled rows, all weights are zero.

    Args:
        labelled_df: Labelled URLs, where true or 1 means blocked.
        url_col: The URL column.
        label_col: The label column.
        num_features: The number of n-gram hash buckets. Each step collects up to this many
            values to the driver.
        steps: The number of passes over the training data.
        reg_param: The L2 regularisation strength.
    """
    train_df = labelled_df.filter(col(label_col).isNotNull()).select(
        _ngram_slots(*host_and_path(col(url_col)), num_features).alias("slots"),
        col(label_col).cast("double").alias("label"),
    )
    train_df = materialize(train_df)
    num_rows, num_blocked = train_df.agg(count("*"), zeroifnull(F.sum("label"))).first()
    intercept = math.log((num_blocked + 1) / (num_rows - num_blocked + 1))
    train_df = train_df.coalesce(num_rows // _EXAMPLES_PER_TASK + 1)

    weights = [0] * num_features
    velocity = [0] * num_features
    sum_sq = [_INITIAL_ACCUMULATOR] * num_features
    for _ in range(steps):
        error = UrlModel(tuple(weights), intercept)._probability(col("slots")) - col(
            "label"
        )
        grads_df = train_df.select(
            "slots", (error * _ngram_value(col("slots"))).alias("pull")
        )
        by_feature = grads_df.select(explode("slots").alias("slot"), "pull").groupBy(
            "slot"
        )
        for idx, grad_sum in by_feature.sum("pull").collect():
            gradient = grad_sum / num_rows + reg_param * weights[idx]
            sum_sq[idx] += gradient**2
            velocity[idx] = _MOMENTUM * velocity[idx] + gradient / math.sqrt(
                sum_sq[idx]
            )
            weights[idx] = round(weights[idx] - velocity[idx], 3)
    return UrlModel(tuple(weights), intercept)


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    *,
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``, without a shuffle.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches,
    ``rule`` is null and the URL is blocked if its probability exceeds ``threshold``. A null, empty
    or malformed URL has an empty host and path, so its score depends only on the intercept. Every
    row is classified, including duplicates, and empty input gives an empty result. Existing
    columns with the same names as the output columns are overwritten.
    """
    host, path = col("host"), col("path")
    parsed_df = pages_df.withColumns(
        dict(zip(("host", "path"), host_and_path(col(url_col))))
    )
    scored_df = parsed_df.withColumn(
        "block_probability", model.block_probability(host, path)
    )

    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_names = [when(rule.fits(host, path), rule.name) for rule in ranked]
    rule_verdicts = [when(rule.fits(host, path), rule.verdict) for rule in ranked]
    predicted = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    no_rule = lit(None).cast("string")
    return scored_df.withColumns(
        {
            "rule": coalesce(*rule_names, no_rule),
            "verdict": coalesce(*rule_verdicts, predicted),
        }
    )


def _ngram_slots(host: Column, path: Column, num_features: int) -> Column:
    """Hash each n-gram to a feature index, using separate namespaces for host and path."""

    def hash_ngrams(part: str, text: Column, length: int) -> Column:
        ngrams = regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))."), 1)
        return transform(
            ngrams, lambda x: pmod(F.hash(lit(part), x), lit(num_features))
        )

    parts = {"host": host, "path": lower(path)}
    return concat(
        *(
            hash_ngrams(part, text, n)
            for part, text in parts.items()
            for n in NGRAM_LENGTHS
        )
    )


def _ngram_value(indices: Column) -> Column:
    """Return the per-n-gram feature value, giving unit L2 norm when all n-grams are distinct."""
    return 1 / sqrt(greatest(size(indices), lit(1)))
