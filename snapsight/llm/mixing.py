"""Temperature mixing: flatten the token distribution over sources and sample documents to match."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from snapsight.operators.joins import lookup_join
from snapsight.operators.ordered import running_totals
from snapsight.workspace import materialize

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Mixture settings. A source's weight is proportional to its token share raised to an exponent.

    The exponent is lowered from 1 (proportional) towards 0 (uniform) until the weights reach
    ``entropy`` or a source would exceed ``max_epochs``, whichever comes first.

    Attributes:
        entropy: Target entropy of the weights, as a fraction of the entropy of uniform weights.
        max_epochs: Maximum number of passes over any one source.
        budget: Number of tokens to sample, as a multiple of the corpus token count.
    """

    entropy: float = 0.999
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self):
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "The budget must be positive and at most max_epochs times the corpus."
            )

    def exponent(self, sizes: np.ndarray, counts: np.ndarray) -> float:
        """Solve for the exponent, given that ``counts[i]`` sources have ``sizes[i]`` tokens each."""

        def reaches_limit(exponent: float) -> bool:
            weights = sizes**exponent / (counts @ sizes**exponent)
            entropy = -counts @ (weights * np.log(weights))
            epochs = self.budget * (counts @ sizes) * weights / sizes
            return (
                entropy >= self.entropy * np.log(counts.sum())
                or epochs.max() > self.max_epochs
            )

        return _bisect_boundary(reaches_limit) if len(sizes) else 1.0


def mix_sources(
    docs: DataFrame,
    token_count: Column,
    target: MixTarget = MixTarget(),
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    block_docs: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Sample documents so that each source contributes its weighted share of the token budget.

    Each source's documents are hashed into blocks, which are reshuffled every epoch. A document is
    sampled if it starts within the source's budget. A source therefore exceeds its budget by less
    than one document, and no document repeats until all others in its source have been used.

    Null is treated as its own source. Null and negative token counts become zero, and sources with
    no tokens are never sampled. Rows are deduplicated on id, source and token count, including rows
    with null ids. Empty input gives empty output, and other columns are ignored. The result depends
    on the seed but not on the partitioning.

    Args:
        docs: The documents.
        token_count: Expression for a row's token count, such as ``word_count("text")``.
        target: The target entropy, epoch limit and token budget.
        id_col: The id column.
        source_col: The source column.
        block_docs: Average number of documents per block.
        seed: Random seed for block assignment and ordering.

    Returns:
        One row per sample: ``doc_id``, ``source``, ``n_tokens``, zero-based ``epoch``, ``position``
        from 0 to 1 (sorting by it interleaves the sources by weight), the source's ``weight`` and
        ``budget_tokens``, and the ``exponent``.
    """
    doc_sizes = docs.select(
        col(id_col).alias("doc_id"),
        struct(col(source_col).alias("name")).alias("source"),
        greatest(token_count.cast("long"), lit(0)).alias("n_tokens"),
    )
    doc_sizes = materialize(
        doc_sizes.distinct().withColumn("draw", xxhash64(lit(seed), "doc_id"))
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("n_tokens").alias("size"), ceil(count("*") / block_docs).alias("blocks")
    )
    sources = _with_budgets(materialize(sources.filter(col("size") > 0)), target)

    doc_blocks = lookup_join(
        doc_sizes, sources.select("source", "blocks"), ["source"], "inner"
    )
    doc_blocks = doc_blocks.withColumn("block", pmod("draw", "blocks"))
    schedule = _schedule_blocks(doc_blocks, sources, seed)

    sort_keys = xxhash64("draw", "epoch"), "doc_id", "n_tokens"
    block_window = Window.partitionBy("source", "block", "epoch").orderBy(*sort_keys)
    tokens_before = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    position = (col("block_start") + zeroifnull(tokens_before)) / col("budget_tokens")
    candidates = doc_blocks.join(schedule, ["source", "block"]).withColumn(
        "position", position
    )
    is_full_epoch = (col("epoch") + 1) * col("size") <= col("budget_tokens")
    return candidates.filter(is_full_epoch | (col("position") < 1)).select(
        "doc_id",
        col("source.name").alias("source"),
        *("n_tokens", "epoch", "position", "weight", "budget_tokens", "exponent"),
    )


def _bisect_boundary(predicate: Callable[[float], bool]) -> float:
    """Bisect [0, 1] for the threshold below which ``predicate`` holds; return its upper bound."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if predicate(middle) else (low, middle)
    return high


def _with_budgets(sources: DataFrame, target: MixTarget) -> DataFrame:
    """Add the exponent and each source's weight and token budget.

    Only the distinct sizes are collected to the driver. They sum to at most the corpus token count
    N, so there are fewer than sqrt(2N) of them regardless of the number of sources.
    """
    histogram = sources.groupBy("size").count().toArrow().sort_by("size")
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    exponent = target.exponent(sizes, counts)
    weight = try_divide(F.pow("size", exponent), lit(float(counts @ sizes**exponent)))
    budget = F.round(weight * target.budget * float(counts @ sizes)).cast("long")
    columns = {"exponent": lit(exponent), "weight": weight, "budget_tokens": budget}
    return sources.withColumns(columns).filter(col("budget_tokens") > 0)


def _schedule_blocks(doc_blocks: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return each (block, epoch) within its source's budget, with its starting token offset."""
    blocks = doc_blocks.groupBy("source", "block").agg(
        F.sum("n_tokens").alias("tokens")
    )
    last_epoch = ceil(col("budget_tokens") / col("size")).cast("int") - 1
    schedule = lookup_join(
        materialize(blocks), sources.drop("blocks"), ["source"], "inner"
    )
    schedule = schedule.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    sort_keys = ["epoch", xxhash64(lit(seed), "source", "epoch", "block"), "block"]
    schedule = running_totals(schedule, ["source"], sort_keys, ["tokens"])
    schedule = schedule.withColumnRenamed("tokens_before", "block_start")
    return schedule.filter(col("block_start") <= col("budget_tokens"))
