"""Main-text extraction with a conditional random field (CRF) over each page's DOM tree.

Each element is labelled *content*, *boilerplate*, or *frame* (a wrapper around content). Unary
potentials come from its names and text statistics; pairwise potentials couple parent and child
states. Upward and downward sum-product passes give each element's exact probability of being
content, so a paragraph in a comment section is dropped even if it resembles an article paragraph.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from snapsight.llm.arrays import slices_by_bytes, run_ids, run_starts, scatter_add
from snapsight.llm.dom import INLINE_TAGS, DomForest, parse_pages

BOILERPLATE, FRAME, CONTENT = STATES = range(3)

# Tags that structure prose. Unlike other containers, they usually share their parent's state.
_PROSE_TAGS = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())
_GENERIC_TAGS = _PROSE_TAGS | {"div", "section"}
_PAGE_CONTAINER_TAGS = ("#root", "html", "body")
_TAG_KINDS = {**dict.fromkeys(_PROSE_TAGS, 1), **dict.fromkeys(INLINE_TAGS, 2)}
# Number of bins for each of an element's four text measures.
_NUM_BINS = 6
_NUM_MEASURE_FEATURES = 4 * _NUM_BINS
_BATCH_BYTES = 1 << 20
_LEARNING_RATE = 0.6
# The number of steps over which Adam averages the gradient and its square.
_ADAM_MEMORY = (5, 10)


@dataclass(frozen=True)
class ContentModel:
    """CRF parameters, stored as log-potentials.

    Attributes:
        vocabulary: Maps each tag or word to the row of ``weights`` for elements with that name. The
            next row applies to their descendants. The first rows are reserved for text measures.
        weights: Unary weights, indexed by (feature, state).
        transitions: Pairwise weights, indexed by (child kind, parent state, child state).
    """

    vocabulary: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray


class FeaturizedForest:
    """A DOM forest with node features, grouped by depth for message passing."""

    def __init__(self, forest: DomForest, vocabulary: dict[str, int]):
        self.parent = np.array(forest.parent, np.int64)
        self.kind = np.array(
            [_TAG_KINDS.get(names[0], 0) for names in forest.names], np.int64
        )
        depth = np.array(forest.depth, np.int64)
        by_depth = np.argsort(depth, kind="stable")
        self.levels = np.split(by_depth, run_starts(depth[by_depth]))[2:]

        features_by_node = _name_features(forest, vocabulary)
        bins = self._measure_bands(forest) + np.arange(
            0, _NUM_MEASURE_FEATURES, _NUM_BINS
        )
        name_features = np.fromiter(chain.from_iterable(features_by_node), np.int64)
        self.feature = np.concatenate([name_features, bins.ravel()])
        sizes = [len(ids) for ids in features_by_node], np.full(
            len(bins), bins.shape[1]
        )
        self.feature_node = np.concatenate([run_ids(counts) for counts in sizes])

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and all its descendants."""
        sums = values.copy()
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def marginals(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute each node's state marginals and its joint marginals with its parent."""
        inside = scatter_add(self.feature_node, weights[self.feature], len(self.parent))
        edge_potentials = np.exp(transitions)
        edge_probs = np.zeros((len(inside), len(STATES), len(STATES)))
        for level in reversed(self.levels):
            factor = (
                edge_potentials[self.kind[level]] * _softmax(inside[level])[:, None, :]
            )
            message = factor.sum(axis=2)
            edge_probs[level] = factor / message[:, :, None]
            np.add.at(inside, self.parent[level], np.log(message))
        # ``edge_probs`` is still conditional on the parent; propagate marginals down from the root.
        node_probs = _softmax(inside)
        for level in self.levels:
            edge_probs[level] *= node_probs[self.parent[level]][:, :, None]
            node_probs[level] = edge_probs[level].sum(axis=1)
        return node_probs, edge_probs

    def _measure_bands(self, forest: DomForest) -> np.ndarray:
        """Return the bin indices of four text measures for each node's subtree.

        The measures are log text length, share of the page's non-link text, link density, and the
        fraction of text in the node's own paragraphs rather than in nested containers.
        """
        runs = list(chain.from_iterable(forest.runs))
        node = np.array([run[0] for run in runs], np.int64)
        length = np.array([len(run[1].strip()) for run in runs], float)
        non_link_length = length * [not run[2] for run in runs]
        node_lengths = scatter_add(
            node, np.stack([length, non_link_length], axis=1), len(self.parent)
        )
        total, non_link = self.subtree_sums(node_lengths).T
        is_root = self.parent < 0
        is_container = ~is_root & (self.kind == 0)
        nested = np.bincount(
            self.parent[is_container], non_link[is_container], len(non_link)
        )
        measures = (
            np.log1p(total) / np.log(4096),
            non_link / np.maximum(non_link[is_root][np.cumsum(is_root) - 1], 1),
            (total - non_link) / np.maximum(total, 1),
            (non_link - nested) / np.maximum(total, 1),
        )
        return np.minimum(np.stack(measures, axis=1) * _NUM_BINS, _NUM_BINS - 1).astype(
            np.int64
        )


def fit_content_model(
    labelled_df: DataFrame,
    *,
    html_col: str = "html",
    text_col: str = "text",
    max_pages: int = 1000,
    steps: int = 100,
    l2_penalty: float = 0.1,
) -> ContentModel:
    """Fit the CRF to pages with known main text by maximum conditional likelihood.

    Rows with a null page or text are dropped and the rest are deduplicated. A model fitted on
    empty input predicts no content.

    Args:
        labelled_df: Pages and their main texts.
        html_col: The HTML column.
        text_col: The main text column. Whitespace is ignored.
        max_pages: Maximum number of training pages, sampled by hash and collected to the driver.
        steps: Number of Adam gradient ascent steps.
        l2_penalty: L2 regularisation strength.
    """
    pairs = labelled_df.select(
        col(html_col).alias("html"), col(text_col).alias("text")
    ).dropna()
    sample = (
        pairs.distinct().orderBy(xxhash64("html", "text")).limit(max_pages).collect()
    )
    return _fit(
        [row.html for row in sample], [row.text for row in sample], steps, l2_penalty
    )


def with_main_text(
    pages: DataFrame, model: ContentModel, *, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the main text of each complete page, without a shuffle.

    Concatenates the text of elements with content probability above 0.5 in document order, decoding
    character references and collapsing whitespace within and between blocks to a single space.
    Null pages, empty pages and pages without content yield an empty string. Malformed markup is
    repaired where possible. Duplicate rows are retained, and empty input gives empty output. An
    existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        batches = (
            htmls[span].to_pylist() for span in slices_by_bytes(htmls, _BATCH_BYTES)
        )
        return pa.array(
            (t for batch in batches for t in extract_main_texts(batch, model)),
            pa.string(),
        )

    # Mark the UDF non-deterministic so the optimiser doesn't re-evaluate it for each reference.
    return pages.withColumn("text", extract.asNondeterministic()(html_col))


def extract_main_texts(pages: list[str | None], model: ContentModel) -> Iterator[str]:
    """Yield the main text of each page. Runs on executors."""
    forest = parse_pages(pages)
    node_probs, _ = FeaturizedForest(forest, model.vocabulary).marginals(
        model.weights, model.transitions
    )
    is_content = (node_probs[:, CONTENT] > 0.5).tolist()
    for runs in forest.runs:
        fragments = (
            " " * new_block + text * is_content[node]
            for node, text, _, new_block in runs
        )
        yield " ".join("".join(fragments).split())


def _fit(
    pages: list[str], texts: list[str], steps: int, l2_penalty: float
) -> ContentModel:
    """Train the CRF with Adam, using observed minus expected feature counts as the gradient."""
    forest = parse_pages(pages)
    names = sorted(set(chain.from_iterable(forest.names)))
    vocabulary = {name: _NUM_MEASURE_FEATURES + 2 * i for i, name in enumerate(names)}
    trees = FeaturizedForest(forest, vocabulary)

    node_labels = np.eye(len(STATES))[_label_nodes(forest, trees, texts)]
    edge_labels = node_labels[trees.parent][:, :, None] * node_labels[:, None, :]
    edge_labels[trees.parent < 0] = 0
    weights = np.zeros((_NUM_MEASURE_FEATURES + 2 * len(names), len(STATES)))
    transitions = np.zeros((max(_TAG_KINDS.values()) + 1, len(STATES), len(STATES)))
    moments = [np.zeros((2, *params.shape)) for params in (weights, transitions)]
    for step in range(1, steps + 1):
        node_probs, edge_probs = trees.marginals(weights, transitions)
        edge_residuals = (edge_labels - edge_probs).reshape(-1, len(STATES) ** 2)
        gradients = (
            scatter_add(
                trees.feature,
                (node_labels - node_probs)[trees.feature_node],
                len(weights),
            ),
            scatter_add(trees.kind, edge_residuals, len(transitions)).reshape(
                transitions.shape
            ),
        )
        for params, gradient, (mean, mean_sq) in zip(
            (weights, transitions), gradients, moments
        ):
            reg_gradient = gradient - l2_penalty * params
            mean += (reg_gradient - mean) / min(step, _ADAM_MEMORY[0])
            mean_sq += (reg_gradient**2 - mean_sq) / min(step, _ADAM_MEMORY[1])
            params += (
                _LEARNING_RATE
                * (1 - step / (steps + 1))
                * mean
                / np.sqrt(mean_sq + 1e-12)
            )
    return ContentModel(vocabulary, weights, transitions)


def _name_features(forest: DomForest, vocabulary: dict[str, int]) -> list[list[int]]:
    """Return feature indices for the known names of each node and its nearest informative ancestor.

    An ancestor is informative if it has an in-vocabulary name that is not in ``_GENERIC_TAGS``.
    """

    @cache
    def lookup_features(names: tuple[str, ...]) -> tuple[list[int], list[int]]:
        known = [name for name in names if name in vocabulary]
        return [vocabulary[n] for n in known], [
            vocabulary[n] + 1 for n in known if n not in _GENERIC_TAGS
        ]

    features, contexts = [], []
    for parent, names in zip(forest.parent, forest.names):
        (direct, context), inherited = lookup_features(names), (
            contexts[parent] if parent >= 0 else []
        )
        features.append(direct + inherited)
        contexts.append(context or inherited)
    return features


def _label_nodes(
    forest: DomForest, trees: FeaturizedForest, texts: list[str]
) -> np.ndarray:
    """Derive node labels from each page's known main text.

    A node below the body that contains no main text is boilerplate. A node whose main text lies
    entirely within one child container is a frame.
    """
    matched_chars = np.zeros(len(trees.parent))
    for runs, text in zip(forest.runs, texts):
        for node, length in _matching_runs(runs, text):
            matched_chars[node] += length
    subtree_chars = trees.subtree_sums(matched_chars)
    default_states = [
        FRAME if names[0] in _PAGE_CONTAINER_TAGS else BOILERPLATE
        for names in forest.names
    ]
    states = np.where(subtree_chars > 0, CONTENT, np.array(default_states, np.int64))
    is_container = (trees.parent >= 0) & (trees.kind == 0)
    states[
        trees.parent[
            is_container
            & (subtree_chars > 0)
            & (subtree_chars == subtree_chars[trees.parent])
        ]
    ] = FRAME
    return states


def _matching_runs(runs: list[tuple], text: str) -> list[tuple[int, int]]:
    """Return (node, length) for the runs that greedily match the longest prefix of ``text``.

    Ties go to the latest start position, to avoid matching a menu that repeats the title.
    """
    target = "".join(text.split())
    fragments = [
        (node, fragment)
        for node, run, _, _ in runs
        if (fragment := "".join(run.split()))
    ]
    best_matches, best_length = [], 1
    for start in (
        i for i, (_, fragment) in enumerate(fragments) if target.startswith(fragment)
    ):
        matches, matched_length = [], 0
        for node, fragment in fragments[start:]:
            if target.startswith(fragment, matched_length):
                matches.append((node, len(fragment)))
                matched_length += len(fragment)
        if matched_length >= best_length:
            best_matches = matches
            best_length = matched_length
    return best_matches


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
