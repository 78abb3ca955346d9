"""Train a random forest on a large dataset using class histograms computed block by block.

The algorithm is MLlib's: binned features, Poisson bootstrap samples, a random feature subset per
node, Gini impurity, and one pass over the data per level. MLlib runs each row through all trees, so
nearly every update is a CPU cache miss, and it shuffles three doubles per bin. Here each task runs
a few blocks of rows through one tree at a time, and shuffles two small integers per bin.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import spark_partition_id

from snapsight.models.balance import ClassWeights
from snapsight.models.trees import (
    traverse_tree,
    make_leaves,
    prune_tree,
    to_feature_matrix,
)
from snapsight.workspace import materialize

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 100_000

# Each block summarises a feature with this many quantiles per bin.
_QUANTILES_PER_BIN = 8
_TASKS_PER_CORE = 4

# A task holds this many blocks in memory and pre-aggregates their counts before the shuffle.
_BLOCKS_PER_TASK = 8

# Features with at most two bins are *flags*. One-hot flags have few distinct combinations, so they
# are grouped into *bundles* of at most this many combinations, each counted in a single pass.
_MAX_BUNDLE_COMBINATIONS = 64

_BLOCK_SCHEMA = "block_no int, labels binary, numbers binary, flags binary, bundles binary, legends binary"

# So many rows reach a tree's top nodes that comparing all of a feature's values is faster than
# gathering just those rows.
_TOP_NODES = 31

# Lookup table from a random 16-bit integer to a row's Poisson(1) bootstrap count.
_POISSON_TABLE_SIZE = 2**16
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_POISSON_TABLE = np.searchsorted(
    _POISSON_CDF, (np.arange(_POISSON_TABLE_SIZE) + 0.5) / _POISSON_TABLE_SIZE
).astype(np.uint8)


class BinnedRows:
    """Training rows with each feature discretised into at most ``max_bins`` quantile bins.

    ``rows`` has a ``label`` and a ``slots`` feature array. It is read twice, so it should be
    materialized. Each partition becomes one block and should hold at most about ``BLOCK_ROWS``
    rows. The same blocks produce the same trees regardless of the number of cores.
    """

    def __init__(self, rows: DataFrame, max_bins: int):
        sc = rows.sparkSession.sparkContext
        self._cores = sc.defaultParallelism
        self.borders = _find_bin_edges(rows, max_bins)
        numbered_df = rows.withColumn("block_no", spark_partition_id())
        blocks = materialize(
            numbered_df.mapInArrow(partial(_to_block, self.borders), _BLOCK_SCHEMA)
        )
        coalesced_rdd = blocks.rdd.coalesce(
            math.ceil(blocks.rdd.getNumPartitions() / _BLOCKS_PER_TASK)
        )
        # With few blocks, several tasks read each block and each handles a subset of the trees.
        tasks_per_partition = (
            _TASKS_PER_CORE * self._cores // coalesced_rdd.getNumPartitions()
        )
        self._shares = max(1, min(tasks_per_partition, self._cores))
        self._blocks = coalesced_rdd.cartesian(
            sc.parallelize([*range(self._shares)], self._shares)
        )

    def grow(
        self,
        weights: ClassWeights,
        *,
        num_trees: int,
        max_depth: int,
        min_child_rows: int,
        feature_subset: str,
        seed: int,
    ) -> list[np.ndarray]:
        """Train the trees level by level. Only their splits are collected to the driver."""
        bins = np.array([len(edges) + 1 for edges in self.borders])
        subset_size = feature_subset_size(feature_subset, len(bins), num_trees)
        seed = seed % 2**64
        class_weights = np.array([weights.negative, weights.positive])
        trees = [make_leaves(np.zeros((1, 2))) for _ in range(num_trees)]
        active_nodes = dict.fromkeys(range(num_trees), np.array([0]))
        for depth in range(max(max_depth, 1)):
            plans = {}
            for tree_no, nodes in active_nodes.items():
                rng = np.random.default_rng([seed, tree_no, depth, 1])
                subsets = rng.random((len(nodes), len(bins))).argsort(axis=1)[
                    :, :subset_size
                ]
                plans[tree_no] = trees[tree_no], nodes, subsets.astype(np.int32)
            best_splits = (
                self._blocks.mapPartitions(
                    partial(_build_histograms, plans, bins, depth, seed, self._shares)
                )
                .partitionBy(min(len(plans), self._cores), int)
                .mapPartitions(
                    partial(
                        _find_best_splits, plans, bins, class_weights, min_child_rows
                    )
                )
                .collect()
            )
            for tree_no, class_counts, splits in best_splits:
                tree, nodes = trees[tree_no], active_nodes.pop(tree_no)
                tree["classes"][nodes], tree["rows"][nodes] = (
                    class_counts,
                    class_counts.sum(axis=1),
                )
                if depth < max_depth:
                    trees[tree_no] = _split_nodes(tree, nodes, *splits)
                children = trees[tree_no][len(tree) :]
                can_split = (children["rows"] >= 2 * min_child_rows) & children[
                    "classes"
                ].all(axis=1)
                if can_split.any():
                    active_nodes[tree_no] = len(tree) + np.flatnonzero(can_split)
            if not active_nodes:
                break
        return [self._finished(tree, class_weights) for tree in trees]

    def _finished(self, tree: np.ndarray, class_weights: np.ndarray) -> np.ndarray:
        """Apply class weights, prune the tree, and convert bin indices to split thresholds."""
        tree["classes"] *= class_weights
        tree = prune_tree(tree)
        for feature, edges in enumerate(self.borders):
            uses_feature = (tree["slot"] == feature) & ~np.isnan(tree["border"])
            tree["border"][uses_feature] = edges[
                tree["border"][uses_feature].astype(int)
            ]
        return tree


def feature_subset_size(strategy: str, num_features: int, num_trees: int) -> int:
    """Return the number of candidate features per node for an MLlib feature subset strategy."""
    subset_sizes = {
        "auto": math.sqrt(num_features) if num_trees > 1 else num_features,
        "all": num_features,
        "sqrt": math.sqrt(num_features),
        "log2": max(1, math.log2(num_features)),
        "onethird": num_features / 3,
    }
    if strategy.lower() in subset_sizes:
        return math.ceil(subset_sizes[strategy.lower()])
    return (
        min(int(strategy), num_features)
        if strategy.isdigit()
        else math.ceil(float(strategy) * num_features)
    )


def bootstrap_counts(seed: int, tree_no: int, block_no: int, rows: int) -> np.ndarray:
    """Return how many times each row of a block occurs in a tree's bootstrap sample."""
    random_bits = np.random.PCG64([seed, tree_no, block_no, 2]).random_raw(
        rows // 4 + 1
    )
    return _POISSON_TABLE.take(random_bits.view(np.uint16)[:rows])


def _find_bin_edges(rows: DataFrame, max_bins: int) -> list[np.ndarray]:
    """Compute each feature's bin edges by merging the quantiles of all blocks."""

    def compute_quantiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _whole(batches):
            ranks = np.linspace(0, len(block) - 1, _QUANTILES_PER_BIN * max_bins)
            ranks = np.unique(ranks.round().astype(np.int64))
            for feature, column in enumerate(
                to_feature_matrix(block["slots"].combine_chunks())
            ):
                if not np.isfinite(column).all():
                    raise ValueError(
                        f"Slot {feature} holds a value that is not finite."
                    )
                values, inverse = np.unique(np.sort(column)[ranks], return_inverse=True)
                counts = np.bincount(inverse, np.diff(ranks, prepend=-1))
                yield pa.record_batch(
                    {"slot": [feature] * len(counts), "value": values, "rows": counts}
                )

    def compute_edges(quantiles: pa.Table) -> pa.Table:
        values, inverse = np.unique(quantiles["value"].to_numpy(), return_inverse=True)
        lower_idx = np.arange(len(values) - 1)
        if len(values) > max_bins:
            cum_counts = np.bincount(inverse, quantiles["rows"].to_numpy()).cumsum()
            quantile_idx = np.searchsorted(
                cum_counts, cum_counts[-1] * np.arange(1, max_bins) / max_bins
            )
            lower_idx = np.unique(np.minimum(quantile_idx, lower_idx[-1]))
        edges = pa.array(
            [(values[lower_idx] + values[lower_idx + 1]) / 2], pa.list_(pa.float64())
        )
        return pa.table({"slot": quantiles["slot"][:1], "borders": edges})

    quantiles_df = rows.select("slots").mapInArrow(
        compute_quantiles, "slot long, value double, rows double"
    )
    edges_df = quantiles_df.groupBy("slot").applyInArrow(
        compute_edges, "slot long, borders array<double>"
    )
    return [np.array(edges) for _, edges in sorted(edges_df.collect())]


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a partition as a single Arrow table, or nothing if it is empty."""
    if batches := [batch for batch in batches if len(batch)]:
        yield pa.Table.from_batches(batches)


def _to_block(
    borders: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    dtype = np.min_scalar_type(max(map(len, borders)))
    is_flag = np.array([len(edges) < 2 for edges in borders])
    for block in _whole(batches):
        features = zip(borders, to_feature_matrix(block["slots"].combine_chunks()))
        matrix = np.array(
            [np.searchsorted(edges, column).astype(dtype) for edges, column in features]
        )
        arrays = {
            "labels": block["label"].to_numpy().astype(bool),
            "numbers": matrix[~is_flag],
        }
        arrays["flags"] = np.packbits(matrix[is_flag])
        arrays["bundles"], arrays["legends"] = _bundle_flags(matrix[is_flag])
        serialized = {name: [array.tobytes()] for name, array in arrays.items()}
        yield pa.record_batch(
            {"block_no": block["block_no"][:1].combine_chunks(), **serialized}
        )


def _bundle_flags(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode flags into bundles, each with a code per row and a code-to-flags lookup."""
    bundles, lookups = [], []
    for flag_idx, column in enumerate(flags):
        if (
            not bundles
            or np.count_nonzero(np.bincount(2 * bundles[-1] + column))
            > _MAX_BUNDLE_COMBINATIONS
        ):
            bundles.append(np.zeros(len(column), np.intp))
            lookups.append(np.zeros((_MAX_BUNDLE_COMBINATIONS, len(flags)), bool))
        extended_codes = 2 * bundles[-1] + column
        is_present = np.bincount(extended_codes) > 0
        prev_codes, is_set = np.divmod(np.flatnonzero(is_present), 2)
        bundles[-1] = (is_present.cumsum() - 1).take(extended_codes)
        lookups[-1][: len(prev_codes)] = lookups[-1][prev_codes]
        lookups[-1][: len(prev_codes), flag_idx] = is_set
    return np.array(bundles, np.uint8), np.array(lookups, bool)


def _build_histograms(
    plans: dict,
    bins: np.ndarray,
    depth: int,
    seed: int,
    shares: int,
    blocks: Iterator[tuple[Row, int]],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield per-tree counts of sampled rows by class, candidate feature, active node and bin."""
    while chunk := list(islice(blocks, _BLOCKS_PER_TASK)):
        shard = chunk[0][1]
        decoded_blocks = [_Block(record, bins) for record, _ in chunk]
        for tree_no in list(plans)[shard::shares]:
            histogram = _LevelHistogram(*plans[tree_no], bins, depth)
            for block in decoded_blocks:
                histogram.add(
                    block,
                    bootstrap_counts(seed, tree_no, block.number, len(block.labels)),
                )
            counts = histogram.counts.reshape(2, -1)
            yield tree_no, counts.astype(np.min_scalar_type(counts.max()))


class _Block:
    """A deserialized block. ``matrix`` holds bin indices, with shape (features, rows)."""

    def __init__(self, record: Row, bins: np.ndarray):
        self.number = record.block_no
        self.labels = np.frombuffer(record.labels, np.uint8)
        num_rows = len(self.labels)
        is_flag = bins <= 2
        dtype = np.min_scalar_type(bins.max() - 1)
        flags = np.unpackbits(
            np.frombuffer(record.flags, np.uint8), count=is_flag.sum() * num_rows
        )
        self.matrix = np.empty((len(bins), num_rows), dtype)
        self.matrix[is_flag] = flags.reshape(-1, num_rows)
        self.matrix[~is_flag] = np.frombuffer(record.numbers, dtype).reshape(
            -1, num_rows
        )
        self.bundles = np.frombuffer(record.bundles, np.uint8).reshape(-1, num_rows)
        lookups = np.frombuffer(record.legends, bool).astype(float)
        self.legends = lookups.reshape(
            len(self.bundles), _MAX_BUNDLE_COMBINATIONS, is_flag.sum()
        )


class _LevelHistogram:
    """Histogram ``counts`` for one level of one tree. A *group* is a (class, active node) pair."""

    def __init__(
        self,
        tree: np.ndarray,
        nodes: np.ndarray,
        subsets: np.ndarray,
        bins: np.ndarray,
        depth: int,
    ):
        self._tree = tree
        self._bins = bins
        self._depth = depth
        self._group_of = np.full((len(tree), 2), -1)
        self._group_of[nodes] = np.arange(2 * len(nodes)).reshape(2, -1).T
        num_bins = bins[subsets.T]
        self.counts = np.zeros(2 * num_bins.sum(), np.uint32)

        # Each group's candidate features, with flags last, and their offsets into the histogram.
        offsets = num_bins.cumsum().reshape(num_bins.shape) - num_bins
        offsets = np.hstack([offsets, offsets + num_bins.sum()])
        features = np.tile(subsets.T, 2)
        is_flag = bins <= 2
        flags_last = is_flag[features].argsort(axis=0), np.arange(2 * len(nodes))
        self._slots = features[flags_last].astype(np.intp)
        self._starts = offsets[flags_last]
        self._is_flag = is_flag[self._slots]
        self._flags = np.flatnonzero(is_flag)

    def add(self, block: _Block, sample_counts: np.ndarray) -> None:
        """Add the block's rows to the histogram, weighted by their bootstrap ``sample_counts``."""
        rows = np.flatnonzero(sample_counts > 0)
        node_class_idx = _find_leaves(self._tree, self._depth, block.matrix, rows)
        node_class_idx *= 2
        node_class_idx += block.labels.take(rows)
        groups = self._group_of.take(node_class_idx)
        sampled = _filter_arrays(
            groups >= 0, rows, groups, sample_counts.take(rows).astype(np.uint32)
        )
        self._add_numbers(block.matrix, *sampled)
        if self._is_flag.any():
            self._add_flags(block, *sampled)

    def _add_numbers(
        self,
        matrix: np.ndarray,
        rows: np.ndarray,
        groups: np.ndarray,
        sample_counts: np.ndarray,
    ) -> None:
        for features, offsets, is_flag in zip(self._slots, self._starts, self._is_flag):
            if is_flag.all():
                break
            if is_flag.any():
                rows, groups, sample_counts = _filter_arrays(
                    (~is_flag).take(groups), rows, groups, sample_counts
                )
            matrix_idx = (features * matrix.shape[1]).take(groups)
            matrix_idx += rows
            histogram_idx = offsets.take(groups)
            histogram_idx += matrix.take(matrix_idx)
            np.add.at(self.counts, histogram_idx, sample_counts)

    def _add_flags(
        self,
        block: _Block,
        rows: np.ndarray,
        groups: np.ndarray,
        sample_counts: np.ndarray,
    ) -> None:
        group_offsets = groups * _MAX_BUNDLE_COMBINATIONS
        flag_counts = 0
        for bundle, lookup in zip(block.bundles, block.legends):
            code_counts = np.zeros(
                (self._slots.shape[1], _MAX_BUNDLE_COMBINATIONS), np.uint32
            )
            np.add.at(
                code_counts.ravel(), group_offsets + bundle.take(rows), sample_counts
            )
            flag_counts += code_counts.astype(float) @ lookup

        features = self._slots[self._is_flag]
        offsets = self._starts[self._is_flag]
        flag_groups = self._is_flag.nonzero()[1]
        true_counts = flag_counts[
            flag_groups, self._flags.searchsorted(features)
        ].astype(np.uint32)
        self.counts[offsets] += (
            code_counts.sum(axis=1, dtype=np.uint32)[flag_groups] - true_counts
        )
        self.counts[offsets + self._bins[features] - 1] += true_counts


def _find_leaves(
    tree: np.ndarray, depth: int, matrix: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the leaf that each row reaches in a partially built tree stored in level order."""
    nodes = np.zeros(matrix.shape[1], np.uint8)
    top_nodes = tree[:_TOP_NODES]
    for node, (feature, right, threshold) in enumerate(
        top_nodes[["slot", "right", "border"]].tolist()
    ):
        if right != node:
            child_offsets = (matrix[feature] > int(threshold)).view(np.uint8)
            child_offsets += right - 1 - node
            child_offsets *= (nodes == node).view(np.uint8)
            nodes += child_offsets
    return traverse_tree(
        tree, depth - _TOP_NODES.bit_length(), matrix, rows, nodes.take(rows)
    )


def _filter_arrays(mask: np.ndarray, *arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    if mask.all():
        return arrays
    indices = np.flatnonzero(mask)
    return tuple(array.take(indices) for array in arrays)


def _find_best_splits(
    plans: dict,
    bins: np.ndarray,
    class_weights: np.ndarray,
    min_child_rows: int,
    counted: Iterable[tuple[int, np.ndarray]],
) -> Iterator[tuple]:
    """Merge the partial histograms and yield each active node's class counts and best split."""
    histograms = {}
    for tree_no, counts in counted:
        if tree_no in histograms:
            histograms[tree_no] += counts
        else:
            histograms[tree_no] = counts.astype(float)

    for tree_no, counts in histograms.items():
        _, nodes, subsets = plans[tree_no]
        features = subsets.T.ravel()
        num_bins = bins[features]
        offsets = num_bins.cumsum() - num_bins
        candidate_idx = np.repeat(np.arange(len(features)), num_bins)
        class_counts = np.add.reduceat(counts, offsets, axis=1)
        left = counts.cumsum(axis=1) - (
            class_counts.cumsum(axis=1) - class_counts
        ).take(candidate_idx, axis=1)
        right = class_counts.take(candidate_idx, axis=1) - left

        # Within a node, this is proportional to the decrease in weighted Gini impurity.
        gain = np.divide(
            (left[0] * right[1] - left[1] * right[0]) ** 2,
            _weighted_count(left, class_weights)
            * _weighted_count(right, class_weights),
            out=np.zeros(len(candidate_idx)),
            where=np.minimum(left[0] + left[1], right[0] + right[1]) >= min_child_rows,
        )
        max_gains = np.maximum.reduceat(gain, offsets)
        best = max_gains.reshape(-1, len(nodes)).argmax(axis=0) * len(
            nodes
        ) + np.arange(len(nodes))
        is_split = max_gains[best] > 0
        best = best[is_split]
        max_gain_idx = np.flatnonzero(gain == max_gains.take(candidate_idx))
        split_idx = max_gain_idx[np.searchsorted(max_gain_idx, offsets[best])]
        splits = (
            is_split,
            features[best],
            split_idx - offsets[best],
            left[:, split_idx].T,
        )
        yield tree_no, class_counts[:, : len(nodes)].T, splits


def _weighted_count(class_counts: np.ndarray, class_weights: np.ndarray) -> np.ndarray:
    return class_weights[0] * class_counts[0] + class_weights[1] * class_counts[1]


def _split_nodes(
    tree: np.ndarray,
    nodes: np.ndarray,
    is_split: np.ndarray,
    features: np.ndarray,
    split_bins: np.ndarray,
    left_counts: np.ndarray,
) -> np.ndarray:
    """Return the tree with two child leaves added to each of the ``nodes`` marked ``is_split``."""
    parents = nodes[is_split]
    child_counts = np.hstack(
        [left_counts, tree["classes"][parents] - left_counts]
    ).reshape(-1, 2)
    new_tree = np.concatenate([tree, make_leaves(child_counts, len(tree))])
    new_tree["slot"][parents], new_tree["border"][parents] = features, split_bins
    new_tree["right"][parents] = np.arange(len(tree) + 1, len(new_tree), 2)
    return new_tree
