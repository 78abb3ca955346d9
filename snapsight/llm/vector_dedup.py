"""Exact near-duplicate detection for embeddings, using a subspace pigeonhole join.

Unit vectors with cosine similarity of at least ``t`` are within a squared distance of ``2 - 2t``.
If their coordinates are split into blocks, at least one block is within its share of this budget,
so a range join on each low-dimensional block finds every pair. A random rotation is applied first
to spread the differences between dissimilar pairs over all blocks, which reduces false positives.

Each range join uses a grid. A vector is replicated to every cell within half the radius, and
skewed cells are split into tiles of bounded size. Pairs are only materialised within a tile, which
emits a neighbour count and one edge per vector.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from snapsight.llm.arrays import to_list_array, offsets, run_ids, run_positions
from snapsight.llm.components import (
    connected_components,
    min_connected_rows,
    with_component,
)
from snapsight.operators.joins import lookup_join, salted_join
from snapsight.workspace import materialize_as_parquet

# Rotated coordinates are rounded to multiples of 1 / _SCALE. Their squared distances are then exact
# in single precision, so all tasks agree on which tile a pair belongs to.
_SCALE = 2048
# More than four bins per axis would be narrower than a typical radius and only add replication.
_MAX_HALVINGS_PER_AXIS = 2
_DIGEST_BYTES = 16
_TILE_KEY = ("stratum", "block", "cell", "low_part", "high_part")
_POINT_SCHEMA = (
    "id long, stratum long, copies long, vector {}, point array<short>, "
    "places array<struct<block: long, cell: long, strayed: long>>"
)


@dataclass(frozen=True)
class SubspaceJoin:
    """Configuration for the subspace join. Only ``min_cosine`` affects the result.

    Attributes:
        min_cosine: The minimum cosine similarity for two vectors to match.
        block_dims: The number of dimensions per block.
        cell_vectors: The target number of vectors per grid cell, before replication.
        tile_vectors: Cells with more vectors are split into partitions of about this size.
        seed: The random seed for the rotation.
    """

    min_cosine: float = 0.98
    block_dims: int = 8
    cell_vectors: int = 1024
    tile_vectors: int = 1536
    seed: int = 0

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise, rotate and quantise vectors of the same dimension."""
        dims = vectors.shape[1]
        rotation, _ = np.linalg.qr(
            np.random.default_rng(self.seed).normal(size=(dims, dims))
        )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.rint(unit_vectors @ rotation * _SCALE).astype(np.int16)

    def radius(self, block_dims: int, dims: int) -> float:
        """Return a block's search radius: its share of the distance budget plus rounding error."""
        budget = (2 - 2 * self.min_cosine) * block_dims / dims
        return _SCALE * math.sqrt(budget) + math.sqrt(block_dims) + 1e-3

    def block(self, points: np.ndarray, block_idx: int) -> np.ndarray:
        """Return the coordinates of one block."""
        return points[
            :, block_idx * self.block_dims : (block_idx + 1) * self.block_dims
        ]

    def in_range(self, left: np.ndarray, right: np.ndarray, dims: int) -> np.ndarray:
        """Return a mask of the left-right pairs whose block coordinates are within the radius."""
        left = left.astype(np.float32)
        right = right.astype(np.float32)
        squared_distances = -2 * left @ right.T
        squared_distances += (left**2).sum(axis=1)[:, None]
        squared_distances += (right**2).sum(axis=1)
        return squared_distances <= math.floor(self.radius(left.shape[1], dims) ** 2)


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    config: SubspaceJoin = SubspaceJoin(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Match same-label vectors whose double-precision cosine similarity is at least the threshold.

    A vector has no matches if its label is null, if it is null, empty or all zeros, or if it has a
    null or non-finite element. Vectors of different dimensions never match; identical ones always
    do. Rows are deduplicated by id, keeping the valid vector with the greatest hash. Rows with a
    null id are dropped. Empty input gives an empty result, and other columns are ignored. The
    input is scanned twice so that exact duplicates can be found from their hashes alone.

    Returns:
        One row per vector: ``vec_id``, ``n_links`` (the number of other vectors it matches),
        ``component_id`` (the smallest id in its connected component) and ``kept`` (whether
        ``component_id`` equals ``vec_id``).
    """
    input_df = embeddings_df.select(col(id_col).cast("long"), label_col, vector_col)
    input_df = input_df.toDF("vec_id", "label", "vector").dropna(subset="vec_id")
    is_valid = (
        col("label").isNotNull()
        & forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
        & exists("vector", lambda x: x != 0)
    )
    content_hash = sha2(to_json(struct("label", "vector")), 256)
    digest = unhex(substring(content_hash, 1, 2 * _DIGEST_BYTES)).alias("digest")
    content = when(is_valid, struct(digest, "label", size("vector").alias("dims")))
    digests_df = input_df.select("vec_id", content.alias("content")).groupBy("vec_id")
    digests_df = digests_df.agg(F.max("content").alias("content"))
    digests_df = materialize_as_parquet(digests_df.select("vec_id", "content.*"))

    distinct_df = materialize_as_parquet(
        digests_df.dropna(subset="digest")
        .groupBy("digest", "label", "dims")
        .agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
    )
    vectors_df = (
        input_df.filter(is_valid).select(digest, "vector").dropDuplicates(["digest"])
    )
    edges_df = materialize_as_parquet(
        _summarize_tile_edges(_build_points(distinct_df, vectors_df, config), config)
    )

    counts_df = edges_df.groupBy("id").agg(F.sum("links").alias("links"))
    components_df = connected_components(
        edges_df.select("id", "reaches").toDF("left", "right")
    )
    clustered_df = with_component(
        distinct_df.select("digest", "id", "copies"), components_df
    )
    clustered_df = clustered_df.join(counts_df, "id", "left")
    component = coalesce("component", "vec_id")
    return salted_join(
        digests_df.select("vec_id", "digest"), clustered_df, ["digest"]
    ).select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component.alias("component_id"),
        (component == col("vec_id")).alias("kept"),
    )


def _build_points(
    distinct_df: DataFrame, vectors_df: DataFrame, config: SubspaceJoin
) -> DataFrame:
    """Materialise each distinct vector with its rotated ``point`` and grid cells (``places``)."""
    strata_df = distinct_df.groupBy("label", "dims").agg(
        F.min("id").alias("stratum"), count("*").alias("population")
    )
    grid_depth = greatest(ceil(log2(col("population") / config.cell_vectors)), lit(0))
    grid_input_df = (
        lookup_join(distinct_df, strata_df, ["label", "dims"], "inner")
        .join(vectors_df, "digest")
        .select(
            "id", "stratum", "copies", "vector", "dims", grid_depth.alias("halvings")
        )
    )
    schema = _POINT_SCHEMA.format(dict(vectors_df.dtypes)["vector"])
    return materialize_as_parquet(
        grid_input_df.mapInArrow(
            lambda batches: _rotate_and_assign_cells(batches, config), schema
        )
    )


def _summarize_tile_edges(points_df: DataFrame, config: SubspaceJoin) -> DataFrame:
    """Return each matched vector's neighbour count and smallest connected id, per tile.

    These are output as ``links`` and ``reaches``. The range joins use only one block's
    coordinates. Full vectors are shuffled only to the tiles where they have a candidate match.
    """
    tiles_df = _build_tiles(points_df, config)
    schema = tiles_df.schema.toNullable()
    candidates_df = tiles_df.groupBy(*_TILE_KEY).applyInArrow(
        lambda tile: _range_join(tile, config), schema
    )
    vectors_df = points_df.select("id", "copies", "vector", "point")
    by_tile = candidates_df.join(vectors_df, "id").groupBy(*_TILE_KEY)
    return by_tile.applyInArrow(
        lambda t: _verify(t, config), "id long, links long, reaches long"
    )


def _rotate_and_assign_cells(
    batches: Iterable[pa.RecordBatch], config: SubspaceJoin
) -> Iterator[pa.RecordBatch]:
    """Rotate the vectors and assign each to its grid cells."""
    for batch in batches:
        grids = np.stack(
            [batch["dims"].to_numpy(), batch["halvings"].to_numpy()], axis=1
        )
        for dims, grid_depth in np.unique(grids, axis=0).tolist():
            group = batch.filter((grids == (dims, grid_depth)).all(axis=1))
            points = config.rotate(_scale_vectors(group["vector"]))
            entries = []
            for block_idx in range(math.ceil(dims / config.block_dims)):
                row, cell, replica_mask = _assign_cells(
                    config.block(points, block_idx), dims, grid_depth, config
                )
                entries.append(
                    np.stack([row, np.full_like(row, block_idx), cell, replica_mask])
                )
            entries = np.hstack(entries)
            row, *fields = entries[:, np.argsort(entries[0], kind="stable")]
            assignments = pa.StructArray.from_arrays(
                fields, ["block", "cell", "strayed"]
            )
            yield pa.record_batch(
                {
                    **{
                        name: group[name]
                        for name in ("id", "stratum", "copies", "vector")
                    },
                    "point": to_list_array(
                        points.ravel(), np.arange(len(points)) * dims
                    ),
                    "places": to_list_array(
                        assignments, offsets(np.bincount(row))[:-1]
                    ),
                }
            )


def _assign_cells(
    block: np.ndarray, dims: int, grid_depth: int, config: SubspaceJoin
) -> list[np.ndarray]:
    """Return the row index, cell id and replica bitmask of every row-to-cell assignment.

    The mask (the ``strayed`` column) has one bit per axis, set if the cell is above the row's
    lowest bin on that axis. Two rows in range share exactly one cell where their masks have no
    set bit in common.
    """
    num_axes = block.shape[1]
    margin = config.radius(num_axes, dims) / 2
    distribution = NormalDist(sigma=_SCALE / math.sqrt(dims))
    row = np.arange(len(block))
    cell = np.zeros_like(row)
    replica_mask = np.zeros_like(row)
    for axis in range(min(num_axes, grid_depth)):
        num_bins = 2 ** min(
            math.ceil((grid_depth - axis) / num_axes), _MAX_HALVINGS_PER_AXIS
        )
        bin_edges = [distribution.inv_cdf(i / num_bins) for i in range(1, num_bins)]
        low, high = (
            np.searchsorted(bin_edges, block[row, axis] + d) for d in (-margin, margin)
        )
        source_idx = run_ids(high - low + 1)
        bin_offset = run_positions(high - low + 1)
        row, cell = (
            row[source_idx],
            cell[source_idx] * num_bins + low[source_idx] + bin_offset,
        )
        replica_mask = replica_mask[source_idx] * 2 + (bin_offset > 0)
    return [row, cell, replica_mask]


def _build_tiles(points_df: DataFrame, config: SubspaceJoin) -> DataFrame:
    """Hash-partition each cell and replicate each row to the tiles (partition pairs) it is in."""
    block_start = (col("block") * config.block_dims + 1).cast("int")
    entries_df = points_df.select("id", "stratum", "point", inline("places")).select(
        *("id", "stratum", "block", "cell", "strayed"),
        size("point").alias("dims"),
        F.slice("point", block_start, config.block_dims).alias("coordinates"),
    )
    cell_key = ["stratum", "block", "cell"]
    sizes_df = entries_df.groupBy(*cell_key).agg(
        ceil(count("*") / config.tile_vectors).alias("parts")
    )
    num_parts = coalesce("parts", lit(1))
    return (
        lookup_join(entries_df, sizes_df.filter(col("parts") > 1), cell_key)
        .withColumn("part", pmod(xxhash64("id"), num_parts))
        .withColumn("partner", explode(sequence(lit(0), num_parts - 1)))
        .withColumn("low_part", least("part", "partner"))
        .withColumn("high_part", greatest("part", "partner"))
        .drop("parts", "partner")
    )


def _candidates(
    tile: pa.Table, config: SubspaceJoin
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return left and right row indices and a mask of the in-range pairs this tile owns."""
    part, ids, replica_mask = (
        tile[name].to_numpy() for name in ("part", "id", "strayed")
    )
    low, high, dims = (
        tile[name][0].as_py() for name in ("low_part", "high_part", "dims")
    )
    left = np.flatnonzero(part == low)
    right = np.flatnonzero(part == high)
    coordinates = _to_matrix(tile["coordinates"])
    is_candidate = config.in_range(coordinates[left], coordinates[right], dims)
    replica_mask = replica_mask.astype(np.min_scalar_type(replica_mask.max()))
    is_candidate &= (replica_mask[left, None] & replica_mask[right]) == 0
    if low == high:
        is_candidate &= ids[left, None] < ids[right]
    return left, right, is_candidate


def _range_join(tile: pa.Table, config: SubspaceJoin) -> pa.Table:
    """Filter the tile to rows that are in at least one candidate pair."""
    left, right, is_candidate = _candidates(tile, config)
    return tile.take(
        np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
    )


def _verify(tile: pa.Table, config: SubspaceJoin) -> pa.Table:
    """Verify candidates by exact cosine, counting each pair only in its first in-range block."""
    tile = tile.sort_by("id")
    left, right, is_candidate = _candidates(tile, config)
    points = _to_matrix(tile["point"])
    for prev_block_idx in range(tile["block"][0].as_py()):
        block = config.block(points, prev_block_idx)
        is_candidate &= ~config.in_range(block[left], block[right], points.shape[1])
    vectors = _scale_vectors(tile["vector"])
    squared_norms = (vectors**2).sum(axis=1)
    cosines = vectors[left] @ vectors[right].T
    cosines /= np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
    src, dst = np.nonzero(is_candidate & (cosines >= config.min_cosine))
    src, dst = left[src], right[dst]

    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = sum(
        np.bincount(a, copies[b], len(ids)) for a, b in ((src, dst), (dst, src))
    )
    component_ids = ids[min_connected_rows(src, dst, len(ids))]
    summary = pa.table(
        {"id": ids, "links": degrees.astype(np.int64), "reaches": component_ids}
    )
    return summary.filter(degrees > 0)


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pa.chunked_array(column).combine_chunks().flatten()
    return values.to_numpy().reshape(len(column), -1)


def _scale_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Cast vectors to double and scale by a power of two so squares don't overflow or underflow."""
    vectors = _to_matrix(column).astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)
