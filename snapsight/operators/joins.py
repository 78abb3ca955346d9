"""Joins that handle data skew, where one key holds a large share of the rows.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle.
That excludes the most common join here, between frames and an aggregate over the same key, so hot
keys are salted explicitly.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from snapsight.sizing import (
    broadcast_limit,
    estimated_bytes,
    is_safe_to_broadcast,
    measured_bytes,
    shuffle_partitions,
)
from snapsight.workspace import materialize, materialize_as_parquet

# A key is hot when it would fill more than this fraction of an average shuffle partition.
HOT_PARTITION_SHARE = 0.25


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    key_source: DataFrame | None = None,
    key_weight: str | None = None,
    partitions: int = 0,
    hashed: bool = False,
) -> DataFrame:
    """Join a large table to a lookup table, using a broadcast or salted join depending on size.

    A lookup table within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast to avoid shuffling
    ``rows``. Spark's estimate for a filtered or aggregated table is close to the size of its input,
    so a table estimated to be too large is first materialized and measured. If it still exceeds the
    threshold, this falls back to :func:`salted_join`.

    Args:
        rows: The large side of the join.
        lookup: The lookup table, with one or a few rows per key.
        join_keys: Columns present on both sides. Null keys never match.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        key_source: Table to scan for hot keys instead of ``rows``. Pass the base table when
            ``rows`` is itself a join, to avoid running that join twice.
        key_weight: Column of ``key_source`` with the number of rows each of its records represents.
        partitions: Shuffle partition count, used only if it exceeds the session's.
        hashed: Use a shuffle hash join to avoid sorting ``rows``. Each shuffle partition of
            ``lookup`` must fit in memory.
    """
    threshold = broadcast_limit(rows.sparkSession)
    if estimated_bytes(lookup) > threshold:
        lookup = materialize_as_parquet(lookup)
        if measured_bytes(lookup) > threshold:
            join_options = dict(
                key_source=key_source, key_weight=key_weight, partitions=partitions
            )
            return salted_join(
                rows, lookup, join_keys, how, hashed=hashed, **join_options
            )
    return rows.join(broadcast(lookup), list(join_keys), how)


def unskewed_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two tables that have a few rows per key, without triggering a Spark job.

    Spark would broadcast millions of ``lookup`` rows if their files are small. Unless broadcasting
    is clearly safe, this forces a sort-merge join so neither the driver nor any task holds them all.
    """
    return rows.join(
        lookup if is_safe_to_broadcast(lookup) else lookup.hint("merge"),
        list(join_keys),
        how,
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    key_source: DataFrame | None = None,
    key_weight: str | None = None,
    partitions: int = 0,
    hashed: bool = False,
) -> DataFrame:
    """Run a shuffle join that salts hot keys in ``rows`` and replicates their lookup rows per salt.

    A row's salt is a hash of its id columns and its input partition id. The partition id spreads
    exact duplicates, and unlike a random salt both are deterministic across task retries. Other
    keys have a single salt, so their lookup rows are not replicated. With no hot keys this is a
    plain join, which can use bucketed input and preserve its partitioning.
    """
    key_hash = xxhash64(
        *(col(key).cast(rows.schema[key].dataType) for key in join_keys)
    )
    default_partitions = shuffle_partitions(rows.sparkSession)
    partitions = max(partitions, default_partitions)
    hot_keys = _find_hot_keys(
        rows if key_source is None else key_source, key_hash, key_weight, partitions
    )

    def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        partitioned = (
            left.repartition(partitions, *on)
            if partitions > default_partitions
            else left
        )
        return partitioned.join(
            right.hint("shuffle_hash") if hashed else right, on, how
        )

    if hot_keys is None:
        return shuffle_join(rows, lookup, list(join_keys))
    num_salts = coalesce("_pieces", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key_hash", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_piece"))

    id_cols = [name for name, dtype in rows.dtypes if dtype == "bigint"]
    salted_rows = add_salt(
        rows, pmod(F.hash(spark_partition_id(), *id_cols), num_salts)
    )
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return shuffle_join(salted_rows, replicated_lookup, [*join_keys, "_piece"]).drop(
        "_piece"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _find_hot_keys(
    rows: DataFrame, key_hash: Column, weight_col: str | None, partitions: int
) -> DataFrame | None:
    """Return the hash and number of salts for each hot key, or None if no key is hot.

    The keys' row shares sum to at most 1, so the result has fewer than ``partitions /
    HOT_PARTITION_SHARE`` rows for any input. Hashing lets null be treated like any other key.
    """
    count_expr = count("*") if weight_col is None else F.sum(weight_col)
    key_counts = materialize(
        rows.groupBy(key_hash.alias("_key_hash")).agg(count_expr.alias("count"))
    )
    total_rows, max_key_rows = (
        key_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    rows_per_salt = max(1.0, HOT_PARTITION_SHARE * total_rows / partitions)
    if max_key_rows <= rows_per_salt:
        return None
    num_salts = ceil(col("count") / rows_per_salt).cast("int")
    return key_counts.filter(num_salts > 1).select(
        "_key_hash", num_salts.alias("_pieces")
    )
