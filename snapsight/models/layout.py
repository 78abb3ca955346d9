"""Deterministic partitioning for MLlib, whose seeded sampling depends on partitions and order."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

MAX_ROWS_PER_PARTITION = 250_000

# Processing this many rows costs about as much as shuffling and merging one partition's statistics.
_PARTITION_OVERHEAD_ROWS = 500


def partition_count(num_rows: int) -> int:
    """Return a partition count that keeps statistics cheap to merge and partition size bounded."""
    optimal_count = math.sqrt(num_rows / _PARTITION_OVERHEAD_ROWS)
    return math.ceil(max(1, optimal_count, num_rows / MAX_ROWS_PER_PARTITION))


def repartition_deterministically(
    df: DataFrame,
    num_rows: int,
    key_cols: Sequence[str],
    sort_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Repartition and sort ``df`` by column values alone, so that training is reproducible.

    ``key_cols`` must uniquely identify a row. Each partition is sorted by ``sort_cols`` first, to
    keep similar rows adjacent. ``num_partitions`` defaults to what suits MLlib for ``num_rows``.
    """
    num_partitions = num_partitions or partition_count(num_rows)
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(
        *sort_cols, *key_cols
    )
