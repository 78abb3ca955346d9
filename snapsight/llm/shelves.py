"""Materialized tables with one payload per bucket, and key lookups that avoid shuffling them."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from snapsight.llm.parcels import PAYLOAD_SCHEMA, Entries, BucketRouter, merge_payloads
from snapsight.sources.bucketed import BucketedFolder, default_buckets
from snapsight.workspace import ScratchFolder

# Rows are megabytes in size and already compressed.
_PARQUET_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class BucketedTable:
    """A DataFrame materialized in the shared folder and bucketed by its ``bucket`` column."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self._folder = ScratchFolder(spark, "shelf")
        schema = rows.schema.toNullable().toDDL()
        storage = BucketedFolder(
            spark,
            self._folder.path,
            schema,
            ["bucket"],
            default_buckets(spark),
            _PARQUET_OPTIONS,
        )
        with _shuffle_cleanup(spark):
            storage.append(rows)
        self.rows = storage.read()

    def total(self, column: str) -> int:
        """Return the sum of a count column."""
        return self.rows.groupBy().sum(column).first()[0] or 0

    def discard(self) -> None:
        """Delete the stored data. Call only when no pending computation reads the rows."""
        self._folder.discard()


def cogroup_by_bucket(
    rows: DataFrame, payloads: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Call ``func(bucket, row, entries)`` on each bucketed row with the entries routed to it.

    Only the payloads are shuffled. ``row`` is an Arrow table, which is empty for an empty bucket.
    """

    def process_bucket(
        key: tuple, row: pa.Table, bucket_payloads: pa.Table
    ) -> pa.Table:
        return pa.table(
            func(key[0].as_py(), row, merge_payloads(bucket_payloads["parcel"]))
        )

    return (
        rows.groupBy("bucket")
        .cogroup(payloads.groupBy("bucket"))
        .applyInArrow(process_bucket, schema)
    )


def lookup_keys(
    source_df: DataFrame,
    get_keys: Callable[[pa.RecordBatch], np.ndarray],
    source_router: BucketRouter,
    table: BucketedTable,
    table_router: BucketRouter,
    fields: Sequence[str],
) -> DataFrame:
    """Look up each source row's keys in ``table``, and return result payloads for its bucket.

    Each row requests a key only once, so frequent keys do not cause bucket skew.
    Read the results with :func:`unpack_lookup_results`.

    Args:
        source_df: One row per bucket.
        get_keys: Returns the distinct 64-bit keys to look up for a source row.
        source_router: Routes the results back to the source buckets.
        table: Payloads with a sorted ``key`` and a matrix per field. Missing keys return zeros.
        table_router: The router that partitioned the table's keys into buckets.
        fields: The fields to return.
    """

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_single_rows(batches):
            keys = get_keys(row)
            source_bucket = np.full(len(keys), row["bucket"][0].as_py())
            request = {
                "key": keys,
                "asker": source_bucket,
                "place": np.arange(len(keys)),
            }
            yield table_router.scatter(table_router.bucket_of(keys), request)

    def build_response(_: int, row: pa.Table, request: Entries) -> pa.RecordBatch:
        entries = merge_payloads(row["parcel"])
        if not (entries and request):
            return source_router.scatter(np.zeros(0, np.int64), {})
        indices = np.searchsorted(entries["key"], request["key"])
        found = entries["key"].take(indices, mode="clip") == request["key"]
        response = {_position_field(fields): request["place"]}
        for name in fields:
            response[name] = (
                entries[name].take(indices, axis=0, mode="clip") * found[:, None]
            )
        return source_router.scatter(request["asker"], response)

    requests = table_router.deliver(
        source_df.mapInArrow(build_requests, PAYLOAD_SCHEMA)
    )
    return source_router.deliver(
        cogroup_by_bucket(
            table.rows.select("bucket", "parcel"),
            requests,
            build_response,
            PAYLOAD_SCHEMA,
        )
    )


def unpack_lookup_results(
    results: Entries, fields: Sequence[str], num_keys: int
) -> list[np.ndarray]:
    """Unpack :func:`lookup_keys` results into one matrix per field, with a row per requested key."""
    positions = results.pop(_position_field(fields), np.zeros(0, np.int64))
    # Keys routed to empty buckets get no response, so they map to the zero row appended below.
    rows = np.full(num_keys, len(positions))
    rows[positions] = np.arange(len(positions))
    matrices = (results.pop(name, np.zeros((0, 1))) for name in fields)
    return [np.pad(matrix, ((0, 1), (0, 0))).take(rows, axis=0) for matrix in matrices]


def iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each row as a single-row batch."""
    return (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))


def _position_field(fields: Sequence[str]) -> str:
    return f"place_of_{fields[0]}"


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a write's shuffle files when it ends, not at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
