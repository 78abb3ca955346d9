"""Shuffle large numbers of small entries by batching thousands into each row.

A corpus has about as many shingles or word pairs as it has words. As individual Spark rows they
would take several times the space of the text. Instead, each task sorts its entries by bucket and
emits one compressed payload of NumPy arrays per bucket (the ``parcel`` column), and Spark groups
the payloads by bucket.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from snapsight.llm.arrays import run_starts

Entries = dict[str, np.ndarray]

PAYLOAD_SCHEMA = "bucket long, parcel binary"
ENTRIES_PER_BUCKET = 1 << 20


def serialize_entries(entries: Entries) -> bytes:
    """Serialize and compress arrays, splitting them into byte planes where it helps compression."""
    header, streams = [], []
    for name, values in entries.items():
        stored = values
        if values.dtype == np.int64 and values.size and values.min() >= 0:
            stored = values.astype(np.min_scalar_type(values.max()))
        # Unsorted hashes only compress when whole values repeat, so don't split their bytes.
        is_unsorted_hash = values.dtype == np.uint64 and bool(
            (values[1:] <= values[:-1]).any()
        )
        num_planes = 1 if is_unsorted_hash else stored.itemsize
        header.append(
            (name, values.dtype.str, stored.dtype.str, values.shape, num_planes)
        )
        streams.extend(
            np.ascontiguousarray(
                stored.ravel().view(np.uint8).reshape(-1, num_planes).T
            )
        )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, streams)))
    parts = [json.dumps(header).encode(), b"\n"]
    for stream in streams:
        parts += compressor.compress(stream), compressor.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*parts, compressor.flush()])


def deserialize_entries(payload: bytes) -> Entries:
    """Restore the arrays from a payload produced by :func:`serialize_entries`."""
    header, _, body = payload.partition(b"\n")
    data = np.frombuffer(zstandard.decompress(body), np.uint8)
    entries = {}
    for name, dtype, stored_dtype, shape, num_planes in json.loads(header):
        array_bytes, data = np.split(
            data, [math.prod(shape) * np.dtype(stored_dtype).itemsize]
        )
        stored = array_bytes.reshape(num_planes, -1).T.flatten().view(stored_dtype)
        entries[name] = stored.astype(dtype, copy=False).reshape(shape)
    return entries


def merge_payloads(payloads: pa.Array | pa.ChunkedArray) -> Entries:
    """Deserialize a column of payloads and concatenate their arrays by name."""
    return _concat_entries(deserialize_entries(payload.as_py()) for payload in payloads)


def to_payload_row(bucket: int, entries: Entries, **extra_cols) -> pa.Table:
    """Build a single-row table with a bucket's serialized entries and any extra columns."""
    return pa.Table.from_pylist(
        [{"bucket": bucket, "parcel": serialize_entries(entries), **extra_cols}]
    )


@dataclass(frozen=True)
class BucketRouter:
    """Routes entries to ``buckets`` buckets using a multi-stage shuffle.

    Writing directly to millions of buckets would produce single-entry payloads. Instead, each task
    writes to at most ``fan_out`` bucket ranges, and subsequent shuffles narrow the ranges.
    """

    buckets: int
    fan_out: int = 1024

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to a bucket, preserving sort order."""
        shift = np.uint64(32)
        return ((hashes >> shift) * np.uint64(self.buckets) >> shift).astype(np.int64)

    def scatter(self, bucket: np.ndarray, entries: Entries) -> pa.RecordBatch:
        """Partition entries into payloads for the first shuffle stage. Runs on executors."""
        return _partition_entries(bucket, entries, self._range_sizes()[0])

    def deliver(self, payloads: DataFrame) -> DataFrame:
        """Reshuffle payloads from :meth:`scatter` until each holds only its own bucket's entries."""
        for range_size in self._range_sizes()[1:]:
            shuffled_df = payloads.repartition("bucket").sortWithinPartitions("bucket")
            payloads = shuffled_df.mapInArrow(
                lambda batches, size=range_size: _reroute_payloads(batches, size),
                PAYLOAD_SCHEMA,
            )
        return payloads

    def _range_sizes(self) -> list[int]:
        sizes = [1]
        while sizes[0] * self.fan_out < self.buckets:
            sizes.insert(0, sizes[0] * self.fan_out)
        return sizes


def router_for(spark: SparkSession, num_entries: int) -> BucketRouter:
    """Create a router with at least one bucket per core, each small enough to fit in memory."""
    return BucketRouter(
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(num_entries / ENTRIES_PER_BUCKET),
        )
    )


def _partition_entries(
    bucket: np.ndarray, entries: Entries, range_size: int
) -> pa.RecordBatch:
    if range_size > 1:
        entries = {**entries, "_bucket": bucket}
    range_ids = bucket // range_size
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    starts = run_starts(range_ids[order])
    payloads = [
        serialize_entries({name: values[indices] for name, values in entries.items()})
        for indices in np.split(order, starts)[1:]
    ]
    # Salt the shuffle key with the partition id so no downstream task receives a whole range.
    salt = TaskContext.get().partitionId() % range_size
    shuffle_keys = range_ids[order[starts]] * range_size + salt
    return pa.record_batch(
        {"bucket": shuffle_keys, "parcel": pa.array(payloads, pa.binary())}
    )


def _reroute_payloads(
    batches: Iterable[pa.RecordBatch], range_size: int
) -> Iterator[pa.RecordBatch]:
    def merge_and_partition(parts: list[Entries]) -> pa.RecordBatch:
        entries = _concat_entries(parts)
        return _partition_entries(entries.pop("_bucket"), entries, range_size)

    buffer, num_entries = [], 0
    for batch in batches:
        for payload in batch["parcel"]:
            buffer.append(deserialize_entries(payload.as_py()))
            num_entries += len(buffer[-1]["_bucket"])
            if num_entries >= ENTRIES_PER_BUCKET:
                yield merge_and_partition(buffer)
                buffer, num_entries = [], 0
    if buffer:
        yield merge_and_partition(buffer)


def _concat_entries(parts: Iterable[Entries]) -> Entries:
    columns = {}
    for part in parts:
        for name, values in part.items():
            columns.setdefault(name, []).append(values)
    return {name: np.concatenate(columns.pop(name)) for name in list(columns)}
