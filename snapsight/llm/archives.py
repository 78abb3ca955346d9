"""Convert legacy ARC web archives to WARC, and read WARC files.

Each task holds one compressed file in memory at a time and decompresses it record by record.
Crawlers roll over files at about 100 MB; Spark rejects files larger than 2 GB.
"""

import gzip
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    endswith,
    length,
    lit,
    nullif,
    pmod,
    regexp_extract,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapsight.llm.archive_formats import (
    HTTP_RESPONSE,
    ArcRecord,
    iter_arc_records,
    digest,
    split_http,
    iter_warc_records,
)
from snapsight.operators.joins import lookup_join, salted_join
from snapsight.sizing import broadcast_limit, measured_bytes
from snapsight.workspace import materialize, materialize_as_parquet

_BATCH_BYTES = 4 << 20
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_MEMBERS = "member binary"
_RESPONSES = (
    "file string, number long, offset long, url string, ip string, date string, "
    "http_headers string, payload_bytes long, payload_digest string"
)
_RECORDS = (
    "path string, record_id string, record_type string, url string, date string, "
    "refers_to string, payload_digest string, intact boolean, http_headers string, payload binary"
)


def convert_arc_to_warc(
    spark: SparkSession,
    arc_path: str,
    warc_path: str,
    *,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Convert every ARC record to a WARC record, each written as a separate gzip member.

    HTTP responses are deduplicated by payload: one remains a ``response`` and the rest become
    ``revisit`` records that refer to it. This includes empty payloads and duplicate records.
    Revisits are written to separate files. A second pass over the ARC files then uses a per-file
    bitmap to skip those records. Files are processed in batches small enough to broadcast the
    bitmaps, so payloads are never shuffled unless broadcasting is disabled. The ``_SUCCESS`` marker
    is written with the last batch.

    The conversion is lossless: unparseable lines become a ``metadata`` record, and a record cut off
    by the end of its file is marked as truncated. Empty files produce no records. A corrupt gzip
    stream raises an error.

    Args:
        spark: The Spark session.
        arc_path: A file, directory or glob of ARC files (version 1 or 2), plain or compressed.
        warc_path: The output directory, which must not already exist.
        precedence: Sort key for choosing the original response (ascending, nulls last). Defaults
            to the capture date and may reference ``url``, ``date`` and ``http_headers``. Ties are
            broken by file and offset.
        min_revisit_bytes: Payloads smaller than this are always written in full.
    """
    archives = _read_binary_files(spark, arc_path)
    responses = _flat_map_rows(archives, _extract_response_metadata, _RESPONSES)
    responses = materialize_as_parquet(
        responses.where(col("payload_bytes") >= min_revisit_bytes)
    )
    rank = col("date") if precedence is None else precedence
    revisits = materialize_as_parquet(_find_revisits(responses, rank))
    metadata = revisits.select("own", "original", "http_headers", "payload_digest")
    write_gzip_members(
        _flat_map_rows(metadata, _convert_revisit, _MEMBERS), warc_path, is_last=False
    )

    per_file = revisits.groupBy("own.file").agg(collect_list("number").alias("numbers"))
    bitmaps = materialize_as_parquet(
        _flat_map_rows(per_file, _to_bitmap, "path string, bits binary")
    )
    batch_filters = _broadcast_batch_filters(bitmaps)
    for in_batch in batch_filters:
        joined = lookup_join(
            archives.where(in_batch), bitmaps.where(in_batch), ["path"]
        )
        members = _flat_map_rows(joined, _convert_file, _MEMBERS)
        write_gzip_members(
            members, warc_path, mode="append", is_last=in_batch is batch_filters[-1]
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed WARC files from a path or glob, one row per record.

    Returns:
        ``path``, ``record_id``, ``record_type``, ``url``, ``date``, ``refers_to``, the declared
        ``payload_digest``, ``intact`` (whether the block matches its declared SHA-1; null if none
        is declared), ``http_headers`` and ``payload``, which is empty for a revisit.
    """
    records = _flat_map_rows(
        _read_binary_files(spark, path), _parse_warc_rows, _RECORDS
    )
    return records.withColumn("date", col("date").try_cast("timestamp"))


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with the referenced record's ``columns``; null for non-revisits.

    Requires ``record_id`` and ``refers_to``. The input is materialized, so drop large columns first.
    """
    materialized = materialize(records.drop("original"))
    originals = materialized.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    is_revisit = col("refers_to").isNotNull()
    revisits = salted_join(materialized.where(is_revisit), originals, ["refers_to"])
    return materialized.where(~is_revisit).unionByName(
        revisits, allowMissingColumns=True
    )


def http_header(name: str) -> Column:
    """Extract a header value from the ``http_headers`` column; null if it is missing or empty."""
    value = regexp_extract("http_headers", rf"(?im)^\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def gzip_member(content: bytes) -> bytes:
    """Compress content into a gzip member for :func:`write_gzip_members`, favouring speed."""
    return gzip.compress(content, compresslevel=1, mtime=0)


def write_gzip_members(
    members: DataFrame, path: str, *, mode: str = "error", is_last: bool = True
) -> None:
    """Concatenate the ``member`` column into one file per task.

    Spark's text writer commits files safely on any file system, but appends a separator to each
    row. A member smaller than 16 MB ends with a zero byte, which serves as that separator; larger
    ones are padded with an empty member. ``_SUCCESS`` is written only when ``is_last`` is true.
    """
    member, zero_byte = col("member"), lit(b"\0")
    terminated = when(endswith(member, zero_byte), member).otherwise(
        concat(member, lit(gzip_member(b"")))
    )
    line = substring(terminated, 1, length(terminated) - 1).cast("string")
    writer = (
        members.select(line.alias("value"))
        .write.mode(mode)
        .option(_MARK_SUCCESS, is_last)
    )
    writer.text(path, compression="none", lineSep="\0")


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    # Filters on _metadata.file_path prune files before they are opened.
    file_path = col("_metadata.file_path").alias("path")
    return spark.read.format("binaryFile").load(path).select(file_path, "content")


def _find_revisits(responses: DataFrame, rank: Column) -> DataFrame:
    """Pair each duplicate response (``own``) with the top-ranked ``original`` for its payload."""
    key_columns = "file", "offset", "url", "date"
    capture = struct(*key_columns).alias("capture")
    sort_key = struct(rank.isNull().alias("unranked"), rank.alias("rank"), capture)
    originals = responses.groupBy("payload_digest").agg(
        F.min(sort_key)["capture"].alias("original"), count("*").alias("equals")
    )
    revisit_fields = struct(*key_columns, "ip").alias("own")
    return (
        lookup_join(
            responses, originals.where("equals > 1"), ["payload_digest"], "inner"
        )
        .where(capture != col("original"))
        .select("number", revisit_fields, "original", "http_headers", "payload_digest")
    )


def _broadcast_batch_filters(df: DataFrame) -> list[Column]:
    """Return ``path`` filters that split rows into batches of about half the broadcast limit."""
    limit = broadcast_limit(df.sparkSession)
    num_batches = math.ceil(2 * measured_bytes(df) / limit) if limit > 0 else 1
    num_batches = min(num_batches, df.count()) if num_batches > 1 else 1
    return [pmod(xxhash64("path"), lit(num_batches)) == i for i in range(num_batches)]


def _flat_map_rows(rows: DataFrame, func, schema: str) -> DataFrame:
    """Call ``func`` with each row's values and emit its tuples in size-bounded Arrow batches."""
    row_type = pa.struct(list(to_arrow_schema(StructType.fromDDL(schema))))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_bytes = [], 0
        for cells in (cells for batch in batches for cells in zip(*batch.columns)):
            for row in func(*(cell.as_py() for cell in cells)):
                buffer.append(row)
                num_bytes += sum(
                    len(value) for value in row if isinstance(value, (bytes, str))
                )
                if num_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                    buffer, num_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return rows.mapInArrow(map_partition, schema)


def _extract_response_metadata(path: str, content: bytes) -> Iterator[tuple]:
    for index, record in enumerate(iter_arc_records(path, content)):
        if record.record_type == "response" and not record.truncated:
            metadata = path, index, record.offset, record.url, record.ip, record.date
            headers = record.http_headers.decode("latin-1")
            yield *metadata, headers, len(record.payload), digest(record.payload)


def _convert_revisit(
    own: dict, original: dict, head: str, payload_digest: str
) -> Iterator[tuple]:
    type_fields = {"record_type": "response", "content_type": HTTP_RESPONSE}
    record = ArcRecord(**own, **type_fields, http_headers=head.encode("latin-1"))
    yield (
        gzip_member(
            record.as_revisit(ArcRecord(**original, **type_fields), payload_digest)
        ),
    )


def _to_bitmap(path: str, numbers: list[int]) -> Iterator[tuple]:
    yield path, np.packbits(np.bincount(numbers) > 0).tobytes()


def _convert_file(path: str, content: bytes, bits: bytes | None) -> Iterator[tuple]:
    skip_indices = set(
        np.flatnonzero(np.unpackbits(np.frombuffer(bits or b"", np.uint8))).tolist()
    )
    for index, record in enumerate(iter_arc_records(path, content)):
        if index not in skip_indices:
            yield (gzip_member(record.as_warc()),)


def _parse_warc_rows(path: str, content: bytes) -> Iterator[tuple]:
    field_names = (
        "record-id",
        "type",
        "target-uri",
        "date",
        "refers-to",
        "payload-digest",
    )
    for fields, block in iter_warc_records(path, content):
        expected_digest = fields.get("warc-block-digest", "")
        intact = (
            expected_digest == digest(block)
            if expected_digest.startswith("sha1:")
            else None
        )
        is_http = fields.get("content-type", "").startswith("application/http")
        headers, payload = split_http(block) if is_http else (b"", block)
        metadata = (fields.get(f"warc-{name}") for name in field_names)
        yield path, *metadata, intact, headers.decode("latin-1"), payload
