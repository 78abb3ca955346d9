"""Ingest a folder of CSV files as a table of raw lines with line numbers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
    xxhash64,
)

from snapsight.operators.joins import lookup_join
from snapsight.sources import files
from snapsight.sources.schemas import CSV_LINES
from snapsight.workspace import materialize_as_parquet

DEFAULT_DELIVERY_ID = 0

_BLOCK_KEY = ("file_path", "file_block_start")


class DeliveryIdConflictError(ValueError):
    """Raised when two folders resolve to the same delivery ID, making their files ambiguous."""


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read every ``*.csv`` file in the folder, numbering each file's lines.

    A file's parent folder is its ``source`` and determines its delivery ID: the folder name if
    numeric, otherwise 0 for the root folder and :func:`delivery_id_from_source` for a subfolder.

    Large files are read in parallel blocks. A line number is the line's position in its block plus
    the line count of the file's preceding blocks. Positions depend on the input splits, so they are
    materialized in the shared folder before being counted and used. The numbered lines are also
    materialized, so that downstream filters on file name and line number are pushed down to the scan.

    Raises:
        DeliveryIdConflictError: If two folders have the same delivery ID.
    """
    lines_df = materialize_as_parquet(_read_lines_with_position(spark, folder))
    blocks_df = materialize_as_parquet(
        _blocks(lines_df, files.qualified(spark, folder))
    )
    sources_df = blocks_df.groupBy("delivery_id").agg(F.min("source"), F.max("source"))
    conflict = sources_df.filter(sources_df[1] != sources_df[2]).first()
    if conflict:
        raise DeliveryIdConflictError(
            "Delivery {} lies in both {} and {}; rename one.".format(*conflict)
        )
    numbered_df = lookup_join(lines_df, blocks_df, _BLOCK_KEY, "inner").withColumn(
        "line_no", col("place") + col("shift")
    )
    return materialize_as_parquet(numbered_df.select(*CSV_LINES.names, "source"))


def delivery_id_from_source() -> Column:
    """Hash ``source`` into a 19-digit delivery ID that cannot collide with a numeric folder ID."""
    return pmod(xxhash64("source"), lit(10**18)) + 10**18


def _read_lines_with_position(spark: SparkSession, folder: str) -> DataFrame:
    lines_df = spark.read.text(folder, pathGlobFilter="*.csv", recursiveFileLookup=True)
    if lines_df.isEmpty():
        raise FileNotFoundError(
            f"No CSV files with any line in {folder} or in its subfolders."
        )
    return lines_df.select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )


def _blocks(lines_df: DataFrame, root: str) -> DataFrame:
    """Compute each block's delivery ID and the offset (``shift``) from ``place`` to line number."""
    cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
    preceding_line_count = F.sum("lines").over(cumulative_window) - col("lines")
    decoded_path = url_decode(replace("file_path", lit("+"), lit("%2B")))
    folder_id = regexp_extract("source", r"/(\d{1,18})$", 1).try_cast("long")
    root_id = when(col("source") == root, DEFAULT_DELIVERY_ID)
    return (
        lines_df.groupBy(*_BLOCK_KEY)
        .agg(count("*").alias("lines"), F.min("place").alias("first_place"))
        .withColumn("source", regexp_replace(decoded_path, "(?<=:)//(?=/)|/[^/]+$", ""))
        .select(
            *_BLOCK_KEY,
            "source",
            coalesce(folder_id, root_id, delivery_id_from_source()).alias(
                "delivery_id"
            ),
            (preceding_line_count - col("first_place") + 1).alias("shift"),
        )
    )
