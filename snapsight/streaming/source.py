"""Structured Streaming helpers for reading tracking rows and starting queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from snapsight.sources import files
from snapsight.sources.schemas import TRACKING


def tracking_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the tracking schema."""
    if files.is_file(spark, path):
        # Spark can only stream a single file if its path is a glob pattern.
        folder, separator, file_name = path.rpartition("/")
        path = folder + separator + "{" + file_name + "}"
    reader = spark.readStream.schema(TRACKING)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_query(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query that checkpoints under ``folder`` and resumes from that checkpoint.

    With a trigger interval such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )
