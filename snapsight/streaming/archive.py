"""An append-only table of all ingested tracking rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from snapsight.functions.kinematics import play_date
from snapsight.rules import Rules
from snapsight.sources.schemas import TRACKING
from snapsight.streaming.source import start_query

_DATED_TRACKING = StructType(list(TRACKING)).add("play_date", "date")


class TrackingArchive:
    """An archive of tracking rows with ``play_date``, written exactly once by Spark's file sink.

    There is no watermark or deduplication: late, undated and duplicate rows are all retained.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, tracking: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start appending the stream's rows, resuming from the checkpoint if one exists."""
        writer = tracking.withColumn("play_date", play_date()).writeStream.format(
            "parquet"
        )
        return start_query(
            writer.option("path", f"{self.folder}/rows"), self.folder, every
        )

    def read(self) -> DataFrame:
        """Return the rows of all committed micro-batches."""
        return self.spark.read.schema(_DATED_TRACKING).parquet(f"{self.folder}/rows")

    def contents(self, rules: Rules | None = None) -> DataFrame:
        """Return row, ball row and play counts and the latest frame time per game and date."""
        return (
            self.read()
            .groupBy("game_id", "play_date")
            .agg(
                count("*").alias("row_count"),
                count_if((rules or Rules()).is_ball).alias("ball_rows"),
                count_distinct("play_id").alias("play_count"),
                F.max("frame_time").alias("last_frame_time"),
            )
        )
