"""Bucketed Parquet storage that avoids shuffles in joins and aggregations."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from snapsight.sources import files


@dataclass(frozen=True)
class BucketedFolder:
    """A Parquet folder, or glob of folders, matching ``schema``, bucketed and sorted by ``keys``.

    Spark reads bucketing metadata only from its catalog. The folder is registered as an external
    table for the duration of each call, so the data needs no metastore and outlives the session.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    buckets: int
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the folder's current contents as a bucketed table."""
        with self._as_table() as table:
            return self.spark.table(table)

    def append(self, df: DataFrame) -> None:
        """Append rows; columns must be in schema order. Each task writes one file per bucket."""
        with self._as_table() as table:
            df.write.insertInto(table)

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        table = f"snapsight_{uuid.uuid4().hex}"
        keys = ", ".join(self.keys)
        options = {**self.options, "path": files.qualified(self.spark, self.path)}
        options_sql = ", ".join(
            f"{_quote_sql_string(key)} {_quote_sql_string(value)}"
            for key, value in options.items()
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({self.schema}) USING parquet OPTIONS ({options_sql}) "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS"
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")


def default_buckets(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, capped at Spark's maximum bucket count."""
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    return min(int(spark.conf.get(key)) for key in config_keys)


def get_or_init_bucket_count(
    spark: SparkSession, folder: str, requested_buckets: int | None = None
) -> int:
    """Return the saved bucket count. The first call saves ``requested_buckets`` or the default."""
    marker_paths = files.glob(spark, f"{folder}/_buckets-*")
    if marker_paths:
        return int(marker_paths[0].rpartition("-")[2])
    num_buckets = requested_buckets or default_buckets(spark)
    files.touch(spark, f"{folder}/_buckets-{num_buckets}")
    return num_buckets


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
