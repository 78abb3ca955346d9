"""DataFrame size estimation for broadcast and partitioning decisions."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, to_json, zeroifnull
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_WORD_BYTES = 8

# IDs and flags can be this many times larger as uncompressed rows than in Parquet.
_COMPRESSION = 32

# A task can sort this much Parquet input in a few hundred MB of memory.
_FILE_BYTES_PER_PARTITION = 32 * 2**20
_MAX_PARTITIONS_PER_SPLIT = 4


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate Spark uses to plan broadcasts, without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_safe_to_broadcast(rows: DataFrame) -> bool:
    """Check that the data fits the broadcast threshold, even if estimated from compressed files."""
    return _COMPRESSION * estimated_bytes(rows) <= broadcast_limit(rows.sparkSession)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(df: DataFrame) -> int:
    """Return the session's shuffle partition count, scaled up for a large materialized table."""
    default_partitions = shuffle_partitions(df.sparkSession)
    required_partitions = math.ceil(estimated_bytes(df) / _FILE_BYTES_PER_PARTITION)
    if required_partitions > default_partitions:
        # The size estimate can be arbitrarily high for tables that are not file-backed.
        required_partitions = min(
            required_partitions, _MAX_PARTITIONS_PER_SPLIT * df.rdd.getNumPartitions()
        )
    return max(default_partitions, required_partitions)


def measured_bytes(rows: DataFrame) -> int:
    """Compute the uncompressed size in bytes by scanning the DataFrame."""
    row_bytes = sum(map(_field_bytes, rows.schema), lit(_WORD_BYTES))
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan or materialized result if costly work would use at most half the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (BinaryType, StringType)):
        payload_bytes = octet_length(field.name)
    elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
        payload_bytes = octet_length(to_json(field.name))
    else:
        return lit(_WORD_BYTES)
    return zeroifnull(payload_bytes) + _WORD_BYTES
