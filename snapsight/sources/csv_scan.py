"""Fast reads of trusted CSV files using Spark's built-in parser.

Use :mod:`snapsight.sources.deliveries` for files that may contain invalid records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from snapsight.operators.joins import union_all


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_token: str = "NA",
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header.

    Without a ``schema``, types are inferred at the cost of a second pass. With one, columns are
    matched to the header by name rather than by position as in Spark's reader, and missing
    columns are filled with nulls. Mismatched headers across files raise an error.
    """
    df = spark.read.csv(
        path,
        header=True,
        escape='"',
        nullValue=null_token,
        inferSchema=schema is None,
        enforceSchema=False,
        mode="FAILFAST",
    )
    if schema is None:
        return df
    missing_columns = {
        name: lit(None) for name in schema.names if name not in df.columns
    }
    return df.withColumns(missing_columns).select(
        [col(c.name).cast(c.dataType) for c in schema]
    )


def read_csv_shards(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | None = None,
    null_token: str = "NA",
) -> DataFrame:
    """Read and union the shards of one table, such as weekly files, using each shard's header."""
    return union_all(read_csv(spark, path, schema, null_token) for path in paths)
