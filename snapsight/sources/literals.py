"""Create small DataFrames from Python values, such as one row of metrics per fitted model."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession,
    records: Iterable[Mapping[str, object]],
    schema: StructType | str,
) -> DataFrame:
    """Create a DataFrame with the given schema. Missing fields are null; extra fields are ignored.

    Rows are converted via Arrow, so Spark knows their size and reads them without a Python worker.
    """
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    arrow_table = pa.Table.from_pylist(
        list(records), schema=to_arrow_schema(spark_schema)
    )
    return spark.createDataFrame(arrow_table, spark_schema)
