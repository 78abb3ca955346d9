"""Infer CSV column types from a full scan of each file."""

from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    get,
    lit,
    posexplode,
    posexplode_outer,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, StringType, TimestampNTZType

from snapsight.functions.csv_text import is_full_match, parse_value
from snapsight.sources.deliveries import FILE_KEY, Deliveries
from snapsight.sources.schemas import SEASON_TABLES


class _InferredType(IntEnum):
    """Candidate types, narrowest first. Any mix other than BIGINT and DOUBLE widens to STRING."""

    BIGINT = 0
    DOUBLE = 1
    BOOLEAN = 2
    DATE = 3
    TIMESTAMP = 4
    STRING = 5


def infer_column_types(deliveries: Deliveries) -> DataFrame:
    """Return one row per file and header field, with the narrowest type that fits all its values.

    ``type_if_na_is_text`` is the type a reader would infer without the null token configured. A
    single token turns a numeric column into a string, whose maximum is then lexicographic. Malformed
    lines are excluded, and types are inferred independently for each file.
    """
    layout = deliveries.layout
    text = col("text")
    lines_df = deliveries.split_lines(*SEASON_TABLES)
    # posexplode_outer avoids an inferred filter on array size, which would split each line again.
    values_df = lines_df.select(
        *FILE_KEY, posexplode_outer("fields").alias("position", "text")
    )
    profiles_df = (
        values_df.withColumn("kind", _infer_value_type(layout.without_nulls(text)))
        .groupBy(*FILE_KEY, "position")
        .agg(
            F.min("kind").alias("narrowest"),
            F.max("kind").alias("widest"),
            count_if(col("kind").isNull()).alias("null_count"),
            bool_or(text == layout.null_token).alias("has_null_token"),
        )
    )

    headers_df = deliveries.headers(*SEASON_TABLES)
    columns_df = headers_df.select(
        *FILE_KEY, posexplode("header").alias("position", "text")
    )
    inferred_type = _common_type(col("narrowest"), col("widest"))
    return columns_df.join(profiles_df, [*FILE_KEY, "position"], "left").select(
        *FILE_KEY,
        (col("position") + 1).alias("column_no"),
        parse_value(text, StringType()).alias("column_name"),
        inferred_type.alias("inferred_type"),
        when(col("has_null_token"), "string")
        .otherwise(inferred_type)
        .alias("type_if_na_is_text"),
        zeroifnull("null_count").alias("null_count"),
    )


def _infer_value_type(text: Column) -> Column:
    return (
        when(text.isNull(), None)
        .when(is_full_match(text, r"-?\d{1,18}"), _InferredType.BIGINT.value)
        .when(is_full_match(text, r"-?\d+(?:\.\d+)?"), _InferredType.DOUBLE.value)
        .when(is_full_match(text, r"(?i:true|false)"), _InferredType.BOOLEAN.value)
        .when(parse_value(text, DateType()).isNotNull(), _InferredType.DATE.value)
        .when(
            parse_value(text, TimestampNTZType()).isNotNull(),
            _InferredType.TIMESTAMP.value,
        )
        .otherwise(_InferredType.STRING.value)
    )


def _common_type(narrowest: Column, widest: Column) -> Column:
    type_names = lit([inferred_type.name.lower() for inferred_type in _InferredType])
    is_compatible = (narrowest == widest) | (widest == _InferredType.DOUBLE.value)
    return when(is_compatible, get(type_names, widest)).otherwise("string")
