"""Encode rows as vectors: numeric features first, then a one-hot block per categorical column."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat,
    count,
    desc,
    isnull,
    lit,
    raise_error,
)

from snapsight.columns import CATEGORIES, COMPARISON_DECIMALS, NUMERIC_FEATURES
from snapsight.functions.vectors import one_hot
from snapsight.operators.joins import lookup_join
from snapsight.operators.ordered import running_totals
from snapsight.sources.literals import create_small_dataframe
from snapsight.workspace import materialize_as_parquet

# Vocabularies up to this size are collected in one job and indexed on the driver. Larger ones are
# indexed on the executors.
FETCHED_VALUES = 1_000
# Vectors up to this size are dense, because tree models read dense vectors faster.
DENSE_SLOTS = 256

_VOCABULARY = "column_name string, category string, category_index int"


def category_index(rows: DataFrame, columns: Sequence[str] = CATEGORIES) -> DataFrame:
    """Index each column's values from 0 by descending frequency, breaking ties by code point.

    Each column's last index has a null ``category`` and is reserved for null and unseen values.
    """
    null_categories_df = create_small_dataframe(
        rows.sparkSession,
        [{"column_name": name, "examples": 0} for name in columns],
        "column_name string, category string, examples long",
    )
    counts_df = (
        _category_counts(rows, columns)
        .unionByName(null_categories_df)
        .groupBy("column_name", "category")
        .agg(F.sum("examples").alias("examples"))
    )
    return _index_categories(counts_df)


@dataclass(frozen=True)
class FeatureEncoding:
    """The layout of a feature vector.

    Attributes:
        numeric: The numeric columns, which come first in the vector.
        widths: The cardinality of each categorical column.
        vocabulary: Maps each ``column_name`` and known ``category`` to its ``category_index`` in
            that column's one-hot block. Null and unseen values are encoded as all zeros.
    """

    numeric: list[str]
    widths: dict[str, int]
    vocabulary: DataFrame = field(compare=False)

    @classmethod
    def learn(
        cls,
        rows: DataFrame,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORIES,
    ) -> FeatureEncoding:
        """Fit vocabularies of any size, ordered as in :func:`category_index`."""
        counts_df = _category_counts(rows, categorical).filter(
            col("category").isNotNull()
        )
        top_categories = counts_df.orderBy(*_most_frequent_first()).take(
            FETCHED_VALUES + 1
        )
        if len(top_categories) > FETCHED_VALUES:
            vocabulary_df = materialize_as_parquet(
                _index_categories(counts_df).drop("examples")
            )
            widths = Counter(
                dict(vocabulary_df.groupBy("column_name").count().collect())
            )
        else:
            widths, entries = Counter(), []
            for entry in top_categories:
                entries.append(
                    {**entry.asDict(), "category_index": widths[entry.column_name]}
                )
                widths[entry.column_name] += 1
            vocabulary_df = create_small_dataframe(
                rows.sparkSession, entries, _VOCABULARY
            )
        return cls(
            list(numeric), {name: widths[name] for name in categorical}, vocabulary_df
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the encoding to ``folder``, which must not already contain one."""
        layout_row = {
            "value": json.dumps({"numeric": self.numeric, "widths": self.widths})
        }
        create_small_dataframe(spark, [layout_row], "value string").write.text(
            f"{folder}/layout"
        )
        self.vocabulary.write.parquet(f"{folder}/vocabulary")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureEncoding:
        """Load an encoding written by :meth:`save`."""
        layout = json.loads(spark.read.text(f"{folder}/layout").first().value)
        vocabulary_df = spark.read.schema(_VOCABULARY).parquet(f"{folder}/vocabulary")
        return cls(**layout, vocabulary=vocabulary_df)

    @property
    def features(self) -> list[str]:
        """The input columns, in vector order."""
        return [*self.numeric, *self.widths]

    @property
    def width(self) -> int:
        """The size of the feature vector."""
        return len(self.numeric) + sum(self.widths.values())

    @property
    def is_dense(self) -> bool:
        """Whether the vector is small enough to use a dense representation."""
        return self.width <= DENSE_SLOTS

    @cached_property
    def slots(self) -> dict[str, range]:
        """The range of vector indices for each input column."""
        index_ranges, start = {}, 0
        for name in self.features:
            index_ranges[name] = range(start, start + self.widths.get(name, 1))
            start = index_ranges[name].stop
        return index_ranges

    def with_indexes(self, rows: DataFrame) -> DataFrame:
        """Add ``<column>_index`` per categorical column, for :meth:`block` and :attr:`array`."""
        indexed_df = rows
        for name in self.widths:
            lookup_df = self.vocabulary.filter(col("column_name") == name)
            lookup_df = lookup_df.select("category", "category_index").toDF(
                name, f"{name}_index"
            )
            indexed_df = lookup_join(indexed_df, lookup_df, [name], key_source=rows)
        return indexed_df

    def block(self, column: str) -> Column:
        """Return the one-hot encoding of a categorical column as an array."""
        return one_hot(col(f"{column}_index"), self.widths[column])

    @property
    def array(self) -> Column:
        """All features as an array of doubles. Numeric nulls raise; drop or fill them first."""
        numeric_values = F.array(*map(_require_non_null, self.numeric)).cast(
            "array<double>"
        )
        return concat(numeric_values, *map(self.block, self.widths))

    @property
    def rounded_array(self) -> Column:
        """Like :attr:`array`, with numeric features rounded as in :meth:`with_vector`."""
        numeric_values = F.array(*map(_round_required, self.numeric)).cast(
            "array<double>"
        )
        return concat(numeric_values, *map(self.block, self.widths))

    def with_vector(self, indexed_df: DataFrame) -> DataFrame:
        """Add the MLlib ``features`` vector to already indexed rows. Wide vectors are sparse.

        Numeric features are rounded. Otherwise trees would treat sums that differ only by
        floating-point error as distinct values, making the forest depend on frame order.
        """
        if self.is_dense:
            return indexed_df.select("*", self._dense_vector)
        cat_cols = [name for name, width in self.widths.items() if width]
        inputs = self._sparse_inputs()
        one_hot_cols = [f"_{name}_block" for name in cat_cols]
        prepared_df = indexed_df.select(
            "*", *(inputs[name] for name in self.numeric + cat_cols)
        )
        if cat_cols:
            encoder = OneHotEncoder(
                inputCols=[f"_{name}" for name in cat_cols], outputCols=one_hot_cols
            )
            prepared_df = encoder.fit(prepared_df).transform(prepared_df)
        input_cols = [f"_{name}" for name in self.numeric] + one_hot_cols
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(prepared_df)
        return assembled_df.select(*indexed_df.columns, "features")

    @cached_property
    def _dense_vector(self) -> Column:
        attrs = [{"idx": idx} for idx in range(self.width)]
        by_type = {
            "numeric": attrs[: len(self.numeric)],
            "binary": attrs[len(self.numeric) :],
        }
        attr_groups = {
            attr_type: group for attr_type, group in by_type.items() if group
        }
        metadata = {"ml_attr": {"attrs": attr_groups, "num_attrs": self.width}}
        return array_to_vector(self.rounded_array).alias("features", metadata=metadata)

    def _sparse_inputs(self) -> dict[str, Column]:
        inputs = {
            name: _round_required(name).alias(f"_{name}") for name in self.numeric
        }
        for name, width in self.widths.items():
            # The last index represents null and unseen values; the encoder drops that category.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": width + 1}}
            index = coalesce(f"{name}_index", lit(width))
            inputs[name] = index.alias(f"_{name}", metadata=metadata)
        return inputs


def _index_categories(counts_df: DataFrame) -> DataFrame:
    order = [isnull("category"), *_most_frequent_first()]
    ranked_df = running_totals(
        counts_df.withColumn("slots", lit(1)), ["column_name"], order, ["slots"]
    )
    index = col("slots_before").cast("int").alias("category_index")
    return ranked_df.select("column_name", "category", index, "examples")


def _round_required(column: str) -> Column:
    return F.round(_require_non_null(column), COMPARISON_DECIMALS)


def _require_non_null(column: str) -> Column:
    null_error = raise_error(
        f"Feature {column} is null; set such rows aside or fill them first."
    )
    return coalesce(column, null_error)


def _category_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted_df = rows.unpivot([], list(columns), "column_name", "category")
    return unpivoted_df.groupBy("column_name", "category").agg(
        count("*").alias("examples")
    )


def _most_frequent_first() -> list[Column]:
    return [desc("examples"), asc("category")]
