"""Class counts and class weights for handling class imbalance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, stack, when


@dataclass(frozen=True)
class ClassWeights:
    """The per-example weight of each class."""

    positive: float
    negative: float

    def of_label(self) -> Column:
        """Return the class weight for the row's ``label``."""
        return when(col("label") == 1, self.positive).otherwise(self.negative)


UNWEIGHTED = ClassWeights(positive=1.0, negative=1.0)


@dataclass(frozen=True)
class ClassCounts:
    """The number of examples in each class."""

    positives: int
    negatives: int

    @classmethod
    def of(cls, examples_df: DataFrame) -> ClassCounts:
        """Count both classes in one pass."""
        return cls(*_count_classes(examples_df).first())

    @property
    def total(self) -> int:
        """The total number of examples."""
        return self.positives + self.negatives

    @property
    def has_both(self) -> bool:
        """Whether both classes are present."""
        return self.positives > 0 and self.negatives > 0

    def balanced_weights(self) -> ClassWeights:
        """Return weights that make each non-empty class sum to half of the total count."""
        return ClassWeights(
            positive=self.total / (2 * self.positives) if self.positives else 0.0,
            negative=self.total / (2 * self.negatives) if self.negatives else 0.0,
        )

    def __str__(self) -> str:
        total = max(self.total, 1)
        return (
            f"{self.positives} positive ({self.positives / total:.2%}) and "
            f"{self.negatives} negative ({self.negatives / total:.2%}) examples"
        )


def class_balance(examples_df: DataFrame) -> DataFrame:
    """Return one row per observed ``label``, with its count and percentage of all examples."""
    positives = col("positives")
    negatives = col("negatives")
    label_counts_df = _count_classes(examples_df).select(
        stack(lit(2), lit(0.0), negatives, lit(1.0), positives).alias(
            "label", "examples"
        ),
        (positives + negatives).alias("total"),
    )
    return label_counts_df.filter(col("examples") > 0).select(
        "label", "examples", (100 * col("examples") / col("total")).alias("percentage")
    )


def with_class_weight(examples_df: DataFrame) -> DataFrame:
    """Add a balanced ``class_weight`` column. Eagerly scans the input once to count the classes."""
    weights = ClassCounts.of(examples_df).balanced_weights()
    return examples_df.withColumn("class_weight", weights.of_label())


def _count_classes(examples_df: DataFrame) -> DataFrame:
    label = col("label")
    return examples_df.agg(
        count_if(label == 1).alias("positives"), count_if(label == 0).alias("negatives")
    )
