"""Expressions that build model inputs and read model outputs."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    concat,
    least,
    lit,
    sqrt,
    zeroifnull,
    zip_with,
)

DEFAULT_THRESHOLD = 0.5
RECALL_THRESHOLD = 0.3


def one_hot(index: Column, size: int) -> Column:
    """One-hot encode ``index`` as an array of length ``size``. A null index gives all zeros."""
    position = zeroifnull(index + 1)
    return concat(
        array_repeat(lit(0.0), position - 1),
        array_repeat(lit(1.0), least(position, lit(1))),
        array_repeat(lit(0.0), size - position),
    )


def class_probability(vector: Column | str, index: int = 1) -> Column:
    """Extract a class's probability from an output vector. Defaults to the positive class."""
    return vector_to_array(vector)[index]


def predict_class(score: Column) -> Column:
    """Return 1.0 if the score is strictly above 0.5, else 0.0."""
    return (score > DEFAULT_THRESHOLD).cast("double")


def apply_threshold(score: Column, threshold: float = RECALL_THRESHOLD) -> Column:
    """Return 1.0 if the score is at least ``threshold``, else 0.0. The default favours recall."""
    return (score >= threshold).cast("double")


def euclidean_distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two arrays of equal length."""
    squared_diffs = zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
