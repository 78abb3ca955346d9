"""Standardise features to zero mean and unit variance."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, transform

from snapsight.columns import COMPARISON_DECIMALS


def compute_scaling_stats(
    df: DataFrame, vector: Column
) -> tuple[list[float], list[float]]:
    """Return each feature's mean and inverse population standard deviation (0 if constant).

    The statistics are computed eagerly in one pass over ``df``, which must not be empty.
    """
    metrics = Summarizer.metrics("count", "mean", "variance", "min", "max")
    summary = df.agg(metrics.summary(vector)).first()[0]
    ddof_correction = (summary["count"] - 1) / summary["count"]
    factors = [
        (
            1 / math.sqrt(variance * ddof_correction)
            if round(high - low, COMPARISON_DECIMALS)
            else 0.0
        )
        for variance, low, high in zip(
            summary["variance"], summary["min"], summary["max"]
        )
    ]
    return summary["mean"].toArray().tolist(), factors


def standardize_features(df: DataFrame, features: Column) -> Column:
    """Centre and scale the short array column ``features`` using :func:`compute_scaling_stats`."""
    means, factors = map(lit, compute_scaling_stats(df, array_to_vector(features)))
    return transform(features, lambda value, i: (value - means[i]) * factors[i])
