"""A linear alternative to the forest, with interpretable coefficient signs and magnitudes."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snapsight.models.balance import ClassCounts
from snapsight.models.encoding import FeatureEncoding
from snapsight.models.scaling import compute_scaling_stats
from snapsight.sources.literals import create_small_dataframe

INTERCEPT_SLOT = -1


def fit_logistic_coefficients(
    examples: DataFrame, l2_penalty: float = 0.005
) -> DataFrame:
    """Fit a class-weighted logistic regression on standardised features of materialized examples.

    It minimises the weighted mean log loss plus ``l2_penalty`` times the sum of the squared
    coefficients. The result has one row per feature slot, plus slot -1 for the intercept. It is
    empty unless both classes are present.
    """
    class_counts = ClassCounts.of(examples)
    coefficients = []
    if class_counts.has_both:
        encoding = FeatureEncoding.learn(examples)
        train_df = encoding.with_vector(encoding.with_indexes(examples)).select(
            col("features").alias("slots"),
            "label",
            class_counts.balanced_weights().of_label().alias("class_weight"),
        )
        means, factors = map(DenseVector, compute_scaling_stats(train_df, col("slots")))
        scaler = ElementwiseProduct(
            scalingVec=factors, inputCol="slots", outputCol="features"
        )
        # MLlib halves the L2 penalty, and by default rescales by weighted standard deviations.
        model = LogisticRegression(
            weightCol="class_weight",
            regParam=2 * l2_penalty,
            standardization=False,
            maxIter=500,
        ).fit(scaler.transform(train_df))
        # Centring would densify sparse vectors and only shifts the intercept, so adjust it here.
        intercept = model.intercept + model.coefficients.dot(means * factors)
        coefficients = [intercept, *model.coefficients.toArray().tolist()]
    return create_small_dataframe(
        examples.sparkSession,
        [
            {"slot": slot, "coefficient": value}
            for slot, value in enumerate(coefficients, start=INTERCEPT_SLOT)
        ],
        "slot int, coefficient double",
    )
