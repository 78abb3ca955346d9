"""The class-weighted random forest that predicts the ball recipient."""

from __future__ import annotations

import itertools
import math
import threading
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snapsight.columns import NUMERIC_FEATURES, TRACK_KEY
from snapsight.functions.splits import SEED
from snapsight.functions.vectors import class_probability, predict_class
from snapsight.models.balance import ClassCounts, ClassWeights
from snapsight.models.encoding import FeatureEncoding
from snapsight.models.growing import BLOCK_ROWS, BinnedRows
from snapsight.models.layout import repartition_deterministically
from snapsight.models.trees import (
    FittedForest,
    load_forest,
    read_trees,
    to_mllib,
    votes,
)
from snapsight.workspace import materialize

# Minimum row count at which blockwise training outweighs the cost of starting Python workers.
BLOCKWISE_ROW_THRESHOLD = 150_000

# Declaring the number of classes saves MLlib a pass over the labels.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Rows with similar values in these columns mostly take the same branches. Sorting by them keeps
# those branches in the CPU cache, which halves scoring time.
_SIMILARITY_ORDER = ("roster_position", "mean_acceleration")


class SingleClassError(ValueError):
    """Raised when the training data does not contain both classes."""


class _ForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> FittedForest:
        return FittedForest(java_model)


@dataclass(frozen=True, order=True)
class ForestSettings:
    """Random forest hyperparameters, ordered by number of trees first, then by depth."""

    num_trees: int = 200
    max_depth: int = 10
    max_bins: int = 128
    min_child_rows: int = 50
    feature_subset: str = "sqrt"
    seed: int = SEED


DEFAULT_FOREST = ForestSettings()


def settings_grid(**choices: Sequence) -> list[ForestSettings]:
    """Build a grid of all combinations of the given values, for example ``max_depth=[5, 10]``."""
    combinations = itertools.product(*choices.values())
    return [ForestSettings(**dict(zip(choices, values))) for values in combinations]


@dataclass(frozen=True)
class RecipientModel:
    """A fitted forest and its feature encoding.

    If ``trees`` holds the trees as arrays, rows are scored in vectorized batches, which gives the
    same scores as MLlib several times faster.
    """

    encoding: FeatureEncoding
    forest: RandomForestClassificationModel
    trees: list[np.ndarray] | None = field(default=None, compare=False, repr=False)

    @property
    def settings(self) -> ForestSettings:
        """The hyperparameters, as read from the fitted forest."""
        return ForestSettings(
            num_trees=self.forest.getNumTrees,
            max_depth=self.forest.getMaxDepth(),
            max_bins=self.forest.getMaxBins(),
            min_child_rows=self.forest.getMinInstancesPerNode(),
            feature_subset=self.forest.getFeatureSubsetStrategy(),
            seed=self.forest.getSeed(),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``raw_score``, ``probability`` and ``prediction``. Only feature columns are read.

        The raw score is the weighted fraction of positives in the row's leaf, summed over all
        trees. The probability is the mean of those fractions, and the prediction is 1.0 above 0.5.
        """
        if self.trees is None:
            predictions_df = self.forest.transform(self._with_vector(df))
            raw_score, probability = map(
                class_probability, ("rawPrediction", "probability")
            )
        else:
            votes_col = votes(df.sparkSession, self.trees, self.encoding.rounded_array)
            predictions_df = self.encoding.with_indexes(df).withColumn(
                "_votes", votes_col
            )
            raw_score = col("_votes.positive")
            probability = raw_score / (col("_votes.negative") + raw_score)
        scored_df = predictions_df.select(
            *df.columns, raw_score.alias("raw_score"), probability.alias("probability")
        )
        return scored_df.withColumn("prediction", predict_class(col("probability")))

    def with_leaves(self, df: DataFrame) -> DataFrame:
        """Add ``leaves``: the row's leaf index in each tree, numbered from left to right."""
        leaves_df = self.forest.transform(
            self._with_vector(df), {self.forest.leafCol: "leaves"}
        )
        leaves = vector_to_array("leaves").cast("array<int>")
        return leaves_df.select(*df.columns, leaves.alias("leaves"))

    def importances(self) -> dict[str, float]:
        """Return each feature's Gini importance, summed over one-hot slots for categoricals."""
        scores = self.forest.featureImportances.toArray()
        return {
            name: float(scores[slots].sum())
            for name, slots in self.encoding.slots.items()
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest and encoding to ``path``, which must not already contain a model."""
        self.forest.write().session(spark).save(f"{path}/forest")
        self.encoding.save(spark, f"{path}/encoding")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RecipientModel:
        """Load a model written by :meth:`save`."""
        encoding = FeatureEncoding.load(spark, f"{path}/encoding")
        forest = load_forest(spark, f"{path}/forest")
        trees = read_trees(spark, f"{path}/forest") if encoding.is_dense else None
        return cls(encoding, forest, trees)

    def _with_vector(self, df: DataFrame) -> DataFrame:
        indexed_df = self.encoding.with_indexes(df)
        return self.encoding.with_vector(
            indexed_df.sortWithinPartitions(*_SIMILARITY_ORDER)
        )


class TrainingSet:
    """Complete labelled examples, counted and encoded once for reuse across fits.

    The examples are read several times, so they should already be materialized. The fitted forest
    does not depend on their order or partitioning. Small datasets and sparse vectors are trained
    with MLlib; the rest use :mod:`snapsight.models.growing`, which implements the same algorithm.

    Raises:
        SingleClassError: If a class is missing.
    """

    def __init__(self, examples: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES):
        self.classes = ClassCounts.of(examples)
        if not self.classes.has_both:
            raise SingleClassError(
                f"Training needs both classes, but found {self.classes}."
            )
        self.encoding = FeatureEncoding.learn(examples, numeric)
        indexed_df = self.encoding.with_indexes(examples)
        num_rows = self.classes.total
        self._is_blockwise = (
            num_rows >= BLOCKWISE_ROW_THRESHOLD and self.encoding.is_dense
        )
        num_blocks = math.ceil(num_rows / BLOCK_ROWS) if self._is_blockwise else None
        partitioned_df = repartition_deterministically(
            indexed_df, num_rows, TRACK_KEY, _SIMILARITY_ORDER, num_blocks
        )
        label = col("label").alias("label", metadata=_TWO_CLASSES)
        if self._is_blockwise:
            encoded_df = partitioned_df.select(
                self.encoding.rounded_array.alias("slots"), "label"
            )
        else:
            encoded_df = self.encoding.with_vector(partitioned_df).select(
                "features", label
            )
        self._vectors = materialize(encoded_df)
        self._binned: dict[int, BinnedRows] = {}
        self._binning = threading.Lock()

    def fit(
        self,
        settings: ForestSettings = DEFAULT_FOREST,
        weights: ClassWeights | None = None,
    ) -> RecipientModel:
        """Fit a forest with bagging and Gini impurity. Class weights are balanced by default."""
        weights = weights or self.classes.balanced_weights()
        classifier = _ForestClassifier(
            weightCol="class_weight",
            numTrees=settings.num_trees,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            minInstancesPerNode=settings.min_child_rows,
            featureSubsetStrategy=settings.feature_subset,
            seed=settings.seed,
            cacheNodeIds=True,
        )
        if not self._is_blockwise:
            forest = classifier.fit(
                self._vectors.withColumn("class_weight", weights.of_label())
            )
            return RecipientModel(self.encoding, forest)
        params = asdict(settings)
        trees = self._in_bins(params.pop("max_bins")).grow(weights, **params)
        forest = to_mllib(
            self._vectors.sparkSession, trees, self.encoding.width, classifier
        )
        return RecipientModel(self.encoding, forest, trees)

    def _in_bins(self, max_bins: int) -> BinnedRows:
        with self._binning:
            if max_bins not in self._binned:
                self._binned[max_bins] = BinnedRows(self._vectors, max_bins)
            return self._binned[max_bins]
