"""Tests for vectorized forest scoring on synthetic examples."""

from snapsight.models.forest import RecipientModel, TrainingSet
from tests import test_models
from tests.helpers import physical_plan, values

examples = test_models.examples


def test_vectorized_scoring_matches_mllib_without_sorting(spark, examples, tmp_path):
    fitted = TrainingSet(examples).fit(test_models.SMALL_FOREST_SETTINGS)
    fitted.save(spark, str(tmp_path))
    loaded = RecipientModel.load(spark, str(tmp_path))
    columns = "id", "raw_score", "probability", "prediction"
    assert values(loaded.score(examples), *columns) == values(
        fitted.score(examples), *columns
    )
    assert loaded.score(examples.filter("id < 0")).collect() == []
    plan = physical_plan(loaded.score(examples))
    assert plan.count("ArrowEvalPython") == 1 and "Sort" not in plan


def test_loaded_forest_creates_tree_wrappers_lazily(spark, examples, tmp_path):
    fitted = TrainingSet(examples).fit(test_models.SMALL_FOREST_SETTINGS)
    fitted.save(spark, str(tmp_path))
    loaded = RecipientModel.load(spark, str(tmp_path))
    assert "trees" not in vars(loaded.forest)
    assert loaded.settings == fitted.settings
    assert len(loaded.forest.trees) == test_models.SMALL_FOREST_SETTINGS.num_trees
