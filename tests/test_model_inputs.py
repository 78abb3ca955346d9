import math

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import col, format_string, least, lit

from snapsight import Season
from snapsight.columns import CATEGORIES, NUMERIC_FEATURES, PLAY_KEY, TRACK_KEY
from snapsight.functions.splits import assign_fold, assign_split
from snapsight.models import encoding
from snapsight.models.balance import ClassCounts, ClassWeights, with_class_weight
from snapsight.models.encoding import FeatureEncoding
from snapsight.operators.examples import complete_examples, labeled_examples
from snapsight.plans import features, model_inputs
from snapsight.sources.literals import create_small_dataframe
from tests.helpers import assert_same_rows, values
from tests.samples import HANDCRAFTED_TABLES, make_season


@pytest.fixture(scope="module")
def examples(spark):
    return labeled_examples(make_season(spark, **HANDCRAFTED_TABLES))


def assert_share(count: int, total: int, expected_fraction: float):
    assert abs(count - expected_fraction * total) <= 2 * math.sqrt(total) + 1


@pytest.mark.parametrize("fetched", [7, 8])
def test_vocabulary_is_sorted_by_frequency_desc_then_name_asc(
    examples, monkeypatch, fetched
):
    monkeypatch.setattr(encoding, "FETCHED_VALUES", fetched)
    encoder = FeatureEncoding.learn(examples)
    expected = {
        "offense_formation": ["SHOTGUN", "I_FORM"],
        "receiver_alignment": ["2x2", "2x1"],
        "roster_position": ["WR", "RB", "TE", "QB"],
    }
    assert values(encoder.vocabulary, "column_name", "category_index", "category") == [
        (name, *entry)
        for name, categories in expected.items()
        for entry in enumerate(categories)
    ]
    assert encoder.width == 19 and encoder.slots["roster_position"] == range(15, 19)


def test_feature_vectors_match_mllib_pipeline(spark, small_dir):
    complete_df = complete_examples(Season.from_parquet(spark, small_dir))
    index_cols = [f"{c}_index" for c in CATEGORIES]
    ohe_cols = [f"{c}_block" for c in CATEGORIES]
    stages = [
        StringIndexer(
            inputCols=list(CATEGORIES), outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=ohe_cols),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, *ohe_cols], outputCol="features"),
    ]
    mllib_df = Pipeline(stages=stages).fit(complete_df).transform(complete_df)
    assert_same_rows(
        model_inputs.feature_vectors(spark, small_dir),
        mllib_df.select(
            *TRACK_KEY, vector_to_array("features").alias("features"), "label"
        ),
    )


def test_null_and_unseen_categories_encode_as_zeros(spark):
    df = spark.sql("SELECT * FROM VALUES (''), ('b'), ('new'), (NULL) AS rows (kind)")

    def fit_and_encode(*categories):
        train_df = create_small_dataframe(
            spark, [{"kind": c} for c in (*categories, None)], "kind string"
        )
        encoder = FeatureEncoding.learn(train_df, [], ["kind"])
        return values(encoder.with_indexes(df).select("kind", encoder.block("kind")))

    assert fit_and_encode("b", "b", "") == [
        (None, [0, 0]),
        ("", [0, 1]),
        ("b", [1, 0]),
        ("new", [0, 0]),
    ]
    assert [one_hot for _, one_hot in fit_and_encode()] == [[]] * 4


def test_null_numeric_feature_raises_unless_filled(examples):
    encoder = FeatureEncoding.learn(examples)
    with pytest.raises(PySparkException, match="Feature mean_direction is null"):
        encoder.with_indexes(examples).select(encoder.array).collect()
    assert (
        len(encoder.with_indexes(examples.fillna(0.0)).select(encoder.array).collect())
        == 8
    )


def test_large_vocabulary_round_trips_and_encodes_sparsely(
    spark, tmp_path, like_large_data
):
    category = format_string("%05d", least("id", lit(69_999)))
    df = spark.range(100_000).select(col("id").cast("double"), category.alias("kind"))
    FeatureEncoding.learn(df, ["id"], ["kind"]).save(spark, str(tmp_path))
    encoder = FeatureEncoding.load(spark, str(tmp_path))
    assert encoder.widths == {"kind": 70_000}

    indexed_df = encoder.with_indexes(df)
    assert indexed_df.filter("kind_index = (int(kind) + 1) % 70000").count() == 100_000
    (vector,) = (
        encoder.with_vector(indexed_df.filter("id = 66000")).select("features").first()
    )
    assert isinstance(vector, SparseVector) and vector == SparseVector(
        70_001, {0: 66e3, 66_002: 1}
    )


def test_balanced_weights_give_each_class_half_of_total_weight(examples):
    assert ClassCounts.of(examples).balanced_weights() == ClassWeights(8 / 6, 8 / 10)
    assert (
        str(ClassCounts(1, 3)) == "1 positive (25.00%) and 3 negative (75.00%) examples"
    )


def test_class_weight_is_one_half_for_single_class(examples):
    assert (
        values(with_class_weight(examples.filter("label = 1")), "class_weight")
        == [(0.5,)] * 3
    )


def test_row_split_assigns_80_percent_of_each_class_to_train(spark, large_dir):
    split_df = model_inputs.row_split(spark, large_dir)
    labeled_df = features.labeled_examples(spark, large_dir)
    assert_same_rows(split_df.drop("split"), labeled_df.select(*TRACK_KEY, "label"))
    sizes = {
        row[:2]: row[2] for row in split_df.groupBy("label", "split").count().collect()
    }
    for label in (0, 1):
        assert_share(
            sizes[label, "train"], sizes[label, "train"] + sizes[label, "test"], 0.8
        )


def test_play_split_assigns_each_play_to_one_split(spark, large_dir):
    plays = set(
        model_inputs.play_split(spark, large_dir).select(*PLAY_KEY, "split").collect()
    )
    assert len({play[:2] for play in plays}) == len(plays)
    assert_share(sum(play.split == "train" for play in plays), len(plays), 0.8)


def test_split_assignment_depends_only_on_key_seed_and_purpose(spark):
    df = spark.range(20_000)
    split = assign_split(["id"]).alias("side")
    subset_df = (
        spark.range(50_000).repartition(7).select("id", split).filter("id < 20000")
    )
    assert_same_rows(subset_df, df.select("id", split))

    train_df = df.filter(split == "train")
    for other_split in (
        assign_split(["id"], purpose="validation"),
        assign_split(["id"], seed=1),
    ):
        assert_share(
            train_df.filter(other_split == "train").count(), train_df.count(), 0.8
        )


def test_fold_sizes_are_approximately_equal(spark):
    sizes = dict(spark.range(9_000).groupBy(assign_fold(["id"], 3)).count().collect())
    assert set(sizes) == {1, 2, 3}
    for size in sizes.values():
        assert_share(size, 9_000, 1 / 3)
