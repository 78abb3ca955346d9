import hashlib

from pyspark.sql import functions as F

from snapsight.llm import jobs, jobs_sql
from snapsight.llm.__main__ import main
from snapsight.llm.exact_dedup import DigestIndex, deduplicate
from tests.helpers import assert_same_rows, physical_plan, values
from tests.llm.helpers import EDGE_CASE_TEXTS, query_documents, table

DECISION_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def test_cli_job_matches_reference_sql(spark, small_dir, tmp_path):
    main(["exact_duplicates", small_dir, f"{tmp_path}/out"])
    docs = jobs.read_table(spark, small_dir, "documents")
    expected = query_documents(jobs_sql.EXACT_DUPLICATES, docs)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_handles_edge_case_texts_and_hot_key(spark, tmp_path):
    docs = table(
        spark, enumerate([*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + "!", *["Hot"] * 300])
    )
    actual = deduplicate(docs, DigestIndex(spark, str(tmp_path)), instalments=3)
    assert_same_rows(actual, query_documents(jobs_sql.EXACT_DUPLICATES, docs))
    assert values(actual.filter("doc_id IN (0, 3, 5)"), "keep_id") == [(1,), (4,), (5,)]
    assert (
        actual.filter("doc_id = 0").first().text_sha256
        == hashlib.sha256(b"").hexdigest()
    )


def test_keeps_one_row_per_group_and_prefers_non_null_ids(spark, tmp_path):
    docs = table(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b")])
    actual = deduplicate(docs, DigestIndex(spark, str(tmp_path)), instalments=2)
    assert values(actual, *DECISION_COLUMNS) == [
        (None, None, 1, True),
        (None, 1, 3, False),
        (1, 1, 3, False),
        (1, 1, 3, True),
    ]


def test_reopened_index_drops_known_texts_and_is_not_shuffled(spark, tmp_path):
    index_dir = str(tmp_path / "it's here")
    deduplicate(
        table(spark, [(1, "old"), (2, "OLD")]), DigestIndex(spark, index_dir, buckets=5)
    )

    index = DigestIndex(spark, index_dir, buckets=3)
    next_batch = table(spark, [(8, "Old"), (9, "new")])
    for _ in range(2):
        assert values(deduplicate(next_batch, index), *DECISION_COLUMNS) == [
            (8, 2, 1, False),
            (9, 9, 1, True),
        ]
    assert values(index.entries(), "keep_id") == [(2,), (9,)]

    plan = physical_plan(
        index.unseen(spark.range(9).select(F.hex("id").alias("text_sha256")))
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_empty_table(spark):
    assert jobs.find_exact_duplicates(table(spark, [])).count() == 0
