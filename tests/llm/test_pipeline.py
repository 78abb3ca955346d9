import pytest

import corpus_pipeline
from snapsight.llm import jobs, jobs_sql
from tests.helpers import values
from tests.llm.helpers import EDGE_CASE_TEXTS, query_documents, table, words_of

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, document int"
)


def test_each_stage_keeps_expected_subset_of_its_input(spark, small_dir, tmp_path):
    pieces = corpus_pipeline.run_pipeline(spark, small_dir, folder=str(tmp_path))
    raw_docs = jobs.read_table(spark, small_dir, "documents")
    stage_outputs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for before, after in zip([raw_docs, *stage_outputs], stage_outputs):
        assert after.dtypes == raw_docs.dtypes
        assert after.exceptAll(before).count() == 0 and after.count() < before.count()
    filtered, exact_deduped, near_deduped, mixed = (
        dict(values(docs, "doc_id", "text")) for docs in stage_outputs
    )

    labels = values(jobs.read_table(spark, small_dir, "labels"), "doc_id", "quality")
    assert sum((doc_id in filtered) == label for doc_id, label in labels) > 0.96 * len(
        labels
    )
    exact_duplicates = query_documents(
        jobs_sql.EXACT_DUPLICATES, stage_outputs[0]
    ).to_pylist()
    assert exact_deduped.keys() == {row["keep_id"] for row in exact_duplicates}
    near_duplicates = query_documents(
        jobs_sql.NEAR_DUPLICATES, stage_outputs[1]
    ).to_pylist()
    assert near_deduped.keys() == {row["component_id"] for row in near_duplicates}
    before, after = (
        sum(len(words_of(text)) for text in docs.values())
        for docs in (near_deduped, mixed)
    )
    assert 0.8 <= after / before < 0.88
    assert {doc_id for (doc_id,) in values(pieces, "doc_id")} == mixed.keys()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, tiny_dir, name, stage):
    rows = [
        (doc_id, text, None, "a" if doc_id % 2 else None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = table(spark, [*rows, rows[4], (None, "no id")], DOCUMENTS_SCHEMA)
    result = stage(spark, docs, tiny_dir)
    assert result.count() > 0
    if name != "packing":
        assert result.dtypes == docs.dtypes and result.exceptAll(docs).count() == 0
    if name == "exact_dedup":
        assert [doc_id for (doc_id,) in values(result, "doc_id")] == [
            1,
            2,
            4,
            5,
            6,
            7,
            8,
            9,
        ]
    assert stage(spark, docs.limit(0), tiny_dir).count() == 0
