import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from snapsight.llm import jobs
from snapsight.llm.mixing import MixTarget, mix_sources
from snapsight.llm.words import word_count
from tests.helpers import assert_same_rows, values
from tests.llm.helpers import EDGE_CASE_TEXTS, table, words_of

SIZES = np.array([100.0, 1000.0, 50_000.0])
SOURCES = np.array([1.0, 2.0, 1.0])


def weights_for(target):
    raw_weights = np.repeat(SIZES, SOURCES.astype(int)) ** target.exponent(
        SIZES, SOURCES
    )
    return raw_weights / raw_weights.sum()


def test_exponent_achieves_target_entropy():
    weights = weights_for(MixTarget(entropy=0.8, max_epochs=1000))
    assert -weights @ np.log(weights) == pytest.approx(0.8 * np.log(4))


def test_max_epochs_caps_upsampling():
    assert weights_for(MixTarget(entropy=0.8, max_epochs=4))[
        0
    ] * 52_100 == pytest.approx(400)


def test_weights_are_unchanged_when_entropy_target_is_already_met():
    assert MixTarget(entropy=0.01).exponent(SIZES, SOURCES) == 1


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixTarget(max_epochs=1, budget=2)


def test_sampling_fills_budgets_by_epoch_regardless_of_partitioning(
    spark, like_large_data
):
    rng = random.Random(0)
    sources = ["hot"] * 900 + ["small"] * 80 + [None] * 150
    rows = [
        (doc_id, source, rng.randrange(1, 100)) for doc_id, source in enumerate(sources)
    ]
    docs = table(spark, rows, "doc_id long, source string, tokens long")
    target = MixTarget(entropy=0.95, max_epochs=5)
    mixed = mix_sources(docs, col("tokens"), target, block_docs=16).toArrow()
    assert_same_rows(
        mix_sources(docs.coalesce(1), col("tokens"), target, block_docs=16), mixed
    )

    samples = mixed.sort_by("position").to_pylist()
    total_tokens = sum(row[2] for row in rows)
    weights = np.array(list({s["source"]: s["weight"] for s in samples}.values()))
    assert -weights @ np.log(weights) == pytest.approx(0.95 * np.log(3))
    for source in set(sources):
        source_samples = [s for s in samples if s["source"] == source]
        budget, end_offsets = source_samples[0]["budget_tokens"], np.cumsum(
            [s["n_tokens"] for s in source_samples]
        )
        assert budget == round(source_samples[0]["weight"] * total_tokens)
        assert end_offsets[-2] < budget <= end_offsets[-1]
        assert [s["position"] * budget for s in source_samples] == pytest.approx(
            [0, *end_offsets[:-1]]
        )
        samples_per_doc = Counter(s["doc_id"] for s in source_samples)
        counts = [samples_per_doc[row[0]] for row in rows if row[1] == source]
        assert max(counts) - min(counts) == 1
        assert [s["doc_id"] for s in source_samples[:40]] != sorted(
            s["doc_id"] for s in source_samples[:40]
        )


def test_handles_edge_case_rows(spark):
    rows = [(doc_id, "a", text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "a", "no id")
    ]
    schema = "doc_id long, source string, text string"
    docs = table(spark, [*rows, rows[4], (99, "mute", "")], schema)
    samples = values(
        mix_sources(docs, word_count("text")), "doc_id", "n_tokens", "epoch"
    )
    assert Counter(samples) == Counter(
        (doc_id, len(words_of(text)), 0) for doc_id, _, text in rows
    )
    assert mix_sources(docs.limit(0), word_count("text")).count() == 0


def test_job_total_budget_matches_corpus_word_count(spark, small_dir):
    texts = values(jobs.read_table(spark, small_dir, "documents"), "text")
    budgets = values(jobs.temperature_mix(spark, small_dir), "source", "budget_tokens")
    total_words = sum(len(words_of(text)) for (text,) in texts)
    assert sum(dict(budgets).values()) == pytest.approx(
        total_words, abs=len(set(budgets))
    )
