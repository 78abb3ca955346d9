import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from snapsight.llm import jobs, jobs_sql
from snapsight.llm.corpus import encode_corpus
from snapsight.llm.parcels import merge_payloads
from snapsight.llm.pitman_yor import SamplerSettings, fit_pitman_yor
from snapsight.llm.restaurants import Prior
from tests.helpers import assert_same_rows, rows_by, values
from tests.llm.helpers import EDGE_CASE_TEXTS, query_documents, table, words_of

EXACT_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


class ChineseRestaurantSampler:
    """Reference Chinese restaurant process sampler that seats one customer at a time at explicit tables."""

    def __init__(self, prior, parent, rng):
        self.prior = prior
        self.parent = parent
        self.chance = rng
        self.tables = defaultdict(list)
        self.all_customers = 0
        self.all_tables = 0

    def weights(self, word):
        new_table_weight = self.prior.strength + self.prior.discount * self.all_tables
        base_prob = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(word)
        )
        return [size - self.prior.discount for size in self.tables[word]] + [
            new_table_weight * base_prob
        ]

    def probability(self, word):
        return sum(self.weights(word)) / (self.prior.strength + self.all_customers)

    def change(self, word, delta):
        """Add (delta=1) or remove (delta=-1) a customer for the given word."""
        sizes = [*self.tables[word], 0]
        weights = self.weights(word) if delta > 0 else sizes
        sizes[self.chance.choices(range(len(sizes)), weights)[0]] += delta
        table_delta = np.count_nonzero(sizes) - len(self.tables[word])
        self.tables[word] = [size for size in sizes if size]
        self.all_customers += delta
        self.all_tables += table_delta
        if table_delta and isinstance(self.parent, ChineseRestaurantSampler):
            self.parent.change(word, table_delta)


def bigrams(text):
    tokens = [*words_of(text), " "]
    return list(zip([" ", *tokens], tokens))


def reference_scores(train_texts, texts, settings):
    rng = random.Random(0)
    train_bigrams = [bigram for text in train_texts for bigram in bigrams(text)]
    root = ChineseRestaurantSampler(
        settings.root, 1 / (len({word for _, word in train_bigrams}) + 1), rng
    )
    context_samplers = defaultdict(
        lambda: ChineseRestaurantSampler(settings.context, root, rng)
    )
    mean_probs = Counter()
    for sweep in range(30):
        for context, word in train_bigrams:
            for delta in (-1, 1) if sweep else (1,):
                context_samplers[context].change(word, delta)
        for context, word in {
            bigram for text in texts for bigram in bigrams(text) if sweep >= 15
        }:
            mean_probs[context, word] += (
                context_samplers[context].probability(word) / 15
            )
    return [
        sum(math.log10(mean_probs[bigram]) for bigram in bigrams(text))
        for text in texts
    ]


def markov_text(rng):
    word_ids = [0]
    for _ in range(60):
        word_ids.append(
            word_ids[-1] + 1 if rng.random() < 0.3 else int(rng.paretovariate(0.7))
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.mark.parametrize(
    "customers, weight", [(3, 0.7), (40, 3.0), (129, 0.01), (700, 25.0)]
)
def test_sampled_table_counts_match_conditional_distribution(customers, weight):
    prior, probs = Prior(0.8, 1.0), np.array([1.0])
    for num_seated in range(1, customers):
        existing_table_weights = probs * (
            num_seated - prior.discount * np.arange(1, num_seated + 1)
        )
        probs = np.append(existing_table_weights, 0) + np.append(0, probs * weight)
        probs /= probs.sum()
    table_counts = np.arange(1, customers + 1)
    mean = probs @ table_counts
    std = math.sqrt(probs @ (table_counts - mean) ** 2)
    rng = np.random.default_rng(0)
    samples = prior.draw_tables(np.array(customers), np.full(20_000, weight), rng)
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(std, rel=0.05, abs=0.15)


def test_scores_match_reference_sampler(spark):
    rng = random.Random(3)
    settings = SamplerSettings(chains=16, sweeps=6)
    texts = [markov_text(rng) for _ in range(60)]
    corpus = encode_corpus(
        table(spark, enumerate(texts)), col("doc_id") >= 50, block_bytes=2000
    )
    model = fit_pitman_yor(corpus, settings)
    scores = [score for _, score in values(model.score(corpus), "doc_id", "score")]
    assert scores == pytest.approx(
        reference_scores(texts[:50], texts, settings), rel=0.02
    )

    word_stats, bigram_stats = (
        merge_payloads(store.rows.toArrow()["parcel"])
        for store in (model.words, model.pairs)
    )
    table_counts = word_stats["context_tables"].sum(axis=0)
    assert len(set(table_counts)) > 1
    np.testing.assert_array_equal(
        word_stats["root_customers"].sum(axis=0), table_counts
    )
    assert (
        bigram_stats["further_tables"] + settings.chains
    ).sum() == table_counts.sum()

    other_corpus = encode_corpus(table(spark, [(0, texts[-1])]))
    assert model.score(other_corpus).first().score == pytest.approx(scores[-1])


def test_handles_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, "one unseen word"), (None, "no id")]
    docs = table(spark, rows).withColumn("held_out", col("doc_id").eqNullSafe(20))
    model = fit_pitman_yor(
        encode_corpus(docs, col("doc_id") == 20), SamplerSettings(sweeps=1)
    )
    duplicated_scores = model.score(encode_corpus(docs.union(docs), col("held_out")))
    assert duplicated_scores.filter("score < 0 AND perplexity > 1").count() == 2 * len(
        rows
    )
    expected = query_documents(jobs_sql.UNIGRAM_SCORES, docs)
    assert_same_rows(duplicated_scores.select(*EXACT_COLUMNS).distinct(), expected)


@pytest.mark.parametrize("rows", [[], [(1, "never learnt")]])
def test_without_training_tokens(spark, rows):
    corpus = encode_corpus(table(spark, rows), lit(True))
    scores = fit_pitman_yor(corpus, SamplerSettings(sweeps=1)).score(corpus)
    assert values(scores) == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)] * len(rows)


def test_job_matches_reference_sql_and_beats_unigram_baseline_on_training_docs(
    spark, small_dir
):
    scores = jobs.language_model_scores(spark, small_dir)
    scores_by_id = rows_by(scores, "doc_id")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 7 == 2)
        for doc_id, row in scores_by_id.items()
    )

    docs = jobs.read_table(spark, small_dir, "documents")
    held_out = col("doc_id").isin(
        [doc_id for doc_id, row in scores_by_id.items() if row.held_out]
    )
    expected = query_documents(
        jobs_sql.UNIGRAM_SCORES, docs.withColumn("held_out", held_out)
    )
    actual = pa.Table.from_pylist([row.asDict() for row in scores_by_id.values()])
    assert_same_rows(actual.select(EXACT_COLUMNS), expected)
    assert all(
        row.score > row.base_score for row in scores_by_id.values() if not row.held_out
    )
