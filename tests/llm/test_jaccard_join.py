import random
from collections import Counter
from itertools import chain, combinations

import pytest

from snapsight.llm import jaccard_join, jobs, jobs_sql, shingles
from snapsight.llm.jaccard_join import JaccardJoin
from snapsight.llm.parcels import BucketRouter
from tests.helpers import assert_same_rows, values
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    reference_components,
    random_text,
    query_documents,
    table,
    words_of,
)


def shingle_sets(rows, width):
    sets = {}
    for doc_id, text in rows:
        words = words_of(text)
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        sets.setdefault(doc_id, set()).update(
            tuple(words[start : start + width]) for start in starts
        )
    sets.pop(None, None)
    return sets


def brute_force_similar_pairs(sets, threshold_percent):
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2))
    return [
        (a, b)
        for a, b, overlap in pairs
        if overlap and 100 * overlap >= threshold_percent * len(sets[a] | sets[b])
    ]


@pytest.fixture(scope="module")
def rows():
    """Generate near-duplicate clusters by successive random edits, so many pairs are near the threshold."""
    rng = random.Random(1)
    passage = random_text(random.Random(2), 60)
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " more", *["same old text"] * 20]
    for _ in range(6):
        cluster = [random_text(rng, rng.randrange(20, 120)).split()]
        for _ in range(25):
            words = list(rng.choice(cluster))
            for _ in range(rng.randrange(4)):
                start = rng.randrange(len(words))
                words[start : start + rng.randrange(3)] = random_text(
                    rng, rng.randrange(3)
                ).split()
            cluster.append(words)
        texts += map(" ".join, cluster)
    texts += (f"{random_text(rng, rng.randrange(25))} {passage}" for _ in range(40))
    rng.shuffle(texts)
    duplicate_id_rows = [(900, passage), (900, passage), (900, "and another text")]
    return [*enumerate(texts, -50), *duplicate_id_rows, (None, passage)]


@pytest.mark.parametrize(
    ("width", "percent", "hot_frequency", "tile_shingles"),
    [(5, 75, 10_000, 100_000), (3, 85, 6, 400)],
)
def test_pairs_and_components_match_brute_force(
    spark, rows, monkeypatch, width, percent, hot_frequency, tile_shingles
):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", tile_shingles)
    docs = table(spark, rows)
    join = JaccardJoin(docs, width=width, percent=percent, hot_frequency=hot_frequency)
    sets = shingle_sets(rows, width)
    edges = brute_force_similar_pairs(sets, percent)
    roots = reference_components(sets, edges)
    assert values(join.components()) == [
        (doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sorted(sets)
    ]

    canonical_ids = {
        a: min(b for b in sets if b == a or sets[a] and sets[a] == sets[b])
        for a in sets
    }
    assert dict(values(join.copies(), "doc_id", "original_id")) == canonical_ids
    canonical_pairs = [
        (a, b) for a, b in edges if canonical_ids[a] == a and canonical_ids[b] == b
    ]
    assert values(join.pairs(), "left_id", "right_id") == canonical_pairs


def test_link_counts_match_brute_force_with_multi_hop_routing(spark, rows, monkeypatch):
    monkeypatch.setattr(
        shingles, "router_for", lambda *_: BucketRouter(buckets=11, fan_out=3)
    )
    sets = shingle_sets(rows, 5)
    degrees = Counter(chain.from_iterable(brute_force_similar_pairs(sets, 75)))
    actual = JaccardJoin(table(spark, rows)).link_counts()
    assert values(actual) == [(doc_id, degrees[doc_id]) for doc_id in sorted(sets)]


def test_similarity_threshold_is_inclusive(spark):
    docs = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "s t u v w x"),
        (4, "s t u v w x y"),
    ]
    assert values(JaccardJoin(table(spark, docs)).pairs()) == [(1, 2, 0.75)]


@pytest.mark.parametrize("docs", [[], [(1, None), (2, " ")]])
def test_tables_without_words(spark, docs):
    actual = JaccardJoin(table(spark, docs)).components()
    assert values(actual) == [(doc_id, 0, doc_id) for doc_id, _ in docs]


def test_job_matches_reference_sql(spark, small_dir):
    docs = jobs.read_table(spark, small_dir, "documents")
    expected = query_documents(jobs_sql.NEAR_DUPLICATES, docs)
    assert_same_rows(jobs.near_duplicates(spark, small_dir), expected)
