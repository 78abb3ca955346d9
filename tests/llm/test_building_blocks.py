"""Tests for word hashing, payload serialization, bucket routing and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapsight.llm.components import connected_components
from snapsight.llm.parcels import (
    PAYLOAD_SCHEMA,
    BucketRouter,
    merge_payloads,
    serialize_entries,
    deserialize_entries,
)
from snapsight.llm.words import split_words
from tests.helpers import values
from tests.llm.helpers import EDGE_CASE_TEXTS, reference_components, table, words_of


def assert_word_hashes_match_words(texts):
    words = split_words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in words_of(text)]
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_hash_equality_matches_word_equality_for_edge_cases():
    assert_word_hashes_match_words(
        [*EDGE_CASE_TEXTS, "a a\0 a\0\0 12345678 123456789 12345678abcdefgh"]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAbÄä\0 \n\x0b\x1f", max_size=60), min_size=1))
def test_hash_equality_matches_word_equality_for_arbitrary_text(texts):
    assert_word_hashes_match_words(texts)


@pytest.mark.parametrize("length", [0, 1, 1000])
def test_entry_serialization_round_trip(length):
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 1 << 64, length, np.uint64)
    entries = {
        "hashes": hashes,
        "sorted": np.sort(hashes),
        "signed": rng.integers(-5, 5, length),
        "matrix": rng.integers(0, 70_000, (3, length)).T,
        "floats": rng.random((length, 2), np.float32),
    }
    for name, restored in deserialize_entries(serialize_entries(entries)).items():
        np.testing.assert_array_equal(restored, entries[name], strict=True)


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_routes_entries_to_correct_bucket_regardless_of_hop_count(spark, fan_out):
    router = BucketRouter(20, fan_out)

    def scatter_batches(batches):
        for batch in batches:
            numbers = batch["id"].to_numpy()
            payloads = router.scatter(numbers % 20, {"number": numbers})
            assert payloads.num_rows <= fan_out
            yield payloads

    def sum_bucket(key, payloads):
        total = merge_payloads(payloads["parcel"])["number"].sum()
        return pa.table({"bucket": [key[0].as_py()], "total": [total]})

    payloads = router.deliver(
        spark.range(1000, numPartitions=5).mapInArrow(scatter_batches, PAYLOAD_SCHEMA)
    )
    totals = payloads.groupBy("bucket").applyInArrow(
        sum_bucket, "bucket long, total long"
    )
    assert values(totals) == [
        (bucket, sum(range(bucket, 1000, 20))) for bucket in range(20)
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 999)),
        *((rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)),
    ]
    actual = connected_components(
        table(spark, [*edges, (7, None)], "left long, right long")
    )
    roots = reference_components({node for edge in edges for node in edge}, edges)
    assert values(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
