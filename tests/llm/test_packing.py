import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from snapsight.llm import jobs
from snapsight.llm.packing import (
    tokenize_into_pieces,
    karmarkar_karp_partition,
    pack_windows,
    pack_pieces,
    build_padded_sequences,
)
from snapsight.llm.tokens import TextEncoder
from tests.helpers import values
from tests.llm.helpers import EDGE_CASE_TEXTS, table

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aAsÉßÿΣİ'.,!7 \n\x1c\x85\u00a0\u0301漢", "'ll", "it's", "<|endoftext|>", "word"]
)


def tokenizer_file(name: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_token_bytes(
    tokenizer: Tokenizer, text: str | None, *suffix_ids: int
) -> bytes:
    token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*token_ids, *suffix_ids], "<u4").tobytes()


@pytest.fixture(
    scope="module", params=[("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def encoders(request):
    name, by_word = request.param
    encoder = TextEncoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    assert encoder.by_word == by_word
    return encoder, Tokenizer.from_file(tokenizer_file(name))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(EDGE_CASE_FRAGMENTS).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    actual = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert list(actual) == [encode_token_bytes(tokenizer, text) for text in texts]


def test_karmarkar_karp_matches_known_partitions():
    assert [load for load, _ in karmarkar_karp_partition([8, 7, 6, 5, 4], 2)] == [
        14,
        16,
    ]
    assert [load for load, _ in karmarkar_karp_partition([8, 7, 6, 5, 4], 3)] == [
        8,
        11,
        11,
    ]


def test_adds_window_when_capacity_is_exceeded():
    assert len(pack_windows([8, 7, 6, 5, 4], capacity=16)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], capacity=15)) == 3
    with pytest.raises(ValueError, match="capacity"):
        pack_windows([16], capacity=15)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 32), max_size=80))
def test_packs_each_item_once_within_capacity(lengths):
    windows = pack_windows(lengths, capacity=32)
    assert sorted(i for window in windows for i in window) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in window) <= 32 for window in windows)


def test_packing_round_trip_with_edge_case_documents(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), *[(50, "again")] * 40]
    pieces = tokenize_into_pieces(
        table(spark, rows), tokenizer_file(), capacity=512, end_id=2
    )
    packed = pack_pieces(pieces, capacity=512, shard_pieces=100)
    sequences = dict(
        values(
            build_padded_sequences(packed, capacity=512, pad_id=0), "sequence_id", "ids"
        )
    )

    restored = defaultdict(bytes)
    for doc_id, _, length, sequence_id, offset in values(
        packed, "doc_id", "start", "length", "sequence_id", "offset"
    ):
        restored[doc_id] += sequences[sequence_id][4 * offset : 4 * (offset + length)]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = {
        doc_id: encode_token_bytes(tokenizer, text, 2) * rows.count((doc_id, text))
        for doc_id, text in rows
    }
    assert restored == expected


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(0, 0, 2, b"aaaabbbb"), (1, 2, 1, b"cccc"), (1, 0, 2, b"aaaabbbb")]
    packed = table(spark, rows, "sequence_id long, at long, length long, ids binary")
    padded = build_padded_sequences(
        packed.withColumn("offset", packed.at), capacity=5, pad_id=7
    )
    assert values(padded) == [
        (0, 2, [0], b"aaaabbbb"),
        (1, 3, [0, 2], b"aaaabbbbcccc\7\0\0\0\7\0\0\0"),
    ]


def test_empty_table(spark):
    assert jobs.build_packing_plan(table(spark, [])).count() == 0


def test_job_packs_every_token_once_with_low_padding_overhead(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    docs = values(jobs.read_table(spark, small_dir, "documents"), "doc_id", "text")
    encoded_docs = {
        doc_id: encode_token_bytes(tokenizer, text, 2) for doc_id, text in docs
    }
    pieces = jobs.packed_pieces(spark, small_dir).collect()

    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == doc_lengths[piece.doc_id]
        assert 4 * piece.doc_tokens == len(encoded_docs[piece.doc_id])
        doc_lengths[piece.doc_id] += piece.length
        token_bytes = encoded_docs[piece.doc_id][
            4 * piece.start : 4 * doc_lengths[piece.doc_id]
        ]
        assert piece.ids_crc32 == zlib.crc32(token_bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in encoded_docs.items()
    }
    assert max(sequence_lengths.values()) <= 4096
    assert sum(sequence_lengths.values()) > 0.98 * 4096 * len(sequence_lengths)
