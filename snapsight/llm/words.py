"""Vectorised word splitting and hashing for batches of texts, with no Python object per word.

Words are delimited by ASCII whitespace. A null text has no words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from snapsight.llm.arrays import (
    GOLDEN_GAMMA,
    slices_by_bytes,
    mix64,
    offsets,
    run_positions,
)

# Process texts in chunks of about this size to keep the arrays in the CPU cache.
RUN_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class WordSpans:
    """The byte range of each word in ``data``, and the word count of each text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, ignoring ASCII case."""
        uint64_view = np.ndarray(
            len(self.data) - 7, "<u8", self.data.lower(), strides=1
        )

        def hash_chunk(start: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunk = uint64_view[start] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            return mix64(chunk + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA)

        lengths = self.ends - self.starts
        hashes = hash_chunk(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_counts)
        offset = 8 * (run_positions(tail_counts) + 1)
        tail_hashes = hash_chunk(
            self.starts[word_idx] + offset, lengths[word_idx] - offset
        )
        hashes[long_idx] = mix64(
            hashes[long_idx] + np.add.reduceat(tail_hashes, offsets(tail_counts)[:-1])
        )
        return hashes


def split_words(texts: pa.Array) -> WordSpans:
    """Split the texts on ASCII whitespace and return the word spans."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8])
    byte_values = np.frombuffer(data, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        byte_values - np.uint8(0x09) <= 0x0D - 0x09
    )
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    text_starts = offsets([len(text) + 1 for text in encoded])
    return WordSpans(data, starts, ends, np.diff(np.searchsorted(starts, text_starts)))


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the word n-gram starting at each position, zero-padding past the end."""
    combined = word_hashes.copy()
    for offset in range(1, ngram_size):
        combined *= GOLDEN_GAMMA
        combined[:-offset] += word_hashes[offset:]
    return mix64(combined)


def word_count(text: Column | str) -> Column:
    """Return the number of words in the text."""

    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        counts = [
            split_words(texts[span]).counts
            for span in slices_by_bytes(texts, RUN_BYTES)
        ]
        return pa.array(np.concatenate(counts))

    return count_words(text)
