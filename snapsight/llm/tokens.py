"""Batch tokenization of texts using a tokenizer file from the ``tokenizers`` library."""

import string
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from snapsight.llm.arrays import slices_by_bytes, offsets

ID_TYPE = np.dtype("<u4")

# The tokenizer needs about a hundred bytes of memory per byte of text.
_BYTES_PER_CALL = 1 << 17
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = f"^(?P<letters>[{_LETTERS}]+)(?P<marks>[[:punct:]]*)$"
_PROBE_TEXT = " \t".join(
    [f"{letter}ab{letter}\n" for letter in _LETTERS]
    + [f"The end{mark} {mark}x it{mark}s 12{mark}" for mark in string.punctuation]
)


class TextEncoder:
    """Encodes texts as little-endian uint32 token ids, without special tokens.

    Some tokenizers discard whitespace and case and add end-of-word markers, so a word's ids do
    not depend on its context. For these, each distinct word in a batch is encoded only once,
    which is many times faster. A probe text determines whether this fast path applies.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = self._letter_spelling()
        probe = pa.array([_PROBE_TEXT])
        self.by_word = bool(self._spelling) and [*self._by_word(probe)] == [
            *self._whole(probe)
        ]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token ids of each text. A null text yields empty bytes."""
        texts = texts.fill_null("")
        return self._by_word(texts) if self.by_word else self._whole(texts)

    def _whole(self, texts: pa.Array) -> Iterator[bytes]:
        for text in texts:
            ids = self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            yield np.array(ids, ID_TYPE).tobytes()

    def _by_word(self, texts: pa.Array) -> Iterator[bytes]:
        words = pc.ascii_split_whitespace(texts)
        list_offsets = words.offsets
        dict_encoded = words.flatten().dictionary_encode()
        word_ids = self._word_ids(dict_encoded.dictionary)
        words = pa.ListArray.from_arrays(list_offsets, dict_encoded.indices)
        for span in slices_by_bytes(texts, _BYTES_PER_CALL):
            chunk = words[span]
            list_offsets = offsets(chunk.value_lengths()).astype(np.int32)
            ids = pa.ListArray.from_arrays(list_offsets, word_ids.take(chunk.flatten()))
            yield from pc.binary_join(ids, b"").to_pylist()

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Encode each word, passing alphabetic words directly to the tokenizer model.

        Trailing punctuation and all other words go through the full tokenizer pipeline.
        """
        matches = pc.extract_regex(words, _PLAIN_WORD)
        letters = pc.ascii_lower(pc.struct_field(matches, "letters").fill_null(""))
        letters = letters.dictionary_encode()
        remainder = pc.coalesce(
            pc.struct_field(matches, "marks"), words
        ).dictionary_encode()
        spans = slices_by_bytes(letters.dictionary, _BYTES_PER_CALL)
        prefix_ids = pa.concat_arrays(
            [self._merged(letters.dictionary[span]) for span in spans]
        )
        remainder_ids = pa.array(self._whole(remainder.dictionary), pa.binary())
        return pc.binary_join_element_wise(
            prefix_ids.take(letters.indices), remainder_ids.take(remainder.indices), b""
        )

    def _merged(self, words: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        normalized = (
            w if w.isascii() else w.translate(self._spelling) for w in words.to_pylist()
        )
        return _as_binary(
            [[token.id for token in tokenize(word)] for word in normalized]
        )

    def _letter_spelling(self) -> dict[int, str]:
        """Build a translation table from each letter to its normalised, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return {}
        splits = (
            pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(c))
            for c in _LETTERS
        )
        return {
            ord(c): "".join(part for part, _ in parts)
            for c, parts in zip(_LETTERS, splits)
        }


def _as_binary(id_lists: list[Iterable[int]]) -> pa.Array:
    byte_offsets = offsets(list(map(len, id_lists))).astype(np.int32) * ID_TYPE.itemsize
    ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)
