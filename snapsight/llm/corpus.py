"""A tokenized corpus stored as dictionary-encoded blocks, the input format for language models."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from snapsight.llm.arrays import (
    slices_by_bytes,
    to_list_array,
    offsets,
    split_text_batches,
)
from snapsight.llm.parcels import BucketRouter, merge_payloads, serialize_entries
from snapsight.llm.shelves import BucketedTable
from snapsight.llm.words import RUN_BYTES, split_words

BLOCK_BYTES = 8 << 20

# End-of-document token. Also serves as the context of a document's first word.
_BOUNDARY = 0
_BLOCK_SCHEMA = (
    "bucket long, doc_id array<long>, held_out array<boolean>, train_tokens long, "
    "vocabulary long, words binary, tokens binary"
)


@dataclass(frozen=True)
class Corpus:
    """Blocks of whole documents, each with its own vocabulary and bucket.

    Attributes:
        blocks: One row per block, with its documents' ``doc_id`` and ``held_out`` and two
            serialized payloads. ``words`` holds the sorted hash (``key``) and training ``count``
            of each distinct token. ``tokens`` holds each token's index into ``words`` (``code``)
            and each document's ``length``.
        router: Routes entries to the blocks' buckets.
        train_tokens: The number of tokens in the documents that are not held out.
        vocabularies: The sum of the per-block vocabulary sizes.
    """

    blocks: BucketedTable
    router: BucketRouter
    train_tokens: int
    vocabularies: int


def encode_corpus(
    docs: DataFrame,
    held_out: Column | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Corpus:
    """Tokenize the documents once, without a shuffle, and write the blocks to shared storage.

    Each text is split into words with A-Z lowercased, followed by one end token. A null text
    yields only the end token. Every row is a document, including duplicate rows and null ids.

    Args:
        docs: The documents, with an integer id. Other columns are ignored.
        held_out: True for documents to exclude from training. Null is treated as false.
        id_col: The id column.
        text_col: The text column.
        block_bytes: Bytes of text per block. Bounds the memory use of all downstream steps.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        is_held_out.alias("held_out"),
        col(text_col).alias("text"),
    )
    num_partitions = max(texts.rdd.getNumPartitions(), 1)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, batch in enumerate(split_text_batches(batches, block_bytes)):
            yield _block(
                block_index * num_partitions + TaskContext.get().partitionId(), batch
            )

    blocks = BucketedTable(
        texts.coalesce(num_partitions).mapInArrow(encode_partition, _BLOCK_SCHEMA)
    )
    sum_aggs = F.sum("train_tokens"), F.sum("vocabulary")
    max_bucket, *totals = blocks.rows.agg(F.max("bucket"), *sum_aggs).fillna(0).first()
    return Corpus(blocks, BucketRouter(max_bucket + 1), *totals)


def read_tokens(block: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's token codes and document lengths.

    The block ends with an end token, so rolling the codes by one gives every token's context.
    """
    tokens = merge_payloads(block["tokens"])
    return tokens["code"], tokens["length"]


def _block(bucket: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    hash_chunks, length_chunks = [], []
    for row_slice in slices_by_bytes(batch["text"], RUN_BYTES):
        words = split_words(batch["text"][row_slice])
        hash_chunks.append(
            np.insert(words.hashes(), offsets(words.counts)[1:], _BOUNDARY)
        )
        length_chunks.append(words.counts + 1)
    doc_lengths = np.concatenate(length_chunks)
    encoded = pa.array(np.concatenate(hash_chunks)).dictionary_encode()
    keys, sorted_positions = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    codes = sorted_positions[encoded.indices.to_numpy()]
    train_codes = codes[
        np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False), doc_lengths)
    ]
    return pa.record_batch(
        {
            "bucket": [bucket],
            "doc_id": to_list_array(batch["doc_id"], [0]),
            "held_out": to_list_array(batch["held_out"], [0]),
            "train_tokens": [len(train_codes)],
            "vocabulary": [len(keys)],
            "words": [
                serialize_entries(
                    {
                        "key": keys,
                        "count": np.bincount(train_codes, minlength=len(keys)),
                    }
                )
            ],
            "tokens": [serialize_entries({"code": codes, "length": doc_lengths})],
        }
    )
