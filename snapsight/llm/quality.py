"""A text quality classifier using k-nearest neighbours in a latent semantic space.

A text's terms are its words, its word-shape unigrams and bigrams, and its repeated n-gram counts.
Shape and repetition features are language-independent, so they separate prose from junk even when
a text shares no vocabulary with the labelled examples.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from snapsight.llm.arrays import (
    slices_by_bytes,
    to_list_array,
    mix64,
    run_ids,
    run_positions,
)
from snapsight.llm.words import RUN_BYTES, WordSpans, ngram_hashes, split_words

# Number of feature-hashing slots per term type: words, shapes and shape bigrams.
_HASH_SLOTS = (512, 256, 256)
# N-gram sizes for which repetitions are counted.
_REPEAT_WIDTHS = (2, 4, 8)
_NUM_TERMS = sum(_HASH_SLOTS) + len(_REPEAT_WIDTHS)
# Number of texts compared with all labelled examples at a time.
_BLOCK_TEXTS = 128
# Cosine similarities within this rounding tolerance count as tied.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """Labelled texts as unit vectors in a latent space, and the projection into that space.

    Attributes:
        projection: Matrix of terms by latent dimensions, including the IDF weights.
        vectors: One row per labelled text.
        labels: The label of each text, from 0 to 1.
        neighbours: Number of nearest neighbours used for scoring.
    """

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return the mean label of each text's nearest neighbours, weighted by cosine similarity.

        All ties with the k-th neighbour are included. A text with no positive similarity, such
        as an empty one, gets the mean of all labels, or 0.5 if there are none.
        """
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        scores = np.full(len(texts), self.labels.mean())
        embeddings = _normalize_rows(term_frequencies(texts) @ self.projection)
        kth = max(len(self.labels) - self.neighbours, 0)
        for start in range(0, len(texts), _BLOCK_TEXTS):
            block = slice(start, start + _BLOCK_TEXTS)
            similarities = embeddings[block] @ self.vectors.T
            cutoff = np.maximum(
                np.partition(similarities, kth, axis=1)[:, [kth]] - _TIE_TOLERANCE,
                _TIE_TOLERANCE,
            )
            similarities *= similarities >= cutoff
            total = similarities.sum(axis=1)
            np.divide(
                similarities @ self.labels, total, out=scores[block], where=total > 0
            )
        return scores.clip(0, 1)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = 8192,
    dimensions: int = 48,
    neighbours: int = 9,
) -> QualityModel:
    """Fit the latent space to labelled documents by a truncated singular value decomposition.

    Labels that are null, outside 0 to 1, or without a document are ignored. Multiple labels for an
    id are averaged. If an id has multiple texts, the first in byte order is used.

    Args:
        docs: The documents.
        labels: Ids with a label: 1 for good, 0 for bad.
        id_col: The id column of both tables.
        text_col: The text column.
        label_col: The label column.
        max_examples: Maximum number of labelled documents, sampled by id hash. Bounds the data
            collected to the driver (4 kB each) and the model size (``8 * dimensions`` bytes each).
        dimensions: Number of latent dimensions.
        neighbours: Number of nearest neighbours used to score a text.
    """
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    label = col(label_col).cast("double")
    sampled_labels = (
        labels.select(col(id_col).alias("id"), label.alias("label"))
        .filter(col("label").between(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    labelled = texts.join(broadcast(sampled_labels), "id").groupBy("id", "label")
    labelled = labelled.agg(F.min("text").alias("text"))
    terms_udf = arrow_udf(_term_frequency_lists, "array<float>")
    examples = labelled.select(
        "id", "label", terms_udf("text").alias("terms")
    ).toArrow()
    columns = (batch["terms"] for batch in examples.to_batches(_BLOCK_TEXTS))
    blocks = [
        np.zeros((0, _NUM_TERMS)),
        *(c.flatten().to_numpy().reshape(-1, _NUM_TERMS) for c in columns),
    ]

    doc_freq = sum(np.count_nonzero(terms, axis=0) for terms in blocks)
    idf = 1 + np.log((1 + len(examples)) / (1 + doc_freq))
    tfidf_blocks = (_normalize_rows(terms * idf) for terms in blocks)
    _, eigenvectors = np.linalg.eigh(sum(terms.T @ terms for terms in tfidf_blocks))
    projection = (
        idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(examples))]
    )
    vectors = np.concatenate([_normalize_rows(terms @ projection) for terms in blocks])
    return QualityModel(projection, vectors, examples["label"].to_numpy(), neighbours)


def with_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_col: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Add a 0 to 1 ``score`` for each full text, and ``predicted``: 1 if ``score >= threshold``.

    The score depends only on the text and needs no shuffle. Null is treated as empty and gets the
    mean label. Every row is scored, including duplicates, and empty input gives empty output.
    Existing ``score`` or ``predicted`` columns are replaced.
    """
    scored = docs.withColumn("score", _score(docs, model, text_col))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix of ``sqrt(term count / word count)``."""
    words = split_words(texts)
    row_ids = run_ids(words.counts)
    hashes = words.hashes()
    has_prev = run_positions(words.counts) > 0
    shapes = _word_shapes(words) << 1 | has_prev & (hashes == np.roll(hashes, 1))
    prev_shapes = np.roll(shapes, 1) * has_prev

    blocks = []
    for slots, terms in zip(
        _HASH_SLOTS, (hashes, mix64(shapes), mix64(prev_shapes << 32 | shapes))
    ):
        flat_indices = row_ids * slots + (terms & np.uint64(slots - 1)).view(np.int64)
        blocks.append(
            np.bincount(flat_indices, minlength=len(texts) * slots).reshape(-1, slots)
        )
    blocks.extend(
        _count_repeated_ngrams(hashes, words.counts, width)[:, None]
        for width in _REPEAT_WIDTHS
    )
    return np.sqrt(np.hstack(blocks) / np.maximum(words.counts, 1)[:, None]).astype(
        np.float32
    )


def _score(docs: DataFrame, model: QualityModel, text_col: str) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(**broadcast_model.value)
        chunks = [
            local_model.votes(texts[span])
            for span in slices_by_bytes(texts, RUN_BYTES, _NUM_TERMS)
        ]
        return pa.array(np.concatenate(chunks))

    # Mark the UDF non-deterministic so that the optimiser doesn't re-evaluate it for each use.
    return score_texts.asNondeterministic()(text_col)


def _term_frequency_lists(texts: pa.Array) -> pa.Array:
    chunks = [
        term_frequencies(texts[span])
        for span in slices_by_bytes(texts, RUN_BYTES, _NUM_TERMS)
    ]
    return to_list_array(
        np.concatenate(chunks).ravel(), np.arange(len(texts)) * _NUM_TERMS
    )


def _word_shapes(words: WordSpans) -> np.ndarray:
    """Encode the character classes of each word's first and last bytes, and whether it is long."""
    char_class = np.full(256, ord("a"), np.int64)
    char_class[list(string.ascii_uppercase.encode())] = ord("A")
    char_class[list(string.digits.encode())] = ord("0")
    char_class[list(string.punctuation.encode())] = list(string.punctuation.encode())
    data = np.frombuffer(words.data, np.uint8)
    is_long = words.ends - words.starts > 4
    return (
        char_class[data[words.starts]] << 9
        | char_class[data[words.ends - 1]] << 1
        | is_long
    )


def _count_repeated_ngrams(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> np.ndarray:
    """Count the ``width``-word n-grams in each text that already occurred earlier in that text."""
    row_ids = run_ids(counts)
    within_text = row_ids[: max(len(row_ids) - width + 1, 0)] == row_ids[width - 1 :]
    hash_bits = np.uint64(64 - len(counts).bit_length())
    keys = row_ids.astype(np.uint64) << hash_bits | ngram_hashes(hashes, width) >> (
        64 - hash_bits
    )
    keys = np.sort(keys[: len(within_text)][within_text])
    repeat_row_ids = keys[1:][keys[1:] == keys[:-1]] >> hash_bits
    return np.bincount(repeat_row_ids.view(np.int64), minlength=len(counts))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
