"""Exact deduplication against a persistent index of previously ingested texts."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from snapsight.operators.joins import salted_join
from snapsight.sources.bucketed import BucketedFolder, get_or_init_bucket_count
from snapsight.workspace import materialize

DIGEST_COL = "text_sha256"


def text_digest(text: Column | str) -> Column:
    """Return the hex SHA-256 of the UTF-8 text with A-Z lowercased. Null is treated as empty."""

    @arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        digests = (
            hashlib.sha256((text.as_py() or b"").lower()).hexdigest()
            for text in encoded
        )
        return pa.array(digests, pa.string())

    return digest(text)


class DigestIndex:
    """A persistent index from each ingested text's digest to the id of the retained document.

    It is bucketed and sorted by digest, so a join shuffles the new digests and never the index.

    Args:
        spark: The Spark session.
        path: The index directory. Concurrent writers are not supported.
        buckets: Bucket count for a new index; defaults to the session's shuffle partitions. An
            existing index keeps its original bucket count.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        schema = f"{DIGEST_COL} string, keep_id long"
        buckets = get_or_init_bucket_count(spark, path, buckets)
        self._folder = BucketedFolder(spark, path, schema, [DIGEST_COL], buckets)

    def entries(self) -> DataFrame:
        """Return the ``text_sha256`` and ``keep_id`` of every indexed text."""
        return self._folder.read()

    def unseen(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates whose digest is not in the index, using a sort-merge anti-join."""
        repartitioned = candidates.repartition(self._folder.buckets, DIGEST_COL)
        return repartitioned.join(
            self.entries().select(DIGEST_COL).hint("merge"), DIGEST_COL, "left_anti"
        )

    def admit(self, candidates: DataFrame) -> None:
        """Idempotently append candidates that are not yet indexed. Digests must be distinct."""
        self._folder.append(self.unseen(candidates.select(DIGEST_COL, "keep_id")))


def deduplicate(
    docs: DataFrame,
    index: DigestIndex,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    instalments: int = 1,
) -> DataFrame:
    """Flag which of the new ``docs`` to keep, and add their digests to the index.

    Texts are duplicates if they are identical after lowercasing A-Z; null equals empty. An indexed
    text keeps its existing ``keep_id``. Otherwise the largest id is kept, with null ids sorting
    lowest. If that row is repeated, exactly one copy is kept. Empty input gives an empty result
    and other columns are ignored.

    Args:
        docs: The new documents, with an integer id.
        index: The index of previously ingested texts.
        id_col: The id column.
        text_col: The text column.
        instalments: Number of id-range batches to append, so that a job that fails during a large
            backfill keeps its completed batches. Does not affect the result.

    Returns:
        One row per input row: ``doc_id``, ``keep_id``, ``group_size`` (rows in ``docs`` with the
        same text, including this one), ``kept`` and ``text_sha256``.
    """
    hashed_docs = materialize(
        docs.select(
            col(id_col).cast("long").alias("doc_id"),
            text_digest(text_col).alias(DIGEST_COL),
            monotonically_increasing_id().alias("row"),
        )
    )
    digest_groups = hashed_docs.groupBy(DIGEST_COL).agg(
        F.max(struct("doc_id", "row")).alias("best"), count("*").alias("group_size")
    )
    digest_groups = materialize(digest_groups)

    candidates = digest_groups.select(DIGEST_COL, col("best.doc_id").alias("keep_id"))
    for batch in _split_by_id_range(candidates, instalments):
        index.admit(batch)

    indexed_groups = digest_groups.join(index.entries().hint("merge"), DIGEST_COL)
    is_kept = (col("row") == col("best.row")) & col("doc_id").eqNullSafe(col("keep_id"))
    return salted_join(hashed_docs, indexed_groups, [DIGEST_COL]).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), DIGEST_COL
    )


def _split_by_id_range(candidates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the candidates into equal-width id ranges. Null ids go in the first batch."""
    if num_batches == 1:
        return [candidates]
    min_id, max_id = (
        candidates.agg(F.min("keep_id"), F.max("keep_id")).fillna(0).first()
    )
    normalized_id = (col("keep_id").cast("double") - min_id) / float(
        max_id - min_id + 1
    )
    batch_index = least(
        zeroifnull(floor(normalized_id * num_batches)), lit(num_batches - 1)
    )
    return [candidates.filter(batch_index == i) for i in range(num_batches)]
