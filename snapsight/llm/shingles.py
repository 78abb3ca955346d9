"""Find the shingles each document shares with others, ordered by ascending document frequency.

Shingles that occur in exactly the same documents are interchangeable in any comparison, so they are
merged into one weighted *token*. Two near-duplicates of 10,000 words thus share one token, and
shingles unique to a document are only counted. Shingles and tokens are 64-bit hashes.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    inline,
    lit,
    try_element_at,
    zeroifnull,
)

from snapsight.llm.arrays import (
    slices_by_bytes,
    find,
    to_list_array,
    mix64,
    offsets,
    run_ids,
    run_positions,
    run_starts,
    split_text_batches,
)
from snapsight.llm.parcels import (
    PAYLOAD_SCHEMA,
    Entries,
    BucketRouter,
    merge_payloads,
    router_for,
)
from snapsight.llm.words import RUN_BYTES, ngram_hashes, split_words
from snapsight.workspace import materialize

# Bytes of text whose shingles a task sorts at a time.
BATCH_BYTES = 8 << 20
# Document frequency at which a shingle is a hot key, and its postings are salted to avoid skew.
HOT_FREQUENCY = 10_000
# Maximum number of hot shingles to broadcast. Any others are counted like ordinary shingles.
MAX_HOT_SHINGLES = 1 << 20
# Minimum frequency for a batch to report a shingle. Rarer ones add little to any bucket.
_REPORTED_FREQUENCY = 4

_SURVEY = "id array<long>, size array<long>, shingle array<long>, frequency array<long>"
_SHARED = (
    "id long, repeats long, tokens array<long>, weights array<long>, before array<long>"
)


def build_shingle_sets(
    texts: DataFrame, width: int, hot_frequency: int = HOT_FREQUENCY
) -> DataFrame:
    """Build the set of ``width``-word shingles for each ``id`` from its ``text``.

    Returns:
        Per id: ``size`` of the set; ``private``, the number of shingles unique to the document;
        and for the rest, ``tokens`` by ascending frequency, their ``weights``, and the cumulative
        weight ``before`` each. The token order is the same in all documents.
    """
    batch_stats = materialize(
        texts.mapInArrow(lambda batches: _summarize_batches(batches, width), _SURVEY)
    )
    sizes = batch_stats.select(inline(arrays_zip("id", "size")))
    router = router_for(texts.sparkSession, sizes.agg(F.sum("size")).first()[0] or 0)
    hot_shingles = _find_hot_shingles(batch_stats, hot_frequency)

    def partition_postings(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, BATCH_BYTES):
            shingles, counts = _distinct_shingles(batch["text"], width)
            doc_ids = np.repeat(batch["id"].to_numpy(), counts)
            is_hot, _ = find(hot_shingles["shingle"], shingles)
            buckets = router.bucket_of(shingles)
            buckets[is_hot] = router.bucket_of(
                mix64(doc_ids[is_hot]) ^ shingles[is_hot]
            )
            yield router.scatter(buckets, {"shingle": shingles, "id": doc_ids})

    def tokenize_bucket(parcels: pa.Table) -> pa.Table:
        return _tokenize_postings(
            merge_payloads(parcels["parcel"]), hot_shingles, router
        )

    postings = router.deliver(texts.mapInArrow(partition_postings, PAYLOAD_SCHEMA))
    tokens = router.deliver(
        postings.groupBy("bucket").applyInArrow(tokenize_bucket, PAYLOAD_SCHEMA)
    )
    shared_tokens = tokens.groupBy("bucket").applyInArrow(_merge_doc_tokens, _SHARED)

    doc_stats = (
        sizes.groupBy("id")
        .agg(F.sum("size").alias("size"))
        .join(shared_tokens, "id", "left")
    )
    size = col("size") - zeroifnull("repeats")
    last_weight, last_offset = (
        try_element_at(c, lit(-1)) for c in ("weights", "before")
    )
    private_count = size - zeroifnull(last_offset + last_weight)
    return doc_stats.select(
        "id",
        size.alias("size"),
        private_count.alias("private"),
        "tokens",
        "weights",
        "before",
    )


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, concatenated, and the shingle count per text."""
    shingle_sets = []
    for span in slices_by_bytes(texts, RUN_BYTES):
        words = split_words(texts[span])
        # Zero-pad short texts to the length of one shingle.
        padding = np.maximum(width - words.counts, 0)
        hashes = np.insert(
            words.hashes(), np.repeat(offsets(words.counts)[1:], padding), 0
        )
        shingles = ngram_hashes(hashes, width)
        lengths = words.counts + padding
        counts = np.where(words.counts > 0, lengths - width + 1, 0)
        for start, count in zip(offsets(lengths).tolist(), counts.tolist()):
            doc_shingles = np.sort(shingles[start : start + count])
            shingle_sets.append(doc_shingles[run_starts(doc_shingles)])
    return np.concatenate(shingle_sets), np.array(
        [len(doc_shingles) for doc_shingles in shingle_sets]
    )


def _summarize_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch, with each document's set size and the batch's frequent shingles."""
    for batch in split_text_batches(batches, BATCH_BYTES):
        shingles, sizes = _distinct_shingles(batch["text"], width)
        shingles.sort()
        duplicates, repeats = np.unique(
            shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
        )
        is_frequent = repeats + 1 >= _REPORTED_FREQUENCY
        columns = {
            "id": batch["id"],
            "size": sizes,
            "shingle": duplicates[is_frequent].view(np.int64),
            "frequency": repeats[is_frequent] + 1,
        }
        yield pa.record_batch(
            {name: to_list_array(values, [0]) for name, values in columns.items()}
        )


def _find_hot_shingles(batch_stats: DataFrame, hot_frequency: int) -> Entries:
    hot_shingles = (
        batch_stats.select(inline(arrays_zip("shingle", "frequency")))
        .groupBy("shingle")
        .agg(F.sum("frequency").alias("frequency"))
        .filter(col("frequency") >= hot_frequency)
        .orderBy(desc("frequency"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    shingles = hot_shingles["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return {
        "shingle": shingles[order],
        "frequency": hot_shingles["frequency"].to_numpy()[order],
    }


def _tokenize_postings(
    postings: Entries, hot_shingles: Entries, router: BucketRouter
) -> pa.Table:
    """Convert one bucket's shingles to tokens, and partition the tokens by document id.

    A token is a fingerprint of the shingle's posting list. A hot shingle, whose postings are
    salted across all buckets, is its own token. Duplicate postings, caused by rows sharing an id,
    are reported as a token with frequency zero.
    """
    order = np.argsort(postings["shingle"])
    shingles = postings["shingle"][order]
    equals_next = shingles[1:] == shingles[:-1]
    is_repeated = (
        np.append(equals_next, False)
        | np.append(False, equals_next)
        | find(hot_shingles["shingle"], shingles)[0]
    )
    shingles = shingles[is_repeated]
    doc_ids = postings["id"][order[is_repeated]]

    doc_ids = doc_ids[np.lexsort((doc_ids, shingles))]
    distinct_indices = run_starts(shingles, doc_ids)
    duplicate_doc_ids = np.delete(doc_ids, distinct_indices)
    shingles = shingles[distinct_indices]
    doc_ids = doc_ids[distinct_indices]

    starts = run_starts(shingles)
    doc_counts = np.diff(starts, append=len(shingles))
    tokens = np.add.reduceat(mix64(doc_ids), starts)
    frequencies = doc_counts.copy()
    is_hot, hot_indices = find(hot_shingles["shingle"], shingles[starts])
    tokens[is_hot], frequencies[is_hot] = (
        hot_shingles["shingle"][hot_indices],
        hot_shingles["frequency"][hot_indices],
    )

    padding = (0, len(duplicate_doc_ids))
    doc_tokens = pa.table(
        {
            "id": np.concatenate([doc_ids, duplicate_doc_ids]),
            "frequency": np.pad(np.repeat(frequencies, doc_counts), padding),
            "token": np.pad(np.repeat(tokens, doc_counts), padding),
        }
    )
    doc_tokens = doc_tokens.filter(doc_tokens["frequency"].to_numpy() != 1)
    merged = doc_tokens.group_by(doc_tokens.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    entries = {name: merged[name].to_numpy() for name in doc_tokens.column_names}
    entries["weight"] = merged["count_all"].to_numpy()
    return pa.table(router.scatter(router.bucket_of(mix64(entries["id"])), entries))


def _merge_doc_tokens(parcels: pa.Table) -> pa.Table:
    """Aggregate the partial token weights from all buckets into a sorted token list per document."""
    key_cols = ["id", "frequency", "token"]
    grouped = pa.table(merge_payloads(parcels["parcel"])).group_by(
        key_cols, use_threads=False
    )
    merged = grouped.aggregate([("weight", "sum")]).sort_by(
        [(name, "ascending") for name in key_cols]
    )
    doc_ids, frequencies, tokens, weights = (
        merged[name].to_numpy() for name in [*key_cols, "weight_sum"]
    )

    starts = run_starts(doc_ids)
    row_ids = run_ids(np.diff(starts, append=len(doc_ids)))
    is_shared = frequencies > 0
    counts = np.bincount(row_ids[is_shared], minlength=len(starts))
    prefix_sums = offsets(weights[is_shared])
    list_offsets = offsets(counts)[:-1]
    preceding_weights = (
        prefix_sums[:-1]
        - prefix_sums[np.arange(is_shared.sum()) - run_positions(counts)]
    )
    return pa.table(
        {
            "id": doc_ids[starts],
            "repeats": np.add.reduceat(weights * ~is_shared, starts),
            "tokens": to_list_array(tokens[is_shared].view(np.int64), list_offsets),
            "weights": to_list_array(weights[is_shared], list_offsets),
            "before": to_list_array(preceding_weights, list_offsets),
        }
    )
