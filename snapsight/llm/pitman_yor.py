"""A hierarchical Pitman-Yor bigram model (Teh, 2006) fitted to a whole corpus.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
tokens that follow it. All context restaurants share one parent, the *root*, which has one customer
per context table. The root's base distribution is uniform over the vocabulary plus one unknown
word. Gibbs sweeps alternate between the two levels in several independent chains, and predictions
are averaged over the chains.

The model grows with the corpus and is never collected or broadcast. Words and word pairs (bigrams)
are hash-partitioned into buckets, and tasks look up only the keys they need.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from snapsight.llm.arrays import GOLDEN_GAMMA, mix64, offsets, run_starts, scatter_add
from snapsight.llm.corpus import Corpus, read_tokens
from snapsight.llm.parcels import (
    PAYLOAD_SCHEMA,
    Entries,
    BucketRouter,
    merge_payloads,
    serialize_entries,
    to_payload_row,
    router_for,
)
from snapsight.llm.restaurants import Prior
from snapsight.llm.shelves import (
    BucketedTable,
    unpack_lookup_results,
    lookup_keys,
    cogroup_by_bucket,
    iter_single_rows,
)

# Extra bits in a bigram key beyond those needed to index the training tokens. They keep the chance
# of an unseen bigram colliding with a known one below one in two million.
_SPARE_KEY_BITS = 21
_RUN_TOKENS = 1 << 13

_WORD_FIELDS = ("count", "root_customers", "root_tables", "context_tables")
_PAIR_FIELDS = ("customers", "further_tables")
_SWEEP_FIELDS = ("openness", "root_customers", "root_tables")
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class SamplerSettings:
    """Priors and run settings for the Gibbs sampler.

    Attributes:
        context: Prior for the per-word context restaurants.
        root: Prior for their shared parent.
        chains: Number of independent chains whose predictions are averaged.
        sweeps: Number of Gibbs sweeps per chain, starting from one table per dish.
        seed: Random seed.
    """

    context: Prior = Prior(discount=0.85, strength=10.0)
    root: Prior = Prior(discount=0.6, strength=10.0)
    chains: int = 3
    sweeps: int = 4
    seed: int = 0


@dataclass(frozen=True)
class _Totals:
    """Small global state that every task needs: corpus totals and per-chain root totals."""

    sampling: SamplerSettings
    word_router: BucketRouter
    pair_router: BucketRouter
    tokens: int
    vocabulary: int
    root_customers: np.ndarray
    root_tables: np.ndarray

    def root_probability(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        uniform_prob = 1 / (self.vocabulary + 1)
        root = self.sampling.root
        return root.predict(
            customers, tables, self.root_customers, self.root_tables, uniform_prob
        )


@dataclass(frozen=True)
class PitmanYorModel:
    """The final sampler state of all chains, stored in the shared folder.

    Attributes:
        words: Per word: its training ``count``, its ``root_customers`` and ``root_tables``, and
            the ``context_tables`` of its own restaurant.
        pairs: Per bigram: its ``customers``, and its ``further_tables`` beyond the first,
            summed over the chains.
        totals: Corpus and root totals.
    """

    words: BucketedTable
    pairs: BucketedTable
    totals: _Totals

    def score(self, corpus: Corpus) -> DataFrame:
        """Score every document in a corpus, which need not be the training corpus.

        Only distinct keys and their counts are shuffled; the blocks and the model stay in place.
        An empty corpus gives an empty result. A model trained on no tokens scores every text zero.

        Returns:
            Per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
            training), ``train_tokens``, ``base_score`` (log10 probability under an add-one unigram
            baseline), ``score`` (log10 probability under this model) and ``perplexity``.
        """
        totals, blocks = self.totals, corpus.blocks.rows

        def get_pair_keys(block: pa.RecordBatch) -> np.ndarray:
            hashes = _block_word_keys(block)[read_tokens(block)[0]]
            keys = np.sort(_pair_keys(np.roll(hashes, 1), hashes, totals.tokens))
            return keys[run_starts(keys)]

        source_df = blocks.select("bucket", "words", "tokens")
        source_router = corpus.router
        pairs = lookup_keys(
            source_df,
            get_pair_keys,
            source_router,
            self.pairs,
            totals.pair_router,
            _PAIR_FIELDS,
        )
        source_df = source_df.drop("tokens")
        words = lookup_keys(
            source_df,
            _block_word_keys,
            source_router,
            self.words,
            totals.word_router,
            _WORD_FIELDS,
        )
        lookups = words.union(pairs)
        scores = cogroup_by_bucket(
            blocks,
            lookups,
            lambda _, row, results: _score_block(row, results, totals),
            _SCORE_SCHEMA,
        )
        return scores.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )


def fit_pitman_yor(
    corpus: Corpus, sampling: SamplerSettings = SamplerSettings()
) -> PitmanYorModel:
    """Fit the model by Gibbs sampling on the documents that are not held out.

    A bigram that occurs once always has one table, so the sweeps resample only repeated bigrams.
    All of them condition on the root state from the previous sweep. Every state is materialized and
    random generators are seeded per bucket, so losing an executor does not change the result.
    """
    spark = corpus.blocks.rows.sparkSession
    word_router = router_for(spark, corpus.vocabularies)
    pair_router = router_for(spark, corpus.train_tokens)
    pair_counts = _count_pairs(corpus, pair_router)
    word_counts = _count_words(corpus, word_router)
    vocab_size = word_counts.total("vocabulary")
    initial_counts = np.full(sampling.chains, vocab_size)
    totals = _Totals(
        sampling,
        word_router,
        pair_router,
        corpus.train_tokens,
        vocab_size,
        initial_counts,
        initial_counts,
    )

    seating_router = router_for(spark, pair_counts.total("repeats") * sampling.chains)
    seating = _init_seating(pair_counts, seating_router, totals)
    words, totals = _sample_root_tables(word_counts, seating, totals, sweep=0)
    for sweep in range(1, sampling.sweeps + 1):
        previous_state = seating, words
        seating = _sample_context_tables(seating, seating_router, words, totals, sweep)
        for intermediate in previous_state:
            intermediate.discard()
        words, totals = _sample_root_tables(word_counts, seating, totals, sweep)

    pairs = _with_table_counts(pair_counts, seating, totals)
    for intermediate in (word_counts, pair_counts, seating):
        intermediate.discard()
    return PitmanYorModel(words, pairs, totals)


def _count_words(corpus: Corpus, router: BucketRouter) -> BucketedTable:
    def partition_counts(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_single_rows(blocks):
            words = merge_payloads(block["words"])
            train_words = {
                name: values[words["count"] > 0] for name, values in words.items()
            }
            yield router.scatter(router.bucket_of(train_words["key"]), train_words)

    def sum_counts(key: tuple, payloads: pa.Table) -> pa.Table:
        entries = merge_payloads(payloads["parcel"])
        keys, indices = np.unique(entries["key"], return_inverse=True)
        counts = scatter_add(indices, entries["count"][:, None], len(keys))
        return to_payload_row(
            key[0].as_py(), {"key": keys, "count": counts}, vocabulary=len(keys)
        )

    payloads = router.deliver(
        corpus.blocks.rows.select("words").mapInArrow(partition_counts, PAYLOAD_SCHEMA)
    )
    return BucketedTable(
        payloads.groupBy("bucket").applyInArrow(
            sum_counts, f"{PAYLOAD_SCHEMA}, vocabulary long"
        )
    )


def _count_pairs(corpus: Corpus, router: BucketRouter) -> BucketedTable:
    """Count training bigrams by key per bucket, keeping the word hashes of ``repeated`` ones."""
    train_tokens = corpus.train_tokens

    def partition_counts(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_single_rows(blocks):
            codes, lengths = read_tokens(block)
            pairs = np.roll(codes, 1) << 32 | codes
            word_keys = _block_word_keys(block)
            is_train = ~block["held_out"].flatten().to_numpy(zero_copy_only=False)
            pairs, count = np.unique(
                pairs[np.repeat(is_train, lengths)], return_counts=True
            )
            context = word_keys[pairs >> 32]
            word = word_keys[pairs & 0xFFFFFFFF]
            bucket = router.bucket_of(_pair_keys(context, word, train_tokens))
            yield router.scatter(
                bucket, {"context": context, "word": word, "count": count}
            )

    def sum_counts(key: tuple, payloads: pa.Table) -> pa.Table:
        entries = merge_payloads(payloads["parcel"])
        keys = _pair_keys(entries["context"], entries["word"], train_tokens)
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        customers = np.add.reduceat(entries["count"][order], starts)[:, None]
        repeated = np.flatnonzero(customers > 1)
        words = {name: entries[name][order] for name in ("context", "word")}
        words = {
            name: np.minimum.reduceat(hashes, starts)[repeated]
            for name, hashes in words.items()
        }
        return to_payload_row(
            key[0].as_py(),
            {"key": keys[order[starts]], "customers": customers},
            repeated=serialize_entries({**words, "customers": customers[repeated]}),
            repeats=len(repeated),
        )

    blocks = corpus.blocks.rows.select("held_out", "words", "tokens")
    payloads = router.deliver(
        blocks.mapInArrow(partition_counts, PAYLOAD_SCHEMA)
    ).groupBy("bucket")
    return BucketedTable(
        payloads.applyInArrow(
            sum_counts, f"{PAYLOAD_SCHEMA}, repeated binary, repeats long"
        )
    )


def _init_seating(
    pair_counts: BucketedTable, router: BucketRouter, totals: _Totals
) -> BucketedTable:
    """Start each repeated bigram at one table, encoding words as indices into the bucket's ``key``."""

    def partition_pairs(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_single_rows(rows):
            pairs = merge_payloads(row["repeated"])
            keys = _pair_keys(pairs["context"], pairs["word"], totals.tokens)
            yield router.scatter(router.bucket_of(keys), pairs)

    def init_bucket(key: tuple, payloads: pa.Table) -> pa.Table:
        pairs = merge_payloads(payloads["parcel"])
        order = np.argsort(_pair_keys(pairs["context"], pairs["word"], totals.tokens))
        hashes = np.concatenate([pairs["context"][order], pairs["word"][order]])
        word_keys, codes = np.unique(hashes, return_inverse=True)
        context, word = codes.reshape(2, -1)
        seating = {
            "key": word_keys,
            "context": context,
            "word": word,
            "customers": pairs["customers"][order],
            "tables": np.ones((len(word), totals.sampling.chains), np.int64),
        }
        return to_payload_row(key[0].as_py(), seating)

    payloads = router.deliver(
        pair_counts.rows.select("repeated").mapInArrow(partition_pairs, PAYLOAD_SCHEMA)
    )
    return BucketedTable(
        payloads.groupBy("bucket").applyInArrow(init_bucket, PAYLOAD_SCHEMA)
    )


def _sample_context_tables(
    seating: BucketedTable,
    router: BucketRouter,
    words: BucketedTable,
    totals: _Totals,
    sweep: int,
) -> BucketedTable:
    """Sample table counts of repeated bigrams, given the root and each context's new-table weight."""
    sampling = totals.sampling

    def resample_bucket(bucket: int, row: pa.Table, results: Entries) -> pa.Table:
        pairs = merge_payloads(row["parcel"])
        new_table_weight, *root_counts = unpack_lookup_results(
            results, _SWEEP_FIELDS, len(pairs["key"])
        )
        root_prob = totals.root_probability(*root_counts)
        weight = new_table_weight.take(pairs["context"], axis=0) * root_prob.take(
            pairs["word"], axis=0
        )
        rng = np.random.default_rng([sampling.seed, sweep, 1, bucket])
        tables = sampling.context.draw_tables(pairs["customers"], weight, rng)
        return to_payload_row(bucket, {**pairs, "tables": tables})

    def get_word_keys(row: pa.RecordBatch) -> np.ndarray:
        return merge_payloads(row["parcel"])["key"]

    results = lookup_keys(
        seating.rows, get_word_keys, router, words, totals.word_router, _SWEEP_FIELDS
    )
    return BucketedTable(
        cogroup_by_bucket(seating.rows, results, resample_bucket, PAYLOAD_SCHEMA)
    )


def _sample_root_tables(
    word_counts: BucketedTable, seating: BucketedTable, totals: _Totals, sweep: int
) -> tuple[BucketedTable, _Totals]:
    """Sample root table counts and context new-table weights, with a root customer per context table."""
    sampling = totals.sampling
    router = totals.word_router
    rng = np.random.default_rng([sampling.seed, sweep])
    table_weight = sampling.root.draw_openness(totals.root_tables, rng) / (
        totals.vocabulary + 1
    )

    def count_joined_customers(
        rows: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Count customers who joined an existing table; every other token opened a new one."""
        for row in iter_single_rows(rows):
            pairs = merge_payloads(row["parcel"])
            keys, joined_counts = pairs["key"], pairs["customers"] - pairs["tables"]
            sums = {
                role: scatter_add(pairs[role], joined_counts, len(keys))
                for role in ("context", "word")
            }
            yield router.scatter(router.bucket_of(keys), {"key": keys, **sums})

    def resample_bucket(bucket: int, row: pa.Table, joined_counts: Entries) -> pa.Table:
        words = merge_payloads(row["parcel"])
        indices = joined_counts and np.searchsorted(words["key"], joined_counts["key"])
        for role, name in (("context", "context_tables"), ("word", "root_customers")):
            words[name] = np.repeat(words["count"], sampling.chains, axis=1)
            if joined_counts:
                words[name] -= scatter_add(
                    indices, joined_counts[role], len(words["key"])
                )
        rng = np.random.default_rng([sampling.seed, sweep, 2, bucket])
        weight = np.broadcast_to(table_weight, words["root_customers"].shape)
        words["root_tables"] = sampling.root.draw_tables(
            words["root_customers"], weight, rng
        )
        new_table_weight = sampling.context.draw_openness(words["context_tables"], rng)
        words["openness"] = np.where(words["count"] > 1, new_table_weight, 0).astype(
            np.float32
        )
        sums = {
            name: words[f"root_{name}"].sum(axis=0) for name in ("customers", "tables")
        }
        return to_payload_row(bucket, words, **sums)

    payloads = router.deliver(
        seating.rows.mapInArrow(count_joined_customers, PAYLOAD_SCHEMA)
    )
    schema = f"{PAYLOAD_SCHEMA}, customers array<long>, tables array<long>"
    words = BucketedTable(
        cogroup_by_bucket(word_counts.rows, payloads, resample_bucket, schema)
    )
    chains = range(sampling.chains)
    sums = [
        F.sum(col(name)[chain]) for name in ("customers", "tables") for chain in chains
    ]
    customers, tables = np.reshape(
        [n or 0 for n in words.rows.agg(*sums).first()], (2, -1)
    )
    return words, replace(totals, root_customers=customers, root_tables=tables)


def _with_table_counts(
    pair_counts: BucketedTable, seating: BucketedTable, totals: _Totals
) -> BucketedTable:
    """Merge the final sampled table counts into the bigram counts."""
    router = totals.pair_router

    def partition_table_counts(
        rows: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_single_rows(rows):
            pairs = merge_payloads(row["parcel"])
            extra_tables = (pairs["tables"] - 1).sum(axis=1)
            context, word = (
                pairs["key"][pairs[role][extra_tables > 0]]
                for role in ("context", "word")
            )
            keys = _pair_keys(context, word, totals.tokens)
            entries = {"key": keys, "further": extra_tables[extra_tables > 0]}
            yield router.scatter(router.bucket_of(keys), entries)

    def merge_counts(bucket: int, row: pa.Table, entries: Entries) -> pa.Table:
        pairs = merge_payloads(row["parcel"])
        extra_tables = np.zeros_like(pairs["customers"])
        if entries:
            extra_tables[np.searchsorted(pairs["key"], entries["key"]), 0] = entries[
                "further"
            ]
        return to_payload_row(bucket, {**pairs, "further_tables": extra_tables})

    payloads = router.deliver(
        seating.rows.mapInArrow(partition_table_counts, PAYLOAD_SCHEMA)
    )
    return BucketedTable(
        cogroup_by_bucket(
            pair_counts.rows.select("bucket", "parcel"),
            payloads,
            merge_counts,
            PAYLOAD_SCHEMA,
        )
    )


def _score_block(block: pa.Table, lookup_results: Entries, totals: _Totals) -> pa.Table:
    word_idx, lengths = read_tokens(block)
    word_keys = _block_word_keys(block)
    context_idx = np.roll(word_idx, 1)
    keys = _pair_keys(word_keys[context_idx], word_keys[word_idx], totals.tokens)
    keys, pair_idx = np.unique(keys, return_inverse=True)
    customers, extra_tables = (
        field[:, 0]
        for field in unpack_lookup_results(lookup_results, _PAIR_FIELDS, len(keys))
    )
    count, *root_counts, context_tables = unpack_lookup_results(
        lookup_results, _WORD_FIELDS, len(word_keys)
    )
    count = count[:, 0]
    root_prob = totals.root_probability(*root_counts)

    probability = np.empty(len(word_idx))
    for start in range(0, len(word_idx), _RUN_TOKENS):
        chunk = slice(start, start + _RUN_TOKENS)
        total_customers = count[context_idx[chunk]]
        # A hash collision must not give a bigram more customers than its context has.
        pair_customers = np.minimum(customers[pair_idx[chunk]], total_customers)
        # Predictions are linear in the bigram's table count, so every chain can use the mean count.
        tables = np.minimum(
            extra_tables[pair_idx[chunk]] / totals.sampling.chains + 1, pair_customers
        )
        total_tables, parent_prob = context_tables.take(
            context_idx[chunk], 0
        ), root_prob.take(word_idx[chunk], 0)
        chain_probs = [
            totals.sampling.context.predict(
                pair_customers, tables, total_customers, *chain
            )
            for chain in zip(total_tables.T, parent_prob.T)
        ]
        probability[chunk] = sum(chain_probs) / len(chain_probs)

    starts = offsets(lengths)[:-1]
    unigram_log_prob = np.log10((count + 1) / (totals.tokens + totals.vocabulary + 1))
    return pa.table(
        {
            "doc_id": block["doc_id"].combine_chunks().flatten(),
            "held_out": block["held_out"].combine_chunks().flatten(),
            "n_tokens": lengths,
            "n_known": np.add.reduceat((count > 0)[word_idx], starts, dtype=np.int64),
            "train_tokens": np.full(len(lengths), totals.tokens),
            "base_score": np.add.reduceat(unigram_log_prob[word_idx], starts),
            "score": np.add.reduceat(np.log10(probability), starts),
        }
    )


def _block_word_keys(block: pa.RecordBatch | pa.Table) -> np.ndarray:
    return merge_payloads(block["words"])["key"]


def _pair_keys(context: np.ndarray, word: np.ndarray, train_tokens: int) -> np.ndarray:
    """Hash bigrams, zeroing the low bytes that a corpus of this size doesn't need."""
    unused_bits = np.uint64(
        max(64 - train_tokens.bit_length() - _SPARE_KEY_BITS, 0) // 8 * 8
    )
    return mix64(context * GOLDEN_GAMMA + word) >> unused_bits << unused_bits
