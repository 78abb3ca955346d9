"""Near-duplicate detection using a grouped prefix-filter join on word shingles.

Shingles are ordered by ascending frequency. Two sets can only meet the similarity threshold if
their first few shingles, their *prefixes*, overlap. Documents with the same prefix and size have
the same candidates, so they are filtered as one *group*; members of the remaining group pairs are
then compared in full (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

Candidate pairs are never materialized as rows. Documents that may match on a token are compared
in tiles of bounded size, and each tile emits only verified matches.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from snapsight.llm.arrays import offsets
from snapsight.llm.components import connected_components, star_edges, with_component
from snapsight.llm.shingles import HOT_FREQUENCY, build_shingle_sets
from snapsight.operators.joins import lookup_join, salted_join
from snapsight.workspace import materialize_as_parquet

# Target shingle count and document limit for each side of a tile.
TILE_SHINGLES = 1 << 18
_TILE_DOCUMENTS = 1 << 10


class JaccardJoin:
    """Self-join of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are split on ASCII whitespace and compared with A-Z lowercased. A text with fewer than
    ``width`` words is one shingle; a null or blank text has none and matches nothing. Rows that
    share an id form one document with the union of their shingles, and rows with a null id are
    dropped. Empty input gives empty results and other columns are ignored.

    Args:
        docs: The documents, with an integer id. They are scanned twice.
        id_col: The id column.
        text_col: The text column.
        width: Words per shingle.
        percent: The inclusive similarity threshold, from 1 to 100.
        hot_frequency: Document frequency at which a shingle becomes a hot key and is spread
            across all tasks. Does not affect the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        width: int = 5,
        percent: int = 75,
        hot_frequency: int = HOT_FREQUENCY,
    ):
        if not 1 <= percent <= 100:
            raise ValueError(
                f"The similarity must be from 1 to 100 percent, not {percent}."
            )
        self._percent = percent
        texts = docs.select(
            col(id_col).cast("long").alias("id"), col(text_col).alias("text")
        )
        shingle_sets = build_shingle_sets(
            texts.filter(col("id").isNotNull()), width, hot_frequency
        )
        self._documents = materialize_as_parquet(self._with_prefix(shingle_sets))
        self._originals = materialize_as_parquet(
            self._documents.filter(col("content").isNotNull())
            .groupBy("content", "size", "private", "tokens", "weights", "prefix")
            .agg(F.min("id").alias("id"))
            .withColumn("group", xxhash64("size", "prefix"))
        )

    def copies(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``original_id``.

        ``original_id`` identifies the canonical document: the smallest id with the same set.
        """
        canonical_ids = self._originals.select(
            "content", col("id").alias("original_id")
        )
        return self._per_document(canonical_ids, "original_id")

    def pairs(self) -> DataFrame:
        """Return similar pairs of canonical documents: ``left_id`` < ``right_id``, and ``jaccard``.

        The output is quadratic in the size of a near-duplicate cluster; :meth:`components` is not.
        """
        members = self._originals.withColumns(
            {"cell": col("group"), "component": col("id")}
        )
        edges = self._verify(self._candidates(members), all_links=True).distinct()
        return edges.withColumnsRenamed({"left": "left_id", "right": "right_id"})

    def link_counts(self) -> DataFrame:
        """Count the other documents matching each ``doc_id`` as ``n_links``, including copies."""
        copies = materialize_as_parquet(self.copies())
        copy_counts = materialize_as_parquet(
            copies.groupBy("original_id").agg(count("*").alias("copies"))
        )
        edges = self.pairs().select("left_id", "right_id")
        symmetric_edges = edges.union(edges.select("right_id", "left_id")).toDF(
            "own", "original_id"
        )
        neighbor_counts = lookup_join(
            symmetric_edges, copy_counts, ["original_id"]
        ).select("own", "copies")
        degree = (F.sum("copies") - 1).alias("n_links")
        totals = copy_counts.union(neighbor_counts).groupBy("original_id").agg(degree)
        return salted_join(copies, totals, ["original_id"]).select("doc_id", "n_links")

    def components(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``.

        ``component_id`` is the smallest id in the connected component. Edges within a component
        are redundant, so each candidate is first compared with a few leaders, which connects a
        near-duplicate cluster in linear time. The join then considers every pair of groups that
        is still disconnected.
        """
        initial_components = connected_components(
            self._verify(self._leaders_and_followers())
        )
        members = with_component(
            self._originals.drop("tokens", "weights"), initial_components
        )
        members = materialize_as_parquet(
            members.withColumn("cell", xxhash64("group", "component"))
        )

        merged_components = connected_components(
            self._verify(self._candidates(members))
        )
        component_ids = with_component(
            members.select("content", "component"), merged_components, "component"
        )
        component_ids = component_ids.select(
            "content", col("component").alias("component_id")
        )
        return self._per_document(component_ids, "component_id")

    def _with_prefix(self, shingle_sets: DataFrame) -> DataFrame:
        """Add ``prefix`` and a ``content`` key shared by equal sets; null if no match is possible.

        Shingles unique to one document (``private``) sort first and match nothing, so they only
        occupy prefix positions. Each prefix token carries its suffix size, ``rest``: the number of
        shingles from that token onward.
        """
        size = col("size")
        private_count = col("private")

        def build_prefix_entry(token: Column, offset: Column) -> Column:
            return struct(
                token.alias("token"), (size - private_count - offset).alias("rest")
            )

        prefix = F.filter(
            zip_with("tokens", "before", build_prefix_entry),
            lambda entry: 100 * entry["rest"] >= self._percent * size,
        )
        tokens_digest = sha2(array_join(col("tokens").cast("array<string>"), " "), 256)
        columns = {
            "tokens": col("tokens"),
            "weights": col("weights"),
            "prefix": prefix,
            "content": when(private_count == 0, tokens_digest).otherwise(
                col("id").cast("string")
            ),
        }
        is_matchable = (size > 0) & (
            100 * (size - private_count) >= self._percent * size
        )
        masked_columns = (
            when(is_matchable, value).alias(name) for name, value in columns.items()
        )
        return shingle_sets.select("id", "size", "private", *masked_columns)

    def _leaders_and_followers(self) -> DataFrame:
        """Build candidates for :meth:`_verify` that pair group members with their tokens' leaders.

        A token's leader is its most representative document: the one with the lowest fraction of
        private shingles.
        """
        groups = self._originals.groupBy("group", "size", "private", "prefix")
        postings = groups.agg(F.min("id").alias("id")).select("*", inline("prefix"))
        sort_keys = col("private") / col("size"), col("size") - col("rest")
        leader_rank = struct(*sort_keys, "id", "size", "rest")
        leaders = postings.groupBy("token").agg(F.min(leader_rank).alias("leader"))
        group_leaders = (
            salted_join(postings, leaders, ["token"], "inner")
            .filter(self._may_match(col("leader")))
            .select("group", col("leader.id").alias("meeting"))
            .distinct()
        )
        members = self._originals.select("group", "id", "size")
        followers = salted_join(members, group_leaders, ["group"], "inner").filter(
            "id != meeting"
        )
        followers = materialize_as_parquet(followers)
        leader_rows = members.withColumn("meeting", col("id"))
        leader_rows = leader_rows.join(
            followers.select("meeting").distinct(), "meeting"
        )
        is_follower = col("id") != col("meeting")
        return followers.unionByName(leader_rows).withColumns(
            {"rest": col("size"), "component": col("id"), "is_passive": is_follower}
        )

    def _candidates(self, members: DataFrame) -> DataFrame:
        """Build candidates for :meth:`_verify` from members of cells that pass a token's filters.

        A ``cell`` is a subset of one group. It passes if it may match a cell with a different
        ``component``. Each token's largest component is marked passive to skip its internal pairs.
        """
        component_bounds = F.min("low").alias("low"), F.max("high").alias("high")
        cells = members.groupBy("cell", "size", "prefix").agg(
            F.min("component").alias("low"), F.max("component").alias("high")
        )
        postings = cells.select("cell", "size", "low", "high", inline("prefix"))
        cross_component_tokens = (
            postings.groupBy("token", "low", "high")
            .count()
            .groupBy("token")
            .agg(
                F.max(struct("count", "low"))["low"].alias("largest"), *component_bounds
            )
            .filter("low < high")
        )
        postings = salted_join(
            postings,
            cross_component_tokens.select("token", "largest"),
            ["token"],
            "inner",
        )
        is_passive = (col("low") == col("largest")) & (col("high") == col("largest"))
        postings = materialize_as_parquet(postings.withColumn("is_passive", is_passive))

        def may_match(other: Column) -> Column:
            spans_components = (other["low"] != col("high")) | (
                other["high"] != col("low")
            )
            return spans_components & self._may_match(other)

        # Among cells of the same size, the longest suffix gives an upper bound for all of them.
        token_bounds = (
            postings.groupBy("token", "size", "is_passive")
            .agg(F.max("rest").alias("rest"), *component_bounds)
            .groupBy("token")
            .agg(collect_list(struct("size", "rest", "low", "high")).alias("rivals"))
        )
        candidate_cells = salted_join(postings, token_bounds, ["token"]).filter(
            exists("rivals", may_match)
        )
        candidate_cells = candidate_cells.select(
            "cell", col("token").alias("meeting"), "rest", "is_passive"
        )
        members = members.select("cell", "id", "size", "component")
        return salted_join(members, candidate_cells, ["cell"], "inner")

    def _may_match(self, other: Column) -> Column:
        """Apply the length and positional filters, assuming this is the first common token."""
        max_overlap = least("rest", other["rest"])
        return _links(max_overlap, col("size") + other["size"], self._percent)

    def _verify(self, candidates: DataFrame, all_links: bool = False) -> DataFrame:
        """Compare candidates that share a blocking key (``meeting``).

        Pairs that are both passive or in the same component are skipped. Returns edges between
        components: every edge with its ``jaccard`` if ``all_links`` is set, otherwise only enough
        edges to preserve connectivity.
        """
        percent = self._percent

        def verify_tile(tile: pa.Table) -> pa.Table:
            edges = _find_tile_edges(tile, percent)
            return (
                edges
                if all_links
                else pa.table(star_edges(*edges.columns[:2]), ["left", "right"])
            )

        shingle_sets = self._originals.select("id", "tokens", "weights")
        tiles = _build_tiles(materialize_as_parquet(candidates)).join(
            shingle_sets, "id"
        )
        schema = "left long, right long" + ", jaccard double" * all_links
        by_tile = tiles.groupBy("meeting", "low_part", "high_part")
        return materialize_as_parquet(by_tile.applyInArrow(verify_tile, schema))

    def _per_document(self, ids_by_content: DataFrame, name: str) -> DataFrame:
        """Look up the id column ``name`` by ``content``, defaulting to each document's own id."""
        docs = self._documents.select("id", "size", "content")
        is_matchable = isnotnull("content")
        joined = salted_join(docs.filter(is_matchable), ids_by_content, ["content"])
        joined = joined.unionByName(
            docs.filter(~is_matchable), allowMissingColumns=True
        )
        result = joined.select("id", "size", coalesce(name, "id"))
        return result.toDF("doc_id", "n_shingles", name)


def _links(overlap, size_sum, percent: int):
    """Return whether the overlap meets the Jaccard threshold. Accepts columns or arrays."""
    return 100 * overlap >= percent * (size_sum - overlap)


def _build_tiles(candidates: DataFrame) -> DataFrame:
    """Split each blocking key's rows into active and passive parts; pair active parts with all."""
    tile_fraction = greatest(col("size") / TILE_SHINGLES, lit(1 / _TILE_DOCUMENTS))
    is_passive = col("is_passive")

    def count_parts(condition: Column) -> Column:
        return ceil(F.sum(when(condition, least(tile_fraction, lit(1.0))).otherwise(0)))

    part_counts = candidates.groupBy("meeting").agg(
        count_parts(~is_passive).alias("active"),
        count_parts(is_passive).alias("passive"),
    )
    num_active = col("active")
    num_passive = col("passive")
    id_hash = xxhash64("id")
    part = when(is_passive, num_active + pmod(id_hash, num_passive)).otherwise(
        pmod(id_hash, num_active)
    )
    num_partners = when(is_passive, num_active).otherwise(num_active + num_passive)
    # Blocking keys whose rows fit in a single tile are not split.
    return (
        lookup_join(
            candidates, part_counts.filter("active > 1 OR passive > 1"), ["meeting"]
        )
        .filter(~num_active.eqNullSafe(0))
        .withColumn("part", zeroifnull(part))
        .withColumn("partner", explode(sequence(lit(0), zeroifnull(num_partners - 1))))
        .withColumn("low_part", least("part", "partner"))
        .withColumn("high_part", greatest("part", "partner"))
    )


def _find_tile_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Return the similarity edges between the tile's two parts, or within its single part."""
    columns = "size", "rest", "component", "is_passive", "part", "low_part", "high_part"
    size, suffix_size, component, is_passive, part, low_part, high_part = (
        tile[name].to_numpy() for name in columns
    )
    vocabulary, codes = np.unique(pc.list_flatten(tile["tokens"]), return_inverse=True)
    weights = pc.list_flatten(tile["weights"]).to_numpy()
    starts = offsets(pc.list_value_length(tile["tokens"]).to_numpy())

    edge_chunks = [(component[:0], component[:0], np.zeros(0))]
    is_pending = part == high_part
    for row in np.flatnonzero((part == low_part) & ~is_passive):
        is_pending[row] = False
        size_sum = size[row] + size
        match_mask = is_pending & (component != component[row])
        match_mask &= _links(
            np.minimum(suffix_size[row], suffix_size), size_sum, percent
        )
        if match_mask.any():
            token_mask = np.zeros(len(vocabulary), bool)
            token_mask[codes[starts[row] : starts[row + 1]]] = True
            overlap = np.add.reduceat(weights * token_mask[codes], starts[:-1])
            match_mask &= _links(overlap, size_sum, percent)
            endpoints = (
                ufunc(component[row], component[match_mask])
                for ufunc in (np.minimum, np.maximum)
            )
            edge_chunks.append(
                (*endpoints, (overlap / (size_sum - overlap))[match_mask])
            )
    return pa.table(
        [*map(np.concatenate, zip(*edge_chunks))], ["left", "right", "jaccard"]
    )
