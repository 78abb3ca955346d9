"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage except the last filters the documents and preserves their schema. Null text is treated as
empty, and empty input produces empty output. Documents are keyed by ``doc_id``: from the second
stage on, rows with a null ``doc_id`` are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, max_by, struct

from snapsight.llm import jobs
from snapsight.llm.jaccard_join import JaccardJoin
from snapsight.llm.mixing import MixTarget, mix_sources
from snapsight.llm.selection import filter_by_ids
from snapsight.llm.words import word_count
from snapsight.workspace import new_scratch_path, materialize_as_parquet

# Upsampling would undo the deduplication, so sources are rebalanced by dropping 20% of the words,
# mostly from the largest sources.
MIX_TARGET = MixTarget(max_epochs=1.0, budget=0.8)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the nearest-neighbour classifier accepts."""
    wrapped = docs.select("doc_id", "text", struct("*").alias("document"))
    scored = jobs.score_quality(wrapped, sf_dir)
    return scored.filter(col("predicted") == 1).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the max id, then by id, keeping the text that sorts last."""
    by_id = jobs.find_exact_duplicates(docs).groupBy("doc_id")
    id_stats = by_id.agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
    kept_ids = materialize_as_parquet(id_stats.filter("kept"))
    unique_docs = filter_by_ids(docs, kept_ids.filter("rows = 1"))
    duplicate_ids = kept_ids.filter("rows > 1")
    if duplicate_ids.isEmpty():
        return unique_docs
    max_text_row = max_by(struct("*"), struct("text")).alias("document")
    deduplicated = (
        filter_by_ids(docs, duplicate_ids).groupBy("doc_id").agg(max_text_row)
    )
    return unique_docs.unionByName(deduplicated.select("document.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    components = JaccardJoin(docs).components()
    return filter_by_ids(docs, components.filter(col("doc_id") == col("component_id")))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources using temperature sampling."""
    return filter_by_ids(docs, mix_sources(docs, word_count("text"), MIX_TARGET))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet to ``<folder>/<stage name>`` and read back by the
    next stage. ``folder`` defaults to a new path in the shared scratch directory.
    """
    folder = folder or new_scratch_path(spark, "corpus")
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
