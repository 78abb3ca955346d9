"""Corpus jobs with production settings, exposed as functions of (spark, data_dir).

``data_dir`` holds the ``documents``, ``labels``, ``pages`` and ``embeddings`` Parquet tables.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from snapsight.llm.corpus import encode_corpus
from snapsight.llm.exact_dedup import DigestIndex, deduplicate
from snapsight.llm.jaccard_join import JaccardJoin
from snapsight.llm.main_text import fit_content_model, with_main_text
from snapsight.llm.mixing import mix_sources
from snapsight.llm.packing import tokenize_into_pieces, pack_pieces
from snapsight.llm.page_examples import generate_synthetic_pages
from snapsight.llm.pitman_yor import fit_pitman_yor
from snapsight.llm.quality import fit_quality_model, with_quality
from snapsight.llm.url_examples import generate_synthetic_urls
from snapsight.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, classify_urls
from snapsight.llm.vector_dedup import find_near_duplicate_vectors
from snapsight.llm.words import word_count
from snapsight.sizing import ensure_parallelism
from snapsight.workspace import new_scratch_path

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the sources almost uniformly to the corpus's word count, using up to 4 epochs."""
    return mix_sources(read_table(spark, data_dir, "documents"), word_count("text"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on synthetic URLs."""
    pages = read_table(spark, data_dir, "pages")
    classified = classify_urls(
        pages, fit_url_model(generate_synthetic_urls(spark)), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out one of five folds from training."""
    scored = score_quality(read_table(spark, data_dir, "documents"), data_dir)
    held_out = _in_fold(0, of=5).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 4,096-token sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page with a model trained on synthetic pages."""
    pages = ensure_parallelism(read_table(spark, data_dir, "pages"))
    extracted = with_main_text(
        pages, fit_content_model(generate_synthetic_pages(spark))
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's matches and component within its label, at cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model, holding out one of seven folds from training."""
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"))
    corpus = encode_corpus(docs, held_out=_in_fold(2, of=7))
    return fit_pitman_yor(corpus).score(corpus)


def exact_duplicates(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Map each document to the retained copy of its text. ``folder`` stores the digest index."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"), folder)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's connected component at Jaccard >= 75% on five-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


JOBS = (
    temperature_mix,
    url_verdicts,
    quality_scores,
    packed_pieces,
    page_texts,
    embedding_duplicates,
    language_model_scores,
    exact_duplicates,
    near_duplicates,
)


def score_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``score`` and ``predicted`` from a model trained on four of five folds of ``labels``."""
    train_labels = read_table(docs.sparkSession, data_dir, "labels").filter(
        ~_in_fold(0, of=5)
    )
    return with_quality(ensure_parallelism(docs), fit_quality_model(docs, train_labels))


def find_exact_duplicates(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Deduplicate in two batches against the index in ``folder``, or a new scratch index."""
    spark = docs.sparkSession
    index = DigestIndex(spark, folder or new_scratch_path(spark, "digest-index"))
    return deduplicate(docs, index, instalments=2)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents into sequences and return each piece's position and token id checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        ensure_parallelism(docs),
        tokenizer_path,
        capacity=SEQUENCE_TOKENS,
        end_id=END_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    piece_metadata = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_pieces(piece_metadata, capacity=SEQUENCE_TOKENS)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
