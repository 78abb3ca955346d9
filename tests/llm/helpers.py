"""Small test corpora and brute-force reference helpers shared by the operator tests."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from snapsight.sources.literals import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "one",
    "Äpfel UND Birnen",
    "äpfel und birnen",
    "no\u00a0break \x1c control\x00byte 🙂 漢字",
    "x" * 300_000,
    " ".join(f"w{i % 5003}x{i % 7}" for i in range(60_000)),
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id bucket row part block size count score kept component epoch offset _draw".split()


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame from tuples, adding columns to expose name collisions."""
    columns = StructType.fromDDL(schema).names
    df = create_small_dataframe(
        spark, (dict(zip(columns, row)) for row in rows), schema
    )
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMN_NAMES}
    ).repartition(3)


def words_of(text: str | None) -> list[str]:
    """Tokenize text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def random_text(rng: random.Random, num_words: int, vocab_size: int = 3000) -> str:
    """Generate text of ``num_words`` words sampled from a synthetic vocabulary."""
    return " ".join(f"word{rng.randrange(vocab_size)}" for _ in range(num_words))


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def query_documents(query: str, docs: DataFrame) -> pa.Table:
    """Run a DuckDB query with ``docs`` registered as the ``documents`` table."""
    with duckdb.connect() as conn:
        conn.register("documents", docs.toArrow())
        return conn.sql(query).to_arrow_table()
