"""Filter documents to the ids selected by an operator."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
)

from snapsight.operators.joins import lookup_join
from snapsight.workspace import materialize_as_parquet


def filter_by_ids(
    docs: DataFrame, selected_ids: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return the rows of ``docs`` whose integer id is in ``selected_ids``, with all their columns.

    The ids are packed into 64-bit bitmaps, so up to 64 times as many can be broadcast, which avoids
    shuffling the text. Above the session's broadcast threshold, the documents are shuffled. Null
    ids are dropped. Duplicates in ``docs`` are kept; duplicates in ``selected_ids`` have no effect.
    """
    doc_id = col(id_col).cast("long")
    word_index = shiftright(doc_id, 6).alias("word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(doc_id, lit(64)).cast("int")
    )
    bitmaps = materialize_as_parquet(
        selected_ids.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    )
    keyed_docs = docs.select(
        word_index, bit_mask.alias("bit"), struct("*").alias("row")
    )
    joined = lookup_join(keyed_docs, bitmaps, ["word"], "inner")
    return joined.filter(col("bits").bitwiseAND(col("bit")) != 0).select("row.*")
