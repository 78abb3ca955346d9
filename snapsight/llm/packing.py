"""Pack documents into training sequences using Karmarkar-Karp multiway differencing."""

import heapq
import math
from bisect import insort
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from snapsight.llm.arrays import offsets, split_text_batches
from snapsight.llm.tokens import ID_TYPE, TextEncoder
from snapsight.workspace import materialize

# Bytes of text per batch. The distinct words in a batch are encoded together.
BATCH_BYTES = 8 << 20

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PIECES_PER_BATCH = 1024


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the ids into full sequences and a remainder.

    Null or empty text yields only ``end_id``. Duplicate rows and rows with null ids are retained.
    Empty input gives empty output, and other columns are ignored.

    Args:
        docs: The documents, with an integer id.
        tokenizer_file: Path to a ``tokenizers`` JSON file. Only read on the driver.
        capacity: Maximum number of tokens per sequence.
        end_id: The end-of-document token id.
        id_col: The id column.
        text_col: The text column.

    Returns:
        One row per piece: ``doc_id``, ``start`` offset in the document, ``length``, ``doc_tokens``,
        and the token ``ids`` as little-endian unsigned 32-bit integers.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    end_bytes = np.array(end_id, ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize
    int_fields = [
        (name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")
    ]
    piece_type = pa.struct([*int_fields, ("ids", pa.binary())])

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, pieces = None, []
        for batch in split_text_batches(batches, BATCH_BYTES):
            encoder = encoder or TextEncoder(tokenizer_json)
            for doc_id, ids in zip(
                batch["id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids += end_bytes
                doc_tokens = len(ids) // id_size
                for start in range(0, doc_tokens, capacity):
                    piece_ids = ids[start * id_size : (start + capacity) * id_size]
                    pieces.append(
                        (
                            doc_id,
                            start,
                            len(piece_ids) // id_size,
                            doc_tokens,
                            piece_ids,
                        )
                    )
                if len(pieces) >= _PIECES_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(pa.array(pieces, piece_type))
                    pieces = []
        # The Python worker outlives the task and would otherwise retain the word buffers.
        pa.default_memory_pool().release_unused()
        yield pa.RecordBatch.from_struct_array(pa.array(pieces, piece_type))

    texts = docs.select(
        col(id_col).cast("long").alias("id"), col(text_col).alias("text")
    )
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, *, capacity: int, shard_pieces: int = 2048
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Pieces are randomly assigned to shards of about ``shard_pieces`` rows, regardless of id or
    length, and each shard is packed by :func:`pack_windows`. Sequence ids are unique but not
    consecutive. Existing ``sequence_id`` and ``offset`` columns are replaced, ``_draw`` and
    ``_shard`` are dropped, and other columns pass through. A ``length`` that is null, negative or
    above ``capacity`` raises an error.
    """
    random_key = xxhash64(monotonically_increasing_id())
    keyed_df = materialize(
        pieces.drop("sequence_id", "offset").withColumn("_draw", random_key)
    )
    num_shards = max(1, math.ceil(keyed_df.count() / shard_pieces))
    sharded_df = keyed_df.withColumn("_shard", pmod("_draw", lit(num_shards)))

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("_draw", "ascending")])
        lengths = shard["length"].to_numpy()
        sequence_id, offset = np.zeros((2, len(lengths)), np.int64)
        for window_index, indices in enumerate(
            pack_windows(lengths.tolist(), capacity)
        ):
            sequence_id[indices] = window_index * num_shards + key[0].as_py()
            offset[indices] = offsets(lengths[indices])[:-1]
        return shard.append_column("sequence_id", [sequence_id]).append_column(
            "offset", [offset]
        )

    schema = f"{sharded_df.schema.toNullable().toDDL()}, sequence_id long, offset long"
    return (
        sharded_df.groupBy("_shard")
        .applyInArrow(pack_shard, schema)
        .drop("_draw", "_shard")
    )


def build_padded_sequences(
    packed_df: DataFrame, *, capacity: int, pad_id: int
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence. Requires the ``ids`` column.

    A sequence is padded to ``capacity`` unless its length is a power of two.

    Returns:
        ``sequence_id``, ``n_tokens`` without padding, ``piece_offsets`` for masking attention
        between documents, and the ``ids``.
    """
    pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        pieces["offset"].alias("piece_offsets"),
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    pad = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.withColumn(
        "ids", rpad("ids", (padded_length * ID_TYPE.itemsize).cast("int"), pad)
    )


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack items into balanced windows of at most ``capacity``; return each window's indices.

    Starts from a lower bound on the window count, then retries with enough extra windows for the
    overflowing tokens until every window fits.
    """
    if not all(0 <= length <= capacity for length in lengths):
        raise ValueError(f"Every length must be from 0 to the capacity of {capacity}.")
    num_windows = max(
        math.ceil(sum(lengths) / capacity), sum(2 * n > capacity for n in lengths), 1
    )
    while True:
        windows = karmarkar_karp_partition(lengths, num_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if not overflow:
            return [indices for _, indices in windows]
        num_windows += math.ceil(overflow / capacity)


def karmarkar_karp_partition(
    lengths: Sequence[int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Balance items over ``num_windows`` windows; return (load, indices) for each non-empty one.

    Each item starts as its own partial partition. The two partitions with the largest spread
    (maximum minus minimum load) are merged, pairing the heaviest window of one with the lightest of
    the other, until one remains. Partitions store only non-empty windows, sorted by ascending load.
    """
    heap = [(-length, i, [(length, [i])]) for i, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, merged), (_, _, other) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        if len(merged) < len(other):
            merged, other = other, merged
        # Only the lightest non-empty windows are combined; the rest pair with empty windows.
        overlap = max(len(merged) + len(other) - num_windows, 0)
        pairs = zip(merged[:overlap], reversed(other[:overlap]))
        new_windows = [
            (a + b, first + second) for (a, first), (b, second) in pairs
        ] + other[overlap:]
        del merged[:overlap]
        for window in new_windows:
            insort(merged, window)
        spread = merged[-1][0] - (merged[0][0] if len(merged) == num_windows else 0)
        heapq.heappush(heap, (-spread, tiebreaker, merged))
    return heap[0][2] if heap else []
