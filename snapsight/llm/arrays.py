"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that every output bit depends on every input bit."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Given run lengths, return each run's start offset, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Given run lengths, return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_positions(lengths: np.ndarray) -> np.ndarray:
    """Given run lengths, return each element's index within its run."""
    starts = offsets(lengths)
    return np.arange(starts[-1]) - np.repeat(starts[:-1], lengths)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys. The arrays must have the same length."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum matrix rows into ``size`` output rows, adding ``values[i]`` to row ``indices[i]``."""
    sums = [np.bincount(indices, column, size) for column in values.T]
    return np.stack(sums, axis=1).astype(values.dtype, copy=False)


def find(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Search sorted ``keys`` for ``queries``. Return a match mask and the matching key indices."""
    indices = np.searchsorted(keys, queries)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == queries[found]
    return found, indices[found]


def to_list_array(values: np.ndarray | pa.Array, starts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at the offsets in ``starts``."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def slices_by_bytes(
    texts: pa.Array, max_bytes: int, min_text_bytes: int = 0
) -> Iterator[slice]:
    """Split texts into slices that exceed ``max_bytes`` by less than the size of their last text.

    Each text counts as at least ``min_text_bytes``, which bounds the number of texts per slice.
    """
    sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), min_text_bytes)
    starts = run_starts(offsets(sizes)[:-1] // max_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``max_bytes`` in its ``text`` column."""
    return (
        batch[span]
        for batch in batches
        for span in slices_by_bytes(batch["text"], max_bytes)
    )
