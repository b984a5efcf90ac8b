"""NumPy helpers for runs, ranges and hashes."""

import numpy as np

# SplitMix64 constants: odd multipliers with well-mixed bits.
GOLDEN = 0x9E3779B97F4A7C15
MIX_A = 0xBF58476D1CE4E5B9
MIX_B = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection with full avalanche, to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_A)
    values = (values ^ (values >> 27)) * np.uint64(MIX_B)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and offset within that segment, given segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous row in any column."""
    run_start_mask = np.zeros(len(columns[0]), bool)
    run_start_mask[:1] = True
    for column in columns:
        run_start_mask[1:] |= column[1:] != column[:-1]
    return run_start_mask


def is_in_multirow_run(run_start_mask: np.ndarray) -> np.ndarray:
    """Return a mask of rows in runs longer than one row, given a mask of run starts."""
    return ~(run_start_mask & np.roll(run_start_mask, -1))


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that occur more than once in the array."""
    order = np.argsort(values)
    duplicate_mask = np.empty(len(values), bool)
    duplicate_mask[order] = is_in_multirow_run(is_run_start(values[order]))
    return duplicate_mask


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of values present in ``sorted_values``, which must be in ascending order."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def window_minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum 64-bit hash in each sliding window of ``window_size``.

    Only the upper 32 bits are compared and ties go to the leftmost hash, so identical windows
    select the same minimizer regardless of their position.
    """
    minima = hashes & np.uint64(0xFFFFFFFF00000000)
    minima |= np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return minima.astype(np.int32)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    order = np.argsort(starts)
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    span_start_mask = np.ones(len(starts), bool)
    span_start_mask[1:] = starts[1:] > running_max_end[:-1]
    return starts[span_start_mask], running_max_end[np.roll(span_start_mask, -1)]
