"""Runs of consecutive suffixes, the compact format in which suffixes are shuffled.

Only the first ``depth`` bytes of a suffix are compared. Its *anchor* is the minimizer of those
bytes: the substring of length ``depth // 3`` with the smallest hash. Equal suffixes therefore have
equal anchors. Adjacent suffixes usually share an anchor and are grouped into one run, which stores
their overlapping bytes once.
"""

import functools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from reeltally.llm.arrays import (
    GOLDEN,
    MIX_A,
    expand_segments,
    is_duplicated,
    sizes_to_offsets,
    is_run_start,
    mix64,
    window_minimizers,
)

MIN_DEPTH, MAX_DEPTH = 3, 256
CHUNK_BYTES = 2**16

_RUN_LOCATION_DTYPE = np.dtype(
    [("id_step", "<i8"), ("start", "<i4"), ("anchor", "u1"), ("count", "u1")]
)


@dataclass(frozen=True)
class Runs:
    """A columnar batch of suffix runs.

    Run ``i`` holds consecutive suffixes of document ``doc[i]``, starting at byte ``start[i]``. Its
    row of ``text`` contains their bytes, zero padding, and the suffix count in the last byte, so
    equal rows mean equal runs. ``anchor[i]`` is the anchor's offset within that row.
    """

    depth: int
    doc: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    text: np.ndarray

    @classmethod
    def cut(
        cls, batch: pa.RecordBatch, depth: int, stride: int = 1
    ) -> Iterator["Runs"]:
        """Yield every ``stride``-th run of a batch of ``doc_id`` and ``text``, chunk by chunk."""
        texts = batch["text"].cast(pa.large_binary())
        doc_ids = batch["doc_id"].to_numpy()
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        # Also split runs at document boundaries and where suffixes become shorter than depth.
        breaks = np.union1d(bounds, bounds - depth + 1)
        max_run_length = _max_run_length(depth)
        width = _row_width(depth)
        for base in range(bounds[0], bounds[-1], CHUNK_BYTES):
            size = min(CHUNK_BYTES, bounds[-1] - base)
            padded = (
                data[base : base + size + depth]
                .to_pybytes()
                .ljust(size + width + 8, b"\0")
            )
            chunk = np.frombuffer(padded, np.uint8)
            hashes = _hash_substrings(
                chunk, slice(size + max_run_length - 1), _anchor_size(depth)
            )
            anchors = window_minimizers(hashes, max_run_length)
            is_start = is_run_start(anchors)
            is_start[
                breaks[slice(*np.searchsorted(breaks, [base, base + size]))] - base
            ] = True
            starts = np.flatnonzero(is_start)
            starts, counts = starts[::stride], np.diff(starts, append=size)[::stride]
            rows = np.searchsorted(bounds, base + starts, "right") - 1
            in_bounds = base + starts + depth <= bounds[rows + 1]
            starts = starts[in_bounds]
            counts = counts[in_bounds]
            rows = rows[in_bounds]
            yield cls(
                depth,
                doc_ids[rows],
                (base + starts - bounds[rows]).astype(np.int32),
                (anchors[starts] - starts).astype(np.uint8),
                _build_suffix_rows(chunk, starts, counts, depth),
            )

    @classmethod
    def join(cls, parts: Sequence["Runs"]) -> "Runs":
        """Concatenate one or more batches of runs."""
        columns = zip(*(part._columns() for part in parts), strict=True)
        return cls(parts[0].depth, *map(np.concatenate, columns))

    @classmethod
    def unpack(
        cls, locations: Iterable[bytes], texts: Iterable[bytes], depth: int
    ) -> "Runs":
        """Deserialize one or more payloads produced by ``pack``."""
        planes = [
            np.frombuffer(part, np.uint8).reshape(_RUN_LOCATION_DTYPE.itemsize, -1)
            for part in locations
        ]
        fields = (
            np.concatenate(planes, axis=1).T.copy().view(_RUN_LOCATION_DTYPE).ravel()
        )
        deltas, start, anchor, count = (
            fields[name] for name in _RUN_LOCATION_DTYPE.names
        )
        prefix_sums = deltas.cumsum()
        sizes = [plane.shape[1] for plane in planes]
        doc_ids = prefix_sums - np.repeat(
            (prefix_sums - deltas)[sizes_to_offsets(sizes)[:-1]], sizes
        )
        rows = np.zeros((len(count), _row_width(depth)), np.uint8)
        rows[_valid_byte_mask(count, depth)] = np.frombuffer(b"".join(texts), np.uint8)
        rows[:, -1] = count
        return cls(depth, doc_ids, start, anchor, rows)

    def pack(self, payload_starts: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Serialize the runs into location and unpadded text payloads, split at the given indices.

        Locations use delta-encoded document ids and are split into byte planes to compress well.
        """
        deltas = np.diff(self.doc, prepend=0)
        bounds = np.append(payload_starts, len(self))
        deltas[payload_starts] = self.doc[payload_starts]
        fields = np.rec.fromarrays(
            [deltas, self.start, self.anchor, self.count], _RUN_LOCATION_DTYPE
        )
        locations = np.frombuffer(fields, np.uint8).reshape(
            -1, _RUN_LOCATION_DTYPE.itemsize
        )
        text = self.text[_valid_byte_mask(self.count, self.depth)].tobytes()
        text_bounds = sizes_to_offsets(self.count + self.depth - 1)[bounds]
        return (
            [
                locations[start:end].T.tobytes()
                for start, end in pairwise(bounds.tolist())
            ],
            [text[start:end] for start, end in pairwise(text_bounds.tolist())],
        )

    def __len__(self) -> int:
        return len(self.doc)

    def take(self, indices: np.ndarray) -> "Runs":
        """Return the runs at the given indices."""
        return Runs(
            self.depth, *(column.take(indices, axis=0) for column in self._columns())
        )

    def where(self, mask: np.ndarray) -> "Runs":
        """Filter the runs by a boolean mask."""
        return self if mask.all() else self.take(np.flatnonzero(mask))

    @property
    def count(self) -> np.ndarray:
        """The number of suffixes in each run."""
        return self.text[:, -1].astype(np.intp)

    def digits(self) -> np.ndarray:
        """Return the rows as 64-bit sort keys that preserve lexicographic byte order."""
        return self.text.view(">u8").astype(np.uint64)

    def anchor_hashes(self) -> np.ndarray:
        """Return the hash of each run's anchor."""
        return self._hash_at(self.anchor, _anchor_size(self.depth))

    def suffix_hashes(self) -> np.ndarray:
        """Return the hash of each run's first suffix."""
        return self._hash_at(0, self.depth)

    def may_repeat(self) -> np.ndarray:
        """Return a mask that is False for runs guaranteed to share no suffix with another run.

        At least half of a suffix's non-anchor bytes lie on one side of its anchor, so two runs
        that share a suffix must match on the anchor plus that much left or right context.
        """
        anchor = self.anchor.astype(np.intp)
        size = _anchor_size(self.depth)
        context = (self.depth - size) // 2
        last_start = self.count + self.depth - 1 - (size + context)
        mask = np.zeros(len(self), bool)
        for start in (anchor - context, anchor):
            valid = (0 <= start) & (start <= last_start)
            mask[valid] |= is_duplicated(
                self._hash_at(start * valid, size + context)[valid]
            )
        return mask

    def in_groups(self, keys: np.ndarray, group_size: int) -> Iterator["Runs"]:
        """Yield groups of about ``group_size`` suffixes, keeping runs with equal keys together."""
        order = np.argsort(keys)
        key_starts = np.flatnonzero(is_run_start(keys[order]))
        splits = key_starts[
            is_run_start(sizes_to_offsets(self.count[order])[key_starts] // group_size)
        ]
        for start, end in pairwise([*splits, len(self)]):
            yield self.take(order[start:end])

    def singles(self) -> "Runs":
        """Explode the runs into one run per suffix."""
        run_idx, shift = expand_segments(self.count)
        width = self.text.shape[1]
        text = _build_suffix_rows(
            self._flat(), run_idx * width + shift, np.ones_like(run_idx), self.depth
        )
        start = (self.start[run_idx] + shift).astype(np.int32)
        anchor = (self.anchor[run_idx] - shift).astype(np.uint8)
        return Runs(self.depth, self.doc[run_idx], start, anchor, text)

    def _columns(self) -> tuple[np.ndarray, ...]:
        return self.doc, self.start, self.anchor, self.text

    def _flat(self) -> np.ndarray:
        return np.append(self.text, np.zeros(self.text.shape[1], np.uint8))

    def _hash_at(self, starts: np.ndarray | int, size: int) -> np.ndarray:
        positions = np.arange(len(self)) * self.text.shape[1] + starts
        return mix64(_hash_substrings(self._flat(), positions, size))


def _anchor_size(depth: int) -> int:
    return depth // 3


def _max_run_length(depth: int) -> int:
    return depth - _anchor_size(depth) + 1


def _row_width(depth: int) -> int:
    return (depth + _max_run_length(depth) + 7) // 8 * 8


@functools.cache
def _build_mask_table(depth: int) -> np.ndarray:
    return np.tri(_max_run_length(depth) + 1, _row_width(depth), depth - 2, dtype=bool)


def _valid_byte_mask(counts: np.ndarray, depth: int) -> np.ndarray:
    """Return a mask of the text bytes in each row, given each run's suffix count."""
    return _build_mask_table(depth).take(counts, axis=0)


def _build_suffix_rows(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray, depth: int
) -> np.ndarray:
    rows = sliding_window_view(data, _row_width(depth))[starts]
    rows *= _valid_byte_mask(counts, depth).view(np.uint8)
    rows[:, -1] = counts
    return rows


def _hash_substrings(
    data: np.ndarray, positions: np.ndarray | slice, size: int
) -> np.ndarray:
    """Hash the ``size`` bytes at each position, reading one 64-bit word at a time."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = np.uint64(GOLDEN)
    for offset in range(0, size, 8):
        word = words[offset:][positions]
        if size - offset < 8:
            word = word & np.uint64(256 ** (size - offset) - 1)
        hashes = word ^ hashes
        hashes *= np.uint64(MIX_A)
    return hashes
