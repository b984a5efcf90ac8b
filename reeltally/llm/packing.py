"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A length between ``capacity / (k + 1)`` and ``capacity / k`` belongs to size class ``k``, and a
sequence of that class holds exactly ``k`` pieces. Each task keeps one open sequence per class and
is independent of other tasks, so packing runs in a single pass, in constant memory, with no
shuffle.

Packing whole documents would leave about a fifth of the capacity unused. A document that would
waste more than ``max_gap`` tokens of its slot is therefore split: its head exactly fills a slot of
the next class, and its tail is reclassified. The smallest pieces, and those still in open sequences
when a task ends, are packed with the next-fit algorithm.

Every row is packed independently, even if its id is null or duplicated. Null or empty text produces
only the end token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, transform

from reeltally.llm.corpus import select_texts
from reeltally.llm.runtime import Batches, Columns, iter_blocks, map_batches
from reeltally.llm.tokens import TOKEN, load_encoder

SEQUENCE_SCHEMA = """sequence_id bigint, size_class int, n_tokens int, token_ids binary,
    pieces array<struct<doc_id bigint, start bigint, length bigint, doc_tokens bigint,
                        offset bigint>>"""

_SEQUENCES_PER_TASK = 2**32


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. ``max_gap=capacity`` splits only documents longer than a sequence."""

    capacity: int = 4096
    classes: int = 16
    max_gap: int = 16
    end_id: int = 2
    pad_id: int = 0

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 1 or self.max_gap < 0:
            raise ValueError(
                "capacity and classes must be positive, and max_gap not negative"
            )


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        head = Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:length])
        return head, Piece(
            self.doc_id, self.start + length, self.doc_tokens, self.ids[length:]
        )


# A completed sequence: its size class (None if packed with next-fit) and its pieces.
Bin = tuple[int | None, list[Piece]]


class HarmonicPacker:
    """Online bin packer that tracks the open sequences of a single task."""

    def __init__(self, packing: PackingConfig) -> None:
        self._packing = packing
        self._open: dict[int, list[Piece]] = {}
        self._mixed: list[Piece] = []
        self._room = packing.capacity

    def add(self, piece: Piece) -> Iterator[Bin]:
        """Add a document and yield any sequences it completes."""
        capacity = self._packing.capacity
        while length := len(piece.ids):
            size_class = max(1, capacity // length)
            if capacity // size_class - length > self._packing.max_gap:
                size_class += 1
            if size_class > self._packing.classes:
                yield from self._next_fit(piece)
                return
            head, piece = piece.cut(capacity // size_class)
            self._open.setdefault(size_class, []).append(head)
            if len(self._open[size_class]) == size_class:
                yield size_class, self._open.pop(size_class)

    def close(self) -> Iterator[Bin]:
        """Flush the remaining pieces with next-fit, so only one sequence is left partially full."""
        for pieces in self._open.values():
            for piece in pieces:
                yield from self._next_fit(piece)
        if self._mixed:
            yield None, self._mixed

    def _next_fit(self, piece: Piece) -> Iterator[Bin]:
        if len(piece.ids) > self._room:
            if self._room > self._packing.max_gap:
                head, piece = piece.cut(self._room)
                self._mixed.append(head)
            yield None, self._mixed
            self._mixed, self._room = [], self._packing.capacity
        self._mixed.append(piece)
        self._room -= len(piece.ids)


def pack_documents(
    docs: DataFrame, tokenizer: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize documents with the ``tokenizer`` file and pack them into training sequences.

    Returns one row per sequence, in ``SEQUENCE_SCHEMA``. ``token_ids`` are little-endian unsigned
    32-bit integers, padded to the capacity unless ``n_tokens`` is a power of two. ``sequence_id``
    combines the partition id with a counter, so a retried task cannot reuse another task's ids.
    """

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        encoder = load_encoder(tokenizer)
        packer = HarmonicPacker(packing)
        end_token = np.array(packing.end_id, TOKEN).tobytes()
        next_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for block in iter_blocks(batches):
            completed_bins: list[Bin] = []
            encoded = encoder.encode(block["text"])
            for doc_id, token_bytes in zip(
                block["doc_id"].to_pylist(), encoded, strict=True
            ):
                ids = np.frombuffer(token_bytes + end_token, TOKEN)
                completed_bins.extend(packer.add(Piece(doc_id, 0, len(ids), ids)))
            yield _build_sequence_columns(completed_bins, next_id, packing)
            next_id += len(completed_bins)
        yield _build_sequence_columns(list(packer.close()), next_id, packing)

    return map_batches(select_texts(docs), pack_partition, SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its document and sequence offsets and its ``token_ids``."""

    def add_token_ids(piece: Column) -> Column:
        start = piece["offset"] * TOKEN.itemsize + 1
        length = piece["length"] * TOKEN.itemsize
        return piece.withField("token_ids", col("token_ids").substr(start, length))

    return sequences.select("sequence_id", inline(transform("pieces", add_token_ids)))


def _build_sequence_columns(
    bins: list[Bin], first_id: int, packing: PackingConfig
) -> Columns:
    token_counts = []
    token_ids = []
    pieces_per_sequence = []
    for _, pieces in bins:
        ids = np.full(packing.capacity, packing.pad_id, TOKEN)
        piece_rows = []
        n_tokens = 0
        for piece in pieces:
            ids[n_tokens : n_tokens + len(piece.ids)] = piece.ids
            piece_rows.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
            )
            n_tokens += len(piece.ids)
        token_counts.append(n_tokens)
        token_ids.append(
            (ids[:n_tokens] if n_tokens.bit_count() == 1 else ids).tobytes()
        )
        pieces_per_sequence.append(piece_rows)
    return {
        "sequence_id": np.arange(first_id, first_id + len(bins)),
        "size_class": [size_class for size_class, _ in bins],
        "n_tokens": token_counts,
        "token_ids": token_ids,
        "pieces": pieces_per_sequence,
    }
