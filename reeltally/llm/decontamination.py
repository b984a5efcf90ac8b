"""Detect benchmark items in documents using size-partitioned MinHash containment search.

The *containment* of an item in a document is the fraction of the item's distinct word shingles
that appear in the document. MinHash estimates Jaccard similarity instead, which is tiny between a
short item and a long text. As in LSH Ensemble (Zhu et al., 2016), set sizes are used to convert
between the two:

1. Items are partitioned by size, within a factor of two.
2. For each partition, a document is split into overlapping windows twice as long as the
   partition's longest item, so a quoted item fits entirely within one window.
3. The sizes convert the containment threshold into a Jaccard threshold, which is used to tune the
   partition's LSH bands.
4. An item that collides with any window is verified against the shingles of the whole document.

The corpus is never shuffled. Items are indexed in blocks of bounded size, with one corpus scan per
block.

Words are lowercased and stripped of leading and trailing punctuation before comparison. Null and
empty texts, and items shorter than a shingle, never match. Duplicate items count once, and item
IDs may be null. See ``corpus`` for the handling of null and duplicate document IDs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull

from reeltally.llm.arrays import expand_segments
from reeltally.llm.corpus import select_texts, deduplicate_by_doc_id, exclude_documents
from reeltally.llm.minhash import Banding
from reeltally.llm.runtime import Batches, Columns, checkpoint, iter_blocks, map_batches
from reeltally.llm.words import Words, shingle_hashes, shingles

# Bytes of benchmark text to index and broadcast at a time.
ITEM_BLOCK_BYTES = 8 * 2**20

_MAX_FILTER_BITS = 24


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match criteria. ``recall`` applies to a quote exactly at the ``containment`` threshold."""

    shingle_words: int = 5
    containment: float = 0.8
    recall: float = 0.9999


def decontaminate(
    docs_df: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    docs_df = deduplicate_by_doc_id(docs_df)
    return exclude_documents(
        docs_df, _scan_item_blocks(select_texts(docs_df), benchmark, config)
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and exact ``containment`` for each item found in a document."""
    return _scan_item_blocks(
        deduplicate_by_doc_id(select_texts(docs_df)), benchmark, config
    )


class SizePartition:
    """An LSH index of the band keys of similarly sized items."""

    def __init__(
        self,
        items: np.ndarray,
        sizes: np.ndarray,
        words: Words,
        hashes: np.ndarray,
        config: DecontaminationConfig,
    ) -> None:
        starts = words.offsets[items]
        ends = words.offsets[items + 1] - config.shingle_words + 1
        self._stride = int((ends - starts).max())
        min_overlap = config.containment * sizes.min()
        jaccard_threshold = min_overlap / (2 * self._stride + sizes.min() - min_overlap)
        self._banding = Banding.tuned(jaccard_threshold, config.recall)

        keys = self._banding.keys(hashes, starts, ends).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = items[order % len(items)]
        # Nearly all probes miss, so prefilter them with one lookup in a bitmap of key prefixes.
        self._shift = 64 - min(_MAX_FILTER_BITS, len(keys).bit_length() + 7)
        self._present = np.zeros(2 ** (64 - self._shift), bool)
        self._present[keys >> self._shift] = True

    def collisions(
        self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return candidate (text, item) index pairs. A text's shingles are ``hashes[start:end]``."""
        text_indices, window_indices = expand_segments(
            np.maximum(0, ends - starts + self._stride - 1) // self._stride
        )
        window_starts = starts[text_indices] + window_indices * self._stride
        window_ends = np.minimum(window_starts + 2 * self._stride, ends[text_indices])
        keys = self._banding.keys(hashes, window_starts, window_ends).ravel()
        probes = np.flatnonzero(
            self._present.take((keys >> self._shift).view(np.int64))
        )
        low, high = (
            np.searchsorted(self._keys, keys[probes], side)
            for side in ("left", "right")
        )
        hits = np.column_stack(
            [text_indices.take(probes, mode="wrap"), low, high - low]
        )
        text_indices, low, counts = np.unique(hits[high > low], axis=0).T
        hit_indices, offsets = expand_segments(counts)
        return np.column_stack(
            [text_indices[hit_indices], self._items[low[hit_indices] + offsets]]
        )


class ItemIndex:
    """An index over one block of items, partitioned by length and distinct shingle count."""

    def __init__(self, items: Sequence[Row], config: DecontaminationConfig) -> None:
        self._search = config
        self._ids = [item.item_id for item in items]
        self._words = Words.split(
            pa.array([item.text for item in items], pa.string())
        ).folded()
        sizes = np.array(
            [len(self._shingles(self._words, item)) for item in range(len(items))]
        )
        lengths = self._words.counts - config.shingle_words + 1
        hashes = shingle_hashes(self._words.hashes(), config.shingle_words)

        def size_class(item: int) -> tuple[int, int]:
            return (
                int(sizes[item]).bit_length(),
                int(lengths[item] // sizes[item]).bit_length(),
            )

        sorted_items = sorted(np.flatnonzero(sizes), key=size_class)
        size_groups = (
            np.array(list(members)) for _, members in groupby(sorted_items, size_class)
        )
        self._partitions = [
            SizePartition(members, sizes[members], self._words, hashes, config)
            for members in size_groups
        ]

    def leaks(self, batch: pa.RecordBatch) -> Columns:
        """Return the verified matches in a batch of documents."""
        words = Words.split(batch["text"]).folded()
        shingle_words = self._search.shingle_words
        hashes = shingle_hashes(words.hashes(), shingle_words)
        starts = words.offsets[:-1]
        ends = words.offsets[1:] - shingle_words + 1
        pairs = [
            partition.collisions(hashes, starts, ends) for partition in self._partitions
        ]
        candidates = np.unique(np.concatenate(pairs), axis=0).tolist() if pairs else []
        matches = {"doc_id": [], "item_id": [], "containment": []}
        for row, group in groupby(candidates, itemgetter(0)):
            doc_shingles = self._shingles(words, row)
            for _, item in group:
                item_shingles = self._shingles(self._words, item)
                if (
                    containment := len(item_shingles & doc_shingles)
                    / len(item_shingles)
                ) >= self._search.containment:
                    matches["doc_id"].append(batch["doc_id"][row].as_py())
                    matches["item_id"].append(self._ids[item])
                    matches["containment"].append(containment)
        return matches

    def _shingles(self, words: Words, row: int) -> set[tuple[str, ...]]:
        return set(shingles(words.of(row), self._search.shingle_words))


def _scan_item_blocks(
    texts_df: DataFrame, benchmark: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    blocks = _iter_item_blocks(benchmark)
    return reduce(
        DataFrame.union, (_scan(texts_df, ItemIndex(items, config)) for items in blocks)
    )


def _scan(texts_df: DataFrame, index: ItemIndex) -> DataFrame:
    broadcast_index = texts_df.sparkSession.sparkContext.broadcast(index)

    def probe_index(batches: Batches) -> Iterator[Columns]:
        return map(broadcast_index.value.leaks, iter_blocks(batches))

    try:
        schema = "doc_id bigint, item_id bigint, containment double"
        return checkpoint(map_batches(texts_df, probe_index, schema))
    finally:
        broadcast_index.destroy()


def _iter_item_blocks(benchmark: DataFrame) -> Iterator[list[Row]]:
    """Yield distinct items in blocks, keeping only one block in memory at a time.

    Each block ends with the item that brings it to ``ITEM_BLOCK_BYTES`` or more, or with the last
    item. At least one block is always yielded, even if it is empty.
    """
    items_df = select_texts(benchmark, "item_id").withColumn(
        "size", octet_length("text") + 1
    )
    total_bytes = items_df.agg(zeroifnull(F.sum("size"))).first()[0]
    repartitioned_df = items_df.distinct().repartition(
        1 + total_bytes // ITEM_BLOCK_BYTES
    )
    block, block_bytes = [], 0
    for item in repartitioned_df.toLocalIterator():
        if block_bytes >= ITEM_BLOCK_BYTES:
            yield block
            block, block_bytes = [], 0
        block.append(item)
        block_bytes += item.size
    yield block
