"""Link 64-bit fingerprints by Hamming distance using a Gray-order hierarchical index.

Neighbors in Gray order differ in few bits, so consecutive fingerprints have many bits in common.
Each index node stores the bits shared by all fingerprints in its subtree as a mask and a pattern.
A search accumulates the distance over those bits as it descends, and prunes a subtree once the
distance exceeds the threshold (Tang et al., 2015).

The bits are split into ``max_distance + 2`` blocks, so near-duplicates match on at least two. For
each pair of blocks, the fingerprints that match on both get a separate index. Spark sorts each
index by Gray rank and splits it into pages of bounded size. Levels above the pages are DataFrames
traversed with joins, and levels within a page are arrays, so a skewed index is distributed across
many tasks.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    struct,
    zeroifnull,
)

from reeltally.llm.arrays import expand_segments, is_in_multirow_run, is_run_start
from reeltally.llm.runtime import Batches, Columns, checkpoint, map_batches

BITS = 64
PAGE_SIZE = 512
# Maximum children per node, within a page and above the page level.
INNER_FANOUT = 4
UPPER_FANOUT = 16

_PAGES_AT_ONCE = 512
_PROBES_AT_ONCE = 2048


def build_hamming_edges(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connected components as the near-duplicates.

    ``fingerprints_df`` must be materialized and have distinct ``fingerprint`` values.
    """
    if not 0 <= max_distance <= BITS - 2:
        raise ValueError(f"max_distance must be from 0 to {BITS - 2}")
    pages = checkpoint(_build_index_pages(fingerprints_df, max_distance))
    members_df = pages.select("page", "members")
    cross_page_df = (
        _find_candidate_page_pairs(pages.drop("members"), max_distance)
        .join(members_df.toDF("left", "probes"), "left")
        .join(members_df.toDF("right", "members"), "right")
        .select("probes", "members")
    )
    same_page_df = members_df.select(col("members").alias("probes"), "members")

    def search_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _PAGES_AT_ONCE):
                chunk = batch.slice(start, _PAGES_AT_ONCE)
                yield _find_spanning_edges(
                    chunk["probes"], chunk["members"], max_distance
                )

    edges_df = map_batches(
        same_page_df.union(cross_page_df), search_partition, "node bigint, root bigint"
    )
    return checkpoint(edges_df).distinct()


def with_gray_rank(df: DataFrame) -> DataFrame:
    """Add the reflected Gray code ``rank`` of each ``fingerprint``, offset by ``-2**63``."""
    df = df.withColumn("rank", col("fingerprint"))
    rank = col("rank")
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn("rank", rank.bitwiseXOR(shiftrightunsigned(rank, shift)))
    return df.withColumn("rank", rank.bitwiseXOR(lit(-(2**63))))


class IndexLevel(NamedTuple):
    """The nodes of one tree level. Each mask selects the shared bits that no ancestor covers."""

    mask: np.ndarray
    pattern: np.ndarray
    child_bounds: np.ndarray


class PageForest:
    """The lower levels of the index: one tree per page of Gray-ordered fingerprints."""

    def __init__(self, fingerprints: np.ndarray, page_sizes: np.ndarray) -> None:
        self._levels: list[IndexLevel] = []
        and_bits = or_bits = fingerprints
        bounds = np.arange(len(fingerprints) + 1)
        sizes = page_sizes
        while len(and_bits) > len(sizes):
            is_first_child = expand_segments(sizes)[1] % INNER_FANOUT == 0
            starts = np.flatnonzero(is_first_child)
            parent_and_bits = np.bitwise_and.reduceat(and_bits, starts)
            parent_or_bits = np.bitwise_or.reduceat(or_bits, starts)
            parent_diff_bits = (parent_and_bits ^ parent_or_bits)[
                np.cumsum(is_first_child) - 1
            ]
            self._levels.append(
                IndexLevel(~(and_bits ^ or_bits) & parent_diff_bits, and_bits, bounds)
            )
            bounds = np.append(starts, len(and_bits))
            sizes = -(-sizes // INNER_FANOUT)
            and_bits = parent_and_bits
            or_bits = parent_or_bits
        self._levels.append(IndexLevel(~(and_bits ^ or_bits), and_bits, bounds))

    def search(
        self, probes: np.ndarray, pages: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search each probe's page. Return probe and fingerprint indices within ``max_distance``."""
        probe_indices = np.arange(len(probes))
        nodes = pages
        distance = np.zeros(len(probes), np.uint8)
        for mask, pattern, bounds in reversed(self._levels):
            distance += np.bitwise_count(
                (probes[probe_indices] ^ pattern[nodes]) & mask[nodes]
            )
            child_counts = np.where(
                distance <= max_distance, bounds[nodes + 1] - bounds[nodes], 0
            )
            parent, child_offset = expand_segments(child_counts)
            probe_indices = probe_indices[parent]
            distance = distance[parent]
            nodes = bounds[nodes[parent]] + child_offset
        return probe_indices, nodes


def _block_masks(max_distance: int) -> list[int]:
    boundaries = [
        BITS * block // (max_distance + 2) for block in range(max_distance + 3)
    ]
    blocks = [2**high - 2**low for low, high in pairwise(boundaries)]
    masks = np.array(
        [left | right for left, right in combinations(blocks, 2)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _build_index_pages(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    page_size = PAGE_SIZE

    def split_into_pages(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            blocks, keys, ranks, values = (
                column.to_numpy() for column in batch.columns
            )
            is_index_start = is_run_start(blocks, keys)
            keep_mask = is_in_multirow_run(is_index_start)
            # Keep the first and last rows, since their index may continue in an adjacent batch.
            keep_mask[[0, -1]] = True
            rows = np.flatnonzero(keep_mask)
            sizes = np.diff(np.flatnonzero(is_index_start[rows]), append=len(rows))
            starts = np.flatnonzero(expand_segments(sizes)[1] % page_size == 0)
            values, first_rows = values[rows], rows[starts]
            yield {
                "blocks": blocks[first_rows],
                "key": keys[first_rows],
                "rank": ranks[first_rows],
                "in_all": np.bitwise_and.reduceat(values, starts),
                "in_any": np.bitwise_or.reduceat(values, starts),
                "members": pa.ListArray.from_arrays(
                    np.append(starts, len(rows)), values
                ),
            }

    sort_cols = ["blocks", "key", "rank"]
    sorted_df = (
        with_gray_rank(fingerprints_df)
        .withColumn(
            "blocks", explode(lit(_block_masks(max_distance)).cast("array<bigint>"))
        )
        .withColumn("key", col("fingerprint").bitwiseAND(col("blocks")))
        .select(*sort_cols, "fingerprint")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    schema = """blocks bigint, key bigint, rank bigint, in_all bigint, in_any bigint,
        members array<bigint>"""
    return map_batches(sorted_df, split_into_pages, schema).withColumn(
        "page", monotonically_increasing_id()
    )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return ordered (``left``, ``right``) page pairs per index that survive upper-level pruning."""
    index_cols = ["blocks", "key"]
    multi_page_df = pages.groupBy(*index_cols).count().where(col("count") > 1)
    position = row_number().over(Window.partitionBy(*index_cols).orderBy("rank")) - 1
    numbered_df = checkpoint(
        pages.join(multi_page_df, index_cols).withColumn("place", position)
    )
    max_page_count = numbered_df.agg(zeroifnull(F.max("count"))).first()[0]
    spans = [1]
    while spans[0] * UPPER_FANOUT < max_page_count:
        spans.insert(0, spans[0] * UPPER_FANOUT)

    def build_level(span: int, side: str) -> DataFrame:
        node_id = floor(col("place") / span).alias("number")
        bit_aggs = [bit_and("in_all").alias("in_all"), bit_or("in_any").alias("in_any")]
        level_df = numbered_df.groupBy(*index_cols, node_id).agg(
            *bit_aggs, F.min("page").alias("page")
        )
        mask = bitwise_not(col("in_all").bitwiseXOR(col("in_any"))).alias("mask")
        node = struct("number", "page", mask, col("in_all").alias("pattern"))
        parent_id = floor(col("number") / UPPER_FANOUT)
        return level_df.select(
            *index_cols, parent_id.alias(f"{side}_parent"), node.alias(side)
        )

    left, right = col("left"), col("right")
    diff_bits = (
        left.pattern.bitwiseXOR(right.pattern)
        .bitwiseAND(left.mask)
        .bitwiseAND(right.mask)
    )
    parents_df = numbered_df.where(col("place") == 0).select(
        *index_cols, "place", "place"
    )
    for span in spans:
        pairs_df = (
            parents_df.toDF(*index_cols, "left_parent", "right_parent")
            .join(build_level(span, "left"), [*index_cols, "left_parent"])
            .join(build_level(span, "right"), [*index_cols, "right_parent"])
            .where(
                (left.number <= right.number) & (bit_count(diff_bits) <= max_distance)
            )
        )
        parents_df = pairs_df.select(*index_cols, left.number, right.number)
    cross_page_df = pairs_df.where(left.number < right.number)
    return cross_page_df.select(left.page.alias("left"), right.page.alias("right"))


def _find_spanning_edges(
    probes: pa.ListArray, pages: pa.ListArray, max_distance: int
) -> Columns:
    probe_values, member_values = (
        lists.flatten().to_numpy() for lists in (probes, pages)
    )
    probe_pages = expand_segments(probes.value_lengths().to_numpy())[0]
    forest = PageForest(member_values.view(np.uint64), pages.value_lengths().to_numpy())
    values, value_ids = np.unique(
        np.concatenate([probe_values, member_values]), return_inverse=True
    )
    roots = np.arange(len(values))
    for start in range(0, len(probe_values), _PROBES_AT_ONCE):
        chunk = slice(start, start + _PROBES_AT_ONCE)
        probe_indices, member_indices = forest.search(
            probe_values[chunk].view(np.uint64), probe_pages[chunk], max_distance
        )
        roots = _union_pairs(
            roots,
            value_ids[start + probe_indices],
            value_ids[len(probe_values) + member_indices],
        )
    is_non_root = values[roots] != values
    return {"node": values[is_non_root], "root": values[roots[is_non_root]]}


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: link each pair's larger root to the smaller and compress paths."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
