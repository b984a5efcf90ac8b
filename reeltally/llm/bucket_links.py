"""Build exact Jaccard similarity edges between texts in the same bucket, for any bucket size.

Texts are compared in tiles of bounded size, and each tile emits only a spanning forest of its
edges. Buckets larger than one tile go through extra steps, all of which preserve connectivity:

1. The bucket is split into blocks, with its pivot replicated to each. A large cluster of near
   duplicates is resolved here in linear time, connected through the pivot.
2. Unmatched texts (flagged ``loose``), which did not connect to the pivot, are compared against
   every block.
3. With many unmatched texts, step 2 would be quadratic. In that case they are first rebucketed by
   their rarest shingles (prefix filtering), which separates texts that are only partly similar.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    col,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    max_by,
    rank,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from reeltally.llm.runtime import (
    Batches,
    Columns,
    checkpoint,
    iter_blocks,
    map_batches,
    map_texts,
)
from reeltally.llm.words import shingles
from reeltally.operators.joins import (
    LookupTable,
    explode_shards,
    choose_join_strategy,
    salted_join,
    shard_count,
    assign_shard,
)

BLOCK_WORDS = 16_000
MAX_LOOSE_BLOCKS = 4

_ROWS_PER_BATCH = 10_000
_ROUNDING = 1e-6
_TILE = ["bucket", "left", "right"]


def build_similarity_edges(
    members: DataFrame,
    texts_df: DataFrame,
    shingle_words: int,
    threshold: float,
    may_regroup: bool = True,
) -> DataFrame:
    """Return ``node``/``root`` edges that connect the transitively similar texts in each bucket.

    Both inputs must be materialized. ``members`` has ``bucket`` and ``node`` columns. ``texts_df``
    has each node's ``text``, its ``length`` in words and its number of ``copies``. The node with
    the most copies is the bucket's pivot.
    """

    def join_and_compare(tiles: DataFrame) -> DataFrame:
        tiles_with_text_df = tiles.drop("length").join(texts_df, "node")
        return checkpoint(_compare_tiles(tiles_with_text_df, shingle_words, threshold))

    buckets_df = checkpoint(
        _deduplicate_buckets(members.join(texts_df.drop("text"), "node"))
    )
    max_bucket_size = buckets_df.agg(zeroifnull(F.max("size"))).first()[0]
    compared_df = join_and_compare(
        _build_pivot_tiles(
            choose_join_strategy(max_bucket_size)(members, buckets_df, "bucket")
        )
    )
    edges_df = _extract_edges(compared_df)
    if not compared_df.where("loose").count():
        return edges_df

    is_pivot_replica = (col("node") == col("pivot")) & (col("block") > 0)
    multi_block_df = compared_df.where((col("blocks") > 1) & ~is_pivot_replica)
    unmatched_blocks = _block_count(col("length")).alias("loose_blocks")
    block_count_lookup = LookupTable(
        multi_block_df.where("loose").groupBy("bucket").agg(unmatched_blocks)
    )
    unresolved_df = block_count_lookup.join_to(multi_block_df, "bucket")
    needs_rebucketing = (col("loose_blocks") > MAX_LOOSE_BLOCKS) & may_regroup
    edges_df = edges_df.union(
        _extract_edges(
            join_and_compare(
                _build_unmatched_tiles(unresolved_df.where(~needs_rebucketing))
            )
        )
    )
    if not block_count_lookup.rows.where(needs_rebucketing).count():
        return edges_df

    nodes_to_rebucket_df = (
        unresolved_df.where(needs_rebucketing)
        .groupBy("node")
        .agg(bool_or("loose").alias("loose"))
    )
    rebucketed_df = _rebucket_by_prefix_filter(
        nodes_to_rebucket_df.join(texts_df, "node"), shingle_words, threshold
    )
    return edges_df.union(
        build_similarity_edges(
            rebucketed_df, texts_df, shingle_words, threshold, may_regroup=False
        )
    )


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Keep one bucket per distinct member set, since similar texts collide in many buckets."""
    return (
        members.groupBy("bucket")
        .agg(
            bit_xor(xxhash64("node")).alias("makeup"),
            max_by("node", struct("copies", "node")).alias("pivot"),
            _block_count(col("length")).alias("blocks"),
            count("*").alias("size"),
        )
        .groupBy("makeup", "pivot", "blocks", "size")
        .agg(F.min("bucket").alias("bucket"))
        .drop("makeup")
    )


def _block_count(length: Column) -> Column:
    return least(shard_count(F.sum(length), BLOCK_WORDS), count(length).cast("int"))


def _build_pivot_tiles(bucket_members_df: DataFrame) -> DataFrame:
    num_blocks = col("blocks")
    is_pivot = col("node") == col("pivot")
    assigned_blocks = when(is_pivot, sequence(lit(0), num_blocks - 1)).otherwise(
        array(assign_shard("node", num_blocks))
    )
    tiles = bucket_members_df.withColumn("block", explode(assigned_blocks))
    return tiles.withColumns({"left": col("block"), "right": col("block")})


def _build_unmatched_tiles(unresolved_df: DataFrame) -> DataFrame:
    """Build tiles that pair each block of unmatched texts with every block in its bucket.

    Unmatched texts get the lowest block numbers. The remaining blocks are already connected
    through the pivot, so they are never compared with each other.
    """
    is_unmatched = col("loose")
    num_blocks = col("blocks")
    unmatched_blocks = col("loose_blocks")
    block = when(is_unmatched, assign_shard("node", unmatched_blocks)).otherwise(
        unmatched_blocks + assign_shard("node", num_blocks)
    )
    return (
        unresolved_df.withColumn("block", block)
        .withColumn(
            "partner",
            explode_shards(
                unmatched_blocks + when(is_unmatched, num_blocks).otherwise(0)
            ),
        )
        .withColumns(
            {"left": least("block", "partner"), "right": greatest("block", "partner")}
        )
    )


def _rebucket_by_prefix_filter(
    nodes_df: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Rebucket so each unmatched text shares a bucket with every similar text (Xiao et al., 2008).

    With each text's shingles sorted rarest first, two texts collide on their first common shingle.
    Their overlap is bounded by the number of shingles remaining from that position, so only a
    short prefix of the rarest shingles needs to be indexed.
    """

    def hash_shingles(text: bytes) -> list[int]:
        shingle_bytes = map(b" ".join, set(shingles(text.split(), shingle_words)))
        return [xxh3_64_intdigest(shingle) >> 1 for shingle in shingle_bytes]

    shingle_sets_df = nodes_df.withColumn(
        "set", map_texts("text", hash_shingles, "array<bigint>")
    )
    # Sets are never empty. A plain ``explode`` would add an emptiness check that rehashes each text.
    postings_df = checkpoint(
        shingle_sets_df.select(
            "node", "loose", F.size("set").alias("size"), "set"
        ).select("node", "loose", "size", explode_outer("set").alias("bucket"))
    )
    shingle_stats_df = postings_df.groupBy("bucket").agg(
        count("*").alias("holders"), F.min("size").alias("smallest")
    )
    size = col("size")
    rarity_window = Window.partitionBy("node").orderBy("holders", "bucket")
    min_overlap = (
        (size + greatest("smallest", threshold * size)) * threshold / (1 + threshold)
    )
    candidates_df = checkpoint(
        salted_join(postings_df, shingle_stats_df, "bucket")
        .withColumn("remaining", size + 1 - rank().over(rarity_window))
        .where((col("holders") > 1) & (col("remaining") > min_overlap - _ROUNDING))
        .select("bucket", "node", "loose")
    )
    unmatched_buckets_df = candidates_df.where("loose").select("bucket").distinct()
    return checkpoint(
        salted_join(candidates_df.drop("loose"), unmatched_buckets_df, "bucket", "semi")
    )


def _compare_tiles(tiles: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Label each text with the minimum node of its component in the tile and a ``loose`` flag."""

    def cluster_partition(batches: Batches) -> Iterator[Columns]:
        rows = (row for block in iter_blocks(batches) for row in block.to_pylist())
        tile_groups = (list(group) for _, group in groupby(rows, itemgetter(*_TILE)))
        clustered_rows = (
            row
            for tile in tile_groups
            for row in _cluster_tile(tile, shingle_words, threshold)
        )
        for batch in batched(clustered_rows, _ROWS_PER_BATCH):
            yield {name: [row[name] for row in batch] for name in batch[0]}

    sorted_df = tiles.repartition(*_TILE).sortWithinPartitions(
        *_TILE, "block", desc("copies")
    )
    columns = [
        *_TILE,
        "block",
        "blocks",
        "pivot",
        "node",
        "length",
        col("text").cast("binary"),
    ]
    schema = """bucket bigint, blocks int, block int, pivot bigint, node bigint, length bigint,
        root bigint, loose boolean"""
    return map_batches(sorted_df.select(*columns), cluster_partition, schema)


def _cluster_tile(
    tile: list[dict], shingle_words: int, threshold: float
) -> Iterator[dict]:
    left, right, pivot, num_blocks = itemgetter("left", "right", "pivot", "blocks")(
        tile[0]
    )
    shingle_sets = _build_shingle_sets([row.pop("text") for row in tile], shingle_words)
    left_size = sum(row["block"] == left for row in tile)
    labels = _find_components(
        shingle_sets, threshold, left_size, left_size if left < right else 0
    )
    components = defaultdict(list)
    for row, label in zip(tile, labels, strict=True):
        components[label].append(row)
    for rows in components.values():
        nodes = [row["node"] for row in rows]
        component_fields = {
            "root": min(nodes),
            "loose": num_blocks > 1 and pivot not in nodes,
        }
        yield from (row | component_fields for row in rows)


def _extract_edges(compared_df: DataFrame) -> DataFrame:
    return compared_df.where(col("node") != col("root")).select("node", "root")


def _build_shingle_sets(texts: Sequence[bytes], size: int) -> list[set[int]]:
    shingle_ids: dict[tuple, int] = {}
    return [
        {
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in shingles(text.split(), size)
        }
        for text in texts
    ]


def _find_components(
    sets: Sequence[set[int]], threshold: float, left_size: int, start: int
) -> list[int]:
    """Return the lowest index in each set's connected component, using union-find.

    Only ``sets[start:]`` are compared against ``sets[:left_size]``.
    """
    parents = list(range(len(sets)))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for i in range(start, len(sets)):
        current_set, current_root = sets[i], find_root(i)
        for j in range(min(i, left_size)):
            if (other_root := find_root(j)) != current_root:
                overlap = len(current_set & sets[j])
                if overlap / (len(current_set) + len(sets[j]) - overlap) >= threshold:
                    parents[max(current_root, other_root)] = min(
                        current_root, other_root
                    )
                    current_root = min(current_root, other_root)
    return [find_root(node) for node in range(len(sets))]
