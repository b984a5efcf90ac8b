"""Removing lines that many documents share, with built-in functions only.

Only hashes of lines are sorted. They are range-partitioned, with a secondary sort by document and
position, so one pass over each range meets a line's keeper first and its copies after it. The
decisions come back as one run-length encoded keep bitmap per document.

A line's key is the line without white space at its ends, with A to Z in lower case. A key of at
least ``min_chars`` code points that is found in at least ``min_docs`` documents stays only in the
document with the largest id. A null or empty text is one empty line. For null and repeated ids,
see ``corpus``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    array_repeat,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    dense_rank,
    desc,
    first,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    sha2,
    sort_array,
    split,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from reeltally.llm.corpus import (
    WHITE_SPACE,
    coalesce_to_empty,
    apply_text_edits,
    select_texts,
    deduplicate_by_doc_id,
)
from reeltally.llm.runtime import checkpoint, get_shuffle_partitions
from reeltally.operators.joins import shard_count

MIN_CHARS = 40
MIN_DOCS = 5

# A hash is crowded if its lines fill more than this share of an average range.
CROWDED_SHARE = 0.5
HASH_BYTES = 16

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """The documents, with all their columns, without the lines that they lose."""
    docs = deduplicate_by_doc_id(docs)
    bitmaps = _build_bitmaps(select_texts(docs), min_chars, min_docs)
    return apply_text_edits(
        docs, bitmaps, lambda runs: apply_keep_bitmap(coalesce_to_empty("text"), runs)
    )


def compute_keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """``doc_id`` and ``keep_runs`` of each document that loses a line.

    The runs are numbers of lines to keep and to drop in turn, and all further lines are kept:
    ``[0, 2, 5, 1]`` drops lines 0, 1 and 7.
    """
    return _build_bitmaps(
        deduplicate_by_doc_id(select_texts(docs)), min_chars, min_docs
    )


def apply_keep_bitmap(text: Column, keep_runs: Column) -> Column:
    """The lines that a bitmap keeps, joined again. A null bitmap keeps all."""
    bits = flatten(
        transform(keep_runs, lambda size, run: array_repeat(run % 2 == 0, size))
    )
    lines = zip_with(
        split(text, "\n"), bits, lambda line, keep: when(keep.isNull() | keep, line)
    )
    return when(keep_runs.isNull(), text).otherwise(array_join(lines, "\n"))


def count_dropped_lines(keep_runs: Column) -> Column:
    """How many lines a bitmap drops."""
    drops = F.filter(keep_runs, lambda _, run: run % 2 == 1)
    return zeroifnull(
        aggregate(drops, lit(0).cast("bigint"), lambda total, run: total + run)
    )


def _build_bitmaps(texts: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    losers = _find_duplicate_lines(checkpoint(_hash_lines(texts, min_chars)), min_docs)
    dropped = col("dropped")
    after = transform(dropped, lambda position: position + 1)
    flips = sort_array(
        concat(array_except(dropped, after), array_except(after, dropped))
    )
    runs = transform(
        "flips", lambda flip, run: flip - zeroifnull(get("flips", run - 1))
    )
    return (
        losers.groupBy("doc_id")
        .agg(collect_list("position").alias("dropped"))
        .select("doc_id", flips.alias("flips"))
        .select("doc_id", runs.alias("keep_runs"))
    )


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    line = col("line")
    # ``lower`` is much faster than ``translate``, but would also fold letters beyond ASCII.
    key = when(length(line) == octet_length(line), lower(line)).otherwise(
        translate(line, _CAPITALS, _CAPITALS.lower())
    )
    digest = unhex(sha2(key, 256).substr(1, 2 * HASH_BYTES))
    return (
        texts.select(
            "doc_id", posexplode(split("text", "\n")).alias("position", "line")
        )
        .withColumn("line", btrim(line, lit(WHITE_SPACE)))
        .where(length(line) >= min_chars)
        .select(digest.alias("hash"), "doc_id", "position")
    )


def _find_duplicate_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """The lines that follow their keeper's in the sorted ranges.

    The windows run on the ranges as they lie. A crowded hash is cut into slices that may fall in
    different ranges, so its keeper and its number of documents come from an aggregate instead.
    """
    group = ["hash", "slice"]
    latest_first = desc("doc_id")
    stream = Window.partitionBy(*group).orderBy(latest_first)
    so_far = stream.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    holders = F.max("holder").over(Window.partitionBy(*group))
    return (
        lines.join(broadcast(_find_skewed_hashes(lines)), "hash", "left")
        .withColumn("slice", pmod(xxhash64("doc_id", "position"), "slices"))
        .repartitionByRange(*group)
        .sortWithinPartitions(*group, latest_first, "position")
        .withColumn("keeper", coalesce("keeper", first("doc_id").over(so_far)))
        .withColumn("holder", dense_rank().over(stream))
        .withColumn("holders", coalesce("holders", holders))
        .where((col("holders") >= min_docs) & (col("doc_id") != col("keeper")))
        .select("doc_id", "position")
    )


def _find_skewed_hashes(lines: DataFrame) -> DataFrame:
    """There are at most ``1 / CROWDED_SHARE`` of them per range, so they can be broadcast."""
    slice_size = (
        int(CROWDED_SHARE * lines.count() / get_shuffle_partitions(lines.sparkSession))
        + 1
    )
    crowded = lines.groupBy("hash").count().where(col("count") > slice_size)
    return checkpoint(
        lines.join(broadcast(crowded), "hash", "left_semi")
        .groupBy("hash")
        .agg(
            F.max("doc_id").alias("keeper"),
            count_distinct("doc_id").alias("holders"),
            shard_count(count("*"), slice_size).alias("slices"),
        )
    )
