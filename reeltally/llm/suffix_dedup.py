"""Exact substring deduplication with a sharded, depth-limited suffix array.

A byte is removed if it lies in a substring of length ``min_bytes`` that also occurs in a document
with a smaller id. Substrings never span documents and are matched against the original input.

1. The suffixes of all texts are bucketed by anchor (see ``suffix_runs``), and the buckets are
   hash-partitioned into shards of bounded size, so equal suffixes land in the same shard.
2. Each shard sorts its buckets with deep-shallow sorting: first whole runs, which resolves long
   duplicates with one comparison per run, then the individual suffixes of the remaining runs. A
   suffix is a duplicate if it sorts after an equal suffix from a document with a smaller id.
3. The duplicates are grouped by document and removed from its text.

Map tasks sort and deduplicate their runs before the shuffle, so heavily duplicated text cannot
overload a shard. A skewed anchor with too many runs for one bucket is partitioned by suffix hash.

Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. See ``corpus``
for how null and duplicate ids are handled.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, desc, flatten
from zstandard import (
    ZstdCompressionDict,
    ZstdCompressor,
    ZstdDecompressor,
    ZstdError,
    train_dictionary,
)

from reeltally.llm.arrays import isin_sorted, merge_spans, is_duplicated, is_run_start
from reeltally.llm.corpus import select_texts, deduplicate_by_doc_id
from reeltally.llm.deep_shallow import rank_suffixes
from reeltally.llm.runtime import (
    Batches,
    Columns,
    checkpoint,
    iter_blocks,
    map_batches,
    get_shuffle_partitions,
)
from reeltally.llm.suffix_runs import MAX_DEPTH, MIN_DEPTH, Runs

MIN_BYTES = 50

# Number of runs or suffixes a task sorts at a time. Also the target shard size.
SORT_SIZE = 200_000
SHARDS_PER_TASK = 64

# Sample every n-th run to size the shards and detect skew. Affects load balance, never the result.
TALLY_EVERY = 256
CROWDED_RUNS = 10_000
MAX_CROWDED_ANCHORS = 2_000_000

# With many shards, shuffle payloads are too small to compress well individually, so they share a
# Zstandard dictionary trained on this many runs.
DICTIONARY_RUNS = 20_000
DICTIONARY_BYTES = 2**15

# A finding is a match record for ``count`` consecutive suffixes of a document from ``start``. If
# ``shift`` is 0, they are duplicates. Otherwise they equal the suffixes ``shift`` bytes earlier in
# the same document, and are removed only if those are.
_FINDING = ("doc_id", "start", "count", "shift")
_PARCEL_SCHEMA = "shard int, places binary, text binary, findings binary"

Codec = Callable[[bytes], bytes]


def dedup_substrings(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, maximal removed ``spans`` and ``kept`` bytes.

    A span holds ``start`` and ``end`` byte offsets into the UTF-8 text. It may split a multi-byte
    character, so ``kept`` is binary.
    """
    if not MIN_DEPTH <= min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must be from {MIN_DEPTH} to {MAX_DEPTH}")
    texts = deduplicate_by_doc_id(select_texts(docs)).withColumn(
        "text", col("text").cast("binary")
    )
    findings = (
        checkpoint(_find_repeats(texts, min_bytes))
        .groupBy("doc_id")
        .agg(flatten(collect_list(array(*_FINDING[1:]))).alias("findings"))
    )

    def remove_spans(batches: Batches) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            sizes, spans, kept = [], [], []
            for data, matches in zip(
                block["text"].to_pylist(), block["findings"], strict=True
            ):
                doc_spans = _compute_removal_spans(matches.values, len(data), min_bytes)
                span_pairs = pairwise([(0, 0), *doc_spans, (len(data), len(data))])
                sizes.append(len(data))
                spans.append(doc_spans)
                kept.append(
                    b"".join(data[left[1] : right[0]] for left, right in span_pairs)
                )
            yield {
                "doc_id": block["doc_id"],
                "n_bytes": sizes,
                "spans": spans,
                "kept": kept,
            }

    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start int, end int>>, kept binary"
    return map_batches(texts.join(findings, "doc_id", "left"), remove_spans, schema)


def _find_repeats(texts: DataFrame, depth: int) -> DataFrame:
    spark, sort_size = texts.sparkSession, SORT_SIZE
    sample_df = checkpoint(_sample_anchors_and_text(texts, depth))
    skewed_anchors = spark.sparkContext.broadcast(_find_skewed_anchors(sample_df))
    zstd_dict = _train_compression_dictionary(sample_df)
    num_shards = max(
        get_shuffle_partitions(spark), sample_df.count() * TALLY_EVERY // sort_size
    )
    num_partitions = max(get_shuffle_partitions(spark), num_shards // SHARDS_PER_TASK)

    def shard_runs(batches: Batches) -> Iterator[Columns]:
        compress = ZstdCompressor(dict_data=ZstdCompressionDict(zstd_dict)).compress
        chunks = (chunk for batch in batches for chunk in Runs.cut(batch, depth))
        for run_batch in _batch_runs(chunks, sort_size):
            runs, findings = _deduplicate_runs(run_batch)
            anchors = runs.anchor_hashes()
            is_skewed = isin_sorted(anchors, skewed_anchors.value)
            yield _build_shuffle_rows(
                runs.where(~is_skewed),
                anchors[~is_skewed] % num_shards,
                findings,
                compress,
            )
            for group in runs.where(is_skewed).in_groups(
                np.flatnonzero(is_skewed), sort_size
            ):
                suffixes, findings = _deduplicate_runs(group.singles())
                yield _build_shuffle_rows(
                    suffixes, suffixes.suffix_hashes() % num_shards, findings, compress
                )

    def sort_shards(batches: Batches) -> Iterator[Columns]:
        decompress = ZstdDecompressor(ZstdCompressionDict(zstd_dict)).decompress
        for _, parts in groupby(
            _split_batches_by_shard(batches), lambda part: part["shard"][0]
        ):
            findings = np.concatenate(
                list(_sort_shard(parts, depth, sort_size, decompress))
            )
            yield dict(zip(_FINDING, findings.T, strict=True))

    payloads_df = map_batches(
        texts.sortWithinPartitions("doc_id"), shard_runs, _PARCEL_SCHEMA
    )
    shuffled_df = payloads_df.repartitionById(
        num_partitions, "shard"
    ).sortWithinPartitions("shard")
    return map_batches(
        shuffled_df, sort_shards, "doc_id bigint, start int, count int, shift int"
    )


def _sample_anchors_and_text(texts: DataFrame, depth: int) -> DataFrame:
    stride = TALLY_EVERY

    def sample_runs(batches: Batches) -> Iterator[Columns]:
        chunks = (
            chunk for batch in batches for chunk in Runs.cut(batch, depth, stride)
        )
        for runs in _batch_runs(chunks, SORT_SIZE):
            _, run_texts = runs.pack(np.arange(len(runs)))
            yield {"anchor": runs.anchor_hashes().view(np.int64), "text": run_texts}

    return map_batches(texts, sample_runs, "anchor bigint, text binary")


def _find_skewed_anchors(sample_df: DataFrame) -> np.ndarray:
    skewed_df = (
        sample_df.groupBy("anchor")
        .count()
        .where(col("count") * TALLY_EVERY > CROWDED_RUNS)
        .orderBy(desc("count"), "anchor")
        .limit(MAX_CROWDED_ANCHORS)
    )
    return np.sort(skewed_df.toArrow()["anchor"].to_numpy().view(np.uint64))


def _train_compression_dictionary(sample_df: DataFrame) -> bytes:
    """Train a Zstandard dictionary, or return empty bytes if there is too little sample text."""
    samples = [bytes(row.text) for row in sample_df.take(DICTIONARY_RUNS)]
    try:
        return train_dictionary(DICTIONARY_BYTES, samples, k=64, d=6).as_bytes()
    except ZstdError:
        return b""


def _batch_runs(chunks: Iterable[Runs], size: int) -> Iterator[Runs]:
    buffer, num_runs = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_runs += len(chunk)
        if num_runs >= size:
            yield Runs.join(buffer)
            buffer, num_runs = [], 0
    if num_runs:
        yield Runs.join(buffer)


def _build_shuffle_rows(
    runs: Runs, shard_ids: np.ndarray, findings: np.ndarray, compress: Codec
) -> Columns:
    """Build one row of compressed runs per shard, plus one row carrying the map-side findings."""
    order = np.argsort(shard_ids, kind="stable")
    shard_starts = np.flatnonzero(is_run_start(shard_ids[order]))
    locations, texts = runs.take(order).pack(shard_starts)
    findings_shard = int(shard_ids[0]) if len(runs) else 0
    return {
        "shard": [*shard_ids[order[shard_starts]].tolist(), findings_shard],
        "places": [*locations, b""],
        "text": [*map(compress, texts), b""],
        "findings": [b""] * len(shard_starts) + [findings.tobytes()],
    }


def _split_batches_by_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        shard_starts = np.flatnonzero(is_run_start(block["shard"].to_numpy()))
        for start, end in pairwise([*shard_starts, len(block)]):
            yield block.slice(start, end - start)


def _sort_shard(
    parts: Batches, depth: int, size: int, decompress: Codec
) -> Iterator[np.ndarray]:
    buffer, num_new_runs = [], 0
    for part in parts:
        locations, texts, findings = (
            list(filter(None, column.to_numpy(zero_copy_only=False)))
            for column in part.columns[1:]
        )
        yield np.frombuffer(b"".join(findings), np.int64).reshape(-1, len(_FINDING))
        if texts:
            buffer.append(Runs.unpack(locations, map(decompress, texts), depth))
            num_new_runs += len(buffer[-1])
        if num_new_runs > 2 * size:
            # Every map task may send a copy of a common run, so deduplicate incrementally.
            runs, findings = _deduplicate_runs(Runs.join(buffer))
            buffer, num_new_runs = [runs], 0
            yield findings
    if buffer:
        runs = Runs.join(buffer)
        buffer.clear()
        runs, findings = _deduplicate_runs(runs.where(runs.may_repeat()))
        yield findings
        runs = runs.where(runs.may_repeat())
        for buckets in runs.in_groups(runs.anchor_hashes(), size):
            yield _deduplicate_runs(buckets.singles())[1]


def _deduplicate_runs(runs: Runs) -> tuple[Runs, np.ndarray]:
    """Sort each bucket and return the first occurrence of each run, plus findings for the rest."""
    anchors = runs.anchor_hashes()
    candidates = np.flatnonzero(is_duplicated(anchors))
    candidates = candidates[np.argsort(anchors[candidates])]
    is_start = is_run_start(anchors[candidates])
    ranks = rank_suffixes(
        runs.take(candidates).digits(),
        np.flatnonzero(is_start)[np.cumsum(is_start) - 1],
    )

    is_tied = np.bincount(ranks)[ranks] > 1
    candidates = candidates[is_tied]
    ranks = ranks[is_tied]
    order = np.lexsort([runs.start[candidates], runs.doc[candidates], ranks])
    suffix_array = candidates[order]
    is_first = is_run_start(ranks[order])
    doc_ids = runs.doc[suffix_array]
    start = runs.start[suffix_array]
    in_first_document = doc_ids == doc_ids[is_first][np.cumsum(is_first) - 1]
    shift = np.where(in_first_document, start - np.roll(start, 1), 0)
    findings = np.column_stack([doc_ids, start, runs.count[suffix_array], shift])[
        ~is_first
    ]

    keep_mask = np.ones(len(runs), bool)
    keep_mask[suffix_array[~is_first]] = False
    return runs.where(keep_mask), _merge_adjacent_matches(findings)


def _merge_adjacent_matches(findings: np.ndarray) -> np.ndarray:
    findings = findings[np.lexsort([findings[:, 1], findings[:, 0]])]
    doc_ids, start, count, shift = findings.T
    is_start = is_run_start(doc_ids, shift) | (start != np.roll(start + count, 1))
    merged = findings[is_start]
    merged[:, 2] = (start + count)[np.roll(is_start, -1)] - start[is_start]
    return merged


def _compute_removal_spans(
    findings: pa.Array | None, size: int, depth: int
) -> list[tuple[int, int]]:
    if findings is None:
        return []
    matches = findings.to_numpy().reshape(-1, 3)
    if matches[:, 2].all():
        return []
    duplicate_mask = np.zeros(size, bool)
    for start, count, shift in matches[np.argsort(matches[:, 0])].tolist():
        source_mask = duplicate_mask[start - shift : start][:count]
        duplicate_mask[start : start + count] = (
            np.resize(source_mask, count) if shift else True
        )
    boundaries = np.flatnonzero(np.diff(duplicate_mask, prepend=False))
    starts, ends = merge_spans(boundaries[::2], boundaries[1::2] + depth - 1)
    return list(zip(starts.tolist(), ends.tolist(), strict=True))
