"""Paragraph and passage deduplication across documents, using MinHash LSH.

1. Every line of at least ``min_words`` words is a paragraph. Exact duplicates share one graph node.
2. Nodes whose MinHash signatures match in a band are assigned to the same bucket.
3. Within each bucket, edges are determined by the exact Jaccard similarity of word shingles.
4. Each connected component is retained only in the document with the smallest id that contains it.

A passage quoted inside an unrelated paragraph does not make that paragraph similar to any other.
Every window of ``passage_words`` words is therefore also keyed by its minimizer, the lowest-hashing
shingle of four fifths of the window length. This acts as a single-band MinHash on which identical
windows always collide. A minimizer is also removed if an earlier document contains one with the
same 128-bit hash. As a result, no such window remains in two documents, though up to a fifth of a
window may remain at either end of a passage.

Duplicates within a single document are not removed. Null, empty and short texts are unchanged. See
``corpus`` for the handling of null and duplicate ids.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    split,
    struct,
)
from xxhash import xxh3_128_digest

from reeltally.llm.arrays import (
    MIX_A,
    merge_spans,
    is_duplicated,
    is_run_start,
    window_minimizers,
)
from reeltally.llm.bucket_links import build_similarity_edges
from reeltally.llm.corpus import apply_text_edits, select_texts, deduplicate_by_doc_id
from reeltally.llm.minhash import Banding
from reeltally.llm.runtime import (
    Batches,
    Columns,
    checkpoint,
    iter_blocks,
    map_batches,
    map_texts,
)
from reeltally.llm.words import Words, shingle_hashes
from reeltally.operators.components import connected_components
from reeltally.operators.joins import salted_join

_WORD_PATTERN = re.compile(rb"(\S+)")


@dataclass(frozen=True)
class ParagraphDedupConfig:
    """Duplicate matching settings. ``recall`` applies to pairs at the ``similarity`` threshold."""

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    min_words: int = 20
    passage_words: int = 50

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= min(self.min_words, self.passage_words):
            raise ValueError(
                "paragraphs and passages must be long enough to hold a shingle"
            )


def dedup_paragraphs(
    docs: DataFrame, matching: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Remove duplicate paragraphs and passages from the documents, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_spans = _compute_duplicate_spans(select_texts(docs), matching)
    return apply_text_edits(
        docs, duplicate_spans, lambda spans: remove_words(col("text"), spans)["text"]
    )


def find_duplicate_spans(
    docs: DataFrame, matching: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that has words to remove.

    Each span has a zero-based ``start`` and a ``length``, both in words. Spans may overlap.
    """
    return checkpoint(
        _compute_duplicate_spans(deduplicate_by_doc_id(select_texts(docs)), matching)
    )


def cluster_paragraphs(
    docs: DataFrame, matching: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Return each paragraph that has an exact or near duplicate, along with its cluster.

    ``class_id`` identifies the cluster and ``keeper`` is the id of the document that retains it.
    A paragraph is identified by ``doc_id``, ``line``, and its ``start`` and ``length`` in words.
    """
    return _compute_paragraph_clusters(
        deduplicate_by_doc_id(select_texts(docs)), matching
    )


def remove_words(text: Column, spans: Column) -> Column:
    """Remove word spans, returning a struct of ``text``, ``removed_words`` and ``cuts``.

    ``cuts`` is the number of contiguous ranges removed. A range inside the text is replaced with a
    newline if it contains or borders one, and with a space otherwise.
    """
    return map_texts(
        text, _remove_spans, "text string, removed_words bigint, cuts bigint", spans
    )


def _compute_duplicate_spans(
    texts: DataFrame, matching: ParagraphDedupConfig
) -> DataFrame:
    passages = checkpoint(_find_duplicate_passages(texts, matching.passage_words))
    paragraphs = _compute_paragraph_clusters(texts, matching).where(
        col("doc_id") != col("keeper")
    )
    spans = sort_array(collect_list(struct("start", "length"))).alias("spans")
    return (
        paragraphs.select(passages.columns).union(passages).groupBy("doc_id").agg(spans)
    )


def _compute_paragraph_clusters(
    texts: DataFrame, matching: ParagraphDedupConfig
) -> DataFrame:
    signatures = _compute_paragraph_signatures(texts, matching)
    paragraphs = checkpoint(
        signatures.withColumn("node", monotonically_increasing_id())
    )
    bucket_members = checkpoint(_find_band_collisions(paragraphs))
    nodes = checkpoint(
        paragraphs.groupBy("digest").agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("keeper"),
            count("*").alias("copies"),
        )
    )
    candidate_nodes = nodes.join(bucket_members, "node", "left_semi").join(
        paragraphs, "node"
    )
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line", "text")
    )
    candidates = candidate_nodes.join(lines, ["doc_id", "line"]).select(
        "node", "copies", "length", "text"
    )
    edges = build_similarity_edges(
        bucket_members,
        checkpoint(candidates),
        matching.shingle_words,
        matching.similarity,
    )
    clustered_nodes = checkpoint(
        nodes.join(connected_components(edges.distinct()), "node", "left")
        .where(col("component").isNotNull() | (col("copies") > 1))
        .select("digest", "keeper", coalesce("component", "node").alias("class_id"))
    )
    retained_docs = clustered_nodes.groupBy("class_id").agg(
        F.min("keeper").alias("keeper")
    )
    clusters = salted_join(clustered_nodes.drop("keeper"), retained_docs, "class_id")
    return salted_join(paragraphs, clusters, "digest").select(
        "doc_id", "line", "start", "length", "class_id", "keeper"
    )


def _compute_paragraph_signatures(
    texts: DataFrame, matching: ParagraphDedupConfig
) -> DataFrame:
    banding = Banding.tuned(matching.similarity, matching.recall)

    def compute_signatures(batches: Batches) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            doc_lines = pc.split_pattern(block["text"], "\n")
            lines = doc_lines.flatten()
            line_offsets = doc_lines.offsets.to_numpy()
            words = Words.split(lines)
            paragraph_indices = np.flatnonzero(words.counts >= matching.min_words)
            row_indices = np.searchsorted(line_offsets, paragraph_indices, "right") - 1
            starts = words.offsets[paragraph_indices]
            ends = words.offsets[paragraph_indices + 1]
            hashes = shingle_hashes(words.hashes(), matching.shingle_words)
            band_keys = banding.keys(
                hashes, starts, ends - matching.shingle_words + 1
            ).T.ravel()
            paragraph_bytes = (
                lines.take(paragraph_indices)
                .cast(pa.binary())
                .to_numpy(zero_copy_only=False)
            )
            yield {
                "doc_id": block["doc_id"].take(row_indices),
                "line": paragraph_indices - line_offsets[row_indices],
                "start": starts - words.offsets[line_offsets[row_indices]],
                "length": ends - starts,
                "digest": list(map(xxh3_128_digest, paragraph_bytes)),
                "bands": band_keys.view(f"V{8 * banding.bands}").tolist(),
            }

    schema = (
        "doc_id bigint, line int, start int, length int, digest binary, bands binary"
    )
    return map_batches(texts, compute_signatures, schema)


def _find_band_collisions(paragraphs: DataFrame) -> DataFrame:
    """Return ``bucket`` and ``node`` for band keys shared by distinct paragraphs."""

    def explode_bands(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            band_keys = np.frombuffer(b"".join(batch["bands"].to_pylist()), np.int64)
            nodes = np.repeat(batch["node"].to_numpy(), len(band_keys) // len(batch))
            yield {
                "bucket": band_keys,
                "node": nodes,
                "follower": _compute_duplicate_salts(nodes, band_keys),
                "collided": is_duplicated(band_keys),
            }

    distinct_paragraphs = paragraphs.groupBy("digest", "bands").agg(
        F.min("node").alias("node")
    )
    schema = "bucket bigint, node bigint, follower bigint, collided boolean"
    return (
        map_batches(
            distinct_paragraphs.drop("digest").sortWithinPartitions("node"),
            explode_bands,
            schema,
        )
        .withColumn("size", count("*").over(Window.partitionBy("bucket", "follower")))
        .where(col("collided") | (col("size") > 1))
        .select("bucket", "node")
    )


def _find_duplicate_passages(texts: DataFrame, window_size: int) -> DataFrame:
    shingle_size = window_size - window_size // 5

    def select_minimizers(block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = Words.split(block["text"])
        hashes = words.hashes()
        row_indices = np.repeat(np.arange(len(block)), words.counts)
        keys = shingle_hashes(hashes, shingle_size)
        check_hashes = shingle_hashes(hashes, shingle_size, MIX_A)
        minimizers = window_minimizers(keys, window_size - shingle_size + 1)
        minimizers = minimizers[
            row_indices[: len(minimizers)] == row_indices[window_size - 1 :]
        ]
        positions = minimizers[is_run_start(minimizers)]
        doc_ids = block["doc_id"].to_numpy()[row_indices[positions]]
        starts = positions - words.offsets[row_indices[positions]]
        return (
            keys[positions].view(np.int64),
            check_hashes[positions].view(np.int64),
            doc_ids,
            starts,
        )

    def emit_minimizers(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            column_chunks = zip(
                *map(select_minimizers, iter_blocks([batch])), strict=True
            )
            keys, check_hashes, doc_ids, starts = map(np.concatenate, column_chunks)
            yield {
                "key": keys,
                "check": check_hashes,
                "doc_id": doc_ids,
                "start": starts,
                "follower": _compute_duplicate_salts(doc_ids, keys, check_hashes),
            }

    schema = "key bigint, check bigint, doc_id bigint, start int, follower bigint"
    return (
        map_batches(texts.sortWithinPartitions("doc_id"), emit_minimizers, schema)
        .withColumn(
            "keeper",
            F.min("doc_id").over(Window.partitionBy("key", "check", "follower")),
        )
        .where(col("follower").isNotNull() | (col("doc_id") != col("keeper")))
        .select("doc_id", "start", lit(shingle_size).alias("length"))
    )


def _compute_duplicate_salts(ids: np.ndarray, *keys: np.ndarray) -> pa.Array:
    """Return each row's id if a smaller id has the same key in this batch, and null otherwise.

    A non-null value marks the row as a known duplicate before any shuffle. It also salts the key,
    so a hot key sends only one id per batch to the task that resolves the remaining rows.
    """
    dup_indices = np.flatnonzero(is_duplicated(keys[0]))
    dup_indices = dup_indices[
        np.lexsort([ids[dup_indices], *(key[dup_indices] for key in keys)])
    ]
    is_group_start = is_run_start(*(key[dup_indices] for key in keys))
    is_min_id = np.ones(len(ids), bool)
    is_min_id[dup_indices] = (
        ids[dup_indices]
        == ids[dup_indices[is_group_start]][np.cumsum(is_group_start) - 1]
    )
    return pa.array(ids, mask=is_min_id)


def _remove_spans(data: bytes, spans: pa.ListScalar) -> tuple[bytes, int, int]:
    if not spans.is_valid:
        return data, 0, 0
    starts, lengths = (field.to_numpy() for field in spans.values.flatten())
    starts, ends = merge_spans(starts, starts + lengths)
    # Whitespace and words alternate: word ``i`` is at index ``2 * i + 1``.
    parts = _WORD_PATTERN.split(data)
    for first, last in zip((2 * starts).tolist(), (2 * ends).tolist(), strict=True):
        separator = b"\n" if b"\n" in b"".join(parts[first : last + 1 : 2]) else b" "
        is_interior = 0 < first and last < len(parts) - 1
        parts[first : last + 1] = [
            separator if is_interior else b"",
            *[b""] * (last - first),
        ]
    return b"".join(parts), int((ends - starts).sum()), len(starts)
