"""Block-partitioned multiplication with the rating matrix, for jobs that multiply repeatedly.

A join shuffles one value per rating. Instead, users are hash-partitioned into a few large *blocks*,
which are serialized and cached once. A movie's values are sent once to each block that rates it,
and each block returns one partial sum. Per-user sums are computed locally within a task.

Fewer blocks mean less shuffled data, so the work is also parallelized over column *strips* of the
values. A task holds one strip for one block's movies and streams that block's users one *chunk* at
a time. Blocks are stored in an RDD because a DataFrame cogroup would load each one fully.
"""

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched, groupby
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    collect_list,
    count,
    explode,
    lit,
)

from reeltally.operators.joins import assign_shard
from reeltally.scratch import materialize_with_metrics

ENTRIES_PER_CHUNK = 500_000
ENTRIES_PER_BLOCK = 150_000_000
MOVIES_PER_BLOCK = 10_000_000
CORES_PER_BLOCK = 8
MIN_BLOCKS = 2
STRIP_WIDTH = 4

_PACKED = "address int, packed binary"
_HASH_FACTOR = 0x9E3779B97F4A7C15

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps per-user sums (one row per value) and per-user entry counts to the rows to sum per movie.
ResponseFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class UserBlocks:
    """A rating matrix partitioned into blocks of users.

    The input must be materialized, with one ``weight`` per integer ``user_id`` and ``movie_id``.
    ``movies`` holds each movie's rater count (``audience``) and the ``blocks`` that rate it. The
    multiplication methods accept any DataFrame that contains all those movies and their ``blocks``,
    along with column expressions for their values.
    """

    def __init__(self, entries: DataFrame) -> None:
        num_entries, num_movies = entries.agg(
            count("*"), approx_count_distinct("movie_id")
        ).first()
        num_cores = entries.sparkSession.sparkContext.defaultParallelism
        block_capacity = (
            ENTRIES_PER_BLOCK if num_movies <= MOVIES_PER_BLOCK else MOVIES_PER_BLOCK
        )
        num_blocks = max(
            MIN_BLOCKS,
            num_cores // CORES_PER_BLOCK,
            math.ceil(num_entries / block_capacity),
        )
        self._chunk_count = num_blocks * max(
            math.ceil(num_entries / num_blocks / ENTRIES_PER_CHUNK), 1
        )
        chunk_id = assign_shard("user_id", lit(self._chunk_count))

        self._chunks = (
            entries.select("user_id", "movie_id", "weight", chunk_id.alias("chunk"))
            .repartitionById(self._chunk_count, "chunk")
            .groupBy("chunk")
            .applyInArrow(lambda table: _serialize_chunk(table, num_blocks), _PACKED)
            .rdd.partitionBy(num_blocks)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        num_users = self._chunks.map(
            lambda record: len(pickle.loads(record[1]).user_ids)
        ).sum()
        self.movies, metrics = materialize_with_metrics(
            entries.groupBy("movie_id", (chunk_id % num_blocks).alias("block"))
            .count()
            .groupBy("movie_id")
            .agg(
                F.sum("count").alias("audience"), collect_list("block").alias("blocks")
            ),
            movies=count("*"),
        )
        self.mean_basket = num_entries / max(num_users, 1)
        self.mean_audience = num_entries / max(metrics["movies"], 1)

    def to_users(self, movies: DataFrame, values: Sequence[Column]) -> DataFrame:
        """Return a ``vector`` per user with the weighted sums of their movies' values."""
        return self._product(movies, values, _compute_user_sums, "user_id").select(
            "user_id", "vector"
        )

    def through_users(
        self, movies: DataFrame, values: Sequence[Column], respond: ResponseFunction
    ) -> DataFrame:
        """Return ``self.movies`` with a ``vector`` of weighted sums of the per-user responses.

        ``respond`` is called with the per-user sums for one strip of the values at a time.
        """
        sums = partial(_compute_movie_sums, respond=respond, parts=self._chunk_count)
        return self._product(movies, values, sums, "movie_id").withColumnRenamed(
            "size", "audience"
        )

    def _product(
        self, movies: DataFrame, values: Sequence[Column], sums: Callable, key: str
    ) -> DataFrame:
        def multiply_strip(strip: int, columns: Sequence[Column]) -> DataFrame:
            value_columns = {
                f"value_{index}": column for index, column in enumerate(columns)
            }
            vector_batches = (
                movies.withColumns(value_columns)
                .select(explode("blocks"), "movie_id", *value_columns)
                .mapInArrow(_serialize_vector_batches, _PACKED)
                .rdd.partitionBy(self._chunks.getNumPartitions())
            )
            # A union of co-partitioned RDDs concatenates matching partitions without a shuffle.
            partial_sums = vector_batches.union(self._chunks).mapPartitions(
                partial(_multiply_block, sums, strip)
            )
            return movies.sparkSession.createDataFrame(
                partial_sums, _PACKED, verifySchema=False
            )

        strip_dfs = [
            multiply_strip(*strip) for strip in enumerate(batched(values, STRIP_WIDTH))
        ]
        schema = f"{key} bigint, size bigint, blocks array<int>, vector array<double>"
        grouped = reduce(DataFrame.union, strip_dfs).groupBy("address")
        return grouped.applyInArrow(
            lambda table: _merge_partial_sums(table, key), schema
        )


def _serialize_chunk(table: pa.Table, blocks: int) -> pa.Table:
    """Serialize a chunk's entries sorted by movie, with users and weights dictionary-encoded."""
    table = table.sort_by([("movie_id", "ascending"), ("user_id", "ascending")])
    chunk = SimpleNamespace(number=table["chunk"][0].as_py())
    chunk.movie_ids, rater_counts = np.unique_counts(table["movie_id"].to_numpy())
    chunk.user_ids, user_codes = np.unique_inverse(table["user_id"].to_numpy())
    chunk.weights, weight_codes = np.unique_inverse(table["weight"].to_numpy())
    chunk.raters, chunk.users, chunk.levels = (
        arr.astype(np.min_scalar_type(arr.max()))
        for arr in (rater_counts, user_codes, weight_codes)
    )
    return pa.table(_to_keyed_batch(chunk.number % blocks, chunk))


def _serialize_vector_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids, movie_ids, *values = (column.to_numpy() for column in batch.columns)
        values = np.array(values)
        for block_id, indices in _group_indices_by_label(block_ids):
            yield _to_keyed_batch(
                block_id, (block_id, movie_ids[indices], values[:, indices])
            )


def _multiply_block(
    sums: Callable, strip: int, records: Iterable[tuple]
) -> Iterator[tuple]:
    """Compute a block's partial sums. ``records`` must list its vector batches, then its chunks."""
    records_by_type = groupby((pickle.loads(payload) for _, payload in records), type)
    for _, vector_batches in records_by_type:
        block_id, movie_ids, values = _deserialize_vector_batches(list(vector_batches))
        _, chunks = next(records_by_type)
        for address, ids, counts, totals in sums(movie_ids, values, chunks):
            # All strips of a block share the same ids and counts, so only the first one emits them.
            yield address, pickle.dumps(
                (strip, block_id, totals, None if strip else (ids, counts))
            )


def _deserialize_vector_batches(
    vector_batches: Sequence[tuple],
) -> tuple[int, np.ndarray, np.ndarray]:
    block_ids, id_arrays, value_arrays = zip(*vector_batches, strict=True)
    movie_ids = np.sort(np.concatenate(id_arrays))
    values = np.empty((len(value_arrays[0]), len(movie_ids)))
    for batch_ids, batch_values in zip(id_arrays, value_arrays, strict=True):
        values[:, np.searchsorted(movie_ids, batch_ids)] = batch_values
    return block_ids[0], movie_ids, values


def _compute_user_sums(
    movie_ids: np.ndarray, values: np.ndarray, chunks: Iterable
) -> Iterator[tuple]:
    for chunk in chunks:
        totals = _sum_per_user(
            chunk, values[:, np.searchsorted(movie_ids, chunk.movie_ids)]
        )
        yield chunk.number, chunk.user_ids, np.bincount(chunk.users), totals


def _compute_movie_sums(
    movie_ids: np.ndarray,
    values: np.ndarray,
    chunks: Iterable,
    respond: ResponseFunction,
    parts: int,
) -> Iterator[tuple]:
    rater_counts = np.zeros(len(movie_ids), np.int64)
    totals = None
    for chunk in chunks:
        indices = np.searchsorted(movie_ids, chunk.movie_ids)
        responses = respond(
            _sum_per_user(chunk, values[:, indices]), np.bincount(chunk.users)
        )
        if totals is None:
            totals = np.zeros((len(responses), len(movie_ids)))
        totals[:, indices] += _sum_per_movie(chunk, responses)
        rater_counts[indices] += chunk.raters
    hashes = movie_ids.astype(np.uint64) * np.uint64(_HASH_FACTOR) >> 32
    for partition_id, indices in _group_indices_by_label(hashes % parts):
        yield partition_id, movie_ids[indices], rater_counts[indices], totals[
            :, indices
        ]


def _sum_per_user(chunk: SimpleNamespace, values: np.ndarray) -> np.ndarray:
    user_codes = chunk.users.astype(np.intp)
    weights = chunk.weights[chunk.levels]
    return np.array(
        [
            np.bincount(user_codes, np.repeat(row, chunk.raters) * weights)
            for row in values
        ]
    )


def _sum_per_movie(chunk: SimpleNamespace, values: np.ndarray) -> np.ndarray:
    user_codes = chunk.users.astype(np.intp)
    weights = chunk.weights[chunk.levels]
    offsets = np.cumsum(chunk.raters, dtype=np.intp) - chunk.raters
    return np.array(
        [np.add.reduceat(row[user_codes] * weights, offsets) for row in values]
    )


def _merge_partial_sums(table: pa.Table, key: str) -> pa.Table:
    """Add up the partial sums across blocks and concatenate the strips into one vector per key."""
    partials = sorted(
        map(pickle.loads, table["packed"].to_pylist()), key=lambda record: record[:2]
    )
    metadata_by_block = {
        block_id: metadata for strip, block_id, _, metadata in partials if not strip
    }
    id_arrays, count_arrays = zip(*metadata_by_block.values(), strict=True)
    ids, id_codes = np.unique_inverse(np.concatenate(id_arrays))
    block_ids = np.repeat(list(metadata_by_block), list(map(len, id_arrays)))
    vectors = [
        np.bincount(id_codes, row)
        for _, strip_partials in groupby(partials, lambda record: record[0])
        for row in np.hstack([totals for _, _, totals, _ in strip_partials])
    ]
    return pa.table(
        {
            key: ids.astype(np.int64),
            "size": np.bincount(id_codes, np.concatenate(count_arrays)).astype(
                np.int64
            ),
            "blocks": _to_list_array(
                block_ids[np.argsort(id_codes, stable=True)].astype(np.int32),
                np.bincount(id_codes),
            ),
            "vector": _to_list_array(
                np.ravel(vectors, order="F"), np.full(len(ids), len(vectors))
            ),
        }
    )


def _group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(labels, stable=True)
    unique_labels, offsets = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, offsets)[1:], strict=True)


def _to_keyed_batch(address: int, payload: object) -> pa.RecordBatch:
    return pa.record_batch(
        {"address": pa.array([address], pa.int32()), "packed": [pickle.dumps(payload)]}
    )


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
