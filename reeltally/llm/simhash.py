"""Near-duplicate document detection with SimHash (Charikar, 2002).

Each text is split into shingles of ``shingle_words`` consecutive words, ASCII-lowercased and joined
by spaces. Repeated shingles count each time, and a shorter text forms a single shingle. A
fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Documents whose
fingerprints are within Hamming distance ``max_distance`` share an edge, and each connected
component is one group of near-duplicates.

Null and empty texts have fingerprint zero and are matched like any other text. See ``corpus`` for
how null and duplicate ids are handled.
"""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from reeltally.llm.corpus import select_texts, deduplicate_by_doc_id, exclude_documents
from reeltally.llm.hamming_index import BITS, build_hamming_edges
from reeltally.llm.runtime import checkpoint, map_texts
from reeltally.llm.words import shingles
from reeltally.operators.components import connected_components
from reeltally.operators.joins import salted_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# The largest batch that cannot overflow the uint16 per-bit counters.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each group, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    groups = _group_by_simhash(select_texts(docs), shingle_words, max_distance)
    return exclude_documents(docs, groups.where(col("doc_id") != col("component_id")))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each ``doc_id``, its ``fingerprint`` and ``component_id`` (its group's minimum id)."""
    return _group_by_simhash(
        deduplicate_by_doc_id(select_texts(docs)), shingle_words, max_distance
    )


def compute_simhash(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer."""
    words = data.lower().split()
    shingle_bytes = map(b" ".join, shingles(words, min(shingle_words, len(words))))
    hashes = map(xxh64_intdigest, shingle_bytes, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _group_by_simhash(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    simhash_col = map_texts(
        "text", lambda data: compute_simhash(data, shingle_words), "bigint"
    )
    hashed = checkpoint(texts.select("doc_id", simhash_col.alias("fingerprint")))
    min_id = F.min("component_id").alias("component_id")
    distinct = checkpoint(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("component_id"))
    )
    labels = connected_components(build_hamming_edges(distinct, max_distance))
    labeled = checkpoint(
        distinct.join(labels.toDF("fingerprint", "label"), "fingerprint")
    )
    merged = salted_join(
        labeled.drop("component_id"), labeled.groupBy("label").agg(min_id), "label"
    )
    groups = (
        distinct.unionByName(merged.drop("label")).groupBy("fingerprint").agg(min_id)
    )
    return salted_join(hashed, groups, "fingerprint").select(
        *hashed.columns, "component_id"
    )
