"""Learn a block list for the quality rules from labelled documents in any language."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    desc,
    explode,
    xxhash64,
    zeroifnull,
)

from reeltally.llm.corpus import select_texts
from reeltally.llm.quality import split_normalized_words
from reeltally.llm.runtime import checkpoint, map_texts

MAX_LABELS = 20_000
MAX_WORDS = 10_000
MIN_OCCURRENCES = 5
# To be blocked, a word needs this many toxic occurrences per non-toxic document containing it.
OCCURRENCES_PER_EXCEPTION = 20


def learn_block_list(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_labels: int = MAX_LABELS,
    max_words: int = MAX_WORDS,
) -> frozenset[bytes]:
    """Return the ``max_words`` most frequent words found almost only in ``toxic`` documents.

    The list is fitted on a hash-based sample of at most ``max_labels`` labels. A word's frequency
    is its number of distinct preceding words, so duplicates of one toxic document do not get its
    rare words blocked. Null labels are ignored, and the result is empty if there are no labels.
    """
    valid_labels_df = labels_df.select("doc_id", col("toxic").cast("boolean")).dropna()
    sample_df = checkpoint(
        valid_labels_df.orderBy(xxhash64("doc_id", "toxic")).limit(max_labels)
    )
    labelled_df = checkpoint(select_texts(docs_df).join(broadcast(sample_df), "doc_id"))

    def explode_tokens(
        toxic: bool, tokenize: Callable[[bytes], list], element_type: str
    ) -> DataFrame:
        # Exploding a named column would evaluate the function twice, using two workers per task.
        token = explode(map_texts("text", tokenize, f"array<{element_type}>"))
        return labelled_df.where(col("toxic") == toxic).select(token)

    toxic_counts_df = (
        explode_tokens(
            True, _last_word_occurrences, "struct<word binary, before binary>"
        )
        .groupBy("col.word")
        .agg(count_distinct("col.before").alias("uses"))
        .where(col("uses") >= MIN_OCCURRENCES)
    )
    non_toxic_counts_df = (
        explode_tokens(False, _distinct_words, "binary")
        .toDF("word")
        .groupBy("word")
        .count()
    )
    blocked_words_df = (
        toxic_counts_df.join(non_toxic_counts_df, "word", "left")
        .where(col("uses") >= OCCURRENCES_PER_EXCEPTION * zeroifnull("count"))
        .orderBy(desc("uses"), "word")
    )
    return frozenset(bytes(row.word) for row in blocked_words_df.take(max_words))


def _last_word_occurrences(data: bytes) -> list[tuple[bytes, bytes]]:
    words = split_normalized_words(data)
    return list(dict(zip(words, [b"", *words], strict=False)).items())


def _distinct_words(data: bytes) -> list[bytes]:
    return list(set(split_normalized_words(data)))
