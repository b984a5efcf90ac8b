"""Helpers for building small test corpora from synthetic text."""

import random
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no phrases with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice('abcdé')}{rng.randrange(100_000)}" for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int = 1) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, corpus: Mapping[int, str | None]) -> DataFrame:
    return make_dataframe(spark, corpus.items(), DOCUMENT_SCHEMA).repartition(3)
