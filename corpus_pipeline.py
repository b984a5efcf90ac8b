"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve the input schema, including extra columns. The first stage drops documents with null
or empty text; the others treat null text as empty. The three middle stages drop rows with a null
id and deduplicate by id, keeping the maximum text value. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from reeltally.llm.corpus import read_benchmark, read_documents
from reeltally.llm.decontamination import decontaminate
from reeltally.llm.line_dedup import dedup_lines
from reeltally.llm.quality import filter_documents
from reeltally.llm.queries import pack_for_training, quality_rules
from reeltally.llm.runtime import checkpoint
from reeltally.llm.simhash import drop_near_duplicates


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return filter_documents(docs, quality_rules(docs, sf_dir))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many documents, keeping each in one. No documents are dropped."""
    return dedup_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return decontaminate(docs, read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per chunk with its ids and position."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
