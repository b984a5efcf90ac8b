"""Corpus table readers, and the null and duplicate handling shared by all operators.

Null text is treated as empty. Operators never read columns they do not explicitly reference,
regardless of their names, and operators that return documents pass them through unchanged.

Row-wise operators produce a result for every row, even if its ID is null or duplicated. Operators
that compare documents need unique IDs, so they first call ``deduplicate_by_doc_id``, which drops
rows with a null ID and keeps the row with the lexicographically greatest text for each ID.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from reeltally import filesystem
from reeltally.llm.runtime import lean_steps
from reeltally.operators.joins import can_broadcast
from reeltally.operators.ordering import top_per_group
from reeltally.scratch import materialize_with_metrics
from reeltally.sources.tables import table_path

# Word delimiters: space and U+0009 to U+000D.
WHITE_SPACE = " \t\n\v\f\r"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read benchmark items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read ``doc_id``, ``quality`` and ``toxic`` for the labelled subset, or None if absent."""
    path = table_path(data_dir, "labels")
    return spark.read.parquet(path) if filesystem.exists(spark, path) else None


def coalesce_to_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def select_texts(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select the key as a bigint and ``text`` with nulls replaced by the empty string."""
    return df.select(col(key).cast("bigint"), coalesce_to_empty("text"))


def deduplicate_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest text for each non-null ``doc_id``.

    IDs are checked first, so texts are only shuffled if there are duplicates.
    """
    docs_df = docs_df.where(col("doc_id").isNotNull())
    if docs_df.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        return docs_df
    sort_order = [
        desc("text"),
        struct(*map(_quoted_column, docs_df.columns)).cast("string"),
    ]
    rank_column = _temp_column_name(docs_df)
    return top_per_group(docs_df, ["doc_id"], sort_order, 1, rank_column).drop(
        rank_column
    )


def join_annotations(
    texts_df: DataFrame, annotations_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join annotations (numbers and arrays of numbers) to texts with a unique ``doc_id``.

    The annotations are materialized first to estimate their size. If small enough, they are
    broadcast to avoid shuffling the texts. Otherwise the texts are shuffled once.
    """
    array_bytes = zeroifnull(
        F.sum(sum(map(_estimate_array_bytes, annotations_df.schema)))
    )
    with lean_steps(texts_df.sparkSession):
        materialized_df, metrics = materialize_with_metrics(
            annotations_df, count=count("*"), arrays=array_bytes
        )
    should_broadcast = can_broadcast(
        metrics["count"], len(annotations_df.columns), metrics["arrays"]
    )
    return texts_df.join(
        broadcast(materialized_df) if should_broadcast else materialized_df,
        "doc_id",
        how,
    )


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` appears in ``excluded_df``, using an anti join."""
    filtered_df = join_annotations(docs_df, excluded_df.select("doc_id"), "left_anti")
    return filtered_df.select(*map(_quoted_column, docs_df.columns))


def apply_text_edits(
    docs_df: DataFrame, edits_df: DataFrame, edit_fn: Callable[[Column], Column]
) -> DataFrame:
    """Update each document's ``text``, and recompute ``n_chars`` if that column exists.

    ``edits_df`` has ``doc_id`` and one other column, from which ``edit_fn`` computes the new text.
    Documents without a matching row are unchanged.
    """
    edit_column = _temp_column_name(docs_df)
    edited_text = edit_fn(col(edit_column))
    replacements = {"text": edited_text, "n_chars": length(edited_text)}

    def update_column(column: str) -> Column:
        if column not in replacements:
            return _quoted_column(column)
        value = replacements[column].cast(docs_df.schema[column].dataType)
        return (
            when(col(edit_column).isNull(), col(column)).otherwise(value).alias(column)
        )

    joined_df = join_annotations(docs_df, edits_df.toDF("doc_id", edit_column))
    return joined_df.select(*map(update_column, docs_df.columns))


def _estimate_array_bytes(field: StructField) -> Column:
    """Return an upper bound on an array's size in memory, including its header; 0 for non-arrays."""
    if not isinstance(field.dataType, ArrayType):
        return lit(0)
    element_type = field.dataType.elementType
    slots_per_element = (
        2 + len(element_type) if isinstance(element_type, StructType) else 1
    )
    return 16 + array_size(field.name).cast("bigint") * (8 * slots_per_element + 1)


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _temp_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))
