"""A content-addressed archive of WARC records.

The archive is a directory with two Parquet tables. ``payloads`` stores deduplicated payloads, keyed
by their SHA-256 ``address``. ``headers`` stores the exact header of every record and the address of
its payload. Joining the two reconstructs the original records byte for byte.

Addresses are verified on both write and read. Writes compare payload bytes and fail on a hash
collision. Reads rehash each payload and fail if one is missing or corrupt.
"""

import posixpath
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)

from reeltally import filesystem
from reeltally.llm import warc
from reeltally.llm.corpus import coalesce_to_empty
from reeltally.llm.runtime import checkpoint, lean_steps
from reeltally.operators.joins import salted_join

PAYLOAD_SCHEMA = "address binary, payload binary"
# ``inline`` is false for revisit records, which reference a payload instead of embedding it.
HEADER_SCHEMA = "header binary, address binary, inline boolean"


def archive_records(records_df: DataFrame, path: str) -> None:
    """Write ``header`` and ``payload`` rows, as read from WARC files, to a new archive.

    Null headers and payloads are treated as empty.
    """
    header, payload = (
        coalesce(name, lit(b"")).alias(name) for name in ("header", "payload")
    )
    headers_df = records_df.select(header, _address(payload), lit(True).alias("inline"))
    _write_archive(headers_df, records_df.select(payload), path)


def archive_pages(
    pages: DataFrame, path: str, fetched_at: datetime | None = None
) -> None:
    """Write one WARC record per ``page_id``, ``url`` and ``html`` row to a new archive.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Among pages with the same
    payload, the one with the lowest ID (nulls last) becomes a response record and the rest become
    revisit records that refer to it. Rows with the same ID and payload get the same record type
    and record ID. A page without a URL uses its record ID as the target URI. ``fetched_at`` sets
    the record date and defaults to the current time.
    """
    payload = coalesce_to_empty("html").cast("binary").alias("payload")
    page_metadata_df = checkpoint(
        pages.select(
            col("page_id").cast("bigint"),
            col("url").cast("string"),
            _address(payload),
            sha1(payload).alias("sha1"),
            length(payload).alias("size"),
        )
    )
    first_page = F.min(struct(col("page_id").isNull(), "page_id", "url")).alias("first")
    first_pages_df = page_metadata_df.groupBy("address").agg(first_page)
    warc_date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    headers_df = _build_page_headers(
        salted_join(page_metadata_df, first_pages_df, "address"), lit(warc_date)
    )
    _write_archive(headers_df, pages.select(payload), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return each original ``record`` with the full ``payload`` it embeds or references."""
    headers_df = _read_archive_table(spark, path, "headers", HEADER_SCHEMA)
    payloads_df = _read_archive_table(spark, path, "payloads", PAYLOAD_SCHEMA)
    verified_payload = when(_address(col("payload")) == col("address"), col("payload"))
    integrity_error = raise_error(
        concat(lit("missing or damaged payload "), F.hex("address"))
    )
    inline_payload = when(col("inline"), col("payload")).otherwise(lit(b""))
    return (
        salted_join(
            headers_df,
            payloads_df.withColumn("payload", verified_payload),
            "address",
            "left",
        )
        .withColumn("payload", coalesce("payload", integrity_error))
        .select(
            concat("header", inline_payload, lit(warc.RECORD_END)).alias("record"),
            "payload",
        )
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID generated by ``archive_pages``; null for other IDs."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def _build_page_headers(page_metadata_df: DataFrame, warc_date: Column) -> DataFrame:
    def build_urn(id_column: str) -> Column:
        page_id = coalesce(col(id_column).cast("string"), lit("none"))
        return concat_ws(":", lit("urn:page"), page_id, F.hex("address").substr(1, 16))

    def build_record_id(id_column: str) -> Column:
        return concat(lit("<"), build_urn(id_column), lit(">"))

    def build_target_uri(url_column: str, id_column: str) -> Column:
        return warc.encode_target_uri(
            coalesce(nullif(col(url_column), lit("")), build_urn(id_column))
        )

    is_revisit = ~col("page_id").eqNullSafe(col("first.page_id"))
    http_header = warc.format_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": build_target_uri("url", "page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), warc.hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, warc.REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("first.page_id")),
        "WARC-Refers-To-Target-URI": when(
            is_revisit, build_target_uri("first.url", "first.page_id")
        ),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    header = concat(
        warc.format_header_block("WARC/1.1", warc_fields), http_header
    ).cast("binary")
    return page_metadata_df.select(
        header.alias("header"), "address", (~is_revisit).alias("inline")
    )


def _write_archive(headers_df: DataFrame, payloads_df: DataFrame, path: str) -> None:
    """Write both tables, headers last, so their presence implies the payloads are complete."""
    spark = headers_df.sparkSession
    distinct_payloads_df = payloads_df.distinct().select(
        _address(col("payload")), "payload"
    )
    with lean_steps(spark):
        _write_archive_table(distinct_payloads_df, path, "payloads")
        stored_payloads_df = _read_archive_table(
            spark, path, "payloads", PAYLOAD_SCHEMA
        )
        if (
            stored_payloads_df.groupBy("address")
            .count()
            .where(col("count") > 1)
            .count()
        ):
            raise ValueError(f"different payloads in {path} have the same digest")
        _write_archive_table(headers_df, path, "headers")


def _address(payload: Column) -> Column:
    return unhex(sha2(payload, 256)).alias("address")


def _write_archive_table(df: DataFrame, path: str, name: str) -> None:
    writer = df.write.option("parquet.enable.dictionary", False)
    writer.parquet(posixpath.join(path, name), compression="zstd")


def _read_archive_table(
    spark: SparkSession, path: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        filesystem.escape(posixpath.join(path, name))
    )
