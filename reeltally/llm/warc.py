"""WARC 1.1 support: column expressions for record headers, and file readers and writers.

A record is a *header*, a *payload* and ``RECORD_END``. The header is everything before the
payload: the WARC fields and, in an HTTP record, the HTTP status line and fields.
"""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    replace,
    substring_index,
    translate,
)

from reeltally.llm.runtime import BLOCK_BYTES, Batches, Columns, map_batches

LINE_END = "\r\n"
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base32 alphabets used by Spark's ``conv`` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
_HTTP_BLOCK = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)


def hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to uppercase base32, 40 bits at a time."""
    chunks = (
        lpad(conv(sha1_hex.substr(pos, 10), 16, 32), 8, "0") for pos in range(1, 40, 10)
    )
    return translate(concat(*chunks), _CONV_DIGITS, _BASE32_DIGITS)


def format_header_block(start_line: str, fields: Mapping[str, Column]) -> Column:
    """Format a header block: the start line, one line per non-null field, and a blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(LINE_END, lit(start_line), *lines, lit(LINE_END))


def encode_target_uri(url: Column) -> Column:
    """Percent-encode whitespace in a URL that would terminate or line-fold a header field."""
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return url


def extract_warc_fields(record: Column) -> Column:
    """Extract a record's WARC header lines, for use with ``get_field_value``."""
    return substring_index(record.cast("string"), 2 * LINE_END, 1)


def get_field_value(fields: Column, name: str) -> Column:
    """Return the first value of the named field (case-insensitive), or null if missing or empty."""
    value = regexp_extract(fields, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def write_warc_files(records: DataFrame, path: str, compress: bool = True) -> None:
    """Write the ``record`` column to a new directory, as one WARC file per partition."""
    body = col("record").substr(lit(1), length("record") - len(RECORD_END))
    records.select(body.cast("string")).write.text(
        path, compression="gzip" if compress else "none", lineSep=RECORD_END.decode()
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one ``header`` and ``payload`` row per record.

    A task loads a whole file into memory, so files must be under 2 GB on disk. A malformed or
    truncated record fails the job.
    """

    def parse_files(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"], strict=True):
                headers, payloads, buffered_bytes = [], [], 0
                for header, payload in _parse_records(
                    _open(content.as_py()), file_path.as_py()
                ):
                    headers.append(header)
                    payloads.append(payload)
                    buffered_bytes += len(header) + len(payload)
                    if buffered_bytes >= BLOCK_BYTES:
                        yield {"header": headers, "payload": payloads}
                        headers, payloads, buffered_bytes = [], [], 0
                yield {"header": headers, "payload": payloads}

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(files, parse_files, "header binary, payload binary")


def _open(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    return gzip.open(stream) if content.startswith(_GZIP_MAGIC) else stream


def _parse_records(stream: BinaryIO, file_path: str) -> Iterator[tuple[bytes, bytes]]:
    while warc_header := stream.readline():
        if not warc_header.startswith(b"WARC/"):
            raise ValueError(
                f"{file_path}: a record does not start with a WARC version"
            )
        while not warc_header.endswith(RECORD_END) and (line := stream.readline()):
            warc_header += line
        length_match = _CONTENT_LENGTH.search(warc_header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"{file_path}: a record does not end where its length says"
            )
        http_header, separator, _ = block.partition(RECORD_END)
        payload_start = (
            len(http_header) + len(separator) if _HTTP_BLOCK.search(warc_header) else 0
        )
        yield warc_header + block[:payload_start], block[payload_start:]
