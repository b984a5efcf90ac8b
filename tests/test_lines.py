"""Test first-line flags and byte offsets when text files are split or packed into partitions."""

import gzip
import re

import pytest

from reeltally.filesystem import escape
from reeltally.sources.formats import drop_headers
from reeltally.sources.lines import read_lines
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    settings,
    write_text_files,
)

UTF8_BOM = "\N{BYTE ORDER MARK}".encode()

# Synthetic files covering every line ending, a byte order mark and deliberately invalid UTF-8.
FILE_CONTENTS = {
    "plain.csv": b"".join(b"%d,%s\n" % (n % 3, b"x" * (n % 40)) for n in range(300)),
    "windows 1+1%.csv": b"head\r\n\r\n" + b"same\r\n" * 100 + b"unended",
    "returns.csv": b"one\rtwo\r\rthree\nfour\r",
    "marked.csv": UTF8_BOM + "é,ü\n".encode() * 80,
    "marked_unended.csv": UTF8_BOM + b"a\nb",
    "blank_first.csv": b"\n\nafter\n",
    "long.csv": b"a" * 1000 + b"\nshort\n" + b"b" * 700 + b"\n",
    "broken.csv": b"ok\nbad \xff byte\nlast\n",
    "empty.csv": b"",
    "packed.csv.gz": b"head\n" + b"row\n" * 200,
}


def get_expected_lines() -> list[tuple[str, int, str]]:
    rows = []
    for name, data in FILE_CONTENTS.items():
        for match in re.finditer(rb"(?!\Z)([^\r\n]*)(\r\n|\r|\n|\Z)", data):
            text = match[1].removeprefix(UTF8_BOM).decode(errors="replace")
            rows.append((name, match.start(), text))
    return rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("text")
    for name, data in FILE_CONTENTS.items():
        (path / name).write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
    (path / "_SUCCESS").write_bytes(b"not data\n")
    return str(path)


@pytest.fixture(params=[256, 1_000_000], ids=["split files", "packed files"])
def layout(request, spark):
    conf = {
        "spark.sql.files.maxPartitionBytes": request.param,
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with settings(spark, conf):
        yield


@pytest.mark.usefixtures("layout")
def test_flags_only_first_line_of_each_file(spark, folder):
    lines_df = read_lines(spark, folder).select("file_name", "is_first", "line")
    assert_same_rows(
        lines_df,
        [(name, offset == 0, line) for name, offset, line in get_expected_lines()],
    )


@pytest.mark.usefixtures("layout")
def test_byte_offsets_match_file_positions(spark, folder):
    lines_df = read_lines(spark, folder, offsets=True).select(
        "file_name", "byte_offset", "line"
    )
    assert_same_rows(lines_df, get_expected_lines())


def test_first_line_detection_avoids_shuffle_and_is_pruned_when_unused(spark, folder):
    lines_df = read_lines(spark, folder)
    assert "Exchange" not in get_executed_plan(drop_headers(lines_df))
    assert "Python" not in get_executed_plan(lines_df.select("line"))


def test_drops_headers_unconditionally_or_by_keyword(spark, tmp_path):
    files = {"a": ["UserID,x", "userid again"], "b": ["data", "more"]}
    lines_df = read_lines(spark, write_text_files(tmp_path, files))
    assert collect_sorted_rows(drop_headers(lines_df).select("line")) == [
        ("more",),
        ("userid again",),
    ]
    assert drop_headers(lines_df, "userid").count() == 3


@pytest.mark.parametrize("offsets", [False, True])
def test_distinguishes_same_file_name_in_different_directories(
    spark, tmp_path, offsets
):
    for name in ("d1", "d 2"):
        write_text_files(tmp_path / "in [x]" / name, {"r.csv": [name]})
    root = escape(str(tmp_path / "in [x]"))

    def read_rows(pattern: str) -> list[tuple]:
        return collect_sorted_rows(
            read_lines(spark, f"{root}/{pattern}", offsets).select("file_name", "line")
        )

    assert (
        read_rows("d*")
        == read_rows("*/r.csv")
        == [("d 2/r.csv", "d 2"), ("d1/r.csv", "d1")]
    )
    assert (
        read_rows("d1")
        == read_rows("d1/r.csv")
        == read_rows("d1/*.csv")
        == [("r.csv", "d1")]
    )
