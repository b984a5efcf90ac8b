"""Tests for the line parsers. The malformed lines are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from reeltally.functions.text import TRIM_CHARS, to_double, trim
from reeltally.functions.titles import extract_title, parse_genres, release_year
from reeltally.sources import formats
from reeltally.sources.formats import (
    BAD_NUMBER,
    EMPTY_FIELD,
    FIELD_COUNT,
    MALFORMED_CSV,
)
from reeltally.sources.lines import read_lines
from tests.samples import INFINITY, NAN
from tests.support import assert_same_rows, make_dataframe, write_text_files

RATING_COLUMNS = ("user_id", "movie_id", "rating")

# Maps each parser to (output columns, {input line: expected values or rejection reason}).
PARSER_CASES = {
    formats.parse_ratings: (
        RATING_COLUMNS,
        {
            " 7 , 60 , 2.5 ,111": ("7", "60", 2.5),
            ",10,4.0,1": ("", "10", 4.0),
            "01,10,4.5f,1": ("01", "10", 4.5),
            "1,10,1e2,x": ("1", "10", 100.0),
            "1,10,0x1p2, ,": ("1", "10", 4.0),
            "1,10,Infinity,1": ("1", "10", INFINITY),
            "1,10,NaN,1": ("1", "10", NAN),
            "1,10,inf,1": BAD_NUMBER,
            "1,10,nan,1": BAD_NUMBER,
            "userId,movieId,rating,timestamp": BAD_NUMBER,
            "1,10,5.0, ": FIELD_COUNT,
            "": FIELD_COUNT,
        },
    ),
    formats.parse_rating_export: (
        RATING_COLUMNS,
        {
            "1,10,5": ("1", "10", 5.0),
            "1,10,": FIELD_COUNT,
            "1,10, ": BAD_NUMBER,
            "1,10,,99": BAD_NUMBER,
        },
    ),
    formats.parse_catalog: (
        ("movie_id", "movie_name"),
        {
            ' 2 , "B, The (1996)",Drama': ("2", '"B, The (1996)",Drama'),
            "5,": ("5", ""),
            "7": FIELD_COUNT,
        },
    ),
    formats.parse_catalog_csv: (
        ("movie_id", "title", "release_year", "genres"),
        {
            '2,"B, ""The"" (1996)",Z|A|Z': ("2", 'B, "The" (1996)', 1996, ["A", "Z"]),
            "3,C,(no genres listed)": ("3", "C", None, []),
            '4,"",Drama': EMPTY_FIELD,
            '5,Half "quoted",Drama': MALFORMED_CSV,
            "6,Two": MALFORMED_CSV,
        },
    ),
    formats.parse_picks: (
        ("user_id", "movie_id"),
        {
            "1\t10\tx": ("1", "10"),
            "\t10": ("", "10"),
            "1\t ": ("1", ""),
            "1\t": FIELD_COUNT,
        },
    ),
    formats.parse_named_picks: (
        ("user_id", "movie_name"),
        {
            "1\t A (1990) \t": ("1", "A (1990)"),
            "1\tA (1990)\tx": FIELD_COUNT,
            "\tA": FIELD_COUNT,
        },
    ),
    formats.parse_title_counts: (
        ("title", "like_count"),
        {
            "A\t+3": ("A", 3),
            "A\t03": ("A", 3),
            "A\t-3": ("A", -3),
            "A\t3.0": BAD_NUMBER,
            "A\t2147483648": BAD_NUMBER,
            "A": FIELD_COUNT,
        },
    ),
}


def make_non_header_lines_df(spark, lines):
    rows = [("a.csv", False, line) for line in lines]
    return make_dataframe(
        spark, rows, "file_name string, is_first boolean, line string"
    )


@pytest.mark.parametrize("parse", PARSER_CASES, ids=lambda parse: parse.__name__)
def test_lines_are_accepted_or_rejected(spark, parse):
    columns, cases = PARSER_CASES[parse]
    parsed_df = parse(make_non_header_lines_df(spark, cases))
    expected_valid = [
        (line, *values) for line, values in cases.items() if isinstance(values, tuple)
    ]
    expected_rejected = [
        (line, reason) for line, reason in cases.items() if isinstance(reason, str)
    ]
    assert_same_rows(
        formats.select_valid_rows(parsed_df, "line", *columns), expected_valid
    )
    assert_same_rows(formats.rejected(parsed_df, "line"), expected_rejected)


@pytest.mark.parametrize("condition", ["true", "rating > 0", "user_id = '1'"])
def test_strict_parser_fails_even_if_invalid_line_is_filtered_out(
    spark, tmp_path, condition
):
    lines_df = read_lines(
        spark, write_text_files(tmp_path, {"a.csv": ["head", "1,10,4", "2,10,abc"]})
    )
    with pytest.raises(PySparkException, match="a.csv: 2,10,abc"):
        formats.parse_strict_ratings(lines_df).where(condition).count()


def test_parses_long_fields_without_truncation(spark):
    size = 200_000
    ratings_df = make_non_header_lines_df(
        spark, [f"1,{' ' * size}2,{'1' * size}x,0", "," * size + "x"]
    )
    assert [row.status for row in formats.parse_ratings(ratings_df).collect()] == [
        BAD_NUMBER
    ] * 2
    catalog_df = make_non_header_lines_df(
        spark, ['1,"' + 'a""' * size + ' (1999)",Drama']
    )
    entry = formats.parse_catalog_csv(catalog_df).first()
    assert (entry.title, entry.release_year) == ('a"' * size + " (1999)", 1999)


def test_extracts_title_year_and_genres_from_name(spark):
    expected = [
        ("E (F) (1999),X", "E (F) (1999)", 1999, ["E (F) (1999),X"]),
        (
            "(1990) (2001) (20011)|",
            "(1990) (2001) (20011)",
            2001,
            ["(1990) (2001) (20011)"],
        ),
        ("b||a|b|(no genres listed)", "b||a|b|(no genres listed)", None, ["a", "b"]),
        ("", None, None, []),
        (None, None, None, None),
    ]
    name_col = col("name")
    names_df = make_dataframe(spark, [row[:1] for row in expected], "name string")
    parsed_df = names_df.select(
        name_col,
        extract_title(name_col),
        release_year(name_col),
        parse_genres(name_col),
    )
    assert_same_rows(parsed_df, expected)


def parse_reference_number(text: str) -> float | None:
    if re.fullmatch(r"[+-]?(NaN|Infinity)", text):
        return float(text)
    if match := re.fullmatch(
        r"([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?", text
    ):
        return float(match[1])
    hex_pattern = r"(?i)([+-]?0x([0-9a-f]+\.?[0-9a-f]*|\.[0-9a-f]+)p[+-]?[0-9]+)[fd]?"
    if match := re.fullmatch(hex_pattern, text):
        return float.fromhex(match[1])
    return None


NUMBER_FRAGMENTS = [
    *"07.+-eEfdpL_ \t\0\x85٣",
    "0x",
    "0X1",
    "1p1",
    "NaN",
    "nan",
    "inf",
    "Infinity",
    "é",
]


@settings(max_examples=8, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_number_parsing_matches_reference_implementation(spark, rng):
    texts = {
        "".join(rng.choices(NUMBER_FRAGMENTS, k=rng.randint(0, 4)))
        for _ in range(5_000)
    }
    parsed_df = make_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).select("text", trim(col("text")), to_double(trim(col("text"))))
    expected = [
        (text, text.strip(TRIM_CHARS), parse_reference_number(text.strip(TRIM_CHARS)))
        for text in texts
    ]
    assert_same_rows(parsed_df, expected)
