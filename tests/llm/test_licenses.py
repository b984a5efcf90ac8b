"""Tests for patience alignment and license detection on synthetic documents."""

from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, inline

from reeltally.llm.license_templates import TEMPLATES, LicenseTemplate
from reeltally.llm.licenses import (
    MIN_COVERAGE,
    LicenseScanner,
    scan_licenses,
    most_restrictive_match,
)
from reeltally.llm.patience import align, longest_increasing_subsequence
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows

SCANNER = LicenseScanner(TEMPLATES, MIN_COVERAGE)
fast_settings = hypothesis_settings(max_examples=200, deadline=None, database=None)


def detect_licenses(text: str) -> list[str]:
    return [match.license for match in SCANNER.scan(pa.array([text]))[0]]


@fast_settings
@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_is_optimal(positions):
    subsequence = [
        pos for _, pos in longest_increasing_subsequence(list(enumerate(positions)))
    ]
    assert subsequence == sorted(subsequence) and tuple(subsequence) in combinations(
        positions, len(subsequence)
    )
    assert all(
        list(longer) != sorted(longer)
        for longer in combinations(positions, len(subsequence) + 1)
    )


@fast_settings
@given(st.text("abcdef"), st.text("abcdef"))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert align(text, text) == [(pos, pos) for pos in range(len(text))]


def test_repeated_words_are_aligned_between_anchors():
    text = "x the y cat z the w dog".split()
    template = "q the cat the r dog".split()
    assert align(text, template) == [(1, 1), (3, 2), (5, 3), (7, 5)]


def test_each_template_matches_its_own_license():
    for template in TEMPLATES:
        assert detect_licenses(
            f"{generate_text(1, 9)} {template.text}. {generate_text(2, 9)}"
        ) == [template.license]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("# RELEASED under the\n# MIT license!", ["MIT"]),
        ("Released under the permissive MIT License.", ["MIT"]),
        ("Released under the Other License.", []),
        ("Licensed under the GNU General Public License, version 4.", []),
        (
            "It is licensed under a Creative Commons Attribution 4.0 License",
            ["CC-BY-4.0"],
        ),
        (
            "Licensed under CC BY 4.0. All rights reserved.",
            ["CC-BY-4.0", "All-Rights-Reserved"],
        ),
        ("Released under the MIT License. " * 3, ["MIT"] * 3),
        (f"Released under the {generate_text(1, 20)} MIT License.", []),
        ("All of us reserved our rights.", []),
        ("", []),
    ],
)
def test_detects_notices_without_false_positives(text, expected):
    assert detect_licenses(text) == expected


def test_coverage_is_fraction_of_template_words_matched(spark):
    words = generate_text(1, 100).split()
    edited_words = [*words[:20], "an", "insertion", *words[20:50], *words[60:]]
    corpus = {
        1: f"{generate_text(2, 500)} {' '.join(edited_words)} end",
        2: " ".join(words[:79]),
        3: None,
    }
    template = LicenseTemplate("Own", "copyleft", " ".join(words))
    scanned_df = scan_licenses(documents(spark, corpus), [template])
    assert collect_sorted_rows(scanned_df.select("doc_id", inline("matches"))) == [
        (1, 500, 592, "Own", "copyleft", 0.9)
    ]


def test_selects_most_restrictive_license_per_document(spark):
    corpus = {
        1: "Licensed under CC BY-NC 4.0. Released under the MIT License.",
        2: "none",
    }
    scanned_df = scan_licenses(documents(spark, corpus))
    result_df = scanned_df.select(
        "doc_id", most_restrictive_match(col("matches"))["terms"]
    )
    assert collect_sorted_rows(result_df) == [(1, "noncommercial"), (2, None)]
