"""Detect license notices and texts in documents by patience alignment against templates.

Wherever a document shares three consecutive words (a seed) with a template, the corresponding
window of the document is aligned with that template. A match's *coverage* is the fraction of
template words that were aligned; the aligned words must also make up most of the matched span.
Among overlapping matches, the one with the highest score (aligned minus missing words) is kept.

Words are lowercased and stripped of leading and trailing punctuation before comparison. Rows are
scanned independently, regardless of id, and without a shuffle. Null or empty texts have no matches.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, lit, struct, transform

from reeltally.llm.corpus import select_texts
from reeltally.llm.license_templates import (
    TEMPLATES,
    LICENSE_CATEGORIES,
    LicenseTemplate,
)
from reeltally.llm.patience import align
from reeltally.llm.runtime import Batches, Columns, iter_blocks, map_batches
from reeltally.llm.words import Words, shingles

MIN_COVERAGE = 0.8
MIN_DENSITY = 0.7
SEED_WORDS = 3

MATCH_SCHEMA = (
    "struct<start int, end int, license string, terms string, coverage double>"
)


class LicenseMatch(NamedTuple):
    """A license detected between word offsets ``start`` (inclusive) and ``end`` (exclusive)."""

    start: int
    end: int
    license: str
    terms: str
    coverage: float


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches``, an array of ``MATCH_SCHEMA`` in text order."""
    scanner = LicenseScanner(templates, min_coverage)

    def scan_partition(batches: Batches) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            yield {"doc_id": block["doc_id"], "matches": scanner.scan(block["text"])}

    return map_batches(
        select_texts(docs),
        scan_partition,
        f"doc_id bigint, matches array<{MATCH_SCHEMA}>",
    )


def most_restrictive_match(matches: Column) -> Column:
    """Return the most restrictive match, breaking ties by coverage, or null if there is none."""

    def with_sort_key(match: Column) -> Column:
        restrictiveness = array_position(lit(list(LICENSE_CATEGORIES)), match["terms"])
        return struct(restrictiveness, match["coverage"], match.alias("match"))

    return array_max(transform(matches, with_sort_key))["match"]


class LicenseScanner:
    """Matches texts against templates encoded as token ids, using an inverted index of seeds."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        self._templates = templates
        self._min_coverage = min_coverage
        word_to_id: dict[str, int] = {}

        def encode(text: str) -> list[int]:
            words = Words.split(pa.array([text])).folded().of(0)
            return [word_to_id.setdefault(word, len(word_to_id)) for word in words]

        self._wordings = [encode(template.text) for template in templates]
        self._keys = [set(encode(template.key_words)) for template in templates]
        self._vocabulary = pa.array(list(word_to_id), pa.string())
        self._seeds: dict[tuple[int, ...], list[tuple[int, int]]] = defaultdict(list)
        for index, template_tokens in enumerate(self._wordings):
            if len(template_tokens) < SEED_WORDS:
                raise ValueError(
                    f"a template needs {SEED_WORDS} words: {templates[index].text!r}"
                )
            for offset, seed in enumerate(shingles(template_tokens, SEED_WORDS)):
                self._seeds[seed].append((index, offset))

    def scan(self, texts: pa.Array) -> list[list[LicenseMatch]]:
        """Return the license matches for each text. ``texts`` must not contain nulls."""
        words = Words.split(texts).folded()
        token_ids = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        vocab_hits = np.flatnonzero(token_ids >= 0)
        seed_ends = vocab_hits[SEED_WORDS - 1 :]
        seed_starts = vocab_hits[: len(seed_ends)][
            seed_ends - vocab_hits[: len(seed_ends)] == SEED_WORDS - 1
        ]
        rows = np.searchsorted(words.offsets, seed_starts, "right") - 1
        seeds = zip(
            rows.tolist(), (seed_starts - words.offsets[rows]).tolist(), strict=True
        )
        matches: list[list[LicenseMatch]] = [[] for _ in range(len(texts))]
        for row, group in groupby(seeds, itemgetter(0)):
            tokens = token_ids[words.offsets[row] : words.offsets[row + 1]].tolist()
            matches[row] = self._matches(tokens, [position for _, position in group])
        return matches

    def _matches(self, tokens: list[int], seed_starts: list[int]) -> list[LicenseMatch]:
        candidates = {
            (index, position - offset)
            for position in seed_starts
            for index, offset in self._seeds.get(
                tuple(tokens[position : position + SEED_WORDS]), ()
            )
        }
        scored_matches = filter(
            None, (self._match_at(tokens, *candidate) for candidate in candidates)
        )
        selected, covered = [], bytearray(len(tokens))
        for _, match in sorted(
            scored_matches, key=lambda pair: (-pair[0], -pair[1].coverage, pair[1])
        ):
            if 1 not in covered[match.start : match.end]:
                covered[match.start : match.end] = b"\1" * (match.end - match.start)
                selected.append(match)
        return sorted(selected)

    def _match_at(
        self, tokens: list[int], index: int, expected_start: int
    ) -> tuple[int, LicenseMatch] | None:
        """Return the best (score, match) for the template near ``expected_start``, or None.

        Padding the window allows for inserted words but may also include words from an adjacent
        notice, so alignment is attempted both with and without padding.
        """
        template_tokens = self._wordings[index]
        template = self._templates[index]
        best = None
        for padding in (0, 1 + len(template_tokens) // 4):
            window_start = max(0, expected_start - padding)
            window = tokens[
                window_start : expected_start + len(template_tokens) + padding
            ]
            if not self._keys[index].issubset(window) or not (
                pairs := align(window, template_tokens)
            ):
                continue
            start = window_start + pairs[0][0]
            end = window_start + pairs[-1][0] + 1
            coverage = len(pairs) / len(template_tokens)
            score = 2 * len(pairs) - len(template_tokens)
            if (
                coverage >= self._min_coverage
                and len(pairs) >= MIN_DENSITY * (end - start)
                and self._keys[index].issubset(
                    template_tokens[position] for _, position in pairs
                )
                and (best is None or score > best[0])
            ):
                best = score, LicenseMatch(
                    start, end, template.license, template.terms, coverage
                )
        return best
