"""Document quality filters, evaluated as a short-circuit cascade of rules.

A document is kept if no rule rejects it, so rule order affects only the cost of filtering. Each
rule is profiled on a sample, and those with the most rejections per unit of time run first.

Every row is evaluated independently of its id. Null or empty text has no words and is rejected.
"""

import operator
import string
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from reeltally.llm.corpus import WHITE_SPACE
from reeltally.llm.runtime import map_texts
from reeltally.llm.words import shingles

SAMPLE_SIZE = 2_000
PHRASE_WORDS = 5
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Characters that are rare in prose but common in markup, tables and spam.
SYMBOLS = b"#*$%&|<>"

_UNCOUNTED_BYTES = WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)


class Text:
    """A UTF-8 encoded document with lazily computed, cached quality metrics."""

    def __init__(self, data: bytes) -> None:
        self.data = data
        self.words = data.split()
        self.n_words = len(self.words)

    def count(self, characters: bytes) -> int:
        """Count the occurrences of any of the given ASCII characters."""
        return len(self.data) - len(self.data.translate(None, characters))

    @cached_property
    def word_chars(self) -> int:
        """The number of non-whitespace code points."""
        return len(self.data.translate(None, _UNCOUNTED_BYTES))

    @cached_property
    def n_symbols(self) -> int:
        """The number of characters that are in ``SYMBOLS``."""
        return self.count(SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.data.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by repeated 5-grams, including their first occurrences."""
        ngrams = list(shingles(self.words, PHRASE_WORDS))
        if len(set(ngrams)) == len(ngrams):
            return 0
        counts = Counter(ngrams)
        n_covered = covered_end = 0
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                n_covered += start + PHRASE_WORDS - max(start, covered_end)
                covered_end = start + PHRASE_WORDS
        return n_covered


# A rule returns True to reject a text. Its function name is reported in ``rejected_by``.
Rule = Callable[[Text], bool]


def too_short(text: Text) -> bool:
    """Reject texts with fewer than 10 words."""
    return text.n_words < 10


def repeats_phrases(text: Text) -> bool:
    """Reject texts where more than 20% of words are in repeated 5-grams."""
    return 100 * text.n_repeat_words > 20 * text.n_words


def repeats_lines(text: Text) -> bool:
    """Reject texts where more than 50% of non-blank lines duplicate an earlier line."""
    return 2 * text.n_dup_lines > len(text.lines)


def full_of_symbols(text: Text) -> bool:
    """Reject texts with a symbol-to-word ratio above 0.25."""
    return 4 * text.n_symbols > text.n_words


def odd_word_length(text: Text) -> bool:
    """Reject texts with a mean word length below 2 or above 20 characters."""
    return not 2 * text.n_words <= text.word_chars <= 20 * text.n_words


def shouts(text: Text) -> bool:
    """Reject texts where more than 50% of non-whitespace characters are uppercase ASCII letters."""
    return 2 * text.count(string.ascii_uppercase.encode()) > text.word_chars


def stutters(text: Text) -> bool:
    """Reject texts where more than 40% of words repeat the preceding word."""
    return 5 * sum(map(operator.eq, text.words, text.words[1:])) > 2 * text.n_words


def make_block_list_rule(blocked_words: frozenset[bytes]) -> Rule:
    """Create a rule that rejects texts containing any blocked word, regardless of context."""

    def has_blocked_word(text: Text) -> bool:
        return not blocked_words.isdisjoint(split_normalized_words(text.data))

    return has_blocked_word


def split_normalized_words(data: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on whitespace and ASCII punctuation."""
    return data.translate(_NORMALIZATION_TABLE).split()


BASE_RULES: tuple[Rule, ...] = (too_short, repeats_phrases)
RULES = (*BASE_RULES, repeats_lines, full_of_symbols, odd_word_length, shouts, stutters)


@dataclass(frozen=True)
class Outcome:
    """Document count and per-rule run time for sampled documents rejected by the same rules."""

    rejected: Sequence[bool]
    documents: int
    nanoseconds: Sequence[int]


def filter_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns. Documents are not shuffled."""
    cascade = plan_cascade(docs, rules, sample_size)
    return docs.where(
        map_texts(
            "text",
            lambda data: _first_failed_rule(Text(data), cascade) is None,
            "boolean",
        )
    )


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``METRIC_COLUMNS``, ``base_failed``, ``kept`` and ``rejected_by`` per row.

    ``base_failed`` is true if any of the ``BASE_RULES`` rejects the text. ``rejected_by`` is the
    first rule in the cascade to reject it; if several would, it depends on the profiled rule order.
    """
    cascade = plan_cascade(docs, rules, sample_size)

    def evaluate_document(data: bytes) -> tuple:
        text = Text(data)
        rejected_by = _first_failed_rule(text, cascade)
        metrics = (getattr(text, name) for name in METRIC_COLUMNS)
        return (
            *metrics,
            any(rule(text) for rule in BASE_RULES),
            rejected_by is None,
            rejected_by,
        )

    metric_fields = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    schema = f"{metric_fields}, base_failed boolean, kept boolean, rejected_by string"
    results = docs.select(
        "doc_id", map_texts("text", evaluate_document, schema).alias("verdict")
    )
    return results.select("doc_id", "verdict.*")


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int
) -> list[Rule]:
    """Profile the rules on about ``sample_size`` random documents and order them to reduce cost."""

    def profile_rules(data: bytes) -> tuple[list[bool], list[int]]:
        rejected, nanoseconds = [], []
        for rule in rules:
            text = Text(data)
            start_ns = time.perf_counter_ns()
            rejected.append(rule(text))
            nanoseconds.append(time.perf_counter_ns() - start_ns)
        return rejected, nanoseconds

    sample = docs.select("text").sample(
        min(1.0, sample_size / max(1, docs.count())), seed=0
    )
    schema = "rejected array<boolean>, nanoseconds array<bigint>"
    rule_durations = (F.sum(col("trial.nanoseconds")[i]) for i in range(len(rules)))
    stats_rows = (
        sample.select(map_texts("text", profile_rules, schema).alias("trial"))
        .groupBy("trial.rejected")
        .agg(F.count("*"), array(*rule_durations))
        .collect()
    )
    return order_rules(rules, [Outcome(*row) for row in stats_rows])


def order_rules(rules: Sequence[Rule], sample_stats: Sequence[Outcome]) -> list[Rule]:
    """Greedily order rules by rejections per unit cost on the documents that pass earlier rules.

    Already rejected documents do not count toward a rule's score. Ties go to the cheaper rule.
    """
    remaining, ordered = list(range(len(rules))), []

    def score_rule(index: int) -> tuple[float, int]:
        cost = 1 + sum(stats.nanoseconds[index] for stats in sample_stats)
        rejections = sum(
            stats.documents for stats in sample_stats if stats.rejected[index]
        )
        return rejections / cost, -cost

    while remaining:
        best = max(remaining, key=score_rule)
        remaining.remove(best)
        ordered.append(rules[best])
        sample_stats = [stats for stats in sample_stats if not stats.rejected[best]]
    return ordered


def _first_failed_rule(text: Text, cascade: Sequence[Rule]) -> str | None:
    return next((rule.__name__ for rule in cascade if rule(text)), None)
