"""Alignment of two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

PositionPair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[PositionPair]:
    """Return the (text, template) positions of matching words, ascending in both sequences.

    Words that occur exactly once in each sequence are anchors. The longest subsequence of anchors
    in the same order is kept, and each gap between them is aligned the same way, since more words
    become unique within a gap. A gap with no anchors matches only its common prefix and suffix.
    """
    pairs: list[PositionPair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        if not (text_range and template_range):
            continue
        text_positions, template_positions = _unique_word_positions(
            text, text_range
        ), _unique_word_positions(template, template_range)
        anchors = [
            (pos, template_positions[word])
            for word, pos in text_positions.items()
            if word in template_positions
        ]
        if matches := longest_increasing_subsequence(
            anchors
        ) or _match_common_prefix_suffix(text, template, text_range, template_range):
            pairs += matches
            boundaries = [
                (text_range.start - 1, template_range.start - 1),
                *matches,
                (text_range.stop, template_range.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(boundaries)
            ]
    return sorted(pairs)


def longest_increasing_subsequence(
    anchors: Sequence[PositionPair],
) -> list[PositionPair]:
    """Return the longest subsequence with increasing second positions, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, pos) in enumerate(anchors):
        pile = bisect_left(pile_tops, pos, key=lambda top: anchors[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    current = pile_tops[-1] if pile_tops else None
    while current is not None:
        subsequence.append(anchors[current])
        current = predecessors[current]
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], positions: range
) -> dict[Hashable, int]:
    counts = Counter(words[positions.start : positions.stop])
    return {words[pos]: pos for pos in positions if counts[words[pos]] == 1}


def _match_common_prefix_suffix(
    text: Sequence[Hashable],
    template: Sequence[Hashable],
    text_range: range,
    template_range: range,
) -> list[PositionPair]:
    max_len, prefix_len, suffix_len = min(len(text_range), len(template_range)), 0, 0
    while (
        prefix_len < max_len
        and text[text_range[prefix_len]] == template[template_range[prefix_len]]
    ):
        prefix_len += 1
    while (
        prefix_len + suffix_len < max_len
        and text[text_range[~suffix_len]] == template[template_range[~suffix_len]]
    ):
        suffix_len += 1
    return [
        (text_range[i], template_range[i])
        for i in (*range(prefix_len), *range(-suffix_len, 0))
    ]
