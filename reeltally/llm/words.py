"""Tokenize batches of text, with dictionary encoding so each distinct word is processed once."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from reeltally.llm.arrays import GOLDEN, mix64

# Characters to strip from both ends of a word: ASCII and common typographic punctuation.
PUNCTUATION = string.punctuation + "‘’‚“”„«»‹›…–—¡¿·"


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Text ``i`` has the ``vocabulary`` ids ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )._without_empty()

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def folded(self) -> "Words":
        """Lowercase the words, strip surrounding punctuation, and drop any that become empty."""
        vocabulary = pc.utf8_trim(pc.utf8_lower(self.vocabulary), PUNCTUATION)
        return Words(vocabulary, self.ids, self.offsets)._without_empty()

    def of(self, text_index: int) -> list[str]:
        """Return the words of the text at ``text_index``."""
        ids = self.ids[self.offsets[text_index] : self.offsets[text_index + 1]]
        return self.vocabulary.take(ids).to_numpy(zero_copy_only=False).tolist()

    def spellings(self) -> list[bytes]:
        """Return the vocabulary as UTF-8 bytes."""
        return self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word of every text. Hashes are stable across batches."""
        return np.fromiter(map(xxh3_64_intdigest, self.spellings()), np.uint64)[
            self.ids
        ]

    def _without_empty(self) -> "Words":
        is_empty = pc.binary_length(self.vocabulary).to_numpy() == 0
        if not is_empty.any():
            return self
        empty_positions = np.flatnonzero(is_empty[self.ids])
        offsets = self.offsets - np.searchsorted(empty_positions, self.offsets)
        return Words(self.vocabulary, np.delete(self.ids, empty_positions), offsets)


def shingle_hashes(
    word_hashes: np.ndarray, size: int, base: int = GOLDEN
) -> np.ndarray:
    """Hash every shingle of ``size`` consecutive words, in time independent of ``size``.

    Uses a polynomial rolling hash computed from prefix sums; ``base`` must be odd. The caller
    must skip shingles that cross a text boundary.
    """
    count = len(word_hashes)
    if count < size:
        return word_hashes[:0]
    prefix_sums = np.zeros(count + 1, np.uint64)
    np.cumsum(
        word_hashes * np.full(count, base, np.uint64).cumprod(), out=prefix_sums[1:]
    )
    inverse_powers = np.full(
        count - size + 1, pow(base, -1, 2**64), np.uint64
    ).cumprod()
    return mix64((prefix_sums[size:] - prefix_sums[:-size]) * inverse_powers)


def shingles(words: list, size: int) -> zip:
    """Return an iterator over all tuples of ``size`` consecutive words."""
    return zip(*(words[offset:] for offset in range(size)), strict=False)
