"""Tokenize texts into token ids, stored as little-endian unsigned 32-bit integers."""

import functools
import os
from collections.abc import Callable, Sequence
from itertools import batched, compress, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from reeltally.llm.arrays import expand_segments, sizes_to_offsets
from reeltally.llm.corpus import WHITE_SPACE
from reeltally.llm.words import Words

TOKEN = np.dtype("<u4")

# Cache capacity per Python worker, in words and token ids (40 MB in total).
CACHE_WORDS = 2**20
CACHE_TOKENS = 2**22
_WORDS_PER_CALL = 200


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``).

    The directory must be available on every executor.
    """
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """A fixed-size, direct-mapped cache of token ids, keyed by 128-bit word hash.

    Entries are never evicted: the first word to fill a slot keeps it. This works well because
    frequent words tend to appear early.
    """

    def __init__(self, encode: Callable[[Sequence[bytes]], pa.LargeListArray]) -> None:
        self._encode = encode
        self._hashes = np.zeros((CACHE_WORDS, 2), np.int64)
        self._spans = np.zeros((CACHE_WORDS, 2), np.int32)
        self._ids = np.zeros(CACHE_TOKENS, TOKEN)
        self._used = 0

    def look_up(self, words: Sequence[bytes]) -> pa.LargeListArray:
        """Return the token ids of each word, encoding any cache misses."""
        hashes = np.frombuffer(b"".join(map(xxh3_128_digest, words)), np.int64).reshape(
            -1, 2
        )
        slots = hashes[:, 0] % len(self._hashes)
        is_miss = (self._hashes[slots] != hashes).any(axis=1)
        starts, counts = self._spans[slots[~is_miss]].T
        word_idx, offset = expand_segments(counts)
        hits = pa.LargeListArray.from_arrays(
            sizes_to_offsets(counts), self._ids[starts[word_idx] + offset]
        )
        miss_batches = batched(compress(words, is_miss.tolist()), _WORDS_PER_CALL)
        token_ids = pa.concat_arrays([hits, *map(self._encode, miss_batches)])
        self._remember(slots[is_miss], hashes[is_miss], token_ids[len(hits) :])
        return token_ids.take(
            np.where(is_miss, len(hits) + is_miss.cumsum(), (~is_miss).cumsum()) - 1
        )

    def _remember(
        self, slots: np.ndarray, hashes: np.ndarray, ids: pa.LargeListArray
    ) -> None:
        candidates = np.flatnonzero(~self._hashes[slots].any(axis=1))
        candidates = candidates[np.unique(slots[candidates], return_index=True)[1]]
        bounds = self._used + sizes_to_offsets(
            ids.value_lengths().to_numpy()[candidates]
        )
        bounds = bounds[bounds <= len(self._ids)]
        to_insert = candidates[: len(bounds) - 1]
        self._hashes[slots[to_insert]] = hashes[to_insert]
        self._spans[slots[to_insert]] = np.column_stack([bounds[:-1], np.diff(bounds)])
        self._ids[self._used : bounds[-1]] = ids.take(to_insert).flatten().to_numpy()
        self._used = bounds[-1]


class Encoder:
    """Encodes whole texts as token ids, without adding special tokens.

    Many tokenizers discard whitespace and never merge tokens across it. For those, a text's ids are
    the concatenation of its words' ids, so each distinct word only needs to be tokenized once,
    which is many times faster.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_words)
        probe_words = ["The", "word's", "end,", "42", "é!"]
        per_word_ids = b"".join(self._encode(probe_words))
        joined_ids = self._encode(
            [sep.join(probe_words) for sep in (*WHITE_SPACE, WHITE_SPACE)]
        )
        self._by_word = all(ids == per_word_ids for ids in joined_ids)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if not self._by_word:
            return self._encode(texts.to_pylist())
        words = Words.split(texts)
        tokens = self._cache.look_up(words.spellings()).take(words.ids)
        ids = tokens.values.to_numpy()
        bounds = tokens.offsets.to_numpy()[words.offsets]
        return [ids[start:end].tobytes() for start, end in pairwise(bounds.tolist())]

    def _encode_words(self, raw_words: Sequence[bytes]) -> pa.LargeListArray:
        """Tokenize the words as a single text, then split the ids by word using token offsets."""
        words = [raw_word.decode() for raw_word in raw_words]
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_starts = sizes_to_offsets([len(word) + 1 for word in words])
        bounds = np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        return pa.LargeListArray.from_arrays(bounds, np.array(encoding.ids, TOKEN))

    def _encode(self, texts: list[str]) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return [np.array(encoding.ids, TOKEN).tobytes() for encoding in encodings]


@functools.lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """Return the per-process encoder, so its word cache is reused across tasks."""
    return Encoder(path)
