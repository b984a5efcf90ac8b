"""Brute-force reference implementations in plain Python. A corpus maps document IDs to texts."""

import re
import string
from collections import defaultdict
from itertools import combinations

from xxhash import xxh64_intdigest

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(tokens, size):
    return {
        tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)
    }


def min_reachable_nodes(nodes, has_edge):
    """Map each node to the smallest node in its connected component, as defined by ``has_edge``."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(nodes, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def remove_common_lines(corpus, min_chars, min_docs):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in corpus.items():
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line, doc_id):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_chars
            or len(doc_ids) < min_docs
            or doc_id == max(doc_ids)
        )

    return {
        doc_id: text
        and "\n".join(line for line in text.split("\n") if should_keep(line, doc_id))
        for doc_id, text in corpus.items()
    }


def repeated_byte_spans(corpus, size):
    seen, spans = set(), {}
    for doc_id in sorted(corpus):
        data = (corpus[doc_id] or "").encode()
        ngrams = [data[start : start + size] for start in range(len(data) - size + 1)]
        duplicate_mask = bytearray(len(data))
        for start, ngram in enumerate(ngrams):
            if ngram in seen:
                duplicate_mask[start : start + size] = b"\1" * size
        spans[doc_id] = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        seen.update(ngrams)
    return spans


def simhash(text, size=3):
    tokens = words((text or "").translate(LOWER))
    shingles = [
        tokens[start : start + size] for start in range(max(1, len(tokens) - size + 1))
    ]
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in shingles
        if shingle
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def find_canonical_paragraph_docs(corpus, min_words=20, size=5, similarity=0.8):
    """Map each near-duplicate paragraph's ``(doc_id, line)`` to its canonical document ID."""
    shingles = {
        (doc_id, line_number): shingle_set(words(line), size)
        for doc_id, text in corpus.items()
        for line_number, line in enumerate((text or "").split("\n"))
        if len(words(line)) >= min_words
    }

    def is_similar(left, right):
        return (
            len(shingles[left] & shingles[right])
            / len(shingles[left] | shingles[right])
            >= similarity
        )

    roots = min_reachable_nodes(shingles, is_similar)
    duplicate_roots = {root for key, root in roots.items() if root != key}
    return {key: root[0] for key, root in roots.items() if root in duplicate_roots}


def leaks(corpus, items, size=5, containment=0.8):
    def normalized_shingles(text):
        stripped = (word.lower().strip(string.punctuation) for word in words(text))
        return shingle_set([word for word in stripped if word], size)

    item_shingles = {
        item_id: shingles
        for item_id, text in items.items()
        if (shingles := normalized_shingles(text))
    }
    doc_shingles = {
        doc_id: normalized_shingles(text) for doc_id, text in corpus.items()
    }
    scores = {
        (doc_id, item_id): len(item_shingles[item_id] & doc_shingles[doc_id])
        / len(item_shingles[item_id])
        for doc_id in doc_shingles
        for item_id in item_shingles
    }
    return {pair: score for pair, score in scores.items() if score >= containment}
