"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across all buckets.

Multikey quicksort sorts the suffixes to a shallow depth, which resolves most of them. Groups that
remain tied have long common prefixes. Each such group is inserted into a blind trie, which tests
only the branching bits and reads a full suffix only to compare it with a single leaf.

Each suffix is a row of 64-bit digits, most significant first, truncated to the required sort depth.
"""

import numpy as np

SHALLOW_DIGITS = 2


def rank_suffixes(digits: np.ndarray, bucket_starts: np.ndarray) -> np.ndarray:
    """Return each suffix's rank in the suffix array. Equal suffixes share their lowest rank.

    ``bucket_starts`` holds the start offset of the bucket that each suffix is sorted within.
    """
    ranks = bucket_starts.copy()
    tied = _multikey_quicksort(digits[:, :SHALLOW_DIGITS], ranks)
    if len(tied) and digits.shape[1] > SHALLOW_DIGITS:
        ranks[tied] += BlindTries(digits[tied, SHALLOW_DIGITS:], ranks[tied]).ranks()
    return ranks


def _multikey_quicksort(digits: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Refine ``ranks`` in place and return the indices of suffixes that tie on all given digits.

    Each iteration splits every partition three ways, using the current digit of a random member as
    the pivot. Only suffixes equal to the pivot advance to the next digit. A partition is identified
    by its start offset.
    """
    count, max_depth = digits.shape
    active = np.random.default_rng(0).permutation(count)
    depth = np.zeros(count, np.intp)
    pivots = np.empty(count, np.uint64)
    tied = [active[:0]]
    while len(active):
        partition, digit = ranks[active], digits[active, depth]
        pivots[partition] = digit
        is_less, is_equal = digit < pivots[partition], digit == pivots[partition]
        num_less, num_equal = (
            np.bincount(partition[mask], minlength=count)[partition]
            for mask in (is_less, is_equal)
        )
        partition += np.where(
            is_less, 0, np.where(is_equal, num_less, num_less + num_equal)
        )
        ranks[active] = partition
        depth += is_equal
        is_tied = np.bincount(partition)[partition] > 1
        at_max_depth = depth == max_depth
        tied.append(active[is_tied & at_max_depth])
        active = active[is_tied & ~at_max_depth]
        depth = depth[is_tied & ~at_max_depth]
    return np.concatenate(tied)


class BlindTries:
    """One binary blind trie per group of suffixes. Each node stores only a bit position.

    Edges are stored as slots in a flat array: one per trie root, followed by two per node. A slot
    holds a node index, or ``~suffix`` for a leaf.
    """

    def __init__(self, digits: np.ndarray, groups: np.ndarray) -> None:
        self._digits = digits
        _, first_indices, self._roots = np.unique(
            groups, return_index=True, return_inverse=True
        )
        self._tries, self._nodes = len(first_indices), 0
        self._slots = np.concatenate(
            [~first_indices, np.zeros(2 * len(digits), np.intp)]
        )
        self._bits = np.zeros(len(digits), np.intp)
        pending = np.delete(np.arange(len(digits)), first_indices)
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return, for each suffix, the number of smaller suffixes in the same trie."""
        num_smaller = np.zeros(len(self._digits), np.intp)
        suffixes = np.arange(len(self._digits))
        nodes = self._slots[self._roots]
        while (is_internal := nodes >= 0).any():
            suffixes = suffixes[is_internal]
            nodes = nodes[is_internal]
            side = self._bit(suffixes, self._bits[nodes])
            num_smaller[suffixes] += (
                side * np.bincount(nodes[side == 0], minlength=self._nodes)[nodes]
            )
            nodes = self._slots[self._child(nodes, side)]
        return num_smaller

    def _insert(self, suffixes: np.ndarray) -> np.ndarray:
        """Insert one leaf on each edge where suffixes diverge, and return those still pending."""
        leaves = ~self._slots[self._descend(suffixes, np.full(len(suffixes), np.inf))]
        difference = self._digits[suffixes] ^ self._digits[leaves]
        is_new = difference.any(axis=1)
        suffixes = suffixes[is_new]
        bits = _first_set_bit(difference[is_new])
        slots, selected = np.unique(self._descend(suffixes, bits), return_index=True)
        nodes = self._nodes + np.arange(len(slots))
        side = self._bit(suffixes[selected], bits[selected])
        self._bits[nodes] = bits[selected]
        self._slots[self._child(nodes, side)] = ~suffixes[selected]
        self._slots[self._child(nodes, 1 - side)] = self._slots[slots]
        self._slots[slots] = nodes
        self._nodes += len(nodes)
        return np.delete(suffixes, selected)

    def _descend(self, suffixes: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the slot where each suffix reaches a leaf or a node at or past its bit limit."""
        slots = self._roots[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self._slots[slots[active]]
            can_descend = (nodes >= 0) & (self._bits[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = self._child(
                nodes, self._bit(suffixes[active], self._bits[nodes])
            )
        return slots

    def _child(self, nodes: np.ndarray, side: np.ndarray) -> np.ndarray:
        return self._tries + 2 * nodes + side

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self._digits[suffixes, bits >> 6].view(np.int64) >> (63 - (bits & 63)) & 1
        )


def _first_set_bit(rows: np.ndarray) -> np.ndarray:
    column = (rows != 0).argmax(axis=1)
    smeared = rows[np.arange(len(rows)), column]
    for shift in (1, 2, 4, 8, 16, 32):
        smeared |= smeared >> shift
    return 64 * (column + 1) - np.bitwise_count(smeared)
