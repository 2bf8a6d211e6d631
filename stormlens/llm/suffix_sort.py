"""Sorting byte strings that share long beginnings, deep and shallow.

Multikey quicksort with eight-byte characters orders the strings to a shallow
depth. Those that still agree go into a blind trie: a tree that stores only
the places where strings part. A new string walks down by these bytes alone,
is compared once with the string that it meets, and branches off where the two
differ, so long common beginnings are read once and not at every step.
"""

from __future__ import annotations

import numpy as np

#: Bytes that quicksort looks at before the tries take over.
SHALLOW = 16


def common_length(a: bytes, b: bytes) -> int:
    """How many first bytes ``a`` and ``b`` share."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differing.bit_length() + 7) // 8


class BlindTrie:
    """Strings told apart by the bytes where they part.

    A branch is a depth and its children by the byte at that depth (-1 where a
    string ends there); a leaf is the list of equal strings' numbers.
    """

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.root: list = [0]
        for i in range(1, len(strings)):
            self._insert(i)

    def _insert(self, i: int) -> None:
        own = self.strings[i]
        byte = lambda s, at: s[at] if at < len(s) else -1
        node = self.root
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(byte(own, depth)) or next(iter(children.values()))
        met = self.strings[node[0]]
        shared = common_length(own, met)
        if shared == len(own) == len(met):
            node.append(i)
            return
        above, node = None, self.root
        while isinstance(node, tuple) and node[0] < shared:
            above, node = node, node[1][byte(own, node[0])]
        if isinstance(node, tuple) and node[0] == shared:
            node[1][byte(own, shared)] = [i]
            return
        branch = (shared, {byte(met, shared): node, byte(own, shared): [i]})
        if above is None:
            self.root = branch
        else:
            above[1][byte(own, above[0])] = branch

    def ordered(self) -> tuple[list[int], list[int]]:
        """Numbers of the strings in order, and how many bytes each shares with the one before it (the first: 0)."""
        order, shared, open_ = [], [], [(self.root, 0)]
        while open_:
            node, depth = open_.pop()
            if isinstance(node, tuple):
                below = [node[1][b] for b in sorted(node[1])]
                open_ += [(child, node[0]) for child in below[:0:-1]] + [(below[0], depth)]
            else:
                order += node
                shared += [depth] + [len(self.strings[node[0]])] * (len(node) - 1)
        return order, shared


def sort_strings(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings, and how many first bytes each one in that order shares with the one before it."""
    count = len(strings)
    order, shared = np.arange(count), np.zeros(count, np.int64)
    if not count:
        return order, shared
    sizes = np.fromiter(map(len, strings), np.int64, count)
    words = np.array([s[:SHALLOW] for s in strings], f"S{SHALLOW}").view(">u8").reshape(count, -1).astype(np.uint64)
    begins = np.zeros(count, bool)  # whether a new group of strings that agree so far begins here
    begins[0] = True
    for column in range(words.shape[1]):
        group = np.cumsum(begins)
        open_ = np.flatnonzero(np.bincount(group)[group] > 1)
        own = order[open_]
        own = own[np.lexsort((words[own, column], group[open_]))]
        order[open_] = own
        key = words[own, column]
        parts = np.flatnonzero((key[1:] != key[:-1]) & (group[open_][1:] == group[open_][:-1])) + 1
        differing = key[parts] ^ key[parts - 1]
        zeros = (differing[:, None] >> np.arange(56, -8, -8, dtype=np.uint64) == 0).sum(1)
        begins[open_[parts]] = True
        shared[open_[parts]] = 8 * column + zeros
    cuts = [*np.flatnonzero(begins).tolist(), count]
    for a, b in zip(cuts, cuts[1:]):
        if b - a > 1:
            own = order[a:b].copy()
            below, depths = BlindTrie([strings[i] for i in own]).ordered()
            order[a:b] = own[below]
            shared[a + 1 : b] = depths[1:]
    shared[1:] = np.minimum(shared[1:], np.minimum(sizes[order[1:]], sizes[order[:-1]]))
    return order, shared
