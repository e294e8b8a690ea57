"""A trie in two arrays that follows many words at once."""

from __future__ import annotations

import numpy as np

#: Symbols are split into digits of four bits, so a state has 16 ways on at most.
_BITS = 4


class PhraseTrie:
    """Holds phrases of one length; each word is a number.

    From state ``s``, digit ``d`` leads to state ``base[s] + d`` if ``check`` there is ``s``.
    """

    def __init__(self, phrases: np.ndarray):
        self.words = np.unique(phrases)
        self.length = phrases.shape[1]
        self._shifts = range(_BITS * (max(len(self.words) - 1, 1).bit_length() // _BITS), -1, -_BITS)
        codes = np.searchsorted(self.words, phrases)
        codes = codes[np.lexsort(codes.T[::-1])] if len(codes) else codes
        self.base, self.check = np.zeros(1, np.int64), np.full(1, -1, np.int64)
        state = np.zeros(len(codes), np.int64)
        for column in codes.T:
            for shift in self._shifts:
                state = self._grow(state, column >> shift & 15)

    def _grow(self, state: np.ndarray, digit: np.ndarray) -> np.ndarray:
        """Add the ways from ``state`` by ``digit``, equal ones being neighbours, and return where they lead."""
        new = np.ones(len(state), bool)
        new[1:] = (state[1:] != state[:-1]) | (digit[1:] != digit[:-1])
        parent, way = state[new], digit[new]
        first = np.ones(len(parent), bool)
        first[1:] = parent[1:] != parent[:-1]
        family = np.cumsum(first) - 1
        base = _free_bases(family, way, np.bincount(family)) + len(self.base)
        slot = base[family] + way
        size = int(base.max(initial=0)) + 16
        self.base = np.concatenate((self.base, np.zeros(size - len(self.base), np.int64)))
        self.check = np.concatenate((self.check, np.full(size - len(self.check), -1, np.int64)))
        self.base[parent[first]], self.check[slot] = base, parent
        return slot[np.cumsum(new) - 1]

    def starts(self, text: np.ndarray) -> np.ndarray:
        """True for each position of ``text`` at which one of the phrases starts."""
        found = np.zeros(len(text), bool)
        if not len(self.words) or len(text) < self.length:
            return found
        code = np.minimum(np.searchsorted(self.words, text), len(self.words) - 1)
        known = self.words[code] == text
        at = np.flatnonzero(known[: len(text) - self.length + 1])
        state = np.zeros(len(at), np.int64)
        for i in range(self.length):
            there = known[at + i]
            at, state = at[there], state[there]
            for shift in self._shifts:
                slot = self.base[state] + (code[at + i] >> shift & 15)
                there = self.check[slot] == state
                at, state = at[there], slot[there]
        found[at] = True
        return found


def _free_bases(family: np.ndarray, way: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A base for each family of ways, so that no two of them share a slot.

    Families of four or more get 16 slots of their own; all others try random places together until each has one.
    """
    large = np.flatnonzero(sizes >= 4)
    base = np.zeros(len(sizes), np.int64)
    base[large] = 16 * np.arange(len(large))
    room = 16 * len(large) + 3 * int(sizes[sizes < 4].sum()) + 1
    owner = np.full(room + 16, -1, np.int64)
    mine = sizes[family] >= 4
    owner[base[family[mine]] + way[mine]] = family[mine]
    rng, left = np.random.default_rng(0), ~mine
    while left.any():
        f, w = family[left], way[left]
        base[f] = rng.integers(0, room, len(sizes))[f]
        slot = base[f] + w
        free = owner[slot] < 0
        trial = np.full(len(owner), -1, np.int64)
        trial[slot] = f
        fits = np.ones(len(sizes), bool)
        fits[f[~free | (trial[slot] != f)]] = False
        owner[slot[fits[f]]] = f[fits[f]]
        left[left] = ~fits[f]
    return base
