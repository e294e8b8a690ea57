"""Vectorised splitting and hashing of words in Arrow text columns.

Words are found in the UTF-8 bytes. Only A-Z are lower-cased, so a word has the
same hash wherever it stands and no text has to be decoded. A word's hash is a
polynomial over its bytes, taken from prefix sums: the cost per byte does not
depend on how many different words there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.arange(256)
#: Bytes that separate words: white space only, or every ASCII character but letters and digits.
WHITE_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
NOT_ALPHANUMERIC = (_BYTES < 0x80) & ~np.array([chr(b).isalnum() for b in range(256)])


#: An odd random number for each byte, and the same with A-Z as a-z.
_VALUES = np.random.default_rng(20240101).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUES[np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < length:
        size = max(length, 1 << 20)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors)
    return _powers["up"], _powers["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_sums(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Prefix sums from which ``window_hashes`` takes the hash of any part of ``data``."""
    values = _FOLDED if fold_case else _VALUES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power_table(len(data) + 1)[1][: len(data)], out=sums[1:])
    return sums


def window_hashes(sums: np.ndarray, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Polynomial hashes of the parts that begin at ``start``."""
    return (sums[start + length] - sums[start]) * _power_table(len(sums))[0][start]


@dataclass
class TextBlock:
    """Some rows of a text column: row numbers ``first`` to ``last`` (exclusive) and their bytes."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, target_bytes: int = 1 << 18) -> Iterator[TextBlock]:
    """Split a string column into blocks of about ``target_bytes``; a text is never split. Null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + target_bytes, "right")) - 1)
        last = min(last, len(column))
        yield TextBlock(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class WordBlock:
    """Words of a text block in order: 64-bit hashes and, per row, where its words begin (one more entry than rows).

    ``starts`` and ``ends`` are the words' places in the block's bytes.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def hashed_words(block: TextBlock, separators: np.ndarray) -> WordBlock:
    """Hashes of all words of a block."""
    n = len(block.data)
    if not n:
        none = np.zeros(0, np.int64)
        return WordBlock(none.astype(np.uint64), np.zeros(len(block.offsets), np.int64), none, none)
    inside = ~separators[block.data]
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    edges = block.offsets[(block.offsets > 0) & (block.offsets < n)]
    before[edges] = False
    after[edges - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    hashes = mixed(window_hashes(byte_sums(block.data, fold_case=True), starts, ends - starts))
    return WordBlock(hashes, np.searchsorted(starts, block.offsets), starts, ends)


def hash_of(word: str, separators: np.ndarray = NOT_ALPHANUMERIC) -> int:
    """The hash that ``hashed_words`` gives a single word."""
    block = next(text_blocks(pa.array([word])))
    return int(hashed_words(block, separators).hashes[0])


def hashed_ngrams(words: WordBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each row's runs begin.

    A row with fewer words, but not none, has its whole word sequence as one run.
    """
    h, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate(([0], np.cumsum(runs)))
    first_word = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    value = length.astype(np.uint64)
    for i in range(size):
        more = length > i
        step = mixed(value * np.uint64(_BASE) + h[np.minimum(first_word + i, len(h) - 1)]) if len(h) else value
        value = np.where(more, step, value)
    return value, out_bounds
