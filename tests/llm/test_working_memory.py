"""Hashing long runs of text needs little memory beside its result."""

import tracemalloc

import numpy as np
import pyarrow as pa

from candlewick.llm.near_duplicates import _sets
from candlewick.llm.phrases import _candidates, _encoded
from candlewick.llm.tries import PhraseTrie


def peak_mb(work) -> float:
    work()  # tables that are kept for later calls
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / (1 << 20)
    finally:
        tracemalloc.stop()


def texts() -> pa.Array:
    rng = np.random.default_rng(1)
    return pa.array([" ".join(map(str, rng.integers(0, 5000, 500))) for _ in range(3000)])


def test_sets_of_many_texts_are_made_in_small_blocks():
    column = texts()
    assert peak_mb(lambda: [None for _ in _sets(column, 5)]) < 12


def test_candidates_are_counted_in_small_stretches():
    column = texts()
    rows = pa.RecordBatch.from_arrays([pa.array(["en"] * len(column)), column], ["lang", "text"])
    encoded = pa.Table.from_batches(_encoded([rows])).combine_chunks().to_batches()
    words = np.unique(encoded[0].column(0).flatten().to_numpy())
    count = _candidates(2, PhraseTrie(words[words != 0].reshape(-1, 1)))
    assert peak_mb(lambda: [None for _ in count(encoded)]) < 40
