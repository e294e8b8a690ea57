"""Finds passages of benchmark questions and answers in documents.

All windows of 13 consecutive benchmark words go into one Aho-Corasick
automaton. Each document is normalised once, scanned once, and the matches are
mapped back to character positions of the original text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.words import NOT_ALPHANUMERIC

#: A-Z to a-z, every other ASCII character but letters and digits to a space.
_NORMAL = bytes(0x20 if NOT_ALPHANUMERIC[b] else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
HIT_SCHEMA = "doc_id long, n_words long, n_hit long, item_ids array<string>, spans array<struct<start:long,end:long>>"


def benchmark_windows(items: Iterable[tuple[object, str | None]], size: int) -> dict[str, list[str]]:
    """Each window of ``size`` normalised words, between spaces, with the ids of the items that hold it."""
    windows: dict[str, set[str]] = {}
    for item_id, text in items:
        words = (text or "").encode().translate(_NORMAL).split()
        for i in range(max(1, len(words) - size + 1) if words else 0):
            window = b" ".join(words[i : i + size]).decode("latin-1")
            windows.setdefault(f" {window} ", set()).add(str(item_id))
    return {window: sorted(ids) for window, ids in windows.items()}


def _automaton(windows: dict[str, list[str]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for window, ids in windows.items():
        automaton.add_word(window, (window.count(" ") - 1, ids))
    automaton.make_automaton()
    return automaton


def _scan(text: bytes, automaton: ahocorasick.Automaton | None) -> tuple[int, int, list[str], list[dict[str, int]]]:
    """Words, words inside a window, items and hit character spans of one text."""
    normal = text.translate(_NORMAL)
    words = normal.split()
    if not words or automaton is None:
        return len(words), 0, [], []
    joined = b" " + b" ".join(words) + b" "
    found = list(automaton.iter(joined.decode("latin-1")))
    if not found:
        return len(words), 0, [], []
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    last = np.searchsorted(spaces, [end for end, _ in found])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last - [size for _, (size, _) in found], 1)
    np.add.at(change, last, -1)
    hit = np.cumsum(change[:-1]) > 0

    raw = np.frombuffer(normal, np.uint8) != 0x20
    starts = np.flatnonzero(raw & ~np.concatenate(([False], raw[:-1])))
    ends = np.flatnonzero(raw & ~np.concatenate((raw[1:], [False]))) + 1
    chars = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    from_word = np.flatnonzero(hit & ~np.concatenate(([False], hit[:-1])))
    to_word = np.flatnonzero(hit & ~np.concatenate((hit[1:], [False])))
    spans = [{"start": int(chars[starts[a]]), "end": int(chars[ends[b]])} for a, b in zip(from_word, to_word)]
    return len(words), int(hit.sum()), sorted({i for _, (_, ids) in found for i in ids}), spans


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, max_items: int = 100_000) -> DataFrame:
    """Per document: word count, words inside any benchmark window, the items found and the character spans hit.

    ``docs`` needs ``doc_id, text`` and ``benchmark`` needs ``item_id, text``;
    other columns are ignored. A benchmark item with fewer words than a window
    is one window. Null or wordless texts, on either side, hit nothing; repeated
    rows stay repeated. The automaton is sent to every task, so a benchmark of
    more than ``max_items`` items is refused: scan it in parts.
    """
    items = benchmark.select("item_id", "text").limit(max_items + 1).collect()
    if len(items) > max_items:
        raise ValueError(f"the benchmark has more than {max_items} items; scan it in parts")
    windows = docs.sparkSession.sparkContext.broadcast(benchmark_windows(items, window))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(windows.value) if windows.value else None
        kinds = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()),
                           ("item_ids", pa.list_(pa.string())),
                           ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            found = [_scan(t.as_py() or b"", automaton) for t in texts]
            columns = [batch.column(0), *(list(c) for c in zip(*found))] if found else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) if isinstance(c, list) else c
                                              for c, f in zip(columns, kinds)], schema=kinds)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, HIT_SCHEMA)


def is_contaminated(min_share: float = 0.05):
    """Whether benchmark windows cover at least ``min_share`` of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * round(1 / min_share) >= F.col("n_words"))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document with the number of items found, a digest of their ids, and the verdict."""
    return benchmark_hits(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"), "spans",
    )
