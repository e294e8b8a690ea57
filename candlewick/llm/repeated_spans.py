"""Removes passages that repeat, to the byte, anywhere in a corpus.

A byte goes if it lies in any string of a given length that also starts
somewhere else. Comparing all such strings at once is avoided in two steps:

1. Each string is filed under its *anchor*, the part of it with the smallest
   hash. Equal strings have equal anchors. Neighbouring strings mostly share one,
   so they form one run, and runs that occur twice are settled as a whole.
2. Only different runs with a common anchor, where a repeat begins or ends, are
   compared string by string: their suffixes are sorted, which puts equal
   strings side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.storage import written
from candlewick.llm.suffixes import suffix_array
from candlewick.llm.words import byte_sums, mixed, window_hashes

_GRAM = 128  # bytes of an anchor
_STEP = 16  # bytes of one symbol when suffixes are sorted
_PIECE = 1 << 20  # string starts handled at once in a long text
_POSITION = np.uint64((1 << 24) - 1)
RUN_SCHEMA = "row long, start long, strings long, anchor_at long, anchor long, run long"


def anchored_runs(text: np.ndarray, length: int) -> np.ndarray:
    """Runs of strings with one anchor: start, number of strings, anchor's place in the run, hashes of anchor and run."""
    found = []
    for base in range(0, len(text) - length + 1, _PIECE):
        data = text[base : base + _PIECE + length - 1]
        sums = byte_sums(data)
        grams = mixed(window_hashes(sums, np.arange(len(data) - _GRAM + 1), _GRAM))
        keyed = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
        width = length - _GRAM + 1
        rows = np.full(-(-len(keyed) // width) * width, ~np.uint64(0))
        rows[: len(keyed)] = keyed
        rows = rows.reshape(-1, width)
        ahead = np.minimum.accumulate(rows, 1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
        strings = len(keyed) - width + 1
        least = np.minimum(behind[:strings], ahead[width - 1 : width - 1 + strings])
        start = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        count = np.diff(np.append(start, strings))
        anchor = (least[start] & _POSITION).astype(np.int64)
        run = mixed(window_hashes(sums, start, count + length - 1) + (anchor - start).astype(np.uint64))
        found.append(np.stack([start + base, count, anchor - start, grams[anchor].view(np.int64), run.view(np.int64)]))
    return np.concatenate(found, 1) if found else np.zeros((5, 0), np.int64)


def repeated_strings(pieces: list[bytes], anchors: np.ndarray, weight: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Which strings of these pieces occur twice or more, as piece numbers, places in the piece and a hash.

    Pieces are cut into symbols of 16 bytes, in step with their anchors, and all
    suffixes are sorted. Suffixes that agree for as many symbols as any string must
    hold are neighbours; the few strings that begin just before them are then
    compared in full. A piece of weight 2 stands for several.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    size = np.array([len(p) for p in pieces])
    begin = np.cumsum(size) - size
    first = anchors % _STEP
    symbols = (size - first) // _STEP
    piece = np.repeat(np.arange(len(pieces)), symbols)
    nth = np.arange(len(piece)) - np.repeat(np.cumsum(symbols) - symbols, symbols)
    place = first[piece] + nth * _STEP
    sums = byte_sums(data)
    _, names = np.unique(window_hashes(sums, begin[piece] + place, _STEP), return_inverse=True)

    spot = np.arange(len(piece)) + piece  # one separator after each piece
    text = np.ones(len(piece) + len(pieces) + 1, np.int64)
    text[spot], text[-1] = names + 2, 0
    at = np.full(len(text), -1)
    at[spot] = np.arange(len(piece))
    needed = (length - _STEP + 1) // _STEP
    order = at[suffix_array(text)]
    order = order[order >= 0]
    order = order[nth[order] + needed <= symbols[piece[order]]]
    if not len(order):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    heads = np.lib.stride_tricks.sliding_window_view(text, needed)
    places = spot[order]
    alike = np.concatenate([np.zeros(0, bool), *(
        (heads[places[i : i + 4096]] == heads[places[i + 1 : i + 4097]]).all(1) if i + 4097 <= len(places)
        else (heads[places[i:-1]] == heads[places[i + 1 :]]).all(1) for i in range(0, len(places) - 1, 4096))])
    group = np.concatenate(([0], np.cumsum(~alike)))
    total = np.bincount(group, weight[piece[order]])
    member = order[total[group] >= 2]
    near = (place[member][:, None] - np.arange(_STEP)).ravel()
    owner = np.repeat(piece[member], _STEP)
    inside = (near >= 0) & (near <= size[owner] - length)
    near, owner = near[inside], owner[inside]
    value = mixed(window_hashes(sums, begin[owner] + near, length))
    _, which = np.unique(value, return_inverse=True)
    twice = np.bincount(which, weight[owner])[which] >= 2 if len(which) else np.zeros(0, bool)
    return owner[twice], near[twice], value[twice]


def repeated_ranges(texts: DataFrame, length: int = 400, part_bytes: int = 2_000_000, hot: int = 1_000) -> DataFrame:
    """``row, start, end``: byte ranges that repeat elsewhere, possibly overlapping. ``texts`` has ``row, text``.

    Under an anchor with more than ``hot`` different runs, the runs are dealt to
    several tasks, and strings seen by different tasks meet by their hash.
    """

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row", *[part.split()[0] for part in RUN_SCHEMA.split(", ")[1:]]]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows, runs = [], []
                for row, text in zip(batch.column(0).to_pylist()[at : at + 500], batch.column(1).slice(at, 500).cast(pa.large_binary())):
                    data = np.frombuffer(text.as_py() or b"", np.uint8)
                    if len(data) >= length:
                        runs.append(anchored_runs(data, length))
                        rows.append(np.full(runs[-1].shape[1], row))
                if runs:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.concatenate(rows), *np.concatenate(runs, 1))], names=names)

    runs = written(texts.mapInArrow(file, RUN_SCHEMA), "anchored-runs")
    shared = runs.groupBy("anchor").count().where("count > 1").select("anchor")
    kinds = written(
        runs.join(shared, "anchor").groupBy("anchor", "run").agg(
            F.count("*").alias("copies"), F.min(F.struct("row", "start", "strings", "anchor_at")).alias("one")), "run-kinds")
    whole = runs.join(kinds.where("copies > 1").select("anchor", "run"), ["anchor", "run"]).select(
        "row", "start", (F.col("start") + F.col("strings") + length - 1).alias("end"))

    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("one.strings").alias("strings")).where("kinds > 1")
    parts = max(1, -(-int(several.agg(F.sum(F.col("strings") + length * F.col("kinds"))).first()[0] or 0) // part_bytes))
    block = F.pmod(F.xxhash64("run"), F.ceil(F.col("kinds") / hot))
    edges = kinds.join(several.select("anchor", "kinds"), "anchor").select(
        "one.row", F.struct("one.start", "one.strings", "one.anchor_at", F.least("copies", F.lit(2)).alias("weight"),
                            (F.col("kinds") > hot).alias("hot"), F.pmod(F.xxhash64("anchor", block), F.lit(parts)).alias("part")).alias("edge"))
    cut = edges.groupBy("row").agg(F.collect_list("edge").alias("edges")).join(texts.dropDuplicates(["row"]), "row")
    cut = cut.select("row", F.encode("text", "UTF-8").alias("text"), F.explode("edges").alias("e")).select(
        "row", "e.*", F.substring("text", F.col("e.start").cast("int") + 1, (F.col("e.strings") + length - 1).cast("int")).alias("piece"))

    def compare(table: pa.Table) -> pa.Table:
        row, start, weight = (table[c].to_numpy() for c in ("row", "start", "weight"))
        pieces = table["piece"].to_pylist()
        owner, place, _ = repeated_strings(pieces, table["anchor_at"].to_numpy(), weight, length)
        single = weight[owner] == 1
        out = [(row[owner[single]], start[owner[single]] + place[single], np.zeros(single.sum(), np.int64), np.zeros(single.sum(), bool))]
        for i in np.flatnonzero(table["hot"].to_numpy(zero_copy_only=False)):
            strings = len(pieces[i]) - length + 1
            value = mixed(window_hashes(byte_sums(np.frombuffer(pieces[i], np.uint8)), np.arange(strings), length))
            out.append((np.full(strings, row[i]), start[i] + np.arange(strings), value.view(np.int64), np.ones(strings, bool)))
        columns = [np.concatenate(c) for c in zip(*out)]
        return pa.table(dict(zip(("row", "start", "value", "open"), columns)))

    compared = written(cut.groupBy("part").applyInArrow(compare, "row long, start long, value long, open boolean"), "compared-runs")
    again = compared.where("open").groupBy("value").count().where("count > 1").select("value")
    alone = compared.where("not open").select("row", "start").union(compared.where("open").join(again, "value").select("row", "start"))
    return whole.union(alone.select("row", "start", F.col("start") + length))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, n_removed, spans`` and the remaining bytes, ``kept``, of each document.

    ``docs`` needs ``doc_id, text``; other columns are ignored. Every byte goes that
    lies in a string of ``length`` bytes which also starts anywhere else, in the
    same or another document; strings are judged on the input. Nothing is left of
    a long text that has a copy. A null text counts as empty; texts shorter than
    ``length`` stay whole; repeated rows are copies of one another. ``kept`` is
    bytes, since a cut can fall inside a character.
    """
    doc_id, text = F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(doc_id.alias("doc_id"), text.alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    ranges = repeated_ranges(texts.select("row", "text"), length)
    ranges = ranges.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, found in zip(batch.column(1).cast(pa.large_binary()), batch.column(2)):
                data, merged = text.as_py(), []
                if found.is_valid:
                    start, end = (found.values.field(i).to_numpy() for i in (0, 1))
                    order = np.argsort(start, kind="stable")
                    start, reach = start[order], np.maximum.accumulate(end[order])
                    new = np.flatnonzero(np.concatenate(([True], start[1:] > reach[:-1])))
                    merged = list(zip(start[new].tolist(), reach[np.append(new[1:], len(start)) - 1].tolist()))
                edges = [0, *[x for pair in merged for x in pair], len(data)]
                sizes.append(len(data))
                removed.append(sum(b - a for a, b in merged))
                spans.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    return texts.join(ranges, "row", "left").select("doc_id", "text", "ranges").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary")


def removal_report(docs: DataFrame) -> DataFrame:
    """One row per document with the bytes and spans removed and a digest of what remains."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                                       F.sha2("kept", 256).alias("kept_sha256"))
