"""Packs documents into fixed-size training sequences with few gaps.

Best fit: each piece of text goes to the fullest open sequence that it still
fits and that has no conflict. Two texts of one duplicate cluster never share a
sequence, and one source fills only a few places of it, so that a sequence
mixes its material.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.near_duplicates import near_duplicates

PACK_SCHEMA = "doc_id long, part int, start long, length long, sequence string, position int"


def best_fit(lengths: np.ndarray, clusters: np.ndarray, sources: np.ndarray, capacity: int,
             per_source: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and place within it of each piece, taken in the given order.

    Open sequences are kept in order of the room left. From the first that is
    large enough, the search goes on to the next roomier one until neither
    the cluster bitmap nor the source bitmaps object: the tightest compatible
    sequence. ``sources`` and ``clusters`` are numbers from 0 within this call.
    """
    rooms: list[tuple[int, int]] = []
    holds_cluster: list[int] = []
    holds_source: list[list[int]] = []
    filled: list[int] = []
    chosen, place = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, (length, cluster, source) in enumerate(zip(lengths.tolist(), clusters.tolist(), sources.tolist())):
        cluster_bit, source_bit = 1 << cluster, 1 << source
        at = bisect_left(rooms, (length, -1))
        while at < len(rooms):
            bin_id = rooms[at][1]
            if not holds_cluster[bin_id] & cluster_bit and not holds_source[bin_id][-1] & source_bit:
                break
            at += 1
        if at < len(rooms):
            room, bin_id = rooms.pop(at)
        else:
            room, bin_id = capacity, len(filled)
            holds_cluster.append(0)
            holds_source.append([0] * per_source)
            filled.append(0)
        holds_cluster[bin_id] |= cluster_bit
        for level, bits in enumerate(holds_source[bin_id]):
            if not bits & source_bit:
                holds_source[bin_id][level] |= source_bit
                break
        chosen[i], place[i] = bin_id, filled[bin_id]
        filled[bin_id] += 1
        if room > length:
            insort(rooms, (room - length, bin_id))
    return chosen, place


def pack_documents(docs: DataFrame, capacity: int = 16_384, per_source: int = 4, group_rows: int = 4_000) -> DataFrame:
    """Where each part of each document goes: a sequence, and the place within it.

    ``docs`` needs ``doc_id, source, length`` (in any unit, that of ``capacity``)
    and ``cluster`` (equal for near or exact copies); other columns are ignored.
    Each row appears whole: a document longer than ``capacity`` is cut into full
    sequences and a rest. A null or zero length has one part without a sequence.
    A null source or cluster conflicts with nothing.

    Documents are dealt at random into groups of about ``group_rows``, which are
    packed independently; the group count grows with the table, so neither a
    large source nor a large cluster meets in one task.
    """
    groups = max(1, -(-docs.count() // group_rows))
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("cluster").cast("string"),
        F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
        F.pmod(F.xxhash64("doc_id", "cluster", F.lit("group")), F.lit(groups)).alias("group"),
    )

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("cluster", "ascending")])
        length = table["length"].to_numpy()
        full = length // capacity
        parts = np.maximum(1, full + (length % capacity > 0))
        row = np.repeat(np.arange(len(length)), parts)
        part = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
        size = np.minimum(length[row] - part * capacity, capacity)

        def numbered(name: str) -> np.ndarray:
            column = table[name].combine_chunks()
            codes = column.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
            alone = codes < 0
            codes[alone] = codes.max(initial=-1) + 1 + np.arange(alone.sum())
            return codes

        chosen, place = np.full(len(row), -1), np.zeros(len(row), np.int64)
        whole, rest = np.flatnonzero(size == capacity), np.flatnonzero((size < capacity) & (size > 0))
        rest = rest[np.argsort(-size[rest], kind="stable")]
        chosen[whole] = np.arange(len(whole))
        chosen[rest], place[rest] = best_fit(size[rest], numbered("cluster")[row[rest]], numbered("source")[row[rest]],
                                             capacity, per_source)
        chosen[rest] += len(whole)
        group = table["group"][0].as_py()
        return pa.table({
            "doc_id": table["doc_id"].take(pa.array(row)), "part": pa.array(part, pa.int32()),
            "start": pa.array(part * capacity, pa.int64()), "length": pa.array(size, pa.int64()),
            "sequence": pa.array([f"{group}-{c}" if c >= 0 else None for c in chosen.tolist()], pa.string()),
            "position": pa.array(place, pa.int32(), mask=chosen < 0),
        })

    return rows.groupBy("group").applyInArrow(pack, PACK_SCHEMA)


def packing_input(docs: DataFrame) -> DataFrame:
    """Documents with their size in UTF-8 bytes and a cluster for texts that are equal but for case and spacing."""
    text = F.trim(F.regexp_replace(F.lower("text"), r"\s+", " "))
    return docs.select("doc_id", "source", F.octet_length("text").alias("length"), F.xxhash64(text).alias("cluster"))


def packing_input_with_near_copies(docs: DataFrame) -> DataFrame:
    """As ``packing_input``, with one cluster for each group of near copies.

    Texts are compared in lower case, so those that are equal but for case and
    spacing are in one group too. Rows without an id take part under the hash of
    their text; texts without words keep the cluster of ``packing_input``.
    """
    text = F.lower("text")
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text))
    groups = near_duplicates(docs.select(key.alias("doc_id"), text.alias("text"))).where("n_shingles > 0")
    groups = groups.groupBy(F.col("doc_id").alias("key")).agg(F.min("component_id").alias("component"))
    rows = packing_input(docs.select(F.struct("doc_id", key.alias("key")).alias("doc_id"), "source", "text"))
    return rows.join(groups, F.col("doc_id.key") == F.col("key"), "left").select(
        "doc_id.doc_id", "source", "length", F.coalesce("component", "cluster").alias("cluster"))
