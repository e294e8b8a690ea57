"""Compresses vectors to one byte for each of a few parts.

Components become whole numbers. Each part of a vector is replaced by the index
of the nearest entry in that part's codebook, which k-means rounds over all
vectors have learned. Within a batch, every dimension has a dictionary of the
whole numbers that occur in it: their squared differences to all codebook
entries are tabulated once, and a part's distances are sums of table rows.
All arithmetic is exact.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import finite
from candlewick.llm.storage import written


def _numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    """Rows of floor(scale * x), held to the size up to which every distance fits 64 bits."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    limit = math.isqrt((1 << 62) // max(values.shape[1], 1)) // 2
    return np.clip(np.floor(values * scale), -limit, limit).astype(np.int64)


def _distances(part: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of each row of ``part`` to each entry of its codebook."""
    total = np.zeros((len(part), len(book)), np.int64)
    for column, entries in zip(part.T, book.T):
        words, codes = np.unique(column, return_inverse=True)
        total += ((words[:, None] - entries) ** 2)[codes]
    return total


def _nearest(rows: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and part the nearest entry (the first of equally near ones), and the squared distances summed over parts."""
    codes, error = np.empty((len(rows), len(books)), np.int64), np.zeros(len(rows), np.int64)
    for p, part in enumerate(np.split(rows, len(books), axis=1)):
        distance = _distances(part, books[p])
        codes[:, p] = distance.argmin(axis=1)
        error += distance.min(axis=1)
    return codes, error


def _entry_sums(books: np.ndarray, scale: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow``: how many parts chose each entry, and the sums of their components, of one task's rows."""
    parts, entries, width = books.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            rows = _numbers(batch.column(0), scale)
            codes, _ = _nearest(rows, books)
            for p, part in enumerate(np.split(rows, parts, axis=1)):
                for i, column in enumerate((*part.T, np.ones(len(part), np.int64))):
                    # Exact: a batch's sum stays far below 2 to the 53rd.
                    sums[p, :, i] += np.bincount(codes[:, p], column, entries).astype(np.int64)
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sums.ravel()[slots])], ["slot", "total"])

    return run


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is there and holds finite components only."""
    return vectors.where(F.col(vector).isNotNull() & F.forall(vector, finite))


def learn_codebooks(vectors: DataFrame, order_by: str = "vec_id", vector: str = "embedding", parts: int = 16,
                    entries: int = 64, rounds: int = 2, scale: int = 256) -> np.ndarray:
    """Codebooks as whole numbers, by part, entry and position within the part.

    The first ``entries`` vectors by ``order_by`` (and by their components where
    it repeats) are the first entries; with fewer vectors there are fewer.
    Each round assigns every part to its nearest entry and moves the
    entry to its parts' mean, rounded down; entries that no part chose stay.
    ``vectors`` holds usable ones of one length; without any, the result is empty.
    """
    start = vectors.select(vector, order_by).orderBy(F.asc_nulls_last(order_by), vector).limit(entries).select(vector).collect()
    if not start:
        return np.zeros((parts, 0, 0), np.int64)
    rows = _numbers(pa.array([row[0] for row in start]), scale)
    if rows.shape[1] % parts:
        raise ValueError(f"vectors of {rows.shape[1]} components have no {parts} equal parts")
    books = np.stack(np.split(rows, parts, axis=1))
    for _ in range(rounds):
        sums = vectors.select(vector).mapInArrow(_entry_sums(books, scale), "slot long, total long")
        new = np.zeros((parts, len(start), books.shape[2] + 1), object)
        for slot, total in sums.groupBy("slot").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
            new.ravel()[slot] = int(total)
        chosen = new[:, :, -1] > 0
        books[chosen] = new[chosen][:, :-1] // new[chosen][:, -1:]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, keep: list[str], vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``keep`` columns, ``code`` (a byte for each part) and ``error`` (squared distance to what the code stands for)."""
    names = [*keep, "code", "error"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = _nearest(_numbers(batch.column(0), scale), books)
            code = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], code, pa.array(error)], names)

    kept = vectors.select(*keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + ", code binary, error long"
    return vectors.select(vector, *keep).mapInArrow(run, schema)


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal digits, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()


def _same_length(vectors: DataFrame, vector: str) -> DataFrame:
    """Vectors as long as most are."""
    sizes = vectors.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return vectors.where(F.size(vector) == (sizes.length if sizes else 0))


def compression_report(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Code and error of each vector, the error of all vectors of its label, and a digest of the codebooks.

    ``vectors`` needs ``vec_id, label`` and the column ``vector``; others are
    ignored. Rows with a null vector, a null or non-finite component, or another
    length than most vectors have are left out. Repeated rows count and are
    returned as often as they occur; null labels count as one label. An empty
    table gives no rows.
    """
    rows = _same_length(usable_vectors(vectors, vector), vector)
    books = learn_codebooks(rows, vector=vector)
    if not books.size:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    codes = written(encode_vectors(rows, books, ["vec_id", "label"], vector), "vector-codes")
    by_label = written(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    same: Column = F.col("label").eqNullSafe(F.col("of"))
    return codes.join(by_label, same).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
