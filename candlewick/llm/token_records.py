"""Token ids of documents as length-delimited binary records, with an offset index.

Record layout, little-endian:

====================  ==========================================================
8 bytes               length of the payload
4 bytes               masked checksum of these 8 bytes
payload               document id (8 bytes), id present (1), bytes per token (1),
                      then the token ids, unsigned
4 bytes               masked checksum of the payload
====================  ==========================================================

A checksum is CRC-32, rotated right by 15 bits plus a constant, so that a file
of checksummed records can itself be checksummed. Each file holds documents in
ascending id order and the files continue one another. The index, a Parquet
table, names file, offset and length of every record: any record can be read
alone, in any order.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.storage import written

INDEX_SCHEMA = "shard int, file string, doc_id long, offset long, length long, n_tokens long"
_HEAD, _MARK, _META = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<q?B")
_SPACE_BEFORE_SPACE = regex.compile(r"\s ")
_RUN_OF_SPACE = regex.compile(r"(?<=\S)(?=\s)", regex.V1)


def masked_checksum(data: bytes) -> int:
    """CRC-32 of ``data``, rotated and shifted."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record."""
    payload = _META.pack(doc_id or 0, doc_id is not None, ids.dtype.itemsize) + ids.tobytes()
    head = _HEAD.pack(len(payload))
    return b"".join((head, _MARK.pack(masked_checksum(head)), payload, _MARK.pack(masked_checksum(payload))))


def unframe(record: bytes) -> tuple[int | None, np.ndarray]:
    """Document id and token ids of one record; a damaged record raises ValueError."""
    head, payload = record[:8], record[12:-4]
    if (len(record) < 26 or _HEAD.unpack(head)[0] != len(payload)
            or _MARK.unpack(record[8:12])[0] != masked_checksum(head)
            or _MARK.unpack(record[-4:])[0] != masked_checksum(payload)):
        raise ValueError("damaged record")
    doc_id, present, width = _META.unpack_from(payload)
    return doc_id if present else None, np.frombuffer(payload, f"<u{width}", offset=_META.size)


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each different piece of text once.

    Such a tokenizer never joins a character with white space that follows it,
    so a text can be cut before any run of white space and the pieces encoded
    on their own. Natural text repeats its pieces, which makes looking them up
    several times faster than encoding the text.
    """

    def __init__(self, path: str, max_pieces: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.max_pieces = max_pieces
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.first, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, self.dtype), 0

    @staticmethod
    def _pieces(text: str) -> list[str]:
        if _SPACE_BEFORE_SPACE.search(text):
            return _RUN_OF_SPACE.split(text)
        head, *rest = text.split(" ")
        return [head, *[" " + piece for piece in rest]]

    def _learn(self, pieces: set[str]) -> None:
        new = list(pieces)
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        size = np.fromiter(map(len, coded), np.int64, len(coded))
        ids = np.fromiter((i for c in coded for i in c), self.dtype, int(size.sum()))
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids[: self.used], np.zeros(max(len(ids), self.used), self.dtype)))
        self.ids[self.used : self.used + len(ids)] = ids
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.first = np.concatenate((self.first, self.used + np.cumsum(size) - size))
        self.size = np.concatenate((self.size, size))
        self.used += len(ids)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = [self._pieces(t) for t in texts]
        pieces = [p for ps in split for p in ps]
        if len(self.known) > self.max_pieces:
            self._clear()
        if new := set(pieces).difference(self.known):
            self._learn(new)
        which = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        size = self.size[which]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(self.first[which] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate(([0], ends))[np.cumsum([0, *map(len, split)])]
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> PieceEncoder:
    """The encoder of this Python process: tasks that follow one another keep what it has learnt."""
    return PieceEncoder(path)


def _filesystem(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder)


def write_token_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write records under ``folder``; returns the index.

    ``docs`` needs ``doc_id, text``; other columns are ignored. Null and empty
    texts become a record with only the end id. Rows with equal ids are all
    kept, in order of their text; null ids come first. ``folder`` must be new
    and visible to every executor. Each task writes a file of its own name,
    which counts only once the index lists it: a task that is run again leaves
    at most an unlisted file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path)
        fs, root = _filesystem(folder)
        shard = TaskContext.get().partitionId()
        name, offset, out = f"{shard:06d}-{uuid.uuid4().hex}.records", 0, None
        try:
            for batch in batches:
                ids, texts = batch.column(0).to_pylist(), batch.column(1)
                for at in range(0, len(ids), 256):
                    part = [t or "" for t in texts.slice(at, 256).to_pylist()]
                    rows = []
                    for doc_id, tokens in zip(ids[at : at + 256], encoder.encode(part)):
                        record = frame(doc_id, np.append(tokens, encoder.dtype.type(end_id)))
                        if out is None:
                            fs.create_dir(root, recursive=True)
                            out = fs.open_output_stream(f"{root}/{name}")
                        out.write(record)
                        rows.append((shard, name, doc_id, offset, len(record), len(tokens) + 1))
                        offset += len(record)
                    kinds = (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                        names=["shard", "file", "doc_id", "offset", "length", "n_tokens"])
        finally:
            if out is not None:
                out.close()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    index = f"{folder}/index"
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(index)
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(index)


def read_token_records(spark: SparkSession, folder: str, shuffle_seed: int | None = None) -> DataFrame:
    """Documents from record files: ``shard, offset, doc_id, ids`` (the ids as little-endian unsigned 32-bit integers).

    Every record's checksums are verified. With ``shuffle_seed``, records are
    dealt to tasks and read in a random order, each by its offset.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index").select("shard", "file", "offset", "length")
    if shuffle_seed is None:
        index = index.repartition("file").sortWithinPartitions("shard", "offset")
    else:
        key = F.xxhash64("file", "offset", F.lit(shuffle_seed))
        index = index.repartition(key).sortWithinPartitions(key)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _filesystem(folder)
        name, source = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = []
                for file, offset, length in zip(*(part.column(i).to_pylist() for i in (1, 2, 3))):
                    if file != name:
                        name, source = file, fs.open_input_file(f"{root}/{file}")
                    found.append(unframe(source.read_at(length, offset)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array([i for i, _ in found], pa.int64()),
                     pa.array([ids.astype("<u4").tobytes() for _, ids in found], pa.binary())],
                    names=["shard", "offset", "doc_id", "ids"])

    return index.mapInArrow(read, "shard int, offset long, doc_id long, ids binary")


def token_ledger(records: DataFrame) -> DataFrame:
    """Per document: where its ids start in the whole sequence, how many there are, and their CRC-32.

    Only each file's total passes through one task; the running sum within a
    file stays with that file.
    """
    rows = written(
        records.select("shard", "offset", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32")), "token-ledger")
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("offset"))
    return rows.withColumn("inside", inside - F.col("n_tokens")).join(before, "shard").select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
