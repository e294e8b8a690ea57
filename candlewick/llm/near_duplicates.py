"""Joins documents whose word n-grams overlap by at least a Jaccard similarity.

Two sets can only be that similar if they share one of their first elements in
a common order, and if their sizes are close. So documents meet in tiles, one
for each shared first element, and only with partners of a fitting size. Bitmaps
of the sets then bound the overlap from above, and what is left is decided by
intersecting the sorted sets. Elements that stand in many documents come last
in the order, which keeps tiles small.

Similar documents are linked, and only links that join separate groups are
looked for: tiles first compare with one pivot each, large ones then with a few
more, and at last all documents that are still apart. So thousands of near copies
cost a few comparisons each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components
from candlewick.llm.storage import written
from candlewick.llm.words import WHITE_SPACE, hashed_ngrams, hashed_words, text_blocks

_WIDTH = 5  # bytes kept of each element's hash
_TILED_AT_ONCE = 250_000  # elements that one call matches
_PIVOTS = (range(1), range(1, 9), range(9, 33))  # salts that draw the pivots of each round


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text the sorted different 64-bit hashes of its n-grams."""
    for block in text_blocks(texts):
        grams, bounds = hashed_ngrams(hashed_words(block, WHITE_SPACE), words)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(grams[a:b])


def _packed(values: np.ndarray) -> bytes:
    return (values >> np.uint64(64 - 8 * _WIDTH)).view(np.uint8).reshape(-1, 8)[:, :_WIDTH].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // _WIDTH, 8), np.uint8)
    wide[:, :_WIDTH] = np.frombuffer(data, np.uint8).reshape(-1, _WIDTH)
    return wide.reshape(-1).view(np.uint64)


def _bitmap(values: np.ndarray) -> bytes:
    """One bit for each element, in a power of two of at least twice as many places (64 or more)."""
    places = max(64, 1 << int(2 * len(values) - 1).bit_length())
    bits = np.zeros(places, bool)
    bits[(values >> np.uint64(20)).astype(np.int64) & (places - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def may_overlap(n_a: int, bits_a: bytes, n_b: int, bits_b: bytes, needed: float) -> bool:
    """Whether the bitmaps allow ``needed`` common elements.

    Each place set in one bitmap only stands for at least one element that the
    other set lacks. The wider bitmap is folded to the width of the other.
    """
    a, b = np.frombuffer(bits_a, np.uint64), np.frombuffer(bits_b, np.uint64)
    while len(a) > len(b):
        a = a[: len(a) // 2] | a[len(a) // 2 :]
    while len(b) > len(a):
        b = b[: len(b) // 2] | b[len(b) // 2 :]
    only_a, only_b = int(np.bitwise_count(a & ~b).sum()), int(np.bitwise_count(b & ~a).sum())
    return min(n_a - only_a, n_b - only_b) >= needed


def common_count(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted arrays without repeats."""
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum()) if len(b) else 0


def ngram_sets(docs: DataFrame, words: int) -> DataFrame:
    """``id, n, mark, elements, bits``: size, fingerprint, packed sorted elements and bitmap of each document's set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = [(len(s), [int(np.bitwise_xor.reduce(s, initial=np.uint64(0)).astype(np.int64)), int(s.sum(dtype=np.uint64).astype(np.int64))],
                         _packed(s), _bitmap(s)) for s in _sets(part.column(1), words)]
                kinds = (pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                                 names=["id", "n", "mark", "elements", "bits"])

    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    return rows.mapInArrow(sketch, "id long, n long, mark array<long>, elements binary, bits binary")


def frequent_elements(docs: DataFrame, words: int, share: float = 0.02, at_most: int = 200_000) -> np.ndarray:
    """Elements seen in three or more documents of a sample, the most frequent ``at_most``: they only set the order."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in _sets(batch.column(0), words):
                yield pa.RecordBatch.from_arrays([pa.array((s >> np.uint64(64 - 8 * _WIDTH)).astype(np.int64))], names=["element"])

    seen = docs.select(F.col("text").cast("string")).sample(share, 11).mapInArrow(explode, "element long")
    top = seen.groupBy("element").count().where("count >= 3").orderBy(F.desc("count"), "element").limit(at_most).collect()
    return np.sort(np.array([r["element"] for r in top], np.uint64))


def tiles(sets: DataFrame, frequent: np.ndarray, similarity: float) -> DataFrame:
    """``tile, id, n, rank``: the first elements of each set, where another set has the same one.

    As many first elements as a set can miss, and one more. Elements travel in
    arrays, one for each task and range of values, and are matched by sorting.
    """
    total = sets.agg(F.sum("n")).first()[0] or 0
    parts = max(1, min(1 << 16, -(-int(total * (1 - similarity)) // _TILED_AT_ONCE)))
    shared = sets.sparkSession.sparkContext.broadcast(frequent)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for batch in batches:
            rows = []
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                s = _unpacked(data)
                at = np.searchsorted(common, s)
                often = common[np.minimum(at, len(common) - 1)] == s if len(common) else np.zeros(len(s), bool)
                first = np.concatenate((s[~often], s[often]))[: len(s) - int(np.ceil(similarity * len(s))) + 1]
                rows.append((first, np.full(len(first), doc_id), np.full(len(first), len(s)), np.arange(len(first))))
            if not rows:
                continue
            element, ids, n, rank = (np.concatenate(c) for c in zip(*rows))
            part = (element * np.uint64(parts) >> np.uint64(8 * _WIDTH)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cut = np.searchsorted(part[order], np.arange(parts + 1))
            for p in np.flatnonzero(np.diff(cut)):
                pick = order[cut[p] : cut[p + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p], pa.int64()), *(pa.array([c[pick].astype(t).tobytes()], pa.binary())
                                                  for c, t in ((element, "u8"), (ids, "i8"), (n, "i4"), (rank, "i4")))],
                    names=["part", "element", "id", "n", "rank"])

    def match(table: pa.Table) -> pa.Table:
        element, ids, n, rank = (np.frombuffer(b"".join(table[c].to_pylist()), t)
                                 for c, t in (("element", "u8"), ("id", "i8"), ("n", "i4"), ("rank", "i4")))
        order = np.argsort(element, kind="stable")
        e = element[order]
        same = e[1:] == e[:-1]
        keep = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
        return pa.table({"tile": element[keep].astype(np.int64), "id": ids[keep], "n": n[keep].astype(np.int64),
                         "rank": rank[keep].astype(np.int64)})

    dealt = sets.select("id", "elements").mapInArrow(deal, "part long, element binary, id binary, n binary, rank binary")
    return dealt.groupBy("part").applyInArrow(match, "tile long, id long, n long, rank long")


def _fits(similarity: float) -> str:
    """Whether two sets that first meet at these ranks can still be similar enough: what came before is not shared."""
    return f"least(n - rank, other_n - other_rank) >= {similarity / (1 + similarity)} * (n + other_n) - 0.000001"


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose sets are similar enough, after a look at the bitmaps."""
    share = similarity / (1 + similarity)

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            c = batch.to_pydict()
            keep = [may_overlap(na, ba, nb, bb, share * (na + nb) - 1e-6)
                    for na, ba, nb, bb in zip(c["n_a"], c["bits_a"], c["n_b"], c["bits_b"])]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                a, b = _unpacked(x.as_py()), _unpacked(y.as_py())
                keep.append(common_count(a, b) >= share * (len(a) + len(b)) - 1e-6)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def both(pairs: DataFrame, sets: DataFrame, *columns: tuple[str, str]) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("id").alias(end), *(F.col(c).alias(f"{new}_{end}") for c, new in columns)), end)
        return pairs

    near = written(both(pairs, sets, ("n", "n"), ("bits", "bits")).mapInArrow(bound, "a long, b long"), "near-pairs")
    # Most sets have no such partner. They are left out before their elements are shuffled.
    compared = sets.join(near.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi")
    return both(near, compared, ("elements", "set")).mapInArrow(intersect, "a long, b long")


def _named(tiles: DataFrame, components: DataFrame | None) -> DataFrame:
    """``tiles`` with each document's component, which is its own id as long as it has no links."""
    if components is None:
        return tiles.withColumn("component", F.col("id"))
    return tiles.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _with_pivots(tiles: DataFrame, components: DataFrame | None, similarity: float, salts: range) -> DataFrame:
    """Pairs of a document and a pivot of its tile that could be similar and are in different components.

    Each salt draws one pivot in every tile, by a hash, so that tiles of the same
    documents mostly draw the same ones. Tiles with no more documents than
    twice the pivots are left out if there are several: all their pairs cost as little.
    """
    named = _named(tiles, components)
    drawn = [F.min_by(F.struct("id", "n", "rank", "component"), F.xxhash64("id", F.lit(salt))) for salt in salts]
    pivots = named.groupBy("tile").agg(F.array_distinct(F.array(*drawn)).alias("pivots"), F.count("*").alias("size"))
    pivots = pivots.where(F.col("size") > (2 * len(salts) if len(salts) > 1 else 1)).select("tile", F.explode("pivots").alias("p"))
    pivots = pivots.select("tile", *(F.col(f"p.{c}").alias(f"other_{c}") for c in ("id", "n", "rank", "component")))
    met = named.join(pivots, "tile").where(F.expr(f"component <> other_component and {_fits(similarity)}"))
    return met.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def _apart(tiles: DataFrame, components: DataFrame, similarity: float) -> DataFrame:
    """Pairs that meet in a tile, could be similar, and are in different components."""
    named = _named(tiles, components)
    parts = named.groupBy("tile", "component").count().groupBy("tile").agg(
        F.max(F.struct("count", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    named = named.join(parts.select("tile", F.col("main.component").alias("main")), "tile")
    other = named.select("tile", *(F.col(c).alias(f"other_{c}") for c in ("id", "n", "rank", "component")))
    # One of two documents that are apart is outside the tile's largest component.
    met = named.where("component <> main").join(other, "tile").where(F.expr(
        f"component <> other_component and (other_component = main or id < other_id) and {_fits(similarity)}"))
    return met.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def _different_sets(docs: DataFrame, of_first: DataFrame, words: int) -> DataFrame:
    """``id, n, elements, bits`` of the first document of each set."""
    firsts = of_first.where("id = first").groupBy("id").count()
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        firsts.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    sets = ngram_sets(chosen, words).select("id", "n", "elements", "bits")
    return sets if firsts.where("count > 1").isEmpty() else sets.dropDuplicates(["id"])


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each document.

    ``docs`` needs ``doc_id, text``; other columns are ignored. A document's set
    holds its different runs of ``words`` lower-cased words (A-Z only), or its
    whole word sequence if that is shorter. Documents with a Jaccard similarity of
    ``similarity`` or more are linked, and ``component_id`` is the smallest id
    reachable over links. Null, empty and wordless texts have an empty set and
    are linked with nothing, as are rows without an id. Rows with equal ids are
    all kept and share a component.
    """
    sets = written(ngram_sets(docs, words).select("id", "n", "mark"), "set-sizes")
    full = sets.where("n > 0 and id is not null")
    copies = full.groupBy("n", "mark").agg(F.min("id").alias("first"))
    of_first = written(full.select("id", "n", "mark").join(copies, ["n", "mark"]).select("id", "first"), "first-copies")
    one = written(_different_sets(docs, of_first, words), "different-sets")

    met = written(tiles(one, frequent_elements(docs, words), similarity), "tiles")
    links, components = None, None
    for salts in _PIVOTS:
        found = written(verified(_with_pivots(met, components, similarity, salts), one, similarity), "links")
        links = found if links is None else links.union(found)
        components = connected_components(links)
    links = links.union(written(verified(_apart(met, components, similarity), one, similarity), "links"))
    copies = of_first.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    groups = connected_components(links.union(copies))
    return sets.select("id", "n").join(groups, "id", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
