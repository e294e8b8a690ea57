"""Toxicity scores from the nearest labelled examples.

Documents are compared by TF-IDF cosine over the words that set toxic examples
apart. The examples sit in an inverted index cut into blocks; the largest weight
of each term in each block bounds what the block can hold, so most blocks are
never opened and the neighbours found are still exact. Neighbours vote with
their similarity, and votes become probabilities by what the same votes meant
for the examples themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.storage import written
from candlewick.llm.words import NOT_ALPHANUMERIC, hashed_words, text_blocks

SCORE_SCHEMA = "doc_id long, score double, evidence array<long>, similarity array<double>"


def _term_counts(texts: pa.Array, vocabulary: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text the different terms and their counts; with a sorted vocabulary, terms are positions in it."""
    for block in text_blocks(texts):
        words = hashed_words(block, NOT_ALPHANUMERIC)
        row, term = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds)), words.hashes
        if vocabulary is not None:
            at = np.searchsorted(vocabulary, term)
            hit = vocabulary[np.minimum(at, len(vocabulary) - 1)] == term if len(vocabulary) else np.zeros(len(term), bool)
            row, term = row[hit], at[hit]
        order = np.lexsort((term, row))
        row, term = row[order], term[order]
        new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (term[1:] != term[:-1])))[: len(row)])
        count = np.diff(np.append(new, len(row)))
        bounds = np.searchsorted(row[new], np.arange(len(words.bounds)))
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield term[new[a:b]], count[a:b]


def term_vectors(docs: DataFrame, vocabulary: np.ndarray | None = None) -> DataFrame:
    """``doc_id, terms, counts``, and ``toxic`` where ``docs`` has it."""
    keep = [c for c in ("doc_id", "toxic") if c in docs.columns]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_term_counts(batch.column(len(keep)), vocabulary))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array([t.astype(np.int64) for t, _ in found], pa.list_(pa.int64())),
                 pa.array([c for _, c in found], pa.list_(pa.int64()))], names=[*keep, "terms", "counts"])

    kinds = {"doc_id": "doc_id long", "toxic": "toxic int"}
    chosen = docs.select(*(F.col(c).cast(kinds[c].split()[1]) for c in keep), "text")
    return chosen.mapInArrow(count, ", ".join([*(kinds[c] for c in keep), "terms array<long>, counts array<long>"]))


def toxic_vocabulary(examples: DataFrame, min_chi2: float = 25.0) -> np.ndarray:
    """Sorted hashes of the words most tied to toxic examples (chi-square over example counts)."""
    n, bad = examples.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    seen = examples.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").cast("double").alias("all"), F.sum("toxic").cast("double").alias("bad"))
    expected = F.col("all") * (bad / max(n, 1))
    chi2 = (F.col("bad") - expected) ** 2 / expected * (n / max(n - bad, 1))
    top = (seen.where((F.col("bad") >= 3) & (F.col("bad") > expected)).select("term", chi2.alias("chi2"))
           .where(F.col("chi2") >= min_chi2).collect())
    return np.sort(np.array([r["term"] for r in top], np.int64).view(np.uint64))


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors, in blocks with the largest weight of each term.

    A block holds its own terms, sorted, and a row of weights for each of them.
    Examples with equal vectors share a column; ``total`` and ``toxic`` count them.
    """

    idf: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray]]
    block_max: np.ndarray
    total: np.ndarray
    toxic: np.ndarray
    ids: np.ndarray
    block: int
    neighbours: int
    votes: np.ndarray
    rates: np.ndarray
    no_term_rate: float

    @classmethod
    def build(cls, rows: list[tuple[int, int, list[int], list[int]]], idf: np.ndarray, neighbours: int = 25,
              block: int = 64) -> ExampleIndex:
        """``rows``: id, label, terms and counts of each example."""
        groups: dict[tuple, list] = {}
        for doc_id, toxic, terms, counts in sorted(rows):
            groups.setdefault((tuple(terms), tuple(counts)), [doc_id, 0, 0])
            entry = groups[tuple(terms), tuple(counts)]
            entry[1] += 1
            entry[2] += toxic
        _, without, bad_without = groups.pop(((), ()), [0, 0, 0])
        keys = sorted(groups)
        width = max(1, -(-len(keys) // block)) * block
        blocks, block_max = [], np.zeros((len(idf), width // block), np.float32)
        for b in range(width // block):
            part = keys[b * block : (b + 1) * block]
            held = np.array(sorted({t for terms, _ in part for t in terms}), np.int64)
            weights = np.zeros((len(held), block), np.float32)
            for i, (terms, counts) in enumerate(part):
                weights[np.searchsorted(held, terms), i] = _unit(np.array(terms), np.array(counts), idf)
            blocks.append((held, weights))
            block_max[held, b] = weights.max(1)
        padded = [groups[k] for k in keys] + [[0, 0, 0]] * (width - len(keys))
        ids, total, toxic = (np.array(c) for c in zip(*padded))
        prior = (sum(t for _, t, _, _ in rows) + 1) / (len(rows) + 2)
        index = cls(idf, blocks, block_max, total, toxic, ids, block, neighbours,
                    np.zeros(1), np.full(1, prior), (bad_without + prior) / (without + 1))
        index._calibrate(keys)
        return index

    def nearest(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Columns and cosines of the closest distinct examples, exactly; ties go to the earlier column."""
        query = _unit(terms, counts, self.idf)
        bounds = query @ self.block_max[terms]
        columns, scores, least = np.zeros(0, np.int64), np.zeros(0, np.float32), 0.0
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or bounds[b] < least - 1e-5:
                break
            held, weights = self.blocks[b]
            at = np.searchsorted(held, terms)
            at[at == len(held)] = 0
            known = held[at] == terms
            found = query[known] @ weights[at[known]]
            hit = np.flatnonzero(found > 0)
            columns, scores = np.append(columns, hit + b * self.block), np.append(scores, found[hit])
            if len(scores) > self.neighbours:
                best = np.lexsort((columns, -scores))[: self.neighbours]
                columns, scores = columns[best], scores[best]
                least = scores[-1]
        return columns, scores

    def vote(self, columns: np.ndarray, scores: np.ndarray, without: tuple[int, int] | None = None) -> float:
        """Similarity-weighted toxic share; ``without``: a column and label of which one example stays out."""
        total, toxic = self.total[columns].astype(float), self.toxic[columns].astype(float)
        if without:
            own = columns == without[0]
            total[own] -= 1
            toxic[own] -= without[1]
        weight = scores.astype(float) ** 4
        return float((weight @ toxic + 0.1) / (weight @ total + 1.0))

    def _calibrate(self, keys: list[tuple]) -> None:
        """Pool neighbouring votes until the toxic share of the examples rises with the vote."""
        seen = []
        for i, (terms, counts) in enumerate(keys):
            near = self.nearest(np.array(terms), np.array(counts))
            for label, number in ((1, self.toxic[i]), (0, self.total[i] - self.toxic[i])):
                if number:
                    seen.append((self.vote(*near, (i, label)), label * number, number))
        pools: list[list[float]] = []
        for vote, bad, number in sorted(seen):
            pools.append([vote * number, bad, number])
            while len(pools) > 1 and (pools[-2][2] < 20 or pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]):
                last = pools.pop()
                pools[-1] = [a + b for a, b in zip(pools[-1], last)]
        if pools:
            self.votes = np.array([v / n for v, _, n in pools])
            self.rates = np.array([(b + 0.1) / (n + 1) for _, b, n in pools])

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[int], list[float]]:
        """Probability of being toxic, and the five closest examples with their cosines."""
        if not len(terms):
            return self.no_term_rate, [], []
        columns, scores = self.nearest(terms, counts)
        order = np.lexsort((columns, -scores))[:5]
        rate = float(np.interp(self.vote(columns, scores), self.votes, self.rates))
        return rate, self.ids[columns[order]].tolist(), scores[order].astype(float).tolist()


def _unit(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weight = ((1 + np.log(counts)) * idf[terms]).astype(np.float32)
    return weight / np.sqrt((weight * weight).sum())


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> DataFrame:
    """``doc_id``, the probability ``score`` that a document is toxic, and the labelled examples closest to it.

    ``docs`` needs ``doc_id, text``, ``labels`` needs ``doc_id, toxic`` (0 or 1);
    other columns are ignored. At most about ``max_examples`` labelled documents,
    drawn by a hash of their id, serve as examples; word frequencies come from all
    documents. A text that is null, empty or without any telling word gets the toxic
    share of such examples; without any usable label, every score is the prior 0.5.
    Null labels are ignored, and an id labelled twice counts as toxic if either row says so.
    Repeated documents are scored alike and all kept.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    known = known.agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_examples / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    labelled = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(known, "doc_id")
    examples = written(term_vectors(labelled), "toxicity-examples")
    vocabulary = toxic_vocabulary(examples)

    vectors = written(term_vectors(docs.select("doc_id", "text"), vocabulary), "toxicity-vectors")
    n_docs = vectors.count()
    seen = {r["term"]: r["count"] for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    idf = np.log((n_docs + 1) / (np.array([seen.get(i, 0) for i in range(len(vocabulary))], float) + 1)) + 1e-3
    places = {int(h): i for i, h in enumerate(vocabulary.view(np.int64))}
    telling = examples.select("doc_id", "toxic", F.filter(
        F.arrays_zip("terms", "counts"), lambda x: x["terms"].isin(list(places))).alias("found"))
    rows = []
    for r in telling.collect():
        found = sorted((places[t["terms"]], t["counts"]) for t in r["found"])
        rows.append((r["doc_id"], r["toxic"], [t for t, _ in found], [c for _, c in found]))
    index = docs.sparkSession.sparkContext.broadcast(ExampleIndex.build(rows, idf))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_vectors: dict[tuple, tuple] = {}
        for batch in batches:
            out = []
            for terms, counts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                key = (tuple(terms), tuple(counts))
                if key not in known_vectors:
                    if len(known_vectors) > 100_000:
                        known_vectors.clear()
                    known_vectors[key] = index.value.score(np.array(terms, np.int64), np.array(counts))
                out.append(known_vectors[key])
            kinds = (pa.float64(), pa.list_(pa.int64()), pa.list_(pa.float64()))
            columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds)] if out else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "score", "evidence", "similarity"])

    return vectors.mapInArrow(score, SCORE_SCHEMA)


def is_held_out():
    """A fifth of all documents, by a checksum of the id, whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores and verdicts of all documents from the labels of those that are not held out."""
    scores = toxicity_scores(docs, labels.where(~is_held_out()))
    return scores.select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence", "similarity")
