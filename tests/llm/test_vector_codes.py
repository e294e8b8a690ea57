"""Vector codes against k-means written with plain Python numbers."""

import hashlib
import math
import random

import pytest

from candlewick.llm.vector_codes import compression_report

SCHEMA = "vec_id long, embedding array<float>, label int, code int, error string, of int"


def brute(rows):
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // 16

    def cut(v):
        return [v[p * width : (p + 1) * width] for p in range(16)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    first = sorted(kept, key=lambda row: row[:2])[:64]
    books = [[cut(v)[p] for _, v, _ in first] for p in range(16)]
    for _ in range(2):
        for p in range(16):
            groups = {}
            for _, v, _ in kept:
                groups.setdefault(nearest(cut(v)[p], books[p])[1], []).append(cut(v)[p])
            books[p] = [[sum(c) // len(c) for c in zip(*groups[k])] if k in groups else e for k, e in enumerate(books[p])]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found = [(i, label, [nearest(part, books[p]) for p, part in enumerate(cut(v))]) for i, v, label in kept]
    errors = {}
    for _, label, parts in found:
        errors[label] = errors.get(label, 0) + sum(d for d, _ in parts)
    return sorted((i, "".join(f"{k:02x}" for _, k in parts), sum(d for d, _ in parts), errors[label], digest)
                  for i, label, parts in found)


@pytest.mark.parametrize("count, spread", [(300, 1.0), (40, 1.0), (200, 0.01)])
def test_codes_equal_plain_k_means(spark, count, spread):
    rng = random.Random(count)
    rows = [(i, [rng.choice([-1, 1]) * rng.randrange(512) / 512 * spread for _ in range(32)], rng.choice([None, 1, 2, 2, 2]))
            for i in range(count)]
    odd = [(900, None, 1), (901, [None] * 32, 1), (902, [math.nan] * 32, None), (903, [math.inf] + [0.0] * 31, 2), rows[5]]
    table = spark.createDataFrame([(*row, 1, "x", 2) for row in rows + odd], SCHEMA).repartition(5)
    assert sorted(map(tuple, compression_report(table).collect())) == brute(rows + odd)


def test_an_empty_table_and_other_lengths(spark):
    assert compression_report(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(i, [0.5] * (16 if i else 32), 1, 1, "x", 2) for i in range(4)]
    assert [r.vec_id for r in compression_report(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id").collect()] == [1, 2, 3]
