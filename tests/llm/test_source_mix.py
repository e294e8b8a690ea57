"""The mix of sources against targets worked out one by one."""

import random
import re
from collections import Counter

import pytest

from candlewick.llm.source_mix import mix_report, mixed_documents

SCHEMA = "doc_id long, text string, source string, size int, number string, target int"


def targets(sizes):
    """Shares by weight; sources above three times their size are held there until none is left above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    held, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in held]
        rest, shares = total - sum(held.values()), sum(weight[s] for s in free)
        now = {s: rest * weight[s] / shares for s in free}
        above = {s: 3 * sizes[s] for s in free if now[s] > 3 * sizes[s]}
        if not above:
            return now | held
        held |= above


@pytest.mark.parametrize("seed", [1, 2])
def test_sources_come_near_their_targets(spark, seed):
    rng = random.Random(seed)
    names = ["b", "a", "Z", "é", "\U0001F600", "�", None]
    rows = []
    for name, count in zip(names, (900, 60, 40, 20, 15, 200, 90)):
        for _ in range(count):
            text = rng.choice([" ", "\n", " \t"]).join("w" * rng.randint(1, 3) for _ in range(int(rng.paretovariate(1.2) * 5)))
            rows.append((len(rows), text, name, 1, "x", 2))
    rows += [(9000, None, "a", 1, "x", 2), (9001, " \n", None, 1, "x", 2), (9002, "", "empty", 1, "x", 2), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    report = mix_report(docs)
    got = report.collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    sizes, source = Counter(), {}
    for i, _, name, *_ in rows:
        sizes[name] += size[i]
        source[i] = name
    want, taken = targets(sizes), Counter()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    for r in got:
        name = source[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[name]) and r.target == pytest.approx(want[name])
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        assert abs(r.copies - want[name] / max(sizes[name], 1)) < 1
        taken[name] += r.taken
    longest = {name: max(size[i] for i in source if source[i] == name) for name in sizes}
    assert all(abs(taken[name] - want[name]) <= 1.5 * longest[name] for name in sizes)
    assert sorted(map(repr, got)) == sorted(map(repr, mix_report(docs.repartition(3)).collect()))
    once = {r.doc_id: r.copies for r in got if r.doc_id}
    mixed = mixed_documents(docs, report).where("doc_id <> 0")
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: n for i, n in once.items() if n})


def test_an_empty_table_gives_an_empty_mix(spark):
    assert mix_report(spark.createDataFrame([], SCHEMA)).collect() == []
