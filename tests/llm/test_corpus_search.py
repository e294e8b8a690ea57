"""Near copies, repeats, benchmark passages, packing, tokens and toxicity against brute force."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from candlewick.llm import near_duplicates as nd
from candlewick.llm import repeated_spans
from candlewick.llm.components import connected_components
from candlewick.llm.decontamination import contamination_report
from candlewick.llm.packing import pack_documents, packing_input_with_near_copies
from candlewick.llm.storage import new_folder
from candlewick.llm.suffixes import suffix_array
from candlewick.llm.token_records import PieceEncoder, frame, read_token_records, token_ledger, unframe, write_token_records
from candlewick.llm.toxicity import ExampleIndex, _unit, toxic_vocabulary, toxicity_report

ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "one"), (905, "One two"), (None, "one")]


def near_copies(seed, families=12, size=9):
    rng = random.Random(seed)
    rows = []
    for f in range(families):
        base = [rng.choice(["a", "b", "c", "d"]) + str(rng.randrange(60)) for _ in range(rng.randint(5, 150))]
        for _ in range(size):
            text = list(base)
            for _ in range(rng.choice([0, 1, 2, 4, 8])):
                text[rng.randrange(len(text))] = f"x{rng.randrange(1000)}"
            rows.append((len(rows), " ".join(text).upper() if rng.random() < 0.2 else "  ".join(text)))
    return [*rows, *ODD, rows[4]]


def test_near_duplicates_equal_all_pairs(spark, make_docs):
    rows = near_copies(5)
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations([i for i in sets if i is not None], 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {i: new if g == old else g for i, g in group.items()}
    got = nd.near_duplicates(make_docs(rows)).collect()
    assert sorted(map(repr, ((r.doc_id, r.n_shingles, r.component_id) for r in got))) == sorted(
        repr((i, len(sets[i]), group[i])) for i, _ in rows)


def test_only_sets_with_a_possible_partner_are_shuffled_whole(spark, make_docs, capsys):
    text = "one two three four five six seven eight nine ten"
    sets = nd.ngram_sets(make_docs([(1, text), (2, text), (3, "something else that has no partner at all")]), 5)
    found = nd.verified(spark.createDataFrame([(1, 2), (1, 3)], "a long, b long"), sets, 0.75)
    assert list(map(tuple, found.collect())) == [(1, 2)]
    found.explain()
    assert "LeftSemi" in capsys.readouterr().out


def test_bitmaps_never_exclude_a_possible_overlap():
    rng = np.random.default_rng(6)
    for _ in range(300):
        a, b = (np.unique(rng.integers(0, 400, rng.integers(1, 300)).astype(np.uint64) << np.uint64(24)) for _ in range(2))
        common = nd.common_count(a, b)
        assert common == len(np.intersect1d(a, b))
        assert nd.may_overlap(len(a), nd._bitmap(a), len(b), nd._bitmap(b), common)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(7, 5), (5, 7), (3, 3)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, 7, *range(200, 260)]}


def test_suffix_array_equals_sorting():
    rng = random.Random(7)
    for _ in range(500):
        text = [rng.randint(1, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 40))] + [0]
        assert suffix_array(np.array(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("hot", [1000, 2])
def test_removed_repeats_equal_a_count_of_all_strings(spark, make_docs, monkeypatch, hot):
    rng = random.Random(8)
    passage = "".join(rng.choices("abcé ", k=500))
    rows = []
    for i in range(40):
        own = "".join(rng.choices("abcdefgh", k=rng.randint(0, 900)))
        part = passage[rng.randint(0, 60) : rng.randint(380, 500)] if i % 2 else ""
        rows.append((i, own[:300] + part + own[300:]))
    rows += [*ODD, (910, "z" * 1500), (911, "ab" * 199), rows[2], (912, rows[6][1].upper())]
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    expected = []
    for (doc_id, _), t in zip(rows, texts):
        gone = {j for i in range(len(t) - 399) if seen[t[i : i + 400]] > 1 for j in range(i, i + 400)}
        spans = sum(j - 1 not in gone for j in gone)
        kept = bytes(b for j, b in enumerate(t) if j not in gone)
        expected.append((doc_id, len(t), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    plain = repeated_spans.repeated_ranges
    monkeypatch.setattr(repeated_spans, "repeated_ranges", lambda texts, length: plain(texts, length, 4_000, hot))
    got = repeated_spans.removal_report(make_docs(rows)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_benchmark_hits_equal_a_search_for_every_window(spark, make_docs):
    rng = random.Random(9)
    words = [f"w{i}é" for i in range(50)]
    items = [(str(i), " ".join(rng.choices(words, k=rng.choice([0, 1, 5, 13, 30])))) for i in range(12)] + [("n", None), ("3", "W1é; w2É")]
    rows = []
    for i in range(60):
        planted = rng.choice([t for _, t in items if t]) if i % 2 else ""
        rows.append((i, "!? ".join(rng.choices(words, k=rng.randint(0, 40))) + " " + planted.upper().replace("É", "é") + " end"))
    rows += [*ODD, rows[1]]

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))

    windows = defaultdict(set)
    for item, text in items:
        w = split(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k : k + 13])].add(item)
    expected = []
    for doc_id, text in rows:
        w, hit, found = split(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(w[k : k + size])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.append((doc_id, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)))
    got = contamination_report(make_docs(rows), spark.createDataFrame(items, "item_id string, text string")).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in got))) == sorted(map(repr, expected))
    texts = dict(rows)
    for r in got:
        assert sum(len(split(texts[r.doc_id][s.start : s.end])) for s in r.spans) == r.n_hit


def test_packing_places_every_part_without_conflict(spark):
    rng = random.Random(10)
    docs = [(i, rng.choice(["hot", "hot", "a", "b", None]), rng.choice([rng.randint(1, 100), 250, 100]), rng.randint(0, 150)) for i in range(700)]
    docs += [(900, None, None, None), (901, "a", 0, 1), (None, "a", 5, None)]
    packed = pack_documents(spark.createDataFrame(docs, "doc_id long, source string, length long, cluster long"), 100, 3, 200).collect()
    length = Counter()
    sequences = defaultdict(list)
    facts = {d[0]: d for d in docs}
    for r in packed:
        length[r.doc_id] += r.length
        sequences[r.sequence].append(r)
    assert all(length[d[0]] == (d[2] or 0) for d in docs)
    assert {r.doc_id for r in sequences.pop(None)} == {900, 901}
    for rows in sequences.values():
        assert sum(r.length for r in rows) <= 100 and sorted(r.position for r in rows) == list(range(len(rows)))
        for column, most in ((1, 3), (3, 1)):
            assert max(Counter(facts[r.doc_id][column] for r in rows if facts[r.doc_id][column] is not None).values(), default=0) <= most
    assert len(sequences) < 1.35 * sum(length.values()) / 100


def test_near_copies_are_packed_apart(spark, make_docs):
    rng = random.Random(12)
    rows = []
    for family in range(20):
        words = [f"w{family}x{rng.randrange(1000)}" for _ in range(60)]
        rows += [(len(rows), " ".join(words)), (len(rows) + 1, " ".join([*words[:-1], "other"])), (None, " ".join(words).upper())]
    rows += ODD
    packed = packing_input_with_near_copies(make_docs(rows))
    assert sorted(map(repr, ((r.doc_id, r.length) for r in packed.collect()))) == sorted(
        repr((i, None if t is None else len(t.encode()))) for i, t in rows)
    assert len({r.cluster for r in packed.where("length > 100").collect()}) == 20
    sequences = defaultdict(list)
    for r in pack_documents(packed.where("length > 100"), 16_384, 60).where("doc_id is not null").collect():
        sequences[r.sequence].append(r.doc_id // 3)
    assert all(len(families) == len(set(families)) for families in sequences.values())


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_piecewise_encoding_equals_the_tokenizer():
    rng = random.Random(11)
    parts = ["a", "B", " ", "  ", "\n", "\t", "'s", "'", "é", ",", "12", "<|endoftext|>", "\x1c", "\x85", "\u3000", "😀", " of"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(2000)]
    encoder = PieceEncoder(tokenizer_path(), max_pieces=500)
    for at in range(0, len(texts), 100):
        for text, ids in zip(texts[at : at + 100], encoder.encode(texts[at : at + 100])):
            assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_records_round_trip(spark, make_docs):
    rows = [(i * 7 % 50, f"text number {i} with  words " * (i % 5)) for i in range(50)] + ODD + [(3, "again")]
    folder = new_folder(spark, "records-test")
    write_token_records(make_docs(rows), folder, tokenizer_path())
    encode = PieceEncoder(tokenizer_path()).tokenizer.encode
    start, expected = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    records = read_token_records(spark, folder)
    assert sorted(map(tuple, token_ledger(records).collect()), key=lambda r: r[1]) == expected
    mixed = read_token_records(spark, folder, shuffle_seed=1)
    assert sorted(map(repr, mixed.collect())) == sorted(map(repr, records.collect()))


def test_damaged_records_are_refused():
    record = frame(5, np.arange(9, dtype="<u2"))
    assert unframe(record)[0] == 5 and unframe(record)[1].tolist() == list(range(9))
    for at in range(len(record)):
        with pytest.raises(ValueError):
            unframe(record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :])


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(12)
    idf = rng.random(30) + 0.1
    rows = [(i, int(rng.random() < 0.3), *map(list, zip(*sorted({int(t): int(c) for t, c in zip(rng.integers(0, 30, 4), rng.integers(1, 4, 4))}.items()))))
            for i in range(600)]
    index = ExampleIndex.build(rows, idf, neighbours=10, block=16)
    different = sorted({(tuple(terms), tuple(counts)) for _, _, terms, counts in rows})
    weights = np.zeros((30, len(different)))
    for i, (terms, counts) in enumerate(different):
        weights[list(terms), i] = _unit(np.array(terms), np.array(counts), idf)
    for _, _, terms, counts in rows[:50]:
        query = np.zeros(30)
        query[terms] = _unit(np.array(terms), np.array(counts), idf)
        _, scores = index.nearest(np.array(terms), np.array(counts))
        assert np.allclose(np.sort(scores)[::-1], np.sort(query @ weights)[::-1][:10], atol=1e-5)


def test_all_telling_words_are_compared(spark):
    rows = [(i, i % 2, list(range(600)) if i % 2 else [1000]) for i in range(200)]
    assert toxic_vocabulary(spark.createDataFrame(rows, "doc_id long, toxic int, terms array<long>")).tolist() == list(range(600))


def test_toxicity_on_held_out_documents(spark, make_docs):
    rng = random.Random(13)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*rng.choices(words, k=40), *["Vile"] * (i % 5 == 0), *["rotten"] * (i % 10 == 0)])) for i in range(1000)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1000)] + [(None, 1), (2, None)], "doc_id long, toxic int")
    got = toxicity_report(make_docs([*rows, (2000, None), (2001, ""), rows[0]]), labels).collect()
    assert len(got) == 1003 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    known = [r for r in got if r.held_out and r.doc_id < 1000]
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in known) >= 0.98 * len(known)
    assert not any(r.predicted for r in got if r.doc_id >= 2000)


def test_empty_tables(spark, make_docs):
    none = make_docs([])
    assert nd.near_duplicates(none).count() == 0
    assert repeated_spans.removal_report(none).count() == 0
    assert contamination_report(none, none.selectExpr("doc_id item_id", "text")).count() == 0
    assert toxicity_report(none, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
    folder = new_folder(spark, "records-test")
    write_token_records(none, folder, tokenizer_path())
    assert token_ledger(read_token_records(spark, folder)).count() == 0
    assert pack_documents(none.selectExpr("doc_id", "source", "cast(n_chars as long) length", "id cluster")).count() == 0
