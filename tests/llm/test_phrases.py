"""Phrase mining and its trie against plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from candlewick.llm.phrases import collocations
from candlewick.llm.tries import PhraseTrie

SCHEMA = "text string, lang string, n long, words string, f int"


def brute(rows, least, top):
    out = []
    by_lang = defaultdict(Counter)
    for text, lang in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, 5):
                by_lang[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in by_lang.items():
        total = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p in candidates for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * f[p] >= 80 * f[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def corpus(seed):
    rng = random.Random(seed)
    vocabulary = ["New", "york", "City", "é", "É", "a", "b-c", "\U0001F600", "x y", "the", "of", "new"]
    rows = []
    for _ in range(300):
        words = []
        for _ in range(rng.randint(0, 60)):
            words.append(rng.choice(["new york city hall", "of the"]) if rng.random() < 0.1 else rng.choice(vocabulary))
            words.append(rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]))
        rows.append(("".join(words), rng.choice(["en", "en", "en", "de", None])))
    return rows + [(None, "en"), ("", None), (" ,.\n", "fr"), ("a a a a a a", "en"), rows[0], rows[0]]


@pytest.mark.parametrize("trie_phrases, top", [(1 << 20, 2000), (7, 25)])
def test_phrases_equal_plain_counting(spark, trie_phrases, top):
    rows = corpus(top)
    docs = spark.createDataFrame([(*row, 1, "x", 2) for row in rows], SCHEMA).repartition(5)
    got = collocations(docs, least=12, top=top, trie_phrases=trie_phrases)
    assert sorted(map(tuple, got.collect())) == brute(rows, 12, top)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("words, count, size", [(3, 5, 1), (40, 300, 2), (2000, 3000, 3)])
def test_a_trie_finds_exactly_its_phrases(words, count, size):
    rng = np.random.default_rng(words)
    symbols = rng.integers(-(1 << 62), 1 << 62, words + 2)
    phrases = symbols[rng.zipf(1.4, (count, size)) % words]
    text = symbols[rng.zipf(1.4, 20_000) % len(symbols)]
    known, all_words = set(map(tuple, phrases.tolist())), text.tolist()
    want = [tuple(all_words[i : i + size]) in known for i in range(len(text))]
    assert PhraseTrie(phrases).starts(text).tolist() == want
