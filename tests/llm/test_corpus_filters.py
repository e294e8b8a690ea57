"""URL rules, licences, quality counts and secrets against plain Python versions."""

import random
import re
from collections import Counter

import pytest

from candlewick.llm.license_scan import licence_notices
from candlewick.llm.quality_filter import bucket_count, bucket_weights, quality_report
from candlewick.llm.secret_scan import candidates, find_secrets, redact_secrets, secret_report
from candlewick.llm.url_filter import url_verdicts

LABELS = "doc_id long, quality int, toxic int"


def odd_texts(seed, vocabulary, count=60):
    rng = random.Random(seed)
    texts = ["".join(rng.choices(vocabulary, k=rng.randint(0, 150))) for _ in range(count)]
    return [(i, t) for i, t in enumerate([*texts, None, "", " \n ", "word", "long " * 3000])] + [(3, texts[3]), (None, texts[5])]


def test_listed_url_rules_and_odd_urls(spark):
    expected = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "https://M.Example.NET/en/1?q=/de/": ("m.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.org/fr/#a": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "a.net/x": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x://?://net/": ("", "", None, "allow"),
    }
    urls = [*expected, "http://a.net/x"]
    pages = spark.createDataFrame([(i, u, "", "clash") for i, u in enumerate(urls)], "page_id long, url string, html string, tokens string")
    got = url_verdicts(pages, spark.createDataFrame([], LABELS)).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got) == [(i, *expected[u]) for i, u in enumerate(urls)]


def test_mined_rules_block_what_goes_with_bad_pages(spark):
    rows = [(i, f"http://{'pills' if i % 4 == 0 else f'site{i % 7}'}.example.org/shop/{i}") for i in range(400)]
    labels = [(i, int(i % 4 != 0), 0) for i in range(0, 400, 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_verdicts(pages, spark.createDataFrame(labels, LABELS)).collect()}
    assert got == {i: "block" if i % 4 == 0 else "allow" for i in range(400)}


def test_licence_places(spark, make_docs):
    rows = odd_texts(1, ["CC ", "by", "-", " cc by ", "general ", "Public", " license ", "all rights reserved", " é", "\n", "1"])
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

    def expected(text):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        found = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        at = [i for i, _ in found]
        return len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))

    got = licence_notices(make_docs(rows)).collect()
    assert sorted(map(repr, ((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got))) == sorted(
        repr((i, *expected(t))) for i, t in rows)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


def test_licence_templates_need_words_in_place(spark, make_docs):
    got = {r.doc_id: r.labels for r in licence_notices(make_docs([
        (1, "x y Licensed under the Apache License, Version 2.0."), (2, "version apache 2 licensed license 0 under"),
        (3, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"), (4, "a licensed person")])).collect()}
    assert got == {1: "apache-2.0", 2: "", 3: "mit", 4: ""}


def test_quality_counts(spark, make_docs):
    rows = odd_texts(2, ["a ", "b ", "c ", "a b c ", "\n", "\t", "#x ", "é|", "\n\n", "d e f g h ", "\u00a0"])

    def expected(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = len({j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated, failed

    got = quality_report(make_docs(rows), spark.createDataFrame([(1, 1, 0), (2, 0, 0)], LABELS)).collect()
    assert sorted(map(repr, ((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got))) == sorted(
        repr((i, *expected(t))) for i, t in rows)
    assert not any(r.kept and r.base_failed for r in got)


def test_quality_score_rejects_what_trusted_documents_lack(spark, make_docs):
    rng = random.Random(3)
    good = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(rng.choices(good if i % 4 else [f"{w}###" for w in good], k=120))) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 200, 3)], LABELS)
    got = {r.doc_id: r.kept for r in quality_report(make_docs(rows), labels).collect()}
    assert sum(got[i] == (i % 4 > 0) for i in got) >= 198


def test_quality_scores_do_not_depend_on_how_weights_travel(spark, make_docs):
    rows = odd_texts(5, ["a ", "b ", "c ", "d e ", "f#g ", "\n"])
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(40)], LABELS)
    sent, joined = (quality_report(make_docs(rows), labels, sent_rows=n).collect() for n in (1 << 22, 0))
    assert {r.score for r in sent} != {0.0} and sorted(map(repr, sent)) == sorted(map(repr, joined))


def test_quality_buckets_grow_with_the_text(spark, make_docs):
    docs = make_docs([(i, " ".join(f"w{i}x{j}" for j in range(20_000))) for i in range(200)])
    buckets = bucket_count(docs)
    assert bucket_count(make_docs([])) == 1 << 14 < buckets
    trusted = spark.createDataFrame([(i,) for i in range(0, 200, 2)], "doc_id long")
    weights = bucket_weights(docs, trusted, buckets)
    assert weights.count() > 1 << 14 and weights.where(f"bucket < 0 or bucket >= {buckets}").isEmpty()


def secret_rows():
    """Made-up credentials and harmless numbers."""
    rng = random.Random(4)
    token = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(60)]
    rows = [(i, f'some words before token = "{t}" and after') for i, t in enumerate(token)]
    rows += [(100 + i, f"paid with card {rng.randrange(10**15, 10**16)} on monday") for i in range(60)]
    return [*rows, (200, None), (201, ""), (202, "nothing here"), (5, rows[5][1])], token


def test_secrets_are_found_and_hidden(spark, make_docs):
    rows, token = secret_rows()
    docs = make_docs(rows)
    got = {r.doc_id: r for r in secret_report(docs).collect()}
    assert all(got[i].n_secrets > 0 for i in range(60)) and not any(got[i].n_secrets for i in got if i >= 100)
    assert secret_report(docs).count() == len(rows)
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns
    for r in clean.collect():
        assert (r.text is None) == (r.doc_id == 200) and r.n_chars == len(r.text or "")
        assert "<secret>" in r.text if r.doc_id < 60 else "<secret>" not in (r.text or "")
        assert not any(t in (r.text or "") for t in token)


def test_short_and_broken_up_secrets_are_hidden(spark, make_docs):
    """Passwords made up for this test: short, without digits, with symbols, with spaces."""
    rng = random.Random(5)
    secrets = ["hunt!er2", "Tr0ub4dor&3", "qzvxwkjh", "p@ss.w$rd!x", "my horse eats 7 hats", "k\\\\Ey.9!", "xK9$token=a!b@c.d"]
    made = ["".join(rng.choices("abcdefghXYZ0123456789!@.$", k=rng.randint(7, 15))) for _ in range(60)]
    rows = [(i, f'the login has password = "{s}" since monday') for i, s in enumerate([*secrets, *made])]
    rows += [(100 + i, f"the key {w} of this secret {w} is a token {w}") for i, w in enumerate(["point", "garden", "effort", "of", "meeting"] * 12)]
    clean = {r.doc_id: r.text for r in redact_secrets(make_docs(rows)).collect()}
    assert clean == {i: 'the login has password = "<secret>" since monday' if i < 100 else t for i, t in rows}


def test_every_value_after_a_credential_word_is_a_candidate(spark, make_docs):
    """Values made up for this test."""
    texts = {"password: ab!9": "ab!9", "DB_PASSWORD=x.y$z": "x.y$z", "Authorization: Bearer q@q": "q@q", "the password is zebra.": "zebra",
             "<password>u&v</password>": "u&v", '{"api_key": "s p a"}': "s p a", "secret 'my-key-1'": "my-key-1", "pwd=0123456789abcdef0": "0123456789abcdef0"}
    found = {(r.doc_id, r.secret) for r in candidates(make_docs(list(enumerate(texts)))).collect()}
    assert set(enumerate(texts.values())) <= found


def test_secrets_with_findings_of_one_kind(spark, make_docs):
    found = find_secrets(make_docs([(1, "order 12345678901234567890 shipped")])).collect()
    assert [r.is_secret for r in found] == [False]


@pytest.mark.parametrize("job", [licence_notices, secret_report, redact_secrets])
def test_empty_tables(spark, make_docs, job):
    assert job(make_docs([])).count() == 0


def test_empty_tables_with_labels(spark, make_docs):
    labels = spark.createDataFrame([], LABELS)
    assert quality_report(make_docs([]), labels).count() == 0
    assert url_verdicts(spark.createDataFrame([], "page_id long, url string"), labels).count() == 0
