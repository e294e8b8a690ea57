"""Finds credentials in documents and tells them from harmless long tokens.

Any long token with a digit is a candidate, and so is whatever is assigned to or
stands after a word that names a credential. A random forest, trained on labelled
findings, decides by the token's length and character changes, how much of it
is dictionary words, where the document comes from, and the words around it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.storage import written

TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
#: Words that name a credential, and words that name other long tokens.
CREDENTIAL_WORDS = "api|auth|bearer|credential|key|passwd|password|pwd|secret|token"
HARMLESS_WORDS = "account|card|checksum|commit|digest|id|isbn|iban|invoice|order|phone|sha|uuid|version"
#: Words that people put into placeholders and file names.
DICTIONARY = "change|data|default|demo|dummy|example|file|image|index|name|page|password|placeholder|sample|test|user|value|your"
#: A credential's name and what links it to its value; then the value, in quotes or up to the next space or closing tag.
NAMED = rf"(?:{CREDENTIAL_WORDS})[\w-]*+[\"'`\])]*+(?:\s*+-?[:=>,|]++\s*+|\s++(?:(?:is|was)\s++)?+)"
VALUE = r"(?:\"[^\"\n]+\"|'[^'\n]+'|`[^`\n]+`|(?:(?!</)\S)+)"
FEATURES = ["length", "changes", "digits", "upper", "variety", "dictionary", "symbols", "test_path", "assigned", "quoted",
            "credential_near", "harmless_near", "named"]


def long_tokens(docs: DataFrame) -> DataFrame:
    """Each long token with a digit, without the credential's name that ``=`` may join to it."""
    words = docs.select("doc_id", F.col("source").cast("string").alias("source"),
                        F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), r"\s+").alias("words"))
    w = F.col("words")
    places = F.filter(F.transform(w, lambda x, i: F.when(F.length(x) >= 16, i)), lambda i: i.isNotNull())
    found = F.transform(places, lambda i: F.struct(
        F.get(w, i).alias("word"), F.concat_ws(" ", F.get(w, i - 2), F.get(w, i - 1)).alias("before"),
        F.coalesce(F.get(w, i + 1), F.lit("")).alias("after")))
    found = F.filter(found, lambda x: x["word"].rlike(r"\d") & x["word"].rlike(TOKEN))
    rows = words.select("doc_id", "source", F.explode(found).alias("found"))
    secret = F.explode(F.regexp_extract_all("found.word", F.lit(TOKEN), F.lit(0))).alias("secret")
    rows = rows.select("doc_id", "source", "found.word", "found.before", "found.after", secret)
    value = F.regexp_replace("secret", rf"(?i)^[\w-]*(?:{CREDENTIAL_WORDS})[\w-]*=+(?=[^=])", "")
    return rows.withColumn("secret", value).where(_is_long_token(F.col("secret")))


def _is_long_token(value: Column) -> Column:
    return value.rlike(f"^{TOKEN}$") & value.rlike(r"\d")


def named_values(docs: DataFrame) -> DataFrame:
    """Each value assigned to or standing after a credential word, of any length and characters, but for long tokens.

    Names are matched without passing over their values, so a value may name a credential itself.
    """
    places = F.regexp_extract_all(F.col("text").cast("string"), F.lit(
        rf"(?i)(?=({NAMED}{VALUE}\S*+(?:\s++\S++)?+))(?:{CREDENTIAL_WORDS})"), F.lit(1))
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), F.explode(places).alias("place"))
    parts = rf"(?is)^({NAMED})({VALUE})(\S*+\s*+\S*+)$"
    before, word, after = (F.regexp_extract("place", parts, i) for i in (1, 2, 3))
    rows = rows.select("doc_id", "source", word.alias("word"), F.trim(before).alias("before"), F.trim(after).alias("after"))
    inner = F.regexp_replace("word", r"^([\"'`])(.+)\1$", "$2")
    bare = F.regexp_replace("word", r"^[\"'`]+|[\"'`.,;:)\]}>]+$", "")
    rows = rows.withColumn("secret", F.when(inner != F.col("word"), inner).otherwise(bare))
    return rows.where((F.trim("secret") != "") & ~_is_long_token(F.col("secret")))


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, source, secret, word, before, after``: what could be a credential, and the words around it.

    Rows are the places of candidates; documents without one have none. A value
    that holds a long token besides other characters has a row for each.
    """
    return long_tokens(docs).unionByName(named_values(docs))


def with_features(found: DataFrame) -> DataFrame:
    """Adds the numbers that the forest reads."""
    s, n = F.col("secret"), F.length("secret")

    def left(pattern: str) -> Column:
        return (F.length(F.regexp_replace(s, pattern, "")) / n).cast("double")

    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("double")

    lead = F.concat_ws(" ", "before", F.call_function("substring_index", F.col("word"), s, F.lit(1)))
    near = F.lower(F.concat_ws(" ", lead, "after"))
    changes = F.length(F.regexp_replace(F.regexp_replace(s, r"\d+", "0"), "[A-Za-z]+", "a")) / n
    return found.withColumns({
        "length": n.cast("double"), "changes": changes.cast("double"), "digits": 1 - left(r"\d"), "upper": 1 - left("[A-Z]"),
        "variety": (F.size(F.array_distinct(F.split(s, ""))) / n).cast("double"), "dictionary": 1 - left(f"(?i){DICTIONARY}"),
        "symbols": 1 - left(r"[^\p{L}\d\s]"), "test_path": flag(F.lower("source").rlike("test|example|fixture|sample|doc")),
        "assigned": flag(F.concat("before", "word").rlike(r"[=:]")), "quoted": flag(F.col("word").rlike("[\"'`]")),
        "credential_near": flag(near.rlike(f"(?:{CREDENTIAL_WORDS})\\b")),
        "harmless_near": flag(near.rlike(f"\\b(?:{HARMLESS_WORDS})\\b")),
        "named": flag(F.concat(lead, F.lit(" ")).rlike(f"(?i){NAMED}[\"'`]?\\s*$")),
    })


def findings_by_rule(found: DataFrame) -> DataFrame:
    """Labels for the clear cases among candidates (``is_secret`` 1 or 0); the others are left out.

    A quoted random-looking token assigned to a credential's name is a secret, and
    so is a shorter quoted value of that name unless it is made of dictionary words. A
    plain number, a token that is mostly dictionary words or named as something
    else, and a plain word that only follows a credential's name are not.
    """
    random_looking = (F.col("length") >= 20) & (F.col("digits") < 0.9) & (F.col("changes") > 0.2) & (F.col("dictionary") < 0.2)
    quoted_value = (F.col("named") == 1) & (F.col("length") >= 6) & (F.col("length") < 20) & (F.col("dictionary") < 0.2)
    secret = (random_looking | quoted_value) & (F.col("credential_near") == 1) & (F.col("assigned") == 1) & (F.col("quoted") == 1)
    plain_word = (F.col("assigned") == 0) & (F.col("quoted") == 0) & F.col("secret").rlike(r"^[\p{L}'’-]+$")
    harmless = plain_word | (F.col("credential_near") == 0) & (
        (F.col("digits") == 1) | (F.col("dictionary") > 0.4) | (F.col("harmless_near") == 1) | (F.col("changes") < 0.1))
    return found.withColumn("is_secret", F.when(secret, 1).when(harmless, 0)).where("is_secret is not null")


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, max_findings: int = 20_000,
                 min_probability: float = 0.5) -> DataFrame:
    """Candidates with the forest's ``probability`` and ``is_secret``.

    ``docs`` needs ``doc_id, source, text``; other columns are ignored. ``labelled``
    holds reviewed findings (``source, secret, word, before, after, is_secret``);
    by default the clear cases of ``docs`` are labelled by rule. The forest is
    fitted on about ``max_findings`` of them at most, drawn by hash. Null and
    empty texts have no candidates; a token found twice has two rows. If the
    findings are all of one kind, every candidate is taken to be of that kind,
    and without any finding, to be a secret.
    """
    found = written(with_features(candidates(docs)), "secret-candidates")
    known = findings_by_rule(found) if labelled is None else with_features(labelled)
    counts = {r["is_secret"]: r["count"] for r in known.groupBy("is_secret").count().collect()}
    if len(counts) < 2:
        probability = F.lit(float(next(iter(counts), 1)))
        return found.select("doc_id", "secret", "before", "after", probability.alias("probability"),
                            (probability >= min_probability).alias("is_secret"))
    share = min(1.0, max_findings / sum(counts.values()))
    drawn = known.where(F.pmod(F.xxhash64("secret", "before", "after"), F.lit(1 << 20)) < int(share * (1 << 20)))
    gather = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=20, maxDepth=6, seed=7)
    model = forest.fit(gather.transform(drawn).select("features", F.col("is_secret").cast("double").alias("is_secret")))
    scored = model.transform(gather.transform(found)).withColumn("probability", vector_to_array("probability")[1])
    return scored.select("doc_id", "secret", "before", "after", "probability",
                         (F.col("probability") >= min_probability).alias("is_secret"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: candidates, secrets, and the digests of the secrets found (not the secrets themselves).

    Documents with equal ids share their findings.
    """
    found = find_secrets(docs).groupBy("doc_id").agg(
        F.count("*").alias("n_candidates"), F.count_if("is_secret").alias("n_secrets"),
        F.array_sort(F.collect_set(F.when(F.col("is_secret"), F.sha2(F.col("secret").cast("binary"), 256)))).alias("secrets_sha256"),
        F.max("probability").alias("max_probability"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"), F.coalesce("n_secrets", F.lit(0)).alias("n_secrets"),
        F.coalesce("secrets_sha256", F.array().cast("array<string>")).alias("secrets_sha256"), "max_probability")


def redact_secrets(docs: DataFrame, mark: str = "<secret>") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; ``n_chars``, where present, follows the new text.

    Secrets of under 16 characters are replaced where they are not part of a longer word.
    """
    s = F.col("secret")
    exact = F.concat(F.lit("\\Q"), F.replace(s, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    alone = F.concat(F.lit(r"(?<![\p{L}\p{N}])"), exact, F.lit(r"(?![\p{L}\p{N}])"))
    found = find_secrets(docs).where("is_secret and doc_id is not null").groupBy("doc_id").agg(F.sort_array(F.collect_set(
        F.struct(F.length(s).alias("length"), F.when(F.length(s) < 16, alone).otherwise(exact).alias("pattern"))), asc=False).alias("__secrets"))
    # All at once and the longest first, so that neither marks nor parts of longer secrets are replaced.
    pattern = F.array_join(F.col("__secrets.pattern"), "|")
    text = F.when(F.col("__secrets").isNull(), F.col("text")).otherwise(
        F.regexp_replace(F.col("text").cast("string"), pattern, F.lit(mark.replace("\\", "\\\\").replace("$", "\\$"))))
    changed = docs.join(found, "doc_id", "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.when(F.col("__secrets").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(kind))
    return changed.select(*docs.columns)
