"""Column expressions on texts shared by the rule-based jobs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def spaced_words(text: Column) -> Column:
    """Lower-cased words of letters, digits and non-ASCII characters, each between two spaces of its own.

    So `` a `` stands once for each word *a*, and neighbours never share a space. No words: empty.
    """
    words = F.trim(F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", "  "))
    return F.when(words != "", F.concat(F.lit(" "), words, F.lit(" "))).otherwise("")


def as_spaced(phrase: str) -> str:
    """A phrase the way ``spaced_words`` writes it."""
    return "".join(f" {word} " for word in phrase.split())


def count_of(text: Column, part: Column | str) -> Column:
    """How often ``part`` occurs in ``text`` without overlap."""
    part = F.lit(part) if isinstance(part, str) else part
    return ((F.length(text) - F.length(F.replace(text, part, F.lit("")))) / F.length(part)).cast("long")


def word_count(spaced: Column) -> Column:
    """Number of words in the result of ``spaced_words``."""
    return F.floor(count_of(spaced, " ") / 2)
