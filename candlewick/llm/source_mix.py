"""Mixes documents of several sources so that each source has its wanted share of all words.

A source's target says how often each of its documents should be taken on
average. Documents are lined up by length, these expected copies are added up
along the line, a random offset is added, and a document is taken once for each
whole number that its step crosses. So every document is taken the nearest
whole number of times below or above the average, and a source misses its
target by little more than a long document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.storage import written

#: Weights of the first, second and third source in the order of their names, and so on.
WEIGHTS = (1, 2, 3)
#: Offsets are multiples of 1/1024, which keeps sums with whole numbers exact.
_OFFSETS = 1024


def _numbered(sources: DataFrame) -> DataFrame:
    """Adds ``number``, the place of each row in the order of ``source`` (code points, null last), from 0.

    The sort leaves each task a stretch of the order; only how many rows the tasks hold is added up in one place.
    """
    placed = written(sources.orderBy(F.asc_nulls_last("source")).withColumn("at", F.monotonically_increasing_id()), "mix-sources")
    task, row = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    counts = placed.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    firsts = counts.select("task", before.alias("first"))
    return placed.withColumn("task", task).join(firsts, "task").withColumn("number", F.col("first") + row).drop("at", "task", "first")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3) -> DataFrame:
    """``source, number, documents, source_size, target`` from ``source, size`` rows.

    The targets share the sum of all sizes by weight. No target exceeds ``most``
    times its source's size; what is left over goes to the other sources by weight.
    """
    sources = _numbered(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")))
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod("number", F.lit(len(weights))).cast("int"))
    sources = written(sources.withColumn("weight", weight).withColumn("top", most * F.col("source_size")), "mix-weights")
    total, free = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, before = (total or 0) / (free or 1), None
    while level != before:  # each round holds more sources at their top, or ends
        held = F.col("top") < F.lit(level) * F.col("weight")
        taken, free = sources.agg(F.sum(F.when(held, F.col("top"))), F.sum(F.when(~held, F.col("weight")))).first()
        before, level = level, (total - (taken or 0)) / free if free else level
    target = F.least(F.col("top").cast("double"), F.lit(float(level)) * F.col("weight"))
    return sources.select("source", "number", "documents", "source_size", target.alias("target"))


def _line(rows: DataFrame) -> DataFrame:
    """Adds ``rank``, the place of each document among those of its source, from 1, in about the order of their size.

    A source is cut by size class, and each class by a hash of the id. There are
    the more cuts the more documents a source has, so no task gets a whole source.
    """
    group = ["number", "size_class", "slice"]
    slices = F.ceil(F.sqrt("documents") / 8)
    rows = rows.withColumn("size_class", F.floor(8 * F.log2(F.col("size") + 1))).withColumn("slice", F.pmod(F.xxhash64("doc_id"), slices))
    earlier = Window.partitionBy("number").orderBy("size_class", "slice").rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy(*group).agg(F.count("*").alias("n")).select(*group, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy("size", "doc_id"))
    return rows.withColumn("place", place).join(firsts, group).withColumn("rank", F.col("first") + F.col("place"))


def _crossed(rank: Column, rate: Column, offset: Column) -> Column:
    """Whole numbers between the sums of expected copies before and after a document."""
    return F.floor(rank * rate + offset) - F.floor((rank - 1) * rate + offset)


def mix_report(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document, and how many words that are.

    ``docs`` needs ``doc_id, text, source``; other columns are ignored. Null and
    empty texts have no words. A null source is a source of its own, the last
    one. Repeated rows count, and are returned, as often as they occur. The same
    rows and ``seed`` give the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = written(docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")), "mix-sizes")
    targets = written(source_targets(sizes, weights, most).withColumnRenamed("source", "of"), "mix-targets")
    rows = _line(sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_OFFSETS)) / _OFFSETS
    copies = F.least(_crossed(F.col("rank"), rate, offset), F.lit(most))
    return rows.withColumn("copies", copies.cast("int")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mixed_documents(docs: DataFrame, report: DataFrame) -> DataFrame:
    """The documents themselves, each as often as ``report`` takes it; rows that share an id are taken alike."""
    copies = report.groupBy("doc_id").agg(F.min("copies").alias("copies")).withColumnRenamed("doc_id", "taken_id")
    taken = docs.alias("d").join(copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.taken_id")))
    each = F.explode(F.array_repeat(F.lit(0), F.col("c.copies")))
    return taken.select("d.*", each.alias("_copy")).drop("_copy")
