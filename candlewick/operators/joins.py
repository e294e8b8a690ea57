"""As-of alignment of two time-ordered tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    columns: Sequence[str],
    left_ts: str = "ts",
    right_ts: str = "ts",
    prefix: str = "",
    span_seconds: int = 86_400,
) -> DataFrame:
    """Backward as-of join: each left row gets ``columns`` of the latest right row
    with ``right_ts <= left_ts`` and equal ``on`` keys, with no tolerance.

    Both sides are unioned and scanned in time order, one task for each key and
    time span, so a busy key is spread over as many tasks as it has spans. What
    was latest before a span enters it as a row of its own. A right
    row's values travel as one struct, so a NULL inside the matched row stays
    NULL instead of falling back to an older row. Right rows sort before left
    rows at equal times, so an exact time match is taken.
    """
    span = F.floor(F.unix_micros("_asof_ts") / (span_seconds * 1_000_000))
    r_side = right.select(*on, F.col(right_ts).alias("_asof_ts"), F.struct(*columns).alias("_asof_val"))
    r_side = r_side.withColumns({"_asof_span": span, "_asof_side": F.lit(1)})
    nothing = F.lit(None).cast(r_side.schema["_asof_val"].dataType)
    l_side = left.withColumn("_asof_ts", F.col(left_ts)).withColumns(
        {"_asof_span": span, "_asof_side": F.lit(2), "_asof_val": nothing})

    spans = r_side.groupBy(*on, "_asof_span").agg(F.max_by("_asof_val", "_asof_ts").alias("_end")).unionByName(
        l_side.select(*on, "_asof_span").distinct(), allowMissingColumns=True)
    spans = spans.groupBy(*on, "_asof_span").agg(F.max("_end").alias("_end"))
    earlier = Window.partitionBy(*on).orderBy("_asof_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(*on, "_asof_span", F.last("_end", ignorenulls=True).over(earlier).alias("_asof_val"), F.lit(0).alias("_asof_side"))

    w = Window.partitionBy(*on, "_asof_span").orderBy("_asof_here", "_asof_ts", "_asof_side").rowsBetween(Window.unboundedPreceding, 0)
    rows = l_side.unionByName(r_side, allowMissingColumns=True).unionByName(
        carried.where("_asof_val is not null"), allowMissingColumns=True)
    rows = rows.withColumn("_asof_here", F.col("_asof_side") > 0)
    matched = rows.withColumn("_asof_match", F.last("_asof_val", ignorenulls=True).over(w)).filter(F.col("_asof_side") == 2)
    return matched.select(*left.columns, *[F.col(f"_asof_match.{c}").alias(f"{prefix}{c}") for c in columns])
