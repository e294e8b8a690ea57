"""Trade-print hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions import finite


def distinct_prints(ticks: DataFrame) -> DataFrame:
    """One row per (venue_id, trade_id) with the number of stored copies.

    Replays are exact copies, so any copy represents the print. The aggregate
    is keyed by the trade id, which spreads a heavily traded symbol evenly.
    """
    cols = [c for c in ticks.columns if c not in ("venue_id", "trade_id")]
    return ticks.groupBy("venue_id", "trade_id").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in cols]
    )


def tick_quality(ticks: DataFrame, late_after_seconds: float = 60.0) -> DataFrame:
    """Per (venue_id, symbol): stored rows, replays and defect counts over distinct prints."""
    delay = (F.unix_micros("recv_ts") - F.unix_micros("ts")) / 1e6
    prints = distinct_prints(ticks).withColumn("_delay", delay)
    bad_price = ~(finite(F.col("price")) & (F.col("price") > 0))
    return prints.groupBy("venue_id", "symbol").agg(
        F.sum("copies").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("replays"),
        F.count_if(bad_price).alias("bad_price"),
        F.count_if(F.col("qty").isNull()).alias("null_qty"),
        F.count_if(F.col("side").isNull()).alias("null_side"),
        F.count_if(F.col("_delay") > late_after_seconds).alias("late"),
        F.max("_delay").alias("max_delay_s"),
    )


def rejected_prints(ticks: DataFrame) -> DataFrame:
    """Distinct prints that cannot enter a bar, with the reason.

    The defect filter runs on the raw rows first, so only rejected rows are
    shuffled for the de-duplication.
    """
    price = F.col("price")
    reason = (
        F.when(~(finite(price) & (price > 0)), F.lit("bad_price"))
        .when(F.col("qty").isNull(), F.lit("null_qty"))
        .when(F.col("qty") <= 0, F.lit("bad_qty"))
    )
    return ticks.withColumn("reason", reason).filter(F.col("reason").isNotNull()).dropDuplicates(
        ["venue_id", "trade_id"])


def kept_prints(ticks: DataFrame) -> DataFrame:
    """Distinct prints with a finite positive price (quantity not checked)."""
    price = F.col("price")
    return (
        ticks.filter(finite(price) & (price > 0))
        .select("venue_id", "trade_id", "symbol", "ts", "price")
        .dropDuplicates(["venue_id", "trade_id"])
    )
