"""Account balance tracking from a stream of balance snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.streaming.batch_table import BatchTable


def balance_state(snapshots: DataFrame) -> DataFrame:
    """Per account: the first funded balance and the latest snapshot (streaming aggregate).

    Snapshots are ordered by (ts, snapshot_id). Suited to update mode: each
    micro-batch emits the accounts it changed.
    """
    order = F.struct("ts", "snapshot_id")
    funded = F.col("free") > 0
    return snapshots.groupBy("account_id").agg(
        F.min_by(F.when(funded, F.col("free")), F.when(funded, order)).alias("starting_balance"),
        F.max_by(F.struct("free", "asset", "ts"), order).alias("_last"),
    )


def current_balances(spark: SparkSession, updates: BatchTable, amount: float = 10.0) -> DataFrame:
    """The latest state of every account and whether it can fund a new entry."""
    df = updates.read(spark)
    latest = df.groupBy("account_id").agg(
        F.max_by(F.struct("starting_balance", "_last"), "batch_id").alias("s")
    )
    return latest.select(
        "account_id",
        F.col("s._last.asset").alias("asset"),
        F.col("s.starting_balance").alias("starting_balance"),
        F.col("s._last.free").alias("current_balance"),
        (F.col("s._last.free") >= amount).alias("can_enter"),
        F.col("s._last.ts").alias("last_ts"),
    )
