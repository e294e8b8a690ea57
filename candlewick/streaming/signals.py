"""Live ensemble signals from a stream of member scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import safe_div
from candlewick.operators.ensemble import LIVE_WEIGHTS, signal_columns
from candlewick.streaming.batch_table import BatchTable

BAR = ("symbol", "timeframe", "bar_time")


def live_signals(scores: DataFrame, weights: Mapping[str, float] = LIVE_WEIGHTS) -> DataFrame:
    """Per bar the weighted mean of each member's first score (streaming aggregate).

    Later rescores of a member are ignored, and a member whose first score is
    NULL is absent; a bar can have no member. Suited to update mode: each
    micro-batch emits the bars it changed. The state is one row of first scores
    for each bar.
    """
    first = [F.min_by("proba", F.when(F.col("model") == m, F.col("scored_at"))).alias(m) for m in weights]
    votes = scores.groupBy(*BAR).agg(*first)
    present = {m: F.col(m).isNotNull() for m in weights}
    total = sum(F.when(present[m], F.col(m) * w).otherwise(0.0) for m, w in weights.items())
    weight = sum(F.when(present[m], F.lit(w)).otherwise(0.0) for m, w in weights.items())
    votes = votes.withColumns({"pred_proba": safe_div(total, weight), "members": sum(p.cast("int") for p in present.values())})
    return votes.withColumns(signal_columns(F.col("pred_proba"))).select(*BAR, "pred_proba", "pred", "signal", "members")


def current_signals(spark: SparkSession, updates: BatchTable) -> DataFrame:
    """The latest vote of every bar that has one."""
    df = updates.read(spark)
    cols = [c for c in df.columns if c not in (*BAR, "batch_id")]
    latest = df.groupBy(*BAR).agg(F.max_by(F.struct(*cols), "batch_id").alias("v")).select(*BAR, "v.*")
    return latest.filter(F.col("members") > 0)
