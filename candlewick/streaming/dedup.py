"""First-arrival de-duplication of fetched klines with a per-timeframe lateness bound."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlewick.operators.bars import timeframe_seconds

ARRIVAL = ("fetched_at", "symbol", "timeframe", "open_time")
BAR_KEY = ("symbol", "timeframe", "open_time")
VALUES = ("open", "high", "low", "close", "volume")
#: Bars of a series whose open times are kept in one state.
SPAN_BARS = 1000
#: Days of fetching without news of a span before its state is dropped.
IDLE_DAYS = 30


def earlier_max(batch: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Adds ``_run_max``: the greatest open time among rows of the same timeframe that
    arrived before each row (NULL for the first).

    A parallel prefix maximum: rows are cut into arrival-time slices of
    ``slice_seconds``, each (timeframe, slice) takes a running maximum of its
    own rows, and each row adds the maxima of the earlier slices of its
    timeframe (one small row per slice). Slices follow the arrival order, so
    no timeframe has to sit in one task.
    """
    width = F.lit(slice_seconds * 1_000_000)
    sliced = batch.withColumn("_slice", F.floor(F.unix_micros("fetched_at") / width))
    local = Window.partitionBy("timeframe", "_slice").orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    sliced = sliced.withColumn("_local_max", F.max("open_time").over(local))
    per_slice = sliced.groupBy("timeframe", "_slice").agg(F.max("open_time").alias("_slice_max"))
    before = Window.partitionBy("timeframe").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.withColumn("_carry", F.max("_slice_max").over(before)).select("timeframe", "_slice", "_carry")
    out = sliced.join(carry, ["timeframe", "_slice"], "left")
    return out.withColumn("_run_max", F.greatest("_local_max", "_carry")).drop("_slice", "_local_max", "_carry")


def first_arrivals(klines: DataFrame) -> DataFrame:
    """Each bar of a stream of klines once, as it first arrives; rows without an open time are left out.

    The open times seen live in Spark's checkpointed state store, in spans of
    ``SPAN_BARS`` bars, so a busy series spreads over many tasks. The stream needs
    a watermark on ``fetched_at``: a span is forgotten once it passes ``IDLE_DAYS``
    without a fetch. ``deduplicated_bars`` sorts out bars fetched again after that.
    """
    width = timeframe_seconds(F.col("timeframe")).cast("long") * 1000 * SPAN_BARS
    rows = klines.select(*BAR_KEY, *VALUES, "fetched_at").where("open_time is not null")
    names = rows.columns

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        seen = list(state.get[0]) if state.exists else []
        arrived = pd.concat(list(batches), ignore_index=True).sort_values("fetched_at", kind="stable")
        new = arrived.drop_duplicates("open_time")
        new = new[~new["open_time"].isin(seen)]
        state.update((seen + new["open_time"].tolist(),))
        latest = arrived["fetched_at"].max()
        if not pd.isna(latest):
            state.setTimeoutTimestamp(int(latest.timestamp() * 1000) + IDLE_DAYS * 86_400_000)
        yield new[names]

    return rows.withColumn("span", F.floor(F.col("open_time") / width)).groupBy("symbol", "timeframe", "span").applyInPandasWithState(
        run, rows.schema, "seen array<long>", "append", GroupStateTimeout.EventTimeTimeout)


def deduplicated_bars(arrived: DataFrame, lateness_ms: int = 86_400_000) -> DataFrame:
    """The bars of ``first_arrivals`` (``ts`` from ``open_time``) but for late ones.

    A bar is late if its open time is more than the lateness below the greatest
    open time of any earlier arrival of its timeframe. That greatest one is
    always a first arrival itself, so these rows are enough to tell.
    """
    rest = F.struct(*VALUES, "fetched_at")
    first = arrived.groupBy(*BAR_KEY).agg(F.min_by(rest, "fetched_at").alias("r")).select(*BAR_KEY, "r.*")
    on_time = F.col("_run_max").isNull() | (F.col("open_time") >= F.col("_run_max") - F.lit(lateness_ms))
    return earlier_max(first).filter(on_time).select(
        "symbol", "timeframe", F.timestamp_millis("open_time").alias("ts"), *VALUES, "fetched_at")
