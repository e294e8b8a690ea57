"""Bars from ticks, higher-timeframe roll-ups, time filters and latest-bar cuts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick import SERIES_KEYS
from candlewick.functions import finite

# Length of each bar interval in seconds.
TIMEFRAME_SECONDS = {
    "1m": 60,
    "5m": 300,
    "15m": 900,
    "30m": 1800,
    "1h": 3600,
    "4h": 14400,
    "1d": 86400,
}

# The two higher timeframes read for each base timeframe; any other base gets 1d only.
HIGHER_TIMEFRAMES = {
    "1m": ("5m", "15m"),
    "5m": ("15m", "1h"),
    "15m": ("1h", "4h"),
    "1h": ("4h", "1d"),
}
DEFAULT_HIGHER = ("1d",)


def floor_time(ts: Column, seconds: Column | int) -> Column:
    """Start of the UTC-aligned bucket of ``seconds`` that contains ``ts``."""
    secs = seconds if isinstance(seconds, Column) else F.lit(seconds)
    epoch = F.unix_micros(ts)
    width = secs.cast("long") * F.lit(1_000_000)
    return F.timestamp_micros(epoch - F.pmod(epoch, width))


def timeframe_seconds(tf: Column) -> Column:
    """Seconds per bar for a timeframe string column such as ``15m``, ``2h`` or ``1w`` (NULL when malformed)."""
    number = F.nullif(F.regexp_extract(tf, r"^([1-9]\d{0,5})[smhdw]$", 1), F.lit("")).cast("int")
    unit = F.when(tf.endswith("s"), 1).when(tf.endswith("m"), 60).when(tf.endswith("h"), 3600).when(
        tf.endswith("d"), 86400).when(tf.endswith("w"), 604800)
    return number * unit


# ------------------------------------------------------------------ ticks

def valid_print(price: str = "price", qty: str = "qty") -> Column:
    """A print that can enter a bar: finite positive price and positive quantity."""
    p, q = F.col(price), F.col(qty)
    return finite(p) & (p > 0) & q.isNotNull() & (q > 0)


def ohlcv_aggregates(order: Column) -> list[Column]:
    """First/last price by ``order``, high, low, summed quantity and print count."""
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("qty").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    ]


def tick_bars(ticks: DataFrame, timeframe: str = "1h") -> DataFrame:
    """OHLCV bars per (symbol, bucket) from raw trade prints, all venues pooled.

    Replays of a (venue_id, trade_id) count once; prints with a bad price or
    quantity are dropped. A replay is an exact copy, so it falls in the same
    (symbol, bucket): one hash exchange on (symbol, bucket) and one sort, which
    can spill, serve both the de-duplication and the bar aggregate. Buckets
    spread a heavily traded symbol over many tasks.
    """
    step = TIMEFRAME_SECONDS[timeframe]
    copies = Window.partitionBy("symbol", "bucket", "venue_id", "trade_id").orderBy("ts")
    kept = (
        ticks.filter(valid_print())
        .select("symbol", "venue_id", "trade_id", "ts", "price", "qty")
        .withColumn("bucket", floor_time(F.col("ts"), step))
        .repartition("symbol", "bucket")
        .withColumn("copy", F.row_number().over(copies))
        .where("copy = 1")
    )
    order = F.struct("ts", "trade_id", "venue_id")
    return (
        kept.groupBy("symbol", "bucket")
        .agg(*ohlcv_aggregates(order))
        .withColumnRenamed("bucket", "ts")
    )


# --------------------------------------------------------------- roll-ups

def higher_timeframes(base: str) -> tuple[str, ...]:
    """The higher timeframes read for a base timeframe."""
    return HIGHER_TIMEFRAMES.get(base, DEFAULT_HIGHER)


def timeframe_rollup(bars: DataFrame, targets: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Rolls each series' bars up to its higher timeframes.

    ``targets`` maps a base timeframe to its higher ones (default: the
    strategy's pairs). Buckets are UTC-aligned multiples of the timeframe;
    incomplete buckets still give a row and ``bars`` counts the base bars.
    Every base row is exploded once per higher timeframe and aggregated with a
    partial (map-side) aggregate before the shuffle.
    """
    targets = targets or {**{k: v for k, v in HIGHER_TIMEFRAMES.items()}, "4h": DEFAULT_HIGHER}
    cases = None
    for base, highs in targets.items():
        arr = F.array(*[F.lit(h) for h in highs])
        cases = F.when(F.col("timeframe") == base, arr) if cases is None else cases.when(F.col("timeframe") == base, arr)
    higher = cases.otherwise(F.array(*[F.lit(h) for h in DEFAULT_HIGHER]))
    exploded = (
        bars.select("symbol", "timeframe", "ts", "open", "high", "low", "close", "volume")
        .withColumn("higher", F.explode(higher))
        .withColumn("bucket", floor_time(F.col("ts"), timeframe_seconds(F.col("higher"))))
    )
    return (
        exploded.groupBy("symbol", F.col("higher").alias("timeframe"), F.col("bucket").alias("ts"))
        .agg(
            F.min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "ts").alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("bars"),
        )
    )


# ----------------------------------------------------------- row filters

def latest_bars(bars: DataFrame, n: int = 500, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The ``n`` latest bars of each series, ranked 1 (latest) upwards.

    ``row_number`` with a ``rank <= n`` filter is planned by Spark as a window
    group limit, so each task keeps at most ``n`` rows per series before the
    window is computed.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("ts").desc())
    return bars.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def time_range(bars: DataFrame, start: datetime | str, end: datetime | str | None = None) -> DataFrame:
    """Bars with ``start <= ts <= end`` (no upper bound when ``end`` is None).

    Where ``ts`` is a stored column, the comparison reaches the file scan.
    """
    cond = F.col("ts") >= F.lit(start).cast("timestamp")
    if end is not None:
        cond = cond & (F.col("ts") <= F.lit(end).cast("timestamp"))
    return bars.filter(cond)


def bar_gaps(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Missing bar steps per series between its first and last bar.

    Row-based windows span more time across a gap, so this tells where an
    n-bar indicator covers more than n intervals. ``missing`` counts absent
    steps, ``gaps`` the runs of them and ``longest_gap`` the longest run.
    """
    step_us = timeframe_seconds(F.col("timeframe")).cast("long") * F.lit(1_000_000)
    prev = F.lag("ts").over(Window.partitionBy(*keys).orderBy("ts"))
    missed = (F.unix_micros("ts") - F.unix_micros(prev)) / step_us - 1
    df = bars.select(*keys, "ts").withColumn("_missed", missed.cast("long"))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.coalesce(F.sum("_missed"), F.lit(0)).cast("long").alias("missing"),
        F.count_if(F.col("_missed") > 0).alias("gaps"),
        F.coalesce(F.max("_missed"), F.lit(0)).cast("long").alias("longest_gap"),
    )
