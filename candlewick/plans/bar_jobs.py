"""Jobs over bars and trade prints: ingest, roll-ups, labels, splits and screens."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import safe_div, series_window, trailing
from candlewick.operators import bars as bar_ops
from candlewick.operators import features as feat
from candlewick.operators import labels
from candlewick.operators import stats
from candlewick.operators import ticks as tick_ops
from candlewick.operators.joins import asof_join
from candlewick.plans.common import KEY_COLS, load_clean_bars, load_ohlcv
from candlewick.session import run_dir
from candlewick.sources.klines import BAR_COLUMNS, clean_bars, ingest_bars
from candlewick.sources.tables import read_table


def bars_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Upserts the valid final klines into the bars table under ``folder``, partitioned by
    timeframe and month; bad bars go to quarantine beside it.

    Without ``folder``, a new one under the session's work folder is used.
    Returns the published table.
    """
    run = run_dir(spark, "bars_ingest")
    out = folder or run
    klines = read_table(spark, data_dir, "klines")
    return ingest_bars(spark, klines, os.path.join(out, "bars"), os.path.join(out, "quarantine"),
                       os.path.join(run, "staging")).select(*BAR_COLUMNS)


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly OHLCV bars per symbol from the trade prints."""
    return bar_ops.tick_bars(read_table(spark, data_dir, "ticks"), "1h")


def timeframe_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' clean bars rolled up to its two higher timeframes."""
    return bar_ops.timeframe_rollup(load_ohlcv(spark, data_dir))


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 latest clean bars of every series."""
    return bar_ops.latest_bars(load_ohlcv(spark, data_dir), 500).select(
        *KEY_COLS, F.col("rank").cast("int"), "open", "high", "low", "close", "volume"
    )


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars from 2024-02-01 to 2024-02-15 (UTC), both ends included."""
    start = datetime(2024, 2, 1, tzinfo=timezone.utc)
    end = datetime(2024, 2, 15, tzinfo=timezone.utc)
    opened = F.col("open_time").between(*(int(t.timestamp() * 1000) for t in (start, end)))
    bars = clean_bars(read_table(spark, data_dir, "klines").filter(opened))  # the filter reaches the scan
    return bar_ops.time_range(bars.select(*KEY_COLS, "open", "high", "low", "close", "volume"), start, end)


def bollinger_zone_next_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, how often the next 4h bar rises when the close sits below,
    inside or above its 20-bar, 2-deviation Bollinger band."""
    four = bar_ops.timeframe_rollup(load_ohlcv(spark, data_dir)).filter(F.col("timeframe") == "4h")
    keys = ("symbol",)
    w = trailing(keys, 20)
    rn = F.row_number().over(series_window(keys)) - 1
    c = F.col("close")
    df = four.withColumns({
        "_rn": rn,
        "_mid": F.avg(c).over(w),
        "_sd": F.stddev_pop(c).over(w),
        "_next": F.lead(c, 1).over(series_window(keys)),
    })
    df = df.filter(F.col("_rn") >= 19)
    upper, lower = F.col("_mid") + 2 * F.col("_sd"), F.col("_mid") - 2 * F.col("_sd")
    zone = F.when(c < lower, F.lit("below")).when(c > upper, F.lit("above")).otherwise(F.lit("inside"))
    move = safe_div(F.col("_next"), c) - 1
    df = df.withColumns({"zone": zone, "_move": move}).filter((F.col("_move") > 0.001) | (F.col("_move") < -0.001))
    return (
        df.groupBy("symbol", "zone")
        .agg(F.count(F.lit(1)).alias("bars"), F.count_if(F.col("_move") > 0.001).alias("ups"))
        .withColumn("up_rate", F.col("ups") / F.col("bars"))
    )


def label_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-bar direction label (1 up, else 0) for every clean bar."""
    return labels.label_direction(load_ohlcv(spark, data_dir)).select(*KEY_COLS, "target")


def label_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-bar move label with a 0.1% dead zone; sideways and last bars dropped."""
    return labels.label_threshold(load_ohlcv(spark, data_dir), 0.001).select(*KEY_COLS, "pct_change", "target")


def feature_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's direction label with the previous ten bars' OHLCV vectors."""
    df = labels.label_direction(load_ohlcv(spark, data_dir))
    return labels.feature_sequences(df, 10).select(*KEY_COLS, "sequence", "target")


def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test split of the labelled rows: the last 20% of each series is test."""
    df = labels.label_threshold(load_ohlcv(spark, data_dir), 0.001)
    return labels.chrono_split(df, 0.2).select(*KEY_COLS, "split")


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five expanding walk-forward folds of the labelled rows of each series."""
    df = labels.label_threshold(load_ohlcv(spark, data_dir), 0.001)
    return labels.walk_forward_folds(df, 5).select("symbol", "timeframe", "fold", "ts", "role")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series z-scores of the OHLCV columns (population deviation)."""
    cols = ["open", "high", "low", "close", "volume"]
    return stats.standardize(load_ohlcv(spark, data_dir), cols).select(*KEY_COLS, *[f"z_{c}" for c in cols])


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1/5/50/95/99% quantiles of one-bar returns per series."""
    return stats.return_quantiles(load_ohlcv(spark, data_dir))


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts of raw trade prints per venue and symbol; rejected prints are
    written to a quarantine folder under the session's checkpoint directory."""
    ticks = read_table(spark, data_dir, "ticks")
    tick_ops.rejected_prints(ticks).write.parquet(os.path.join(run_dir(spark, "tick_quarantine"), "rejected"))
    return tick_ops.tick_quality(ticks)


def tick_bar_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept trade print with the latest clean bar of its symbol opened at or before it."""
    ticks = read_table(spark, data_dir, "ticks")
    bars = load_clean_bars(spark, data_dir).select("symbol", "ts", F.col("ts").alias("bar_ts"), F.col("close").alias("bar_close"))
    out = asof_join(tick_ops.kept_prints(ticks), bars, ["symbol"], ["bar_ts", "bar_close"])
    return out.select("venue_id", "trade_id", "symbol", "ts", "price", "bar_ts", "bar_close",
                      (safe_div(F.col("price"), F.col("bar_close")) - 1).alias("premium"))


def multi_timeframe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """4h and 1d RSI, MACD and ADX attached to every hourly bar (open-time alignment)."""
    base = load_ohlcv(spark, data_dir).filter(F.col("timeframe") == "1h")
    return feat.attach_higher_timeframes(base).select("symbol", "ts", *feat.MTF_FEATURES)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 95 features per clean bar; incomplete rows dropped."""
    return feat.feature_table(load_ohlcv(spark, data_dir)).select(*KEY_COLS, *feat.ALL_FEATURES)


def bar_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing bar steps per series (count, number of gaps, longest gap)."""
    return bar_ops.bar_gaps(load_ohlcv(spark, data_dir))
