"""The per-series pass agrees with the same quantities built from Spark windows,
roll-ups and an as-of join."""

import random

from pyspark.sql import functions as F

from candlewick.functions import series_window, trailing
from candlewick.operators import bars as bar_ops
from candlewick.operators import indicators as ind
from candlewick.operators.joins import asof_join
from candlewick.operators.recursive import recursive_indicators
from tests.builders import bars_df, walk
from tests.frames import compare

KEYS = ("symbol", "timeframe")


def _bars(spark):
    rows = walk("AAA/USD", 900, 5, flat_every=13) + walk("CCC/USD", 300, 6, timeframe="15m", step_hours=1)
    rows = [r for i, r in enumerate(rows) if i % 97 != 5]  # gaps
    random.Random(1).shuffle(rows)
    return bars_df(spark, rows)


def test_regimes_equal_window_definition(spark):
    df = recursive_indicators(ind.bollinger(_bars(spark)), ["atr", "adx", "regimes"])
    w = trailing(KEYS, 30)
    rn = F.row_number().over(series_window(KEYS)) - 1
    expect = df.select(
        "symbol", "timeframe", "ts",
        F.when((rn >= 29) & (F.col("atr_pct") > F.avg("atr_pct").over(w)), 1).otherwise(0).alias("volatility_regime"),
        F.when(F.col("adx") > 25, 1).otherwise(0).alias("trend_regime"),
        F.when((F.count("bb_width").over(w) == 30) & (F.col("bb_width") < F.avg("bb_width").over(w)), 1)
        .otherwise(0).alias("range_regime"),
    )
    cols = ["symbol", "timeframe", "ts", "volatility_regime", "trend_regime", "range_regime"]
    assert compare(df.select(*cols).toPandas(), expect.toPandas()) == []


def test_higher_timeframes_equal_rollup_and_asof_join(spark):
    base = _bars(spark)
    got = recursive_indicators(base, ["mtf"]).select("symbol", "timeframe", "ts", "rsi_14_4h", "macd_4h", "adx_4h",
                                                      "rsi_14_1d", "macd_1d", "adx_1d")
    rolled = bar_ops.timeframe_rollup(base, {"1h": ("4h", "1d"), "15m": ("4h", "1d")})
    higher = recursive_indicators(rolled, ["rsi", "macd", "adx"])
    out = base
    for tf in ("4h", "1d"):
        side = higher.filter(F.col("timeframe") == tf).drop("timeframe")
        out = asof_join(out, side, ["symbol"], ["rsi_14", "macd", "adx"]).withColumnsRenamed(
            {"rsi_14": f"rsi_14_{tf}", "macd": f"macd_{tf}", "adx": f"adx_{tf}"})
    expect = out.select(*got.columns)
    assert compare(got.toPandas(), expect.toPandas()) == []


def test_causal_higher_timeframes_use_only_closed_buckets(spark):

    base = _bars(spark)
    got = recursive_indicators(base, ["mtf_causal"]).select(
        "symbol", "timeframe", "ts", F.col("rsi_14_4h").alias("c4"), F.col("macd_1d").alias("c1d"))
    rolled = bar_ops.timeframe_rollup(base, {"1h": ("4h", "1d"), "15m": ("4h", "1d")})
    higher = recursive_indicators(rolled, ["rsi", "macd"]).withColumn(
        "close_ts", F.when(F.col("timeframe") == "4h", F.col("ts") + F.expr("INTERVAL 4 HOURS"))
        .otherwise(F.col("ts") + F.expr("INTERVAL 1 DAY")))
    step = F.when(F.col("timeframe") == "1h", F.expr("INTERVAL 1 HOUR")).otherwise(F.expr("INTERVAL 15 MINUTES"))
    left = base.withColumn("bar_close", F.col("ts") + step)
    out = left
    for tf, col, alias in (("4h", "rsi_14", "c4"), ("1d", "macd", "c1d")):
        side = higher.filter(F.col("timeframe") == tf).select("symbol", F.col("close_ts"), F.col(col))
        out = asof_join(out, side, ["symbol"], [col], left_ts="bar_close", right_ts="close_ts").withColumnRenamed(
            col, alias)
    expect = out.select("symbol", "timeframe", "ts", "c4", "c1d")
    assert compare(got.toPandas(), expect.toPandas()) == []
