"""Cleaning, choosing and aligning feature columns; interactions; the benchmark beside the equity."""

import math
import os

import pytest
from pyspark.sql import functions as F

from candlewick.operators import features as feat
from candlewick.operators import indicators as ind
from candlewick.operators import reports as rep
from candlewick.operators.joins import asof_join
from candlewick.plans import model_jobs
from tests.builders import T0, bars_df, walk


def test_nan_and_infinities_count_as_missing(spark):
    df = spark.createDataFrame([(1.0, math.nan, "a"), (math.inf, -math.inf, None), (None, 0.0, "b")], "x double, y double, s string")
    assert [tuple(r) for r in feat.null_non_finite(df, ["x", "y", "s"]).collect()] == [(1.0, None, "a"), (None, None, None), (None, 0.0, "b")]


def test_alignment_keeps_training_order_and_adds_absent_features(spark):
    df = spark.createDataFrame([("k", 1.0, None)], "id string, b double, a double")
    out = feat.align_features(df, ["a", "new", "b"], keep=["id"])
    assert out.columns == ["id", "a", "new", "b"] and tuple(out.first()) == ("k", None, 0.0, 1.0)


def test_model_inputs_leave_out_keys_prices_and_predictions(spark):
    df = spark.createDataFrame([], "symbol string, timeframe string, ts timestamp, close double, target int, rsi_14 double, "
                                   "pred_rf int, pred_proba double, atr double")
    assert feat.feature_columns(df) == ["rsi_14", "atr"]


def test_interactions(spark):
    rows = [(60.0, 50.0, 2.0, 10.0), (40.0, 50.0, -1.0, 20.0), (None, 50.0, 1.0, 30.0)]
    df = spark.createDataFrame(rows, "rsi_14 double, sma_20 double, macd double, adx double")
    got = ind.indicator_interactions(df).select("rsi_sma_cross", "macd_rsi", "adx_rsi").collect()
    assert [tuple(r) for r in got] == [(1, 120.0, 600.0), (-1, -40.0, 800.0), (-1, None, None)]


def test_feature_table_drops_incomplete_bars_only(spark):
    bars = bars_df(spark, walk("AAA/USD", 150, 2, flat_every=40) + walk("BBB/USD", 150, 3, timeframe="15m"))
    whole = feat.feature_table(bars, drop_incomplete=False).persist()
    kept = feat.feature_table(bars)
    missing = F.greatest(*[F.col(c).isNull().cast("int") for c in feat.ALL_FEATURES])
    assert whole.count() == 300 and len(feat.ALL_FEATURES) == 95
    assert kept.count() == whole.where(missing == 0).count() < 300


def test_benchmark_starts_with_the_capital_and_follows_the_close(spark):
    closes = [100.0, 110.0, 55.0]
    frame = spark.createDataFrame([("A", "1h", T0.replace(hour=i), c) for i, c in enumerate(closes)],
                                  "symbol string, timeframe string, ts timestamp, close double")
    equity = frame.select("symbol", "timeframe", F.col("ts").alias("date"), F.lit(11.0).alias("equity"))
    got = rep.benchmark_curve(equity, frame).orderBy("date").collect()
    assert [r.hodl_equity for r in got] == pytest.approx([11.0, 12.1, 6.05])
    assert [r.outperformance for r in got] == pytest.approx([0.0, 100 * (11 / 12.1 - 1), 100 * (11 / 6.05 - 1)])


@pytest.mark.parametrize("span", [3600, 7 * 86_400])
def test_asof_join_carries_values_over_spans(spark, span):
    bars = walk("AAA/USD", 90, 2) + walk("BBB/USD", 5, 3, step_hours=20)
    left = bars_df(spark, bars).select("symbol", "ts", "close").repartition(3)
    facts = [("AAA/USD", T0.replace(hour=h), v) for h, v in ((3, 1.0), (4, None), (20, 3.0))] + [("BBB/USD", T0.replace(hour=1), 4.0)]
    got = asof_join(left, spark.createDataFrame(facts, "symbol string, ts timestamp, v double"), ["symbol"], ["v"], span_seconds=span)

    def latest(symbol, ts):
        known = [(t, v) for s, t, v in facts if s == symbol and t <= ts]
        return max(known, key=lambda x: x[0])[1] if known else None

    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr((r[0], r[2], r[6], latest(r[0], r[2]))) for r in bars)


def test_sequence_member_stays_near_the_larger_class(spark, data_root):
    got = model_jobs.sequence_classifier_direction(spark, os.path.join(data_root, "sf0.001"))
    right, share = got.select(F.avg((F.col("pred") == F.col("target")).cast("double")), F.avg("target")).first()
    assert right >= max(share, 1 - share) - 0.05
