"""Small hand-worked cases for window indicators, labels, folds, metrics and votes."""

import math
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from candlewick.operators import ensemble as ens
from candlewick.operators import indicators as ind
from candlewick.operators import labels
from candlewick.operators.recursive import ema_n
from tests.builders import bars_df

T0 = datetime(2024, 1, 1)


def _bars(spark, ohlc, volumes=None, symbol="E/USD"):
    rows = []
    for i, (o, h, lo, c) in enumerate(ohlc):
        v = volumes[i] if volumes else 1.0
        rows.append((symbol, "1h", T0 + timedelta(hours=i), float(o), float(h), float(lo), float(c), v))
    return bars_df(spark, rows)


def _col(df, name):
    return [r[name] for r in df.orderBy("ts").collect()]


def test_sma_and_ema_on_short_closes(spark):
    df = ind.sma(_bars(spark, [(c, c, c, c) for c in (1, 2, 3, 4)]), periods=(3,))
    assert _col(df, "sma_3") == [None, None, 2.0, 3.0]
    got = ema_n([1.0, 2.0, 3.0, 4.0], 3)
    assert math.isnan(got[0]) and math.isnan(got[1]) and got[2:].tolist() == [2.25, 3.125]


def test_obv_signs_volume_by_close_direction(spark):
    df = ind.obv(_bars(spark, [(10, 10, 10, 10), (10, 10, 10, 10), (9, 9, 9, 9)], [1.0, 2.0, 4.0]))
    assert _col(df, "obv") == [1.0, 3.0, -1.0]


def test_obv_ignores_missing_volume(spark):
    df = ind.obv(_bars(spark, [(10, 10, 10, 10), (11, 11, 11, 11)], [None, 2.0]))
    assert _col(df, "obv") == [0.0, 2.0]


def test_candle_patterns(spark):
    hammer = _bars(spark, [(10, 20, 5, 9), (9, 20, 5, 10), (9, 10.1, 5, 10)])
    assert _col(ind.candle_patterns(hammer), "hammer") == [1, 0, 1]
    eng = _bars(spark, [(10, 10, 9, 9), (8.5, 11, 8, 10.5)])
    assert _col(ind.candle_patterns(eng), "engulfing") == [0, 1]
    star = _bars(spark, [(10, 10, 8, 8), (8, 8.3, 7.9, 8.1), (8.2, 9.6, 8.2, 9.5)])
    assert _col(ind.candle_patterns(star), "morning_star") == [0, 0, 1]
    flat = ind.price_changes(ind.candle_patterns(_bars(spark, [(10, 10, 10, 10)])))
    row = flat.first()
    assert row.doji == 0 and row.close_to_high is None


def test_labels(spark):
    bars = _bars(spark, [(c, c, c, c) for c in (100, 101, 101.05, 100, 100)])
    assert _col(labels.label_direction(bars), "target") == [1, 1, 0, 0, 0]
    kept = labels.label_threshold(bars).orderBy("ts").collect()
    assert [(r.ts, r.target) for r in kept] == [(T0, 1), (T0 + timedelta(hours=2), 0)]


def test_sequences_pair_previous_rows(spark):
    bars = labels.label_direction(_bars(spark, [(c, c, c, c) for c in range(1, 13)]))
    rows = labels.feature_sequences(bars, 10).orderBy("ts").collect()
    assert [r.ts for r in rows] == [T0 + timedelta(hours=10), T0 + timedelta(hours=11)]
    assert rows[0].sequence[0] == [1.0, 1.0, 1.0, 1.0, 1.0] and rows[1].sequence[-1][3] == 11.0


def test_walk_forward_folds_on_twenty_rows(spark):
    bars = _bars(spark, [(c, c, c, c) for c in range(1, 21)])
    folds = labels.walk_forward_folds(bars, 5).filter("role = 'test'").withColumn(
        "row", (F.unix_seconds("ts") - int(T0.timestamp())) / 3600)
    got = {f: sorted(int(r.row) for r in folds.filter(F.col("fold") == f).collect()) for f in range(5)}
    assert got == {0: [5, 6, 7], 1: [8, 9, 10], 2: [11, 12, 13], 3: [14, 15, 16], 4: [17, 18, 19]}


def _scores(spark, rows):
    schema = "run_id long, symbol string, timeframe string, bar_time timestamp, model string, proba double, " \
             "scored_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_batch_vote_rescales_with_sequence_member(spark):
    rows = []
    for i in range(20):
        t = T0 + timedelta(hours=i)
        for m in ("rf", "gb", "xgb", "svm", "lstm"):
            if m == "lstm" and i < 10:
                continue
            rows.append((1, "V/USD", "1h", t, m, 1.0, t + timedelta(minutes=15)))
    got = [round(r.pred_proba, 6) for r in ens.ensemble_vote(_scores(spark, rows)).orderBy("bar_time").collect()]
    assert got == [0.823529] * 10 + [1.176471] * 10


def test_batch_and_live_votes_without_svm(spark):
    t = T0
    rows = [(1, "V/USD", "1h", t, m, p, t) for m, p in (("rf", 0.8), ("gb", 0.4), ("xgb", 0.3))]
    assert round(ens.ensemble_vote(_scores(spark, rows)).first().pred_proba, 6) == 0.53
    live = ens.live_vote(_scores(spark, rows).select("symbol", "timeframe", "bar_time", "model", "proba"))
    assert round(live.first().pred_proba, 6) == 0.5


def test_latest_rescore_wins_even_when_missing(spark):
    t = T0
    rows = [(1, "V/USD", "1h", t, "rf", 0.9, t), (2, "V/USD", "1h", t, "rf", None, t + timedelta(hours=1)),
            (1, "V/USD", "1h", t, "gb", 0.2, t), (1, "V/USD", "1h", t, "xgb", 0.2, t)]
    r = ens.current_scores(_scores(spark, rows)).filter("model = 'rf'").first()
    assert r.proba is None
