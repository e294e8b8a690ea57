import math
import random

import pytest

from candlewick.operators.recursive import recursive_indicators
from tests import brute
from tests.builders import bars_df, walk

GROUPS = ["rsi", "ema", "macd", "ppo", "tsi", "trix", "adx", "atr", "psar", "force_index"]


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None:
        return False
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _sub(a, b):
    return None if a is None or b is None else a - b


@pytest.fixture(scope="module")
def computed(spark):
    rows = walk("AAA/USD", 160, 1, flat_every=17, null_volume_every=23) + walk("BBB/EUR", 90, 2, timeframe="4h",
                                                                             step_hours=4)
    random.Random(3).shuffle(rows)
    out = recursive_indicators(bars_df(spark, rows), GROUPS).toPandas()
    return {k: g.sort_values("ts").reset_index(drop=True) for k, g in out.groupby("symbol")}


def _expected(g):
    h, lo, c = g["high"].tolist(), g["low"].tolist(), g["close"].tolist()
    v = [None if (x is None or (isinstance(x, float) and math.isnan(x))) else x for x in g["volume"].tolist()]
    exp = {}
    for n in (7, 14, 21):
        exp[f"rsi_{n}"] = brute.rsi(c, n)
    for n in (10, 20, 50):
        exp[f"ema_{n}"] = brute.ema_seq(c, n)
    e12, e26 = brute.ema_seq(c, 12), brute.ema_seq(c, 26)
    line = [_sub(a, b) for a, b in zip(e12, e26)]
    sig = brute.ema_seq(line, 9)
    exp["macd"], exp["macd_signal"], exp["macd_diff"] = line, sig, [_sub(a, b) for a, b in zip(line, sig)]
    exp["ppo"] = [None if a is None or b is None else 100 * (a - b) / b for a, b in zip(e12, e26)]
    d = [None] + [c[i] - c[i - 1] for i in range(1, len(c))]
    num = brute.ema_seq(brute.ema_seq(d, 25), 13)
    den = brute.ema_seq(brute.ema_seq([None if x is None else abs(x) for x in d], 25), 13)
    exp["tsi"] = [None if a is None or not b else 100 * a / b for a, b in zip(num, den)]
    e3 = brute.ema_seq(brute.ema_seq(brute.ema_seq(c, 14), 14), 14)
    exp["trix"] = [None] + [None if a is None or b is None else 100 * (b / a - 1) for a, b in zip(e3[:-1], e3[1:])]
    exp["adx"], exp["adx_pos"], exp["adx_neg"] = brute.adx(h, lo, c)
    exp["atr"], exp["atr_pct"] = brute.atr(h, lo, c)
    exp["psar"] = brute.psar(h, lo, c)
    x = [None] + [None if v[i] is None else (c[i] - c[i - 1]) * v[i] for i in range(1, len(c))]
    exp["fi"] = brute.ema_seq(x, 13)
    return exp


@pytest.mark.parametrize("symbol", ["AAA/USD", "BBB/EUR"])
def test_recursive_columns_match_row_by_row_definitions(computed, symbol):
    g = computed[symbol]
    for col, values in _expected(g).items():
        got = g[col].tolist()
        bad = [i for i, (a, b) in enumerate(zip(got, values)) if not _close(a, b)]
        assert not bad, f"{symbol} {col} differs at rows {bad[:5]}: {got[bad[0]]} vs {values[bad[0]]}"


def test_equal_closes_give_rsi_100_after_warm_up(spark):
    rows = [("X", "1h", r[2], 10.0, 10.0, 10.0, 10.0, 1.0) for r in walk("X", 20, 0)]
    g = recursive_indicators(bars_df(spark, rows), ["rsi"]).toPandas().sort_values("ts")
    vals = g["rsi_14"].tolist()
    assert all(math.isnan(v) for v in vals[:13])
    assert all(v == 100.0 for v in vals[13:])


def test_short_series_keep_warm_up_defaults(spark):
    rows = walk("S", 5, 4)
    g = recursive_indicators(bars_df(spark, rows), ["adx", "atr", "psar"]).toPandas().sort_values("ts")
    assert g["adx"].tolist() == [0.0] * 5
    assert g["atr"].tolist() == [0.0] * 5
    assert g["psar"].tolist()[:2] == g["close"].tolist()[:2]
