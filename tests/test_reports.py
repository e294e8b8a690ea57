"""Report tables against direct computations on small position sets."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from candlewick.operators import reports as rep

T0 = datetime(2024, 1, 1)
POS = ("symbol string, timeframe string, entry_date timestamp, exit_date timestamp, entry_price double, "
       "exit_price double, qty double, exit_reason string, pnl double, pnl_pct double")


@pytest.fixture(scope="module")
def positions(spark):
    rng = random.Random(7)
    rows = []
    for s, n in (("A/USD", 40), ("B/USD", 1), ("C/USD", 3)):
        for i in range(n):
            pct = round(rng.gauss(0.1, 0.8), 4) if s != "C/USD" else 0.5
            reason = rng.choice(["TP", "SL", "Signal"])
            rows.append((s, "1h", T0 + timedelta(hours=3 * i), T0 + timedelta(hours=3 * i + 2), 100.0, 100.0, 0.1,
                         reason, pct / 10, pct))
    return rows, spark.createDataFrame(rows, POS)


def _by(rows, key):
    out = {}
    for r in rows:
        out.setdefault(key(r), []).append(r)
    return out


def test_histogram(positions):
    rows, df = positions
    got = {(r.symbol, r.bin): r for r in rep.pnl_histogram(df, 10).collect()}
    for sym, rs in _by(rows, lambda r: r[0]).items():
        xs = [r[9] for r in rs]
        lo, hi = min(xs), max(xs)
        w = (hi - lo) / 10
        counts = [0] * 10
        for x in xs:
            counts[0 if w == 0 else min(int(math.floor((x - lo) / w)), 9)] += 1
        for b in range(1, 11):
            assert got[(sym, b)].positions == counts[b - 1]
            assert math.isclose(got[(sym, b)].bin_low, lo + (b - 1) * w, abs_tol=1e-12)


def test_density(positions):
    rows, df = positions
    got = rep.pnl_density(df, 200).toPandas()
    assert set(got.symbol) == {"A/USD"}
    xs = np.array([r[9] for r in rows if r[0] == "A/USD"])
    n, s = len(xs), xs.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(xs.min() - 3 * h, xs.max() + 3 * h, 200)
    dens = np.exp(-((grid[:, None] - xs[None, :]) ** 2) / (2 * h * h)).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    g = got.sort_values("point")
    assert np.allclose(g.x.to_numpy(), grid, rtol=1e-9) and np.allclose(g.density.to_numpy(), dens, rtol=1e-9)


def test_box_stats(positions):
    rows, df = positions
    got = {(r.symbol, r.exit_reason): r for r in rep.pnl_box_stats(df).collect()}
    for (sym, reason), rs in _by(rows, lambda r: (r[0], r[7])).items():
        xs = np.array(sorted(r[9] for r in rs))
        q1, med, q3 = np.quantile(xs, [0.25, 0.5, 0.75])
        iqr = q3 - q1
        inside = xs[(xs >= q1 - 1.5 * iqr) & (xs <= q3 + 1.5 * iqr)]
        g = got[(sym, reason)]
        assert math.isclose(g.q1, q1, abs_tol=1e-12) and math.isclose(g.median, med, abs_tol=1e-12)
        assert g.whisker_low == inside.min() and g.whisker_high == inside.max()
        assert g.outliers == int(((xs < inside.min()) | (xs > inside.max())).sum())


def test_trade_stats_exit_reasons_and_fees(positions, spark):
    rows, df = positions
    series = spark.createDataFrame([("A/USD", "1h"), ("B/USD", "1h"), ("C/USD", "1h"), ("D/USD", "1h")],
                                   "symbol string, timeframe string")
    stats = {r.symbol: r for r in rep.trade_stats(df, series).collect()}
    assert stats["D/USD"].total_trades == 0 and stats["D/USD"].profit_factor == 0.0
    assert stats["C/USD"].profit_factor == math.inf
    xs = [r[9] for r in rows if r[0] == "A/USD"]
    gains, losses = sum(x for x in xs if x > 0), sum(x for x in xs if x < 0)
    assert math.isclose(stats["A/USD"].profit_factor, abs(gains / losses), rel_tol=1e-12)
    fees = {r.symbol: r for r in rep.fee_analysis(rep.trade_stats(df, series)).collect()}
    a = stats["A/USD"]
    assert math.isclose(fees["A/USD"].exit_fee, a.total_trades * 10 * 0.002 * (1 + a.avg_profit / 100))
    reasons = rep.exit_reason_stats(df).collect()
    assert sum(r.trades for r in reasons) == len(rows)


def test_cumulative_pnl_runs_in_exit_order(positions):
    rows, df = positions
    got = rep.cumulative_pnl(df).filter("symbol = 'A/USD'").orderBy("exit_date").collect()
    assert math.isclose(got[-1].cum_pnl_pct, sum(r[9] for r in rows if r[0] == "A/USD"), rel_tol=1e-12)
