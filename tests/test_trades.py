import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlewick.operators import reports as rep
from candlewick.operators import trades as tr
from tests import brute

FRAME = ("symbol string, timeframe string, ts timestamp, open double, high double, low double, close double, "
         "signal string")
T0 = datetime(2024, 1, 1)

# (open, high, low, close, signal): the worked case with three positions and one left open.
WORKED = [
    (100, 100.5, 99.8, 100, "buy"),
    (100, 102, 99, 100.2, "buy"),
    (100.2, 101.5, 99, 101, "buy"),
    (100, 100.4, 99.9, 100, "hold"),
    (99, 99.4, 98.5, 99, "buy"),
    (100, 100.4, 99.8, 100.2, "hold"),
    (100.5, 100.8, 100.1, 100.6, "buy"),
    (100, 101, 99.9, 101, "hold"),
]


def _frame(spark, series):
    rows = []
    for (sym, tf), bars in series.items():
        for i, (o, h, lo, c, s) in enumerate(bars):
            rows.append((sym, tf, T0 + timedelta(hours=i), float(o), float(h), float(lo), float(c), s))
    return spark.createDataFrame(rows, FRAME)


def test_worked_case(spark):
    frame = _frame(spark, {("W/USD", "1h"): WORKED})
    pos = tr.trade_positions(frame).orderBy("entry_date").collect()
    assert [p.exit_reason for p in pos] == ["TP", "SL", "Signal"]
    assert [round(p.pnl, 8) for p in pos] == [0.09956048, -0.0697602, 0.0298402]
    assert [round(p.pnl_pct, 4) for p in pos] == [0.9976, -0.699, 0.299]
    fills = tr.trade_ledger(frame).orderBy("date", "action").collect()
    assert len(fills) == 7
    eq = [round(r.equity, 8) for r in tr.equity_curve(frame).orderBy("date").collect()]
    assert eq == [11, 10.99996, 11.07956048, 11.05956048, 10.98980028, 10.98976028, 10.99964048, 11.07944048]
    stats = rep.trade_stats(tr.trade_positions(frame), frame).first()
    assert round(stats.win_rate, 6) == 66.666667
    assert round(stats.profit_factor, 6) == 1.854936
    bars = frame.select("symbol", "timeframe", "ts", "close")
    hodl = rep.holding_return(tr.trade_positions(frame), bars, frame).first()
    assert round(hodl.hodl_return, 6) == 0.399202


def _random_series(seed, n):
    rng = random.Random(seed)
    out, price = [], 100.0
    for _ in range(n):
        o = price * (1 + rng.gauss(0, 0.003))
        c = o * (1 + rng.gauss(0, 0.006))
        h = max(o, c) * (1 + abs(rng.gauss(0, 0.004)))
        lo = min(o, c) * (1 - abs(rng.gauss(0, 0.004)))
        s = "buy" if rng.random() < (0.8 if seed % 2 else 0.45) else "hold"
        out.append((o, h, lo, c, s))
        price = c
    return out


@pytest.fixture(scope="module")
def random_frames(spark):
    series = {(f"R{i}/USD", "1h" if i % 2 else "15m"): _random_series(i, 60 + 37 * i) for i in range(6)}
    series[("ONE/USD", "1h")] = [(100, 101, 99, 100, "buy")]
    series[("NOBUY/USD", "1h")] = [(100, 101, 99, 100, "hold")] * 5
    return series, _frame(spark, series)


def test_walk_matches_bar_by_bar_simulation(random_frames):
    series, frame = random_frames
    got_pos = tr.trade_positions(frame).toPandas()
    got_fills = tr.trade_ledger(frame).toPandas()
    got_eq = tr.equity_curve(frame).toPandas()
    for (sym, tf), bars in series.items():
        rows = [{"ts": T0 + timedelta(hours=i), "open": o, "high": h, "low": lo, "close": c, "signal": s}
                for i, (o, h, lo, c, s) in enumerate(bars)]
        positions, fills, equity = brute.simulate(rows)
        gp = got_pos[got_pos.symbol == sym].sort_values("entry_date")
        assert len(gp) == len(positions), sym
        for (_, a), b in zip(gp.iterrows(), positions):
            assert a.entry_date == b["entry_date"] and a.exit_date == b["exit_date"]
            assert a.exit_reason == b["exit_reason"]
            assert math.isclose(a.pnl, b["pnl"], rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(a.qty, b["qty"], rel_tol=1e-12)
        gf = got_fills[got_fills.symbol == sym].sort_values(["date", "action"])
        assert len(gf) == len(fills), sym
        ordered = sorted(fills, key=lambda f: (f[1], f[0]))
        assert all(math.isclose(x, y[6], rel_tol=1e-9) for x, y in zip(gf["capital"], ordered))
        ge = got_eq[got_eq.symbol == sym].sort_values("date")["equity"].tolist()
        assert len(ge) == len(equity)
        assert all(math.isclose(x, y, rel_tol=1e-9) for x, y in zip(ge, equity)), sym


def test_barrier_exits_match_forward_scan(random_frames):
    series, frame = random_frames
    got = tr.barrier_exits(frame).toPandas()
    for (sym, tf), bars in series.items():
        expect = []
        for b in range(len(bars) - 1):
            if bars[b][4] != "buy":
                continue
            e = b + 1
            price = bars[e][0]
            tp, sl = price * 1.012, price * 0.995
            hit = (None, None, None)
            for r in range(e + 1, len(bars)):
                if bars[r][1] >= tp:
                    hit = (r, tp, "TP")
                elif bars[r][2] <= sl:
                    hit = (r, sl, "SL")
                elif bars[r - 1][4] == "hold":
                    hit = (r, bars[r][0], "Signal")
                if hit[0] is not None:
                    break
            expect.append((T0 + timedelta(hours=b), hit))
        g = got[got.symbol == sym].sort_values("signal_ts")
        assert len(g) == len(expect)
        for (_, row), (sig_ts, (r, price, reason)) in zip(g.iterrows(), expect):
            assert row.signal_ts == sig_ts
            if r is None:
                assert row.exit_reason is None
            else:
                assert row.exit_ts == T0 + timedelta(hours=r) and row.exit_reason == reason
                assert math.isclose(row.exit_price, price, rel_tol=1e-12)


def test_positions_never_overlap(random_frames):
    _, frame = random_frames
    pos = tr.trade_positions(frame)
    w = F.lag("exit_date").over(Window.partitionBy("symbol", "timeframe").orderBy("entry_date"))
    assert pos.withColumn("prev_exit", w).filter(F.col("entry_date") <= F.col("prev_exit")).count() == 0


def test_entry_candidates_number_buy_runs(spark):
    frame = _frame(spark, {("W/USD", "1h"): WORKED})
    rows = tr.entry_candidates(frame).orderBy("signal_ts").collect()
    assert [r.buy_run for r in rows] == [1, 1, 1, 2, 3]
    assert rows[0].entry_price == 100 and math.isclose(rows[0].take_profit, 101.2)


def test_max_drawdown_of_worked_case(spark):
    frame = _frame(spark, {("W/USD", "1h"): WORKED})
    eq = [r.equity for r in tr.equity_curve(frame).orderBy("date").collect()]
    peak, worst = eq[0], 0.0
    for e in eq:
        peak = max(peak, e)
        worst = min(worst, (e / peak - 1) * 100)
    got = rep.max_drawdown(tr.equity_curve(frame)).first()
    assert math.isclose(got.max_drawdown_pct, worst, rel_tol=1e-12) and got.peak_equity == max(eq)


def test_ledger_and_summary_laws_on_stored_tables(spark, data_root):
    import os

    from candlewick.plans import trade_jobs

    d = os.path.join(data_root, "sf0.001")
    ledger = trade_jobs.trade_ledger(spark, d).toPandas()
    for (sym, tf), g in ledger.groupby(["symbol", "timeframe"]):
        g = g.sort_values(["date", "action"])
        stakes = g[g.action == "BUY"].value.sum()
        nets = (g[g.action == "SELL"].value - g[g.action == "SELL"].fee).sum()
        assert math.isclose(g.capital.iloc[-1], 11 - stakes + nets, rel_tol=1e-9, abs_tol=1e-9), sym
        assert (g.capital >= -1e-12).all()
    positions = trade_jobs.trade_positions(spark, d).toPandas()
    summary = trade_jobs.run_summary(spark, d).toPandas()
    for _, row in summary.iterrows():
        mine = positions[(positions.symbol == row.pair) & (positions.timeframe == row.timeframe)]
        assert row.total_trades == len(mine)
        assert math.isclose(row.profit, row.final_capital - 11, abs_tol=1e-12)
        if len(mine) == 0:
            assert row.market_condition == "UNKNOWN" and row.outperformance == 0


def test_stop_and_target_search_matches_walks_of_each_part(random_frames):
    series, frame = random_frames
    got = tr.stop_target_search(frame).toPandas()
    assert len(got) == 16 * len(series)
    for (sym, _), bars in series.items():
        rows = [{"ts": i, "open": o, "high": h, "low": lo, "close": c, "signal": s} for i, (o, h, lo, c, s) in enumerate(bars)]
        cut = len(rows) - math.ceil(len(rows) / 5)
        want = []
        for sl in tr.STOPS:
            for tp in tr.TARGETS:
                found = [brute.simulate(part, sl=sl, tp=tp) if part else ([], [], [11.0]) for part in (rows[:cut], rows[cut:])]
                want.append((sl, tp, *(x for positions, _, equity in found for x in (len(positions), 100 * (equity[-1] / 11 - 1)))))
        want = [(*row, rank + 1) for rank, row in enumerate(sorted(want, key=lambda r: (-round(r[3], 9), r[0], r[1])))]
        mine = got[got.symbol == sym].sort_values("rank").drop(columns=["symbol", "timeframe"])
        assert [tuple(r) for r in mine.itertuples(index=False)] == [pytest.approx(r, abs=1e-8) for r in want]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_positions_are_stored_once(spark, random_frames, tmp_path, fmt):
    positions = tr.trade_positions(random_frames[1])
    for _ in range(2):
        tr.write_positions(positions, str(tmp_path / "positions"), fmt)
    stored = spark.read.format(fmt).option("header", "true").load(str(tmp_path / "positions"))
    assert stored.count() == positions.count() > 0
