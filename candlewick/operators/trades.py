"""Signal evaluation: entries, barrier exits, positions, fills and equity.

Positions are long-only and one at a time. Entries and exits never depend on
cash, only the stake does, so the evaluation of one series splits into:

* entry candidates (``entry_candidates``): pure window functions;
* the exit of any candidate (``ExitSearch``): a vectorised binary search over
  sparse range-max/range-min tables, O(n log n) per series instead of a scan
  of every later bar per candidate;
* the chain of non-overlapping positions and the capped stake: a walk over
  positions (not bars), each step O(1) given the exits.

The last two run in one ordered pandas pass per series
(``groupBy(series).applyInPandas``); a series is bounded by the scoring period.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick import SERIES_KEYS
from candlewick.functions import running, series_window
from candlewick.sources.tables import is_folder


@dataclass(frozen=True)
class TradeParams:
    """Backtest settings: capital, stake per trade, fee rate and barrier distances."""

    capital: float = 11.0
    amount: float = 10.0
    fee: float = 0.002
    stop_loss: float = 0.005
    take_profit: float = 0.012


DEFAULT = TradeParams()


def entry_candidates(frame: DataFrame, params: TradeParams = DEFAULT, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Every buy row with a next frame row: entry at that row's open, barriers, run ordinal."""
    w = series_window(keys)
    is_buy = F.col("signal") == "buy"
    prev_buy = F.coalesce(F.lag(is_buy, 1).over(w), F.lit(False))
    df = frame.withColumns({
        "entry_ts": F.lead("ts", 1).over(w),
        "entry_price": F.lead("open", 1).over(w),
        "_run_start": F.when(is_buy & ~prev_buy, F.lit(1)).otherwise(F.lit(0)),
    })
    df = df.withColumn("buy_run", F.sum("_run_start").over(running(keys)).cast("long"))
    df = df.filter(is_buy & F.col("entry_ts").isNotNull())
    return df.select(
        *keys,
        F.col("ts").alias("signal_ts"),
        "entry_ts",
        "entry_price",
        (F.col("entry_price") * (1 - params.stop_loss)).alias("stop_loss"),
        (F.col("entry_price") * (1 + params.take_profit)).alias("take_profit"),
        "buy_run",
    )


# ----------------------------------------------------------- series kernel

def _sparse(values: np.ndarray, op) -> list[np.ndarray]:
    """Sparse table: level k holds op over [i, i + 2**k)."""
    levels = [values]
    k = 1
    while (1 << k) <= len(values):
        prev = levels[-1]
        half = 1 << (k - 1)
        levels.append(op(prev[:-half], prev[half:]))
        k += 1
    return levels


def _first_hit(levels: list[np.ndarray], start: np.ndarray, level: np.ndarray, n: int, hit) -> np.ndarray:
    """First index >= start where hit(value, level) holds, else n (vectorised binary lifting)."""
    pos = start.copy()
    for k in range(len(levels) - 1, -1, -1):
        block = levels[k]
        span = 1 << k
        ok = pos + span <= n
        idx = np.where(ok, pos, 0)
        agg = block[np.minimum(idx, len(block) - 1)]
        skip = ok & ~hit(agg, level)
        pos = np.where(skip, pos + span, pos)
    found = pos < n
    vals = levels[0][np.minimum(pos, n - 1)] if n else pos
    return np.where(found & hit(vals, level), pos, n)


class ExitSearch:
    """Finds exits for any entries and settings in one series; its range tables are built once."""

    def __init__(self, high: np.ndarray, low: np.ndarray, open_: np.ndarray, is_hold: np.ndarray):
        self.high, self.low, self.open = high, low, open_
        self.highest, self.lowest = _sparse(high, np.maximum), _sparse(low, np.minimum)
        hold = np.where(is_hold, np.arange(len(high)), len(high))
        self.next_hold = np.minimum.accumulate(hold[::-1])[::-1]

    def exits(self, entry_rows: np.ndarray, params: TradeParams = DEFAULT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Exit row, price and reason code (0 none, 1 TP, 2 SL, 3 Signal) for entries at ``entry_rows``.

        Rows after the entry row are tested in order; the first row where any rule
        holds exits, with take-profit over stop-loss over a signal exit. A signal
        exit happens on the row after the first hold row at or after the entry row.
        """
        n = len(self.high)
        entry_price = self.open[entry_rows]
        tp = entry_price * (1 + params.take_profit)
        sl = entry_price * (1 - params.stop_loss)
        start = entry_rows + 1
        r_tp = _first_hit(self.highest, start, tp, n, lambda v, x: v >= x)
        r_sl = _first_hit(self.lowest, start, sl, n, lambda v, x: v <= x)
        r_sig = np.where(entry_rows < n, self.next_hold[np.minimum(entry_rows, n - 1)] + 1, n)
        row = np.minimum(np.minimum(r_tp, r_sl), np.minimum(r_sig, n))
        safe = np.minimum(row, n - 1)
        reason = np.where(row >= n, 0, np.where(self.high[safe] >= tp, 1, np.where(self.low[safe] <= sl, 2, 3)))
        price = np.where(reason == 1, tp, np.where(reason == 2, sl, np.where(reason == 3, self.open[safe], np.nan)))
        return row, price, reason


REASONS = np.array([None, "TP", "SL", "Signal"], dtype=object)


def _search(pdf: pd.DataFrame) -> ExitSearch:
    """The exit search over one series' rows in time order."""
    high, low, open_ = (pdf[c].to_numpy("float64") for c in ("high", "low", "open"))
    return ExitSearch(high, low, open_, (pdf["signal"] != "buy").to_numpy())


def walk(pdf: pd.DataFrame, params: TradeParams = DEFAULT, search: ExitSearch | None = None) -> dict:
    """Runs the one-position-at-a-time evaluation over one series' frame rows.

    ``search`` over the same rows in time order saves building it again for other settings.
    """
    if search is None:
        pdf = pdf.sort_values("ts", kind="stable").reset_index(drop=True)
        search = _search(pdf)
    n = len(pdf)
    open_, close = search.open, pdf["close"].to_numpy("float64")
    is_buy = (pdf["signal"] == "buy").to_numpy()
    buy_idx = np.where(is_buy, np.arange(n), n)
    next_buy = np.minimum.accumulate(buy_idx[::-1])[::-1] if n else buy_idx
    cand = np.arange(n - 1) + 1 if n > 1 else np.array([], dtype=int)
    row, price, reason = search.exits(cand, params) if n > 1 else ([], [], [])
    positions = []
    cash = params.capital
    b = next_buy[0] if n else n
    while b <= n - 2:
        e = b + 1
        stake = min(params.amount, cash)
        size = stake * (1 - params.fee)
        entry = open_[e]
        qty = size / entry
        cash -= stake
        pos = {"entry": e, "entry_price": entry, "qty": qty, "stake": stake, "size": size, "cash_in": cash}
        x = int(row[b])
        if x >= n:
            positions.append(pos)
            break
        exit_price = float(price[b])
        net = qty * exit_price * (1 - params.fee)
        cash += net
        pos.update({"exit": x, "exit_price": exit_price, "reason": REASONS[reason[b]], "net": net, "cash_out": cash})
        positions.append(pos)
        b = next_buy[x]
    return {"frame": pdf, "positions": positions, "close": close}


def _positions_frame(res: dict, keys: Sequence[str]) -> pd.DataFrame:
    pdf = res["frame"]
    rows = []
    for p in res["positions"]:
        if "exit" not in p:
            continue
        rows.append({
            "entry_date": pdf["ts"].iloc[p["entry"]],
            "exit_date": pdf["ts"].iloc[p["exit"]],
            "entry_price": p["entry_price"],
            "exit_price": p["exit_price"],
            "qty": p["qty"],
            "exit_reason": p["reason"],
            "pnl": p["net"] - p["size"],
            "pnl_pct": (p["net"] / p["size"] - 1) * 100 if p["size"] else np.nan,
        })
    out = pd.DataFrame(rows, columns=["entry_date", "exit_date", "entry_price", "exit_price", "qty", "exit_reason",
                                      "pnl", "pnl_pct"])
    for k in keys:
        out.insert(len(out.columns) - 8, k, pdf[k].iloc[0] if len(pdf) else None)
    return out


def _ledger_frame(res: dict, params: TradeParams, keys: Sequence[str]) -> pd.DataFrame:
    pdf = res["frame"]
    rows = []
    for p in res["positions"]:
        rows.append({"date": pdf["ts"].iloc[p["entry"]], "action": "BUY", "price": p["entry_price"], "qty": p["qty"],
                     "value": p["stake"], "fee": p["stake"] * params.fee, "capital": p["cash_in"], "reason": None})
        if "exit" in p:
            value = p["qty"] * p["exit_price"]
            rows.append({"date": pdf["ts"].iloc[p["exit"]], "action": "SELL", "price": p["exit_price"],
                         "qty": p["qty"], "value": value, "fee": value * params.fee, "capital": p["cash_out"],
                         "reason": p["reason"]})
    out = pd.DataFrame(rows, columns=["date", "action", "price", "qty", "value", "fee", "capital", "reason"])
    for i, k in enumerate(keys):
        out.insert(i, k, pdf[k].iloc[0] if len(pdf) else None)
    return out


def _equity_frame(res: dict, params: TradeParams, keys: Sequence[str]) -> pd.DataFrame:
    pdf = res["frame"]
    close = res["close"]
    n = len(pdf)
    equity = np.full(n, params.capital)
    cash = params.capital
    cursor = 1
    for p in res["positions"]:
        e = p["entry"]
        equity[cursor:e] = cash
        end = p.get("exit", n)
        equity[e:end] = p["cash_in"] + p["qty"] * close[e:end]
        if "exit" in p:
            cash = p["cash_out"]
            cursor = end
        else:
            cursor = n
    if cursor < n:
        equity[cursor:] = cash
    if n:
        equity[0] = params.capital
    out = pd.DataFrame({"date": pdf["ts"], "equity": equity})
    for i, k in enumerate(keys):
        out.insert(i, k, pdf[k].iloc[0] if n else None)
    return out


def _apply(frame: DataFrame, keys: Sequence[str], schema: T.StructType, params: TradeParams, build) -> DataFrame:
    cols = [*keys, "ts", "open", "high", "low", "close", "signal"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return build(walk(pdf, params)).reindex(columns=[f.name for f in schema.fields])

    return frame.select(*cols).groupBy(*keys).applyInPandas(run, schema=schema)


def _key_fields(frame: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [frame.schema[k] for k in keys]


def trade_positions(frame: DataFrame, params: TradeParams = DEFAULT, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Closed positions of the evaluation; an open position at the end gives no row."""
    schema = T.StructType(_key_fields(frame, keys) + [
        T.StructField("entry_date", T.TimestampType()), T.StructField("exit_date", T.TimestampType()),
        T.StructField("entry_price", T.DoubleType()), T.StructField("exit_price", T.DoubleType()),
        T.StructField("qty", T.DoubleType()), T.StructField("exit_reason", T.StringType()),
        T.StructField("pnl", T.DoubleType()), T.StructField("pnl_pct", T.DoubleType()),
    ])
    return _apply(frame, keys, schema, params, lambda res: _positions_frame(res, keys))


def trade_ledger(frame: DataFrame, params: TradeParams = DEFAULT, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """BUY and SELL fills with value, fee and cash after each fill."""
    schema = T.StructType(_key_fields(frame, keys) + [
        T.StructField("date", T.TimestampType()), T.StructField("action", T.StringType()),
        T.StructField("price", T.DoubleType()), T.StructField("qty", T.DoubleType()),
        T.StructField("value", T.DoubleType()), T.StructField("fee", T.DoubleType()),
        T.StructField("capital", T.DoubleType()), T.StructField("reason", T.StringType()),
    ])
    return _apply(frame, keys, schema, params, lambda res: _ledger_frame(res, params, keys))


def equity_curve(frame: DataFrame, params: TradeParams = DEFAULT, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Cash plus the open position marked at close, on every frame row."""
    schema = T.StructType(_key_fields(frame, keys) + [
        T.StructField("date", T.TimestampType()), T.StructField("equity", T.DoubleType()),
    ])
    return _apply(frame, keys, schema, params, lambda res: _equity_frame(res, params, keys))


def barrier_exits(frame: DataFrame, params: TradeParams = DEFAULT, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """For every entry candidate, its first exit by take-profit, stop-loss or a hold signal."""
    schema = T.StructType(_key_fields(frame, keys) + [
        T.StructField("signal_ts", T.TimestampType()), T.StructField("entry_ts", T.TimestampType()),
        T.StructField("entry_price", T.DoubleType()), T.StructField("exit_ts", T.TimestampType()),
        T.StructField("exit_price", T.DoubleType()), T.StructField("exit_reason", T.StringType()),
    ])
    names = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="stable").reset_index(drop=True)
        n = len(pdf)
        is_buy = (pdf["signal"] == "buy").to_numpy()
        sig = np.where(is_buy[:-1])[0] if n > 1 else np.array([], dtype=int)
        if len(sig) == 0:
            return pd.DataFrame(columns=names)
        search = _search(pdf)
        o = search.open
        row, price, reason = search.exits(sig + 1, params)
        ts = pdf["ts"]
        has = row < n
        exit_ts = pd.Series([ts.iloc[r] if h else pd.NaT for r, h in zip(row, has)], dtype=ts.dtype)
        out = pd.DataFrame({
            "signal_ts": ts.iloc[sig].reset_index(drop=True),
            "entry_ts": ts.iloc[sig + 1].reset_index(drop=True),
            "entry_price": o[sig + 1],
            "exit_ts": exit_ts,
            "exit_price": np.where(has, price, np.nan),
            "exit_reason": REASONS[reason],
        })
        for i, k in enumerate(keys):
            out.insert(i, k, pdf[k].iloc[0])
        return out[names]

    cols = [*keys, "ts", "open", "high", "low", "close", "signal"]
    return frame.select(*cols).groupBy(*keys).applyInPandas(run, schema=schema)


STOPS = (0.0025, 0.005, 0.01, 0.02)
TARGETS = (0.006, 0.012, 0.024, 0.048)


def stop_target_search(frame: DataFrame, stops: Sequence[float] = STOPS, targets: Sequence[float] = TARGETS,
                       test_fraction: float = 0.2, params: TradeParams = DEFAULT,
                       keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """How every pair of stop-loss and take-profit levels does on each series' earlier and later signals.

    The last ``test_fraction`` of a series' rows, rounded up, are the later part.
    Each part starts flat and with the whole capital. ``rank`` 1 has the greatest
    profit in the earlier part; profits equal at 9 decimals rank by the smaller
    levels. One pass over a series serves all pairs.
    """
    schema = T.StructType(_key_fields(frame, keys) + [
        T.StructField("sl", T.DoubleType()), T.StructField("tp", T.DoubleType()),
        T.StructField("train_trades", T.LongType()), T.StructField("train_profit_pct", T.DoubleType()),
        T.StructField("test_trades", T.LongType()), T.StructField("test_profit_pct", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ])

    def outcome(pdf: pd.DataFrame, search: ExitSearch, levels: TradeParams) -> tuple[int, float]:
        positions = walk(pdf, levels, search)["positions"]
        worth = levels.capital
        if positions:
            last = positions[-1]
            worth = last["cash_out"] if "exit" in last else last["cash_in"] + last["qty"] * pdf["close"].iloc[-1]
        return sum("exit" in p for p in positions), 100.0 * (worth / levels.capital - 1.0)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="stable")
        cut = len(pdf) - math.ceil(round(test_fraction * len(pdf), 9))
        parts = [p.reset_index(drop=True) for p in (pdf.iloc[:cut], pdf.iloc[cut:])]
        parts = [(p, _search(p)) for p in parts]
        rows = []
        for sl, tp in product(sorted(stops), sorted(targets)):
            levels = replace(params, stop_loss=sl, take_profit=tp)
            rows.append((sl, tp, *(x for part in parts for x in outcome(*part, levels))))
        out = pd.DataFrame(rows, columns=[f.name for f in schema.fields[len(keys):-1]])
        order = np.lexsort((out["tp"], out["sl"], -out["train_profit_pct"].round(9)))
        out["rank"] = np.argsort(order) + 1
        for i, k in enumerate(keys):
            out.insert(i, k, pdf[k].iloc[0])
        return out

    cols = [*keys, "ts", "open", "high", "low", "close", "signal"]
    return frame.select(*cols).groupBy(*keys).applyInPandas(run, schema=schema)


def strategy_returns(frame: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Next frame row's return and the return earned by following ``pred``."""
    nxt = F.lead("close", 1).over(series_window(keys))
    returns = F.try_divide(nxt, F.col("close")) - 1
    return frame.withColumn("returns", returns).withColumn("strategy", F.col("returns") * F.col("pred"))


def write_positions(positions: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Adds closed positions to the folder of their symbol (CSV with a header, or parquet).

    Positions that are stored already are not written again; a symbol without positions gets no folder.
    """
    options = {"header": "true"} if fmt == "csv" else {}
    if is_folder(positions.sparkSession, path):
        stored = positions.sparkSession.read.format(fmt).options(**options).schema(positions.schema).load(path)
        key = ["symbol", "timeframe", "entry_date"]
        positions = positions.join(stored.select(*key), key, "left_anti").select(*positions.columns)
    positions.write.mode("append").partitionBy("symbol").format(fmt).options(**options).save(path)
