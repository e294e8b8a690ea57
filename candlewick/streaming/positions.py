"""Live long positions from streamed signals, with state that survives restarts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlewick import SERIES_KEYS

STATE = T.StructType([
    T.StructField("open", T.BooleanType()),
    T.StructField("entry_us", T.LongType()),
    T.StructField("entry_price", T.DoubleType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("stop", T.DoubleType()),
    T.StructField("target", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("last_us", T.LongType()),
])

POSITION_FIELDS = [
    T.StructField("entry_date", T.TimestampType()),
    T.StructField("exit_date", T.TimestampType()),
    T.StructField("entry_price", T.DoubleType()),
    T.StructField("exit_price", T.DoubleType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("exit_reason", T.StringType()),
    T.StructField("pnl", T.DoubleType()),
    T.StructField("pnl_pct", T.DoubleType()),
    T.StructField("entry_confidence", T.DoubleType()),
    T.StructField("exit_confidence", T.DoubleType()),
]


def position_step(state: dict, ts_us: int, close: float, proba: float, signal: str, confidence: float = 0.6,
                  amount: float = 10.0, fee: float = 0.002, stop_loss: float = 0.005,
                  take_profit: float = 0.012) -> dict | None:
    """Advances one series by one bar; returns a closed position or None.

    Flat: enter at the close on a buy with probability >= ``confidence``. Long:
    exit at the close on take-profit, else stop-loss, else a hold whose
    opposite probability reaches ``confidence``. A bar that exits cannot enter.
    """
    if state["open"]:
        reason = None
        if close >= state["target"]:
            reason = "TP"
        elif close <= state["stop"]:
            reason = "SL"
        elif signal == "hold" and proba is not None and 1 - proba >= confidence:
            reason = "Signal"
        if reason is None:
            return None
        size = amount * (1 - fee)
        net = state["qty"] * close * (1 - fee)
        closed = {
            "entry_us": state["entry_us"], "exit_us": ts_us, "entry_price": state["entry_price"],
            "exit_price": close, "qty": state["qty"], "exit_reason": reason, "pnl": net - size,
            "pnl_pct": (net / size - 1) * 100, "entry_confidence": state["confidence"],
            "exit_confidence": proba if reason == "Signal" else 0.0,
        }
        state.update({"open": False, "entry_us": None, "entry_price": None, "qty": None, "stop": None,
                      "target": None, "confidence": None})
        return closed
    if signal == "buy" and proba is not None and proba >= confidence:
        size = amount * (1 - fee)
        state.update({"open": True, "entry_us": ts_us, "entry_price": close, "qty": size / close,
                      "stop": close * (1 - stop_loss), "target": close * (1 + take_profit), "confidence": proba})
    return None


def live_positions(frame: DataFrame, keys: Sequence[str] = SERIES_KEYS, confidence: float = 0.6) -> DataFrame:
    """Closed positions from a stream of (keys, ts, close, pred_proba, signal) rows.

    Rows of a series must arrive in time order across micro-batches; within a
    micro-batch they are sorted, and rows at or before the last processed bar
    are ignored, so a replayed batch changes nothing. The open position lives
    in the checkpointed state store.
    """
    key_fields = [frame.schema[k] for k in keys]
    out_schema = T.StructType(key_fields + POSITION_FIELDS)
    names = [f.name for f in out_schema.fields]

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        st = dict(zip(STATE.names, state.get)) if state.exists else {
            "open": False, "entry_us": None, "entry_price": None, "qty": None, "stop": None, "target": None,
            "confidence": None, "last_us": None,
        }
        pdf = pd.concat(list(batches), ignore_index=True).sort_values("ts", kind="stable")
        ts_us = pdf["ts"].astype("datetime64[us]").astype("int64").to_numpy()
        rows = []
        for t, c, p, s in zip(ts_us, pdf["close"].to_numpy(), pdf["pred_proba"].to_numpy(), pdf["signal"]):
            if st["last_us"] is not None and t <= st["last_us"]:
                continue
            closed = position_step(st, int(t), float(c), None if pd.isna(p) else float(p), s, confidence)
            st["last_us"] = int(t)
            if closed:
                rows.append(closed)
        state.update(tuple(st[n] for n in STATE.names))
        out = pd.DataFrame(rows, columns=["entry_us", "exit_us", "entry_price", "exit_price", "qty", "exit_reason",
                                          "pnl", "pnl_pct", "entry_confidence", "exit_confidence"])
        out["entry_date"] = pd.to_datetime(out["entry_us"], unit="us")
        out["exit_date"] = pd.to_datetime(out["exit_us"], unit="us")
        for i, k in enumerate(keys):
            out[k] = key[i]
        yield out[names]

    return frame.select(*keys, "ts", "close", "pred_proba", "signal").groupBy(*keys).applyInPandasWithState(
        run, out_schema, STATE, "append", GroupStateTimeout.NoTimeout
    )
