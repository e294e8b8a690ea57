"""Levelled alert rows for live trading events, for delivery by another system."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick import SERIES_KEYS

ALERT_COLUMNS = ["level", "event", "symbol", "timeframe", "ts", "message", "details"]


def _details(**cols) -> F.Column:
    return F.create_map(*[x for k, v in cols.items() for x in (F.lit(k), F.col(v).cast("string"))])


def open_entries(frame: DataFrame, positions: DataFrame, keys: Sequence[str] = SERIES_KEYS, confidence: float = 0.6,
                 amount: float = 10.0, fee: float = 0.002) -> DataFrame:
    """The entry of each series' position that is still open: its first confident buy after its last exit."""
    last = positions.groupBy(*keys).agg(F.max("exit_date").alias("last_exit"))
    buys = frame.where((F.col("signal") == "buy") & (F.col("pred_proba") >= confidence))
    free = buys.join(last, list(keys), "left").where("last_exit is null or ts > last_exit")
    return free.groupBy(*keys).agg(
        F.min("ts").alias("entry_date"), F.min_by("close", "ts").alias("entry_price"),
        (F.lit(amount * (1 - fee)) / F.min_by("close", "ts")).alias("qty"), F.min_by("pred_proba", "ts").alias("entry_confidence"))


def entry_alerts(entries: DataFrame) -> DataFrame:
    """One INFO row per entry."""
    return entries.select(
        F.lit("INFO").alias("level"), F.lit("entry").alias("event"), "symbol", "timeframe",
        F.col("entry_date").alias("ts"),
        F.format_string("BUY %s %s at %.6f (confidence %.2f)", "symbol", "timeframe", "entry_price",
                        "entry_confidence").alias("message"),
        _details(price="entry_price", qty="qty", confidence="entry_confidence").alias("details"),
    )


def position_alerts(positions: DataFrame) -> DataFrame:
    """One INFO row per entry and one per exit of closed positions."""
    exits = positions.select(
        F.lit("INFO").alias("level"), F.lit("exit").alias("event"), "symbol", "timeframe",
        F.col("exit_date").alias("ts"),
        F.format_string("SELL %s %s at %.6f (%s, pnl %.6f, %.4f%%)", "symbol", "timeframe", "exit_price",
                        "exit_reason", "pnl", "pnl_pct").alias("message"),
        _details(price="exit_price", reason="exit_reason", pnl="pnl", pnl_pct="pnl_pct").alias("details"),
    )
    return entry_alerts(positions).unionByName(exits)


def summary_alerts(summaries: DataFrame) -> DataFrame:
    """One INFO row per periodic trade summary."""
    return summaries.select(
        F.lit("INFO").alias("level"), F.lit("summary").alias("event"), "symbol", "timeframe",
        F.col("exit_date").alias("ts"),
        F.format_string("%s %s: %d exits, win rate %.2f%%, total pnl %.6f", "symbol", "timeframe", "exits",
                        "win_rate", "total_pnl").alias("message"),
        _details(exits="exits", wins="wins", losses="losses", win_rate="win_rate", total_pnl="total_pnl").alias(
            "details"),
    )


def prediction_alerts(frame: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One DEBUG row per scored bar."""
    return frame.select(
        F.lit("DEBUG").alias("level"), F.lit("prediction").alias("event"), *keys, "ts",
        F.format_string("%s %s %s p=%.4f", "symbol", "timeframe", "signal", "pred_proba").alias("message"),
        _details(signal="signal", pred_proba="pred_proba", close="close").alias("details"),
    )


def alerts(positions: DataFrame, summaries: DataFrame, frame: DataFrame | None = None,
           debug: bool = True) -> DataFrame:
    """All alert rows. With the scored bars in ``frame``, entries of positions that are
    still open are announced too, and each prediction as a DEBUG row when ``debug``."""
    out = position_alerts(positions).unionByName(summary_alerts(summaries))
    if frame is not None:
        out = out.unionByName(entry_alerts(open_entries(frame, positions)))
        if debug:
            out = out.unionByName(prediction_alerts(frame))
    return out.select(*ALERT_COLUMNS)
