"""Live trading of many accounts: an entry is made only if the account's balance can fund it.

Balances and signal bars of an account's symbol meet in one keyed stateful
operator, in the order of their time. The open position and the last known
balance live in the checkpointed state store.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlewick.operators.bars import timeframe_seconds
from candlewick.streaming.positions import STATE, position_step

KEYS = ("account_id", "symbol", "timeframe")
FLAT = dict.fromkeys(STATE.names) | {"open": False}
ACCOUNT_STATE = T.StructType([*STATE.fields, T.StructField("balance", T.DoubleType())])
EVENTS = T.StructType([
    *(T.StructField(k, t) for k, t in zip(KEYS, (T.LongType(), T.StringType(), T.StringType()))),
    T.StructField("event", T.StringType()), T.StructField("entry_us", T.LongType()), T.StructField("balance", T.DoubleType()),
    T.StructField("price", T.DoubleType()), T.StructField("exit_us", T.LongType()), T.StructField("exit_reason", T.StringType()),
    T.StructField("pnl", T.DoubleType()),
])


def account_feed(frame: DataFrame, balances: DataFrame, links: DataFrame, markets: DataFrame) -> DataFrame:
    """What each account learns about each of its symbols: signal bars as they close, and balances in the quote currency.

    ``at`` is the time in microseconds; of equal ones balances come before bars, in the order of ``snapshot_id``.
    ``enabled`` tells whether the account trades the symbol as the bar closes. Symbols without a market are left out.
    """
    period = F.struct(F.unix_micros("enabled_at").alias("since"), F.unix_micros("disabled_at").alias("until"))
    traded = links.groupBy("account_id", "symbol").agg(F.collect_list(period).alias("periods"))
    traded = traded.join(markets.select("symbol", "quote_asset"), "symbol")
    closes = F.unix_micros("ts") + 1_000_000 * timeframe_seconds(F.col("timeframe")).cast("long")
    bars = frame.withColumn("at", closes).join(traded, "symbol").withColumn("enabled", F.exists(
        "periods", lambda p: (p["since"] <= F.col("at")) & (p["until"].isNull() | (p["until"] > F.col("at")))))
    bars = bars.select(*KEYS, "at", F.unix_micros("ts").alias("ts_us"), "close", "pred_proba", "signal", "enabled")
    series = frame.select("symbol", "timeframe").distinct().join(traded.select("account_id", "symbol", F.col("quote_asset").alias("asset")), "symbol")
    funds = balances.select("account_id", "asset", F.unix_micros("ts").alias("at"), "snapshot_id", "free")
    return bars.unionByName(funds.join(series, ["account_id", "asset"]).drop("asset"), allowMissingColumns=True)


def account_events(feed: DataFrame, confidence: float = 0.6, amount: float = 10.0) -> DataFrame:
    """Entries, refused entries and exits from a stream of ``account_feed`` rows, which arrive in the order of ``at``.

    A series is traded by the rules of live positions, but a flat account enters
    only while it trades the symbol, and only if its latest balance is finite
    and covers ``amount``; otherwise the entry is refused and it stays flat.
    """
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        st = dict(zip(ACCOUNT_STATE.names, state.get)) if state.exists else {**FLAT, "balance": None}
        rows = []
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(["at", "snapshot_id"], na_position="last", kind="stable")
        for row in pdf.itertuples(index=False):
            if not pd.isna(row.snapshot_id):
                st["balance"] = row.free
                continue
            if st["last_us"] is not None and row.at <= st["last_us"]:
                continue  # a replayed bar
            st["last_us"] = int(row.at)
            if not st["open"] and not row.enabled:
                continue
            was_open, proba = st["open"], None if pd.isna(row.pred_proba) else float(row.pred_proba)
            closed = position_step(st, int(row.ts_us), float(row.close), proba, row.signal, confidence, amount)
            if closed:
                rows.append((*key, "exit", closed["entry_us"], None, closed["exit_price"], closed["exit_us"], closed["exit_reason"], closed["pnl"]))
            elif st["open"] and not was_open:
                funded = st["balance"] is not None and math.isfinite(st["balance"]) and st["balance"] >= amount
                rows.append((*key, "entry" if funded else "refused", int(row.ts_us), st["balance"], float(row.close), None, None, None))
                if not funded:
                    st.update({**FLAT, "last_us": st["last_us"]})
        state.update(tuple(st[n] for n in ACCOUNT_STATE.names))
        out = pd.DataFrame(rows, columns=EVENTS.names)
        yield out.astype({"exit_us": "Int64", "entry_us": "Int64"})

    return feed.groupBy(*KEYS).applyInPandasWithState(run, EVENTS, ACCOUNT_STATE, "append", GroupStateTimeout.NoTimeout)


def entries_with_exits(events: DataFrame) -> DataFrame:
    """One row for each entry, made or refused, with its exit if it has one by now."""
    key = [*KEYS, "entry_us"]
    exits = events.where("event = 'exit'").select(
        *key, F.timestamp_micros("exit_us").alias("exit_date"), F.col("price").alias("exit_price"), "exit_reason", "pnl")
    entries = events.where("event <> 'exit'").select(
        *key, (F.col("event") == "entry").alias("entered"), "balance", F.col("price").alias("entry_price"))
    return entries.join(exits, key, "left").select(
        *KEYS, F.timestamp_micros("entry_us").alias("entry_date"), "entered", "balance", "entry_price",
        "exit_date", "exit_price", "exit_reason", "pnl")
