"""Accounts enter only what their balance can fund, also across a restart."""

import random
from datetime import timedelta

from candlewick.streaming.accounts import account_events, account_feed, entries_with_exits
from tests.builders import T0

FRAME = "symbol string, timeframe string, ts timestamp, close double, pred_proba double, signal string"
BALANCES = "snapshot_id long, account_id long, asset string, ts timestamp, free double"
LINKS = "account_id long, symbol string, enabled_at timestamp, disabled_at timestamp"
HOUR = timedelta(hours=1)


def by_hand(frame, balances, links, quote):
    out = []
    for account, symbol in sorted({(a, s) for a, s, *_ in links if s in quote}):
        position = None
        for _, tf, ts, close, p, signal in sorted((r for r in frame if r[0] == symbol), key=lambda r: r[2]):
            moment = ts + HOUR
            if position:
                reason = "TP" if close >= position[6] * 1.012 else "SL" if close <= position[6] * 0.995 else (
                    "Signal" if signal == "hold" and 1 - p >= 0.6 else None)
                if reason:
                    net = 9.98 / position[6] * close * 0.998
                    out.append((*position, ts, close, reason, round(net - 9.98, 9)))
                    position = None
            elif signal == "buy" and p >= 0.6 and any(a == account and s == symbol and since <= moment and (until is None or until > moment)
                                                      for a, s, since, until in links):
                known = [(t, i, free) for i, a, asset, t, free in balances if a == account and asset == quote[symbol] and t <= moment]
                free = max(known)[2] if known else None
                row = (account, symbol, tf, ts, free is not None and free >= 10, free, close)
                position = row if row[4] else None
                out += [] if row[4] else [(*row, None, None, None, None)]
        out += [(*position, None, None, None, None)] if position else []
    return sorted(map(repr, out))


def test_entries_are_refused_without_funds(spark, tmp_path):
    rng = random.Random(6)
    frame = []
    for symbol in ("A/USD", "B/EUR", "C/GBP"):
        price = 100.0
        for i in range(200):
            price *= 1 + rng.gauss(0, 0.004)
            p = rng.random()
            frame.append((symbol, "1h", T0 + i * HOUR, price, p, "buy" if p > 0.5 else "hold"))
    balances = [(i, rng.choice([1, 2]), rng.choice(["USD", "EUR"]), T0 + HOUR * rng.randint(10, 200), rng.choice([0.0, 9.99, 10.0, 50.0]))
                for i in range(80)]
    links = [(1, "A/USD", T0, None), (1, "B/EUR", T0 + 20 * HOUR, T0 + 90 * HOUR), (1, "B/EUR", T0 + 80 * HOUR, T0 + 120 * HOUR),
             (2, "A/USD", T0 + 50 * HOUR, None), (2, "X/USD", T0, None), (3, "A/USD", T0, None)]
    quote = {"A/USD": "USD", "B/EUR": "EUR", "C/GBP": "GBP"}
    feed = account_feed(spark.createDataFrame(frame, FRAME), spark.createDataFrame(balances, BALANCES),
                        spark.createDataFrame(links, LINKS), spark.createDataFrame(list(quote.items()), "symbol string, quote_asset string")).persist()
    source, out = str(tmp_path / "feed"), str(tmp_path / "events")
    cut = int((T0 + 77 * HOUR).timestamp() * 1_000_000)
    for part in (f"at <= {cut}", f"at > {cut}"):  # the query stops in between
        feed.where(part).coalesce(1).write.mode("append").parquet(source)
        events = account_events(spark.readStream.schema(feed.schema).parquet(source))
        events.writeStream.format("parquet").option("path", out).option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(
            availableNow=True).start().awaitTermination()
    got = entries_with_exits(spark.read.parquet(out)).collect()
    want = by_hand(frame, balances, links, quote)
    assert sorted(repr((*r[:-1], None if r.pnl is None else round(r.pnl, 9))) for r in got) == want
    assert {r.entered for r in got} == {True, False}
