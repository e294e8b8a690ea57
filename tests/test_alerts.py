"""Alert rows announce each entry, whether or not its position has been closed."""

from datetime import datetime, timedelta

from candlewick.streaming.alerts import entry_alerts, open_entries

START = datetime(2024, 1, 1)


def _hour(n):
    return START + timedelta(hours=n)


def test_open_positions_are_announced_once(spark):
    rows = [("A/USD", 0, 0.7, "buy"), ("A/USD", 2, 0.9, "buy"), ("A/USD", 3, 0.55, "buy"), ("A/USD", 4, 0.65, "buy"),
            ("A/USD", 5, 0.8, "buy"), ("B/USD", 1, 0.6, "buy"), ("C/USD", 0, 0.7, "buy"), ("C/USD", 1, 0.2, "hold")]
    frame = spark.createDataFrame([(s, "1h", _hour(h), 100.0 + h, p, signal) for s, h, p, signal in rows],
                                  "symbol string, timeframe string, ts timestamp, close double, pred_proba double, signal string")
    closed = spark.createDataFrame([("A/USD", "1h", _hour(2)), ("C/USD", "1h", _hour(1))],
                                   "symbol string, timeframe string, exit_date timestamp")
    entries = open_entries(frame, closed)
    got = {r.symbol: (r.entry_date, r.entry_price, r.entry_confidence) for r in entries.collect()}
    assert got == {"A/USD": (_hour(4), 104.0, 0.65), "B/USD": (_hour(1), 101.0, 0.6)}
    assert {r.ts for r in entry_alerts(entries).collect()} == {_hour(4), _hour(1)}
