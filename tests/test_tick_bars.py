"""Bars from trade prints."""

from datetime import datetime

from candlewick.operators.bars import tick_bars


def test_replayed_prints_count_once_and_are_held_once(spark, capsys):
    at = datetime(2024, 1, 1, 10, 5)
    rows = [("A", 1, 7, at, 10.0, 2.0)] * 3 + [("A", 2, 7, at, 12.0, 1.0), ("A", 1, 8, at.replace(minute=1), 11.0, 4.0)]
    bars = tick_bars(spark.createDataFrame(rows, "symbol string, venue_id int, trade_id long, ts timestamp, price double, qty double"))
    got = bars.select("open", "high", "low", "close", "volume", "trades").collect()
    assert list(map(tuple, got)) == [(11.0, 12.0, 10.0, 12.0, 7.0, 3)]
    bars.explain()
    plan = capsys.readouterr().out
    # One sort serves the whole task; hash tables of all prints would be held beside it.
    assert "HashAggregate" not in plan and plan.count(" Sort [") == 1
