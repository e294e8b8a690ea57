"""What live trading could fund, and how it compares with the backtest."""

from datetime import date, datetime

from candlewick.operators.reports import backtest_gap, funding_coverage

T = [datetime(2024, 1, 1, h) for h in range(8)]


def test_entries_share_the_newest_balance_of_their_moment(spark):
    entries = spark.createDataFrame([("A/USD", T[2]), ("A/USD", T[2]), ("B/USD", T[2]), ("A/USD", T[4]), ("A/USD", T[6]), ("N/A", T[2])],
                                    "symbol string, moment timestamp")
    balances = spark.createDataFrame(
        [(1, 7, "USD", T[1], 500.0), (3, 7, "USD", T[2], 25.0), (2, 7, "USD", T[2], 90.0), (4, 7, "USD", T[3], float("nan")),
         (5, 7, "EUR", T[4], 90.0)], "snapshot_id long, account_id long, asset string, ts timestamp, free double")
    markets = spark.createDataFrame([("A/USD", "USD"), ("B/USD", "USD")], "symbol string, quote_asset string")
    links = spark.createDataFrame(
        [(7, "A/USD", T[0], None), (7, "A/USD", T[1], T[3]), (7, "B/USD", T[2], T[3]), (8, "A/USD", T[3], T[6]), (7, "N/A", T[0], None)],
        "account_id long, symbol string, enabled_at timestamp, disabled_at timestamp")
    got = {tuple(r) for r in funding_coverage(entries, balances, markets, links).collect()}
    assert got == {(7, "USD", date(2024, 1, 1), 5, 2), (8, "USD", date(2024, 1, 1), 1, 0)}


def test_gap_counts_shared_bars_and_closed_positions(spark):
    votes = "symbol string, timeframe string, bar_time timestamp, signal string"
    backtest = spark.createDataFrame([("A", "1h", T[0], "buy"), ("A", "1h", T[1], "hold"), ("A", "1h", T[2], "buy"), ("B", "1h", T[0], "buy")], votes)
    live = spark.createDataFrame([("A", "1h", T[0], "hold"), ("A", "1h", T[1], "hold")], votes)
    closed = "symbol string, timeframe string, pnl double"
    got = backtest_gap(backtest, live, spark.createDataFrame([("A", "1h", 2.0), ("A", "1h", -0.5)], closed),
                       spark.createDataFrame([("A", "1h", 1.0)], closed)).orderBy("symbol").collect()
    assert [tuple(r) for r in got] == [("A", "1h", 2, 1, 2, 1, 1.5, 1, 1, 1.0, -0.5), ("B", "1h", 0, 0, 0, 0, 0.0, 0, 0, 0.0, 0.0)]
