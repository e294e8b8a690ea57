"""Stored rows survive failed reads, and repeated runs continue in the same folder."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from candlewick.operators.bars import timeframe_seconds
from candlewick.operators.trades import TradeParams, trade_positions
from candlewick.sources.klines import ingest_bars
from candlewick.sources.tables import KLINES, is_folder, read_if_stored

T0 = datetime(2024, 1, 1)


def _klines(spark, hours, close=10.0):
    rows = [("P/USD", "1h", 1704067200000 + h * 3_600_000, 10.0, 11.0, 9.0, close, 1.0, 1, T0 + timedelta(hours=h + 1)) for h in hours]
    return spark.createDataFrame(rows, KLINES)


def _ingest(spark, root, klines, run):
    return ingest_bars(spark, klines, f"{root}/bars", f"{root}/quarantine", f"{root}/staging{run}")


def test_ingest_resumes_and_repeats_nothing(spark, tmp_path):
    _ingest(spark, tmp_path, _klines(spark, range(20)), 1)
    bad = _klines(spark, [30], close=-1.0)
    for run in (2, 3):
        assert _ingest(spark, tmp_path, _klines(spark, [20]).union(bad), run).count() == 21
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 1


def test_damaged_table_stops_the_ingest(spark, tmp_path):
    _ingest(spark, tmp_path, _klines(spark, range(20)), 1)
    part = next(Path(tmp_path, "bars").rglob("part-*.parquet"))
    part.write_bytes(b"damaged for the test")
    part.with_name(f".{part.name}.crc").write_bytes(b"")
    with pytest.raises(Exception):
        _ingest(spark, tmp_path, _klines(spark, [20]), 2).count()
    assert part.read_bytes() == b"damaged for the test"


def test_absent_tables_and_folders(spark, tmp_path):
    assert read_if_stored(spark, f"{tmp_path}/none") is None
    assert is_folder(spark, f"file://{tmp_path}") and not is_folder(spark, f"file://{tmp_path}/none")


def test_trade_settings_change_the_profit(spark):
    rows = [("P/USD", "1h", T0 + timedelta(hours=h), 10.0 + h, 11.0 + h, 9.5 + h, 10.5 + h, "buy" if h % 3 == 0 else "hold") for h in range(12)]
    frame = spark.createDataFrame(rows, "symbol string, timeframe string, ts timestamp, open double, high double, low double, close double, signal string")
    usual, free = (sum(r.pnl for r in trade_positions(frame, p).collect()) for p in (TradeParams(), TradeParams(fee=0.0)))
    assert free > usual


def test_any_bar_length_is_understood(spark):
    rows = spark.createDataFrame([("2h",), ("15m",), ("1w",), ("x",), (None,)], "t string")
    assert [r[0] for r in rows.select(timeframe_seconds(rows.t)).collect()] == [7200, 900, 604800, None, None]
