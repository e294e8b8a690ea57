"""Ingest, run history and approximate quantiles."""

import math
import os
from datetime import datetime

import numpy as np
from candlewick.sources import run_history as rh
from candlewick.sources.klines import ingest_bars
from candlewick.sources.tables import KLINES, RUN_LOG, read_table

OPEN = int(datetime(2024, 1, 1).timestamp() * 1000)


def _klines(spark, rows):
    return spark.createDataFrame(rows, KLINES)


def test_ingest_keeps_latest_valid_snapshot_and_reruns_cleanly(spark, tmp_path):
    t1, t2, t3 = (datetime(2024, 1, 1, 1, m) for m in (1, 2, 3))
    first = [
        ("K/USD", "1h", OPEN, 10.0, 11.0, 9.0, 10.5, 5.0, 1, t1),
        ("K/USD", "1h", OPEN, 10.0, 12.0, 9.0, 11.0, 7.0, 1, t2),  # final snapshot
        ("K/USD", "1h", OPEN, 10.0, 12.0, 9.0, 11.0, 7.0, 1, t2),  # retried fetch
        ("K/USD", "1h", OPEN + 3_600_000, 11.0, float("nan"), 10.0, 10.5, 1.0, 1, t1),  # broken high
        ("K/USD", "1h", OPEN + 7_200_000, 11.0, 11.5, 10.0, 10.5, -3.0, 1, t1),  # negative volume
    ]
    table, quarantine = str(tmp_path / "bars"), str(tmp_path / "q")
    out = ingest_bars(spark, _klines(spark, first), table, quarantine, str(tmp_path / "s1")).orderBy("ts").collect()
    assert [(r.close, r.volume) for r in out] == [(11.0, 7.0), (10.5, None)]
    assert spark.read.parquet(quarantine).collect()[0].reason == "bad_price"
    again = ingest_bars(spark, _klines(spark, first), table, quarantine, str(tmp_path / "s2")).orderBy("ts").collect()
    assert again == out
    later = [("K/USD", "1h", OPEN, 10.0, 12.5, 9.0, 12.0, 9.0, 1, t3)]
    merged = ingest_bars(spark, _klines(spark, later), table, quarantine, str(tmp_path / "s3")).orderBy("ts").collect()
    assert [(r.close, r.volume) for r in merged] == [(12.0, 9.0), (10.5, None)]
    other_day = [("K/USD", "1h", OPEN + 86_400_000, 10.0, 10.0, 10.0, 10.0, 1.0, 1, t3)]
    grown = ingest_bars(spark, _klines(spark, other_day), table, quarantine, str(tmp_path / "s4"))
    assert grown.count() == 3


def test_run_history_appends_once_and_reads_old_rows(spark, tmp_path):
    path = str(tmp_path / "history")
    base = {f.name: None for f in RUN_LOG.fields}
    old = dict(base, run_id=1, pair="A/USD", timeframe="1h", timestamp="20240305_142210", profit_pct=1.0,
               settings='{"note": "ok"}')
    new = dict(base, run_id=2, pair="A/USD", timeframe="1h", timestamp="2024-03-06T10:00:00Z", profit_pct=2.0,
               market_condition="UPTREND", profit_factor=float("inf"), settings="{}")
    old_cols = [c for c in RUN_LOG.names if c not in ("market_condition", "hodl_return", "outperformance")]
    older = spark.createDataFrame([old], RUN_LOG).select(*old_cols)
    rh.append_runs(spark, path, older.unionByName(older))
    both = spark.createDataFrame([old, new], RUN_LOG)
    rh.append_runs(spark, path, both)
    rh.append_runs(spark, path, both)
    hist = {r.run_id: r for r in rh.read_history(spark, path).collect()}
    assert set(hist) == {1, 2}
    assert hist[1].run_time == datetime(2024, 3, 5, 14, 22, 10) and hist[1].market_condition is None
    assert hist[2].run_time == datetime(2024, 3, 6, 10, 0, 0) and hist[2].profit_factor == math.inf


def test_records_read_the_same_from_csv_json_and_parquet(spark, data_root, tmp_path):
    from candlewick.sources.tables import read_records

    klines = read_table(spark, os.path.join(data_root, "sf0.001"), "klines").orderBy(
        "symbol", "timeframe", "open_time", "fetched_at", "close").limit(50).persist()
    klines.write.option("header", "true").csv(str(tmp_path / "k.csv"))
    klines.write.json(str(tmp_path / "k.json"))
    klines.write.parquet(str(tmp_path / "k.parquet"))
    frames = [read_records(spark, str(tmp_path / f"k.{fmt}"), "klines", fmt) for fmt in ("csv", "json", "parquet")]
    rows = [sorted(map(tuple, f.collect()), key=lambda r: (r[0], r[2], str(r[9]))) for f in frames]
    assert len(rows[0]) == 50 and rows[0] == rows[2] and rows[1] == rows[2]
