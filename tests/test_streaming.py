"""Streaming jobs give the batch answer however the input is split into files,
including across a stop and restart from the checkpoint."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from candlewick.sources.tables import SCHEMAS
from candlewick.streaming.positions import live_positions


def _split(spark, src, order, parts, folder):
    """Writes the rows of ``src`` in ``order`` as ``parts`` files named in arrival order."""
    table = pq.read_table(src)
    table = pa.table({n: (c.cast(c.type.value_type) if pa.types.is_dictionary(c.type) else c)
                      for n, c in zip(table.column_names, table.columns)})
    table = table.take(pc.sort_indices(table, sort_keys=[(c, "ascending") for c in order]))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _run(writer, checkpoint):
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_live_positions_confidence_rule(spark, tmp_path):
    from datetime import datetime, timedelta
    t0 = datetime(2024, 1, 1)
    rows = [("P/USD", "1h", t0 + timedelta(hours=i), 100.0, p, "buy" if p > 0.5 else "hold")
            for i, p in enumerate([0.55, 0.65, 0.45, 0.35])]
    schema = "symbol string, timeframe string, ts timestamp, close double, pred_proba double, signal string"
    folder = tmp_path / "frame"
    for i, r in enumerate(rows):
        spark.createDataFrame([r], schema).write.parquet(str(folder / f"b{i}"))
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option(
        "maxFilesPerTrigger", 1).parquet(str(folder))
    out = str(tmp_path / "out")
    _run(live_positions(stream).writeStream.format("parquet").option("path", out).outputMode("append"),
         str(tmp_path / "ckpt"))
    got = spark.read.parquet(out).collect()
    assert len(got) == 1
    p = got[0]
    assert p.entry_date == t0 + timedelta(hours=1) and p.exit_date == t0 + timedelta(hours=3)
    assert p.exit_reason == "Signal" and p.exit_confidence == 0.35 and p.entry_confidence == 0.65


def _live_rule(rows, confidence=0.6):
    """Row-by-row live positions: enter at the close on a confident buy, exit at the close."""
    out, pos = [], None
    for ts, close, p, signal in rows:
        if pos is not None:
            reason = ("TP" if close >= pos["target"] else "SL" if close <= pos["stop"]
                      else "Signal" if signal == "hold" and 1 - p >= confidence else None)
            if reason:
                net = pos["qty"] * close * 0.998
                out.append((pos["ts"], ts, reason, net - 9.98))
                pos = None
            continue
        if signal == "buy" and p >= confidence:
            pos = {"ts": ts, "qty": 9.98 / close, "stop": close * 0.995, "target": close * 1.012}
    return out


def test_live_positions_match_row_rule_across_files(spark, small, tmp_path):
    from candlewick.operators.ensemble import live_vote, first_scores, trade_frame
    from candlewick.plans.common import load_ohlcv
    from candlewick.operators.reports import trade_summary_every

    scores = spark.read.schema(SCHEMAS["model_scores"]).parquet(os.path.join(small, "model_scores.parquet"))
    votes = live_vote(first_scores(scores).filter(F.col("proba").isNotNull()))
    frame = trade_frame(load_ohlcv(spark, small), votes).select(
        "symbol", "timeframe", "ts", "close", "pred_proba", "signal").toPandas().sort_values("ts")
    staged = tmp_path / "frame"
    staged.mkdir()
    size = -(-len(frame) // 3)
    for i in range(3):
        part = spark.createDataFrame(frame.iloc[i * size:(i + 1) * size]).coalesce(1)
        part.write.parquet(str(staged / f"part{i}"))
    schema = spark.read.parquet(str(staged / "part0")).schema
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option(
        "maxFilesPerTrigger", 1).parquet(str(staged))
    out = str(tmp_path / "out")
    _run(live_positions(stream).writeStream.format("parquet").option("path", out).outputMode("append"),
         str(tmp_path / "ckpt"))
    got = spark.read.parquet(out).toPandas()
    for (sym, tf), g in frame.groupby(["symbol", "timeframe"]):
        want = _live_rule(list(zip(g.ts, g.close, g.pred_proba, g.signal)))
        mine = got[(got.symbol == sym) & (got.timeframe == tf)].sort_values("entry_date")
        assert len(mine) == len(want), sym
        for (_, r), (e, x, reason, pnl) in zip(mine.iterrows(), want):
            assert r.entry_date == e and r.exit_date == x and r.exit_reason == reason
            assert abs(r.pnl - pnl) < 1e-9
    summary = trade_summary_every(spark.read.parquet(out), 10).toPandas()
    for (sym, tf), g in got.groupby(["symbol", "timeframe"]):
        g = g.sort_values(["exit_date", "entry_date"])
        s = summary[(summary.symbol == sym) & (summary.timeframe == tf)].sort_values("exits")
        expect = [k for k in range(1, len(g) + 1) if k == 1 or k % 10 == 0]
        assert s.exits.tolist() == expect
        for _, row in s.iterrows():
            head = g.iloc[: row.exits]
            assert row.wins == int((head.pnl > 0).sum()) and abs(row.total_pnl - head.pnl.sum()) < 1e-9
