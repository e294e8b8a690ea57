"""Jobs that need a stored bundle train one where none is there, and score every bar with it."""

import pytest
from pyspark.sql import functions as F

from candlewick.operators import models as M
from candlewick.plans import model_jobs
from candlewick.sources.tables import SCHEMAS, table_path
from tests.builders import bars_df, walk


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two invented series as stored klines, and as prints at the open, high, low and close of each bar."""
    root = str(tmp_path_factory.mktemp("tables"))
    bars = bars_df(spark, walk("AAA/USD", 160, 3) + walk("BBB/USD", 160, 4))
    klines = bars.select("symbol", "timeframe", F.unix_millis("ts").alias("open_time"), "open", "high", "low", "close", "volume",
                         F.lit(1).alias("venue_id"), (F.col("ts") + F.expr("interval 1 hour")).alias("fetched_at"))
    klines.write.parquet(table_path(root, "klines"))
    prints = bars.select("symbol", "ts", "volume", F.posexplode(F.array("open", "high", "low", "close")).alias("nth", "price"))
    at = F.timestamp_seconds(F.unix_seconds("ts") + 600 * F.col("nth"))
    ticks = prints.select((F.unix_seconds("ts") + F.col("nth")).alias("trade_id"), F.when(F.col("symbol") == "AAA/USD", 1).otherwise(2).alias("venue_id"),
                          "symbol", at.alias("ts"), at.alias("recv_ts"), "price", F.col("volume").alias("qty"), F.lit("buy").alias("side"))
    ticks.select(*SCHEMAS["ticks"].names).write.parquet(table_path(root, "ticks"))
    return root, M.direction_features(bars).select("symbol", "ts").collect()


def test_a_missing_bundle_is_trained_once_and_scores_every_bar(spark, tables, tmp_path):
    root, bars = tables
    blended = model_jobs.model_reload_score(spark, root, str(tmp_path)).collect()
    assert {(r.symbol, r.ts) for r in blended} == {tuple(b) for b in bars} and len(blended) == len(bars) > 200
    assert all(0 <= r.pred_proba <= 1 and r.signal in ("buy", "hold") for r in blended)
    single = {(r.symbol, r.ts): r for r in model_jobs.score_models(spark, root, str(tmp_path)).collect()}
    assert all(single[r.symbol, r.ts].proba_gb == pytest.approx(r.proba_gb) for r in blended)
