"""Loading helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.sources.klines import clean_bars
from candlewick.sources.tables import read_table

KEY_COLS = ["symbol", "timeframe", "ts"]


def load_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid final bars from the stored klines."""
    return clean_bars(read_table(spark, data_dir, "klines"))


def load_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars with only the series keys, time and OHLCV columns."""
    return load_clean_bars(spark, data_dir).select(*KEY_COLS, "open", "high", "low", "close", "volume")
