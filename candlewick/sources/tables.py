"""Explicit schemas for the stored market tables and typed readers.

Every table is read with a fixed schema, so nothing is inferred from the data
and a reader only asks the file scan for the columns a query keeps.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VENUES = T.StructType([
    T.StructField("venue_id", T.IntegerType()),
    T.StructField("venue_code", T.StringType()),
    T.StructField("venue_name", T.StringType()),
    T.StructField("taker_fee", T.DoubleType()),
    T.StructField("maker_fee", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
])

MARKETS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("base_asset", T.StringType()),
    T.StructField("quote_asset", T.StringType()),
    T.StructField("venue_id", T.IntegerType()),
    T.StructField("base_interval", T.StringType()),
    T.StructField("tick_size", T.DoubleType()),
    T.StructField("lot_size", T.DoubleType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("venue_symbol", T.StringType()),
])

TICKS = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("venue_id", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("recv_ts", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("side", T.StringType()),
])

KLINES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("open_time", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("venue_id", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])

MODEL_SCORES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("bar_time", T.TimestampType()),
    T.StructField("model", T.StringType()),
    T.StructField("proba", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

ACCOUNT_SYMBOLS = T.StructType([
    T.StructField("link_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("enabled_at", T.TimestampType()),
    T.StructField("disabled_at", T.TimestampType()),
])

BALANCES = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("asset", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("free", T.DoubleType()),
    T.StructField("used", T.DoubleType()),
    T.StructField("total", T.DoubleType()),
])

RUN_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("pair", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("market_condition", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("total_trades", T.LongType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("initial_capital", T.DoubleType()),
    T.StructField("final_capital", T.DoubleType()),
    T.StructField("profit", T.DoubleType()),
    T.StructField("profit_pct", T.DoubleType()),
    T.StructField("win_rate", T.DoubleType()),
    T.StructField("avg_profit", T.DoubleType()),
    T.StructField("max_profit", T.DoubleType()),
    T.StructField("max_loss", T.DoubleType()),
    T.StructField("profit_factor", T.DoubleType()),
    T.StructField("total_fee", T.DoubleType()),
    T.StructField("hodl_return", T.DoubleType()),
    T.StructField("outperformance", T.DoubleType()),
    T.StructField("settings", T.StringType()),
])

SCHEMAS = {
    "venues": VENUES,
    "markets": MARKETS,
    "ticks": TICKS,
    "klines": KLINES,
    "model_scores": MODEL_SCORES,
    "balances": BALANCES,
    "account_symbols": ACCOUNT_SYMBOLS,
    "run_log": RUN_LOG,
}


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_if_stored(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there.

    Only an absent or empty folder counts as nothing. Any other failure is
    raised: a caller that took it for an empty table could overwrite stored rows.
    """
    try:
        return spark.read.option("mergeSchema", merge_schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, on any file system that Spark reads, is an existing folder."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(hadoop_path) and files.getFileStatus(hadoop_path).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one stored table as a stream of appended files.

    The folder is watched for files of the table: ``name.parquet`` itself or,
    when that is a folder, the files inside it.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")


def read_records(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read records shaped like table ``name`` from parquet, CSV (with a header) or JSON lines,
    always with the table's fixed schema."""
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)
