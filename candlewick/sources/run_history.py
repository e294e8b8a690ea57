"""The append-only history of backtest run summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.sources.tables import RUN_LOG, read_if_stored

# Text layouts of the stored run time, all meaning UTC.
RUN_TIME_LAYOUTS = ("yyyy-MM-dd HH:mm:ss", "yyyyMMdd_HHmmss", "yyyy-MM-dd'T'HH:mm:ss")

HISTORY_COLUMNS = [
    "run_id", "pair", "timeframe", "market_condition", "run_time", "total_trades", "threshold", "initial_capital",
    "final_capital", "profit", "profit_pct", "win_rate", "avg_profit", "max_profit", "max_loss", "profit_factor",
    "total_fee", "hodl_return", "outperformance", "settings",
]


def parse_run_time(text: Column) -> Column:
    """The run time text parsed as UTC from any of its layouts (a trailing 'Z' is allowed)."""
    s = F.concat(F.regexp_replace(F.trim(text), "Z$", ""), F.lit(" +0000"))
    return F.coalesce(*[F.try_to_timestamp(s, F.lit(f"{layout} Z")) for layout in RUN_TIME_LAYOUTS])


def append_runs(spark: SparkSession, path: str, runs: DataFrame) -> None:
    """Appends runs whose ``run_id`` is not stored yet; earlier rows are never rewritten.

    Rows repeated within ``runs`` are written once. Older rows may lack newer
    columns; readers fill them with NULL.
    """
    new = runs.dropDuplicates(["run_id"])
    stored = read_if_stored(spark, path, merge_schema=True)
    if stored is not None:
        new = new.join(stored.select("run_id").distinct(), "run_id", "left_anti")
    new.write.mode("append").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The whole history with one typed schema: one row per run, ``run_time`` parsed."""
    stored = read_if_stored(spark, path, merge_schema=True)
    if stored is None:
        stored = spark.createDataFrame([], RUN_LOG)
    cols = {f.name: f.dataType for f in RUN_LOG.fields}
    present = set(stored.columns)
    typed = stored.select(*[
        (F.col(c) if c in present else F.lit(None)).cast(t).alias(c) for c, t in cols.items()
    ])
    one = typed.dropDuplicates(["run_id"])
    return one.withColumn("run_time", parse_run_time(F.col("timestamp"))).select(*HISTORY_COLUMNS)


def top_runs(history: DataFrame, k: int = 3) -> DataFrame:
    """Best ``k`` runs per pair by profit percent (ties by run id)."""
    w = Window.partitionBy("pair").orderBy(F.col("profit_pct").desc(), F.col("run_id").asc())
    return (
        history.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("pair", F.col("rank").cast("int"), "run_id", "timeframe", "profit_pct", "win_rate", "total_trades")
    )
