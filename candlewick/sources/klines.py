"""Exchange klines to clean bars.

A fetched kline may be stored several times (retried fetches), may have earlier
snapshots taken while the bar was still forming, and may carry broken prices.
``final_snapshots`` keeps the latest snapshot of every bar, ``clean_bars``
validates it and ``ingest_bars`` upserts the result into a partitioned bars table
with a quarantine table beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import finite
from candlewick.sources.tables import read_if_stored

BAR_KEYS = ("symbol", "timeframe", "open_time")
BAR_COLUMNS = ("symbol", "timeframe", "ts", "open", "high", "low", "close", "volume", "venue_id")


def final_snapshots(klines: DataFrame) -> DataFrame:
    """One row per (symbol, timeframe, open_time): the snapshot with the greatest ``fetched_at``.

    Rows equal in the key and ``fetched_at`` are copies, so the choice is
    deterministic. ``max_by`` aggregates partially before the shuffle, which
    folds retried fetches map-side; one for each column, of fixed width, is
    planned as a hash aggregate.
    """
    values = ("open", "high", "low", "close", "volume", "venue_id")
    return klines.groupBy(*BAR_KEYS).agg(
        *[F.max_by(c, "fetched_at").alias(c) for c in values], F.max("fetched_at").alias("fetched_at"))


def invalid_reason(c: DataFrame | None = None) -> Column:
    """Why a final snapshot is not a usable bar, or NULL when it is valid."""
    o, h, l, cl = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    bad_price = ~(finite(o) & finite(h) & finite(l) & finite(cl)) | (o <= 0) | (h <= 0) | (l <= 0) | (cl <= 0)
    return (
        F.when(bad_price, F.lit("bad_price"))
        .when(h < F.greatest(o, cl, l), F.lit("high_below_range"))
        .when(l > F.least(o, cl), F.lit("low_above_range"))
    )


def _typed(df: DataFrame) -> DataFrame:
    vol = F.col("volume")
    return df.withColumns({
        "ts": F.timestamp_millis(F.col("open_time")),
        "volume": F.when(finite(vol) & (vol >= 0), vol),
    })


def clean_bars(klines: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """Valid final bars: one row per (symbol, timeframe, ts).

    An invalid final snapshot drops the bar; there is no fallback to an earlier
    snapshot. Volume is NULL when missing, non-finite or negative.
    """
    cols = list(BAR_COLUMNS) + (["fetched_at"] if keep_fetched_at else [])
    return _typed(final_snapshots(klines)).filter(invalid_reason().isNull()).select(*cols)


def quarantined_bars(klines: DataFrame) -> DataFrame:
    """Final snapshots that failed validation, with the reason."""
    return (
        final_snapshots(klines)
        .withColumn("reason", invalid_reason())
        .filter(F.col("reason").isNotNull())
        .withColumn("ts", F.timestamp_millis(F.col("open_time")))
    )


def ingest_bars(spark: SparkSession, klines: DataFrame, table_path: str, quarantine_path: str,
                staging_path: str, files_per_partition: int = 32) -> DataFrame:
    """Upserts the valid final bars of ``klines`` into the bars table at ``table_path``.

    The table is partitioned by timeframe and UTC month. Only the partitions
    the new klines touch are read (the semi-join against the touched months
    lets Spark prune the rest), merged, staged under ``staging_path`` and
    written back with a dynamic partition overwrite, so a run costs the size
    of its input's months, not of the table. Rows are hashed by symbol into at
    most ``files_per_partition`` files per partition, which keeps files large
    and spreads a busy month over several tasks. For each bar the latest valid snapshot
    among the stored and the new rows wins, and re-running over the same input
    leaves the table unchanged. Invalid final snapshots are appended to
    ``quarantine_path``, each once. A stored table that cannot be read stops the
    run before anything is overwritten.
    """
    finals = _typed(final_snapshots(klines)).withColumn("reason", invalid_reason()).persist()
    rejected = finals.filter(F.col("reason").isNotNull())
    known = read_if_stored(spark, quarantine_path)
    if known is not None:
        rejected = rejected.join(known.select(*BAR_KEYS, "fetched_at").distinct(), [*BAR_KEYS, "fetched_at"], "left_anti")
    rejected.select(*finals.columns).write.mode("append").parquet(quarantine_path)
    fresh = (
        finals.filter(F.col("reason").isNull())
        .select(*BAR_COLUMNS, "fetched_at")
        .withColumn("bar_month", F.date_format("ts", "yyyy-MM"))
    )
    current = read_if_stored(spark, table_path)
    merged = fresh
    if current is not None:
        touched = fresh.select("timeframe", "bar_month").distinct()
        stored = current.withColumn("bar_month", F.col("bar_month").cast("string")).join(
            touched, ["timeframe", "bar_month"], "left_semi")
        merged = fresh.unionByName(stored.select(*fresh.columns))
    key = ("symbol", "timeframe", "ts")
    value = F.struct(*[F.col(c) for c in merged.columns if c not in key])
    merged = merged.groupBy(*key).agg(F.max_by(value, F.col("fetched_at")).alias("b")).select(*key, "b.*")
    spread = F.pmod(F.hash("symbol"), F.lit(files_per_partition))
    merged.repartition("timeframe", "bar_month", spread).write.partitionBy("timeframe", "bar_month").parquet(
        staging_path)
    (
        spark.read.parquet(staging_path)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("timeframe", "bar_month").parquet(table_path)
    )
    finals.unpersist()
    return spark.read.parquet(table_path).select(*BAR_COLUMNS)
