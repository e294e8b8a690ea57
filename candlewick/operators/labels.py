"""Next-bar labels, sequence samples and chronological splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick import SERIES_KEYS
from candlewick.functions import safe_div, series_window


def label_direction(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """``target`` = 1 when the next row closes higher, else 0 (the last row gets 0)."""
    nxt = F.lead("close", 1).over(series_window(keys))
    return df.withColumn("target", F.when(nxt > F.col("close"), F.lit(1)).otherwise(F.lit(0)).cast("int"))


def label_threshold(df: DataFrame, threshold: float = 0.001, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Next-row move with a dead zone: 1 above ``threshold``, 0 below ``-threshold``.

    Rows inside the dead zone and the last row of each series are removed.
    """
    nxt = F.lead("close", 1).over(series_window(keys))
    df = df.withColumn("pct_change", safe_div(nxt, F.col("close")) - 1)
    df = df.withColumn(
        "target",
        F.when(F.col("pct_change") > threshold, F.lit(1)).when(F.col("pct_change") < -threshold, F.lit(0)).cast("int"),
    )
    return df.filter(F.col("target").isNotNull())


def feature_sequences(
    df: DataFrame,
    n: int = 10,
    columns: Sequence[str] = ("open", "high", "low", "close", "volume"),
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Pairs each row with the previous ``n`` rows' feature vectors, oldest first.

    A bounded ``rowsBetween(-n, -1)`` frame collects exactly the n earlier
    rows; rows with fewer than n predecessors are dropped.
    """
    w = series_window(keys).rowsBetween(-n, -1)
    vec = F.array(*[F.col(c).cast("double") for c in columns])
    out = df.withColumn("sequence", F.collect_list(vec).over(w))
    return out.filter(F.size("sequence") == n)


def _numbered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    whole = Window.partitionBy(*keys)
    return df.withColumns({
        "_row": F.row_number().over(series_window(keys)) - 1,
        "_n": F.count(F.lit(1)).over(whole),
    })


def chrono_split(df: DataFrame, test_fraction: float = 0.2, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Marks the last ``ceil(test_fraction*N)`` rows of each series 'test', the rest 'train'."""
    df = _numbered(df, keys)
    n_test = F.ceil(F.col("_n") * F.lit(test_fraction))
    return df.withColumn(
        "split", F.when(F.col("_row") >= F.col("_n") - n_test, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_row", "_n")


def walk_forward_folds(df: DataFrame, k: int = 5, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Expanding-window folds: with s = N // (k+1), fold f tests s rows from N-(k-f)*s
    and trains on every earlier row. One output row per (row, fold) it takes part in,
    with ``role`` 'train' or 'test'. Series with s = 0 give no rows.
    """
    df = _numbered(df, keys).withColumn("_s", F.floor(F.col("_n") / (k + 1)))
    df = df.filter(F.col("_s") > 0).withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    start = F.col("_n") - (F.lit(k) - F.col("fold")) * F.col("_s")
    role = (
        F.when(F.col("_row") < start, F.lit("train"))
        .when(F.col("_row") < start + F.col("_s"), F.lit("test"))
    )
    return (
        df.withColumn("role", role)
        .filter(F.col("role").isNotNull())
        .withColumn("fold", F.col("fold").cast("int"))
        .drop("_row", "_n", "_s")
    )
