"""Small bar tables built inside the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

BAR_SCHEMA = ("symbol string, timeframe string, ts timestamp, open double, high double, low double, "
              "close double, volume double")
T0 = datetime(2024, 1, 1)


def bars_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, BAR_SCHEMA)


def walk(symbol: str, n: int, seed: int, timeframe: str = "1h", step_hours: int = 1, flat_every: int = 0,
         null_volume_every: int = 0, start: float = 100.0):
    """A random-walk series; every ``flat_every``-th bar is flat, every ``null_volume_every``-th has no volume."""
    rng = random.Random(seed)
    rows, price = [], start
    for i in range(n):
        o = price
        c = max(0.5, o * (1 + rng.gauss(0, 0.01)))
        h = max(o, c) * (1 + abs(rng.gauss(0, 0.004)))
        lo = min(o, c) * (1 - abs(rng.gauss(0, 0.004)))
        v = round(rng.uniform(1, 100), 3)
        if flat_every and i % flat_every == flat_every - 1:
            h = lo = c = o
            v = 0.0
        if null_volume_every and i % null_volume_every == null_volume_every - 1:
            v = None
        rows.append((symbol, timeframe, T0 + timedelta(hours=step_hours * i), o, h, lo, c, v))
        price = c
    return rows
