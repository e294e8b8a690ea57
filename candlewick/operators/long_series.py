"""Recursive indicators of series too long for one task.

A series is cut into parts of bounded length. An exponential mean over a part
depends on what came before only through the mean at its start, and linearly:
if a part begins at ``y0`` instead of at its own first input ``x1``, the value
after ``c`` inputs differs by ``(1 - alpha)**c * (y0 - x1)``. So all parts are
worked out side by side, the means at their ends are passed on from part to part
in a table of one row for each, and every part adds what it was missing.
The results are those of one pass over the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick import SERIES_KEYS
from candlewick.functions import safe_div
from candlewick.operators.bars import timeframe_seconds
from candlewick.session import run_dir

#: Bars of a series that one task deals with.
PART_BARS = 50_000
#: The first part has at least this many bars, so every mean of true ranges begins in it.
_FIRST_BARS = 100


@dataclass(frozen=True)
class Mean:
    """An exponential mean ``name`` of column ``source``: missing before ``need`` inputs; the first ``head`` inputs count as their mean."""

    name: str
    source: str
    alpha: float
    need: int = 1
    head: int = 1


def most_bars(klines: DataFrame) -> int:
    """An upper bound on the bars of any series, from the time that each timeframe's klines span."""
    span = (F.max("open_time") - F.min("open_time")) / (1000 * F.first(timeframe_seconds(F.col("timeframe"))))
    return int(klines.groupBy("timeframe").agg(span.alias("bars")).agg(F.max("bars")).first()[0] or 0) + 1


def _ema(name: str, source: str, n: int) -> Mean:
    return Mean(name, source, 2.0 / (n + 1), n)


def _wilder(name: str, source: str, n: int = 14) -> Mean:
    return Mean(name, source, 1.0 / n, head=n)


def _parts(bars: DataFrame, part_bars: int, keys: Sequence[str]) -> DataFrame:
    """Adds ``part``, ``first_part``, ``row`` (from 0) and the high, low and close of the bar before."""
    width = timeframe_seconds(F.col("timeframe")).cast("long") * part_bars
    bars = bars.withColumn("_span", F.floor(F.unix_seconds("ts") / width))
    spans = bars.groupBy(*keys, "_span").agg(F.count(F.lit(1)).alias("_n"), F.max_by(F.struct("high", "low", "close"), "ts").alias("_end"))
    order = Window.partitionBy(*keys).orderBy("_span")
    before = F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = spans.select(*keys, "_span", before.alias("_before"), F.lag("_end").over(order).alias("_end"),
                         F.min("_span").over(Window.partitionBy(*keys)).alias("_first"))
    rows = bars.join(spans, [*keys, "_span"])
    w = Window.partitionBy(*keys, "_span").orderBy("ts")
    begins = F.col("_before") < _FIRST_BARS
    return rows.withColumns({
        "part": F.when(begins, F.col("_first")).otherwise(F.col("_span")), "first_part": begins,
        "row": F.col("_before") + F.row_number().over(w) - 1,
        **{f"{c}_before": F.coalesce(F.lag(c).over(w), F.col(f"_end.{c}")) for c in ("high", "low", "close")},
    }).drop("_span", "_before", "_end", "_first")


def _part_means(pdf: pd.DataFrame, mean: Mean) -> tuple[np.ndarray, np.ndarray, float]:
    """The mean of one part on its own, the number of inputs up to each row, and the first input."""
    x = pdf[mean.source].to_numpy("float64", na_value=np.nan).copy()
    if mean.head > 1 and pdf["first_part"].iloc[0]:
        first = np.flatnonzero(~np.isnan(x))[: mean.head]
        value = x[first].mean() if len(first) == mean.head else np.nan
        x[first] = np.nan
        x[first[-1:]] = value
    there = ~np.isnan(x)
    own = pd.Series(x).ewm(alpha=mean.alpha, adjust=False, ignore_na=True).mean().where(there).to_numpy()
    return own, np.cumsum(there), x[there][0] if there.any() else np.nan


def _with_means(rows: DataFrame, means: Sequence[Mean], keys: Sequence[str]) -> DataFrame:
    """Adds a column for each mean; ``rows`` are written once, as they are read twice."""
    path = run_dir(rows.sparkSession, "long-series")
    rows.write.parquet(path)
    rows = rows.sparkSession.read.schema(rows.schema).parquet(path)
    kept, doubles = [rows.schema[k] for k in keys], T.ArrayType(T.DoubleType())
    ends = T.StructType([*kept, rows.schema["part"], *(T.StructField(c, doubles) for c in ("first", "last", "inputs"))])
    starts = T.StructType([*kept, rows.schema["part"], T.StructField("mean", doubles), T.StructField("seen", doubles)])

    def end(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        found = [_part_means(pdf, m) for m in means]
        last = [own[~np.isnan(own)][-1] if inputs[-1] else np.nan for own, inputs, _ in found]
        return pd.DataFrame([[*pdf[[*keys, "part"]].iloc[0], [f for *_, f in found], last, [float(c[-1]) for _, c, _ in found]]],
                            columns=ends.names)

    def passed_on(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("part").reset_index(drop=True)
        mean, seen, out = np.full(len(means), np.nan), np.zeros(len(means)), []
        keep = 1.0 - np.array([m.alpha for m in means])
        for first, last, inputs in zip(*(np.stack(pdf[c].to_numpy()).astype("float64") for c in ("first", "last", "inputs"))):
            out.append((mean.tolist(), seen.tolist()))
            new = np.where(np.isnan(mean), last, last + keep ** inputs * (mean - first))
            mean, seen = np.where(inputs > 0, new, mean), seen + inputs
        return pdf[[*keys, "part"]].assign(mean=[m for m, _ in out], seen=[s for _, s in out])

    def complete(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts").reset_index(drop=True)
        for m, before, seen in zip(means, pdf["mean"].iloc[0], pdf["seen"].iloc[0]):
            own, inputs, first = _part_means(pdf, m)
            value = own if seen == 0 else own + (1.0 - m.alpha) ** inputs * (before - first)
            pdf[m.name] = np.where(seen + inputs >= m.need, value, np.nan)
        return pdf[result.names]

    sources = sorted({m.source for m in means})
    summary = rows.select(*keys, "part", "first_part", "ts", *sources).groupBy(*keys, "part").applyInPandas(end, ends)
    carried = summary.groupBy(*keys).applyInPandas(passed_on, starts)
    result = T.StructType([*rows.schema.fields, *(T.StructField(m.name, T.DoubleType()) for m in means)])
    done = rows.join(carried, [*keys, "part"]).groupBy(*keys, "part").applyInPandas(complete, result)
    return done.withColumns({m.name: F.nanvl(m.name, F.lit(None).cast("double")) for m in means})


def _change(c: Column) -> Column:
    return c - F.col("close_before")


def long_series_indicators(bars: DataFrame, groups: Sequence[str], part_bars: int = PART_BARS,
                           keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Adds the columns of ``groups`` (see ``GROUPS``) to ``bars`` without any task holding more than about ``part_bars`` of a series."""
    h, l, c = F.col("high"), F.col("low"), F.col("close")
    hb, lb, cb = F.col("high_before"), F.col("low_before"), F.col("close_before")
    d, up, down = _change(c), h - hb, lb - l
    zero = F.lit(0.0)
    sources = {
        "d": d, "d_abs": F.abs(d), "gain": F.greatest(F.coalesce(d, zero), zero), "loss": F.greatest(-F.coalesce(d, zero), zero),
        "force": d * F.col("volume"), "range": F.greatest(h - l, F.abs(h - cb), F.abs(l - cb)),
        "width": F.when(cb.isNotNull(), F.greatest(h, cb) - F.least(l, cb)),
        "rise": F.when(cb.isNotNull(), F.when((up > down) & (up > 0), up).otherwise(zero)),
        "fall": F.when(cb.isNotNull(), F.when((down > up) & (down > 0), down).otherwise(zero)),
    }
    rows = _parts(bars, part_bars, keys).withColumns({f"_{name}": value for name, value in sources.items()})
    levels: list[list[Mean]] = []
    for group in dict.fromkeys(groups):
        for level, means in enumerate(_MEANS[group]):
            levels += [[]] * (level == len(levels))
            levels[level] = levels[level] + [m for m in means if m not in levels[level]]
    for level, means in enumerate(levels):
        derived = {name: value() for name, (at, value) in _BETWEEN.items() if at == level and any(m.source == name for m in means)}
        rows = _with_means(rows.withColumns(derived) if derived else rows, means, keys)
    columns = {name: value for group in groups for name, value in GROUPS[group]().items()}
    return rows.withColumns(columns).select(*bars.columns, *columns)


_MEANS = {
    "rsi": [[Mean(f"_{side}_{n}", f"_{side}", 1.0 / n, n) for n in (14, 7, 21) for side in ("gain", "loss")]],
    "ema": [[_ema(f"_ema_{n}", "close", n) for n in (10, 20, 50)]],
    "ppo": [[_ema("_ema_12", "close", 12), _ema("_ema_26", "close", 26)]],
    "macd": [[_ema("_ema_12", "close", 12), _ema("_ema_26", "close", 26)], [_ema("_signal", "_line", 9)]],
    "tsi": [[_ema("_d_25", "_d", 25), _ema("_d_abs_25", "_d_abs", 25)], [_ema("_d_13", "_d_25", 13), _ema("_d_abs_13", "_d_abs_25", 13)]],
    "trix": [[_ema("_once", "close", 14)], [_ema("_twice", "_once", 14)], [Mean("_thrice", "_twice", 2.0 / 15, 15)]],
    "atr": [[_wilder("_atr", "_range")]],
    "adx": [[_wilder("_wide", "_width"), _wilder("_plus", "_rise"), _wilder("_minus", "_fall")], [_wilder("_adx", "_dx")]],
    "force_index": [[_ema("_fi", "_force", 13)]],
}


def _line(side: str) -> Column:
    return 100.0 * safe_div(F.col(side), F.col("_wide"))


#: Inputs of a later level, made from means of the levels before it.
_BETWEEN = {
    "_line": (1, lambda: F.col("_ema_12") - F.col("_ema_26")),
    "_dx": (1, lambda: 100.0 * safe_div(F.abs(_line("_plus") - _line("_minus")), _line("_plus") + _line("_minus"))),
}


def _rsi() -> dict[str, Column]:
    def one(n: int) -> Column:
        gain, loss = F.col(f"_gain_{n}"), F.col(f"_loss_{n}")
        return F.when(loss == 0, 100.0).otherwise(100.0 - 100.0 / (1.0 + safe_div(gain, loss)))
    return {f"rsi_{n}": one(n) for n in (14, 7, 21)}


def _trix() -> dict[str, Column]:
    now, alpha = F.col("_thrice"), 2.0 / 15
    return {"trix": 100.0 * (safe_div(now, (now - alpha * F.col("_twice")) / (1.0 - alpha)) - 1.0)}


def _adx() -> dict[str, Column]:
    def begun(value: Column) -> Column:
        return F.when(F.col("row") > 14, value).otherwise(0.0)
    return {"adx": F.when(F.col("row") < 27, 0.0).otherwise(F.col("_adx")), "adx_pos": begun(_line("_plus")), "adx_neg": begun(_line("_minus"))}


def _atr() -> dict[str, Column]:
    value = F.coalesce("_atr", F.lit(0.0))
    return {"atr": value, "atr_pct": F.when(value == 0, 0.0).otherwise(100.0 * safe_div(value, F.col("close")))}


#: Output columns of each group.
GROUPS = {
    "rsi": _rsi, "trix": _trix, "adx": _adx, "atr": _atr,
    "ema": lambda: {f"ema_{n}": F.col(f"_ema_{n}") for n in (10, 20, 50)},
    "ppo": lambda: {"ppo": 100.0 * safe_div(F.col("_ema_12") - F.col("_ema_26"), F.col("_ema_26"))},
    "macd": lambda: {"macd": F.col("_line"), "macd_signal": F.col("_signal"), "macd_diff": F.col("_line") - F.col("_signal")},
    "tsi": lambda: {"tsi": 100.0 * safe_div(F.col("_d_13"), F.col("_d_abs_13"))},
    "force_index": lambda: {"fi": F.col("_fi")},
}
