"""Recursive indicators: exponential means, Wilder smoothing and parabolic SAR.

A window function cannot read its own previous output, so these columns are
computed in one ordered pass per series: ``groupBy(series keys).applyInPandas``
hands each series to :func:`compute_series` as a pandas frame, which sorts it
by time. All means are exponentially weighted pandas means over whole columns;
only the parabolic SAR loops over the rows. The pass keeps all the input
columns, so a plan of windows followed by it shuffles the bars only once.

NULL (NaN inside the pass) follows the rules documented per indicator.
"""

from __future__ import annotations


from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from candlewick import SERIES_KEYS
from candlewick.operators.bars import TIMEFRAME_SECONDS, higher_timeframes

NAN = float("nan")


def ema(x: Sequence[float], alpha: float, min_count: int) -> np.ndarray:
    """y = (1-alpha)*y_prev + alpha*x, seeded with the first non-NaN x.

    A NaN input leaves y unchanged and yields NaN on that row; the output is
    NaN until ``min_count`` non-NaN inputs have been seen.
    """
    s = pd.Series(np.asarray(x, dtype="float64"))
    mean = s.ewm(alpha=alpha, adjust=False, ignore_na=True, min_periods=min_count).mean()
    return mean.where(s.notna()).to_numpy()


def ema_n(x: Sequence[float], n: int) -> np.ndarray:
    """EMA with alpha = 2/(n+1), defined once ``n`` inputs have been seen."""
    return ema(x, 2.0 / (n + 1), n)


def wilder_mean(x: Sequence[float], n: int) -> np.ndarray:
    """y = (1-1/n)*y_prev + x/n, seeded with the first value."""
    return ema(x, 1.0 / n, 1)


def _wilder_from_mean(x: np.ndarray, n: int) -> np.ndarray:
    """Wilder mean from the n-th value on, seeded with the mean of the first n; NaN from the first NaN on."""
    x = np.concatenate(([x[:n].mean()], x[n:]))
    return np.where(np.logical_or.accumulate(np.isnan(x)), NAN, wilder_mean(x, n))


def _div(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a / b, NaN where b is 0."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(b == 0, NAN, a / b)


def _diff(x: np.ndarray) -> np.ndarray:
    return np.diff(x, prepend=NAN)


def rsi(close: np.ndarray, n: int) -> np.ndarray:
    """Relative strength index with Wilder means; 100 when the loss mean is 0."""
    change = _diff(close)
    up = wilder_mean(np.where(change > 0, change, 0.0), n)
    down = wilder_mean(np.where(change < 0, -change, 0.0), n)
    out = np.where(down == 0, 100.0, 100.0 - 100.0 / (1.0 + _div(up, down)))
    out[:n - 1] = NAN
    return out


def atr(high: np.ndarray, low: np.ndarray, close: np.ndarray, n: int = 14) -> tuple[np.ndarray, np.ndarray]:
    """Average true range (0 before row n-1, then Wilder) and it as percent of close.

    The true range is max(H-L, |H-C[1]|, |L-C[1]|), and H-L on the first row.
    """
    before = np.concatenate((close[:1], close[:-1]))
    ranges = np.maximum(high - low, np.maximum(np.abs(high - before), np.abs(low - before)))
    ranges[:1] = high[:1] - low[:1]
    out = np.zeros(len(close))
    if len(close) >= n:
        out[n - 1:] = _wilder_from_mean(ranges, n)
    return out, np.where(out == 0, 0.0, 100.0 * _div(out, close))


def adx(high: np.ndarray, low: np.ndarray, close: np.ndarray,
        n: int = 14) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Average directional index and the +/- directional lines; all 0 while warming up."""
    size = len(close)
    out, plus_line, minus_line = np.zeros(size), np.zeros(size), np.zeros(size)
    if size > n:
        ranges = np.maximum(high[1:], close[:-1]) - np.minimum(low[1:], close[:-1])
        up, down = np.diff(high), -np.diff(low)
        rises = np.where((up > down) & (up > 0), up, 0.0)
        falls = np.where((down > up) & (down > 0), down, 0.0)
        width, plus, minus = (_wilder_from_mean(x, n) for x in (ranges, rises, falls))
        plus, minus = 100.0 * _div(plus, width), 100.0 * _div(minus, width)
        plus_line[n + 1:], minus_line[n + 1:] = plus[1:], minus[1:]
        if size >= 2 * n:
            out[2 * n - 1:] = _wilder_from_mean(100.0 * _div(np.abs(plus - minus), plus + minus), n)
    return out, plus_line, minus_line


def psar(high: np.ndarray, low: np.ndarray, close: np.ndarray, step: float = 0.02, max_step: float = 0.2) -> list[float]:
    """Parabolic stop-and-reverse, starting in an uptrend."""
    high, low, close = high.tolist(), low.tolist(), close.tolist()
    size = len(close)
    out = close[:2]
    if size <= 2:
        return out[:size]
    up = True
    af = step
    ep_up, ep_down = high[0], low[0]
    for t in range(2, size):
        prev = out[t - 1]
        if up:
            s = prev + af * (ep_up - prev)
            if low[t] < s:
                s, ep_down, af, up = ep_up, low[t], step, False
            else:
                if high[t] > ep_up:
                    ep_up = high[t]
                    af = min(af + step, max_step)
                if low[t - 2] < s:
                    s = low[t - 2]
                elif low[t - 1] < s:
                    s = low[t - 1]
        else:
            s = prev + af * (ep_down - prev)
            if high[t] > s:
                s, ep_up, af, up = ep_down, high[t], step, True
            else:
                if low[t] < ep_down:
                    ep_down = low[t]
                    af = min(af + step, max_step)
                if high[t - 2] > s:
                    s = high[t - 2]
                elif high[t - 1] > s:
                    s = high[t - 1]
        out.append(s)
    return out


# Output columns each per-series group produces.
GROUPS: dict[str, tuple[str, ...]] = {
    "rsi": ("rsi_14", "rsi_7", "rsi_21"),
    "ema": ("ema_10", "ema_20", "ema_50"),
    "macd": ("macd", "macd_signal", "macd_diff"),
    "ppo": ("ppo",),
    "tsi": ("tsi",),
    "trix": ("trix",),
    "adx": ("adx", "adx_pos", "adx_neg"),
    "atr": ("atr", "atr_pct"),
    "psar": ("psar",),
    "force_index": ("fi",),
    "mtf": ("rsi_14_4h", "macd_4h", "adx_4h", "rsi_14_1d", "macd_1d", "adx_1d"),
    "mtf_causal": ("rsi_14_4h", "macd_4h", "adx_4h", "rsi_14_1d", "macd_1d", "adx_1d"),
    "higher": ("rsi_14_next", "macd_next", "adx_next", "rsi_14_second", "macd_second", "adx_second"),
    "higher_causal": ("rsi_14_next", "macd_next", "adx_next", "rsi_14_second", "macd_second", "adx_second"),
    "regimes": ("volatility_regime", "trend_regime", "range_regime"),
}
INT_COLUMNS = {"volatility_regime", "trend_regime", "range_regime"}
# Higher timeframes of the multi-timeframe group, in seconds.
MTF_SECONDS = {"4h": 14_400, "1d": 86_400}
REGIME_WINDOW = 30
TREND_LEVEL = 25.0


def _compute(group: str, h: np.ndarray, l: np.ndarray, c: np.ndarray, v: np.ndarray) -> dict[str, Sequence[float]]:
    if group == "rsi":
        return {f"rsi_{n}": rsi(c, n) for n in (14, 7, 21)}
    if group == "ema":
        return {f"ema_{n}": ema_n(c, n) for n in (10, 20, 50)}
    if group == "macd":
        line = ema_n(c, 12) - ema_n(c, 26)
        sig = ema_n(line, 9)
        return {"macd": line, "macd_signal": sig, "macd_diff": line - sig}
    if group == "ppo":
        fast, slow = ema_n(c, 12), ema_n(c, 26)
        return {"ppo": 100.0 * _div(fast - slow, slow)}
    if group == "tsi":
        d = _diff(c)
        return {"tsi": 100.0 * _div(ema_n(ema_n(d, 25), 13), ema_n(ema_n(np.abs(d), 25), 13))}
    if group == "trix":
        e3 = ema_n(ema_n(ema_n(c, 14), 14), 14)
        return {"trix": 100.0 * (_div(e3, np.concatenate(([NAN], e3[:-1]))) - 1.0)}
    if group == "adx":
        return dict(zip(GROUPS["adx"], adx(h, l, c)))
    if group == "atr":
        return dict(zip(GROUPS["atr"], atr(h, l, c)))
    if group == "psar":
        return {"psar": psar(h, l, c)}
    if group == "force_index":
        return {"fi": ema_n(_diff(c) * v, 13)}
    raise ValueError(f"unknown recursive indicator {group!r}")


def higher_timeframe_columns(ts_us: np.ndarray, h, l, c, base_seconds: int | None = None,
                             frames: Mapping[str, int] = MTF_SECONDS) -> dict[str, np.ndarray]:
    """RSI-14, MACD and ADX on the series rolled up to ``frames`` (name and seconds), aligned to each bar.

    ``ts_us`` is sorted. By default a bar takes the values of the higher bar
    holding it, which is the latest higher bar opened at or before it
    (open-time alignment, so a bar can see the close of its still-forming
    bucket). With ``base_seconds`` (the bar interval) the alignment is on
    close time instead: a bar only sees higher bars closed by its own close,
    which is its own bucket if the bar closes it, else the bucket before.
    """
    out = {}
    high, low, close = (np.asarray(x, dtype="float64") for x in (h, l, c))
    for tf, secs in frames.items():
        bucket = ts_us - np.mod(ts_us, secs * 1_000_000)
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        ends = np.r_[starts[1:], len(bucket)] - 1
        which = np.cumsum(np.r_[True, bucket[1:] != bucket[:-1]]) - 1
        rh, rl, rc = np.maximum.reduceat(high, starts), np.minimum.reduceat(low, starts), close[ends]
        rsi14, line, a = rsi(rc, 14), ema_n(rc, 12) - ema_n(rc, 26), adx(rh, rl, rc)[0]
        pick = which
        if base_seconds is not None:
            closes_bucket = ts_us + base_seconds * 1_000_000 >= bucket + secs * 1_000_000
            pick = np.where(closes_bucket, which, which - 1)
        valid = pick >= 0
        safe = np.where(valid, pick, 0)
        for name, arr in ((f"rsi_14_{tf}", rsi14), (f"macd_{tf}", line), (f"adx_{tf}", a)):
            out[name] = np.where(valid, arr[safe], np.nan)
    return out


def _frames_above(timeframe: str) -> dict[str, int]:
    """The next and the second higher timeframe of a series; where there is only one, it is both."""
    above = higher_timeframes(timeframe)
    return {"next": TIMEFRAME_SECONDS[above[0]], "second": TIMEFRAME_SECONDS[above[-1]]}


def _trailing_mean(x: np.ndarray, n: int) -> np.ndarray:
    """Mean of the last ``n`` values, summed in row order; NaN until n values or if any is NaN."""
    out = np.full(len(x), np.nan)
    if len(x) >= n:
        windows = np.lib.stride_tricks.sliding_window_view(x, n)
        out[n - 1:] = np.cumsum(windows, axis=1)[:, -1] / n
    return out


def regime_columns(atr_pct: np.ndarray, adx_v: np.ndarray, bb_width: np.ndarray,
                   n: int = REGIME_WINDOW, level: float = TREND_LEVEL) -> dict[str, np.ndarray]:
    """Volatile, trending and ranging flags (0/1; a comparison with a missing value is 0)."""
    with np.errstate(invalid="ignore"):
        vol = atr_pct > _trailing_mean(atr_pct, n)
        trend = adx_v > level
        rng = bb_width < _trailing_mean(bb_width, n)
    return {"volatility_regime": vol.astype("int32"), "trend_regime": trend.astype("int32"),
            "range_regime": rng.astype("int32")}


def compute_series(pdf: pd.DataFrame, groups: Iterable[str]) -> pd.DataFrame:
    """Adds the columns of ``groups`` to one series (any row order)."""
    pdf = pdf.sort_values("ts", kind="stable").reset_index(drop=True)
    h, l, c = (pdf[name].to_numpy("float64") for name in ("high", "low", "close"))
    v = pdf["volume"].to_numpy("float64", na_value=NAN) if "volume" in pdf else np.full(len(c), NAN)
    for g in groups:
        if g == "regimes":
            values = regime_columns(pdf["atr_pct"].to_numpy("float64"), pdf["adx"].to_numpy("float64"),
                                    pdf["bb_width"].astype("float64").to_numpy())
            for name, arr in values.items():
                pdf[name] = arr
            continue
        if g in ("mtf", "mtf_causal", "higher", "higher_causal"):
            ts_us = pdf["ts"].astype("datetime64[us]").astype("int64").to_numpy()
            own = str(pdf["timeframe"].iloc[0]) if "timeframe" in pdf and len(pdf) else ""
            base = TIMEFRAME_SECONDS.get(own) if g.endswith("causal") else None
            values = higher_timeframe_columns(ts_us, h, l, c, base, MTF_SECONDS if g.startswith("mtf") else _frames_above(own))
        else:
            values = _compute(g, h, l, c, v)
        for name, vals in values.items():
            arr = np.asarray(vals, dtype="float64")
            pdf[name] = np.where(np.isfinite(arr), arr, np.nan)
    return pdf


def recursive_indicators(df: DataFrame, groups: Sequence[str], keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Adds the columns of the per-series ``groups`` to a bar table.

    Runs one pandas pass per series (Arrow-batched). A series must fit in one
    task's memory: bars are bounded by the time span over the bar interval.
    "regimes" needs ``bb_width`` on the input and the "atr" and "adx" groups
    before it.
    """
    groups = list(dict.fromkeys(groups))
    new_cols = [name for g in groups for name in GROUPS[g]]
    fields = [f for f in df.schema.fields if f.name not in new_cols]
    schema = T.StructType(fields + [
        T.StructField(n, T.IntegerType() if n in INT_COLUMNS else T.DoubleType()) for n in new_cols
    ])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = compute_series(pdf.drop(columns=[c for c in new_cols if c in pdf.columns]), groups)
        return out[[f.name for f in schema.fields]]

    return df.groupBy(*keys).applyInPandas(run, schema=schema)
