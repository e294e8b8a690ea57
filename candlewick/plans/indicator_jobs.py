"""One job per indicator family over the clean bars of every series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import indicators as ind
from candlewick.operators import long_series
from candlewick.operators.recursive import recursive_indicators
from candlewick.plans.common import KEY_COLS, load_ohlcv
from candlewick.sources.tables import read_table


def _native(spark, data_dir, fn, cols, **kw) -> DataFrame:
    return fn(load_ohlcv(spark, data_dir), **kw).select(*KEY_COLS, *cols)


def _with_recursive(spark, data_dir, bars, group, part_bars=long_series.PART_BARS) -> DataFrame:
    """One pass over each series, or over parts of it where a series may be too long for one task."""
    if group in long_series.GROUPS and long_series.most_bars(read_table(spark, data_dir, "klines")) > part_bars:
        return long_series.long_series_indicators(bars, [group], part_bars)
    return recursive_indicators(bars, [group])


def _recursive(spark, data_dir, group, cols) -> DataFrame:
    return _with_recursive(spark, data_dir, load_ohlcv(spark, data_dir), group).select(*KEY_COLS, *cols)


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI over 7, 14 and 21 bars."""
    return _recursive(spark, data_dir, "rsi", ["rsi_7", "rsi_14", "rsi_21"])


def stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stochastic %K (14) and %D (3)."""
    return _native(spark, data_dir, ind.stochastic, ["stoch_k", "stoch_d"])


def williams_r(spark: SparkSession, data_dir: str) -> DataFrame:
    """Williams %R over 14 bars."""
    return _native(spark, data_dir, ind.williams_r, ["williams_r"])


def tsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """True strength index (25, 13)."""
    return _recursive(spark, data_dir, "tsi", ["tsi"])


def rate_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate of change over 10 and 20 bars."""
    return _native(spark, data_dir, ind.rate_of_change, ["roc_10", "roc_20"])


def ppo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage price oscillator (12, 26)."""
    return _recursive(spark, data_dir, "ppo", ["ppo"])


def ultimate_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ultimate oscillator (7, 14, 28)."""
    return _native(spark, data_dir, ind.ultimate_oscillator, ["ultimate_osc"])


def awesome_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awesome oscillator (5, 34)."""
    return _native(spark, data_dir, ind.awesome_oscillator, ["awesome_osc"])


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple and exponential means of close over 10, 20 and 50 bars."""
    bars = ind.sma(load_ohlcv(spark, data_dir))
    cols = ["sma_10", "sma_20", "sma_50", "ema_10", "ema_20", "ema_50"]
    return _with_recursive(spark, data_dir, bars, "ema").select(*KEY_COLS, *cols)


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line, signal and difference (12, 26, 9)."""
    return _recursive(spark, data_dir, "macd", ["macd", "macd_signal", "macd_diff"])


def adx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average directional index and directional lines (14)."""
    return _recursive(spark, data_dir, "adx", ["adx", "adx_pos", "adx_neg"])


def ichimoku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ichimoku lines (9, 26, 52), unshifted."""
    return _native(spark, data_dir, ind.ichimoku, ["ichimoku_a", "ichimoku_b", "ichimoku_base", "ichimoku_conv"])


def parabolic_sar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parabolic SAR (0.02, 0.2)."""
    return _recursive(spark, data_dir, "psar", ["psar"])


def kst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Know-sure-thing and its signal."""
    return _native(spark, data_dir, ind.kst, ["kst", "kst_sig"])


def dpo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detrended price oscillator (20)."""
    return _native(spark, data_dir, ind.dpo, ["dpo"])


def vortex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vortex lines (14)."""
    return _native(spark, data_dir, ind.vortex, ["vortex_pos", "vortex_neg"])


def trix(spark: SparkSession, data_dir: str) -> DataFrame:
    """TRIX (14)."""
    return _recursive(spark, data_dir, "trix", ["trix"])


def bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bollinger bands (20, 2)."""
    return _native(spark, data_dir, ind.bollinger, ["bb_high", "bb_low", "bb_mid", "bb_width", "bb_pct"])


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average true range (14) and as percent of close."""
    return _recursive(spark, data_dir, "atr", ["atr", "atr_pct"])


def keltner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original Keltner channel (20)."""
    return _native(spark, data_dir, ind.keltner, ["kc_high", "kc_low", "kc_width"])


def donchian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donchian channel (20)."""
    return _native(spark, data_dir, ind.donchian, ["dc_high", "dc_low", "dc_mid"])


def obv(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-balance volume."""
    return _native(spark, data_dir, ind.obv, ["obv"])


def mfi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money flow index (14)."""
    return _native(spark, data_dir, ind.mfi, ["mfi"])


def acc_dist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulation/distribution line."""
    return _native(spark, data_dir, ind.acc_dist, ["ad"])


def cmf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chaikin money flow (20)."""
    return _native(spark, data_dir, ind.cmf, ["cmf"])


def ease_of_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsmoothed ease of movement."""
    return _native(spark, data_dir, ind.ease_of_movement, ["eom"])


def force_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force index (13)."""
    return _recursive(spark, data_dir, "force_index", ["fi"])


def vpt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume price trend."""
    return _native(spark, data_dir, ind.vpt, ["vpt"])


def nvi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative volume index."""
    return _native(spark, data_dir, ind.nvi, ["nvi"])


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-bar changes and bar geometry."""
    cols = ["close_pct_change", "open_pct_change", "volume_pct_change", "high_low_diff", "close_open_diff",
            "close_to_high", "close_to_low"]
    return _native(spark, data_dir, ind.price_changes, cols)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged closes, returns and volumes; multi-bar returns."""
    cols = ([f"close_lag_{k}" for k in (1, 2, 3, 5)] + [f"close_pct_lag_{k}" for k in (1, 2, 3, 5)]
            + [f"volume_lag_{k}" for k in (1, 2, 3, 5)] + [f"return_{p}" for p in (2, 3, 5, 10)])
    return _native(spark, data_dir, ind.lag_features, cols)


def candle_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doji, hammer, engulfing and morning star flags."""
    return _native(spark, data_dir, ind.candle_patterns, ["doji", "hammer", "engulfing", "morning_star"])


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatile, trending and ranging flags."""
    bars = ind.bollinger(load_ohlcv(spark, data_dir))
    bars = recursive_indicators(bars, ["atr", "adx", "regimes"])
    return bars.select(*KEY_COLS, "volatility_regime", "trend_regime", "range_regime")


def indicator_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI/SMA cross, MACD*RSI and ADX*RSI."""
    bars = ind.sma(load_ohlcv(spark, data_dir), periods=(20,))
    bars = recursive_indicators(bars, ["rsi", "macd", "adx"])
    return ind.indicator_interactions(bars).select(*KEY_COLS, "rsi_sma_cross", "macd_rsi", "adx_rsi")
