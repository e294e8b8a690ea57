"""The full per-bar feature table: 89 bar features and 6 multi-timeframe features.

Native window features are added first and the recursive pass last, so the
whole table needs one shuffle by series (the recursive pass reuses the window
partitioning). Multi-timeframe values are attached to the narrow bars before
that, by an equi-join on the higher bucket's start time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick import SERIES_KEYS
from candlewick.functions import finite_or_null
from candlewick.operators import indicators as ind
from candlewick.operators.recursive import recursive_indicators

# Feature names in their canonical order.
MOMENTUM = ["rsi_14", "rsi_7", "rsi_21", "stoch_k", "stoch_d", "williams_r", "tsi", "roc_10", "roc_20", "ppo",
            "ultimate_osc", "awesome_osc"]
TREND = ["sma_10", "sma_20", "sma_50", "ema_10", "ema_20", "ema_50", "macd", "macd_signal", "macd_diff", "adx",
         "adx_pos", "adx_neg", "ichimoku_a", "ichimoku_b", "ichimoku_base", "ichimoku_conv", "psar", "kst", "kst_sig",
         "dpo", "vortex_pos", "vortex_neg", "trix"]
VOLATILITY = ["bb_high", "bb_low", "bb_mid", "bb_width", "bb_pct", "atr", "atr_pct", "kc_high", "kc_low", "kc_width",
              "dc_high", "dc_low", "dc_mid"]
VOLUME = ["obv", "mfi", "ad", "cmf", "eom", "fi", "vpt", "nvi"]
PRICE = ["close_pct_change", "open_pct_change", "volume_pct_change", "high_low_diff", "close_open_diff",
         "close_to_high", "close_to_low"]
LAGS = ([f"close_lag_{k}" for k in (1, 2, 3, 5)] + [f"close_pct_lag_{k}" for k in (1, 2, 3, 5)]
        + [f"volume_lag_{k}" for k in (1, 2, 3, 5)])
RETURNS = [f"return_{p}" for p in (2, 3, 5, 10)]
PATTERNS = ["doji", "hammer", "engulfing", "morning_star"]
REGIMES = ["volatility_regime", "trend_regime", "range_regime"]
INTERACTIONS = ["rsi_sma_cross", "macd_rsi", "adx_rsi"]

BASE_FEATURES = MOMENTUM + TREND + VOLATILITY + VOLUME + PRICE + LAGS + RETURNS + PATTERNS + REGIMES + INTERACTIONS
MTF_INDICATORS = ("rsi_14", "macd", "adx")
MTF_TIMEFRAMES = ("4h", "1d")
MTF_FEATURES = [f"{name}_{tf}" for tf in MTF_TIMEFRAMES for name in MTF_INDICATORS]
# The same indicators on the two timeframes above the series' own.
HIGHER_FEATURES = [f"{name}_{place}" for place in ("next", "second") for name in MTF_INDICATORS]
ALL_FEATURES = BASE_FEATURES + HIGHER_FEATURES

# Columns that are never model inputs.
NON_FEATURES = {"open", "high", "low", "close", "volume", "target", "pct_change", "pred", "signal", "returns",
                "strategy", "pred_proba"}


NATIVE_STAGES = (
    ind.stochastic_stages, ind.williams_r_stages, ind.rate_of_change_stages, ind.ultimate_oscillator_stages,
    ind.awesome_oscillator_stages, ind.sma_stages, ind.ichimoku_stages, ind.kst_stages, ind.dpo_stages,
    ind.vortex_stages, ind.bollinger_stages, ind.keltner_stages, ind.donchian_stages, ind.obv_stages,
    ind.mfi_stages, ind.acc_dist_stages, ind.cmf_stages, ind.ease_of_movement_stages, ind.vpt_stages,
    ind.nvi_stages, ind.price_changes_stages, ind.lag_features_stages, ind.candle_patterns_stages,
)


def native_features(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """All bar features that are plain window functions, in three projections."""
    return ind.apply_stages(df, ind.merge_stages(*[fn(keys=keys) for fn in NATIVE_STAGES]))


PER_SERIES_GROUPS = ["rsi", "ema", "macd", "ppo", "tsi", "trix", "adx", "atr", "psar", "force_index"]


def bar_features(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, higher: str | None = None) -> DataFrame:
    """The 89 bar features; nothing dropped.

    ``higher`` adds 6 from the series' higher timeframes: "higher" aligns them on
    open time, "higher_causal" on close time, so that no bar sees a later close.

    Plan: one exchange by series, the window features on the sorted rows, then
    one pandas pass per series for the recursive indicators, the higher
    timeframes and the regimes; the interactions are plain projections.
    """
    df = native_features(df, keys)
    groups = PER_SERIES_GROUPS + ([higher] if higher else []) + ["regimes"]
    df = recursive_indicators(df, groups, keys)
    return ind.indicator_interactions(df)


def attach_higher_timeframes(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS, causal: bool = False) -> DataFrame:
    """Adds ``{rsi_14,macd,adx}_{4h,1d}`` from each bar's enclosing higher-timeframe bar.

    The higher bars are roll-ups of the series' own bars, so they are built
    inside the same per-series pass: the latest higher bar opened at or before
    a bar is exactly the bucket that contains it. ``causal=True`` aligns on
    close time instead, so no bar sees a later close.
    """
    return recursive_indicators(bars, ["mtf_causal" if causal else "mtf"], keys)


def null_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Treats NaN and infinities in ``columns`` as missing."""
    types = dict(df.dtypes)
    return df.withColumns({c: finite_or_null(F.col(c)) for c in columns if types.get(c) in ("double", "float")})


def feature_table(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS, drop_incomplete: bool = True,
                  causal: bool = False) -> DataFrame:
    """Bars with all 95 features; rows with any missing feature are dropped
    (warm-up rows, flat bars, zero-volume bars and the bar after one).

    With ``causal``, features of higher timeframes come from closed higher bars only.
    """
    df = bar_features(bars, keys, "higher_causal" if causal else "higher")
    df = null_non_finite(df, ALL_FEATURES)
    if drop_incomplete:
        df = df.dropna(how="any", subset=ALL_FEATURES)
    return df


def align_features(df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Selects ``names`` in order, adding any absent one as 0.0; keeps ``keep`` columns first."""
    present = set(df.columns)
    cols = [F.col(k) for k in keep]
    cols += [F.col(n) if n in present else F.lit(0.0).alias(n) for n in names]
    return df.select(*cols)


def feature_columns(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> list[str]:
    """Model input columns of a table: everything but keys, time, prices, labels and predictions."""
    skip = set(keys) | {"ts"} | NON_FEATURES
    return [c for c in df.columns if c not in skip and not c.startswith("pred_") and not c.startswith("_")]
