"""Technical indicators expressed as Spark window functions.

Every indicator is a short list of *stages*: dictionaries of column
expressions where a stage may use the columns of earlier stages. A single
indicator applies its stages with one projection each; ``apply_stages`` merges
the stages of many indicators, so a full feature set is built with three
projections no matter how many indicators it holds (cheap to analyse, one
window operator per frame shape). All windows share one partitioning (the
series keys) and one ordering (``ts``), so Spark plans a single exchange and a
single sort for any number of them. Row frames count rows, not elapsed time:
gaps in a series are not filled. Each indicator is NULL until its warm-up rows
exist.

Recursive indicators (exponential means, Wilder smoothing, parabolic SAR) live
in :mod:`candlewick.operators.recursive`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick import SERIES_KEYS
from candlewick.functions import flag, running, safe_div, series_window, trailing

Stages = list[dict[str, Column]]


def O() -> Column:
    return F.col("open")


def H() -> Column:
    return F.col("high")


def L() -> Column:
    return F.col("low")


def C() -> Column:
    return F.col("close")


def V() -> Column:
    return F.col("volume")


def _rn(keys) -> Column:
    """0-based position of the row in its series."""
    return F.row_number().over(series_window(keys)) - 1


def _lag(c: Column, k: int, keys) -> Column:
    return F.lag(c, k).over(series_window(keys))


def _from_row(n: int, value: Column, keys) -> Column:
    """``value`` on rows ``n`` and later, NULL before."""
    return F.when(_rn(keys) >= n, value)


def _hh(n: int, keys) -> Column:
    return F.max(H()).over(trailing(keys, n))


def _ll(n: int, keys) -> Column:
    return F.min(L()).over(trailing(keys, n))


def _true_range_prev(keys) -> Column:
    """max(high, prev close) - min(low, prev close); NULL on the first row."""
    pc = _lag(C(), 1, keys)
    return F.when(pc.isNotNull(), F.greatest(H(), pc) - F.least(L(), pc))


def apply_stages(df: DataFrame, stages: Stages) -> DataFrame:
    """Adds the stages' columns, one projection per stage; drops ``_``-prefixed helpers."""
    temps = []
    for stage in stages:
        if stage:
            df = df.withColumns(stage)
            temps += [n for n in stage if n.startswith("_")]
    return df.drop(*temps) if temps else df


def merge_stages(*lists: Stages) -> Stages:
    """Stage-wise union of several indicators' stages."""
    out: Stages = []
    for stages in lists:
        for i, stage in enumerate(stages):
            while len(out) <= i:
                out.append({})
            out[i].update(stage)
    return out


# ---------------------------------------------------------------- momentum

def stochastic_stages(n: int = 14, smooth: int = 3, keys=SERIES_KEYS) -> Stages:
    k = _from_row(n - 1, 100 * safe_div(C() - _ll(n, keys), _hh(n, keys) - _ll(n, keys)), keys)
    w = trailing(keys, smooth)
    d = F.when(F.count("stoch_k").over(w) == smooth, F.avg("stoch_k").over(w))
    return [{"stoch_k": k}, {"stoch_d": d}]


def williams_r_stages(n: int = 14, keys=SERIES_KEYS) -> Stages:
    r = _from_row(n - 1, -100 * safe_div(_hh(n, keys) - C(), _hh(n, keys) - _ll(n, keys)), keys)
    return [{"williams_r": r}]


def rate_of_change_stages(periods: Sequence[int] = (10, 20), keys=SERIES_KEYS) -> Stages:
    cols = {}
    for n in periods:
        prev = _lag(C(), n, keys)
        cols[f"roc_{n}"] = 100 * safe_div(C() - prev, prev)
    return [cols]


def ultimate_oscillator_stages(periods: Sequence[int] = (7, 14, 28), keys=SERIES_KEYS) -> Stages:
    pc = _lag(C(), 1, keys)
    first = {"_uo_bp": F.when(pc.isNotNull(), C() - F.least(L(), pc)), "_uo_tr": _true_range_prev(keys)}
    parts = []
    for n in periods:
        w = trailing(keys, n)
        parts.append(F.when(F.count("_uo_tr").over(w) == n, safe_div(F.sum("_uo_bp").over(w), F.sum("_uo_tr").over(w))))
    a7, a14, a28 = parts
    return [first, {"ultimate_osc": 100 * (4 * a7 + 2 * a14 + a28) / 7}]


def awesome_oscillator_stages(fast: int = 5, slow: int = 34, keys=SERIES_KEYS) -> Stages:
    m = (H() + L()) / 2
    ao = _from_row(slow - 1, F.avg(m).over(trailing(keys, fast)) - F.avg(m).over(trailing(keys, slow)), keys)
    return [{"awesome_osc": ao}]


# ------------------------------------------------------------------ trend

def sma_stages(periods: Sequence[int] = (10, 20, 50), keys=SERIES_KEYS) -> Stages:
    return [{f"sma_{n}": _from_row(n - 1, F.avg(C()).over(trailing(keys, n)), keys) for n in periods}]


def ichimoku_stages(conv: int = 9, base: int = 26, span_b: int = 52, keys=SERIES_KEYS) -> Stages:
    def mid(n):
        return (_hh(n, keys) + _ll(n, keys)) / 2

    first = {
        "ichimoku_conv": _from_row(conv - 1, mid(conv), keys),
        "ichimoku_base": _from_row(base - 1, mid(base), keys),
        "ichimoku_b": mid(span_b),
    }
    return [first, {"ichimoku_a": (F.col("ichimoku_conv") + F.col("ichimoku_base")) / 2}]


def kst_stages(rocs=(10, 15, 20, 30), smooth=(10, 10, 10, 15), signal: int = 9, keys=SERIES_KEYS) -> Stages:
    first = {f"_kst_roc{i}": safe_div(C(), _lag(C(), k, keys)) - 1 for i, k in enumerate(rocs)}
    total = None
    for i, w_n in enumerate(smooth):
        w = trailing(keys, w_n)
        r = F.when(F.count(f"_kst_roc{i}").over(w) == w_n, F.avg(f"_kst_roc{i}").over(w))
        total = r * (i + 1) if total is None else total + r * (i + 1)
    return [first, {"kst": 100 * total}, {"kst_sig": F.avg("kst").over(trailing(keys, signal))}]


def dpo_stages(n: int = 20, keys=SERIES_KEYS) -> Stages:
    return [{"dpo": _from_row(n - 1, _lag(C(), n // 2 + 1, keys) - F.avg(C()).over(trailing(keys, n)), keys)}]


def vortex_stages(n: int = 14, keys=SERIES_KEYS) -> Stages:
    first = {
        "_vx_pos": F.abs(H() - _lag(L(), 1, keys)),
        "_vx_neg": F.abs(L() - _lag(H(), 1, keys)),
        "_vx_tr": _true_range_prev(keys),
    }
    w = trailing(keys, n)
    tr = F.sum("_vx_tr").over(w)
    return [first, {
        "vortex_pos": _from_row(n, safe_div(F.sum("_vx_pos").over(w), tr), keys),
        "vortex_neg": _from_row(n, safe_div(F.sum("_vx_neg").over(w), tr), keys),
    }]


# ------------------------------------------------------------- volatility

def bollinger_stages(n: int = 20, k: float = 2.0, keys=SERIES_KEYS) -> Stages:
    w = trailing(keys, n)
    first = {"bb_mid": _from_row(n - 1, F.avg(C()).over(w), keys),
             "_bb_sd": _from_row(n - 1, F.stddev_pop(C()).over(w), keys)}
    mid, sd = F.col("bb_mid"), F.col("_bb_sd")
    high, low = mid + k * sd, mid - k * sd
    return [first, {
        "bb_high": high,
        "bb_low": low,
        "bb_width": safe_div(high - low, mid),
        "bb_pct": F.when(sd != 0, safe_div(C() - low, high - low)),
    }]


def keltner_stages(n: int = 20, keys=SERIES_KEYS) -> Stages:
    w = trailing(keys, n)
    high = F.avg((4 * H() - 2 * L() + C()) / 3).over(w)
    low = F.avg((4 * L() - 2 * H() + C()) / 3).over(w)
    width = _from_row(n - 1, safe_div(high - low, F.avg((H() + L() + C()) / 3).over(w)), keys)
    return [{"kc_high": high, "kc_low": low, "kc_width": width}]


def donchian_stages(n: int = 20, keys=SERIES_KEYS) -> Stages:
    first = {"dc_high": _from_row(n - 1, _hh(n, keys), keys), "dc_low": _from_row(n - 1, _ll(n, keys), keys)}
    return [first, {"dc_mid": (F.col("dc_high") + F.col("dc_low")) / 2}]


# ----------------------------------------------------------------- volume

def _clv() -> Column:
    return F.when(H() == L(), F.lit(0.0)).otherwise(safe_div((C() - L()) - (H() - C()), H() - L()))


def obv_stages(keys=SERIES_KEYS) -> Stages:
    contrib = F.when(C() < _lag(C(), 1, keys), -V()).otherwise(V())
    return [{"_obv_c": F.coalesce(contrib, F.lit(0.0))}, {"obv": F.sum("_obv_c").over(running(keys))}]


def mfi_stages(n: int = 14, keys=SERIES_KEYS) -> Stages:
    tp = (H() + L() + C()) / 3
    prev_tp = _lag(tp, 1, keys)
    flow = F.coalesce(tp * V(), F.lit(0.0))
    first = {
        "_mfi_pos": F.when(tp > prev_tp, flow).otherwise(F.lit(0.0)),
        "_mfi_neg": F.when(tp < prev_tp, flow).otherwise(F.lit(0.0)),
        "_mfi_rn": _rn(keys),
    }
    w = trailing(keys, n)
    pos, neg = F.sum("_mfi_pos").over(w), F.sum("_mfi_neg").over(w)
    return [first, {"mfi": F.when(F.col("_mfi_rn") >= n - 1, 100 * safe_div(pos, pos + neg))}]


def acc_dist_stages(keys=SERIES_KEYS) -> Stages:
    return [{"ad": F.sum(F.coalesce(_clv() * V(), F.lit(0.0))).over(running(keys))}]


def cmf_stages(n: int = 20, keys=SERIES_KEYS) -> Stages:
    w = trailing(keys, n)
    return [{"cmf": _from_row(n - 1, safe_div(F.sum(_clv() * V()).over(w), F.sum(V()).over(w)), keys)}]


def ease_of_movement_stages(scale: float = 1e8, keys=SERIES_KEYS) -> Stages:
    move = (H() - _lag(H(), 1, keys)) + (L() - _lag(L(), 1, keys))
    return [{"eom": safe_div(scale * move * (H() - L()), 2 * V())}]


def vpt_stages(keys=SERIES_KEYS) -> Stages:
    contrib = F.coalesce(V() * (safe_div(C(), _lag(C(), 1, keys)) - 1), F.lit(0.0))
    first = {"_vpt_rn": _rn(keys)}
    first["_vpt_c"] = F.when(_rn(keys) >= 1, contrib)
    return [first, {"vpt": F.when(F.col("_vpt_rn") >= 1, F.sum("_vpt_c").over(running(keys)))}]


def nvi_stages(start: float = 1000.0, keys=SERIES_KEYS) -> Stages:
    factor = F.when(V() < _lag(V(), 1, keys), safe_div(C(), _lag(C(), 1, keys))).otherwise(F.lit(1.0))
    return [{"_nvi_f": F.coalesce(factor, F.lit(1.0))}, {"nvi": start * F.product("_nvi_f").over(running(keys))}]


# ------------------------------------------------------- returns and lags

def price_changes_stages(keys=SERIES_KEYS) -> Stages:
    return [{
        "close_pct_change": safe_div(C(), _lag(C(), 1, keys)) - 1,
        "open_pct_change": safe_div(O(), _lag(O(), 1, keys)) - 1,
        "volume_pct_change": safe_div(V(), _lag(V(), 1, keys)) - 1,
        "high_low_diff": safe_div(H() - L(), L()),
        "close_open_diff": safe_div(F.abs(C() - O()), O()),
        "close_to_high": safe_div(H() - C(), H() - L()),
        "close_to_low": safe_div(C() - L(), H() - L()),
    }]


def lag_features_stages(lags=(1, 2, 3, 5), periods=(2, 3, 5, 10), keys=SERIES_KEYS) -> Stages:
    cols = {}
    for k in lags:
        cols[f"close_lag_{k}"] = _lag(C(), k, keys)
    for k in lags:
        cols[f"close_pct_lag_{k}"] = safe_div(_lag(C(), k, keys), _lag(C(), k + 1, keys)) - 1
    for k in lags:
        cols[f"volume_lag_{k}"] = _lag(V(), k, keys)
    for p in periods:
        cols[f"return_{p}"] = safe_div(C(), _lag(C(), p, keys)) - 1
    return [cols]


# ------------------------------------------------------------- patterns

def candle_patterns_stages(doji_ratio: float = 0.1, keys=SERIES_KEYS) -> Stages:
    body = F.abs(C() - O())
    o1, c1 = _lag(O(), 1, keys), _lag(C(), 1, keys)
    o2, c2 = _lag(O(), 2, keys), _lag(C(), 2, keys)
    body1, body2 = F.abs(c1 - o1), F.abs(c2 - o2)
    hammer = (
        (L() < O()) & (L() < C()) & ((H() - C() < 0.3 * body) | (H() - O() < 0.3 * body)) & (C() > O())
        & (O() - L() > 2 * body)
    ) | ((O() > C()) & (C() - L() > 2 * body))
    return [{
        "doji": flag((H() != L()) & (safe_div(body, H() - L()) < doji_ratio)),
        "hammer": flag(hammer),
        "engulfing": flag((C() > O()) & (o1 > c1) & (C() > o1) & (O() < c1)),
        "morning_star": flag((c2 < o2) & (body1 < 0.3 * body2) & (C() > O()) & (C() > (o2 + c2) / 2)),
    }]


def interaction_columns() -> dict[str, Column]:
    """rsi_sma_cross (+1/-1, -1 when either side is NULL), macd*rsi_14 and adx*rsi_14."""
    rsi = F.col("rsi_14")
    return {
        "rsi_sma_cross": F.when(rsi > F.col("sma_20"), F.lit(1)).otherwise(F.lit(-1)).cast("int"),
        "macd_rsi": F.col("macd") * rsi,
        "adx_rsi": F.col("adx") * rsi,
    }


# ------------------------------------------------- DataFrame-level versions

def _one(stages_fn):
    def apply(df: DataFrame, *args, keys: Sequence[str] = SERIES_KEYS, **kw) -> DataFrame:
        return apply_stages(df, stages_fn(*args, keys=keys, **kw))

    apply.__name__ = stages_fn.__name__.replace("_stages", "")
    apply.__doc__ = f"Adds the columns of ``{apply.__name__}`` to a bar table (see the module notes)."
    return apply


stochastic = _one(stochastic_stages)
williams_r = _one(williams_r_stages)
rate_of_change = _one(rate_of_change_stages)
ultimate_oscillator = _one(ultimate_oscillator_stages)
awesome_oscillator = _one(awesome_oscillator_stages)
sma = _one(sma_stages)
ichimoku = _one(ichimoku_stages)
kst = _one(kst_stages)
dpo = _one(dpo_stages)
vortex = _one(vortex_stages)
bollinger = _one(bollinger_stages)
keltner = _one(keltner_stages)
donchian = _one(donchian_stages)
obv = _one(obv_stages)
mfi = _one(mfi_stages)
acc_dist = _one(acc_dist_stages)
cmf = _one(cmf_stages)
ease_of_movement = _one(ease_of_movement_stages)
vpt = _one(vpt_stages)
nvi = _one(nvi_stages)
price_changes = _one(price_changes_stages)
lag_features = _one(lag_features_stages)
candle_patterns = _one(candle_patterns_stages)


def indicator_interactions(df: DataFrame) -> DataFrame:
    """Adds rsi_sma_cross, macd_rsi and adx_rsi; needs rsi_14, sma_20, macd and adx."""
    return df.withColumns(interaction_columns())
