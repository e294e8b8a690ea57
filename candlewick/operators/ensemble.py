"""Blending ensemble member probabilities into buy/hold signals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick import SERIES_KEYS
from candlewick.functions import safe_div

SCORE_KEYS = ("symbol", "timeframe", "bar_time", "model")

# Batch member weights; rf takes NO_SVM_RF when a series has no svm member.
BATCH_WEIGHTS = {"rf": 0.3, "gb": 0.3, "xgb": 0.3, "svm": 0.1, "lstm": 0.3}
NO_SVM_RF = 0.4
# With a sequence member, the classical members (svm's 0.1 always included) share this total.
CLASSICAL_SHARE = 0.7
CLASSICAL = ("rf", "gb", "xgb", "svm")
SEQUENCE_MEMBER = "lstm"

# Live member weights, divided by the sum over the members present on a bar.
LIVE_WEIGHTS = {"rf": 0.3, "gb": 0.3, "xgb": 0.3, "svm": 0.1, "lstm": 0.1}


def current_scores(scores: DataFrame) -> DataFrame:
    """Latest score per (symbol, timeframe, bar_time, model); a NULL latest proba stays NULL."""
    return scores.groupBy(*SCORE_KEYS).agg(F.max_by("proba", "scored_at").alias("proba"))


def first_scores(scores: DataFrame) -> DataFrame:
    """Earliest score per (symbol, timeframe, bar_time, model): later rescores are ignored."""
    return scores.groupBy(*SCORE_KEYS).agg(F.min_by("proba", "scored_at").alias("proba"))


def signal_columns(proba: Column, cutoff: float = 0.5) -> dict[str, Column]:
    """``pred`` (1 above ``cutoff``) and ``signal`` ('buy' or 'hold')."""
    pred = F.when(proba > cutoff, F.lit(1)).otherwise(F.lit(0)).cast("int")
    return {"pred": pred, "signal": F.when(proba > cutoff, F.lit("buy")).otherwise(F.lit("hold"))}


def _weight_expr(model: Column, has_svm: Column, has_lstm: Column, weights: Mapping[str, float]) -> Column:
    base = F.lit(0.0)
    for name, w in weights.items():
        value = F.when(has_svm, F.lit(w)).otherwise(F.lit(NO_SVM_RF)) if name == "rf" else F.lit(w)
        base = F.when(model == name, value).otherwise(base)
    rf_w = F.when(has_svm, F.lit(weights["rf"])).otherwise(F.lit(NO_SVM_RF))
    classical_sum = rf_w + F.lit(weights["gb"] + weights["xgb"] + weights["svm"])
    scale = F.when(has_lstm & model.isin(*CLASSICAL), F.lit(CLASSICAL_SHARE) / classical_sum).otherwise(F.lit(1.0))
    return base * scale


def ensemble_vote(scores: DataFrame, weights: Mapping[str, float] = BATCH_WEIGHTS, cutoff: float = 0.5,
                  keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Batch blend of member probabilities per series bar.

    pred_proba = sum(w*proba over members scoring the bar) / sum(w*coverage
    over members present in the series), where coverage is the share of the
    series' bars a member scores. The denominator is a per-series constant, so
    probabilities can exceed 1 on bars every member scores.

    Plan: the scores are hash-partitioned by series once; the latest-score
    aggregate, the per-series statistics (window functions over the series)
    and the per-bar sums all reuse that partitioning, so the table is shuffled
    a single time. A series holds its scoring period's bars times members.
    """
    series = Window.partitionBy(*keys)
    member = Window.partitionBy(*keys, "model")
    cur = current_scores(scores.repartition(*keys))
    scored = F.col("proba").isNotNull()
    df = cur.withColumns({
        "_n_bars": F.max(F.dense_rank().over(Window.partitionBy(*keys).orderBy("bar_time"))).over(series),
        "_n_scored": F.count("proba").over(member),
        "_first_of_member": F.row_number().over(member.orderBy("bar_time")) == 1,
        "_has_svm": F.max(scored & (F.col("model") == "svm")).over(series),
        "_has_lstm": F.max(scored & (F.col("model") == SEQUENCE_MEMBER)).over(series),
    })
    df = df.withColumn("_w", _weight_expr(F.col("model"), F.col("_has_svm"), F.col("_has_lstm"), weights))
    term = F.when(F.col("_first_of_member") & (F.col("_n_scored") > 0),
                  F.col("_w") * F.col("_n_scored") / F.col("_n_bars")).otherwise(F.lit(0.0))
    df = df.withColumn("_den", F.sum(term).over(series))
    out = df.groupBy(*keys, "bar_time").agg(
        F.sum(F.when(scored, F.col("_w") * F.col("proba"))).alias("_num"),
        F.first("_den").alias("_den"),
    )
    out = out.withColumn("pred_proba", F.coalesce(safe_div(F.col("_num"), F.col("_den")), F.lit(0.0)))
    return out.withColumns(signal_columns(F.col("pred_proba"), cutoff)).select(
        *keys, "bar_time", "pred_proba", "pred", "signal"
    )


def live_vote(scores: DataFrame, weights: Mapping[str, float] = LIVE_WEIGHTS, cutoff: float = 0.5,
              keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Live blend: weighted mean over the members present on each bar.

    ``scores`` holds one row per (keys, bar_time, model) with a non-NULL proba.
    """
    w = F.lit(0.0)
    for name, value in weights.items():
        w = F.when(F.col("model") == name, F.lit(value)).otherwise(w)
    out = (
        scores.withColumn("_w", w)
        .groupBy(*keys, "bar_time")
        .agg(
            safe_div(F.sum(F.col("_w") * F.col("proba")), F.sum("_w")).alias("pred_proba"),
            F.count(F.lit(1)).cast("int").alias("members"),
        )
    )
    return out.withColumns(signal_columns(F.col("pred_proba"), cutoff)).select(
        *keys, "bar_time", "pred_proba", "pred", "signal", "members"
    )


def trade_frame(bars: DataFrame, votes: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Clean bars that have an ensemble vote, with ``pred``, ``pred_proba`` and ``signal``."""
    v = votes.withColumnRenamed("bar_time", "ts").select(*keys, "ts", "pred_proba", "pred", "signal")
    return bars.join(v, [*keys, "ts"], "inner")


def confidence_calibration(scores: DataFrame, bars: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """How often the next bar closes higher, per member, timeframe and tenth of predicted probability.

    Judges each member's first score of a bar and, as model 'ensemble', their
    live blend. Missing values and those outside [0, 1] are left out, as are
    scores of bars without a next one. Gaps between bars are not filled.
    """
    firsts = first_scores(scores).where("proba is not null")
    blend = live_vote(firsts, keys=keys).select(*keys, "bar_time", F.lit("ensemble").alias("model"), F.col("pred_proba").alias("proba"))
    judged = firsts.select(*blend.columns).unionByName(blend).where("proba between 0 and 1")
    following = F.lead("close").over(Window.partitionBy(*keys).orderBy("ts"))
    outcome = bars.select(*keys, F.col("ts").alias("bar_time"), "close", following.alias("next_close")).where("next_close is not null")
    bucket = F.least(F.floor(10 * F.round("proba", 9)), F.lit(9)).cast("int")
    return judged.join(outcome, [*keys, "bar_time"]).groupBy("model", "timeframe", bucket.alias("bucket")).agg(
        F.count("*").alias("scores"),
        F.avg("proba").alias("mean_proba"),
        F.avg((F.col("next_close") > F.col("close")).cast("int")).alias("rise_rate"),
        F.avg(F.col("next_close") / F.col("close") - 1).alias("mean_return"),
    )
