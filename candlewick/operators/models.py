"""Direction classifiers on MLlib: datasets, ensemble members, fitting and scoring.

One pooled model is fitted over all series passed in (filter to one symbol to
fit per symbol). Members are ordinary ``Pipeline`` estimators, so any Spark ML
classifier can take a member's slot.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick import SERIES_KEYS
from candlewick.operators import indicators as ind
from candlewick.operators import labels
from candlewick.operators.recursive import recursive_indicators
from candlewick.operators.stats import standardize

PRICE = ["close_pct_change", "open_pct_change", "volume_pct_change", "high_low_diff", "close_open_diff",
         "close_to_high", "close_to_low"]
LAGS = ([f"close_lag_{k}" for k in (1, 2, 3, 5)] + [f"close_pct_lag_{k}" for k in (1, 2, 3, 5)]
        + [f"volume_lag_{k}" for k in (1, 2, 3, 5)] + [f"return_{p}" for p in (2, 3, 5, 10)])
OSC = ["rsi_7", "rsi_14", "rsi_21", "macd", "macd_signal", "macd_diff", "bb_high", "bb_low", "bb_mid", "bb_width",
       "bb_pct", "atr", "atr_pct"]
DIRECTION_FEATURES = PRICE + LAGS + OSC

CLASSICAL_MEMBERS = ("rf", "gb", "xgb")
SVM_MAX_TRAIN_ROWS = 10_000
SEQUENCE_MIN_TRAIN_ROWS = 1_000


def _with_direction_features(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    df = ind.price_changes(bars, keys=keys)
    df = ind.lag_features(df, keys=keys)
    df = ind.bollinger(df, keys=keys)
    return recursive_indicators(df, ["rsi", "macd", "atr"], keys)


def direction_features(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The direction model's inputs for every bar that has them all, the newest and sideways bars included.

    This is what to score: it needs no later bar.
    """
    df = _with_direction_features(bars, keys).dropna(how="any", subset=DIRECTION_FEATURES)
    return df.select(*keys, "ts", *DIRECTION_FEATURES)


def direction_dataset(bars: DataFrame, threshold: float = 0.001, test_fraction: float = 0.2,
                      keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Rows to learn from: thresholded next-bar labels with price, lag and oscillator features and a chronological split.

    Features are computed on every bar first; rows with a missing feature are
    then dropped and the last ``test_fraction`` of each series' rows is 'test'.
    """
    df = labels.label_threshold(_with_direction_features(bars, keys), threshold, keys)
    df = df.dropna(how="any", subset=DIRECTION_FEATURES)
    df = labels.chrono_split(df, test_fraction, keys)
    return df.select(*keys, "ts", *DIRECTION_FEATURES, "target", "split").withColumn(
        "label", F.col("target").cast("double")
    )


def member_estimator(name: str, seed: int = 42, forest_depth: int = 10):
    """The classifier of an ensemble member (features in ``features``, label in ``label``)."""
    if name == "rf":
        return RandomForestClassifier(numTrees=100, featureSubsetStrategy="0.7", maxDepth=forest_depth, seed=seed,
                                      maxMemoryInMB=1024)
    if name == "gb":
        return GBTClassifier(maxIter=100, stepSize=0.1, maxDepth=5, seed=seed)
    if name == "xgb":
        return GBTClassifier(maxIter=100, stepSize=0.1, maxDepth=5, subsamplingRate=0.8, minInfoGain=1e-4, seed=seed)
    raise ValueError(f"unknown ensemble member {name!r}")


def fit_kernel_member(train: DataFrame, features: Sequence[str], seed: int = 42) -> PipelineModel:
    """The RBF classifier as a member: random Fourier features, a linear SVM with balanced classes, and a
    logistic model that turns its margin into a probability. ``features`` are expected as z-scores, as columns or as ``assembled``."""
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    rows = sum(counts.values())
    weight = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, rows / (len(counts) * n))])
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    classifier = Pipeline(stages=[
        RandomFourierFeatures(gamma=1.0 / len(features), seed=seed),
        LinearSVC(featuresCol="fourier", predictionCol="side", rawPredictionCol="margin", weightCol="weight",
                  regParam=1.0 / max(rows, 1), maxIter=100),
        LogisticRegression(featuresCol="margin", weightCol="weight"),
    ])
    vectors = train if "features" in train.columns else assembler.transform(train)
    return PipelineModel([assembler, *classifier.fit(vectors.withColumn("weight", weight[F.col("label")])).stages])


def assembled(train: DataFrame, features: Sequence[str], keep: Sequence[str] = ("label",)) -> DataFrame:
    """``keep`` and the vector of ``features``: what a tree is fitted on, in many passes. Worth caching."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(train).select(*keep, "features")


def fit_pipeline(classifier, train: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fits a classifier on ``features``, assembled into a vector unless ``train`` comes from ``assembled``, and ``label``."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    if "features" in train.columns:
        return PipelineModel([assembler, classifier.fit(train)])
    return Pipeline(stages=[assembler, classifier]).fit(train)


def fit_member(name: str, train: DataFrame, features: Sequence[str], seed: int = 42, forest_depth: int = 10) -> PipelineModel:
    """Fits one member as a pipeline: assemble the feature columns, then classify."""
    if name == "svm":
        return fit_kernel_member(train, features, seed)
    return fit_pipeline(member_estimator(name, seed, forest_depth), train, features)


def class_one_proba(model: Transformer, df: DataFrame, name: str, keep: Sequence[str] = ()) -> DataFrame:
    """Adds ``proba_{name}`` (probability of class 1) and ``pred_{name}``; of the model's own columns only ``keep`` stay."""
    scored = model.transform(df)
    proba = vector_to_array(F.col("probability"))[1]
    out = scored.withColumn(f"proba_{name}", proba)
    out = out.withColumn(f"pred_{name}", F.when(F.col(f"proba_{name}") > 0.5, 1).otherwise(0).cast("int"))
    own = ("features", "fourier", "side", "margin", "rawPrediction", "probability", "prediction")
    return out.drop(*[c for c in own if c not in keep])


def predictions(scored: DataFrame, name: str, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Standard prediction output: keys, ts, target, proba, pred."""
    return scored.select(*keys, "ts", "target", F.col(f"proba_{name}").alias("proba"),
                         F.col(f"pred_{name}").alias("pred"))


def fit_and_score(name: str, data: DataFrame, features: Sequence[str] = DIRECTION_FEATURES) -> DataFrame:
    """Fits member ``name`` on the 'train' rows and scores the 'test' rows."""
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    model = fit_member(name, train, features)
    return predictions(class_one_proba(model, test, name), name)


def importances(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """(feature, importance) pairs of a fitted tree member; the importances sum to 1."""
    vec = model.stages[-1].featureImportances.toArray()
    return list(zip(features, (float(v) for v in vec)))


def most_important(pairs: Sequence[tuple[str, float]], keep: int) -> list[tuple[str, float]]:
    """The ``keep`` pairs of the greatest importance, best first; ties by name."""
    return sorted(pairs, key=lambda p: (-p[1], p[0]))[:keep]


def best_half(pairs: Sequence[tuple[str, float]]) -> list[tuple[str, float]]:
    """The better half of the features by importance, at least three."""
    return most_important(pairs, max(3, len(pairs) // 2))


# ---------------------------------------------------------------- kernel member

class RandomFourierFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that adds ``fourier``, ``dims`` random Fourier features of ``features`` for an RBF kernel."""

    gamma = Param(Params._dummy(), "gamma", "kernel width", TypeConverters.toFloat)
    dims = Param(Params._dummy(), "dims", "number of random features", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the random directions", TypeConverters.toInt)

    def __init__(self, gamma: float = 1.0, dims: int = 200, seed: int = 42):
        super().__init__()
        self._set(gamma=gamma, dims=dims, seed=seed)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        gamma, dims, seed = (self.getOrDefault(p) for p in (self.gamma, self.dims, self.seed))

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def project(vectors: pd.Series) -> pd.Series:
            x = np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, 1))
            rng = np.random.default_rng(seed)
            w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(x.shape[1], dims))
            return pd.Series(list(math.sqrt(2.0 / dims) * np.cos(x @ w + rng.uniform(0.0, 2.0 * math.pi, size=dims))))

        return dataset.withColumn("fourier", array_to_vector(project(vector_to_array("features"))))


def random_fourier_features(df: DataFrame, features: Sequence[str], gamma: float, dims: int = 200,
                            seed: int = 42, out: str = "rff") -> DataFrame:
    """Maps features to ``dims`` random Fourier features approximating an RBF kernel
    exp(-gamma*|x-y|^2) (Rahimi and Recht, 2007). Arrow-batched matrix product."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(len(features), dims))
    b = rng.uniform(0.0, 2.0 * math.pi, size=dims)
    scale = math.sqrt(2.0 / dims)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def project(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy("float64") for c in cols])
        z = scale * np.cos(x @ w + b)
        return pd.Series(list(z))

    return df.withColumn(out, project(*[F.col(c) for c in features]))


def kernel_svm_scores(data: DataFrame, features: Sequence[str] = DIRECTION_FEATURES, c: float = 1.0,
                      keys: Sequence[str] = SERIES_KEYS, max_train_rows: int = SVM_MAX_TRAIN_ROWS) -> DataFrame:
    """Class-balanced RBF classifier with Platt-calibrated probabilities on the 'test' rows.

    Features are z-scored per series; gamma = 1/(features * variance of the
    scaled values). Returns no rows when the pooled training set has
    ``max_train_rows`` rows or more.
    """
    n_train = data.filter(F.col("split") == "train").count()
    if n_train == 0 or n_train >= max_train_rows:
        return data.select(*keys, "ts", "target", F.lit(0.0).alias("proba"), F.lit(0).alias("pred")).limit(0)
    z = standardize(data, features, keys, prefix="z_")
    zcols = [f"z_{f}" for f in features]
    train = z.filter(F.col("split") == "train")
    stats = train.select(F.explode(F.array(*zcols)).alias("v")).agg(F.var_pop("v").alias("var")).first()
    var = stats["var"] or 1.0
    gamma = 1.0 / (len(features) * var)
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    weight = F.lit(0.0)
    for lab, n in counts.items():
        weight = F.when(F.col("label") == lab, F.lit(n_train / (len(counts) * n))).otherwise(weight)
    z = random_fourier_features(z.fillna(0.0, subset=zcols), zcols, gamma).withColumn(
        "features", array_to_vector("rff")).withColumn("weight", weight)
    svm = LinearSVC(regParam=1.0 / (c * n_train), weightCol="weight", maxIter=100).fit(
        z.filter(F.col("split") == "train"))
    margins = svm.transform(z).withColumn("margin", vector_to_array("rawPrediction")[1])
    platt_in = VectorAssembler(inputCols=["margin"], outputCol="m").transform(margins)
    platt = LogisticRegression(featuresCol="m", labelCol="label", weightCol="weight", predictionCol="_platt_pred",
                               rawPredictionCol="_platt_raw", probabilityCol="_platt_proba").fit(
        platt_in.filter(F.col("split") == "train"))
    scored = platt.transform(platt_in.filter(F.col("split") == "test"))
    proba = vector_to_array("_platt_proba")[1]
    return scored.select(*keys, "ts", "target", proba.alias("proba"),
                         F.when(proba > 0.5, 1).otherwise(0).cast("int").alias("pred"))


# ------------------------------------------------------------ sequence member

def sequence_dataset(bars: DataFrame, n: int = 10, test_fraction: float = 0.2,
                     keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Previous-``n``-bar OHLCV sequences, z-scored per series and column, with a chronological split."""
    cols = ["open", "high", "low", "close", "volume"]
    z = standardize(bars, cols, keys, prefix="z_")
    z = labels.label_direction(z, keys)
    seq = labels.feature_sequences(z, n, [f"z_{c}" for c in cols], keys)
    seq = labels.chrono_split(seq, test_fraction, keys)
    return seq.select(*keys, "ts", "sequence", "target", "split").withColumn("label", F.col("target").cast("double"))


def _best_penalty(train: DataFrame, keys: Sequence[str], penalties: Sequence[float] = (1e6, 1.0, 0.1, 0.01)) -> LogisticRegression:
    """A logistic model with the penalty that does best on the latest fifth of the training rows.

    The greatest leaves only the base rate. Weaker ones have to beat it by a clear margin (two standard errors), so noise is not learnt.
    """
    inner = labels.chrono_split(train.drop("split"), keys=keys).select("features", "label", "split").persist()
    held = inner.where("split = 'test'")
    best, best_rate, rows = penalties[0], -1.0, max(held.count(), 1)
    for penalty in penalties:
        scored = LogisticRegression(regParam=penalty).fit(inner.where("split = 'train'")).transform(held)
        rate = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] or 0.0
        if rate > best_rate + 1.0 / math.sqrt(rows) or best_rate < 0:
            best, best_rate = penalty, rate
    inner.unpersist()
    return LogisticRegression(regParam=best, maxIter=100)


def sequence_scores(seq: DataFrame, hidden: Sequence[int] | None = None, keys: Sequence[str] = SERIES_KEYS,
                    min_train_rows: int = SEQUENCE_MIN_TRAIN_ROWS, seed: int = 42, n_inputs: int = 50) -> DataFrame:
    """A pooled classifier over the flattened sequences; scores the 'test' rows.

    By default a logistic model over all 10x5 inputs, so strongly regularised that it falls
    back to the base rate when the sequences carry no signal; pass ``hidden``
    layer sizes for a multilayer perceptron instead. Returns no rows when fewer
    than ``min_train_rows`` training rows exist. A NULL inside a sequence is
    read as 0 (the series mean after scaling).
    """
    flat = seq.withColumn(
        "features",
        array_to_vector(F.transform(F.flatten("sequence"), lambda v: F.coalesce(v, F.lit(0.0)))),
    )
    train = flat.filter(F.col("split") == "train")
    n_train = train.count()
    empty = flat.select(*keys, "ts", "target", F.lit(0.0).alias("proba"), F.lit(0).alias("pred")).limit(0)
    if n_train < min_train_rows:
        return empty
    if hidden:
        est = MultilayerPerceptronClassifier(layers=[n_inputs, *hidden, 2], maxIter=200, seed=seed, blockSize=128)
    else:
        est = _best_penalty(train, keys)
    model = est.fit(train)
    scored = model.transform(flat.filter(F.col("split") == "test"))
    proba = vector_to_array("probability")[1]
    return scored.select(*keys, "ts", "target", proba.alias("proba"),
                         F.when(proba > 0.5, 1).otherwise(0).cast("int").alias("pred"))


def blend(scored: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Weighted mean of member probabilities present as ``proba_{name}`` columns."""
    num = sum(F.col(f"proba_{m}") * w for m, w in weights.items())
    den = sum(weights.values())
    out = scored.withColumn("pred_proba", num / den)
    return out.withColumn("pred", F.when(F.col("pred_proba") > 0.5, 1).otherwise(0).cast("int"))
