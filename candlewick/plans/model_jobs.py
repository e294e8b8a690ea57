"""Model jobs: direction classifiers, walk-forward validation, bundles and scoring."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import SERIES_KEYS
from candlewick.operators import ensemble as ens
from candlewick.operators import features as feat
from candlewick.operators import models as M
from candlewick.operators import reports as rep
from candlewick.operators import trades as tr
from candlewick.operators import walk_forward as wf
from candlewick.operators.labels import walk_forward_folds
from candlewick.operators.metrics import fold_metrics
from candlewick.operators.stats import apply_scaler, scaler_stats
from candlewick.plans.common import KEY_COLS, load_ohlcv
from candlewick.session import run_dir
from candlewick.sources.model_store import latest_bundle, save_bundle

KEYS = list(SERIES_KEYS)
FIT_PARALLELISM = 16


def _dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.direction_dataset(load_ohlcv(spark, data_dir))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the work folder and read back, so that later jobs don't compute it again."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fitted(fit, data: DataFrame):
    """Runs ``fit`` on ``data``, which is stored first. Scores that it returns are stored as well.

    Fitting runs thousands of small jobs over the rows. Read back from files, small tables
    have few partitions, and the partitions of large ones stay small. The rows are not cached
    here: models keep their own compact copy for those jobs, which needs the memory.
    """
    result = fit(_stored(data, "training-rows"))
    return _stored(result, "scores") if isinstance(result, DataFrame) else result


def random_forest_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled random forest (100 trees, 70% of features per split, seed 42) scored on held-out rows."""
    return _fitted(lambda d: M.fit_and_score("rf", d), _dataset(spark, data_dir))


def boosted_trees_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 rounds, rate 0.1, depth 5) scored on held-out rows."""
    return _fitted(lambda d: M.fit_and_score("gb", d), _dataset(spark, data_dir))


def regularized_boosting_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees with 0.8 row subsampling and a minimum split gain, scored on held-out rows."""
    return _fitted(lambda d: M.fit_and_score("xgb", d), _dataset(spark, data_dir))


def kernel_svm_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced RBF classifier (random Fourier features) below 10,000 training rows."""
    return _fitted(M.kernel_svm_scores, _dataset(spark, data_dir))


def sequence_classifier_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction from the previous ten bars' scaled OHLCV, with at least 1,000 training rows."""
    return M.sequence_scores(M.sequence_dataset(load_ohlcv(spark, data_dir)))


def _importances(spark: SparkSession, data_dir: str, folder: str | None) -> list[tuple[str, float]]:
    """Importances stored with the newest bundle under ``folder``, or those of a forest fitted now."""
    bundle = latest_bundle(spark, _bundle_root(spark, folder)) if folder else None
    if bundle is not None:
        return list(zip(bundle.features, bundle.importances))
    train = _dataset(spark, data_dir).filter(F.col("split") == "train")
    return M.importances(_fitted(lambda d: M.fit_member("rf", d, M.DIRECTION_FEATURES), train), M.DIRECTION_FEATURES)


def _ranked(spark: SparkSession, pairs: list[tuple[str, float]]) -> DataFrame:
    rows = [(i + 1, name, value) for i, (name, value) in enumerate(pairs)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def feature_importance(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The 15 most important features of the direction forest, ranked; of the one stored under ``folder`` if there is one."""
    return _ranked(spark, M.most_important(_importances(spark, data_dir, folder), 15))


def top_features(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The best half of the features by importance (at least three), for retraining.

    Importances are those stored under ``folder``; without any, a forest is fitted.
    """
    return _ranked(spark, M.best_half(_importances(spark, data_dir, folder)))


def _fit_all(jobs: list[tuple[str, str, DataFrame]], features: list[str]) -> dict:
    """Fits (key, member, train) jobs concurrently; Spark runs jobs from several threads at once."""
    def one(job):
        key, name, train = job
        return key, M.fit_member(name, train, features)

    with ThreadPoolExecutor(max_workers=FIT_PARALLELISM) as pool:
        return dict(pool.map(one, jobs))


def _fold_blocks(data: DataFrame, k: int) -> DataFrame:
    """Each row once, with the fold that tests it as ``fold``; -1 for those that all folds train on.

    Fold f trains on the rows of all blocks before f."""
    folds = walk_forward_folds(data, k).where("role = 'test' or fold = 0")
    return folds.withColumn("fold", F.when(F.col("role") == "test", F.col("fold")).otherwise(-1)).drop("role")


def _fold_models(blocks: DataFrame, members, k: int, features: list[str]) -> dict:
    """Each member fitted on each fold's training rows, all submitted together so that Spark runs them side by side.

    Many small jobs run at once, so each gets few partitions."""
    sizes = {r["fold"]: r["count"] for r in blocks.groupBy("fold").count().collect()}
    jobs = []
    for f in range(k):
        rows = sum(n for block, n in sizes.items() if block < f)
        train = blocks.where(F.col("fold") < f).coalesce(max(1, rows // wf.ROWS_PER_PARTITION))
        jobs += [((f, m), m, train) for m in members]
    return _fit_all(jobs, features)


def _blended(models: dict, fold: int, rows: DataFrame, members) -> DataFrame:
    """``rows`` of assembled features with each member's prediction and their blend."""
    for m in members:
        rows = M.class_one_proba(models[(fold, m)].stages[-1], rows, m, keep=("features",))
    return M.blend(rows, {m: wf.WEIGHTS[m] for m in members})


def cross_validate(data: DataFrame, members=M.CLASSICAL_MEMBERS, k: int = 5,
                   features: list[str] = M.DIRECTION_FEATURES) -> DataFrame:
    """Fits every member on each walk-forward fold's training rows (pooled over series)
    and reports per-fold metrics of each member and of their blend on the test rows.

    The rows stay cached, each once, until the metrics, a few rows, are computed.
    """
    blocks = M.assembled(_fold_blocks(data.drop("split"), k), features, ("fold", "target", "label")).persist()
    try:
        models = _fold_models(blocks, members, k, features)
        parts = []
        for f in range(k):
            scored = _blended(models, f, blocks.where(F.col("fold") == f), members)
            named = [F.struct(F.lit(m).alias("model"), F.col(f"pred_{m}").alias("pred")) for m in members]
            named.append(F.struct(F.lit("blend").alias("model"), F.col("pred")))
            parts.append(scored.select("fold", "target", F.explode(F.array(*named)).alias("p")).select("p.*", "fold", "target"))
        metrics = fold_metrics(reduce(DataFrame.unionByName, parts), ["model", "fold"])
        rows = metrics.collect()
    finally:
        blocks.unpersist()
    return data.sparkSession.createDataFrame(rows, metrics.schema)


def walk_forward_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold accuracy, precision, recall and F1 of each classical member and of their blend."""
    return _fitted(cross_validate, _dataset(spark, data_dir))


def _bundle_inputs(data: DataFrame, features: list[str]) -> tuple[DataFrame, DataFrame]:
    scaler = scaler_stats(data, features).persist()
    return scaler, M.assembled(apply_scaler(data, scaler, features), features).persist()


def train_bundle(spark: SparkSession, data: DataFrame, root: str, features: list[str] | None = None) -> str:
    """Scales per series, fits the classical members on all rows and stores them as a bundle."""
    features = list(features or M.DIRECTION_FEATURES)
    scaler, scaled = _bundle_inputs(data, features)
    try:
        models = _fit_all([(m, m, scaled) for m in M.CLASSICAL_MEMBERS], features)
        imp = [v for _, v in M.importances(models["rf"], features)]
        return save_bundle(spark, root, models, features, imp, scaler)
    finally:
        scaled.unpersist()
        scaler.unpersist()


def model_training(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Fits the ensemble on all labelled bars and stores models, scaling, feature order and importances under ``folder``.

    Returns how the same training did in the past: accuracy, precision, recall
    and F1 of each member and of their blend on each walk-forward fold."""
    rows = _stored(wf.strategy_rows(load_ohlcv(spark, data_dir)), "strategy-rows")
    ensembles = wf.fit_ensembles(rows, [*wf.training_times(rows), None])
    final = ensembles.pop(None, None)
    if final is not None:
        save_bundle(spark, _bundle_root(spark, folder), final.members, final.features, final.importances, final.scaler)
    scored = wf.scored_blocks(rows, ensembles)
    if scored is None:
        return fold_metrics(rows.limit(0).select("fold", "target", F.lit("").alias("model"), F.lit(0).alias("pred")), ["model", "fold"])
    preds = {**{m: f"pred_{m}" for m in M.CLASSICAL_MEMBERS}, "blend": "pred"}
    named = F.array(*[F.struct(F.lit(m).alias("model"), F.col(c).alias("pred")) for m, c in preds.items()])
    judged = scored.where("target is not null").select("fold", "target", F.explode(named).alias("p")).select("fold", "target", "p.*")
    return _stored(fold_metrics(judged, ["model", "fold"]), "fold-metrics")


def score_bundle(bundle, df: DataFrame) -> DataFrame:
    """Per-member probabilities and predictions of a bundle on aligned, scaled rows."""
    aligned = feat.align_features(df, bundle.features, keep=[c for c in df.columns if c not in bundle.features])
    scaled = apply_scaler(aligned, bundle.scaler, bundle.features) if bundle.scaler is not None else aligned
    for name, model in bundle.members.items():
        scaled = M.class_one_proba(model, scaled, name)
    return scaled


def _bundle_for(spark: SparkSession, data: DataFrame, root: str):
    """The newest usable bundle under ``root``; retrains when it is missing or its features are unknown."""
    bundle = latest_bundle(spark, root)
    if bundle is None or not set(bundle.features) <= {*data.columns, *feat.ALL_FEATURES}:
        _fitted(lambda d: train_bundle(spark, d, root), data)
        bundle = latest_bundle(spark, root)
    return bundle


def _scoring_rows(bars: DataFrame, bundle) -> DataFrame:
    """Every bar that has all the features of ``bundle``."""
    if set(bundle.features) <= set(M.DIRECTION_FEATURES):
        return M.direction_features(bars)
    table = feat.feature_table(bars, drop_incomplete=False, causal=True)
    return table.select(*KEY_COLS, *bundle.features).dropna(how="any", subset=bundle.features)


def _bundle_root(spark: SparkSession, folder: str | None) -> str:
    return os.path.join(folder or run_dir(spark, "models"), "bundles")


def model_reload_score(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Loads the newest bundle under ``folder`` (training one if missing or broken) and scores every bar with features."""
    bars = load_ohlcv(spark, data_dir)
    bundle = _bundle_for(spark, M.direction_dataset(bars), _bundle_root(spark, folder))
    weights = wf.WEIGHTS_WITH_SVM if "svm" in bundle.members else wf.WEIGHTS
    blended = M.blend(score_bundle(bundle, _scoring_rows(bars, bundle)), {m: weights[m] for m in bundle.members})
    return blended.withColumns(ens.signal_columns(F.col("pred_proba"))).select(
        *KEY_COLS, *[f"proba_{m}" for m in bundle.members], "pred_proba", "pred", "signal"
    )


def score_models(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each stored member's probability and prediction on the aligned feature rows."""
    bars = load_ohlcv(spark, data_dir)
    bundle = _bundle_for(spark, M.direction_dataset(bars), _bundle_root(spark, folder))
    cols = [c for m in bundle.members for c in (f"proba_{m}", f"pred_{m}")]
    return score_bundle(bundle, _scoring_rows(bars, bundle)).select(*KEY_COLS, *cols)


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-table rows reduced to the direction model's features in training order
    (absent ones added as 0)."""
    table = feat.feature_table(load_ohlcv(spark, data_dir))
    return feat.align_features(table, M.DIRECTION_FEATURES, keep=KEY_COLS)


def _honest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of all test blocks with ``fold``, ``proba`` and ``signal`` from ensembles that saw only the past."""
    bars = load_ohlcv(spark, data_dir)
    rows = _stored(wf.strategy_rows(bars), "strategy-rows")
    scored = wf.scored_blocks(rows, wf.fit_ensembles(rows, wf.training_times(rows)))
    signal = F.when(F.col("proba") > 0.5, "buy").otherwise("hold")
    return _stored(bars.join(wf.honest_probabilities(rows, scored).withColumn("signal", signal), KEY_COLS), "honest-signals")


def walk_forward_backtest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Backtest on honest scores: each bar's probability, signal and the account's value after trading on them.

    Closed positions are written under ``folder``, by symbol."""
    frame = _honest_signals(spark, data_dir)
    tr.write_positions(tr.trade_positions(frame), os.path.join(folder or run_dir(spark, "walk_forward"), "positions"))
    equity = tr.equity_curve(frame).withColumnRenamed("date", "ts")
    return frame.select(*KEY_COLS, "fold", "proba", "signal").join(equity, KEY_COLS)


def strategy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch run for all symbols: bars, features, labels, models, signals,
    trades and one summary row per series. Each bar is scored by models fitted on earlier bars only."""
    frame = _honest_signals(spark, data_dir)
    positions = tr.trade_positions(frame)
    series = frame.select(*KEYS).distinct()
    stats = rep.trade_stats(positions, series)
    return rep.run_summary(stats, rep.fee_analysis(stats), rep.holding_return(positions, load_ohlcv(spark, data_dir), series),
                           tr.equity_curve(frame), F.current_timestamp())
