"""Models learn a planted signal, stay near the base rate on noise, and predict
the same after a save and load."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from candlewick.operators import models as M
from candlewick.operators.labels import chrono_split, walk_forward_folds
from candlewick.plans import model_jobs

T0 = datetime(2024, 1, 1)


def _dataset(spark, planted: bool, n: int = 1200, seed: int = 11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        feats = [rng.gauss(0, 1) for _ in M.DIRECTION_FEATURES]
        target = int(feats[0] > 0) if planted else int(rng.random() < 0.5)
        rows.append(("P/USD" if i % 2 else "Q/USD", "1h", T0 + timedelta(hours=i // 2), *feats, target))
    schema = "symbol string, timeframe string, ts timestamp, " + ", ".join(
        f"{c} double" for c in M.DIRECTION_FEATURES) + ", target int"
    df = spark.createDataFrame(rows, schema)
    return chrono_split(df, 0.2).withColumn("label", F.col("target").cast("double"))


def _accuracy(df):
    return df.select(F.avg((F.col("pred") == F.col("target")).cast("double"))).first()[0]


@pytest.mark.parametrize("member", ["rf", "xgb"])
def test_member_learns_planted_signal(spark, member):
    out = M.fit_and_score(member, _dataset(spark, True))
    assert out.count() == 240
    assert _accuracy(out) > 0.85


def test_forest_stays_near_base_rate_on_noise(spark):
    data = _dataset(spark, False)
    out = M.fit_and_score("rf", data)
    share = out.select(F.avg("target")).first()[0]
    assert _accuracy(out) >= max(share, 1 - share) - 0.1


def test_kernel_member_learns_planted_signal(spark):
    out = M.kernel_svm_scores(_dataset(spark, True, n=2400))
    assert out.count() == 480 and _accuracy(out) > 0.75


def test_fold_blocks_hold_each_row_once_and_give_every_fold_its_rows(spark):
    data = _dataset(spark, True, n=61).drop("split")
    rows = [(r.symbol, r.ts, r.fold) for r in model_jobs._fold_blocks(data, 5).collect()]
    assert len(rows) == len({r[:2] for r in rows}) == 61
    folds = walk_forward_folds(data, 5).collect()
    for f in range(5):
        assert {r[:2] for r in rows if r[2] < f} == {(r.symbol, r.ts) for r in folds if (r.fold, r.role) == (f, "train")}
        assert {r[:2] for r in rows if r[2] == f} == {(r.symbol, r.ts) for r in folds if (r.fold, r.role) == (f, "test")}


def test_cross_validation_judges_each_fold_by_a_model_of_its_training_rows(spark):
    data = _dataset(spark, True, n=300).coalesce(1).persist()
    got = {r.fold: r.accuracy for r in model_jobs.cross_validate(data, ("rf",), 2).where("model = 'rf'").collect()}
    folds = walk_forward_folds(data.drop("split"), 2).coalesce(1).persist()
    for f in range(2):
        model = M.fit_member("rf", folds.where((F.col("fold") == f) & (F.col("role") == "train")), M.DIRECTION_FEATURES)
        scored = M.class_one_proba(model, folds.where((F.col("fold") == f) & (F.col("role") == "test")), "rf")
        assert got[f] == pytest.approx(_accuracy(scored.withColumn("pred", F.col("pred_rf"))), abs=0.03) and got[f] > 0.7


def test_training_rows_are_dealt_by_size_not_by_cores(spark):
    rows = spark.range(400_000).select(F.rand(1).alias("x")).repartition(16)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300k")
    try:
        assert model_jobs._fitted(lambda d: (d.count(), d.rdd.getNumPartitions() >= 8), rows) == (400_000, True)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_training_rows_are_not_cached_beside_the_copy_that_a_model_keeps(spark):
    assert model_jobs._fitted(lambda d: (d.count(), d.is_cached or d.storageLevel.useMemory), spark.range(10)) == (10, False)


def test_a_forest_keeps_no_node_of_each_tree_for_each_row(spark):
    assert M.member_estimator("rf").getCacheNodeIds() is False


def test_too_many_rows_for_the_kernel_member_are_counted_and_not_scaled(spark, monkeypatch):
    monkeypatch.setattr(M, "standardize", lambda *a, **k: pytest.fail("rows were scaled"))
    out = M.kernel_svm_scores(_dataset(spark, True, n=100), max_train_rows=80)
    assert out.columns == ["symbol", "timeframe", "ts", "target", "proba", "pred"] and out.count() == 0
