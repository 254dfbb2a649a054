import random

import pytest
from pyspark.sql import functions as F

from lodestar.operators.features import index_label
from lodestar.operators.metrics import (
    class_report,
    class_report_swapped,
    confusion_counts,
    rmse,
    roc_auc,
    roc_auc_binned,
)


def _pairs(spark):
    rows = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 4
    return spark.createDataFrame(rows, "label double, prediction double")


def test_class_report_worked_example(spark):
    got = {r["class"]: r for r in class_report(_pairs(spark), "label", "prediction").collect()}
    assert set(got) == {"0.0", "1.0"}
    assert got["0.0"].precision == pytest.approx(0.8)
    assert got["0.0"].recall == pytest.approx(2 / 3)
    assert got["0.0"].fpr == pytest.approx(0.25)
    assert got["0.0"].f1 == pytest.approx(0.7273, abs=1e-4)
    assert got["1.0"].precision == pytest.approx(0.6)
    assert got["1.0"].recall == pytest.approx(0.75)
    assert got["1.0"].fpr == pytest.approx(1 / 3)
    assert got["1.0"].f1 == pytest.approx(0.6667, abs=1e-4)


def test_class_report_swapped_worked_example(spark):
    got = {r["class"]: r for r in class_report_swapped(_pairs(spark), "label", "prediction").collect()}
    assert got["0.0"].precision == pytest.approx(2 / 3)
    assert got["0.0"].recall == pytest.approx(0.8)
    assert got["0.0"].fpr == pytest.approx(0.4)
    assert got["0.0"].specificity == pytest.approx(0.6)
    assert got["1.0"].precision == pytest.approx(0.75)
    assert got["1.0"].recall == pytest.approx(0.6)
    assert got["1.0"].fpr == pytest.approx(0.2)


def test_class_report_zero_denominators_and_unpredicted_class(spark):
    df = spark.createDataFrame([(2.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    got = {r["class"]: r for r in class_report(df, "label", "prediction").collect()}
    assert got["2.0"].precision == 0.0 and got["2.0"].recall == 0.0 and got["2.0"].f1 == 0.0
    swapped = {r["class"] for r in class_report_swapped(df, "label", "prediction").collect()}
    assert swapped == {"0.0"}
    counts = {(r.label, r.prediction): r.row_count for r in confusion_counts(df, "label", "prediction").collect()}
    assert counts == {(2.0, 0.0): 1, (0.0, 0.0): 1}


def test_roc_auc_worked_example(spark):
    rows = [(0.9, True), (0.8, False), (0.8, True), (0.3, False), (0.2, True), (0.1, False)]
    df = spark.createDataFrame(rows, "score double, positive boolean")
    r = roc_auc(df, "positive", "score").collect()[0]
    assert r.auc == pytest.approx(6.5 / 9)
    assert (r.positives, r.negatives) == (3, 3)


def test_roc_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(0.5, True), (0.7, True)], "score double, positive boolean")
    r = roc_auc(df, "positive", "score").collect()[0]
    assert r.auc is None and r.positives == 2 and r.negatives == 0


def _brute_auc(rows):
    pos = [s for s, p in rows if p]
    neg = [s for s, p in rows if not p]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_against_brute_force_and_binned(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(3000):
        p = rnd.random() < 0.4
        rows.append((round(rnd.gauss(1.0 if p else 0.0, 1.0), 3), p))
    df = spark.createDataFrame(rows, "score double, positive boolean")
    exact = roc_auc(df, "positive", "score").collect()[0].auc
    assert exact == pytest.approx(_brute_auc(rows), abs=1e-9)
    binned = roc_auc_binned(df, "positive", "score", num_bins=100).collect()[0].auc
    assert abs(binned - exact) < 0.01
    few = roc_auc_binned(df.withColumn("score", F.round("score", 0)), "positive", "score").collect()[0].auc
    assert few == pytest.approx(roc_auc(df.withColumn("score", F.round("score", 0)), "positive", "score")
                                .collect()[0].auc)


def test_rmse_worked_example(spark):
    df = spark.createDataFrame([(5.0, 4.0), (3.0, 3.0), (1.0, 3.0)], "label double, prediction double")
    assert rmse(df, "label", "prediction").collect()[0].rmse == pytest.approx((5 / 3) ** 0.5)


def test_label_index_order(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (0.0,), (3.0,), (2.0,), (None,)], "y double")
    got = [(r.label_text, r.class_index) for r in index_label(df, "y").orderBy("class_index").collect()]
    assert got == [("1.0", 0.0), ("0.0", 1.0), ("2.0", 2.0), ("3.0", 3.0)]


def test_metrics_agree_with_mllib_evaluators(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
    rnd = random.Random(21)
    rows = []
    for _ in range(2000):
        y = 1.0 if rnd.random() < 0.3 else 0.0
        rows.append((y, round(rnd.gauss(y, 1.0), 2)))
    df = spark.createDataFrame(rows, "label double, score double")
    ours = roc_auc(df, F.col("label") == 1.0, "score").collect()[0].auc
    assert ours == pytest.approx(_brute_auc([(s, y == 1.0) for y, s in rows]), abs=1e-12)
    mllib = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score", numBins=0).evaluate(df)
    # MLlib's curve lands a few millionths away from the exact pair count on tied scores
    assert ours == pytest.approx(mllib, abs=1e-5)
    err = rmse(df, "label", "score").collect()[0].rmse
    reg = RegressionEvaluator(labelCol="label", predictionCol="score", metricName="rmse").evaluate(df)
    assert err == pytest.approx(reg, rel=1e-12)
