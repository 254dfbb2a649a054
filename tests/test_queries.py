"""Each exactly stated job against the SQL of its expected result, on the small and the odd tables."""

import pytest

from lodestar.plans import messages, ratings, survey


def test_split_overlap_finds_planted_duplicate(spark, small):
    from pyspark.sql import functions as F

    from lodestar.operators.joins import complement, split_overlap
    rows = survey.split_survey(spark, small)
    train = rows.filter(F.col("split") == "train").select("id")
    holdout = complement(rows.select("id"), train, "id")
    planted = train.orderBy("id").limit(1)
    assert split_overlap(train, holdout, "id").count() == 0
    got = split_overlap(train, holdout.unionByName(planted).unionByName(planted), "id").collect()
    assert [r.id for r in got] == [planted.collect()[0].id]


def test_stratified_split_sizes(spark, medium):
    from pyspark.sql import functions as F
    split = survey.stratified_survey_split(spark, medium)
    for label in (0.0, 1.0):
        m = split.filter(F.col("Smoker") == label).count()
        t = split.filter((F.col("Smoker") == label) & (F.col("split") == "train")).count()
        assert abs(t - 0.8 * m) <= 4 * (0.16 * m) ** 0.5 + 1
    assert split.filter(F.col("Smoker").isNull() & (F.col("split") == "train")).count() == 0


def test_user_mean_fold_one_equals_rule_prediction(spark, small):
    per_fold = {r.fold: r for r in ratings.user_mean_fold_rmse(spark, small).collect()}
    rule = ratings.rule_prediction_rmse(spark, small).collect()[0]
    assert per_fold[1].scored_rows == rule.scored_rows
    assert per_fold[1].dropped_rows == rule.dropped_rows
    assert abs(per_fold[1].rmse - rule.rmse) < 1e-9
