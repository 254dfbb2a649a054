"""Physical plan checks: no Python in the hot path, pruned scans, bounded per-user work."""

import re

from pyspark.sql import functions as F

from lodestar.plans import messages, ratings, survey
from lodestar.operators.sampling import per_user_holdout


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, small):
    for df in (survey.cast_survey_numeric(spark, small), messages.decode_survey_messages(spark, small),
               ratings.latest_rating_per_pair(spark, small), survey.survey_bad_cells_report(spark, small)):
        assert not re.search("EvalPython|PythonUDF|ArrowEvalPython", _plan(df))


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(ratings.random_split_ratings(spark, small))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "unix_ts" not in schema and "seq" in schema
    assert "isnotnull(rating" in plan.replace(" ", "").lower() or "IsNotNull(rating)" in plan


def test_per_user_window_is_limited_before_the_shuffle(spark, small):
    df = ratings.ratings_raw(spark, small)
    plan = _plan(per_user_holdout(df, "user_id", ["seq", "user_id", "movie_id"], 1, 10, 0))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_aggregations_combine_map_side(spark, small):
    plan = _plan(ratings.movie_rating_stats(spark, small))
    assert "partial_count" in plan or "partial_sum" in plan
    plan = _plan(messages.distinct_topic_messages(spark, small).filter(F.col("copies") > 1))
    assert "partial_count" in plan


def test_numbering_window_is_partitioned_by_bucket(spark):
    from lodestar.operators.ordering import add_row_id
    df = spark.range(0, 2000).select((F.col("id") % 700).alias("seq"), F.col("id").alias("v"))
    plan = _plan(add_row_id(df, ["seq"], buckets=8))
    assert "hashpartitioning(_lodestar_bucket" in plan
    # the only single-partition exchange feeds the per-bucket totals, not the rows
    for block in plan.split("Exchange SinglePartition")[1:]:
        assert "_lodestar_bucket_total" in block.split("Exchange")[0] or "partial_sum" in block


def test_survey_labels_are_not_sent_to_the_driver(spark):
    predictions = spark.createDataFrame([(1, 1.0), (2, 0.0), (3, 1.0), (9, 1.0)], "id long, predicted_label double")
    labels = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, None), (4, 0.0)], "row_no long, Smoker double")
    pairs = messages.labelled_predictions(predictions, labels)
    assert sorted((r["id"], r["predicted_label"], r["Smoker"]) for r in pairs.collect()) == [(1, 1.0, 1.0), (2, 0.0, 1.0)]
    assert "Broadcast" not in _plan(pairs)
