from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lodestar.operators.classifiers import fit_decision_tree
from lodestar.operators.columns import cast_numeric, project
from lodestar.operators.features import assemble_features, complete_rows
from lodestar.operators.joins import complement, split_overlap
from lodestar.operators.ordering import sort_ratings, union_splits
from lodestar.streaming.records import score_stream


def test_project_keep_and_drop(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert project(df, keep=["c", "a"]).columns == ["c", "a"]
    assert project(df, drop=["b"]).columns == ["a", "c"]


def test_cast_numeric_keeps_names_and_order(spark):
    df = spark.createDataFrame([("1", " 2.5", "x")], "a string, b string, c string")
    out = cast_numeric(df, ["a", "b"])
    assert out.columns == ["a", "b", "c"]
    assert tuple(out.collect()[0]) == (1.0, 2.5, "x")


def test_assemble_features_in_column_order(spark):
    df = spark.createDataFrame([(7, 1.0, 2.0, 0.0, 3.0)], "id long, f1 double, f2 double, y double, f3 double")
    out = assemble_features(df, "y", exclude=["id"]).select(vector_to_array("features").alias("v"))
    assert out.collect()[0].v == [1.0, 2.0, 3.0]
    flags = df.select(complete_rows(df, ["f1", "f2"]).alias("ok")).collect()
    assert flags[0].ok is True


def test_complement_and_overlap(spark):
    df = spark.createDataFrame([(i,) for i in range(6)], "id long")
    sample = spark.createDataFrame([(1,), (3,)], "id long")
    rest = complement(df, sample, "id")
    assert sorted(r.id for r in rest.collect()) == [0, 2, 4, 5]
    assert split_overlap(sample, rest, "id").count() == 0


def test_sort_and_union_of_splits(spark):
    a = spark.createDataFrame([(2, 5), (1, 9)], "user_id long, movie_id long")
    b = spark.createDataFrame([(1, 2), (1, 2)], "user_id long, movie_id long")
    both = union_splits(a, b)
    assert both.count() == 4
    assert [tuple(r) for r in sort_ratings(both).collect()] == [(1, 2), (1, 2), (1, 9), (2, 5)]


def test_score_stream_on_a_batch(spark):
    rows = [(float(i % 2), float(i % 5), float(i % 2)) for i in range(60)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    model = fit_decision_tree(df, "y", ["a", "b"], max_depth=2, max_bins=4)
    out = score_stream(model, df.drop("y"), keep=["a"])
    assert out.columns == ["a", "prediction", "predicted_label", "probability_1"]
    # the label equals feature a, so a fitted tree maps every row back to it
    assert out.filter(F.col("predicted_label") != F.col("a")).count() == 0
    assert out.count() == 60
