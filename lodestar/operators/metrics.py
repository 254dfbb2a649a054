"""Evaluation metrics returned as DataFrames.

Everything here is an aggregation with map-side combine.  ROC AUC is computed
from per-score class counts and a distributed running count of negatives
(no global sort to one task, no pairing of rows); the class report is built
from the confusion table, whose size is the square of the number of classes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators.ordering import add_row_id, prefix_sum


def _ratio(num: Column, den: Column) -> Column:
    """num / den, with 0 for a zero or NULL denominator."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def rmse(df: DataFrame, label: str, prediction: str, name: str = "rmse") -> DataFrame:
    """One row: sqrt(mean((label - prediction)^2)) and the number of rows used."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias(name))


def label_text(c: str | Column) -> Column:
    """A numeric label as text with at least one fraction digit, such as '1.0'."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double").cast("string")


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return (df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def _per_class_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """TP, FP, FN and TN for every value seen as a label or a prediction."""
    conf = confusion_counts(df, label, prediction)
    same = F.col("label") == F.col("prediction")
    n = F.col("row_count")
    zero = F.lit(0).cast("bigint")
    parts = F.array(
        F.struct(F.col("label").alias("cls"), F.when(same, n).otherwise(zero).alias("tp"),
                 zero.alias("fp"), F.when(same, zero).otherwise(n).alias("fn"),
                 F.lit(True).alias("as_label"), same.alias("as_prediction")),
        F.struct(F.col("prediction").alias("cls"), zero.alias("tp"),
                 F.when(same, zero).otherwise(n).alias("fp"), zero.alias("fn"),
                 F.lit(False).alias("as_label"), F.lit(True).alias("as_prediction")),
    )
    total = conf.agg(F.sum("row_count")).scalar()
    per = (conf.select(F.explode(parts).alias("p")).select("p.*")
           .groupBy("cls").agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"),
                               F.max(F.col("as_prediction").cast("int")).alias("predicted")))
    return per.withColumn("tn", total - F.col("tp") - F.col("fp") - F.col("fn"))


def class_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per class: precision TP/(TP+FP), recall TP/(TP+FN), fpr FP/(FP+TN) and F1.

    One row per value found as a label or a prediction; ``class`` is the value
    as text.  Any zero denominator gives 0.
    """
    per = _per_class_counts(df, label, prediction)
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    fpr = _ratio(F.col("fp"), F.col("fp") + F.col("tn"))
    out = per.select(label_text("cls").alias("class"), precision.alias("precision"),
                     recall.alias("recall"), fpr.alias("fpr"))
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def class_report_swapped(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """The report as produced when label and prediction are passed in swapped order.

    The prediction is treated as the truth: one row per value that occurs as a
    prediction, precision TP/(TP+FN), recall TP/(TP+FP), fpr FN/(FN+TN) and
    specificity 1 - fpr.  F1 is unchanged by the swap.
    """
    per = _per_class_counts(df, label, prediction).filter(F.col("predicted") == 1)
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    fpr = _ratio(F.col("fn"), F.col("fn") + F.col("tn"))
    out = per.select(label_text("cls").alias("class"), precision.alias("precision"),
                     recall.alias("recall"), fpr.alias("fpr"))
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("specificity", 1.0 - F.col("fpr")).withColumn("f1", f1)


def _score_counts(df: DataFrame, positive: Column, score: Column) -> DataFrame:
    return (df.select(score.cast("double").alias("score"), positive.alias("pos"))
            .filter(F.col("pos").isNotNull() & F.col("score").isNotNull())
            .groupBy("score")
            .agg(F.sum(F.col("pos").cast("long")).alias("p"), F.sum((~F.col("pos")).cast("long")).alias("n")))


def _auc_from_counts(counts: DataFrame, order_col: str) -> DataFrame:
    below = prefix_sum(counts, [order_col], "n", "n_below")
    # each positive beats the negatives below its score and ties with those at it
    wins = F.col("p") * (F.col("n_below") + F.col("n") * 0.5)
    agg = below.agg(F.sum(wins).alias("w"), F.sum("p").alias("positives"), F.sum("n").alias("negatives"))
    auc = F.try_divide(F.col("w"), F.col("positives").cast("double") * F.col("negatives").cast("double"))
    return agg.select(F.when((F.col("positives") > 0) & (F.col("negatives") > 0), auc).alias("auc"),
                      F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
                      F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"))


def roc_auc(df: DataFrame, positive: str | Column, score: str | Column) -> DataFrame:
    """Exact area under the ROC curve, equal scores counting one half.

    ``positive`` is a boolean column (NULL rows are left out).  One row:
    auc (NULL when a class is empty), positives, negatives.
    """
    pos = F.col(positive) if isinstance(positive, str) else positive
    sc = F.col(score) if isinstance(score, str) else score
    return _auc_from_counts(_score_counts(df, pos, sc), "score")


def roc_auc_binned(df: DataFrame, positive: str | Column, score: str | Column,
                   num_bins: int = 1000) -> DataFrame:
    """ROC AUC from a curve cut down to at most ``num_bins`` thresholds.

    Distinct scores are numbered in order and grouped into ``num_bins`` runs of
    consecutive scores; each run acts as one threshold.  With at most
    ``num_bins`` distinct scores the result is exact.
    """
    pos = F.col(positive) if isinstance(positive, str) else positive
    sc = F.col(score) if isinstance(score, str) else score
    counts = _score_counts(df, pos, sc)
    distinct = counts.count()
    ranked = add_row_id(counts, ["score"], "rank")
    binned = (ranked.withColumn("bin", F.floor(F.col("rank") * F.lit(num_bins) / F.lit(distinct)))
              .groupBy("bin").agg(F.sum("p").alias("p"), F.sum("n").alias("n")))
    return _auc_from_counts(binned, "bin")


def accuracy_summary(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: rows, accuracy and the share of the most frequent label."""
    by_label = df.groupBy(label).agg(F.count(F.lit(1)).alias("k"))
    majority = by_label.agg(F.max("k")).scalar()
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
                  F.try_divide(majority.cast("double"), F.count(F.lit(1)).cast("double")).alias("majority_share"))
