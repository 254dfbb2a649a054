"""Smoker classifiers on the prepared survey: fit, tune, report, save and score.

Input rows are the train side of the stratified survey split whose 21
answers and label are all numbers.  They are split again about 80/20 (seed 1,
hashed on the id) into a fitting share and a test share; cross-validation
folds (seed 2) are drawn on the fitting share.  The input is checkpointed once
(written once as a table under the shared folder) so that the many fits of
a grid search read materialized rows instead of re-running the preparation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.classifiers import (
    BOOSTED_GRID,
    FOREST_GRID,
    TREE_GRID,
    GridSearchResult,
    decision_tree,
    feature_shares,
    fit_boosted_trees,
    fit_decision_tree,
    fit_random_forest,
    load_model,
    staged_boosting_search,
    staged_depth_search,
    random_forest,
    roc_evaluator,
    save_model,
    score,
)
from lodestar.operators.metrics import accuracy_summary, class_report, roc_auc
from lodestar.operators.sampling import hash_folds, random_split
from lodestar.plans.survey import LABEL, SURVEY_FEATURES, feature_rows_filter, split_survey
from lodestar.session import materialize, work_path

FIT_SPLIT_SEED = 1
FOLD_SEED = 2
FOLDS = 5
GRID_PARALLELISM = 4
# Seeds that the untuned forest is drawn with.
FOREST_DRAWS = 5
_GRID_NAMES = {"maxBins": "max_bins", "maxDepth": "max_depth", "impurity": "impurity", "maxIter": "max_iter"}


@dataclass
class ClassifierData:
    fit: DataFrame
    test: DataFrame
    counts: DataFrame


def classifier_data(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> ClassifierData:
    """Complete train-side rows split into a fitting share (with CV folds) and a test share.

    How many rows were kept and excluded is written as table ``row_counts`` under ``out_dir``.
    """
    train_side = split_survey(spark, tables_dir).filter(F.col("split") == "train")
    complete = feature_rows_filter() & F.col(LABEL).isNotNull()
    counts = train_side.agg(F.sum(complete.cast("long")).alias("kept_rows"),
                            F.sum((~complete).cast("long")).alias("excluded_rows"))
    counts_path = f"{out_dir or work_path(spark, 'classifier')}/row_counts"
    counts.write.mode("error").parquet(counts_path)
    rows = train_side.filter(complete).select("id", *SURVEY_FEATURES, LABEL)
    rows = random_split(rows, "id", (0.8, 0.2), seed=FIT_SPLIT_SEED, name="share", labels=("fit", "test"))
    rows = materialize(spark, hash_folds(rows, "id", FOLDS, seed=FOLD_SEED, name="fold"), "classifier-rows")
    fit = rows.filter(F.col("share") == "fit").drop("share")
    test = rows.filter(F.col("share") == "test").drop("share", "fold")
    return ClassifierData(fit=fit, test=test, counts=spark.read.parquet(counts_path))


def test_report(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Per-class report on the test share, classes as label text."""
    return class_report(score(model, test), LABEL, "predicted_label")


def test_quality(model: PipelineModel, test: DataFrame) -> DataFrame:
    """One row: test AUC from the class-1 probability, accuracy and majority share."""
    return scored_quality(score(model, test))


def scored_quality(scored: DataFrame) -> DataFrame:
    """Rows, accuracy, majority share and AUC of scored rows, which are written once for all of them."""
    scored = materialize(scored.sparkSession, scored.select(LABEL, "predicted_label", "probability_1"), "scored-rows")
    auc = roc_auc(scored, F.col(LABEL) == 1.0, "probability_1").select("auc").scalar()
    return accuracy_summary(scored, LABEL, "predicted_label").select("*", auc.alias("auc"))


def _fit_tree(data: ClassifierData) -> PipelineModel:
    return fit_decision_tree(data.fit, LABEL, SURVEY_FEATURES, max_depth=10, max_bins=10, impurity="entropy")


def _fit_forest(data: ClassifierData) -> PipelineModel:
    """The best of ``FOREST_DRAWS`` seeded forests by AUC on the rows that they were fitted on.

    Two trees of depth 2 see so few features that a single draw may miss every useful one.
    They are too small to learn rows by heart, so the fitting rows can judge them, and the test
    share stays unseen.
    """
    evaluator = roc_evaluator()
    fit = data.fit.cache()
    drawn = [fit_random_forest(fit, LABEL, SURVEY_FEATURES, num_trees=2, max_depth=2, impurity="entropy", feature_subset="auto", seed=seed)
             for seed in range(FOREST_DRAWS)]
    best = max(drawn, key=lambda model: evaluator.evaluate(model.transform(fit)))
    fit.unpersist()
    return best


def _fit_boosted(data: ClassifierData) -> PipelineModel:
    return fit_boosted_trees(data.fit, LABEL, SURVEY_FEATURES, max_depth=10, max_bins=28, max_iter=20,
                             step_size=0.1)


def train_tree_untuned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One entropy tree (depth 10, 10 bins); per-class report on the test share."""
    data = classifier_data(spark, tables_dir)
    return test_report(_fit_tree(data), data.test)


def train_forest_untuned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-tree forest (depth 2, entropy, sqrt features), the best of five seeds on the fitting share; per-class test report."""
    data = classifier_data(spark, tables_dir)
    return test_report(_fit_forest(data), data.test)


@dataclass
class SavedModel:
    model: PipelineModel
    path: str
    data: ClassifierData


def train_and_save_boosted(spark: SparkSession, tables_dir: str, path: str | None = None,
                           out_dir: str | None = None) -> SavedModel:
    """Fit boosted trees (20 rounds, depth 10, 28 bins, step 0.1) and save the pipeline."""
    data = classifier_data(spark, tables_dir, out_dir)
    model = _fit_boosted(data)
    target = save_model(model, path or work_path(spark, "boosted-model"))
    return SavedModel(model=model, path=target, data=data)


def train_boosted_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Boosted trees' per-class test report; the fitted model is saved for the scorers."""
    saved = train_and_save_boosted(spark, tables_dir, out_dir=out_dir)
    return test_report(saved.model, saved.data.test)


def tree_grid(spark: SparkSession, data: ClassifierData) -> GridSearchResult:
    return staged_depth_search(spark, data.fit, LABEL, SURVEY_FEATURES, decision_tree(), TREE_GRID, "fold",
                               FOLDS, GRID_PARALLELISM, _GRID_NAMES)


def forest_grid(spark: SparkSession, data: ClassifierData) -> GridSearchResult:
    return staged_depth_search(spark, data.fit, LABEL, SURVEY_FEATURES, random_forest(num_trees=2, seed=0), FOREST_GRID,
                               "fold", FOLDS, GRID_PARALLELISM, _GRID_NAMES)


def boosted_grid(spark: SparkSession, data: ClassifierData) -> GridSearchResult:
    return staged_boosting_search(spark, data.fit, LABEL, SURVEY_FEATURES, BOOSTED_GRID, "fold", FOLDS,
                                  GRID_PARALLELISM, column_names=_GRID_NAMES)


def tree_grid_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated mean AUC of each of the 40 tree grid points, best flagged."""
    return tree_grid(spark, classifier_data(spark, tables_dir)).table


def forest_grid_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated mean AUC of each of the 40 two-tree forest grid points, best flagged."""
    return forest_grid(spark, classifier_data(spark, tables_dir)).table


def boosted_grid_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated mean AUC of each of the 18 boosted-tree grid points, best flagged."""
    return boosted_grid(spark, classifier_data(spark, tables_dir)).table


def tuned(search: Callable[[SparkSession, ClassifierData], GridSearchResult], spark: SparkSession, tables_dir: str,
          out_dir: str | None = None) -> tuple[GridSearchResult, ClassifierData]:
    """Run a grid search on the fitting share and write its table of all points as ``grid`` under ``out_dir``."""
    base = out_dir or work_path(spark, "tuned-classifier")
    data = classifier_data(spark, tables_dir, base)
    found = search(spark, data)
    found.table.write.mode("error").parquet(f"{base}/grid")
    return found, data


def tune_tree_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Best tree of the 40-point grid, refit on the fitting share; per-class test report."""
    found, data = tuned(tree_grid, spark, tables_dir, out_dir)
    return test_report(found.model, data.test)


def tune_forest_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Best two-tree forest of the 40-point grid; per-class test report."""
    found, data = tuned(forest_grid, spark, tables_dir, out_dir)
    return test_report(found.model, data.test)


def tune_boosted_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Best boosted model of the 18-point grid; per-class test report."""
    found, data = tuned(boosted_grid, spark, tables_dir, out_dir)
    return test_report(found.model, data.test)


def importance_table(spark: SparkSession, models: dict[str, PipelineModel], features: Sequence[str] = SURVEY_FEATURES) -> DataFrame:
    """(model, feature, importance, rank) of fitted tree models, features in falling importance.

    A feature's importance is its share of the impurity that the model's splits remove; ties rank
    in the order of ``features``.
    """
    rows = []
    for name, model in models.items():
        shares = feature_shares(model)
        order = sorted(range(len(features)), key=lambda i: (-shares[i], i))
        rows += [(name, features[i], shares[i], rank) for rank, i in enumerate(order, 1)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every survey answer in the tuned forest and in the tuned boosted trees."""
    data = classifier_data(spark, tables_dir)
    return importance_table(spark, {"forest": forest_grid(spark, data).model, "boosted": boosted_grid(spark, data).model})


def holdout_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout side of the survey split, rows whose 21 answers are all numbers."""
    holdout = split_survey(spark, tables_dir).filter(F.col("split") == "holdout")
    return holdout.filter(feature_rows_filter()).select("id", *SURVEY_FEATURES, LABEL)


def score_with_saved_model(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Load a saved pipeline and score the complete holdout rows."""
    model = load_model(model_path)
    return score(model, holdout_feature_rows(spark, tables_dir))


def score_survey_batch(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Boosted model applied to the holdout rows: index, label value and P(label 1.0).

    Without the path of a saved model, one is trained and saved first.
    """
    path = model_path or train_and_save_boosted(spark, tables_dir).path
    scored = score_with_saved_model(spark, tables_dir, path)
    return scored.select("id", "prediction", "predicted_label", "probability_1")


def holdout_auc_saved_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """AUC, accuracy and majority share of a saved boosted model on labelled holdout rows."""
    path = model_path or train_and_save_boosted(spark, tables_dir).path
    scored = score_with_saved_model(spark, tables_dir, path).filter(F.col(LABEL).isNotNull())
    return scored_quality(scored).select(F.col("rows").alias("scored_rows"), "auc", "accuracy", "majority_share")
