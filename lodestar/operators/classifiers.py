"""Tree classifiers as MLlib pipelines: assembler -> label indexer -> model.

The fitted ``PipelineModel`` carries its feature order and label mapping, so
another job can load it and score rows that have no label column.  The
prediction is a class index (index 0 is the most frequent training label);
``score`` maps it back to the label value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.operators.features import assembler, label_indexer
from lodestar.session import work_path

# Grid presets: every combination, listed in the order ties are broken.
TREE_GRID = {"maxBins": [25, 28, 31, 35], "maxDepth": [5, 10, 15, 20, 30], "impurity": ["entropy", "gini"]}
FOREST_GRID = TREE_GRID
BOOSTED_GRID = {"maxBins": [25, 28], "maxIter": [5, 10, 15], "maxDepth": [5, 10, 15]}


def _pipeline(features: Sequence[str], label: str, model) -> Pipeline:
    return Pipeline(stages=[assembler(features), label_indexer(label), model])


def decision_tree(max_depth: int = 10, max_bins: int = 10, impurity: str = "entropy",
                  seed: int = 0) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=max_depth,
                                  maxBins=max_bins, impurity=impurity, seed=seed)


def random_forest(num_trees: int = 2, max_depth: int = 2, max_bins: int = 32, impurity: str = "entropy",
                  feature_subset: str = "auto", seed: int = 0) -> RandomForestClassifier:
    return RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=num_trees,
                                  maxDepth=max_depth, maxBins=max_bins, impurity=impurity,
                                  featureSubsetStrategy=feature_subset, seed=seed)


def boosted_trees(max_depth: int = 10, max_bins: int = 28, max_iter: int = 20, step_size: float = 0.1,
                  seed: int = 0) -> GBTClassifier:
    # Boosting fits regression trees: the impurity stays at its default, variance.
    return GBTClassifier(labelCol="label", featuresCol="features", maxDepth=max_depth, maxBins=max_bins,
                         maxIter=max_iter, stepSize=step_size, lossType="logistic",
                         subsamplingRate=1.0, featureSubsetStrategy="all", seed=seed)


def fit_decision_tree(df: DataFrame, label: str, features: Sequence[str], max_depth: int = 10,
                      max_bins: int = 10, impurity: str = "entropy", seed: int = 0) -> PipelineModel:
    """Fit assembler -> indexer -> one classification tree."""
    return _pipeline(features, label, decision_tree(max_depth, max_bins, impurity, seed)).fit(df)


def fit_random_forest(df: DataFrame, label: str, features: Sequence[str], num_trees: int = 2,
                      max_depth: int = 2, impurity: str = "entropy", feature_subset: str = "auto",
                      seed: int = 0) -> PipelineModel:
    """Fit assembler -> indexer -> a seeded forest of bagged trees."""
    model = random_forest(num_trees, max_depth, impurity=impurity, feature_subset=feature_subset, seed=seed)
    return _pipeline(features, label, model).fit(df)


def fit_boosted_trees(df: DataFrame, label: str, features: Sequence[str], max_depth: int = 10,
                      max_bins: int = 28, max_iter: int = 20, step_size: float = 0.1,
                      seed: int = 0) -> PipelineModel:
    """Fit assembler -> indexer -> gradient-boosted trees with logistic loss (two classes)."""
    return _pipeline(features, label, boosted_trees(max_depth, max_bins, max_iter, step_size, seed)).fit(df)


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline; fails when ``path`` already exists."""
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def label_values(model: PipelineModel) -> list[str]:
    """Label texts in class-index order, from the fitted indexer (one per class)."""
    for stage in model.stages:
        if hasattr(stage, "labelsArray"):
            return list(stage.labelsArray[0])
    raise ValueError("the pipeline has no fitted label indexer")


def score(model: PipelineModel, df: DataFrame, positive: str = "1.0") -> DataFrame:
    """Apply a fitted pipeline; add ``predicted_label`` and ``probability_1``.

    ``predicted_label`` is the label value of the predicted index;
    ``probability_1`` is the probability of the label value ``positive``.
    """
    labels = label_values(model)
    out = model.transform(df)
    values = F.array(*[F.lit(float(v)) for v in labels])
    out = out.withColumn("predicted_label", F.element_at(values, F.col("prediction").cast("int") + 1))
    if positive in labels:
        idx = labels.index(positive)
        out = out.withColumn("probability_1", vector_to_array("probability")[idx])
    else:
        out = out.withColumn("probability_1", F.lit(0.0))
    return out


def feature_shares(model: PipelineModel) -> list[float]:
    """Each feature's share of the impurity that a fitted tree model's splits remove, in feature order.

    Trees of an ensemble weigh the same.  The shares add up to 1, or are all 0 without a split.
    """
    found = model.stages[-1].featureImportances.toArray()
    return (found / found.sum() if found.sum() > 0 else found).tolist()


def roc_evaluator(**params) -> BinaryClassificationEvaluator:
    """Exact area under the ROC curve of the class-1 probability."""
    return BinaryClassificationEvaluator(**{"labelCol": "label", "rawPredictionCol": "probability", "metricName": "areaUnderROC", "numBins": 0, **params})


def param_grid(estimator, grid: dict[str, list]) -> tuple[list[dict], list[dict]]:
    """All grid points in listed order (first key slowest) as ParamMaps and plain dicts."""
    points: list[dict] = [{}]
    for name, values in grid.items():
        points = [{**p, name: v} for p in points for v in values]
    maps = [{estimator.getParam(k): v for k, v in p.items()} for p in points]
    return maps, points


@dataclass
class GridSearchResult:
    model: PipelineModel
    table: DataFrame
    best: dict


def grid_search(spark: SparkSession, df: DataFrame, label: str, features: Sequence[str], estimator,
                grid: dict[str, list], fold_col: str, folds: int = 5, parallelism: int = 4,
                column_names: dict[str, str] | None = None) -> GridSearchResult:
    """Cross-validate every grid point on ROC AUC of the class-1 probability.

    Folds come from ``fold_col``, numbered 0..folds-1 (the same for every point).  Returns the best
    point refit on all rows, and a table of every point's mean AUC with the
    best flagged (ties go to the earliest point in grid order).  The feature
    steps learn nothing but the label values, so they are fitted once.
    """
    prepare = Pipeline(stages=_pipeline(features, label, estimator).getStages()[:-1]).fit(df)
    maps, points = param_grid(estimator, grid)
    evaluator = roc_evaluator()
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=maps, evaluator=evaluator,
                        foldCol=fold_col, numFolds=folds, parallelism=parallelism)
    fitted = cv.fit(prepare.transform(df))
    table, best = _grid_table(spark, grid, points, list(fitted.avgMetrics), column_names)
    model = PipelineModel(stages=[*prepare.stages, fitted.bestModel])
    return GridSearchResult(model=model, table=table, best=points[best])


def _grid_table(spark: SparkSession, grid: dict[str, list], points: list[dict], metrics: list[float],
                column_names: dict[str, str] | None) -> tuple[DataFrame, int]:
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    names = column_names or {}
    rows = [tuple([p[k] for k in grid] + [float(m), i == best]) for i, (p, m) in enumerate(zip(points, metrics))]
    types = {int: "int", str: "string", float: "double"}
    schema = ", ".join(f"{names.get(k, k)} {types[type(points[0][k])]}" for k in grid)
    return spark.createDataFrame(rows, schema + ", mean_auc double, is_best boolean"), best


def _shares_by_depth(nodes: pa.Table, depths: Sequence[int]) -> pa.Table:
    """For each leaf of a tree, what the same tree grown to each of ``depths`` answers there.

    ``nodes`` are one tree's saved nodes.  The result has a row for each leaf in MLlib's leaf
    order, with the share of class 1 and of all others by depth.  As in a tree that was grown
    to this depth, two leaves with one prediction are merged into their parent.
    """
    nodes = nodes.sort_by("id")
    left, right = nodes["leftChild"].to_numpy(), nodes["rightChild"].to_numpy()
    prediction = nodes["prediction"].to_numpy()
    stats = np.array(nodes["impurityStats"].to_pylist())
    stats = stats / stats.sum(1, keepdims=True)
    own = stats[:, 1] if stats.shape[1] > 1 else np.zeros(len(stats))
    rest = np.delete(stats, 1, 1).sum(1) if stats.shape[1] > 1 else stats[:, 0]
    levels = [np.array([0])]
    while len(levels[-1]):
        split = levels[-1][left[levels[-1]] >= 0]
        levels.append(np.concatenate([left[split], right[split]]))
    columns = {"leaf": np.arange((left < 0).sum(), dtype=float)}
    for depth in depths:
        ends = left < 0
        for level in levels[depth:depth + 1]:
            ends[level] = True
        for level in reversed(levels[:depth]):
            split = level[left[level] >= 0]
            a, b = left[split], right[split]
            ends[split] |= ends[a] & ends[b] & (prediction[a] == prediction[b])
        answer = np.arange(len(left))
        for level in levels:
            split = level[left[level] >= 0]
            for child in (left[split], right[split]):
                answer[child] = np.where(ends[split], answer[split], child)
                ends[child] |= ends[split]
        found = answer[left < 0]
        columns |= {f"own_{depth}": own[found], f"rest_{depth}": rest[found]}
    return pa.table(columns)


def _aucs_by_depth(spark: SparkSession, model, valid: DataFrame, depths: Sequence[int]) -> dict[int, float]:
    """ROC AUC on ``valid`` of a fitted tree or forest as if grown to each of ``depths`` only.

    ``model`` names its leaves in column ``leaf``.
    """
    path = work_path(spark, "grid-trees")
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data")
    nodes = nodes.select("treeID", "nodeData.*") if "treeID" in nodes.columns else nodes.select(F.lit(0).alias("treeID"), "*")
    # The nodes of a fitted model, which this process holds anyway.
    nodes = nodes.select("treeID", "id", "prediction", "impurityStats", "leftChild", "rightChild").toArrow()
    trees = nodes["treeID"].to_numpy()
    shares = [_shares_by_depth(nodes.filter(pa.array(trees == t)), depths) for t in np.unique(trees)]
    leaves = model.transform(valid).select("label", "leaf")
    single = isinstance(leaves.schema["leaf"].dataType, T.DoubleType)
    reached = F.array("leaf") if single else vector_to_array("leaf")
    leaves = leaves.select("label", *[reached[t].alias(f"leaf_{t}") for t in range(len(shares))])
    counts = leaves.groupBy(*leaves.columns).agg(F.count(F.lit(1)).cast("double").alias("rows"))
    for t, table in enumerate(shares):
        named = spark.createDataFrame(table.rename_columns([f"{c}_{t}" for c in table.column_names]))
        # As small as the model.
        counts = counts.join(F.broadcast(named), f"leaf_{t}")
    total = lambda name: sum(F.col(f"{name}_{t}") for t in range(len(shares)))
    counts = counts.select("label", "rows", *[(total(f"own_{d}") / (total(f"rest_{d}") + total(f"own_{d}"))).alias(f"score_{d}") for d in depths]).cache()
    out: dict[int, float] = {}
    for before, depth in zip([None, *depths], depths):
        # Growing further may have changed nothing; equal trees must tie exactly.
        if before is not None and all(t[f"own_{before}"].equals(t[f"own_{depth}"]) for t in shares):
            out[depth] = out[before]
        else:
            out[depth] = roc_evaluator(rawPredictionCol=f"score_{depth}", weightCol="rows").evaluate(counts)
    counts.unpersist()
    return out


def staged_depth_search(spark: SparkSession, df: DataFrame, label: str, features: Sequence[str], estimator,
                        grid: dict[str, list], fold_col: str, folds: int = 5, parallelism: int = 4,
                        column_names: dict[str, str] | None = None) -> GridSearchResult:
    """:func:`grid_search` for a decision tree or random forest whose grid has ``maxDepth``.

    Trees grow level by level, so the first levels of a deep tree are exactly the shallower tree.
    For each fold and each setting of the other parameters, only the deepest model is fitted;
    the smaller depths are scored from its upper levels.  The best point is refit on all rows.
    """
    prepare = Pipeline(stages=_pipeline(features, label, estimator).getStages()[:-1]).fit(df)
    rows = prepare.transform(df).cache()
    if {r[0] for r in rows.select(fold_col).distinct().collect()} != set(range(folds)):
        raise ValueError(f"{fold_col} must number the rows 0..{folds - 1}, with rows in every fold")
    maps, points = param_grid(estimator, grid)
    depths = sorted(grid["maxDepth"])
    others = [p for p in points if p["maxDepth"] == depths[-1]]
    setting = lambda p: tuple(v for k, v in p.items() if k != "maxDepth")

    def run(work: tuple) -> tuple:
        fold, point = work
        deepest = estimator.copy({**{estimator.getParam(k): v for k, v in point.items()}, estimator.leafCol: "leaf"})
        model = deepest.fit(rows.where(F.col(fold_col) != fold))
        return setting(point), _aucs_by_depth(spark, model, rows.where(F.col(fold_col) == fold), depths)

    with ThreadPool(max(1, parallelism)) as pool:
        results = pool.map(run, [(f, p) for f in range(folds) for p in others], chunksize=1)
    metrics = [sum(aucs[p["maxDepth"]] for own, aucs in results if own == setting(p)) / folds for p in points]
    table, best = _grid_table(spark, grid, points, metrics, column_names)
    model = PipelineModel(stages=[*prepare.stages, estimator.fit(rows, maps[best])])
    rows.unpersist()
    return GridSearchResult(model=model, table=table, best=points[best])


def staged_boosting_search(spark: SparkSession, df: DataFrame, label: str, features: Sequence[str],
                           grid: dict[str, list], fold_col: str, folds: int = 5, parallelism: int = 4,
                           step_size: float = 0.1, seed: int = 0,
                           column_names: dict[str, str] | None = None) -> GridSearchResult:
    """Cross-validate boosted trees over ``maxBins`` x ``maxIter`` x ``maxDepth`` by ROC AUC.

    Boosting without subsampling and with all features is deterministic, so
    the first k trees of a longer run are exactly the k-round model.  For each
    fold, bins and depth, only the longest run is fitted; the shorter settings
    are scored from its leading trees (margin = weighted sum of tree outputs,
    a monotone function of the class-1 probability, so the AUC is the same).
    The best point is refit on all rows.
    """
    rounds = sorted(grid["maxIter"])
    longest = rounds[-1]
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC", numBins=0)
    settings = [(b, d) for b in grid["maxBins"] for d in grid["maxDepth"]]
    results = []
    # One fold at a time is cached, as in CrossValidator, so the cache never holds
    # more than one copy of the rows.
    for f in range(folds):
        train = df.filter(F.col(fold_col) != f).cache()
        valid = df.filter(F.col(fold_col) == f).cache()

        def run(setting, f=f, train=train, valid=valid):
            bins, depth = setting
            fitted = _pipeline(features, label, boosted_trees(depth, bins, longest, step_size, seed)).fit(train)
            boosted = fitted.stages[-1]
            scored = PipelineModel(fitted.stages[:-1]).transform(valid)
            for i, tree in enumerate(boosted.trees):
                scored = tree.copy({tree.predictionCol: f"_lodestar_tree_{i}"}).transform(scored)
            weights = boosted.treeWeights
            out = {}
            for k in rounds:
                margin = sum(F.col(f"_lodestar_tree_{i}") * float(weights[i]) for i in range(k))
                staged = scored.withColumn("_lodestar_margin", margin)
                out[k] = evaluator.copy({evaluator.rawPredictionCol: "_lodestar_margin"}).evaluate(staged)
            return (f, bins, depth), out

        with ThreadPool(max(1, parallelism)) as pool:
            results.extend(pool.map(run, settings))
        train.unpersist()
        valid.unpersist()
    by_point: dict[tuple, list[float]] = {}
    for (f, bins, depth), aucs in results:
        for k, auc in aucs.items():
            by_point.setdefault((bins, k, depth), []).append(auc)
    _, points = param_grid(boosted_trees(), grid)
    metrics = [sum(by_point[(p["maxBins"], p["maxIter"], p["maxDepth"])]) / folds for p in points]
    table, best = _grid_table(spark, grid, points, metrics, column_names)
    p = points[best]
    model = fit_boosted_trees(df, label, features, max_depth=p["maxDepth"], max_bins=p["maxBins"],
                              max_iter=p["maxIter"], step_size=step_size, seed=seed)
    return GridSearchResult(model=model, table=table, best=p)
