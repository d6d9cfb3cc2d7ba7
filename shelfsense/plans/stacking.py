"""Stacked ensemble: four base models, out-of-fold level two, tuned meta-model.

1. Judged pairs are dealt into four folds, balanced within each grade.
2. Each base model is fitted four times, each time without one fold, and
   predicts that fold: every judged row's level-two value comes from a
   model that never saw it.  Refitted on all judged rows, the base models
   score the unjudged pairs.  Every fitted model and every prediction
   table is saved under the job folder, so a rerun resumes from the
   finished fold models.
3. The meta-model is the regularised booster.  Its grid search works on a
   compressed level-two table: the four predictions are cut into 16
   quantile bins and rows with the same bins are summed into cells
   ``(fold, bins, n, sum y, sum y^2)``.  For squared-loss trees on binned
   inputs these sums are exact, and the table has at most 4 x 16^4 rows
   whatever the data size, so it is broadcast to one task per setting.
"""

from __future__ import annotations

import itertools
import json
import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense.operators import models, trees
from shelfsense.operators.boosting import fit_boosted_trees
from shelfsense.operators.evaluation import stratified_folds
from shelfsense.plans.common import load
from shelfsense.plans.modelling import _split, feature_rows
from shelfsense.session import job_dir, path_exists, ship_package

log = logging.getLogger(__name__)

BASE_MODELS = ("gbt", "random_forest", "regularized_boost", "extra_trees")
N_FOLDS = 4
META_BINS = 16
# Meta-model grid: 2 x 4 x 3 x 4 x 3 = 288 settings.
META_GRID = {
    "learning_rate": (0.05, 0.1),
    "n_trees": (100, 300, 600, 1000),
    "max_depth": (2, 3, 10),
    "l2": (0.01, 1.0, 10.0, 1000.0),
    "column_share": (0.5, 0.75, 1.0),
}


def _fit_base(spark, name: str, train: DataFrame, path: str):
    """Fit (or reload) one base model; returns a function scoring a DataFrame."""
    feats = list(models.MATCH_FEATURES)
    if path_exists(spark, path + "/_SUCCESS"):
        forest = trees.Forest.from_json(spark.read.text(path).first()[0])
    else:
        if name == "gbt":
            forest = fit_boosted_trees(train, feats, "relevance", path + "-state", l2=0.0, **models.GBT_SETTINGS)
        elif name == "regularized_boost":
            forest = fit_boosted_trees(train, feats, "relevance", path + "-state", **models.BOOST_SETTINGS)
        elif name == "random_forest":
            forest = trees.fit_random_forest(train, feats, "relevance", **models.FOREST_SETTINGS)
        else:
            forest = trees.fit_extra_trees(train, feats, "relevance", **models.EXTRA_TREES_SETTINGS)
        spark.createDataFrame([(forest.to_json(),)], "value STRING").coalesce(1) \
            .write.mode("overwrite").text(path)
    return lambda df: trees.score(forest, df, feats, ["id"])


def level_two(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(train_l2, test_l2)``: out-of-fold and refit base predictions per pair."""
    root = job_dir(spark, "stacking", data_dir)
    if not path_exists(spark, root + "/level_two_test/_SUCCESS"):
        train, test = _split(feature_rows(spark, data_dir))
        folds = stratified_folds(load(spark, data_dir, "judged_pairs"), "relevance", N_FOLDS)
        train = train.join(folds, "id").cache()
        parts = []
        for k in range(N_FOLDS):
            fold_path = f"{root}/fold{k}"
            if not path_exists(spark, fold_path + "/predictions/_SUCCESS"):
                fit_rows = train.where(F.col("fold") != k)
                held = train.where(F.col("fold") == k)
                preds = [_fit_base(spark, m, fit_rows, f"{fold_path}/{m}")(held)
                         .select("id", F.lit(m).alias("model"), "relevance") for m in BASE_MODELS]
                union = preds[0]
                for p in preds[1:]:
                    union = union.unionByName(p)
                union.write.mode("overwrite").parquet(fold_path + "/predictions")
            parts.append(spark.read.parquet(fold_path + "/predictions"))
        oof = parts[0]
        for p in parts[1:]:
            oof = oof.unionByName(p)
        l2_train = (oof.groupBy("id").pivot("model", list(BASE_MODELS)).agg(F.first("relevance"))
                    .join(train.select("id", "relevance", "fold"), "id"))
        l2_train.write.mode("overwrite").parquet(root + "/level_two_train")
        full = [_fit_base(spark, m, train, f"{root}/full/{m}")(test)
                .select("id", F.lit(m).alias("model"), "relevance") for m in BASE_MODELS]
        union = full[0]
        for p in full[1:]:
            union = union.unionByName(p)
        union.groupBy("id").pivot("model", list(BASE_MODELS)).agg(F.first("relevance")) \
            .write.mode("overwrite").parquet(root + "/level_two_test")
        train.unpersist()
    return spark.read.parquet(root + "/level_two_train"), spark.read.parquet(root + "/level_two_test")


def level_two_cells(l2_train: DataFrame, bins: int = META_BINS):
    """Quantile edges of the base predictions and the compressed cell table."""
    edges = trees.quantile_edges(l2_train, list(BASE_MODELS), bins)
    bin_cols = []
    for m, e in zip(BASE_MODELS, edges):
        b = sum((F.col(m) >= float(v)).cast("int") for v in e) if len(e) else F.lit(0)
        bin_cols.append(b.alias(f"b_{m}"))
    cells = (l2_train.select("fold", "relevance", *bin_cols)
             .groupBy("fold", *[f"b_{m}" for m in BASE_MODELS])
             .agg(F.count(F.lit(1)).alias("n"), F.sum("relevance").alias("s"),
                  F.sum(F.col("relevance") * F.col("relevance")).alias("q")))
    return edges, cells


def _cell_matrix(pdf: pd.DataFrame, edges) -> np.ndarray:
    """A representative value per cell bin (the bin's lower edge) as features."""
    cols = []
    for m, e in zip(BASE_MODELS, edges):
        b = pdf[f"b_{m}"].to_numpy(int)
        lower = np.concatenate([[-1e300], e])
        cols.append(lower[b])
    return np.stack(cols, axis=1)


def _grid() -> list[dict]:
    keys = list(META_GRID)
    return [dict(zip(keys, v)) for v in itertools.product(*META_GRID.values())]


def tune_meta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out-fold R^2 of every meta-model setting; ``chosen`` marks the best."""
    l2_train, _ = level_two(spark, data_dir)
    edges, cells = level_two_cells(l2_train)
    pdf = cells.toPandas()  # at most N_FOLDS * META_BINS^4 rows, independent of the data size
    ship_package(spark)
    shared = spark.sparkContext.broadcast((pdf, [e.tolist() for e in edges]))
    settings = spark.createDataFrame(pd.DataFrame(_grid()))
    settings = settings.repartition(min(len(_grid()), spark.sparkContext.defaultParallelism * 4))

    def run(batches):
        cell_pdf, edge_lists = shared.value
        ed = [np.asarray(e) for e in edge_lists]
        x = _cell_matrix(cell_pdf, ed)
        fold = cell_pdf["fold"].to_numpy()
        n, s, q = (cell_pdf[c].to_numpy(float) for c in ("n", "s", "q"))
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                r2 = []
                for k in range(N_FOLDS):
                    fit, held = fold != k, fold == k
                    if not held.any() or not fit.any():
                        continue
                    f = trees._local_boost(x[fit], s[fit], ed, int(row.n_trees), int(row.max_depth),
                                           float(row.l2), float(row.learning_rate), float(row.column_share),
                                           2016, per_level=True, counts=n[fit], sums=s[fit])
                    p = f.predict(x[held])
                    sse = float(np.sum(q[held] - 2 * p * s[held] + n[held] * p * p))
                    sst = float(np.sum(q[held]) - np.sum(s[held]) ** 2 / np.sum(n[held]))
                    r2.append(1.0 - sse / sst if sst > 0 else float("nan"))
                out.append((*row, float(np.nanmean(r2)) if r2 else float("nan")))
            yield pd.DataFrame(out, columns=[*batch.columns, "mean_r2"])

    schema = ("learning_rate DOUBLE, n_trees BIGINT, max_depth BIGINT, l2 DOUBLE, column_share DOUBLE, "
              "mean_r2 DOUBLE")
    scored = settings.mapInPandas(run, schema).cache()
    best = scored.orderBy(F.desc_nulls_last("mean_r2"), "learning_rate", "n_trees", "max_depth", "l2",
                          "column_share").first()
    out = scored.select(
        "learning_rate", F.col("n_trees").cast("int"), F.col("max_depth").cast("int"), "l2", "column_share",
        "mean_r2",
        ((F.col("learning_rate") == best["learning_rate"]) & (F.col("n_trees") == best["n_trees"])
         & (F.col("max_depth") == best["max_depth"]) & (F.col("l2") == best["l2"])
         & (F.col("column_share") == best["column_share"])).alias("chosen"))
    path = job_dir(spark, "stacking", data_dir) + "/meta_grid"
    out.write.mode("overwrite").parquet(path)
    scored.unpersist()
    return spark.read.parquet(path)


def stacked_ensemble_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base models stacked under the tuned meta-model; one grade per unjudged pair."""
    root = job_dir(spark, "stacking", data_dir)
    grid_path = root + "/meta_grid"
    if not path_exists(spark, grid_path + "/_SUCCESS"):
        tune_meta_model(spark, data_dir)
    best = spark.read.parquet(grid_path).where("chosen").first()
    l2_train, l2_test = level_two(spark, data_dir)
    edges, cells = level_two_cells(l2_train)
    pdf = cells.toPandas()  # bounded, as above
    x = _cell_matrix(pdf, edges)
    meta = trees._local_boost(x, pdf["s"].to_numpy(float), edges, int(best["n_trees"]),
                              int(best["max_depth"]), float(best["l2"]), float(best["learning_rate"]),
                              float(best["column_share"]), 2016, per_level=True,
                              counts=pdf["n"].to_numpy(float), sums=pdf["s"].to_numpy(float))
    spark.createDataFrame([(meta.to_json(), json.dumps([e.tolist() for e in edges]))],
                          "model STRING, edges STRING").coalesce(1).write.mode("overwrite") \
        .parquet(root + "/meta_model")
    # the meta-model reads the bin's lower edge, so test rows are snapped the same way
    snapped = l2_test.select("id", *[
        F.element_at(F.array(F.lit(-1e300), *[F.lit(float(v)) for v in e]),
                     (sum((F.col(m) >= float(v)).cast("int") for v in e) if len(e) else F.lit(0)) + 1)
        .alias(m) for m, e in zip(BASE_MODELS, edges)])
    return trees.score(meta, snapped, list(BASE_MODELS), ["id"])
