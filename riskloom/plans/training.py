"""Training jobs: single-family fits, the grid search, leaderboard, run record and the
saved champion. Input is the proxy-target modelling table through the 23-predictor
projection, split 80/20 by class and cut into five class-balanced folds (seed 42).
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import champion as champ
from riskloom.operators import rfm, sampling
from riskloom.operators import training as tr
from riskloom.plans.modelling import SEED, build_proxy_target
from riskloom import __version__
from riskloom.plans.transactions import TRANSACTIONS
from riskloom.session import checkpoint_root, table_path, work_dir


@dataclass
class ModellingData:
    train: DataFrame  # with fold
    test: DataFrame
    total: int
    train_rows: int
    test_rows: int
    target_rate: float


def modelling_data(
    spark: SparkSession, table_dir: str, out_dir: str | None = None, folds: bool = True
) -> ModellingData:
    """Write the modelling table, project the predictors, split it and, with ``folds``, fold it."""
    out_dir = out_dir or work_dir(spark, "modelling_data")
    path = f"{out_dir.rstrip('/')}/modelling_table"
    build_proxy_target(spark, table_dir).write.mode("overwrite").parquet(path)
    table = rfm.select_model_data(spark.read.parquet(path))
    split = sampling.stratified_split(table, rfm.KEY, rfm.LABEL, 0.2, SEED)
    split_path = f"{out_dir.rstrip('/')}/split"
    split.write.mode("overwrite").parquet(split_path)
    split = spark.read.parquet(split_path)
    train = split.where(F.col("split") == "train").drop("split")
    if folds:
        folds_path = f"{out_dir.rstrip('/')}/train_folds"
        sampling.stratified_folds(train, rfm.KEY, rfm.LABEL, 5, SEED).write.mode("overwrite").parquet(folds_path)
        train = spark.read.parquet(folds_path)
    test = split.where(F.col("split") == "test").drop("split")
    counts = split.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("split") == "test").alias("t"),
        F.avg(F.col(rfm.LABEL).cast("double")).alias("rate"),
    ).first()
    return ModellingData(train, test, counts.n, counts.n - counts.t, counts.t, float(counts.rate))


LOGISTIC = tr.Candidate("logistic_regression", (("classifier__C", 1.0), ("classifier__class_weight", None)), 0)
FOREST = tr.Candidate(
    "random_forest",
    (("classifier__class_weight", None), ("classifier__max_depth", 8),
     ("classifier__min_samples_leaf", 1), ("classifier__n_estimators", 200)),
    0,
)


def fit_single(spark: SparkSession, table_dir: str, candidate: tr.Candidate) -> tuple[ModellingData, PipelineModel]:
    """The modelling data and one model fitted to its training customers."""
    data = modelling_data(spark, table_dir, folds=False)
    return data, tr.fit_candidate(data.train, candidate, SEED)


def _score_test(data: ModellingData, model: PipelineModel) -> DataFrame:
    return tr.score(model, data.test, "probability").select(rfm.KEY, rfm.LABEL, "probability")


def train_logistic_regression(spark: SparkSession, table_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1, no class weights) scored on the test customers."""
    return _score_test(*fit_single(spark, table_dir, LOGISTIC))


def train_random_forest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Random forest (200 trees, depth 8, leaf >= 1, sqrt features, seed 42) on test customers."""
    return _score_test(*fit_single(spark, table_dir, FOREST))


@dataclass
class TrainingRun:
    leaderboard: DataFrame
    search: DataFrame
    summary: DataFrame
    champion_path: str
    data: ModellingData
    models: dict


def run_training(spark: SparkSession, table_dir: str, out_dir: str) -> TrainingRun:
    """The whole training job; writes comparison, search scores, run summary, champion."""
    out = out_dir.rstrip("/")
    data = modelling_data(spark, table_dir, out)
    result = tr.grid_search(data.train, 5, parallelism=8, seed=SEED)
    train_all = data.train.drop("fold")
    entries, models = [], {}
    for family in tr.GRIDS:
        best = result.best(family)
        model = tr.fit_candidate(train_all, best["_candidate"], SEED)
        models[family] = model
        entries.append({
            "model_name": family, "cv_roc_auc": best["mean_cv_roc_auc"],
            **tr.evaluate(model, data.test), "best_parameters": best["parameters"],
        })
    ranked = tr.leaderboard_rows(entries)
    cols = ["model_name", "rank", "cv_roc_auc", "accuracy", "precision", "recall", "f1_score", "roc_auc",
            "best_parameters", "run_id"]
    board = spark.createDataFrame([tuple(e[c] for c in cols) for e in ranked], tr.LEADERBOARD_SCHEMA)
    board.write.mode("overwrite").parquet(f"{out}/comparison")
    tr.search_table(spark, result).write.mode("overwrite").parquet(f"{out}/search_scores")
    summary = spark.createDataFrame(
        [(e["run_id"], e["model_name"], data.total, data.train_rows, data.test_rows, len(rfm.PREDICTORS), 5,
          data.target_rate, e["best_parameters"], e["cv_roc_auc"]) for e in ranked],
        "run_id string, model_name string, total_rows bigint, train_rows bigint, test_rows bigint, "
        "predictor_count int, fold_count int, target_rate double, best_parameters string, cv_roc_auc double",
    )
    summary.write.mode("append").parquet(f"{out}/runs")
    winner = ranked[0]
    champion_path = f"{out}/champion"
    champ.save_champion(spark, models[winner["model_name"]], champion_path, {
        "model_name": winner["model_name"], "run_id": winner["run_id"],
        "numeric_features": list(rfm.NUMERIC_PREDICTORS), "categorical_features": list(rfm.CATEGORICAL_PREDICTORS),
        "target": rfm.LABEL, "threshold": tr.THRESHOLD,
    })
    return TrainingRun(
        spark.read.parquet(f"{out}/comparison"), spark.read.parquet(f"{out}/search_scores"),
        spark.read.parquet(f"{out}/runs"), champion_path, data, models,
    )


def input_fingerprint(spark: SparkSession, table_dir: str) -> str:
    """Identity of a training input: the feed's files (path, size, modification time)
    and the library version, so a changed feed or library never reuses old output."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_path(table_dir, TRANSACTIONS))
        .select("path", "length", "modificationTime")  # lists the files without reading them
        .collect()
    )
    text = "|".join(sorted(f"{r[0]}:{r[1]}:{r[2]}" for r in files)) + f"|{__version__}"
    return hashlib.sha1(text.encode()).hexdigest()[:20]


def model_registry(spark: SparkSession, table_dir: str) -> str:
    """Folder holding the training output for a given input."""
    return f"{checkpoint_root(spark)}/riskloom-models/{input_fingerprint(spark, table_dir)}"


def _completed(spark: SparkSession, root: str) -> bool:
    try:
        champ.load_champion(spark, f"{root}/champion")
        spark.read.parquet(f"{root}/comparison").take(1)
        return True
    except (champ.ModelNotFoundError, AnalysisException):
        return False


def ensure_training(spark: SparkSession, table_dir: str, force: bool = False) -> str:
    """Registry folder of a completed training run for this input, training when none
    exists (training is deterministic given the input, so a finished run is reused)."""
    root = model_registry(spark, table_dir)
    if force or not _completed(spark, root):
        run_training(spark, table_dir, root)
    return root


def ensure_champion(spark: SparkSession, table_dir: str) -> str:
    """Path of the saved champion for this input."""
    return f"{ensure_training(spark, table_dir)}/champion"


def risk_model_training(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whole training job (skipped when a finished run for this input exists);
    returns the model comparison."""
    root = ensure_training(spark, table_dir)
    return spark.read.parquet(f"{root}/comparison")


def grid_search_cv(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per candidate of both grids with fold AUC statistics and rank."""
    root = ensure_training(spark, table_dir)
    return spark.read.parquet(f"{root}/search_scores")


def model_leaderboard(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tuned families compared on held-out customers; rank 1 is the champion."""
    root = ensure_training(spark, table_dir)
    return spark.read.parquet(f"{root}/comparison")


def training_run_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The run record appended by the training job, one row per family (latest run)."""
    root = ensure_training(spark, table_dir)
    board = spark.read.parquet(f"{root}/comparison").select("run_id")
    return spark.read.parquet(f"{root}/runs").join(board, "run_id", "left_semi")


def champion_model_io(spark: SparkSession, table_dir: str) -> DataFrame:
    """Save a champion with its metadata to a new folder, reload it in a fresh session and
    score the test customers with both; the probabilities must agree. The model that is saved
    is fitted here, with the champion's parameters, so that it never came from a file."""
    root = ensure_training(spark, table_dir)
    _, meta = champ.load_champion(spark, f"{root}/champion")
    best = spark.read.parquet(f"{root}/comparison").where("rank = 1").first()
    winner = next(
        c for c in tr.candidates() if (c.family, c.params_json) == (best.model_name, best.best_parameters)
    )
    model = tr.fit_candidate(spark.read.parquet(f"{root}/train_folds").drop("fold"), winner, SEED)
    test = spark.read.parquet(f"{root}/split").where(F.col("split") == "test").drop("split")
    before = tr.score(model, test, "probability_before").select(rfm.KEY, "probability_before")
    target = f"{work_dir(spark, 'champion_model_io')}/champion"
    champ.save_champion(spark, model, target, meta)
    fresh = spark.newSession()
    reloaded, meta_after = champ.load_champion(fresh, target)
    if meta_after != meta:
        raise AssertionError(f"reloaded metadata differs: {meta_after} != {meta}")
    after = tr.score(reloaded, test, "probability_after").select(rfm.KEY, "probability_after")
    return before.join(after, rfm.KEY)
