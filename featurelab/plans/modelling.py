"""Modelling jobs: standardized clean features, principal components, splits and classifiers.

The model input is prepared once per application, source folder and preset, and its component
scores are written to the shared work folder when a job first asks for them: infinities replaced by each feature's finite median, empty features left
out, features standardized (population deviation and constants kept as zeros for the
``python`` preset; sample deviation and constants dropped for the ``r`` preset), and the
principal components fitted on all rows. Fitting the medians, scaling and components once
lets every split and model reuse them.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.numeric import is_infinite, round_half_away
from featurelab.operators import deployment, evaluation, holdout, models, reduction
from featurelab.operators.cleaning import collect_medians, features_where, repair_infinite
from featurelab.operators.forest import for_many_rows
from featurelab.operators.runs import best_mean_f1_model
from featurelab.operators.split import stratified_split as split_rows
from featurelab.plans.shared import _source_key, clean_urls, gap_medians, urls
from featurelab.schema import FEATURES, ID, LABEL, MODEL_RUNS_SCHEMA
from featurelab.session import lasting_path, wide_rows
from featurelab.sources.merge import next_version
from featurelab.sources.runlog import append_log
from featurelab.sources.tables import read_table, table_stamp, write_snapshot

VARIANCE_KEPT = 0.90
SEED = 42
SPLITS = [("70/30", 0.7), ("80/20", 0.8), ("90/10", 0.9)]
MODELS = ["LogisticRegression", "RandomForest", "SVM"]


@dataclass(frozen=True)
class ModelInput:
    scaled: DataFrame  # computed from the clean rows while they are read
    features: list[str]
    components: reduction.Components
    k: int
    preset: str
    scaling: reduction.Scaling
    infinite: dict[str, float | None]  # what stands for a feature's infinities

    @cached_property
    def scores_path(self) -> str:
        """Where the component scores are stored. Jobs that use the features alone never write them."""
        with wide_rows(self.scaled.sparkSession):
            return write_snapshot(reduction.project(self.scaled, self.components, self.k), f"pca_scores_{self.preset}")


_LOCK = threading.Lock()
_INPUTS: dict[tuple, ModelInput] = {}


def model_input(spark: SparkSession, tables_dir: str, preset: str = "python") -> ModelInput:
    """The standardized clean features and their principal components (built once, then reused)."""
    key = (_source_key(spark, tables_dir, "urls"), preset)
    with _LOCK:
        hit = _INPUTS.get(key)
        if hit is not None:
            return hit
        clean = clean_urls(spark, tables_dir)
        with wide_rows(spark):
            hit = _INPUTS[key] = _build_input(clean, preset)
        return hit


def _build_input(clean: DataFrame, preset: str) -> ModelInput:
    infinite = collect_medians(clean, features_where(clean, FEATURES, is_infinite), finite_only=True)
    repaired = repair_infinite(clean, list(infinite), infinite)
    python = preset == "python"
    scaling, comps = reduction.fit_scaling_and_components(repaired, FEATURES, ddof=0 if python else 1, keep_constant=python)
    scaled = reduction.apply_scaling(repaired, scaling)
    return ModelInput(scaled, scaling.features, comps, comps.count_for(VARIANCE_KEPT), preset, scaling, infinite)


def _scores(spark: SparkSession, mi: ModelInput) -> DataFrame:
    return spark.read.parquet(mi.scores_path)


def scaling_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and deviation of each standardized feature."""
    mi = model_input(spark, tables_dir)
    return reduction.scaling_check(mi.scaled, mi.features)


def pca_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explained variance of every principal component of the standardized clean features."""
    return reduction.spectrum(spark, model_input(spark, tables_dir).components)


def components_for_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components needed for 90 and 95 percent of the variance."""
    return reduction.components_for_variance(pca_spectrum(spark, tables_dir), (0.90, 0.95))


def pca_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean row's scores on the fewest components keeping 90 percent of the variance."""
    return _scores(spark, model_input(spark, tables_dir))


def pca_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean row on the first two components, with each axis's variance share."""
    mi = model_input(spark, tables_dir)
    ratios = mi.components.ratios
    # The stored scores hold the first two components, unless a single one keeps enough of the variance.
    two = _scores(spark, mi) if mi.k >= 2 else reduction.project(mi.scaled, mi.components, min(2, len(mi.features)))
    return two.select(ID, LABEL, F.col("scores")[0].alias("pc1"), F.col("scores")[1].alias("pc2"),
                      F.lit(float(ratios[0])).alias("pc1_share"),
                      F.lit(float(ratios[1]) if len(ratios) > 1 else None).cast("double").alias("pc2_share"))


def class_hulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each class's convex outline in the plane of the first two components."""
    return reduction.class_hulls(pca_scatter(spark, tables_dir))


def pca_top_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five features weighing most on the first component."""
    return reduction.top_loadings(spark, model_input(spark, tables_dir).components, 1, 5)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean rows split 80/20 by class, seed 42."""
    clean = clean_urls(spark, tables_dir).select(ID, LABEL)
    return split_rows(clean, 0.8, SEED).select(ID, LABEL, "part")


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of an L2 logistic regression (C = 1) on all standardized rows."""
    mi = model_input(spark, tables_dir)
    with wide_rows(spark):
        intercept, coef = models.fit_logistic_newton(mi.scaled, mi.features)
    out = [("intercept", intercept)] + [(f, float(w)) for f, w in zip(mi.features, coef)]
    return spark.createDataFrame(out, "term string, coefficient double")


def _split_scores(spark: SparkSession, mi: ModelInput, train_size: float, preset: str = "python") -> tuple[DataFrame, DataFrame]:
    """Training and test rows of one split of the component scores."""
    parts = models.as_vectors(split_rows(_scores(spark, mi), train_size, SEED, preset=preset), array_col="scores")
    return parts.where(F.col("part") == "train"), parts.where(F.col("part") == "test")


_FITS: dict[tuple, object] = {}
_FIT_LOCKS: dict[tuple, threading.Lock] = {}


def _fit(name: str, train: DataFrame, k: int, preset: str):
    if name == "LogisticRegression":
        return models.fit_logistic(train, k)
    if name == "RandomForest":
        return models.fit_forest(train, 100, SEED)
    return models.fit_rbf_svm(train, k, _svm_gamma(train, k, preset))


def _predict(fitted, test: DataFrame) -> DataFrame:
    return models.hard_predictions(for_many_rows(test.sparkSession, fitted).transform(test), [ID, LABEL])


def fitted_on_split(spark: SparkSession, mi: ModelInput, name: str, train_size: float, preset: str = "python",
                    split: tuple[DataFrame, DataFrame] | None = None):
    """The model ``name`` trained on one stratified split of the component scores, with the split's test rows.

    A fit is made once per model input, split and preset and then reused, so the grid, the
    single-model jobs and the report share their models. Different fits may run side by side.
    """
    train, test = split or _split_scores(spark, mi, train_size, preset)
    key = (mi.scores_path, name, train_size, preset)
    with _LOCK:
        own = _FIT_LOCKS.setdefault(key, threading.Lock())
    with own:
        if key not in _FITS:
            _FITS[key] = _fit(name, train, mi.k, preset)
    return _FITS[key], test


def _forest_test_predictions(spark, mi, train_size=0.8, preset="python"):
    forest, test = fitted_on_split(spark, mi, "RandomForest", train_size, preset)
    return forest, _predict(forest, test)


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 100-tree forest trained on the 80/20 split's training scores; predictions for the test rows."""
    _, predictions = _forest_test_predictions(spark, model_input(spark, tables_dir))
    return predictions


def _svm_gamma(train: DataFrame, k: int, preset: str) -> float:
    if preset == "r":
        return 1.0 / k
    var = reduction.cell_variance(train, "scores")
    return 1.0 / (k * var) if var > 0 else 1.0 / k


def train_rbf_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An RBF-kernel SVM trained on the 80/20 split's training scores; predictions for the test rows."""
    mi = model_input(spark, tables_dir)
    return _predict(*fitted_on_split(spark, mi, "SVM", 0.8))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen standardized features a forest finds most useful (80/20 training rows)."""
    mi = model_input(spark, tables_dir)
    parts = split_rows(mi.scaled, 0.8, SEED)
    train = models.as_vectors(parts.where(F.col("part") == "train"), mi.features)
    forest = models.fit_forest(train, 100, SEED)
    ranked = sorted(models.importances(forest, mi.features), key=lambda t: (-t[1], t[0]))[:15]
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(ranked)],
                                 "rank int, feature string, importance double")


def _component_ranking(forest, k: int, top: int = 5) -> list[tuple[int, str, float]]:
    names = [f"PC{i + 1}" for i in range(k)]
    ranked = sorted(enumerate(models.importances(forest, names)), key=lambda t: (-t[1][1], t[0]))[:top]
    return [(r + 1, name, v) for r, (_, (name, v)) in enumerate(ranked)]


def component_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five principal components the reduced-input forest relies on most."""
    mi = model_input(spark, tables_dir)
    forest, _ = _forest_test_predictions(spark, mi)
    return spark.createDataFrame(_component_ranking(forest, mi.k), "rank int, component string, importance double")


def _evaluate(predictions: DataFrame) -> dict:
    cells = evaluation.confusion_from_predictions(predictions).first()
    tn, fp, fn, tp = (int(cells[c]) for c in ("tn", "fp", "fn", "tp"))
    return {"tn": tn, "fp": fp, "fn": fn, "tp": tp}


def _run_rows(spark: SparkSession, results: list[dict]) -> DataFrame:
    schema = ("model string, language string, split string, train_size double, test_rows bigint, "
              "tn bigint, fp bigint, fn bigint, tp bigint")
    base = spark.createDataFrame([(r["model"], r["language"], r["split"], r["train_size"], r["tn"] + r["fp"] + r["fn"] + r["tp"],
                                   r["tn"], r["fp"], r["fn"], r["tp"]) for r in results], schema)
    m = evaluation.metrics_from_cells(base)
    return m.select(
        "model", "language", "split", "train_size", "test_rows", "tn", "fp", "fn", "tp",
        *[round_half_away(c, 4).alias(c) for c in ("accuracy", "precision", "recall", "f1")],
        F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion_matrix"))


def run_experiments(spark: SparkSession, mi: ModelInput, splits=SPLITS, names=MODELS, preset: str = "python",
                    language: str = "python") -> DataFrame:
    """Confusion counts and metrics of every model on every split.

    All are fitted and tested side by side, since a single fit leaves much of a cluster idle.
    """
    parts = {p: _split_scores(spark, mi, p, preset) for _, p in splits}

    def tested(run: tuple[str, float, str]) -> dict:
        split_name, p, name = run
        cells = _evaluate(_predict(*fitted_on_split(spark, mi, name, p, preset, parts[p])))
        return {"model": name, "language": language, "split": split_name, "train_size": p, **cells}

    runs = [(*split, name) for split in splits for name in names]
    with ThreadPoolExecutor(len(runs)) as pool:
        return _run_rows(spark, list(pool.map(tested, runs)))


def _run_log_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the runs over these tables are logged."""
    return lasting_path(spark, "model_runs", table_stamp(spark, tables_dir, "urls").origin)


def model_experiment_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three classifiers on three stratified splits of the reduced clean table; nine runs, added to the lasting run log."""
    runs = run_experiments(spark, model_input(spark, tables_dir))
    append_log(runs, _run_log_path(spark, tables_dir), MODEL_RUNS_SCHEMA)
    return runs


def deploy_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run and log the experiments, save the model that their log shows to be best, and classify every URL with it.

    The best model has the highest mean F1 over this experiment's splits. It is trained again on all
    clean rows and saved with its input preparation under the run's id; the saved copy, loaded anew,
    classifies all stored rows, those that cleaning removed included.
    """
    mi, log = model_input(spark, tables_dir), _run_log_path(spark, tables_dir)
    run_id = append_log(run_experiments(spark, mi), log, MODEL_RUNS_SCHEMA).first()["run_id"]
    logged = spark.read.schema(MODEL_RUNS_SCHEMA).parquet(log).where(F.col("run_id") == run_id)
    name = best_mean_f1_model(logged).first()["model"]
    fitted = _fit(name, models.as_vectors(_scores(spark, mi), array_col="scores"), mi.k, mi.preset)
    preparation = deployment.Preparation(gap_medians(spark, tables_dir), mi.infinite, mi.scaling, mi.components.vectors[:, :mi.k])
    path = f"{lasting_path(spark, 'deployed_models', table_stamp(spark, tables_dir, 'urls').origin)}/{run_id}"
    deployment.save_model(spark, path, name, preparation, fitted)
    return deployment.classify(urls(spark, tables_dir), *deployment.load_model(spark, path))


def best_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model with the best mean logged F1, refit at 80/20, with its per-class report."""
    best = best_mean_f1_model(read_table(spark, tables_dir, "model_runs")).first()
    name = best["model"] if best is not None else "RandomForest"
    mi = model_input(spark, tables_dir)
    predictions = _predict(*fitted_on_split(spark, mi, name, 0.8))
    counts = evaluation.confusion_counts(predictions.select(
        F.lit(name).alias("model"), F.col(LABEL).cast("smallint").alias("actual"), F.col("prediction").alias("predicted")))
    return evaluation.classification_report(counts).select("model", "row", "precision", "recall", "f1", "support")


def r_classifier_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest and RBF SVM under the sample-deviation preset at 80/20, side by side.

    The forest's five most important components are written beside the run log, as the newest version of
    ``r_component_importance``.
    """
    mi = model_input(spark, tables_dir, preset="r")
    runs = run_experiments(spark, mi, [("80/20", 0.8)], ["RandomForest", "SVM"], preset="r", language="r")
    forest = fitted_on_split(spark, mi, "RandomForest", 0.8, preset="r")[0]
    spark.createDataFrame(_component_ranking(forest, mi.k), "rank int, component string, importance double") \
        .write.parquet(next_version(spark, lasting_path(spark, "r_component_importance", table_stamp(spark, tables_dir, "urls").origin)))
    return runs.drop("confusion_matrix")


def suspect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly the other clean rows contradict each row's label, to review likely mislabelled URLs first."""
    clean = clean_urls(spark, tables_dir)
    with wide_rows(spark):
        doubts = holdout.label_doubts(clean, FEATURES, store=lambda df: spark.read.parquet(write_snapshot(df, "folds")))
        return spark.read.parquet(write_snapshot(doubts, "label_doubts"))


def rolling_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a classifier trained on all earlier months does on each month's new URLs."""
    rows = urls(spark, tables_dir).select(ID, LABEL, *FEATURES, holdout.utc_month("inserted_at").alias("month"))
    return holdout.monthly_backtest(rows, FEATURES, lambda df: spark.read.parquet(write_snapshot(df, "first_seen")))
