"""Training, selection, adoption, review, explanation and scoring stages.

Stages hand on what they write to the shared working folder:

* ``training/<key>``: split rows with their input vector and the fitted
  preprocessing, keyed by a fingerprint of the feature rows, so one changed
  charge makes new training data;
* ``models/<run>``: each fitted model with its preprocessing;
* ``runs``: one row for each fit, with settings, metrics and the fingerprints
  of its training and validation rows;
* ``decisions``: selections, adoptions, reviews and reverts. The production
  model is that of the newest decision about the same training data.

A stage that finds nothing from the one before it runs that one first.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lapse.contract import SEED, TELECOM
from lapse.functions.fingerprint import fingerprint, fingerprint_columns
from lapse.jobs.modeling import with_label
from lapse.jobs.profiling import feature_rows
from lapse.operators import metrics, models
from lapse.operators.explain import feature_importance, vector_shap
from lapse.operators.forest import Forest
from lapse.operators.models import FAMILIES
from lapse.operators.preprocess import Preprocessing, fit_preprocessing
from lapse.operators.scoring import ModelScorer, batch_score, score_summary
from lapse.operators.split import stratified_split
from lapse.plans.stages import read_stage, stage_folder, write_stage_table
from lapse.session import ensure_checkpoint_dir, run_dir, work_dir
from lapse.sources.tables import path_exists, written

MODEL_CLASSES = {
    "logistic": LogisticRegressionModel,
    "random_forest": Forest,
    "boosted": GBTClassificationModel,
}
CHALLENGER = ("logistic", {"C": 0.01, "l1_ratio": 1.0})
#: Rows of a partition of training data: small tables are fitted without the cost of many tiny tasks.
PARTITION_ROWS = 100_000

SCORES = ("auc_roc", "auc_pr", "recall_pos", "precision_pos", "f1_pos", "accuracy")
#: Columns of the two tables of records, with their types.
RUNS = (
    dict.fromkeys(("run_id", "family", "kind"), "string")
    | {"trial": "int", "param": "string", "value": "string", "params": "map<string,string>", "status": "string"}
    | {"train_rows": "bigint", "val_rows": "bigint", "seed": "int"}
    | dict.fromkeys(SCORES, "double")
    | {"train_fingerprint": "string", "val_fingerprint": "string", "recorded_at": "timestamp", "listed": "int"}
)
DECISIONS = dict.fromkeys(("action", "run_id", "family", "previous_run_id"), "string") | {
    "params": "map<string,string>", "metrics": "map<string,double>", "train_fingerprint": "string", "val_fingerprint": "string", "recorded_at": "timestamp",
}


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


class TrainingData:
    """Split rows with their model inputs, which are fitted on the train rows only."""

    def __init__(self, features: DataFrame):
        self.spark = spark = features.sparkSession
        ensure_checkpoint_dir(spark)
        source = fingerprint(features).first()
        root = os.path.join(work_dir(spark), "training", source["fingerprint"][:16])
        rows_path, prep_path = os.path.join(root, "rows"), os.path.join(root, "preprocessing")
        if stage_folder(spark, rows_path) is None:
            rows = with_label(stratified_split(features, TELECOM))
            prep = fit_preprocessing(rows.where("split = 'train'"))
            write_stage_table(spark.createDataFrame([(prep.to_json(),)], "value string"), prep_path)
            inputs = rows.withColumn("features_vec", array_to_vector(prep.vector())).withColumn("label", F.col("label").cast("double"))
            write_stage_table(inputs.coalesce(1 + source["rows"] // PARTITION_ROWS), rows_path, partition_by="split")
        self.prep = Preprocessing.from_json(read_stage(spark, prep_path).first()["value"])
        self.frame = read_stage(spark, rows_path)
        told = self.frame.withColumn("features_vec", vector_to_array("features_vec"))
        self.parts = {r["split"]: r for r in told.groupBy("split").agg(*fingerprint_columns(told)).collect()}

    def part(self, split: str) -> DataFrame:
        return self.frame.where(F.col("split") == split)

    def rows(self, split: str) -> int:
        return self.parts[split]["rows"] if split in self.parts else 0

    @property
    def inputs(self) -> dict:
        """Fingerprints of the rows that a fit and its metrics depend on."""
        return {f"{short}_fingerprint": self.parts[split]["fingerprint"] if split in self.parts else None for short, split in (("train", "train"), ("val", "validation"))}

    def same_inputs(self):
        train, val = (F.col(name).eqNullSafe(F.lit(value)) for name, value in self.inputs.items())
        return train & val


def training_data(spark: SparkSession, base_dir: str) -> TrainingData:
    return TrainingData(feature_rows(spark, base_dir))


def evaluate(model, frame: DataFrame) -> Row:
    return metrics.evaluate(models.probability(model, frame), "churn_prob", "label", 0.5).first()


def _append(spark: SparkSession, path: str, rows: list[dict], columns: dict[str, str]) -> DataFrame:
    table = spark.createDataFrame([tuple(r.get(name) for name in columns) for r in rows], _ddl(columns))
    table.write.mode("append").parquet(path)
    return table


def _read(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """The records in a folder, none if it doesn't exist yet."""
    return spark.read.schema(_ddl(columns)).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _ddl(columns))


# Runs ---------------------------------------------------------------------


def record_runs(data: TrainingData, runs: list[dict]) -> DataFrame:
    """Append runs to the runs table, in the order given."""
    common = {"status": "ok", "train_rows": data.rows("train"), "val_rows": data.rows("validation"), "seed": SEED, "recorded_at": datetime.now(timezone.utc)} | data.inputs
    return _append(data.spark, os.path.join(work_dir(data.spark), "runs"), [common | {"listed": n} | run for n, run in enumerate(runs)], RUNS)


def recorded_runs(data: TrainingData) -> DataFrame:
    """Runs on the same training and validation rows."""
    return _read(data.spark, os.path.join(work_dir(data.spark), "runs"), RUNS).where(data.same_inputs())


def fit_run(data: TrainingData, family: str, overrides: dict | None = None, kind: str = "default") -> dict:
    """Fit one model, save it with its preprocessing and judge it on validation."""
    model, params = models.fit(data.part("train"), family, overrides, seed=SEED)
    run_id = uuid.uuid4().hex
    folder = os.path.join(work_dir(data.spark), "models", run_id)
    data.prep.save(data.spark, os.path.join(folder, "preprocessing"))
    model.save(os.path.join(folder, "model"))
    found = evaluate(model, data.part("validation"))
    return {"run_id": run_id, "family": family, "kind": kind, "params": models.settings_text(params)} | {s: found[s] for s in SCORES}


def load_model(spark: SparkSession, run_id: str, family: str):
    return MODEL_CLASSES[family].load(os.path.join(work_dir(spark), "models", run_id, "model"))


def train_candidates(data: TrainingData, families=FAMILIES) -> DataFrame:
    """One recorded run with a saved model for each family."""
    unknown = set(families) - set(FAMILIES)
    if unknown:
        raise ValueError(f"unknown model families {sorted(unknown)}")
    with ThreadPoolExecutor(max_workers=len(FAMILIES)) as pool:
        return record_runs(data, list(pool.map(lambda family: fit_run(data, family), families)))


def newest_runs(data: TrainingData, kind: str) -> list[Row]:
    """The newest run of this kind with a saved model, for each family."""
    runs = recorded_runs(data).where((F.col("kind") == kind) & F.col("run_id").isNotNull())
    newest = runs.groupBy("family").agg(F.max_by(F.struct(*RUNS), F.struct("recorded_at", "listed")).alias("run"))
    return newest.select("run.*").collect()


def rank(run) -> tuple[float, float]:
    """What runs are compared by: AUC-PR, then recall."""
    return run["auc_pr"] or 0.0, run["recall_pos"] or 0.0


def choose(runs: list) -> Row:
    """The best run; a full tie goes to the family listed first."""
    return max(runs, key=lambda r: (*rank(r), -FAMILIES.index(r["family"])))


# Decisions ----------------------------------------------------------------


class Registry:
    """Which model is in production, and every decision that led there."""

    def __init__(self, data: TrainingData, root: str | None = None):
        self.data, self.path = data, os.path.join(root or work_dir(data.spark), "decisions")

    def record(self, action: str, run, previous_run_id: str | None = None, **found: float) -> None:
        row = {"action": action, "run_id": run["run_id"], "family": run["family"], "previous_run_id": previous_run_id, "params": run["params"]}
        kept = {k: float(v) for k, v in found.items() if v is not None}
        _append(self.data.spark, self.path, [row | {"metrics": kept, "recorded_at": datetime.now(timezone.utc)} | self.data.inputs], DECISIONS)

    def newest(self, *actions: str) -> Row | None:
        made = _read(self.data.spark, self.path, DECISIONS).where(F.col("action").isin(*actions) & self.data.same_inputs())
        return made.orderBy(F.desc("recorded_at")).first()

    def production(self) -> Row:
        """The decision that named the production model; selects one if there is none."""
        return self.newest("select", "adopt", "restore") or select(self)[0]

    def champion(self) -> Row:
        return self.newest("select") or select(self)[0]

    def is_rejected(self, params: dict) -> bool:
        """Whether a model with these settings was taken back on the same inputs."""
        rejected = _read(self.data.spark, self.path, DECISIONS).where((F.col("action") == "reject") & self.data.same_inputs())
        return any(r["params"] == params for r in rejected.select("params").collect())


def select(registry: Registry) -> tuple[Row, Row, Row]:
    """Make the best candidate the production model; returns the decision, its run and its test metrics.

    Fails if the saved model doesn't give its recorded validation metrics."""
    data = registry.data
    candidates = newest_runs(data, "default") or train_candidates(data).collect()
    best = choose(candidates)
    model = load_model(data.spark, best["run_id"], best["family"])
    again = evaluate(model, data.part("validation"))
    if any(abs(a - b) > 1e-9 for a, b in zip(rank(again), rank(best), strict=True)):
        raise RuntimeError("the reloaded model does not reproduce its recorded validation metrics")
    test = evaluate(model, data.part("test"))
    registry.record("select", best, **{f"val_{s}": best[s] for s in SCORES}, **{f"test_{s}": test[s] for s in SCORES})
    return registry.newest("select"), best, test


def challenger_run(data: TrainingData) -> Row:
    found = newest_runs(data, "challenger")
    return found[0] if found else record_runs(data, [fit_run(data, *CHALLENGER, kind="challenger")]).first()


def run_of(data: TrainingData, run_id: str) -> Row:
    return recorded_runs(data).where(F.col("run_id") == run_id).first()


def scorer_of(data: TrainingData, run) -> ModelScorer:
    return ModelScorer(run["run_id"], run["family"], data.prep, load_model(data.spark, run["run_id"], run["family"]))


def write_predictions(data: TrainingData, features: DataFrame, run) -> DataFrame:
    """Score all rows and write them, sorted by id, with the summary of the run."""
    folder = run_dir(data.spark, "predictions")
    predictions = written(batch_score(features, scorer_of(data, run), 0.5), os.path.join(folder, "rows"))
    score_summary(predictions, run["family"], 0.5, fingerprint(features)).write.parquet(os.path.join(folder, "summary"))
    return predictions.orderBy(TELECOM.id_column)


# Jobs ---------------------------------------------------------------------


def train_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the balanced L2 logistic regression, per term."""
    data = training_data(spark, base_dir)
    model, _ = models.fit(data.part("train"), "logistic", seed=SEED)
    values = [float(model.intercept), *map(float, model.coefficients.toArray())]
    return spark.createDataFrame(list(zip(["intercept", *data.prep.terms], values, strict=True)), "term string, coefficient double")


def _validation_scores(spark: SparkSession, base_dir: str, family: str) -> DataFrame:
    data = training_data(spark, base_dir)
    model, _ = models.fit(data.part("train"), family, seed=SEED)
    return models.probability(model, data.part("validation")).select("customerID", "churn_prob")


def train_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    return _validation_scores(spark, base_dir, "random_forest")


def train_boosted(spark: SparkSession, base_dir: str) -> DataFrame:
    return _validation_scores(spark, base_dir, "boosted")


def train_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, save and record the three default candidates."""
    return train_candidates(training_data(spark, base_dir)).select("family", "params", "train_rows", "val_rows", "seed", *SCORES)


def select_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Make the best candidate the production model and evaluate it on the test split."""
    _, run, test = select(Registry(training_data(spark, base_dir)))
    counts = ("true_positive", "false_positive", "false_negative", "true_negative")
    row = (run["family"], run["auc_pr"], run["recall_pos"], *(test[s] for s in SCORES), *(test[c] for c in counts))
    names = ["family string", "val_auc_pr double", "val_recall_pos double", *(f"test_{s} double" for s in SCORES), *(f"{c} bigint" for c in counts)]
    return spark.createDataFrame([row], ", ".join(names))


def adopt_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adopt the L1 challenger if it beats the selected model on validation, and score everyone with it."""
    data = training_data(spark, base_dir)
    registry = Registry(data)
    champion, challenger = run_of(data, registry.champion()["run_id"]), challenger_run(data)
    adopted = rank(challenger) > rank(champion) and not registry.is_rejected(challenger["params"])
    both = {f"{role}_{s}": run[s] for role, run in (("champion", champion), ("challenger", challenger)) for s in SCORES}
    registry.record("adopt" if adopted else "keep", challenger if adopted else champion, champion["run_id"], **both)
    if adopted:
        write_predictions(data, feature_rows(spark, base_dir), challenger)
    (a, a_recall), (b, b_recall) = rank(champion), rank(challenger)
    return spark.createDataFrame(
        [(champion["family"], challenger["family"], a, b, b - a, a_recall, b_recall, b_recall - a_recall, adopted)],
        "champion string, challenger string, champion_auc_pr double, challenger_auc_pr double, delta_auc_pr double, "
        "champion_recall_pos double, challenger_recall_pos double, delta_recall_pos double, adopted boolean",
    )


def adoption_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test metrics of the challenger and of the model that it replaces or would replace."""
    data = training_data(spark, base_dir)
    registry = Registry(data)
    adoption = registry.newest("adopt")
    new = run_of(data, adoption["run_id"]) if adoption else challenger_run(data)
    old = run_of(data, adoption["previous_run_id"] if adoption else registry.champion()["run_id"])
    a, p = (evaluate(load_model(spark, run["run_id"], run["family"]), data.part("test")) for run in (new, old))
    registry.record("review", new, old["run_id"], **{f"adopted_{s}": a[s] for s in SCORES}, **{f"previous_{s}": p[s] for s in SCORES})
    (a_pr, a_recall), (p_pr, p_recall) = rank(a), rank(p)
    rows = [
        ("adopted", new["family"], a["auc_pr"], a["recall_pos"], a["auc_roc"], a_pr - p_pr, a_recall - p_recall),
        ("previous", old["family"], p["auc_pr"], p["recall_pos"], p["auc_roc"], 0.0, 0.0),
    ]
    return spark.createDataFrame(rows, "role string, family string, auc_pr double, recall_pos double, auc_roc double, delta_auc_pr double, delta_recall_pos double")


def review_retraining(data: TrainingData, registry: Registry) -> DataFrame:
    """Models retrained on ``data``, the best of them against the production model of ``registry``, which stays as it is.

    Validation and test rows of customers that the production model learned
    from are left out for both. The retrained model is recommended if it is
    better on validation; a person decides."""
    retrained = choose(newest_runs(data, "default") or train_candidates(data).collect())
    current = registry.data
    production = run_of(current, registry.champion()["run_id"])
    known = current.part("train").select(TELECOM.id_column).distinct()
    own_inputs = data.frame.withColumn("features_vec", array_to_vector(current.prep.vector()))
    found = []
    for role, source, run, frame in (("production", current, production, own_inputs), ("retrained", data, retrained, data.frame)):
        model = load_model(source.spark, run["run_id"], run["family"])
        unseen = frame.join(known, TELECOM.id_column, "left_anti")
        val, test = (evaluate(model, unseen.where(F.col("split") == split)) for split in ("validation", "test"))
        sizes = source.rows("train"), val["rows"] or 0, test["rows"] or 0
        found.append([role, run["family"], *sizes, val["auc_pr"], val["recall_pos"], test["auc_pr"], test["recall_pos"], False])
    (old, old_recall), (new, new_recall) = (row[5:7] for row in found)
    found[1][-1] = old is not None and new is not None and (new, new_recall) > (old, old_recall)
    return data.spark.createDataFrame(
        [tuple(row) for row in found],
        "role string, family string, train_rows bigint, val_rows bigint, test_rows bigint, val_auc_pr double, val_recall_pos double, "
        "test_auc_pr double, test_recall_pos double, recommended boolean",
    )


def revert_adoption(registry: Registry, features: DataFrame) -> DataFrame:
    """Put the model before the last adoption back into production and score all ``features`` with it.

    The adopted model is rejected: the same settings aren't adopted again on
    the same rows. Fails if no adoption is in force."""
    data, adoption = registry.data, registry.newest("select", "adopt", "restore")
    if adoption is None or adoption["action"] != "adopt" or not adoption["previous_run_id"]:
        raise RuntimeError("no adopted model replaced an earlier one")
    rejected, champion = run_of(data, adoption["run_id"]), run_of(data, adoption["previous_run_id"])
    found = {}
    for role, run in (("rejected", rejected), ("champion", champion)):
        test = evaluate(load_model(data.spark, run["run_id"], run["family"]), data.part("test"))
        found |= {f"{role}_val_{s}": run[s] for s in SCORES} | {f"{role}_test_{s}": test[s] for s in SCORES}
    registry.record("reject", rejected, champion["run_id"], **found)
    registry.record("restore", champion, rejected["run_id"])
    write_predictions(data, features, champion)
    scored = scorer_of(data, rejected).probability(features).withColumnRenamed("churn_prob", "rejected_prob")
    churn = F.when(F.col("churn_prob") >= 0.5, "Yes").otherwise("No").alias("churn_class")
    return scorer_of(data, champion).probability(scored).select("customerID", "rejected_prob", "churn_prob", churn)


def explain_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of each feature in the linear production model, over the validation rows."""
    data = training_data(spark, base_dir)
    run = Registry(data).production()
    if run["family"] != "logistic":
        raise ValueError(f"only linear models are explained, not {run['family']}")
    model = load_model(spark, run["run_id"], run["family"])
    rows = data.part("validation").select("customerID", vector_to_array("features_vec").alias("features"))
    feature_of = {n: n for n in data.prep.numeric} | {f"{f}={v}": f for f, v, _ in data.prep.slots}
    shap = vector_shap(rows, list(model.coefficients.toArray()), float(model.intercept), data.prep.terms, feature_of)
    folder = run_dir(spark, "explanations")
    return written(feature_importance(written(shap, os.path.join(folder, "attributions"))), os.path.join(folder, "importance"))


def predict_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn probability and class of every feature row by the production model, sorted by id."""
    features = feature_rows(spark, base_dir)
    data = TrainingData(features)
    return write_predictions(data, features, Registry(data).production())
