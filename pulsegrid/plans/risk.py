"""Risk features, model training and risk scoring of the reading stream."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pulsegrid.functions.health import age_band, bmi
from pulsegrid.functions.time import utc_date
from pulsegrid.operators.features import (DIABETES_FEATURES, HYPERTENSION_FEATURES,
                                          diabetes_feature_columns, diabetes_features,
                                          hypertension_feature_columns, hypertension_features)
from pulsegrid.operators.messages import drop_null_keys, encode_prediction, parse_payload
from pulsegrid.operators.drift import distribution_distance
from pulsegrid.operators.scoring import (apply_model, cross_predictions, holdout_quality, linear_predictor,
                                         risk_probability, score, train_risk_model, with_inputs)
from pulsegrid.plans.alerting import patient_record_stream, patient_records
from pulsegrid.schemas import READING_FIELDS
from pulsegrid.session import job_dir, work_root
from pulsegrid.sinks.lake import path_exists
from pulsegrid.sinks.topics import publish, read_published
from pulsegrid.sources.tables import read_table
from pulsegrid.streaming.runner import run_stream

READING_KEYS = ["id", "nome", "timestampstr"]

# Each risk model: its inputs, target, feature builder and prediction topic.
MODELS = {
    "diabetes": {"features": DIABETES_FEATURES, "label": "diabetes_012", "binary": False,
                 "build": diabetes_features, "topic": "predict-diabetes-data"},
    "hypertension": {"features": HYPERTENSION_FEATURES, "label": "hypertension", "binary": True,
                     "build": hypertension_features, "topic": "predict-hypertension-data"},
}


def diabetes_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The twelve diabetes model inputs of every reading."""
    return diabetes_features(read_table(spark, root, "readings"), keep=READING_KEYS)


def hypertension_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The fourteen hypertension model inputs of every reading, as doubles."""
    return hypertension_features(read_table(spark, root, "readings"), keep=READING_KEYS)


def population_features(spark: SparkSession, root: str) -> DataFrame:
    """Body-mass index at both model precisions and the age band of every
    person in the population register."""
    people = read_table(spark, root, "population")
    return people.select("id", bmi(F.col("peso"), F.col("altura"), 0).alias("bmi_0"),
                         bmi(F.col("peso"), F.col("altura"), 1).alias("bmi_1"),
                         age_band(F.col("idade")).alias("age_band"))


def fit_risk_model(spark: SparkSession, root: str, kind: str, seed: int = 7,
                   path: str | None = None) -> tuple[PipelineModel, float]:
    """Fit a risk model on four fifths of the labelled cases and measure it on
    the held-out fifth (accuracy for diabetes, ROC area for hypertension).
    With ``path``, the model is saved there and loaded back."""
    spec = MODELS[kind]
    cases = spec["build"](read_table(spark, root, "risk_cases"), keep=["case_id", spec["label"]])
    train, holdout = cases.randomSplit([0.8, 0.2], seed=seed)
    model = train_risk_model(train, spec["features"], spec["label"])
    quality = holdout_quality(model, holdout, spec["features"], spec["label"], spec["binary"])
    if path:
        model.write().overwrite().save(path)
        model = PipelineModel.load(path)
    return model, quality


def model_home(spark: SparkSession, root: str, kind: str) -> str:
    """Where the latest model of ``kind`` for the cases now under ``root`` is kept for the
    scoring jobs. Changed cases give another place, so that a new model is fitted."""
    cases = read_table(spark, root, "risk_cases")
    count, content = cases.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*cases.columns).cast("decimal(38,0)"))).first()
    digest = hashlib.sha1(f"{root.rstrip('/')} {count} {content}".encode()).hexdigest()[:12]
    return f"{work_root(spark)}/models/{kind}/{digest}"


def current_model(spark: SparkSession, root: str, kind: str) -> PipelineModel:
    """The model of ``kind`` last trained on the cases under ``root``; fitted
    and saved first when there is none yet."""
    home = model_home(spark, root, kind)
    if path_exists(spark, f"{home}/metadata"):
        return PipelineModel.load(home)
    return fit_risk_model(spark, root, kind, path=home)[0]


def train_model_job(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Fit, save where the scoring jobs look for it, and predict every case."""
    spec = MODELS[kind]
    model, _ = fit_risk_model(spark, root, kind, path=model_home(spark, root, kind))
    cases = spec["build"](read_table(spark, root, "risk_cases"), keep=["case_id"])
    return score(model, cases, spec["features"], ["case_id"])


def train_diabetes_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the three-class diabetes model on labelled cases, save it for the
    scoring jobs, and report its predictions on every case."""
    return train_model_job(spark, root, "diabetes")


def train_hypertension_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the binary hypertension model on labelled cases, save it for the
    scoring jobs, and report its predictions on every case."""
    return train_model_job(spark, root, "hypertension")


def start_scoring(spark: SparkSession, root: str, kind: str, work: str, model_path: str | None = None,
                  trigger: str = "availableNow") -> StreamingQuery:
    """Score every named reading of the patient-data stream and publish ``{label, score}``
    keyed by name to the model's prediction topic under ``work``.

    Readings without a name are dropped before scoring. The checkpoint under ``work`` makes
    a restart score no message twice. ``model_path`` loads a saved model; otherwise the
    model last trained on these cases is used, or one is fitted first.
    """
    spec = MODELS[kind]
    model = PipelineModel.load(model_path) if model_path else current_model(spark, root, kind)
    readings = drop_null_keys(parse_payload(patient_record_stream(spark, root), READING_FIELDS), "nome")

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        publish(encode_prediction(score(model, batch, spec["features"], ["nome"])), f"{work}/topics",
                spec["topic"], batch_id)

    return run_stream(spec["build"](readings, keep=["nome"]), f"{work}/checkpoint", publish_batch, mode="append",
                      trigger=trigger)


def keep_scoring(spark: SparkSession, root: str, kind: str, run_id: str, model_path: str | None = None,
                 every: str = "10 seconds") -> StreamingQuery:
    """Score the backlog once, then go on with new messages until the returned query is
    stopped. The same ``run_id`` resumes where it stopped; see :func:`start_scoring`."""
    work = job_dir(spark, f"{kind}_risk_job", run_id)
    start_scoring(spark, root, kind, work, model_path)
    return start_scoring(spark, root, kind, work, model_path, every)


def published_scores(spark: SparkSession, work: str, kind: str) -> DataFrame:
    """What a scoring run has published so far: nome, label and score."""
    msgs = read_published(spark, f"{work}/topics", MODELS[kind]["topic"])
    return parse_payload(msgs.withColumn("nome", F.col("key").cast("string")),
                         [("label", "int"), ("score", "double")], keep=["nome"])


def risk_job(spark: SparkSession, root: str, kind: str, run_id: str | None = None,
             model_path: str | None = None) -> DataFrame:
    """The risk of every named reading in the backlog of the patient-data stream. To go on
    after it, use :func:`keep_scoring`."""
    work = job_dir(spark, f"{kind}_risk_job", run_id)
    start_scoring(spark, root, kind, work, model_path)
    return published_scores(spark, work, kind)


def diabetes_risk_job(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Diabetes risk of each named reading on the patient-data stream."""
    return risk_job(spark, root, "diabetes", run_id)


def hypertension_risk_job(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Hypertension risk of each named reading on the patient-data stream."""
    return risk_job(spark, root, "hypertension", run_id)


def patient_risk_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per patient (id and name) and UTC day of the patient-data stream: named
    readings with an event time, the mean diabetes risk (probability of class
    1 or 2, in percent) and the mean hypertension risk (probability of class 1).

    Messages are decoded once; both feature sets are derived in one projection
    under prefixed names and both models score the same rows in turn, so there
    is no join, and one aggregation per patient and day.
    """
    readings = drop_null_keys(parse_payload(patient_records(spark, root), READING_FIELDS), "nome")
    readings = readings.where(F.col("timestampstr").isNotNull())
    d_cols = [f"d_{c}" for c in DIABETES_FEATURES]
    h_cols = [f"h_{c}" for c in HYPERTENSION_FEATURES]
    rows = readings.select(
        "id", "nome", utc_date(F.col("timestampstr")).alias("day"),
        *[c.alias(n) for c, n in zip(diabetes_feature_columns(), d_cols)],
        *[c.alias(n) for c, n in zip(hypertension_feature_columns(), h_cols)])
    diabetes = current_model(spark, root, "diabetes")
    hypertension = current_model(spark, root, "hypertension")
    rows = risk_probability(with_inputs(diabetes, d_cols), rows, d_cols, [1, 2], "diabetes_risk")
    rows = risk_probability(with_inputs(hypertension, h_cols), rows, h_cols, [1], "hypertension_risk")
    return rows.groupBy("id", "nome", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("diabetes_risk").alias("diabetes_risk"),
        F.avg("hypertension_risk").alias("hypertension_risk"))


PREDICTION_SCHEMA = T.StructType([T.StructField("label", T.IntegerType()),
                                  T.StructField("score", T.DoubleType())])


def apply_model_job(spark: SparkSession, root: str,
                    make_predictor: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]] | None = None,
                    output: T.StructType = PREDICTION_SCHEMA) -> DataFrame:
    """Whole readings passed to a predictor, its answers as columns after the keys.

    The predictor gets pandas frames with every column of the readings and, after
    them, the diabetes model's inputs; it returns the columns of ``output``.
    ``make_predictor`` makes it once per task. Without one, the fitted diabetes
    model answers, exported as plain coefficients.
    """
    if make_predictor is None:
        predict = linear_predictor(current_model(spark, root, "diabetes"))

        def make_predictor():
            return predict

    readings = read_table(spark, root, "readings")
    return apply_model(diabetes_features(readings, keep=readings.columns), make_predictor, output,
                       keep=READING_KEYS)


# Fields that labelled cases and readings have in common.
SHARED_INPUTS = ["idade", "sexo", "peso", "altura", "pressao", "glicemia", "fumante", "genetica", "frutas",
                 "vegetais", "alcool", "doenca_coracao", "avc", "colesterol_alto", "exercicio"]


def risk_input_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the readings that get scored differ from the labelled cases that the risk
    models learned from, input by input."""
    found = distribution_distance(read_table(spark, root, "risk_cases", SHARED_INPUTS),
                                  read_table(spark, root, "readings", SHARED_INPUTS), SHARED_INPUTS)
    return found.select("field", F.col("n_left").alias("cases"), F.col("n_right").alias("readings"),
                        F.col("mean_left").alias("mean_cases"), F.col("mean_right").alias("mean_readings"), "distance")


def risk_model_report(spark: SparkSession, root: str) -> DataFrame:
    """How well both risk models predict cases they were not fitted on: the number of
    cases per actual and predicted class, also where it is 0."""
    grid, counts = [], []
    for kind, spec in MODELS.items():
        classes = range(2 if spec["binary"] else 3)
        grid += [(kind, a, p) for a in classes for p in classes]
        cases = spec["build"](read_table(spark, root, "risk_cases"), keep=["case_id", spec["label"]])
        counts.append(cross_predictions(cases, spec["features"], spec["label"], "case_id")
                      .groupBy(F.lit(kind).alias("model"), "actual", "predicted").agg(F.count(F.lit(1)).alias("cases")))
    grid = spark.createDataFrame(grid, "model string, actual int, predicted int")
    return grid.join(counts[0].unionByName(counts[1]), ["model", "actual", "predicted"], "left").fillna(0, ["cases"])


# Reference SQL (DuckDB dialect) for the input drift: every value is tried as the limit.
RISK_INPUT_DRIFT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{f}' AS field, count(x) FILTER (side = 0) AS cases, count(x) FILTER (side = 1) AS readings,
       avg(x) FILTER (side = 0) AS mean_cases, avg(x) FILTER (side = 1) AS mean_readings, max(abs(a - b)) AS distance
FROM (SELECT x, side, count(*) FILTER (side = 0) OVER upto / nullif(count(*) FILTER (side = 0) OVER (), 0) AS a,
             count(*) FILTER (side = 1) OVER upto / nullif(count(*) FILTER (side = 1) OVER (), 0) AS b
      FROM (SELECT CAST({f} AS DOUBLE) AS x, 0 AS side FROM risk_cases
            UNION ALL SELECT CAST({f} AS DOUBLE), 1 FROM readings)
      WHERE NOT isnan(x) WINDOW upto AS (ORDER BY x))""" for f in SHARED_INPUTS)

# Reference SQL (DuckDB dialect) for the feature jobs. Rounding is half-to-even
# on the decimal form of the quotient.
def _bmi_sql(digits: int) -> str:
    return (f"CASE WHEN isnan(peso) OR altura = 0 THEN NULL "
            f"ELSE round_even(CAST(CAST(peso / ((altura / 100.0) * (altura / 100.0)) AS VARCHAR) "
            f"AS DECIMAL(38, 20)), {digits})::DOUBLE END")


_AGE_BAND_SQL = """CASE WHEN idade IS NULL THEN NULL
  WHEN idade BETWEEN 18 AND 24 THEN 1 WHEN idade BETWEEN 25 AND 29 THEN 2
  WHEN idade BETWEEN 30 AND 34 THEN 3 WHEN idade BETWEEN 35 AND 39 THEN 4
  WHEN idade BETWEEN 40 AND 44 THEN 5 WHEN idade BETWEEN 45 AND 49 THEN 6
  WHEN idade BETWEEN 50 AND 54 THEN 7 WHEN idade BETWEEN 55 AND 59 THEN 8
  WHEN idade BETWEEN 60 AND 64 THEN 9 WHEN idade BETWEEN 65 AND 69 THEN 10
  WHEN idade BETWEEN 70 AND 75 THEN 11 WHEN idade BETWEEN 76 AND 79 THEN 12
  WHEN idade BETWEEN 80 AND 99 THEN 13 ELSE 1 END"""


def _nan_null(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE CAST({col} AS DOUBLE) END"


DIABETES_FEATURES_SQL = f"""
SELECT id, nome, timezone('UTC', timestampstr) AS timestampstr,
       CASE WHEN isnan(pressao) OR pressao IS NULL THEN NULL WHEN pressao > 12 THEN 1 ELSE 0 END
         AS HighBP,
       colesterol_alto AS HighChol, {_bmi_sql(0)} AS BMI, fumante AS Smoker, avc AS Stroke,
       doenca_coracao AS HeartDiseaseorAttack, frutas AS Fruits, vegetais AS Veggies,
       alcool AS HvyAlcoholConsump, sexo AS Sex, exercicio AS PhysActivity, {_AGE_BAND_SQL} AS Age
FROM readings
"""

HYPERTENSION_FEATURES_SQL = f"""
SELECT id, nome, timezone('UTC', timestampstr) AS timestampstr,
       CAST(colesterol_alto AS DOUBLE) AS HighChol, {_bmi_sql(1)} AS BMI,
       CAST(fumante AS DOUBLE) AS Smoker, CAST(avc AS DOUBLE) AS Stroke, CAST(sexo AS DOUBLE) AS Sex,
       CAST(idade AS DOUBLE) AS Age, CAST(alcool AS DOUBLE) AS Drink_alcohol,
       {_nan_null('peso')} AS Weight_kg, {_nan_null('pressao')} AS Systolic_bp,
       {_nan_null('glicemia')} AS Hemoglobin_concentration,
       CAST(doenca_coracao AS DOUBLE) AS Congestive_heart_failure,
       CAST(genetica AS DOUBLE) AS Relative_heart_attack, CAST(exercicio AS DOUBLE) AS Exercising,
       CAST(altura AS DOUBLE) AS Height_cm
FROM readings
"""

POPULATION_FEATURES_SQL = f"""
SELECT id, {_bmi_sql(0).replace('isnan(peso) OR ', '')} AS bmi_0,
       {_bmi_sql(1).replace('isnan(peso) OR ', '')} AS bmi_1, {_AGE_BAND_SQL} AS age_band
FROM population
"""
