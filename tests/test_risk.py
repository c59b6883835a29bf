"""Risk features, models and scoring."""

import uuid

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.operators.features import DIABETES_FEATURES, diabetes_features
from pulsegrid.operators.messages import drop_null_keys, parse_payload
from pulsegrid.operators.scoring import score
from pulsegrid.plans import risk as R
from pulsegrid.plans.topics import topic_records
from pulsegrid.schemas import READING_FIELDS
from pulsegrid.session import job_dir

from frames import assert_same, duck

SQL_CASES = [
    (R.diabetes_features_job, R.DIABETES_FEATURES_SQL, "readings"),
    (R.hypertension_features_job, R.HYPERTENSION_FEATURES_SQL, "readings"),
    (R.population_features, R.POPULATION_FEATURES_SQL, "population"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,table", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_features_match_reference_sql(spark, data_dir, scale, job, sql, table):
    root = data_dir / scale
    assert_same(job(spark, str(root)), duck(sql, root, [table]))


def test_feature_rules_worked_by_hand(spark):
    # Made-up readings probing age bands, the pressure threshold and BMI rounding.
    rows = [(17, 12.0, 90.0, 200), (24, 12.1, 90.0, 200), (25, 14.0, 84.0, 170), (69, None, 84.0, 0),
            (70, float("nan"), None, 170), (75, 11.0, 70.0, 170), (76, 13.0, 70.0, 170),
            (80, 13.0, 70.0, 170), (99, 13.0, 70.0, 170), (100, 13.0, 70.0, 170), (None, 13.0, 70.0, 170)]
    df = spark.createDataFrame(
        [(a, p, w, h, 1, 1, 1, 1, 0, 0, 1, 0, 0) for a, p, w, h in rows],
        "idade int, pressao double, peso double, altura int, colesterol_alto int, fumante int, avc int, "
        "doenca_coracao int, frutas int, vegetais int, alcool int, sexo int, exercicio int")
    got = [(r.Age, r.HighBP, r.BMI) for r in diabetes_features(df).collect()]
    assert [g[0] for g in got] == [1, 1, 2, 10, 11, 11, 12, 13, 13, 1, None]
    assert [g[1] for g in got] == [0, 1, 1, None, None, 0, 1, 1, 1, 1, 1]
    assert got[0][2] == 22.0 and got[2][2] == 29.0 and got[3][2] is None and got[4][2] is None


@pytest.mark.parametrize("kind", ["diabetes", "hypertension"])
def test_model_quality_on_held_out_fifth(spark, data_dir, kind):
    root = str(data_dir / "sf0.01")
    _, quality = R.fit_risk_model(spark, root, kind)
    if kind == "hypertension":
        assert quality >= 0.70
    else:
        cases = spark.read.parquet(f"{root}/risk_cases.parquet")
        share = cases.groupBy("diabetes_012").count().agg(F.max("count")).first()[0] / cases.count()
        assert quality >= share


@pytest.mark.parametrize("kind", ["diabetes", "hypertension"])
def test_saved_model_predicts_the_same(spark, data_dir, tmp_path, kind):
    root = str(data_dir / "sf0.01")
    model, _ = R.fit_risk_model(spark, root, kind)
    model.write().overwrite().save(str(tmp_path / "m"))
    again = PipelineModel.load(str(tmp_path / "m"))
    spec = R.MODELS[kind]
    cases = spec["build"](spark.read.parquet(f"{root}/risk_cases.parquet"), keep=["case_id"])
    a = score(model, cases, spec["features"], ["case_id"])
    b = score(again, cases, spec["features"], ["case_id"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("kind", ["diabetes", "hypertension"])
def test_trained_predictions_cover_every_case(spark, data_dir, kind):
    root = str(data_dir / "odd")
    out = R.train_model_job(spark, root, kind)
    cases = spark.read.parquet(f"{root}/risk_cases.parquet")
    assert out.count() == cases.count()
    low = 100.0 / 3 if kind == "diabetes" else 50.0
    bad = out.where(F.col("label").isNotNull() & ((F.col("score") < low - 1e-9) | (F.col("score") > 100)))
    assert bad.count() == 0
    assert out.where(F.col("label").isNull() != F.col("score").isNull()).count() == 0


@pytest.mark.parametrize("kind", ["diabetes", "hypertension"])
def test_stream_scores_equal_batch_scores(spark, data_dir, kind, tmp_path):
    root = str(data_dir / "odd")
    spec = R.MODELS[kind]
    model, _ = R.fit_risk_model(spark, root, kind, path=str(tmp_path / "model"))
    streamed = R.risk_job(spark, root, kind, model_path=str(tmp_path / "model"))
    readings = drop_null_keys(parse_payload(topic_records(spark, root, "patient-data"), READING_FIELDS))
    batch = score(model, spec["build"](readings, keep=["nome"]), spec["features"], ["nome"])
    assert_same(streamed, batch.toPandas())


def test_pandas_predictor_agrees_with_mllib(spark, data_dir):
    root = str(data_dir / "sf0.01")
    model, _ = R.fit_risk_model(spark, root, "diabetes")
    applied = R.apply_model_job(spark, root)
    rows = diabetes_features(spark.read.parquet(f"{root}/readings.parquet"), keep=R.READING_KEYS)
    native = score(model, rows, DIABETES_FEATURES, R.READING_KEYS)
    a = applied.withColumn("score", F.round("score", 6))
    b = native.withColumn("score", F.round("score", 6))
    assert a.count() == b.count()
    assert a.exceptAll(b).count() <= a.count() * 0.001


def test_a_predictor_of_ones_own_sees_whole_readings(spark, data_dir):
    root = str(data_dir / "sf0.001")
    fields = [name for name, _ in READING_FIELDS]

    def make_predictor():
        return lambda pdf: pdf[fields].notna().sum(axis=1).astype("int64").to_frame("filled")

    got = R.apply_model_job(spark, root, make_predictor, T.StructType().add("filled", "long"))
    readings = spark.read.parquet(f"{root}/readings.parquet")
    filled = sum((F.when(F.col(c).isNull() | F.col(c).cast("string").eqNullSafe("NaN"), 0).otherwise(1)
                  for c in fields), F.lit(0)).cast("long")
    assert len(fields) == 37 and got.columns == [*R.READING_KEYS, "filled"]
    assert_same(got, readings.select(*R.READING_KEYS, filled.alias("filled")).toPandas())


def test_risk_trend_equals_separately_scored_readings(spark, data_dir):
    from pulsegrid.functions.time import utc_date
    from pulsegrid.operators.features import HYPERTENSION_FEATURES, hypertension_features
    from pulsegrid.operators.scoring import risk_probability

    root = str(data_dir / "odd")
    trend = R.patient_risk_trend(spark, root).toPandas()
    readings = drop_null_keys(parse_payload(topic_records(spark, root, "patient-data"), READING_FIELDS))
    readings = readings.where(F.col("timestampstr").isNotNull()).withColumn("day", utc_date(F.col("timestampstr")))
    dia, _ = R.fit_risk_model(spark, root, "diabetes")
    hyp, _ = R.fit_risk_model(spark, root, "hypertension")
    d = risk_probability(dia, diabetes_features(readings, keep=["id", "nome", "day"]), DIABETES_FEATURES,
                         [1, 2], "diabetes_risk").toPandas()
    h = risk_probability(hyp, hypertension_features(readings, keep=["id", "nome", "day"]), HYPERTENSION_FEATURES,
                         [1], "hypertension_risk").toPandas()
    keys = ["id", "nome", "day"]
    d_agg = d.groupby(keys, dropna=False).agg(readings=("diabetes_risk", "size"), diabetes_risk=("diabetes_risk", "mean"))
    h_agg = h.groupby(keys, dropna=False).agg(hypertension_risk=("hypertension_risk", "mean"))
    want = d_agg.join(h_agg).reset_index()
    assert len(trend) == len(want)
    merged = trend.merge(want, on=keys, suffixes=("", "_w"))
    assert len(merged) == len(want)
    for col in ("readings", "diabetes_risk", "hypertension_risk"):
        a, b = merged[col].astype(float), merged[f"{col}_w"].astype(float)
        assert ((a - b).abs() < 1e-9).where(a.notna() & b.notna(), a.isna() == b.isna()).all()


def test_training_without_cases_says_so(spark):
    from pulsegrid.operators.scoring import train_risk_model
    empty = spark.createDataFrame([], "HighBP int, label int")
    with pytest.raises(ValueError, match="no labelled rows"):
        train_risk_model(empty, ["HighBP"], "label")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_input_drift_matches_the_reference(spark, data_dir, scale):
    root = data_dir / scale
    assert_same(R.risk_input_drift(spark, str(root)), duck(R.RISK_INPUT_DRIFT_SQL, root, ["risk_cases", "readings"]))


def test_every_case_is_predicted_once_and_better_than_by_the_most_common_class(spark, data_dir):
    root = str(data_dir / "sf0.1")
    rows = R.risk_model_report(spark, root).collect()
    assert len(rows) == 13
    for kind, spec in R.MODELS.items():
        label = spec["label"]
        cases = spec["build"](spark.read.parquet(f"{root}/risk_cases.parquet"), keep=[label]).dropna()
        actual = {r[label]: r["count"] for r in cases.groupBy(label).count().collect()}
        own = [r for r in rows if r["model"] == kind]
        assert {a: sum(r["cases"] for r in own if r["actual"] == a) for a in actual} == actual
        assert sum(r["cases"] for r in own if r["actual"] == r["predicted"]) >= max(actual.values())


def test_scoring_goes_on_after_the_backlog_and_after_a_restart(spark, data_dir, tmp_path):
    named = spark.read.parquet(f"{data_dir}/sf0.001/topic_records.parquet").where("topic = 'patient-data'")
    spark.read.parquet(f"{data_dir}/sf0.001/risk_cases.parquet").write.parquet(f"{tmp_path}/risk_cases.parquet")
    path, run = f"{tmp_path}/topic_records.parquet", uuid.uuid4().hex
    work = job_dir(spark, "diabetes_risk_job", run)

    def kept(part):
        return drop_null_keys(parse_payload(named.where(part), READING_FIELDS)).count()

    parts = [f"offset % 3 = {i}" for i in range(3)]
    named.where(parts[0]).write.parquet(path)
    seen = 0
    for following in parts[1:]:
        query = R.keep_scoring(spark, str(tmp_path), "diabetes", run, every="1 second")
        try:
            named.where(following).write.mode("append").parquet(path)
            query.processAllAvailable()
        finally:
            query.stop()
        seen += kept(following)
        assert R.published_scores(spark, work, "diabetes").count() == seen + kept(parts[0])


def test_changed_cases_give_another_model(spark, data_dir, tmp_path):
    cases = spark.read.parquet(f"{data_dir}/sf0.001/risk_cases.parquet")
    cases.write.parquet(f"{tmp_path}/risk_cases.parquet")
    before = R.model_home(spark, str(tmp_path), "diabetes")
    assert before == R.model_home(spark, f"{tmp_path}/", "diabetes")
    cases.limit(1).write.mode("append").parquet(f"{tmp_path}/risk_cases.parquet")
    assert before != R.model_home(spark, str(tmp_path), "diabetes")
