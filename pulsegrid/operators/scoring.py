"""Risk models: training and scoring with MLlib, and user predictors applied
batch-wise through Arrow.

Scoring stays in the JVM (vector assembly and the linear model are native
expressions), so a model scores a stream or a table at full speed; only
``apply_model`` runs Python, one pandas batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.operators.features import all_present


def risk_pipeline(features: list[str], label: str, max_iter: int = 100,
                  reg_param: float = 0.0) -> Pipeline:
    """Assemble the inputs and fit a (multinomial) logistic regression."""
    assembler = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep")
    model = LogisticRegression(featuresCol="_features", labelCol=label, family="auto",
                               maxIter=max_iter, regParam=reg_param,
                               predictionCol="_prediction", probabilityCol="_probability",
                               rawPredictionCol="_raw")
    return Pipeline(stages=[assembler, model])


def train_risk_model(df: DataFrame, features: list[str], label: str, **kw) -> PipelineModel:
    """Fit on the rows whose inputs are all present."""
    train = df.where(all_present(features)).withColumn(label, F.col(label).cast("double"))
    if train.isEmpty():
        raise ValueError(f"no labelled rows with every input present to fit a model of {label}")
    return risk_pipeline(features, label, **kw).fit(train)


def score(model: PipelineModel, df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """Predicted class as ``label`` (int) and 100 times its probability as
    ``score``; a row with any missing input gets null for both."""
    scored = model.transform(df)
    ok = all_present(features)
    prob = F.array_max(vector_to_array(F.col("_probability")))
    return scored.select(*keep, F.when(ok, F.col("_prediction").cast("int")).alias("label"),
                         F.when(ok, prob * 100.0).alias("score"))


def with_inputs(model: PipelineModel, columns: list[str]) -> PipelineModel:
    """The fitted model reading its inputs from other column names (in order)."""
    assembler = VectorAssembler(inputCols=columns, outputCol="_features", handleInvalid="keep")
    return PipelineModel(stages=[assembler, model.stages[-1]])


def risk_probability(model: PipelineModel, df: DataFrame, features: list[str],
                     positive: list[int], name: str) -> DataFrame:
    """Add ``name``: 100 times the probability of the ``positive`` classes
    (null when an input is missing). The model's own output columns are dropped,
    so several models can score one DataFrame in turn."""
    scored = model.transform(df)
    prob = vector_to_array(F.col("_probability"))
    risk = sum((prob[c] for c in positive[1:]), prob[positive[0]]) * 100.0
    keep = [c for c in df.columns]
    return scored.select(*keep, F.when(all_present(features), risk).alias(name))


def holdout_quality(model: PipelineModel, holdout: DataFrame, features: list[str], label: str,
                    binary: bool) -> float:
    """Accuracy (multi-class) or area under the ROC curve (binary) on held-out rows."""
    rows = model.transform(holdout.where(all_present(features))
                           .withColumn(label, F.col(label).cast("double")))
    if binary:
        return BinaryClassificationEvaluator(rawPredictionCol="_raw", labelCol=label,
                                             metricName="areaUnderROC").evaluate(rows)
    return MulticlassClassificationEvaluator(predictionCol="_prediction", labelCol=label,
                                             metricName="accuracy").evaluate(rows)


def cross_predictions(cases: DataFrame, features: list[str], label: str, key: str, folds: int = 5) -> DataFrame:
    """Actual and predicted class of every case whose inputs are all present, each predicted
    by a model fitted without it: cases are dealt into folds by a hash of ``key``, and each
    fold is predicted by a model of the others. Where those hold no case, class 0 stands in."""
    dealt = cases.where(all_present(features)).withColumn("_fold", F.pmod(F.xxhash64(key), F.lit(folds)))
    found = []
    for fold in range(folds):
        own, others = dealt.where(F.col("_fold") == fold), dealt.where(F.col("_fold") != fold)
        if others.isEmpty():
            predicted = own.withColumn("_prediction", F.lit(0))
        else:
            predicted = train_risk_model(others, features, label).transform(own)
        found.append(predicted.select(F.col(label).cast("int").alias("actual"),
                                      F.col("_prediction").cast("int").alias("predicted")))
    return reduce(DataFrame.unionByName, found)


def linear_predictor(model: PipelineModel) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A pandas predictor with the fitted coefficients of ``model``: returns
    ``label`` and ``score`` like :func:`score`. The coefficients are a few
    numbers per class, so they travel with the function to every task."""
    import numpy as np

    lr = model.stages[-1]
    features = model.stages[0].getInputCols()
    if lr.numClasses > 2:
        coef = lr.coefficientMatrix.toArray()
        intercept = lr.interceptVector.toArray()
    else:
        w = lr.coefficients.toArray()
        coef = np.vstack([-w / 2, w / 2])
        intercept = np.array([-lr.intercept / 2, lr.intercept / 2])

    def predict(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[features].astype("float64").to_numpy()
        logits = x @ coef.T + intercept
        logits -= logits.max(axis=1, keepdims=True)
        prob = np.exp(logits)
        prob /= prob.sum(axis=1, keepdims=True)
        ok = ~np.isnan(x).any(axis=1)
        label = pd.array(np.where(ok, prob.argmax(axis=1), 0), dtype="Int32")
        label[~ok] = pd.NA
        return pd.DataFrame({"label": label, "score": np.where(ok, 100.0 * prob.max(axis=1), np.nan)})

    return predict


def apply_model(df: DataFrame, make_predictor: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]],
                output: T.StructType, keep: list[str]) -> DataFrame:
    """Pass whole typed rows, one Arrow batch at a time, to a user's predictor
    and expand its answer (a pandas frame with the ``output`` columns) into
    columns after the ``keep`` columns.

    ``make_predictor`` runs once per task, so a predictor that loads a model
    loads it once per partition, not once per row.
    """
    schema = T.StructType([df.schema[c] for c in keep] + list(output.fields))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        predict = make_predictor()
        for pdf in batches:
            answer = predict(pdf).reset_index(drop=True)
            yield pd.concat([pdf[keep].reset_index(drop=True), answer[output.fieldNames()]], axis=1)

    return df.mapInPandas(run, schema)
