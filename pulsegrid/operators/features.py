"""Model inputs derived from readings with native expressions (one ``select``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.health import age_band, bmi, clean, high_bp

# Diabetes model inputs, in model order.
DIABETES_FEATURES = ["HighBP", "HighChol", "BMI", "Smoker", "Stroke", "HeartDiseaseorAttack",
                     "Fruits", "Veggies", "HvyAlcoholConsump", "Sex", "PhysActivity", "Age"]

# Hypertension model inputs, in model order.
HYPERTENSION_FEATURES = ["HighChol", "BMI", "Smoker", "Stroke", "Sex", "Age", "Drink_alcohol",
                         "Weight_kg", "Systolic_bp", "Hemoglobin_concentration",
                         "Congestive_heart_failure", "Relative_heart_attack", "Exercising",
                         "Height_cm"]


def _int(c: str) -> Column:
    return F.col(c).cast("int")


def diabetes_feature_columns() -> list[Column]:
    """The twelve diabetes inputs: flags as given, high blood pressure above 12,
    body-mass index to 0 digits and the age band."""
    return [
        high_bp(F.col("pressao")).alias("HighBP"),
        _int("colesterol_alto").alias("HighChol"),
        bmi(F.col("peso"), F.col("altura"), 0).alias("BMI"),
        _int("fumante").alias("Smoker"),
        _int("avc").alias("Stroke"),
        _int("doenca_coracao").alias("HeartDiseaseorAttack"),
        _int("frutas").alias("Fruits"),
        _int("vegetais").alias("Veggies"),
        _int("alcool").alias("HvyAlcoholConsump"),
        _int("sexo").alias("Sex"),
        _int("exercicio").alias("PhysActivity"),
        age_band(F.col("idade")).alias("Age"),
    ]


def hypertension_feature_columns(weight_col: str = "peso") -> list[Column]:
    """The fourteen hypertension inputs as doubles; body-mass index to 1 digit.

    Haemoglobin is not measured by the devices; glucose stands in for it.
    """
    def d(c: str) -> Column:
        return clean(F.col(c))

    return [
        d("colesterol_alto").alias("HighChol"),
        bmi(F.col("peso"), F.col("altura"), 1).alias("BMI"),
        d("fumante").alias("Smoker"),
        d("avc").alias("Stroke"),
        d("sexo").alias("Sex"),
        d("idade").alias("Age"),
        d("alcool").alias("Drink_alcohol"),
        d(weight_col).alias("Weight_kg"),
        d("pressao").alias("Systolic_bp"),
        d("glicemia").alias("Hemoglobin_concentration"),
        d("doenca_coracao").alias("Congestive_heart_failure"),
        d("genetica").alias("Relative_heart_attack"),
        d("exercicio").alias("Exercising"),
        d("altura").alias("Height_cm"),
    ]


def diabetes_features(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The diabetes model inputs of each row, after the ``keep`` columns."""
    return df.select(*(keep or []), *diabetes_feature_columns())


def hypertension_features(df: DataFrame, keep: list[str] | None = None,
                          weight_col: str = "peso") -> DataFrame:
    """The hypertension model inputs of each row, after the ``keep`` columns."""
    return df.select(*(keep or []), *hypertension_feature_columns(weight_col))


def all_present(columns: list[str]) -> Column:
    """True when none of the columns is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond
