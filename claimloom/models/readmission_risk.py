"""Logistic regression model of unplanned 30-day readmission, using features known at discharge."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.functions.sql import quoted
from claimloom.marts.readmissions.clinical import COHORTS
from claimloom.operators.lookups import create_literal_table
from claimloom.operators.ranking import with_running_totals

INTERCEPT = "intercept"

# Ridge (L2) penalty on the standardized features, to avoid overfitting rare features.
REGULARIZATION_PENALTY = 0.05

# SQL expression for each feature. Null values are imputed as 0.
FEATURES = {
    "log days in hospital": "log1p(length_of_stay)",
    "log diagnoses": "log1p(diagnoses)",
    "log stays in the year before": "log1p(recent_stays)",
    "was itself a readmission": "days_since_last_stay <= 30",
    "decades older than 65": "IF(age BETWEEN 0 AND 120, (age - 65) / 10, NULL)",
    "age unknown": "NOT coalesce(age BETWEEN 0 AND 120, false)",
    "sent to a nursing facility": "discharge_disposition_code = '03'",
    "sent home with care": "discharge_disposition_code = '06'",
    "billed as still a patient": "discharge_disposition_code = '30'",
    **{
        f"cohort {cohort}": f"specialty_cohort = {quoted(cohort)}"
        for cohort in COHORTS[:-1]
    },
}


@dataclass(frozen=True)
class ReadmissionModel:
    """Logistic regression coefficients for `FEATURES`, plus the intercept."""

    weights: dict[str, float]

    @classmethod
    def fit(cls, admissions: DataFrame) -> "ReadmissionModel":
        """Fit on `index_admissions` output. Fit only the intercept if either class is missing."""
        total, positives = admissions.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if positives in (0, total):
            return cls(
                {INTERCEPT: math.log((positives + 0.5) / (total - positives + 0.5))}
            )
        feature_vector = array_to_vector(
            F.expr(f"array({', '.join(map(_feature_expr, FEATURES))})")
        )
        model = LogisticRegression(regParam=REGULARIZATION_PENALTY).fit(
            admissions.select("label", feature_vector.alias("features"))
        )
        weights = zip([INTERCEPT, *FEATURES], [model.intercept, *model.coefficients])
        # Round for reproducibility: the last digits depend on task completion order.
        return cls({name: round(float(weight), 6) for name, weight in weights})

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> "ReadmissionModel":
        """Load a model from the output of `to_table`."""
        return cls({row.feature: row.weight for row in weights_df.collect()})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame of (feature, weight) rows."""
        return create_literal_table(
            spark, "feature string, weight double", self.weights.items()
        )

    def score(self, admissions: DataFrame) -> DataFrame:
        """Add each admission's probability of an unplanned readmission."""
        terms = (
            f"{self.weights[name]}D * {_feature_expr(name)}"
            for name in FEATURES
            if name in self.weights
        )
        log_odds = " + ".join([f"{self.weights[INTERCEPT]}D", *terms])
        return admissions.withColumn(
            "probability", F.expr(f"1 / (1 + exp(-({log_odds})))")
        )


def index_admissions(
    summary: DataFrame, conditions: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return index admissions with their label and the input columns for `FEATURES`."""
    # Qualified stays never overlap, so the number of calendar days bounds each window partition.
    patient_window = Window.partitionBy("patient_id").orderBy(F.unix_date("admit_date"))
    history_cols = {
        "recent_stays": F.count("*").over(patient_window.rangeBetween(-365, -1)),
        "days_since_last_stay": F.datediff(
            "admit_date", F.lag("discharge_date").over(patient_window)
        ),
    }
    diagnosis_counts = conditions.groupBy("encounter_id").agg(
        F.count_distinct("code").alias("diagnoses")
    )
    return (
        summary.withColumns(history_cols)
        .filter("index_admission_flag = 1")
        .join(patients.select("patient_id", "birth_date"), "patient_id", "left")
        .join(diagnosis_counts, "encounter_id", "left")
        .selectExpr(
            "encounter_id",
            "facility_npi",
            "discharge_date",
            "unplanned_readmit_30_flag AS label",
            "length_of_stay",
            "discharge_disposition_code",
            "specialty_cohort",
            "datediff(discharge_date, birth_date) / 365.25D AS age",
            "diagnoses",
            *history_cols,
        )
    )


def evaluate_by_split(predictions: DataFrame) -> DataFrame:
    """Compute calibration, Brier score and exact ROC AUC for each split."""
    score_stats = predictions.groupBy("split", "probability").agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
        F.expr("sum(probability) AS predicted"),
        F.expr("sum(power(probability - label, 2)) AS squared_error"),
    )
    pair_count_expr = "CAST(sum(positives) AS DOUBLE) * sum(negatives)"
    return (
        with_running_totals(
            score_stats, "split", ["probability"], below=F.col("negatives")
        )
        .withColumn("outranked", F.expr("below + negatives / 2"))
        .groupBy("split")
        .agg(
            F.expr("sum(positives + negatives) AS stays"),
            F.expr("sum(positives) / sum(positives + negatives) AS observed_rate"),
            F.expr("sum(predicted) / sum(positives + negatives) AS predicted_rate"),
            F.expr("sum(squared_error) / sum(positives + negatives) AS brier_score"),
            F.expr(
                f"try_divide(sum(positives * outranked), {pair_count_expr}) AS roc_area"
            ),
        )
    )


def _feature_expr(feature: str) -> str:
    return f"coalesce(CAST(({FEATURES[feature]}) AS DOUBLE), 0)"
