"""Entry points for the model jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.marts.chronic import jobs as chronic
from claimloom.marts.core import jobs as core
from claimloom.marts.pmpm import jobs as pmpm
from claimloom.marts.readmissions import jobs as readmissions
from claimloom.marts.risk import jobs as risk
from claimloom.models import hospital_rates, readmission_risk, risk_weights
from claimloom.models.readmission_risk import ReadmissionModel
from claimloom.models.segments import segment_patients
from claimloom.operators.lookups import distinct_values
from claimloom.plans.run import Run
from claimloom.settings import DEFAULT_SETTINGS, Settings
from claimloom.sources.store import TableStore


def admissions(run: Run) -> DataFrame:
    core.request_encounter_codes(run)
    return readmission_risk.index_admissions(
        run.table(readmissions.summary),
        run.table(core.stay_conditions),
        run.table(core.patients),
    )


def readmission_risk_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    test_from: date = date(2023, 1, 1),
) -> DataFrame:
    """Predict each index admission's probability of an unplanned 30-day readmission.

    The model is trained on stays discharged before `test_from` and tested on the rest. Its weights
    are written to readmission_model, and the metrics for both splits to readmission_model_quality.
    """
    split = F.when(F.col("discharge_date") < test_from, "train").otherwise("test")
    stays = Run.over(spark, input_dir).stored(admissions).withColumn("split", split)
    model = ReadmissionModel.fit(stays.filter("split = 'train'"))
    predictions = model.score(stays).select(
        "encounter_id", "split", "label", "probability"
    )
    with TableStore(spark, output_dir).commit() as txn:
        txn.replace("readmission_model", model.to_table(spark))
        txn.replace(
            "readmission_model_quality", readmission_risk.evaluate_by_split(predictions)
        )
    return predictions


def risk_standardized_readmission_rates(
    spark: SparkSession, input_dir: str, min_spread: float = hospital_rates.MIN_SPREAD
) -> DataFrame:
    """Return each hospital's risk-standardized readmission rate with a 95% credible interval."""
    stays = Run.over(spark, input_dir).stored(admissions)
    return hospital_rates.compute_standardized_rates(
        ReadmissionModel.fit(stays).score(stays), min_spread
    )


def risk_weight_recalibration(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and write weights that predict the payment year's monthly spend from prior-year HCCs."""
    run = Run.over(spark, input_dir, settings)
    examples = risk_weights.build_spend_examples(
        run.table(risk.risk_members),
        run.table(risk.categories),
        run.table(pmpm.payment_year_paid),
    )
    return TableStore(spark, output_dir).replace(
        "risk_weights", risk_weights.fit_weights(examples)
    )


def patient_condition_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    segments: int = 6,
) -> DataFrame:
    """Cluster patients into segments by their chronic conditions, and write the centroids."""
    run = Run.over(spark, input_dir)
    condition_names = distinct_values(
        run.inputs["condition_hierarchy"], "condition_name"
    )
    assignments, centroids = segment_patients(
        run.stored(chronic.condition_sets), condition_names, segments
    )
    TableStore(spark, output_dir).replace("segment_centres", centroids)
    return assignments
