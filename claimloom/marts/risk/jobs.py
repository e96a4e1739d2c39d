"""Pipeline steps and entry points for the risk score mart."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from claimloom.marts.member_months.coverage import covered_months
from claimloom.marts.risk import diagnoses, factors, members, recapture
from claimloom.operators.checks import unique
from claimloom.plans.mart import Mart
from claimloom.plans.run import RUN_TIME_COLUMN, Run
from claimloom.settings import DEFAULT_SETTINGS, Settings


def risk_members(run: Run) -> DataFrame:
    return members.members(run.inputs["eligibility"], run.settings)


def priced_members(run: Run) -> DataFrame:
    return factors.with_demographic_factor(
        run.table(risk_members), run.inputs["hcc_factor"], run.settings
    )


def eligible_conditions(run: Run) -> DataFrame:
    lines = run.inputs["medical_claim"]
    value_set = run.inputs["value_set"]
    return (
        diagnoses.get_eligible_diagnoses(lines, value_set, run.settings)
        .drop("known_on")
        .distinct()
    )


def risk_diagnoses(run: Run) -> DataFrame:
    """Return the eligible diagnoses, possibly omitting those that do not map to an HCC."""
    if run.keeps(eligible_conditions):
        return run.stored(eligible_conditions)
    lines = run.inputs["medical_claim"]
    value_set = run.inputs["value_set"]
    return diagnoses.get_eligible_diagnoses(
        lines, value_set, run.settings, mapped_only=True
    )


def mapped_diagnoses(run: Run) -> DataFrame:
    eligible = run.table(risk_diagnoses)
    return diagnoses.map_diagnoses_to_hccs(
        eligible, run.inputs["value_set"], run.settings
    ).distinct()


def categories(run: Run) -> DataFrame:
    return diagnoses.get_patient_hccs(
        run.table(mapped_diagnoses), run.inputs["value_set"], run.settings
    )


def category_rows(run: Run) -> DataFrame:
    return run.table(categories).selectExpr(
        "patient_id", "explode(hcc_codes) AS hcc_code"
    )


def profiles(run: Run) -> DataFrame:
    return factors.member_profiles(run.table(priced_members), run.table(categories))


def interactions(run: Run) -> DataFrame:
    interaction_factors = factors.applicable_factors(
        run.stored(profiles),
        run.inputs["hcc_factor"],
        factors.INTERACTIONS,
        run.settings,
    )
    return interaction_factors.drop(*members.DEFAULT_FLAGS)


def patient_factors(run: Run) -> DataFrame:
    risk_factors = factors.risk_factors(
        run.stored(profiles), run.inputs["hcc_factor"], run.settings
    )
    return factors.with_model_columns(risk_factors, run.settings)


def scores(run: Run) -> DataFrame:
    return factors.risk_scores(
        run.table(patient_factors), run.inputs["hcc_factor"], run.settings
    )


def recapture_gaps(run: Run) -> DataFrame:
    year = run.settings.collection_year
    prior_year_run = Run(
        run.spark, run.inputs, replace(run.settings, payment_year=year)
    )
    collection_year_settings = replace(run.settings, first_year=year, last_year=year)
    return recapture.find_recapture_gaps(
        prior_year_run.stored(mapped_diagnoses),
        run.table(mapped_diagnoses),
        covered_months(
            run.inputs["eligibility"], ["patient_id"], collection_year_settings
        ),
        run.inputs["value_set"],
        run.settings,
    )


MART = Mart(
    name="risk_score_mart",
    inputs=("medical_claim", "eligibility", "value_set", "hcc_factor"),
    tables={
        "hcc_members": risk_members,
        "hcc_demographic_factors": priced_members,
        "hcc_risk_factors": patient_factors,
        "risk_score_mart": scores,
    },
    checks=(
        unique("hcc_members", "patient_id"),
        unique("risk_score_mart", "patient_id"),
    ),
    audit_tables={
        "hcc_eligible_conditions": eligible_conditions,
        "hcc_diagnosis_mapping": mapped_diagnoses,
        "hcc_after_hierarchy": category_rows,
        "hcc_interaction_factors": interactions,
    },
    stamped=True,
)

RECAPTURE_REPORT = Mart(
    name="hcc_recapture_gaps",
    inputs=("medical_claim", "eligibility", "value_set"),
    tables={"hcc_recapture_gaps": recapture_gaps},
)


def risk_score_mart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each patient's risk factors and scores with the run timestamp; return the scores."""
    store = MART.publish(Run.over(spark, input_dir, settings), output_dir)
    return store.read("risk_score_mart").drop(RUN_TIME_COLUMN)


def hcc_members(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each member's enrollment status, age group and entitlement for the risk model."""
    return risk_members(Run.over(spark, input_dir, settings))


def hcc_demographic_factors(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each member's demographic coefficient."""
    return priced_members(Run.over(spark, input_dir, settings)).drop(
        *members.DEFAULT_FLAGS
    )


def hcc_eligible_conditions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each patient's collection-year diagnoses that are eligible for risk adjustment."""
    return eligible_conditions(Run.over(spark, input_dir, settings))


def hcc_diagnosis_mapping(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the diagnoses that support each of a patient's HCCs, for auditing."""
    return mapped_diagnoses(Run.over(spark, input_dir, settings))


def hcc_after_hierarchy(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each patient's HCCs after more severe HCCs have replaced less severe ones."""
    return category_rows(Run.over(spark, input_dir, settings))


def hcc_after_strict_hierarchy(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each patient's HCCs, excluding any superseded by another of their HCCs."""
    return hcc_after_hierarchy(
        spark, input_dir, replace(settings, strict_hierarchy=True)
    )


def hcc_recapture_gaps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the recapture status of each member's prior-year HCCs."""
    run = Run.over(spark, input_dir, settings)
    return RECAPTURE_REPORT.publish_table("hcc_recapture_gaps", run, output_dir)


def hcc_interaction_factors(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the interaction coefficients for disease pairs and originally disabled members."""
    return interactions(Run.over(spark, input_dir, settings))


def hcc_risk_factors(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each patient's demographic, disease, interaction and HCC count coefficients."""
    run = Run.over(spark, input_dir, settings)
    return factors.risk_factors(
        run.stored(profiles), run.inputs["hcc_factor"], settings
    )
