"""The readmissions mart, its intermediate steps and its entry points."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.marts.core import jobs as core
from claimloom.marts.encounters import attach
from claimloom.marts.encounters import jobs as grouper
from claimloom.marts.encounters.merge import ENCOUNTER_RANGES
from claimloom.marts.readmissions import clinical, stays
from claimloom.operators.intervals import find_overlap_pairs
from claimloom.plans.mart import Mart
from claimloom.plans.run import Run


def assessed_encounters(run: Run) -> DataFrame:
    core.request_encounter_codes(run, grouper.diagnosed_hospital_lines)
    encounter_dates = run.stored(grouper.stays)
    encounters_with_dx = _with_primary_diagnosis(run.table(core.encounters), run)
    return stays.with_quality_flags(
        encounters_with_dx, encounter_dates, run.inputs["terminology"]
    )


def classified_encounters(run: Run) -> DataFrame:
    core.request_encounter_codes(run, grouper.treated_hospital_lines)
    return _with_clinical_attributes(
        _with_primary_diagnosis(run.stored(grouper.stays), run), run
    )


def augmented(run: Run) -> DataFrame:
    core.request_encounter_codes(run, grouper.treated_hospital_lines)
    encounters = _with_clinical_attributes(run.table(assessed_encounters), run)
    return stays.select_augmented_stays(
        stays.with_index_exclusions(encounters, run.stored(grouper.stays))
    )


def summary(run: Run) -> DataFrame:
    return stays.build_readmission_summary(run.stored(augmented))


MART = Mart(
    name="readmissions_mart",
    inputs=(
        "medical_claim",
        "terminology",
        "value_set",
        "dx_category_map",
        "px_category_map",
    ),
    needs=(core.MART,),
    tables={"encounters_augmented": augmented, "readmissions_mart": summary},
    shared=(grouper.stays,),
)


def readmissions_mart(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all encounters with their flags, and qualifying encounters with their readmissions."""
    return MART.publish(Run.over(spark, input_dir), output_dir).read(
        "readmissions_mart"
    )


def encounter_overlap_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return pairs of encounters for the same patient whose date ranges overlap or touch."""
    return find_overlap_pairs(
        Run.over(spark, input_dir).stored(grouper.stays), ENCOUNTER_RANGES
    )


def encounter_quality_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each encounter's primary diagnosis and disqualifying data-quality flags."""
    return assessed_encounters(Run.over(spark, input_dir)).selectExpr(
        "encounter_id",
        "primary_diagnosis_code",
        "diagnosis_ccs",
        "disqualified_encounter_flag",
        *stays.QUALITY_FLAG_RULES,
    )


def encounter_specialty_cohort(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each encounter to exactly one specialty cohort."""
    encounters = classified_encounters(Run.over(spark, input_dir))
    return encounters.select("encounter_id", "specialty_cohort")


def planned_encounters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the IDs of planned encounters, which do not count as unplanned readmissions."""
    encounters = classified_encounters(Run.over(spark, input_dir))
    return encounters.filter("planned_flag = 1").select("encounter_id")


def encounters_augmented(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each encounter with its length of stay, cohort and flags.

    The flags mark index admissions, planned admissions, deaths and disqualified encounters.
    """
    return augmented(Run.over(spark, input_dir)).drop(*stays.QUALITY_FLAG_RULES)


def index_admission_exclusions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag index admission exclusions by follow-up, discharge disposition or diagnosis."""
    run = Run.over(spark, input_dir)
    encounters = classified_encounters(run).withColumnRenamed(
        "encounter_discharge_disposition_code", "discharge_disposition_code"
    )
    flagged_encounters = stays.with_index_exclusions(
        encounters, run.stored(grouper.stays)
    )
    return flagged_encounters.select(
        "encounter_id", *stays.INDEX_EXCLUSIONS, "index_admission_flag"
    )


def encounter_procedure_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each encounter's procedure codes with a validity flag and CCS category."""
    run = Run.over(spark, input_dir)
    return clinical.get_procedure_groups(
        run.table(core.stay_procedures),
        run.inputs["px_category_map"],
        run.inputs["terminology"],
    )


def crude_readmissions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute 30-day readmissions using only encounter dates."""
    return stays.build_crude_summary(Run.over(spark, input_dir).stored(grouper.stays))


def _with_primary_diagnosis(encounters: DataFrame, run: Run) -> DataFrame:
    # Encounter diagnoses come only from acute claims, so other claims need not be linked.
    acute_lines = grouper.get_hospital_lines(run).filter("acute")
    encounter_dates = run.stored(grouper.stays)
    encounter_lookup = attach.build_encounter_lookup(
        run.stored(grouper.merged_claims),
        encounter_dates,
        attach.attach_professional_claims(acute_lines, encounter_dates),
        run.settings.include_professional,
    )
    return clinical.with_primary_diagnosis(
        encounters,
        core.stay_conditions(run, ranks=1),
        clinical.get_institutional_claim_ids(acute_lines, encounter_lookup),
        run.inputs["dx_category_map"],
    )


def _with_clinical_attributes(encounters: DataFrame, run: Run) -> DataFrame:
    return clinical.with_clinical_attributes(
        encounters,
        run.table(core.stay_procedures),
        run.inputs["px_category_map"],
        run.inputs["value_set"],
    )
