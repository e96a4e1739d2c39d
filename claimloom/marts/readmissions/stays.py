"""Encounter eligibility for the readmission measure, and each eligible stay's next admission.

Eligible stays never overlap, so a patient has at most one per day, which bounds the size of the
window partitions in this module.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.flags import flag_columns
from claimloom.functions.sql import in_list_expr, quoted
from claimloom.marts.encounters.merge import (
    DIED,
    LEFT_AGAINST_ADVICE,
    ENCOUNTER_RANGES,
    TRANSFERRED,
)
from claimloom.operators.intervals import find_overlap_groups
from claimloom.operators.lookups import is_listed, is_unlisted, with_code_checks

READMISSION_WINDOW_DAYS = 30

# Data quality issues that disqualify an encounter.
QUALITY_FLAG_RULES = {
    "missing_admit_date_flag": "encounter_start_date IS NULL",
    "missing_discharge_date_flag": "encounter_end_date IS NULL",
    "admit_after_discharge_flag": "encounter_start_date > encounter_end_date",
    "missing_discharge_disposition_code_flag": "discharge_disposition_code IS NULL",
    "invalid_discharge_disposition_code_flag": is_unlisted(
        "discharge_disposition_code"
    ),
    "missing_primary_diagnosis_flag": "primary_diagnosis_count = 0",
    "multiple_primary_diagnoses_flag": "primary_diagnosis_count > 1",
    "invalid_primary_diagnosis_code_flag": is_unlisted("primary_diagnosis_code"),
    "no_diagnosis_ccs_flag": f"{is_listed('primary_diagnosis_code')} AND diagnosis_ccs IS NULL",
    "overlaps_with_another_encounter_flag": "overlapping",
    "missing_ms_drg_flag": "ms_drg_code IS NULL",
    "invalid_ms_drg_flag": f"NOT ({is_listed('ms_drg_code')})",
}

# Criteria that exclude a stay from being an index admission.
INDEX_EXCLUSIONS = {
    "short_follow_up_flag": (
        f"(datediff(end_of_data, encounter_end_date) >= {READMISSION_WINDOW_DAYS}) IS NOT TRUE"
    ),
    "irregular_discharge_flag": in_list_expr(
        "discharge_disposition_code", (TRANSFERRED, LEFT_AGAINST_ADVICE, DIED)
    ),
    "excluded_diagnosis_flag": "excluded_flag = 1",
}

STAY_COLUMNS = (
    "encounter_id",
    "patient_id",
    "admit_date",
    "discharge_date",
    "discharge_disposition_code",
    "facility_npi",
    "ms_drg_code",
    "paid_amount",
    "length_of_stay",
    "index_admission_flag",
    "planned_flag",
    "specialty_cohort",
    "died_flag",
    "diagnosis_ccs",
)

_DATE_COLUMN_RENAMES = {
    "encounter_start_date": "admit_date",
    "encounter_end_date": "discharge_date",
}


def with_quality_flags(
    encounters: DataFrame, stays: DataFrame, terminology: DataFrame
) -> DataFrame:
    """Add the `QUALITY_FLAG_RULES` flags and disqualified_encounter_flag.

    `encounters` must include the primary diagnosis columns. `stays` holds the dates of the same
    encounters and is used to detect overlaps.
    """
    code_systems = {
        "discharge_disposition_code": "discharge_disposition",
        "primary_diagnosis_code": "icd_10_cm",
        "ms_drg_code": "ms_drg",
    }
    overlapping = _find_overlapping_stays(stays).withColumn("overlapping", F.lit(True))
    checked = with_code_checks(encounters, terminology, code_systems).join(
        overlapping, "encounter_id", "left"
    )
    return checked.withColumns(flag_columns(QUALITY_FLAG_RULES)).selectExpr(
        *encounters.columns,
        f"greatest({', '.join(QUALITY_FLAG_RULES)}) AS disqualified_encounter_flag",
        *QUALITY_FLAG_RULES,
    )


def with_index_exclusions(encounters: DataFrame, stays: DataFrame) -> DataFrame:
    """Add the `INDEX_EXCLUSIONS` flags and index_admission_flag.

    `encounters` must include the clinical attribute columns. An index admission is a stay whose
    outcome can be attributed to the hospital.
    """
    return (
        encounters.withColumn(
            "end_of_data", stays.agg(F.max("encounter_end_date")).scalar()
        )
        .withColumns(flag_columns(INDEX_EXCLUSIONS))
        .withColumn("index_admission_flag", 1 - F.greatest(*INDEX_EXCLUSIONS))
        .drop("end_of_data")
    )


def select_augmented_stays(encounters: DataFrame) -> DataFrame:
    """Select the `STAY_COLUMNS` and quality flags from encounters enriched by all steps above."""
    return (
        encounters.withColumnsRenamed(_DATE_COLUMN_RENAMES)
        .withColumn("length_of_stay", F.datediff("discharge_date", "admit_date"))
        .withColumns(
            flag_columns({"died_flag": f"discharge_disposition_code = {quoted(DIED)}"})
        )
        .selectExpr(*STAY_COLUMNS, "disqualified_encounter_flag", *QUALITY_FLAG_RULES)
    )


def build_readmission_summary(augmented_stays: DataFrame) -> DataFrame:
    """Pair each eligible stay with the patient's next one and add 30-day readmission flags."""
    aliases = {"facility_npi": "facility", "ms_drg_code": "ms_drg"}
    next_stay_cols = [
        name for name in STAY_COLUMNS if name not in ("patient_id", "paid_amount")
    ]
    eligible = augmented_stays.filter("disqualified_encounter_flag = 0").selectExpr(
        *STAY_COLUMNS
    )
    summary = _with_next_stay(eligible).selectExpr(
        "*",
        "IF(readmit_30_flag = 1 AND next_stay.planned_flag = 0, 1, 0) AS unplanned_readmit_30_flag",
        *(
            f"next_stay.{name} AS readmission_{aliases.get(name, name)}"
            for name in next_stay_cols
        ),
    )
    return summary.drop("next_stay")


def build_crude_summary(stays: DataFrame) -> DataFrame:
    """Flag 30-day readmissions among all stays with valid dates, without clinical exclusions."""
    valid_stays = stays.filter("encounter_start_date <= encounter_end_date").join(
        _find_overlapping_stays(stays), "encounter_id", "anti"
    )
    stay_dates = valid_stays.withColumnsRenamed(_DATE_COLUMN_RENAMES).select(
        *STAY_COLUMNS[:4]
    )
    return _with_next_stay(stay_dates).drop("next_stay")


def _find_overlapping_stays(stays: DataFrame) -> DataFrame:
    return (
        find_overlap_groups(stays, ENCOUNTER_RANGES).select("encounter_id").distinct()
    )


def _with_next_stay(stays: DataFrame) -> DataFrame:
    patient_window = Window.partitionBy("patient_id").orderBy("admit_date")
    days_to_readmit = "datediff(next_stay.admit_date, discharge_date)"
    return stays.withColumn(
        "next_stay", F.lead(F.struct(*stays.columns)).over(patient_window)
    ).selectExpr(
        "*",
        "IF(next_stay IS NULL, 0, 1) AS had_readmission_flag",
        f"{days_to_readmit} AS days_to_readmit",
        f"IF({days_to_readmit} <= {READMISSION_WINDOW_DAYS}, 1, 0) AS readmit_30_flag",
    )
