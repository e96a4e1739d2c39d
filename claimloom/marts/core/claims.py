"""Core tables derived from medical claims: claim lines, conditions, procedures and encounters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.claims import (
    AMOUNT_COLUMNS,
    HAS_REQUIRED_KEYS,
    numbered_columns_array,
    diagnosis_date,
)
from claimloom.functions.sql import quoted
from claimloom.marts.encounters.attach import PATIENT_CLAIM_KEY
from claimloom.marts.encounters.merge import ENCOUNTER_TYPE
from claimloom.operators.joins import Sample, join_by_group, join_spread, join_to_stored
from claimloom.operators.lookups import with_descriptions
from claimloom.sources.schemas import CODE_SLOTS, MEDICAL_CLAIM, numbered_columns

PROVIDER_COLUMNS = ("rendering_npi", "billing_npi", "facility_npi")


def build_medical_claims(enriched_lines: DataFrame) -> DataFrame:
    """Return claim lines with encounter and service category, excluding the code columns.

    A line in two categories appears twice. A line missing a required key appears once, unenriched.
    """
    return enriched_lines.filter(f"bare OR {HAS_REQUIRED_KEYS}").selectExpr(
        *MEDICAL_CLAIM.names[: MEDICAL_CLAIM.names.index("paid_amount")],
        *AMOUNT_COLUMNS,
        "encounter_type",
        "encounter_id",
        "service_category_1",
        "service_category_2",
        "data_source",
    )


def conditions(
    lines: DataFrame,
    merged_claims: DataFrame,
    terminology: DataFrame,
    sample: Sample | None = None,
) -> DataFrame:
    """Return one row per distinct claim diagnosis, with its description, rank and encounter."""
    diagnoses = _explode_diagnoses(
        lines, [*PATIENT_CLAIM_KEY, "data_source"]
    ).distinct()
    encounter_ids = merged_claims.select(*PATIENT_CLAIM_KEY, "encounter_id")
    enriched = with_descriptions(
        join_by_group(
            diagnoses, "claim_id", [(encounter_ids, PATIENT_CLAIM_KEY)], "left", sample
        ),
        terminology,
        {
            "description": ("code", "icd_10_cm"),
            "present_on_admit_description": (
                "present_on_admit_code",
                "present_on_admission",
            ),
        },
    )
    return enriched.selectExpr(
        "encounter_id",
        *PATIENT_CLAIM_KEY,
        "condition_date",
        "'discharge_diagnosis' AS condition_type",
        "code_type",
        "code",
        "description",
        "diagnosis_rank",
        "present_on_admit_code",
        "present_on_admit_description",
        "data_source",
    )


def build_procedures(
    lines: DataFrame, merged_claims: DataFrame, terminology: DataFrame
) -> DataFrame:
    """Return one row per distinct claim procedure, with its description, date and encounter."""
    procedures = _explode_procedures(
        _filter_procedure_lines(lines),
        [*PATIENT_CLAIM_KEY, "rendering_npi", "data_source"],
    )
    enriched = with_descriptions(
        _with_encounter_id(procedures.distinct(), merged_claims),
        terminology,
        {"description": ("code", "icd_10_pcs")},
    )
    return enriched.selectExpr(
        "encounter_id",
        *PATIENT_CLAIM_KEY,
        "procedure_date",
        "code_type",
        "code",
        "description",
        "rendering_npi AS practitioner_npi",
        "data_source",
    )


def get_encounter_conditions(
    lines: DataFrame, merged_claims: DataFrame, max_rank: int = CODE_SLOTS
) -> DataFrame:
    """Return encounter diagnosis codes up to `max_rank`, without descriptions or deduplication."""
    id_columns = ["encounter_id", "claim_id"]
    diagnosis_lines = lines.select(
        *PATIENT_CLAIM_KEY,
        "diagnosis_code_type",
        *numbered_columns("diagnosis_code", max_rank),
    )
    exploded = _get_encounter_lines(diagnosis_lines, merged_claims).select(
        "*",
        F.posexplode(numbered_columns_array("diagnosis_code", max_rank)).alias(
            "slot", "code"
        ),
    )
    return exploded.filter("code IS NOT NULL").selectExpr(
        *id_columns,
        "diagnosis_code_type AS code_type",
        "code",
        "slot + 1 AS diagnosis_rank",
    )


def get_encounter_procedures(lines: DataFrame, merged_claims: DataFrame) -> DataFrame:
    """Return encounter procedure codes, without descriptions or deduplication."""
    exploded = _get_encounter_lines(
        _filter_procedure_lines(lines), merged_claims
    ).select(
        "encounter_id",
        F.expr("procedure_code_type AS code_type"),
        F.explode(numbered_columns_array("procedure_code")).alias("code"),
    )
    return exploded.filter("code IS NOT NULL")


def encounters(
    inpatient_encounters: DataFrame,
    lines: DataFrame,
    merged_claims: DataFrame,
    terminology: DataFrame,
) -> DataFrame:
    """Enrich each encounter with its total amounts, providers, DRGs and code descriptions."""
    max_agg_columns = (
        *PROVIDER_COLUMNS,
        "ms_drg_code",
        "apr_drg_code",
        "paid_date",
        "data_source",
    )
    billed_lines = lines.filter("claim_line_number IS NOT NULL").selectExpr(
        *PATIENT_CLAIM_KEY, *AMOUNT_COLUMNS, *max_agg_columns
    )
    totals = (
        _get_encounter_lines(billed_lines, merged_claims)
        .groupBy("encounter_id")
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in AMOUNT_COLUMNS),
            *(F.expr(f"max({name}) AS {name}") for name in max_agg_columns),
        )
    )
    encounter_code_types = ("admit_source", "admit_type", "discharge_disposition")
    drg_types = ("ms_drg", "apr_drg")
    renamed = inpatient_encounters.withColumnsRenamed(
        {f"encounter_{name}_code": f"{name}_code" for name in encounter_code_types}
    )
    enriched = with_descriptions(
        renamed.join(totals, "encounter_id", "left"),
        terminology,
        {
            f"{name}_description": (f"{name}_code", name)
            for name in (*encounter_code_types, *drg_types)
        },
    )
    return enriched.selectExpr(
        "encounter_id",
        "patient_id",
        f"{quoted(ENCOUNTER_TYPE)} AS encounter_type",
        "encounter_start_date",
        "encounter_end_date",
        *(
            f"{name}_{suffix}"
            for name in encounter_code_types
            for suffix in ("code", "description")
        ),
        *PROVIDER_COLUMNS,
        *(
            f"{name}_{suffix}"
            for name in drg_types
            for suffix in ("code", "description")
        ),
        "paid_date",
        *AMOUNT_COLUMNS,
        "data_source",
    )


def _explode_diagnoses(lines: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    exploded = lines.select(
        "*",
        F.posexplode(numbered_columns_array("diagnosis_code")).alias("slot", "code"),
    )
    present_on_admit = f"elt(slot + 1, {', '.join(numbered_columns('diagnosis_poa'))})"
    return exploded.filter("code IS NOT NULL").select(
        *passthrough_columns,
        diagnosis_date().alias("condition_date"),
        F.expr("diagnosis_code_type AS code_type"),
        "code",
        F.expr("slot + 1 AS diagnosis_rank"),
        F.expr(f"{present_on_admit} AS present_on_admit_code"),
    )


def _filter_procedure_lines(lines: DataFrame) -> DataFrame:
    """Filter to the small subset of lines with at least one procedure code."""
    return lines.filter(
        f"coalesce({', '.join(numbered_columns('procedure_code'))}) IS NOT NULL"
    )


def _explode_procedures(lines: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    exploded = lines.select(
        *passthrough_columns,
        "procedure_code_type",
        numbered_columns_array("procedure_date").alias("dates"),
        F.posexplode(numbered_columns_array("procedure_code")).alias("slot", "code"),
    )
    return exploded.filter("code IS NOT NULL").selectExpr(
        *passthrough_columns,
        "procedure_code_type AS code_type",
        "code",
        "dates[slot] AS procedure_date",
    )


def _with_encounter_id(df: DataFrame, merged_claims: DataFrame) -> DataFrame:
    return join_spread(
        df,
        merged_claims.select(*PATIENT_CLAIM_KEY, "encounter_id"),
        PATIENT_CLAIM_KEY,
        "left",
    )


def _get_encounter_lines(lines: DataFrame, merged_claims: DataFrame) -> DataFrame:
    return join_to_stored(
        lines,
        merged_claims.select(*PATIENT_CLAIM_KEY, "encounter_id"),
        PATIENT_CLAIM_KEY,
    )
