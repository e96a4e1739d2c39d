"""Derive an encounter's primary diagnosis, planned status and specialty cohort from its codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.claims import HAS_REQUIRED_KEYS
from claimloom.functions.flags import flag_columns
from claimloom.functions.sql import in_list_expr, quoted
from claimloom.marts.encounters.attach import PATIENT_CLAIM_KEY
from claimloom.operators.joins import broadcast_if_small, join_spread, prevent_broadcast
from claimloom.operators.lookups import is_listed, with_code_checks

# Specialty cohorts in priority order. Medicine is also the default when no other cohort matches.
SURGERY = "Surgery/Gynecology"
MEDICINE = "Medicine"
COHORTS = (SURGERY, "Cardiorespiratory", "Cardiovascular", "Neurology", MEDICINE)

# Value sets for the readmission measure. Cohort sets store each code's cohort in mapped_code.
COHORT_SETS = ("cohort_dx_ccs", "cohort_px_ccs")
NON_COHORT_SETS = (
    "acute_dx_ccs",
    "acute_dx_code",
    "always_planned_dx_ccs",
    "always_planned_px_ccs",
    "excluded_dx_ccs",
    "maybe_planned_px_ccs",
    "maybe_planned_px_code",
    "surgery_px_code",
)


def get_institutional_claim_ids(
    lines: DataFrame, encounter_lookup: DataFrame
) -> DataFrame:
    """Return the distinct IDs of claims with an institutional line linked to inpatient care."""
    claim_keys = lines.filter(
        f"claim_type = 'institutional' AND {HAS_REQUIRED_KEYS}"
    ).select(*PATIENT_CLAIM_KEY)
    linked_claims = join_spread(
        claim_keys.distinct(),
        encounter_lookup.select(*PATIENT_CLAIM_KEY),
        PATIENT_CLAIM_KEY,
        "semi",
    )
    return linked_claims.select("claim_id").distinct()


def with_primary_diagnosis(
    encounters: DataFrame,
    conditions: DataFrame,
    claim_ids: DataFrame,
    dx_map: DataFrame,
) -> DataFrame:
    """Add primary_diagnosis_count and, if it is 1, primary_diagnosis_code and diagnosis_ccs.

    Only rank 1 diagnoses from the claims in `claim_ids` are considered.
    """
    primary_conditions = conditions.filter(
        "diagnosis_rank = 1 AND code_type = 'icd-10-cm'"
    )
    codes = primary_conditions.select("encounter_id", "claim_id", "code").distinct()
    primary_dx = (
        codes.join(prevent_broadcast(claim_ids), "claim_id")
        .groupBy("encounter_id")
        .agg(
            F.expr("count(DISTINCT code) AS primary_diagnosis_count"),
            F.expr(
                "IF(min(code) = max(code), min(code), NULL) AS primary_diagnosis_code"
            ),
        )
    )
    ccs_lookup = dx_map.selectExpr(
        "icd_10_cm_code AS primary_diagnosis_code", "ccs_category AS diagnosis_ccs"
    )
    dx_with_ccs = primary_dx.join(
        broadcast_if_small(ccs_lookup), "primary_diagnosis_code", "left"
    )
    return encounters.join(dx_with_ccs, "encounter_id", "left").fillna(
        {"primary_diagnosis_count": 0}
    )


def with_clinical_attributes(
    encounters: DataFrame,
    procedures: DataFrame,
    px_map: DataFrame,
    value_set: DataFrame,
) -> DataFrame:
    """Add planned_flag, specialty_cohort and excluded_flag after `with_primary_diagnosis`."""
    sets_by_code = _collect_sets_by_code(value_set)
    is_acute = f"{_code_in_set('acute_dx_code')} OR {_group_in_set('acute_dx_ccs')}"
    is_always_planned = f"always_planned OR {_group_in_set('always_planned_dx_ccs')}"
    flags = {
        "planned_flag": f"{is_always_planned} OR (maybe_planned AND NOT ({is_acute}))",
        "excluded_flag": _group_in_set("excluded_dx_ccs"),
    }
    cohort = F.when(F.col("surgical"), SURGERY)
    for name in COHORTS:
        cohort = cohort.when(F.expr(_group_in_set(f"cohort_dx_ccs={name}")), name)
    return (
        _with_value_sets(
            encounters, sets_by_code, "primary_diagnosis_code", "diagnosis_ccs"
        )
        .join(
            _get_procedure_flags(procedures, px_map, sets_by_code),
            "encounter_id",
            "left",
        )
        .withColumns(
            {**flag_columns(flags), "specialty_cohort": cohort.otherwise(MEDICINE)}
        )
        .selectExpr(*encounters.columns, *flags, "specialty_cohort")
    )


def get_procedure_groups(
    procedures: DataFrame, px_map: DataFrame, terminology: DataFrame
) -> DataFrame:
    """Return each encounter's distinct ICD-10-PCS codes with a validity flag and CCS category."""
    mapped_procedures = _join_procedure_groups(procedures, px_map)
    return (
        with_code_checks(mapped_procedures, terminology, {"code": "icd_10_pcs"})
        .selectExpr(
            "encounter_id",
            "code AS procedure_code",
            f"IF({is_listed('code')}, 1, 0) AS valid_code_flag",
            "ccs_category AS procedure_ccs",
        )
        .distinct()
    )


def _get_procedure_flags(
    procedures: DataFrame, px_map: DataFrame, sets_by_code: DataFrame
) -> DataFrame:
    """Flag whether each encounter has any always_planned, maybe_planned or surgical procedure."""
    flag_rules = {
        "always_planned": [_group_in_set("always_planned_px_ccs")],
        "maybe_planned": [
            _code_in_set("maybe_planned_px_code"),
            _group_in_set("maybe_planned_px_ccs"),
        ],
        "surgical": [
            _code_in_set("surgery_px_code"),
            _group_in_set(f"cohort_px_ccs={SURGERY}"),
        ],
    }
    flag_exprs = (
        F.expr(f"bool_or({' OR '.join(predicates)}) AS {name}")
        for name, predicates in flag_rules.items()
    )
    mapped_procedures = _with_value_sets(
        _join_procedure_groups(procedures, px_map), sets_by_code, "code", "ccs_category"
    )
    return mapped_procedures.groupBy("encounter_id").agg(*flag_exprs)


def _join_procedure_groups(procedures: DataFrame, px_map: DataFrame) -> DataFrame:
    ccs_lookup = broadcast_if_small(
        px_map.selectExpr("icd_10_pcs AS code", "ccs_category")
    )
    return procedures.filter("code_type = 'icd-10-pcs'").join(
        ccs_lookup, "code", "left"
    )


def _collect_sets_by_code(value_set: DataFrame) -> DataFrame:
    """Collect the value set names for each code, formatting cohort sets as SET=COHORT."""
    name_expr = f"IF({in_list_expr('set_name', COHORT_SETS)}, concat(set_name, '=', mapped_code), set_name)"
    measure_sets = value_set.filter(
        in_list_expr("set_name", COHORT_SETS + NON_COHORT_SETS)
    )
    return broadcast_if_small(
        measure_sets.groupBy("code").agg(F.expr(f"collect_set({name_expr}) AS sets"))
    )


def _with_value_sets(
    df: DataFrame, sets_by_code: DataFrame, code_col: str, ccs_col: str
) -> DataFrame:
    for join_col, output_col in ((code_col, "code_sets"), (ccs_col, "group_sets")):
        df = df.join(
            sets_by_code.toDF("_code", output_col),
            F.expr(f"_code = {join_col}"),
            "left",
        ).drop("_code")
    return df


def _code_in_set(set_name: str) -> str:
    return f"coalesce(array_contains(code_sets, {quoted(set_name)}), false)"


def _group_in_set(set_name: str) -> str:
    return f"coalesce(array_contains(group_sets, {quoted(set_name)}), false)"
