"""Derive each patient's HCCs from the collection year's claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.claims import BILL_CLASS, numbered_columns_array
from claimloom.functions.sql import in_list_expr, quoted
from claimloom.operators.joins import broadcast_if_small, join_spread, prevent_broadcast
from claimloom.operators.lookups import get_value_set, with_membership
from claimloom.settings import Settings

# Diagnoses on inpatient bills are always eligible; outpatient bills need an accepted HCPCS code.
INPATIENT_BILL_CLASSES = ("11", "41")
OUTPATIENT_BILL_CLASSES = ("12", "13", "43", "71", "73", "76", "77", "85")


def get_eligible_diagnoses(
    lines: DataFrame,
    value_set: DataFrame,
    settings: Settings,
    mapped_only: bool = False,
) -> DataFrame:
    """Return the patient_id and condition_code of each eligible diagnosis, deduplicated per claim.

    One qualifying line makes the diagnoses on all lines of its claim eligible. known_on is the day
    (since the Unix epoch) by which both a qualifying line and a line with the diagnosis had been
    paid; lines with a null paid date are treated as always known. With `mapped_only`, codes that
    do not map to an HCC are dropped before the shuffle.
    """
    claim_key = ["claim_id", "patient_id"]
    first_paid = "min(coalesce(paid_date, DATE'0001-01-01'))"
    hcpcs_codes = get_value_set(value_set, "risk_hcpcs").filter(
        f"payment_year = {settings.payment_year}"
    )
    year = settings.collection_year
    year_lines = lines.filter(
        f"claim_end_date BETWEEN make_date({year}, 1, 1) AND make_date({year}, 12, 31)"
    ).select(*claim_key, "claim_type", "bill_type_code", "hcpcs_code", "paid_date")
    eligible_lines = with_membership(
        year_lines, "hcpcs_code", hcpcs_codes, "accepted"
    ).filter(
        "CASE claim_type WHEN 'professional' THEN accepted WHEN 'institutional' THEN"
        f" {in_list_expr(BILL_CLASS, INPATIENT_BILL_CLASSES)}"
        f" OR (accepted AND {in_list_expr(BILL_CLASS, OUTPATIENT_BILL_CLASSES)}) END"
    )
    eligible_claims = eligible_lines.groupBy(*claim_key).agg(
        F.expr(f"{first_paid} AS qualified_on")
    )
    line_codes = (
        lines.filter("diagnosis_code_type = 'icd-10-cm'")
        .withColumn(
            "condition_code", F.explode(numbered_columns_array("diagnosis_code"))
        )
        .select(*claim_key, "paid_date", "condition_code")
        .filter("condition_code IS NOT NULL")
    )
    if mapped_only:
        line_codes = line_codes.join(
            _get_hcc_mapping(value_set, settings), "condition_code", "semi"
        )
    claim_codes = line_codes.groupBy(*claim_key, "condition_code").agg(
        F.expr(f"{first_paid} AS coded_on")
    )
    return join_spread(
        claim_codes, prevent_broadcast(eligible_claims), claim_key
    ).selectExpr(
        "patient_id",
        "condition_code",
        "unix_date(greatest(qualified_on, coded_on)) AS known_on",
    )


def map_diagnoses_to_hccs(
    diagnoses: DataFrame, value_set: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per diagnosis and payment HCC that it maps to."""
    mapped = diagnoses.join(_get_hcc_mapping(value_set, settings), "condition_code")
    return mapped.select("patient_id", "condition_code", "hcc_code")


def get_hcc_hierarchy(value_set: DataFrame, settings: Settings) -> DataFrame:
    """Return the HCC hierarchy as pairs in which `superior` supersedes `inferior`."""
    pairs = _get_model_value_set(value_set, "hcc_hierarchy", settings)
    return pairs.selectExpr("code AS superior", "mapped_code AS inferior")


def get_patient_hccs(
    diagnoses: DataFrame, value_set: DataFrame, settings: Settings
) -> DataFrame:
    """Apply the HCC hierarchy to mapped diagnoses and return an hcc_codes array per patient.

    By default, a superseded HCC is replaced by the lexicographically first of the patient's HCCs
    that supersede it, which can reintroduce an HCC that is itself superseded. With
    `settings.strict_hierarchy`, superseded HCCs are dropped instead. The array size is bounded by
    the number of HCCs in the model.
    """
    superiors_by_hcc = (
        get_hcc_hierarchy(value_set, settings)
        .groupBy(F.col("inferior").alias("hcc_code"))
        .agg(F.collect_set("superior").alias("superiors"))
    )
    patient_hccs = (
        diagnoses.join(broadcast_if_small(superiors_by_hcc), "hcc_code", "left")
        .groupBy("patient_id")
        .agg(F.expr("collect_set(struct(hcc_code, superiors)) AS held"))
    )
    superiors = "array_intersect(own.superiors, held.hcc_code)"
    if settings.strict_hierarchy:
        superseding_hcc = f"array_min(array_remove({superiors}, own.hcc_code))"
        final_hccs = f"filter(held, own -> {superseding_hcc} IS NULL).hcc_code"
    else:
        final_hccs = (
            f"transform(held, own -> coalesce(array_min({superiors}), own.hcc_code))"
        )
    return patient_hccs.selectExpr(
        "patient_id", f"array_distinct({final_hccs}) AS hcc_codes"
    )


def _get_hcc_mapping(value_set: DataFrame, settings: Settings) -> DataFrame:
    return broadcast_if_small(
        _get_model_value_set(value_set, "diagnosis_hcc", settings)
        .filter(f"payment_year = {settings.payment_year} AND payment_flag = 'Yes'")
        .selectExpr("code AS condition_code", "mapped_code AS hcc_code")
    )


def _get_model_value_set(
    value_set: DataFrame, set_name: str, settings: Settings
) -> DataFrame:
    return get_value_set(value_set, set_name).filter(
        f"model_version = {quoted(settings.model_version)} AND mapped_code IS NOT NULL"
    )
