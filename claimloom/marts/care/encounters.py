"""Encounters built from overlapping claims in the same care setting, excluding acute inpatient."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.sql import quoted
from claimloom.marts.service_categories.codes import ACUTE_INPATIENT
from claimloom.marts.service_categories.rules import LINE_KEY, with_categories
from claimloom.operators.intervals import with_overlap_start
from claimloom.operators.joins import Sample

ENCOUNTER_KEY = ["patient_id", "encounter_type", "encounter_start_date"]


def build_claim_spans(
    claim_lines: DataFrame, categories: DataFrame, sample: Sample | None = None
) -> DataFrame:
    """Aggregate claim lines by `care` (patient and setting), claim and start date.

    A line counts once in each of its settings. If one date is null, it defaults to the other. Lines
    with no patient, no dates or a start date after the end date are dropped.
    """
    care_settings = (
        categories.filter(f"service_category_2 <> {quoted(ACUTE_INPATIENT)}")
        .selectExpr(*LINE_KEY, "service_category_2 AS encounter_type")
        .distinct()
    )
    valid_lines = claim_lines.selectExpr(
        *LINE_KEY,
        "patient_id",
        "paid_amount",
        "coalesce(claim_start_date, claim_end_date) AS start_date",
        "coalesce(claim_end_date, claim_start_date) AS end_date",
        "1L AS line_count",
    ).filter("patient_id IS NOT NULL AND start_date <= end_date")
    care_key = F.struct("patient_id", "encounter_type").alias("care")
    categorised = with_categories(valid_lines, care_settings, sample=sample)
    return categorised.groupBy(care_key, "claim_id", "start_date").agg(
        *_rollup_aggregates()
    )


def build_encounter_claims(spans: DataFrame) -> DataFrame:
    """Return one row per encounter and claim from the materialised `build_claim_spans` output."""
    encounter_spans = with_overlap_start(
        spans, "care", "start_date", "end_date", "encounter_start_date"
    )
    return (
        encounter_spans.select("*", "care.*")
        .groupBy(*ENCOUNTER_KEY, "claim_id")
        .agg(*_rollup_aggregates())
    )


def encounters(claims: DataFrame) -> DataFrame:
    """Aggregate `build_encounter_claims` by encounter: end date, claim and line counts, and cost."""
    end_date, *sums = _rollup_aggregates()
    claim_aggs = F.min("claim_id").alias("first_claim_id"), F.count("*").alias(
        "claim_count"
    )
    return claims.groupBy(*ENCOUNTER_KEY).agg(
        end_date.alias("encounter_end_date"), *claim_aggs, *sums
    )


def _rollup_aggregates() -> list[Column]:
    sums = (F.sum(name).alias(name) for name in ("line_count", "paid_amount"))
    return [F.max("end_date").alias("end_date"), *sums]
