"""Merge each patient's acute claims into encounters.

A patient's claims are sorted by end date, start date and claim ID, nulls last. A claim links
to each later claim from the same facility that

* has the same end date, or
* has an end date and starts on or before this claim's end date, or
* starts the day after this claim ends, if this claim's discharge disposition is "still a patient".

An encounter is a maximal contiguous range of the sorted claims spanned by links, so it includes
other facilities' claims that sort between linked ones. Its ID is the ID of its last claim.

Links are never enumerated, because their number would grow quadratically for a high-volume patient
ID. Instead, this gaps-and-islands approach uses only each claim's `reach`: the last position it
links to. An encounter ends wherever the running maximum of `reach` falls before the next position.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.operators.intervals import IntervalColumns
from claimloom.operators.joins import join_spread
from claimloom.operators.sequences import (
    with_running_max,
    with_reverse_running_min,
    with_next_row,
    with_range_partition_id,
)

ENCOUNTER_TYPE = "acute inpatient"
ENCOUNTER_RANGES = IntervalColumns(
    "patient_id", "encounter_id", "encounter_start_date", "encounter_end_date"
)

# Discharge disposition codes.
TRANSFERRED = "02"
LEFT_AGAINST_ADVICE = "07"
DIED = "20"
STILL_A_PATIENT = "30"

# An epoch day greater than any valid date, so null dates sort last.
_NULL_DATE_SENTINEL = 2**33


def assign_encounters(claims: DataFrame) -> DataFrame:
    """Add encounter_id to the claim headers; it is null when patient_id is null.

    `claims` is read twice and should be materialized.
    """
    positioned_claims = _with_position_and_block(claims)
    # A claim with no dates sorts after every linkable claim, so it forms its own encounter.
    linkable_claims = positioned_claims.filter(
        "patient_id IS NOT NULL AND coalesce(end_date, start_date) IS NOT NULL"
    )
    encounter_ids = _assign_encounter_ids(_compute_block_ranges(linkable_claims))
    return join_spread(
        positioned_claims, encounter_ids, ["patient_id", "block"], "left"
    ).selectExpr(
        *claims.columns,
        "IF(patient_id IS NULL, NULL, coalesce(encounter_id, claim_id)) AS encounter_id",
    )


def aggregate_encounters(merged_claims: DataFrame) -> DataFrame:
    """Return one row per encounter, with its earliest admission codes and latest discharge code."""

    def code_max_by(order_expr: str, code_column: str) -> str:
        max_expr = f"max(struct({order_expr} AS day, {code_column} AS code)) FILTER (WHERE {order_expr} IS NOT NULL)"
        return f"({max_expr}).code AS encounter_{code_column}"

    agg_exprs = (
        "count(*) AS claim_count",
        "min(start_date) AS encounter_start_date",
        "max(end_date) AS encounter_end_date",
        code_max_by("-unix_date(start_date)", "admit_source_code"),
        code_max_by("-unix_date(start_date)", "admit_type_code"),
        code_max_by("end_date", "discharge_disposition_code"),
    )
    encounter_claims = merged_claims.filter("encounter_id IS NOT NULL")
    return encounter_claims.groupBy("encounter_id", "patient_id").agg(
        *map(F.expr, agg_exprs)
    )


def _with_position_and_block(claims: DataFrame) -> DataFrame:
    """Add each claim's sort key (`position`) and grouping key (`block`).

    A block groups claims with the same facility and end date. They all link to each other, so they
    are merged as a unit. A claim with no facility or end date has no outgoing links and forms its
    own block.
    """
    start_day = f"coalesce(unix_date(start_date), {_NULL_DATE_SENTINEL})"
    end_day = f"coalesce(unix_date(end_date), {_NULL_DATE_SENTINEL} + {start_day})"
    singleton_id = "IF(facility_npi IS NULL OR end_date IS NULL, claim_id, NULL)"
    return claims.selectExpr(
        "*",
        f"struct({end_day} AS day, {start_day} AS start_day, claim_id) AS position",
        f"struct(facility_npi, {singleton_id} AS lone_claim, {end_day} AS day) AS block",
    )


def _compute_block_ranges(claims: DataFrame) -> DataFrame:
    """Return each block's first position and the last position it contains or links to.

    Each claim is exploded into an end event, keyed by its block, and a start event. Events are
    aggregated to one row per patient, facility and day, regardless of the number of claims.
    """
    start_event_key = (
        "struct(facility_npi, NULL AS lone_claim, position.start_day AS day)"
    )
    events = claims.selectExpr(
        "*",
        "inline(array(struct(block AS entry, true AS ends),"
        f" struct({start_event_key} AS entry, false AS ends)))",
    ).filter("ends OR (facility_npi IS NOT NULL AND start_date IS NOT NULL)")
    daily_events = events.groupBy("patient_id", F.col("entry").alias("block")).agg(
        F.expr("min(position) FILTER (WHERE ends) AS first"),
        F.expr("max(position) FILTER (WHERE ends) AS last"),
        F.expr(
            f"bool_or(ends AND discharge_disposition_code = '{STILL_A_PATIENT}') AS stays_on"
        ),
        F.expr("max(position) FILTER (WHERE NOT ends) AS starter"),
        F.expr(
            "max(position) FILTER (WHERE NOT ends AND end_date IS NOT NULL) AS ended_starter"
        ),
    )
    window = Window.partitionBy("patient_id", "facility_npi", "lone_claim").orderBy(
        "day"
    )
    last_overlap = F.max("ended_starter").over(window)
    last_continuation = F.when(
        F.col("stays_on"), F.max("starter").over(window.rangeBetween(1, 1))
    )
    return (
        daily_events.selectExpr("*", "block.*")
        .withColumn("reach", F.greatest("last", last_overlap, last_continuation))
        .filter("first IS NOT NULL")
        .select("patient_id", "block", "first", "reach")
    )


def _assign_encounter_ids(blocks: DataFrame) -> DataFrame:
    """Merge overlapping block ranges, using each merged range's last claim ID as encounter_id."""
    window_columns = "patient_id", "part", "first"
    blocks = with_range_partition_id(blocks, "patient_id", "first", "part")
    blocks = with_next_row(
        with_running_max(blocks, *window_columns, "reach", "furthest"),
        *window_columns,
        "next",
    )
    blocks = blocks.withColumn(
        "closing", F.expr("IF(furthest >= next.first, NULL, furthest)")
    )
    blocks = with_reverse_running_min(blocks, *window_columns, "closing", "closed_by")
    return blocks.selectExpr(
        "patient_id", "block", "closed_by.claim_id AS encounter_id"
    )
