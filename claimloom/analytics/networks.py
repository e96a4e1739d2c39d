"""Graph analytics: patient identity resolution and provider referral networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.clusters import build_edges_by_key, with_component_aggregates
from claimloom.operators.pagerank import page_rank
from claimloom.operators.sequences import with_next_row, with_range_partition_id
from claimloom.operators.staging import stage

REFERRAL_WINDOW_DAYS = 30
PAGE_RANK_ITERATIONS = 20
DAMPING_FACTOR = 0.85


def resolve_patient_identities(eligibility: DataFrame) -> DataFrame:
    """Assign one person ID to all patient IDs transitively linked by shared member IDs."""
    valid_eligibility = eligibility.filter("patient_id IS NOT NULL")
    memberships = valid_eligibility.select("patient_id", "member_id").distinct()
    return with_component_aggregates(
        valid_eligibility.select("patient_id").distinct(),
        "patient_id",
        build_edges_by_key(memberships, "patient_id", ["member_id"]),
        "min(patient_id) AS person_id",
        "count(*) AS id_count",
    )


def compute_referral_page_rank(claim_lines: DataFrame) -> DataFrame:
    """Compute inbound and outbound referral counts and PageRank for each rendering provider.

    A referral is inferred from a patient's consecutive visits to two different providers within
    `REFERRAL_WINDOW_DAYS`.
    """
    visits = claim_lines.selectExpr(
        "patient_id", "claim_start_date AS day", "rendering_npi AS npi"
    )
    distinct_visits = (
        visits.dropna().distinct().selectExpr("patient_id", "struct(day, npi) AS visit")
    )
    partitioned = with_range_partition_id(
        distinct_visits, "patient_id", "visit", "part"
    )
    visit_pairs = with_next_row(
        partitioned, "patient_id", "part", "visit", "next"
    ).selectExpr("visit.*", "next.visit AS next")
    target_expr = f"IF(next.npi <> npi AND datediff(next.day, day) <= {REFERRAL_WINDOW_DAYS}, next.npi, NULL)"
    # Visits without a referral keep a null target, so that every provider has a row.
    edges = stage(
        visit_pairs.groupBy(
            F.expr("npi AS source"), F.expr(f"{target_expr} AS target")
        ).agg(F.expr(f"count({target_expr}) AS weight"))
    )
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (npi, came, went)"
    )
    provider_degrees = stage(
        endpoints.filter("npi IS NOT NULL")
        .groupBy("npi")
        .agg(F.sum("came").alias("moves_in"), F.sum("went").alias("moves_out"))
    )
    scores = page_rank(
        provider_degrees.selectExpr("npi AS node", "moves_out AS out_weight"),
        edges.filter("target IS NOT NULL"),
        PAGE_RANK_ITERATIONS,
        DAMPING_FACTOR,
    )
    return provider_degrees.join(scores.withColumnRenamed("node", "npi"), "npi")
