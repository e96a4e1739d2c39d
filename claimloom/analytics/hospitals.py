"""Inpatient outcome analytics: readmission rates, readmission chains and transfer episodes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.sql import quoted
from claimloom.marts.encounters.merge import ENCOUNTER_RANGES, TRANSFERRED
from claimloom.operators.clusters import build_edges_by_key, with_component_aggregates
from claimloom.operators.intervals import find_overlap_groups


def compute_facility_readmission_rates(
    summary: DataFrame, providers: DataFrame
) -> DataFrame:
    """Compare each facility's unplanned readmissions with those expected from its cohort mix."""
    index_admissions = summary.filter("index_admission_flag = 1")
    cohort_rates = index_admissions.groupBy("specialty_cohort").agg(
        F.avg("unplanned_readmit_30_flag").alias("cohort_rate")
    )
    cohort_mix = index_admissions.groupBy("facility_npi", "specialty_cohort").agg(
        F.count("*").alias("stays"), F.sum("unplanned_readmit_30_flag").alias("returns")
    )
    facility_rates = (
        cohort_mix.join(cohort_rates, "specialty_cohort")
        .groupBy("facility_npi")
        .agg(
            F.expr("sum(stays) AS index_admissions"),
            F.expr("sum(returns) AS readmissions"),
            F.expr("sum(returns) / sum(stays) AS observed_rate"),
            F.expr("sum(stays * cohort_rate) AS expected_readmissions"),
        )
        .withColumn(
            "observed_to_expected",
            F.try_divide("readmissions", "expected_readmissions"),
        )
    )
    facility_names = providers.selectExpr("npi AS facility_npi", "provider_name")
    enriched = facility_rates.join(facility_names, "facility_npi", "left")
    return enriched.select(*facility_names.columns, *facility_rates.columns[1:])


def find_readmission_chains(summary: DataFrame) -> DataFrame:
    """Find maximal sequences of two or more stays linked by 30-day readmissions."""
    # Qualified stays never overlap, so the date range bounds the size of each window partition.
    patient_window = Window.partitionBy("patient_id").orderBy("admit_date")
    chain_id = F.count_if(F.col("readmit_30_flag") == 0).over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    agg_exprs = {
        "stays": "count(*)",
        "chain_start": "min(admit_date)",
        "chain_end": "max(discharge_date)",
        "inpatient_days": "sum(length_of_stay)",
        "total_paid": "coalesce(sum(paid_amount), 0)",
    }
    return (
        summary.withColumn("chain", chain_id)
        .groupBy("patient_id", "chain")
        .agg(
            F.min_by("encounter_id", "admit_date").alias("first_encounter_id"),
            F.max_by("encounter_id", "admit_date").alias("last_encounter_id"),
            *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()),
        )
        .filter("stays > 1")
        .select("first_encounter_id", "last_encounter_id", "patient_id", *agg_exprs)
    )


def assign_episodes(encounters: DataFrame) -> DataFrame:
    """Assign each encounter to an episode, a connected component of overlaps and transfers.

    A transfer is a stay that starts on the day of, or the day after, another's transfer discharge.
    `encounters` is read several times.
    """
    is_transfer = f"encounter_discharge_disposition_code = {quoted(TRANSFERRED)}"
    transfer_date = f"IF({is_transfer}, encounter_end_date, NULL)"
    transfer_candidates = encounters.selectExpr(
        "patient_id",
        "encounter_id",
        f"stack(3, false, encounter_start_date, true, {transfer_date}, true, date_add({transfer_date}, 1))"
        " AS (sends, day)",
    )
    transfer_edges = build_edges_by_key(
        transfer_candidates,
        "encounter_id",
        ["patient_id", "day"],
        having="bool_or(sends) AND bool_or(NOT sends)",
    )
    overlap_edges = build_edges_by_key(
        find_overlap_groups(encounters, ENCOUNTER_RANGES),
        "encounter_id",
        ["patient_id", "overlap_group"],
    )
    nodes = encounters.select(
        "encounter_id", "patient_id", ENCOUNTER_RANGES.start, ENCOUNTER_RANGES.end
    )
    return with_component_aggregates(
        nodes,
        "encounter_id",
        transfer_edges.union(overlap_edges),
        "min(encounter_id) AS episode_id",
        "count(*) AS episode_encounters",
        "min(encounter_start_date) AS episode_start",
        "max(encounter_end_date) AS episode_end",
    ).drop(ENCOUNTER_RANGES.start, ENCOUNTER_RANGES.end)
