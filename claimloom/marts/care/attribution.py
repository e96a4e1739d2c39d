"""Attribution of each member month to the patient's most visited provider."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.marts.service_categories.rules import with_categories
from claimloom.operators.joins import (
    Sample,
    broadcast_if_small,
    join_spread,
    prevent_broadcast,
)

# Length of the visit lookback window, including the month being attributed.
WINDOW_MONTHS = 12


def get_office_visits(
    claim_lines: DataFrame,
    professional_categories: DataFrame,
    sample: Sample | None = None,
) -> DataFrame:
    """Return distinct (patient_id, npi, visit_date) for lines categorised as office visits."""
    visit_categories = professional_categories.filter(
        "service_category_2 = 'Office Visit'"
    )
    visits = with_categories(claim_lines, visit_categories, "semi", sample).selectExpr(
        "patient_id", "rendering_npi AS npi", "claim_start_date AS visit_date"
    )
    return visits.dropna().distinct()


def attribute_members(
    member_months: DataFrame, visits: DataFrame, providers: DataFrame
) -> DataFrame:
    """Attribute each member month to the provider with the most visits in its lookback window.

    Ties are broken by latest visit, then lowest npi. The provider is null if there are no visits.
    """
    member_month_key = ["patient_id", "month_start"]
    visit_aggs = F.sum("visits").alias("visits"), F.max("visit_date").alias(
        "visit_date"
    )
    top_providers = (
        visits.selectExpr(
            "*", "trunc(visit_date, 'month') AS visit_month", "1L AS visits"
        )
        .groupBy("patient_id", "npi", "visit_month")
        .agg(*visit_aggs)
        .withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(WINDOW_MONTHS - 1))))
        .groupBy(
            "patient_id",
            F.add_months("visit_month", "later").alias("month_start"),
            "npi",
        )
        .agg(*visit_aggs)
        .groupBy(*member_month_key)
        .agg(
            F.expr(
                "min(struct(-visits, -unix_date(visit_date), npi, visits, visit_date)) AS best"
            ),
            F.sum("visits").alias("all_visits"),
        )
        .select(
            *member_month_key,
            "all_visits",
            "best.npi",
            "best.visits",
            "best.visit_date"
        )
    )
    provider_names = broadcast_if_small(providers.select("npi", "provider_name"))
    attributions = join_spread(top_providers, provider_names, ["npi"], "left")
    return member_months.join(
        prevent_broadcast(attributions), member_month_key, "left"
    ).selectExpr(
        "patient_id",
        "year_month",
        "npi",
        "provider_name",
        "coalesce(visits, 0) AS provider_visits",
        "coalesce(all_visits, 0) AS all_visits",
        "visit_date AS last_visit_date",
    )


def compute_panel_sizes(attributions: DataFrame) -> DataFrame:
    """Count the members attributed to each provider per month."""
    panels = attributions.filter("npi IS NOT NULL").groupBy(
        "npi", "provider_name", "year_month"
    )
    return panels.agg(F.count("*").alias("members"))
