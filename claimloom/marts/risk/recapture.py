"""HCC recapture gaps: prior-year HCCs not documented again in the current collection year."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.marts.risk.diagnoses import get_hcc_hierarchy, get_patient_hccs
from claimloom.operators.joins import broadcast_if_small, prevent_broadcast
from claimloom.settings import Settings


def find_recapture_gaps(
    prior: DataFrame,
    current: DataFrame,
    members: DataFrame,
    value_set: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return the recapture status and supporting diagnoses of each member's prior-year HCCs.

    `prior` and `current` are the mapped diagnoses of the two years; `prior` is read twice. Only
    prior HCCs that remain after the strict hierarchy are reported. The status is 'recaptured' if
    the HCC is documented again, 'superseded' or 'milder' if a higher- or lower-ranked HCC is
    documented instead, and 'open' otherwise.
    """
    prior_hccs = get_patient_hccs(
        prior, value_set, replace(settings, strict_hierarchy=True)
    )
    current_hccs = current.groupBy("patient_id").agg(
        F.collect_set("hcc_code").alias("documented")
    )
    supporting_diagnoses = prior.groupBy("patient_id", "hcc_code").agg(
        F.expr(
            "array_join(sort_array(collect_set(condition_code)), ',') AS prior_diagnoses"
        )
    )
    gaps = (
        prior_hccs.join(
            prevent_broadcast(members.select("patient_id")), "patient_id", "semi"
        )
        .join(prevent_broadcast(current_hccs), "patient_id", "left")
        .selectExpr("patient_id", "explode(hcc_codes) AS hcc_code", "documented")
        .join(prevent_broadcast(supporting_diagnoses), ["patient_id", "hcc_code"])
    )
    for key_col, related_col in (("inferior", "superior"), ("superior", "inferior")):
        related = get_hcc_hierarchy(value_set, settings).groupBy(
            F.col(key_col).alias("hcc_code")
        )
        related = related.agg(F.collect_set(related_col).alias(f"{related_col}s"))
        gaps = gaps.join(broadcast_if_small(related), "hcc_code", "left")
    return gaps.selectExpr(
        "patient_id",
        "hcc_code",
        "CASE WHEN array_contains(documented, hcc_code) THEN 'recaptured'"
        " WHEN arrays_overlap(documented, superiors) THEN 'superseded'"
        " WHEN arrays_overlap(documented, inferiors) THEN 'milder' ELSE 'open' END AS status",
        "prior_diagnoses",
    )
