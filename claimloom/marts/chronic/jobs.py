"""Table definitions and entry points for the rule-based and family-based chronic condition marts."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.marts.chronic import families, flags, rules
from claimloom.marts.core import jobs as core
from claimloom.operators.checks import not_null, unique
from claimloom.operators.joins import union_all
from claimloom.plans.mart import Mart
from claimloom.plans.run import Run


def rule_matches(run: Run) -> DataFrame:
    core.request_encounter_codes(run)
    return rules.encounter_matches(
        run.table(core.encounters),
        run.table(core.stay_conditions),
        run.table(core.stay_procedures),
        run.inputs["chronic_rule"],
    )


def general_findings(run: Run) -> DataFrame:
    return rules.general_findings(run.stored(rule_matches))


def hiv_findings(run: Run) -> DataFrame:
    return rules.hiv_findings(run.stored(rule_matches))


def opioid_findings(run: Run) -> DataFrame:
    return rules.opioid_findings(
        run.stored(rule_matches),
        run.inputs["pharmacy_claim"],
        run.inputs["chronic_rule"],
        run.inputs["value_set"],
    )


def findings(run: Run) -> DataFrame:
    return union_all(
        map(run.table, (general_findings, hiv_findings, opioid_findings))
    ).distinct()


def finding_flags(run: Run) -> DataFrame:
    patients = run.table(core.patients)
    return flags.patient_flags(
        patients, run.table(findings), run.inputs["chronic_rule"]
    )


def family_conditions(run: Run) -> DataFrame:
    return families.patient_conditions(
        run.inputs["medical_claim"], run.inputs["condition_hierarchy"]
    )


def family_flags(run: Run) -> DataFrame:
    return flags.patient_flags(
        run.table(core.patients),
        run.table(family_conditions),
        run.inputs["condition_hierarchy"],
    )


def condition_sets(run: Run) -> DataFrame:
    return families.condition_sets(
        run.inputs["medical_claim"], run.inputs["condition_hierarchy"]
    )


RULES_MART = Mart(
    name="chronic_conditions_mart",
    inputs=(
        "medical_claim",
        "pharmacy_claim",
        "eligibility",
        "terminology",
        "value_set",
        "chronic_rule",
    ),
    needs=(core.MART,),
    tables={
        "chronic_conditions_mart": findings,
        "chronic_conditions_wide": finding_flags,
        "chronic_hiv_rule": hiv_findings,
        "chronic_opioid_rule": opioid_findings,
    },
    checks=(
        unique("chronic_conditions_mart", *rules.OCCASION, "condition_name"),
        not_null("chronic_conditions_mart", "patient_id"),
        not_null("chronic_conditions_mart", "encounter_id"),
        not_null("chronic_conditions_mart", "condition_name"),
    ),
    audit_tables={"chronic_general_rules": general_findings},
)

FAMILIES_MART = Mart(
    name="condition_families_mart",
    inputs=("medical_claim", "eligibility", "condition_hierarchy"),
    needs=(core.MART,),
    tables={
        "condition_families_mart": family_conditions,
        "condition_families_wide": family_flags,
    },
    checks=(unique("condition_families_mart", "patient_id", "condition_name"),),
)


def chronic_conditions_mart(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the conditions matched by any rule in long and wide format; return the long table."""
    store = RULES_MART.publish(Run.over(spark, input_dir), output_dir)
    return store.read("chronic_conditions_mart")


def chronic_general_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each inpatient encounter's conditions based on inclusion and exclusion codes."""
    return general_findings(Run.over(spark, input_dir))


def chronic_hiv_rule(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return HIV encounters; a screening code qualifies only with a confirming diagnosis."""
    return hiv_findings(Run.over(spark, input_dir))


def chronic_opioid_rule(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify opioid use disorder from encounters and drugs, excluding other naltrexone uses."""
    return opioid_findings(Run.over(spark, input_dir))


def chronic_conditions_wide(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a 0/1 column per rule-based condition for each patient; return flagged conditions."""
    run = Run.over(spark, input_dir)
    wide = RULES_MART.publish_table("chronic_conditions_wide", run, output_dir)
    return flags.flagged_conditions(wide, run.inputs["chronic_rule"])


def condition_families_mart(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each patient's conditions by family in long and wide format; return the long table."""
    store = FAMILIES_MART.publish(Run.over(spark, input_dir), output_dir)
    return store.read("condition_families_mart")


def condition_families_wide(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a 0/1 column per hierarchy condition for each patient; return flagged conditions."""
    run = Run.over(spark, input_dir)
    wide = FAMILIES_MART.publish_table("condition_families_wide", run, output_dir)
    return flags.flagged_conditions(wide, run.inputs["condition_hierarchy"])
