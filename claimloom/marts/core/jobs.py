"""Table definitions and entry points for the core mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.sql import quoted
from claimloom.marts.core import claims, people
from claimloom.marts.encounters import jobs as grouper
from claimloom.marts.service_categories import jobs as services
from claimloom.operators.joins import union_all
from claimloom.plans.mart import Mart
from claimloom.plans.run import TableDefinition, Run, claim_key_sample
from claimloom.settings import DEFAULT_SETTINGS, Settings
from claimloom.sources.inputs import conform_to_schema
from claimloom.sources.schemas import CODE_SLOTS, ELIGIBILITY, PHARMACY_CLAIM


def eligibility(run: Run) -> DataFrame:
    return conform_to_schema(run.inputs["eligibility"], ELIGIBILITY)


def pharmacy_claims(run: Run) -> DataFrame:
    return conform_to_schema(run.inputs["pharmacy_claim"], PHARMACY_CLAIM)


def medical_claims(run: Run) -> DataFrame:
    return claims.build_medical_claims(run.table(grouper.line_labels))


def conditions(run: Run) -> DataFrame:
    merged_claims, _ = run.store_all(grouper.merged_claims, claim_key_sample)
    lines = run.inputs["medical_claim"]
    terminology = run.inputs["terminology"]
    return claims.conditions(lines, merged_claims, terminology, run.claim_keys)


def procedures(run: Run) -> DataFrame:
    merged_claims = run.stored(grouper.merged_claims)
    return claims.build_procedures(
        run.inputs["medical_claim"], merged_claims, run.inputs["terminology"]
    )


def encounters(run: Run) -> DataFrame:
    lines = grouper.get_hospital_lines(run).filter("acute")
    merged_claims = run.stored(grouper.merged_claims)
    return claims.encounters(
        run.table(grouper.stays), lines, merged_claims, run.inputs["terminology"]
    )


def patients(run: Run) -> DataFrame:
    return people.patients(run.inputs["eligibility"])


def providers(run: Run) -> DataFrame:
    lines = (
        run.stored(medical_claims)
        if run.keeps(medical_claims)
        else run.inputs["medical_claim"]
    )
    return people.build_providers(run.inputs["provider"], lines)


def request_encounter_codes(
    run: Run, line_table: TableDefinition = grouper.hospital_lines
) -> None:
    """Mark the hospital lines with codes as shared, unless the core tables provide those codes."""
    if not (run.keeps(conditions) and run.keeps(procedures)):
        run.share(line_table)


def get_acute_lines(
    run: Run, line_table: TableDefinition = grouper.hospital_lines
) -> DataFrame:
    """Return acute claim lines with at least the codes of `line_table`, materialized for reuse."""
    return grouper.get_hospital_lines(run, line_table).filter("acute")


def stay_conditions(run: Run, ranks: int = CODE_SLOTS) -> DataFrame:
    """Return conditions linked to an encounter, without forcing a build of all conditions."""
    if run.keeps(conditions):
        return run.stored(conditions).filter(
            f"encounter_id IS NOT NULL AND diagnosis_rank <= {ranks}"
        )
    lines = (
        get_acute_lines(run, grouper.diagnosed_hospital_lines)
        if ranks == 1
        else get_acute_lines(run)
    )
    return claims.get_encounter_conditions(
        lines, run.stored(grouper.merged_claims), ranks
    )


def stay_procedures(run: Run) -> DataFrame:
    """Return procedures linked to an encounter."""
    if run.keeps(procedures):
        return run.stored(procedures).filter("encounter_id IS NOT NULL")
    lines = get_acute_lines(run, grouper.treated_hospital_lines)
    return claims.get_encounter_procedures(lines, run.stored(grouper.merged_claims))


CORE_TABLES = {
    "eligibility": eligibility,
    "pharmacy_claim": pharmacy_claims,
    "medical_claim": medical_claims,
    "condition": conditions,
    "procedure": procedures,
    "encounter": encounters,
    "patient": patients,
    "provider": providers,
}


def control_totals(run: Run) -> DataFrame:
    return union_all(
        compute_control_totals(name, run.table(table))
        for name, table in CORE_TABLES.items()
    )


def compute_control_totals(
    table_name: str, df: DataFrame, *group_columns: str
) -> DataFrame:
    """Compute row count, patient count and total paid amount for source reconciliation."""
    patient_count = (
        "count(DISTINCT patient_id)" if "patient_id" in df.columns else "NULL"
    )
    paid_amount = "sum(paid_amount)" if "paid_amount" in df.columns else "NULL"
    totals = df.groupBy(*group_columns).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"CAST({patient_count} AS BIGINT) AS patient_count"),
        F.expr(f"CAST({paid_amount} AS DECIMAL(38, 6)) AS paid_amount"),
    )
    return totals.selectExpr(f"{quoted(table_name)} AS table_name", "*")


MART = Mart(
    name="core_model_mart",
    inputs=(
        "medical_claim",
        "eligibility",
        "pharmacy_claim",
        "provider",
        "terminology",
    ),
    needs=(services.MART, grouper.MART),
    tables={
        **{f"core_{name}": table for name, table in CORE_TABLES.items()},
        "core_model_mart": control_totals,
    },
    shared=(grouper.uncoded_hospital_lines,),
)


def core_model_mart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the eight core tables and return control totals computed from the written data."""
    return MART.publish(Run.over(spark, input_dir, settings), output_dir).read(
        "core_model_mart"
    )


def core_medical_claim(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return claim lines with encounter and service category, excluding the code columns."""
    return medical_claims(Run.over(spark, input_dir, settings))


def core_condition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per claim diagnosis, with its description and encounter."""
    return conditions(Run.over(spark, input_dir))


def core_procedure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per claim procedure, with its description and encounter."""
    return procedures(Run.over(spark, input_dir))


def core_encounter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each inpatient encounter with its amounts, providers, DRGs and code descriptions."""
    return encounters(Run.over(spark, input_dir))


def core_patient(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one demographic record per patient, from their latest coverage span."""
    return patients(Run.over(spark, input_dir))


def core_provider(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the providers referenced by medical claims, once per role."""
    return providers(Run.over(spark, input_dir))
