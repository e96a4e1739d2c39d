"""Final-action claim tables, which can replace the raw claim tables as build inputs."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.sql import quoted
from claimloom.marts.final_action.netting import (
    HAS_LINE_KEY,
    compute_final_actions,
    build_net_lines,
)
from claimloom.operators.joins import union_all
from claimloom.operators.staging import stage
from claimloom.sources.inputs import ParquetInputs
from claimloom.sources.store import TableStore

CLAIM_TABLES = ("medical_claim", "pharmacy_claim")


def final_action_claims(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both claim tables with one net line per key; return the final action for each key.

    Lines with an incomplete key go to quarantined_medical_claim and quarantined_pharmacy_claim.
    """
    inputs = ParquetInputs(spark, input_dir)
    inputs.check_columns(CLAIM_TABLES)
    actions_by_table = (
        compute_final_actions(inputs[name]).selectExpr(
            f"{quoted(name)} AS source_table", "*"
        )
        for name in CLAIM_TABLES
    )
    with TableStore(spark, output_dir).commit() as transaction:
        actions = transaction.replace(
            "final_action_claims", union_all(actions_by_table)
        )
        for name in CLAIM_TABLES:
            duplicate_key_actions = stage(
                actions.filter(f"source_table = {quoted(name)} AND lines_received > 1")
            )
            transaction.replace(
                name, build_net_lines(inputs[name], duplicate_key_actions)
            )
            transaction.replace(
                f"quarantined_{name}", inputs[name].filter(f"NOT ({HAS_LINE_KEY})")
            )
    return actions
