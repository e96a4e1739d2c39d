"""Net all transactions for each claim line key to determine its final action."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.marts.service_categories.rules import LINE_KEY
from claimloom.operators.joins import join_to_stored

HAS_LINE_KEY = "claim_id IS NOT NULL AND claim_line_number IS NOT NULL"

_NET_AMOUNT_COLUMNS = {"paid_amount": "net_paid", "allowed_amount": "net_allowed"}


def compute_final_actions(lines: DataFrame) -> DataFrame:
    """Return one row per line key with its net amounts and status.

    Lines with the same key, paid date and amounts are deduplicated into one transaction. The status
    is 'reversed' if a reversal nets both amounts to zero, 'unmatched_reversal' if either net amount
    is negative, 'adjusted' if the key has multiple transactions, and 'original' otherwise.
    """
    transactions = (
        lines.filter(HAS_LINE_KEY)
        .groupBy(*LINE_KEY, "paid_date", *_NET_AMOUNT_COLUMNS)
        .agg(F.count("*").alias("copies"), F.max("patient_id").alias("patient_id"))
    )
    line_totals = transactions.groupBy(*LINE_KEY).agg(
        F.max("patient_id").alias("patient_id"),
        F.sum("copies").alias("lines_received"),
        F.count("*").alias("transactions"),
        *(
            F.sum(amount_col).alias(net_col)
            for amount_col, net_col in _NET_AMOUNT_COLUMNS.items()
        ),
        F.max("paid_date").alias("last_paid_date"),
        F.expr("any(least(paid_amount, allowed_amount) < 0) AS has_reversal"),
    )
    status_expr = """CASE
        WHEN has_reversal AND coalesce(net_paid, 0) = 0 AND coalesce(net_allowed, 0) = 0
            THEN 'reversed'
        WHEN least(net_paid, net_allowed) < 0 THEN 'unmatched_reversal'
        WHEN transactions > 1 THEN 'adjusted'
        ELSE 'original'
    END"""
    return line_totals.withColumn("status", F.expr(status_expr)).drop("has_reversal")


def build_net_lines(lines: DataFrame, multi_line_actions: DataFrame) -> DataFrame:
    """Return one line per non-reversed key, with net amounts and the schema of `lines`.

    `multi_line_actions` is the stored output of `compute_final_actions` for keys with multiple
    lines. These keys take their other columns from the most recently paid non-reversal line. Keys
    with a single line pass through unchanged.
    """
    keyed_lines = lines.filter(HAS_LINE_KEY)
    single_lines = join_to_stored(
        keyed_lines, multi_line_actions.select(*LINE_KEY), LINE_KEY, "anti"
    )
    active_totals = multi_line_actions.filter("status <> 'reversed'").select(
        *LINE_KEY, *_NET_AMOUNT_COLUMNS.values()
    )
    ranked_lines = keyed_lines.selectExpr(
        *LINE_KEY,
        "struct((least(paid_amount, allowed_amount) < 0) IS NOT TRUE, paid_date, struct(*) AS line)"
        " AS ranked",
    )
    latest_lines = (
        join_to_stored(ranked_lines, active_totals, LINE_KEY)
        .groupBy(*active_totals.columns)
        .agg(F.max("ranked").alias("best"))
        .select("best.line.*", *_NET_AMOUNT_COLUMNS.values())
    )
    net_amounts = {
        name: F.col(net_col).try_cast(lines.schema[name].dataType)
        for name, net_col in _NET_AMOUNT_COLUMNS.items()
    }
    return single_lines.unionByName(
        latest_lines.withColumns(net_amounts).drop(*_NET_AMOUNT_COLUMNS.values())
    )
