"""Parse raw feed lines (file_name, line_number, line_text) into typed records.

Each parser returns one row per non-empty data line, with `POSITION_COLUMNS` and the feed's columns.
Rejected lines have a reason and their line_text instead of parsed values. Lines are parsed within
their partitions, so a single large file is parallelized like any other input.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from claimloom.functions import csv
from claimloom.functions.sql import quoted
from claimloom.operators.joins import broadcast_if_small, join_spread
from claimloom.operators.staging import stage
from claimloom.sources.schemas import CODE_LIST, PHARMACY_CLAIM, PROVIDER

POSITION_COLUMNS = ("file_name", "line_number")


def parse_pharmacy_claims(lines: DataFrame) -> DataFrame:
    """Parse files with a case-insensitive header in any column order. Empty fields become null."""
    headers = lines.filter("line_number = 1").withColumn(
        "line_text", csv.strip_byte_order_mark("line_text")
    )
    positions = ", ".join(
        f"array_position(names, {quoted(name)})" for name in PHARMACY_CLAIM.names
    )
    layouts = (
        _split_fields(headers)
        .withColumn("names", F.transform("fields", lambda name: F.lower(name)))
        .selectExpr(
            "file_name",
            "well_formed AS header_well_formed",
            "size(names) AS width",
            f"CAST(array({positions}) AS ARRAY<INT>) AS places",
        )
    )
    # Materialize to get the actual size: barring very many files, a broadcast avoids a shuffle.
    layouts = broadcast_if_small(stage(layouts))
    records = _split_fields(
        join_spread(_filter_data_lines(lines, 2), layouts, ["file_name"], "left")
    )
    return _cast_and_validate(
        records,
        PHARMACY_CLAIM,
        text="nullif(get(fields, places[{place}] - 1), '')",
        required=("claim_id", "claim_line_number"),
        width="width",
        file_faults={
            "missing header": "width IS NULL",
            "malformed header": "NOT header_well_formed",
        },
    )


def parse_code_lists(lines: DataFrame) -> DataFrame:
    """Parse files with a header and a fixed column order. Empty fields and "null" become null."""
    text = "nullif(nullif(get(fields, {place}), ''), 'null')"
    return _cast_and_validate(
        _split_fields(_filter_data_lines(lines, 2)), CODE_LIST, text, required=("code",)
    )


def parse_providers(lines: DataFrame) -> DataFrame:
    r"""Parse headerless files with fixed columns. Only \N becomes null; empty strings are kept."""
    text = r"nullif(get(fields, {place}), '\\N')"
    return _cast_and_validate(
        _split_fields(_filter_data_lines(lines, 1)), PROVIDER, text, required=("npi",)
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid records with their source position."""
    return parsed.filter("reason IS NULL").drop("reason", "line_text")


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their source position, rejection reason and raw text."""
    return parsed.filter("reason IS NOT NULL").select(
        *POSITION_COLUMNS, "reason", "line_text"
    )


def load_report(parsed: DataFrame) -> DataFrame:
    """Count the loaded and rejected lines per file."""
    return parsed.groupBy("file_name").agg(
        F.expr("count_if(reason IS NULL) AS loaded_lines"),
        F.count("reason").alias("rejected_lines"),
    )


def _filter_data_lines(lines: DataFrame, first_line: int) -> DataFrame:
    data_lines = lines.filter(f"line_number >= {first_line} AND line_text <> ''")
    return data_lines.select(*POSITION_COLUMNS, "line_text")


def _split_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", csv.extract_raw_fields("line_text")).withColumns(
        {
            "well_formed": csv.is_well_formed("line_text", "fields"),
            "fields": F.transform("fields", csv.unquoted),
        }
    )


def _cast_and_validate(
    records: DataFrame,
    schema: StructType,
    text: str,
    required: Sequence[str],
    width: str | None = None,
    file_faults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cast split records to `schema` and validate them, reporting each record's first error.

    `text` is a SQL template that extracts the string value of the schema column at index {place}.
    """
    text_cols = {
        f"text_{name}": F.expr(text.format(place=index))
        for index, name in enumerate(schema.names)
    }
    typed_cols = {
        field.name: csv.parse_as(F.col(f"text_{field.name}"), field.dataType)
        for field in schema
    }
    rejection_rules = {
        **(file_faults or {}),
        "stray quote": "NOT well_formed",
        "wrong number of fields": f"size(fields) <> {width or len(schema)}",
    }
    for name in required:
        rejection_rules[f"missing {name}"] = f"text_{name} IS NULL"
    for name in (field.name for field in schema if field.dataType != StringType()):
        rejection_rules[f"invalid {name}"] = (
            f"{name} IS NULL AND text_{name} IS NOT NULL"
        )
    when_clauses = " ".join(
        f"WHEN {predicate} THEN {quoted(reason)}"
        for reason, predicate in rejection_rules.items()
    )
    return (
        records.withColumns(text_cols)
        .withColumns(typed_cols)
        .withColumn("reason", F.expr(f"CASE {when_clauses} END"))
        .selectExpr(
            *POSITION_COLUMNS,
            *(f"IF(reason IS NULL, {name}, NULL) AS {name}" for name in schema.names),
            "reason",
            "IF(reason IS NULL, NULL, line_text) AS line_text",
        )
    )
