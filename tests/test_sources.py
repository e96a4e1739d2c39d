import gzip
from datetime import date

import pytest

from claimloom import CatalogInputs, ParquetInputs
from claimloom.sources.files import read_csv, read_lines
from claimloom.sources.inputs import InputError
from claimloom.sources.schemas import CODE_LIST, ELIGIBILITY, INPUT_SCHEMAS
from tests.support import add_input_files, collect_sorted_rows


def test_sample_inputs_match_declared_schemas(spark, sample_dir):
    ParquetInputs(spark, sample_dir).check(INPUT_SCHEMAS)


def test_check_reports_all_validation_errors(spark, tmp_path):
    spark.sql("SELECT 'race' AS code_system, 1 AS code").write.parquet(
        f"{tmp_path}/terminology.parquet"
    )
    with pytest.raises(InputError) as exc_info:
        ParquetInputs(spark, str(tmp_path)).check(["terminology", "provider"])
    assert str(exc_info.value).split("; ") == [
        "terminology.code is int, not string",
        "terminology.description is missing",
        "provider cannot be read (PATH_NOT_FOUND)",
    ]


def test_check_rejects_lookup_with_duplicate_keys(spark, tmp_path):
    terms = [
        {"code_system": "apr_drg", "code": "140", "description": text} for text in "ab"
    ]
    inputs = ParquetInputs(spark, add_input_files(tmp_path, {"terminology": terms}))
    with pytest.raises(InputError, match="terminology repeats 1 of its keys"):
        inputs.check(["terminology"])


def test_catalog_table_is_conformed_to_schema(spark):
    raw = spark.sql("SELECT '1950-01-31' AS birth_date, 7 AS PATIENT_ID, 'x' AS extra")
    raw.createOrReplaceGlobalTempView("eligibility")
    conformed = CatalogInputs(spark, "global_temp")["eligibility"]
    assert conformed.schema.simpleString() == ELIGIBILITY.simpleString()
    assert collect_sorted_rows(conformed, "patient_id", "birth_date", "payer") == [
        ("7", date(1950, 1, 31), None)
    ]


def test_csv_keeps_codes_as_text_and_ignores_a_byte_order_mark(spark, tmp_path):
    text = (
        '\ufeffcode,description,deprecated,deprecated_date\n007,"a ""b"", c",0,null\n'
    )
    (tmp_path / "codes.csv.gz").write_bytes(gzip.compress(text.encode()))
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), CODE_LIST)) == [
        ("007", 'a "b", c', 0, None)
    ]


def test_lines_are_numbered_per_file_across_input_splits(scattered, tmp_path):
    scattered.conf.set("spark.sql.files.maxPartitionBytes", "400")
    lines = ["" if number % 7 == 0 else f"line {number}" for number in range(1, 301)]
    (tmp_path / "a b+c.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\r\n".join(lines).encode()))
    assert collect_sorted_rows(read_lines(scattered, str(tmp_path))) == [
        (name, number, text)
        for name in ("a b+c.csv", "packed.csv.gz")
        for number, text in enumerate(lines, 1)
    ]
