from dataclasses import replace
from pathlib import Path

import pytest

from claimloom import ParquetInputs, Warehouse, select_marts
from claimloom.plans.build import MART_BY_TABLE, MARTS
from claimloom.plans.output_checks import (
    DETAIL_CHECKS,
    ChecksFailed,
    warehouse_checks,
)
from claimloom.sources.inputs import InputError
from tests.support import (
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def warehouse(spark, sample_dir, tmp_path_factory):
    sample_warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("marts")), prefix="test_"
    )
    sample_warehouse.build(ParquetInputs(spark, sample_dir))
    return sample_warehouse


def test_each_mart_has_a_prefixed_folder(warehouse):
    folders = {path.name for path in Path(warehouse.root).iterdir()}
    assert folders == {f"test_{mart.name}" for mart in MARTS} | {"test__builds"}


def test_duplicate_row_in_wide_table_fails_unique_check(spark, warehouse):
    table_name = "condition_families_wide"
    invalid_warehouse = Warehouse(spark)
    wide_df = warehouse.read(table_name).filter("patient_id IS NOT NULL")
    invalid_warehouse.stores[MART_BY_TABLE[table_name].name].replace(
        table_name, wide_df.union(wide_df.limit(1))
    )
    checks = [check for check in DETAIL_CHECKS if check.table_name == table_name]
    with pytest.raises(ChecksFailed) as exc_info:
        warehouse_checks(
            spark, "absent", checks=checks, warehouse=invalid_warehouse, must_pass=True
        )
    assert collect_sorted_rows(
        exc_info.value.results, "check_name", "failures", "status"
    ) == [
        ("not_null", 0, "pass"),
        ("unique", 1, "error"),
    ]


def test_inputs_are_validated_before_any_write(spark, tmp_path):
    with pytest.raises(InputError, match="medical_claim cannot be read"):
        Warehouse(spark, str(tmp_path / "out")).build(
            ParquetInputs(spark, str(tmp_path))
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "switches, message",
    [
        ({"pmpm": True}, "no such marts"),
    ],
)
def test_invalid_mart_selection_raises(switches, message):
    with pytest.raises(ValueError, match=message):
        select_marts(switches)
