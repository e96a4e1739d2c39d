"""Tests for loading reference files. All code lists and their errors are synthetic."""

import gzip

import pytest

from claimloom import TableStore, Warehouse
from claimloom.feeds.references import load_reference_files
from claimloom.plans.site_references import build_from_reference_files
from claimloom.sources.inputs import InputError
from claimloom.sources.schemas import INPUT_SCHEMAS
from tests.support import add_input_files, collect_sorted_rows
from tests.worked.story import codes, stay

HEADER = "code_system,code,description\n"


def test_load_preserves_all_values(spark, tmp_path):
    (tmp_path / "terminology").mkdir()
    text = f'\N{BOM}{HEADER}a,001,\na,002,""\na,003, null \n'
    text += 'a,004,"é, ""x""\r\ny\n"\na,005,\\N\n#,6,\n'
    (tmp_path / "terminology/a.csv").write_bytes(text.encode())
    crlf_text = f"{HEADER}b,1,x\n".replace("\n", "\r\n")
    (tmp_path / "terminology/b.csv.gz").write_bytes(gzip.compress(crlf_text.encode()))
    store = TableStore(spark)
    assert load_reference_files(str(tmp_path), store) == ["terminology"]
    assert collect_sorted_rows(store.read("terminology"), "code", "description") == [
        ("001", None),
        ("002", ""),
        ("003", " null "),
        ("004", 'é, "x"\r\ny\n'),
        ("005", "\\N"),
        ("1", "x"),
        ("6", None),
    ]


@pytest.mark.parametrize(
    "name, text",
    [
        ("terminology", "code,code_system,description\n1,a,x\n"),
        ("terminology", f"{HEADER}a,1\n"),
        ("terminology", f"{HEADER}a,1,x\na,1,y\n"),
        ("value_set", ",".join(INPUT_SCHEMAS["value_set"].names) + "\ns,c,,,soon,,\n"),
    ],
)
def test_invalid_file_raises_and_commits_no_tables(spark, tmp_path, name, text):
    (tmp_path / "terminology.csv").write_text(f"{HEADER}a,1,x\n")
    (tmp_path / f"{name}.csv").write_text(text)
    store = TableStore(spark)
    with pytest.raises(InputError, match=name):
        load_reference_files(str(tmp_path), store)
    assert store.table_names() == []


def test_site_specific_drg_list_determines_acute_claims(spark, tmp_path):
    lines = [stay("usual", "P", 1, 2), stay("local", "Q", 1, 2, ms_drg_code="007")]
    tables = dict.fromkeys(INPUT_SCHEMAS.keys() - {"provider"}, ())
    tables |= {"medical_claim": lines, "terminology": codes(ms_drg="470")}
    input_dir = add_input_files(tmp_path / "in", tables)
    (tmp_path / "terminology.csv").write_text(f"{HEADER}ms_drg,007,\n")
    totals = build_from_reference_files(
        spark, input_dir, str(tmp_path), f"{tmp_path}/out"
    )
    assert ("terminology", 1, 1, 9) in collect_sorted_rows(totals)
    encounters = Warehouse(spark, f"{tmp_path}/out").read("core_encounter")
    assert collect_sorted_rows(encounters, "encounter_id") == [("local",)]
