"""Tests for physical plan properties that running on small inputs would not reveal."""

import re

import pytest

from claimloom import Run
from claimloom.marts.core import jobs as core
from claimloom.marts.encounters import jobs as grouper
from claimloom.marts.profiling import jobs as profiling
from claimloom.marts.readmissions import jobs as readmissions
from claimloom.marts.service_categories import jobs as services
from claimloom.marts.service_categories.rules import with_categories
from claimloom.operators import joins
from claimloom.plans import run as run_module
from claimloom.plans.build import MARTS
from tests.support import get_physical_plan


@pytest.fixture
def plans():
    return []


@pytest.fixture
def dry_run(scattered, sample_dir, tmp_path, monkeypatch, plans):
    """Return a run that records each intermediate table's physical plan without executing it."""

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return scattered.read.schema(df.schema).parquet(str(tmp_path))

    monkeypatch.setattr(run_module, "stage", record_plan)
    scattered.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return Run.over(scattered, sample_dir)


def find_claim_scans(df):
    return re.findall(r"FileScan .*medical_claim\.parquet.*", get_physical_plan(df))


def test_marts_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    dry_run, plans
):
    for mart in MARTS:
        for table in mart.tables.values():
            dry_run.stored(table)
    assert len(plans) > 40
    assert not re.findall("CartesianProduct|NestedLoopJoin|Python", "\n".join(plans))


@pytest.mark.parametrize(
    "table",
    [core.conditions, core.procedures, grouper.acute_summary, services.problems],
)
def test_claims_are_scanned_once(dry_run, table):
    assert len(find_claim_scans(table(dry_run))) == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(dry_run):
    (scan,) = find_claim_scans(services.professional(dry_run))
    assert "EqualTo(claim_type,professional)" in scan
    assert scan.partition("ReadSchema: ")[2].count(":") == 5


@pytest.mark.parametrize("table", [core.patients, grouper.acute_claims])
def test_plan_has_single_shuffle(dry_run, table):
    assert get_physical_plan(table(dry_run)).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("table", [grouper.merged_claims, grouper.attached_claims])
def test_claims_are_never_partitioned_by_patient_alone(dry_run, table):
    keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", get_physical_plan(table(dry_run))
    )
    assert keys and not any(re.fullmatch(r"patient_id#\d+", key) for key in keys)


def test_claim_line_enrichment_uses_single_shuffle(dry_run, monkeypatch):
    monkeypatch.setattr(joins, "STORED_BROADCAST_LIMIT_BYTES", -1)
    plan_above_scan = get_physical_plan(core.medical_claims(dry_run)).partition(
        "FileScan"
    )[0]
    assert plan_above_scan.count("Exchange") == 1


def test_claim_line_enrichment_avoids_sort(dry_run):
    plan_above_scan = get_physical_plan(core.medical_claims(dry_run)).partition(
        "FileScan"
    )[0]
    assert "Sort" not in plan_above_scan


def test_single_header_claims_are_filtered_before_header_comparison(dry_run):
    plan = get_physical_plan(profiling.uneven_headers(dry_run))
    comparison_stage = plan.partition("partial_min(header")[2].partition("Exchange")[0]
    assert "BroadcastHashJoin" in comparison_stage


def test_diagnosis_to_encounter_join_avoids_sort(dry_run):
    plan_above_scan = get_physical_plan(core.conditions(dry_run)).partition("FileScan")[
        0
    ]
    assert "Sort" not in plan_above_scan


def test_category_join_keeps_each_claim_in_one_partition(scattered):
    lines = scattered.range(200).selectExpr(
        "id DIV 20 AS claim_id", "id % 20 AS claim_line_number"
    )
    joined = with_categories(
        lines, lines.selectExpr("*", "'Other' AS service_category_2")
    )
    claim_partitions = joined.selectExpr("claim_id", "spark_partition_id()").collect()
    assert len(claim_partitions) == 200 and len(set(claim_partitions)) == 10


def test_readmissions_read_only_primary_diagnosis(dry_run, plans):
    dry_run.stored(readmissions.summary)
    plan_text = "\n".join(plans)
    assert "procedure_code_25" in plan_text and "diagnosis_code_2" not in plan_text


def test_quality_flags_do_not_read_procedure_columns(dry_run, plans):
    dry_run.stored(readmissions.assessed_encounters)
    plan_text = "\n".join(plans)
    assert "diagnosis_code_1" in plan_text and "procedure_code" not in plan_text


def test_category_rule_codegen_fits_jit_method_size_limit(dry_run, capsys):
    dry_run.spark.conf.set("spark.sql.adaptive.enabled", "false")
    services.categories(dry_run).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000
