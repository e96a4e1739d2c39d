"""Build multiple marts in a single resumable run.

Each mart has its own folder. A table starts as soon as its dependencies are written and is
committed independently. A journal records whether the last build finished. If it did not and the
request is unchanged, the next build reuses the committed tables; otherwise it replaces them.
"""

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.sql import quoted
from claimloom.marts.ccsr import jobs as ccsr
from claimloom.marts.chronic import jobs as chronic
from claimloom.marts.core import jobs as core
from claimloom.marts.date_profiling import jobs as date_profiling
from claimloom.marts.encounters import jobs as grouper
from claimloom.marts.member_months import jobs as enrollment
from claimloom.marts.pmpm import jobs as pmpm
from claimloom.marts.profiling import jobs as profiling
from claimloom.marts.readmissions import jobs as readmissions
from claimloom.marts.risk import jobs as risk
from claimloom.marts.service_categories import jobs as services
from claimloom.operators.joins import estimate_size_bytes, union_all
from claimloom.operators.lookups import create_literal_table
from claimloom.operators.staging import new_scratch_path
from claimloom.plans.mart import Mart
from claimloom.plans.run import Run, run_concurrently
from claimloom.settings import DEFAULT_SETTINGS, Settings
from claimloom.sources.folders import Folder
from claimloom.sources.inputs import Inputs, ParquetInputs
from claimloom.sources.store import TableStore

MARTS = (
    services.MART,
    grouper.MART,
    core.MART,
    enrollment.MART,
    pmpm.MART,
    ccsr.MART,
    chronic.RULES_MART,
    chronic.FAMILIES_MART,
    risk.MART,
    readmissions.MART,
    profiling.MART,
    date_profiling.MART,
)
MART_BY_TABLE = {
    name: mart for mart in MARTS for name in mart.with_audit_tables().tables
}

# Marts used by the monthly finance reports, which need no clinical code sets.
FINANCE_MARTS = (services.MART, enrollment.MART, pmpm.MART, date_profiling.MART)

# Tables included in the full build summary. The others are reports and views derived from these.
MAIN_TABLES = (
    "service_category_mart",
    "encounter_grouper_mart",
    "core_medical_claim",
    "core_condition",
    "core_procedure",
    "core_encounter",
    "core_patient",
    "core_provider",
    "member_months",
    "member_month_spend_wide",
    "pmpm_mart",
    "ccsr_mart",
    "ccsr_procedure_long",
    "chronic_conditions_mart",
    "condition_families_mart",
    "hcc_risk_factors",
    "risk_score_mart",
    "encounters_augmented",
    "readmissions_mart",
    "profile_test_detail",
    "data_profiling_mart",
    "date_profiling_mart",
)


class Warehouse:
    """The marts' table stores under one root, each in a folder named `prefix` + mart name."""

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = ""):
        self.spark = spark
        self.root = root or new_scratch_path(spark)
        self._journal = Folder(spark, f"{self.root}/{prefix}_builds")
        self.stores = {
            mart.name: TableStore(spark, f"{self.root}/{prefix}{mart.name}")
            for mart in MARTS
        }

    def read(self, table_name: str) -> DataFrame:
        """Read a built table from the mart that contains it."""
        return self.stores[MART_BY_TABLE[table_name].name].read(table_name)

    def register_views(self) -> None:
        """Register every built table as a temporary view of the same name."""
        for store in self.stores.values():
            for name in MART_BY_TABLE.keys() & store.table_names():
                self.read(name).createOrReplaceTempView(name)

    def build(
        self,
        inputs: Inputs,
        marts: Sequence[Mart] = MARTS,
        settings: Settings = DEFAULT_SETTINGS,
        run_time: datetime | None = None,
    ) -> None:
        """Validate the inputs and write the marts' tables, resuming a matching unfinished build.

        Audit tables are included. Timestamped tables use `run_time` (default: build start time).
        """
        marts = [mart.with_audit_tables() for mart in marts]
        input_names = sorted({name for mart in marts for name in mart.inputs})
        inputs.check(input_names)
        request = {
            "settings": asdict(settings),
            "inputs": _fingerprint_inputs(inputs, input_names),
            "run_time": run_time and run_time.isoformat(),
        }
        with self._journalled(request) as (build_id, started_at):
            run = Run(self.spark, inputs, settings, run_time or started_at)
            for mart in marts:
                mart.direct_to(self.stores[mart.name], run, build_id)
            if run.keeps(grouper.labelled_lines) and run.keeps(core.medical_claims):
                run.share(grouper.line_labels)
            run_concurrently(
                self.spark, lambda mart: mart.write(self.stores[mart.name], run), marts
            )

    @contextmanager
    def _journalled(self, request: dict) -> Iterator[tuple[str, datetime]]:
        """Yield the ID and start time of a new or resumed build, then record its completion."""
        filenames = self._journal.names()
        entry = json.loads(self._journal.read_text(filenames[-1])) if filenames else {}
        if entry.get("unfinished") != request:
            entry = {
                "unfinished": request,
                "id": uuid.uuid4().hex,
                "at": datetime.now(UTC).isoformat(),
            }
            self._add_to_journal(entry)
        yield entry["id"], datetime.fromisoformat(entry["at"])
        self._add_to_journal({"finished": entry["id"]})

    def _add_to_journal(self, entry: dict) -> None:
        self._journal.add_text(
            f"{len(self._journal.names()):08d}.json", json.dumps(entry)
        )


def select_marts(switches: Mapping[str, bool], default: bool = True) -> list[Mart]:
    """Return the enabled marts. Marts not listed in `switches` fall back to `default`."""
    if unknown := sorted(set(switches) - {mart.name for mart in MARTS}):
        raise ValueError(f"no such marts: {', '.join(unknown)}")
    enabled = [mart for mart in MARTS if switches.get(mart.name, default)]
    for mart in enabled:
        if missing := [
            dependency.name for dependency in mart.needs if dependency not in enabled
        ]:
            raise ValueError(
                f"{mart.name} needs {', '.join(missing)}, which is switched off"
            )
    return enabled


def select_tables(table_names: Iterable[str]) -> list[Mart]:
    """Return the marts limited to the named tables. Dependencies are computed but not published."""
    table_names = list(table_names)
    unused_inputs = (
        () if {"core_provider", "core_model_mart"} & set(table_names) else ("provider",)
    )
    marts = (mart.only(*table_names) for mart in MARTS)
    return [
        replace(
            mart,
            inputs=tuple(name for name in mart.inputs if name not in unused_inputs),
        )
        for mart in marts
        if mart.tables
    ]


def build_all_marts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    prefix: str = "",
) -> DataFrame:
    """Build every mart from the raw inputs and return the row counts of the main tables."""
    warehouse = Warehouse(spark, output_dir, prefix)
    warehouse.build(ParquetInputs(spark, input_dir), MARTS, settings)
    return union_all(
        warehouse.read(name).selectExpr(
            f"{quoted(name)} AS table_name", "count(*) AS row_count"
        )
        for name in MAIN_TABLES
    )


def build_selected_marts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    prefix: str = "",
    switches: Mapping[str, bool] | None = None,
    default: bool = True,
) -> DataFrame:
    """Build the enabled marts and return each mart's enabled flag and main table row count."""
    enabled = select_marts(switches or {}, default)
    warehouse = Warehouse(spark, output_dir, prefix)
    warehouse.build(ParquetInputs(spark, input_dir), enabled, settings)

    def get_mart_status(mart: Mart) -> DataFrame:
        return warehouse.read(mart.name).selectExpr(
            f"{quoted(mart.name)} AS mart", "true AS enabled", "count(*) AS row_count"
        )

    disabled_df = create_literal_table(
        spark,
        "mart string, enabled boolean, row_count bigint",
        ((mart.name, False, None) for mart in MARTS if mart not in enabled),
    )
    return union_all([disabled_df, *map(get_mart_status, enabled)])


def build_finance_marts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build only service categories, member months, PMPM and the date profile."""
    switches = {mart.name: True for mart in FINANCE_MARTS}
    return build_selected_marts(
        spark, input_dir, output_dir, settings, switches=switches, default=False
    )


def _fingerprint_inputs(inputs: Inputs, names: Sequence[str]) -> str:
    """Hash the inputs' file names and sizes, so that new input data starts a new build."""
    file_metadata = [
        (sorted(inputs[name].inputFiles()), estimate_size_bytes(inputs[name]))
        for name in names
    ]
    return hashlib.sha256(json.dumps(file_metadata).encode()).hexdigest()
