"""A mart is a set of tables that are published together, along with their data quality checks."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame

from claimloom.operators.checks import Check, report_checks, run_checks
from claimloom.plans.run import RUN_TIME_COLUMN, TableDefinition, Run
from claimloom.sources.inputs import Inputs
from claimloom.sources.store import TableStore

CHECK_RESULTS = "check_results"


@dataclass(frozen=True)
class Mart:
    """Declarative definition of a data mart.

    Attributes:
        name: Name used to enable or disable the mart, and its folder name in a full build.
        inputs: Input tables that it reads, directly or through upstream marts.
        tables: Output table definitions, keyed by table name.
        needs: Upstream marts that it depends on.
        checks: Data quality checks. Failures are written and logged but do not fail the build.
        audit_tables: Intermediate results and quality reports, which a build also writes.
        shared: Unpublished intermediate tables that several output tables read.
        stamped: Whether to add the run timestamp to every output row.
    """

    name: str
    inputs: tuple[str, ...]
    tables: Mapping[str, TableDefinition]
    needs: tuple["Mart", ...] = ()
    checks: tuple[Check, ...] = ()
    audit_tables: Mapping[str, TableDefinition] = field(default_factory=dict)
    shared: tuple[TableDefinition, ...] = ()
    stamped: bool = False

    def with_audit_tables(self) -> "Mart":
        """Return a copy whose output tables include the audit tables."""
        return replace(
            self, tables={**self.tables, **self.audit_tables}, audit_tables={}
        )

    def only(self, *names: str) -> "Mart":
        """Return a copy limited to the named tables and their checks, ignoring unknown names."""
        all_tables = self.with_audit_tables().tables
        tables = {name: all_tables[name] for name in names if name in all_tables}
        checks = tuple(check for check in self.checks if check.table_name in tables)
        return replace(self, tables=tables, audit_tables={}, checks=checks)

    def publish(self, run: Run, output_dir: str | None = None) -> TableStore:
        """Write only this mart, replacing existing tables and computing dependencies as needed.

        Raises `InputError` before writing anything if an input lacks a declared column or type.
        """
        if isinstance(run.inputs, Inputs):
            run.inputs.check_columns(self.inputs)
        store = TableStore(run.spark, output_dir)
        self.direct_to(store, run, build_id=uuid.uuid4().hex)
        self.write(store, run)
        return store

    def publish_table(
        self, name: str, run: Run, output_dir: str | None = None
    ) -> DataFrame:
        """Write a single table and read it back without the run timestamp column."""
        return self.only(name).publish(run, output_dir).read(name).drop(RUN_TIME_COLUMN)

    def direct_to(self, store: TableStore, run: Run, build_id: str) -> None:
        """Register the mart's tables as run outputs in `store`, reusing this build's commits."""

        def write_table(name: str) -> DataFrame:
            commit_label = f"{name}.{build_id}"
            if store.has_commit(commit_label):
                return store.read(name).drop(RUN_TIME_COLUMN)
            df = self.tables[name](run)
            written_df = store.replace(
                name, run.stamped(df) if self.stamped else df, commit_label
            )
            return written_df.drop(RUN_TIME_COLUMN)

        for name, definition in self.tables.items():
            run.write_with(definition, partial(write_table, name))
        for definition in self.shared:
            run.share(definition)

    def write(self, store: TableStore, run: Run) -> None:
        """Write the tables and then their check results. Call `direct_to` first."""
        written_tables = dict(zip(self.tables, run.store_all(*self.tables.values())))
        if self.checks:
            report_checks(
                store.replace(
                    CHECK_RESULTS, run_checks(written_tables.__getitem__, self.checks)
                )
            )
