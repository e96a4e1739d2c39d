"""Execution context for a pipeline run, which computes each shared table only once."""

import threading
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators.joins import sample_keys
from claimloom.operators.staging import stage
from claimloom.settings import DEFAULT_SETTINGS, Settings
from claimloom.sources.inputs import Inputs, ParquetInputs

# A table is defined by a function that builds it from the run's inputs and other tables.
TableDefinition = Callable[["Run"], DataFrame]

# Timestamp column that records when an output table was computed.
RUN_TIME_COLUMN = "date_calculated"

Item = TypeVar("Item")
Result = TypeVar("Result")


class Run:
    """The inputs and settings of a run, and the tables it has materialised so far.

    `inputs` maps each input name to a DataFrame; a plain dictionary is also accepted.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: Inputs | Mapping[str, DataFrame],
        settings: Settings = DEFAULT_SETTINGS,
        started_at: datetime | None = None,
    ):
        self.spark = spark
        self.inputs = inputs
        self.settings = settings
        self.started_at = started_at or datetime.now(UTC)
        self._writers: dict[TableDefinition, Callable[[], DataFrame]] = {}
        self._stored: dict[TableDefinition, DataFrame] = {}
        self._failures: dict[TableDefinition, Exception] = {}
        self._locks: dict[TableDefinition, threading.Lock] = {}

    @classmethod
    def over(
        cls, spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> "Run":
        """Create a run from the Parquet inputs in `input_dir`."""
        return cls(spark, ParquetInputs(spark, input_dir), settings)

    def table(self, definition: TableDefinition) -> DataFrame:
        """Return a table for a single read: materialised if the run stores it, otherwise lazy."""
        return self.stored(definition) if self.keeps(definition) else definition(self)

    def stored(self, definition: TableDefinition) -> DataFrame:
        """Return a table for repeated reads, writing it to output or staging on first use."""
        with self._locks.setdefault(definition, threading.Lock()):
            if definition in self._failures:
                raise self._failures[definition]
            if definition not in self._stored:
                writer = self._writers.get(definition, lambda: stage(definition(self)))
                try:
                    self._stored[definition] = writer()
                except Exception as error:
                    self._failures[definition] = error
                    raise
            return self._stored[definition]

    def store_all(self, *definitions: TableDefinition) -> list[DataFrame]:
        """Materialise and return the tables, writing independent ones concurrently."""
        return run_concurrently(self.spark, self.stored, definitions)

    def keeps(self, definition: TableDefinition) -> bool:
        """Return whether the table is already materialised or has a registered writer."""
        return definition in self._stored or definition in self._writers

    def share(self, definition: TableDefinition) -> None:
        """Mark a table for reuse, so that it is materialised on first read."""
        self._writers.setdefault(definition, lambda: stage(definition(self)))

    def stamped(self, rows: DataFrame) -> DataFrame:
        """Add the run's start time as `RUN_TIME_COLUMN`."""
        return rows.withColumn(RUN_TIME_COLUMN, F.lit(self.started_at))

    def claim_keys(self) -> DataFrame:
        """Return the sample of claim line keys that all joins in the run use to detect hot keys."""
        return self.stored(claim_key_sample)

    def write_with(
        self, definition: TableDefinition, writer: Callable[[], DataFrame]
    ) -> None:
        """Register a table as an output. `writer` must write it and return it as read back."""
        self._writers[definition] = writer


def claim_key_sample(run: Run) -> DataFrame:
    keys = ["claim_id", "claim_line_number", "claim_type", "patient_id"]
    return sample_keys(run.inputs["medical_claim"], keys)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run the Spark actions concurrently, so that straggler tasks do not leave executors idle."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        # Wrap the action once per item: each thread needs its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
