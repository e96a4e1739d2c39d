"""Entry points for the incremental refresh and history jobs."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.incremental import encounters, spend
from claimloom.incremental.history import apply_scd2_changes
from claimloom.marts.risk import jobs as risk
from claimloom.plans.run import TableDefinition, Run, run_concurrently
from claimloom.settings import DEFAULT_SETTINGS, Settings
from claimloom.sources.inputs import ParquetInputs
from claimloom.sources.store import Draft, TableStore

SCORE_HISTORY = "risk_score_history"
FACTOR_HISTORY = "risk_factor_history"


def refresh_spend(
    spark: SparkSession, input_dir: str, output_dir: str, batch_id: int
) -> DataFrame:
    """Apply the batch in `input_dir` to the patient-month spend table and return that table."""
    inputs = ParquetInputs(spark, input_dir)
    store = TableStore(spark, output_dir)
    spend.apply_spend_batch(
        store,
        batch_id,
        inputs["medical_claim"],
        inputs["pharmacy_claim"],
        inputs["terminology"],
    )
    return spend.read_current_spend(store)


def refresh_encounters(
    spark: SparkSession, input_dir: str, output_dir: str, batch_id: int
) -> DataFrame:
    """Apply the batch in `input_dir` to the stored encounters and return their change log."""
    inputs = ParquetInputs(spark, input_dir)
    store = TableStore(spark, output_dir)
    encounters.apply_encounter_batch(
        store, batch_id, inputs["medical_claim"], inputs["terminology"]
    )
    return encounters.read_change_log(store)


def get_scoring_dates(settings: Settings) -> tuple[date, date, date]:
    """Return the dates of the payment year's initial, mid-year and final scoring runs."""
    year = settings.payment_year
    return date(year - 1, 9, 30), date(year, 1, 31), date(year, 12, 31)


def risk_score_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Compute patient risk scores as of each run date and store them as SCD Type 2 history."""

    def write_snapshot(draft: Draft, scores: DataFrame, run_date: date) -> None:
        keys = ["patient_id", "model_version", "payment_year"]
        apply_scd2_changes(draft, SCORE_HISTORY, scores, keys, run_date)

    run = Run.over(spark, input_dir, settings)
    store = TableStore(spark, output_dir)
    return _backfill_history(
        run, store, SCORE_HISTORY, risk.scores, write_snapshot, run_dates
    )


def risk_factor_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Record the risk factors of each scoring run in an append-only audit table."""

    def write_snapshot(draft: Draft, factors: DataFrame, run_date: date) -> None:
        draft.append(
            FACTOR_HISTORY, factors.withColumn("date_calculated", F.lit(run_date))
        )

    run = Run.over(spark, input_dir, settings)
    store = TableStore(spark, output_dir)
    return _backfill_history(
        run, store, FACTOR_HISTORY, risk.patient_factors, write_snapshot, run_dates
    )


def _backfill_history(
    run: Run,
    store: TableStore,
    table_name: str,
    table_def: TableDefinition,
    write_snapshot: Callable[[Draft, DataFrame, date], None],
    run_dates: Sequence[date] | None,
) -> DataFrame:
    """Compute snapshots for the dates missing from the history and commit them in date order."""
    run_dates = sorted(run_dates or get_scoring_dates(run.settings))
    model = f"{run.settings.model_version}.{run.settings.payment_year}"
    commit_labels = {as_of: f"{table_name}.{model}.{as_of}" for as_of in run_dates}
    pending_dates = [
        as_of for as_of, label in commit_labels.items() if not store.has_commit(label)
    ]
    snapshots = run_concurrently(
        run.spark,
        lambda as_of: _get_run_as_of(run, as_of).stored(table_def),
        pending_dates,
    )
    snapshots_by_date = dict(zip(pending_dates, snapshots))

    def apply_snapshot(as_of: date, draft: Draft) -> None:
        write_snapshot(draft, snapshots_by_date[as_of], as_of)

    for as_of in run_dates:
        store.commit_once(commit_labels[as_of], partial(apply_snapshot, as_of))
    return store.read(table_name)


def _get_run_as_of(run: Run, as_of: date) -> Run:
    """Return a point-in-time run limited to coverage started and diagnoses paid by `as_of`."""
    inputs = {name: run.inputs[name] for name in risk.MART.inputs}
    has_started = F.coalesce(F.col("enrollment_start_date") <= as_of, F.lit(True))
    inputs["eligibility"] = inputs["eligibility"].filter(has_started)
    is_paid = F.col("known_on") <= F.unix_date(F.lit(as_of))
    as_of_run = Run(run.spark, inputs, run.settings)
    as_of_run.write_with(
        risk.risk_diagnoses, lambda: run.stored(_get_first_known_dates).filter(is_paid)
    )
    return as_of_run


def _get_first_known_dates(run: Run) -> DataFrame:
    """Return the earliest known date per patient and condition.

    The result is shared across run dates so that the claims are read only once.
    """
    diagnoses = risk.risk_diagnoses(run).groupBy("patient_id", "condition_code")
    return diagnoses.agg(F.min("known_on").alias("known_on"))
