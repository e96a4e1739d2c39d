"""Helpers to build small inputs and to compare results."""

import io
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from itertools import zip_longest
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from claimloom.sources.folders import Folder
from claimloom.sources.schemas import INPUT_SCHEMAS


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input's schema, filling omitted columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict] = ()
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def add_input_files(input_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Append one Parquet file to each given input table to simulate a new batch."""
    for table_name, rows in tables.items():
        table_dir = input_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        pq.write_table(
            make_arrow_table(table_name, rows), table_dir / f"part-{part_index}.parquet"
        )
    return str(input_dir)


def query_inputs(input_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `input_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = Path(input_dir, f"{table_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table_name} AS FROM '{files}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding."""
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    extra = sorted((actual - expected).elements(), key=_sort_key)
    missing = sorted((expected - actual).elements(), key=_sort_key)
    for actual_row, expected_row in zip_longest(extra, missing, fillvalue=()):
        assert actual_row == tuple(map(_with_tolerance, expected_row))


def assert_matches_sql(df: DataFrame, input_dir: str, sql: str) -> None:
    columns, expected = query_inputs(input_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def crash_before_commit() -> AbstractContextManager[None]:
    """Inject and expect a failure after the job writes its files but before its next commit."""
    return _crash_at_commit(committed=False)


def crash_after_commit() -> AbstractContextManager[None]:
    """Inject and expect a failure immediately after the job's next commit."""
    return _crash_at_commit(committed=True)


@contextmanager
def _crash_at_commit(committed: bool) -> Iterator[None]:
    original_add_text = Folder.add_text

    def failing_add_text(folder: Folder, name: str, text: str) -> None:
        if committed:
            original_add_text(folder, name, text)
        raise OSError("stopped by the test")

    with mock.patch.object(Folder, "add_text", failing_add_text), pytest.raises(
        Exception, match="stopped by"
    ):
        yield


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    )


def _with_tolerance(value: object) -> object:
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
