"""Parquet table store with atomic commits.

Every write goes to a new Parquet directory. A small commit file, written last, lists the
directories that make up each table, so a failed job leaves the previous tables intact. Nothing is
overwritten or deleted; `unused_folders` lists the directories a retention policy may remove.

    ROOT/_commits/00000007.json
    ROOT/_labels/LABEL
    ROOT/TABLE/UNIQUE_ID/[part=VALUE/]part-*.parquet

Write cost is proportional to batch size: a batch either replaces only the affected partitions, or
appends keyed change records that readers apply to the base rows (merge-on-read).

Only one application may write to a store at a time.
"""

import bisect
import json
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.operators.joins import (
    estimate_size_bytes,
    join_spread,
    join_to_stored,
    union_all,
)
from claimloom.operators.staging import released_afterwards, new_scratch_path, stage
from claimloom.sources.folders import Folder

# Once a table has this many change directories, they are compacted into one or into the base rows.
MAX_CHANGE_FOLDERS = 8

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitions:
    """Partition values of a low-cardinality string column, such as month. May include null."""

    column: str
    values: frozenset[str]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Partitions":
        """Collect the DataFrame's distinct partition values."""
        distinct_rows = df.select(column).distinct().collect()
        return cls(
            column, frozenset(value or _NULL_PARTITION for (value,) in distinct_rows)
        )

    def cover(self, path: str) -> bool:
        """Return whether the path belongs to one of these partitions."""
        return unquote(path.rpartition("/part=")[2]) in self.values


@dataclass(frozen=True)
class _Table:
    """Table metadata: schema, merge key, and base and change paths relative to the store root."""

    schema: dict
    paths: list[str]
    changes: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)


class TableStore:
    """A directory of tables. Defaults to a temporary directory deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark)
        self._commits = Folder(spark, f"{self.root}/_commits")
        self._labels = Folder(spark, f"{self.root}/_labels")
        self._known_commits = 0
        self._lock = threading.Lock()

    def table_names(self) -> list[str]:
        """Return the sorted names of the committed tables."""
        return sorted(self._tables())

    def read(self, name: str) -> DataFrame:
        """Read the table as of the latest commit."""
        tables = self._tables()
        if name not in tables:
            raise ValueError(f"{self.root} has no table called {name}")
        return self._open(tables[name])

    def has_commit(self, label: str) -> bool:
        """Return whether a commit with this label exists, so a restarted job can skip the work."""
        return self._latest().get("label") == label or self._labels.has(
            quote(label, safe="")
        )

    @contextmanager
    def commit(self, label: str = "write") -> Iterator["Draft"]:
        """Open a multi-table transaction that commits atomically if the block succeeds."""
        draft = Draft(self, self._tables())
        yield draft
        with self._lock:
            latest = self._latest()
            # Only earlier commits need a label marker. The latest label is read from its commit
            # file, so writing that single file completes a commit.
            if latest:
                self._labels.touch(quote(latest["label"], safe=""))
            changed_tables = {
                name: asdict(table) for name, table in draft.changed.items()
            }
            manifest = {
                "label": label,
                "tables": latest.get("tables", {}) | changed_tables,
            }
            self._commits.add_text(
                _commit_file_name(self._commit_count()), json.dumps(manifest)
            )

    def commit_once(self, label: str, write_fn: Callable[["Draft"], object]) -> None:
        """Run `write_fn` and commit idempotently, skipping both if the label is already committed.

        Any data staged by `write_fn` is released afterwards.
        """
        if not self.has_commit(label):
            with released_afterwards(), self.commit(label) as draft:
                write_fn(draft)

    def replace(self, name: str, df: DataFrame, label: str = "write") -> DataFrame:
        """Overwrite one table in its own commit and return the written data."""
        with self.commit(label) as draft:
            return draft.replace(name, df)

    def unused_folders(self) -> list[str]:
        """List directories from superseded or aborted writes that no current table references."""
        unused = []
        for name, table in self._tables().items():
            referenced = {path.split("/")[1] for path in table.paths + table.changes}
            folders = Folder(self.spark, f"{self.root}/{name}").names()
            unused += [
                f"{self.root}/{name}/{folder}"
                for folder in folders
                if folder not in referenced
            ]
        return unused

    def _commit_count(self) -> int:
        """Count commits by exponential search, since listing them slows as the commit log grows."""

        def is_missing(version: int) -> bool:
            return not self._commits.has(_commit_file_name(version))

        low = high = self._known_commits
        while not is_missing(high):
            low, high = high + 1, 2 * high + 1
        self._known_commits = count = bisect.bisect(
            range(high), False, low, key=is_missing
        )
        return count

    def _latest(self) -> dict:
        count = self._commit_count()
        return (
            json.loads(self._commits.read_text(_commit_file_name(count - 1)))
            if count
            else {}
        )

    def _tables(self) -> dict[str, _Table]:
        return {
            name: _Table(**table)
            for name, table in self._latest().get("tables", {}).items()
        }

    def _open(self, table: _Table) -> DataFrame:
        base_df = self._scan(table.paths, StructType.fromJson(table.schema))
        if not table.changes:
            return base_df
        return _apply_changes(base_df, self._changes(table), table.key, join_to_stored)

    def _changes(self, table: _Table) -> DataFrame:
        schema = StructType.fromJson(table.schema).add("_deleted", "boolean")
        return union_all(
            self._scan([path], schema).withColumn("_age", F.lit(age))
            for age, path in enumerate(reversed(table.changes))
        )

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{path}" for path in paths)
        )


class Draft:
    """An open transaction. Reads through it include its own uncommitted writes."""

    def __init__(self, store: TableStore, tables: dict[str, _Table]):
        self._store = store
        self._tables = tables
        self.changed: dict[str, _Table] = {}

    def read(
        self, name: str, like: DataFrame, partitions: Partitions | None = None
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of `like` if it is missing.

        For a partitioned table, `partitions` prunes the scan to the matching files.
        """
        if name not in self._tables:
            return like.limit(0)
        table = self._tables[name]
        paths = [
            path for path in table.paths if not partitions or partitions.cover(path)
        ]
        return self._store._open(replace(table, paths=paths))

    def matching(self, name: str, like: DataFrame, keys: DataFrame) -> DataFrame:
        """Semi-join the table to the materialized `keys`, without shuffling unmatched rows."""
        if name not in self._tables:
            return like.limit(0)
        table = self._tables[name]

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return join_to_stored(df, keys.distinct(), keys.columns, "semi")

        base_df = filter_by_keys(self._store._open(replace(table, changes=[])))
        if not table.changes:
            return base_df
        changes = self._store._changes(table)
        if set(keys.columns) <= set(table.key):
            return _apply_changes(
                base_df, filter_by_keys(changes), table.key, join_spread
            )
        # Updating a non-key column can change whether a row matches, so apply all changes first.
        return filter_by_keys(
            stage(_apply_changes(base_df, changes, table.key, join_spread))
        )

    def replace(
        self, name: str, df: DataFrame, partitions: Partitions | None = None
    ) -> DataFrame:
        """Overwrite the table, or only the given `partitions`, and return the written rows."""
        existing_paths = (
            self._tables[name].paths if partitions and name in self._tables else []
        )
        retained_paths = [path for path in existing_paths if not partitions.cover(path)]
        return self._add_rows(
            name, df, retained_paths, partitions and partitions.column
        )

    def append(self, name: str, df: DataFrame, by: str | None = None) -> DataFrame:
        """Append rows, optionally partitioned `by` a column. Not for tables updated with `merge`."""
        existing_paths = self._tables[name].paths if name in self._tables else []
        return self._add_rows(name, df, existing_paths, by)

    def merge(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        deleting: DataFrame | None = None,
    ) -> None:
        """Upsert rows, matching on `key_columns` with null-safe equality.

        Keys in `deleting` are deleted unless they also appear in `df`. Only change records are
        written. Compaction rewrites the base rows once the changes reach a quarter of their size.
        """
        if name not in self._tables:
            self.replace(name, df)
            return
        changes = [df.withColumn("_deleted", F.lit(False))]
        if deleting is not None:
            changes.append(deleting.select(*key_columns, F.lit(True).alias("_deleted")))
        table, store = self._tables[name], self._store
        new_paths = self._write(name, union_all(changes))
        table = replace(table, changes=table.changes + new_paths, key=list(key_columns))
        if len(table.changes) >= MAX_CHANGE_FOLDERS:
            base_df = store._open(replace(table, changes=[]))
            if 4 * estimate_size_bytes(store._changes(table)) >= estimate_size_bytes(
                base_df
            ):
                table = _Table(table.schema, self._write(name, store._open(table)))
            else:
                compacted_changes = _get_latest_changes(
                    store._changes(table), key_columns
                )
                table = replace(table, changes=self._write(name, compacted_changes))
        self._tables[name] = self.changed[name] = table

    def _add_rows(
        self, name: str, df: DataFrame, retained_paths: list[str], by: str | None
    ) -> DataFrame:
        new_paths = self._write(name, df, by)
        self._tables[name] = self.changed[name] = _Table(
            df.schema.jsonValue(), retained_paths + new_paths
        )
        return self._store._scan(new_paths, df.schema)

    def _write(self, name: str, df: DataFrame, by: str | None = None) -> list[str]:
        relative_path = f"{name}/{uuid.uuid4().hex}"
        path = f"{self._store.root}/{relative_path}"
        if not by:
            df.write.parquet(path)
            return [relative_path]
        rebalanced_df = df.withColumn("part", F.col(by)).hint("rebalance", "part")
        rebalanced_df.write.partitionBy("part").parquet(path)
        entries = Folder(self._store.spark, path).names()
        return [
            f"{relative_path}/{entry}" for entry in entries if entry.startswith("part=")
        ]


def _apply_changes(
    base_df: DataFrame,
    changes: DataFrame,
    key_columns: Sequence[str],
    join_fn: Callable,
) -> DataFrame:
    unchanged_df = join_fn(
        base_df, changes.select(*key_columns), key_columns, "anti", null_safe=True
    )
    upserts = (
        _get_latest_changes(changes, key_columns)
        .filter("NOT _deleted")
        .select(*base_df.columns)
    )
    return unchanged_df.unionByName(upserts)


def _get_latest_changes(changes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    rank = F.rank().over(Window.partitionBy(*key_columns).orderBy("_age", "_deleted"))
    return changes.withColumn("_age", rank).filter("_age = 1").drop("_age")


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"
