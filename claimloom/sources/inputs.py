"""Read and validate input tables from files or a catalog using their declared schemas."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimloom.operators.checks import run_checks, unique
from claimloom.sources.schemas import INPUT_SCHEMAS, LOOKUP_KEYS


class InputError(ValueError):
    """Raised when input tables are missing or fail schema or key uniqueness validation."""


class Inputs(ABC):
    """Input tables by name. Tables are loaded lazily, so unused ones need not exist."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._opened: dict[str, DataFrame] = {}
        self._given: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._declared(name)
        return self._opened[name]

    def use(self, name: str, df: DataFrame) -> None:
        """Override an input table with a DataFrame, such as the output of a load job."""
        self._opened[name] = conform_to_schema(df, INPUT_SCHEMAS[name])
        self._given.add(name)

    def check(self, names: Iterable[str]) -> None:
        """Raise one `InputError` for missing tables or columns, type mismatches or duplicate keys."""
        names = list(names)
        self.check_columns(names)
        if errors := self._key_problems(names):
            raise InputError("; ".join(errors))

    def check_columns(self, names: Iterable[str]) -> None:
        """Run only the schema validation from `check`, without scanning any rows."""
        if errors := [error for name in names for error in self._schema_problems(name)]:
            raise InputError("; ".join(errors))

    def _key_problems(self, names: Sequence[str]) -> list[str]:
        checks = [
            unique(name, *key_columns)
            for name, key_columns in LOOKUP_KEYS.items()
            if name in names
        ]
        if not checks:
            return []
        failed_checks = (
            run_checks(self.__getitem__, checks).filter("failures > 0").collect()
        )
        return [
            f"{row.table_name} repeats {row.failures} of its keys"
            for row in failed_checks
        ]

    def _schema_problems(self, name: str) -> Iterator[str]:
        if name in self._given:
            return
        try:
            actual_types = {
                field.name.lower(): field.dataType for field in self._found(name).schema
            }
        except AnalysisException as error:
            yield f"{name} cannot be read ({error.getCondition()})"
            return
        for field in INPUT_SCHEMAS[name]:
            if field.name not in actual_types:
                yield f"{name}.{field.name} is missing"
            elif actual_types[field.name] != field.dataType:
                actual = actual_types[field.name].simpleString()
                expected = field.dataType.simpleString()
                yield f"{name}.{field.name} is {actual}, not {expected}"

    @abstractmethod
    def _found(self, name: str) -> DataFrame:
        """Read the table with its source schema."""

    @abstractmethod
    def _declared(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""


class ParquetInputs(Inputs):
    """Inputs stored under one directory, each as a file or subdirectory named NAME.parquet."""

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and newly arriving files."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A literal path must be a directory, whereas a glob can also match a single file.
        return reader.parquet(f"{self.location}/{{{name}.parquet}}")

    def _found(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/{name}.parquet")

    def _declared(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(INPUT_SCHEMAS[name])
        return reader.parquet(f"{self.location}/{name}.parquet")


class CatalogInputs(Inputs):
    """Inputs stored as tables or views in one catalog database."""

    def _found(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.location}.{name}")

    def _declared(self, name: str) -> DataFrame:
        return conform_to_schema(self._found(name), INPUT_SCHEMAS[name])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the schema's columns, filling missing columns with null."""
    existing_columns = {name.lower() for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )
