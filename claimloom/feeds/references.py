"""Load site-specific code lists, mappings, rules and coefficients from CSV files."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from claimloom.operators.checks import unique
from claimloom.sources.files import read_exact_csv
from claimloom.sources.folders import Folder
from claimloom.sources.inputs import InputError
from claimloom.sources.schemas import INPUT_SCHEMAS, LOOKUP_KEYS
from claimloom.sources.store import TableStore

REFERENCE_TABLES = (
    "terminology",
    "value_set",
    "dx_category_map",
    "px_category_map",
    "chronic_rule",
    "condition_hierarchy",
    "hcc_factor",
)


def load_reference_files(files_dir: str, store: TableStore) -> list[str]:
    """Overwrite the store's reference tables with those in `files_dir` and return their names.

    A table is NAME.csv, NAME.csv.gz or a folder NAME of such files, e.g. one per code list. If any
    file does not match its schema, or a lookup table has duplicate keys, nothing is overwritten.
    """
    table_paths: dict[str, list[str]] = {}
    for entry in Folder(store.spark, files_dir).names():
        if (name := entry.removesuffix(".gz").removesuffix(".csv")) in REFERENCE_TABLES:
            table_paths.setdefault(name, []).append(f"{files_dir}/{entry}")
    if not table_paths:
        raise InputError(f"{files_dir} holds none of {', '.join(REFERENCE_TABLES)}")
    with store.commit() as txn:
        for name, paths in table_paths.items():
            try:
                df = txn.replace(
                    name, read_exact_csv(store.spark, paths, INPUT_SCHEMAS[name])
                )
            except (Py4JJavaError, PySparkException) as error:
                raise InputError(
                    f"the files of {name} cannot be loaded as declared"
                ) from error
            key_cols = LOOKUP_KEYS.get(name)
            if key_cols and not unique(name, *key_cols).violations(df).isEmpty():
                raise InputError(f"{name} repeats some of its keys")
    return list(table_paths)
