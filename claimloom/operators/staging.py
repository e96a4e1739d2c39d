"""Stage intermediate results as Parquet tables in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from claimloom.sources.folders import ScratchFolder

_application_folders: dict[tuple[str, str], ScratchFolder] = {}
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly materialise the DataFrame to shared storage and read it back.

    This truncates lineage in a way that survives executor loss. Unlike a checkpoint, the staged
    table supports column pruning and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path, cleanup = _get_application_folder(spark).new_subfolder()
    if stack := _cleanup_stack.get():
        stack.callback(cleanup)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def released_afterwards() -> Iterator[None]:
    """On exit, delete the tables that the current thread staged within the block.

    Otherwise they remain until the application ends and accumulate in a long-running stream.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path on shared storage that is deleted when the application ends."""
    return _get_application_folder(spark).new_subfolder()[0]


def _get_application_folder(spark: SparkSession) -> ScratchFolder:
    root = _get_checkpoint_root(spark)
    cache_key = spark.sparkContext.applicationId, root
    if cache_key not in _application_folders:
        _application_folders[cache_key] = ScratchFolder(spark, root)
    return _application_folders[cache_key]


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimloom-"))
    return sc.getCheckpointDir()
