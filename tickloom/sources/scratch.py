"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import Location, OwnFolder, save

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[list[OwnFolder] | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = Location(spark, get_shared_folder(spark)).new_folder(f"tickloom-{purpose}")
    folder.make_folder()
    folder.remove_at_exit()
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit, so long-running jobs don't accumulate them."""
    scoped_folders: list[OwnFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating the lineage to avoid recomputation."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    # Dictionary encoding costs more time than it saves on files that are read only a few times.
    save(rows, folder, mode="append", **{"parquet.enable.dictionary": False})
    return spark.read.schema(rows.schema).parquet(folder)
