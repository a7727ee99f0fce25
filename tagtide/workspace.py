"""Workspace in the cluster's shared checkpoint directory, for intermediate data that must survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tagtide.storage.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_single_machine_root: str | None = None
_active_workspace: ContextVar[str | None] = ContextVar("open_space", default=None)


def set_local_root(path: str) -> None:
    """Name the working folder of the single-machine sessions that leave ``spark.checkpoint.dir`` unset."""
    global _single_machine_root
    _single_machine_root = path


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then works in its warehouse unless told otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return (
        _single_machine_root
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/tagtide-work"
    )


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory URI under the innermost active workspace, or the shared root if none is active."""
    return f"{_current(spark).uri}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read it back to truncate the lineage."""
    return _write_and_read_back(rows, new_folder(rows.sparkSession, purpose))


@contextmanager
def working_space(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a workspace that is deleted on exit, and yield a function that materializes a result in its parent."""
    parent = _current(spark)
    with parent.temporary_child(purpose) as name:
        token = _active_workspace.set(f"{parent.uri}/{name}")
        try:
            yield lambda rows: _write_and_read_back(
                rows, f"{parent.uri}/{purpose}-{uuid.uuid4().hex}"
            )
        finally:
            _active_workspace.reset(token)


@contextmanager
def temporary_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` to a table that is deleted on exit, so it must only be read inside the block."""
    root = _current(rows.sparkSession)
    with root.temporary_child(purpose) as name:
        yield _write_and_read_back(rows, f"{root.uri}/{name}/rows")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint iterative state to truncate its lineage. Cheaper than a table, but has no statistics or pruning.

    Spark deletes it once it is unreferenced, if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is enabled.
    """
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(rows.sparkSession))
    return rows.checkpoint()


def _current(spark: SparkSession) -> Folder:
    return Folder(spark, _active_workspace.get() or shared_root(spark))


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
