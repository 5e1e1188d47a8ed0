"""Intermediate results, kept in the folder that the cluster names in ``spark.checkpoint.dir``.

Every executor can reach that folder, so what is staged there outlives the loss of any of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from millrace.sources import filesystem

_cleanups: ContextVar[ExitStack | None] = ContextVar("scratch_cleanups", default=None)
_warehouse_roots: dict[str, str] = {}


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch directories and databases that this thread created inside the block.

    Results may be read lazily from those directories, so consume them inside the block. No cleanup
    is registered outside a scope.
    """
    with ExitStack() as cleanups:
        cleanups.callback(_cleanups.reset, _cleanups.set(cleanups))
        yield


def register_cleanup(cleanup: Callable[[], object]) -> None:
    """Register ``cleanup`` to run when the innermost ``scratch_scope`` exits. No-op outside a scope."""
    if (cleanups := _cleanups.get()) is not None:
        cleanups.callback(cleanup)


def scratch_root(spark: SparkSession) -> str:
    """Return the session's shared scratch directory.

    Only a local session may leave the checkpoint directory unset. It then falls back to a temporary
    directory in its warehouse, which is removed on process exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse not in _warehouse_roots:
        _warehouse_roots[warehouse] = filesystem.create_temporary_directory(
            spark, warehouse, "scratch"
        )
    return _warehouse_roots[warehouse]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the scratch directory and register it for cleanup."""
    path = filesystem.temporary_path(
        f"{scratch_root(spark).rstrip('/')}/millrace", label
    )
    register_cleanup(lambda: filesystem.remove_temporary(spark, path))
    return path


def _write_and_reread(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once, write it to the scratch directory and read it back.

    This truncates the lineage and gives the planner accurate size statistics.
    """
    return _write_and_reread(df, scratch_path(df.sparkSession, label), compression)


def materialize_with_cleanup(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and remove any intermediate scratch data it created."""
    path = scratch_path(spark, label)
    with scratch_scope():
        return _write_and_reread(build(), path)


class RollingCheckpoint:
    """Checkpoints the state of an iterative computation, keeping only the latest checkpoint on disk."""

    def __init__(self, label: str):
        self._label = label
        self._path: str | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        """Checkpoint ``state``; the DataFrame returned by the previous call becomes unreadable."""
        path = scratch_path(state.sparkSession, self._label)
        checkpointed_df = _write_and_reread(state, path)
        if self._path:
            filesystem.remove_temporary(state.sparkSession, self._path)
        self._path = path
        return checkpointed_df
