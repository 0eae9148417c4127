"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, and has accurate size statistics, so
downstream joins can safely decide whether to broadcast it. Each application writes to its own new
subdirectory, and only that subdirectory is deleted when the application exits.
"""

import logging
import tempfile
import threading
import time
import uuid
import weakref
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.storage import resolve_hadoop_path

log = logging.getLogger(__name__)

_STEPS_PER_TABLE = 3

_lock = threading.Lock()
_application_folders: dict[str, str] = {}
_table_paths: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_scope: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            app_dir = (
                f"{get_checkpoint_dir(spark).rstrip('/')}/starcast-{uuid.uuid4().hex}"
            )
            fs, hadoop_path = resolve_hadoop_path(spark, app_dir)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_folders[app_id] = app_dir
    return f"{_application_folders[app_id]}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(
    rows: DataFrame,
    label: str,
    spark: SparkSession | None = None,
    compact: bool = False,
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, using ``spark`` if given.

    ``compact`` enables zstd compression, which uses less disk space but is somewhat slower to write.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, label)
    start_time = time.monotonic()
    (rows.write.option("compression", "zstd") if compact else rows.write).parquet(path)
    log.info("computed %s in %.1f s", label, time.monotonic() - start_time)
    table = spark.read.schema(rows.schema).parquet(path)
    _table_paths[table] = path
    _scope.get([]).append(table)
    return table


def release_tables(*tables: DataFrame) -> None:
    """Delete the files of tables returned by :func:`materialize`. The tables must no longer be in use."""
    for table in tables:
        fs, hadoop_path = resolve_hadoop_path(
            table.sparkSession, _table_paths.pop(table)
        )
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch tables on exit so that they do not accumulate in long-running jobs."""
    created_tables: list[DataFrame] = []
    token = _scope.set(created_tables)
    try:
        yield
    finally:
        _scope.reset(token)
        release_tables(*(table for table in created_tables if table in _table_paths))


def materialize_with_cleanup(
    build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate tables it created."""
    with scratch_scope():
        table = materialize(build_fn(), label)
        _scope.get().remove(table)
    _scope.get([]).append(table)
    return table


def repeat(
    step_fn: Callable[[DataFrame], DataFrame],
    state: DataFrame,
    n_iterations: int,
    label: str,
) -> DataFrame:
    """Apply ``step_fn`` for ``n_iterations``, periodically materializing the state to keep plans and lineage short."""
    stale_tables: list[DataFrame] = []
    for iteration in range(n_iterations + 1):
        if iteration:
            state = step_fn(state)
        if iteration == n_iterations or (
            iteration and iteration % _STEPS_PER_TABLE == 0
        ):
            state = materialize(state, label)
            release_tables(*stale_tables)
            stale_tables = [state]
    return state
