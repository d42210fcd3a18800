"""Intermediate tables stored in the cluster's shared checkpoint folder.

Each application creates one uniquely named folder under ``spark.checkpoint.dir`` and deletes only
that folder on exit. Tables that are no longer needed can be released earlier.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from subsight.session import overridden
from subsight.sources.files import remove_owned_folder, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[str, str] = {}
_locations: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_open_scopes: ContextVar[tuple[set[str], ...]] = ContextVar("open_scopes", default=())


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, accessible to all executors until the application exits."""
    return f"{_get_application_folder(spark)}/{label}-{uuid4().hex[:12]}"


def materialize(
    df: DataFrame, label: str, reader: SparkSession | None = None, scoped: bool = True
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back with ``reader`` (default: its own session).

    The result survives executor loss, supports column pruning and predicate pushdown, and has
    accurate size statistics: a join broadcasts it only if it is under the broadcast threshold, and
    shuffles it otherwise. With ``scoped=False``, the table outlives any ``scratch_scope``.
    """
    spark = reader or df.sparkSession
    location = new_scratch_folder(spark, label)
    if scoped and (scopes := _open_scopes.get()):
        scopes[-1].add(location)
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(location)
    table = spark.read.schema(df.schema).parquet(location)
    _locations[table] = location
    return table


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``. They cannot be read afterwards."""
    for table in tables:
        remove_owned_folder(table.sparkSession, _locations.pop(table))


def replace_materialized(old_table: DataFrame, df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df``, then release ``old_table``, the scratch table it was derived from."""
    new_table = materialize(df, label)
    release(old_table)
    return new_table


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables materialized in the block, except those passed to ``keep``."""
    scoped_locations: set[str] = set()
    token = _open_scopes.set((*_open_scopes.get(), scoped_locations))
    try:
        yield
    finally:
        _open_scopes.reset(token)
        for location in scoped_locations:
            remove_owned_folder(spark, location)


def keep(table: DataFrame) -> DataFrame:
    """Exempt a table from this scope's cleanup, transferring it to the enclosing scope, if any."""
    *outer_scopes, current_scope = _open_scopes.get()
    current_scope.remove(_locations[table])
    if outer_scopes:
        outer_scopes[-1].add(_locations[table])
    return table


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_application_folder(spark: SparkSession) -> str:
    scratch_root = _get_scratch_root(spark)
    if scratch_root not in _application_folders:
        location = f"{scratch_root.rstrip('/')}/subsight-{uuid4().hex}"
        file_system, path = resolve_hadoop_path(spark, location)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _application_folders[scratch_root] = location
    return _application_folders[scratch_root]
