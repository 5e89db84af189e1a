"""Store intermediate results on shared storage so that they survive executor loss.

Data is written to randomly named folders under the session's ``spark.checkpoint.dir`` or next to
an output. This module only deletes its own folders.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallymill.runtime.storage import resolve_hadoop_path

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when its ``scratch_scope`` or the application ends."""
    scope = _scope.get()
    folder = (
        f"{scope or get_checkpoint_folder(spark).rstrip('/')}/tallymill-{uuid4().hex}"
    )
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if scope is None:
        fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block on exit."""
    folder = create_scratch_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        _delete_folder(spark, folder)


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a hidden staging path under ``parent``. Anything not moved out is deleted on exit."""
    folder = f"{parent}/_draft-{uuid4().hex}"
    try:
        yield folder
    finally:
        _delete_folder(spark, folder)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch Parquet and return a DataFrame that reads it back.

    This truncates the lineage and exposes an aggregate's actual size before a join is planned, so
    that a small one is broadcast. The result is bound to the ``reader`` session, if given.
    """
    spark = reader or rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.mode("append").parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _folder_by_df[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing results of ``materialize``, which must not be read afterwards."""
    for df in dfs:
        _delete_folder(df.sparkSession, _folder_by_df.pop(df))


def _delete_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)
