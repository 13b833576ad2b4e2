"""Scratch storage for intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from voucherbook.sources.files import Folder

_app_folders: dict[str, str] = {}
_lock = Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_local_default: str | None = None


def set_local_default(path: str) -> None:
    """Name the folder for sessions on a single machine that have no ``spark.checkpoint.dir``.

    Without this call they use their SQL warehouse folder.
    """
    global _local_default
    _local_default = path


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_default or spark.conf.get("spark.sql.warehouse.dir")


def _get_app_folder(spark: SparkSession) -> str:
    with _lock:
        shared_dir = _get_shared_folder(spark)
        if shared_dir not in _app_folders:
            _app_folders[shared_dir] = Folder(spark, shared_dir).create_temporary(
                "voucherbook"
            )
        return _app_folders[shared_dir]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. It lasts until its scope, or this application, ends."""
    return f"{_scope_folder.get() or _get_app_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in the ``with`` block when it exits.

    Long-running applications need this. Results must be written or collected inside the block.
    """
    with Folder(spark, _get_app_folder(spark)).temporary("scope") as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to shared storage once and return a scan of the result.

    This truncates the lineage and survives executor loss. It also gives the planner the table's actual
    size, so that a join broadcasts it only if it is small and can split skewed keys otherwise. The
    scan belongs to ``spark``, which defaults to the session of ``df``.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
