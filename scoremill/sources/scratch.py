"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from scoremill.sources import files

_folder_lock = threading.Lock()
_staged_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("staged")


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name one, because
    its executors do not share a disk.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="scoremill-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, preserving its partitioning."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a block; partitions lost with an executor are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def stage_as_parquet(frame: DataFrame, prefix: str) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so later scans benefit from column pruning."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, prefix)
    frame.write.parquet(path)
    _staged_paths.get([]).append((spark, path))
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def removing_staged() -> Iterator[None]:
    """On exit from a block or decorated job, delete the tables ``stage_as_parquet`` wrote in it.

    Data needed afterwards must be written elsewhere first. Other threads' tables are unaffected.
    """
    token = _staged_paths.set(scoped_paths := [])
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for spark, path in scoped_paths:
            files.remove(spark, path)
