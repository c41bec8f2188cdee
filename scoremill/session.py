"""Spark session setup and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams keep state for every ID and customer, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The tables are wide, and the JVM does not JIT-compile generated methods above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The jobs run many short queries; these settings reduce per-query startup overhead.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CODEGEN_MAX_FIELDS_KEY = "spark.sql.codegen.maxFields"
_NARROW_MAX_FIELDS = 20


def start_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings; the master is left to ``spark-submit``."""
    conf = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("scoremill").config(map=conf).getOrCreate()


@contextmanager
def for_wide_tables() -> Iterator[None]:
    """Limit whole-stage codegen to operators with few columns within a block or decorated job.

    With expressions on dozens of columns, whole-stage codegen is several times slower than running
    the operators separately. An existing ``CODEGEN_MAX_FIELDS_KEY`` setting is left unchanged.
    """
    conf = SparkSession.active().conf
    if conf.get(CODEGEN_MAX_FIELDS_KEY, None) is not None:
        yield
        return
    conf.set(CODEGEN_MAX_FIELDS_KEY, _NARROW_MAX_FIELDS)
    try:
        yield
    finally:
        conf.unset(CODEGEN_MAX_FIELDS_KEY)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable], at_once: int = 4
) -> list:
    """Run independent actions concurrently and return their results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
