"""File operations that Spark's readers and writers lack, for any Hadoop file system."""

import json
import uuid

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List the non-hidden names directly under ``folder``; empty if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]
    return [name for name in names if not name.startswith(".")]


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only on paths written by this process."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.delete(hadoop_path, True)


def write_json(spark: SparkSession, path: str, content: object) -> None:
    """Write a small JSON file to a temporary path and rename it to ``path`` once complete."""
    file_system, hadoop_path = resolve_path(spark, path)
    _, temp_path = resolve_path(spark, f"{hadoop_path.getParent()}/.{uuid.uuid4().hex}")
    stream = file_system.create(temp_path)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()
    gateway = spark.sparkContext._gateway
    hadoop = gateway.jvm.org.apache.hadoop.fs
    options = gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    file_context.rename(temp_path, hadoop_path, options)


def read_json(spark: SparkSession, path: str) -> object:
    """Read a JSON file written by ``write_json``."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
