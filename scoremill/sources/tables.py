"""Helpers for reading and writing plain tables."""

from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoremill.session import run_concurrently


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, either a Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables."""
    return spark.read.parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw records. In a table loaded from CSV files, ``line_id`` is renamed to ``row_id``."""
    records_df = spark.read.parquet(path)
    if "row_id" in records_df.columns:
        return records_df
    return records_df.withColumnRenamed("line_id", "row_id")


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back from storage."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    stored_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return stored_df.selectExpr(*frame.columns) if partition_by else stored_df


def write_tables(output_dir: str, **tables: DataFrame) -> list[DataFrame]:
    """Write tables concurrently, each under its name, and read them back from storage."""
    writes = [
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    return run_concurrently(next(iter(tables.values())).sparkSession, writes)


def write_report(frame: DataFrame, path: str) -> None:
    """Write a small, fixed-size report as a single sorted CSV file with a header."""
    frame.coalesce(1).sortWithinPartitions(frame.columns).write.csv(
        path, "overwrite", header=True
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def require_columns(frame: DataFrame, columns: Iterable[str], description: str) -> None:
    """Fail fast with a ``ValueError`` if the DataFrame is missing any of ``columns``."""
    missing_columns = [column for column in columns if column not in frame.columns]
    if missing_columns:
        raise ValueError(f"Missing from {description}: {', '.join(missing_columns)}")
