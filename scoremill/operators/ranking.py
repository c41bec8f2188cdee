"""Row numbering, top-N selection and deduplication for groups that may not fit in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from scoremill.functions.sql import aggregate, assign, quoted, select
from scoremill.operators.lookup import LookupTable
from scoremill.sources.scratch import checkpoint


def add_row_numbers(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add one-based row numbers within each group, sorted by ``order_by``. Keys must be non-null.

    Rows are range-partitioned, numbered within each partition, and offset by the group's row count
    in preceding partitions. The checkpoint keeps the partitioning stable, since Spark chooses range
    boundaries by random sampling.
    """
    repartitioned = frame.repartitionByRange(*keys, *order_by)
    checkpointed = checkpoint(assign(repartitioned, _range="spark_partition_id()"))
    partition_counts = aggregate(
        checkpointed.groupBy(*keys, "_range"), _rows="count(*)"
    )
    running_total = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = partition_counts.select(
        *keys, "_range", (running_total - col("_rows")).alias("_offset")
    )
    local_row_number = row_number().over(
        Window.partitionBy(*keys, "_range").orderBy(*order_by)
    )
    with_offsets = LookupTable(offsets, [*keys, "_range"]).attach(
        checkpointed, is_stored=True
    )
    return with_offsets.withColumn(
        output_column, col("_offset") + local_row_number
    ).drop("_range", "_offset")


def get_top_n(
    frame: DataFrame, order_by: Sequence[Column | str], n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, with a one-based rank as the first column."""
    top_rows = frame.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_column), "*"
    )


def get_top_n_per_key(
    frame: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per key. Spark applies the limit per task before the shuffle."""
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return assign(frame, _place=row_number_expr).filter(f"_place <= {n}").drop("_place")


def get_latest_per_key(
    frame: DataFrame, keys: Sequence[str], version: str
) -> DataFrame:
    """Return the row with the highest ``version`` per key, using map-side partial aggregation."""
    value_columns = ", ".join(
        quoted(column) for column in frame.columns if column not in keys
    )
    latest = aggregate(
        frame.groupBy(*keys), _row=f"max_by(struct({value_columns}), {version})"
    )
    return select(latest.selectExpr(*keys, "_row.*"), *frame.columns)
