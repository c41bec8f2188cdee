"""Add group statistics to every row without shuffling an entire group to a single task.

Each group is salted into as many buckets as there are shuffle partitions. Partial aggregates are
computed per bucket, combined per group, and joined back to the rows on the salted key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lit, pmod, struct, xxhash64

from scoremill.llm.texts import column, text_or_empty


def salt(df: DataFrame, hash_column: str) -> Column:
    """Return each row's salt bucket, computed by hashing ``hash_column``."""
    return pmod(xxhash64(hash_column), lit(_get_salt_bucket_count(df)))


def hash_to_uniform(*keys: str) -> str:
    """Return SQL that hashes ``keys`` to a deterministic pseudorandom number in [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({', '.join(keys)}), 11) / {1 << 53}D)"


def with_group_stats(
    df: DataFrame, keys: Sequence[str], member_column: str
) -> DataFrame:
    """Add ``group_size`` and ``group_first`` (minimum ``member_column``). Keys must not be null."""
    salted = df.withColumn("cell", salt(df, member_column))
    group_window = Window.partitionBy(*keys)
    bucket_stats = salted.groupBy(*keys, "cell").agg(
        count("*").alias("n"), F.min(member_column).alias("first")
    )
    group_stats = bucket_stats.select(
        *keys,
        "cell",
        F.sum("n").over(group_window).alias("group_size"),
        F.min("first").over(group_window).alias("group_first"),
    )
    return salted.join(group_stats.hint("merge"), [*keys, "cell"]).drop("cell")


def with_running_total(
    df: DataFrame,
    key: str,
    amount: str,
    tiebreakers: Sequence[str],
    lookup_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over preceding rows with the same non-null key.

    Rows are ordered by ``draw``, whose fractional part must be uniformly distributed, then by
    ``tiebreakers``. If given, ``lookup_df`` (one row per key) is inner-joined on ``key``.
    """
    bucketed = df.withColumn("cell", floor(col("draw") * _get_salt_bucket_count(df)))

    def sum_preceding(
        value: Column, partition_by: list[str], order_by: list[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    bucket_totals = bucketed.groupBy(key, "cell").agg(
        F.sum(expr(amount)).alias("total")
    )
    bucket_totals = bucket_totals.select(
        key, "cell", sum_preceding(col("total"), [key], ["cell"]).alias("before")
    )
    if lookup_df is not None:
        bucket_totals = bucket_totals.join(lookup_df, key)
    bucketed = bucketed.withColumn(
        "within", sum_preceding(expr(amount), [key, "cell"], ["draw", *tiebreakers])
    )
    joined = bucketed.join(bucket_totals.hint("merge"), [key, "cell"])
    return joined.withColumn("before", expr("before + within")).drop("cell", "within")


def row_hash(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Hash the ID and text to distinguish documents with the same ID but different texts."""
    return xxhash64(column(id_column).cast("long"), text_or_empty(text_column))


def join_selected_documents(
    documents: DataFrame,
    selections: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Join each selection to its source row (struct ``document``) on ``doc_id`` and ``row_hash``.

    Documents are deduplicated by ID and text before the join.
    """
    join_key = struct("doc_id", "row_hash").alias("row_key")
    keyed_documents = documents.select(
        column(id_column).cast("long").alias("doc_id"),
        row_hash(id_column, text_column).alias("row_hash"),
        struct("*").alias("document"),
    ).select(join_key, "document")
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    deduplicated = (
        keyed_documents.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .drop("repeat")
    )
    return deduplicated.join(
        selections.select(join_key, "*").hint("merge"), "row_key"
    ).drop("row_key")


def _get_salt_bucket_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
