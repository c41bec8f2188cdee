"""Streaming jobs for monthly records."""

from pyspark.sql import DataFrame

from scoremill.functions.sql import aggregate
from scoremill.operators.fill import last_non_null
from scoremill.plans import deliveries
from scoremill.plans.repairs import select_tracked_measures
from scoremill.schema import TRACKED_MEASURES
from scoremill.sources.batches import BatchTable, KeyedTable
from scoremill.streaming.runner import (
    LINES_SCHEMA,
    TRACKED_RECORDS_SCHEMA,
    StreamConfig,
)


def ingest_lines(stream: StreamConfig) -> DataFrame:
    """Append incoming CSV lines to ``records`` or ``quarantine``; return line counts per file."""
    records_table, quarantine_table, line_counts_table = (
        BatchTable(stream.spark, f"{stream.output_dir}/{name}")
        for name in ("records", "quarantine", "accounts")
    )

    def write_batch(classified_df: DataFrame, batch_id: int) -> None:
        records_table.write(deliveries.parse_records(classified_df), batch_id)
        quarantine_table.write(deliveries.get_malformed_lines(classified_df), batch_id)
        line_counts_table.write(
            deliveries.count_lines_per_file(classified_df), batch_id
        )

    stream.run(deliveries.classify_lines(stream.read(LINES_SCHEMA)), write_batch)
    return line_counts_table.totals("file_name")


def track_customers(stream: StreamConfig) -> DataFrame:
    """Upsert each customer's last known values into the ``customers`` table, and return it.

    The state stores each value with its ``row_id``, so late records never overwrite newer values.
    """
    customers_table = KeyedTable(
        stream.spark, f"{stream.output_dir}/customers", ["customer_id"]
    )
    records_df = select_tracked_measures(stream.read(TRACKED_RECORDS_SCHEMA)).filter(
        "customer_id IS NOT NULL"
    )
    latest_df = aggregate(
        records_df.groupBy("customer_id"),
        record_count="count(*)",
        last_row_id="max(row_id)",
        **{column: last_non_null(column, "row_id") for column in TRACKED_MEASURES},
    )
    stream.run(latest_df, customers_table.write)
    return customers_table.read()
