"""Ingest CSV deliveries into a raw table and keep it up to date with upserts."""

from pyspark.sql import DataFrame, SparkSession

from scoremill.operators.lookup import LookupTable
from scoremill.plans import deliveries, headers
from scoremill.sources.batches import KeyedTable
from scoremill.sources.csv_folder import read_lines
from scoremill.sources.scratch import removing_staged, stage_as_parquet
from scoremill.sources.tables import write_table, write_tables


@removing_staged()
def ingest_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load CSV lines into the ``records`` table and write malformed lines to ``quarantine``."""
    classified_df = stage_as_parquet(
        deliveries.classify_lines(lines), "classified-lines"
    )
    records, _ = write_tables(
        output_dir,
        records=deliveries.parse_records(classified_df),
        quarantine=deliveries.get_malformed_lines(classified_df),
    )
    return records


@removing_staged()
def ingest_folder(
    spark: SparkSession, csv_dir: str, output_dir: str, id_column: str | None = None
) -> DataFrame:
    """Load a directory of CSV files into ``records``, mapping columns by each file's header.

    Malformed lines and all records from files missing a required column go to ``quarantine``. The
    ``files`` table lists each file's missing columns. Lines are numbered in file name order, or by
    ``id_column`` if given.
    """
    lines = read_lines(spark, csv_dir)
    header_lookup = LookupTable(
        headers.parse_file_headers(lines, id_column), ["file_name"]
    )
    parsed_df = stage_as_parquet(
        headers.split_by_header(lines, header_lookup), "split-lines"
    )
    records, *_ = write_tables(
        output_dir,
        records=headers.get_valid_records(parsed_df),
        quarantine=headers.get_rejected_lines(parsed_df),
        files=header_lookup.table.select("file_name", "outcome", "missing_columns"),
    )
    return records


@removing_staged()
def list_lines(
    spark: SparkSession, csv_dir: str, output_dir: str, first_line_id: int = 0
) -> DataFrame:
    """Load a directory of CSV files into the ``lines`` table used by the delivery jobs.

    Those jobs read fields by position, so files with a non-standard header go to
    ``other_layouts``. For later deliveries, set ``first_line_id`` higher than all existing ids.
    """
    lines = read_lines(spark, csv_dir, first_line_id)
    annotated_df = LookupTable(headers.parse_file_headers(lines), ["file_name"]).attach(
        lines
    )
    standard_lines, _ = write_tables(
        output_dir,
        lines=annotated_df.filter("is_standard").select(lines.columns),
        other_layouts=annotated_df.filter("NOT is_standard").select(lines.columns),
    )
    return standard_lines


@removing_staged()
def merge_deliveries(
    lines: DataFrame, records: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert delivered lines into the ``current`` table.

    The first run initializes the table from the raw ``records``. Malformed lines and lines without
    a record id go to ``quarantine``. The merge is idempotent and only visible once complete.
    """
    spark = lines.sparkSession
    target_table = _get_merged_table(spark, output_dir)
    if not target_table.next_batch():
        target_table.write(deliveries.build_initial_versions(records))
    classified_df = stage_as_parquet(
        deliveries.classify_lines(lines), "classified-lines"
    )
    rejected_df = deliveries.get_malformed_lines(classified_df).union(
        deliveries.get_lines_without_id(classified_df)
    )
    KeyedTable(spark, f"{output_dir}/quarantine", ["line_id"]).write(rejected_df)
    target_table.write(
        deliveries.get_upsert_records(
            deliveries.parse_records(classified_df), target_table.read()
        )
    )
    return target_table.read()


def export_merged(spark: SparkSession, output_dir: str) -> DataFrame:
    """Export the merged table as a plain ``records`` table for downstream jobs."""
    records = deliveries.assign_merged_row_ids(
        _get_merged_table(spark, output_dir).read()
    )
    return write_table(records, f"{output_dir}/records")


def _get_merged_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/current", ["record_id"])
