"""Clean the raw table and reuse its fitted statistics to clean new deliveries incrementally."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scoremill.functions.sql import aggregate, assign, select
from scoremill.operators.lookup import LookupTable
from scoremill.operators.profile import overview, get_string_columns, text_profile
from scoremill.operators.vocabulary import Vocabulary
from scoremill.plans import deliveries, features
from scoremill.plans.cleaning import Statistics, clean, clean_later
from scoremill.plans.recipes import STANDARD_CONFIG, CleaningConfig
from scoremill.session import run_concurrently
from scoremill.sources.batches import BatchTable, KeyedTable
from scoremill.sources.scratch import removing_staged, stage_as_parquet
from scoremill.sources.tables import read_records, write_report, write_table


@removing_staged()
def clean_records(
    spark: SparkSession, records_path: str, output_dir: str, report: bool = False
) -> DataFrame:
    """Clean raw records into the ``cleaned`` table and save the fitted ``statistics``.

    If ``report`` is set, also write summaries of the remaining outliers and missing values, and a
    profile of the string columns, to ``reports``.
    """
    result = clean(read_records(spark, records_path))
    result.statistics.save(f"{output_dir}/statistics")
    cleaned_df = write_table(result.cleaned, f"{output_dir}/cleaned")
    if report:
        write_report(
            result.outlier_report(), f"{output_dir}/reports/remaining_outliers"
        )
        write_report(overview(cleaned_df), f"{output_dir}/reports/missing_values")
        write_report(
            text_profile(cleaned_df, get_string_columns(cleaned_df)),
            f"{output_dir}/reports/texts",
        )
    return cleaned_df


class IncrementalCleanTable:
    """A cleaned table that appends new deliveries without reprocessing existing records.

    Rows also include ``loan_flags`` and ``occupation_flags``, encoded with the first run's
    vocabularies. Each run is one batch across the tables in the folder. The ``files`` manifest is
    written last, so an interrupted run is redone and committed lines are never ingested twice.
    """

    def __init__(
        self, spark: SparkSession, folder: str, config: CleaningConfig = STANDARD_CONFIG
    ):
        self.spark = spark
        self.folder = folder
        self.recipe = config
        self.files = BatchTable(spark, f"{folder}/files")
        self.cleaned = BatchTable(spark, f"{folder}/cleaned")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")
        self.history = KeyedTable(spark, f"{folder}/history", config.customer_keys)

    @removing_staged()
    def start(self, records: DataFrame) -> None:
        """Clean the raw table and save state for incremental runs, unless already initialized."""
        if self.files.next_batch():
            return
        result = clean(records, self.recipe)

        def fit_and_save_vocabulary(fit_fn, name: str) -> Vocabulary:
            vocabulary = fit_fn(result.cleaned)
            vocabulary.save(f"{self.folder}/{name}")
            return vocabulary

        loan_types, occupations, *_ = run_concurrently(
            self.spark,
            [
                partial(
                    fit_and_save_vocabulary, features.learn_loan_types, "loan_types"
                ),
                partial(
                    fit_and_save_vocabulary, features.learn_occupations, "occupations"
                ),
                partial(result.statistics.save, f"{self.folder}/statistics"),
                partial(self.history.write, result.history(), 0),
            ],
        )
        self.cleaned.write(
            features.with_flag_lists(result.cleaned, loan_types, occupations), 0
        )
        null_file_columns = {"file_name": "string(NULL)", "last_line": "bigint(NULL)"}
        self.files.write(
            aggregate(records, **null_file_columns, last_row="max(row_id)"), 0
        )

    @removing_staged()
    def add(self, lines: DataFrame) -> DataFrame:
        """Clean, append and return the new records in ``lines``.

        A line is new if its ``line_id`` exceeds the high-water mark for its file name. New
        ``row_id`` values continue from the table's last one, in ``line_id`` order.
        """
        batch_id = self.files.next_batch()
        statistics, loan_types, occupations, new_files, (last_row,) = run_concurrently(
            self.spark,
            [
                partial(Statistics.load, self.spark, f"{self.folder}/statistics"),
                partial(Vocabulary.load, self.spark, f"{self.folder}/loan_types"),
                partial(Vocabulary.load, self.spark, f"{self.folder}/occupations"),
                partial(self._choose_files, lines, batch_id),
                lambda: aggregate(
                    self.files.read(), last="coalesce(max(last_row), 0)"
                ).first(),
            ],
        )
        row_id_offset = f"{last_row + 1 - new_files.observed['first_line']}L"
        new_lines = new_files.attach(lines, "inner").filter(
            "line_id BETWEEN first_line AND last_line"
        )
        classified_df = stage_as_parquet(
            deliveries.classify_lines(new_lines), "classified-lines"
        )
        records = assign(
            deliveries.parse_records(classified_df), row_id=f"line_id + {row_id_offset}"
        )
        cleaned_df, history_updates = clean_later(
            records, self.recipe, statistics, self.history.read(batch_id)
        )
        encoded_df = features.with_flag_lists(cleaned_df, loan_types, occupations)
        run_concurrently(
            self.spark,
            [
                partial(self.cleaned.write, encoded_df, batch_id),
                partial(
                    self.quarantine.write,
                    deliveries.get_malformed_lines(classified_df),
                    batch_id,
                ),
                partial(self.history.write, history_updates, batch_id),
            ],
        )
        last_row = f"last_line + {row_id_offset}"
        processed_files = select(
            new_files.table, "file_name", "last_line", last_row=last_row
        )
        self.files.write(processed_files, batch_id)
        return self.cleaned.read_batch(batch_id)

    def _choose_files(self, lines: DataFrame, batch_id: int) -> LookupTable:
        """Find each file's range of new lines and persist it so a retry uses the same range."""
        high_water_marks = aggregate(
            self.files.read().groupBy("file_name"), taken="max(last_line)"
        )
        joined_df = LookupTable(high_water_marks, ["file_name"]).attach(
            lines.select("file_name", "line_id")
        )
        line_ranges = aggregate(
            joined_df.filter("taken IS NULL OR line_id > taken").groupBy("file_name"),
            first_line="min(line_id)",
            last_line="max(line_id)",
        )
        ranges_table = BatchTable(self.spark, f"{self.folder}/chosen_files")
        ranges_table.write(line_ranges, batch_id)
        first_line_expr = "coalesce(min(first_line), 0)"
        return LookupTable(
            ranges_table.read_batch(batch_id), ["file_name"], first_line=first_line_expr
        )


def clean_deliveries(
    lines: DataFrame, records: DataFrame, output_dir: str
) -> DataFrame:
    """Append new deliveries to the cleaned table; the first run initializes it from ``records``."""
    table = IncrementalCleanTable(lines.sparkSession, output_dir)
    table.start(records)
    return table.add(lines)
