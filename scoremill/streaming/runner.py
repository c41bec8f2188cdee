"""Source schemas and the micro-batch runner shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from scoremill.schema import FORM_LIST_FIELD, FORM_TEXT_FIELDS, NUMERIC_COLUMNS
from scoremill.sources.scratch import cached

LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"
TRACKED_RECORDS_SCHEMA = """row_id bigint, customer_id string, monthly_inhand_salary double,
    monthly_balance double, interest_rate int, delay_from_due_date int, num_credit_inquiries int"""
CALLS_SCHEMA = """call_id bigint, called_at timestamp_ntz, content_type string, accept_type string,
    request_body string"""
REPLIES_SCHEMA = "reply_id bigint, replied_at timestamp_ntz, reply_body string"
REQUESTS_SCHEMA = ", ".join(
    [
        "request_id bigint, submitted_at timestamp_ntz",
        *(f"{field} string" for field in FORM_TEXT_FIELDS),
        f"{FORM_LIST_FIELD} array<string>",
        *(f"{field} bigint" for field in NUMERIC_COLUMNS),
    ]
)


@dataclass(frozen=True)
class StreamConfig:
    """Source, output and trigger settings for a streaming query.

    Attributes:
        source: A Parquet file, or a directory to monitor for new Parquet files.
        output_dir: The directory for the stream's output tables and its ``checkpoint``.
        every: The trigger interval, such as '1 minute'. If unset, the query processes all
            available data and then stops.
        files_per_batch: The maximum number of files per micro-batch; the rest are deferred.
        remember_for: The minimum time a message ID stays in the deduplication state after arrival,
            such as '30 days'. If unset, IDs are retained indefinitely. Cannot be switched between
            set and unset once the stream has a checkpoint.
    """

    spark: SparkSession
    source: str
    output_dir: str
    every: str | None = None
    files_per_batch: int = 1000
    remember_for: str | None = None

    def read(self, schema: str) -> DataFrame:
        """Read the source as a streaming DataFrame with the given schema."""
        reader = self.spark.readStream.schema(schema)
        # Use a glob pattern so that the source can be either a single file or a directory.
        parent, separator, name = self.source.rstrip("/").rpartition("/")
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            f"{parent}{separator}{{{name}}}"
        )

    def read_once(self, schema: str, key: str) -> DataFrame:
        """Read the source and deduplicate on ``key`` within the state retention period.

        The watermark uses processing time rather than event time, so no row is dropped as late.
        """
        df = self.read(schema)
        if self.remember_for is None:
            return df.dropDuplicates([key])
        timestamped_df = df.withColumn("arrived_at", current_timestamp())
        timestamped_df = timestamped_df.withWatermark("arrived_at", self.remember_for)
        return timestamped_df.dropDuplicatesWithinWatermark([key]).drop("arrived_at")

    def run(
        self, rows: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``write_batch`` with each micro-batch of new or updated ``rows`` and its batch ID.

        After a restart, the last batch may be replayed with the same ID, which ``BatchTable``
        detects. The batch is still fully evaluated because Spark needs that to restore its state.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                batch_df.count()
                write_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            rows.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        writer.start(
            checkpointLocation=f"{self.output_dir}/checkpoint"
        ).awaitTermination()
