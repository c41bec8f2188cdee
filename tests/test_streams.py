"""Tests for streaming correctness across micro-batches, out-of-order input and restarts."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scoremill.jobs.score import score_calls
from scoremill.queries import deliveries_sql, streams_sql
from scoremill.sources.batches import BatchTable
from scoremill.sources.tables import read_table, table_path
from scoremill.streaming import records, service
from scoremill.streaming.runner import StreamConfig
from tests.helpers import assert_same_rows, collect_by_key, run_sql, stopping_before


@pytest.fixture
def run_roughly(spark, odd_dir, tmp_path):
    def run_with_restart(job, table_name, last_output, **stream_options):
        rows = pq.read_table(table_path(odd_dir, table_name))
        batch_indices = np.array_split(
            np.random.default_rng(8).permutation(len(rows)), 3
        )
        config = StreamConfig(
            spark,
            f"{tmp_path}/in",
            f"{tmp_path}/out",
            files_per_batch=1,
            **stream_options,
        )
        (tmp_path / "in").mkdir()
        for file_index in (0, 1):
            pq.write_table(
                rows.take(batch_indices[file_index]),
                tmp_path / f"in/{file_index}.parquet",
            )
        with stopping_before(f"{last_output}/_committed/batch/1"):
            job(config)
        pq.write_table(rows.take(batch_indices[2]), tmp_path / "in/2.parquet")
        return job(config)

    return run_with_restart


def test_ingest_lines_recovers_after_restart(spark, odd_dir, run_roughly, tmp_path):
    summary_df = run_roughly(records.ingest_lines, "credit_file_lines", "accounts")
    assert_same_rows(summary_df, run_sql(odd_dir, streams_sql.STREAM_INGEST_FILES))
    loaded_df = BatchTable(spark, f"{tmp_path}/out/records").read()
    assert_same_rows(loaded_df, run_sql(odd_dir, deliveries_sql.INGEST_CREDIT_FILES))


def test_track_customers_recovers_after_restart(odd_dir, run_roughly):
    customers_df = run_roughly(records.track_customers, "credit_records", "customers")
    assert_same_rows(
        customers_df, run_sql(odd_dir, streams_sql.STREAM_CUSTOMER_LAST_KNOWN)
    )


def test_validate_requests_recovers_after_restart(
    spark, odd_dir, run_roughly, tmp_path
):
    job = partial(
        service.validate_requests, fields=read_table(spark, odd_dir, "form_fields")
    )
    counts_df = run_roughly(job, "form_requests", "daily_counts")
    expected = run_sql(odd_dir, streams_sql.STREAM_VALIDATE_REQUESTS)
    assert_same_rows(counts_df, expected)
    for status in ("accepted", "rejected"):
        requests_by_id = collect_by_key(
            BatchTable(spark, f"{tmp_path}/out/{status}").read(), "request_id"
        )
        assert len(requests_by_id) == sum(day[f"{status}_count"] for day in expected)


@pytest.mark.parametrize("period", [None, "1 day"])
def test_watch_replies_recovers_after_restart(odd_dir, run_roughly, period):
    job = service.watch_replies
    distribution_df = run_roughly(
        job, "endpoint_replies", "daily_counts", remember_for=period
    )
    assert_same_rows(
        distribution_df, run_sql(odd_dir, streams_sql.STREAM_DAILY_REPLY_MIX)
    )


@pytest.mark.parametrize(
    "period, passed", [("1 day", [1, 2]), ("1 millisecond", [1, 2, 1])]
)
def test_deduplication_state_expires_only_after_retention_period(
    spark, tmp_path, period, passed
):
    config = StreamConfig(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", remember_for=period
    )
    emitted_rows = []
    (tmp_path / "in").mkdir()
    for file_index, key in enumerate([1, 2, 1]):
        pq.write_table(
            pa.table({"key": [key, key]}), tmp_path / f"in/{file_index}.parquet"
        )
        config.run(
            config.read_once("key long", "key"),
            lambda batch_df, _: emitted_rows.extend(batch_df.collect()),
        )
    assert [row.key for row in emitted_rows] == passed
