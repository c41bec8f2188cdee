"""Tests for ingest, merge and clean jobs: idempotency, out-of-order input and crash recovery."""

import pytest

from scoremill.jobs import ingest
from scoremill.jobs.clean import IncrementalCleanTable
from scoremill.queries import cleaning_sql, deliveries_sql
from scoremill.schema import RECORD_COLUMNS
from scoremill.sources import files
from scoremill.sources.batches import KeyedTable
from scoremill.sources.csv_folder import read_lines
from scoremill.sources.tables import read_table, create_small_dataframe
from scoremill.streaming.runner import LINES_SCHEMA
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_sql,
    stopping_before,
)

HEADER = ",".join(["", *RECORD_COLUMNS])


@pytest.fixture
def lines(spark, tiny_dir):
    return read_table(spark, tiny_dir, "credit_file_lines")


@pytest.fixture
def records(spark, tiny_dir):
    return read_table(spark, tiny_dir, "credit_records")


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    expected = []
    for name in ("a+b 1%.csv", "b.csv"):
        texts = [
            f"{name},{line_no}" if line_no % 9 else "" for line_no in range(1, 400)
        ]
        (tmp_path / name).write_text("\r\n".join(texts) + "\r\n")
        expected += [(name, line_no, text) for line_no, text in enumerate(texts, 1)]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    actual = (
        read_lines(session, str(tmp_path), first_line_id=10)
        .orderBy("line_id")
        .collect()
    )
    assert actual == [(line_id, *line) for line_id, line in enumerate(expected, 10)]


def test_ingest_folder_is_idempotent(spark, tiny_dir, lines, tmp_path):
    (tmp_path / "in").mkdir()
    for line in lines.orderBy("line_id").collect():
        with (tmp_path / "in" / line.file_name).open("a", encoding="utf-8") as file:
            print(line.line_text, file=file)
    (tmp_path / "in" / "z.csv").write_text(f'{HEADER}\n1,"open\n' + "," * 29)
    for _ in range(2):
        ingested_df = ingest.ingest_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    sql = f"SELECT * EXCLUDE (line_id) FROM ({deliveries_sql.INGEST_CREDIT_FILES})"
    assert_same_rows(ingested_df.drop("line_id"), run_sql(tiny_dir, sql))
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine").filter(
        "file_name = 'z.csv'"
    )
    reasons = dict(quarantined_df.select("line_no", "reason").collect())
    assert reasons == {2: "broken_quoting", 3: "too_many_fields"}


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    layouts = {
        "standard": ["", *RECORD_COLUMNS],
        "reversed": RECORD_COLUMNS[::-1],
        "odd": ["branch", *(name for name in RECORD_COLUMNS if name != "ssn"), "age"],
        "unusable": [name.replace("age", "Age") for name in RECORD_COLUMNS],
    }
    (tmp_path / "in").mkdir()
    for file, columns in layouts.items():
        cells = [
            f'"{name}, ""{columns.index(name) == i}"""'
            for i, name in enumerate(columns)
        ]
        (tmp_path / "in" / file).write_text(
            f"{','.join(columns)}\n{','.join(cells)}\n\nNA,NA\n"
        )
    ingested_df = ingest.ingest_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out").drop(
        "line_id"
    )
    full_row = {name: f'{name}, "True"' for name in RECORD_COLUMNS}
    expected = []
    for file, fields in {
        "standard": full_row,
        "reversed": full_row,
        "odd": full_row | {"ssn": None},
    }.items():
        expected += [
            row | {"file_name": file} for row in (fields, dict.fromkeys(fields))
        ]
    assert_same_rows(ingested_df, expected)
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "file_name", "reason"
    )
    assert quarantined_df.collect() == [("unusable", "missing_columns")] * 2
    files_by_name = collect_by_key(
        spark.read.parquet(f"{tmp_path}/out/files"), "file_name"
    )
    assert files_by_name["unusable"]["missing_columns"] == ["age", "credit_history_age"]

    positional_df = ingest.list_lines(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert {line.file_name for line in positional_df.collect()} == {"standard"}
    assert spark.read.parquet(f"{tmp_path}/out/other_layouts").count() == 12


def test_merge_is_order_independent_idempotent_and_atomic(
    spark, tiny_dir, lines, records, tmp_path
):
    output_dir = str(tmp_path)
    committed_rows = ingest.merge_deliveries(
        lines.filter("line_id >= 50"), records, output_dir
    ).collect()
    with stopping_before("current/_committed"):
        ingest.merge_deliveries(lines.filter("line_id < 50"), records, output_dir)
    current_table = KeyedTable(spark, f"{output_dir}/current", ["record_id"])
    assert set(current_table.read().collect()) == set(committed_rows)

    expected = run_sql(tiny_dir, deliveries_sql.MERGE_CREDIT_DELIVERIES)
    for batch_df in (lines.filter("line_id < 50"), lines):
        merged_df = ingest.merge_deliveries(batch_df, records, output_dir)
        assert_same_rows(merged_df.select(*expected[0]), expected)
    exported_df = ingest.export_merged(spark, output_dir)
    assert exported_df.columns == records.columns
    assert len(collect_by_key(exported_df, "row_id")) == len(expected)


def test_keyed_table_compaction_preserves_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=2)
    expected = {}
    for batch in range(6):
        upserts = {batch % 3: batch, batch + 10: batch}
        table.write(
            create_small_dataframe(spark, upserts.items(), "key int, value int")
        )
        expected |= upserts
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert not (tmp_path / "batch=1").exists() and (tmp_path / "snapshot=2").exists()
    KeyedTable(spark, str(tmp_path), ["key"], compact_every=2).write(table.read())
    assert (
        tmp_path / "snapshot=2"
    ).exists(), "another writer's folders are not removed"


def make_delivery_lines(spark, file_name, first_line_id, *records):
    """Build the lines of a synthetic file: a header, then one line per column-to-text mapping."""
    texts = [
        "header",
        *(
            "," + ",".join(record.get(c, "") for c in RECORD_COLUMNS)
            for record in records
        ),
    ]
    rows = [(first_line_id + i, file_name, i + 1, text) for i, text in enumerate(texts)]
    return create_small_dataframe(spark, rows, LINES_SCHEMA)


def test_incremental_clean_uses_customer_history_and_saved_statistics(
    spark, tiny_dir, records, tmp_path
):
    table = IncrementalCleanTable(spark, str(tmp_path))
    table.start(records)
    saved_stats = files.read_json(spark, f"{tmp_path}/statistics/figures.json")
    sql = f"""SELECT * FROM ({cleaning_sql.FORWARD_FILL_BY_CUSTOMER})
              WHERE monthly_balance > 0 ORDER BY row_id DESC LIMIT 1"""
    (latest,) = run_sql(tiny_dir, sql)
    existing_customer = {"customer_id": latest["customer_id"]}
    new_customer = {"customer_id": "new"}

    outlier_record = new_customer | {
        "occupation": "Astronomer Royal",
        "num_of_loan": "900",
        "age": "7",
    }
    first_file_df = make_delivery_lines(
        spark,
        "a.csv",
        0,
        existing_customer,
        outlier_record,
        new_customer | {"outstanding_debt": "12.5"},
    )
    first_batch = table.add(first_file_df).orderBy("row_id").collect()
    assert first_batch[0].monthly_balance == latest["monthly_balance"]
    assert first_batch[1].num_of_loan == saved_stats["fences"]["num_of_loan"]
    assert first_batch[1].age == saved_stats["medians"]["age"]
    assert (first_batch[1].outstanding_debt, sum(first_batch[1].occupation_flags)) == (
        0,
        0,
    )

    both_files_df = first_file_df.union(
        make_delivery_lines(spark, "b.csv", 100, new_customer, existing_customer)
    )
    with stopping_before("/files/_committed"):
        table.add(both_files_df)
    second_batch = table.add(both_files_df).orderBy("row_id").collect()
    assert second_batch[0].outstanding_debt == 12.5
    assert second_batch[1].monthly_balance == latest["monthly_balance"]
    assert table.add(both_files_df).isEmpty()
    assert len(collect_by_key(table.cleaned.read(), "row_id")) == records.count() + 5


def test_files_split_across_batches_match_single_batch(spark, lines, records, tmp_path):
    def clean_batches(name, *batches):
        table = IncrementalCleanTable(spark, f"{tmp_path}/{name}")
        table.start(records)
        return [
            row for batch_df in batches for row in collect_rows(table.add(batch_df))
        ]

    mid_file_line_id = lines.filter("line_no = 10").first().line_id
    incremental_rows = clean_batches(
        "parts", lines.filter(lines.line_id <= mid_file_line_id), lines
    )
    assert_same_rows(incremental_rows, clean_batches("whole", lines))
    prefix_first_rows = clean_batches("heads", lines.filter("line_no <= 10"), lines)
    assert len(collect_by_key(prefix_first_rows, "row_id")) == len(incremental_rows)
