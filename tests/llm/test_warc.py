"""Tests for writing and reading WARC files. All pages and file corruption are synthetic."""

import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from scoremill.llm.page_archive import archive_pages, list_pages
from scoremill.llm.warc_records import encode_record, read_records
from scoremill.llm.warc_source import WarcSource, read_warc, write_warc
from scoremill.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_null_safe,
    collect_sorted_tuples,
    with_conflicting_columns,
)

WARC_LIKE_TEXT = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n" * 3
)
PAGES = [
    *((n, f"http://example.com/{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (22, None, WARC_LIKE_TEXT),
    (21, "http://example.com/\r\nWARC-Type: revisit", WARC_LIKE_TEXT),
    *[(23, "http://example.org/ü", WARC_LIKE_TEXT)] * 2,
    (None, "http://example.org/", WARC_LIKE_TEXT),
    *((n, "http://example.org/", "é" * 49 + "x") for n in (30, 31)),
    *((n, "http://example.org/", "é" * 50) for n in (40, 41)),
]
DUPLICATE_TO_ORIGINAL = {22: 21, 23: 21, 41: 40}


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    archive_pages(pages(spark, PAGES), str(archive_dir))
    return archive_dir


def test_deduplicates_identical_payloads(spark, archive):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = DUPLICATE_TO_ORIGINAL.get(page_id)
        record_type = "revisit" if original_id else "response"
        digest = hashlib.sha256(payload).hexdigest()
        expected.append((page_id, len(payload), digest, record_type, original_id))
    assert collect_sorted_tuples(
        list_pages(spark, str(archive)), "*"
    ) == sort_null_safe(expected)


def test_revisits_reference_original_response_record(spark, archive):
    records = read_warc(spark, str(archive)).collect()
    responses = {r.record_id: r for r in records if r.record_type == "response"}
    revisits = [r for r in records if r.record_type == "revisit"]
    assert len(revisits) == 4
    for revisit in revisits:
        assert revisit.payload == b""
        assert responses[revisit.refers_to].payload_digest == revisit.payload_digest
    assert all(
        gzip.decompress(f.read_bytes()).startswith(b"WARC/1.1")
        for f in archive.iterdir()
    )


@pytest.mark.parametrize(
    "condition",
    [
        "record_type = 'revisit'",
        "target_uri LIKE 'http://example.org%' AND content_length > 150",
        "refers_to != 'x'",
        "page_id NOT IN ('1', '2') AND refers_to IS NULL",
        "target_uri LIKE '%com%' AND length(payload) < 9",
    ],
)
def test_filter_pushdown_matches_spark_filtering(spark, archive, condition):
    pushdown_df = read_warc(spark, str(archive), condition, extra_headers=["Page-ID"])
    unfiltered_df = read_warc(spark, str(archive), extra_headers=["Page-ID"])
    expected_df = spark.createDataFrame(unfiltered_df.toArrow()).filter(condition)
    assert (
        collect_sorted_tuples(pushdown_df, "record_id", "payload")
        == collect_sorted_tuples(expected_df, "record_id", "payload")
        != []
    )
    assert (
        "PushedFilters: []"
        not in pushdown_df._jdf.queryExecution().executedPlan().toString()
    )


def test_dataframe_can_be_reused_with_different_filters(spark, archive):
    records_df = read_warc(spark, str(archive))
    revisits_df = records_df.filter(col("record_type") == "revisit")
    responses_df = records_df.filter(col("record_type") == "response")
    assert revisits_df.count() == 4
    assert records_df.count() == revisits_df.union(responses_df).count() == len(PAGES)


def test_filtered_out_payloads_are_not_decompressed():
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "a"}, random.Random(0).randbytes(9000), 1)
    )
    corrupt_record[3000:3100] = bytes(100)
    content = bytes(corrupt_record) + encode_record({"WARC-Type": "b"}, b"kept", 1)
    matching_records = read_records(
        io.BytesIO(content), lambda headers: headers["warc-type"] == "b"
    )
    assert [block for _, block in matching_records] == [b"kept"]
    with pytest.raises(ValueError, match="Damaged"):
        list(read_records(io.BytesIO(content), bool))


@pytest.mark.parametrize("layout", ["plain", "member per record", "one member"])
def test_reads_third_party_file_layouts(layout):
    blocks = [random.Random(n).randbytes(n * 40_000) for n in range(5)]
    records = [
        encode_record({"N": str(n)}, block, None) for n, block in enumerate(blocks)
    ]
    content = b"".join(
        map(gzip.compress, records) if layout == "member per record" else records
    )
    content = gzip.compress(content) if layout == "one member" else content
    even_records = read_records(
        io.BytesIO(content), lambda headers: int(headers["n"]) % 2 == 0
    )
    assert [block for _, block in even_records] == blocks[::2]
    with pytest.raises(ValueError, match="ends within"):
        list(read_records(io.BytesIO(content[:-500]), bool, with_blocks=False))


def test_files_roll_over_and_are_packed_into_partitions(spark, tmp_path):
    records_df = spark.range(0, 40, 1, 2).selectExpr(
        "string(id) record_id", "binary('x') payload"
    )
    write_warc(records_df, str(tmp_path), compression=None, file_bytes=100)
    (tmp_path / ".part-of-a-lost-task.warc.open").write_bytes(b"WARC/1.1\r\n")
    reader = WarcSource({"path": str(tmp_path), "partition_bytes": "500"}).reader(
        records_df.schema
    )
    assert [len(partition.value) for partition in reader.partitions()] == [4] * 5
    assert collect_sorted_tuples(
        read_warc(spark, str(tmp_path)), "record_id", "payload"
    ) == collect_sorted_tuples(records_df, "*")


def test_corrupt_files_fail_the_job_or_are_reported(spark, tmp_path):
    blocks = [random.Random(n).randbytes(3000) for n in range(3)]
    content = b"".join(
        encode_record({"WARC-Type": "resource"}, block, 1) for block in blocks
    )
    (tmp_path / "whole.warc.gz").write_bytes(content)
    (tmp_path / "cut.warc.gz").write_bytes(content[:-500])
    with pytest.raises(PythonException, match="cut.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()

    def read_permissive(condition: str, *columns: str) -> list[tuple]:
        return collect_sorted_tuples(
            read_warc(spark, str(tmp_path), condition, report_damage=True), *columns
        )

    assert read_permissive("content_length > 0", "payload") == sort_null_safe(
        (b,) for b in blocks + blocks[:2]
    )
    error_rows = read_permissive("record_type IS NULL", "file", "damage")
    assert error_rows == [(f"{tmp_path}/cut.warc.gz", "The file ends within a record.")]


def test_extra_headers_do_not_overwrite_standard_columns(spark, tmp_path):
    headers = {
        "WARC-Date": "2026-03-02T00:00:00Z",
        "Date": "Monday",
        "Payload": "small",
    }
    (tmp_path / "one.warc").write_bytes(encode_record(headers, b"x", None))
    records_df = read_warc(spark, str(tmp_path), extra_headers=["Date", "Payload"])
    actual = collect_sorted_tuples(
        records_df, "date", "header_date", "header_payload", "payload"
    )
    assert actual == [(*headers.values(), b"x")]


def test_handles_many_revisits_without_broadcast(spark, no_broadcast, tmp_path):
    rows = [(n, None, f"{n % 3 and n:0100}") for n in range(900)]
    archive_pages(pages(spark, rows), str(tmp_path))
    expected = sort_null_safe((n, None if n % 3 or not n else 0) for n in range(900))
    assert (
        collect_sorted_tuples(list_pages(spark, str(tmp_path)), "page_id", "refers_to")
        == expected
    )


def test_empty_input(spark, tmp_path):
    archive_pages(pages(spark, []), str(tmp_path / "new"))
    assert list_pages(spark, str(tmp_path / "new")).isEmpty()
