"""Archive web pages as WARC records, deduplicating identical payloads."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from scoremill.functions.sql import assign, literal, select
from scoremill.llm.groups import with_group_stats
from scoremill.llm.texts import column, text_or_empty
from scoremill.llm.warc_source import read_warc, write_warc
from scoremill.operators.lookup import LookupTable
from scoremill.sources.scratch import stage_as_parquet

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_CUSTOM_HEADERS = ("Page-ID", "Refers-To-Page-ID", "Payload-Length")


def archive_pages(
    pages: DataFrame,
    path: str,
    min_dedup_bytes: int = 100,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one WARC record per row, with the untruncated UTF-8 HTML as its payload.

    Identical payloads of at least ``min_dedup_bytes`` are deduplicated: the page with the smallest
    id is written as a response and the others as revisits that refer to it. Null HTML becomes an
    empty payload, and a null URL becomes ``about:blank``. Duplicate rows each get a record, and a
    page with a null id is always a response. Empty input produces a directory with no archives.
    Other columns are ignored, regardless of their names.
    """
    pages = pages.select(
        column(id_column).cast("long"),
        column(url_column),
        text_or_empty(html_column).cast("binary"),
    ).toDF("page_id", "url", "payload")
    pages = assign(pages, digest="sha2(payload, 256)", size="length(payload)")
    candidates = pages.filter(f"page_id IS NOT NULL AND size >= {min_dedup_bytes}")
    digests = stage_as_parquet(
        candidates.select("page_id", "digest").distinct(), "payload-digests"
    )
    revisits = with_group_stats(digests, ["digest"], "page_id").filter(
        "page_id != group_first"
    )
    join_keys = ["page_id", "digest"]
    originals = LookupTable(
        select(revisits, *join_keys, original="group_first"), join_keys
    )
    join_strategy = "broadcast" if originals.is_small else "merge"

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    header_values = "array(string(page_id), string(original), string(size))"
    records = select(
        pages.join(originals.table.hint(join_strategy), join_keys, "left"),
        record_type="IF(original IS NULL, 'response', 'revisit')",
        record_id=_record_id("coalesce(string(page_id), url, '')"),
        date=literal(date),
        target_uri="coalesce(url, 'about:blank')",
        payload_digest="concat('sha256:', digest)",
        refers_to=f"IF(original IS NULL, NULL, {_record_id('original')})",
        profile=f"IF(original IS NULL, NULL, {literal(REVISIT_PROFILE)})",
        content_type="'application/http; msgtype=response'",
        headers=f"map_from_arrays({literal(_CUSTOM_HEADERS)}, {header_values})",
        http_head=f"concat({literal(_HTTP_HEAD)}, size)",
        payload="IF(original IS NULL, payload, NULL)",
    )
    write_warc(records, path)


def list_pages(spark: SparkSession, path: str) -> DataFrame:
    """List each archived record's page id, payload size, SHA-256 digest, type and original page.

    Size and digest are computed from the payload for responses, and read from headers for revisits.
    """
    responses = select(
        read_warc(
            spark, path, "record_type = 'response'", extra_headers=_CUSTOM_HEADERS
        ),
        page_id="bigint(page_id)",
        payload_bytes="bigint(length(payload))",
        payload_digest="sha2(payload, 256)",
        record_type="record_type",
        refers_to="bigint(NULL)",
    )
    revisits = select(
        read_warc(spark, path, "record_type = 'revisit'", False, _CUSTOM_HEADERS),
        page_id="bigint(page_id)",
        payload_bytes="bigint(payload_length)",
        payload_digest="substring_index(payload_digest, ':', -1)",
        record_type="record_type",
        refers_to="bigint(refers_to_page_id)",
    )
    return responses.union(revisits)


def _record_id(page_key: str) -> str:
    """Build SQL for a name-based UUID of page and digest, so revisits can derive the original's."""
    hex_digest = f"md5(concat({page_key}, ' ', digest))"
    template = literal("<urn:uuid:$1-$2-3$3-8$4-$5>")
    return f"regexp_replace({hex_digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', {template})"
