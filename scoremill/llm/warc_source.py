"""Spark data source for directories of WARC files.

The reader packs files into partitions by size. Filters on header columns are pushed down and
evaluated before a record's payload is read. Each write task uses its own hidden temporary files,
which are renamed only on job commit, so failed or retried tasks never produce duplicate records.
"""

import io
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoremill.llm.storage import resolve_filesystem
from scoremill.llm.warc_records import HEADER_TERMINATOR, encode_record, read_records

# Maps column names to standard WARC headers.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
_OTHER_COLUMNS = {
    "content_length": "long",
    "headers": "map<string, string>",
    "http_head": "string",
    "payload": "binary",
    "file": "string",
    "damage": "string",
}
_FILTER_OPERATORS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}
_BATCH_BYTES = 4 << 20
_BYTES_PER_RECORD = 2000
_BUFFER_BYTES = 1 << 20


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    with_payloads: bool = True,
    extra_headers: Sequence[str] = (),
    report_damage: bool = False,
) -> DataFrame:
    """Read the records matching ``where`` from a WARC file, or recursively from a directory.

    The schema contains the ``HEADER_COLUMNS``, one column per entry in ``extra_headers``
    (``Page-ID`` becomes ``page_id``), ``content_length``, the remaining ``headers`` keyed by
    lowercase name, ``http_head``, ``payload``, ``file`` and ``damage``. Extra headers that collide
    with a built-in column are prefixed with ``header_``. Missing headers are null. If
    ``with_payloads`` is false, blocks are not decoded, and ``http_head`` and ``payload`` are null.
    A directory with no WARC files produces an empty DataFrame.

    A corrupt file fails the job with an error naming the file. With ``report_damage``, the records
    before the corruption are returned instead, followed by one row that is null except for ``file``
    and the error message in ``damage``. The ``where`` filter also applies to that row.
    """
    _register_data_source(spark)
    reader = spark.read.format(WarcSource.name()).options(
        payloads=with_payloads,
        extra_headers=",".join(extra_headers),
        report_damage=report_damage,
        partition_bytes=spark._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes(),
        min_partitions=spark.sparkContext.defaultParallelism,
    )
    # Spark reuses the filters last pushed down to a loaded source for all later queries on it. The
    # second filter is always true, but blocks pushdown of any filters the caller adds afterwards.
    return reader.load(path).where(where).where("spark_partition_id() >= 0")


def write_warc(
    df: DataFrame, path: str, compression: int | None = 1, file_bytes: int = 128 << 20
) -> None:
    """Append records to a directory as WARC files of about ``file_bytes`` each.

    ``compression`` is the gzip level, or ``None`` for uncompressed output. Columns from the
    ``read_warc`` schema are used if present; others are ignored. Null headers are omitted, line
    breaks in headers are percent-encoded, and null payloads are written as empty.
    """
    _register_data_source(df.sparkSession)
    supported_columns = *HEADER_COLUMNS, "headers", "http_head", "payload"
    output_columns = [name for name in supported_columns if name in df.columns]
    writer = df.select(output_columns).write.format(WarcSource.name()).mode("append")
    writer.options(compression=str(compression), file_bytes=file_bytes).save(path)


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(ds.DataSource):
    """Data source for the ``warc`` format. See ``read_warc`` and ``write_warc`` for its options."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        columns = dict.fromkeys(self._header_columns(), "string") | _OTHER_COLUMNS
        return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, self._header_columns(), to_arrow_schema(schema))

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or write to a new folder."
            )
        return WarcWriter(self.options)

    def _header_columns(self) -> dict[str, str]:
        column_to_header = {
            name: header.lower() for name, header in HEADER_COLUMNS.items()
        }
        for header in filter(
            None, self.options.get("extra_headers", "").lower().split(",")
        ):
            name = header.replace("-", "_")
            column_to_header[
                f"header_{name}" if name in HEADER_COLUMNS | _OTHER_COLUMNS else name
            ] = header
        return column_to_header


class WarcReader(ds.DataSourceReader):
    """Plans partitions of whole files and reads the matching records as Arrow batches."""

    def __init__(
        self,
        options: dict[str, str],
        column_to_header: dict[str, str],
        schema: pa.Schema,
    ):
        self.path, self.schema = options["path"], schema
        self.header_of = column_to_header | {"content_length": "content-length"}
        self.with_payloads = options.get("payloads", "true").lower() == "true"
        self.reports_damage = options.get("report_damage", "false").lower() == "true"
        self.partition_bytes = int(options.get("partition_bytes", 128 << 20))
        self.min_partitions = int(options.get("min_partitions", 1))
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self.filters = [predicate for predicate in filters if self._can_test(predicate)]
        return [predicate for predicate in filters if not self._can_test(predicate)]

    def partitions(self) -> list[ds.InputPartition]:
        filesystem, path = resolve_filesystem(self.path)
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                f
                for f in entries
                if f.is_file and f.path.endswith((".warc", ".warc.gz"))
            ]
        target_size = min(
            self.partition_bytes, sum(f.size for f in files) / self.min_partitions
        )
        file_groups, group_size = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file_groups[-1] and group_size + file.size > target_size:
                file_groups.append([])
                group_size = 0
            file_groups[-1].append(file.path)
            group_size += file.size
        return list(map(ds.InputPartition, file_groups))

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload") or b"") + _BYTES_PER_RECORD
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, path: str) -> Iterator[dict]:
        filesystem = resolve_filesystem(self.path)[0]
        mapped_headers = set(self.header_of.values())
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            try:
                for headers, block in read_records(
                    file, self._is_wanted, self.with_payloads
                ):
                    row = {name: self._value(headers, name) for name in self.header_of}
                    other_headers = [
                        field
                        for field in headers.items()
                        if field[0] not in mapped_headers
                    ]
                    http_head, payload = _split_http_block(row["content_type"], block)
                    yield row | dict(
                        headers=other_headers,
                        http_head=http_head,
                        payload=payload,
                        file=path,
                    )
            except ValueError as error:
                if not self.reports_damage:
                    raise ValueError(f"{path}: {error}") from error
                if self._is_wanted({}):
                    yield dict(file=path, damage=str(error))

    def _value(self, headers: dict[str, str], name: str) -> str | int | None:
        value = headers.get(self.header_of[name])
        return int(value) if value and name == "content_length" else value

    def _is_wanted(self, headers: dict[str, str]) -> bool:
        return all(self._holds(predicate, headers) for predicate in self.filters)

    def _can_test(self, predicate: ds.Filter) -> bool:
        if isinstance(predicate, ds.Not):
            return self._can_test(predicate.child)
        is_supported = isinstance(
            predicate, (ds.IsNull, ds.IsNotNull, *_FILTER_OPERATORS)
        )
        return is_supported and ".".join(predicate.attribute) in self.header_of

    def _holds(self, predicate: ds.Filter, headers: dict[str, str]) -> bool | None:
        """Evaluate a predicate with SQL three-valued logic: comparing with null returns ``None``."""
        if isinstance(predicate, ds.Not):
            result = self._holds(predicate.child, headers)
            return None if result is None else not result
        value = self._value(headers, predicate.attribute[0])
        if isinstance(predicate, (ds.IsNull, ds.IsNotNull)):
            return (value is None) == isinstance(predicate, ds.IsNull)
        return (
            None
            if value is None
            else _FILTER_OPERATORS[type(predicate)](value, predicate.value)
        )


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes each task's records to temporary files and renames them on commit."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.file_bytes = int(options.get("file_bytes", 128 << 20))
        level = options.get("compression", "1")
        self.level = None if level.lower() == "none" else int(level)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, directory = resolve_filesystem(self.path)
        filesystem.create_dir(directory)
        slices = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (self._encode(row) for batch in slices for row in batch.to_pylist())
        names = []
        suffix = ".warc" if self.level is None else ".warc.gz"
        for first_record in records:
            names.append(
                f"part-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}{suffix}"
            )
            with filesystem.open_output_stream(
                _get_temp_path(directory, names[-1]), None, _BUFFER_BYTES
            ) as file:
                file.write(first_record)
                while file.tell() < self.file_bytes and (record := next(records, None)):
                    file.write(record)
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, directory = resolve_filesystem(self.path)
        _for_each_written_file(
            messages,
            lambda name: filesystem.move(
                _get_temp_path(directory, name), f"{directory}/{name}"
            ),
        )

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, directory = resolve_filesystem(self.path)
        _for_each_written_file(
            messages,
            lambda name: filesystem.delete_file(_get_temp_path(directory, name)),
        )

    def _encode(self, row: dict) -> bytes:
        fields = [(header, row.get(name)) for name, header in HEADER_COLUMNS.items()]
        headers = {
            k: v for k, v in fields + (row.get("headers") or []) if v is not None
        }
        http_head = (
            row["http_head"].encode("latin-1") + HEADER_TERMINATOR
            if row.get("http_head")
            else b""
        )
        return encode_record(
            headers, http_head + (row.get("payload") or b""), self.level
        )


def _get_temp_path(directory: str, name: str) -> str:
    return f"{directory}/.{name}.open"


def _for_each_written_file(
    messages: list[_WarcCommitMessage | None], action: Callable[[str], None]
) -> None:
    for message in filter(None, messages):
        for name in message.names:
            action(name)


def _split_http_block(
    content_type: str | None, block: bytes | None
) -> tuple[str | None, bytes | None]:
    """Split an HTTP message into its head and raw body. Non-HTTP blocks are returned as payload."""
    if block is None or not (content_type or "").lower().startswith("application/http"):
        return None, block
    http_head, _, payload = block.partition(HEADER_TERMINATOR)
    return http_head.decode("latin-1"), payload
