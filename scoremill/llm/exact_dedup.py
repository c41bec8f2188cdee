"""Exact deduplication that selects canonical rows by comparing full texts in Patricia tries.

1. Each input task pre-aggregates its duplicates in a trie. The best row of each local group is
   emitted as a *candidate*, with its text and count. The rows themselves are shuffled without text.
2. Candidates are partitioned by length and content hash. In each partition, a trie that spills by
   subtree selects each text's canonical row and emits one result per contributing task.
3. Rows are matched to their result by task ID and the SHA-256 of their text.

Even a text that makes up a third of the table is therefore shuffled about once per input task.
Neither partitioning nor results depend on read order, so a task retried after executor loss stays
consistent with any shuffle output already fetched from its first attempt.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    equal_null,
    first,
    isnull,
    lag,
    length,
    lower,
    spark_partition_id,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from scoremill.llm.groups import row_hash
from scoremill.llm.radix_trie import RadixTrie, SpillingTrie
from scoremill.llm.texts import WHITE_SPACE, iter_text_chunks, column, text_or_empty
from scoremill.sources.scratch import new_scratch_path

_ROWS_PER_BATCH = 1000
_ROW_FIELDS = {
    "doc_id": "int64",
    "row_hash": "int64",
    "digest": "binary",
    "task": "int32",
}
_CANDIDATE_SCHEMA = pa.schema(
    _ROW_FIELDS | {"code_points": "int64", "copies": "int64", "content": "binary"}
)
_DEDUP_RESULT_SCHEMA = pa.schema(
    _ROW_FIELDS | {"keep_id": "int64", "group_size": "int64", "keep_hash": "int64"}
)


class _Row(NamedTuple):
    doc_id: int | None
    row_hash: int
    digest: bytes
    task: int
    code_points: int
    copies: int

    def rank(self) -> tuple:
        return (
            -self.code_points,
            self.doc_id is None,
            self.doc_id,
            self.row_hash,
            self.task,
        )

    def join(self, other: "_Row") -> "_Row":
        """Return the better-ranked of two duplicate rows, with their ``copies`` summed."""
        return min(self, other, key=_Row.rank)._replace(
            copies=self.copies + other.copies
        )


@dataclass(slots=True)
class _Terminal:
    owner: _Row
    tasks: list[int]

    def join(self, other: "_Terminal") -> "_Terminal":
        self.owner = self.owner.join(other.owner)
        self.tasks += other.tasks
        return self


def find_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ignored: bytes = WHITE_SPACE,
    memory_bytes: int = 64 << 20,
) -> DataFrame:
    """Group rows whose texts are identical after removing the ASCII characters in ``ignored``.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the normalised
    text) and ``row_hash`` for each row. Exactly one row per group is kept, even if rows repeat:
    the one with the most code points, then the smallest ID, nulls last. Null, empty and blank
    texts form one group. Texts are compared in full regardless of length. Empty input produces
    empty output. ``memory_bytes`` limits each task's trie and does not affect the result. Other
    columns are ignored regardless of their names.
    """
    input_df = documents.select(
        column(id_column).cast("long"),
        row_hash(id_column, text_column),
        spark_partition_id(),
        text_or_empty(text_column),
    ).toDF("doc_id", "row_hash", "task", "text")
    pre_aggregate = partial(rows_and_claims, ignored=ignored, memory_bytes=memory_bytes)
    pre_aggregated = input_df.mapInArrow(
        pre_aggregate, from_arrow_schema(_CANDIDATE_SCHEMA)
    )

    spill_folder = new_scratch_path(documents.sparkSession, "trie-spill")
    resolve_candidates = partial(
        rows_and_verdicts, memory_bytes=memory_bytes, spill_folder=spill_folder
    )
    task_salt = when(isnull("content"), col("task"))
    partitioned = pre_aggregated.repartition(length("content"), "digest", task_salt)
    resolved = partitioned.mapInArrow(
        resolve_candidates, from_arrow_schema(_DEDUP_RESULT_SCHEMA)
    )

    # A result has a null row hash, so it sorts before the rows of its local group.
    group_window = Window.partitionBy("task", "digest").orderBy(
        asc_nulls_first("row_hash")
    )
    is_canonical = equal_null("row_hash", first("keep_hash").over(group_window))
    is_duplicate_row = equal_null("row_hash", lag("row_hash").over(group_window))
    return resolved.select(
        "doc_id",
        first("keep_id").over(group_window).alias("keep_id"),
        first("group_size").over(group_window).alias("group_size"),
        (is_canonical & ~is_duplicate_row).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "row_hash",
    ).where("row_hash IS NOT NULL")


def rows_and_claims(
    batches: Iterable[pa.RecordBatch], ignored: bytes, memory_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each row without ``content``, plus candidates with it that count each row once."""

    def iter_rows_and_candidates() -> Iterator[tuple]:
        trie = RadixTrie()
        for chunk in iter_text_chunks(batches):
            *keys, texts = chunk.columns
            columns = (*keys, pc.utf8_length(texts), texts.cast(pa.binary()))
            for doc_id, hash_value, task, code_points, text in zip(
                *(c.to_pylist() for c in columns)
            ):
                content = text.translate(None, ignored)
                node = trie.terminal(content)
                digest = (
                    node.value.digest
                    if node.value
                    else hashlib.sha256(content).digest()
                )
                row = _Row(doc_id, hash_value, digest, task, code_points, 1)
                node.value = node.value.join(row) if node.value else row
                yield *row, None
            if trie.root.weight > memory_bytes:
                # Retain duplicated texts, most frequent first, since more copies may follow.
                candidates, trie = (
                    sorted(trie.items(), key=lambda entry: -entry[1].copies),
                    RadixTrie(),
                )
                for content, candidate in candidates:
                    if candidate.copies > 1 and trie.root.weight < memory_bytes // 2:
                        trie.terminal(content).value = candidate
                    else:
                        yield *candidate, content
                del candidates
        yield from ((*candidate, content) for content, candidate in trie.items())

    return _to_record_batches(iter_rows_and_candidates(), _CANDIDATE_SCHEMA)


def rows_and_verdicts(
    batches: Iterable[pa.RecordBatch], memory_bytes: int, spill_folder: str
) -> Iterator[pa.RecordBatch]:
    """Reduce the candidates to one result per text and task, passing other rows through.

    ``keep_hash`` is set only for the canonical row's task, as other tasks may hold identical rows.
    """
    trie = SpillingTrie(_Terminal.join, memory_bytes, spill_folder)
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            rows = chunk.filter(chunk["content"].is_null()).select(list(_ROW_FIELDS))
            null_columns = [
                pa.nulls(len(rows), dtype)
                for dtype in _DEDUP_RESULT_SCHEMA.types[len(_ROW_FIELDS) :]
            ]
            yield pa.record_batch(
                rows.columns + null_columns, schema=_DEDUP_RESULT_SCHEMA
            )
            candidates = chunk.filter(chunk["content"].is_valid())
            for *fields, content in zip(*(c.to_pylist() for c in candidates.columns)):
                candidate = _Row(*fields)
                trie.add(content, _Terminal(candidate, [candidate.task]))

    def iter_results() -> Iterator[tuple]:
        for terminal in trie.drain():
            canonical = terminal.owner
            for task in set(terminal.tasks):
                keep_hash = canonical.row_hash if task == canonical.task else None
                yield None, None, canonical.digest, task, canonical.doc_id, canonical.copies, keep_hash

    yield from _to_record_batches(iter_results(), _DEDUP_RESULT_SCHEMA)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*batch))), schema=schema)
