"""Utilities for vectorized processing of whole texts in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoremill.functions.sql import quoted

WHITE_SPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 2 << 20
_BYTES_PER_ROW = 512

TextFunction = Callable[[pa.Array], Mapping[str, Sequence]]


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting any special characters."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to valid UTF-8 text, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def map_texts(
    documents: DataFrame,
    function: TextFunction,
    schema: str,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``function`` to batches of texts, returning one row per document.

    The output has the ``keep`` columns followed by the computed columns. A ``keep`` column is
    dropped if a computed column has the same name.
    """
    result_schema = StructType.fromDDL(schema)
    keep_columns = [name for name in keep if name.lower() not in result_schema.names]
    source = documents.select(*map(column, keep_columns), text_or_empty(text_column))
    source = source.toDF(*(f"_{i}" for i in range(len(keep_columns) + 1)))
    output_schema = StructType(source.schema.fields[:-1] + result_schema.fields)
    arrow_schema = to_arrow_schema(result_schema)
    output_names = output_schema.names

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, chunk_bytes):
            *passthrough, texts = chunk.columns
            results = pa.RecordBatch.from_pydict(function(texts), arrow_schema)
            yield pa.RecordBatch.from_arrays(
                passthrough + results.columns, output_names
            )

    return source.mapInArrow(map_batches, output_schema).toDF(
        *keep_columns, *result_schema.names
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of about ``size`` bytes. The last column must be the text."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = utf8_bytes(batch.columns[-1])
            chunk_ids = (
                offsets[:-1] + _BYTES_PER_ROW * np.arange(batch.num_rows)
            ) // size
            split_points = np.flatnonzero(np.diff(chunk_ids)) + 1
            for start, end in pairwise([0, *split_points, batch.num_rows]):
                yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets."""
    _, offset_buffer, data_buffer = texts.buffers()
    dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offset_buffer, dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def build_byte_mask(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that marks the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


def translate_bytes(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Map bytes through a table of 256 one-byte values, several times faster than ``table[data]``."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
