"""Bin-pack tokenised documents into fixed-length training sequences, aiming to use the fewest.

Spark builds a histogram of piece lengths, whose size is bounded by the capacity. The histogram is
solved as a single bin-packing problem, and Spark ranks the pieces of each length to assign their
positions. The result matches packing all pieces on one machine, regardless of input size.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when

from scoremill.functions.sql import aggregate, assign, quoted, select
from scoremill.llm.bin_patterns import Pattern, pack_histogram
from scoremill.llm.groups import hash_to_uniform, with_running_total
from scoremill.llm.texts import column, map_texts
from scoremill.llm.tokenizer import Tokenizer
from scoremill.sources.scratch import stage_as_parquet
from scoremill.sources.tables import create_small_dataframe

_TOKEN_ID_BYTES = 4
_RUN_SCHEMA = (
    "length long, first long, end long, first_sequence long, each long, run_offset long"
)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int,
    eos_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each row, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, a zero-based ``piece``, ``start``, ``length``, and ``ids`` as little-endian
    32-bit integers. A null or empty text yields only the EOS token. Every piece of a text except
    the last has ``capacity`` tokens. Duplicate rows and rows with null ids each produce their own
    pieces. Other columns are ignored, regardless of their names.
    """

    def encode(texts: pa.Array) -> dict:
        ids, bounds = tokenizer.encode(texts)
        ids_with_eos = np.insert(ids.astype("<u4"), bounds[1:], eos_id)
        offsets = ((bounds + np.arange(len(bounds))) * _TOKEN_ID_BYTES).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids_with_eos)]
        return {"ids": pa.Array.from_buffers(pa.binary(), len(texts), buffers)}

    rows = documents.select(column(id_column), column(text_column)).toDF(
        "doc_id", "text"
    )
    encoded = map_texts(rows, encode, "ids binary", chunk_bytes=8 << 20)
    starts = f"sequence(0L, length(ids) DIV {_TOKEN_ID_BYTES} - 1, {capacity}L)"
    return select(
        encoded.selectExpr("*", f"posexplode({starts}) AS (piece, start)"),
        *("doc_id", "piece", "start"),
        length=f"least(length(ids) DIV {_TOKEN_ID_BYTES} - start, {capacity})",
        ids=f"substring(ids, int(start * {_TOKEN_ID_BYTES} + 1), {capacity * _TOKEN_ID_BYTES})",
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, without gaps.

    Pieces must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns
    are passed through, but existing ``sequence_id`` and ``offset`` columns are replaced. Pieces of
    equal length are ordered by hash, so results are deterministic. Duplicate pieces are placed
    separately, and empty input gives empty output.
    """
    pieces = stage_as_parquet(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}."
        )
    runs = create_small_dataframe(
        pieces.sparkSession,
        _iter_pattern_runs(pack_histogram(counts, capacity)),
        _RUN_SCHEMA,
    )

    row_struct = f"struct({', '.join(map(quoted, pieces.columns))})"
    rows = select(
        pieces,
        "doc_id",
        "piece",
        "length",
        draw=hash_to_uniform("doc_id", "piece"),
        row=row_struct,
    )
    rows = assign(rows, content="xxhash64(row)")
    rows = with_running_total(rows, "length", "1L", ["doc_id", "piece", "content"])
    # Safe to broadcast: capacity bounds the size, with a few patterns per length and a few runs each.
    assigned = rows.join(broadcast(runs), "length").filter(
        "before >= first AND before < end"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (before - first) DIV each AS sequence_id",
        "run_offset + (before - first) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``ids``, ``doc_ids`` and ``offsets``."""
    parts = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return select(
        aggregate(packed.groupBy("sequence_id"), parts=parts),
        "sequence_id",
        ids="aggregate(parts, binary(''), (ids, part) -> concat(ids, part.ids))",
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    )


def _iter_pattern_runs(patterns: list[Pattern]) -> Iterator[tuple]:
    """Yield one row per pattern run, with the rank range of the same-length pieces that fill it."""
    assigned, first_sequence = Counter(), 0
    for runs, num_bins in patterns:
        offset = 0
        for length, per_bin in runs:
            yield length, assigned[length], assigned[
                length
            ] + per_bin * num_bins, first_sequence, per_bin, offset
            assigned[length] += per_bin * num_bins
            offset += per_bin * length
        first_sequence += num_bins
