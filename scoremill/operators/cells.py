"""Helpers for processing many columns uniformly by unpivoting them to long format.

One narrow aggregation grouped by column replaces hundreds of aggregate expressions, which would
exceed Spark's whole-stage code generation limits.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoremill.functions.sql import aggregate, literal, select

_CELLS_PER_BATCH = 4 << 20


def unpivot_columns(
    frame: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot same-typed columns into ``id_columns``, a zero-based ``column_no`` and ``value``."""
    return frame.selectExpr(
        *id_columns, f"posexplode(array({', '.join(columns)})) AS (column_no, value)"
    )


def unpivot_with_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot double columns into non-null values, with partial occurrence counts in ``copies``.

    Tasks pre-aggregate a few million values at a time, so low-cardinality columns yield few rows.
    """

    def count_values(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for column_no, column in enumerate(pa.Table.from_batches(batches).columns):
            values, counts = np.unique(
                column.drop_null().to_numpy(), return_counts=True
            )
            column_indices = np.full(len(values), column_no, np.int32)
            yield pa.record_batch(
                {"column_no": column_indices, "value": values, "copies": counts}
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) * batch.num_columns >= _CELLS_PER_BATCH:
                yield from count_values(buffer)
                buffer = []
        if buffer:
            yield from count_values(buffer)

    doubles_df = select(
        frame,
        **{
            f"value_{index}": f"double({column})"
            for index, column in enumerate(columns)
        },
    )
    return doubles_df.mapInArrow(
        aggregate_partition, "column_no int, value double, copies long"
    )


def lookup_by_column(values: Iterable[object], data_type: str = "double") -> str:
    """Return a SQL expression that indexes ``values``, given in column order, by ``column_no``."""
    return f"CAST({literal(list(values))} AS array<{data_type}>)[column_no]"


def aggregate_per_column(
    rows: DataFrame, names: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Aggregate rows by ``column_no``, adding ``column_name``.

    Each column is padded with one null row, which aggregates over values ignore. This guarantees a
    result for every column even if the input is empty.
    """
    padding_df = rows.sparkSession.range(0, len(names), 1, 1).selectExpr(
        "int(id) AS column_no"
    )
    grouped = rows.unionByName(padding_df, allowMissingColumns=True).groupBy(
        "column_no"
    )
    aggregate_columns = {name: name for name in aggregates}
    return select(
        aggregate(grouped, **aggregates),
        "column_no",
        column_name=lookup_by_column(names, "string"),
        **aggregate_columns,
    )
