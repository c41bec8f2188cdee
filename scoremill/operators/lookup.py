"""Skew-tolerant joins of per-key aggregates back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, desc, expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from scoremill.functions.sql import alias_expressions, is_in, quoted, select
from scoremill.sources.scratch import checkpoint, stage_as_parquet

BROADCAST_BYTES = 32 << 20
MAX_HOT_KEYS = 10_000
_BYTES_PER_FIELD = 32


class LookupTable:
    """A checkpointed table with one or two rows per key, whose size is estimated as it is computed.

    Additional aggregates can be observed in the same pass; their results are in ``observed``.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **aggregates: str):
        observation = Observation()
        row_bytes = _estimate_row_bytes(table)
        size_aggs = {
            "bytes": f"coalesce(sum({row_bytes}), 0)",
            "largest_row": f"coalesce(max({row_bytes}), 1)",
        }
        self.keys = list(keys)
        self.table = checkpoint(
            table.observe(
                observation, *map(expr, alias_expressions(aggregates | size_aggs))
            )
        )
        self.observed = observation.get

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.observed["bytes"] <= BROADCAST_BYTES

    def attach(
        self, rows: DataFrame, how: str = "left", is_stored: bool = False
    ) -> DataFrame:
        """Join the lookup table to ``rows`` on its keys.

        A small table is broadcast. For a large one, only the most frequent keys are broadcast, as
        many as fit up to ``MAX_HOT_KEYS``. The remaining rows have no hot keys and use a sort-merge
        join. This takes three passes, so ``rows`` is staged first unless ``is_stored`` indicates
        that it is already materialized.
        """
        if self.is_small:
            return rows.join(broadcast(self.table), self.keys, how)
        rows = rows if is_stored else stage_as_parquet(rows, "lookup-rows")
        key_hash = f"xxhash64({', '.join(self.keys)})"
        hot_key_limit = min(
            max(BROADCAST_BYTES // self.observed["largest_row"], 1), MAX_HOT_KEYS
        )
        key_counts_df = select(rows, key_hash=key_hash).groupBy("key_hash").count()
        hot_keys = key_counts_df.orderBy(desc("count")).take(hot_key_limit)
        is_hot = is_in(key_hash, [row.key_hash for row in hot_keys])
        hot_df = rows.filter(is_hot).join(
            broadcast(self.table.filter(is_hot)), self.keys, how
        )
        remaining_df = rows.filter(f"NOT {is_hot}").join(
            self.table.hint("merge"), self.keys, how
        )
        return hot_df.union(remaining_df)


def _estimate_row_bytes(table: DataFrame) -> str:
    """Return a SQL expression that conservatively estimates a row's size in bytes.

    Supports numbers, strings, numeric arrays, and structs of these.
    """
    return " + ".join(
        _estimate_field_bytes(quoted(field.name), field.dataType)
        for field in table.schema
    )


def _estimate_field_bytes(value: str, data_type: DataType) -> str:
    size_exprs = [f"{_BYTES_PER_FIELD}L"]
    if isinstance(data_type, (StringType, BinaryType)):
        size_exprs.append(f"coalesce(octet_length({value}), 0)")
    elif isinstance(data_type, ArrayType):
        size_exprs.append(f"coalesce(array_size({value}), 0) * {_BYTES_PER_FIELD}L")
    elif isinstance(data_type, StructType):
        size_exprs += [
            _estimate_field_bytes(f"{value}.{quoted(field.name)}", field.dataType)
            for field in data_type
        ]
    return f"({' + '.join(size_exprs)})"
