"""Forward and backward fill with a single full-table shuffle and bounded window partitions.

A window per key would send a hot key to one task, and a global backward fill would send every row
there. Instead, rows are split into *blocks* of consecutive positions. Positions are distinct
integers, so block size is bounded. An aggregation computes the values carried into each block from
other blocks, and these are added as extra *edge rows* before its start (``_edge`` -1) or after its
end (``_edge`` 1). Window functions within each block then complete the fill.

In all functions ``order`` names a column of distinct, non-null integers, and null means missing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoremill.functions.sql import aggregate, assign, select
from scoremill.operators.cells import unpivot_columns, aggregate_per_column
from scoremill.sources.scratch import checkpoint

MAX_BLOCK_BITS = 18


def fill_forward(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str], order: str
) -> DataFrame:
    """Forward-fill nulls within each key. In rows with a null key, ``columns`` are set to null."""
    blocks = _Blocks(rows, columns, keys, order)
    filled = blocks.carry(blocks.gather(blocks.inflow(blocks.rows, keys)), keys)
    return blocks.finish(filled)


def fill_forward_then_back(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str], order: str
) -> DataFrame:
    """Forward-fill within each key, then backward-fill the remaining nulls across all keys."""
    blocks = _Blocks(rows, columns, keys, order)
    # A key's first value in a block is local, unless its first row is null and one is carried in.
    local_aggs = {f"_own_{c}": last_non_null(c, "-_place") for c in columns}
    local_aggs |= {f"_at_{c}": f"min(nvl2({c}, _place, NULL))" for c in columns}
    carry_in_df = checkpoint(blocks.arrivals(blocks.rows, keys, False, 1, **local_aggs))
    first_value_aggs = {}
    for c in columns:
        uses_carry_in = f"{c} IS NOT NULL AND NOT _at_{c} <=> _first"
        first_value_aggs[c] = (
            f"min_by(IF({uses_carry_in}, {c}, _own_{c}), IF({uses_carry_in}, _first, _at_{c}))"
        )
    backward_edges_df = blocks.inflow(
        aggregate(carry_in_df.groupBy("_block"), _place="0", **first_value_aggs),
        [],
        True,
    )
    partitioned_df = blocks.gather(
        blocks.edges(carry_in_df, keys, False), backward_edges_df
    )
    return blocks.finish(
        blocks.carry(blocks.carry(partitioned_df, keys), [], backward=True)
    )


def fill_within_key(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    order: str,
    backward: bool = True,
) -> DataFrame:
    """Within each key, forward-fill nulls and then, if ``backward`` is set, backward-fill the rest.

    Rows with a null key are left unchanged and are never used as a fill source.
    """
    backup_columns = {column: f"_own_{column}" for column in columns}
    with_backups_df = assign(
        rows, **{backup_columns[c]: f"IF({_has_key(keys)}, NULL, {c})" for c in columns}
    )
    blocks = _Blocks(with_backups_df, columns, keys, order)
    directions = [False, True] if backward else [False]
    partitioned_df = blocks.gather(
        *(blocks.inflow(blocks.rows, keys, is_backward) for is_backward in directions)
    )
    fill_exprs = {
        c: f"coalesce({backup_columns[c]}, {', '.join(_nearest_non_null(c, keys, is_backward) for is_backward in directions)})"
        for c in columns
    }
    return blocks.finish(assign(partitioned_df, **fill_exprs)).drop(
        *backup_columns.values()
    )


def count_fill_sources(
    rows: DataFrame, columns: Sequence[str], key: str, order: str
) -> DataFrame:
    """Count each column's rows by the source of the value ``fill_forward_then_back`` would assign.

    ``erased_count`` also reports how many values are discarded because their key is null.
    """
    source_expr = f"struct({key} AS key, {order} AS place)"
    non_null_flags = ", ".join(f"{column} IS NOT NULL" for column in columns)
    sources_df = select(
        rows,
        key,
        order,
        **{column: f"nvl2({column}, {source_expr}, NULL)" for column in columns},
        _erased=f"IF({key} IS NULL, array({non_null_flags}), NULL)",
    )
    filled = fill_forward_then_back(sources_df, columns, [key], order)
    return aggregate_per_column(
        unpivot_columns(filled, columns, key, order, "_erased"),
        columns,
        own_count=f"count_if(value.place = {order})",
        forward_count=f"count_if(value.key = {key} AND value.place < {order})",
        same_key_count=f"count_if(value.key = {key} AND value.place > {order})",
        other_key_count=f"count_if(value IS NOT NULL AND NOT value.key <=> {key})",
        unfilled_count=f"count({order}) - count(value)",
        erased_count="count_if(_erased[column_no])",
    ).drop("column_no")


def last_non_null(column: str, order: str) -> str:
    """Return a SQL aggregate for the column's non-null value with the highest ``order``."""
    return f"max_by({column}, IF({column} IS NULL, NULL, {order}))"


class _Blocks:
    """Rows split into blocks: ``_block`` is the zero-based index, ``_place`` the offset within it."""

    def __init__(
        self, rows: DataFrame, columns: Sequence[str], keys: Sequence[str], order: str
    ):
        low, high = aggregate(
            rows, low=f"min({order})", high=f"max({order})"
        ).collect()[0]
        low, high = low or 0, high or 0
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        block_bits = min(
            max(((high - low) // (8 * parallelism)).bit_length(), 1), MAX_BLOCK_BITS
        )
        self.columns = columns
        self.names = rows.columns
        self.last_block = (high >> block_bits) - (low >> block_bits)
        self.rows = assign(
            rows,
            **{column: f"IF({_has_key(keys)}, {column}, NULL)" for column in columns},
            _block=f"shiftright(bigint({order}), {block_bits}) - {low >> block_bits}L",
            _place=f"{order} & {(1 << block_bits) - 1}L",
            _edge="0",
        )

    def inflow(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        backward: bool = False,
        level: int = 1,
    ) -> DataFrame:
        """Return edge rows with each key's nearest non-null values from earlier (or later) blocks."""
        return self.edges(self.arrivals(rows, keys, backward, level), keys, backward)

    def arrivals(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        backward: bool,
        level: int,
        **aggregates: str,
    ) -> DataFrame:
        """Return the carry-in values, ``_first`` offset and extra aggregates per key and block.

        Propagating values between blocks is itself a fill, over one row per key and block. If
        there are too many blocks for one window, it is solved recursively one level up.
        """
        order_expr = "-_place" if backward else "_place"
        block_summary_df = aggregate(
            rows.groupBy(*keys, "_block"),
            _first="min(_place)",
            **{column: last_non_null(column, order_expr) for column in self.columns},
            **aggregates,
        )
        parent_df = assign(
            block_summary_df,
            _place="_block",
            _block=f"shiftright(_block, {MAX_BLOCK_BITS})",
            _edge="0",
        )
        if self.last_block >> (level * MAX_BLOCK_BITS):
            parent_df = _union_edges(
                parent_df, self.inflow(parent_df, keys, backward, level + 1)
            )
        carry_in_exprs = {
            c: _nearest_non_null(c, keys, backward, up_to="1 PRECEDING")
            for c in self.columns
        }
        carry_in_df = assign(parent_df, **carry_in_exprs).filter("_edge = 0")
        return select(
            carry_in_df, *keys, *self.columns, "_first", *aggregates, _block="_place"
        )

    def edges(
        self, carry_in_df: DataFrame, keys: Sequence[str], backward: bool
    ) -> DataFrame:
        """Convert carry-in rows with at least one non-null value to edge rows."""
        non_null_df = carry_in_df.filter(
            " OR ".join(f"{column} IS NOT NULL" for column in self.columns)
        )
        side = "1" if backward else "-1"
        return select(
            non_null_df, *keys, *self.columns, "_block", _place="_first", _edge=side
        )

    def gather(self, *edge_dfs: DataFrame) -> DataFrame:
        """Add the edge rows and repartition by block; all later windows reuse this partitioning."""
        return _union_edges(self.rows, *edge_dfs).repartition("_block")

    def carry(
        self, partitioned_df: DataFrame, keys: Sequence[str], backward: bool = False
    ) -> DataFrame:
        """Fill nulls within each block and key."""
        return assign(
            partitioned_df,
            **{c: _nearest_non_null(c, keys, backward) for c in self.columns},
        )

    def finish(self, filled: DataFrame) -> DataFrame:
        """Drop the edge rows and helper columns."""
        return select(filled.filter("_edge = 0"), *self.names)


def _nearest_non_null(
    column: str, keys: Sequence[str], backward: bool, up_to: str = "CURRENT ROW"
) -> str:
    direction = "DESC" if backward else "ASC"
    return f"""last({column}, true) OVER (
        PARTITION BY {", ".join(["_block", *keys])} ORDER BY _edge {direction}, _place {direction}
        ROWS BETWEEN UNBOUNDED PRECEDING AND {up_to})"""


def _has_key(keys: Sequence[str]) -> str:
    return " AND ".join(f"{key} IS NOT NULL" for key in keys)


def _union_edges(rows: DataFrame, *edge_dfs: DataFrame) -> DataFrame:
    for edge_df in edge_dfs:
        rows = rows.unionByName(edge_df, allowMissingColumns=True)
    return rows
