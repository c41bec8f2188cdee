"""Pairwise Pearson correlation for columns with missing values."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoremill.functions.numbers import clip_lower, clip_upper, finite_or_null
from scoremill.functions.sql import aggregate, literal, select
from scoremill.operators.quantiles import compute_quantile_grid

_SUMS = ("n", "x", "y", "xx", "yy", "xy")
_EXTREMES = {"min_x": "min", "max_x": "max", "min_y": "min", "max_y": "max"}


def correlation_matrix(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of each column pair over the rows where both values are finite.

    Returns ``column_a``, ``column_b``, ``pair_count`` and ``correlation``, which is null if either
    column is constant on those rows. Spark ML's version cannot exclude missing values pairwise.
    """
    num_columns = len(columns)
    names_expr = literal(list(columns))
    values_df = select(frame, **{column: finite_or_null(column) for column in columns})
    # Center the values to avoid losing precision in the sums of squares.
    centers = [
        grid[1] if grid else 0.0
        for grid in compute_quantile_grid(values_df, columns, 2)
    ]
    all_pairs_df = frame.sparkSession.range(0, num_columns**2, 1, 1).toDF("pair")
    totals_df = aggregate(
        _compute_partial_sums(values_df, centers)
        .unionByName(all_pairs_df, True)
        .groupBy("pair"),
        **{name: f"sum({name})" for name in _SUMS},
        **{name: f"{agg_fn}({name})" for name, agg_fn in _EXTREMES.items()},
    )
    pearson_expr = finite_or_null(
        "try_divide(xy - x * y / n, sqrt(xx - x * x / n) * sqrt(yy - y * y / n))"
    )
    return select(
        totals_df,
        column_a=f"{names_expr}[int(pair div {num_columns})]",
        column_b=f"{names_expr}[int(pair % {num_columns})]",
        pair_count="bigint(coalesce(n, 0))",
        correlation=f"""CASE WHEN min_x < max_x AND min_y < max_y
            THEN IF(pair % {num_columns + 1} = 0, 1D, {clip_lower(clip_upper(pearson_expr, 1.0), -1.0)}) END""",
    )


def _compute_partial_sums(values_df: DataFrame, centers: Sequence[float]) -> DataFrame:
    """Compute per-batch statistics for all column pairs, using matrix products for the sums."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            is_valid = ~np.isnan(matrix)
            indicators = is_valid.astype(float)
            centered = np.where(is_valid, matrix - np.array(centers)[:, None], 0)
            x = centered @ indicators.T
            xx = centered**2 @ indicators.T
            low, high = (
                np.array(
                    [
                        ufunc.reduce(matrix, 1, where=mask, initial=initial)
                        for mask in is_valid
                    ]
                ).T
                for ufunc, initial in ((np.fmin, np.inf), (np.fmax, -np.inf))
            )
            sums = indicators @ indicators.T, x, x.T, xx, xx.T, centered @ centered.T
            arrays = np.arange(x.size), *sums, low, high, low.T, high.T
            yield pa.record_batch(
                [array.ravel() for array in arrays], ["pair", *_SUMS, *_EXTREMES]
            )

    stats_schema = ", ".join(f"{name} double" for name in (*_SUMS, *_EXTREMES))
    return values_df.mapInArrow(aggregate_batches, f"pair long, {stats_schema}")
