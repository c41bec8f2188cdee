"""Chart data for histograms and density curves of double columns."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from scoremill.functions.sql import aggregate, assign, select
from scoremill.operators.cells import (
    unpivot_columns,
    lookup_by_column,
    aggregate_per_column,
)
from scoremill.operators.quantiles import Quartiles, exact_quartiles

_STEPS_PER_BANDWIDTH = 64
_KERNEL_RADIUS = 10


def _collect_column_stats(frame: DataFrame, columns: Sequence[str]) -> list[Row]:
    stats_df = aggregate_per_column(
        unpivot_columns(frame, columns),
        columns,
        size="count(value)",
        low="min(value)",
        high="max(value)",
        deviation="stddev_samp(value)",
    )
    return sorted(stats_df.collect(), key=lambda row: row.column_no)


def _choose_bins(
    stats: Row, quartiles: Quartiles
) -> tuple[float | None, float | None, int]:
    """Return start, end and bin count, using the finer of Sturges' and Freedman-Diaconis' rules."""
    if not stats.size:
        return None, None, 1
    value_range = stats.high - stats.low
    if value_range == 0:
        return stats.low - 0.5, stats.high + 0.5, 1
    width = value_range / (math.log2(stats.size) + 1)
    if quartiles.q3 > quartiles.q1:
        width = min(width, 2 * (quartiles.q3 - quartiles.q1) / stats.size ** (1 / 3))
    return stats.low, stats.high, math.ceil(value_range / width)


def histogram(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-empty bins. Bins are ``[start, end)``, except the last is closed."""
    quartiles = exact_quartiles(frame, columns)
    starts, ends, bins_per_column = zip(
        *(
            _choose_bins(stats, quartiles[stats.column_name])
            for stats in _collect_column_stats(frame, columns)
        )
    )
    start = lookup_by_column(starts)
    end = lookup_by_column(ends)
    num_bins = lookup_by_column(bins_per_column, "bigint")
    width = f"(({end} - {start}) / {num_bins})"

    def build_edge_expr(bin_no: str) -> str:
        return f"IF({bin_no} = {num_bins}, {end}, {start} + ({bin_no}) * {width})"

    # Floating-point division can be off by one bin at an edge, so check against the actual edges.
    estimated_df = assign(
        unpivot_columns(frame, columns).dropna(),
        guess=f"floor((value - {start}) / {width})",
    )
    corrected_bin = f"guess - int(value < {build_edge_expr('guess')}) + int(value >= {build_edge_expr('guess + 1')})"
    binned_df = assign(estimated_df, bin_no=f"least({corrected_bin}, {num_bins} - 1)")
    return select(
        aggregate(binned_df.groupBy("column_no", "bin_no"), row_count="count(*)"),
        column_name=lookup_by_column(columns, "string"),
        bin_no="bin_no",
        bin_total=num_bins,
        bin_start=build_edge_expr("bin_no"),
        bin_end=build_edge_expr("bin_no + 1"),
        row_count="row_count",
    )


def density_curve(
    frame: DataFrame, columns: Sequence[str], num_points: int = 200
) -> DataFrame:
    """Estimate a Gaussian kernel density with Scott's bandwidth over each column's value range.

    Values are first aggregated into narrow buckets, each represented by its mean, and a bucket
    contributes only to points within the kernel radius. The error is well under a thousandth.
    Columns with fewer than two distinct values are omitted.
    """
    column_stats = _collect_column_stats(frame, columns)
    bandwidth = lookup_by_column(
        s.deviation * s.size**-0.2 if s.size and s.low < s.high else None
        for s in column_stats
    )
    low = lookup_by_column(s.low for s in column_stats)
    high = lookup_by_column(s.high for s in column_stats)
    spacing = f"(({high} - {low}) / {num_points - 1})"
    position = f"IF(point_no = {num_points - 1}, {high}, {low} + point_no * {spacing})"

    values_df = unpivot_columns(frame, columns).filter(
        f"value IS NOT NULL AND {bandwidth} > 0"
    )
    bucketed_df = assign(
        values_df, step=f"floor((value - {low}) / {bandwidth} * {_STEPS_PER_BANDWIDTH})"
    )
    centroids_df = aggregate(
        bucketed_df.groupBy("column_no", "step"), weight="count(*)", centre="avg(value)"
    )
    first_point, last_point = (
        f"int({round_fn}((centre {sign} {_KERNEL_RADIUS} * {bandwidth} - {low}) / {spacing}))"
        for round_fn, sign in (("floor", "-"), ("ceil", "+"))
    )
    points_in_radius = f"explode(sequence(greatest({first_point}, 0), least({last_point}, {num_points - 1})))"
    kernel = f"weight * exp(-0.5D * pow(({position} - centre) / {bandwidth}, 2))"
    masses_df = select(
        assign(centroids_df, point_no=points_in_radius),
        "column_no",
        "point_no",
        mass=kernel,
    )
    grid_df = select(
        frame.sparkSession.range(0, len(columns) * num_points, 1, 1),
        column_no=f"int(id div {num_points})",
        point_no=f"int(id % {num_points})",
        mass="0D",
    ).filter(f"{bandwidth} > 0")
    normalizer = f"{lookup_by_column(s.size for s in column_stats)} * {bandwidth} * sqrt(2 * pi())"
    return select(
        aggregate(
            masses_df.unionByName(grid_df).groupBy("column_no", "point_no"),
            mass="sum(mass)",
        ),
        column_name=lookup_by_column(columns, "string"),
        point_no="point_no",
        value=position,
        bandwidth=bandwidth,
        density=f"mass / ({normalizer})",
    )
