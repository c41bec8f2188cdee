"""Exact order statistics for a small number of columns, without sorting or shuffling the data.

Spark's ``percentile`` collects all distinct values of a column in a single task. This module uses a
histogram pass to find the narrow value ranges that contain the target ranks, then refines only
those ranges until each is a single value. This takes one pass for small integers, two for millions
of amounts and three for trillions. Only the histograms are shuffled, and their size is bounded.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from scoremill.functions.sql import aggregate, assign, literal
from scoremill.operators.cells import (
    unpivot_columns,
    unpivot_with_counts,
    aggregate_per_column,
)
from scoremill.sources.tables import create_small_dataframe

SLICES = 32_768
_BUCKETS_PER_RANK = 128
IQR_MULTIPLIER = 1.5
_QUARTILE_PROBABILITIES = (0.25, 0.5, 0.75)

# A monotonic log-scale bucket index that does not require the column's min and max. It uses 256
# buckets per factor of e, under a million in total. The offset exceeds the number of buckets
# between 1 and the smallest positive double.
LOG_BUCKET_EXPR = """IF(value = 0, 0L,
                       IF(value > 0, 1, -1) * (floor(ln(abs(double(value))) * 256) + 200000))"""
BUCKET_AGGREGATES = {"size": "count(*)", "low": "min(value)", "high": "max(value)"}


class _ValueRange(NamedTuple):
    """A range of ``size`` values from ``low`` to ``high``, preceded by ``before`` smaller values."""

    column_no: int
    low: float
    high: float
    size: int
    before: int
    ranks: list[int]

    @property
    def is_crowded(self) -> bool:
        return self.low < self.high and len(self.ranks) > 1


class _Histogram(NamedTuple):
    """Non-empty histogram buckets in ascending order."""

    size: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def slots_at(self, ranks: Sequence[int], before: int = 0) -> np.ndarray:
        return np.searchsorted(before + self.size.cumsum(), ranks, side="right")

    def spans_at(
        self, column_no: int, ranks: Sequence[int], before: int = 0
    ) -> list[_ValueRange]:
        ranks_by_bucket = defaultdict(list)
        for rank, bucket in zip(ranks, self.slots_at(ranks, before)):
            ranks_by_bucket[bucket].append(rank)
        spans = []
        for bucket, bucket_ranks in ranks_by_bucket.items():
            size, low, high = (stat[bucket].item() for stat in self)
            rank_offset = before + int(self.size[:bucket].sum())
            spans.append(
                _ValueRange(column_no, low, high, size, rank_offset, bucket_ranks)
            )
        return spans


def find_values_at_ranks(
    frame: DataFrame,
    columns: Sequence[str],
    get_ranks: Callable[[int, int], Iterable[int]],
) -> list[tuple[int, dict[int, float]]]:
    """Return each column's non-null count and its values at the requested ranks.

    Columns must contain finite doubles or longs. ``get_ranks`` takes a column's index and non-null
    count and returns a small number of zero-based ranks. Ranks past the last value are ignored.
    """
    results, spans, values = [], [], unpivot_columns(frame, columns)
    for column_no, histogram in enumerate(_build_log_histograms(values, len(columns))):
        count = int(histogram.size.sum())
        results.append((count, {}))
        spans += histogram.spans_at(
            column_no, [r for r in get_ranks(column_no, count) if r < count]
        )
    while spans:
        for span in spans:
            if span.low == span.high:
                results[span.column_no][1].update(dict.fromkeys(span.ranks, span.low))
        spans = _refine_ranges(
            frame, columns, [span for span in spans if span.low < span.high]
        )
    return results


def _build_log_histograms(values: DataFrame, width: int) -> list[_Histogram]:
    non_null = values.filter("value IS NOT NULL")
    return _histograms(assign(non_null, part="column_no", slot=LOG_BUCKET_EXPR), width)


def _refine_ranges(
    frame: DataFrame, columns: Sequence[str], spans: Sequence[_ValueRange]
) -> list[_ValueRange]:
    """Refine each range using at most ``SLICES`` buckets, scanning only the columns involved."""
    if not spans:
        return []
    column_indices = sorted({span.column_no for span in spans})
    span_cases, bucket_cases = [], []
    for span_no, span in enumerate(spans):
        low, high = literal(span.low), literal(span.high)
        column_filter = f"column_no = {column_indices.index(span.column_no)}"
        equal_width_expr = f"floor((value - {low}) / ({high} - {low}) * {SLICES - 1})"
        span_cases.append(
            f"WHEN {column_filter} AND value >= {low} AND value <= {high} THEN {span_no}"
        )
        bucket_cases.append(
            f"WHEN {span_no} THEN {equal_width_expr if span.size > SLICES else 'value'}"
        )
    values = unpivot_columns(
        frame, [columns[column_no] for column_no in column_indices]
    )
    in_range = assign(values, part=f"CASE {' '.join(span_cases)} END").filter(
        "part IS NOT NULL"
    )
    histograms = _histograms(
        assign(in_range, slot=f"CASE part {' '.join(bucket_cases)} END"), len(spans)
    )
    return _select_subranges(spans, histograms)


def _select_subranges(
    spans: Sequence[_ValueRange], histograms: Sequence[_Histogram]
) -> list[_ValueRange]:
    return [
        subrange
        for span, histogram in zip(spans, histograms)
        for subrange in histogram.spans_at(span.column_no, span.ranks, span.before)
    ]


def _histograms(values: DataFrame, parts: int) -> list[_Histogram]:
    weighted_count = {"size": "sum(copies)"} if "copies" in values.columns else {}
    buckets = aggregate(
        values.groupBy("part", "slot"), **BUCKET_AGGREGATES | weighted_count
    )
    buckets = buckets.toArrow().sort_by("low")
    part_ids, *stats = (
        buckets[name].to_numpy() for name in ("part", *_Histogram._fields)
    )
    return [
        _Histogram(*(stat[part_ids == part] for stat in stats)) for part in range(parts)
    ]


def compute_quantile_grid(
    frame: DataFrame, columns: Sequence[str], steps: int
) -> list[list[float]]:
    """Return observed values near quantiles 0, 1/steps, 2/steps, ... for each double column.

    Each value is within 0.4% of its quantile and does not exceed the next quantile. Additional
    passes run only while multiple quantiles share a bucket. Unlike a sketch, the result is
    independent of row order. A column with no non-null values yields an empty list.
    """
    spans, resolved, values = [], [], unpivot_with_counts(frame, columns)
    for column_no, histogram in enumerate(_build_log_histograms(values, len(columns))):
        count = int(histogram.size.sum())
        ranks = [count * step // steps for step in range(steps if count else 0)]
        spans += histogram.spans_at(column_no, ranks)
    while spans:
        resolved += [span for span in spans if not span.is_crowded]
        spans = _refine_ranges_in_batches(
            frame, columns, [span for span in spans if span.is_crowded]
        )
    grids = [[] for _ in columns]
    for span in sorted(resolved):
        grids[span.column_no] += [span.high] * len(span.ranks)
    return grids


def _refine_ranges_in_batches(
    frame: DataFrame, columns: Sequence[str], spans: Sequence[_ValueRange]
) -> list[_ValueRange]:
    """Refine ranges with a broadcast join, as there can be too many for one CASE expression.

    Each column has at most one range for every two target ranks.
    """
    if not spans:
        return []
    column_indices = sorted({span.column_no for span in spans})
    bounds = create_small_dataframe(
        frame.sparkSession,
        [
            (
                span_no,
                column_indices.index(s.column_no),
                s.low,
                s.high,
                _BUCKETS_PER_RANK * len(s.ranks),
            )
            for span_no, s in enumerate(spans)
        ],
        "part int, column_no int, value double, top double, slices int",
    )
    bounds = assign(bounds, magnitude=LOG_BUCKET_EXPR).withColumnRenamed(
        "value", "bottom"
    )
    values = assign(
        unpivot_with_counts(frame, [columns[i] for i in column_indices]),
        magnitude=LOG_BUCKET_EXPR,
    )
    joined = values.join(bounds.hint("broadcast"), ["column_no", "magnitude"])
    bucket_expr = "floor((value - bottom) / (top - bottom) * slices)"
    bucketed = assign(joined.filter("value BETWEEN bottom AND top"), slot=bucket_expr)
    return _select_subranges(spans, _histograms(bucketed, len(spans)))


@dataclass(frozen=True)
class Quartiles:
    """The quartiles of a column. All fields are None if the column has no non-null values."""

    q1: float | None = None
    median: float | None = None
    q3: float | None = None

    @property
    def lower_fence(self) -> float | None:
        """The lower Tukey fence, below which values are outliers."""
        return (
            None if self.q1 is None else self.q1 - IQR_MULTIPLIER * (self.q3 - self.q1)
        )

    @property
    def upper_fence(self) -> float | None:
        """The upper Tukey fence, above which values are outliers."""
        return (
            None if self.q3 is None else self.q3 + IQR_MULTIPLIER * (self.q3 - self.q1)
        )


def exact_quartiles(frame: DataFrame, columns: Sequence[str]) -> dict[str, Quartiles]:
    """Compute linearly interpolated quartiles of double columns, sharing scans across columns."""

    def get_positions(count: int) -> list[float]:
        return [
            (count - 1) * probability
            for probability in _QUARTILE_PROBABILITIES
            if count
        ]

    def get_adjacent_ranks(_column_no: int, count: int) -> list[int]:
        return [
            round_fn(pos)
            for pos in get_positions(count)
            for round_fn in (math.floor, math.ceil)
        ]

    order_stats = (
        find_values_at_ranks(frame, columns, get_adjacent_ranks) if columns else []
    )
    return {
        name: Quartiles(
            *(_interpolate(values_by_rank, pos) for pos in get_positions(count))
        )
        for name, (count, values_by_rank) in zip(columns, order_stats)
    }


def _interpolate(values_by_rank: dict[int, float], position: float) -> float:
    lower = values_by_rank[math.floor(position)]
    upper = values_by_rank[math.ceil(position)]
    return lower + (upper - lower) * (position % 1)


def compute_upper_fences(
    frame: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Compute the exact upper Tukey fence (outlier threshold) for each double column."""
    return {
        name: quartiles.upper_fence
        for name, quartiles in exact_quartiles(frame, columns).items()
    }


def approx_quartiles(
    frame: DataFrame, columns: Sequence[str], accuracy: int = 4_000
) -> dict[str, Quartiles]:
    """Estimate quartiles in one pass, with a relative rank error of up to about 1/``accuracy``."""
    percentile_expr = (
        f"percentile_approx(value, array{_QUARTILE_PROBABILITIES}, {accuracy})"
    )
    estimates = aggregate_per_column(
        unpivot_columns(frame, columns), columns, quartiles=percentile_expr
    ).collect()
    by_name = {row.column_name: Quartiles(*(row.quartiles or ())) for row in estimates}
    return {name: by_name[name] for name in columns}
