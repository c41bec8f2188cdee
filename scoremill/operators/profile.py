"""Column profiling. Numeric profiles expect double columns with missing values stored as null."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from scoremill.functions.numbers import finite_or_null
from scoremill.functions.sql import aggregate, assign, quoted, select
from scoremill.operators.cells import (
    unpivot_columns,
    lookup_by_column,
    aggregate_per_column,
)
from scoremill.operators.lookup import LookupTable
from scoremill.operators.quantiles import Quartiles, exact_quartiles
from scoremill.operators.ranking import add_row_numbers
from scoremill.sources.scratch import checkpoint

SUMMARY_STAT_COLUMNS = (
    "value_count",
    "mean_value",
    "std_value",
    "min_value",
    "q1",
    "median_value",
    "q3",
    "max_value",
)
BOX_PLOT_STATS = (
    "value_count",
    "q1",
    "median_value",
    "q3",
    "whisker_low",
    "whisker_high",
    "low_fliers",
    "high_fliers",
)


def get_string_columns(frame: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [
        field.name for field in frame.schema if isinstance(field.dataType, StringType)
    ]


def get_numeric_columns(frame: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in frame.schema if isinstance(field.dataType, NumericType)
    ]


def profile_numeric_columns(
    frame: DataFrame,
    columns: Sequence[str],
    quartiles: Mapping[str, Quartiles] | None = None,
) -> DataFrame:
    """Compute ``SUMMARY_STAT_COLUMNS``, ``BOX_PLOT_STATS``, the upper fence and the null count.

    Returns one row per column. Spark prunes any aggregates that the caller does not select. Exact
    quartiles are computed unless ``quartiles`` is provided.
    """
    column_quartiles = quartiles or exact_quartiles(frame, columns)

    def quartile_stat_expr(name: str) -> str:
        return lookup_by_column(
            getattr(column_quartiles[column], name) for column in columns
        )

    lower = quartile_stat_expr("lower_fence")
    upper = quartile_stat_expr("upper_fence")
    inlier_expr = f"IF(value >= {lower} AND value <= {upper}, value, NULL)"
    summary = aggregate_per_column(
        unpivot_columns(frame, columns, "true AS is_cell"),
        columns,
        value_count="count(value)",
        missing_count="count(is_cell) - count(value)",
        mean_value="avg(value)",
        std_value="stddev_samp(value)",
        min_value="min(value)",
        max_value="max(value)",
        whisker_low=f"min({inlier_expr})",
        whisker_high=f"max({inlier_expr})",
        low_fliers=f"count_if(value < {lower})",
        high_fliers=f"count_if(value > {upper})",
    )
    return assign(
        summary,
        q1=quartile_stat_expr("q1"),
        median_value=quartile_stat_expr("median"),
        q3=quartile_stat_expr("q3"),
        upper_fence=upper,
    )


def summarize_by_group(frame: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the row count and the count, min, max and mean of finite values per key and column."""
    return aggregate(
        unpivot_columns(
            frame, [finite_or_null(column) for column in columns], key
        ).groupBy(key, "column_no"),
        column_name=lookup_by_column(columns, "string"),
        row_count="count(*)",
        value_count="count(value)",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="avg(value)",
    ).drop("column_no")


def _count_values(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    return aggregate(
        unpivot_columns(frame, columns).groupBy("column_no", "value"),
        row_count="count(*)",
    )


def text_profile(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null, null and distinct counts and the mode of each string column.

    Ties for the mode resolve to the smallest value.
    """
    frequencies = assign(
        _count_values(frame, columns), filled="nvl2(value, row_count, 0)"
    )
    return aggregate_per_column(
        frequencies,
        columns,
        value_count="coalesce(sum(filled), 0)",
        missing_count="coalesce(sum(row_count - filled), 0)",
        distinct_count="count(value)",
        top_value="min(IF(value IS NULL, NULL, struct(-row_count, value))).value",
        top_count="coalesce(max(filled), 0)",
    ).drop("column_no")


def estimate_distinct_counts(
    frame: DataFrame, columns: Sequence[str], sketch_bits: int = 14
) -> DataFrame:
    """Return each string column's non-null count and HyperLogLog distinct count (~1% error)."""
    # The sketch ignores empty strings, so add one if the column contains any.
    estimate_expr = f"hll_sketch_estimate(hll_sketch_agg(value, {sketch_bits}))"
    return aggregate_per_column(
        unpivot_columns(frame, columns),
        columns,
        value_count="count(value)",
        distinct_estimate=f"{estimate_expr} + least(count_if(value = ''), 1)",
    ).drop("column_no")


def _as_comparable_text(frame: DataFrame, column: str) -> str:
    """Build a string cast that preserves equality, normalizing NaN to null and -0.0 to 0.0."""
    if isinstance(frame.schema[column].dataType, (DoubleType, FloatType)):
        return f"string(nanvl({quoted(column)} + 0.0D, NULL))"
    return f"string({quoted(column)})"


def overview(frame: DataFrame) -> DataFrame:
    """Return each column's position, kind (number or text), and exact missing and distinct counts."""
    columns = frame.columns
    numeric_columns = get_numeric_columns(frame)
    counts = aggregate_per_column(
        _count_values(
            frame, [_as_comparable_text(frame, column) for column in columns]
        ),
        columns,
        rows="coalesce(sum(row_count), 0)",
        missing="coalesce(sum(IF(value IS NULL, row_count, 0)), 0)",
        distinct_count="count(value)",
    )
    return select(
        counts,
        "column_name",
        column_no="column_no + 1",
        column_kind=lookup_by_column(
            ("number" if c in numeric_columns else "text" for c in columns), "string"
        ),
        row_count="rows",
        missing_count="missing",
        value_count="rows - missing",
        distinct_count="distinct_count",
    )


def value_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each non-null string value's count, share of its column and descending count rank."""
    counts = checkpoint(_count_values(frame, columns).filter("value IS NOT NULL"))
    ranked = add_row_numbers(
        counts, ["column_no"], [desc("row_count"), "value"], "value_rank"
    )
    column_totals = aggregate(counts.groupBy("column_no"), total="sum(row_count)")
    return select(
        ranked.join(broadcast(column_totals), "column_no"),
        column_name=lookup_by_column(columns, "string"),
        cell_value="value",
        row_count="row_count",
        share_of_values="row_count / total",
        value_rank="value_rank",
    )


def count_array_entries(frame: DataFrame, array_expr: str) -> DataFrame:
    """Count the occurrences of each ``entry`` in ``array_expr`` and the rows that contain it."""
    arrays = select(frame, entries=array_expr).selectExpr(
        "concat(entries, array_distinct(entries)) AS both", "size(entries) AS mentioned"
    )
    return aggregate(
        arrays.selectExpr("mentioned", "posexplode_outer(both) AS (place, entry)")
        .filter("place IS NOT NULL")
        .groupBy("entry"),
        mention_count="count_if(place < mentioned)",
        record_count="count_if(place >= mentioned)",
    )


def duplicates(frame: DataFrame, order: str) -> DataFrame:
    """Find rows that duplicate an earlier row in every column except ``order``.

    Returns ``order`` with the duplicate group's ``first_<order>`` and ``copy_count``. Rows are
    compared by SHA-256 digest, so only 40 bytes per row are shuffled.
    """
    compare_columns = [column for column in frame.columns if column != order]
    normalized = select(
        frame, order, **{c: _as_comparable_text(frame, c) for c in compare_columns}
    )
    # Length-prefix each value so that field boundaries stay unambiguous after concatenation.
    length_prefixed = ", ".join(
        f"string(nvl(octet_length({c}), -1)), {c}" for c in map(quoted, compare_columns)
    )
    digests = checkpoint(
        select(
            normalized,
            order,
            digest=f"unhex(sha2(concat_ws(':', {length_prefixed}), 256))",
        )
    )
    first_order_column = f"first_{order}"
    groups = aggregate(
        digests.groupBy("digest"),
        **{first_order_column: f"min({order})"},
        copy_count="count(*)",
    )
    duplicate_rows = LookupTable(groups.filter("copy_count > 1"), ["digest"]).attach(
        digests, "inner"
    )
    return duplicate_rows.filter(f"{order} > {first_order_column}").select(
        order, first_order_column, "copy_count"
    )
