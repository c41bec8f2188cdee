"""Tests for exact quantiles and approximate statistics, against brute-force references."""

from collections import defaultdict
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest

from scoremill.operators import quantiles
from scoremill.queries import exploration, exploration_sql
from tests.helpers import collect_by_key, collect_rows, run_sql

RNG = np.random.default_rng(4)
COLUMNS = {
    "spread": RNG.normal(0, 1000, 3001),
    "crowded": 1e9 + RNG.random(3001) * 1e-3,
    "mostly_equal": np.where(RNG.random(3001) < 0.6, 7.0, RNG.normal(7, 1e-9, 3001)),
    "extreme": RNG.choice([-1e300, -5e-324, -0.0, 0.0, 5e-324, 1.0, 1e300], 3001),
}


@pytest.mark.parametrize("slices", [quantiles.SLICES, 8])
def test_quartiles_match_numpy(spark, monkeypatch, slices):
    monkeypatch.setattr(quantiles, "SLICES", slices)
    df = spark.createDataFrame(pa.table(COLUMNS)).selectExpr(
        "*", "double(NULL) AS empty"
    )
    actual = quantiles.exact_quartiles(df.repartition(3), df.columns)
    assert actual["empty"].upper_fence is None
    for name, values in COLUMNS.items():
        assert astuple(actual[name]) == tuple(np.quantile(values, [0.25, 0.5, 0.75]))


def test_quantile_grid_is_accurate_and_independent_of_partitioning(spark):
    df = spark.createDataFrame(pa.table(COLUMNS))
    (grid,) = quantiles.compute_quantile_grid(df, ["spread"], 10)
    assert grid == pytest.approx(np.sort(COLUMNS["spread"])[:-1:300], rel=0.004)
    assert [grid] == quantiles.compute_quantile_grid(df.repartition(7), ["spread"], 10)


def get_measure_values_by_group(data_dir, keys, condition="true"):
    sql = f"WITH {exploration_sql.MEASURE_CELLS_CTE} FROM cells WHERE v NOTNULL AND {condition}"
    groups = defaultdict(list)
    for row in run_sql(data_dir, sql):
        groups[tuple(row[key] for key in keys)].append(row["v"])
    return groups


def assert_within_rank_error(estimate, values, quantile, rank_error):
    if not values:
        assert estimate is None
        return
    assert (
        sum(value < estimate for value in values)
        <= (quantile + rank_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - rank_error) * len(values) - 1
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_fences(spark, data_dir):
    groups = get_measure_values_by_group(data_dir, ["column_name"])
    rows = collect_rows(exploration.approx_fences(spark, data_dir))
    assert len(rows) == 16
    for row in rows:
        values = groups[row["column_name"],]
        assert row["value_count"] == len(values)
        assert row["above_count"] == sum(value > row["upper_fence"] for value in values)
        for name, quantile in {"q1": 0.25, "median_value": 0.5, "q3": 0.75}.items():
            assert_within_rank_error(row[name], values, quantile, 0.001)


def test_approx_occupation_medians(spark, data_dir):
    income_filter = "(column_name <> 'annual_income' OR v <= 300000)"
    groups = get_measure_values_by_group(
        data_dir, ["occupation", "column_name"], income_filter
    )
    rows = collect_rows(exploration.approx_occupation_medians(spark, data_dir))
    assert len(rows) == 2 * len({occupation for occupation, _ in groups} - {None})
    for row in rows:
        values = groups[row["occupation"], row["column_name"]]
        assert row["value_count"] == len(values)
        assert_within_rank_error(row["median_estimate"], values, 0.5, 0.005)


def test_approx_distinct_counts(spark, data_dir):
    estimates = collect_by_key(
        exploration.approx_distinct_counts(spark, data_dir), "column_name"
    )
    for exact in run_sql(data_dir, exploration_sql.DESCRIBE_CATEGORICAL):
        row = estimates[exact["column_name"]]
        assert row["value_count"] == exact["value_count"]
        assert row["distinct_estimate"] == pytest.approx(
            exact["distinct_count"], rel=0.03
        )


def test_income_density_matches_exact_gaussian_kde(spark, data_dir):
    sql = f"""WITH {exploration_sql.INCOME_VIEWS_CTE}
              SELECT view_name, list(v) AS v FROM views GROUP BY ALL"""
    curves = (
        exploration.income_density(spark, data_dir).toPandas().sort_values("point_no")
    )
    for view in run_sql(data_dir, sql):
        values = np.array(view["v"])
        curve = curves[curves.view_name == view["view_name"]]
        points = np.linspace(values.min(), values.max(), 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(-0.5 * ((points[:, None] - values) / bandwidth) ** 2)
        expected = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(curve.income, points)
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(curve.density, expected, atol=expected.max() / 1000)


def test_quantile_grid_is_rank_accurate_for_clustered_values(spark):
    df = spark.range(10_000).selectExpr(
        "1e9 + id / 1000 shifted", "double(id DIV 5000) two"
    )
    shifted_grid, binary_grid = quantiles.compute_quantile_grid(
        df, ["shifted", "two"], 100
    )
    assert [int((value - 1e9) * 10 + 1e-3) for value in shifted_grid] == list(
        range(100)
    )
    assert binary_grid == [0] * 50 + [1] * 50


def test_quantile_grid_aggregates_duplicates_before_binning(spark, monkeypatch):
    input_counts = []
    original_histograms = quantiles._histograms

    def spy_histograms(values_df, parts):
        input_counts.append(values_df.count())
        return original_histograms(values_df, parts)

    monkeypatch.setattr(quantiles, "_histograms", spy_histograms)
    columns = ["double(id % 4 = 0)", "double(nullif(id % 3, 0))", "double(NULL)"]
    grids = quantiles.compute_quantile_grid(spark.range(0, 60_000, 1, 2), columns, 4)
    assert grids == [[0, 0, 0, 1], [1, 1, 2, 2], []]
    assert input_counts == [8]
