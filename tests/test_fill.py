"""Tests for the null-filling operators, using pandas as the reference."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from scoremill.operators import fill
from tests.helpers import assert_same_rows

COLUMNS = ["often", "rarely"]


def make_table_with_nulls(id_range):
    """Build a table sorted by id, with a hot key (a third of rows) and a long run of nulls."""
    rng, num_rows = np.random.default_rng(3), 900
    keys = rng.choice([*["hot"] * 30, *[None] * 5, *map(str, range(55))], num_rows)
    ids = np.sort(rng.choice(id_range, num_rows, replace=False)) - id_range // 2
    table = pd.DataFrame({"id": ids, "key": keys})
    for column, non_null_rate in zip(COLUMNS, (0.6, 0.02)):
        table[column] = np.where(
            rng.random(num_rows) < non_null_rate, rng.random(num_rows), np.nan
        )
    table.loc[200:600, "rarely"] = np.nan
    return table


def forward(table):
    return table.groupby("key")[COLUMNS].ffill()


def forward_then_back(table):
    return forward(table).bfill()


def within_key(table):
    return (
        forward(table)
        .fillna(table.groupby("key")[COLUMNS].bfill())
        .fillna(table[COLUMNS])
    )


FILL_CASES = [
    (fill.fill_forward, forward),
    (fill.fill_forward_then_back, forward_then_back),
    (fill.fill_within_key, within_key),
]


@pytest.mark.parametrize(
    ("id_range", "block_bits"), [(1000, 18), (1000, 4), (2**62, 18)]
)
@pytest.mark.parametrize(("operator", "brute_force"), FILL_CASES)
def test_fill_matches_pandas(
    spark, monkeypatch, operator, brute_force, id_range, block_bits
):
    monkeypatch.setattr(fill, "MAX_BLOCK_BITS", block_bits)
    table = make_table_with_nulls(id_range)
    df = spark.createDataFrame(pa.Table.from_pandas(table)).repartition(5)
    expected = pa.Table.from_pandas(table.assign(**brute_force(table))).to_pylist()
    assert_same_rows(operator(df, COLUMNS, ["key"], "id"), expected)


def test_all_windows_are_partitioned_by_block(spark, capsys):
    df = spark.createDataFrame(pa.Table.from_pandas(make_table_with_nulls(1000)))
    fill.fill_forward_then_back(df, COLUMNS, ["key"], "id").explain()
    plan = capsys.readouterr().out
    assert "SinglePartition" not in plan
    assert (
        plan.count("windowspecdefinition(")
        == plan.count("windowspecdefinition(_block")
        > 0
    )


def test_fill_plan_has_single_file_scan(spark, tmp_path, capsys):
    make_table_with_nulls(1000).to_parquet(tmp_path / "rows.parquet")
    df = spark.read.parquet(str(tmp_path))
    fill.fill_forward_then_back(df, COLUMNS, ["key"], "id").explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_empty_table_stays_empty(spark):
    df = spark.createDataFrame(pa.Table.from_pandas(make_table_with_nulls(1000))).limit(
        0
    )
    assert fill.fill_forward_then_back(df, COLUMNS, ["key"], "id").isEmpty()
