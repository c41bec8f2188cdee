"""Tests for binning features and packing the binned rows."""

import numpy as np
import pyarrow as pa
import pytest

from scoremill.models.binning import Binning
from scoremill.models.blocks import FAN_IN, PackedRows


@pytest.mark.parametrize("array_column", [None, "features"])
def test_bins_match_searchsorted_for_few_and_many_edges(spark, array_column):
    values = np.append(np.arange(-1, 60, 0.5), [np.nan, np.inf, -np.inf])
    edges = [[], [0.0, 1.0], np.arange(50.0).tolist()]
    df = spark.createDataFrame(pa.table({"x": [*values, None]}))
    df = df.selectExpr("x", "x AS y", "x AS z", "array(x, x, x) AS features")
    actual = df.select(Binning("xyz", edges, array_column).as_bytes()).collect()
    expected = np.transpose(
        [(np.searchsorted(e, values) + 1) * np.isfinite(values) for e in edges]
    )
    assert [list(bins) for (bins,) in actual] == [*expected.tolist(), [0, 0, 0]]


def test_partition_count_for_20m_rows_is_bounded_by_fan_in_or_parallelism(spark):
    df = spark.range(9).selectExpr("id AS x", "int(id % 3) AS credit_score")
    packed = PackedRows.pack(df, Binning(["x"], [[4.0]]), 20_000_000, 1, "0")
    assert packed.partitions <= max(FAN_IN, spark.sparkContext.defaultParallelism)
    assert packed.sizes.tolist() == [[3, 3, 3]]
