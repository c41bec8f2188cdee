"""Quantile binning that encodes each feature as a one-byte bin index for tree models."""

from collections.abc import Callable, Iterator, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from scoremill.functions.numbers import finite_or_null
from scoremill.functions.sql import quoted
from scoremill.operators.quantiles import compute_quantile_grid

MAX_BIN = 224
# Each model call has a high fixed overhead, so buffer this many binned values before making one.
_BINS_PER_BATCH = 4 << 20
# Up to this many edges, vectorized comparisons are faster than a binary search per value.
_MAX_LINEAR_SEARCH_EDGES = 32


class Binning:
    """Per-feature ``edges`` that divide the training values into equal-frequency bins.

    Bin 0 is reserved for missing values, so a split can isolate them and no rows are dropped.
    Features are read from columns by name, or from the elements of ``array_column`` if it is set.
    """

    def __init__(
        self,
        features: Sequence[str],
        edges: Sequence[Sequence[float]],
        array_column: str | None = None,
    ):
        self.features = list(features)
        self.edges = edges
        self.array_column = array_column

    @classmethod
    def learn(cls, df: DataFrame, features: Sequence[str]) -> Self:
        """Fit bin edges from quantiles, so shifting or scaling a feature loses no resolution."""
        grids = compute_quantile_grid(
            df, [finite_or_null(quoted(name)) for name in features], MAX_BIN - 1
        )
        return cls(features, [sorted(set(grid)) for grid in grids])

    @property
    def bin_counts(self) -> list[int]:
        """Number of bins for each feature."""
        return [len(edges) + 2 for edges in self.edges]

    def as_bytes(self) -> Column:
        """Return a binary column containing each row's bin indices."""
        return self._apply(binary_cells, "binary", 0)

    def compute(self, func: Callable[[np.ndarray], np.ndarray]) -> Column:
        """Apply ``func`` to the binned features and return an ``array<double>`` column.

        ``func`` takes a matrix of bin indices and returns a matrix with one row per input row.
        """
        return self._apply(
            lambda bins: to_list_array(func(bins)), "array<double>", _BINS_PER_BATCH
        )

    def _apply(
        self,
        func: Callable[[np.ndarray], pa.Array],
        return_type: str,
        flush_threshold: int,
    ) -> Column:
        edges = [np.array(feature_edges) for feature_edges in self.edges]
        is_array = bool(self.array_column)

        @arrow_udf(return_type)
        def bin_and_apply(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            buffer = []
            for batch in batches:
                buffer.append(
                    _assign_bins(
                        edges, _to_feature_columns(batch, len(edges), is_array)
                    )
                )
                if sum(bins.size for bins in buffer) >= flush_threshold:
                    yield func(np.concatenate(buffer))
                    buffer = []
            if buffer:
                yield func(np.concatenate(buffer))

        cast_exprs = [f"double({quoted(feature)})" for feature in self.features]
        return bin_and_apply(
            *map(expr, [self.array_column] if is_array else cast_exprs)
        )


def _to_feature_columns(
    batch: pa.Array | tuple, num_features: int, is_array: bool
) -> Sequence[np.ndarray]:
    """Return one array per feature. Spark does not wrap a single input column in a tuple."""
    if is_array:
        return (
            batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_features).T
        )
    return [
        column.to_numpy(zero_copy_only=False)
        for column in (batch if num_features > 1 else [batch])
    ]


def _assign_bins(
    edges: Sequence[np.ndarray], columns: Sequence[np.ndarray]
) -> np.ndarray:
    bins = np.ones((len(edges), len(columns[0])), np.uint8)
    for feature_bins, feature_edges, values in zip(bins, edges, columns):
        if len(feature_edges) > _MAX_LINEAR_SEARCH_EDGES:
            feature_bins[:] = np.searchsorted(feature_edges, values) + 1
        else:
            for edge in feature_edges:
                feature_bins += (values > edge).view(np.uint8)
        feature_bins *= np.isfinite(values)
    return np.ascontiguousarray(bins.T)


def binary_cells(matrix: np.ndarray) -> pa.Array:
    """Convert a byte matrix to an Arrow binary array with one value per row."""
    buffer = pa.py_buffer(matrix.tobytes())
    return pa.Array.from_buffers(
        pa.binary(matrix.shape[1]), len(matrix), [None, buffer]
    ).cast(pa.binary())


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
