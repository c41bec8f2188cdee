"""Training rows packed into binary blocks for fast iterative passes.

Rows are deduplicated and counted, so duplicates add no cost. The distinct rows are distributed
evenly across partitions and packed into *blocks*: binary values of a few megabytes that a task
reads as a NumPy array with no per-row overhead.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from operator import iadd
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, expr

from scoremill.models.binning import Binning
from scoremill.operators.lookup import LookupTable
from scoremill.schema import CLASS_NAMES, LABEL

NUM_CLASSES = len(CLASS_NAMES)
NO_FOLD = -1
# Use one core per MIN_ROWS_PER_TASK rows, adding partitions as needed to stay within PARTITION_ROWS.
MIN_ROWS_PER_TASK = 16_000
PARTITION_ROWS = 2_000_000
BLOCK_BYTES = 3 << 20
FAN_IN = 16
FETCH_BYTES = 2 << 20
_GC_OBJECT_THRESHOLD = 20_000
_WORKING_MEMORY_BYTES = 30 << 20


def build_row_dtype(width: int, folds: int) -> np.dtype:
    """Build the dtype of a packed row: ``width`` feature bins, a label and per-fold counts."""
    return np.dtype(
        [("bins", "u1", (width,)), ("label", "u1"), ("copies", "<i8", (folds,))]
    )


def count_training_copies(rows: np.ndarray, held_out: int) -> np.ndarray:
    """Count each packed row's occurrences outside fold ``held_out``, which may be ``NO_FOLD``."""
    return rows["copies"] @ (np.arange(rows["copies"].shape[1]) != held_out)


def compute_fold_confusion(
    rows: np.ndarray, fold: int, predicted: np.ndarray
) -> np.ndarray:
    """Return a fold's flattened confusion matrix, indexed by true and predicted class."""
    return np.bincount(
        rows["label"] * NUM_CLASSES + predicted, rows["copies"][:, fold], NUM_CLASSES**2
    )


def compute_class_weights(class_counts: np.ndarray) -> np.ndarray:
    """Return weights that balance the observed classes, with a mean row weight of 1."""
    return class_counts.sum() / np.maximum(
        np.count_nonzero(class_counts) * class_counts, 1
    )


@dataclass(frozen=True)
class PackedRows:
    """A DataFrame with one ``block`` per row, plus training row counts per fold and class."""

    binning: Binning
    blocks: DataFrame
    partitions: int
    sizes: np.ndarray

    @classmethod
    def pack(
        cls, train: DataFrame, binning: Binning, num_rows: int, folds: int, fold_no: str
    ) -> Self:
        """Pack ``num_rows`` labelled rows, assigning folds with the SQL expression ``fold_no``."""
        sc = train.sparkSession.sparkContext
        parallelism = min(
            math.ceil(num_rows / MIN_ROWS_PER_TASK), sc.defaultParallelism
        )
        num_partitions = max(2, parallelism, math.ceil(num_rows / PARTITION_ROWS))
        fold_counts = [count_if(col("fold") == fold) for fold in range(folds)]
        distinct_df = (
            train.select(
                binning.as_bytes().alias("bins"),
                col(LABEL).alias("label"),
                expr(fold_no).alias("fold"),
            )
            .groupBy("bins", "label")
            .agg(array(fold_counts).alias("copies"))
            .repartition(num_partitions, "bins")
        )
        layout = build_row_dtype(len(binning.features), folds)
        packed_df = distinct_df.mapInArrow(
            partial(_pack_rows, layout), "block binary, sizes array<long>"
        )
        metrics = {f"size_{i}": f"sum(sizes[{i}])" for i in range(folds * NUM_CLASSES)}
        lookup = LookupTable(packed_df, [], **metrics)
        sizes = np.reshape(
            [lookup.observed[name] for name in metrics], (folds, NUM_CLASSES)
        )
        return cls(binning, lookup.table.select("block"), num_partitions, sizes)

    @property
    def layout(self) -> np.dtype:
        """The structured dtype of the rows in a block."""
        return build_row_dtype(len(self.binning.features), len(self.sizes))

    @property
    def folds(self) -> range:
        """The fold indices."""
        return range(len(self.sizes))

    def class_sizes(self, held_out: int) -> np.ndarray:
        """Return row counts per class, excluding fold ``held_out``, which may be ``NO_FOLD``."""
        return self.sizes[np.array(self.folds) != held_out].sum(axis=0)


def _pack_rows(
    layout: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_block(buffer: bytearray) -> pa.RecordBatch:
        rows = np.frombuffer(buffer, layout)
        sizes = rows["copies"].T @ (rows["label"][:, None] == np.arange(NUM_CLASSES))
        return pa.record_batch({"block": [bytes(buffer)], "sizes": [sizes.ravel()]})

    buffer = bytearray()
    for batch in batches:
        rows = np.empty(len(batch), layout)
        rows["bins"] = np.frombuffer(
            b"".join(batch["bins"].to_pylist()), layout["bins"]
        )
        rows["label"] = batch["label"]
        rows["copies"] = batch["copies"].flatten().to_numpy().reshape(len(batch), -1)
        buffer += rows.tobytes()
        if len(buffer) >= BLOCK_BYTES:
            yield build_block(buffer)
            buffer = bytearray()
    if buffer:
        yield build_block(buffer)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of a partition as tuples."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def collect_ordered_results(results_df: DataFrame) -> list[bytes]:
    """Collect the ``result`` column, ordered by ``number``."""
    return results_df.toArrow().sort_by("number")["result"].to_pylist()


class PartitionedTable(Protocol):
    """A ``DataFrame`` or any other object that exposes its rows as an RDD."""

    rdd: RDD


class Prepickled:
    """A function pickled once, to avoid reserialising it and its dependencies on every pass."""

    def __init__(self, func: Callable):
        self._function = func
        self._pickled = cloudpickle.dumps(func)

    def __call__(self, *args: object) -> object:
        return self._function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


_prepickled = cache(Prepickled)


def total(
    table: PartitionedTable,
    num_partitions: int,
    measure: Callable[..., np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum ``measure(*row)`` over all rows. Each result holds ``size`` integer-valued doubles.

    Partial sums are tree-aggregated on the executors until at most ``FAN_IN`` remain, and either
    they fit in ``FETCH_BYTES`` or at most two remain. Training makes hundreds of these passes,
    so they use the RDD API to avoid query planning and code generation.
    """
    sums_rdd = table.rdd.mapPartitions(
        partial(_prepickled(_aggregate_partition), measure)
    )
    remaining = num_partitions
    while remaining > FAN_IN or (remaining > 2 and remaining * size * 8 > FETCH_BYTES):
        remaining = math.ceil(remaining / FAN_IN)
        sums_rdd = (
            sums_rdd.repartition(remaining)
            .map(_decompress_sums)
            .mapPartitions(_sum_and_compress)
        )
    partial_sums = sums_rdd.collect()
    if remaining < num_partitions:
        sums_rdd.cleanShuffleDependencies()
    return reduce(iadd, map(_decompress_sums, partial_sums))


def _aggregate_partition(
    measure: Callable[..., np.ndarray], rows: Iterator[tuple]
) -> Iterator[tuple]:
    return _sum_and_compress(measure(*row).ravel() for row in rows)


def _sum_and_compress(parts: Iterator[np.ndarray]) -> Iterator[tuple]:
    """Sum the arrays and yield a sparse encoding for transfer, using int32 for values that fit."""
    _tune_worker()
    if (first := next(parts, None)) is not None:
        sums = reduce(iadd, parts, first)
        is_nonzero = sums != 0
        values = sums.take(np.flatnonzero(is_nonzero))
        overflow_idx = np.flatnonzero(np.abs(values) >= 2**31)
        overflow_values, values[overflow_idx] = values[overflow_idx], 0
        yield len(sums), np.packbits(is_nonzero), values.astype(
            np.int32
        ), overflow_idx, overflow_values


def _tune_worker() -> None:
    """Reduce GC and allocator overhead in a Python worker, which would dominate short tasks.

    The worker runs garbage collection after every task, scanning all objects from imported
    libraries unless they are frozen. Also, until a large array has been freed once, the allocator
    returns the memory of small arrays to the OS after every block.
    """
    if len(gc.get_objects()) > _GC_OBJECT_THRESHOLD:
        gc.collect()
        gc.freeze()
        np.empty(_WORKING_MEMORY_BYTES, np.uint8)


def _decompress_sums(part: tuple) -> np.ndarray:
    size, nonzero_bitmap, values, overflow_idx, overflow_values = part
    sums = np.zeros(size)
    nonzero_idx = np.flatnonzero(np.unpackbits(nonzero_bitmap).view(bool))
    sums[nonzero_idx] = values
    sums[nonzero_idx[overflow_idx]] = overflow_values
    return sums
