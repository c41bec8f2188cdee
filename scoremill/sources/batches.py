"""Tables with atomic batch commits, which stay readable after an interrupted write.

Each batch is a numbered directory that becomes visible only once its commit marker exists. Batches
that are already committed are skipped, so retrying a job or replaying a stream is idempotent.
Concurrent writers are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scoremill.functions.sql import aggregate
from scoremill.operators.ranking import get_latest_per_key
from scoremill.sources import files


class BatchTable:
    """An append-only table written in batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        schema: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.schema = schema
        self._written: list[tuple[str, int]] = []

    def next_batch(self) -> int:
        """Return the next batch ID, or 0 if the table does not exist yet."""
        return max(self._committed("batch"), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Commit ``df`` under ``batch_id``, which defaults to the next batch ID."""
        self._commit(df, "batch", self.next_batch() if batch_id is None else batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``."""
        return self._read("batch", self._committed("batch", before)).drop("batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a single batch."""
        return self._read("batch", [batch_id]).drop("batch")

    def totals(self, key: str) -> DataFrame:
        """Sum each column of a table of counts across all batches, grouped by ``key``."""
        df = self.read()
        return aggregate(
            df.groupBy(key), **{c: f"sum({c})" for c in df.columns if c != key}
        )

    def _committed(self, kind: str, before: int | None = None) -> list[int]:
        batch_ids = sorted(
            map(
                int,
                files.list_visible_names(self.spark, f"{self.path}/_committed/{kind}"),
            )
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def _commit(self, df: DataFrame, kind: str, batch_id: int) -> None:
        marker_path = f"{self.path}/_committed/{kind}/{batch_id}"
        if not files.exists(self.spark, marker_path):
            df.write.save(
                f"{self.path}/{kind}={batch_id}", self.file_format, "overwrite"
            )
            files.write_json(self.spark, marker_path, {})
            self._written.append((kind, batch_id))

    def _read(self, kind: str, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            raise FileNotFoundError(
                f"Nothing has been written to the table {self.path} yet."
            )
        paths = [f"{self.path}/{kind}={batch_id}" for batch_id in batch_ids]
        return self.spark.read.load(
            paths, self.file_format, self.schema, basePath=self.path
        )


class KeyedTable(BatchTable):
    """A merge-on-read table where later batches replace earlier rows with the same non-null key.

    An upsert writes only the changed rows, and reads merge them into the latest snapshot. To keep
    reads cheap, the table is compacted into a new snapshot every ``compact_every`` batches. The
    writer then deletes its own writes that predate the previous snapshot, which is retained
    because readers may still be using it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.compact_every = compact_every

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``df``, which must contain at most one row per key."""
        batch_id = self.next_batch() if batch_id is None else batch_id
        super().write(df, batch_id)
        if batch_id and batch_id % self.compact_every == 0:
            self._commit(self.read(before=batch_id + 1), "snapshot", batch_id)
            self._remove_superseded()

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally limited to batch IDs less than ``before``."""
        batch_ids = self._committed("batch", before)
        snapshot_ids = self._committed("snapshot", before)
        kind, base_ids = (
            ("snapshot", snapshot_ids[-1:])
            if snapshot_ids
            else ("batch", batch_ids[:1])
        )
        base_df = self._read(kind, base_ids).drop(kind)
        update_ids = [batch_id for batch_id in batch_ids if batch_id > base_ids[0]]
        if not update_ids:
            return base_df
        updates_df = self._read("batch", update_ids)
        latest_df = get_latest_per_key(updates_df, self.keys, "batch").drop("batch")
        return (
            base_df.join(updates_df, self.keys, "left_anti")
            .unionByName(latest_df)
            .select(base_df.columns)
        )

    def _remove_superseded(self) -> None:
        previous_snapshot_id = max(self._committed("snapshot")[:-1], default=0)
        for kind, batch_id in self._written:
            if batch_id < previous_snapshot_id:
                files.remove(self.spark, f"{self.path}/_committed/{kind}/{batch_id}")
                files.remove(self.spark, f"{self.path}/{kind}={batch_id}")
        self._written = [
            entry for entry in self._written if entry[1] >= previous_snapshot_id
        ]
