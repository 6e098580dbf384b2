"""Incrementally written tables, stored as one directory per batch.

A batch is visible only after Spark marks it complete, and a retried batch overwrites its own directory. Writes are
therefore idempotent: a job can resume from any point without losing or duplicating rows.
"""

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from paraloom.operators.joins import LookupTable
from paraloom.runtime import create_small_dataframe
from paraloom.sources.folders import list_child_names, folder_bytes, is_complete
from paraloom.sources.sinks import read_json_lines, write_json_lines


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch={batch_id:08d}"


def list_completed_batches(
    spark: SparkSession, path: str, before: int | None = None
) -> list[int]:
    """Return the completed batch IDs under ``path`` in ascending order. Only the latest batches can be incomplete."""
    matches = (
        re.fullmatch(r"batch=(\d+)", name) for name in list_child_names(spark, path)
    )
    batch_ids = sorted(
        int(match[1])
        for match in matches
        if match and (before is None or int(match[1]) < before)
    )
    while batch_ids and not is_complete(spark, batch_folder(path, batch_ids[-1])):
        batch_ids.pop()
    return batch_ids


@dataclass(frozen=True)
class AppendTable:
    """An append-only JSON Lines table, written one batch at a time."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        write_json_lines(df, batch_folder(self.path, batch_id))

    def read(self) -> DataFrame:
        paths = [
            batch_folder(self.path, batch_id)
            for batch_id in list_completed_batches(self.spark, self.path)
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return read_json_lines(self.spark, paths, self.schema)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read Parquet table in which each batch replaces all earlier rows with matching keys.

    Each batch writes only its own rows as a delta. Every ``snapshot_interval`` batches the table is compacted into
    ``snapshots/``, but only if the deltas since the last snapshot exceed half its size. This keeps compaction cost
    proportional to the changes, regardless of table size. Reads then skip the directories that the snapshot covers.
    """

    spark: SparkSession
    path: str
    key: str
    schema: str
    snapshot_interval: int = 20

    def next_batch(self) -> int:
        return max(self._folders(), default=-1) + 1

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        self._write(df, self.path, batch_id)
        if batch_id and batch_id % self.snapshot_interval == 0:
            base_size, *delta_sizes = (
                folder_bytes(self.spark, path) for path in self._folders().values()
            )
            if 2 * sum(delta_sizes) > base_size:
                self._write(self.read(), self._snapshots, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest rows for each key, considering only batch IDs below ``before`` if provided."""
        paths = list(self._folders(before).values())
        df = self._scan(paths)
        if len(paths) > 1:
            latest_batches = LookupTable.measured(
                self._scan(paths[1:])
                .groupBy(self.key)
                .agg(F.max("_batch").alias("_newest"))
            )
            df = latest_batches.attach_to(df, self.key, "left").filter(
                col("_batch") == coalesce("_newest", "_batch")
            )
        return df.select(self._columns)

    def read_unmerged(self) -> DataFrame:
        """Read without merging. Cheaper than ``read``, but the result may also include superseded rows."""
        return self._scan(list(self._folders().values())).select(self._columns)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows written by a single batch."""
        return self._scan([batch_folder(self.path, batch_id)]).select(self._columns)

    @property
    def _snapshots(self) -> str:
        return f"{self.path}/snapshots"

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _folders(self, before: int | None = None) -> dict[int, str]:
        """Return the paths of the latest snapshot, if any, and subsequent batches, keyed by ascending batch ID."""
        snapshot_id = max(
            list_completed_batches(self.spark, self._snapshots, before), default=-1
        )
        base = (
            {snapshot_id: batch_folder(self._snapshots, snapshot_id)}
            if snapshot_id >= 0
            else {}
        )
        delta_ids = (
            batch_id
            for batch_id in list_completed_batches(self.spark, self.path, before)
            if batch_id > snapshot_id
        )
        return base | {
            batch_id: batch_folder(self.path, batch_id) for batch_id in delta_ids
        }

    def _write(self, df: DataFrame, parent_dir: str, batch_id: int) -> None:
        batch_df = df.select(*self._columns, lit(batch_id).cast("long").alias("_batch"))
        batch_df.write.mode("overwrite").parquet(batch_folder(parent_dir, batch_id))

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = f"{self.schema}, _batch bigint"
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], schema)
        )
