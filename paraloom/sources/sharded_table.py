"""A hash-sharded table that supports key lookups without a full scan."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod

from paraloom.functions.text import is_one_of
from paraloom.runtime import shuffle_partitions, create_small_dataframe
from paraloom.sources.folders import list_child_names, is_complete

# Maximum number of keys for predicate pushdown, which lets the Parquet reader skip row groups and pages.
_MAX_PUSHED_KEYS = 2_000


@dataclass(frozen=True)
class ShardedTable:
    """Parquet files sorted by ``key`` and hash-partitioned on it into ``shards=N/shard=I`` folders.

    N is the writing session's shuffle partition count, so shard size stays stable as the cluster and its data grow.
    """

    spark: SparkSession
    path: str
    key: str
    schema: str

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table using a single shuffle. Rebalancing splits a hot key's shard across multiple tasks."""
        self.replace_clustered(df.hint("rebalance", self.key))

    def replace_clustered(self, df: DataFrame, *extra_sort_keys: str) -> None:
        """Overwrite the table without a shuffle. Produces many small files unless ``df`` is partitioned by the key."""
        shard_count = shuffle_partitions(self.spark)
        sharded = df.withColumns(
            {"shards": lit(shard_count), "shard": self._shard(shard_count)}
        )
        writer = sharded.sortWithinPartitions(
            "shards", "shard", self.key, *extra_sort_keys
        ).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "static").partitionBy(
            "shards", "shard"
        ).parquet(self.path)

    def exists(self) -> bool:
        return is_complete(self.spark, self.path)

    def read(self) -> DataFrame:
        return self._scan([self.path])

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose key is in ``keys_df``. Other shards are pruned before file listing."""
        layout_dir = next(
            (
                name
                for name in list_child_names(self.spark, self.path)
                if name.startswith("shards=")
            ),
            None,
        )
        if layout_dir is None:
            return self.read()
        shard_expr = self._shard(int(layout_dir.removeprefix("shards=")))
        shard_by_key = dict(
            keys_df.select(self.key, shard_expr).distinct().take(_MAX_PUSHED_KEYS + 1)
        )
        can_push_down = len(shard_by_key) <= _MAX_PUSHED_KEYS
        shards = (
            shard_by_key.values()
            if can_push_down
            else keys_df.agg(collect_set(shard_expr)).first()[0]
        )
        shard_dirs = set(list_child_names(self.spark, f"{self.path}/{layout_dir}")) & {
            f"shard={shard}" for shard in shards
        }
        df = self._scan(
            [f"{self.path}/{layout_dir}/{name}" for name in sorted(shard_dirs)]
        )
        return df.filter(is_one_of(self.key, shard_by_key)) if can_push_down else df

    def _shard(self, shard_count: int) -> Column:
        return pmod(F.hash(self.key), shard_count)

    def _scan(self, folders: list[str]) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"no complete table at {self.path}")
        if not folders:
            return create_small_dataframe(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(*folders)
        )
