"""Spark session setup, shared scratch storage, and checkpointing and partitioning helpers."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_SETTING = "spark.paraloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 << 20
_MAX_SKEW_RATIO = 1.5
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    master: str | None = None, settings: dict[str, Any] | None = None
) -> SparkSession:
    """Build a SparkSession with defaults tuned for this library. Any other session also works."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Use RocksDB because streaming state has one row per word or paragraph and would not fit in the executor heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Training and streaming rerun the same plans; these settings let them reuse generated code and Python workers.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("paraloom").config(
        map=defaults | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark) and not spark.conf.get(_PARTITIONS_SETTING, None):
        spark.conf.set(_PARTITIONS_SETTING, core_count(spark))
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes. Larger tables use a shuffle join."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_PARTITIONS_SETTING))


def checkpoint_root(spark: SparkSession) -> str:
    """Return the application's shared checkpoint directory. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="paraloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{checkpoint_root(spark)}/work-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_root: str | None) -> str:
    """Return the job's output directory: ``output_root`` if provided, otherwise a new scratch path."""
    return output_root.rstrip("/") if output_root else new_scratch_path(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` into a reliable checkpoint that survives executor loss."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and clean up its shuffle files immediately instead of waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        # Spark reads this setting at DataFrame creation, so create a new one with select("*").
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the named aggregate metrics in the same pass. Metrics over empty input are 0."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    values = observation.get
    return materialized_df, {name: values[name] or 0 for name in metrics}


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores by its unique ``key``; a large one already has enough partitions.

    Small files may contain only one row group each, which would limit expensive per-row work to a few tasks.
    """
    num_cores = core_count(df.sparkSession)
    return (
        df
        if df.rdd.getNumPartitions() >= 2 * num_cores
        else df.repartition(num_cores, key)
    )


def has_balanced_partitions(df: DataFrame) -> bool:
    """Return True if no partition of ``df`` far exceeds the mean rows per core, so a shuffle would gain little.

    Spark reads even gigabytes of input as roughly one partition per core, so the partition count alone is not enough.
    """
    partition_sizes = (
        df.select(spark_partition_id().alias("split")).groupBy("split").count()
    )
    max_rows, total_rows = partition_sizes.agg(F.max("count"), F.sum("count")).first()
    return bool(total_rows) and max_rows <= _MAX_SKEW_RATIO * total_rows / core_count(
        df.sparkSession
    )


def create_small_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid launching Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def require_columns(df: DataFrame, columns: list[str], source_name: str) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{source_name} lacks the column(s) {', '.join(missing)}")
