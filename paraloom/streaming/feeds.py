"""Streaming sources for the input tables, read from Parquet folders with explicit schemas."""

import math

from pyspark.sql import DataFrame, SparkSession

from paraloom.options import require
from paraloom.sources.folders import is_complete, require_path
from paraloom.sources.tables import SCHEMAS, table_path


def watch_folder(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream existing and new Parquet files in ``folder`` using the schema of table ``name``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_table(
    spark: SparkSession, data_dir: str, name: str, output_root: str, batch_count: int
) -> DataFrame:
    """Replay a stored table as roughly ``batch_count`` micro-batches to backfill a streaming job.

    A table with enough files is streamed in place. Otherwise its rows are first staged, unchanged and in order, as
    smaller files in ``inbox/`` under the output root. A resumed job reuses the staged files.
    """
    require(
        batch_count >= 1, f"the number of batches must be at least 1: {batch_count}"
    )
    source_path = table_path(data_dir, name)
    reader = spark.read.schema(SCHEMAS[name])
    require_path(spark, source_path, f"table {name}")
    table = reader.parquet(source_path)
    staging_path = f"{output_root}/inbox/{name}"
    if is_complete(spark, staging_path):
        source_path = staging_path
    elif len(table.inputFiles()) < max(2, batch_count):
        table.write.mode("overwrite").option(
            "maxRecordsPerFile", math.ceil(table.count() / batch_count)
        ).parquet(staging_path)
        source_path = staging_path
    return watch_folder(
        spark,
        source_path,
        name,
        max(1, len(reader.parquet(source_path).inputFiles()) // batch_count),
    )
