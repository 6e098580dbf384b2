"""Output sinks. Every writer overwrites its previous output, so jobs are safe to rerun."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}
_PROPERTIES_KEY = "paraloom"


def write_json_lines(df: DataFrame, folder: str) -> None:
    df.write.mode("overwrite").options(**_JSON_OPTIONS).json(folder)


def read_json_lines(
    spark: SparkSession, folders: str | list[str], schema: StructType | str
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(folders)
    )


def write_report(spark: SparkSession, metrics: dict[str, Any], folder: str) -> None:
    """Write ``metrics`` as a single JSON line."""
    report = spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in metrics.items())
    )
    write_json_lines(report, folder)


def write_text_lines(df: DataFrame, line: Column, folder: str) -> None:
    df.select(line).write.mode("overwrite").text(folder)


def write_table(
    df: DataFrame, folder: str, properties: dict[str, Any] | None = None
) -> DataFrame:
    """Write a Parquet table and return a DataFrame over the written files.

    ``properties`` are stored as schema metadata in every file's footer, so they always stay in sync with the data.
    """
    if properties:
        df = df.withMetadata(df.columns[0], {_PROPERTIES_KEY: properties})
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def table_properties(table: DataFrame) -> dict[str, Any]:
    """Return the properties stored by ``write_table``, or an empty dict if there are none."""
    return table.schema[0].metadata.get(_PROPERTIES_KEY, {})
