"""Crawler change log processing. The latest change per file wins, even with out-of-order or duplicate delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, struct, substring_index

from paraloom.operators.joins import LookupTable
from paraloom.operators.ranking import top_n_per_group

VERSION_COLUMNS = ("changed_at", "change_id")


def _version() -> Column:
    return struct(*VERSION_COLUMNS)


def is_put() -> Column:
    return col("change_kind") == "put"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each file. Each task shuffles only one version of a frequently changed file."""
    return top_n_per_group(
        changes, ["file_path"], [desc(name) for name in VERSION_COLUMNS], 1, "_rank"
    ).drop("_rank")


def filter_newer_changes(changes: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Keep changes that are newer than every stored row for their file. Unversioned stored rows count as oldest."""
    stored_versions = stored_df.groupBy("file_path").agg(
        F.max(_version()).alias("_stored")
    )
    is_newer = isnull("_stored") | (_version() > col("_stored"))
    return (
        changes.join(stored_versions, "file_path", "left")
        .filter(is_newer)
        .drop("_stored")
    )


def apply_changes(files: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to ``files``, adding each remaining file's ``status`` and the applied ``change_id``."""
    changed_paths = LookupTable.measured(latest_changes.select("file_path"))
    unchanged_df = changed_paths.remove_from_unique(files, "file_path").withColumn(
        "status", lit("kept")
    )
    matched_paths = changed_paths.attach_to_unique(
        files.select("file_path"), "file_path", "left_semi"
    )
    upserts = (
        changed_paths.derive(matched_paths.withColumn("status", lit("replaced")))
        .attach_to_unique(latest_changes.filter(is_put()), "file_path", "left")
        .fillna({"status": "added"})
        .withColumns(
            {
                "site": substring_index("file_path", "/", 1),
                "modified_at": col("changed_at"),
            }
        )
    )
    return unchanged_df.unionByName(
        upserts.select(*unchanged_df.columns, "change_id"), allowMissingColumns=True
    )
