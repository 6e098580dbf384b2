"""Per-file tables, updated incrementally from the crawler's change log.

Every changed file keeps a row with the version of its latest change, even if it was deleted or has no text.
That row prevents a late-arriving older change from overwriting or restoring the file. Versions are also stored in
a separate narrow table, so applying changes never scans the stored contents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from paraloom.functions.arrays import term_counts
from paraloom.functions.terms import words_to_terms
from paraloom.operators.changes import (
    VERSION_COLUMNS,
    get_latest_changes,
    is_put,
    filter_newer_changes,
)
from paraloom.operators.features import bucket_counts_to_tfidf
from paraloom.operators.ingest import ingest_files
from paraloom.operators.joins import LookupTable, total_bytes
from paraloom.operators.segmenter import Segmenter
from paraloom.options import BUCKET_COUNT, FeatureOptions, TextOptions
from paraloom.runtime import materialize_with_metrics, repartition_if_small
from paraloom.sources.batch_tables import UpsertTable


class _FileStore:
    """Base store keyed by ``file_path``. Subclasses define the rows written for each change."""

    def __init__(self, spark: SparkSession, path: str, columns: str) -> None:
        version_schema = "file_path string, changed_at timestamp, change_id bigint"
        self._table = UpsertTable(
            spark, path, "file_path", f"{version_schema}, {columns}"
        )
        self._versions = UpsertTable(
            spark, f"{path}/versions", "file_path", version_schema
        )

    def apply(self, changes: DataFrame) -> int:
        """Upsert changes newer than the stored versions and return the number of files affected. Idempotent."""
        updates, metrics = materialize_with_metrics(
            get_latest_changes(changes),
            files=count("*"),
            path_bytes=total_bytes(changes.select("file_path")),
        )
        batch_id = self._record_versions()
        if batch_id:
            paths = LookupTable(updates.select("file_path"), metrics["path_bytes"])
            versions = paths.attach_to_unique(
                self._versions.read_unmerged(), "file_path", "left_semi"
            )
            updates, metrics = materialize_with_metrics(
                filter_newer_changes(updates, versions), files=count("*")
            )
        if metrics["files"]:
            self._table.upsert(self._rows_for(updates), batch_id)
            self._versions.upsert(updates, batch_id)
        return metrics["files"]

    def _record_versions(self) -> int:
        """Backfill versions missing after an initial load or an interrupted run, and return the next batch ID."""
        next_batch_id = self._table.next_batch()
        for batch_id in range(self._versions.next_batch(), next_batch_id):
            versions = self._table.read_batch(batch_id).select(
                "file_path", *VERSION_COLUMNS
            )
            self._versions.upsert(
                versions.dropna("all", subset=list(VERSION_COLUMNS)).distinct(),
                batch_id,
            )
        return next_batch_id

    def _rows_for(self, changes: DataFrame) -> DataFrame:
        return changes


class LatestChangeStore(_FileStore):
    """Stores the latest change for each changed file, including its raw bytes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "change_kind string, raw_bytes binary")

    def read(self) -> DataFrame:
        return self._table.read()


class _ParsedStore(_FileStore):
    """Stores one row per paragraph, plus a null-label version row per changed file. Only new versions are parsed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        segmenter: Segmenter,
        options: TextOptions,
    ) -> None:
        super().__init__(spark, path, f"label string, {columns}")
        self._segmenter = segmenter
        self._options = options

    def _parse(self, files: DataFrame) -> DataFrame:
        return ingest_files(files, self._segmenter, self._options, keep=VERSION_COLUMNS)

    def _rows_for(self, changes: DataFrame) -> DataFrame:
        paragraphs = self._parse(
            repartition_if_small(changes, "file_path").filter(is_put())
        )
        return paragraphs.unionByName(
            changes.select("file_path", *VERSION_COLUMNS), allowMissingColumns=True
        )

    def _paragraphs(self) -> DataFrame:
        return self._table.read().filter(isnotnull("label"))


class ParagraphStore(_ParsedStore):
    """Stores the paragraphs and words of the current version of each file."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        segmenter: Segmenter,
        options: TextOptions = TextOptions(),
    ) -> None:
        super().__init__(
            spark, path, "paragraph string, words array<string>", segmenter, options
        )

    def read(self) -> DataFrame:
        return self._paragraphs().select("label", "change_id", "paragraph", "words")


class FeatureStore(_ParsedStore):
    """Stores the hashed features of the current version of each file.

    Only bucket counts are stored. The IDF changes with every update and is applied at read time, so an update
    never rewrites the rows of unchanged files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        segmenter: Segmenter,
        options: TextOptions = TextOptions(),
        bucket_count: int = BUCKET_COUNT,
    ) -> None:
        super().__init__(
            spark,
            path,
            "counts array<struct<term: bigint, occurrences: int>>",
            segmenter,
            options,
        )
        self._features = FeatureOptions(bucket_count)

    def _parse(self, files: DataFrame) -> DataFrame:
        return (
            super()
            ._parse(files)
            .withColumn(
                "counts", term_counts(words_to_terms(col("words"), self._features))
            )
        )

    def initialize(self, files: DataFrame) -> None:
        """Run the initial feature load, unless the store is already populated."""
        if not self._table.next_batch():
            null_version = {
                "changed_at": lit(None).cast("timestamp"),
                "change_id": lit(None).cast("long"),
            }
            self._table.upsert(self._parse(files.withColumns(null_version)), 0)

    def read(self) -> DataFrame:
        """Return ``(label, bucket, tf, tfidf)`` computed over the current paragraphs."""
        return bucket_counts_to_tfidf(self._paragraphs())
