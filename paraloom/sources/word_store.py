"""A persisted index that keeps paragraph text, so a new dictionary can be applied without the source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, size

from paraloom.functions.arrays import term_counts
from paraloom.functions.terms import words_to_terms
from paraloom.operators.features import bucket_counts_to_tfidf
from paraloom.operators.ingest import file_paragraphs
from paraloom.operators.segmenter import Segmenter
from paraloom.options import HASHED_TFIDF, TextOptions
from paraloom.runtime import materialize_with_metrics
from paraloom.sources.batch_tables import UpsertTable

_COLUMNS = "label string, paragraph string, words array<string>, counts array<struct<term: bigint, occurrences: int>>"


class WordStore:
    """Stores each paragraph with its words and bucket counts.

    Paragraphs without words are retained, since a different dictionary may find words in them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(spark, path, "label", _COLUMNS)

    def initialize(
        self,
        files: DataFrame,
        segmenter: Segmenter,
        options: TextOptions = TextOptions(),
    ) -> None:
        """Parse and store the files, unless the store is already populated."""
        if not self._table.next_batch():
            self._store(segmenter.cut(file_paragraphs(files, options), "paragraph"))

    def recut(self, segmenter: Segmenter) -> int:
        """Re-segment the paragraphs, upsert those whose words changed, and return their count. Idempotent."""
        stored = self._table.read().select(
            "label", "paragraph", col("words").alias("stored_words")
        )
        changed, metrics = materialize_with_metrics(
            segmenter.cut(stored, "paragraph").filter(
                col("words") != col("stored_words")
            ),
            paragraphs=count("*"),
        )
        if metrics["paragraphs"]:
            self._store(changed)
        return metrics["paragraphs"]

    def paragraphs(self, as_initialized: bool = False) -> DataFrame:
        """Return the paragraphs that have words. With ``as_initialized``, read the snapshot before any ``recut``."""
        return self._table.read(before=1 if as_initialized else None).filter(
            size("words") > 0
        )

    def features(self) -> DataFrame:
        """Return ``(label, bucket, tf, tfidf)``. The IDF is applied at read time, since any update changes it."""
        return bucket_counts_to_tfidf(self.paragraphs())

    def _store(self, segmented: DataFrame) -> None:
        with_counts = segmented.withColumn(
            "counts", term_counts(words_to_terms(col("words"), HASHED_TFIDF))
        )
        self._table.upsert(with_counts, self._table.next_batch())
