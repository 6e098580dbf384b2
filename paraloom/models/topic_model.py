"""A topic model backed by a DataFrame with one row per term, with support for saving and loading."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    transform,
    zip_with,
)

from paraloom.functions.arrays import elementwise_sum
from paraloom.functions.terms import smoothed_idf
from paraloom.models.mixtures import Prior
from paraloom.operators.features import TermFrequencies
from paraloom.operators.ranking import number_rows
from paraloom.options import HASHED_TFIDF, FeatureOptions, TrainingOptions
from paraloom.runtime import require_columns
from paraloom.sources import spark_ml
from paraloom.sources.folders import require_path
from paraloom.sources.sinks import table_properties, write_table
from paraloom.sources.spark_ml import SavedLda
from paraloom.sources.tables import table_path

# Replaces zero weights, whose expected logarithm is not finite.
_EPSILON = 1e-12


@dataclass(frozen=True)
class TopicModel:
    """A topic model. ``table`` has a unique ``term``, positive per-topic ``weights`` and optional training ``idf``."""

    table: DataFrame
    features: FeatureOptions
    topic_count: int
    paragraph_prior: Prior = TrainingOptions.paragraph_prior
    word_prior: float = TrainingOptions.word_prior

    @classmethod
    def trained(
        cls, table: DataFrame, features: FeatureOptions, options: TrainingOptions
    ) -> TopicModel:
        return cls(
            table,
            features,
            options.topic_count,
            options.paragraph_prior,
            options.word_prior,
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        features: FeatureOptions = HASHED_TFIDF,
        vocabulary: DataFrame | None = None,
    ) -> TopicModel:
        """Load a model, raising ``ValueError`` if its feature options do not match ``features``.

        ``path`` may hold the output of ``save``, a plain ``(bucket_no, weights)`` table over the default hashed
        features, or a Spark ML LDA model. A Spark ML model is assumed to use hashed features unless a
        ``(word, word_id)`` ``vocabulary`` is given.
        """
        require_path(spark, path, "topic model")
        if spark_ml.is_model_folder(spark, path):
            model = cls._from_spark_ml(
                spark_ml.read_lda(spark, path), features, vocabulary
            )
        else:
            model = cls._read(spark, path)
        if model.features != features:
            raise ValueError(
                f"the model at {path} was made for {model.features}, not for {features}"
            )
        return model

    @classmethod
    def _read(cls, spark: SparkSession, path: str) -> TopicModel:
        table = spark.read.parquet(path)
        settings = dict(table_properties(table))
        features = FeatureOptions(**settings.pop("features", {}))
        require_columns(
            table, [_term_column(features), "weights"], f"the topic model at {path}"
        )
        if not settings:
            first_row = table.select(F.size("weights")).first()
            settings = {
                "topic_count": (
                    first_row[0] if first_row else TrainingOptions.topic_count
                )
            }
        return cls(
            table.withColumnRenamed(_term_column(features), "term"),
            features,
            **settings,
        )

    @classmethod
    def _from_spark_ml(
        cls, lda: SavedLda, features: FeatureOptions, vocabulary: DataFrame | None
    ) -> TopicModel:
        table = lda.weights.withColumn(
            "weights", transform("weights", lambda w: greatest(w, lit(_EPSILON)))
        )
        if vocabulary is not None:
            size, max_id = vocabulary.agg(count("*"), F.max("word_id")).first()
            if not size == lda.feature_count == (max_id or 0) + 1:
                raise ValueError(
                    f"the model has {lda.feature_count} features, the vocabulary {size} up to {max_id}"
                )
            table = table.toDF("word_id", "weights").join(vocabulary, "word_id")
            table = table.select(col("word").alias("term"), "word_id", "weights")
        model_features = replace(
            features, bucket_count=lda.feature_count if vocabulary is None else None
        )
        return cls(
            table, model_features, lda.topic_count, lda.paragraph_prior, lda.word_prior
        )

    def save(self, path: str) -> TopicModel:
        """Overwrite ``path`` with this model and its options, and return the saved copy.

        A model over exact words is saved with its vocabulary. Unless the table already has ids, each word is assigned
        a contiguous, zero-based ``word_id`` in code point order.
        """
        table = self.table
        if not self.features.hashed and "word_id" not in table.columns:
            table = number_rows(table, [], [col("term")], "word_id", start=0)
        settings = {
            "features": asdict(self.features),
            "topic_count": self.topic_count,
            "paragraph_prior": self.paragraph_prior,
            "word_prior": self.word_prior,
        }
        term_col = _term_column(self.features)
        saved_df = write_table(
            table.withColumnRenamed("term", term_col), path, settings
        )
        return replace(self, table=saved_df.withColumnRenamed(term_col, "term"))

    def with_idf(self, frequencies: TermFrequencies) -> TopicModel:
        """Return the model with the IDF of the given corpus. Terms missing from it get a document frequency of 0."""
        doc_freqs = frequencies.terms.derive(
            frequencies.terms.frame.select("term", "df")
        )
        idf = smoothed_idf(coalesce("df", lit(0)), frequencies.paragraph_count)
        return replace(
            self,
            table=doc_freqs.attach_to(self.table, "term", "left")
            .withColumn("idf", idf)
            .drop("df"),
        )

    def with_probabilities(self) -> DataFrame:
        """Return the table with a ``probabilities`` column: each term's weights normalized by the topic totals."""
        topic_totals = self.table.agg(
            elementwise_sum("weights", self.topic_count)
        ).first()[0]
        divisors = lit(topic_totals).cast("array<double>")
        return self.table.withColumn(
            "probabilities", zip_with("weights", divisors, lambda w, total: w / total)
        )


def _term_column(features: FeatureOptions) -> str:
    return "bucket_no" if features.hashed else "word"


def read_stored_model(spark: SparkSession, data_dir: str) -> TopicModel:
    """Load the topic model stored with the input tables in ``data_dir``."""
    return TopicModel.load(spark, table_path(data_dir, "topic_model"))
