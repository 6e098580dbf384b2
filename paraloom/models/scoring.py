"""Topic inference and model evaluation for paragraphs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_position,
    col,
    count,
    exp,
    lit,
    try_divide,
    zip_with,
)

from paraloom.functions.gamma import digamma
from paraloom.functions.terms import word_to_term
from paraloom.models.blocks import Block
from paraloom.models.mixtures import (
    SCORING_TOLERANCE,
    Posterior,
    dirichlet_kl_divergence,
    elementwise_kl_terms,
)
from paraloom.models.term_matrix import TermMatrix
from paraloom.models.term_vectors import TermVectors
from paraloom.models.topic_model import TopicModel
from paraloom.operators.features import TermFrequencies, postings
from paraloom.operators.joins import LookupTable
from paraloom.options import ALL_SITES, BUCKET_COUNT, WORD_COUNTS
from paraloom.runtime import materialize

# Every Python worker holds its own copy of a replicated model, so models larger than a typical hashed one are joined.
_MAX_REPLICATED_TERMS = BUCKET_COUNT


class TopicScorer:
    """Reusable scorer for a topic model and its IDF weights. Out-of-vocabulary terms are ignored."""

    def __init__(self, model: TopicModel) -> None:
        if model.features.use_idf and "idf" not in model.table.columns:
            raise ValueError(
                "the model was stored without its IDF; give it one with with_idf"
            )
        scale = col("idf") if model.features.use_idf else lit(1.0)
        vectors_df = model.table.select(
            "term", array_append("weights", scale).alias("vector")
        )
        self._model = model
        self._vectors = TermVectors.of(
            vectors_df, model.topic_count + 1, _MAX_REPLICATED_TERMS
        )
        self._topic_totals = self._vectors.column_sums()[:-1]

    @classmethod
    def for_collection(cls, model: TopicModel, paragraphs: DataFrame) -> TopicScorer:
        """Create a scorer with IDF weights computed from ``paragraphs``."""
        return cls(model.with_idf(TermFrequencies.of(paragraphs, model.features)))

    def _infer(
        self,
        paragraphs: DataFrame,
        schema: str,
        **outputs: Callable[[Posterior], np.ndarray],
    ) -> DataFrame:
        totals = self._topic_totals
        prior = self._model.paragraph_prior

        def kernel(block: Block, term_vectors: np.ndarray) -> dict[str, np.ndarray]:
            weighted_block = block.scaled_by_term(term_vectors[:, -1])
            posterior = Posterior(
                weighted_block, term_vectors[:, :-1], totals, prior, SCORING_TOLERANCE
            )
            return {name: output_fn(posterior) for name, output_fn in outputs.items()}

        return TermMatrix.of_frequencies(
            paragraphs, self._model.features
        ).per_paragraph(self._vectors, kernel, schema)

    def shares(self, paragraphs: DataFrame) -> DataFrame:
        """Return the paragraphs with ``words`` replaced by the inferred topic ``shares``."""
        return self._infer(paragraphs, "shares array<double>", shares=Posterior.shares)

    def explain(self, paragraphs: DataFrame) -> DataFrame:
        """Return ``(label, word, occurrences, term)`` with the most likely ``topic`` for each word in its paragraph.

        ``probability`` is the posterior probability of that topic. Both are null for out-of-vocabulary terms.
        """
        totals = self._topic_totals
        width = self._model.topic_count
        log_weights_df = self._vectors.map(
            lambda rows: digamma(rows[:, :-1]) - digamma(totals), width
        ).to_frame()
        input_df = paragraphs.select("label", col("words").alias("kept"), "words")
        inferred_df = self._infer(
            input_df, "leanings array<double>", leanings=Posterior.expected_log_shares
        )
        words_df = postings(
            inferred_df.withColumnRenamed("kept", "words"), WORD_COUNTS
        ).withColumnRenamed("term", "word")
        sum_exp = aggregate(
            "logits", lit(0.0), lambda acc, logit: acc + exp(logit - col("top"))
        )
        return (
            LookupTable.measured(log_weights_df)
            .attach_to(
                words_df.withColumn(
                    "term", word_to_term(col("word"), self._model.features)
                ),
                "term",
                "left",
            )
            .withColumn(
                "logits",
                zip_with(
                    "leanings",
                    "vector",
                    lambda log_share, log_weight: log_share + log_weight,
                ),
            )
            .withColumn("top", array_max("logits"))
            .withColumns(
                {
                    "topic": (array_position("logits", col("top")) - 1).cast("int"),
                    "probability": 1 / sum_exp,
                }
            )
            .select("label", "word", "occurrences", "term", "topic", "probability")
        )

    def evaluate(self, paragraphs: DataFrame) -> DataFrame:
        """Return one row with the variational ``log_likelihood`` and ``log_perplexity`` over all paragraphs."""
        return (
            self._infer(
                paragraphs,
                "mass double, bound double",
                mass=Posterior.masses,
                bound=Posterior.bounds,
            )
            .agg(
                count("*").alias("paragraphs"),
                F.sum("mass").alias("mass"),
                F.sum("bound").alias("corpus_bound"),
            )
            .fillna(0.0)
            .withColumn(
                "log_likelihood", col("corpus_bound") - self._topic_divergence()
            )
            .withColumn(
                "log_perplexity", try_divide(-col("log_likelihood"), col("mass"))
            )
        )

    def fit_by_site(self, paragraphs: DataFrame) -> DataFrame:
        """Return the term log-likelihood given each paragraph's topic shares, per site and for ``ALL_SITES``."""
        outputs = {
            "mass": Posterior.masses,
            "log_likelihood": Posterior.log_likelihoods,
        }
        sum_exprs = [F.sum(name).alias(name) for name in ("paragraphs", *outputs)]
        scores_df = self._infer(
            paragraphs.select("site", "words"),
            "mass double, log_likelihood double",
            **outputs,
        )
        by_site_df = materialize(
            scores_df.withColumn("paragraphs", lit(1)).groupBy("site").agg(*sum_exprs)
        )
        overall_df = by_site_df.agg(lit(ALL_SITES).alias("site"), *sum_exprs).fillna(0)
        log_perplexity = try_divide(-col("log_likelihood"), col("mass"))
        return by_site_df.unionByName(overall_df).withColumn(
            "log_perplexity", log_perplexity
        )

    def _topic_divergence(self) -> float:
        """Sum the topics' KL divergence from the prior over the model's terms, excluding unused hash buckets."""
        prior = self._model.word_prior
        *kl_sums, term_count = self._vectors.total(
            lambda rows: np.append(
                elementwise_kl_terms(rows[:, :-1], prior).sum(axis=0), len(rows)
            )
        )
        if not term_count:
            return 0.0
        return float(
            dirichlet_kl_divergence(
                np.array(kl_sums), self._topic_totals, term_count * prior
            ).sum()
        )
