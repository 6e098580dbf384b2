"""Model selection: choose the number of topics and measure topic stability across random seeds."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, ln, try_divide

from paraloom.functions.arrays import collect_in_order, elementwise_sum
from paraloom.functions.matrices import as_matrix, divide_or_zero
from paraloom.models.blocks import Block
from paraloom.models.diagnostics import top_terms
from paraloom.models.mixtures import estimate_map_shares
from paraloom.models.term_matrix import TermMatrix
from paraloom.models.term_vectors import TermVectors
from paraloom.models.topic_model import TopicModel
from paraloom.models.training import (
    build_topic_model,
    get_topic_slices,
    train_models_jointly,
)
from paraloom.operators.features import TermFrequencies
from paraloom.operators.vocabulary import count_words
from paraloom.options import WORD_COUNTS, WORD_TFIDF, TrainingOptions, require
from paraloom.runtime import create_small_dataframe


def _every_other_word(offset: int) -> Column:
    return F.filter("words", lambda _, i: i % 2 == offset)


def _completion_scores(
    test_df: DataFrame, weights: TermVectors, runs: Sequence[TrainingOptions]
) -> tuple[int, int, list[float | None]]:
    """Evaluate document completion: predict the words at even positions (1-based) from those at odd positions.

    Returns the paragraph count, the scored word count, and the held-out perplexity of each model.
    """
    topic_slices = get_topic_slices(runs)
    totals = weights.column_sums()
    prior = runs[0].paragraph_prior
    tolerance = runs[0].mixture_tolerance

    def infer_shares(block: Block, rows: np.ndarray) -> dict[str, np.ndarray]:
        shares = [
            estimate_map_shares(block, rows[:, cols] / totals[cols], prior, tolerance)
            for cols in topic_slices
        ]
        return {"shares": np.hstack(shares)}

    def score_held_out(block: Block, rows: np.ndarray) -> dict[str, np.ndarray]:
        shares = as_matrix(block.paragraphs.field("shares"), len(totals))
        model_probs = [
            block.entry_products(shares[:, cols], rows[:, cols] / totals[cols])
            for cols in topic_slices
        ]
        log_probs = [
            block.row_sums(block.values * np.log(probs)) for probs in model_probs
        ]
        return {
            "scored": block.row_sums(block.values),
            "logs": np.column_stack(log_probs),
        }

    split_df = test_df.select(
        _every_other_word(1).alias("held_out"), _every_other_word(0).alias("words")
    )
    shares_df = TermMatrix.of_frequencies(split_df, WORD_COUNTS).per_paragraph(
        weights, infer_shares, "shares array<double>"
    )
    held_out = TermMatrix.of_frequencies(
        shares_df.withColumnRenamed("held_out", "words"), WORD_COUNTS
    )
    paragraph_count, word_count, log_probs = (
        held_out.per_paragraph(
            weights, score_held_out, "scored double, logs array<double>"
        )
        .agg(
            F.count("*"),
            F.sum("scored").cast("long"),
            elementwise_sum("logs", len(runs)),
        )
        .first()
    )
    return (
        paragraph_count,
        word_count or 0,
        [
            float(np.exp(-total / word_count)) if word_count else None
            for total in log_probs
        ],
    )


def _baseline_perplexity(train_df: DataFrame, test_df: DataFrame) -> float | None:
    """Return the perplexity of the words scored by ``_completion_scores`` under a unigram model of ``train_df``."""
    train_counts = count_words(train_df.select("words")).toDF("word", "seen")
    test_counts = count_words(test_df.select(_every_other_word(1).alias("words"))).toDF(
        "word", "predicted"
    )
    mean_log_count = try_divide(
        F.sum(col("predicted") * ln("seen")), F.sum("predicted")
    )
    return (
        train_counts.join(test_counts, "word", "left")
        .agg(F.sum("seen") / exp(mean_log_count))
        .first()[0]
    )


def compare_topic_counts(
    train_df: DataFrame,
    test_df: DataFrame,
    topic_counts: Sequence[int],
    options: TrainingOptions,
) -> tuple[DataFrame, TopicModel]:
    """Fit a model on word counts for each topic count; return the held-out evaluation report and the best model."""
    runs = [replace(options, topic_count=count) for count in sorted(set(topic_counts))]
    frequencies = TermFrequencies.of(train_df, WORD_COUNTS)
    weights = train_models_jointly(train_df, WORD_COUNTS, frequencies, runs)
    test_count, scored_word_count, perplexities = _completion_scores(
        test_df, weights, runs
    )
    baseline = _baseline_perplexity(train_df, test_df)
    best_index = int(np.argmin(perplexities)) if scored_word_count else 0
    report_df = create_small_dataframe(
        train_df.sparkSession,
        [
            (
                run.topic_count,
                frequencies.paragraph_count,
                test_count,
                scored_word_count,
                baseline,
                perplexity,
                i == best_index,
            )
            for i, (run, perplexity) in enumerate(zip(runs, perplexities))
        ],
        "topic_count int, train_paragraphs bigint, test_paragraphs bigint, scored_words bigint,"
        " baseline double, perplexity double, chosen boolean",
    )
    cols = get_topic_slices(runs)[best_index]
    return report_df, build_topic_model(
        weights.columns(cols.start, cols.stop),
        WORD_COUNTS,
        frequencies,
        runs[best_index],
    )


def match_topics(similarity: np.ndarray) -> np.ndarray:
    """Greedily match rows to columns one-to-one, most similar first, and return each row's match similarity."""
    remaining = similarity.copy()
    match_scores = np.zeros(len(similarity))
    for _ in range(len(similarity)):
        row, column = np.unravel_index(remaining.argmax(), remaining.shape)
        match_scores[row] = remaining[row, column]
        remaining[row, :] = remaining[:, column] = -1
    return match_scores


def compare_random_starts(
    paragraphs: DataFrame,
    options: TrainingOptions,
    run_count: int,
    min_similarity: float,
    word_count: int = 10,
) -> DataFrame:
    """Report the cosine similarity between each topic of the first model and its matches from other random seeds."""
    require(run_count >= 2, f"comparing takes at least 2 random starts: {run_count}")
    runs = [replace(options, seed=options.seed + offset) for offset in range(run_count)]
    frequencies = TermFrequencies.of(paragraphs, WORD_TFIDF)
    weights = train_models_jointly(paragraphs, WORD_TFIDF, frequencies, runs)

    gram_matrix = weights.total(lambda rows: rows.T @ rows)
    cosines = divide_or_zero(
        gram_matrix, np.sqrt(np.outer(gram_matrix.diagonal(), gram_matrix.diagonal()))
    )
    ref_slice, *other_slices = get_topic_slices(runs)
    match_scores = np.column_stack(
        [match_topics(cosines[ref_slice, other]) for other in other_slices]
    ).tolist()
    stability_df = create_small_dataframe(
        paragraphs.sparkSession,
        [
            (
                topic,
                sum(row) / len(row),
                min(row),
                sum(cosine >= min_similarity for cosine in row),
                len(row),
            )
            for topic, row in enumerate(match_scores)
        ],
        "topic int, mean_similarity double, min_similarity double, found_again int, other_runs int",
    )
    top_words_df = (
        top_terms(
            build_topic_model(
                weights.columns(ref_slice.start, ref_slice.stop),
                WORD_TFIDF,
                frequencies,
                options,
            ),
            word_count,
        )
        .groupBy("topic")
        .agg(collect_in_order(col("term"), col("term_rank")).alias("top_words"))
    )
    return top_words_df.join(stability_df, "topic").withColumn(
        "stable", col("found_again") == col("other_runs")
    )
