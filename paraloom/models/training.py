"""Latent Dirichlet allocation training. Each update is one Spark job: infer mixtures per block, then sum by term."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate, cycle, islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    bit_xor,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    transform,
    xxhash64,
)

from paraloom.functions.matrices import divide_or_zero
from paraloom.functions.terms import words_to_terms
from paraloom.models.blocks import Block
from paraloom.models.mixtures import SCORING_TOLERANCE, Posterior, estimate_map_counts
from paraloom.models.shards import (
    Shards,
    needs_shards,
    init_random_vectors,
    shard_count,
    init_vectors,
)
from paraloom.models.term_matrix import TermMatrix, build_weighted_matrix
from paraloom.models.term_vectors import TermVectors, seeded_uniform_values
from paraloom.models.topic_model import TopicModel
from paraloom.operators.features import TermFrequencies
from paraloom.operators.vocabulary import count_words
from paraloom.options import FeatureOptions, TrainingOptions
from paraloom.runtime import new_scratch_path
from paraloom.sources.folders import is_complete

logger = logging.getLogger(__name__)

# The likelihood improves slowly just after random initialization, so do not check for convergence too early.
_MIN_EM_PASSES = 4
# The learning rate of online update n is (n + delay)^-decay.
_ONLINE_DELAY = 4
_ONLINE_DECAY = 0.51


def get_topic_slices(runs: Sequence[TrainingOptions]) -> list[slice]:
    """Return each model's column slice in the combined weights of jointly trained models."""
    ends = list(accumulate(run.topic_count for run in runs))
    return [slice(end - run.topic_count, end) for run, end in zip(runs, ends)]


def _topic_seeds(runs: Sequence[TrainingOptions]) -> list[int]:
    return [
        run.seed * 100_003 + topic for run in runs for topic in range(run.topic_count)
    ]


def _init_random_topics(
    frequencies: TermFrequencies, runs: Sequence[TrainingOptions]
) -> TermVectors:
    seeds = _topic_seeds(runs)
    return init_random_vectors(frequencies.terms.frame, seeds).map(
        lambda uniform: 0.5 + uniform, len(seeds)
    )


def _to_weight_table(weights: TermVectors) -> DataFrame:
    return weights.to_frame().withColumnRenamed("vector", "weights")


def _run_em_iteration(
    matrix: TermMatrix,
    weights: TermVectors,
    prior_counts: TermVectors,
    runs: Sequence[TrainingOptions],
) -> tuple[TermVectors, np.ndarray]:
    """Return the updated weights and each model's log likelihood per unit of term weight before the update."""
    width = weights.width
    totals = weights.column_sums()
    models = [
        (cols, run.paragraph_prior, run.mixture_tolerance)
        for cols, run in zip(get_topic_slices(runs), runs)
    ]

    def run_e_step(block: Block, block_weights: np.ndarray) -> np.ndarray:
        term_probs = block_weights / totals
        counts, likelihoods = zip(
            *(
                estimate_map_counts(block, term_probs[:, cols], *args)
                for cols, *args in models
            )
        )
        return np.column_stack([*counts, *likelihoods, block.term_sums(block.values)])

    term_stats = matrix.sum_per_term(
        weights, run_e_step, width + len(runs) + 1, beside=prior_counts
    )
    likelihoods_and_mass = term_stats.total(
        lambda rows: rows[:, 2 * width :].sum(axis=0)
    )
    updated_weights = term_stats.map(
        lambda rows: rows[:, :width] + rows[:, width : 2 * width], width
    )
    return updated_weights, divide_or_zero(
        likelihoods_and_mass[:-1], likelihoods_and_mass[-1]
    )


def _compute_smoothing(
    weights: TermVectors, runs: Sequence[TrainingOptions]
) -> TermVectors:
    """Return the word prior's pseudocounts, co-located with ``weights`` to avoid data movement."""
    pseudocounts = np.repeat(
        [run.word_prior - 1.0 for run in runs], [run.topic_count for run in runs]
    )
    return weights.map(
        lambda rows: np.broadcast_to(pseudocounts, rows.shape), weights.width
    )


def _fit_em(
    matrix: TermMatrix,
    initial: TermVectors,
    runs: Sequence[TrainingOptions],
    prior_counts: TermVectors | None = None,
) -> TermVectors:
    """Fit weights by expectation maximization.

    Each iteration sets the weights to the expected term counts plus ``prior_counts``, which defaults to the word
    prior's smoothing.
    """
    with matrix.laid_out_for(initial) as cached_matrix:
        weights, prev_likelihoods = cached_matrix.placed(initial), np.full(
            len(runs), -np.inf
        )
        prior_counts = (
            cached_matrix.placed(prior_counts)
            if prior_counts
            else _compute_smoothing(weights, runs)
        )
        for step in range(1, min(run.max_iterations for run in runs) + 1):
            weights, likelihoods = _run_em_iteration(
                cached_matrix, weights, prior_counts, runs
            )
            logger.info(
                "pass %d: log likelihood per unit of weight %s", step, likelihoods
            )
            if (
                step >= _MIN_EM_PASSES
                and (
                    np.abs(likelihoods - prev_likelihoods) < [r.tolerance for r in runs]
                ).all()
            ):
                break
            prev_likelihoods = likelihoods
    return weights


def train_models_jointly(
    paragraphs: DataFrame,
    features: FeatureOptions,
    frequencies: TermFrequencies,
    runs: Sequence[TrainingOptions],
) -> TermVectors:
    """Train several models in shared passes over the data. Returns their weights, indexed by ``get_topic_slices``."""
    if any(run.optimizer != "em" for run in runs):
        raise ValueError("only the em optimizer can train models side by side")
    initial = _init_random_topics(frequencies, runs)
    return _fit_em(
        build_weighted_matrix(paragraphs, features, frequencies), initial, runs
    )


def _with_variational_counts(
    matrix: TermMatrix, weights: TermVectors, prior: float, tolerance: float
) -> TermVectors:
    """Append the expected term counts under the variational posterior to each term's weights."""
    totals = weights.column_sums()
    return matrix.sum_per_term(
        weights,
        lambda block, w: Posterior(block, w, totals, prior, tolerance).term_counts(),
        weights.width,
    )


def _online_update(
    batch: TermMatrix,
    batch_count: int,
    weights: TermVectors,
    options: TrainingOptions,
    rate: float,
) -> TermVectors:
    """Apply one mini-batch update. The last column of ``weights`` scales term frequencies and is left unchanged."""
    width = options.topic_count
    totals = weights.column_sums()[:-1]

    def run_e_step(block: Block, rows: np.ndarray) -> np.ndarray:
        scaled = block.scaled_by_term(rows[:, -1])
        return Posterior(
            scaled,
            rows[:, :-1],
            totals,
            options.paragraph_prior,
            options.mixture_tolerance,
        ).term_counts()

    def update_weights(rows: np.ndarray) -> np.ndarray:
        batch_estimate = options.word_prior + batch_count * rows[:, -width:]
        return np.column_stack(
            [(1 - rate) * rows[:, :width] + rate * batch_estimate, rows[:, width]]
        )

    return batch.sum_per_term(weights, run_e_step, width).map(update_weights, width + 1)


def _fit_online(
    paragraphs: DataFrame,
    features: FeatureOptions,
    frequencies: TermFrequencies,
    options: TrainingOptions,
) -> TermVectors:
    """Fit weights by online variational Bayes (Hoffman, Blei and Bach, 2010).

    The paragraphs are written once, partitioned by mini-batch, so each update reads only its own partition.
    """
    spark = paragraphs.sparkSession
    staging_path = new_scratch_path(paragraphs.sparkSession)
    batch_count, update_count = options.online_schedule(frequencies.paragraph_count)
    batch_id = pmod(xxhash64("label", lit(options.seed)), batch_count)
    batched_df = paragraphs.select(
        "words", F.hash("label").alias("draw"), batch_id.alias("batch")
    )
    batched_df.hint("rebalance", "batch").write.partitionBy("batch").parquet(
        staging_path
    )
    staged_df = spark.read.schema(batched_df.schema).parquet(staging_path)
    matrices = (
        TermMatrix.of_frequencies(staged_df.filter(col("batch") == i), features)
        for i in range(batch_count)
    )
    topics = transform(
        seeded_uniform_values(col("term"), _topic_seeds([options])),
        lambda uniform: 0.5 + uniform,
    )
    initial = array_append(topics, col("idf") if features.use_idf else lit(1.0))
    weights = init_vectors(
        frequencies.terms.frame.select("term", initial.alias("vector")),
        options.topic_count + 1,
    )
    if needs_shards(weights):
        num_shards = shard_count(weights, frequencies.posting_count)
        terms = words_to_terms(col("words"), features).alias("terms")
        shards = Shards(
            staged_df.select(pmod("draw", num_shards).alias("shard"), terms),
            weights,
            num_shards,
        )
        matrices = (
            matrix.dealt_to(shards, pmod("paragraph.draw", num_shards))
            for matrix in matrices
        )
    for step, matrix in enumerate(islice(cycle(matrices), update_count)):
        weights = _online_update(
            matrix,
            batch_count,
            weights,
            options,
            rate=(step + _ONLINE_DELAY) ** -_ONLINE_DECAY,
        )
    return weights.columns(0, options.topic_count)


def build_topic_model(
    weights: TermVectors,
    features: FeatureOptions,
    frequencies: TermFrequencies,
    options: TrainingOptions,
) -> TopicModel:
    model = TopicModel.trained(_to_weight_table(weights), features, options)
    return model.with_idf(frequencies) if features.use_idf else model


def train_topic_model(
    paragraphs: DataFrame,
    features: FeatureOptions,
    options: TrainingOptions = TrainingOptions(),
) -> TopicModel:
    """Train a topic model on ``paragraphs``, which also determine its vocabulary and IDF."""
    frequencies = TermFrequencies.of(paragraphs, features)
    if options.optimizer == "online":
        weights = _fit_online(paragraphs, features, frequencies, options)
    else:
        weights = train_models_jointly(paragraphs, features, frequencies, [options])
    return build_topic_model(weights, features, frequencies, options)


def update_topic_model(
    model: TopicModel, paragraphs: DataFrame, options: TrainingOptions
) -> TopicModel:
    """Incrementally update a word-count model with one batch. Its table must hold cumulative ``occurrences``.

    The current model acts as the prior (streaming Bayes; Broderick et al., 2013), so earlier batches are not
    needed. Out-of-vocabulary words are ignored. Noise in the initial weights breaks symmetry between untrained topics.
    """
    width = model.topic_count
    prior_and_noise = concat(
        "weights", seeded_uniform_values(col("term"), _topic_seeds([options]))
    )
    vectors = init_vectors(
        model.table.select("term", prior_and_noise.alias("vector")), 2 * width
    )
    init = vectors.map(lambda rows: rows[:, :width] * (0.5 + rows[:, width:]), width)
    weights = _fit_em(
        TermMatrix.of_frequencies(paragraphs, model.features),
        init,
        [options],
        vectors.columns(0, width),
    )
    batch_word_counts = count_words(paragraphs.select("words")).toDF("term", "added")
    table = (
        model.table.join(weights.to_frame(), "term")
        .join(batch_word_counts, "term", "left")
        .fillna({"added": 0})
    )
    updated_df = table.withColumns(
        {"occurrences": col("occurrences") + col("added"), "weights": col("vector")}
    )
    return replace(model, table=updated_df.drop("vector", "added"))


def _fingerprint(model: TopicModel, paragraphs: DataFrame) -> str:
    """Return a hash of the paragraphs and the model's weights, priors and feature options."""
    settings = lit(repr((model.features, model.paragraph_prior, model.word_prior)))
    hashes = model.table.select(xxhash64("term", "weights")).union(
        paragraphs.select(xxhash64("label", "words"))
    )
    return (
        hashes.toDF("hash").agg(F.hex(xxhash64(bit_xor("hash"), settings))).first()[0]
    )


def refine_topic_model(
    model: TopicModel, paragraphs: DataFrame, passes: int, checkpoint_dir: str
) -> TopicModel:
    """Continue training on new paragraphs for ``passes`` iterations of batch variational Bayes, preserving topic ids.

    New terms start with weight 1. Every pass is checkpointed under ``checkpoint_dir``, keyed by a fingerprint of the
    model and the paragraphs, so a rerun with the same inputs resumes from the last completed pass.
    """
    spark = paragraphs.sparkSession
    width = model.topic_count
    word_prior = model.word_prior
    frequencies = TermFrequencies.of(paragraphs, model.features)
    init_df = model.table.select("term", "weights").join(
        frequencies.terms.frame, "term", "full"
    )
    init_df = init_df.withColumn(
        "weights", coalesce("weights", array_repeat(lit(1.0), width))
    )
    fingerprint = _fingerprint(model, paragraphs)
    paths = [
        f"{checkpoint_dir}/{fingerprint}/pass-{step}" for step in range(1, passes + 1)
    ]

    num_done = next(
        (step for step in range(passes, 0, -1) if is_complete(spark, paths[step - 1])),
        0,
    )
    latest = (
        TopicModel.load(spark, paths[num_done - 1], model.features)
        if num_done
        else replace(model, table=init_df)
    )
    if num_done < passes:
        weights = TermVectors.of(
            latest.table.withColumnRenamed("weights", "vector"), width
        )
        with build_weighted_matrix(paragraphs, model.features, frequencies).cached_for(
            weights
        ) as matrix:
            for path in paths[num_done:]:
                weights_and_counts = _with_variational_counts(
                    matrix, weights, model.paragraph_prior, SCORING_TOLERANCE
                )
                weights = weights_and_counts.map(
                    lambda rows: word_prior + rows[:, width:], width
                )
                latest = replace(model, table=_to_weight_table(weights)).save(path)
    return replace(latest, table=latest.table.select("term", "weights")).with_idf(
        frequencies
    )
