"""Jobs that train models on the archive and save them."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paraloom.functions.dates import is_before
from paraloom.models import selection
from paraloom.models.axes import compute_principal_axes
from paraloom.models.clusters import cluster_by_cosine
from paraloom.models.publishing import model_folder, publish_fit
from paraloom.models.scoring import TopicScorer
from paraloom.models.topic_model import TopicModel, read_stored_model
from paraloom.models.training import refine_topic_model, train_topic_model
from paraloom.operators.topic_search import with_topic_list
from paraloom.options import (
    COUNT_TRAINING,
    HASHED_TFIDF,
    ONLINE_TRAINING,
    TOPIC_THRESHOLD,
    WORD_TFIDF,
    TrainingOptions,
)
from paraloom.runtime import resolve_output_folder, create_small_dataframe
from paraloom.sources.sinks import write_table
from paraloom.sources.tables import read_repartitioned_paragraphs

TRAINING_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)


def train_topics_em(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Train LDA on hashed TF-IDF and return per-bucket probabilities. Writes ``lda-model/`` and ``model-fit/``."""
    root = resolve_output_folder(spark, output_root)
    paragraphs = read_repartitioned_paragraphs(spark, data_dir)
    model = train_topic_model(paragraphs, HASHED_TFIDF, options).save(
        model_folder(root)
    )
    publish_fit(model, paragraphs, root)
    return model.with_probabilities().select(
        col("term").alias("bucket"), "probabilities"
    )


def train_topics_online(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    options: TrainingOptions = ONLINE_TRAINING,
) -> DataFrame:
    """Train LDA in mini-batches over the unhashed vocabulary. Saves the model and vocabulary to ``lda-model/``."""
    model = train_topic_model(
        read_repartitioned_paragraphs(spark, data_dir), WORD_TFIDF, options
    )
    saved_model = model.save(model_folder(resolve_output_folder(spark, output_root)))
    return saved_model.with_probabilities().select(
        col("term").alias("word"), "probabilities"
    )


def train_save_load_score(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
    options: TrainingOptions = TrainingOptions(),
    threshold: float = TOPIC_THRESHOLD,
) -> DataFrame:
    """Train on paragraphs fetched before ``cutoff``, save to ``lda-model/``, then reload and score all paragraphs."""
    model_path = model_folder(resolve_output_folder(spark, output_root))
    paragraphs = read_repartitioned_paragraphs(spark, data_dir, "fetched_at").select(
        "label", is_before(col("fetched_at"), cutoff).alias("trained_on"), "words"
    )
    train_topic_model(paragraphs.filter("trained_on"), HASHED_TFIDF, options).save(
        model_path
    )
    return with_topic_list(
        TopicScorer(TopicModel.load(spark, model_path, HASHED_TFIDF)).shares(
            paragraphs
        ),
        threshold,
    )


def refine_stored_model(
    spark: SparkSession, data_dir: str, output_root: str | None = None, passes: int = 5
) -> DataFrame:
    """Continue training the stored model on the archive. Writes ``refined-model/``; resumes from ``refinement/``."""
    root = resolve_output_folder(spark, output_root)
    paragraphs = read_repartitioned_paragraphs(spark, data_dir)
    refined_model = refine_topic_model(
        read_stored_model(spark, data_dir), paragraphs, passes, f"{root}/refinement"
    )
    return refined_model.save(f"{root}/refined-model").table.select(
        col("term").alias("bucket"), "weights"
    )


def choose_topic_count(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    topic_counts: Sequence[int] = (5, 10, 20),
    cutoff: datetime = TRAINING_CUTOFF,
    options: TrainingOptions = COUNT_TRAINING,
) -> DataFrame:
    """Compare topic counts by held-out perplexity from ``cutoff`` onward. Saves the best model to ``lda-model/``."""
    paragraphs = read_repartitioned_paragraphs(spark, data_dir, "fetched_at")
    is_train = is_before(col("fetched_at"), cutoff)
    train = paragraphs.filter(is_train)
    test = paragraphs.filter(~is_train)
    report, best_model = selection.compare_topic_counts(
        train, test, topic_counts, options
    )
    best_model.save(model_folder(resolve_output_folder(spark, output_root)))
    return report


def topic_stability(
    spark: SparkSession,
    data_dir: str,
    starts: int = 3,
    min_similarity: float = 0.8,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Measure how closely each topic of a reference model is reproduced across random restarts."""
    return selection.compare_random_starts(
        read_repartitioned_paragraphs(spark, data_dir), options, starts, min_similarity
    )


def cluster_paragraphs(
    spark: SparkSession, data_dir: str, output_root: str | None = None, count: int = 10
) -> DataFrame:
    """Assign each paragraph one cluster by cosine similarity. Writes centroids with words to ``cluster-centres/``."""
    clustering = cluster_by_cosine(
        read_repartitioned_paragraphs(spark, data_dir), count
    )
    write_table(
        clustering.centres,
        f"{resolve_output_folder(spark, output_root)}/cluster-centres",
    )
    return clustering.members


def latent_semantic_axes(
    spark: SparkSession, data_dir: str, output_root: str | None = None, count: int = 10
) -> DataFrame:
    """Return the TF-IDF matrix's top singular values. Writes ``word-loadings/`` and ``paragraph-coordinates/``."""
    root = resolve_output_folder(spark, output_root)
    axes = compute_principal_axes(read_repartitioned_paragraphs(spark, data_dir), count)
    write_table(axes.loadings, f"{root}/word-loadings")
    write_table(axes.coordinates, f"{root}/paragraph-coordinates")
    rows = [
        (axis_no, value, value**2 / axes.row_count)
        for axis_no, value in enumerate(axes.singular_values, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "axis_no int, singular_value double, explained double"
    )
