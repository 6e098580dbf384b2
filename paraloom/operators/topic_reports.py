"""Topic, cluster and file reports built from per-paragraph topic distributions ``(label, shares)``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    transform,
    when,
)

from paraloom.functions.arrays import collect_in_order, elementwise_sum
from paraloom.functions.shares import (
    rank_topic_shares,
    dominant_topic,
    topic_list,
    format_topic_list,
)
from paraloom.functions.terms import score_sort_keys, round_score
from paraloom.functions.text import file_path_from_label, ordinal_from_label
from paraloom.operators.features import TermFrequencies, explode_words
from paraloom.operators.ranking import top_n_per_group
from paraloom.options import EXACT_TFIDF, TOPIC_THRESHOLD
from paraloom.runtime import materialize, materialize_with_metrics

# Sections are first detected within chunks of this many ordinals. A file can have at most 2^15 chunks.
ORDINALS_PER_CHUNK = 1 << 16


def summarize_clusters(
    paragraphs: DataFrame,
    topic_mixes: DataFrame,
    num_words: int,
    threshold: float = TOPIC_THRESHOLD,
) -> DataFrame:
    """Return the paragraph count, site count and ``top_words`` by summed TF-IDF for each ordered topic list."""
    topic_lists = topic_mixes.select(
        "label",
        format_topic_list(topic_list(col("shares"), threshold)).alias("topic_list"),
    )
    members = paragraphs.join(topic_lists, "label")
    sizes = members.groupBy("topic_list").agg(
        count("*").alias("paragraphs"), count_distinct("site").alias("sites")
    )
    summed_tf = (
        explode_words(members.select("topic_list", "words"))
        .groupBy("topic_list", col("word").alias("term"))
        .agg(F.sum(1 / col("length")).alias("tf"))
    )
    tf_with_idf = TermFrequencies.of(paragraphs, EXACT_TFIDF).with_idf(summed_tf)
    scores = tf_with_idf.select(
        "topic_list", "term", (col("tf") * col("idf")).alias("score")
    )
    top_words = (
        top_n_per_group(
            scores, ["topic_list"], score_sort_keys("score", "term"), num_words, "rank"
        )
        .groupBy("topic_list")
        .agg(collect_in_order(col("term"), col("rank")).alias("top_words"))
    )
    return sizes.join(top_words, "topic_list")


def select_exemplars(
    topic_mixes: DataFrame, n: int, threshold: float = TOPIC_THRESHOLD
) -> DataFrame:
    """Return each topic's top ``n`` paragraphs by share, with at most one per file."""
    order_by = [desc("share"), col("label")]
    assignments = topic_mixes.withColumn(
        "file_path", file_path_from_label(col("label"))
    ).select("label", "file_path", inline(rank_topic_shares(col("shares"), threshold)))
    best_per_file = top_n_per_group(
        assignments, ["topic", "file_path"], order_by, 1, "rank_in_file"
    )
    exemplars = top_n_per_group(best_per_file, ["topic"], order_by, n, "exemplar_rank")
    return exemplars.select("topic", "exemplar_rank", "label", "file_path", "share")


def compute_topic_overlap(
    topic_mixes: DataFrame, threshold: float = TOPIC_THRESHOLD
) -> DataFrame:
    """Compute the count, Jaccard index and lift for each pair of topics that co-occur in a paragraph."""
    topic_set = sort_array(topic_list(col("shares"), threshold)).alias("topics")
    set_counts, totals = materialize_with_metrics(
        topic_mixes.select(topic_set).groupBy("topics").count(), rows=F.sum("count")
    )
    exploded = set_counts.withColumn("topic_a", explode("topics"))
    sizes = exploded.groupBy("topic_a").agg(F.sum("count").alias("size_a"))
    pairs = (
        exploded.withColumn(
            "topic_b", explode(F.filter("topics", lambda topic: topic > col("topic_a")))
        )
        .groupBy("topic_a", "topic_b")
        .agg(F.sum("count").alias("together"))
    )
    pair_count = col("together")
    size_a = col("size_a")
    size_b = col("size_b")
    return (
        pairs.join(sizes, "topic_a")
        .join(sizes.toDF("topic_b", "size_b"), "topic_b")
        .select(
            *pairs.columns,
            (pair_count / (size_a + size_b - pair_count)).alias("jaccard"),
            (pair_count / size_a * totals["rows"] / size_b).alias("lift"),
        )
    )


def build_threshold_report(
    topic_mixes: DataFrame, threshold_percents: Sequence[int]
) -> DataFrame:
    """Report topic assignment counts and topic-list cluster statistics for each threshold."""
    exploded_thresholds = explode(lit(sorted(set(threshold_percents)))).alias(
        "threshold_percent"
    )
    above_threshold = F.filter(
        "ranked", lambda pair: pair["share"] > col("threshold_percent") / 100
    )
    clusters = (
        topic_mixes.select(
            rank_topic_shares(col("shares"), min(threshold_percents) / 100).alias(
                "ranked"
            )
        )
        .select("ranked", exploded_thresholds)
        .select("threshold_percent", above_threshold["topic"].alias("topics"))
        .groupBy("threshold_percent", "topics")
        .count()
    )
    num_topics = size("topics")
    cluster_size = col("count")
    report = clusters.groupBy("threshold_percent").agg(
        F.sum(when(num_topics == 0, cluster_size)).alias("unassigned"),
        F.sum(when(num_topics > 1, cluster_size)).alias("multi_topic"),
        F.sum(num_topics * cluster_size).alias("assignments"),
        count_if(num_topics > 0).alias("clusters"),
        F.max(when(num_topics > 0, cluster_size)).alias("largest_cluster"),
    )
    return (
        topic_mixes.sparkSession.range(1)
        .select(exploded_thresholds)
        .join(report, "threshold_percent", "left")
        .fillna(0)
    )


def get_topic_count(topic_mixes: DataFrame) -> int:
    """Return the number of topics, or 0 if no row has ``shares``. All share arrays have the same length."""
    row = topic_mixes.filter(isnotnull("shares")).select(size("shares")).first()
    return row[0] if row else 0


def build_file_profiles(
    paragraphs: DataFrame, topic_mixes: DataFrame, threshold: float = TOPIC_THRESHOLD
) -> DataFrame:
    """Compute each file's mean shares, weighted by paragraph word count, and its topics above the threshold."""
    weighted = (
        paragraphs.select("label", size("words").alias("weight"))
        .join(topic_mixes.filter(isnotnull("shares")), "label")
        .withColumn(
            "weighted", transform("shares", lambda share: share * col("weight"))
        )
    )
    files = weighted.groupBy(file_path_from_label(col("label")).alias("file_path")).agg(
        count("*").alias("paragraphs"),
        F.sum("weight").alias("weight"),
        elementwise_sum("weighted", get_topic_count(topic_mixes))
        .cast("array<double>")
        .alias("sums"),
    )
    means = transform("sums", lambda total: total / col("weight"))
    return files.select("file_path", "paragraphs", means.alias("shares")).withColumn(
        "topics", topic_list(transform("shares", round_score), threshold)
    )


def sections(
    topic_mixes: DataFrame,
    threshold: float = TOPIC_THRESHOLD,
    stretch: int = ORDINALS_PER_CHUNK,
) -> DataFrame:
    """Group each file's consecutive paragraphs with the same dominant topic into sections.

    Runs are detected within chunks of ``stretch`` ordinals, then merged where topics match across chunk boundaries,
    so no window partition has to hold all the paragraphs of a large file.
    """
    paragraphs = topic_mixes.select(
        file_path_from_label(col("label")).alias("file_path"),
        ordinal_from_label(col("label")).alias("ordinal"),
        dominant_topic(col("shares"), threshold).alias("topic"),
    ).withColumn("stretch", floor(col("ordinal") / stretch))
    chunk_window = Window.partitionBy("file_path", "stretch").orderBy("ordinal")
    runs = materialize(
        paragraphs.withColumn(
            "opens", ~col("topic").eqNullSafe(lag("topic").over(chunk_window))
        )
        .withColumn("run", count_if("opens").over(chunk_window))
        .groupBy("file_path", "stretch", "run", "topic")
        .agg(
            F.min("ordinal").alias("first"),
            F.max("ordinal").alias("last"),
            count("*").alias("paragraphs"),
        )
    )
    file_window = Window.partitionBy("file_path").orderBy("stretch")
    continues_previous_run = col("first_topic").eqNullSafe(
        lag("last_topic").over(file_window)
    )
    offsets = (
        runs.groupBy("file_path", "stretch")
        .agg(
            F.max("run").alias("runs"),
            min_by("topic", "run").alias("first_topic"),
            max_by("topic", "run").alias("last_topic"),
        )
        .withColumn("opened", col("runs") - continues_previous_run.cast("int"))
        .select(
            "file_path",
            "stretch",
            (F.sum("opened").over(file_window) - col("runs")).alias("offset"),
        )
    )
    return (
        runs.join(offsets, ["file_path", "stretch"])
        .groupBy(
            "file_path",
            (col("offset") + col("run")).cast("int").alias("section_no"),
            "topic",
        )
        .agg(
            F.min("first").alias("first_ordinal"),
            F.max("last").alias("last_ordinal"),
            F.sum("paragraphs").alias("paragraphs"),
        )
    )
