"""Approximate aggregations using mergeable sketches of bounded size.

Distinct counts use theta sketches. A merged sketch retains the smallest hashes of its set, so its estimate is
independent of row order and duplicates, and small sets are counted exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    count,
    explode,
    inline_outer,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from paraloom.operators.features import explode_words
from paraloom.operators.joins import LookupTable
from paraloom.options import ALL_SITES
from paraloom.runtime import materialize

# A sketch retains 2^bits hashes, for a relative standard error of 2^(-bits / 2).
VOCABULARY_SKETCH_BITS = 14
PARAGRAPH_SKETCH_BITS = 12


def estimate_vocabulary_sizes(
    paragraphs: DataFrame, bits: int = VOCABULARY_SKETCH_BITS
) -> DataFrame:
    """Return exact ``occurrences`` and estimated ``distinct_words`` per site, plus an ``ALL_SITES`` rollup."""
    per_site = materialize(
        explode_words(paragraphs.select("site", "words"))
        .groupBy("site")
        .agg(
            count("*").alias("occurrences"),
            theta_sketch_agg("word", bits).alias("sketch"),
        )
    )
    overall = per_site.agg(
        lit(ALL_SITES).alias("site"),
        coalesce(F.sum("occurrences"), lit(0)).alias("occurrences"),
        theta_union_agg("sketch", bits).alias("sketch"),
    )
    # An unmerged sketch can retain extra hashes; union it with itself to trim them.
    estimate = theta_sketch_estimate(theta_union("sketch", "sketch", bits))
    return per_site.unionByName(overall).select(
        "site", "occurrences", estimate.alias("distinct_words")
    )


def estimate_frequent_words(paragraphs: DataFrame, inverse_support: int) -> DataFrame:
    """Return all words with relative frequency of at least ``1 / inverse_support``, and none below half of that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total. It is sized to keep the
    error below 25% of the support threshold, and words are reported if their estimate reaches 75% of the threshold.
    """
    summary = explode_words(paragraphs.select("words")).agg(
        call_function(
            "approx_top_k", "word", lit(2 * inverse_support), lit(16 * inverse_support)
        ).alias("top"),
        count("*").alias("total"),
    )
    words = summary.select(inline_outer("top").alias("word", "estimate"), "total")
    return words.filter(col("estimate") >= 0.75 * col("total") / inverse_support)


def build_paragraph_sketches(
    paragraphs: DataFrame, bits: int = PARAGRAPH_SKETCH_BITS
) -> DataFrame:
    """Return ``(word, sketch)``, with a theta sketch of the paragraphs containing each word."""
    paragraph_words = paragraphs.select(xxhash64("label").alias("paragraph"), "words")
    postings = paragraph_words.select(
        "paragraph", explode(array_distinct("words")).alias("word")
    )
    return postings.groupBy("word").agg(
        theta_sketch_agg("paragraph", bits).alias("sketch")
    )


def estimate_hit_counts(
    sketches: DataFrame,
    keywords: LookupTable,
    requests: DataFrame,
    bits: int = PARAGRAPH_SKETCH_BITS,
) -> DataFrame:
    """Return an ``estimate`` per request of how many paragraphs contain any of its keywords."""
    estimates = (
        keywords.attach_to(sketches, "word")
        .groupBy("request_id")
        .agg(theta_sketch_estimate(theta_union_agg("sketch", bits)).alias("estimate"))
    )
    return (
        requests.select("request_id")
        .distinct()
        .join(estimates, "request_id", "left")
        .fillna({"estimate": 0})
    )
