"""Find the paragraphs most similar to given examples by TF-IDF cosine similarity.

Nearly every paragraph shares a common word with every example, so a join on words would approach a cross join.
Instead, each block is multiplied by the example vectors and emits only its top matches for each example.
"""

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    pmod,
    rank,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
)

from paraloom.functions.matrices import top_k_per_row
from paraloom.functions.terms import score_sort_keys
from paraloom.models.blocks import Block, l2_normalize_rows
from paraloom.models.term_matrix import TermMatrix, build_weighted_matrix
from paraloom.models.term_vectors import TermVectors
from paraloom.operators.features import TermFrequencies, tfidf
from paraloom.operators.joins import LookupTable
from paraloom.operators.ranking import top_n_per_group
from paraloom.options import EXACT_TFIDF
from paraloom.runtime import materialize_with_metrics

EXAMPLES_PER_PASS = 256


def _build_example_vectors(
    examples: DataFrame, frequencies: TermFrequencies, width: int
) -> TermVectors:
    """Build term vectors from ``(slot, words)`` rows, with one L2-normalized TF-IDF column per example."""
    norm = sqrt(F.sum(col("tfidf") * col("tfidf")).over(Window.partitionBy("slot")))
    weights_df = (
        tfidf(examples, frequencies=frequencies)
        .filter(col("tfidf") > 0)
        .withColumn("weight", col("tfidf") / norm)
        .groupBy("term")
        .agg(map_from_entries(collect_list(struct("slot", "weight"))).alias("by_slot"))
    )
    slots = sequence(lit(0), lit(width - 1))
    vector = transform(
        slots, lambda slot: coalesce(try_element_at("by_slot", slot), lit(0.0))
    )
    return TermVectors.of(weights_df.select("term", vector.alias("vector")), width)


def _top_matches_per_block(
    matrix: TermMatrix, examples: TermVectors, top_k: int
) -> DataFrame:
    def select_top_matches(block: Block, weights: np.ndarray) -> dict[str, object]:
        labels = block.paragraphs.field("label")
        cosines = block.times(weights).T
        slots, rows = top_k_per_row(cosines, labels, top_k)
        return {
            "slot": slots.astype(np.int32),
            "label": labels.take(rows),
            "cosine": cosines[slots, rows],
        }

    return matrix.per_block(
        examples, select_top_matches, "slot int, label string, cosine double"
    )


def find_similar_paragraphs(
    paragraphs: DataFrame,
    examples: DataFrame,
    top_k: int,
    examples_per_pass: int = EXAMPLES_PER_PASS,
) -> DataFrame:
    """Return the ``top_k`` nearest neighbors of each ``label`` in ``examples``, excluding self-matches.

    The output columns are ``(example, similar_rank, label, cosine)``.
    """
    frequencies = TermFrequencies.of(paragraphs, EXACT_TFIDF)
    example_count = max(1, examples.count())
    pass_count = math.ceil(example_count / examples_per_pass)
    batched_df = (
        examples.select("label", pmod(F.hash("label"), pass_count).alias("part"))
        .repartition("part")
        .distinct()
    )
    slot_lookup = LookupTable.measured(
        batched_df.withColumn(
            "slot", rank().over(Window.partitionBy("part").orderBy("label")) - 1
        )
    )
    example_words_df, metrics = materialize_with_metrics(
        slot_lookup.attach_to(paragraphs, "label"), last_slot=F.max("slot")
    )
    width = metrics["last_slot"] + 1

    matrix = build_weighted_matrix(paragraphs, EXACT_TFIDF, frequencies).map_blocks(
        l2_normalize_rows
    )
    matrix = matrix.stored() if pass_count > 1 else matrix

    def find_candidates(pass_index: int) -> DataFrame:
        vectors = _build_example_vectors(
            example_words_df.filter(col("part") == pass_index).select("slot", "words"),
            frequencies,
            width,
        )
        # Fetch one extra candidate because each example also matches itself.
        return _top_matches_per_block(matrix, vectors, top_k + 1).withColumn(
            "part", lit(pass_index)
        )

    candidates_df = (
        slot_lookup.derive(slot_lookup.frame.withColumnRenamed("label", "example"))
        .attach_to(
            reduce(DataFrame.union, map(find_candidates, range(pass_count))),
            ["part", "slot"],
        )
        .filter(col("label") != col("example"))
    )
    neighbors_df = top_n_per_group(
        candidates_df,
        ["example"],
        score_sort_keys("cosine", "label"),
        top_k,
        "similar_rank",
    )
    return neighbors_df.select("example", "similar_rank", "label", "cosine")
