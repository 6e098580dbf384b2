"""Toxicity scoring based on compression distance.

Two Zstandard dictionaries are trained, one on toxic and one on non-toxic text. Each window of a text is compressed
with both, and its *gain* is the number of bytes the toxic dictionary saves over the non-toxic one. Gains above a
calibrated threshold count as evidence. The score is a logistic function of the highest evidence in any one passage,
so long texts neither dilute a toxic passage nor accumulate spurious gains.

Toxic documents consist mostly of non-toxic text, so dictionaries of each class's most frequent strings would be
nearly identical. Training therefore selects discriminative windows: the toxic dictionary holds those indicative of
toxicity, and the non-toxic one holds hard negatives that resemble them. A window is a single word, because in longer
windows the few bytes saved on a toxic word are outweighed by random matches on its neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    make_valid_utf8,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from paraloom.functions.matrices import as_lists, as_matrix
from paraloom.llm.columnar import (
    to_byte_buffer,
    from_byte_buffer,
    map_texts,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    rebatch_by_size,
)
from paraloom.llm.rows import quoted_col
from paraloom.llm.words import Words, xxh64
from paraloom.runtime import materialize, materialize_with_metrics, require_columns

WINDOW_BYTES = 32
PASSAGE_WINDOWS = 400
_MAX_GAIN = 8
_NUM_FOLDS = 4
_BLOCK_BYTES = 8 << 20
# A window is indicative if its toxic document ratio is much more likely to be this value than the base rate.
_INDICATIVE_RATIO = 0.95
_EXPECTED_INDICATIVE_WINDOWS = 10
_RIDGE_PENALTY = 0.1
# Zstandard does not look for matches in the last bytes of its input, and stores very short input uncompressed.
_PADDING = bytes(24)


def _extract_windows(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct windows, plus the window index and text index of each occurrence.

    Case and ASCII punctuation are ignored. Words longer than ``WINDOW_BYTES`` are split into several windows.
    """
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    translation_table = np.array(
        [
            byte if byte > 127 or chr(byte).isalnum() else ord(" ")
            for byte in range(256)
        ],
        np.uint8,
    )
    words = Words.of(from_byte_buffer(translation_table[data], offsets, pa.binary()))
    word_bytes, word_offsets = to_byte_buffer(words.values)
    windows_per_word = (np.diff(word_offsets) + WINDOW_BYTES - 1) // WINDOW_BYTES
    starts = np.repeat(
        word_offsets[:-1], windows_per_word
    ) + WINDOW_BYTES * concat_ranges(np.zeros_like(windows_per_word), windows_per_word)
    encoded = from_byte_buffer(
        word_bytes, np.append(starts, len(word_bytes)), pa.binary()
    ).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_segment_ids(
            np.diff(lengths_to_offsets(windows_per_word)[words.offsets])
        ),
    )


def compressed_lengths(windows: pa.Array, dictionary: bytes) -> np.ndarray:
    """Return the Zstandard frame size of each window when compressed with ``dictionary``."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=22,
        hash_log=17,
        chain_log=18,
        search_log=6,
        min_match=5,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary + b"\n" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    padded = pc.binary_join_element_wise(b"", windows, _PADDING, b" ").to_numpy(
        zero_copy_only=False
    )
    return np.fromiter(map(len, map(compress, padded)), np.int32, len(windows))


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return the highest total above-threshold gain of any passage, per text and per threshold starting at 0."""
        windows, window_ids, text_ids = _extract_windows(texts)
        gains = compressed_lengths(windows, self.ordinary) - compressed_lengths(
            windows, self.toxic
        )
        positive_indices = np.flatnonzero(gains[window_ids] > 0)
        excess_gains = np.minimum(
            gains[window_ids[positive_indices], None], _MAX_GAIN
        ) - np.arange(_MAX_GAIN)
        prefix_sums = np.cumsum(
            np.pad(np.maximum(excess_gains, 0), [(1, 0), (0, 0)]), axis=0
        )
        positions = positive_indices + PASSAGE_WINDOWS * text_ids[positive_indices]
        max_evidence = np.zeros((len(texts), _MAX_GAIN), np.int64)
        np.maximum.at(
            max_evidence,
            text_ids[positive_indices],
            prefix_sums[np.searchsorted(positions, positions + PASSAGE_WINDOWS)]
            - prefix_sums[:-1],
        )
        return max_evidence


def _features(evidence: np.ndarray, threshold: int) -> np.ndarray:
    return np.column_stack([np.ones(len(evidence)), np.log1p(evidence[:, threshold])])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    gain_threshold: int
    weights: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic, using all of its windows and no other input.

        Null is scored like an empty text, which has no evidence. Identical texts get identical scores.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            features = _features(self.dictionaries.evidence(texts), self.gain_threshold)
            return pa.array(_sigmoid((features * self.weights).sum(axis=1)))

        return map_texts(make_valid_utf8(text), score_batch, "double", _BLOCK_BYTES)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = 30_000,
    dictionary_windows: int = 16_000,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the full texts of at most ``sample_documents`` labelled ids, sampled by id hash.

    Each dictionary holds at most ``dictionary_windows`` windows. Calibration is cross-fitted: each document's
    features come from dictionaries trained without it.

    Null ids and null labels are ignored, and an id with several labels is toxic if any of them is 1. Rows that share
    an id count as one calibration example. If the examples contain only one class, every text is scored as that
    class; if there are no examples, as non-toxic. Other columns are ignored.
    """
    if min(sample_documents, dictionary_windows) < 1:
        raise ValueError("sample_documents and dictionary_windows must be positive")
    require_columns(documents, [id_column, text_column], "documents")
    require_columns(labels, [id_column, label_column], "labels")
    valid_labels = (
        labels.select(quoted_col(id_column), quoted_col(label_column).cast("int") == 1)
        .toDF("id", "toxic")
        .dropna()
    )
    shuffled_labels = (
        valid_labels.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("id"), "id")
    )
    texts = documents.select(
        quoted_col(id_column), make_valid_utf8(quoted_col(text_column))
    ).toDF("id", "text")
    examples = materialize(
        texts.join(broadcast(shuffled_labels.limit(sample_documents)), "id").select(
            xxhash64("id").alias("example"),
            pmod(F.hash("text"), _NUM_FOLDS).alias("fold"),
            "toxic",
            "text",
        )
    )
    *fold_dictionaries, full_dictionaries = _train_dictionaries(
        examples, dictionary_windows
    )
    evidence, targets = _compute_out_of_fold_features(examples, fold_dictionaries)
    fits = [
        _fit_logistic(_features(evidence, threshold), targets)
        for threshold in range(_MAX_GAIN)
    ]
    threshold = int(np.argmin([loss for _, loss in fits]))
    return ToxicityModel(
        full_dictionaries, threshold, tuple(fits[threshold][0].tolist())
    )


def _count_window_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each window's document frequency by class and fold, and for toxic documents also by adjacent windows."""
    for batch in rebatch_by_size(batches, "text", _BLOCK_BYTES // 2):
        windows, window_ids, text_ids = _extract_windows(batch["text"])
        _, first_indices = np.unique(
            text_ids * len(windows) + window_ids, return_index=True
        )
        hashes = xxh64(windows).view(np.int64)[window_ids]
        same_text = text_ids[1:] == text_ids[:-1]
        context_hashes = np.zeros(len(window_ids), np.int64)
        context_hashes[1:] += hashes[:-1] * same_text
        context_hashes[:-1] -= hashes[1:] * same_text
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[
            text_ids[first_indices]
        ]
        group_keys = {
            "window": window_ids[first_indices],
            "toxic": is_toxic,
            "context": context_hashes[first_indices] * is_toxic,
            "fold": batch["fold"].take(text_ids[first_indices]),
        }
        counts = (
            pa.table(group_keys)
            .group_by(list(group_keys), use_threads=False)
            .aggregate([([], "count_all")])
        )
        columns = {name: counts[name] for name in group_keys} | {
            "documents": counts["count_all"]
        }
        yield from pa.table(
            columns | {"window": windows.take(counts["window"])}
        ).to_batches()


def _train_dictionaries(
    examples: DataFrame, max_windows: int
) -> list[CompressionDictionaries]:
    """Train one pair of dictionaries per held-out fold, followed by one pair on all examples."""
    variants = range(_NUM_FOLDS + 1)
    frequencies = examples.mapInArrow(
        _count_window_frequencies,
        "window binary, toxic boolean, context long, fold int, documents long",
    )
    # Count toxic windows once per context; otherwise duplicates of a toxic document would make all its words indicative.
    context_counts = frequencies.groupBy("window", "toxic", "context").agg(
        *(
            F.sum(col("documents") * (col("fold") != n).cast("int")).alias(
                f"without_{n}"
            )
            for n in variants
        )
    )
    is_toxic = col("toxic")
    count_exprs = [
        struct(
            count_if(is_toxic & (col(f"without_{n}") > 0)).alias("toxic"),
            F.sum(col(f"without_{n}") * (~is_toxic).cast("int")).alias("ordinary"),
        )
        for n in variants
    ]
    window_counts, totals = materialize_with_metrics(
        context_counts.groupBy("window").agg(array(*count_exprs).alias("counts")),
        windows=count("*"),
        **{
            name: F.sum(col("counts")[_NUM_FOLDS][name])
            for name in ("toxic", "ordinary")
        },
    )

    base_rate = min(
        (totals["toxic"] + 1) / (totals["toxic"] + totals["ordinary"] + 2),
        _INDICATIVE_RATIO,
    )
    log_odds = (
        col("toxic") * math.log(_INDICATIVE_RATIO / base_rate)
        + col("ordinary") * math.log((1 - _INDICATIVE_RATIO) / (1 - base_rate))
        - math.log1p(totals["windows"] / _EXPECTED_INDICATIVE_WINDOWS)
    )

    toxic_contents = _build_dictionary_contents(
        window_counts, log_odds > 0, log_odds, max_windows
    )

    def bytes_saved(windows: pa.Array) -> pa.Array:
        return pa.array(
            compressed_lengths(windows, b"")
            - compressed_lengths(windows, toxic_contents[_NUM_FOLDS])
        )

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for the filter.
    bytes_saved_udf = arrow_udf(bytes_saved, "int").asNondeterministic()
    similar_windows = window_counts.withColumn(
        "saved", bytes_saved_udf("window")
    ).filter(col("saved") > 0)
    is_non_toxic = (col("ordinary") > 0) & (log_odds <= 0)
    ordinary_contents = _build_dictionary_contents(
        similar_windows, is_non_toxic, struct("saved", "ordinary"), max_windows
    )
    return list(map(CompressionDictionaries, toxic_contents, ordinary_contents))


def _build_dictionary_contents(
    window_counts: DataFrame, condition: Column, score: Column, max_windows: int
) -> list[bytes]:
    """Build a dictionary for each variant of the counts from the top windows by ``score`` that match ``condition``."""
    exploded_counts = window_counts.select(
        "*", posexplode("counts").alias("variant", "count")
    ).select("*", "count.*")
    candidates = materialize(
        exploded_counts.filter(condition).select(
            "variant", score.alias("merit"), "window"
        )
    )
    contents = []
    for variant in range(_NUM_FOLDS + 1):
        top_windows = (
            candidates.filter(col("variant") == variant)
            .orderBy(desc("merit"), "window")
            .limit(max_windows)
        )
        # Put the best windows last, since matches near the end of a dictionary are the cheapest to encode.
        contents.append(
            b" ".join(
                [b"", *reversed(top_windows.toArrow()["window"].to_pylist()), b""]
            )
        )
    return contents


def _compute_out_of_fold_features(
    examples: DataFrame, fold_dictionaries: list[CompressionDictionaries]
) -> tuple[np.ndarray, np.ndarray]:
    def compute_evidence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", 2 * _BLOCK_BYTES):
            for fold, dictionaries in enumerate(fold_dictionaries):
                held_out = batch.filter(pc.equal(batch["fold"], fold))
                evidence = as_lists(dictionaries.evidence(held_out["text"]))
                yield held_out.select(["example", "toxic"]).append_column(
                    "evidence", evidence
                )

    evidence_df = examples.mapInArrow(
        compute_evidence, "example bigint, toxic boolean, evidence array<bigint>"
    )
    table = (
        evidence_df.groupBy("example", "toxic")
        .agg(F.max("evidence").alias("evidence"))
        .toArrow()
        .sort_by("example")
    )
    return as_matrix(table["evidence"].combine_chunks(), _MAX_GAIN), table[
        "toxic"
    ].to_numpy().astype(float)


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression by Newton's method, L2-regularised towards the base rate. Return weights and loss."""
    base_rate = (targets.sum() + 0.1) / (len(targets) + 1)
    prior = np.eye(features.shape[1])[0] * math.log(base_rate / (1 - base_rate))

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + _RIDGE_PENALTY / 2 * np.square(weights - prior).sum()

    weights, step = prior, np.inf
    while np.abs(step).max() > 1e-7:
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _RIDGE_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(
            hessian,
            features.T @ (probabilities - targets) + _RIDGE_PENALTY * (weights - prior),
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights, loss(weights)
