"""Remove every passage that occurs more than once, using super-k-mer partitioning.

The *minimiser* of a window is its n-gram with the lowest hash, so identical windows have the same minimiser.
Consecutive windows usually share a minimiser. Each such *run* of windows is packed into one string and shuffled to
its minimiser's bucket, where the windows are sorted to get exact counts. Hashes are used only for bucketing, never
to test windows for equality.

Three optimizations limit shuffle size and skew:

- Minimisers are counted first, and runs whose minimiser occurs only once are filtered out before packing.
- Skewed buckets are split by window, with duplicates pre-aggregated before each shuffle.
- Buckets emit only *unique* windows. All other candidate windows are duplicates, so no task has to list every
  occurrence of a passage shared by millions of documents.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
)

from paraloom.llm.columnar import (
    to_byte_buffer,
    from_byte_buffer,
    list_lengths,
    make_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    rebatch_by_size,
    make_struct_array,
    rebatch_by_group,
)
from paraloom.llm.rows import build_keyed_texts, restore_columns, join_results_by_key
from paraloom.llm.words import Words, xxh64
from paraloom.operators.joins import salted_join
from paraloom.runtime import materialize, materialize_and_free_shuffles

_RUNS_TYPE = "array<struct<start: int, windows: int, minimiser: bigint>>"
_RESULT_COLUMNS = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, length: int>>"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = 35,
    *,
    minimiser_words: int = 8,
    bucket_runs: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that occurs more than once in the corpus.

    Duplicates are detected on the input text, and all occurrences are removed, including those within one document.
    Each row is returned with its deduplicated text, plus ``n_words``, ``n_removed`` and ``removed_spans`` (0-based,
    in input words). These replace input columns with the same names; other columns pass through. Each removed word
    is dropped with its trailing whitespace, and all other formatting is preserved.

    Null texts stay null and have no words. Texts shorter than a window, including empty ones, are unchanged, and long
    texts are not truncated. Each row is a separate document regardless of its id, so all windows of a duplicated row
    are removed.

    ``bucket_runs`` is the maximum number of runs in a bucket before it is split. Neither it nor ``minimiser_words``
    affects the result.
    """
    if min(window_words, minimiser_words, bucket_runs) < 1:
        raise ValueError(
            "window_words, minimiser_words and bucket_runs must be positive"
        )
    texts = build_keyed_texts(documents, id_column, text_column)
    candidates = _find_candidate_runs(
        texts, window_words, min(minimiser_words, window_words)
    )
    regular_runs = _pack_runs(
        texts,
        candidates,
        F.filter("runs", lambda run: run["peers"] <= bucket_runs),
        window_words,
    )
    skewed_runs = _pack_runs(
        texts,
        candidates,
        F.filter("runs", lambda run: run["peers"] > bucket_runs),
        window_words,
    )
    unique_windows = (
        _find_unique_windows(regular_runs, window_words)
        .unionByName(_find_unique_windows_skewed(skewed_runs, window_words))
        .groupBy("key")
        .agg(collect_list(struct("start", "windows")).alias("unique"))
    )
    annotated = join_results_by_key(
        texts, candidates.join(unique_windows, "key", "left")
    )
    deduplicated = annotated.mapInArrow(
        partial(_remove_repeated_spans, window_words=window_words),
        f"{texts.select('carried').schema.toDDL()}, {_RESULT_COLUMNS}",
    )
    result_columns = {
        name: col(name) for name in ("n_words", "n_removed", "removed_spans")
    }
    return restore_columns(
        deduplicated, documents, {text_column: col("text")} | result_columns
    )


def _schema_with_key(df: DataFrame, columns: str) -> str:
    return f"key {df.schema['key'].dataType.simpleString()}, {columns}"


def _find_candidate_runs(
    texts: DataFrame, window_words: int, minimiser_words: int
) -> DataFrame:
    """Return the ``runs`` per ``key`` that may contain duplicates, each with its bucket's run count as ``peers``."""
    find_runs = partial(
        _find_runs, window_words=window_words, minimiser_words=minimiser_words
    )
    runs_by_text = materialize(
        texts.select("key", "text").mapInArrow(
            find_runs, _schema_with_key(texts, f"runs {_RUNS_TYPE}")
        )
    )
    runs = runs_by_text.select("key", inline("runs"))
    shared_minimisers = (
        runs.groupBy("minimiser")
        .agg(count("*").alias("peers"))
        .filter(col("peers") > 1)
    )
    candidate_runs = collect_set(
        struct("start", "windows", "minimiser", "peers")
    ).alias("runs")
    return materialize_and_free_shuffles(
        salted_join(runs, shared_minimisers, ["minimiser"])
        .groupBy("key")
        .agg(candidate_runs)
    )


def _find_runs(
    batches: Iterable[pa.RecordBatch], window_words: int, minimiser_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        words = Words.of(batch["text"])
        window_counts = np.maximum(words.counts - window_words + 1, 0)
        if not window_counts.any():
            continue
        window_starts = concat_ranges(words.offsets[:-1], window_counts)
        hashes = _hash_ngrams(words, minimiser_words)
        # A run ends when the minimiser's position changes, even to an equal n-gram, so equal windows never share a run.
        minimiser_positions = _sliding_argmin(
            hashes, window_words - minimiser_words + 1
        )[window_starts]
        run_starts = np.flatnonzero(run_start_mask(minimiser_positions))
        run_offsets = np.searchsorted(run_starts, lengths_to_offsets(window_counts))
        runs = make_struct_array(
            start=(
                window_starts[run_starts]
                - words.offsets[lengths_to_segment_ids(np.diff(run_offsets))]
            ).astype(np.int32),
            windows=np.diff(run_starts, append=len(window_starts)).astype(np.int32),
            minimiser=hashes[minimiser_positions[run_starts]].view(np.int64),
        )
        yield pa.record_batch(
            {"key": batch["key"], "runs": make_list_array(runs, run_offsets)}
        )


def _hash_ngrams(words: Words, length: int) -> np.ndarray:
    encoded = words.values.dictionary_encode()
    word_hashes = xxh64(encoded.dictionary)[encoded.indices.to_numpy()]
    hashes = np.zeros(len(word_hashes) - length + 1, np.uint64)
    for offset in range(length):
        hashes *= _ODD_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` hashes, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.uint32)


def _pack_runs(
    texts: DataFrame, candidates: DataFrame, selected_runs: Column, window_words: int
) -> DataFrame:
    """Return one row per selected run, with its words joined into the string column ``packed``."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            words = Words.of(batch["text"])
            runs = batch["runs"].flatten()
            starts, window_counts = _locate_runs(batch["runs"], words)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(
                        lengths_to_segment_ids(list_lengths(batch["runs"]))
                    ),
                    "start": runs.field("start"),
                    "minimiser": runs.field("minimiser"),
                    "packed": words.phrases(
                        starts, window_counts + window_words - 1
                    ).view(pa.string()),
                }
            )

    runs_to_pack = candidates.select("key", selected_runs.alias("runs")).filter(
        size("runs") > 0
    )
    # Keep all columns of texts, as the final join does, so Spark reuses one shuffle of the corpus for all joins.
    joined = texts.join(runs_to_pack.hint("shuffle_hash"), "key")
    return joined.mapInArrow(
        pack_batches,
        _schema_with_key(texts, "start int, minimiser bigint, packed string"),
    )


def _locate_runs(runs_by_text: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's starting word offset within the batch and its window count."""
    runs = runs_by_text.flatten()
    starts = (
        words.offsets[lengths_to_segment_ids(list_lengths(runs_by_text))]
        + runs.field("start").to_numpy()
    )
    return starts, runs.field("windows").to_numpy()


def _find_unique_windows(packed_runs: DataFrame, window_words: int) -> DataFrame:
    """Return ranges of consecutive windows that occur exactly once, as ``key``, ``start`` and ``windows``."""

    def count_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(
            rebatch_by_size(batches, "packed"), ["minimiser"]
        ):
            encoded = batch["packed"].dictionary_encode()
            _, first_rows, occurrences = np.unique(
                encoded.indices.to_numpy(), return_index=True, return_counts=True
            )
            words = Words.of(encoded.dictionary)
            window_counts = words.counts - window_words + 1
            window_starts = concat_ranges(words.offsets[:-1], window_counts)
            run_ids = lengths_to_segment_ids(window_counts)
            is_unique = _occurs_once(words, window_starts, window_words) & (
                occurrences[run_ids] == 1
            )
            window_starts = window_starts[is_unique]
            run_ids = run_ids[is_unique]
            range_starts = np.flatnonzero(
                run_start_mask(window_starts - np.arange(len(window_starts)))
                | run_start_mask(run_ids)
            )
            source_rows = first_rows[run_ids[range_starts]]
            starts = (
                batch["start"].to_numpy()[source_rows]
                + window_starts[range_starts]
                - words.offsets[run_ids[range_starts]]
            )
            lengths = np.diff(range_starts, append=len(window_starts))
            yield pa.record_batch(
                {
                    "key": batch["key"].take(source_rows),
                    "start": starts.astype(np.int32),
                    "windows": lengths.astype(np.int32),
                }
            )

    partitioned = packed_runs.repartition("minimiser").sortWithinPartitions("minimiser")
    return partitioned.mapInArrow(
        count_windows, _schema_with_key(packed_runs, "start int, windows int")
    )


def _occurs_once(
    words: Words, window_starts: np.ndarray, window_words: int
) -> np.ndarray:
    """Return a mask of unique windows by sorting on their exact word ids and comparing adjacent entries."""
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    sort_keys = (
        sliding_window_view(word_ids, window_words)[window_starts]
        .view(f"S{word_ids.itemsize * window_words}")
        .ravel()
    )
    order = np.argsort(sort_keys)
    is_boundary = np.append(run_start_mask(sort_keys[order]), True)
    is_unique = np.empty(len(order), bool)
    is_unique[order] = is_boundary[:-1] & is_boundary[1:]
    return is_unique


def _find_unique_windows_skewed(packed_runs: DataFrame, window_words: int) -> DataFrame:
    """Find unique windows in buckets too large for one task by grouping on the window instead of the minimiser."""

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        # The location is only used for strings that occur once, where min() returns that occurrence's values.
        location_columns = [
            F.min(name).alias(name) for name in ("id", "digest", "start")
        ]
        return df.groupBy("packed").agg(
            F.sum("copies").alias("copies"), *location_columns
        )

    runs = aggregate_duplicates(
        packed_runs.select("key.*", "start", "packed", lit(1).alias("copies"))
    )
    shifts = explode(sequence(lit(0), size("words") - window_words))
    window_text = array_join(F.slice("words", col("shift") + 1, window_words), " ")
    windows = (
        runs.withColumn("words", split("packed", " "))
        .withColumn("shift", shifts)
        .withColumns({"packed": window_text, "start": col("start") + col("shift")})
    )
    unique_windows = aggregate_duplicates(windows).filter(col("copies") == 1)
    return unique_windows.select(
        struct("id", "digest").alias("key"), "start", lit(1).alias("windows")
    )


def _remove_repeated_spans(
    batches: Iterable[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        words = Words.of(batch["text"])
        is_repeated = np.zeros(len(words.values), bool)
        is_repeated[concat_ranges(*_locate_runs(batch["runs"], words))] = True
        is_repeated[concat_ranges(*_locate_runs(batch["unique"], words))] = False
        text_indices, starts, stops = _merge_windows_into_spans(
            np.flatnonzero(is_repeated), words, window_words
        )
        span_offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))

        data, offsets = to_byte_buffer(batch["text"])
        word_byte_offsets = np.append(words.first_bytes, len(data))
        span_byte_lengths = (
            np.minimum(word_byte_offsets[stops], offsets[text_indices + 1])
            - word_byte_offsets[starts]
        )
        remaining_bytes = np.delete(
            data, concat_ranges(word_byte_offsets[starts], span_byte_lengths)
        )
        cleaned_texts = from_byte_buffer(
            remaining_bytes,
            offsets - lengths_to_offsets(span_byte_lengths)[span_offsets],
            pa.string(),
        )
        spans = make_struct_array(
            start=(starts - words.offsets[text_indices]).astype(np.int32),
            length=(stops - starts).astype(np.int32),
        )
        yield pa.record_batch(
            {
                "carried": batch["carried"],
                "text": pc.if_else(batch["text"].is_valid(), cleaned_texts, None),
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(stops - starts)[span_offsets]),
                "removed_spans": make_list_array(spans, span_offsets),
            }
        )


def _merge_windows_into_spans(
    window_starts: np.ndarray, words: Words, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows per text. Return each span's text index and start and stop word offsets."""
    text_indices = np.searchsorted(words.offsets, window_starts, "right") - 1
    is_span_start = run_start_mask(text_indices)
    is_span_start[1:] |= np.diff(window_starts) > window_words
    return (
        text_indices[is_span_start],
        window_starts[is_span_start],
        window_starts[np.roll(is_span_start, -1)] + window_words,
    )
