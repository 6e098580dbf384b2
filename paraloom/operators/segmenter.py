"""Word segmentation of a text column using a dictionary of any size."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    substring,
    when,
)

from paraloom.functions.batches import apply_in_slices
from paraloom.functions.han import HAN, Lexicon, SegmentFunction, segment_smart
from paraloom.functions.text import normalize_width_and_case, trim_blanks
from paraloom.operators.joins import LookupTable, salted_join
from paraloom.runtime import broadcast_limit, materialize

_SEGMENT_SCHEMA = "words array<string>, stopped bigint"
# Python dicts use several times as much memory as the same rows in Spark.
_PYTHON_OVERHEAD = 5


def _build_lexicon(columns: Iterable[pa.Array]) -> Lexicon:
    return Lexicon.of(zip(*(column.to_pylist() for column in columns)))


def _segment_batch(
    texts: pa.Array,
    lexicon: Lexicon,
    segment_fn: SegmentFunction,
    keep_stop_words: bool,
) -> pa.Array:
    stop_words = () if keep_stop_words else lexicon.stop_words
    filtered_words, stop_word_counts = [], []
    for text in texts.to_pylist():
        words = segment_fn(text or "", lexicon)
        filtered_words.append([word for word in words if word not in stop_words])
        stop_word_counts.append(len(words) - len(filtered_words[-1]))
    columns = [
        pa.array(filtered_words, pa.list_(pa.string())),
        pa.array(stop_word_counts, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["words", "stopped"])


def parse_word_list(lines: DataFrame) -> DataFrame:
    """Return a trimmed, lowercase ``word`` for each non-blank line (column ``entry``) of a word list."""
    return lines.select(lower(trim_blanks(col("entry"))).alias("word")).filter(
        col("word") != ""
    )


def is_han(word: Column) -> Column:
    return word.rlike(rf"\A{HAN}+\z")


class Segmenter:
    """Dictionary-based segmenter. Entries have a unique ``word``, a ``cost`` and a ``stop`` flag.

    ``cost`` is null for words outside the lexicon. A dictionary within the broadcast limit is broadcast to avoid
    shuffling the texts. For a larger one, each text is joined to the entries that could occur in it.
    """

    def __init__(self, entries: DataFrame) -> None:
        self.entries = LookupTable.measured(entries.select("word", "cost", "stop"))

    @classmethod
    def from_lists(cls, lexicon: DataFrame, stop_words: DataFrame) -> Segmenter:
        """Build a segmenter from the lines of a lexicon and a stop word list. Lexicon entries have equal cost."""
        entries = (
            parse_word_list(lexicon)
            .filter(is_han(col("word")))
            .withColumn("cost", lit(1.0))
        )
        combined = entries.unionByName(
            parse_word_list(stop_words), allowMissingColumns=True
        )
        return cls(
            combined.groupBy("word").agg(
                F.max("cost").alias("cost"), bool_or(isnull("cost")).alias("stop")
            )
        )

    def with_words(self, words: DataFrame, stop: bool = False) -> Segmenter:
        """Return a new segmenter with each ``word`` added as a lexicon entry, or as a stop word if ``stop`` is set."""
        new_entries = words.select(
            "word", lit(None if stop else 1.0).alias("cost"), lit(stop).alias("stop")
        )
        grouped = self.entries.frame.unionByName(new_entries).groupBy("word")
        return Segmenter(
            grouped.agg(F.max("cost").alias("cost"), bool_or("stop").alias("stop"))
        )

    def cut(
        self,
        texts: DataFrame,
        text_col: str,
        segment_fn: SegmentFunction = segment_smart,
        keep_stop_words: bool = False,
    ) -> DataFrame:
        """Segment ``text_col``, adding ``words`` in text order and ``stopped``, the number of stop words removed."""
        normalized = texts.withColumn(
            "_folded", normalize_width_and_case(col(text_col))
        )
        can_broadcast = self.entries.size_bytes * _PYTHON_OVERHEAD <= broadcast_limit(
            texts.sparkSession
        )
        strategy = self._cut_with_broadcast if can_broadcast else self._cut_with_join
        return strategy(normalized, segment_fn, keep_stop_words).select(
            *texts.columns, "_cut.*"
        )

    @cached_property
    def _shared_lexicon(self) -> Broadcast:
        entries = self.entries.frame
        return entries.sparkSession.sparkContext.broadcast(
            tuple(_build_lexicon(entries.toArrow().columns))
        )

    def _cut_with_broadcast(
        self, normalized: DataFrame, segment_fn: SegmentFunction, keep_stop_words: bool
    ) -> DataFrame:
        lexicon_bc = self._shared_lexicon

        @arrow_udf(_SEGMENT_SCHEMA)
        def segment_texts(texts: pa.Array) -> pa.Array:
            return apply_in_slices(
                lambda batch: _segment_batch(
                    batch, Lexicon(*lexicon_bc.value), segment_fn, keep_stop_words
                ),
                texts,
            )

        # Mark the UDF nondeterministic, or a later filter on the words would be pushed down and evaluate it twice.
        return normalized.withColumn(
            "_cut", segment_texts.asNondeterministic()("_folded")
        )

    def _cut_with_join(
        self, normalized: DataFrame, segment_fn: SegmentFunction, keep_stop_words: bool
    ) -> DataFrame:
        def segment_slice(texts: pa.Array, entries: pa.Array) -> pa.Array:
            return _segment_batch(
                texts,
                _build_lexicon(entries.flatten().flatten()),
                segment_fn,
                keep_stop_words,
            )

        @arrow_udf(_SEGMENT_SCHEMA)
        def segment_texts(texts: pa.Array, entries: pa.Array) -> pa.Array:
            return apply_in_slices(segment_slice, texts, entries)

        texts_with_id = materialize(
            normalized.withColumn("_text", monotonically_increasing_id())
        )
        text_join_keys = array_union(
            regexp_extract_all("_folded", lit(f"(?=({HAN}{{2}}))"), 1),
            regexp_extract_all(
                "_folded", lit(rf"{HAN}|(?:(?!{HAN})[\p{{L}}\p{{N}}])++"), 0
            ),
        )
        entry_join_key = when(is_han(col("word")), substring("word", 1, 2)).otherwise(
            col("word")
        )
        candidates = salted_join(
            texts_with_id.select("_text", explode(text_join_keys).alias("head")),
            self.entries.frame.withColumn("head", entry_join_key),
            ["head"],
        )
        entries_per_text = candidates.groupBy("_text").agg(
            collect_list(struct("word", "cost", "stop")).alias("_entries")
        )
        joined = texts_with_id.join(entries_per_text.hint("merge"), "_text", "left")
        return joined.withColumn(
            "_cut", segment_texts.asNondeterministic()("_folded", "_entries")
        )
