"""Formats conversations as training text with a loss mask, using vectorized byte operations.

Each turn has five segments: marker, role, marker, text and marker. For each batch of turns, NumPy computes the
segment lengths, their cumulative offsets and the output position of every byte. Markers and content are then
scattered into one preallocated Arrow buffer that backs the result column, which avoids string concatenation.

Conversations with many turns are split into numbered parts that are formatted in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from paraloom.functions.arrays import let
from paraloom.llm.columnar import (
    to_byte_buffer,
    from_byte_buffer,
    group_offsets,
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_size,
    make_struct_array,
    rebatch_by_group,
)
from paraloom.operators.joins import LookupTable
from paraloom.operators.ranking import number_rows
from paraloom.runtime import require_columns

PART_TURNS = 1024
_RANGE_KEY_CHARS = 32
_ESCAPE = "\\"
_PART_COLUMNS = ["conv_id", "part", "parts"]
_RESULT_COLUMNS = "part bigint, parts bigint, formatted string, loss_spans array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn markers, additional ``reserved`` control strings, and the roles included in the loss.

    Roles and texts are escaped by inserting a backslash after each backslash and after the first character of each
    control string. This prevents content from injecting fake turns, and ``unescape`` restores the original.
    """

    before_role: str = "[INST]"
    before_text: str = "[/INST]"
    after_text: str = "</s>"
    reserved: tuple[str, ...] = ("<s>",)
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(control) < 2 or _ESCAPE in control for control in self.controls):
            raise ValueError(
                "a control string needs at least two characters and no backslash"
            )
        for left, right in product(self.controls, repeat=2):
            if (left != right and left in right) or any(
                right.startswith(left[i:]) for i in range(1, len(left))
            ):
                raise ValueError(f"the control strings {left!r} and {right!r} overlap")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.before_role, self.before_text, self.after_text, *self.reserved

    def escape(self, text: Column) -> Column:
        control_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        return regexp_replace(
            text, "|".join([re.escape(_ESCAPE), *control_patterns]), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into turns, as structs of the original ``role`` and ``text``."""
        markers = map(re.escape, (self.before_role, self.before_text, self.after_text))
        turn_pattern = lit("(?s)" + "(.*?)".join(markers))
        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def learned_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the original, unescaped text of each loss span."""

        def extract_span(encoded: Column, span: Column) -> Column:
            return self.unescape(
                encoded.substr(span["start"] + 1, span["length"]).cast("string")
            )

        return let(
            formatted.cast("binary"),
            lambda encoded: transform(
                loss_spans, lambda span: extract_span(encoded, span)
            ),
        )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``formatted`` texts and their ``loss_spans``.

    Each conversation produces one row per ``part_turns`` turns, with its ``conv_id``, a zero-based ``part`` index and
    the total number of ``parts``. Concatenating the parts in order gives the full conversation. Spans use zero-based
    UTF-8 byte offsets within their part and cover the text of each turn from ``learned_roles``, excluding markers.

    Turns are ordered by ``turn`` (nulls last), then role and text; duplicate rows are kept. A null role or text is
    treated as empty. Each turn with a null ``conv_id`` is its own conversation. Text is never truncated, and each part
    must fit within Spark's 2 GB limit per value. Empty input produces no rows. Other columns are ignored.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    require_columns(turns_df, ["conv_id", "turn", "role", "text"], "conversations")
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    filled_df = turns_df.select(
        "conv_id", "turn", role.alias("role"), text.alias("text")
    )
    part_counts_df = (
        filled_df.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(ceil(count("*") / part_turns).alias("parts"))
    )
    multi_part_lookup = LookupTable.measured(part_counts_df.filter(col("parts") > 1))

    single_part_cols = {"part": lit(0).cast("long"), "parts": lit(1).cast("long")}
    single_part_turns_df = multi_part_lookup.attach_to(
        filled_df, "conv_id", "left_anti"
    ).withColumns(single_part_cols)
    # Reapply the literals so Spark can prune this branch when a query filters for multi-part conversations.
    single_part_df = _format_parts(single_part_turns_df, template).withColumns(
        single_part_cols
    )
    if not multi_part_lookup.size_bytes:
        return single_part_df
    sort_keys = [
        asc_nulls_last("turn"),
        col("role"),
        substring("text", 1, _RANGE_KEY_CHARS),
    ]
    ranked_df = number_rows(
        multi_part_lookup.attach_to(filled_df, "conv_id"),
        ["conv_id"],
        sort_keys,
        "place",
        0,
        ties=[col("text")],
    )
    part = call_function("div", col("place"), lit(part_turns))
    return single_part_df.unionByName(
        _format_parts(ranked_df.withColumn("part", part), template)
    )


def _format_parts(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    null_key_salt = when(col("conv_id").isNull(), xxhash64("turn", "role", "text"))
    partitioned_df = turns_df.repartition("conv_id", "part", null_key_salt)
    escaped_df = partitioned_df.sortWithinPartitions(
        "conv_id", "part", asc_nulls_last("turn"), "role", "text"
    ).select(
        *_PART_COLUMNS,
        col("role").isin(*template.learned_roles).alias("learned"),
        *(template.escape(col(name)).alias(name) for name in ("role", "text")),
    )
    schema = f"conv_id {turns_df.schema['conv_id'].dataType.simpleString()}, {_RESULT_COLUMNS}"
    return escaped_df.mapInArrow(partial(_assemble_parts, template=template), schema)


def _assemble_parts(
    batches: Iterable[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    for turns in rebatch_by_group(rebatch_by_size(batches, "text"), _PART_COLUMNS):
        before_role, before_text, after_text = (
            pa.repeat(marker, len(turns)) for marker in template.controls[:3]
        )
        segments = [
            to_byte_buffer(column)
            for column in (
                before_role,
                turns["role"],
                before_text,
                turns["text"],
                after_text,
            )
        ]
        lengths = np.stack([np.diff(offsets) for _, offsets in segments], axis=1)
        segment_offsets = lengths_to_offsets(lengths.ravel())
        starts = segment_offsets[:-1].reshape(lengths.shape)

        buffer = pa.allocate_buffer(segment_offsets[-1])
        output = np.frombuffer(buffer, np.uint8)
        for (data, _), segment_starts, segment_lengths in zip(
            segments, starts.T, lengths.T
        ):
            output[concat_ranges(segment_starts, segment_lengths)] = data

        turn_offsets = group_offsets(turns, _PART_COLUMNS)
        byte_offsets = segment_offsets[turn_offsets * len(segments)]
        *_, text_starts, text_ends = starts.T - np.repeat(
            byte_offsets[:-1], np.diff(turn_offsets)
        )
        loss_mask = turns["learned"].to_numpy(zero_copy_only=False)
        spans = make_struct_array(
            start=text_starts.astype(np.int32),
            length=(text_ends - text_starts).astype(np.int32),
        )
        yield pa.record_batch(
            {
                **{name: turns[name].take(turn_offsets[:-1]) for name in _PART_COLUMNS},
                "formatted": from_byte_buffer(buffer, byte_offsets, pa.string()),
                "loss_spans": make_list_array(
                    spans.filter(loss_mask), lengths_to_offsets(loss_mask)[turn_offsets]
                ),
            }
        )
