"""Parses and hashes formatted conversations to verify that formatting neither dropped nor added content."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from paraloom.llm.chat_format import ChatTemplate

_COUNTS = ["n_turns", "loss_chars", "formatted_chars"]
_DIGESTS = {"turns_sha256": "transcript", "loss_sha256": "learned"}


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Compute counts and digests of the turns and loss-span text of each conversation from ``format_conversations``.

    Parts are parsed without a shuffle. SHA-256 is sequential, so the parsed parts of a multi-part conversation are
    then streamed through a single task in order, without loading them all into memory.
    """
    parts_df = _parse_parts(formatted_df, template)
    single_part_df = (
        parts_df.where(col("parts") == 1)
        .withColumns(
            {
                digest_col: sha2(source_col, 256)
                for digest_col, source_col in _DIGESTS.items()
            }
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
            "formatted_chars",
        )
    )
    schema = to_arrow_schema(single_part_df.schema)

    def digest_sorted_parts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id} | _aggregate_parts(conv_parts)], schema
            )

    multi_part_df = (
        parts_df.where(col("parts") > 1)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_df.unionByName(
        multi_part_df.mapInArrow(digest_sorted_parts, single_part_df.schema)
    )


def _parse_parts(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    parsed_df = formatted_df.withColumns(
        {
            "turns": template.parse(col("formatted")),
            "learned": array_join(
                template.learned_texts(col("formatted"), col("loss_spans")), ""
            ),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        "part",
        "parts",
        size("turns").cast("long").alias("n_turns"),
        length("learned").cast("long").alias("loss_chars"),
        length("formatted").cast("long").alias("formatted_chars"),
        array_join(lines, "").cast("binary").alias("transcript"),
        col("learned").cast("binary"),
    )


def _aggregate_parts(parts: Iterable[dict]) -> dict:
    counts = dict.fromkeys(_COUNTS, 0)
    digests = {name: sha256() for name in _DIGESTS}
    for part in parts:
        for name in _COUNTS:
            counts[name] += part[name]
        for name, source_col in _DIGESTS.items():
            digests[name].update(part[source_col])
    return counts | {name: digest.hexdigest() for name, digest in digests.items()}
