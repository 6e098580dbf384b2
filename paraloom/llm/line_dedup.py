"""Removes boilerplate by deduplicating lines that appear in many documents.

Aggregations and joins use only 128-bit hashes of the normalized lines. The full texts are shuffled once, to join them
with the positions of the lines to drop.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

from paraloom.llm.columnar import rebatch_by_size
from paraloom.llm.rows import build_keyed_texts, restore_columns, join_results_by_key
from paraloom.operators.joins import salted_join
from paraloom.runtime import materialize

_HASH_COLUMNS = ["hash_high", "hash_low"]


def drop_common_lines(
    documents: DataFrame,
    min_documents: int = 3,
    min_chars: int = 20,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop lines that appear in at least ``min_documents`` documents, keeping them only in the one with the largest id.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing A-Z; those with
    fewer than ``min_chars`` code points after normalization are always kept. Each row is returned with its text rebuilt
    from the remaining lines, plus ``n_lines`` (before dropping) and ``n_dropped``. These overwrite input columns of
    the same names; other columns pass through.

    A null or empty text counts as one empty line and is unchanged, and long texts are not truncated. Rows that share an
    id count as one document, so duplicate rows do not affect document frequency, and all of them are returned. Rows
    with a null id also count as one document, whose id sorts lowest.
    """
    if min_documents < 2 or min_chars < 1:
        raise ValueError("min_documents must be at least 2 and min_chars at least 1")
    texts = build_keyed_texts(documents, id_column, text_column)
    schema = f"key {texts.schema['key'].dataType.simpleString()}, position int, hash_high bigint, hash_low bigint"
    line_hashes = materialize(
        texts.select("key", "text").mapInArrow(
            partial(_hash_lines, min_chars=min_chars), schema
        )
    )

    line_doc_pairs = line_hashes.select(*_HASH_COLUMNS, "key.id").distinct()
    doc_counts = line_doc_pairs.groupBy(*_HASH_COLUMNS).agg(
        count("*").alias("documents"), F.max("id").alias("keeper")
    )
    dropped_positions = (
        salted_join(
            line_hashes,
            doc_counts.filter(col("documents") >= min_documents),
            _HASH_COLUMNS,
        )
        .filter(~col("key.id").eqNullSafe(col("keeper")))
        .groupBy("key")
        .agg(collect_set("position").alias("dropped"))
    )

    split_texts = join_results_by_key(texts, dropped_positions).withColumn(
        "lines", split(coalesce("text", lit("")), "\n")
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(kept_positions, lambda position: col("lines")[position]), "\n"
    )
    output_columns = {
        text_column: when(col("dropped").isNull(), col("text")).otherwise(cleaned_text),
        "n_lines": size("lines").cast("long"),
        "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("long"),
    }
    return restore_columns(split_texts, documents, output_columns)


def _hash_lines(
    batches: Iterable[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Yield the document key, position and hash of each normalized line with at least ``min_chars`` code points."""
    for batch in rebatch_by_size(batches, "text"):
        lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
        normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        line_idx = np.flatnonzero(pc.utf8_length(normalized).to_numpy() >= min_chars)
        doc_idx = pc.list_parent_indices(lines).to_numpy()[line_idx]
        encoded = (
            normalized.take(line_idx).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        hash_halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, encoded)), np.int64
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(doc_idx),
                "position": (line_idx - lines.offsets.to_numpy()[doc_idx]).astype(
                    np.int32
                ),
                "hash_high": hash_halves[0::2],
                "hash_low": hash_halves[1::2],
            }
        )
