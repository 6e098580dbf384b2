"""Packs documents into fixed-length training sequences by solving a cutting-stock problem.

Only documents longer than a sequence are split. Spark aggregates the pieces into a length histogram, from which
``cutting_stock`` computes packing patterns and their repeat counts. Pieces are then ranked within each length bucket,
and the rank determines a piece's sequence and slot. The plan has a few thousand rows regardless of corpus size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    rpad,
    sort_array,
    when,
    xxhash64,
)

from paraloom.llm.columnar import (
    from_byte_buffer,
    make_list_array,
    map_texts,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    make_struct_array,
)
from paraloom.llm.cutting_stock import bucket_lengths, plan_patterns
from paraloom.llm.rows import quoted_col, restore_columns, materialize_with_row_ids
from paraloom.llm.word_tokenizer import WordTokenizer
from paraloom.operators.ranking import number_rows
from paraloom.runtime import require_columns, create_small_dataframe

TOKEN_TYPE = np.dtype("<u4")
_BLOCK_BYTES = 4 << 20
_PIECES_TYPE = (
    "array<struct<start: bigint, length: bigint, doc_tokens: bigint, ids: binary>>"
)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer: WordTokenizer,
    sequence_tokens: int,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the tokens into full-length pieces plus a remainder.

    Each output row has the document id, ``start``, ``length``, ``doc_tokens`` and ``ids`` (token ids serialized as
    ``TOKEN_TYPE``). A null or empty text produces only ``end_id``. Every input row is treated as a separate document,
    even if its id is null or duplicated. Other columns are ignored.
    """
    if sequence_tokens < 1:
        raise ValueError("sequence_tokens must be positive")
    require_columns(documents, [id_column, text_column], "documents")
    get_encoder = tokenizer.shared_encoder(documents.sparkSession)

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        ids, offsets = get_encoder().encode(texts)
        ids_with_eos = np.insert(ids, offsets[1:], end_id).astype(
            TOKEN_TYPE, copy=False
        )
        doc_tokens = np.diff(offsets) + 1
        piece_counts = (doc_tokens + sequence_tokens - 1) // sequence_tokens
        starts = sequence_tokens * concat_ranges(
            np.zeros_like(piece_counts), piece_counts
        )
        doc_lengths = doc_tokens[lengths_to_segment_ids(piece_counts)].astype(np.int64)
        lengths = np.minimum(doc_lengths - starts, sequence_tokens)
        token_bytes = from_byte_buffer(
            ids_with_eos, TOKEN_TYPE.itemsize * lengths_to_offsets(lengths), pa.binary()
        )
        return make_list_array(
            make_struct_array(
                start=starts, length=lengths, doc_tokens=doc_lengths, ids=token_bytes
            ),
            lengths_to_offsets(piece_counts),
        )

    pieces = map_texts(
        quoted_col(text_column), tokenize_and_split, _PIECES_TYPE, _BLOCK_BYTES
    )
    return documents.select(quoted_col(id_column), inline(pieces))


def pack_pieces(
    pieces: DataFrame, sequence_tokens: int, *, most_classes: int = 512
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` based on its ``length``. Both start at 0 and leave no gaps.

    They overwrite columns of the same names; other columns pass through. A length outside 1 to ``sequence_tokens``
    raises ``ValueError``. Pieces of equal length are ranked by a hash of their columns, so the layout is independent
    of input order, and duplicate rows get separate slots. An empty input produces an empty result.

    Lengths are rounded up into at most ``most_classes`` buckets. More buckets reduce padding but take longer to plan.
    """
    require_columns(pieces, ["length"], "pieces")
    spark = pieces.sparkSession
    hashable_columns = [
        quoted_col(name) for name, dtype in pieces.dtypes if "map<" not in dtype
    ]
    materialized = materialize_with_row_ids(
        pieces, length=col("length").cast("long"), draw=xxhash64(*hashable_columns)
    )
    keys = materialized.select("row", "length", "draw")
    valid_length = when(col("length").between(1, sequence_tokens), col("length")).alias(
        "length"
    )
    histogram = keys.groupBy(valid_length).count().toArrow().sort_by("length")
    if histogram["length"].null_count:
        raise ValueError(f"every piece needs a length from 1 to {sequence_tokens}")

    lengths = histogram["length"].to_numpy()
    sizes, demand = bucket_lengths(lengths, histogram["count"].to_numpy(), most_classes)
    length_size_pairs = list(
        zip(lengths.tolist(), sizes[np.searchsorted(sizes, lengths)].tolist())
    )
    size_lookup = create_small_dataframe(
        spark, length_size_pairs, "length bigint, size bigint"
    )
    slots = create_small_dataframe(
        spark,
        _slot_ranges(sizes, plan_patterns(sizes, demand, sequence_tokens)),
        "size bigint, first_rank bigint, last_rank bigint, first_sequence bigint, per_sequence bigint",
    )

    sort_keys = [col("length"), col("draw"), col("row")]
    ranked = number_rows(
        keys.join(broadcast(size_lookup), "length"),
        ["size"],
        sort_keys,
        "rank",
        start=0,
    )
    relative_sequence_id = call_function(
        "div", col("rank") - col("first_rank"), col("per_sequence")
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    )
    assignments = (
        ranked.join(broadcast(slots), "size")
        .filter(col("rank").between(col("first_rank"), col("last_rank")))
        .withColumn("sequence_id", col("first_sequence") + relative_sequence_id)
        .select(
            "row", "sequence_id", (cumulative_length - col("length")).alias("offset")
        )
    )
    packed = materialized.join(assignments.hint("shuffle_hash"), "row")
    return restore_columns(
        packed, pieces, {name: col(name) for name in ("sequence_id", "offset")}
    )


def _slot_ranges(
    sizes: np.ndarray, plan: list[tuple[np.ndarray, int]]
) -> list[tuple[int, ...]]:
    """Return ``(size, first_rank, last_rank, first_sequence, per_sequence)`` for each size in each pattern."""
    slots = []
    next_ranks = [0] * len(sizes)
    next_sequence = 0
    for pattern, num_sequences in plan:
        for size_idx in np.flatnonzero(pattern):
            first_rank = next_ranks[size_idx]
            per_sequence = int(pattern[size_idx])
            next_ranks[size_idx] += per_sequence * num_sequences
            slots.append(
                (
                    int(sizes[size_idx]),
                    first_rank,
                    next_ranks[size_idx] - 1,
                    next_sequence,
                    per_sequence,
                )
            )
        next_sequence += num_sequences
    return slots


def assemble_sequences(
    packed: DataFrame, sequence_tokens: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence.

    Returns ``sequence_id``, ``ids``, ``n_tokens`` and the piece ``offsets``. A sequence is padded to
    ``sequence_tokens`` unless its length is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
    )
    padded = rpad(
        "ids",
        sequence_tokens * TOKEN_TYPE.itemsize,
        lit(np.array(pad_id, TOKEN_TYPE).tobytes()),
    )
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    )
