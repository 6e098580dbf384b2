"""Group documents whose SimHash fingerprints are within a small Hamming distance, using anchor-point covering.

The anchors are the codewords of a Hamming code, which has covering radius 1: every bit string has exactly one
*home* anchor within one bit. If two strings are within ``t`` bits, each is within ``1 + t`` bits of the other's home
anchor. Each fingerprint is therefore replicated to every anchor within the covering radius plus the threshold, and
compared with all fingerprints in its home anchor's bucket. No matching pair is missed.

A single code over all 64 bits would need about 10,000 replicas per fingerprint at distance 3. Instead, fingerprints
are split into enough sections that near duplicates differ by at most one bit in at least one section, and each
section has its own code. At distance 3, this gives two codes of 2^26 anchors and 32 replicas per fingerprint.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    count,
    explode,
    lit,
    sequence,
    when,
)

from paraloom.llm.columnar import (
    group_offsets,
    map_texts,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    rebatch_by_group,
)
from paraloom.llm.components import (
    EDGE_SCHEMA,
    compute_spanning_edges,
    with_component_leaders,
)
from paraloom.llm.rows import build_keyed_texts, restore_columns
from paraloom.llm.tiles import TILE_KEYS, partition_into_tiles
from paraloom.llm.words import Words, xxh64
from paraloom.operators.joins import LookupTable
from paraloom.runtime import materialize, shuffle_partitions

SHINGLE_SEED = 42
_BITS = 64
_PAIR_BATCH_SIZE = 1 << 20


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the word shingles in ``text``, lowercasing A-Z and counting duplicate shingles.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. A text shorter than
    ``shingle_words`` counts as one shingle. Null texts and texts with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return map_texts(
        text, partial(_compute_simhashes, shingle_words=shingle_words), "bigint"
    )


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_indices = lengths_to_segment_ids(shingle_counts)
    hashes = xxh64(
        words.phrases(
            concat_ranges(words.offsets[:-1], shingle_counts), widths[text_indices]
        ),
        SHINGLE_SEED,
    )

    # Counting byte values first takes 8 passes over the hashes instead of 64.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view(np.int64).ravel()
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    max_distance: int = 3,
    shingle_words: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null texts and texts with
    no words share fingerprint 0, which is matched like any other. Long texts are not truncated. Each row is a
    separate document regardless of its id, so a duplicated row is returned twice, in the same group.
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored.
    """
    members = _assign_components(
        build_keyed_texts(documents, id_column, text_column),
        max_distance,
        shingle_words,
    )
    return members.select(
        col("key.id").alias(id_column),
        col("node").alias("fingerprint"),
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    max_distance: int = 3,
    shingle_words: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row with the smallest id per ``find_near_duplicate_groups`` group, preserving all columns."""
    texts = build_keyed_texts(documents, id_column, text_column)
    leaders = (
        _assign_components(texts, max_distance, shingle_words)
        .select(col("leader").alias("key"))
        .distinct()
    )
    # Duplicate rows are combined before the shuffle, and the join reuses that shuffle's partitioning.
    deduplicated = texts.dropDuplicates(["key"]).join(
        leaders.hint("shuffle_hash"), "key"
    )
    return restore_columns(deduplicated, documents, {text_column: col("text")})


def _assign_components(
    texts: DataFrame, max_distance: int, shingle_words: int
) -> DataFrame:
    if not 0 <= max_distance < _BITS // 4:
        raise ValueError(f"max_distance must lie between 0 and {_BITS // 4 - 1}")
    members = materialize(
        texts.select("key", fingerprint(col("text"), shingle_words).alias("node"))
    )
    return with_component_leaders(
        members,
        find_near_duplicate_edges(members.select("node").distinct(), max_distance),
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, stripe_rows: int = 2048
) -> DataFrame:
    """Return spanning edges between the distinct fingerprints in ``node``.

    The edges produce the same connected components as linking every pair within ``max_distance`` bits.
    """
    # Repartition explicitly, since Spark would size tasks by the input rather than the much larger exploded output.
    repartitioned = fingerprints.repartition(
        shuffle_partitions(fingerprints.sparkSession), "node"
    )
    replicas = _explode_anchors(materialize(repartitioned), max_distance)
    bucket_sizes = replicas.groupBy("bucket").agg(count("*").alias("bucket_size"))
    skewed_buckets = LookupTable.measured(
        bucket_sizes.filter(col("bucket_size") > stripe_rows)
    )
    tiles = partition_into_tiles(
        skewed_buckets.attach_to(replicas, "bucket", "left"), stripe_rows
    )
    return tiles.drop("stripe").mapInArrow(
        partial(_compare_at_anchors, max_distance=max_distance), EDGE_SCHEMA
    )


def _explode_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into one row per anchor within two bits of one of its sections.

    Bit positions are 1-based. The syndrome of a bit string is the XOR of the positions of its set bits, and anchors
    have syndrome 0. Flipping bits ``i`` and ``i XOR syndrome`` therefore yields an anchor; position 0 is a no-op.
    """
    num_sections = max_distance // 2 + 1
    section_bits = _BITS // num_sections
    check_bits = (section_bits + 1).bit_length() - 1
    code_bits = 2**check_bits - 1

    def bit_mask(position: Column) -> Column:
        return when(
            position > 0, call_function("shiftleft", lit(1).cast("long"), position - 1)
        ).otherwise(0)

    def parity(check_bit: int) -> Column:
        parity_mask = sum(
            1 << position - 1
            for position in range(1, code_bits + 1)
            if position >> check_bit & 1
        )
        return bit_count(col("bits").bitwiseAND(parity_mask)) % 2

    shifted = call_function(
        "shiftrightunsigned", col("node"), col("section") * section_bits
    )
    first_flip = col("flip")
    second_flip = col("flip").bitwiseXOR(col("syndrome"))
    anchor = (
        col("bits").bitwiseXOR(bit_mask(first_flip)).bitwiseXOR(bit_mask(second_flip))
    )
    return (
        fingerprints.withColumn(
            "section", explode(sequence(lit(0), lit(num_sections - 1)))
        )
        .withColumn("bits", shifted.bitwiseAND(2**code_bits - 1))
        .withColumn(
            "syndrome",
            sum(parity(check_bit) * 2**check_bit for check_bit in range(check_bits)),
        )
        .withColumn("flip", explode(sequence(lit(0), lit(code_bits))))
        .filter((first_flip == 0) | (first_flip < second_flip))
        .select(
            "node",
            (anchor * num_sections + col("section")).alias("bucket"),
            (first_flip == 0).alias("at_home"),
        )
    )


def _compare_at_anchors(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, TILE_KEYS):
        nodes = batch["node"].to_numpy()
        offsets = group_offsets(batch, TILE_KEYS)
        tile_sizes = np.diff(offsets)
        tile_ids = lengths_to_segment_ids(tile_sizes)
        home_rows = np.flatnonzero(
            batch["at_home"].to_numpy(zero_copy_only=False) & (tile_sizes[tile_ids] > 1)
        )
        chunk_ids = np.cumsum(tile_sizes[tile_ids[home_rows]]) // _PAIR_BATCH_SIZE
        for chunk_rows in np.split(
            home_rows, np.flatnonzero(run_start_mask(chunk_ids))[1:]
        ):
            left = np.repeat(nodes[chunk_rows], tile_sizes[tile_ids[chunk_rows]])
            right = nodes[
                concat_ranges(
                    offsets[tile_ids[chunk_rows]], tile_sizes[tile_ids[chunk_rows]]
                )
            ]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            children, parents = compute_spanning_edges(left[is_match], right[is_match])
            yield pa.record_batch({"node": children, "parent": parents})
