"""Table-level jobs that run each operator with production settings, given a Spark session and a data directory.

Jobs report digests instead of full texts or token ids, so the results of two runs are cheap to compare.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    split,
)

from paraloom.llm.byte_bpe import ByteVocabulary, encode_and_decode
from paraloom.llm.chat_digests import compute_conversation_digests
from paraloom.llm.chat_format import PART_TURNS, ChatTemplate, format_conversations
from paraloom.llm.embedding_dedup import find_near_duplicate_vectors
from paraloom.llm.exact_search import quantize, top_inner_products
from paraloom.llm.line_dedup import drop_common_lines
from paraloom.llm.packing import tokenize_into_pieces, pack_pieces
from paraloom.llm.sharding import assign_shards
from paraloom.llm.simhash_dedup import find_near_duplicate_groups
from paraloom.llm.substring_dedup import remove_repeated_passages
from paraloom.llm.toxicity import ToxicityModel, train_toxicity_model
from paraloom.llm.word_tokenizer import WordTokenizer
from paraloom.runtime import repartition_if_small
from paraloom.sources.tables import table_path

WINDOW_WORDS = 35
LINE_DOCUMENTS, LINE_CHARS = 3, 20
SIMHASH_DISTANCE, SHINGLE_WORDS = 3, 3
QUANTIZER_SCALE = 64
QUERY_EVERY = 20
NEIGHBOURS = 20
MIN_COSINE = 0.98
SHARDS = 8
SEQUENCE_TOKENS, END_OF_DOCUMENT = 4096, 2
TOXICITY_THRESHOLD = 0.3
BYTE_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _sha256(value: Column) -> Column:
    return sha2(coalesce(value.cast("binary"), lit(b"")), 256)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's total and removed word counts and a digest of the rest."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), WINDOW_WORDS)
    kept_words = array_remove(split("text", r"[ \t-\r]"), "")
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(array_join(kept_words, " ")).alias("kept_sha256"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    vocabulary = ByteVocabulary.from_file(
        _tokenizer_file(BYTE_VOCABULARY_FILE, tokenizer_dir)
    )
    encoded = _read_texts(spark, data_dir).select(
        "doc_id", encode_and_decode(col("text"), vocabulary).alias("coded")
    )
    return encoded.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("coded.ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(col("coded.decoded")).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop boilerplate lines and return each document's total and dropped line counts and a digest of the rest."""
    cleaned = drop_common_lines(
        _read_texts(spark, data_dir), LINE_DOCUMENTS, LINE_CHARS
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256(col("text")).alias("kept_sha256")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_texts(spark, data_dir), SIMHASH_DISTANCE, SHINGLE_WORDS
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is a multiple of 20, return the top 20 other vectors by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), QUANTIZER_SCALE).alias("embedding")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``documents`` into pieces that fit in a sequence and add ``ids_crc32``, the checksum of ``ids``."""
    tokenizer = WordTokenizer.from_file(
        _tokenizer_file(WORD_TOKENIZER_FILE, tokenizer_dir)
    )
    return tokenize_into_pieces(
        documents, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT
    ).withColumn("ids_crc32", crc32("ids"))


def build_packing_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum instead of its token ids."""
    packed = pack_pieces(
        tokenize_documents(documents, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the layout of all documents packed into 4096-token sequences."""
    return build_packing_layout(_read_texts(spark, data_dir), tokenizer_dir)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's near duplicates within its label, its group, and whether to keep it."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE, group_column="label"
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest for eight shards with equal row counts, stratified by source.

    ``grown_shard`` is always null because adding a shard also moves rows between the existing shards.
    """
    content = coalesce(col("text").cast("binary"), lit(b""))
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    balancing_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(manifest, SHARDS).select(
        "doc_id", "size", "text_crc32", balancing_strategy, "shard", "slot", grown_shard
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out a quarter for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity_model(_read_texts(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score and predicted label."""
    score = fit_toxicity_model(spark, data_dir).score(col("text"))
    scored = _read_texts(spark, data_dir).select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def chat_round_trip(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Format ``turns``, then compute digests of the turns and the text under the loss mask from that output alone."""
    return compute_conversation_digests(
        format_conversations(turns, template, part_turns), template
    )
