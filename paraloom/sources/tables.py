"""A collection's input tables, each stored as a ``<name>.parquet`` file or folder in a shared data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists
from pyspark.sql.types import StructType

from paraloom.functions.terms import drop_empty_words
from paraloom.operators.segmenter import Segmenter
from paraloom.runtime import (
    has_balanced_partitions,
    require_columns,
    repartition_if_small,
)
from paraloom.sources.folders import require_path

SCHEMAS = {
    "html_files": "file_path string, site string, modified_at timestamp, raw_bytes binary",
    "file_changes": (
        "change_id bigint, file_path string, change_kind string, changed_at timestamp, logged_at timestamp,"
        " raw_bytes binary"
    ),
    "pages": "page_id bigint, html string",
    "documents": "doc_id bigint, text string",
    "plain_texts": "file_path string, site string, body string",
    "paragraph_words": "label string, site string, fetched_at timestamp, words array<string>",
    "topic_mixes": "label string, shares array<double>",
    "word_rows": "label string, words_count int, word string, weight double",
    "saved_vocabulary": "word string, word_id bigint",
    "topic_model": "bucket_no bigint, weights array<double>",
    "lexicon": "entry string",
    "stop_words": "entry string",
    "keyword_lines": "line_text string",
    "search_requests": "request_id bigint, asked_at timestamp, terms array<string>",
}

# Tables with expensive per-row processing, mapped to the unique key used to repartition them when they are small.
_REPARTITION_KEYS = {
    "html_files": "file_path",
    "pages": "page_id",
    "documents": "doc_id",
    "plain_texts": "file_path",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_as(
    spark: SparkSession, path: str, name: str, *extra_columns: str
) -> DataFrame:
    """Read ``path`` with the schema of table ``name``, failing fast on a missing path or column."""
    require_path(spark, path, f"table {name}")
    schema = StructType.fromDDL(", ".join([SCHEMAS[name], *extra_columns]))
    raw_df = spark.read.parquet(path)
    require_columns(raw_df, schema.names, f"table {name}")
    table = raw_df.select(*(col(field.name).cast(field.dataType) for field in schema))
    return (
        repartition_if_small(table, _REPARTITION_KEYS[name])
        if name in _REPARTITION_KEYS
        else table
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, *extra_columns: str
) -> DataFrame:
    """Read table ``name``, including any job-specific ``extra_columns`` given as DDL (name and type)."""
    return read_as(spark, table_path(data_dir, name), name, *extra_columns)


def clean_paragraphs(archive: DataFrame) -> DataFrame:
    """Drop null and empty words, and any paragraphs left with no words."""
    has_word = exists("words", lambda word: word != "")
    return archive.filter(has_word).withColumn("words", drop_empty_words(col("words")))


def read_paragraphs(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the archive's non-empty paragraphs, selecting ``label``, ``words`` and any ``extra_columns``."""
    return clean_paragraphs(read_table(spark, data_dir, "paragraph_words")).select(
        "label", *extra_columns, "words"
    )


def read_repartitioned_paragraphs(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Like ``read_paragraphs``, but repartition a small archive so that expensive processing uses all cores."""
    paragraphs = read_paragraphs(spark, data_dir, *extra_columns)
    is_balanced = has_balanced_partitions(
        read_table(spark, data_dir, "paragraph_words")
    )
    return paragraphs if is_balanced else repartition_if_small(paragraphs, "label")


def read_segmenter(spark: SparkSession, data_dir: str) -> Segmenter:
    return Segmenter.from_lists(
        read_table(spark, data_dir, "lexicon"),
        read_table(spark, data_dir, "stop_words"),
    )
