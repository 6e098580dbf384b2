"""Pipeline that converts a raw corpus into packed training sequences.

Stage order matters. Toxicity filtering runs first, so that no clean document loses a line or passage as a duplicate
of one that is rejected later. Boilerplate is removed before SimHash fingerprinting, since it would inflate similarity.
Near-duplicate removal precedes substring deduplication, which removes every occurrence and would leave no copy at all.

Each stage takes the session, the previous stage's output, and the input table directory. All but the last return the
columns of ``documents``, and handle null, empty, long and duplicate rows as documented by their operator.
A document whose text is removed entirely is retained with an empty text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from paraloom.llm import queries
from paraloom.llm.line_dedup import drop_common_lines
from paraloom.llm.packing import pack_pieces
from paraloom.llm.rows import passthrough_struct, restore_columns
from paraloom.llm.simhash_dedup import drop_near_duplicates
from paraloom.llm.substring_dedup import remove_repeated_passages
from paraloom.runtime import new_scratch_path, repartition_if_small


def _prepare_for_rewrite(docs: DataFrame) -> DataFrame:
    """Select the ID and text, nesting non-text columns in a struct so operator counts cannot overwrite them."""
    return repartition_if_small(docs, "doc_id").select(
        "doc_id", "text", passthrough_struct(docs, without="text")
    )


def _apply_rewritten_text(rewritten: DataFrame, docs: DataFrame) -> DataFrame:
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = length("text").cast(
            docs.schema["n_chars"].dataType
        )
    return restore_columns(rewritten, docs, updated_columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in ``sf_dir``."""
    model = queries.fit_toxicity_model(spark, sf_dir)
    return repartition_if_small(docs, "doc_id").filter(
        model.score(col("text")) < queries.TOXICITY_THRESHOLD
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many documents, keeping each line in only one document."""
    return _apply_rewritten_text(
        drop_common_lines(
            _prepare_for_rewrite(docs), queries.LINE_DOCUMENTS, queries.LINE_CHARS
        ),
        docs,
    )


def drop_near_duplicate_docs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(
        repartition_if_small(docs, "doc_id"),
        queries.SIMHASH_DISTANCE,
        queries.SHINGLE_WORDS,
    )


def remove_duplicate_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that still occur more than once."""
    return _apply_rewritten_text(
        remove_repeated_passages(_prepare_for_rewrite(docs), queries.WINDOW_WORDS), docs
    )


def tokenize_and_pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each piece with its token ``ids`` and its position in a packed sequence."""
    return pack_pieces(
        queries.tokenize_documents(repartition_if_small(docs, "doc_id")),
        queries.SEQUENCE_TOKENS,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("simhash_dedup", drop_near_duplicate_docs),
    ("substring_dedup", remove_duplicate_substrings),
    ("packing", tokenize_and_pack),
]


def run(spark: SparkSession, sf_dir: str, output_root: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    ``paraloom.llm.packing.assemble_sequences`` combines these into padded sequences without tokenizing again.
    Each stage writes to a new directory named after it, under ``output_root`` or in shared scratch space.
    """
    root = output_root or new_scratch_path(spark)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
