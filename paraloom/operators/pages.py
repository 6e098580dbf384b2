"""Decode raw files into pages and split them into numbered paragraphs, row by row and without a shuffle."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from paraloom.functions import charsets, markup
from paraloom.functions.text import make_label, split_text
from paraloom.functions.text_nodes import text_nodes
from paraloom.options import SplitRule


def with_declared_charset(files: DataFrame) -> DataFrame:
    """Add the ``charset`` declared in ``raw_bytes`` and its source, ``declared_by`` (attribute, header or none)."""
    meta = col("_meta")
    attribute = col("_attribute")
    declared_by = (
        when(attribute.isNotNull(), "attribute")
        .when(meta != "", "header")
        .otherwise("none")
    )
    return (
        files.withColumn(
            "_meta", markup.find_charset_meta(col("raw_bytes").cast("string"))
        )
        .withColumn("_attribute", markup.extract_meta_attribute(meta, "charset"))
        .select(
            *files.columns,
            coalesce(
                attribute,
                markup.extract_content_type_charset(
                    markup.extract_meta_attribute(meta, "content")
                ),
            ).alias("charset"),
            declared_by.alias("declared_by"),
        )
    )


def decode_pages(files: DataFrame, default_charset: str = "UTF-8") -> DataFrame:
    """Add the declared charset, ``charset_used``, decoded ``html`` and a ``damaged`` flag (contains U+FFFD)."""
    return (
        with_declared_charset(files)
        .withColumn(
            "charset_used", charsets.resolve_charset(col("charset"), default_charset)
        )
        .withColumn(
            "html", charsets.decode_bytes(col("raw_bytes"), col("charset_used"))
        )
        .withColumn("html", charsets.strip_byte_order_mark(col("html")))
        .withColumn("damaged", coalesce(col("html").contains("\ufffd"), lit(False)))
    )


def with_body(pages: DataFrame) -> DataFrame:
    """Add ``body``, the visible text of ``html``."""
    return pages.withColumn("body", markup.extract_visible_text(col("html")))


def paragraphs_by(rule: SplitRule) -> Column:
    """Return an array of paragraphs: the text nodes of ``html``, or chunks of ``body`` if the rule has a width."""
    return text_nodes("html") if rule.width is None else split_text(col("body"), rule)


def split_paragraphs(
    texts: DataFrame,
    rule: SplitRule,
    key: str = "file_path",
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per paragraph with ``label``, the ``key`` column, ``keep_cols``, ``ordinal`` and ``paragraph``."""
    exploded = texts.select(
        key, *keep_cols, posexplode(paragraphs_by(rule)).alias("position", "paragraph")
    )
    ordinal = col("position") + 1
    label = make_label(col(key), ordinal)
    return exploded.select(
        label.alias("label"), key, *keep_cols, ordinal.alias("ordinal"), "paragraph"
    )


def compare_split_types(pages: DataFrame, split_types: Sequence[str]) -> DataFrame:
    """Compute metrics for each split type in one pass over decoded pages. Invalid types get null metrics."""
    rules = {}
    for split_type in split_types:
        with suppress(ValueError):
            rules[split_type] = SplitRule.parse(split_type)

    empty_lengths = array().cast("array<int>").alias("lengths")
    splits = pages.sparkSession.range(1).select(
        explode(lit(list(split_types))).alias("split_type"), empty_lengths
    )
    if rules:
        lengths_by_type = [
            struct(
                lit(split_type).alias("split_type"),
                transform(
                    paragraphs_by(rule), lambda paragraph: F.length(paragraph)
                ).alias("lengths"),
            )
            for split_type, rule in rules.items()
        ]
        splits = splits.unionByName(
            with_body(pages).select(inline(array(*lengths_by_type)))
        )

    is_valid = col("split_type").isin(*rules)
    metrics = {
        "files": count_if(size("lengths") > 0),
        "paragraphs": F.sum(size("lengths")),
        "characters": F.sum(
            aggregate("lengths", lit(0), lambda total, length: total + length)
        ),
        "longest": coalesce(F.max(array_max("lengths")), lit(0)).cast("long"),
    }
    return splits.groupBy("split_type").agg(
        is_valid.alias("valid"),
        *(when(is_valid, metric).alias(name) for name, metric in metrics.items()),
    )
