"""Text expressions for whitespace and case normalization, paragraph splitting and paragraph labels."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat,
    expr,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
    translate,
)

from paraloom.options import SplitRule

BLANKS = "".join(map(chr, range(0x21)))
PRINTABLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))
FULL_WIDTH_ASCII = "".join(map(chr, range(0xFF01, 0xFF5F)))


def trim_blanks(text: Column) -> Column:
    """Trim spaces and control characters. Non-breaking and ideographic spaces are preserved."""
    return btrim(text, lit(BLANKS))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space, then trim."""
    return trim_blanks(regexp_replace(text, r"[ \t\n\f\r](?:[ \t\n\f\r]+|(?<! ))", " "))


def normalize_width_and_case(text: Column) -> Column:
    """Convert full-width ASCII variants to plain ASCII and lowercase the text."""
    return lower(translate(text, FULL_WIDTH_ASCII, PRINTABLE_ASCII))


def extract_words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric runs, for writing systems that use word separators."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def split_text(text: Column, rule: SplitRule) -> Column:
    """Split text into trimmed, non-blank paragraphs. Width is measured in code points.

    If stop characters are set, a paragraph ends at the configured width only if the character at that position is
    a stop character. Otherwise it extends up to, but not including, the next one.
    """
    if rule.width is None:
        raise ValueError("plain text has no text nodes; give a paragraph width")
    if rule.stop_characters:
        stop_chars = "".join(f"\\x{{{ord(char):X}}}" for char in rule.stop_characters)
        pattern = f"(?s).{{{rule.width - 1}}}(?:[{stop_chars}]|[^{stop_chars}]+)|.+"
    else:
        pattern = f"(?s).{{1,{rule.width}}}+"
    return array_remove(
        transform(regexp_extract_all(text, lit(pattern), 0), trim_blanks), ""
    )


def is_one_of(column: str, values: Collection[str]) -> Column:
    """Like ``isin`` for many strings, with one JVM call instead of several per value. Hex literals avoid escaping."""
    literals = ", ".join(f"string(X'{text.encode().hex()}')" for text in values)
    return expr(f"`{column}` IN ({literals})") if values else lit(False)


def make_label(file_path: Column, ordinal: Column) -> Column:
    return concat(file_path.cast("string"), lit("/"), ordinal.cast("string"))


def file_path_from_label(label: Column) -> Column:
    return left(label, length(label) - length(substring_index(label, "/", -1)) - 1)


def ordinal_from_label(label: Column) -> Column:
    return substring_index(label, "/", -1).cast("int")
