"""Decoding bytes by the charset that each row names."""

import codecs

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    is_valid_utf8,
    lit,
    substr,
    upper,
    when,
)
from pyspark.sql.types import StringType

from paraloom.functions.batches import apply_in_slices

# Registered charsets that a page may declare. All agree with ASCII, or the declaration could not be read.
SUPPORTED_CHARSETS = (
    *"UTF-8 GBK GB2312 GB18030 BIG5 BIG5-HKSCS SHIFT_JIS EUC-JP EUC-KR KOI8-R KOI8-U TIS-620".split(),
    *(f"ISO-8859-{part}" for part in (*range(1, 11), *range(13, 17))),
    *(f"WINDOWS-{page}" for page in range(1250, 1259)),
)
# The registered aliases of the most common charsets, and two widespread spellings.
ALIASES = {
    "UTF-8": ("CSUTF8", "UTF8"),
    "GBK": ("CP936", "MS936", "WINDOWS-936", "CSGBK"),
    "GB2312": ("CSGB2312",),
    "GB18030": ("CSGB18030",),
    "BIG5": ("CSBIG5",),
    "ISO-8859-1": (
        "ISO_8859-1:1987",
        "ISO-IR-100",
        "ISO_8859-1",
        "LATIN1",
        "L1",
        "IBM819",
        "CP819",
        "CSISOLATIN1",
    ),
    "WINDOWS-1252": ("CSWINDOWS1252", "CP1252"),
}
# What a file that fits neither its declaration nor UTF-8 may be written in. The earlier one wins a tie.
DETECTABLE_CHARSETS = ("WINDOWS-1252", "GB18030", "BIG5")
_BYTE_ORDER_MARK = "\ufeff"


def canonical_charset(declared: Column) -> Column:
    """The main name of the declared charset in upper case, or null if it is missing or unknown."""
    name = upper(declared)
    by_alias = (
        when(name.isin(*aliases), main_name) for main_name, aliases in ALIASES.items()
    )
    return coalesce(when(name.isin(*SUPPORTED_CHARSETS), name), *by_alias)


def resolve_charset(declared: Column, default: str) -> Column:
    return coalesce(canonical_charset(declared), lit(default.upper()))


def _can_decode(raw: bytes, charset: str) -> bool:
    """Whether all bytes form characters of ``charset``, apart from a last one that is cut off."""
    decoder = codecs.getincrementaldecoder(charset)()
    try:
        decoder.decode(raw)
    except UnicodeDecodeError:
        return False
    # Multibyte decoders wait for more even after a byte that begins no character.
    return decoder.getstate()[0][:1] not in (b"\x80", b"\xff")


def _detect_charsets(raw: bytes, declared: str | None) -> list[tuple[str, str]]:
    for status, charset in (("declared", declared), ("default", "UTF-8")):
        if charset and _can_decode(raw, charset):
            return [(status, charset)]
    detected = [
        ("detected", charset)
        for charset in DETECTABLE_CHARSETS
        if _can_decode(raw, charset)
    ]
    return [*detected, ("damaged", declared or "UTF-8")]


def detect_charset_candidates(raw: Column, declared: Column) -> Column:
    """The ``(status, charset)`` pairs worth trying for a file; just one if there is no doubt."""

    def each_file(files: pa.Array, names: pa.Array) -> pa.Array:
        pairs = zip(files.to_pylist(), names.to_pylist())
        found = [
            [("unread", None)] if data is None else _detect_charsets(data, name)
            for data, name in pairs
        ]
        return pa.array(
            found, pa.list_(pa.struct({"status": pa.string(), "charset": pa.string()}))
        )

    # Without the marker, a filter on the readings would be pushed down and try every file twice.
    return arrow_udf(
        each_file, "array<struct<status: string, charset: string>>"
    ).asNondeterministic()(raw, declared)


def _decode_batch(raw: pa.Array, charsets: pa.Array) -> pa.Array:
    pairs = zip(raw.to_pylist(), charsets.to_pylist())
    return pa.array(
        [
            None if data is None else data.decode(name, "replace")
            for data, name in pairs
        ],
        pa.string(),
    )


@arrow_udf(StringType())
def _decode_with_replacement(raw: pa.Array, charsets: pa.Array) -> pa.Array:
    return apply_in_slices(_decode_batch, raw, charsets)


def decode_bytes(raw: Column, charset: Column) -> Column:
    """Decode ``raw``, turning each invalid byte or cut-off character into U+FFFD.

    Valid UTF-8 is only cast. The rest goes to Python, since SQL's ``decode`` knows few charsets and fails on
    damaged input.
    """
    as_text = raw.cast("string")
    is_clean = (charset == "UTF-8") & is_valid_utf8(as_text)
    return coalesce(_decode_with_replacement(when(~is_clean, raw), charset), as_text)


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
