"""HTML entity decoding with native Spark expressions, plus an equivalent Python implementation."""

import json
import re
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    substr,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from paraloom.functions.arrays import let

_TOKEN = "[^&]+|&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z0-9]+;?)?"
_REFERENCE = re.compile("&(?:#([0-9]+);?|#[xX]([0-9a-fA-F]+);?|[A-Za-z0-9]+;?)")
_REPLACEMENT = "\ufffd"

# Legacy entity names are valid without a semicolon, even as the prefix of a longer word.
_NAMES_WITHOUT_SEMICOLON = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)
# Spark map lookups are linear scans, so the legacy names, which are also the most common, come first.
_NAMED_ENTITIES_JSON = json.dumps(
    {
        f"&{name}": html5[name]
        for name in sorted(html5, key=lambda name: name.rstrip(";") not in html5)
    }
)

# HTML interprets numeric references 128 to 159 as windows-1252 bytes.
_C1_CONTROLS = "".join(map(chr, range(0x80, 0xA0)))
_C1_AS_WINDOWS = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(0x80, 0xA0)
)


def _decode_code_point(code: Column) -> Column:
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    decoded = decode(
        unhex(concat(lit("0000FEFF"), lpad(F.hex(code), 8, "0"))), "UTF-32"
    )
    return when(is_valid, translate(decoded, _C1_CONTROLS, _C1_AS_WINDOWS)).otherwise(
        _REPLACEMENT
    )


def _decode_numeric_entity(token: Column) -> Column:
    decimal = regexp_extract(token, "^&#0*([0-9]{1,7});?$", 1)
    hexadecimal = conv(
        regexp_extract(token, "^&#[xX]0*([0-9a-fA-F]{1,6});?$", 1), 16, 10
    )
    return let(
        when(decimal != "", decimal).otherwise(hexadecimal).cast("int"),
        _decode_code_point,
    )


def _decode_named_entity(token: Column, entity_map: Column) -> Column:
    legacy_prefix = regexp_extract(
        token, f"^&(?:{'|'.join(_NAMES_WITHOUT_SEMICOLON)})", 0
    )
    return coalesce(
        try_element_at(entity_map, token),
        concat(
            try_element_at(entity_map, legacy_prefix),
            substr(token, length(legacy_prefix) + 1),
        ),
        token,
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric entities in a single pass. Unknown names are left unchanged."""

    def decode_tokens(entity_map: Column) -> Column:
        return transform(
            regexp_extract_all(text, lit(_TOKEN), 0),
            lambda token: when(~token.startswith("&"), token)
            .when(token.startswith("&#"), _decode_numeric_entity(token))
            .otherwise(_decode_named_entity(token, entity_map)),
        )

    return array_join(
        let(from_json(lit(_NAMED_ENTITIES_JSON), "map<string,string>"), decode_tokens),
        "",
    )


def _decode_entity_match(match: re.Match) -> str:
    decimal, hexadecimal = match.groups()
    if not (decimal or hexadecimal):
        return unescape(match[0])
    # Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
    code = int((decimal or hexadecimal).lstrip("0")[:8] or "0", 10 if decimal else 16)
    if not 1 <= code <= 0x10FFFF or 0xD800 <= code <= 0xDFFF:
        return _REPLACEMENT
    return _C1_AS_WINDOWS[code - 0x80] if 0x80 <= code < 0xA0 else chr(code)


def decode_entities_str(text: str) -> str:
    """Decode entities in a Python string, using the same rules as ``decode_entities``."""
    return _REFERENCE.sub(_decode_entity_match, text)
