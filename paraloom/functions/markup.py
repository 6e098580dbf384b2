"""HTML as native expressions: the visible text of a page, and the charset it declares.

The patterns follow the way HTML is tokenised: a ``>`` inside a quoted attribute ends no tag, and tags inside
comments, scripts and titles are not tags. Their repeats are possessive, so that broken markup neither
backtracks nor overflows the stack. They mean the same to Java and to Python, with the flags ``(?is)``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    try_element_at,
    when,
)

from paraloom.functions.entities import decode_entities
from paraloom.functions.text import normalize_whitespace

# Elements whose tags separate words. All others, unknown ones included, are inline.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center col colgroup dd details dialog dir div dl dt
    fieldset figcaption figure footer form frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li
    listing main menu nav noframes noscript ol optgroup option p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)

_NAME_END = r"(?![^\s/>])"
_INPUT_END = "(?!.)"
_VALUE = r"""(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"

TAG_NAME = r"[a-z][^\s/>]*+"
TAG_REST = rf"(?:{_ATTRIBUTE})*+[\s/]*+>?+"


def _raw_text_element_pattern(name: str, content: str = "(?:{})") -> str:
    """An element, after its ``<``, whose content holds no markup."""
    closing = f"/{name}{_NAME_END}"
    body = content.format(f"(?:[^<]++|<(?!{closing}))*+")
    return f"{name}{_NAME_END}{TAG_REST}{body}(?:<{closing}{TAG_REST})?+"


def _script_element_pattern() -> str:
    """A script after its ``<``. Within a comment inside it, a further script may open and close without ending it."""
    closing = f"/script{_NAME_END}"
    commented = "[^<-]++|-(?!->)"
    inner_script = f"<script{_NAME_END}(?:{commented}|<(?!{closing}))*+(?:<{closing})?+"
    comment = f"<!(?=--)(?:{commented}|{inner_script}|<(?!{closing}))*+"
    return f"script{_NAME_END}{TAG_REST}(?:[^<]++|{comment}|<(?!{closing}))*+(?:<{closing}{TAG_REST})?+"


# Inside a drawing or formula, unlike in HTML, a title, style or script that closes itself is empty.
FOREIGN_START = f"<(?:svg|math){_NAME_END}"
FOREIGN_BOUNDARY = f"(?=</?(?:svg|math){_NAME_END})"
SELF_CLOSED = f"<(?:title|style|script){_NAME_END}[^<>]*+(?<=/)>"
EMPTY_ELEMENT = "<wbr>"

# The next patterns match what follows a "<".
HIDDEN = "|".join(
    [
        f"!--(?>-?>|.*?(?:--!?>|{_INPUT_END}))",
        "(?:[!?]|/(?=[^a-z]))[^>]*+>?+",
        _script_element_pattern(),
        _raw_text_element_pattern("style"),
    ]
)
# Groups 1 and 2 hold the text of a title and of a text area.
TEXT_ONLY = f"{_raw_text_element_pattern('title', '({})')}|{_raw_text_element_pattern('textarea', '({})')}"
_TAG = f"/?{TAG_NAME}{TAG_REST}"
_BLOCK_TAG = f"/?(?:{'|'.join(sorted(BLOCK_TAGS))}){_NAME_END}{TAG_REST}"

# Stands in for removed markup, so that the text on both sides cannot fuse into a new tag or entity.
# HTML drops this character from text anyway.
_BOUNDARY_MARKER = "\x00"


def _close_foreign_elements(html: Column) -> Column:
    def closed(stretch: Column) -> Column:
        emptied = regexp_replace(stretch, f"(?i){SELF_CLOSED}", EMPTY_ELEMENT)
        return when(stretch.rlike(rf"(?i)\A{FOREIGN_START}"), emptied).otherwise(
            stretch
        )

    return array_join(transform(split(html, f"(?i){FOREIGN_BOUNDARY}"), closed), "")


def extract_visible_text(html: Column) -> Column:
    """The readable text of a page in document order, with entities decoded and white space collapsed."""
    kept_or_removed = f"(?is)(<(?:{TEXT_ONLY}|{_BLOCK_TAG}))|<(?:{HIDDEN}|{_TAG})"
    blocks_only = regexp_replace(
        _close_foreign_elements(html), kept_or_removed, f"$1{_BOUNDARY_MARKER}"
    )
    text = regexp_replace(blocks_only, f"(?is)<(?:{TEXT_ONLY}|{_TAG})", " $1$2 ")
    return coalesce(
        normalize_whitespace(replace(decode_entities(text), lit(_BOUNDARY_MARKER))),
        lit(""),
    )


def _attribute_prefix_pattern(name: str) -> str:
    """A tag's attributes, up to where the value of the first one called ``name`` begins."""
    wanted = rf"[\s/]*+{name}(?![^\s/>=])"
    return rf"(?:(?!{wanted}){_ATTRIBUTE})*+{wanted}\s*+=\s*+"


def find_charset_meta(html: Column) -> Column:
    """The first ``meta`` tag with a non-empty ``charset`` or an ``http-equiv`` of exactly ``Content-Type``.

    Empty if there is none. The scan stops at that tag, which is usually near the top of the page.
    """
    has_charset = _attribute_prefix_pattern("charset") + r"""(?:"[^"]|'[^']|[^\s>"'])"""
    is_header = (
        _attribute_prefix_pattern("http-equiv")
        + r"""(?-i:"Content-Type"|'Content-Type'|Content-Type[\s>])"""
    )
    deciding = (
        rf"meta{_NAME_END}(?={has_charset}|{is_header})(?:{_ATTRIBUTE})*+[\s/]*+>"
    )
    skipped = f"[^<]++|<(?!{deciding})(?:{HIDDEN}|{TEXT_ONLY}|{_TAG})?+"
    return regexp_extract(html, rf"(?is)\A(?:{skipped})*+(<{deciding})", 3)


def extract_meta_attribute(meta: Column, name: str) -> Column:
    """The value of an attribute of a ``meta`` tag as written; null if it is missing or empty."""
    value = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return nullif(
        regexp_extract(
            meta, rf"(?is)\A<meta{_attribute_prefix_pattern(name)}{value}", 1
        ),
        lit(""),
    )


def extract_content_type_charset(content_type: Column) -> Column:
    """The last well-formed ``charset=`` parameter of a content type, or null."""
    names = regexp_extract_all(content_type, lit(r"charset=([A-Za-z0-9-]+)(?=;|\z)"), 1)
    return try_element_at(names, lit(-1))
