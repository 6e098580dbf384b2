"""Extract HTML text nodes grouped by element. Implemented in Python because tracking parent elements needs a stack."""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

from paraloom.functions import markup
from paraloom.functions.batches import apply_in_slices
from paraloom.functions.entities import decode_entities_str
from paraloom.functions.markup import BLOCK_TAGS, HIDDEN, TAG_NAME, TAG_REST, TEXT_ONLY
from paraloom.functions.text import BLANKS

_TOKEN = re.compile(
    f"(?ais)<(?:{TEXT_ONLY}|{HIDDEN}|(/?)({TAG_NAME}){TAG_REST})|(.(?:[^<]++|<(?![a-z!?]|/.))*+)"
)
_SPACES = re.compile(r"[ \t\n\f\r]+")

# The element categories from the HTML standard that determine where an unclosed element ends.
_VOID = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_FORMATTING = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = BLOCK_TAGS - {"br", "option", "optgroup"}
_SCOPES = frozenset("table td th caption button object template".split())
_ITEM_SCOPES = _BLOCKS - {"address", "div", "p"}
_ROW_GROUPS = frozenset("table tbody thead tfoot".split())
_TABLE_STRUCTURE_TAGS = _ROW_GROUPS | {"tr"}
_TABLE_PARENTS = {
    "td": _TABLE_STRUCTURE_TAGS,
    "th": _TABLE_STRUCTURE_TAGS,
    "tr": _ROW_GROUPS,
} | dict.fromkeys(("tbody", "thead", "tfoot", "caption", "colgroup"), ("table",))
_ITEM_SIBLINGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "option": ("option",),
}


@dataclass
class _Element:
    name: str
    texts: list[str] = field(default_factory=list)
    # Text nodes reparented to a child by a misnested end tag, such as "2" in <b>1<p>2</b>3.
    moved_down: list[str] = field(default_factory=list)


class _ElementTreeBuilder:
    """Collect a page's elements in start-tag order, each with its direct text nodes."""

    def __init__(self) -> None:
        self.elements: list[_Element] = []
        self.stack: list[_Element] = []
        self.open_names: Counter[str] = Counter()
        # Formatting elements implicitly closed by the end of a block, to be reopened at the next text node.
        self.interrupted: list[str] = []

    def text(self, text: str) -> None:
        if not self.stack and not text.strip(" \t\n\f\r"):
            return
        self._resume_formatting()
        next(
            parent
            for parent in reversed(self.stack)
            if parent.name not in _TABLE_STRUCTURE_TAGS
        ).texts.append(text)

    def start(self, name: str) -> None:
        if name in ("html", "head", "base", "link", "meta") or (
            name == "noscript" and not self.stack
        ):
            return
        if not self.stack:
            self._push("body")
        if name in _TABLE_PARENTS:
            parent_depth = self._find(_TABLE_PARENTS[name], ())
            if parent_depth is None:
                return
            self._close(parent_depth + 1)
        elif name == "a":
            self.end("a")
        elif name in _ITEM_SIBLINGS:
            self._close(self._find(_ITEM_SIBLINGS[name], _ITEM_SCOPES))
        if name not in _BLOCKS:
            self._resume_formatting()
        elif name != "body":
            self._close(self._find(("p",), _SCOPES))
            if name in _HEADINGS and self.stack[-1].name in _HEADINGS:
                self._close(len(self.stack) - 1)
        if name not in _VOID and name != "body":
            self._push(name)

    def end(self, name: str) -> None:
        if name in self.interrupted:
            self.interrupted.remove(name)
        elif name in _FORMATTING:
            self._end_formatting(self._find((name,), _SCOPES))
        elif name == "table" or name in _TABLE_PARENTS:
            self._close(self._find((name,), ("table",)))
        elif name == "li":
            self._close(self._find((name,), _SCOPES | {"ul", "ol"}))
        elif name != "body":
            names = _HEADINGS if name in _HEADINGS else (name,)
            self._close(self._find(names, _SCOPES if name in _BLOCKS else _BLOCKS))

    def _find(self, names: Collection[str], scope_tags: Collection[str]) -> int | None:
        """Return the depth of the innermost open element in ``names``, unless one of ``scope_tags`` is open inside it."""
        if any(self.open_names[name] for name in names):
            for depth in reversed(range(len(self.stack))):
                if self.stack[depth].name in names:
                    return depth
                if self.stack[depth].name in scope_tags:
                    break
        return None

    def _push(self, name: str) -> None:
        self.stack.append(_Element(name))
        self.elements.append(self.stack[-1])
        self.open_names[name] += 1

    def _close(self, depth: int | None) -> None:
        if depth is None:
            return
        closed_tags = [element.name for element in self.stack[depth:]]
        del self.stack[depth:]
        self.open_names.subtract(closed_tags)
        if _SCOPES.isdisjoint(closed_tags):
            tags_to_reopen = [name for name in closed_tags[1:] if name in _FORMATTING]
            self.interrupted = list(dict.fromkeys(tags_to_reopen + self.interrupted))

    def _resume_formatting(self) -> None:
        if not self.stack:
            self._push("body")
        if self.stack[-1].name not in _TABLE_STRUCTURE_TAGS:
            while self.interrupted:
                self._push(self.interrupted.pop(0))

    def _end_formatting(self, depth: int | None) -> None:
        blocks = (
            []
            if depth is None
            else [element for element in self.stack[depth:] if element.name in _BLOCKS]
        )
        if not blocks:
            self._close(depth)
            return
        self.open_names[self.stack.pop(depth).name] -= 1
        for block in blocks:
            block.texts, block.moved_down = [], block.texts + block.moved_down


def _close_foreign_elements(html: str) -> str:
    def replace_self_closing(fragment: str) -> str:
        is_foreign = re.match(f"(?ai){markup.FOREIGN_START}", fragment)
        return (
            re.sub(f"(?ai){markup.SELF_CLOSED}", markup.EMPTY_ELEMENT, fragment)
            if is_foreign
            else fragment
        )

    return "".join(
        map(replace_self_closing, re.split(f"(?ai){markup.FOREIGN_BOUNDARY}", html))
    )


def extract_page_text_nodes(html: str) -> list[str]:
    """Return a page's non-blank text nodes with whitespace collapsed: ``<p>a<b>b</b>c</p>`` gives a, c, b."""
    builder = _ElementTreeBuilder()
    for title, text_area, slash, name, text in _TOKEN.findall(
        _close_foreign_elements(html).replace("\0", "")
    ):
        if text:
            builder.text(text)
        elif name:
            (builder.end if slash else builder.start)(name.lower())
        elif title or text_area:
            builder.elements.append(
                _Element("title" if title else "textarea", [title or text_area])
            )
    texts = (
        decode_entities_str(text)
        for element in builder.elements
        for text in element.texts + element.moved_down
    )
    return [_SPACES.sub(" ", text) for text in texts if text.strip(BLANKS)]


def _extract_text_nodes_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_page_text_nodes(page or "") for page in pages.to_pylist()],
        pa.list_(pa.string()),
    )


@arrow_udf(ArrayType(StringType()))
def text_nodes(pages: pa.Array) -> pa.Array:
    """Apply ``extract_page_text_nodes`` to a column of decoded pages."""
    return apply_in_slices(_extract_text_nodes_batch, pages)
