"""Reference implementations of decoding, text extraction and tokenization, using the standard library's HTML parser."""

import re
import unicodedata
from html.parser import HTMLParser
from itertools import groupby

STOP_CHARACTERS = " 。\r\n!！?？"
KNOWN_CHARSETS = (
    "UTF-8",
    "GBK",
    "GB2312",
    "GB18030",
    "BIG5",
    "ISO-8859-1",
    "WINDOWS-1252",
)
_BLOCK_TAGS = "html head body title p div h1 h2 h3 ul ol li table tr td".split()


def trim(text: str) -> str:
    return text.strip("".join(map(chr, range(33))))


def collapse_whitespace(text: str) -> str:
    return re.sub("[ \t\n\f\r]+", " ", text)


class PageParser(HTMLParser):
    """Minimal HTML parser that supports only the elements used in the test tables."""

    def __init__(self, html: str | None) -> None:
        super().__init__()
        self.metas = []
        self._flow = []
        self._open = [("root", [])]
        self._elements = list(self._open)
        self._in_text = False
        self.feed(html or "")
        self.close()

    def _close(self, *tags: str, inside: tuple[str, ...] = ()) -> None:
        for depth in reversed(range(len(self._open))):
            if self._open[depth][0] in tags:
                del self._open[depth:]
            if depth == len(self._open) or self._open[depth][0] in inside:
                return

    def _mark(self, tag: str) -> None:
        self._in_text = False
        self._flow.append(" " if tag in _BLOCK_TAGS or tag == "br" else "")

    def handle_starttag(self, tag, attrs):
        self._mark(tag)
        if tag == "meta":
            self.metas.append(dict(reversed(attrs)))
        if tag in ("li", "td", "tr"):
            self._close(tag, inside=("ul", "ol", "table"))
        if tag in _BLOCK_TAGS:
            self._close("p", inside=("td",))
        if tag not in ("br", "img", "meta"):
            self._open.append((tag, []))
            self._elements.append(self._open[-1])

    def handle_endtag(self, tag):
        self._mark(tag)
        if tag not in ("body", "html"):
            self._close(tag)

    def handle_comment(self, data):
        self._mark("")

    def handle_data(self, data):
        tag, texts = self._open[-1]
        if tag not in ("script", "style"):
            data = data.replace("\x00", "")
            self._flow.append(data)
            texts.append(texts.pop() + data if self._in_text else data)
            self._in_text = True

    def text(self) -> str:
        return trim(collapse_whitespace("".join(self._flow)))

    def text_nodes(self) -> list[str]:
        return [
            collapse_whitespace(text)
            for _, texts in self._elements
            for text in texts
            if trim(text)
        ]


def declared_charset(raw_bytes: bytes | None) -> tuple[str | None, str]:
    for meta in PageParser((raw_bytes or b"").decode("utf-8", "replace")).metas:
        if meta.get("charset"):
            return meta["charset"], "attribute"
        if meta.get("http-equiv") == "Content-Type":
            charsets = re.findall(
                r"charset=([A-Za-z0-9-]+)(?:;|\Z)", meta.get("content") or ""
            )
            return charsets[-1] if charsets else None, "header"
    return None, "none"


def decode(raw_bytes: bytes | None) -> tuple[str, str | None]:
    charset = (declared_charset(raw_bytes)[0] or "").upper()
    charset = charset if charset in KNOWN_CHARSETS else "UTF-8"
    return charset, (
        None
        if raw_bytes is None
        else raw_bytes.decode(charset, "replace").removeprefix("\ufeff")
    )


def split(text: str, width: int, stop_characters: str = "") -> list[str]:
    chunks = [""]
    for character in text:
        chunk = chunks[-1]
        is_boundary = (
            not stop_characters
            or character in stop_characters
            or chunk[-1:] in stop_characters
        )
        if len(chunk) >= width and is_boundary:
            chunks.append("")
        chunks[-1] += character
    return [trim(chunk) for chunk in chunks if trim(chunk)]


def paragraphs(html: str | None, split_type: str = "100+") -> list[str]:
    if split_type == "html":
        return PageParser(html).text_nodes()
    return split(
        PageParser(html).text(),
        int(split_type.rstrip("+")),
        STOP_CHARACTERS if "+" in split_type else "",
    )


def classify_character(character: str) -> str:
    if "一" <= character <= "鿿":
        return "han"
    return "letters" if unicodedata.category(character)[0] in "LN" else "gap"


def normalize_text(text: str | None) -> str:
    return "".join(
        chr(ord(c) - 0xFEE0) if "！" <= c <= "～" else c for c in text or ""
    ).lower()


def split_character_runs(text: str | None) -> list[tuple[str, str]]:
    return [
        (char_class, "".join(run))
        for char_class, run in groupby(normalize_text(text), classify_character)
        if char_class != "gap"
    ]


class Dictionary:
    def __init__(self, lexicon: list[str], stop_words: list[str]) -> None:
        self.entries = {trim(entry).lower() for entry in lexicon} - {""}
        self.stop_words = {trim(entry).lower() for entry in stop_words} - {""}
        self._longest = max(map(len, self.entries), default=1)

    def _found_at(self, run: str, start: int) -> list[str]:
        ends = range(min(len(run), start + self._longest), start, -1)
        return [run[start:end] for end in ends if run[start:end] in self.entries]

    def smart(self, run: str) -> list[str]:
        words, start = [], 0
        while start < len(run):
            words.append([*self._found_at(run, start), run[start]][0])
            start += len(words[-1])
        return words

    def fine(self, run: str) -> list[str]:
        matches = [self._found_at(run, start) for start in range(len(run))]
        covered_positions = {
            start + offset
            for start, words in enumerate(matches)
            for word in words
            for offset in range(len(word))
        }
        return [
            word
            for start, words in enumerate(matches)
            for word in (words if start in covered_positions else [run[start]])
        ]

    def all_words(self, text: str | None, granularity: str = "smart") -> list[str]:
        segment = getattr(self, granularity)
        return [
            word
            for char_class, run in split_character_runs(text)
            for word in (segment(run) if char_class == "han" else [run])
        ]

    def words(self, text: str | None, granularity: str = "smart") -> list[str]:
        return [
            word
            for word in self.all_words(text, granularity)
            if word not in self.stop_words
        ]


def ingest(
    files: dict[str, bytes | None],
    dictionary: Dictionary,
    split_type: str = "100+",
    granularity: str = "smart",
) -> list[tuple[str, str, list[str]]]:
    return [
        (f"{path}/{ordinal}", paragraph, words)
        for path, raw_bytes in files.items()
        for ordinal, paragraph in enumerate(
            paragraphs(decode(raw_bytes)[1], split_type), start=1
        )
        if (words := dictionary.words(paragraph, granularity))
    ]
