"""A small dataset of edge-case rows.

All data is synthetic, including the deliberately corrupted and mislabelled files.
"""

import random
from datetime import UTC, datetime, timedelta
from itertools import cycle

from tests.support.plain_models import hash_bucket

_random = random.Random(7)


def day(offset: float) -> datetime:
    """Return the timestamp `offset` days after the training data cutoff, 2024-03-01 UTC."""
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(days=offset)


def make_html_page(
    body: str, charset: str = "utf-8", declared: str | None = None
) -> bytes:
    head = f'<head><meta charset="{declared or charset}"><title>中文</title></head>'
    return f"<!DOCTYPE html><html>{head}<body>{body}</body></html>".encode(
        charset, "xmlcharrefreplace"
    )


def _find_hash_collision() -> tuple[str, str]:
    word_by_bucket = {}
    words = (f"w{i}" for i in range(10_000))
    return next(
        (first_word, word)
        for word in words
        if (first_word := word_by_bucket.setdefault(hash_bucket(word), word)) != word
    )


# Two words that hash to the same bucket with the default bucket count.
TWIN, OTHER_TWIN = _find_hash_collision()
_NATURE = ["山水", "天地", "river", "stone", "rain", TWIN]
_SCHOOL = ["大学", "学生", "中文", "book", "chalk", OTHER_TWIN]
_EDGE_CASE_WORDS = [
    "Book",
    " book",
    "é",
    "e\u0301",
    "￮",
    "\U00020000",
    "the",
    "x" * 300,
    " ",
    "a,b",
    "a\nb",
]


def _random_prose(topic_words: list[str], sentence_count: int) -> str:
    return "".join(
        " ".join(_random.choices(topic_words, k=6)) + _random.choice("。！? ")
        for _ in range(sentence_count)
    )


_FILES = {
    "a/nature.html": make_html_page(f"<p>{_random_prose(_NATURE, 14)}</p>"),
    "a/school.html": make_html_page(f"<p>{_random_prose(_SCHOOL, 14)}</p>"),
    "a/both.html": make_html_page(f"<p>{_random_prose(_SCHOOL + _NATURE, 14)}</p>"),
    **{
        f"a/in {charset}.htm": make_html_page("<p>中文 café 山水</p>", charset)
        for charset in ("GBK", "gb2312", "gb18030", "Big5")
    },
    "a/latin/1.htm": make_html_page("<p>Café crème</p>", "ISO-8859-1"),
    "a/latin/2.htm": make_html_page("<p>“river” costs 5 €</p>", "windows-1252"),
    "a/.hidden/_draft.html": b"\xef\xbb\xbf" + make_html_page("<p>river</p>"),
    "a/x=1/[50%25] 中文.gz": make_html_page(
        "<ul><li>one<li>two <b>bold<li>three</ul><P>a<B>b</B>c<p>d<br>e"
    ),
    "b/wrong.html": make_html_page("<p>大学生 river</p>", "gbk", declared="utf-8"),
    "b/unknown.html": make_html_page("<p>天地</p>", declared="klingon"),
    "b/header.html": '<META HTTP-EQUIV="Content-Type" CONTENT="text/html; charset=big5;charset=gbk">大学'.encode(
        "gbk"
    ),
    "b/bad header.html": b'<meta http-equiv="Content-Type" content="charset=x_y"><meta charset="gbk">stone',
    "b/decoys.html": (
        b'<!-- <meta charset="gbk"> --><script>"<meta charset=big5></p>"</script><meta charset="">'
        b'<meta http-equiv="content-type" content="charset=gbk"><a title="a>b">ri<!-- x -->v</a>er'
    ),
    "b/entities.html": b"&amp;lt; &#20013;&#x6587; &nbsp;a&copy b &unknown; 1 < 2 &#128512; &#150;",
    "b/table.html": make_html_page(
        "<table><tr><td>rain<td>book</table><div>x<span>y</span>z<img alt='no'> \u3000</div>"
    ),
    "b/gap.html": make_html_page(
        f"<p>{'river ' * 17}{'-' * 120} {'the ' * 30}{'-' * 120} stone</p>"
    ),
    "b/cut off.html": "<p>山水天地".encode()[:-1],
    "b/plain.txt": b"no tags,\r\n\tjust   rain",
    "c/binary.png": bytes([0x89, 0x50, 0x00, 0x1A, 0xFF, 0xFE, 0x00, 0x01, 0x41]),
    "c/wordless.html": b"<p>... !</p>",
    "c/textless.html": b"<html><style>p>b{}</style> </html>",
    "c/empty": b"",
    "d/unread.html": None,
}

_CHANGES = [
    (5, "a/nature.html", "put", day(3), day(3), make_html_page("<p>rain</p>")),
    (9, "a/school.html", "delete", day(3), day(3), None),
    (
        1,
        "e/new.html",
        "put",
        day(1),
        day(4),
        make_html_page(f"<p>{_random_prose(_SCHOOL, 12)}</p>"),
    ),
    (2, "e/never there.html", "delete", day(4), day(4), None),
    (12, "b/table.html", "delete", day(5), day(5), None),
    (20, "e/tie.html", "put", day(6), day(6), make_html_page("<p>stone wins</p>")),
    (8, "b/plain.txt", "put", day(7), day(7), None),
    (3, "b/table.html", "put", day(8), day(8), make_html_page("<p>大学生</p>", "gbk")),
    (4, "e/new.html", "put", day(9), day(9), make_html_page("<p>shorter now</p>")),
    (13, "b/gap.html", "put", day(9), day(9), b""),
    (
        30,
        "a/nature.html",
        "put",
        day(2),
        day(12),
        make_html_page("<p>late and older</p>"),
    ),
    (
        31,
        "a/school.html",
        "put",
        day(2),
        day(12),
        make_html_page("<p>must stay deleted</p>"),
    ),
    (19, "e/tie.html", "delete", day(6), day(13), None),
    (
        32,
        "b/plain.txt",
        "put",
        day(6),
        day(13),
        make_html_page("<p>older than the failed read</p>"),
    ),
]

_BODIES = [
    None,
    "",
    " \t\r\n\x01",
    "。！？...",
    "大学生中文的山水画，ＲＩＶＥＲ_Stone e\u0301 x²½ don't THE",
    "甲乙丙大学甲乙丙，甲乙的丁戊",
    "甲乙丙 天地丁戊\u200b己 \U00020000\U0001f600\u00a0a\u3000",
    "x" * 99 + "。" + "y" * 130 + "。z" + " " * 250 + "\U00020000" * 150 + "\ttab. end",
    _random_prose(_NATURE + _SCHOOL, 30),
]

_WORD_LISTS = [
    *(
        ["often", *_random.choices(topic_words, k=_random.randint(1, 12))]
        for topic_words in [_NATURE, _SCHOOL] * 20
    ),
    *(
        ["often", *_random.choices(_NATURE + _SCHOOL + _EDGE_CASE_WORDS, k=25)]
        for _ in range(8)
    ),
    *[["river", None, "", "river", "river", "often"]] * 3,
    ["often"],
    ["often", "unheard"],
    None,
    [],
    [None, ""],
]
_LABELS = [
    f"{'abc'[i % 3]}/{['中 文', '1/2', '[x]=%'][i % 7 % 3]}/{i * 3 + 1}"
    for i in range(len(_WORD_LISTS))
]
_TIMES = [
    None,
    day(0),
    day(-1e-6),
    day(-4),
    day(-4 - 1e-6),
    day(-20.7),
    day(2.9),
    day(-9),
    day(-30),
]

_TOPIC_DISTRIBUTIONS = [
    None,
    [0.0] * 10,
    [0.1] * 10,
    [0.1, 0.3, 0.3, 0.05, 0.25, 0, 0, 0, 0, 0],
    [0, 0.6, 0.4, 0, 0, 0, 0, 0, 0, 0],
    [0, 0.4, 0.6, 0, 0, 0, 0, 0, 0, 0],
    [0, 0.5, 0.2, 0.15, 0.15, 0, 0, 0, 0, 0],
    [0, 0, 0, 0, 0, 0, 0, 1, 0, 0],
]

_TERM_LISTS = [
    ["river"],
    ["river"],
    ["river", "river"],
    ["stone", None, "", "rain", "stone"],
    ["often"],
    ["river", "often"],
    ["book", "missing", "Missing"],
    [TWIN],
    [TWIN, OTHER_TWIN],
    ["\U00020000", "￮", " book"],
    ["unheard"],
    ["missing"],
    [None, ""],
    [],
    None,
    [
        "RIVER",
        "rver",
        "rivr",
        "riverr",
        "rvier",
        "ook",
        "xbook",
        "大生",
        "学",
        "ＢＯＯＫ",
    ],
]
_REQUESTS = [
    (request_id, _TIMES[request_id % len(_TIMES)], terms)
    for request_id, terms in enumerate(_TERM_LISTS)
]


def _weights(word: str) -> list[float]:
    return [
        (40.0 if (topic < 5) == (word in _NATURE) else 1.1) * _random.randint(1, 3)
        for topic in range(10)
    ]


ROWS = {
    "html_files": [
        (path, path[0], day(-len(path)) if raw_bytes else None, raw_bytes)
        for path, raw_bytes in _FILES.items()
    ],
    "file_changes": _CHANGES + _CHANGES[:3],
    "pages": [
        (page_id, raw_bytes and raw_bytes.decode("utf-8", "replace"))
        for page_id, raw_bytes in enumerate(_FILES.values())
    ],
    "documents": list(
        enumerate(
            [
                *_BODIES,
                *["The de\tUND the,the_x " * 20] * 2,
                "\x01 the " + "- " * 120 + "und",
            ]
        )
    ),
    "plain_texts": [
        (f"{'ab'[i % 2]}/{i}.txt", "ab"[i % 2], body)
        for i, body in enumerate(_BODIES + _BODIES[-3:])
    ],
    "paragraph_words": [
        (label, label[0], *rest)
        for label, *rest in zip(_LABELS, cycle(_TIMES), _WORD_LISTS)
    ],
    "topic_mixes": [
        *zip(
            [*_LABELS[5:], "z/only here/1", "z/only here/2"],
            cycle(_TOPIC_DISTRIBUTIONS),
        ),
        (_LABELS[0], [0, 0, 0, 0, 0, 0, 0, 0, 0, 0.9]),
        (_LABELS[1], [1.0] * 9 + [0]),
    ],
    "word_rows": [
        *[("a/f/1", 4, "river", 1.0)] * 2,
        ("a/f/1", 9, "river", 0.5),
        ("a/f/1", 4, "book", 0.0),
        ("a/f/1", 4, "River", 1.0),
        ("a/f/2", 2, "book", 2.0),
        ("a/f/2", 2, None, 1.0),
        ("a/f/3", 0, "book", 1.0),
        ("a/f/3", None, "book", 1.0),
        ("a/f/3", -2, "book", 1.0),
        ("a/f/3", 3, "book", None),
        ("a/f/4", 1, "stone", 0.0),
    ],
    "saved_vocabulary": list(
        zip(
            ["stone", "retired", "river", "中文", "book", "山水"],
            [7, 2**40, 0, 3, 12, 5],
        )
    ),
    "topic_model": [
        (hash_bucket(word), _weights(word))
        for word in [*_NATURE, *_SCHOOL[:-1], "often", "retired", "\u00e9"]
    ],
    "lexicon": [
        (entry,)
        for entry in [
            "山水",
            " 山水\t",
            "山水画",
            "天地",
            "大学",
            "学生",
            "大学生",
            "中文",
            "中",
            "",
            "t恤",
        ]
    ],
    "stop_words": [(entry,) for entry in ["THE", " the ", "的", "学生", "don't", " "]],
    "keyword_lines": [
        ("ＲＩＶＥＲ  山水天地", 1),
        ("", 2),
        ("river the missing", 5),
        (TWIN, 4),
        ("river the missing", 3),
    ],
    "search_requests": _REQUESTS + _REQUESTS[:4],
}
