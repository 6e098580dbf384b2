"""Tests for HTML text and text node extraction. The pages are synthetic, and most are deliberately malformed."""

import pytest
from pyspark.sql.functions import col

from paraloom.functions.markup import extract_visible_text
from paraloom.functions.text_nodes import extract_page_text_nodes
from paraloom.operators.pages import decode_pages
from paraloom.runtime import create_small_dataframe
from tests.support.compare import collect_rows


def extract_visible_texts(spark, pages) -> list[str]:
    df = create_small_dataframe(spark, [(page,) for page in pages], "html string")
    return [
        text for (text,) in collect_rows(df.select(extract_visible_text(col("html"))))
    ]


def test_extracts_visible_text(spark):
    expected = {
        "x<b>y</b>z": "xyz",
        "<title>a<b></title><P>c<BR/>d</p>e": "a<b> c d e",
        "a<!-- <p> -->b<!-->c": "abc",
        "a<script>if (1<2) '</p>'</script >b<style>p>b{}</style>c": "abc",
        "<a href='x>y' title=\"it's\">z</a>": "z",
        "&amp;lt; &lt;p&gt; &am<i></i>p;": "&lt; <p> &amp;",
        "&#0;&#xD800;&#99999999999;&#x20000;&#128;": "\ufffd\ufffd\ufffd\U00020000€",
        "&notit; &notin; &nosuch; & &#;": "¬it; ∉ &nosuch; & &#;",
        " \t1 <2 \r\n&nbsp;\u3000 ": "1 <2 \xa0\u3000",
        "cut<!-- off": "cut",
        "cut<script>off": "cut",
        'cut<a href="off': "cut",
        None: "",
    }
    assert dict(zip(expected, extract_visible_texts(spark, expected))) == expected


def test_large_malformed_markup_avoids_stack_overflow_and_backtracking(spark):
    repeats = 50_000
    pages = [
        "<a " + "x=y " * repeats + ">end",
        "end" + "<!--" * repeats,
        "<script>" + "<" * repeats + "</script>end",
    ]
    pages += [
        "end" + "<p " * repeats,
        "<div>" * repeats + "end",
        "</b>" * repeats + "end",
    ]
    pages += [
        "<svg>" + "<title/>" * repeats + "end",
        "end<script>" + "<!--<script>-" * repeats,
    ]
    assert extract_visible_texts(spark, pages) == ["end"] * len(pages)
    assert [extract_page_text_nodes(page) for page in pages] == [["end"]] * len(pages)


@pytest.mark.parametrize(
    ("page", "nodes"),
    [
        ("<p>a<b>b</b>c</p>", "a c b"),
        ("a<!-- x -->b&amp;c", "a b&c"),
        ("<p>a<div>b</div>c", "c a b"),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul>e", "e a c b d"),
        ("<div><p>a<b>b</p>c</b>d</div>", "d a b c"),
        ("<table><tr><td>a<td>b</tr>c</table>d", "c d a b"),
        ("<b>a<p>b</b>c</p>", "a c b"),
        ("<title>t</title><script>s</script>a</body>b", "t a b"),
    ],
)
def test_text_nodes_are_grouped_by_parent_element(page, nodes):
    assert extract_page_text_nodes(page) == nodes.split()


def test_default_charset_applies_only_when_none_is_declared(spark):
    html_with_charset = '<meta charset="utf-8">中文'
    files_df = create_small_dataframe(
        spark,
        [("中文".encode("gbk"),), (html_with_charset.encode(),), (b"\xd6",)],
        "raw_bytes binary",
    )
    decoded_df = decode_pages(files_df, "gbk").select("charset_used", "html", "damaged")
    assert collect_rows(decoded_df) == [
        ("GBK", "中文", False),
        ("UTF-8", html_with_charset, False),
        ("GBK", "\ufffd", True),
    ]
