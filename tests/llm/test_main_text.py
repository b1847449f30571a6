"""Tests for article extraction on synthetic HTML pages with a variety of layouts."""

import math
import random

import pytest

from starforge.llm.main_text import (
    ElementCounts,
    extract_main_text,
    extract_article_text,
)
from tests.llm.corpus import collect_sorted_by_id, prose, table, add_conflicting_columns

MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)

PAGE_TEMPLATES = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>{title}
        </header>{first}<aside>{other}</aside>{rest}<footer>{other}</footer></article>
        <section id="comments"><article><p>{talk}</p></article></section></main>""",
    "classes": """<div class="cookie-notice">{other}</div><div class="page has-sidebar">
        <div class="post">{title}{first}<div class="ad">{other}</div>{rest}</div>
        <div class="sideBar sidebar"><p>{talk}</div></div><div id="footer">{other}</div>""",
    "unlabelled": """<div class="a">{menu}</div><div class="b"><div class="c">{title}{first}
        <div><a href="/1">Share</a> <a href="/2">Print</a></div>{rest}</div>
        <div class="d"><h3>More</h3>{menu}</div></div>
        <div class="e">Imprint <a href="/">Home</a>""",
    "sections": """<div>{menu}</div><div>{title}<div class="t">{first}</div><div class="x">Buy
        <a href="/">now</a></div><div class="t">{rest}</div></div><div>{menu}</div>""",
    "thread": """<div><div>{title}<div class="t">{first}{rest}</div></div><div>"""
    + """<div><a href="/u">Reader</a><p>{other} {other}</p></div>""" * 30,
    "table": """<table><tr><td>{menu}<td>{title}{first}{rest}
        <tr><td><a href="/">Home</a></table>""",
    "form": """<form>{menu}<div>{title}{first}<form>{other}<input></form>{rest}</div></form>""",
    "teasers": """<article><a href="/">{other}</a></article><div>{title}{first}{rest}</div>
        <article><h2><a href="/">Next</a></h2><p>Short.</p></article>""",
    "lead apart": """{menu}<div><header class="post-header">{title}</header>{first}
        <div class="b">{rest}</div></div>{menu}""",
    "title apart": """{menu}<div class="a"><div class="entry-header">{title}</div>
        <div class="b">{first}{rest}</div></div>{menu}""",
}


@pytest.mark.parametrize("layout", PAGE_TEMPLATES)
def test_extracts_full_article_without_boilerplate(layout):
    for seed in range(30):
        rng = random.Random(seed)
        word_counts = [
            6,
            60,
            *(rng.choice([1, 15, 80]) for _ in range(rng.randint(0, 6))),
            50,
        ]
        title, first, *rest = blocks = [
            " ".join(prose(rng, n_words).split()) for n_words in word_counts
        ]
        html = PAGE_TEMPLATES[layout].format(
            menu=MENU_HTML,
            title=f"<h1>{title}</h1>",
            first=f"<p><b>{first}<br>",
            rest="".join(f"<p>{block}</p>" for block in rest),
            other=prose(rng, 15),
            talk=prose(rng, 300),
        )
        assert extract_article_text(html) == "\n".join(blocks), seed


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>a &amp;lt; &#x1D49C;&eacute;\n\t b</p><p> </p><p>c<i>d</i><br>e",
            "a &lt; 𝒜é b\ncd e",
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>x --><P>a',
            "a",
        ),
        (
            '<p title="a>b">1 < 2 <a href="/">in</a> words</p></div></span>',
            "1 < 2 in words",
        ),
        (
            "<article><h2>a</h3><ul><li>b<li>c</ul><table><tr><td>d<td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        (
            '<p>a<span hidden>x</span><svg><path/></svg><p style="display: none">x<p>b',
            "a\nb",
        ),
        ("plain text", "plain text"),
        (
            "<h2>T</h2><div><p>first part<p>second part<p>end",
            "T\nfirst part\nsecond part\nend",
        ),
        (f"a&#{'9' * 5000};b", "a\N{REPLACEMENT CHARACTER}b"),
        ("<td>a\r\n\r\nb<br>c<br>\n<br>d", "a b c\nd"),
        (
            f"<div><h1>Title</h1><p>A short text</div><div>Unlabelled small print</div>{MENU_HTML}",
            "Title\nA short text",
        ),
        (
            '<div class="post has-comments"><p>a</div><div class="comments"><p>longer talk',
            "a",
        ),
        ("<p>cut off <a hre", "cut off"),
        (f"<nav>{MENU_HTML}</nav><footer>only furniture</footer>", ""),
        (MENU_HTML, ""),
        (
            f'<div id="a">{"<p>aa" * 9}</div><div id="b">{"<p>bb" * 9}',
            "\n".join(["aa"] * 9),
        ),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_parses_html_like_a_browser(html, expected):
    assert extract_article_text(html) == expected


@pytest.mark.parametrize("wrapper", ["<main>{}</main>", '<div role="main">{}</div>'])
@pytest.mark.parametrize(
    "containers",
    [
        '<section id="a">{}</section>{other}<section id="b">{}</section><section>{}</section>',
        "<div>{}</div>{other}<div>{}</div><div>{}</div>",
        '<div class="lead">{}</div><div><section>{}</section>{other}<div id="end">{}</div></div>',
    ],
    ids=["sections", "bare", "mixed"],
)
def test_keeps_all_text_dense_containers_in_main_content(wrapper, containers):
    sentence = (
        "Paragraph {} of part {} goes on for as many words as any other of them does."
    )
    parts = [
        [sentence.format(n, name) for n in range(5)] for name in ("one", "three", "six")
    ]
    aside = f"<p>{sentence.format(0, 'ten')}</p>" * 3
    content = containers.format(
        *("".join(f"<p>{block}</p>" for block in part) for part in parts),
        other=f'<div class="promo">{aside}</div><div>{MENU_HTML}</div>',
    )
    html = (
        MENU_HTML + wrapper.format(f"<h1>Title</h1>{content}") + f"<div>{aside}</div>"
    )
    assert extract_article_text(html).split("\n") == [
        "Title",
        *parts[0],
        *parts[1],
        *parts[2],
    ]


@pytest.mark.parametrize("tag", ["main", "div"])
def test_merges_sibling_sections_with_different_ids(tag):
    sections = "".join(
        f"<section id={n}>{f'<p>words of {n}</p>' * 5}</section>" for n in "ab"
    )
    text = extract_article_text(f"<{tag}><h1>Title</h1>{sections}</{tag}>")
    assert text.split("\n") == ["Title", *["words of a"] * 5, *["words of b"] * 5]


def test_density_matches_formula_and_decreases_with_links():
    log_base = math.log(100 / 80 * 20 + 0.1 * 100 + math.e)
    assert ElementCounts(100, 20, 4, 2).density(0.1) == pytest.approx(
        25 * math.log(5 * 2, log_base)
    )
    assert ElementCounts(100, 0, 4, 0).density(0.1) > ElementCounts(
        100, 20, 4, 2
    ).density(0.1)
    assert (
        ElementCounts(100, 100, 4, 4).density(0.1) == ElementCounts().density(0.1) == 0
    )


def test_malformed_html_does_not_raise():
    rng = random.Random(1)
    fragments = [*'<>=" p', "</", "a href", "div", "li", "<!--", "-->", "&#", "script"]
    for _ in range(2000):
        assert isinstance(
            extract_article_text("".join(rng.choices(fragments, k=40))), str
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>x"),
        (2, "<p>x"),
        (3, "<p>many words" * 50_000),
    ]
    pages_df = add_conflicting_columns(
        table(spark, rows, "page_id bigint, html string"), "text"
    )
    texts = [row.text for row in collect_sorted_by_id(extract_main_text(pages_df))]
    assert texts == ["", "", "x", "x", "\n".join(["many words"] * 50_000)]
    invalid_utf8_df = pages_df.selectExpr("string(X'61FF') AS html")
    assert (
        extract_main_text(invalid_utf8_df).first().text == "a\N{REPLACEMENT CHARACTER}"
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0
