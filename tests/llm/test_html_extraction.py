"""Test main-text extraction on articles embedded in synthetic HTML pages."""

import random
import re
from html import escape, unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_df, random_text, with_conflicting_columns
from tests.support.data import collect_sorted_tuples
from wagemill.llm.__main__ import main
from wagemill.llm.html_blocks import parse_blocks
from wagemill.llm.html_extraction import select_article_blocks, extract_main_text
from wagemill.relational import keyed

PAGES_SCHEMA = "page_id long, url string, html string"

FRAGMENTS = [*"<>/=\"' x&", "<p", "<div", "</p>", "<nav>", "<a ", "<!--", "<form>"]

TEMPLATES = {
    "semantic": """<!DOCTYPE html><html><head><title>{noise}</title><style>p>b{{}}</style>
        <script>var t = "</p>";</script></head><body><header><h1>Site</h1></header>
        <nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>no</p> --><div class="ad">{noise}</div>
        <main><article>{article}<aside>{noise}</aside><footer>Tags</footer></article>
        <section id="comments"><article><p>{noise}</p></article></section></main>
        <form><label>Mail</label><input></form><footer>&copy; Site""",
    "named": """<div class="page has-sidebar"><div id="cookieBanner">{noise}</div>
        <div class="post-17 entry-content">{article}<div class="share-buttons">Share</div>
        <p style="display: none">{noise}</p></div>
        <div class="sidebar"><div class="text"><p>{noise}</p></div></div></div>""",
    "table": """<TABLE><TR><TD><A HREF="/a">{noise}</A><BR><A HREF="/b">More</A>
        <TD title="a > b">{article}<TR><TD class=footer>{noise}</TABLE>""",
    "form": """<form id="whole-page"><div class="menu">{noise}</div>
        <div id="content">{article}</div></form>""",
}


def alone(html: str) -> list[str]:
    return [block.text for block in select_article_blocks(parse_blocks(html))[1]]


def render_article_html(blocks: list[str]) -> str:
    title, *paragraphs = map(escape, blocks)
    return f"<h1>{title}</h1>" + "".join(f"<p>\n{text} </p>" for text in paragraphs)


@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_short_article_from_long_boilerplate(template):
    blocks = ["Fish & <chips>", 'It is "short".']
    page = TEMPLATES[template].format(
        article=render_article_html(blocks), noise=random_text(random.Random(1), 90)
    )
    assert alone(page) == blocks


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p><b>bo</b>ld<br>on<p><b>two<br><p>three", ["bold on", "two", "three"]),
        ("<ul><li>a<li>b<ol><li>c</ol>d</ul>e", ["a", "b", "c", "d", "e"]),
        ("<p>1 < 2 &amp;amp; &#233;&#xE9;&nbsp;\tx</p>", ["1 < 2 &amp; éé x"]),
        (
            "<article><header><h1>T</h1></header><div class=body><p>a b c</div>",
            ["T", "a b c"],
        ),
        (
            "<p>see <a href=x>this</a><p><a href=x>only a link</a>",
            ["see this", "only a link"],
        ),
        ("<p>a</div></span><svg/>b<script>never closed", ["a", "b"]),
        ("<nav>menu</nav><article></article><footer>foot</footer>", []),
        ("<main><h1>T</h1><div class=text><p>a b c</div></main>", ["T", "a b c"]),
        (
            "<h1>Site</h1><article><h1>T</h1><p>a b c d e f</article>",
            ["T", "a b c d e f"],
        ),
        (
            "<div class=col-4><p>aside</div><div class=col-8><p>a b c d e</div>",
            ["a b c d e"],
        ),
        (
            "<div><p>aside</div><div><h1>T</h1><p>the story</div><div>end</div>",
            ["T", "the story"],
        ),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", ["\N{REPLACEMENT CHARACTER} A"]),
        ("no markup at all", ["no markup at all"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_malformed_and_unusual_html_like_a_browser(html, expected):
    assert alone(html) == expected


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_blocks_are_non_empty_and_whitespace_normalized(fragments):
    assert all(
        text and text == " ".join(text.split()) for text in alone("".join(fragments))
    )


def test_host_template_overrides_incorrect_single_page_extraction(spark):
    rng = random.Random(2)
    template = """<div class="k-100{n}">{article}<div class="zz">The same on every page.</div></div>
        <div class="qq"><p>{noise}</p></div>"""
    articles = [
        [random_text(rng, 4), random_text(rng, 3 if i < 2 else 200)] for i in range(14)
    ]
    pages = [
        template.format(
            n=i, article=render_article_html(blocks), noise=random_text(rng, 80)
        )
        for i, blocks in enumerate(articles)
    ]
    assert alone(pages[0]) != articles[0]
    rows = [
        (n, f"https://News.example:{n}/{n}?a=b", page) for n, page in enumerate(pages)
    ]
    actual = collect_sorted_tuples(
        extract_main_text(create_df(spark, rows, PAGES_SCHEMA))
    )
    assert [text for *_, text in actual] == ["\n\n".join(blocks) for blocks in articles]


@pytest.mark.parametrize("broadcast_rows", [keyed.BROADCAST_ROWS, 0])
def test_applies_every_template_when_host_has_many(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(3)
    boilerplate = "".join(
        f'<div class="z{suffix}">Always there.</div>' for suffix in "abc"
    )
    rows, expected = [], {}
    for template_id in range(40):
        # The short article is only extracted correctly with votes from the template's other pages.
        for page_id, num_words in enumerate([3, 200, 200, 200]):
            blocks = [random_text(rng, 4), random_text(rng, num_words)]
            html = f"""<div class="k{template_id}">{render_article_html(blocks)}{boilerplate}</div>
                <div class="q{template_id}"><p>{random_text(rng, 80)}</p></div>"""
            url = f"https://many.example/{template_id}/{page_id}"
            rows.append((page_id or None, url, html))
            expected[url] = "\n\n".join(blocks)
    actual = collect_sorted_tuples(
        extract_main_text(create_df(spark, rows, PAGES_SCHEMA)), "url", "text"
    )
    assert sum(text != expected[url] for url, text in actual) == 0
    assert sorted(url for url, _ in actual) == sorted(expected)


def test_handles_edge_case_rows(spark):
    long_article = ["Title", *(f"Paragraph {i}" for i in range(30_000))]
    rows = [
        (1, "http://a.example", None),
        (2, None, ""),
        (3, "junk", "<p>x"),
        (3, "junk", "<p>x"),
    ]
    rows.append((None, None, render_article_html(long_article)))
    actual = collect_sorted_tuples(
        extract_main_text(
            with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA))
        )
    )
    expected_texts = ["", "", "x", "x", "\n\n".join(long_article)]
    assert actual == [(*row[:2], text) for row, text in zip(rows, expected_texts)]
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA)).isEmpty()


def test_cli_writes_extracted_articles_for_sample_data(spark, sample_dir, tmp_path):
    main(["page_texts", str(sample_dir / "sf0.01"), str(tmp_path / "texts")])
    rows_by_page_id = {
        row["page_id"]: row for row in pq.read_table(tmp_path / "texts").to_pylist()
    }
    for page in pq.read_table(sample_dir / "sf0.01" / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        assert list(rows_by_page_id.pop(page["page_id"]).values())[1:] == [
            page["url"],
            text,
            len(text),
        ]
    assert not rows_by_page_id
