"""Tests for main text extraction from HTML. All pages and URLs are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from plumehouse.llm.html_extraction import extract_main_text
from plumehouse.llm.page_outline import build_outline
from tests.llm.corpora import to_multiset, generate_text
from tests.support import collect_sorted_rows

FIRST = generate_text(40, 1)
SECOND = generate_text(25, 2)
NOISE = generate_text(90, "noise")
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
TEXT = f"Title\n{FIRST}\n{SECOND}"
MENU = "<ul>" + '<li><a href="/a">Some other page</a>' * 5 + "</ul>"
HTML_FRAGMENTS = '<p> </p> <div> </div> <li> <td> <tr> <a> </a> <h1> <header> <article> </body> <br> <!-- < > " = & x'.split()

LAYOUTS = {
    "tags": f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article><aside>{NOISE}</aside><footer>x",
    "classes": f'<div id="cookieNotice">{NOISE}</div><div class="post">{BODY}</div><div class=comments>{NOISE}</div>',
    "no names": f"<div>{MENU}</div><div>{BODY}</div><div><div><p>{NOISE}</p></div></div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>All rights reserved.</table>",
    "clutter inside": (
        f'<article><h1>Title</h1><div class="ad-slot">{NOISE}</div><p>{FIRST}<span hidden>x</span></p>{MENU}'
        f"<form><label>Mail</label><input></form><p>{SECOND}</p>"
        f"<section id=comments><article>{NOISE}</article></section>"
    ),
    "own header": (
        f"<article><header><h1>Title</h1><p>By Kim</p></header><div class=entry-content><p>{FIRST}<p>{SECOND}</div>"
        "<footer>Filed under news</footer></article>"
    ),
    "named header": f"<div class=post><div class=post-header><h1 class=header>Title</h1></div><p>{FIRST}<p>{SECOND}",
    "sections": f"<main><h1>Title</h1><section><p>{FIRST}</p></section><section><p>{SECOND}</p></section></main>",
    "wrappers": f'<form><div class="content-sidebar-wrap has-ads"><article>{BODY}</article><div class=sidebar>{NOISE}',
    "page in a form": f"<form><div>{MENU}</div><div>{BODY}</div><button>Send</button></form>",
    "line breaks": f'<div class="story">Title<br>{FIRST}<BR/><br>{SECOND}</div><div>Imprint</div>',
    "scripts": (
        '<head><title>x</title><script>"</p><article>"</script></head><!-- <p>x -->'
        f'<article a=">">{BODY}<style>p{{}}'
    ),
}


def run_extraction(spark, rows):
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(2)
    return extract_main_text(
        pages_df.withColumns(
            {name: lit("mine") for name in ("text", "host", "path", "blocks")}
        )
    )


def test_extracts_article_from_each_layout_without_host_template(spark):
    texts = collect_sorted_rows(
        run_extraction(spark, [(1, name, page) for name, page in LAYOUTS.items()]),
        "url",
        "text",
    )

    assert dict(texts) == dict.fromkeys(LAYOUTS, TEXT)


@pytest.mark.parametrize("broadcast", [True, False])
def test_host_template_takes_precedence_for_short_or_missing_articles(
    spark, request, broadcast
):
    def make_page(page_id, article):
        return f'<div class="x1 item-{page_id}"><p>{article}</p></div><div class="y2"><p>{SECOND}</p></div>'

    if not broadcast:
        request.getfixturevalue("spread_out")
    articles = [FIRST] * 5 + ["Short.", ""]
    rows = [
        (page_id, f"https://A.example:80/{page_id}", make_page(page_id, text))
        for page_id, text in enumerate(articles)
    ]
    rows += [
        (7, "http://a.example/other-layout", LAYOUTS["tags"]),
        (8, "http://b.example/", make_page(8, "Short.")),
    ]

    assert collect_sorted_rows(run_extraction(spark, rows), "page_id", "text") == list(
        enumerate([*articles, TEXT, SECOND])
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_removes_ambiguous_blocks_only_when_repeated_within_host(
    spark, request, broadcast
):
    def make_page(page_id):
        links = "".join(
            f"<li><a href=/{slug}>Source {page_id}{slug}</a>" for slug in "abc"
        )
        return (
            f"<article>{BODY}<section id=side-effects><p>Effect {page_id}.<div class=share-this>Tell a friend</div>"
            f"</section><ul>{links}</ul>{MENU}<div class=related-posts>Teaser {page_id}</div></article>"
            f"<div id=market-share>Outside {page_id}</div>"
        )

    if not broadcast:
        request.getfixturevalue("spread_out")
    page_ids = [0, 0, 0, 1, 2]

    extracted_df = run_extraction(
        spark,
        [(page_id, "http://a.example/", make_page(page_id)) for page_id in page_ids],
    )

    assert collect_sorted_rows(extracted_df, "page_id", "text") == [
        (
            page_id,
            f"{TEXT}\nEffect {page_id}.\nSource {page_id}a\nSource {page_id}b\nSource {page_id}c",
        )
        for page_id in page_ids
    ]


def test_standalone_page_keeps_content_sections_and_code_comments(spark):
    page = (
        f"<article>{BODY}<section id=related-work>Others tried.</section><p>It has <b id=market-share>half</b> of it."
        "<pre>x = 1 <span class=comment># one</span></pre><div class=share-buttons>Share</div></article>"
    )

    extracted_df = run_extraction(
        spark, [(1, None, page), (2, "http://a.example/", page)]
    )

    assert (
        collect_sorted_rows(extracted_df, "text")
        == [(f"{TEXT}\nOthers tried.\nIt has half of it.\nx = 1 # one",)] * 2
    )


def test_decodes_html_entities_and_collapses_whitespace_within_blocks():
    page = "<p> A &amp;amp;\n\tb<b>c</b> <i>&eacute;</i>&#33;&nbsp; 1 < 2 </p><p> </p><ul><li>x<li>y</ul>z"

    assert build_outline(page)[0] == ["A &amp; bc é! 1 < 2", "x", "y", "z"]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_malformed_html_produces_valid_outline(page):
    blocks, containers = build_outline(page)

    assert all(blocks) and containers[0][1:3] == (0, len(blocks))
    assert all(0 <= start <= end <= len(blocks) for _, start, end, _ in containers)


def test_handles_edge_case_rows(spark):
    lines = [generate_text(5, seed) for seed in range(8000)]
    cases = [
        (None, None, None, ""),
        (1, "", "", ""),
        (2, "http://a.example", f"<nav>{MENU}</nav><footer>{NOISE}</footer>", ""),
        (3, "http://b.example", "Plain   text", "Plain text"),
        (3, "http://b.example", "Plain   text", "Plain text"),
        (4, "http://[", "<article><p>" + "<p>".join(lines), "\n".join(lines)),
        (5, None, "<div>" * 20_000 + "Deep." + "<a b" * 20_000, "Deep."),
        (6, None, "<div class=a>One</div><div class=b>Two</div>", "Two"),
        (7, None, f"&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
    ]

    extracted_df = run_extraction(spark, [case[:3] for case in cases]).select(
        "page_id", "url", "text"
    )

    assert to_multiset(extracted_df) == to_multiset(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_handles_empty_input(spark):
    assert run_extraction(spark, []).collect() == []
