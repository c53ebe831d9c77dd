"""Tests for main text extraction on synthetic pages with known article content."""

import html
import random
import re
from html.parser import HTMLParser

import pytest

from shelfwatch.llm.main_text import extract_main_text, main_text
from shelfwatch.llm.queries import page_main_text
from tests.llm.samples import create_df_with_conflicting_columns
from tests.support import collect_dicts, read_input_records, collect_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
ARTICLE_PARAGRAPHS = [
    f"Paragraph {i} goes on, at some length, about the matter in hand. It ends here."
    for i in range(4)
]
ARTICLE_HTML = "".join(f"<p>{text}</p>" for text in ARTICLE_PARAGRAPHS)
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(9)) + "</ul>"
)


def test_removes_tagged_boilerplate_regardless_of_length():
    page = f"""<!DOCTYPE html><html><head><title>Title</title><script>var end = "</p>";</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav>
        <div id="cookie-notice">{ARTICLE_HTML}</div><!-- <p>old</p> -->
        <main><article><header><h1>Headline</h1></header><div class="body">{ARTICLE_HTML}
        <div class="ad-slot">Buy now, really.</div><form><p>Sign up.</p></form><p hidden>Hidden.</p></div>
        <footer>Filed under news.</footer></article><section class="comments">{ARTICLE_HTML * 5}</section></main>
        <aside>{ARTICLE_HTML}</aside><footer>&copy; Site</footer>"""
    assert main_text(page).split("\n\n") == ["Headline", *ARTICLE_PARAGRAPHS]


def test_detects_untagged_boilerplate_by_content_ratios():
    comments_html = (
        f"<div class=r><b>A reader</b><p>{ARTICLE_PARAGRAPHS[0]}</p></div>" * 3
    )
    page = f"""<div class=a>{NAV_LINKS_HTML}</div><div class=b>We use small files. Fine?</div>
        <div class=c><div class=d><h1>Headline</h1><div class=e>{ARTICLE_HTML}<ul><li>one<li>two</ul></div></div>
        {comments_html}<div class=f><p>Popular now</p>{NAV_LINKS_HTML}</div></div><div class=g><p>All rights reserved.</p></div>"""
    assert main_text(page).split("\n\n") == [
        "Headline",
        *ARTICLE_PARAGRAPHS,
        "one",
        "two",
    ]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a&amp;b &lt;p&gt; &#233;&#x1F600;\n\t c&nbsp;d</p>", "a&b <p> é😀 c d"),
        (
            "<p>in<b>line</b> <a href=x>link</a> and more<br>next<p>unclosed",
            "inline link and more next\n\nunclosed",
        ),
        ('<P TITLE="a > b">1 < 2</P></div></span>', "1 < 2"),
        ("<svg><title/></svg><p>after</p><script>cut off", "after"),
        ("<form><div>Menu</div><article><p>Wrapped.</p></article></form>", "Wrapped."),
        (
            f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}</table>",
            "\n\n".join(ARTICLE_PARAGRAPHS),
        ),
        (
            "<div class=a><p>Tied.</p></div><div class=b><p>Tied.</p></div>",
            "Tied.\n\nTied.",
        ),
        ("<p>&#" + "9" * 5000 + ";</p>", "�"),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>Only furniture.</footer>", ""),
        ("no markup at all", "no markup at all"),
    ],
    ids=range(10),
)
def test_markup_edge_cases(page, expected):
    assert main_text(page) == expected


@pytest.mark.parametrize(
    "layout",
    [
        '<nav>{links}</nav><article class="post comments-open">{story}</article>',
        '<div class="layout sidebar-left"><div class=menu>{links}</div><div class=content>{story}</div></div>',
        '<div class="content-sidebar-wrap"><article>{story}</article><div class=sidebar>{remark}</div></div>',
        "<form id=page><div id=menu>{links}</div><div id=content>{story}</div></form>",
        "<div>{story}</div><div class=more><article><h3><a href=x>Other</a></h3><p>A teaser.</p></article></div>",
        "<article>{story}<div class=adSlot>{remark}</div><div id=CommentList>{remark}</div></article>",
        "<article>{story}<section><h2>3 Comments</h2><article>{remark}</article></section></article>",
        "<main>{story}<div><h3><b>Kommentare</b> (1)</h3><div>{remark}</div></div></main>",
        "<div class=banner><h1>Site</h1>{remark}</div><div class=xAdQz>{story}</div>",
        "<div>{story}<div class=x>{remark}</div><div class=y>All rights reserved.</div></div>",
        "<div class=x><h1>Site</h1></div>{links}<div class=y>We use small files.</div><div class=z>{story}</div>",
        "<aside><article>{remark}</article></aside><div>{story}</div><div id=comments><article>{remark}</article>",
        "<nav>{links}<main>{story}</main>",
        "<div><div>{story}</div><div>{remark}</div><div><p>All rights reserved.</p></div></div>",
        "<main>{story}<section><div>{remark}</div></section></main>",
        "<h1>Site</h1><article>{story}<span class=share>Share this</span></article><h3>Popular</h3>{links}",
    ],
)
def test_extracts_article_with_misleading_or_missing_markup_hints(layout):
    page = layout.format(
        links=NAV_LINKS_HTML,
        story=f"<h1>Headline</h1>{ARTICLE_HTML}",
        remark="<p>Thanks, I liked it.</p>",
    )
    assert main_text(page).split("\n\n") == ["Headline", *ARTICLE_PARAGRAPHS]


@pytest.mark.parametrize("count", [1, 2, 3, 20])
@pytest.mark.parametrize("heading", ["h1", "h2"])
@pytest.mark.parametrize(
    "wrapper",
    ["form id=page", "div class=content-sidebar-wrap", "div class=sidebar-left"],
)
def test_keeps_wrapped_article_of_any_length(wrapper, heading, count):
    article_html = (
        f"<{heading}>Headline</{heading}>" + f"<p>{ARTICLE_PARAGRAPHS[0]}</p>" * count
    )
    page = f"<{wrapper}><div id=menu>{NAV_LINKS_HTML}</div><div>{article_html}</div><div class=sidebar>{ARTICLE_HTML}</div>"
    assert main_text(page).split("\n\n") == [
        "Headline",
        *[ARTICLE_PARAGRAPHS[0]] * count,
    ]


def test_keeps_article_header():
    page = f"<header><h1>Site</h1></header><div><header><h1>Headline</h1><p>A lead.</p></header><div>{ARTICLE_HTML}"
    assert main_text(page).split("\n\n") == ["Headline", "A lead.", *ARTICLE_PARAGRAPHS]


def test_keeps_single_sentence_in_page_level_form():
    assert (
        main_text(
            f"<form id=page>{NAV_LINKS_HTML}<p>It rained.</p></form><footer>{ARTICLE_HTML}</footer>"
        )
        == "It rained."
    )


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_keeps_content_sections_with_boilerplate_like_ids(around):
    sections = """<section id=discussion><h2>Discussion</h2><p>One.</p></section>
        <section id="binary-search"><p>Two.</p></section>
        <div class=section id="related-work"><h2>Related work</h2><p>Three.</p></div>
        <section id="related-posts"><h2>You may like</h2><p>A teaser.</p></section>"""
    expected = [
        *ARTICLE_PARAGRAPHS,
        "Discussion",
        "One.",
        "Two.",
        "Related work",
        "Three.",
    ]
    assert (
        main_text(f"<{around}>{ARTICLE_HTML}{sections}</{around}>").split("\n\n")
        == expected
    )


def test_keeps_separate_lead_linked_subheadings_callouts_and_code_blocks():
    page = f"""{NAV_LINKS_HTML}<div class=a><h1>Headline</h1><p>A lead.</p></div><div class=b>{ARTICLE_HTML}
        <h2><a href="#more">More</a></h2><div class=c>A box.</div><h3><a href="/other">Other</a></h3>{NAV_LINKS_HTML}
        {ARTICLE_HTML}<div class=d><pre>x = 1</pre></div><div class=e>Thanks, I liked it.</div></div>"""
    assert main_text(page).split("\n\n") == [
        "Headline",
        "A lead.",
        *ARTICLE_PARAGRAPHS,
        "More",
        "A box.",
        "Other",
        *ARTICLE_PARAGRAPHS,
        "x = 1",
    ]


@pytest.mark.parametrize("seed", range(30))
def test_extracts_article_from_random_layouts_without_markup_hints(seed):
    rng = random.Random(seed)
    boilerplate = [
        NAV_LINKS_HTML,
        "<p>We use small files. Fine?</p>",
        "All rights reserved.",
        f"<div><p>{ARTICLE_PARAGRAPHS[0]}</div>" * 3,
    ]
    paragraphs = ARTICLE_PARAGRAPHS * rng.randint(1, 9)
    page = "<h1>Headline</h1>" + "".join(f"<p>{text}" for text in paragraphs)
    for depth in range(rng.randint(1, 4)):
        before, after = (
            f"<div class={side}{depth}>{rng.choice(boilerplate)}</div>" for side in "ba"
        )
        page = f"{before}<div class=w{depth}>{page}</div>{after}"
    assert main_text(page).split("\n\n") == ["Headline", *paragraphs]


def test_removes_boilerplate_with_site_name_heading():
    assert (
        main_text(
            f"<div class=menu><h1>Site</h1><p>All the news.</p>{NAV_LINKS_HTML}</div>"
        )
        == ""
    )


def test_keeps_article_section_about_code_comments():
    code_section = (
        '<h2>Comments</h2><pre>x = 1 <span class="comment"># why</span></pre>'
    )
    assert main_text(f"<article>{ARTICLE_HTML}{code_section}</article>").split(
        "\n\n"
    ) == [*ARTICLE_PARAGRAPHS, "Comments", "x = 1 # why"]


def test_large_and_deeply_nested_pages_are_not_truncated():
    assert (
        main_text("<article>" + ARTICLE_HTML * 20_000).split("\n\n")
        == ARTICLE_PARAGRAPHS * 20_000
    )
    assert (
        main_text("<div><b>" * 30_000 + "deep" + "</i>" * 30_000 + "<a " * 30_000)
        == "deep"
    )


def test_edge_case_rows_and_empty_table(spark):
    rows = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", "<p>é😀"),
        (3, "u", "<p>é😀"),
        (None, None, "x"),
    ]
    expected = [
        (1, "u", "", 0),
        (2, None, "", 0),
        (3, "u", "é😀", 2),
        (3, "u", "é😀", 2),
        (None, None, "x", 1),
    ]
    assert (
        collect_sorted_tuples(
            extract_main_text(
                create_df_with_conflicting_columns(spark, PAGES_SCHEMA, rows)
            )
        )
        == expected
    )
    assert (
        collect_dicts(
            extract_main_text(
                create_df_with_conflicting_columns(spark, PAGES_SCHEMA, [])
            )
        )
        == []
    )


def test_sample_pages_match_article_text(spark, data_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = sorted(
        (page["page_id"], extract_article_text(page["html"]))
        for page in read_input_records(data_dir, "pages")
    )
    assert (
        collect_sorted_tuples(page_main_text(spark, data_dir), "page_id", "text")
        == expected
    )


def test_zero_threshold_returns_all_visible_text(data_dir):
    class VisibleTextParser(HTMLParser):
        shown = ""

        def handle_data(self, data):
            self.shown += data * (self.lasttag not in ("title", "script", "style"))

    for page in read_input_records(data_dir, "pages"):
        (parser := VisibleTextParser()).feed(page["html"])
        full_text = main_text(page["html"], threshold=0)
        assert "".join(full_text.split()) == "".join(
            parser.shown.split()
        ) and full_text != main_text(page["html"])
