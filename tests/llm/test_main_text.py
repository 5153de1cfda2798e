"""Test main-text extraction on synthetic pages with a variety of layouts."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthwatt.llm.main_text import extract_main_text, main_text
from hearthwatt.llm.queries import page_texts
from tests.compare import assert_rows
from tests.llm.texts import LONG_TEXT, with_clashing_columns
from tests.small_tables import create_df

FIRST_PARAGRAPH = "The mill stood by the river, and for years, nobody went there. Then, one spring, it woke."
LAST_PARAGRAPH = "Its wheel turned again, slowly at first, then faster. People came, looked, and stayed."
TITLE = "<h1>The mill</h1>"
BODY = (
    f"<p>{FIRST_PARAGRAPH}</p><h2>Why</h2><p>No.</p><ul><li>Flour<li>Bran &amp; <a href='/x'>more</a></ul>"
    f"<blockquote><p>It turns</p></blockquote><p>{LAST_PARAGRAPH}</p>"
)
ARTICLE = f"The mill\n{FIRST_PARAGRAPH}\nWhy\nNo.\nFlour\nBran & more\nIt turns\n{LAST_PARAGRAPH}"
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/news'>All of today's news</a></li></ul>"
ASIDE = "<p>Our shop, open daily, sells bread, cakes and more. Come in, have a look, and try.</p>"
COMMENT = "<p>Well, I went there, too, last year. It was, I must say, a long, long way to go.</p>"
COMMENT_WITH_AUTHOR = f"<div><span><a href='/ann'>Ann</a> wrote</span>{COMMENT}</div>"
COMMENT_WITH_DATE = f"<li>Bob, <time>3 May</time>{COMMENT * 2}</li>"

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1>{MENU}</header><main><article><header>{TITLE}</header>"
    f"{BODY}<footer>Filed under mills.</footer></article><aside>{ASIDE * 9}</aside>"
    f"<section id='comments'>{f'<article>{COMMENT * 3}</article>' * 9}</section></main>",
    "named boxes": f"<div id='cookieNotice'>{ASIDE * 4}</div><div class='post tag-ads'>{TITLE}"
    f"<div class='entry'>{BODY}<div class='ad-slot'>{ASIDE}</div></div></div>"
    f"<div class='sidebar'>{ASIDE * 5}</div><form><p>Your name, please.</p><input></form>",
    "meaningless names": f"<div class='a1'>{MENU}</div><div class='b2'>{TITLE}{BODY}"
    f"<div class='zz'>Buy now!</div></div><div class='c3'>{ASIDE}</div>"
    f"<div class='d4'>{f'<div class=e5><b>Ann</b>{COMMENT}</div>' * 12}</div>",
    "nameless boxes": f"<div>{MENU}</div><div><div>{TITLE}{BODY}</div>"
    f"<div><h3>Shop</h3>{ASIDE}</div></div><div>All rights reserved.</div>",
    "table": f"<table><tr><td>{MENU}<td>{TITLE}{BODY}<td>{ASIDE}<tr><td>Imprint.</table>",
    "wrapping form": f"<form><div class='sidebar-layout'><nav>{MENU}</nav><div class='x'>{TITLE}"
    f"{BODY}</div></div></form>",
    "teasers": f"<main><article>{TITLE}{BODY}</article><div class='k'>"
    f"<article><h2><a href='/2'>Next</a></h2><p>More soon.</p></article></div></main>",
    "header in a box": f"<header><h1>Site</h1></header><div class='q'><header>{TITLE}</header>"
    f"{BODY}</div>",
    "boxes in main": f"<main><div>{TITLE}{BODY}</div><div><h3>Views</h3>{COMMENT * 4}</div></main>",
    "marked remarks": f"<div class='q'>{TITLE}{BODY}</div>"
    f"<div class='r'>{f'<article>{COMMENT}</article>' * 9}</div>",
    "boxes as paragraphs": f"<div class='q'>{TITLE}"
    + re.sub(
        "<p>(.*?)</p>",
        r"<div class='line'>\1</div>",
        re.sub("</?blockquote>", "", BODY),
    )
    + f"</div>{ASIDE}",
    "title apart": f"<div class='top'>{TITLE}</div><div class='text'>{BODY}</div>",
    "teasers beside the article": f"<main><article>{TITLE}{BODY}</article>"
    + f"<article><h3><a href='/2'>Next</a></h3>{ASIDE}</article>" * 3,
    "signed remarks": f"<article>{TITLE}{BODY}<section><h3>Views</h3>{COMMENT_WITH_AUTHOR * 2}</section>",
    "dated remarks": f"<div>{TITLE}{BODY}<h3>Views</h3><ol>{COMMENT_WITH_DATE * 5}</ol></div>",
    "articles in the article": f"<article>{TITLE}{BODY}<article>{COMMENT * 3}</article></article>",
    "captions": f"<article>{TITLE}<div>Advertisement{ASIDE}</div>{BODY}"
    f"<section><h3>Kommentare (1)</h3>{COMMENT * 3}</section></article>",
    "further reading": f"<article>{TITLE}{BODY}<h3>Read on</h3>{MENU}</article>",
    "inline furniture": f"<site-header>Mills of the world.</site-header><app-sidebar-layout>{TITLE}"
    f"<span class='ad'><span>Buy</span> now.</span><p class='sr-only'>Skip this.</p>{BODY}"
    "</app-sidebar-layout><cookie-banner>We bake them, too.</cookie-banner>",
    "window title": f"<title>The mill | Site</title><div><h1>Site</h1>{ASIDE * 3}</div>"
    f"<div><h2>The mill</h2>{BODY}</div><div>{ASIDE * 3}</div>",
    "hidden parts": f"<title>T</title><script>a = '</p><p>' < 1</script><article>{TITLE}"
    f"<!-- <p> --><style>p {{}}</style><p hidden>No</p><button>Go</button><svg><text>x</text></svg>"
    f"<span style='display: none'><span>a</span>b</span><img alt='a > b'>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE
    )


@pytest.mark.parametrize(
    "page",
    ["<div><h1>Site</h1></div><div>{}</div>", "<div class='sidebar-layout'>{}</div>"],
)
def test_accepts_h2_as_article_title(page):
    assert main_text(page.format(f"<h2>The mill</h2>{BODY}")) == ARTICLE


def test_keeps_short_section_and_drops_inline_ad():
    sections = f"<div class=a>{BODY}</div><div class=b><p>Buy.</div><div class=c><p>End.<p>Bye.</div>"
    assert (
        main_text(f"<article>{TITLE}{sections}</article>") == f"{ARTICLE}\nEnd.\nBye."
    )


def test_anchor_id_does_not_mark_heading_as_boilerplate():
    section = f"<h2 id='related-work'>Related work</h2><p>{LAST_PARAGRAPH}</p><h2 class='share'>Share</h2>"
    assert (
        main_text(f"<article>{TITLE}{BODY}{section}")
        == f"{ARTICLE}\nRelated work\n{LAST_PARAGRAPH}"
    )


def test_drops_long_link_list_and_keeps_content_list():
    assert main_text(f"<article>{TITLE}{BODY}{MENU * 9}</article>") == ARTICLE


def test_prefers_short_article_over_longer_sidebar():
    article = (
        "<h1>The mill by the river turns again</h1><p>It woke, at last, in May.</p>"
    )
    expected = "The mill by the river turns again\nIt woke, at last, in May."
    assert (
        main_text(f"<div>{ASIDE}</div><div>{article}</div><div>{ASIDE}</div>")
        == expected
    )


def test_keeps_title_and_lead_and_drops_byline():
    page = f"<div>{TITLE}<p>By Ann</p><p>It woke.</p></div><div>{f'<p>{FIRST_PARAGRAPH}</p>' * 9}</div>"
    assert main_text(page).split("\n") == [
        "The mill",
        "It woke.",
        *[FIRST_PARAGRAPH] * 9,
    ]


def test_falls_back_to_comments_when_page_has_no_article():
    assert (
        main_text(f"<div>{MENU}</div><ol>{COMMENT_WITH_DATE * 2}</ol>").count(
            "Well, I went"
        )
        == 4
    )


def test_markup_in_sentence_or_code_block_is_not_boilerplate():
    code_block = "<pre><div><span class='comment'># Grind</span></div></pre>"
    page = f"<article>{TITLE}{BODY}{code_block}<div>A <span class='search'>mill</span> stands.</div>"
    assert main_text(page) == f"{ARTICLE}\n# Grind\nA mill stands."


def test_extracts_articles_from_sample_pages(spark, sample):
    expected = []
    for page in pq.read_table(f"{sample}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(page_texts(spark, sample), expected)


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><footer>{ASIDE}</footer>", ""),
        *[
            (
                "1 < 2 &lt;b&gt; &#x1F642;\n caf&eacute; un<i>der</i>",
                "1 < 2 <b> 🙂 café under",
            )
        ]
        * 2,
        (f"<p>&#{'9' * 5000};", "�"),
        ("<div class=a>" * 20_000 + "Deep." + "</b>" * 20_000, "Deep."),
        ("Cut." + "<a b='" * 50_000, "Cut."),
        (f"<p>{LONG_TEXT}", LONG_TEXT),
    ]
    rows = [(None, None, page) for page, _ in cases]
    pages_df = create_df(spark, "page_id long, url string, html string", rows)
    extracted_df = extract_main_text(with_clashing_columns(pages_df))
    assert_rows(extracted_df, [(None, None, text, len(text)) for _, text in cases])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(re.findall("<[^>]*>|[^<]+", "".join(LAYOUTS.values())) + ["<"])
    )
)
def test_malformed_html_yields_trimmed_nonempty_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )
