"""Tests for main-text extraction from HTML. All pages defined here are synthetic."""

import html
import random
import re

import pytest

from clickmill.llm import jobs
from clickmill.llm.html_text import extract_main_text
from clickmill.session import create_small_df
from tests.helpers import table
from tests.llm.helpers import collect_by_id

FIRST_PARAGRAPH = "The harbour opened in spring, and the first ships came in May. Trade grew, slowly at first."
SECOND_PARAGRAPH = "By autumn, three quays were busy. Nobody had expected that, least of all the mayor."
BODY_HTML = f"<h1>A new harbour</h1><p>{FIRST_PARAGRAPH}</p><h2>Later</h2><ul><li>salt<li>wool</ul><p>{SECOND_PARAGRAPH}<p>Yes."
ARTICLE_TEXT = (
    f"A new harbour\n{FIRST_PARAGRAPH}\nLater\nsalt\nwool\n{SECOND_PARAGRAPH}\nYes."
)
NAV_LINKS_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>All the news, every day.</a></ul>"
)
COMMENT_TEXT = "I was there, and it was not like that at all. Really, who writes this? Not a sailor, surely."

LAYOUTS = {
    "semantic tags": f"<header><h1>The Post</h1>{NAV_LINKS_HTML}</header><main><article>{BODY_HTML}</article>"
    f"<aside><p>{COMMENT_TEXT * 5}</p></aside></main><footer><p>{COMMENT_TEXT}</p></footer>",
    "telling classes": f"<div class=cookie-notice>{COMMENT_TEXT}</div><div id=page><div class=text>{BODY_HTML}"
    f"<div class='ad wide'>Buy salt, now!</div></div><div id=readerComments><p>{COMMENT_TEXT * 9}<p>{COMMENT_TEXT}</div></div>",
    "meaningless classes": f"<div class=x1>{NAV_LINKS_HTML}</div><div class=x2><div class=x3>{BODY_HTML}</div><div class=x4>"
    + f"<div class=x5><div class=x6>bo</div><p>{COMMENT_TEXT}</p></div>" * 8
    + "</div></div><div class=x7>Printed in town, 1901.</div>",
    "no classes": f"<div>{NAV_LINKS_HTML}</div><div><div>{BODY_HTML}</div><div><h3>About us</h3><p>{COMMENT_TEXT}</p></div></div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY_HTML}<td>Buy salt, now!<tr><td>Printed in town, 1901.</table>",
    "form around everything": f"<form><div class=with-sidebar><nav>{NAV_LINKS_HTML}</nav><div>{BODY_HTML}</div></div></form>",
    "furniture inside the article": f"<article>{BODY_HTML}<form><label>Mail</label><p>Sign up, now.</p></form>"
    f"<div class=more>{NAV_LINKS_HTML}</div><p hidden>No.</p><article><p>{COMMENT_TEXT}</p></article></article>",
    "headline apart": "<div class=a><h1>A new harbour</h1>"
    + f"<div class=b>{BODY_HTML.partition('</h1>')[2]}</div></div>",
    "misleading names": f"<a name=top><div class='has-sidebar tag-social'>{BODY_HTML.replace('<h2>', '<h2 id=share>')}</div>"
    f"<aside>{COMMENT_TEXT * 9}</aside>",
    "adverts inside a line": BODY_HTML.replace(
        "May.", "May.<span class=ad> Salt!</span><ins class=adsbygoogle>Ad</ins>"
    ),
    "custom elements": f"<site-header>The Post, daily.</site-header><cookie-banner><p>{COMMENT_TEXT}</cookie-banner>"
    f"{BODY_HTML.replace('spring', '<the-season>spring</the-season>')}<app-footer><p>{COMMENT_TEXT}</p></app-footer>",
    "one class, several ids": f"<div class=box id=sidebar><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</div>"
    f"<div class=box id=content>{BODY_HTML}</div><div class=box id=comments><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</div>",
    "roles, labels and microdata": f"<article><p role=alert>We use cookies.</p>{BODY_HTML}"
    f"<div aria-label=Advertisement>{COMMENT_TEXT}</div><div itemprop=comment>{COMMENT_TEXT}</div></article>",
    "numbered names": f"<article>{BODY_HTML}<div class=ad2>{COMMENT_TEXT}</div><div id=comment17>{COMMENT_TEXT}</div></article>",
    "comments under a heading": "<article>"
    + BODY_HTML.replace(
        "<h2>",
        f"<section><h3><b>2 Comments</b></h3><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</section><section><h2>",
    ),
    "comment count under the headline": BODY_HTML.replace(
        "</h1>", "</h1><h4>3 comments</h4>"
    ),
    "comments as a long list": f"<div class=a>{BODY_HTML}</div><div class=b><ol>"
    + f"<li><p>{COMMENT_TEXT * 2}</li>" * 12,
    "frame named after its sidebar": f"<div class=sidebar-right><article>{BODY_HTML}</article></div>"
    f"<div class=comments><p>{COMMENT_TEXT * 9}</div>",
    "bare": BODY_HTML,
    "chapters with furniture words as anchors": f"<article><h1>A new harbour</h1><section id=discussion><p>{FIRST_PARAGRAPH}"
    "</section><div id=side-effects><h2>Later</h2><ul><li>salt<li>wool</ul></div>"
    f"<section id=related-work><p>{SECOND_PARAGRAPH}<p>Yes.</section><div id=share>{COMMENT_TEXT}</div></article>",
    "form around a lesser title": f"<header><h1>The Post</h1></header><form>{BODY_HTML.replace('h1', 'h2')}</form>"
    "<div>Printed in town, 1901.</div>",
    "parted by an advert": "<div class=lead>"
    + BODY_HTML.replace(
        f"<p>{SECOND_PARAGRAPH}",
        f"</div><div class=ad>Buy salt, now!</div><div class=rest><p>{SECOND_PARAGRAPH}",
    )
    + "</div><div class=ad>Buy wool!</div><div class=end><p>Printed in town</div>",
    "comments under a bare heading": f"<div>{BODY_HTML}<h3>Comments</h3><p>{COMMENT_TEXT}<div><h3>bo</h3><p>No.</div></div>",
}


def extract_texts(spark, html_pages):
    pages_df = create_small_df(
        spark, enumerate(html_pages), "page_id long, html string"
    )
    rows_by_id = collect_by_id(extract_main_text(pages_df), "page_id")
    assert all(row["n_chars"] == len(row["text"]) for row in rows_by_id.values())
    return [rows_by_id[page_id]["text"] for page_id in range(len(html_pages))]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(spark, layout):
    head = "<head><title>Post</title><style>p{margin:0}</style><script>var end='</p>';</script></head>"
    assert extract_texts(
        spark, [f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"]
    ) == [ARTICLE_TEXT]


def test_keeps_article_section_titled_comments(spark):
    page_html = f"<article><h1>Code</h1><p>{FIRST_PARAGRAPH}<h2>Comments</h2><p>{SECOND_PARAGRAPH}<h2>Strings</h2><p>Yes.</article>"
    assert extract_texts(spark, [page_html]) == [
        f"Code\n{FIRST_PARAGRAPH}\nComments\n{SECOND_PARAGRAPH}\nStrings\nYes."
    ]


def test_falls_back_to_content_scores_without_semantic_markup(spark):
    rng = random.Random(0)

    def generate_paragraph():
        return " ".join(
            rng.choices(
                ["salt", "wool,", "tide."], [9, rng.random(), 1], k=rng.randint(1, 60)
            )
        )

    def score_block(block):
        return (
            sum(map(len, block)) * (1 + len(re.findall("[,.]", "".join(block))))
        ) ** 0.5

    pages = [
        [[generate_paragraph() for _ in range(rng.randint(1, 5))] for _ in range(6)]
        for _ in range(50)
    ]
    html_pages = [
        "".join(
            f"<div class=c{i}><p>{'<p>'.join(block)}</div>"
            for i, block in enumerate(page)
        )
        for page in pages
    ]
    expected = [
        [
            text
            for block in page
            if score_block(block) >= max(map(score_block, page)) / 2
            for text in block
        ]
        for page in pages
    ]
    assert extract_texts(spark, html_pages) == list(map("\n".join, expected))


def test_handles_html_entities_whitespace_and_inline_markup(spark):
    page_html = "<p> a&amp;b &lt;i&gt;\n\t&#x1F600; un<b>broken</b> <!-- no --><a href=x>link</a> here.<br>next</p>"
    assert extract_texts(spark, [page_html]) == ["a&b <i> 😀 unbroken link here.\nnext"]


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>{COMMENT_TEXT}</footer>", ""),
        (f"<div class=notice>{COMMENT_TEXT}</div><form><p>{COMMENT_TEXT}</form>", ""),
        ("just text", "just text"),
        ("</div></p><![odd[ x ]]><p><b>open<p>ends", "open\nends"),
        ("<p>&#" + "9" * 5000 + ";</p>", "�"),
        ("<div>" * 20_000 + "deep", "deep"),
        (
            "<div class=a><p>one.<p>two.</div><div class=b><p>six.<p>ten.</div>",
            "one.\ntwo.\nsix.\nten.",
        ),
        (f"<p>{FIRST_PARAGRAPH}" * 30_000, "\n".join([FIRST_PARAGRAPH] * 30_000)),
    ]
    assert extract_texts(spark, [page_html for page_html, _ in cases]) == [
        text for _, text in cases
    ]


def test_handles_duplicate_rows_clashing_columns_and_empty_input(spark):
    pages_df = create_small_df(
        spark,
        [(None, "<p>Hi.</p>", "old", 7)] * 2,
        "page_id long, html string, text string, _row int",
    )
    assert [tuple(row) for row in extract_main_text(pages_df).collect()] == [
        (None, "<p>Hi.</p>", 7, "Hi.", 3)
    ] * 2
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_article_element_from_every_sample_page(spark, small_dir):
    rows_by_id = collect_by_id(jobs.page_texts(spark, small_dir), "page_id")
    for page in table(small_dir, "pages").itertuples():
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        assert rows_by_id[page.page_id]["text"] == "\n".join(filter(None, lines))
