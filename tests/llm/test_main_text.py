"""Tests for main text extraction. All pages are synthetic."""

import html
import random
import re
import time

import pytest

from factmill.llm import jobs
from factmill.llm.main_text import extract_main_text, infer_host_templates
from factmill.llm.page_outline import Outline
from factmill.operators.sizing import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import (
    LONG_TEXT,
    preserves_conflicting_columns,
    physical_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import frame, read_records, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About")
)
NOTICE, LEGAL = prose(900, 25), prose(901, 120)

# The same page sections in several site layouts. The last two have no semantic tags or class names.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav><ul>{menu}</ul></nav></header><main><article>
        <header><h1>{title}</h1></header>{opening}<aside>{advert}</aside>{rest}
        <footer>{notice}</footer><section id=comments><article>{comment}</article></section>
        </article></main><aside><article>{teaser}</article></aside><footer>{legal}</footer>""",
    "classes": """<div class="cookie-bar">{notice}</div><div id="page" class="sidebar-right">
        <div class="post post-{n} tag-menu"><h1>{title}</h1><div class="entryContent">{opening}
        <div class="ad-slot">{advert}</div>{rest}<div><h3>See also</h3><ul>{menu}</ul></div></div>
        </div><ol class="commentList"><li>{comment}</ol><div class="widget">{teaser}</div></div>""",
    "form": """<form action="/"><table><tr><td class="navBar">{teaser}<td><h1>{title}</h1>
        {opening}{rest}<label>Mail <input name=m></label><button>Send</button></table>
        <div role="contentinfo">{legal}</div></form>""",
    "scrambled": """<div class="k1"><ul>{menu}</ul></div><div class="k2"><div class="q{n}">
        <h2>{title}</h2>{opening}<p class="zz">{notice}</p>{rest}</div><div class="w7">{comment}
        </div></div><div class="k3"><p>{legal}<p>{notice}</div>""",
    "nameless": """<div><p>{notice}<p>Welcome</div><div><h2>{title}</h2>{opening}{rest}</div>
        <div><p>By a reader{comment}</div><div>{legal}</div>""",
}


def make_page(layout: str, page_id: int) -> tuple[str, str]:
    """Return a page's HTML and main text. Every fourth page has a short article and long comment."""
    rng = random.Random(page_id)
    is_short = page_id % 4 == 0
    blocks = [
        prose(10 * page_id + i, 4 if is_short else rng.randint(15, 50))
        for i in range(4)
    ]
    title, opening, *rest = blocks
    markup = LAYOUTS[layout].format(
        n=page_id,
        menu=MENU,
        notice=NOTICE,
        legal=LEGAL,
        title=title,
        opening=f"<p>{opening}</p>",
        rest="".join(f"<p>{block}</p>" for block in rest),
        advert=prose(10 * page_id + 5, 12),
        teaser=prose(10 * page_id + 6, 20),
        comment=f"<p>{prose(10 * page_id + 7, 200 if is_short else 10)}</p>",
    )
    return f"<html><head><title>{title}</title></head><body>{markup}", "\n\n".join(
        blocks
    )


def make_site_pages() -> list[tuple]:
    layouts = enumerate(list(LAYOUTS) * 16)
    return [
        (n, f"https://{layout}.example.org/{n}", *make_page(layout, n))
        for n, layout in layouts
    ]


@pytest.mark.parametrize(
    "markup, text",
    [
        ("plain  text", "plain text"),
        ("<p>a &amp;amp; &lt;b&gt; &#x41;&eacute;&nbsp;\n z</p>", "a &amp; <b> Aé z"),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a>. 1 < 2<p>next",
            "unbroken link. 1 < 2\n\nnext",
        ),
        ("<P>one<BR>line<br> <br/>two</P><hr>three", "one line\n\ntwo\n\nthree"),
        (
            "<ul><li>a<li>b<ol><li>c</ol>d</ul><pre> e\n f</pre>",
            "a\n\nb\n\nc\n\nd\n\ne f",
        ),
        (
            "<table><tr><th>a<td>b<tr><td>a much longer cell</table>",
            "a\n\nb\n\na much longer cell",
        ),
        (
            '<p title="a > b">x<script>"</p>"</SCRIPT ><!-- <p>no --><style>p{}</style>y',
            "xy",
        ),
        (
            '<p>a<span hidden><span>b</span>c</span><ins class="ad">d</ins><img hidden>e',
            "ae",
        ),
        ('<p style="display: none">a<p>b<svg><path/><text>c</text></svg><svg/>d', "bd"),
        ("<article><b><p>a</b></div></span><p>b</article>", "a\n\nb"),
        (
            "<h1>Title</h1><div class=x><p>the first<p>two</div>",
            "Title\n\nthe first\n\ntwo",
        ),
        (
            "<div class=x><div>a long paragraph</div><div>b</div></div>",
            "a long paragraph\n\nb",
        ),
        ("<header><h1>Site</h1><p>a very long motto</header><div>text</div>", "text"),
        (
            "<div>text</div><div id=comments><article>a very long comment</article></div>",
            "text",
        ),
        (
            "<nav><a href=/>left open</a><article><h1>Title</h1>text</article>",
            "Title\n\ntext",
        ),
        (
            "<h1>T</h1><div class=by>me</div><div class=x><h2 class=header>Section",
            "T\n\nSection",
        ),
        (
            "<table><tr><td>a<p>b<tr><td>the text<p>goes on<tr><td>c</table>",
            "the text\n\ngoes on",
        ),
        ("<nav>Home</nav><footer>All rights reserved</footer>", ""),
        ("<p>cut <a href='/x", "cut"),
        ("<p>&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;<!-- open", "\ufffdA"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_text_blocks_from_single_page(markup, text):
    assert Outline(markup).main_text() == text


@pytest.mark.parametrize(
    "piece", ["<div class=a>x", "<a href=x>", "</p>", "<", '<i a="', "<!--"]
)
def test_pathological_markup_parses_in_linear_time(piece):
    start = time.process_time()
    outline = Outline(piece * 50_000)
    outline.containers(), outline.main_text()
    assert time.process_time() - start < 10


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_host_templates_correct_per_page_extraction_errors(
    cramped_spark, broadcast_bytes
):
    cramped_spark.conf.set(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    rows = make_site_pages()
    extracted = extract_main_text(frame(cramped_spark, PAGES_SCHEMA, rows))
    assert collect_sorted_tuples(extracted, "page_id", "text") == [
        (n, text) for n, _, _, text in rows
    ]
    assert ("_salt" in physical_plan(extracted)) == (broadcast_bytes == 0)

    failed_hosts = {
        url.split("/")[2]
        for _, url, markup, text in rows
        if Outline(markup).main_text() != text
    }
    assert failed_hosts == {"scrambled.example.org", "nameless.example.org"}


def test_templates_record_dom_paths_and_apply_to_new_pages(spark):
    templates = infer_host_templates(frame(spark, PAGES_SCHEMA, make_site_pages()))
    template = templates.filter("host = 'scrambled.example.org'").first()
    assert template.content_paths == ["body>div.k#[1/2]>div.q#"]
    assert template.fixed_paths == ["body>div.k#[1/2]>div.q#>p.zz", "body>div.k#[2/2]"]

    markup, text = make_page("scrambled", 400)
    url = "HTTP://www.Scrambled.example.org?new"
    new_pages = frame(
        spark, PAGES_SCHEMA, [(1, url, markup), (2, url, "<p>another template")]
    )
    assert collect_sorted_tuples(extract_main_text(new_pages, templates), "text") == [
        ("another template",),
        (text,),
    ]


def test_template_inference_counts_duplicate_pages_once(spark):
    page_ids = [1, 2, 3, 5, 6, 7] + [4] * 60
    rows = [(n, "http://example.org", *make_page("scrambled", n)) for n in page_ids]
    extracted = extract_main_text(frame(spark, PAGES_SCHEMA, rows))
    assert collect_sorted_tuples(extracted, "page_id", "text") == sorted(
        (n, text) for n, _, _, text in rows
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "http://a.example/", None, ""),
        (2, None, "", ""),
        (3, "no url", f"<p>{LONG_TEXT}", LONG_TEXT),
        *[(4, "http://a.example/", "<p>twice", "twice")] * 2,
        (None, None, "<div class=a><p>ab<p>cd</div><p>🙂", "ab\n\ncd"),
    ]
    pages = with_conflicting_columns(frame(spark, f"{PAGES_SCHEMA}, host string", rows))
    extracted = extract_main_text(pages)
    assert collect_sorted_tuples(extracted, "page_id", "text") == collect_sorted_tuples(
        pages, "page_id", "host"
    )
    assert preserves_conflicting_columns(extracted)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_job_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for row in read_records(sample_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", row["html"])[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert collect_sorted_tuples(jobs.extract_page_texts(spark, sample_dir)) == sorted(
        expected
    )
