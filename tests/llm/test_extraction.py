"""Tests for wrapper induction and main text extraction. All pages, comments and notices are synthetic."""

import random
import re
from functools import reduce
from html import unescape

import pytest

from riskloom.llm import wrappers
from riskloom.llm.extraction import extract_text, infer_wrappers
from riskloom.llm.html_tokens import parse_page
from riskloom.llm.main_text import extract_main_text
from riskloom.llm.queries import page_texts
from riskloom.llm.wrappers import expression, from_json, merge, build_pattern, to_json
from riskloom.operators.rows import literal_rows
from tests.builders import read_rows
from tests.comparison import records, values
from tests.llm import samples

LAYOUTS = {
    "named by tags": """<header><h1>Site</h1><nav>{menu}</nav></header>{notice}<main><article>
        <header><h1>{title}</h1></header>{body}<aside>{aside}</aside><form><p>Your mail</p><input></form>
        <footer>{advert}</footer><section id="comments"><h2>Comments</h2>{comments}</section></article></main>
        <footer>{footer}</footer>""",
    "named by classes": """<form action="/"><div class="page has-sidebar"><div id="topNav">{menu}</div>{notice}
        <div class="post tag-ads"><h1>{title}</h1><div class="ad-slot-3">{advert}</div>
        <div class="entry-content">{body}</div><div class="comment-list">{comments}</div></div>
        <div class="sidebar"><p>{aside}</p></div><div id="footer">{footer}</div></div></form>""",
    "meaningless classes": """<div class="qa">{menu}</div>{notice}<div class="qb"><div class="qc"><h1>{title}</h1>
        {body}<div class="qd">Like this text? Tell a friend about it today.</div></div>
        <div class="qe"><p>{aside}</p></div><div class="qf">{comments}</div></div><div class="qg">{footer}</div>""",
    "bare boxes": """<div>{menu}</div>{notice}<div>{advert}</div><div><div><h1>{title}</h1></div><div>{body}</div></div>
        <div>{comments}</div><div>{footer}</div>""",
    "layout table": """<table><tr><td colspan=3>{advert}<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{aside}
        <tr><td colspan=3>{footer}</table>""",
    "no box at all": """<header>{menu}</header>{notice}<h1>{title}</h1>{body}<aside>{aside}</aside>
        <section><h2>Replies</h2>{comments}</section><footer>{footer}</footer>""",
    "headline from the title": """<title>{title} | Site</title><div class="qa">{menu}</div><main><div class="qb">
        <h2>{title}</h2><div class="qc">{advert}</div>{body}</div><div class="qd">{comments}</div></main><p>{footer}""",
    "replies and teasers in articles": """{menu}<article><h1>{title}</h1>{body}<section><h3>Replies</h3>{comments}
        </section></article><div><article><h3><a href="/">{advert}</a></h3><p>{aside}</p></article></div>""",
    "grid": """<div class="row"><div class="col">{menu}</div></div><div class="row"><div class="col"><h1>{title}</h1>
        {body}</div><div class="col"><p>{aside}</p></div></div>
        <div class="row"><div class="col">{comments}</div></div>""",
}


def make_site_pages(
    layout: str, num_pages: int, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate ``(html, article_text)`` pairs from a single layout template."""
    rng = random.Random(seed)

    def text(min_words: int, max_words: int) -> str:
        return samples.random_text(
            rng.randint(min_words, max_words), rng.getrandbits(32)
        )

    def make_page() -> tuple[str, str]:
        fragments = ["<p>{}</p>"] * 6 + [
            "<h2>{}</h2><p>{}",
            "<ul><li>{}<li>{}</ul>",
            "<blockquote>{}</blockquote>",
        ]
        fragments += ["<p><a href='/'>{}</a></p>", "<table><tr><td>{}<td>{}</table>"]
        body_template = "<p>{}</p>" * 2 + "".join(
            rng.choices(fragments, k=rng.randint(1, 12))
        )
        title = text(3, 8)
        blocks = [text(15, 60) for _ in range(body_template.count("{}"))]
        html = LAYOUTS[layout].format(
            title=title,
            body=body_template.format(*blocks),
            menu="<ul>"
            + "".join(
                f"<li><a href='/{n}'>{text(1, 2)}</a>" for n in range(rng.randint(3, 9))
            )
            + "</ul>",
            notice=rng.choice(
                [
                    "",
                    "<div><p>We store crumbs on your machine. Please agree to that.</p></div>",
                ]
            ),
            comments="".join(
                f"<div><h4>{text(1, 2)}</h4><p>{text(5, 60)}</p></div>"
                for _ in range(rng.randint(0, 9))
            ),
            aside=text(10, 40),
            advert=text(5, 15),
            footer="All rights belong to nobody.",
        )
        return html, "\n".join([title, *blocks])

    return [make_page() for _ in range(num_pages)]


def induce_wrapper(*pages: str) -> wrappers.Node:
    return from_json(
        to_json(reduce(merge, (build_pattern(parse_page(page)[0]) for page in pages)))
    )


@pytest.mark.parametrize(
    ("pages", "inferred"),
    [
        (["<h1>Shop</h1><p>a", "<h1>Shop</h1><p>b"], "<h1>#const</h1><p>#text</p>"),
        (
            ["<h1>a</h1><p>b", "<h1>c</h1><div>new</div><p>d"],
            "<h1>#text</h1>(<div>#text</div>)?<p>#text</p>",
        ),
        (
            ["<ul><li>a<li>b</ul>", "<ul><li>c<li>d<li>e</ul>"],
            "<ul>(<li>#text</li>)+</ul>",
        ),
        (
            ["<ul><li>a<li>b</ul>", "<ul><li>c</ul>", "<ul></ul>"],
            "<ul>(<li>#text</li>)*</ul>",
        ),
        (
            ["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f", "<dt>g<dd>h" * 3],
            "(<dt>#text</dt><dd>#text</dd>)+",
        ),
        (
            ["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f<dt>g<dd>h"],
            "(<dt>#text</dt><dd>#text</dd>)+",
        ),
        (["<p>a<p>b<p>Bye", "<p>c<p>Bye"], "(<p>#text</p>)+<p>#const</p>"),
    ],
)
def test_mismatches_generalize_to_text_slots_optionals_and_repetitions(pages, inferred):
    assert (
        expression(induce_wrapper(*pages))
        == expression(induce_wrapper(*reversed(pages)))
        == f"<body>{inferred}</body>"
    )


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_article_from_seen_and_unseen_pages(layout, seed):
    pages = make_site_pages(layout, 40, seed)
    wrapper = induce_wrapper(*(html for html, _ in pages[:25]))
    for html, article in pages:
        assert extract_main_text(html, wrapper) == article


@pytest.mark.parametrize(
    "layout", ["named by tags", "named by classes", "layout table"]
)
def test_extracts_article_with_no_wrapper_or_wrapper_from_duplicate_pages(layout):
    for html, article in make_site_pages(layout, 5):
        assert (
            extract_main_text(html)
            == extract_main_text(html, induce_wrapper(*[html] * 8))
            == article
        )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain  text, 1 < 2", "plain text, 1 < 2"),
        ("<p>a&amp;b &lt;p&gt; &#x1F600;&nbsp;&eacute;\n\tz", "a&b <p> \U0001f600 é z"),
        (
            "<p>in<b>line</b> <span class='comment'>stays</span><br>next",
            "inline stays\nnext",
        ),
        ("<P title='a>b'>one<!-- <p>no --></div></P>two<script>'</p>'", "one\ntwo"),
        (
            "<p>a<span hidden>no</span> b<button>no</button><svg/> c<p style='display: none'>no<p>d",
            "a b c\nd",
        ),
        ("<nav><a href='/'>Home</a></nav><footer>Bye</footer>", ""),
        ("<article><p>story<article><p>reply</article></article>", "story"),
        pytest.param("<div>" * 5_000 + "deep" + "</div>" * 5_000, "deep", id="deep"),
        pytest.param("<a " * 50_000, "", id="unfinished tags"),
        pytest.param("<p>x<h2>y</h2>" * 5_000, "\n".join("xy" * 5_000), id="long"),
        pytest.param("&#" + "9" * 5_000 + ";", "�", id="huge reference"),
    ],
)
def test_handles_edge_case_markup(html, text):
    assert (
        extract_main_text(html) == extract_main_text(html, induce_wrapper(html)) == text
    )


def test_wrapper_extracts_article_shorter_than_sidebar():
    layout = "<div class='qa'><p>{}</p></div><div class='qb'><p>{}</p></div>"
    wrapper = induce_wrapper(
        *(
            layout.format(samples.random_text(300, n), samples.random_text(30, -n))
            for n in range(1, 6)
        )
    )
    assert (
        extract_main_text(layout.format("Brief.", samples.random_text(30, 0)), wrapper)
        == "Brief."
    )


def test_wrapper_size_stays_bounded_for_dissimilar_pages():
    rng = random.Random(0)

    def make_nested_div(depth: int) -> str:
        inner_html = (
            "".join(make_nested_div(depth - 1) for _ in range(3)) if depth else "text"
        )
        return f"<div class='{''.join(rng.choices('qwxz', k=8))}'>{inner_html}</div>"

    pages = [make_nested_div(2) for _ in range(1_200)]
    assert len(to_json(induce_wrapper(*pages))) < 2 * len(
        to_json(induce_wrapper(*pages[:300]))
    )


def test_handles_edge_case_rows_and_host_skew(spark, without_broadcast):
    pages = [
        (f"https://Hot.test/{n}", *page)
        for n, page in enumerate(make_site_pages("bare boxes", 60))
    ]
    pages += [
        (f"http://host{n}.test", *page)
        for n, page in enumerate(make_site_pages("named by tags", 20))
    ]
    pages += [
        (None, "<p>homeless", "homeless"),
        ("https://hot.test/", None, ""),
        ("", "", ""),
        (None, None, ""),
    ] * 2
    pages_df = samples.with_clashing_columns(
        literal_rows(spark, pages, "url string, html string, article string")
    )
    result = records(extract_text(pages_df.withColumn("text", pages_df["url"])))
    assert len(result) == len(pages) and values(result, "text") == values(
        result, "article"
    )
    samples.assert_clashing_columns_survive(result)
    assert dict(values(infer_wrappers(pages_df), "host", "pages"))["hot.test"] == 60


def test_job_extracts_articles_from_sample_data(spark, sample):
    expected = []
    for page in read_rows(sample, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(samples.row_multiset(page_texts(spark, sample)).elements()) == sorted(
        expected
    )


def test_empty_input_returns_empty_result(spark):
    assert extract_text(literal_rows(spark, [], "url string, html string")).isEmpty()
