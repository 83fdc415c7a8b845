"""Test main text extraction on synthetic sites, with and without semantic markup."""

import math

import pytest

from dryspell.llm.markup import Page
from dryspell.llm.style_tree import (
    _with_sites,
    _with_trees,
    extract_main_text,
    build_style_trees,
)
from tests.llm.corpora import make_table, random_text
from tests.support import assert_same_rows, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"

SEMANTIC_TEMPLATE = """<!DOCTYPE html><html><head><title>{title}</title><script>x="</p><p>"</script></head>
<body class=nav-open><form id=page><header><h1>The Site</h1></header><nav><a href=/>{menu}</a></nav>
<div class="cookie-notice">{notice}</div><main class="has-sidebar"><article><header><h1>{title}</h1>
</header>{body}<div class=ad-slot>{advert}</div><article>{comment}</article></article>
<section id=comments><p>{comment}</section></main><aside>{advert}</aside>
<footer>{notice}</footer>"""

CLASSLESS_TEMPLATE = """<div><h1>The Site</h1><ul><li><a href=/a>{menu}</a><li><a href=/b>{advert}</a></ul>
</div><div><p>{notice}</p></div><div><h1>{title}</h1><div>{slogan}</div>{body}</div>
<div><p>{advert}</div>"""

OBFUSCATED_TEMPLATE = """<div class=qa><p>{notice}</div><div class=qb id=p{number}><h1>{title}</h1>
<div class=qc><p>{slogan}<p>{menu}</div><div class=qd>{body}</div>
<div class=qe><div class=qf><p>{comment}</div></div></div><div class=qg>{slogan}</div>"""

TABLE_LAYOUT_TEMPLATE = """<table><tr><td><a href=/>{menu}</a><td><h1>{title}</h1>{body}<td><p>{advert}
<tr><td><p>{notice}</table>"""


def make_page(template, host, page_id, article=None):
    """Return an input row for the pages table and its expected output row."""
    seed = f"{host} {page_id if article is None else article}"
    title, *paragraphs = [
        random_text(f"{seed} {part}", 15) for part in range(3 + len(seed) % 2)
    ]
    html = template.format(
        number=page_id,
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        + "<h2>Sources</h2>",
        notice=random_text(host, 200),
        slogan=random_text(host, 20),
        menu=random_text(f"menu {page_id}", 2),
        advert=random_text(f"advert {page_id}", 9),
        comment=random_text(f"comment {page_id}", 12),
    )
    url = f"https://{host}/{page_id}"
    return (page_id, url, html), (
        page_id,
        url,
        "\n\n".join([title, *paragraphs, "Sources"]),
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;lt; b&#x21;&nbsp;\n c<br>d<b>e</b>f", ["a &lt; b! c def"]),
        ("<P title='>'>a<p>b<ul><li>c<li>d</ul>e</div></p>f<hr>g", [*"abcdefg"]),
        ("a<!-- <p>x --> <style>p{}</STYLE>b <script>'<p>x'", ["a b"]),
        ("a<br> <br/>b<br>c", ["a", "b c"]),
        (
            "<header>x</header><main><header>a</header><div><h3>2 Comments</h3>x</div>",
            ["a"],
        ),
        (
            "<h2 id=social-life>a</h2><pre>b <span class=comment># c</span>",
            ["a", "b # c"],
        ),
        ("1 < 2 <3 <a href=", ["1 < 2 <3"]),
        (
            "<p>a<span class=ad><span>x</span>x</span>b<button>x</p><p>c<svg/>d",
            ["ab", "cd"],
        ),
        ('<div hidden><div>x</div>x</div><div style="display: none">x</div>a', ["a"]),
        ("<p hidden>x<p>a<ul><li hidden>x<li>b</ul>", ["a", "b"]),
        ("&#" + "9" * 5_000 + ";", ["\ufffd"]),
    ],
)
def test_parses_malformed_html_into_blocks(html, blocks):
    assert [
        block.text for block in Page(html).blocks if not block.element.is_furniture
    ] == blocks


def test_extracts_articles_across_site_layouts(spark):
    hosts = [f"{letter}.example" for letter in "abcd"]
    templates = dict(
        zip(
            hosts,
            (
                SEMANTIC_TEMPLATE,
                CLASSLESS_TEMPLATE,
                OBFUSCATED_TEMPLATE,
                TABLE_LAYOUT_TEMPLATE,
            ),
        )
    )
    cases = [
        make_page(template, host, n)
        for host, template in templates.items()
        for n in range(20)
    ]
    cases += [
        make_page(OBFUSCATED_TEMPLATE, "c.example", page_id, article=0)
        for page_id in range(100, 300)
    ]
    cases += [
        make_page(SEMANTIC_TEMPLATE, "copies.example", page_id, article=0)
        for page_id in range(5)
    ]
    cases += [
        make_page(SEMANTIC_TEMPLATE, "single.example", 0),
        make_page(SEMANTIC_TEMPLATE, "", 0),
    ]
    rows, expected = zip(*cases)
    assert_same_rows(extract_main_text(make_table(spark, rows, PAGES_SCHEMA)), expected)


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows_and_trees_too_large_to_broadcast(spark):
    long_text = random_text(0, 30_000)
    text_by_html = {
        None: "",
        "": "",
        "<nav>menu": "",
        "plain 😀": "plain 😀",
        "<div>" * 5_000 + long_text: long_text,
    }
    urls = (None, "no url", "//x.example", "//x.example")
    rows = [(None, url, html) for html in text_by_html for url in urls]
    site_rows, expected = zip(
        *(make_page(CLASSLESS_TEMPLATE, "b.example", page_id) for page_id in range(5))
    )
    boilerplate_row = (9, "//b.example", site_rows[0][2].rpartition("<div><h1>")[0])
    assert_same_rows(
        extract_main_text(
            make_table(spark, [*rows, *site_rows, boilerplate_row], PAGES_SCHEMA)
        ),
        [
            *((None, url, text_by_html[html]) for _, url, html in rows),
            *expected,
            (9, "//b.example", ""),
        ],
    )


def make_disclaimer_pages(host, n_pages):
    """Return ``make_page`` pairs ending in a shared disclaimer undetectable from markup alone."""
    template = (
        "<div class=qz><article><h1>{title}</h1>{body}<div class=legal>{slogan}</div>"
    )
    return [make_page(template, host, -n) for n in range(1, n_pages + 1)]


def test_removes_boilerplate_from_rare_layout_on_large_host(spark):
    cases = [
        make_page(CLASSLESS_TEMPLATE, "a.example", page_id) for page_id in range(600)
    ]
    rows, expected = zip(
        *cases,
        *make_disclaimer_pages("a.example", 3),
        *make_disclaimer_pages("b.example", 3),
    )
    assert_same_rows(extract_main_text(make_table(spark, rows, PAGES_SCHEMA)), expected)


@pytest.mark.usefixtures("as_if_large")
def test_large_tree_join_attaches_only_matching_nodes_to_each_page(spark):
    sections = [
        f"<div class=q{random_text(seed, 1)}>{OBFUSCATED_TEMPLATE}"
        for seed in range(120)
    ]
    cases = [
        make_page(sections[page_id // 3], "a.example", page_id)
        for page_id in range(360)
    ]
    cases += make_disclaimer_pages("a.example", 3) * 2 + make_disclaimer_pages(
        "b.example", 3
    )
    rows, expected = zip(*cases, make_page(SEMANTIC_TEMPLATE, "", 0))
    pages = make_table(spark, rows, PAGES_SCHEMA)
    assert_same_rows(extract_main_text(pages), expected)
    nodes = build_style_trees(pages)
    max_nodes_per_page = (
        _with_trees(_with_sites(pages), nodes).selectExpr("max(size(tree))").first()[0]
    )
    assert nodes.count() > 1_000 and max_nodes_per_page < 20


def test_node_importance_equals_entropy(spark):
    html = "<h1>same</h1><h2>{half}</h2><p>an article, number {number}</p>{extra}"
    rows = [
        (
            n,
            f"http://user@A.example:{n}/",
            html.format(half=n % 2, number=n, extra="<pre>" * (n // 6)),
        )
        for n in range(8)
    ]
    layout_entropy = -(0.75 * math.log(0.75, 8) + 0.25 * math.log(0.25, 8))
    assert_same_rows(
        build_style_trees(make_table(spark, rows, PAGES_SCHEMA)).select(
            "n_pages", "content", "presentation"
        ),
        [
            (8, 1.0, round(layout_entropy, 6)),
            (8, 0.0, 0.0),
            (8, 0.333333, 0.0),
            (8, 1.0, 0.0),
        ],
    )


def test_handles_empty_input(spark):
    assert collect_rows(extract_main_text(make_table(spark, [], PAGES_SCHEMA))) == []
