import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labourpanel.llm import queries
from labourpanel.llm.markup import Page, main_text
from labourpanel.llm.site_templates import extract_main_text
from tests.llm.support import text
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    create_dataframe,
    collect_tuples,
)

PAGES_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = text(1, 80)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("", ""),
        ("just  text", "just text"),
        (
            "<p>a &amp;amp; b&nbsp;\n c &#x1D4B3; 1 < 2<P>d<b>e</b> <a href='>'>f</a>",
            "a &amp; b c 𝒳 1 < 2\nde f",
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>x --><p>kept<script>cut off",
            "kept",
        ),
        ("<nav>n</nav><footer>f</footer>", ""),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>a<footer>f</footer></article>",
            "T\na",
        ),
        (
            "<article><p>a<div class='ad-slot'>x</div><p hidden>y<p>b<form>z</form><div id=comments>c</div>",
            "a\nb",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table><pre>f\n g</pre>",
            "a\nb\nc\nd\ne\nf g",
        ),
        (
            f"<form><div class='has-sidebar'><h1>T</h1><p>{LONG_TEXT}</div></form>",
            f"T\n{LONG_TEXT}",
        ),
        (
            f"<div><a href=1>one</a> | <a href=2>two</a></div><div><p>{LONG_TEXT}<p>b</div><div>c</div>",
            f"{LONG_TEXT}\nb",
        ),
        (
            f"<aside><article>{LONG_TEXT}</article></aside><main><h1>T</h1><p>a</main>",
            "T\na",
        ),
        (
            f"<div><h1>T</h1><section><p>{LONG_TEXT}</section><section><p>b</section></div><div>c</div>",
            f"T\n{LONG_TEXT}\nb",
        ),
        (
            f"<table><tr><td><a href=1>home</a><td>{LONG_TEXT}<br><br>b<td>c</table>",
            f"{LONG_TEXT}\nb",
        ),
        (
            "<div class=topnav>n</div><div class=post><header><h1>T</h1></header><p>a<p class=cookieBar>c",
            "T\na",
        ),
        (
            f"<div class='text sidebar-right'><h1>T</h1><p>a</div><div class=commentlist><p>{LONG_TEXT}</div>",
            "T\na",
        ),
        (
            "<article><h2 id=related-work>Related</h2><pre>x <span class=comment># y</span></pre>",
            "Related\nx # y",
        ),
        (
            f"<article><h1>T</h1><p>a<div><b>Sponsored</b>x</div><p>b<div><h3>2 comments</h3><p>{LONG_TEXT}</div>",
            "T\na\nb",
        ),
        (
            f"<div><div><h1>T</h1><p>{LONG_TEXT}</div><div><p>{LONG_TEXT}<p>end</div></div>x",
            f"T\n{LONG_TEXT}\n{LONG_TEXT}\nend",
        ),
        (
            f"<div><section><h1>T</h1><p>{LONG_TEXT}</section><section><p>b</section></div><div>c</div>",
            f"T\n{LONG_TEXT}\nb",
        ),
        (
            f"<div class=a><h1>T</h1><p>{LONG_TEXT}</div><div><div class=c><p>{LONG_TEXT}<p>{LONG_TEXT}</div></div>",
            f"T\n{LONG_TEXT}",
        ),
        (f"<form><h2>T</h2><p>{LONG_TEXT}</form>", f"T\n{LONG_TEXT}"),
        pytest.param(
            f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd", id="endless references"
        ),
        pytest.param(
            "<div>" * 9000 + "<blockquote>" * 20_000 + "deep" + "</span>" * 20_000,
            "deep",
            id="deep",
        ),
    ],
)
def test_extracts_main_text_from_single_page(page, expected):
    assert main_text(Page(page)) == expected


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <h1> <a> <li> <td> <main> <article> <nav> <br> < > x".split()
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    page = Page("".join(fragments))
    for template in ((), page.subtrees()[::2], page.subtrees()):
        extracted = main_text(page, template, template[::2])
        assert not extracted or all(
            line and line == line.strip() for line in extracted.split("\n")
        )


def test_fully_duplicated_article_is_not_treated_as_template():
    page = Page("<div>Seen 3 times</div><article><h1>T</h1><p>a</p></article>")
    article_hashes = Page("<article><h1>T</h1><p>a</p></article>").subtrees()
    assert main_text(page, article_hashes, article_hashes) == "T\na"


def test_subtree_hashes_ignore_attributes_but_not_structure():
    hashes = [
        Page(page).subtrees()
        for page in ("<p id=1>a </p>", "<p id=2>a", "<div>a</div>")
    ]
    assert hashes[0] == hashes[1] != hashes[2]


def build_non_semantic_page(paragraphs):
    """Build a page with no semantic markup and more boilerplate than article text."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div><p>{LONG_TEXT}</p><p>{text(2, 90)}</p></div><div>{body}<p>Thanks for reading.</p></div><div>Imprint</div>"


def test_templates_are_detected_per_host(spark, without_broadcasts):
    articles = [
        [text(100 + n, 30), *(["Free to copy."] if n % 2 else [])] for n in range(12)
    ]
    articles += [articles[0]] * 40
    rows = [
        (n, f"https://A.example/{n}", build_non_semantic_page(article))
        for n, article in enumerate(articles)
    ]
    expected = [(n, "\n".join(article)) for n, article in enumerate(articles)]
    for page_id, url in [
        (60, "https://b.example/"),
        (61, None),
        (None, "no host"),
        (None, "no host"),
    ]:
        rows.append((page_id, url, f"<p>{LONG_TEXT}</p><p>Thanks for reading.</p>"))
        expected.append((page_id, f"{LONG_TEXT}\nThanks for reading."))
    rows += [
        (62, "https://a.example/", None),
        (63, "https://a.example/", build_non_semantic_page([])),
        (64, "", "<p>x" * 9000),
    ]
    expected += [(62, ""), (63, ""), (64, "\n".join("x" * 9000))]
    pages_df = create_dataframe(spark, PAGES_SCHEMA, rows).withColumns(
        {"host": F.lit(1), "text": F.lit(2)}
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == ["page_id", "url", "html", "host", "text"]
    assert_rows_equal(extracted_df.select("page_id", "text"), expected)


def test_section_templates_are_removed_only_within_their_section(
    spark, without_broadcasts
):
    notice = "<p>Translated by volunteers.</p>"
    results_box = "<div><h3>Results</h3><p>Two to one.</p></div>"
    rows, expected = [], []

    def add_pages(section, count, extra_html, expected_suffix=""):
        for n in range(len(rows), len(rows) + count):
            page = f"<article><h1>Title {n}</h1><p>{text(n)}</p>{extra_html}<p>Thanks for reading.</p></article>"
            rows.append((n, f"https://a.example{section}{n}?from=/de/{n}/", page))
            expected.append((n, f"Title {n}\n{text(n)}{expected_suffix}"))

    # The notice is on a quarter of the host's pages. The results box is on under 2%, both host-wide and in /de/.
    add_pages("/en/", 700, "")
    add_pages("/de/", 240, notice)
    add_pages("/de/sport/", 3, notice + results_box)
    add_pages("/de/sport/2024/05/", 1, notice + results_box)
    add_pages(
        "/en/sport/",
        1,
        notice + results_box,
        "\nTranslated by volunteers.\nResults\nTwo to one.",
    )
    add_pages("/", 1, notice, "\nTranslated by volunteers.")
    assert_rows_equal(
        extract_main_text(create_dataframe(spark, PAGES_SCHEMA, rows)).select(
            "page_id", "text"
        ),
        expected,
    )


def test_supplied_templates_without_sections_apply_to_entire_host(spark):
    notice_hashes = Page("<p>Notice</p>").subtrees()
    templates_df = spark.createDataFrame(
        [("a.example", notice_hashes, notice_hashes)], ["host", "frequent", "constant"]
    )
    urls = ["https://a.example", "https://a.example/de/x/1", "https://b.example/de/x/1"]
    pages_df = create_dataframe(
        spark,
        PAGES_SCHEMA,
        [(n, url, "<p>Own</p><p>Notice</p>") for n, url in enumerate(urls)],
    )
    extracted_df = extract_main_text(pages_df, templates_df).select("page_id", "text")
    assert_rows_equal(extracted_df, [(0, "Own"), (1, "Own"), (2, "Own\nNotice")])


def test_extracts_exact_article_text_from_sample_pages(spark):
    data_dir = get_data_dir("sf0.01")

    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = collect_tuples(queries.read_table(spark, data_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows_equal(queries.page_texts(spark, data_dir), expected)
