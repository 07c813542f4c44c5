"""The pages, hosts and reader comments generated in these tests are synthetic."""

from __future__ import annotations

import html
import re

import pytest

from gaugehouse.llm.extraction import extract_main_text
from gaugehouse.llm.html_blocks import FURNITURE, extract_blocks
from gaugehouse.llm.plans import extract_articles
from tests.llm.support import prose, sample_rows, with_conflicting_columns
from tests.support import make_df, get_physical_plan, to_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def make_html_paragraphs(*texts: str) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


def extract_page_texts(spark, html_pages: list[str], **options) -> list[str]:
    pages = [
        (n, f"https://Site.example:80/{n}", page) for n, page in enumerate(html_pages)
    ]
    result_df = extract_main_text(make_df(spark, pages, PAGES_SCHEMA), **options)
    return [text for _, text in to_sorted_tuples(result_df, "page_id", "text")]


def test_extracts_exact_sample_articles_and_parses_once(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    expected = [
        (row["page_id"], extract_article_text(row["html"]))
        for row in sample_rows(sample_dir, "pages")
    ]
    result_df = extract_articles(spark, sample_dir)
    assert to_sorted_tuples(result_df, "page_id", "text") == sorted(expected)
    assert (
        get_physical_plan(result_df)
        .split("== Initial Plan ==")[0]
        .count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize("group_bytes", [2**21, 4000])
def test_detects_boilerplate_by_repetition_regardless_of_group_size(
    strained_spark, group_bytes
):
    articles = [
        [prose(4, n), prose(30, (n, 1)), "The.", prose(20, (n, 2))] for n in range(40)
    ]
    for article in articles[5:]:
        del article[2]
    pages = [
        f"<div>Home</div><div>{prose(40, 'top')}</div><div>{make_html_paragraphs(*article)}</div>"
        f"<div>{prose(25, ('section', n % 5))}</div><div>{prose(12, 'end')} day {n}</div>"
        for n, article in enumerate(articles)
    ]
    actual = extract_page_texts(strained_spark, pages, group_bytes=group_bytes)
    assert actual == ["\n\n".join(article) for article in articles]


@pytest.mark.parametrize("group_pages", [128, 4])
def test_removes_small_section_boilerplate_but_preserves_duplicate_articles(
    spark, group_pages
):
    seeds = [*range(115), *[115] * 5]
    articles = [
        [prose(size, (seed, size)) for size in (9, 40, 30, 10)] for seed in seeds
    ]
    pages = [
        f"<h1>{title}</h1><div>{make_html_paragraphs(first_para, second_para)}<ul><li>{item}</ul></div>"
        f"<div>{prose(25, ('section', n % 20))}</div>"
        for n, (title, first_para, second_para, item) in enumerate(articles)
    ]
    actual = extract_page_texts(spark, pages, group_pages=group_pages)
    assert actual == ["\n\n".join(article) for article in articles]


def test_removes_inline_boilerplate_but_preserves_quotations(spark):
    boilerplate = prose(12, "plug")
    quotation = prose(60, "quotation")
    parts = [(prose(10, n), quotation if n < 4 else prose(10, -n)) for n in range(12)]
    pages = [
        f"<article><p>{before} {boilerplate} {after}</article>"
        for before, after in parts
    ]
    assert extract_page_texts(spark, pages) == [" ".join(part) for part in parts]


def test_extracts_untagged_article_from_title_to_trailing_boilerplate(spark):
    articles = [
        [prose(4, n), prose(60, (n, 1)), prose(30, (n, 2)), prose(9, -n)]
        for n in range(3)
    ]
    pages = [
        f"<div class=a>{prose(9, (title, 'ad'))}</div><h1>{title}</h1><div class=b><p>{first_para}</div>"
        f"<div class=c>Keep reading</div><div class=b><p>{second_para}<ul><li>{item}</ul></div>"
        f"<h3>Your views</h3><div class=d><p>{prose(40, (title, 'comment'))}</div>"
        for title, first_para, second_para, item in articles
    ]
    assert extract_page_texts(spark, pages) == [
        "\n\n".join(article) for article in articles
    ]


def test_preserves_duplicate_articles(spark):
    bodies = [prose(50, n // 2) for n in range(6)]
    pages = [
        f"<div>{prose(80, 'top')}</div><div>{make_html_paragraphs(body)}</div>"
        for body in bodies
    ]
    assert extract_page_texts(spark, pages) == bodies
    assert (
        extract_page_texts(spark, [f"<p>Menu<main>{bodies[0]}</main>"] * 12)
        == [bodies[0]] * 12
    )


def test_removes_non_repeating_boilerplate_by_markup(spark):
    page = """<body class="has-sidebar"><header><h1>Site</h1></header>
        <div id="cookieNotice">Ok?</div>
        <div><a href="/a">One</a> | <a href="/b">Two more</a></div><div class="page has-sidebar">
        <article><header><h1>Title</h1><span>By someone</span></header><p>Body <a href=x>link</a>
        <div class="ad-slot">Buy</div><p hidden>Secret<p>End<button>Like</button></article></div>
        <section class="comments"><article><p>Nice post</article></section><aside>More</aside>"""
    assert extract_page_texts(spark, [page]) == ["Title\n\nBody link\n\nEnd"]


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<P>a&amp;b &lt;p&gt;&#x41;\n\t c<B>d</B></p>e", ["a&b <p>A cd", "e"]),
        ("a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        ("<script>'<p>x</p>'</script><!-- <p>y --><p title='>'>1 < 2", ["1 < 2"]),
        ("</div></b><ul><li class=ad>x<li>y</ul><svg/>z<a href=", ["y", "z"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<div><b>" * 50_000 + "deep", ["deep"]),
    ],
    ids=range(7),
)
def test_parser_tolerates_malformed_html(page, expected):
    assert [
        block.text for block in extract_blocks(page) if block.zone != FURNITURE
    ] == expected


def test_handles_edge_cases(spark):
    long_text = prose(400_000)
    duplicate_page = (4, "http://b.example", f"<p>{prose(20)}<div>{prose(9, 1)}")
    pages = [
        (None, None, "<p>a"),
        (1, None, "<p>a"),
        (2, "%%", None),
        (3, "", ""),
        duplicate_page,
        duplicate_page,
    ]
    pages.append((5, "http://c.example", make_html_paragraphs(long_text)))
    pages_df = with_conflicting_columns(
        make_df(spark, pages, PAGES_SCHEMA), "host", "text", "group"
    )
    assert to_sorted_tuples(extract_main_text(pages_df), "page_id", "text") == [
        (None, "a"),
        (1, "a"),
        (2, ""),
        (3, ""),
        *[(4, f"{prose(20)}\n\n{prose(9, 1)}")] * 2,
        (5, long_text),
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
