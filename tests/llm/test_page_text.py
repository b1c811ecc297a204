import html
import random
import re
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.alignment import longest_common_subsequence
from riskloom.llm.html_lines import extract_text_lines
from riskloom.llm.page_text import extract_main_text
from riskloom.llm.queries import page_main_text
from tests.helpers import read_table_rows
from tests.llm.corpora import create_df, in_order, random_text, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(site, lines):
    """Build a synthetic page without semantic markup, so the article can only be found by diffing pages."""
    article = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}" for line in lines[1:])
    return f"<div>{site} today</div><div><p>All about {site}</div><div>{article}</div><p>&copy; {site}</p>"


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14)
)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    positions = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[position] in remaining for position in positions)


@pytest.mark.parametrize("n_kinds", [1, 2, 7, 60, 2000])
def test_alignment_of_pages_with_rare_and_frequent_lines(n_kinds):
    rng = random.Random(n_kinds)
    weights = [1 / rank for rank in range(1, n_kinds + 1)]
    left, right = (
        rng.choices(range(n_kinds), weights, k=size) for size in (1500, 1100)
    )
    lengths = np.zeros(len(right) + 1, int)
    for line in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + np.equal(right, line))
        )
    positions = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lengths[-1]
    assert all(left[position] in remaining for position in positions)


def test_alignment_of_very_long_pages():
    lines = list(range(200_000))
    assert (
        longest_common_subsequence(lines, lines[150_000:] + lines[:150_000])
        == lines[:150_000]
    )
    assert len(longest_common_subsequence([0, 1] * 20_000, [1, 0] * 20_000)) == 39_999


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("<p>a &amp;amp; <b>b</b>c\n d<br>e", ["a &amp; bc d", "e"]),
        (
            "<title>t</title><script>x='</p>'</script><STYLE>p{}</STYLE><!-- <p>no --> yes",
            ["yes"],
        ),
        ("<p title='a>b'>1 < 2 <button>Buy</button>&#x263A;</i></div>", ["1 < 2 ☺"]),
        ("<ul><li>a<li>b</ul>c<p class='cut", ["a", "b", "c"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("<b>" * 50_000 + "<a x='" * 50_000, []),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(7),
)
def test_extracts_lines_from_malformed_html(source, expected):
    assert [line.text for line in extract_text_lines(source)] == expected


def test_diffing_alone_extracts_articles_across_range_boundaries(spark, many_tasks):
    pages, expected = [], []
    for page_id in range(600):
        host, section = (
            ("big", page_id % 3) if page_id < 400 else (f"small{page_id // 2}", 0)
        )
        # All articles share one line, and some are duplicates of the adjacent article.
        seed = page_id - 3 if page_id < 400 and page_id % 50 == 4 else page_id
        lines = [f"Title {seed}", "As everybody says.", random_text(seed, 30)]
        url = f"https://{host}.example/{section}/{page_id:03d}"
        pages.append((page_id, url, make_non_semantic_page(f"{host} {section}", lines)))
        expected.append((page_id, "\n".join(lines), 3, 0))
    result_df = extract_main_text(create_df(spark, pages, PAGES_SCHEMA))
    assert collect_tuples(
        result_df, "page_id", "text", "n_shared_lines", "n_marked_lines"
    ) == in_order(expected)


def test_diffs_every_page_in_long_run_of_duplicates(spark, many_tasks):
    story = ["Story", random_text(1, 30)]
    other = ["Other", random_text(2, 30)]
    # Synthetic recrawls: exact duplicates, pages with different boilerplate, and pages that add a line to the original.
    crawls = [("a", story, "")] * 300 + [("a", other, "")]
    crawls += [("b", other, "")] + [
        ("b", story, f"<aside>Visitor {i}</aside>") for i in range(9)
    ]
    crawls += [("c", story, "")] + [
        ("c", [*story, random_text(3 + i, 30)], "") for i in range(4)
    ]
    crawls += [("c", other, "")]
    pages = [
        (
            page_id,
            f"http://{host}.example/{page_id:03d}",
            make_non_semantic_page(host, lines) + boilerplate,
        )
        for page_id, (host, lines, boilerplate) in enumerate(crawls)
    ]
    expected = [
        (page_id, "\n".join(lines), 3) for page_id, (_, lines, _) in enumerate(crawls)
    ]
    result_df = extract_main_text(create_df(spark, pages * 2, PAGES_SCHEMA))
    assert collect_tuples(result_df, "page_id", "text", "n_shared_lines") == in_order(
        expected * 2
    )


def test_removes_unmarked_ads_and_comments_but_keeps_split_article(spark):
    def make_test_case(page_id):
        # Synthetic page with an ad above the title and comments below a template heading.
        first, second, ad, comment = (
            random_text(10 * page_id + i, 30 - i) for i in range(4)
        )
        article = f"<h1>T{page_id}</h1><div class=a><p>{first}</div><div>Sign up</div><div class=a><p>{second}</div>"
        source = f"<div>{ad}</div><div>{article}</div><div><h3>Your say</h3><div class=c><p>{comment}</div></div>"
        return (page_id, f"http://a.example/{page_id}", source), (
            page_id,
            f"T{page_id}\n{first}\n{second}",
        )

    pages, expected = zip(*map(make_test_case, range(3)))
    assert collect_tuples(
        extract_main_text(create_df(spark, pages, PAGES_SCHEMA)), "page_id", "text"
    ) == list(expected)


def test_edge_case_rows_and_unpaired_pages(spark):
    # Synthetic page with every type of boilerplate.
    boilerplate_page = (
        "<body class='has-sidebar'><header>Site</header><div><a href=/>Home</a> | <a href=/b>More</a></div>"
        "<div id='cookie-notice'>We use cookies</div><div class='wrap with-sidebar'><h1>Title</h1><p>Body</p></div>"
        "<aside>Side</aside><form>Search</form><div class='comments'><article><p>First!</article></div>"
        "<p hidden>Secret</p><footer>Foot</footer>"
    )
    long_article = [f"line {i}" for i in range(30_000)]
    pages = [
        (1, "http://a.example/1", None),
        (2, "http://a.example/2", ""),
        (None, None, boilerplate_page),
        (3, "", "plain"),
    ]
    pages += [(4, "http://b.example/", boilerplate_page)] * 2 + [
        (5, "not a url", "<article><header><h1>é😀</article>Else")
    ]
    pages += [
        (6, "http://c.example/1", make_non_semantic_page("c", long_article)),
        (7, "//C.example/2", make_non_semantic_page("c", ["x"])),
    ]
    texts = [
        "",
        "",
        "Title\nBody",
        "plain",
        "Title\nBody",
        "Title\nBody",
        "é😀",
        "\n".join(long_article),
        "x",
    ]
    actual = collect_tuples(
        extract_main_text(create_df(spark, pages, PAGES_SCHEMA)),
        "page_id",
        "url",
        "text",
        "n_chars",
    )
    assert actual == in_order(
        (*page[:2], text, len(text)) for page, text in zip(pages, texts)
    )


def test_empty_table(spark):
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA)).count() == 0


def test_query_returns_article_element_text(spark, small_data):
    def extract_article(source):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"<article>(.*)</article>", source, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    expected = in_order(
        (row["page_id"], extract_article(row["html"]))
        for row in read_table_rows(small_data, "pages")
    )
    assert (
        collect_tuples(page_main_text(spark, small_data), "page_id", "text") == expected
    )
