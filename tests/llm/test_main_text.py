"""Test main-text extraction based on per-host repetition and markup. The sites and reader comments are synthetic."""

import html
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from submart.llm.html_blocks import Zone, extract_text_blocks
from submart.llm.main_text import ExtractionSettings, extract_main_text
from submart.llm.queries import page_main_text
from submart.llm.suffixes import sort_suffixes
from tests.comparing import assert_rows
from tests.llm.corpus import LONG_TEXT, generate_text, with_clashing_columns
from tests.sources import create_dataframe

TEMPLATE = (
    "<div><div>Home</div><div>About us</div></div><div class='x1'>{advert}</div>"
    "<div><h1>{title}</h1><p>{first}</p><p>Read on below</p><p>{second}</p></div>"
    "<div>All of this site is the property of its made-up owners, who updated it on day {day}</div>"
)


def run_extraction(spark, rows, settings=ExtractionSettings()):
    pages = with_clashing_columns(
        create_dataframe(spark, rows, "page_id long, url string, html string")
    )
    return extract_main_text(pages, settings).select("page_id", "text")


def make_non_semantic_page(seed: int) -> tuple[str, str]:
    """Return an HTML page with no semantic markup hints, and its expected article text."""
    parts = {
        "title": generate_text(3 * seed, 5),
        "first": generate_text(3 * seed + 1, 40),
        "second": generate_text(3 * seed + 2, 30),
    }
    return TEMPLATE.format(
        advert=generate_text(-(10**6) - seed % 5, 12), day=seed, **parts
    ), "\n\n".join(parts.values())


@pytest.mark.parametrize("depth", [1, 2, 5, 8, 300])
def test_suffix_array_sorts_and_groups_prefixes(depth):
    tokens = random.Random(depth).choices(range(3), [8, 1, 1], k=200)
    suffixes, ranks = sort_suffixes(np.array(tokens), 1, depth)
    prefixes = [tokens[start : start + depth] for start in range(len(tokens))]
    assert [prefixes[start] for start in suffixes] == sorted(prefixes)
    assert ranks.tolist() == [sorted(prefixes).index(prefix) for prefix in prefixes]


def test_extracts_articles_from_partitioned_host_using_only_repetition(spark):
    site = [make_non_semantic_page(seed) for seed in range(400)]
    rows = [
        (n, f"https://{'News' if n % 2 else 'news'}.test:8{n % 3}/{n}", page)
        for n, (page, _) in enumerate(site)
    ]
    result = run_extraction(
        spark, rows, ExtractionSettings(use_markup=False, part_pages=100)
    )
    assert_rows(result, [(n, article) for n, (_, article) in enumerate(site)])


@pytest.mark.parametrize(
    "settings",
    [
        ExtractionSettings(),
        ExtractionSettings(part_pages=4, sweeps=1),
        ExtractionSettings(part_bytes=2000, bucket_suffixes=100, sweeps=2),
    ],
    ids=["large parts", "few pages", "few bytes"],
)
def test_host_partitioning_does_not_affect_extracted_text(spark, settings):
    rows, expected = [], []
    for n in range(120):
        article = generate_text(n, 40)
        rare_advert = generate_text(1000 + n // 2, 12)
        rows.append(
            (n, "//rotating.test", f"<p class=a>{article}<p class=b>{rare_advert}")
        )
        # The comment is longer than the article on a third of the pages, so finding the main content needs host-wide statistics.
        comment = generate_text(2000 + n, 10 if n % 3 else 80)
        rows.append(
            (
                200 + n,
                "//areas.test",
                f"<div class=a>{article}</div><div class=b>{comment}</div>",
            )
        )
        expected += [(n, article), (200 + n, article)]
    assert_rows(run_extraction(spark, rows, settings), expected)


def test_article_duplicated_on_a_third_of_pages_is_not_boilerplate(spark):
    site = [make_non_semantic_page(seed if seed % 3 else 0) for seed in range(60)]
    rows = [
        (n, f"//news.test/{n}", page.replace("day 0", f"day {n}"))
        for n, (page, _) in enumerate(site)
    ]
    assert_rows(
        run_extraction(spark, rows),
        [(n, article) for n, (_, article) in enumerate(site)],
    )


def test_removes_unique_adverts_and_comments_without_class_name_hints(spark):
    rows, expected = [], []
    for n in range(20):
        title, lead, paragraph, item = (
            generate_text(4 * n + part, num_words)
            for part, num_words in enumerate((5, 15, 9 + 4 * n, 4))
        )
        comments = "".join(
            f"<div class=e><p>{generate_text(500 + 9 * n + i, 20)}</p></div>"
            for i in range(9)
        )
        page = (
            f"<div class=a>{generate_text(900 + n, 12)}</div><div class=b><div class=t><h1>{title}</h1></div><p>{lead}</p>"
            f"<div class=c><p>{paragraph}</p><div><ul><li>{item}</ul></div></div><div class=d>{comments}</div></div>"
        )
        rows.append((n, f"http://plain.test/{n}", page))
        expected.append((n, "\n\n".join([title, lead, paragraph, item])))
    assert_rows(run_extraction(spark, rows), expected)


def test_extracts_article_despite_long_comment_or_enclosing_form(spark):
    paragraphs = [generate_text(n, 20) for n in range(4)]
    article = "<p>" + "<p>".join(paragraphs)
    comment = f"<div class=b><p>{generate_text(9, 50)}</div>"
    pages = [
        f"<div class=a>{article}</div>{comment}",
        f"<form>Search<article>{article}</article></form>",
    ]
    result = run_extraction(
        spark, [(n, f"//site{n}.test", page) for n, page in enumerate(pages)]
    )
    assert_rows(result, [(n, "\n\n".join(paragraphs)) for n in range(2)])


def test_preserves_text_shared_by_duplicate_pages_quotations_and_other_hosts(spark):
    shared_text = generate_text(1, 30)
    unique_texts = [generate_text(10 + n, 30) for n in range(4)]
    rows = [
        (n, f"http://{host}.test/{n}", f"<p>{shared_text}</p>")
        for n, host in enumerate("aabc")
    ]
    rows += [
        (10 + n, "http://d.test", f"<article><p>{shared_text}<p>{text}</article>")
        for n, text in enumerate(unique_texts)
    ]
    expected = [(n, shared_text) for n in range(4)] + [
        (10 + n, f"{shared_text}\n\n{text}") for n, text in enumerate(unique_texts)
    ]
    assert_rows(run_extraction(spark, rows), expected)


def test_removes_line_repeated_in_every_article_of_a_host(spark):
    rows = [
        (
            n,
            "//e.test/",
            f"<article><p>{generate_text(n, 30)}<p>Like this story?</article>",
        )
        for n in range(12)
    ]
    assert_rows(
        run_extraction(spark, rows), [(n, generate_text(n, 30)) for n in range(12)]
    )


def test_removes_boilerplate_but_preserves_article_versions_on_small_hosts(spark):
    pages = [
        (
            "notice",
            f"<article><p>{generate_text(n, 30)}<p>Like this story?</article>",
            generate_text(n, 30),
        )
        for n in range(3)
    ]
    for n in range(6):
        pages.append(
            (
                "adverts",
                f"<main><p>{generate_text(n, 30)}<p class=x>{generate_text(50 + n // 2, 12)}</main>",
                generate_text(n, 30),
            )
        )
    for n in range(2):
        pages.append(
            (
                "versions",
                f"<article><p>{generate_text(0, 30)}<p>Take {n}</article>",
                f"{generate_text(0, 30)}\n\nTake {n}",
            )
        )
        verses = [
            generate_text(20 + n, 30),
            "Sing it again",
            generate_text(30 + n, 30),
            "Sing it again",
        ]
        pages.append(
            ("refrain", "<article><p>" + "<p>".join(verses), "\n\n".join(verses))
        )
    result = run_extraction(
        spark, [(n, f"//{host}.test", page) for n, (host, page, _) in enumerate(pages)]
    )
    assert_rows(result, [(n, text) for n, (*_, text) in enumerate(pages)])


def test_extracts_article_from_single_page_host_using_markup(spark):
    page = """<!DOCTYPE html><HTML><head><title>Title</title><style>p{}</style><script>a="</p><p>";</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/?a>b">Menu</a></nav>
    <div id="cookie-notice">We use cookies</div><main><article><header><h1>Fish &amp; chips</h1><p>By Ann</header>
    <p>One  <b>bo</b>ld\n word<br>and&nbsp;1 < 2 &lt;p&gt;<button>Share</button><!-- <p>hidden -->
    <div class="ad-slot">Buy</div><ul><li>First<li><a href=x>Second</a></ul><p style="display: none">Unseen</p>
    <form>Your address</form><section id="comments"><article>Nice one</article></section></article>
    <aside>Elsewhere</aside></main><footer>Imprint</footer>"""
    article = "Fish & chips\n\nOne bold word and 1 < 2 <p>\n\nFirst\n\nSecond"
    assert_rows(run_extraction(spark, [(1, "http://f.test", page)]), [(1, article)])


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
        ("<b><p>one</b> two</p></div>three", ["one two", "three"]),
        ("<head><meta charset=x><p>unclosed<script>var a", ["unclosed"]),
        (
            "<table><tr><td class=ad>a<td>b<tr><td>c</table><p>d<a href='",
            ["b", "c", "d"],
        ),
        (
            "<p><a href=a>Only</a> | <a href=b>links</a><p>Text with <a href=c>one</a>",
            ["Text with one"],
        ),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65;", ["\ufffd A"]),
    ],
    ids=["deep", "misnested", "cut off", "implied ends", "links", "endless numbers"],
)
def test_handles_malformed_html(page, texts):
    assert [
        block.text
        for block in extract_text_blocks(page)
        if block.zone != Zone.FURNITURE
    ] == texts


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "no url", "plain"),
        (4, "http://g.test", f"<p>{LONG_TEXT}"),
    ]
    rows += [(5, "http://h.test", "<p>The same row again</p>")] * 30
    expected = [(1, ""), (2, ""), (None, "plain"), (4, LONG_TEXT)] + [
        (5, "The same row again")
    ] * 30
    assert_rows(run_extraction(spark, rows, ExtractionSettings(part_pages=4)), expected)
    assert run_extraction(spark, []).collect() == []


def test_report_matches_reference_on_sample_data(spark, large_source):
    expected = []
    for page in pq.read_table(f"{large_source}/pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(page_main_text(spark, large_source).drop("n_repeated_blocks"), expected)
