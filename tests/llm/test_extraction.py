"""Tests for main text extraction from HTML. All pages and sites are synthetic."""

import math
import random

import pytest

from claimloom.llm.extraction.dom import parse
from claimloom.llm.extraction.style_tree import (
    extract_main_text,
    parse_pages,
    build_site_style_tree,
)
from claimloom.operators import joins
from claimloom.operators.lookups import create_literal_table
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows


def run_extraction(spark, cases, **options):
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    pages = create_literal_table(
        spark, "page_id long, url string, html string", rows + rows[:1]
    )
    texts = extract_main_text(
        with_conflicting_columns(pages, "text", "host", "keys"), **options
    )
    return [text for _, text in collect_sorted_rows(texts, "page_id", "text")[1:]]


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a<b>b\n c</b>&nbsp; d&amp;&#233;<br>e<p>f", ["ab c d&é e", "f"]),
        (
            "<script>'</p>x'</script><STYLE>y</style><!-- <p>z --><title>t</title>a",
            ["a"],
        ),
        ("<p title='a>b'>1 < 2 &lt;i&gt;</p><p", ["1 < 2 <i>"]),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul><table><tr><td>e<td>f</table>",
            list("abcdef"),
        ),
        ("<p>a<button>x</button><span hidden>y<i>z</i></span><svg/>b", ["ab"]),
        ("<b><p>a</b>b</p></div>c<hr>d", ["ab", "c", "d"]),
        ("<div>" * 5000 + "deep&#" + "9" * 5000, ["deep\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(7),
)
def test_parses_text_blocks_from_valid_and_malformed_html(html, blocks):
    assert [text for _, text, _ in parse("example.org", html)[1]] == blocks


def test_entropy_detects_boilerplate_without_semantic_markup(scattered, monkeypatch):
    monkeypatch.setattr(joins, "STORED_BROADCAST_LIMIT_BYTES", 0)
    rng, cases = random.Random(0), []
    slogans = [generate_text(rng, 2) for _ in range(3)]
    terms = generate_text(rng, 40)
    for i in range(40):
        title = generate_text(rng, 1)
        paragraphs = [generate_text(rng, 3) for _ in range(1 + i % 4)]
        paragraphs += ["A saying that many articles quote."] * (i % 5 == 0)
        body = f"<h2>{title}</h2><div class=k>Read us daily.</div><p>{'<p>'.join(paragraphs)}"
        teasers = f"<ul><li><a href=x>{generate_text(rng, 1)}</a></ul>"
        sections = [
            rng.choice(slogans),
            body,
            teasers,
            f"<p>{terms}</p><div>Day {i}</div>",
        ]
        for host, layout in (
            ("www.a.example", sections),
            ("b.example:80", sections[::-1]),
        ):
            html = "".join(f"<div>{section}</div>" for section in layout)
            cases.append((f"https://{host}/{i}", html, "\n".join([title, *paragraphs])))
    assert run_extraction(scattered, cases, trust_markup=False) == [
        text for *_, text in cases
    ]


@pytest.mark.parametrize("container", ["article", "div"])
def test_text_repeated_on_few_pages_of_large_site_is_not_boilerplate(spark, container):
    rng, cases, num_pages = random.Random(3), [], 3000

    def make_repeated_texts(num_sentences):
        texts = [
            text
            for i in range(400)
            for text in [generate_text(rng, num_sentences)] * (5 + i % 6)
        ]
        texts += texts[:1] * (num_pages - len(texts))
        return rng.sample(texts, num_pages)

    terms = generate_text(rng, 20)
    for page_id, (story, *lines) in enumerate(
        zip(*map(make_repeated_texts, (10, 1, 1, 1, 2)))
    ):
        body = "<ul><li>{}<li>{}</ul><table><tr><td>{}</table><blockquote><p>{}</blockquote>"
        html = (
            f"<div>Read us daily.</div><{container}><h1>Dish {page_id}</h1><p>{story}"
            f"{body.format(*lines)}</{container}><div><p>{terms}</div>"
        )
        text = "\n".join([f"Dish {page_id}", story, *lines])
        cases.append((f"http://a.example/{page_id}", html, text))
    texts = run_extraction(spark, cases)
    assert (
        sum(text == case[2] for text, case in zip(texts, cases, strict=True))
        == num_pages
    )


@pytest.mark.parametrize("repeats", [5, 50, 1000])
def test_content_importance_uses_exact_page_counts(spark, repeats):
    rows = [
        (page_id, "a.example", f"<h1>Page {page_id}</h1><p>Text {page_id // repeats}")
        for page_id in range(1000)
    ]
    trees = parse_pages(
        create_literal_table(spark, "page_id long, url string, html string", rows)
    )
    importance_by_key = dict(
        collect_sorted_rows(build_site_style_tree(trees), "key", "content")
    )
    paragraph_key = trees.first()["keys"][-1]
    assert importance_by_key[paragraph_key] == pytest.approx(
        1 - math.log(repeats, 1001), abs=1e-6
    )


def test_handles_generated_class_names_and_drops_comments_under_repeated_heading(spark):
    rng, cases = random.Random(2), []
    for page_id in range(12):
        title = generate_text(rng, 1)
        story = generate_text(rng, 12)
        comments = "".join(
            f"<div class=c4><p>{generate_text(rng, 9)}</div>"
            for _ in range(page_id % 4)
        )
        html = (
            f"{'<div class=c1>Closed on Sundays.</div>' * (page_id % 2)}"
            f"<div class=x3ad9 id=post{page_id}><h1>{title}</h1><p>{story}<p class=c5>Print</div>"
            f"<div class=c2><h3>Have your say</h3>{comments}</div><div class=c3>Imprint</div>"
        )
        cases.append((f"http://a.example/{page_id}", html, f"{title}\n{story}"))
    assert run_extraction(spark, cases) == [text for *_, text in cases]


def test_handles_single_page_sites_duplicates_and_edge_case_rows(spark):
    rng = random.Random(1)
    story = generate_text(rng, 6)
    extra_text = generate_text(rng, 30)
    long_text = generate_text(rng, 30_000)
    semantic_html = (
        "<body class='has-sidebar'><form>"
        "<header><h1>Site</h1></header><nav><a href=/>Home</a></nav>"
        "<div id=cookieNotice>We use cookies.</div><article><header><h1>Title</h1></header>"
        f"<p>{story}<div class='ad-slot'>Buy</div><p>{extra_text}<p><a href=x>Source</a></p>"
        "<footer>Tags</footer></article><div>Imprint</div><aside>More</aside></form>"
    )
    html_with_comments = f"<div><p>{story}</div><ol class=comment-list><li><article>{extra_text}</article></ol>"
    cases = [
        ("http://one.example", semantic_html, f"Title\n{story}\n{extra_text}\nSource"),
        ("http://two.example", html_with_comments, story),
        *[
            (
                "http://copies.example",
                f"<div><h1>Same</h1><p>{story}</div>",
                f"Same\n{story}",
            )
        ]
        * 12,
        (
            "http://bare.example",
            "<nav>Home</nav><article></article><div class=ad>Buy</div>",
            "",
        ),
        ("http://long.example", f"<p>{long_text}", long_text),
        (None, "\N{BOM}plain text", "plain text"),
        ("", None, ""),
        ("::", "", ""),
    ]
    assert run_extraction(spark, cases) == [text for *_, text in cases]


def test_empty_table(spark):
    assert run_extraction(spark, []) == []
