"""Test main-text extraction and boilerplate removal on synthetic HTML pages."""

import random
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pytest

from tests.llm.corpora import create_documents_df, random_text, with_conflicting_columns
from tests.support import assert_rows_equal
from tickerloom.llm import html_extraction
from tickerloom.llm.html_extraction import (
    TemplateThresholds,
    extract_main_text,
    extract_main_texts_locally,
    repeated_passages,
)
from tickerloom.llm.page_streams import suffix_array
from tickerloom.runtime import Workspace, new_scratch_path

PAGES_SCHEMA = "page_id long, url string, html string"


def make_article(seed):
    return [
        random_text(num_words, 10 * seed + num_words % 10) for num_words in (6, 41, 32)
    ]


def make_non_semantic_page(seed, tagline):
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    lines = [
        tagline,
        "Subscribe today and never miss a story",
        *make_article(seed),
        "Printed on recycled electrons only",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize("depth", [1, 2, 5, 8, 400])
def test_suffix_array_sorts_and_groups_by_prefix(depth):
    tokens = np.random.default_rng(0).integers(3, size=300)
    order, intervals = suffix_array(tokens, depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in order]
    assert prefixes == sorted(prefixes) and len(intervals) - 1 == len(set(prefixes))
    assert all(len(set(prefixes[start:end])) == 1 for start, end in pairwise(intervals))


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p> a \n\t b&nbsp;&amp;amp; &lt;c&gt; &#233;</p>", "a b &amp; <c> é"),
        (
            "<p>un<b>broken</b> <a href='x>y'>link</a> in prose<br>next<p>open",
            "unbroken link in prose\nnext\nopen",
        ),
        (
            '<title>t</title><script>"</p>"</script><STYLE>p{}</style><!-- <p>x --><p>1 < 2',
            "1 < 2",
        ),
        (
            "<p>seen<span hidden>not</span><button>press</button><p style='display: none'>not",
            "seen",
        ),
        (
            "<header>site</header><article><header><h1>Head</h1></header>Body<footer>by</footer></article>",
            "Head\nBody",
        ),
        (
            "<div class='has-sidebar'><h1>Head</h1><p>Long body<div id=sidebar>x</div></div>",
            "Head\nLong body",
        ),
        (
            "<article><h1>Head</h1></article><div class=comments><article>A much longer remark</article></div>",
            "Head",
        ),
        (
            "<div><a href=/>Home</a> <a href=/a>About</a></div><div><h1>Head</h1><p>The body</div><p>x",
            "Head\nThe body",
        ),
        (
            "<div><h1>Head</h1><p>A short body</div>"
            + "<div><p>Ann<p>Remark</div>" * 9,
            "Head\nA short body",
        ),
        (
            "<div><section><h1>Head</h1><p>Part one</section><section><p>Next</section></div>x",
            "Head\nPart one\nNext",
        ),
        ("<h1>Site</h1><main><p>One<p>Two</main><p>x", "One\nTwo"),
        (
            "<div>Buy now</div><div><p>No heading here<p>but text</div>",
            "No heading here\nbut text",
        ),
        (
            "<table><tr><td>a<td>b</table><ul><li>c<li>d</ul><form>e</form><aside>f</aside>",
            "a\nb\nc\nd",
        ),
        (
            "<article class='tag-social has-comments'>Body</article><div class=comments>A longer remark</div>",
            "Body",
        ),
        (
            "<div class=side-grid><article><h1>Head</h1></article></div><div class=comments>A remark</div>",
            "Head",
        ),
        (
            "<aside><article><h1>Teaser</h1></article></aside><div><h1>Head</h1><p>The body</div>",
            "Head\nThe body",
        ),
        (
            "<aside><article><h1>Teaser</h1></article></aside><div><h2>Head</h2><p>The body</div>",
            "Head\nThe body",
        ),
        (
            "<form><nav>Home</nav><article><h2>Head</h2><p>All in a form</article></form>",
            "Head\nAll in a form",
        ),
        (
            "<header><h1>Site</h1></header><nav>Home and away</nav><footer>Imprint</footer>",
            "",
        ),
        (
            "<article>Body<div class=commentList>Remark</div><div ID=GDPRNotice>Agree</div></article>",
            "Body",
        ),
        (
            "<article><h2 id=related-work>Related work</h2><p>Body</article>",
            "Related work\nBody",
        ),
        (
            "<article><p>Body<table class=share-price><tr><td>12 dong</table></article>",
            "Body\n12 dong",
        ),
        (
            "<main><p>Body</p><section id=side-effects>Few</section><div id=related-work>Ann</div>",
            "Body\nFew\nAnn",
        ),
        (
            "<div><h1>Head</h1><p>Body</p><div class=market-share>A third</div></div>",
            "Head\nBody\nA third",
        ),
        (
            "<article>Body<div id=related-reads><a href=/>More</a></div></article><div class=side-notes>x</div>",
            "Body",
        ),
        ("<article><h1>One</h1></article><article><h1>Two</h1></article>", "One"),
        ("<pre>x = 1 <span class='token comment'># one</span></pre>", "x = 1 # one"),
        (
            "<p>At <b class=share-price>12</b> dong<i class=ad>Buy</i><p> <i class=ad-label>Advert</i>",
            "At 12 dong",
        ),
        (
            "<p>Let <math><mi>x</mi></math> be <picture><source><img></picture>so<video>No player</video>",
            "Let x be so",
        ),
        ("<p>cut off<a href='", "cut off"),
        ("</div></p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_from_single_page(html, text):
    assert extract_main_texts_locally([html], TemplateThresholds()) == [text]


def test_keeps_shared_quotation_but_removes_line_on_every_page():
    quotation = random_text(60, 999)
    boilerplate = "Tell your friends about this fine story"
    bodies = [[*make_article(seed), *[quotation] * (seed % 2)] for seed in range(12)]
    pages = [
        "<article>" + "".join(f"<p>{line}</p>" for line in [*body, boilerplate])
        for body in bodies
    ]
    assert extract_main_texts_locally(pages, TemplateThresholds()) == [
        "\n".join(body) for body in bodies
    ]


def test_removes_unmarked_rotating_ads_and_keeps_reprinted_articles():
    bodies = [
        [*make_article(seed % 20), f"Printing number {seed}"] for seed in range(40)
    ]
    pages = [
        f"<div><h1>{title}</h1><div>{random_text(12, 900 + seed % 13)}</div><div><p>{'<p>'.join(rest)}</div></div>"
        for seed, (title, *rest) in enumerate(bodies)
    ]
    assert extract_main_texts_locally(pages, TemplateThresholds()) == [
        "\n".join(body) for body in bodies
    ]


@pytest.mark.parametrize("element", ["article", "main", "div"])
@pytest.mark.parametrize(
    "reprints, others", [(2, 0), (2, 6), (5, 0), (50, 0), (50, 3), (5, 40)]
)
@pytest.mark.parametrize(
    "menu", ["<nav>{}</nav>", "<div><a href=/>{}</a></div>", "<div>{}</div>"]
)
def test_keeps_text_of_reprints_with_different_menus(element, reprints, others, menu):
    bodies = [make_article(0)] * reprints + [
        make_article(seed) for seed in range(1, others + 1)
    ]
    pages = [
        f"{menu.format(random_text(4, 500 + seed))}<{element}><h1>{title}</h1><p>{'<p>'.join(rest)}</{element}>"
        for seed, (title, *rest) in enumerate(bodies)
    ]
    assert extract_main_texts_locally(pages, TemplateThresholds()) == [
        "\n".join(body) for body in bodies
    ]


def test_removes_ambiguous_block_when_repeated():
    pages = [
        f"<article><p>{make_article(seed)[1]}</p><div id=share-this>Pass it on</div></article>"
        for seed in range(2)
    ]
    assert extract_main_texts_locally(pages, TemplateThresholds()) == [
        make_article(seed)[1] for seed in range(2)
    ]


def test_repeated_passages_across_shards_match_per_host_brute_force(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "SHARD_PAGES", 4)
    monkeypatch.setattr(html_extraction, "BUCKET_BYTES", 5_000)
    rng = random.Random(1)
    ngram_size = TemplateThresholds().tokens
    shared_passages = [random_text(size, size).split() for size in (9, 10, 11, 25, 60)]
    pages = []
    for page_id in range(60):
        excerpts = [
            [*passage[rng.choice([0, 0, 3]) :], f"own{page_id}"]
            for passage in rng.choices(shared_passages, k=3)
        ]
        pages.append(
            (
                page_id,
                f"http://host{page_id % 2}.test/{page_id % 3}/a",
                ["<p>", *sum(excerpts, [])],
            )
        )

    expected = []
    for page_id, url, tokens in pages:
        host_texts = [
            f" {' '.join(other)} "
            for other_id, _, other in pages
            if other_id % 2 == page_id % 2
        ]
        ngrams = [
            f" {' '.join(tokens[start : start + ngram_size])} "
            for start in range(len(tokens) - ngram_size + 1)
        ]
        for count, starts in groupby(
            range(len(ngrams)),
            lambda start: sum(ngrams[start] in text for text in host_texts),
        ):
            starts = list(starts)
            expected += [
                (
                    page_id,
                    url,
                    " ".join(tokens[starts[0] : starts[-1] + ngram_size]),
                    count,
                )
            ] * (count > 1)
    assert max(len(passage.split()) for _, _, passage, _ in expected) >= 57

    rows = [
        (page_id, url, "<p>" + " ".join(tokens[1:])) for page_id, url, tokens in pages
    ]
    paths_before = set(
        (scratch_dir := Path(new_scratch_path(spark, "any")).parent).glob("*")
    )
    with Workspace(spark) as workspace:
        assert_rows_equal(
            repeated_passages(
                create_documents_df(spark, rows, PAGES_SCHEMA),
                store=workspace.materialize,
            ),
            expected,
        )
    assert set(scratch_dir.glob("*")) == paths_before


def test_detects_unmarked_template_in_every_shard_of_large_host(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "SHARD_PAGES", 30)
    rows = [
        (
            seed,
            f"http://big.test/{seed}",
            make_non_semantic_page(seed, "All the news that fits"),
        )
        for seed in range(150)
    ]
    rows += [
        (
            seed,
            f"http://SMALL.test/{seed}",
            make_non_semantic_page(seed, make_article(0)[1]),
        )
        for seed in (200, 201)
    ]
    expected = [(seed, url, "\n".join(make_article(seed))) for seed, url, _ in rows]
    assert_rows_equal(
        extract_main_text(create_documents_df(spark, rows, PAGES_SCHEMA)), expected
    )


def make_page_with_ad(seed, ad_text):
    title, *rest = make_article(seed)
    return f"<div><h1>{title}</h1><div>{ad_text}</div><div><p>{'<p>'.join(rest)}</div></div>"


@pytest.mark.parametrize("shard_pages", [3, 1000])
def test_removes_ad_on_two_pages_of_same_host_regardless_of_sharding(
    spark, monkeypatch, shard_pages
):
    monkeypatch.setattr(html_extraction, "SHARD_PAGES", shard_pages)
    # Each synthetic ad is on two pages, differing in its last word. The last ad recurs only on duplicate pages and another host.
    pages = [
        make_page_with_ad(seed, f"{random_text(14, 900 + seed // 2)} code{seed}")
        for seed in range(61)
    ]
    texts = [
        "\n".join(make_article(seed)) for seed in range(60)
    ] + extract_main_texts_locally(pages[60:], TemplateThresholds())
    assert (
        extract_main_texts_locally(pages, TemplateThresholds()) == texts
        and "code60" in texts[60]
    )
    cases = [
        (seed, f"http://big.test/{seed}", pages[min(seed, 60)], texts[min(seed, 60)])
        for seed in range(70)
    ]
    other_host_page = make_page_with_ad(70, f"{random_text(14, 930)} code60")
    cases += [
        (
            70,
            "http://other.test/",
            other_host_page,
            *extract_main_texts_locally([other_host_page], TemplateThresholds()),
        )
    ]
    result_df = extract_main_text(
        create_documents_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert_rows_equal(
        result_df, [(page_id, url, text) for page_id, url, _, text in cases]
    )


def test_removes_section_wide_notice_but_keeps_quotations_and_article_versions(
    spark, monkeypatch
):
    monkeypatch.setattr(html_extraction, "SHARD_PAGES", 3)
    # The synthetic notice appears in two sections that together hold less than a quarter of the host's pages.
    notice = random_text(20, 999)
    cases = [(f"/sport/{seed}", make_article(seed), [notice]) for seed in range(6)]
    cases += [
        (f"/en/sport/{seed}", make_article(seed), [notice]) for seed in range(6, 12)
    ]
    cases += [(f"/en/news/{seed}", make_article(seed), []) for seed in range(12, 70)]
    cases += [("/en/news/quoted", [*make_article(70), notice], [])]
    cases += [
        (f"/story/{version}", [*make_article(71), f"Printing number {version}"], [])
        for version in range(6)
    ]
    rows, expected = [], []
    for element in ("article", "div"):
        for path, (title, *body), boilerplate in cases:
            url = f"http://{element}.test{path}"
            expected.append((len(rows), url, "\n".join([title, *body])))
            rows.append(
                (
                    len(rows),
                    url,
                    f"<{element}><h1>{title}</h1><p>{'<p>'.join(body + boilerplate)}</{element}>",
                )
            )
    assert_rows_equal(
        extract_main_text(create_documents_df(spark, rows, PAGES_SCHEMA)), expected
    )


def test_handles_edge_case_pages(spark):
    text = random_text(30, 1)
    long_text = random_text(400_000, 2)
    cases = [
        (1, "http://a.test/", None, ""),
        (2, "http://b.test/", "", ""),
        (None, None, "plain", "plain"),
    ]
    cases += [(3, "http://c.test/", f"<p>{text}", text)] * 3 + [
        (4, "no host", f"<p>{long_text}", long_text)
    ]
    pages_df = with_conflicting_columns(
        create_documents_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert_rows_equal(
        extract_main_text(pages_df),
        [(page_id, url, expected_text) for page_id, url, _, expected_text in cases],
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0
