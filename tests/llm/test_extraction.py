"""Tests for main-text extraction from HTML. All pages are synthetic."""

import random
from html.parser import HTMLParser

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from latewatch.llm.block_features import BlockEncoder
from latewatch.llm.extraction import (
    derive_block_labels,
    fit_block_labeller,
    with_main_text,
)
from latewatch.llm.html_blocks import BLOCK_TAGS, Page
from latewatch.llm.learning import ProseSampler
from latewatch.llm.lstm import BidirectionalLstm
from latewatch.llm.page_layouts import generate_page, generate_synthetic_pages
from tests.llm.corpus import collect_by_id, prose
from tests.llm.gradients import assert_gradients_match

PAGE_SCHEMA = "page_id bigint, html string"

# Handwritten layouts. TITLE and BODY are placeholders for the article, and OTHER for boilerplate text.
NAV_LINKS = "<a href='/'>Home</a> | <a href='/a'>News</a> | <a href='/b'>Sport</a>"
LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>The Site</a></h1><nav>{NAV_LINKS}</nav></header><main><article><h1>TITLE</h1>BODY
        <section class=comments><h3>Comments</h3><article><p>OTHER</p></article><article><p>OTHER</p></article>
        </section></article></main><aside><h3>About</h3><p>OTHER</p></aside><footer><p>OTHER</p></footer>""",
    "named": f"""<div id=page class='has-sidebar'><div class=cookieBanner><p>OTHER</p><button>OK</button></div>
        <div id=menu>{NAV_LINKS}</div><div id=content><h1>TITLE</h1><div class=entry-content>BODY
        <div class=ad-slot>OTHER</div></div></div><div id=sidebar><p>OTHER</p></div><div id=footer>OTHER</div></div>""",
    "unnamed": f"""<div class=c1>{NAV_LINKS}</div><div class=c2><p>OTHER</p></div><div class=c3><div class=c4><h1>TITLE</h1>
        BODY</div><div class=c5><div class=c6><b>Jo</b><p>OTHER</p></div><div class=c6><b>Al</b><p>OTHER</p></div></div>
        </div><div class=c7><form><label>Mail</label><input><button>Go</button></form></div><div>&copy; OTHER</div>""",
    "interrupted": f"""<article><nav>{NAV_LINKS}</nav><h1>TITLE</h1><div class=share>{NAV_LINKS}</div><div class=ad>OTHER</div>
        BODY</article><footer>OTHER</footer>""",
    "table": f"""<table><tr><td colspan=3>{NAV_LINKS}<tr><td><ul><li><a href=/>One</a><li><a href=/>Two</a></ul>
        <td><h1>TITLE</h1>BODY<td><p>OTHER</p><tr><td colspan=3>OTHER</table>""",
}

HTML_FUZZ_TOKENS = (
    "< > </ /> <!-- --> --!> <! &# &#x 0 9999999 d800 ; &amp = \" ' href".split()
)
HTML_FUZZ_TOKENS += [
    f"<{end}{tag}>"
    for tag in "p div li td a br svg desc script title template x-y".split()
    for end in ("", "/")
]


def line(seed, n_words):
    return " ".join(prose(seed, n_words).split())


@pytest.fixture(scope="module")
def labeller(spark):
    crawl = spark.createDataFrame(
        [(seed, f"<p>{prose(seed)}") for seed in range(60)] + [(None, None)],
        PAGE_SCHEMA,
    )
    return fit_block_labeller(generate_synthetic_pages(crawl))


@pytest.mark.parametrize(
    "source, blocks",
    [
        (
            "<p>a <b>b</b>c\n\t&nbsp;d<p>&lt;e&gt; &amp;amp; &#x1F600;<br>f",
            ["a bc d", "<e> &amp; 😀", "f"],
        ),
        (
            "<title>t</title><SCRIPT>x='</p>'</script ><style>p{}</style>a<!-- <p> -->b",
            ["ab"],
        ),
        ("<div title='a > b' x=\"<p>\">1 < 2</i></td></div>3<svg/>4", ["1 < 2", "34"]),
        ("a<script>never closed", ["a"]),
        ("a<!-- never closed", ["a"]),
        ("a<div class='never closed", ["a"]),
        pytest.param(
            "&#{0}65;&#9{0};&#x{0}42;&#{0};".format("0" * 5_000),
            ["A\ufffdB\ufffd"],
            id="long references",
        ),
        ("<!-->a<!--->b<!-- x --!>c<!-- -- > -->d</>e</ x>f<?x>g</", ["abcdefg</"]),
        (
            "<head><script>a</script x><style>b</style/><title></titles></title\n></head><p>c",
            ["c"],
        ),
        (
            "<script><!--<script>a</script>b--></script>c<script><!--</script>d<script><!--><script></script>e",
            ["cde"],
        ),
        (
            "<div><svg><path d=1></div>a<svg><text>b</text><p>c<a><svg><g></a>d",
            ["a", "cd"],
        ),
        (
            "a<svg><svg></svg>b<foreignObject><p>c</p></foreignObject><title/></svg>d",
            ["ad"],
        ),
        (
            "<p>a <relative-time>b</relative-time> <picture><source><img></picture><acronym>c</acronym>",
            ["a b c"],
        ),
        (
            "<div><x-date>Now</x-date> the mayor <ruby>Kan<rt>k</rt></ruby> spoke</div>",
            ["Now the mayor Kank spoke"],
        ),
        ("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds", ["so x=2 holds"]),
        (
            "a<template><p>b<template>c</template>d<script>'</template>'</script></template>e</template>f",
            ["aef"],
        ),
        ("a<site-menu><p>b</site-menu>c", ["a", "b", "c"]),
    ],
)
def test_parses_blocks_from_malformed_and_edge_case_markup(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


class ReferenceBlockParser(HTMLParser):
    """Reference implementation that splits well-formed HTML into text blocks using the standard library parser."""

    def __init__(self, source):
        super().__init__()
        self.lines, self.n_hiding = [""], 0
        self.feed(source)
        self.close()

    def handle_starttag(self, tag, _, depth_delta=1):
        if tag in (
            "script",
            "style",
            "title",
            "textarea",
            "noscript",
            "iframe",
            "template",
            "svg",
        ):
            self.n_hiding += depth_delta
        elif tag in BLOCK_TAGS and not self.n_hiding:
            self.lines.append("")

    def handle_endtag(self, tag):
        self.handle_starttag(tag, (), -1)

    def handle_data(self, data):
        self.lines[-1] += "" if self.n_hiding else data


def test_blocks_match_reference_parser():
    sampler = ProseSampler(prose("other", 3_000).split())
    for source, _ in (
        generate_page(sampler, random.Random(seed)) for seed in range(300)
    ):
        expected = [
            " ".join(text.split())
            for text in ReferenceBlockParser(source).lines
            if text.strip()
        ]
        assert [block.text for block in Page(source).blocks] == expected


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(HTML_FUZZ_TOKENS) | st.text(max_size=2), max_size=40).map(
        "".join
    )
)
def test_parses_and_encodes_fuzzed_html(source):
    page = Page(source)
    assert all(
        block.text == " ".join(block.text.split()) != "" for block in page.blocks
    )
    assert len(BlockEncoder(["<p>"]).encode([page])) == len(page.blocks)


def test_unknown_element_wrapping_blocks_is_in_their_ancestor_path():
    inside, outside = Page(
        "<site-menu class=top><p>a</site-menu><x-y>b</x-y><p>c"
    ).blocks[::2]
    assert (inside.element.parent.tag, outside.element.parent.tag) == ("site-menu", "")


def test_unclosed_link_spans_blocks_until_its_parent_closes():
    page = Page("<div><a href=/><h3>one</h3><p>two</div><p>three <a name=x>four")
    assert [block.n_linked for block in page.blocks] == [3, 3, 0]


def test_block_labels_align_with_main_text_in_order():
    assert derive_block_labels(Page("<p>b<p>a<p>b<p>a"), "a\nunknown\n b") == [
        False,
        True,
        True,
        False,
    ]


def test_lstm_passes_gradient_check_and_isolates_sequences():
    rng = np.random.default_rng(0)
    network = BidirectionalLstm(6, rng)
    lengths = np.array([3, 0, 5, 1])
    inputs = 5 * rng.normal(size=(9, 6))
    labels = rng.integers(2, size=9)
    margins = network.margins(inputs, lengths)
    assert margins[3:8] == pytest.approx(network.margins(inputs[3:8], np.array([5])))
    perturbed_margins = network.margins(inputs + (np.arange(9) == 5)[:, None], lengths)
    assert (~np.isclose(margins, perturbed_margins, rtol=0, atol=1e-12)).tolist() == [
        False
    ] * 3 + [True] * 5 + [False]
    assert_gradients_match(network, [inputs, lengths], labels)


def test_lstm_matches_unvectorized_reference():
    rng = np.random.default_rng(1)
    network = BidirectionalLstm(6, rng)
    inputs = 20 * rng.normal(size=(30, 6))
    weights = network.weights
    expected = np.full(30, float(weights["output_bias"][0]))
    for direction, steps in enumerate([range(30), reversed(range(30))]):
        cell = hidden = np.zeros(20)
        for step in steps:
            dense = np.maximum(
                inputs[step] @ weights["dense"] + weights["dense_bias"], 0
            )
            logits = (
                dense @ weights["input"][direction]
                + hidden @ weights["recurrent"][direction]
            )
            input_gate, forget_gate, output_gate, candidate = np.split(
                1 / (1 + np.exp(-logits - weights["gate_bias"][direction, 0])), 4
            )
            cell = np.clip(forget_gate * cell + input_gate * (2 * candidate - 1), -2, 2)
            hidden = output_gate * np.tanh(cell)
            expected[step] += hidden @ weights["output"][direction, :, 0]
    assert network.margins(inputs, np.array([30])) == pytest.approx(expected)


def test_labeller_generalizes_to_unseen_random_layouts(labeller):
    sampler = ProseSampler(prose("other", 3_000).split())
    sources, expected = zip(
        *(generate_page(sampler, random.Random(seed)) for seed in range(300))
    )
    pairs = [
        [set(text.split("\n")) for text in pair]
        for pair in zip(labeller.main_texts(sources), expected)
    ]
    assert (
        sum(len(pred & truth) for pred, truth in pairs)
        / sum(len(pred | truth) for pred, truth in pairs)
        >= 0.97
    )


@pytest.mark.parametrize("n_paragraphs", [2, 7, 900])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_handwritten_layouts(labeller, layout, n_paragraphs):
    lines = [
        line("title", 6),
        *(line(seed, (45, 20, 2, 70)[seed % 4]) for seed in range(n_paragraphs)),
    ]
    page = (
        LAYOUTS[layout].replace("OTHER", line("other", 35)).replace("TITLE", lines[0])
    )
    page = page.replace("BODY", "".join(f"<p>{text}</p>" for text in lines[1:]))
    assert (
        labeller.main_texts([f"<html><body>{page}</body></html>"])[0].split("\n")
        == lines
    )


def test_main_text_includes_definitions_details_captions_and_nested_lists(labeller):
    lines = [
        line(seed, n_words)
        for seed, n_words in enumerate([6, 50, 2, 15, 4, 5, 30, 6, 1, 2, 5, 4, 3])
    ]
    article = """<h1>{}</h1><p>{}<dl><dt>{}<dd>{}</dl><h4>{}</h4><details><summary>{}</summary><p>{}</details>
        <table><caption>{}</caption><tbody><tr><td>{}<td>{}</table><ul><li>{}<ul><li>{}<li>{}</ul></ul>"""
    page = f"<nav>{NAV_LINKS}</nav><article>{article.format(*lines)}</article><footer>{line('other', 9)}</footer>"
    assert labeller.main_texts([page])[0].split("\n") == lines


def test_handles_edge_case_and_duplicate_pages(spark, labeller):
    long_text = line(1, 50_000)
    rows = [
        (0, None),
        (1, ""),
        (2, "<script>a</script>"),
        (3, "<div>" * 20_000),
        (4, f"<article><p>{long_text}"),
    ]
    pages = spark.createDataFrame(rows * 2, PAGE_SCHEMA).withColumn(
        "text", F.lit("clash")
    )
    extracted_df = with_main_text(pages, labeller)
    assert extracted_df.count() == 10
    assert collect_by_id(extracted_df, "text", "page_id") == {
        0: "",
        1: "",
        2: "",
        3: "",
        4: long_text,
    }


def test_empty_crawl_still_generates_synthetic_pages(spark, labeller):
    empty_df = spark.createDataFrame([], PAGE_SCHEMA)
    assert generate_synthetic_pages(empty_df, 5).count() == 5
    assert with_main_text(empty_df, labeller).collect() == []
    with pytest.raises(ValueError, match="learn from"):
        fit_block_labeller(empty_df.withColumn("text", F.lit("")))
