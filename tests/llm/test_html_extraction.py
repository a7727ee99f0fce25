"""Tests for HTML parsing, the CRF, and main-text extraction from held-out pages. Inline HTML is synthetic."""

import html
import random
import re
from itertools import pairwise, product

import pytest

from tagtide.llm.crf import LinearChainCRF, fit_crf
from tagtide.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from tagtide.llm.page_blocks import Page
from tagtide.llm.queries import read_corpus
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, physical_plan, rows, sample_dir

PAGE_SCHEMA = "page_id BIGINT, html STRING, text STRING"


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(
        label_by_markup(read_corpus(spark, sample_dir("sf0.01"), "pages")),
        max_chains=150,
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a &amp;\n\t b&nbsp;&#233;&lt;p&gt;<p> c<b>d</b> <a href=x>e</a></p>f",
            ["a & b é<p>", "cd e", "f"],
        ),
        (
            '<title>t</title><script>var t="</p>"</script><style>p{}</style><!-- <p>no -->yes',
            ["yes"],
        ),
        (
            "<ul><li>one<li>two<ul><li>three</ul></ul></span></div>four<br>five",
            ["one", "two", "three", "four", "five"],
        ),
        (
            "<p>a <span hidden>x</span>b<button>x</button><div style='display: none'><p>x</div>c",
            ["a b", "c"],
        ),
        ("<p hidden>x<p>a<![odd[ x ]]>b", ["ab"]),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, ["deep"]),
        (f"&#{'0' * 9_000}65;&#{'9' * 9_000};&#xD800;", ["A\ufffd\ufffd"]),
    ],
    ids=range(7),
)
def test_parses_html_into_text_blocks(markup, blocks):
    page = Page(markup)
    assert [block.text for block in page.blocks] == blocks and len(
        page.features()
    ) == len(blocks)


def test_parser_handles_malformed_html():
    tags = (
        "a b p div li td tr h1 article main form script title svg br body head".split()
    )
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    fragments += [*"x <&>'", "<!--", "<![", "<i hidden>", "<p/>"]
    for seed in range(3_000):
        page = Page(
            "".join(random.Random(seed).choices([*fragments, *["some text"] * 9], k=25))
        )
        assert len(page.features()) == len(page.marked_as_main()) == len(page.blocks)


def test_viterbi_matches_brute_force_optimum():
    rng = random.Random(0)
    for length in [*range(8)] * 10:
        weights = {name: rng.gauss(0, 1) for name in "abcde"}
        model = LinearChainCRF(
            weights, [[rng.gauss(0, 1) for _ in range(2)] for _ in range(2)]
        )
        chain = [rng.sample("abcdef", 2) for _ in range(length)]

        def score(labels):
            emission = sum(
                weights.get(name, 0)
                for features, label in zip(chain, labels)
                if label
                for name in features
            )
            return emission + sum(
                model.transitions[a][b] for a, b in pairwise([0, *labels, 0])
            )

        assert score(model.decode(chain)) == pytest.approx(
            max(map(score, product([0, 1], repeat=length)))
        )


def test_crf_learns_to_label_ambiguous_items_from_context():
    chain = [
        ["no"],
        ["?"],
        ["no"],
        ["yes"],
        ["?"],
        ["yes"],
        ["?"],
        ["yes"],
        ["no"],
        ["?"],
        ["no"],
    ]
    model = fit_crf([chain] * 20, [[3 <= i <= 7 for i in range(len(chain))]] * 20)
    assert (
        model.decode([["yes"], ["?"], ["yes"], ["no"], ["?"], ["no"]])
        == [True] * 3 + [False] * 3
    )


def test_extracts_article_text_from_held_out_pages(spark, model):
    extracted_df = extract_main_text(
        read_corpus(spark, sample_dir("sf0.1"), "pages"), model
    )
    assert "Exchange" not in physical_plan(extracted_df)
    for markup, text in rows(extracted_df.select("html", "text")):
        parts = re.split(
            r"<[^>]+>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        assert text == "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )


def test_handles_edge_case_pages(spark, model):
    long_page = (
        "<nav><a>Home</a></nav><article>" + "<p>Some words of a sentence.</p>" * 20_000
    )
    records = [
        (1, None, "x"),
        (2, "", "x"),
        (3, "<script>", "x"),
        (None, long_page, "x"),
        (None, long_page, "x"),
    ]
    pages_df = with_conflicting_columns(make_df(spark, records, PAGE_SCHEMA))
    long_text = "\n".join(["Some words of a sentence."] * 20_000)
    actual = rows(extract_main_text(pages_df, model).select("page_id", "text"))
    assert actual == [(None, long_text), (None, long_text), (1, ""), (2, ""), (3, "")]
    assert extract_main_text(pages_df.limit(0), model).count() == 0


def test_model_without_training_examples_extracts_no_text(spark):
    pages_df = make_df(spark, [(1, "<p>no article</p>", None)], PAGE_SCHEMA)
    assert rows(
        extract_main_text(pages_df, train_extractor(label_by_markup(pages_df))).select(
            "text"
        )
    ) == [("",)]
