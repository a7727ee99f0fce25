"""Main text extraction from web pages, using a conditional random field (CRF) over their leaf blocks.

A *labelled page* has ``html`` and ``main_text`` columns, with one block per line of ``main_text``. Parsing and decoding
run on the executors; only the features of a bounded sample of labelled blocks are collected to fit the weights.
"""

from __future__ import annotations

from collections import deque
from itertools import batched, compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.bounded import bounded_sample
from tagtide.llm.crf import LinearChainCRF, fit_crf
from tagtide.llm.page_blocks import Page
from tagtide.llm.texts import sanitize_text
from tagtide.llm.workers import with_computed_columns
from tagtide.tasks import repartition_work
from tagtide.workspace import temporary_table

MAX_CHAINS = 2_000
BLOCKS_PER_CHAIN = 128


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Build labelled pages from those that mark their main text with ``<article>`` or ``<main>``."""

    def label_batch(html_batch: pa.Array) -> list:
        return [
            [
                _joined(page, page.marked_as_main())
                for page in map(Page, html_batch.to_pylist())
            ]
        ]

    return with_computed_columns(
        pages.select("html"), label_batch, "main_text STRING", sanitize_text("html")
    ).filter("main_text != ''")


def train_extractor(
    labelled_pages: DataFrame, max_chains: int = MAX_CHAINS, l2_penalty: float = 1.0
) -> LinearChainCRF:
    """Fit the CRF on at most ``max_chains`` chains, each holding up to ``BLOCKS_PER_CHAIN`` blocks of one page.

    Null is treated as empty in both columns. A model trained on no blocks extracts nothing.
    """

    def build_chains(html_batch: pa.Array, main_texts: pa.Array) -> list:
        pages = zip(map(Page, html_batch.to_pylist()), main_texts.to_pylist())
        return [
            [
                list(
                    batched(zip(page.features(), _labels(page, text)), BLOCKS_PER_CHAIN)
                )
                for page, text in pages
            ]
        ]

    schema = "chains ARRAY<ARRAY<STRUCT<features: ARRAY<STRING>, label: BOOLEAN>>>"
    with temporary_table(
        labelled_pages.select("html", "main_text"), "labelled"
    ) as pages:
        sample = repartition_work(
            bounded_sample(pages, max_chains, "html", "main_text")
        )
        featurized = with_computed_columns(
            sample,
            build_chains,
            schema,
            sanitize_text("html"),
            sanitize_text("main_text"),
        )
        with temporary_table(
            featurized.select(F.explode("chains").alias("chain")), "chains"
        ) as chains:
            training_data = (
                bounded_sample(chains, max_chains, "chain")
                .select("chain.features", "chain.label")
                .toArrow()
            )
    return fit_crf(
        training_data["features"].to_pylist(),
        training_data["label"].to_pylist(),
        l2_penalty,
    )


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add a ``text`` column with the blocks the model selects from the full ``html``, in order and joined by ``\\n``.

    Character references are decoded and whitespace within a block is collapsed to one space. The text is empty if the
    page is null or has no main text. Duplicate rows get identical texts, and no shuffle is needed.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        return [
            [
                _joined(page, model.decode(page.features()))
                for page in map(Page, html_batch.to_pylist())
            ]
        ]

    return with_computed_columns(
        pages, extract_batch, "text STRING", sanitize_text("html")
    )


def _joined(page: Page, keep_mask: list[bool]) -> str:
    return "\n".join(block.text for block in compress(page.blocks, keep_mask))


def _labels(page: Page, main_text: str) -> list[bool]:
    """Label each block by matching the lines of the main text to blocks, in order."""
    block_texts = {block.text for block in page.blocks}
    lines = deque(
        filter(
            block_texts.__contains__,
            (" ".join(line.split()) for line in main_text.split("\n")),
        )
    )
    return [
        bool(lines and block.text == lines[0] and lines.popleft())
        for block in page.blocks
    ]
