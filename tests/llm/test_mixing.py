"""Tests for source mixing against hand-computed targets and a reference Pareto sampling implementation."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtide.llm import queries
from tagtide.llm.mixing import Mixture, assign_cyclic_weights
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns, words
from tests.support import make_df, physical_plan, rows

WEIGHT_SCHEMA = "source STRING, weight DOUBLE"
SOURCES = ["hot", "a", "hot", "b", "é", None]
RECORDS = [
    (n, "w " * random.Random(n).randint(1, 200), SOURCES[n % 6]) for n in range(3_000)
]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark, [(1, "", source) for source in (None, "é", "a", "Z", "", "a")]
    )
    assert dict(rows(assign_cyclic_weights(docs_df, (5, 2, 1)))) == {
        "": 5,
        "Z": 2,
        "a": 1,
        "é": 5,
        None: 2,
    }


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    # Of 1,500 words, "a" is capped at 20. That raises "b" from 333 to 740, above its cap of 400. The other two share 1,080.
    sizes = {"a": 10, "b": 200, "c": 490, None: 300, "unweighted": 0}
    weights = {"a": 5, "b": 2, "c": 1, None: 1}
    docs_df = documents(
        spark,
        [
            (n, "w " * 10, source)
            for source, size in sizes.items()
            for n in range(size // 10)
        ],
    )
    allocation_df = Mixture(
        docs_df, make_df(spark, weights.items(), WEIGHT_SCHEMA), budget=1.5
    ).allocation()
    totals_df = allocation_df.groupBy("source", "source_size", "target").sum("taken")
    assert rows(totals_df) == [
        (None, 300, 540, 540),
        ("a", 10, 20, 20),
        ("b", 200, 400, 400),
        ("c", 490, 540, 540),
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_sample_matches_reference_pareto_sampling(spark, max_broadcast_bytes):
    draw_col = F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id", "text"), 12)
    docs_df = documents(spark, RECORDS).withColumn("draw", draw_col)
    mixture = Mixture(
        docs_df,
        assign_cyclic_weights(docs_df, (5, 2, 1)),
        1.1,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    allocation_df = mixture.allocation()
    assert "Python" not in physical_plan(allocation_df)
    for _, source_pdf in allocation_df.toPandas().groupby("source", dropna=False):
        full_epochs, remainder = divmod(
            source_pdf.target.iloc[0], source_pdf["size"].sum()
        )
        priority = np.log1p(source_pdf["size"])
        uniform = (source_pdf.draw + 0.5) / 2**52
        inclusion_prob = np.minimum(
            priority * remainder / (priority * source_pdf["size"]).sum(), 1
        )
        ranked_pdf = source_pdf.assign(
            q=uniform / (1 - uniform) / (inclusion_prob / (1 - inclusion_prob))
        ).sort_values("q")
        assert list(ranked_pdf.copies) == list(
            full_epochs
            + (ranked_pdf["size"].cumsum() - ranked_pdf["size"] / 2 <= remainder)
        )
        assert abs(source_pdf.taken.sum() - source_pdf.target.iloc[0]) <= 100


def test_inclusion_rate_is_proportional_to_priority(spark):
    docs_df = documents(spark, [(n, "w", "s") for n in range(8_000)])
    priority = F.expr("array(0, 1, 2, 5)[doc_id % 4]")
    allocation_df = Mixture(
        docs_df,
        make_df(spark, [("s", 1)], WEIGHT_SCHEMA),
        0.3,
        priority=lambda _: priority,
    ).allocation()
    rates = [rate for _, rate in rows(allocation_df.groupBy(priority).avg("copies"))]
    assert rates == pytest.approx([0, 0.15, 0.3, 0.75], abs=0.03) and sum(
        rates
    ) == pytest.approx(1.2)


def test_mixing_preserves_edge_case_rows_and_is_deterministic(spark):
    records = [(n, text, "ab"[n % 2]) for n, text in enumerate(EDGE_CASE_TEXTS)]
    records += [(None, "a b", None), (50, None, "z")] * 2
    docs_df = with_conflicting_columns(documents(spark, records))
    mixture = queries.build_source_mixture(docs_df)
    allocation = (
        mixture.allocation()
        .select("doc_id", "text", "size", "copies", "target")
        .collect()
    )
    assert all(
        row.size == len(words(row.text))
        and row.copies <= 2
        and math.isfinite(row.target)
        for row in allocation
    )
    assert (
        len(allocation) == len(records)
        and mixture.documents().columns == docs_df.columns
    )
    assert mixture.documents().count() == sum(row.copies for row in allocation)
    assert rows(
        queries.build_source_mixture(docs_df.repartition(5)).documents()
    ) == rows(mixture.documents())


def test_empty_input_returns_empty_mixture(spark):
    assert queries.build_source_mixture(documents(spark, [])).documents().count() == 0
