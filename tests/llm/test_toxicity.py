"""Tests for the ordinal toxicity severity model. The "toxic" words are synthetic."""

import random

import numpy as np
import pytest

from tagtide.llm import queries, toxicity
from tagtide.llm.optimize import minimize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, physical_plan, rows, sample_dir

LABEL_SCHEMA = "doc_id BIGINT, grade INT"
TOXIC_WORDS_BY_GRADE = [[], ["grub", "blat"], ["snork", "vrex"], ["zorch", "krull"]]


def make_graded_text(doc_id):
    rng = random.Random(doc_id)
    toxic_words = (
        rng.choices(TOXIC_WORDS_BY_GRADE[doc_id % 4], k=2) if doc_id % 4 else []
    )
    return " ".join([random_text(doc_id, rng.randint(5, 80), 300), *toxic_words])


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [(n, make_graded_text(n)) for n in range(600)] + [(0, None), (None, "zorch")],
    )
    labels = make_df(
        spark,
        [(n, n % 4) for n in range(600)] + [(1, 0), (2, None), (None, 3), (10**6, 3)],
        LABEL_SCHEMA,
    )
    return toxicity.fit_severity(
        toxicity.sample_labelled_examples(
            with_conflicting_columns(docs), labels, max_examples=500
        )
    )


def test_predicts_held_out_grades_with_ordered_thresholds(spark, model):
    docs = documents(spark, [(n, make_graded_text(n)) for n in range(600, 1_000)])
    scored = toxicity.score_severity(docs, model).collect()
    assert list(model.grades) == [0, 1, 2, 3] and np.all(np.diff(model.thresholds) > 0)
    assert np.mean([row.grade == row.doc_id % 4 for row in scored]) > 0.95
    assert (
        np.mean([abs(row.expected_severity - row.doc_id % 4) for row in scored]) < 0.15
    )
    assert all(row.toxic == (row.doc_id % 4 > 0) for row in scored)


def test_model_trained_on_binary_labels_generalizes(spark):
    docs, labels = (
        queries.read_corpus(spark, sample_dir("sf0.1"), table)
        for table in ("documents", "labels")
    )
    model = queries.train_severity_model(docs, labels.filter("doc_id % 4 > 0"))
    held_out = docs.join(
        labels.filter("doc_id % 4 = 0").selectExpr("doc_id", "toxic AS label"), "doc_id"
    )
    scored = toxicity.score_severity(held_out, model)
    rejection_rates = dict(
        rows(
            scored.selectExpr("label", "int(toxic) AS rejected")
            .groupBy("label")
            .avg("rejected")
        )
    )
    assert len(model.grades) == 4
    assert rejection_rates[1] > 0.9 and rejection_rates[0] < 0.01


def test_drop_toxic_keeps_edge_cases_and_detects_toxicity_at_end_of_long_text(
    spark, model
):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "calm " * 50_000,
        "calm " * 50_000 + "ZORCH, krull!",
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, "fine"), (None, "fine")])
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert rows(filtered_df) == rows(
        docs.filter(f"doc_id IS DISTINCT FROM {len(texts) - 1}")
    )
    empty_text_scores = toxicity.score_severity(
        docs.filter("doc_id < 3"), model
    ).select("grade", "expected_severity", "toxic")
    assert rows(empty_text_scores) == [(0, 0.0, False)] * 3


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 0), (2, 1), (3, 0)]])
def test_uninformative_labels_drop_no_documents(spark, labels):
    docs = documents(spark, [(n, "the same words") for n in (1, 2, 3)])
    model = queries.train_severity_model(
        docs, make_df(spark, labels, "doc_id BIGINT, toxic INT")
    )
    assert toxicity.drop_toxic(docs, model).count() == 3
    assert toxicity.score_severity(docs.limit(0), model).count() == 0


def test_sampling_respects_max_examples(spark):
    docs = documents(spark, [(n, "a") for n in range(90)])
    labels = make_df(spark, [(n, 0) for n in range(90)], LABEL_SCHEMA)
    assert (
        toxicity.sample_labelled_examples(docs, labels, max_examples=20).count() == 20
    )


def test_minimize_converges_to_soft_threshold_solution():
    centre = np.array([3.0, -0.2, -2.0, 0.1])
    scales = np.array([1.0, 1.0, 50.0, 2.0])
    l1 = np.array([1, 1, 1, 0])
    solution = minimize(
        lambda x: (scales @ (x - centre) ** 2 / 2, scales * (x - centre)),
        np.ones(4),
        l1,
    )
    assert (
        solution == pytest.approx([2.0, 0.0, -1.98, 0.1], abs=1e-2) and solution[1] == 0
    )
