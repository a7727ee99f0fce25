"""Tests for the exact queries against reference SQL, plus end-to-end pipeline tests."""

import duckdb
import pytest
from pyarrow import parquet

import corpus_pipeline
from tagtide.llm import queries, queries_sql
from tagtide.workspace import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
)
from tests.support import arrow_table, assert_same_rows, rows, sample_dir


def write_corpus(output_dir, records, labels=()):
    doc_rows = [(*record, len(record[1] or "")) for record in records]
    parquet.write_table(
        arrow_table(doc_rows, f"{DOCUMENT_SCHEMA}, n_chars BIGINT"),
        output_dir / "documents.parquet",
    )
    parquet.write_table(
        arrow_table(labels, "doc_id BIGINT, toxic INT"), output_dir / "labels.parquet"
    )
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [queries.deduplicated_lines, queries.exact_copies, queries.near_duplicate_groups],
)
@pytest.mark.parametrize("odd", [False, True])
def test_exact_queries_match_reference_sql(spark, tmp_path, query, odd):
    records = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS[:-1] * 2)]
    data_dir = write_corpus(tmp_path, records) if odd else sample_dir("sf0.01")
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    assert_same_rows(
        query(spark, data_dir), connection, getattr(queries_sql, query.__name__.upper())
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    # "zorch" is a placeholder for a toxic word.
    clean = [
        (n, f"a line that all of them share\n{random_text(n, 60)}", "abc"[n % 3])
        for n in range(10, 100)
    ]
    toxic = [
        (n, f"a line that all of them share\n{random_text(n, 60)} zorch zorch", "a")
        for n in range(10)
    ]
    edge_cases = [
        (200, random_text(10, 60) + " more", "a"),
        (201, None, None),
        (None, "", "b"),
        clean[5],
    ]
    data_dir = write_corpus(
        tmp_path,
        [*toxic, *clean, *edge_cases],
        [(n, int(n < 10)) for n in range(2, 80)],
    )
    docs_df = with_conflicting_columns(queries.read_corpus(spark, data_dir))
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_columns = docs_df.columns
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        outputs[name] = rows(docs_df.select("doc_id", "text", "n_chars"))
        assert docs_df.columns == input_columns

    assert [row[0] for row in outputs["toxicity"]] == [
        None,
        *sorted([*range(10, 100), 15]),
        200,
        201,
    ]
    assert [doc_id for doc_id, text, _ in outputs["line_dedup"] if "share" in text] == [
        10
    ]
    assert all(n_chars == len(text) for _, text, n_chars in outputs["line_dedup"])
    assert [row[0] for row in outputs["jaccard_join"]] == [None, *range(10, 100), 201]
    assert (
        set(outputs["mixing"]) <= set(outputs["jaccard_join"])
        and 130 < len(outputs["mixing"]) < 142
    )
    first_pieces_df = (
        corpus_pipeline.run(spark, data_dir).filter("start = 0").select("doc_id")
    )
    assert rows(first_pieces_df) == [row[:1] for row in outputs["mixing"]]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
