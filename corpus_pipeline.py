"""From raw documents to packed training sequences: ``spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder. Its result is written to the
shared checkpoint folder and read back as the next stage's documents, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm import line_dedup, queries, toxicity
from tagtide.llm.near_dedup import NearDuplicates
from tagtide.session import build_session
from tagtide.workspace import materialize, working_space


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        docs,
        queries.train_severity_model(
            docs, queries.read_corpus(spark, sf_dir, "labels")
        ),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicated line only in its first document. No rows are dropped, and null text becomes empty."""
    cleaned = line_dedup.drop_repeated_lines(
        docs, line_dedup.build_line_index(docs), with_counts=False
    )
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near or exact duplicates. Texts with no words are always kept."""
    return NearDuplicates(docs).representatives()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times to match the target source weights. Null is treated as its own source."""
    return queries.build_source_mixture(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences, returning one row per document piece with its token ``ids``."""
    return queries.build_piece_manifest(queries.build_training_sequences(docs))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents. Only the final stage's table is retained."""
    docs, (*intermediate_stages, (_, final_stage)) = (
        queries.read_corpus(spark, sf_dir),
        STAGES,
    )
    with working_space(spark, "pipeline") as save_result:
        for name, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return save_result(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
