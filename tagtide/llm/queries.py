"""Queries that run the operators over a corpus with production settings.

A corpus is a directory of the Parquet tables listed in ``read_corpus``. Each query takes ``(spark, data_dir)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm import exact_dedup, line_dedup, packing, token_counts, toxicity
from tagtide.llm.mixing import Mixture, assign_cyclic_weights
from tagtide.llm.near_dedup import NearDuplicates
from tagtide.llm.texts import sanitize_text
from tagtide.llm.vector_search import VectorIndex

SOURCE_WEIGHTS = (5, 2, 1)
END_OF_DOCUMENT = 1


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read one of the corpus tables.

    - ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
    - ``labels``: ``doc_id``, ``toxic`` (0 or 1), for a subset of the documents
    - ``embeddings``: ``vec_id``, ``embedding``
    - ``pages``: ``page_id``, ``url``, ``html``
    - ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
    """
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def train_severity_model(docs: DataFrame, labels: DataFrame) -> toxicity.SeverityModel:
    """Train a four-grade severity model from binary ``toxic`` labels."""
    examples = toxicity.sample_labelled_examples(
        docs, labels.selectExpr("doc_id", "toxic AS grade")
    )
    return toxicity.fit_severity(toxicity.refine_grades(examples))


def build_source_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture with a budget of 1.5x the corpus, split by ``SOURCE_WEIGHTS``, using a document at most twice."""
    return Mixture(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.5, max_copies=2
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 512, 1,024 and 2,048 byte-level BPE tokens."""
    return packing.pack_sequences(
        docs,
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"),
        END_OF_DOCUMENT,
    )


def build_piece_manifest(sequences: DataFrame) -> DataFrame:
    """Return each document piece's location in the packed sequences, with its token ``ids`` and their checksum."""
    return packing.explode_sequence_pieces(sequences).selectExpr(
        *(
            "doc_id",
            "start",
            "length",
            "crc32(ids) AS ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
        ),
        *("context_size", "step_id", "rank", "row_id", "ids"),
    )


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it should be rejected."""
    docs = read_corpus(spark, data_dir)
    scored = toxicity.score_severity(
        docs, train_severity_model(docs, read_corpus(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", "toxic", "toxic_probability", "expected_severity", "grade"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector, with the probe count tuned for 97% recall."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    index = VectorIndex(vectors)
    queries = vectors.filter("vec_id % 50 = 0")
    return index.search(
        queries, k=5, probes=index.probes_for(queries, k=5, recall=0.97)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and return per-document line counts and a hash of the remaining text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    deduplicated = line_dedup.drop_repeated_lines(
        docs, line_dedup.build_line_index(docs)
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into training sequences and return the piece manifest without token IDs."""
    return build_piece_manifest(
        build_training_sequences(read_corpus(spark, data_dir), tokenizer_dir)
    ).drop("ids")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the source mixture."""
    allocation = build_source_mixture(read_corpus(spark, data_dir)).allocation()
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the ID of the document retained from it."""
    docs = read_corpus(spark, data_dir).withColumn(
        "text_sha256", exact_dedup.normalised_sha256(sanitize_text())
    )
    duplicates = exact_dedup.find_exact_duplicates(docs, carry=["text_sha256"])
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, at 75% Jaccard similarity or more on five-word shingles."""
    return NearDuplicates(read_corpus(spark, data_dir)).components()


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, treating the SentencePiece model's pieces as a unigram vocabulary."""
    vocab = token_counts.Vocabulary.from_sentencepiece(
        _resolve_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    counts = token_counts.count_tokens(
        read_corpus(spark, data_dir), vocab.with_zipf_scores()
    )
    return counts.select("doc_id", "n_tokens", "log_probability")


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
