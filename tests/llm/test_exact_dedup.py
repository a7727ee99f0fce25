"""Tests for exact deduplication against a reference that groups by the full normalized text."""

from collections import defaultdict

from pyspark.sql import functions as F

from tagtide.llm import exact_dedup
from tagtide.llm.bounded import Sieve, salted_join
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, fold, with_conflicting_columns
from tests.support import physical_plan, rows

RECORDS = [
    *enumerate(EDGE_CASE_TEXTS * 2),
    *enumerate(
        ["É", "é", "x" * 500 + "a", "x" * 500 + "b", "X" * 500 + "A", "one "], 30
    ),
    *[(40, "a repeated row"), (None, "without an id"), (None, "ONE")] * 2,
    *((100 + n, "a Flood of copies" if n % 2 else f"text {n}") for n in range(1_200)),
]


def test_keeps_max_doc_id_per_duplicate_group(spark):
    groups = defaultdict(list)
    for doc_id, text in RECORDS:
        groups[fold(text)].append(doc_id)
    expected = []
    for ids in groups.values():
        ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        expected += [
            (doc_id, "extra", ids[0], len(ids), rank == 0)
            for rank, doc_id in enumerate(ids)
        ]

    docs_df = with_conflicting_columns(documents(spark, RECORDS))
    flagged_df = exact_dedup.find_exact_duplicates(docs_df, carry=["a.b", "kept"])
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert sorted(rows(flagged_df), key=repr) == sorted(expected, key=repr)
    assert deduped_df.columns == docs_df.columns and rows(
        deduped_df.select("doc_id")
    ) == rows(flagged_df.filter("kept").select("doc_id"))
    assert "Python" not in physical_plan(deduped_df)


def test_computes_full_hash_only_when_length_and_prefix_match(spark):
    docs_df = documents(spark, enumerate(["abcd1", "ABCD2", "abxx3", "abcd44"]))
    hashed_df = exact_dedup._with_full_hash(
        docs_df, F.struct("doc_id").alias("row"), prefix_chars=4
    )
    assert rows(hashed_df.filter("full_hash IS NOT NULL").select("doc_id")) == [
        (0,),
        (1,),
    ]


def test_empty_input_returns_no_duplicates(spark):
    docs_df = documents(spark, [])
    assert (
        exact_dedup.find_exact_duplicates(docs_df).count()
        == exact_dedup.drop_exact_duplicates(docs_df).count()
        == 0
    )


def test_bloom_filter_has_no_false_negatives_when_saturated(spark):
    keys_df = spark.range(0, 9_000, 3)
    candidates_df = spark.range(9_000)
    assert rows(Sieve(keys_df).filter(candidates_df)) == rows(keys_df)
    assert set(rows(keys_df)) < set(
        rows(Sieve(keys_df, words=64).filter(candidates_df))
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(9_000).withColumn("key", F.expr("IF(id % 2 = 0, -1, id)"))
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").count(), "key", "count", F.xxhash64("id")
    )
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 9_000 and max(partition_sizes) < 2_500
