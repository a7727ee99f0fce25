"""Test the archive queries against a single-machine reference read of the sample archives."""

import bz2
import hashlib
import io
import tarfile
from collections import Counter

import pytest
from pyarrow import parquet

from tagtide.plans import intake, shared_sql, tiers
from tests.support import (
    arrow_table,
    assert_same_rows,
    connect,
    rows,
    sample_dir,
    shard,
    tar,
    write_dataset,
)


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def shards(data_dir):
    manifest_entries = {
        entry.strip()
        for entry in parquet.read_table(f"{data_dir}/manifest_lines.parquet")[
            "entry"
        ].to_pylist()
    }
    records = []
    for row in parquet.read_table(f"{data_dir}/archive_files.parquet").to_pylist():
        try:
            archive = tarfile.open(fileobj=io.BytesIO(row["content"]))
            members = {
                member.name: archive.extractfile(member).read()
                for member in archive
                if member.isfile()
            }
        except tarfile.TarError:
            continue
        name = row["archive_name"]
        records += [
            (name, path, f"{name[:-4]}_{path.replace('/', '_')}", content)
            for path, content in members.items()
            if name in manifest_entries and path.endswith(".bz2")
        ]
    return sorted(records)


@pytest.fixture(scope="module")
def lines(shards):
    records = []
    for name, path, flat_name, content in shards:
        try:
            text = bz2.decompress(content)
        except ValueError:
            continue
        records += [
            (name, path, flat_name, n, line.decode())
            for n, line in enumerate(text.splitlines(), 1)
        ]
    return records


def test_shard_queries_match_reference(spark, data_dir, shards):
    expected = [
        (*names, len(content), hashlib.sha256(content).hexdigest())
        for *names, content in shards
    ]
    assert rows(intake.stage_archives(spark, data_dir)) == expected
    assert rows(intake.flatten_path(spark, data_dir)) == [row[:3] for row in expected]
    assert rows(intake.shard_discovery(spark, data_dir)) == sorted(
        row[2:4] for row in expected
    )


def test_line_queries_match_reference(spark, data_dir, lines):
    assert rows(intake.archive_lines(spark, data_dir)) == [
        (name, path, n, line) for name, path, _, n, line in lines
    ]
    assert rows(intake.archive_expand(spark, data_dir)) == sorted(
        (row[0], row[1], row[4]) for row in lines
    )
    consolidated = intake.shard_consolidate(spark, data_dir).select("shard", "line")
    assert rows(consolidated) == sorted((row[2], row[4]) for row in lines)


def test_manifest_audit_matches_reference(spark, data_dir, shards):
    audit = intake.manifest_audit(spark, data_dir).collect()
    files = parquet.read_table(f"{data_dir}/archive_files.parquet").to_pylist()
    sizes = {file["archive_name"]: len(file["content"]) for file in files}
    assert {
        row.archive_name: row.size_bytes for row in audit if row.status != "missing"
    } == sizes
    assert {
        row.archive_name: row.shards for row in audit if row.status == "ok"
    } == Counter(row[0] for row in shards)


def test_handles_archive_names_that_are_invalid_file_names(spark, tmp_path):
    names = sorted(["../up.tar", "a/b.tar", "n" * 300 + ".tar"])
    content = tar(("a.bz2", shard("line")))
    dataset_dir = write_dataset(
        tmp_path,
        manifest_lines=zip(names),
        archive_files=[(name, content) for name in names],
    )
    assert rows(intake.archive_expand(spark, dataset_dir)) == [
        (name, "a.bz2", "line") for name in names
    ]
    assert rows(intake.manifest_audit(spark, dataset_dir)) == [
        (name, 1, "ok", len(content), 1, 0) for name in names
    ]
    assert [row[2] for row in rows(intake.stage_archives(spark, dataset_dir))] == [
        f"{name[:-4]}_a.bz2" for name in names
    ]


def test_archives_to_trends_matches_reference(spark, data_dir, lines):
    connection = connect(data_dir)
    connection.from_arrow(
        arrow_table([row[2:] for row in lines], "shard_lines")
    ).create_view("shard_lines")
    reference_sql = shared_sql.trends(
        shared_sql.explode_horizons(shared_sql.SHARD_HOURLY_COUNTS), "horizon, keyword"
    )
    assert_same_rows(
        tiers.archives_to_trends(spark, data_dir), connection, reference_sql
    )
