"""Tests for reading, auditing and staging tar archives, using synthetic archives with deliberate corruption."""

import bz2
import hashlib
import io
import random
import tracemalloc

import pyarrow as pa
import pytest

from tagtide.analytics.archive_audit import audit_archive_manifest
from tagtide.jobs.staging import stage_archives
from tagtide.sources.archives import ArchiveFolder, read_manifest, find_shard_offsets
from tagtide.sources.compressed import read_shard_blocks
from tagtide.sources.files import TaskFolder
from tests.support import rows, shard, tar

LONG_PATH = "deep/" * 60 + "30.json.bz2"
MEMBERS = [
    ("05", None),
    ("05/16/30.json.bz2", shard("replaced")),
    (
        "05/17/30.json.bz2",
        bz2.compress(b"a\r\n\r\nb\rc\n\xe9") + bz2.compress(b"\x9b\xa8\r\r\nlast\r"),
    ),
    ("05/notes.txt", b"stray"),
    ("05/folder.bz2", None),
    ("05/cut.bz2", shard("lost") + shard("too")[:-5]),
    ("05/text.bz2", b"plain text"),
    ("05/nothing.bz2", bz2.compress(b"")),
    ("05/zero.bz2", b""),
    ("05/16/30.json.bz2", shard("kept")),
    ("05/16_30.json.bz2", shard("same flat name")),
    ("../up: ward.bz2", shard("odd name")),
    (LONG_PATH, shard("deep")),
]
VALID_ARCHIVE = tar(("a.bz2", shard("one")), ("b.bz2", shard("two")))
ARCHIVES = {
    "good.tar": tar(*MEMBERS),
    "_hidden.tar": VALID_ARCHIVE,
    "unlisted.tar": VALID_ARCHIVE,
    "bare.tar": tar(),
    "cut_in_data.tar": VALID_ARCHIVE[:1_550],
    "cut_in_header.tar": VALID_ARCHIVE[:1_100],
    "empty.tar": b"",
    "page.tar": b"<html>not found</html>" * 50,
}
MANIFEST = " good.tar\r\ngood.tar\n\nGOOD.TAR\n../outside.tar\n"
MANIFEST += "\n".join(ARCHIVES.keys() - {"good.tar", "unlisted.tar"})


@pytest.fixture
def downloads(spark, tmp_path):
    folder = tmp_path / "down loads"
    folder.mkdir()
    for name, content in ARCHIVES.items():
        (folder / name).write_bytes(content)
    (tmp_path / "outside.tar").write_bytes(VALID_ARCHIVE)
    (tmp_path / "manifest.txt").write_bytes(MANIFEST.encode())
    return read_manifest(spark, str(tmp_path / "manifest.txt")), ArchiveFolder(
        spark, str(folder)
    )


def test_reads_lines_only_from_valid_shards_of_listed_archives(downloads):
    manifest, archives = downloads
    multistream_rows = [
        ("good.tar", "05/17/30.json.bz2", n, line)
        for n, line in enumerate(["a", "", "b\rc", "雨\r", "last\r"], 1)
    ]
    assert rows(archives.lines(manifest)) == [
        ("_hidden.tar", "a.bz2", 1, "one"),
        ("_hidden.tar", "b.bz2", 1, "two"),
        ("good.tar", "../up: ward.bz2", 1, "odd name"),
        ("good.tar", "05/16/30.json.bz2", 1, "kept"),
        ("good.tar", "05/16_30.json.bz2", 1, "same flat name"),
        *multistream_rows,
        ("good.tar", LONG_PATH, 1, "deep"),
    ]


def test_shard_larger_than_buffer_is_validated_then_streamed():
    lines = [f"line {number} " + "x" * 100 for number in range(30_000)]
    content = shard(*lines)
    blocks = list(read_shard_blocks(io.BytesIO(content), buffer_bytes=1_000))
    assert 1 < len(blocks) < 10
    numbered_lines = [
        line
        for start_line, block in blocks
        for line in enumerate(block.split("\n"), start_line)
    ]
    assert numbered_lines == list(enumerate(lines, 1))
    assert list(read_shard_blocks(io.BytesIO(content[:-3]), buffer_bytes=1_000)) == []


@pytest.mark.parametrize("megabytes", [40, 80])
def test_peak_memory_is_independent_of_shard_size(megabytes):
    content = io.BytesIO(shard(*["x" * 1_023] * 1_024) * megabytes)
    tracemalloc.start()
    try:
        n_lines = sum(block.count("\n") + 1 for _, block in read_shard_blocks(content))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_lines == 1_024 * megabytes
    assert peak < 16 << 20


def test_valid_and_invalid_utf8_decodes_consistently_across_chunks():
    parts = [
        b"a",
        "é".encode(),
        "€".encode(),
        "🌧".encode(),
        b"\xf0\x9f",
        b"\xed\xa0",
        b"\x80",
        b"\xff",
    ]
    text = b"".join(random.Random(1).choices(parts, k=400_000)) + b"\xe2\x82"
    assert list(read_shard_blocks(io.BytesIO(bz2.compress(text)))) == [
        (1, text.decode(errors="replace"))
    ]


def test_storage_error_is_not_treated_as_corruption():
    class FailingStream(io.BytesIO):
        def read(self, size=-1):
            raise OSError("connection reset")

    with pytest.raises(OSError, match="connection reset"):
        list(read_shard_blocks(FailingStream()))


def test_handles_crlf_split_across_bz2_streams():
    content = bz2.compress(b"a\r") + bz2.compress(b"\nb") + bz2.compress(b"c\n\n")
    assert list(read_shard_blocks(io.BytesIO(content))) == [(1, "a"), (2, "bc\n")]


def test_truncated_archive_is_unreadable_when_seek_past_eof_fails():
    for size in (100, 530, 1_100, 1_550, 2_047):
        assert find_shard_offsets(pa.BufferReader(VALID_ARCHIVE[:size]), size) is None
    assert find_shard_offsets(pa.BufferReader(VALID_ARCHIVE[:2_048]), 2_048) == {
        "a.bz2": 0,
        "b.bz2": 1_024,
    }


def test_audit_reports_status_and_counts_per_archive(downloads):
    audit = {
        row[0]: row[1:]
        for row in rows(audit_archive_manifest(*downloads).drop("size_bytes"))
    }
    assert audit == {
        "good.tar": (2, "ok", 9, 2),
        "_hidden.tar": (1, "ok", 2, 0),
        "bare.tar": (1, "ok", 0, 0),
        "unlisted.tar": (0, "unlisted", 2, 0),
        **dict.fromkeys(["GOOD.TAR", "../outside.tar"], (1, "missing", None, None)),
        **dict.fromkeys(
            ["cut_in_data.tar", "cut_in_header.tar"], (1, "unreadable", None, None)
        ),
        **dict.fromkeys(["empty.tar", "page.tar"], (1, "unreadable", None, None)),
    }


def test_staging_writes_one_file_per_shard_and_resumes(downloads, tmp_path):
    manifest, archives = downloads
    staging_dir = tmp_path / "flat"
    stage_archives(
        manifest.filter("archive_name = '_hidden.tar'"), archives, str(staging_dir)
    )
    (staging_dir / ".left-by-a-lost-task.partial").write_bytes(b"half")
    mtimes_before = {
        path: path.stat().st_mtime_ns
        for path in staging_dir.iterdir()
        if path.is_file()
    }

    staged = stage_archives(manifest, archives, str(staging_dir)).collect()

    assert {path: path.stat().st_mtime_ns for path in mtimes_before} == mtimes_before
    assert sorted(row.file_name for row in staged) == sorted(
        path.name for path in staging_dir.glob("[!._]*.bz2")
    )
    expected = {
        path: content
        for path, content in MEMBERS
        if path.endswith(".bz2") and content is not None
    }
    rows_by_member = {
        row.member: row for row in staged if row.archive_name == "good.tar"
    }
    assert {
        member: (staging_dir / row.file_name).read_bytes()
        for member, row in rows_by_member.items()
    } == expected
    assert all(
        row.sha256 == hashlib.sha256(expected[member]).hexdigest()
        for member, row in rows_by_member.items()
    )
    assert rows_by_member["05/17/30.json.bz2"].file_name == "good_05_17_30.json.bz2"


def stage_test_archives(spark, folder, **archives):
    for name, members in archives.items():
        (folder / f"{name}.tar").write_bytes(tar(*members))
    manifest = spark.createDataFrame(
        [(f"{name}.tar",) for name in archives], "archive_name STRING"
    )
    staged = stage_archives(
        manifest, ArchiveFolder(spark, str(folder)), str(folder / "flat")
    )
    return {row.archive_name: row for row in staged.collect()}


def test_staging_overwrites_changed_shard_of_same_size(spark, tmp_path):
    stage_test_archives(spark, tmp_path, f=[("1.bz2", b"corrupt")])
    staged = stage_test_archives(spark, tmp_path, f=[("1.bz2", b"correct")])
    assert (tmp_path / "flat/f_1.bz2").read_bytes() == b"correct"
    assert staged["f.tar"].sha256 == hashlib.sha256(b"correct").hexdigest()


def test_name_collision_across_runs_does_not_duplicate_or_overwrite_shards(
    spark, tmp_path
):
    first = [("x/1.bz2", b"first")]
    second = [("1.bz2", b"other")]
    stage_test_archives(spark, tmp_path, f=first)
    stage_test_archives(spark, tmp_path, f_x=second)
    staged = stage_test_archives(spark, tmp_path, f=first, f_x=second)
    files = {path.name: path.read_bytes() for path in (tmp_path / "flat").glob("*.bz2")}
    assert files == {"f_x_1.bz2": b"first", staged["f_x.tar"].file_name: b"other"}
    assert staged["f_x.tar"].file_name.endswith("-f_x_1.bz2")


def test_task_folder_rejects_path_traversal(tmp_path):
    with pytest.raises(ValueError, match="cannot be the name"):
        TaskFolder(f"file:{tmp_path}").open("../elsewhere")
