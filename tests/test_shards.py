"""Tests for parsing, ingesting and compacting raw lines. All lines are synthetic; many are deliberately malformed."""

import json
import random
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tagtide.analytics.feed_audit import profile_json_schema
from tagtide.functions.strict_json import mask_json_values
from tagtide.jobs.staging import compact_lines, ingest_lines
from tagtide.plans.live import stream_shards_to_history
from tagtide.sources.shards import (
    read_raw_json,
    find_shards,
    read_shard_lines,
    parse_lines,
    parse_posts,
    read_posts,
    stream_posts,
)
from tagtide.storage.tiers import HistoryTier
from tagtide.streaming.tiers import LiveHistory
from tests.awkward import MALFORMED_LINES
from tests.support import (
    as_line,
    at,
    data_files,
    make_df,
    post,
    rows,
    shard,
    write_dataset,
)


def numbered(spark, lines):
    return make_df(
        spark,
        [("shard", line_no, line) for line_no, line in enumerate(lines, 1)],
        "shard_lines",
    )


def drained(stream_df, base_dir):
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(base_dir / "checkpoint")
    )
    writer.start(str(base_dir / "drained"), "parquet").awaitTermination()
    return stream_df.sparkSession.read.parquet(str(base_dir / "drained"))


def test_parse_lines_classifies_each_line(spark):
    expected_kinds = {
        **dict.fromkeys(
            [
                *MALFORMED_LINES,
                '{"id": 1,}',
                '{"a": NaN}',
                '{"id": 9223372036854775808}',
            ],
            "malformed",
        ),
        **dict.fromkeys(["", " \t\r"], "blank"),
        **dict.fromkeys(
            ["{}", '{"delete": [1]}', '{"lang": null, "user": {"lang": "en"}}'],
            "no_post",
        ),
        **dict.fromkeys(
            ['{"id": 1}\r', '{"lang": ""}', '{"entities": {"hashtags": []}}'], "post"
        ),
    }
    assert (
        dict(rows(parse_lines(numbered(spark, expected_kinds)).select("line", "kind")))
        == expected_kinds
    )


def test_parse_lines_distinguishes_strings_from_other_json_types(spark):
    values = ["2024", "-1", "true", "false", "[]", "{}"]
    unquoted_lines = [
        f'{{"entities": {{"hashtags": [{{"text": "a"}}, {{"text": {value}}}]}}}}'
        for value in values
    ]
    quoted_lines = [
        f'{{"entities": {{"hashtags": [{{"text": "{value}"}}]}}}}' for value in values
    ]
    parsed_df = parse_lines(numbered(spark, unquoted_lines + quoted_lines)).select(
        "line_no", "entities.hashtags.text"
    )
    assert [texts for _, texts in rows(parsed_df)] == [None] * len(values) + [
        (value,) for value in values
    ]


def test_language_filter_matches_json_escaped_values(spark):
    languages = [
        '"en"',
        r'"\u0065n"',
        r'"e\u006E"',
        '"es", "user": {"lang": "en"}',
        '"EN"',
        r'"a\/b"',
    ]
    lines_df = numbered(
        spark,
        [
            f'{{"id": {n}, "lang" : {lang_json}}}'
            for n, lang_json in enumerate(languages)
        ],
    )
    assert rows(parse_posts(lines_df, "en").select("id")) == [(0,), (1,), (2,)]
    assert rows(parse_posts(lines_df, "a/b").select("id")) == [(5,)]


def test_history_stream_filters_by_hashtags_and_language_before_parsing(
    spark, tmp_path
):
    posts = [
        post(1, "2024-03-05", "rain"),
        post(2, "2024-03-05"),
        post(3, "2024-03-05", "lluvia", lang="es"),
    ]
    lines = [*map(as_line, posts), '{"delete": {"id": 2}}']
    data_dir = write_dataset(
        tmp_path, shard_lines=[("shard", n, line) for n, line in enumerate(lines, 1)]
    )
    with patch("tagtide.sources.shards.parse_lines", wraps=parse_lines) as parse_spy:
        assert rows(stream_shards_to_history(spark, data_dir)) == [
            ("rain", at("2024-03-05"), 1)
        ]
    assert rows(drained(parse_spy.call_args.args[0], tmp_path)) == [(lines[0],)]


def test_tagged_stream_matches_all_json_encodings_of_hashtags(spark, tmp_path):
    tagged = [
        '"hashtags":[{"text":"rain"}]',
        '"hashtags" \t:\r [ \t{"text": null}]',
        '"hashtags": [null]',
        r'"\u0068ashtags": [{}]',
        r'"hashtag\u0073": [{}]',
        '"more": {"hashtags": []}, "hashtags": [{}]',
    ]
    untagged = [
        '"hashtags": [ ]',
        '"hashtags": null',
        '"hashtags": {}',
        '"more": {"hashtags": [{}]}',
        '"hashtags": [{',
    ]
    lines = [
        f'{{"id": {n}, "lang": "en", "entities": {{{member}}}}}'
        for n, member in enumerate(tagged + untagged)
    ]
    shard_dir = tmp_path / "shards"
    shard_dir.mkdir()
    (shard_dir / "packed.json.bz2").write_bytes(shard(*lines, "", *MALFORMED_LINES))
    (shard_dir / "plain.json").write_bytes("\r\n".join(lines).encode())
    streamed_df = drained(
        stream_posts(spark, str(shard_dir), language="en", tagged=True), tmp_path
    )
    assert rows(streamed_df) == rows(
        read_posts(spark, str(shard_dir)).filter("size(entities.hashtags) > 0")
    )
    assert rows(streamed_df.groupBy("id").count()) == [
        (n, 2) for n in range(len(tagged))
    ]


def test_unfiltered_stream_can_resume_with_tagged_filter(spark, tmp_path):
    shard_dir = tmp_path / "shards"
    first = post(None, "2024-03-05", "rain", None)
    second = post(2, "2024-03-05", "rain")
    job = LiveHistory(
        spark, str(tmp_path / "job"), HistoryTier(spark, str(tmp_path / "tier"))
    )
    shard_dir.mkdir()
    (shard_dir / "1.json.bz2").write_bytes(shard(as_line(first)))
    job.catch_up(stream_posts(spark, str(shard_dir)))
    (shard_dir / "2.json.bz2").write_bytes(shard(as_line(first), as_line(second)))
    counts_df = job.catch_up(
        stream_posts(spark, str(shard_dir), language="en", tagged=True)
    )
    assert rows(counts_df) == [("rain", at("2024-03-05"), 2)]


def test_ingest_writes_typed_posts_and_quarantines_malformed_lines(spark, tmp_path):
    valid_line = (
        '{"quoted_status": {"id": 2, "lang": 7}, "id": 1164062385805692929, "l\\u0061ng": "en",'
        ' "entities": {"hashtags": [{"text": "caf\\u00e9 \\ud83c\\udf27 \\"", "indices": [0, null], "more": 1}, null]}}'
    )
    ingest_lines(numbered(spark, ['{"id": 5}', "earlier run"]), str(tmp_path / "out"))
    lines_df = numbered(spark, [valid_line, "", '{"id": "2"}', '{"limit": {}}'])
    posts_df, quarantined_df = ingest_lines(lines_df, str(tmp_path / "out"))
    assert rows(posts_df) == [
        (
            "shard",
            1,
            1164062385805692929,
            None,
            "en",
            (((0, None), 'café \U0001f327 "'), None),
        )
    ]
    assert rows(quarantined_df) == [("shard", 3, '{"id": "2"}')]


def test_plain_and_compressed_shards_are_discovered_recursively(spark, tmp_path):
    root = tmp_path / "a b+c%20"
    (root / "05/16").mkdir(parents=True)
    first, second = (as_line(post(post_id, "2024-03-05", "rain")) for post_id in (1, 2))
    (root / "05/16/30.json.bz2").write_bytes(shard(first, "broken\r"))
    (root / "plain.json").write_bytes(f"{second}\r\n".encode())
    assert rows(read_posts(spark, str(root)).select("id")) == [(1,), (2,)]
    assert rows(read_raw_json(spark, str(root)).select("id")) == [(1,), (2,)]
    assert rows(find_shards(spark, str(root))) == [
        ("05/16/30.json.bz2", len(shard(first, "broken\r")))
    ]
    assert rows(read_shard_lines(spark, str(root))) == [
        ("05_16_30.json.bz2", "broken"),
        ("05_16_30.json.bz2", first),
    ]


def test_corrupt_shards_of_any_size_are_skipped_without_failing_the_job(
    spark, tmp_path
):
    shard_dir = tmp_path / "shards"
    valid = shard(*(as_line(post(n, "2024-03-05", "rain")) for n in range(3)))
    base = shard(as_line(post(9, "2024-03-05", "lost")))
    shard_dir.mkdir()
    for name, content in {
        "sound": valid,
        "trailer": base[:-3],
        "middle": base[:60],
        "large": base + base[:60],
    }.items():
        (shard_dir / f"{name}.json.bz2").write_bytes(content)
    with (shard_dir / "large.json.bz2").open("r+b") as file:
        file.truncate(200 << 20)
    assert rows(read_posts(spark, str(shard_dir)).select("id")) == [(0,), (1,), (2,)]
    job = LiveHistory(
        spark, str(tmp_path / "job"), HistoryTier(spark, str(tmp_path / "tier"))
    )
    assert rows(
        job.catch_up(stream_posts(spark, str(shard_dir))).drop("hour_start")
    ) == [("rain", 3)]


@pytest.mark.parametrize("depth", [450, 550, 6_000])
def test_parse_lines_handles_deeply_nested_unused_fields(spark, depth):
    def make_line(leaf, post_id="1", suffix=""):
        return f'{{"x": {'[{"]\\"": ' * depth}{leaf}{"}]" * depth}, "id": {post_id}, "lang": "2"{suffix}}}'

    lines = [
        *map(make_line, ("null", "nul", "[1,]", "[}")),
        make_line("1", '"1"'),
        make_line("1", suffix=","),
        make_line("1")[:-30],
    ]
    parsed_df = parse_lines(numbered(spark, lines)).select("line_no", "kind", "id")
    assert rows(parsed_df) == [
        (1, "post", 1),
        *((line_no, "malformed", None) for line_no in range(2, 8)),
    ]


def test_compaction_preserves_all_lines_in_one_file_per_day(spark, tmp_path):
    lines = [
        (f"feed_2024_03_0{1 + n % 2}_{n}.bz2", line_no, " same\r")
        for n in range(60)
        for line_no in (1, 2)
    ]
    lines.append(("undated", 1, ""))
    for _ in range(2):
        compacted_df = compact_lines(
            make_df(spark, lines, "shard_lines"), str(tmp_path / "out")
        )
    assert rows(compacted_df.drop("archive_day")) == sorted(lines)
    assert rows(compacted_df.select("archive_day").distinct()) == [
        (None,),
        (date(2024, 3, 1),),
        (date(2024, 3, 2),),
    ]
    assert len(data_files(tmp_path)) == 3


def test_schema_profile_includes_nested_fields(spark):
    lines = [
        '{"a": [[1, 2.5], [], null], "b.c": {"": true}}',
        '{"a": "text"}',
        '{"a": NaN}',
        "[1]",
        '{"a": 1} x',
    ]
    assert rows(profile_json_schema(numbered(spark, lines))) == [
        ("a", "array", 1, 1),
        ("a", "string", 1, 1),
        ("a[]", "array", 2, 1),
        ("a[]", "null", 1, 1),
        ("a[][]", "number", 2, 1),
        ("b.c", "object", 1, 1),
        ("b.c.", "boolean", 1, 1),
    ]


def test_schema_profile_handles_nesting_beyond_the_recursion_limit(spark):
    nested = '{"a": ' + "[" * 12_000 + '1, {"b": "c"}' + "]" * 12_000 + "}"
    profile_df = profile_json_schema(
        numbered(
            spark,
            [
                nested,
                nested.replace("1,", "1"),
                nested.replace('"c"', '"c",'),
                f"{nested} 1",
            ],
        )
    )
    counts_by_type = dict(rows(profile_df.groupBy("json_type").sum("n_lines")))
    assert counts_by_type == {"array": 12_000, "number": 1, "object": 1, "string": 1}


def test_mask_json_values_preserves_schema_and_validity(spark):
    def infer_types(value):
        if isinstance(value, dict):
            return {key: infer_types(child) for key, child in value.items()}
        return list(map(infer_types, value)) if isinstance(value, list) else type(value)

    def infer_schema(text):
        try:
            return infer_types(json.loads(text, parse_int=float))
        except ValueError:
            return None

    valid_line = (
        r'{"k1": "a\": 1", "2" : [-0.5e+3, 10, "\u00e9\\", true], "": {"x": 0}}'
    )
    rng = random.Random(1)
    offsets = (rng.randrange(len(valid_line)) for _ in range(3_000))
    lines = [
        valid_line[:i]
        + rng.choice([*'"\\:,.-e01 \t', ""])
        + valid_line[i + rng.randint(0, 1) :]
        for i in offsets
    ]
    masked_by_line = dict(
        rows(
            numbered(spark, [valid_line, *lines]).select(
                "line", mask_json_values(F.col("line"))
            )
        )
    )
    assert (
        masked_by_line[valid_line]
        == '{"k1": "", "2" : [ 0 ,  0 , "", true], "": {"x":  0 }}'
    )
    assert all(
        infer_schema(line) == infer_schema(masked)
        for line, masked in masked_by_line.items()
    )
