"""Test column expressions against expected values computed by hand or in plain Python."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagtide.functions import labels, series, text, times, trend
from tagtide.functions.routines import register_sql_functions
from tests.awkward import UNREADABLE_LABELS, UNREADABLE_TIMES
from tests.support import at, make_df


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that loads values into column ``x`` and evaluates an expression on each row."""

    def evaluate_expression(expression, values, data_type="STRING"):
        df = make_df(spark, [(value,) for value in values], f"x {data_type}")
        return df.select(expression).toArrow().column(0).to_pylist()

    return evaluate_expression


def test_wall_clock_ignores_offset_weekday_and_daylight_saving(evaluate):
    raw_times = [
        "Wed Aug 21 01:31:00 +0530 2019",
        "Fri Mar 10 02:30:09 -0800 2024",
        "Thu Feb 29 23:59:59 +9999 2024",
    ]
    expected = [
        at("2019-08-21 01:31"),
        at("2024-03-10 02:30:09"),
        at("2024-02-29 23:59:59"),
    ]
    assert evaluate(times.wall_clock("x"), raw_times) == expected


def test_unparseable_timestamps_return_null(evaluate):
    assert set(evaluate(times.wall_clock("x"), UNREADABLE_TIMES)) == {None}


def test_utc_offset_preserves_sign_below_one_hour(evaluate):
    raw_times = ["Tue Mar 05 06:07:09 -0030 2024", "Tue Mar 05 06:07:09 +0530 2024"]
    assert evaluate(times.utc_offset("x"), raw_times) == [
        timedelta(minutes=-30),
        timedelta(minutes=330),
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(
    moments=st.lists(
        st.datetimes(at("1000-01-01"), at("9999-12-31")), min_size=20, max_size=40
    )
)
def test_hour_labels_round_trip(evaluate, moments):
    raw_times = [f"{ts:%a %b %d %H:%M:%S +0000 %Y}" for ts in moments]
    parsed = evaluate(
        labels.parse_hour_label(labels.hour_label(times.wall_clock("x"))), raw_times
    )
    assert parsed == [ts.replace(minute=0, second=0, microsecond=0) for ts in moments]


def test_hours_are_floored_and_formatted_without_padding(evaluate):
    timestamps = [at("2024-03-10 02:59:59"), at("1969-12-31 00:10"), None]
    assert evaluate(times.floor_hour("x"), timestamps, "TIMESTAMP_NTZ") == [
        at("2024-03-10 02:00"),
        at("1969-12-31"),
        None,
    ]
    assert evaluate(labels.hour_label("x"), timestamps, "TIMESTAMP_NTZ") == [
        "2024-3-10 2:00",
        "1969-12-31 0:00",
        None,
    ]


def test_non_canonical_hour_labels_parse_to_null(evaluate):
    assert set(
        evaluate(
            labels.parse_hour_label(F.col("x")), [*UNREADABLE_LABELS, "2024-3-5 6:00\n"]
        )
    ) == {None}


def test_day_keys_split_on_last_separator(evaluate):
    keys = ["a-----b-----2024-3-5", "dash------2024-3-5", "-----2024-3-5", "2024-3-5"]
    expected = [
        ["a-----b", "2024-3-5"],
        ["dash-", "2024-3-5"],
        ["", "2024-3-5"],
        [None, None],
    ]
    assert evaluate(F.array(*labels.split_day_key(F.col("x"))), keys) == expected


def test_archive_names(evaluate):
    names = [
        "a_b_2024_03_05.tar",
        "a_2024_02_31.tar",
        "_2024_03_05.tar",
        "A_2024_03_05.TAR",
    ]
    assert evaluate(text.extract_archive_source("x"), names) == ["a_b", "a", None, None]
    assert evaluate(text.archive_day("x"), names) == [
        date(2024, 3, 5),
        None,
        None,
        None,
    ]
    assert evaluate(text.flat_shard_name("x", F.lit("05/16/30.bz2")), names[:1]) == [
        "a_b_2024_03_05_05_16_30.bz2"
    ]


def test_search_terms_are_cleaned_by_unicode_rules(evaluate):
    terms = [" #Rain ", "##rain", "# rain", "\train", "ΟΔΟΣ", "İ"]
    assert evaluate(text.clean_search_term("x"), terms) == [
        "rain",
        "#rain",
        " rain",
        "\train",
        "οδος",
        "İ".lower(),
    ]


def test_percent_change_rounds_exact_double_value(spark):
    baselines = F.explode(F.lit([1, 3, 16, 80, 2_000, 4_000, 10_000])).alias("baseline")
    pairs = spark.range(1, 6_000).select(baselines, F.col("id").alias("latest"))
    results = pairs.select(
        "*", trend.percent_change(F.col("baseline"), F.col("latest"))
    ).collect()
    for baseline, latest, percent in results:
        exact = Decimal((latest / baseline - 1) * 100).quantize(
            Decimal("0.1"), ROUND_HALF_UP
        )
        assert repr(percent) == repr(float(exact) + 0.0)
    by_pair = {(baseline, latest): percent for baseline, latest, percent in results}
    assert [
        by_pair[pair] for pair in ((80, 29), (16, 17), (2_000, 39), (2_000, 1_999))
    ] == [-63.7, 6.3, -98.0, 0.0]


def test_pairs_and_object_payloads_round_trip(evaluate):
    pairs_json = '[["2024-3-31 6:00", 2], ["2024-3-31 10:00", 1]]'
    object_json = '{"2024-3-31 6:00":2,"2024-3-31 10:00":1}'
    unordered_json = '{"2024-3-31 10:00": 7, "2024-3-31 10:00": 1, "2024-3-31 6:00": 2, "2024-3-31 6:00": "9", "no": 3}'
    decoded = series.decode_series_payload("x")
    assert (
        evaluate(
            series.encode_pairs_payload(decoded),
            [pairs_json, object_json, unordered_json],
        )
        == [pairs_json] * 3
    )
    assert (
        evaluate(
            series.encode_object_payload(decoded),
            [pairs_json, object_json, unordered_json],
        )
        == [object_json] * 3
    )
    assert evaluate(F.array(*series.series_to_chart_axes(decoded)), [pairs_json]) == [
        ["'2024-3-31 6:00','2024-3-31 10:00'", "2,1"]
    ]


def test_payloads_without_valid_points_decode_to_null(evaluate):
    # These payloads are intentionally malformed.
    payloads = [
        "",
        "[]",
        "null",
        '[["2024-3-31 6:00", 2]',
        '[["2024-3-31 6:00", 2]] x',
        '[["2024-3-31 6:00", 2, 3]]',
    ]
    payloads += [
        '{"2024-3-31 6:00": 2.0}',
        '{"2024-3-31 6:00": 0}',
        '{"2024-3-31 6:00": [2]}',
        '["2024-3-31 6:00", 2]',
    ]
    assert evaluate(series.decode_series_payload("x"), payloads) == [None] * len(
        payloads
    )


def test_sql_functions_can_be_registered_with_custom_names(spark):
    session = spark.newSession()
    register_sql_functions(session, hour_label="hour_of", hashtag_text="text_of")
    row = session.sql(
        """SELECT hour_of('Sun Mar 10 02:07:09 +0000 2024'), hour_of('Tue Oct 01 00:07:09 +0000 2024'), hour_of('?'),
                  text_of(named_struct('indices', array(1L), 'text', ' Rain')), text_of(NULL)"""
    ).first()
    assert tuple(row) == ("2024-3-10 2:00", "2024-10-1 0:00", None, " Rain", None)
