"""A small edge-case dataset. All posts, keywords and malformed lines are synthetic test data."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import as_line, at, post, shard, tar, write_dataset

KEYWORDS = [
    *(
        "rain",
        "Rain",
        "RAIN",
        "train",
        "radar",
        "",
        " rain",
        "café",
        "café",
        "雨",
        "\U0001f327",
        "ｚ",
    ),
    *("a-----b", "dash-", 'quo"te', "back\\slash", "line\nbreak", "100%", "x" * 300),
]
UNREADABLE_TIMES = [
    *(
        None,
        "",
        "unknown",
        "Fri Feb 30 06:07:09 +0000 2024",
        "Tue Mar 05 24:00:00 +0000 2024",
    ),
    *(
        "Tue Mar 5 06:07:09 +0000 2024",
        "tue mar 05 06:07:09 +0000 2024",
        "Tue Mar 05 06:07:09 +0000 2024\n",
    ),
    *(
        "Tue Mar 05 06:07:60 +0000 2024",
        "Tue Mar 05 06:07:09 UTC 2024",
        "Tue Mar 05 06:07:09 +0000 0000",
    ),
]
UNREADABLE_LABELS = [
    *(None, "", "2024-03-27 6:00", "2024-3-27 06:00"),
    *("2023-2-30 5:00", "2024-3-27 24:00", "2024-3-27 6:30"),
]
BOUNDARY_TIMES = [
    *(
        "2024-03-10 02:30",
        "2024-03-24 23:59:59",
        "2024-03-25",
        "2024-03-30 23:59:59",
        "2024-03-31",
    ),
    *(
        "2024-03-31 23:59:59",
        "2024-04-01",
        "2031-07-01 12:00",
        "1970-01-01",
        "1969-12-31 23:10",
        "2023-12-29 10:00",
    ),
    *(
        "2024-01-02 10:00",
        "2024-02-29 06:00",
        "2024-02-29 12:00",
        "2024-02-29 18:00:01",
    ),
    *("0999-03-05 06:00", "1582-10-10 06:00", "9999-12-01 23:59:59"),
]
MALFORMED_LINES = [
    *(
        "not json",
        "null",
        "[]",
        "7",
        '[{"id": 1}]',
        '{"id": 1',
        '{"id": 1} tail',
        '{"id": 1}{"id": 2}',
        '{"id": 1}]}',
    ),
    *(
        '{"id": 1}, {"id": 2}',
        "{'id': 1}",
        '{"id": "1"}',
        '{"id": 1.5}',
        '{"lang": 5}',
        '{"created_at": {}}',
    ),
    *(
        '{"entities": []}',
        '{"entities": {"hashtags": "n/a"}}',
        '{"entities": {"hashtags": [{"text": 3}]}}',
    ),
    *(
        '{"entities": {"hashtags": [{"indices": ["a"]}]}}',
        '{"id": "x", "delete": {"id": 2}}',
    ),
]
OTHER_LINES = [
    *(
        "",
        " \t\r",
        "{}",
        '{"limit": {"track": 5}}',
        '{"entities": {}}',
        '{"user": {"id": 5, "lang": "en"}}',
    ),
    *(
        '{"delete": {"id": 3}}',
        '{"delete": {"id": 3}}',
        '{"delete": {"id": "4"}}',
        '{"delete": 5}',
    ),
    *(
        '{"delete": {"id": 999999}}',
        ' {"id": 9223372036854775807, "entities": {"hashtags": [null, {}]}} ',
    ),
]
TERMS = [None, "#rain", " #RAIN ", "snow", "ain", "n", "a", "b", "dash"]
TERMS += [".*", "r.in", "rain(", "^rain", "t?rain", "rai+n"]
TERMS += [
    "rain|radar",
    "[rR]ain",
    "(?i)rain",
    "x{3}",
    "2024-3-27|zzz",
    "\\w",
    "x" * 299,
    "y" + "x" * 20,
    "*",
]
END = datetime(2024, 4, 1)


def write_awkward_dataset(folder: Path) -> str:
    """Write the edge-case dataset to ``folder`` and return its path."""
    rng = random.Random(7)
    posts = _generate_posts(rng)
    lines = [as_line(row) for row in posts] + MALFORMED_LINES + OTHER_LINES
    rng.shuffle(lines)
    shards = ["feed_2024_03_05_05_16_30.json.bz2", "a_b_2024_03_06_x_2024_03_07.bz2"]
    shards += ["feed_2024_02_31_x", "", "undated"]
    horizons = ["day", "day", "week", "week", "all", "year"]
    archives = [
        f"{source}_2024_03_{day:02}.tar"
        for source in ("feed", "a_b")
        for day in (1, 2, 3, 6, 7, 9)
    ]
    return write_dataset(
        folder,
        posts=posts,
        load_batches=[
            *(
                (n, date(2024, 3, 25 + n), at("2024-03-26 00:10") + timedelta(n))
                for n in range(1, 5)
            ),
            (5, date(2024, 3, 30), at("2024-04-01 00:30")),
            (6, date(2024, 3, 31), at("2024-04-01 00:10")),
            (7, date(2024, 3, 31), at("2024-04-01 00:10")),
            (8, date(2024, 3, 29), at("2024-03-31 00:30")),
            (-40, date(2024, 2, 1), at("2024-02-02")),
            *(
                (100 + day, date(2024, 2, day), at("2024-02-20"))
                for day in range(5, 19)
            ),
        ],
        shard_lines=[(shards[i % 5], i // 5 + 1, line) for i, line in enumerate(lines)],
        manifest_lines=zip(
            [
                *archives,
                f" {archives[1]}\r",
                "",
                "feed_2024_02_31.tar",
                "_2024_03_01.tar",
            ]
        ),
        archive_files=[
            (name, tar(("05/30.json.bz2", shard(*lines[n::9]))))
            for n, name in enumerate(archives[1:-2])
        ],
        history_docs=_generate_history_docs(rng),
        week_docs=_generate_week_docs(rng),
        day_writes=_generate_day_writes(rng),
        search_requests=[
            (
                request_id,
                rng.choice(KEYWORDS + TERMS),
                rng.choice(horizons),
                _random_timestamp(rng),
            )
            for request_id in range(900)
        ],
    )


def _generate_posts(rng: random.Random) -> list[dict]:
    event_times = [
        END - timedelta(seconds=int(rng.expovariate(1 / 500_000))) for _ in range(700)
    ]
    posts = []
    for post_id, event_time in enumerate(
        event_times + [at(text) for text in BOUNDARY_TIMES]
    ):
        keywords = rng.choices(
            [*KEYWORDS, None],
            [30, *[2] * len(KEYWORDS)],
            k=rng.choice([0, 1, 1, 2, 3, 6]),
        )
        delay = timedelta(
            seconds=rng.choice([0, 0.5, -0.5, 40, 86_400, 86_400.000001, 900_000])
        )
        fields = {"user_id": rng.choice([None, 1, 2, 3]), "batch_id": rng.randint(0, 8)}
        fields["received_at"] = min(event_time + delay, END)
        if post_id >= len(event_times):
            posts.append(
                post(post_id, event_time.isoformat(), "rain", "edge", **fields)
            )
            continue
        row = post(
            rng.choice([post_id] * 9 + [None]),
            event_time.isoformat(),
            *keywords,
            **fields,
        )
        row["lang"] = rng.choice(["en"] * 20 + ["EN", "en ", "es", "", None])
        row["created_at"] = row["created_at"].replace(
            "+0000", rng.choice(["+0000", "+0530", "-0030", "-9999"])
        )
        posts.append(row)
    for row in posts[:120]:
        null_index_entities = {
            "hashtags": [
                {**tag, "indices": None} for tag in row["entities"]["hashtags"]
            ]
        }
        overrides = [
            {},
            {"batch_id": 7, "received_at": END, "user_id": 0},
            {"entities": null_index_entities},
            {"lang": "es"},
        ]
        posts.append({**row, **rng.choice(overrides)})
    posts += [
        post(5_000, "2024-03-05", "rain", "radar", created_at=text)
        for text in UNREADABLE_TIMES
    ]
    posts += [
        post(5_001, "2024-03-05", entities=value)
        for value in (None, {}, {"hashtags": []}, {"hashtags": [None]})
    ]
    posts += [
        post(7_000, f"2024-02-{day:02}", "tide", *["ebb"] * (1 + day % 3))
        for day in range(5, 19)
    ]
    return posts + [
        post(n, "2024-03-06", *(f"wide{k}" for k in range(n % 3, 150 + n % 3 * 5)))
        for n in (6_000, 6_001)
    ]


def _generate_history_docs(rng: random.Random) -> list[tuple]:
    def generate_batch() -> list:
        end_time = END - timedelta(
            days=rng.choice([-2, 0, 3, 8, 200, 365, 380, 730, 1_100])
        )
        points = [
            (
                _format_hour_label(end_time - timedelta(hours=rng.randrange(80))),
                rng.choice([1, 2, 80, 0, None, -1]),
            )
            for _ in range(9)
        ]
        return [*points, (rng.choice(UNREADABLE_LABELS), 4), None]

    docs = []
    for doc_id, keyword in enumerate(
        [*KEYWORDS[1:], None, "rain", "rain", "radar"], start=10
    ):
        batches = [generate_batch() for _ in range(rng.randint(1, 9))] + [
            None,
            [],
            None,
            [],
        ]
        batches += [batches[0][::-1], batches[0], batches[0] + batches[0][:1]][
            : rng.randint(0, 3)
        ]
        docs.append((doc_id, keyword, batches))
    offsets = (0, 1, 720, 5_040, 5_759, 5_760, 10_079)
    sparse_points = [
        (_format_hour_label(at("2022-01-01") + timedelta(hours=hours)), 2)
        for hours in offsets
    ]
    return [*docs, (1, "radar", None), (2, "hollow", []), (3, "gaps", [sparse_points])]


def _generate_week_docs(rng: random.Random) -> list[tuple]:
    days = [f"2024-3-{day}" for day in range(23, 32)]
    days += ["2024-4-1", "2024-10-1", "2024-2-31", "2024-03-27", "undefined"]
    times = ["0:00", "6:00", "10:00", "23:00", "06:00", "24:00", None]
    keys = [f"{rng.choice(KEYWORDS)}-----{rng.choice(days)}" for _ in range(300)] + [
        None,
        "rain",
        "2024-3-27",
    ]
    doc_points = [
        [(rng.choice(times), rng.choice([1, 2, 5, 0, None])) for _ in range(6)] + [None]
        for _ in keys
    ]
    return [
        (doc_id, key, rng.choice([doc_points[doc_id]] * 8 + [None, []]))
        for doc_id, key in enumerate(keys)
    ]


def _generate_day_writes(rng: random.Random) -> list[tuple]:
    def generate_payload() -> str:
        labels = [
            f"2024-3-31 {hour}:00" for hour in (0, 6, 10, 23)
        ] * 3 + UNREADABLE_LABELS[1:]
        points = [
            [rng.choice(labels), rng.choice([1, 2, 3, 16, 17, 0, None, "2", 2.5, True])]
            for _ in range(6)
        ]
        object_json = (
            "{"
            + ", ".join(f"{json.dumps(label)}: {json.dumps(n)}" for label, n in points)
            + "}"
        )
        valid = rng.choice([json.dumps(points), object_json])
        return rng.choice(
            [valid] * 12
            + [
                f" {valid}\n",
                valid[:-1],
                f"{valid} tail",
                "",
                "[]",
                "{}",
                "5",
                "[1, 2]",
            ]
        )

    return [
        (write_id, rng.choice(KEYWORDS[:9]), generate_payload(), _random_timestamp(rng))
        for write_id in range(120)
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    return END - timedelta(
        hours=12 * rng.randint(-1, 12), seconds=rng.choice([0, 0, 0, 1, -1, 100])
    )


def _format_hour_label(hour: datetime) -> str:
    return f"{hour.year}-{hour.month}-{hour.day} {hour.hour}:00"
