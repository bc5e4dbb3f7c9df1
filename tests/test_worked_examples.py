"""Queries against figures worked out by hand. All names and posts are made up for the tests.

Two viewers watch one hour in all. The series Aube is listed under two genres, so its facts repeat.
2025-10-04 is a Saturday, the last day of its week.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.support import (
    TODAY,
    at,
    make_episode,
    make_mention,
    rows_of,
    session,
    make_user,
    write_tables,
)
from viewloom.queries import discover_queries

QUERIES = discover_queries()
SATURDAY = date(2025, 10, 4)
SUNDAY = date(2025, 10, 5)
LAST = date(2025, 10, 19)
FIRST_WEEK = date(2025, 9, 28)
EMPTY_WEEK = date(2025, 10, 12)
EARLIER = date(2025, 9, 7)
HUGE = 2**62

SMALL_DATASET = {
    "raw_contents": [
        make_episode("a1", series_name="Aube"),
        make_episode("a2", series_name="Aube", episode_number=2, release_date=SUNDAY),
        make_episode("a3", series_name="Aube", episode_number=3, genre="Action"),
        make_episode(
            "a4", series_name="Aube", season_number=2, release_date=date(2025, 11, 23)
        ),
        make_episode(
            "b1",
            series_name="Brume",
            genre="Comédie",
            production_type="Achat",
            release_date=SATURDAY,
        ),
        make_episode("a1", series_name=" Aube\t", ingestion_date=EARLIER),
        make_episode("a3", series_name="Aube", ingestion_date=EARLIER),
        make_episode("gone", ingestion_date=EARLIER),
    ],
    "raw_users": [
        make_user("u1", age=5.0),
        make_user("u2", age=6.0, country="be"),
        make_user("u3", age=55.0),
        make_user("u1", age=5.0, ingestion_date=EARLIER),
        make_user("u1", age=5.0, country="CH", ingestion_date=SUNDAY),
        make_user("u2", age=6.0, country="BE", ingestion_date=EARLIER),
    ],
    "raw_viewing_logs": [
        session(
            "s1", "2025-10-04 22:00", 600.0, content_id="a1", device_type="smartphone"
        ),
        session(
            "s2", "2025-10-04 22:30", 540.0, content_id="a2", device_type=" Smartphone"
        ),
        session(
            "s3", "2025-10-04 22:40", 300.0, content_id="a3", device_type="smartphone"
        ),
        session("s4", "2025-10-05 00:00", 1200.0, content_id="b1"),
        session(
            "s5",
            "2025-10-05 22:00",
            360.0,
            content_id="a1",
            user_id="u2",
            device_type="tablette",
        ),
        session("s6", "2025-10-19 10:00", 600.0, content_id="b1", user_id="u2"),
    ],
    "raw_social_mentions": [
        make_mention("m1", "On adore les musiques", content_id="a1", likes_count=10),
        make_mention(
            "m2", "<b>MUSIQUES</b> nulles, musiques", content_id="a1", likes_count=None
        ),
        make_mention("m3", "Super nul", content_id="a2", likes_count=4, shares_count=3),
        make_mention(
            "m4", "Bof", content_id="b1", likes_count=-2, platform=None, author_id=None
        ),
    ],
    "stop_words": [{"stop_word": "les"}],
}
EXTREME_DATASET = {
    "raw_contents": [
        make_episode(f"e{n}", genre=genre) for n, genre in enumerate("ABB", 1)
    ],
    "raw_users": [
        make_user(f"u{n}", country="FR" if n <= 10 else f"X{n}") for n in range(1, 21)
    ],
    "raw_viewing_logs": [
        *(session(f"a{n}", user_id=f"u{n}") for n in range(1, 21)),
        *(session(f"b{n}", user_id=f"u{n}", content_id="e2") for n in range(2, 10)),
        session("endless", "2025-11-01 10:10", 2e12, content_id="e2"),
        session("weeks later", "2025-11-20 10:00", content_id="e3"),
    ],
    "raw_social_mentions": [
        *(
            make_mention(f"m{n}", likes_count=HUGE, shares_count=-HUGE)
            for n in range(2)
        ),
        make_mention("m2", content_id="e2", likes_count=HUGE),
    ],
}

# Query name -> (columns to compare, expected rows, optional filter on the result).
EXPECTED_SMALL = {
    "dim_content": (
        "content_id, cost_per_viewing_hour, total_mentions, avg_sentiment_score, negative_rate",
        [("a1", 3750, 2, 0, 0.5), ("b1", 2000, 1, 0, 0), ("a4", None, 0, None, None)],
        "content_id NOT IN ('a2', 'a3')",
    ),
    "dim_series": (
        "genre, total_seasons, total_episodes, binge_watchers_count, total_viewers",
        [("Action", 1, 1, 1, 2), ("Aventure", 2, 2, 1, 2), ("Comédie", 1, 1, 0, 2)],
    ),
    "star_report": (
        "genre, device_type, views, hours * 60",
        [
            ("Action", "smartphone", 1, 5),
            ("Aventure", "smartphone", 2, 19),
            ("Comédie", "pc", 1, 20),
        ],
        "country = 'FR'",
    ),
    "user_history": (
        "user_id, version_no, country, valid_to",
        [
            ("u1", 1, "FR", SUNDAY),
            ("u1", 2, "CH", TODAY),
            ("u1", 3, "FR", None),
            ("u2", 1, "BE", None),
        ],
        "user_id < 'u3'",
    ),
    "catalogue_changes": (
        "content_id, change_type, changed_columns",
        [
            ("a3", "changed", "episode_number,genre"),
            ("b1", "added", None),
            ("gone", "removed", None),
        ],
        f"ingestion_date = '{TODAY}' AND content_id NOT IN ('a2', 'a4')",
    ),
    "episode_drop_off": (
        "content_id, next_content_id, viewers, continuation_rate",
        [
            ("a1", "a2", 2, 0.5),
            ("a2", "a3", 1, 1),
            ("a3", "a4", 1, 0),
            ("a4", None, 0, None),
        ],
        "series_name = 'Aube'",
    ),
    "stream_binge_alerts": ("*", [("u1", "Aube", SATURDAY, 3, at("2025-10-04 22:40"))]),
    "social_engagement": (
        "*",
        [
            ("a1", "TikTok", 2, 1, 10, 0, 10),
            ("a2", "TikTok", 1, 1, 4, 3, 7),
            ("b1", None, 1, 0, -2, 0, -2),
        ],
    ),
    "profile_feeds": (
        "* EXCEPT (feed, ingestion_date, column_name)",
        [(4, 1, 3, 1, -2, 10, None)],
        "column_name = 'likes_count'",
    ),
}
EXPECTED_EXTREME = {
    "anonymised_audience": (
        "genre, country, is_pooled, unique_viewers",
        [("A", "FR", False, 10), ("A", None, True, 10)],
    ),
    "social_engagement": (
        "likes, shares, total_engagement",
        [(HUGE, 0, HUGE), (None, -2 * HUGE, 0)],
    ),
}
SCENARIOS = {
    "small": (SMALL_DATASET, EXPECTED_SMALL),
    "extreme": (EXTREME_DATASET, EXPECTED_EXTREME),
}
CASES = [
    (scenario, name)
    for scenario, (_, expected) in SCENARIOS.items()
    for name in expected
]


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    """Return a result future per case. Small queries are latency-bound, so run them in parallel."""
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **SCENARIOS[name][0])
        for name in SCENARIOS
    }

    def run_query(scenario, name):
        columns, _, *condition = SCENARIOS[scenario][1][name]
        result = QUERIES[name](spark, data_dirs[scenario]).filter(
            "".join(condition) or "true"
        )
        return rows_of(spark.sql(f"SELECT {columns} FROM {{result}}", result=result))

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {case: pool.submit(run_query, *case) for case in CASES}


@pytest.mark.parametrize(("world", "name"), CASES)
def test_query_returns_expected_rows(answers, world, name):
    def round_floats(rows):
        return [
            [round(v, 9) if isinstance(v, float) else v for v in row] for row in rows
        ]

    assert round_floats(answers[world, name].result()) == round_floats(
        SCENARIOS[world][1][name][1]
    )
