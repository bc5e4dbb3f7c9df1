"""Generate small random tables with frequent edge-case values and key collisions.

All names, posts and malformed lines are synthetic test data.
"""

import csv
import io
import json
import math
import random
from datetime import date, timedelta

from tests.support import TODAY, at
from viewloom.sources.feeds import FEEDS, GENRES

DELIVERY_DATES = [
    date(2025, 9, 7),
    date(2025, 9, 14),
    date(2025, 10, 19),
    date(2025, 11, 29),
    TODAY,
]
SERIES = [
    "Renard",
    "L'Île, à nous",
    'Le "Grand" Zoo',
    "Mission: Océan",
    "Studio s22",
    "Étoile 🎉",
]
PADDING = [" ", "\t", "\n", "\r\n", "\xa0", "\u2003", "\x85", "\u3000 "]
EDGE_CASE_NUMBERS = [0.0, 0.4, 0.5, 2.5, -2.5, 100_000.0, math.nan, math.inf, 1e19]
EDGE_CASE_TIMESTAMPS = [
    at(text)
    for text in (
        "1970-01-01 00:00:00",
        "2019-12-31 23:59:59.999999",
        "2020-01-01 00:00:00",
        "2030-12-30 23:59:59",
        "2030-12-31 00:00:00",
    )
]
PHRASES = [
    "on adore",
    "DÉÇU",
    "de\u0301c\u0327u",
    "goûter annulé",
    "super nul",
    "<b>la\nmusique</b>",
    "2 < 3 <3",
    "&amp;lt;b&gt; &nbsp;&#39;",
    "<a href='x'",
    "les dessins 🎉 dessins",
    "",
]
ERASURE_REQUESTS = [
    ("u0", TODAY),
    ("\tu1\xa0", None),
    ("u1", date(2025, 12, 4)),
    ("u2", date(2025, 12, 5)),
    ("U3", TODAY),
    (" ", TODAY),
    (None, TODAY),
]
MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    "42",
    "null",
    "[]",
    "export interrompu",
    '"open,quote',
    "a,b",
]


def generate_messy_tables(seed):
    """Generate rows for every ``Dataset`` table, keyed by table name."""
    rng = random.Random(seed)
    episodes = _generate_episodes(rng)
    users = _generate_users(rng)
    feed_records = [
        episodes,
        users,
        _generate_sessions(rng, users, episodes),
        _generate_mentions(rng, episodes),
    ]
    tables = {
        feed.table_name: _deliver(rng, rows) for feed, rows in zip(FEEDS, feed_records)
    }
    mappings = [
        ("os", "linux", "Linux"),
        ("country", "france", "FR"),
        ("genre", "docu", "Documentaire"),
    ]
    return tables | {
        "feed_lines": _generate_feed_lines(rng, feed_records),
        "erasure_requests": [
            {"request_id": request_id, "user_id": user_id, "requested_on": requested_on}
            for request_id, (user_id, requested_on) in enumerate(ERASURE_REQUESTS)
        ],
        "label_mappings": [
            dict(zip(("label_kind", "raw_label", "standard_label"), row))
            for row in mappings * 2
        ],
        "mention_labels": [
            {"mention_id": f"m{i}", "sentiment_label": rng.randrange(4)}
            for i in range(60)
        ],
        "stop_words": [{"stop_word": "les"}, {"stop_word": "on"}],
        "title_list": [
            {
                "title_id": title_id,
                "title": rng.choice([*SERIES, None]),
                "title_type": title_type,
            }
            for title_id, title_type in enumerate(
                ["SHOW", "show", " SHOW", "MOVIE", None] * 8
            )
        ],
    }


def _generate_episodes(rng):
    return [
        {
            "content_id": f"{series.lower().replace(' ', '_')}_s{season:02}e{episode:02}",
            "title": f"{series} - S{season:02}E{episode:02}",
            "series_name": series,
            "season_number": season,
            "episode_number": episode,
            "genre": genre if rng.random() < 0.95 else "docu",
            "target_age_group": "6-8 ans",
            "production_type": rng.choice(["Original", "Original", "Achat", "all"]),
            "release_date": date(2025, 9, 1) + timedelta(days=episode),
            "duration_minutes": rng.choice([10.0, 20.0]),
            "production_cost_euros": rng.choice([1000.0, 2500.5]),
        }
        for series, genre in zip(SERIES, GENRES)
        for season, episode in [(1, 1), (1, 2), (1, 3), (2, 1), (2, 100)]
    ]


def _generate_users(rng):
    return [
        {
            "user_id": f"u{i}",
            "registration_date": date(2025, rng.randint(1, 12), 1),
            "country": rng.choice(["FR", "FR", "fr", "France", "BE"]),
            "age": rng.choice([2.0, 5.5, 14.0, 14.0, 15.0, 55.0]),
            "subscription_type": "Gratuit",
        }
        for i in range(50)
    ]


def _random_timestamp(rng):
    day_offset = rng.choice([0, 1, 5, 6, 7, 30, 31, 34, 60, 70, 75, 76, 89])
    return at("2025-09-01 22:00") + timedelta(
        days=day_offset, minutes=10 * rng.randrange(12)
    )


def _generate_sessions(rng, users, episodes):
    """Generate sessions on ten-minute boundaries near midnight, about a third from one user."""
    sessions = []
    for _ in range(260):
        user = users[0] if rng.random() < 1 / 3 else rng.choice(users)
        start = _random_timestamp(rng)
        first_index = rng.randrange(len(episodes))
        for episode in episodes[first_index : first_index + rng.randint(1, 4)]:
            seconds = rng.choice([29.0, 540.0, 600.0, 600.0, 1200.0])
            sessions.append(
                {
                    "session_id": f"s{len(sessions)}",
                    "user_id": user["user_id"],
                    "content_id": episode["content_id"],
                    "start_timestamp": start,
                    "end_timestamp": start + timedelta(seconds=seconds),
                    "watch_duration_seconds": seconds,
                    "device_type": rng.choice(["smartphone", "Tablette", "TÉLÉ"]),
                    "os": rng.choice(["Linux", "ios"]),
                }
            )
            start += timedelta(minutes=rng.choice([0, 10, 10, 30, 60]))
    return sessions


def _generate_mentions(rng, episodes):
    mentions = []
    for i in range(120):
        episode = rng.choice(episodes)
        title = episode["title"]
        typo_pos = rng.randrange(len(episode["title"]))
        noisy_title = (
            title[:typo_pos]
            + rng.choice(["", "é", "0"])
            + title[typo_pos + rng.randrange(3) :]
        )
        mentions.append(
            {
                "mention_id": f"m{i}",
                "content_id": episode["content_id"],
                "content_title_mentioned": rng.choice(
                    [title.upper(), noisy_title, noisy_title]
                ),
                "platform": rng.choice(["TikTok", "Twitter", "tiktok"]),
                "author_id": "a1",
                "mention_text": " ".join(rng.sample(PHRASES, 2)),
                "likes_count": rng.randint(-1, 9),
                "shares_count": 0,
                "publication_timestamp": _random_timestamp(rng),
            }
        )
    return mentions


def _deliver(rng, records):
    return [
        _corrupt_record(rng, record) | {"ingestion_date": ingestion_date}
        for ingestion_date in DELIVERY_DATES
        for record in records
        for _ in range(
            rng.choice([1, 1, 1, 2, 3] if ingestion_date == TODAY else [0, 0, 1, 2])
        )
    ]


def _corrupt_record(rng, record):
    return {
        name: _corrupt_value(rng, value) if rng.random() < 0.06 else value
        for name, value in record.items()
    }


def _corrupt_value(rng, value):
    if rng.random() < 0.3:
        return None
    if isinstance(value, str):
        padded = [rng.choice(PADDING) + value, value + rng.choice(PADDING)]
        return rng.choice([*padded, *padded, value.upper(), "", rng.choice(PADDING)])
    if isinstance(value, float):
        return rng.choice(EDGE_CASE_NUMBERS)
    if isinstance(value, int):
        return rng.choice([-1, 0, 10])
    return date(1970, 1, 1) if type(value) is date else rng.choice(EDGE_CASE_TIMESTAMPS)


def _generate_feed_lines(rng, feed_records):
    files = [
        (date(2025, 12, 4), "users.csv.tmp", ["user_id"]),
        (date(2025, 12, 4), "../x", ["1"]),
    ]
    for feed, rows in zip(FEEDS, feed_records):
        for day, batch in [(1, rows[:10]), (4, rows[::2]), (4, rows[1::2])]:
            lines = [
                _generate_feed_line(rng, feed, _corrupt_record(rng, row))
                for row in batch
            ]
            lines += [*MALFORMED_LINES, feed.header]
            rng.shuffle(lines)
            header = ["\ufeff" + feed.header] if feed.file_format == "csv" else []
            files.append((date(2025, 12, day), feed.file_name, header + lines))
    rows = [
        {
            "ingestion_date": ingestion_date,
            "file_name": file_name,
            "file_id": file_id,
            "line_no": line_no,
            "line_text": text,
        }
        for file_id, (ingestion_date, file_name, lines) in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    ]
    rng.shuffle(rows)
    return [row | {"line_id": line_id} for line_id, row in enumerate(rows)]


def _generate_feed_line(rng, feed, record):
    record = {
        name: "n/a" if value in (math.nan, math.inf) else value
        for name, value in record.items()
    }
    if feed.file_format == "json":
        text = json.dumps(
            record,
            default=lambda value: value.isoformat(),
            ensure_ascii=rng.random() < 0.5,
        )
        text = text.replace("+00:00", rng.choice(["", "Z", "+02:00"]))
    else:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(record.values())
        text = buffer.getvalue().replace("\r", "").replace("\n", "")
    return rng.choices(
        [text, text[: rng.randrange(len(text))], text + ",x"], [20, 1, 1]
    )[0]
