"""Which lines are accepted, and as what. The damaged lines are made up for the tests."""

import csv
import io
import json
import random
from datetime import date

import pytest

from tests.support import at
from viewloom.sources.feeds import CONTENTS, MENTIONS, USERS, VIEWING_LOGS
from viewloom.sources.parsing import parse_lines

REJECTED = "rejected"


@pytest.fixture
def check(spark):
    """Return a helper that asserts each line's expected ``column`` value or rejection."""

    def assert_parsed(feed, column, cases):
        lines_df = spark.createDataFrame(
            [(line, line) for line in cases], "line_text string, line string"
        )
        parsed = parse_lines(feed, lines_df).toArrow().to_pylist()
        assert {
            r["line"]: REJECTED if r["bad_line"] else r[column] for r in parsed
        } == cases

    return assert_parsed


def test_csv_requires_exact_field_count_and_closed_quotes(check):
    invalid = ["u,,,", "u,,,,,", "u;;;;", '"u,,,,', 'u,,,,"open', '"u"x,,,,', "\t"]
    valid = {",,,,": None, '"",,,,': None, " u ,,,,": " u ", '"a,""b""",,,,': 'a,"b"'}
    valid |= {'a"b,,,,': 'a"b', "#u,,,,": "#u", "a\\,,,,": "a\\", "a\rb,,,,": "a\rb"}
    check(USERS, "user_id", valid | dict.fromkeys(invalid, REJECTED))


def test_csv_text_round_trips_with_full_or_minimal_quoting(check):
    rng, cases = random.Random(4), {}
    for _ in range(500):
        fields = [
            "".join(rng.choices("a,\"\\ é🎉#\t'", k=rng.randint(1, 6)))
            for _ in range(3)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting).writerow(
            [fields[0], "", fields[1], "", fields[2]]
        )
        cases[buffer.getvalue().removesuffix("\n")] = fields
    for index, column in enumerate(["user_id", "country", "subscription_type"]):
        check(USERS, column, {line: fields[index] for line, fields in cases.items()})


def test_long_quoted_field_is_not_truncated(check):
    check(USERS, "user_id", {'"' + 'a,""' * 100_000 + '",,,,': 'a,"' * 100_000})


def test_pathological_lines_are_rejected_without_failing_the_job(check):
    check(USERS, "user_id", {"," * 50_000: REJECTED, "\x00u,,,,": "\x00u"})
    deeply_nested = '{"x": ' + "[" * 50_000
    long_number = '{"likes_count": ' + "9" * 50_000 + "}"
    check(MENTIONS, "mention_id", {deeply_nested: REJECTED, long_number: REJECTED})


def test_csv_numbers_must_be_plain_decimals(check):
    ages = {"12": 12.0, "-1.5": -1.5, '"7"': 7.0, '""': None}
    ages |= dict.fromkeys(
        ['"12,5"', "12d", "NaN", " 12", "0x10", "douze", "-"], REJECTED
    )
    check(USERS, "age", {f"u,,,{text},": age for text, age in ages.items()})
    seasons = {"3": 3, "3.0": REJECTED, "9" * 19: REJECTED}
    check(
        CONTENTS,
        "season_number",
        {f"e,,,{text},,,,,,,": n for text, n in seasons.items()},
    )


def test_csv_rejects_invalid_dates(check):
    invalid = [
        "2025-02-29",
        "2025-13-01",
        "2025-1-5",
        "31/12/2024",
        "2025-01-01T10:00",
        "0000-01-01",
    ]
    dates = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid, REJECTED)
    check(
        USERS, "registration_date", {f"u,{text},,,": day for text, day in dates.items()}
    )


def test_json_must_be_exactly_one_object(check):
    record = '{"session_id": "s"}'
    invalid = [
        record[:-1],
        record * 2,
        f"{record},{record}",
        f"{record} x",
        f"[{record}]",
        f"{record}]}}",
        '{"session_id":"a"},{"session_id":"b"}]}',
        '{"session_id":"c"},null]} junk',
        '{"session_id":"d"}],"items":[{"session_id":"e"}',
    ]
    invalid += [
        "null",
        "42",
        '"text"',
        '""',
        "{'session_id': 's'}",
        '{"session_id": "s",}',
        "\t",
    ]
    valid = {
        f" {record} ": "s",
        "{}": None,
        '{"x": [{}], "session_id": "\\u00e9\\n"}': "é\n",
    }
    valid |= {'{"session_id": ""}': "", '{"SESSION_ID": "s", "unreadable": "no"}': None}
    check(VIEWING_LOGS, "session_id", valid | dict.fromkeys(invalid, REJECTED))


def test_json_validation_matches_strict_parser(check):
    rng, cases = random.Random(6), {}
    tokens = [
        *'{}[],:" ',
        "null",
        "1",
        '"items":',
        '"x":',
        "]}",
        "{}",
        *['{"session_id":"s"}'] * 4,
    ]
    for _ in range(8000):
        middle = "".join(rng.choices(tokens, k=rng.randint(0, 6)))
        line = (
            rng.choice(['{"session_id":"s"}', '{"x":', "["])
            + middle
            + rng.choice(["", "}"])
        )
        try:
            value = json.loads(line)
        except ValueError:
            value = None
        cases[line] = value.get("session_id") if isinstance(value, dict) else REJECTED
    assert set(cases.values()) == {"s", None, REJECTED}
    check(VIEWING_LOGS, "session_id", cases)


def test_json_numeric_fields_reject_type_mismatches(check):
    invalid = dict.fromkeys(
        ['"12"', '""', '"NaN"', "NaN", "true", "[1]", "{}"], REJECTED
    )
    durations = {"12": 12.0, "1.5e2": 150.0, "null": None} | invalid
    key = "watch_duration_seconds"
    check(
        VIEWING_LOGS,
        key,
        {f'{{"{key}": {text}}}': value for text, value in durations.items()},
    )
    likes = {"-1": -1, "12.0": REJECTED, "9" * 19: REJECTED} | invalid
    check(
        MENTIONS,
        "likes_count",
        {f'{{"likes_count": {text}}}': n for text, n in likes.items()},
    )


def test_timestamps_without_offset_default_to_utc(check):
    timestamps = {
        '"2025-11-01T10:00:00"': at("2025-11-01 10:00"),
        '"2025-11-01T10:00Z"': at("2025-11-01 10:00"),
        '"2025-11-01T10:00:00.5+02:00"': at("2025-11-01 08:00:00.500"),
        '"2025-11-01T23:00:00.000001-0130"': at("2025-11-02 00:30:00.000001"),
        "null": None,
    }
    invalid = [
        '""',
        '"now"',
        '"2025"',
        '"2025-02-30T10:00:00"',
        '"2025-11-01T25:00:00"',
        "1700000000",
    ]
    timestamps |= dict.fromkeys(invalid, REJECTED)
    cases = {
        f'{{"end_timestamp": {text}}}': expected
        for text, expected in timestamps.items()
    }
    check(VIEWING_LOGS, "end_timestamp", cases)
