"""Tests for column expressions, covering edge cases where SQL engines often differ."""

import math
import sys
import unicodedata
from datetime import date

import pytest
from pyspark.sql.functions import lit, size

from tests.support import assert_same_rows, at, run_sql
from viewloom.definitions import sql_definition
from viewloom.functions import catalogue, dates, keys, numbers, sentiment, text, viewing
from viewloom.models.dimensions import dim_date


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, data_type, cases):
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        results = df.select(column_fn("value")).toArrow()[0].to_pylist()
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_whitespace_matches_unicode_property():
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == spaces - set("\x1c\x1d\x1e\x1f")


def test_trim_removes_all_unicode_whitespace_and_nothing_else(check):
    cases = {f"{space}a b": "a b" for space in text.WHITE_SPACE}
    cases |= {f"a b{space}": "a b" for space in text.WHITE_SPACE}
    cases |= {
        value: value for value in ("", "~", "voilà", "\u200bx\ufeff", "\x00x\x1f", None)
    }
    check(text.trim_space, "string", cases | {text.WHITE_SPACE: "", "\xa0à\xa0": "à"})


def test_compose_matches_python_nfc_normalisation(check):
    samples = [
        "de\u0301c\u0327u",
        "\u212b",
        "\u1112\u1161\u11ab",
        "q\u0307\u0323",
        "🎉",
        "",
    ]
    cases = {sample: unicodedata.normalize("NFC", sample) for sample in samples}
    check(text.compose, "string", cases | {None: None})


def test_normalise_title_lowercases_and_strips_punctuation_but_keeps_accents(check):
    cases = {
        "L'I\u0302le - S01E02!": "l île s01e02",
        "__½ ²": "",
        "ŒUF\t٣": "œuf ٣",
        None: None,
    }
    check(text.normalise_title, "string", cases)


def test_html_is_stripped_and_decoded_once(check):
    cases = {
        "<p>a<br\n/>b</p>": "a b",
        "<3 et 2 < 3 > 1": "<3 et 2 < 3 > 1",
        "&amp;lt;b&gt;&eacute;": "&lt;b>&eacute;",
        "&lt;b&gt;&nbsp;&#39;&quot;": "<b> '\"",
        "<a <b> c <d": "c <d",
        "<!-- -->": "",
    }
    check(
        lambda value: text.collapse_whitespace(text.strip_html(value)), "string", cases
    )
    check(text.count_tags, "string", dict(zip(cases, [3, 0, 0, 0, 1, 1])))


def test_long_text_is_not_truncated(check):
    long_text = "<i>mot</i> " * 50_000 + "bravo"
    check(
        lambda value: size(text.words(text.strip_html(value))),
        "string",
        {long_text: 50_001},
    )
    check(sentiment.sentiment_score, "string", {long_text: 1.0})


def test_nearest_integer_rounds_half_away_from_zero_and_nulls_unrepresentable_values(
    check,
):
    cases = {0.5: 1, -0.5: -1, 2.5: 3, 0.49999999999999994: 0, 2.0**52 + 1: 2**52 + 1}
    cases |= {
        -(2.0**63): -(2**63),
        2.0**63: None,
        math.inf: None,
        math.nan: None,
        None: None,
    }
    check(numbers.nearest_integer, "double", cases)


def test_quotients_are_rounded_exactly(check):
    cases = {2000: 0.501, -2000: -0.501, 3: 333.667, 0: None, None: None}
    check(lambda value: numbers.rounded_quotient(lit(1001), value, 3), "bigint", cases)


def test_utc_date_and_hour_ignore_session_time_zone(check):
    timestamps = [
        at("2025-11-01 23:59:59.999999"),
        at("2025-11-02 00:00"),
        at("1969-12-31 23:30"),
    ]
    days = [date(2025, 11, 1), date(2025, 11, 2), date(1969, 12, 31)]
    check(dates.utc_date, "timestamp", dict(zip(timestamps, days)))
    check(dates.utc_hour, "timestamp", dict(zip(timestamps, [23, 0, 23])))


def test_date_spine_steps_by_grain(check):
    start = lit(date(2025, 1, 31))
    months = [date(2025, 1, 1), date(2025, 2, 1), date(2025, 3, 1)]
    sundays = [date(2025, 1, 26), date(2025, 2, 2)]
    check(
        lambda end: dates.date_spine(start, end, "month"),
        "date",
        {date(2025, 3, 1): months},
    )
    check(
        lambda end: dates.date_spine(start, end, "week"),
        "date",
        {date(2025, 2, 8): sundays},
    )
    with pytest.raises(ValueError, match="grain"):
        dates.period_start("day", "fortnight")


def test_dim_date_matches_sql_definition(spark, empty_dir):
    assert_same_rows(dim_date(spark), run_sql(empty_dir, sql_definition("dim_date")))


def test_surrogate_key_distinguishes_null_from_empty_string(check):
    cases = {
        "": "d41d8cd98f00b204e9800998ecf8427e",
        None: "f14cc5cdce0420f4a5a6b6d9d7b85f39",
    }
    check(keys.surrogate_key, "string", cases)


def test_sentiment_prioritises_positive_keywords_and_matches_substrings(check):
    cases = {
        "Super mais nul": 1.0,
        "DÉÇU": -1.0,
        "annulé": -1.0,
        "de\u0301c\u0327u": 0.0,
        "": 0.0,
    }
    check(sentiment.sentiment_score, "string", cases)


def test_sentiment_accepts_custom_lexicon(check):
    lexicon = sentiment.Lexicon(positive=(), negative=("100%",))
    cases = {"super": 0.0, "100% bad": -1.0, "1000": 0.0}
    check(lambda value: sentiment.sentiment_score(value, lexicon), "string", cases)


def test_age_band_bounds_are_inclusive(check):
    cases = {
        -1: "under 3",
        2: "under 3",
        3: "3-5",
        12: "9-12",
        54: "45-54",
        55: "55+",
        None: None,
    }
    check(viewing.age_band, "bigint", cases)


def test_series_key_ends_before_first_season_token(check):
    cases = {
        "studio_s22_x_s01e02": "studio",
        "s01_x": "",
        "a__s01": "a_",
        "a_S01_s1": "a_S01_s1",
    }
    check(catalogue.series_key, "string", cases | {"bus12_s01\n_x": "bus12", "": ""})


def test_episode_id_zero_pads_single_digits_only(check):
    cases = {7: "a_b_c_s01e07", 120: "a_b_c_s01e120", -1: "a_b_c_s01e-1", None: None}
    check(
        lambda number: catalogue.episode_id(lit("A, b: C"), lit(1), number),
        "bigint",
        cases,
    )
