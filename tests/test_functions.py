"""Tests that column expressions match their Python standard library equivalents."""

import base64
import re
from datetime import date, timedelta
from urllib.parse import quote

import pytest
from pyspark.sql.functions import array, posexplode

from doorknock.functions import encoding, keys, patterns, text, times
from doorknock.workspace import create_settings_table
from tests import brute_force
from tests.support import at, rows

TEXTS = [
    "",
    " \t\n",
    "\x1c\x85  ÉCOLE@Mail.test\u3000",
    "\u200bzero width is no space\ufeff",
    "ΟΔΟΣ οδός",
    "İstanbul ıſland",
    "STRASSE Straße",
    "a+b *~/ 100%2F 森🌱",
    "+999 (0)12-345 678 9٣",
    "line\rone\nline two",
]
PATTERNS = [
    "",
    "école",
    "οδοσ",
    "ΌΣ",
    "istanbul",
    "ISLAND",
    "straße",
    "strasse s",
    "line.one",
    "one.line",
    "^a|two$",
    "&",
]


@pytest.fixture
def apply(spark):
    def evaluate(expression, values, data_type="string"):
        df = create_settings_table(
            spark, enumerate(values), f"no int, value {data_type}"
        )
        return (
            df.orderBy("no")
            .select(expression("value").alias("result"))
            .toArrow()["result"]
            .to_pylist()
        )

    return evaluate


@pytest.mark.parametrize(
    ("expression", "plain"),
    [
        (text.strip, str.strip),
        (text.collapse_spaces, lambda value: " ".join(value.split())),
        (text.is_blank, lambda value: not value.strip()),
        (
            text.trigrams,
            lambda value: list(
                dict.fromkeys(value[i : i + 3] for i in range(len(value) - 2))
            ),
        ),
        (keys.address_key, brute_force.address_key),
        (keys.phone_key, brute_force.phone_key),
        (encoding.percent_encode, quote),
    ],
)
def test_text_functions(apply, expression, plain):
    assert apply(expression, TEXTS) == [plain(value) for value in TEXTS]


def test_base64_has_no_line_breaks(apply):
    contents = [b"", b"a", bytes(range(256))]
    assert apply(encoding.base64_line, contents, "binary") == [
        base64.b64encode(c).decode() for c in contents
    ]


def test_match_patterns_and_contains_pattern_agree_with_python_regex(spark):
    expected = sorted(
        (value, i)
        for value in TEXTS
        for i, regex in enumerate(PATTERNS)
        if re.search(regex, value, re.I)
    )
    df = create_settings_table(
        spark, [(value,) for value in [*TEXTS, None]], "value string"
    )
    assert (
        rows(patterns.match_patterns(df, "value", PATTERNS), "value value_no")
        == expected
    )
    match_flags = df.select(
        "value",
        posexplode(
            array(*(patterns.contains_pattern("value", regex) for regex in PATTERNS))
        ),
    )
    assert rows(match_flags.filter("col"), "value pos") == expected


@pytest.mark.parametrize("pattern", ["(", "[a", "+a", "a)"])
def test_invalid_patterns_return_an_error(spark, pattern):
    assert patterns.get_pattern_error(spark, pattern)


def test_day_and_week_truncation_uses_utc(apply):
    timestamps = [at(0), at(-0.000001), at(86_399), at(-60 * 365 * 86_400 - 1)]
    days = [timestamp.date() for timestamp in timestamps]
    assert days[1] == date(2025, 3, 2)
    assert apply(times.utc_day, timestamps, "timestamp") == days
    assert apply(times.utc_week, timestamps, "timestamp") == [
        day - timedelta(day.weekday()) for day in days
    ]
