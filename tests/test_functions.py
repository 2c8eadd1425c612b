"""Column functions on small made-up values, including malformed ones."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import random
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from sitescore.functions import csv_fields, hour_of_day, parse_mdy, point_from_text, strip_non_ascii, two_decimals, two_decimals_half_up

TRICKY_LINES = [
    "a,b,c",
    "a,,c,",
    '"x, y",z',
    '"say ""hi""",2',
    '""," ",',
    "only",
    "",
    ',"(41.88, -87.63)"',
    'a"b,c',
]


def _one(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_csv_fields_match_python_csv(spark):
    got = _one(spark, TRICKY_LINES, "v string", csv_fields("v"))
    want = [next(csv.reader(io.StringIO(line)), [""]) for line in TRICKY_LINES]
    assert got == want


def test_parse_month_day_year(spark):
    values = ["01/02/2013", "1/2/2013", "02/30/2015", "13/45/2014", "2014-03-05", "", None, "01/02/20134", "12/31/2016"]
    got = _one(spark, values, "v string", parse_mdy("v"))
    assert got == [
        dt.date(2013, 1, 2), dt.date(2013, 1, 2), None, None, None, None, None, None, dt.date(2016, 12, 31)
    ]


def test_hour_of_day(spark):
    got = _one(spark, ["00:00", "09:59", "23:59", "24:00", "7:30", "12:60", "", None], "v string", hour_of_day("v"))
    assert got == [0, 9, 23, None, None, None, None, None]


def test_point_from_text(spark):
    values = [
        "10 ALDER ST\n(37.77, -122.42)",
        "(1, 2) then (37.5, -122.25)",
        "(37.7,-122.4)",
        "NO POINT",
        "(north, west)",
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    lat, lon = point_from_text("v")
    got = [(r[0], r[1]) for r in df.select(lat, lon).collect()]
    assert got == [(37.77, -122.42), (37.5, -122.25), (37.7, -122.4), (None, None), (None, None), (None, None)]


def test_strip_non_ascii_only_deletes(spark):
    # Made-up names with accents, a trailing space and an emoji.
    got = _one(spark, ["Café ", "naïve", "plain", "a😀b", "", None], "v string", strip_non_ascii("v"))
    assert got == ["Caf ", "nave", "plain", "ab", "", None]


@pytest.mark.parametrize(
    "value,text",
    [(0.125, "0.13"), (0.0, "0.00"), (10.0, "10.00"), (2.675, "2.68"), (1.005, "1.00"), (0.2486, "0.25"), (9.994999, "9.99")],
)
def test_two_decimals_half_up(spark, value, text):
    assert _one(spark, [value], "v double", two_decimals_half_up("v")) == [text]


def test_two_decimals_follow_the_exact_value(spark):
    rng = random.Random(5)
    values = [0.125, 0.375, 2.675, 1.005, 0.0, 10.0, 9.995, 0.615]
    values += [rng.randrange(100_000) / 1000 for _ in range(3000)] + [rng.random() * 10 for _ in range(1000)]
    values += [math.nextafter(rng.randrange(800) / 8, rng.choice([0, 99])) for _ in range(1000)]
    got = _one(spark, values, "v double", two_decimals("v"))
    assert got[:4] == ["0.12", "0.38", "2.67", "1.00"]
    assert got == [str(Decimal(v).quantize(Decimal("0.01"), ROUND_HALF_EVEN)) for v in values]


def test_csv_fields_round_trip_random_well_formed_lines(spark):
    rng = random.Random(7)
    alphabet = ["a", "b", "1", " ", ",", '"', "é", "(", ")", "-"]

    def field():
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6)))
        if any(ch in text for ch in ',"') or (text and rng.random() < 0.2):
            return text, '"' + text.replace('"', '""') + '"'
        return text, text

    cases = []
    for _ in range(300):
        fields = [field() for _ in range(rng.randint(1, 8))]
        cases.append(([f for f, _ in fields], ",".join(enc for _, enc in fields)))
    got = _one(spark, [line for _, line in cases], "v string", csv_fields("v"))
    for (fields, line), parsed in zip(cases, got):
        assert parsed == fields, line
        assert parsed == next(csv.reader(io.StringIO(line)), [""]), line
