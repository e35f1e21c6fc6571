"""Column functions against hand-computed values and Python's hashlib."""

from __future__ import annotations

import hashlib
from decimal import Decimal

from tillroll.functions import clean, concat_key, money, parse_channels, parse_rating, surrogate_key, valid_date
from tillroll.functions.parsing import colour_id, date_text_parts, round_int


def python_key(s: str) -> int:
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:20], 16)


KNOWN_KEYS = {
    "USD": 250746057476424604701565,
    "FOOTWEAR": 330162088524080073700252,
    "IN_STOCK": 693837151431555209488679,
    "cyclingFOOTWEAR": 1075318270386781783059269,
    "20230411": 236663088283279110502227,
    "2023041100000422023-04-11": 1080005417094102323135736,
    "": 1001686799246970767862144,
    "é": 485772926231048151561979,
}


def test_surrogate_key_vectors(spark):
    values = list(KNOWN_KEYS) + ["Women's ™", "  blank  ", "x" * 500]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v string")
    got = {r.v: r.k for r in df.select("v", surrogate_key("v").alias("k")).collect()}
    assert got[None] is None
    for v in values:
        assert got[v] == Decimal(python_key(v)), v
        assert 0 <= got[v] < 2**80
    for v, k in KNOWN_KEYS.items():
        assert got[v] == Decimal(k)


def test_concat_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("cycling", "FOOTWEAR"), ("cycling", None), (None, "FOOTWEAR")], "a string, b string")
    got = [r.k for r in df.select(concat_key("a", "b").alias("k")).collect()]
    assert got == [Decimal(KNOWN_KEYS["cyclingFOOTWEAR"]), None, None]


def test_clean_removes_both_quotes_and_fills_nulls(spark):
    rows = [("Women's",), ('say "hi"',), (None,), ("’ kept",), ("  spaced  ",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.c for r in df.select(clean("s").alias("c")).collect()]
    assert got == ["Womens", "say hi", "", "’ kept", "  spaced  "]
    twice = [r.c for r in df.select(clean(clean("s")).alias("c")).collect()]
    assert twice == got


def test_parse_channels(spark):
    cases = {
        "['App', 'Web']": ["App", "Web"],
        '["Web"]': ["Web"],
        "[]": [],
        "[ 'Store' ,  \"Partner\" ]": ["Store", "Partner"],
        "['Store', 'Partner', 'Store']": ["Store", "Partner", "Store"],
        "['a b ', ' c']": ["a b ", " c"],
        "App, Web": None,
        "['App', Web]": None,
        "[1, 2]": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "c string")
    got = {r.c: r.m for r in df.select("c", parse_channels("c").alias("m")).collect()}
    for text, expected in cases.items():
        assert got[text] == expected, text
    assert got[None] is None


def test_parse_rating(spark):
    cases = {"4.3": Decimal("4.30"), "4.5 Stars": Decimal("4.50"), "New": None, "  3 ": Decimal("3.00"),
             "-1.005": Decimal("-1.01"), "4.345": Decimal("4.35"), "": None, "   ": None, "4.": None, "1e3": None}
    df = spark.createDataFrame([(k,) for k in cases], "r string")
    got = {r.r: r.v for r in df.select("r", parse_rating("r").alias("v")).collect()}
    assert got == cases


def test_money_rounds_half_up_on_decimal_text(spark):
    df = spark.createDataFrame([(254.91000000000003,), (2.675,), (0.125,), (None,), (1e30,)], "x double")
    got = [r.m for r in df.select(money("x").alias("m")).collect()]
    assert got == [Decimal("254.91"), Decimal("2.68"), Decimal("0.13"), None, None]
    ints = [r.i for r in df.select(round_int("x").alias("i")).collect()]
    assert ints[:4] == [255, 3, 0, None]


def test_valid_date_and_parts(spark):
    texts = ["2023-04-11", "2023-02-30", "2023-4-1", "04/11/2023", "x-2023-01-05", "2023-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    y, m, d = date_text_parts("s")
    got = [(r.v, r.y, r.m, r.d) for r in df.select(valid_date("s").alias("v"), y.alias("y"), m.alias("m"), d.alias("d")).collect()]
    assert [g[0] is not None for g in got] == [True, False, False, False, False, False, False]
    assert got[0][1:] == (2023, 4, 11)
    assert got[2][1:] == (2023, 4, 1)
    assert got[4][1:] == (2023, 1, 5)
    assert got[5][1:] == (None, None, None)
    assert got[3][1:] == (None, None, None)


def test_colour_id_is_last_36_characters(spark):
    df = spark.createDataFrame([("p" * 36 + "c" * 36,), ("short",), (None,)], "u string")
    got = [r.c for r in df.select(colour_id("u").alias("c")).collect()]
    assert got == ["c" * 36, "short", None]
