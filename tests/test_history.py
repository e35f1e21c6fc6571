"""Prices, listing periods, versions and dropped tickets over small snapshots worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators import snapshots as snap

# Made-up snapshot names: path order is not time order, and the last two have one label.
JAN, FEB = "products/a/catalog_05JAN2023_0900.csv", "products/a/catalog_01FEB2023_2130.csv"
TWIN_A, TWIN_B = "products/a/catalog_10FEB2023_0000.csv", "products/b/catalog_10FEB2023_0000.csv"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_snapshot_times(spark):
    names = spark.createDataFrame([(FEB,), ("catalog_31FEB2023_0900.csv",), ("catalog_05Jan2023_0005.csv",), ("other.csv",)], "source_file string")
    found = [r[0] for r in names.select(snap.snapshot_time()).collect()]
    assert found == [dt.datetime(2023, 2, 1, 21, 30), None, dt.datetime(2023, 1, 5, 0, 5), None]


def test_sales_meet_the_price_of_their_day(spark):
    catalog = spark.createDataFrame(
        [(JAN, 1, "u", 10.0), (JAN, 0, "u", 9.995), (FEB, 0, "u", None), (TWIN_A, 0, "u", 7.0), (TWIN_B, 0, "u", 8.0), (FEB, 1, "other", 1.0)],
        "source_file string, row_idx long, uid string, current_price double",
    )
    tickets = spark.createDataFrame(
        [
            ("s", 0, 1, "u", 10.0, 1, "2023-01-04"),  # before any price
            ("s", 1, 2, "u", 20.0, 2, "2023-01-05"), ("s", 2, 3, "u", 11.5, 1, "2023-01-31"), ("s", 3, 3, "u", 99.0, 1, "2023-01-31"),  # the second ticket 3 is dropped
            ("s", 4, 4, "u", 5.0, 1, "2023-02-01"),  # the price in force is missing
            ("s", 5, 5, "u", 8.0, None, "2023-02-10"), ("s", 6, 6, "u", 8.004, 1, "2023-03-01"),  # equal labels: the greater path
            ("s", 7, 7, None, 3.0, 1, "2023-03-01"), ("s", 8, 8, "u", 3.0, 1, "2023-02-30"),  # no uid; not a day
        ],
        "source_file string, row_idx long, ticket_id long, uid string, sales double, quantity int, sale_date string",
    )
    d = Decimal
    assert rows(snap.sales_at_price_in_force(catalog, tickets)) == sorted([
        ("u", None, None, 1, 1, d("10.00"), None, None),
        ("u", JAN, d("10.00"), 2, 3, d("31.50"), d("30.00"), d("1.50")),
        ("u", FEB, None, 1, 1, d("5.00"), None, None),
        ("u", TWIN_B, d("8.00"), 2, 1, d("8.00"), d("8.00"), d("0.00")),
        (None, None, None, 1, 1, d("3.00"), None, None),
    ], key=str)


def test_listing_periods_end_with_a_snapshot_of_the_same_shop(spark):
    listed = [(JAN, "u"), (JAN, "u"), (FEB, "u"), (FEB, "v"), (TWIN_A, "v"), (TWIN_B, "u"), ("products/a/catalog_20FEB2023_0000.csv", "u")]
    jan, feb, twin, last = dt.datetime(2023, 1, 5, 9), dt.datetime(2023, 2, 1, 21, 30), dt.datetime(2023, 2, 10), dt.datetime(2023, 2, 20)
    assert rows(snap.listing_periods(spark.createDataFrame(listed, "source_file string, uid string"))) == sorted([
        ("a", "u", 1, jan, feb, 2, twin), ("a", "u", 2, last, last, 1, None), ("a", "v", 1, feb, twin, 2, last), ("b", "u", 1, twin, twin, 1, None),
    ], key=str)


def test_latest_state_of_an_event(spark):
    events = spark.createDataFrame([("k", 5, "x"), ("k", 1, "y"), (None, 5, "z")], "key string, at int, name string")
    states = spark.createDataFrame([("k", 5, 1, "new"), ("k", 5, 0, "older"), ("k", 9, 0, "later"), (None, 1, 0, "nobody's")], "key string, at int, n int, value string")
    found = snap.latest_before(events, states, "key", "at", ["n"])
    assert rows(found.select("name", "state.value")) == [("x", "new"), ("y", None), ("z", None)]
    assert rows(snap.latest_before(events, states.where(F.lit(False)), "key", "at", ["n"]).select("name", "state.value")) == [("x", None), ("y", None), ("z", None)]


def test_dropped_tickets_differ_from_the_kept_one(spark):
    lines = spark.createDataFrame(
        [("f", 0, 1, "u", "EUR", 5.0, 1, "2023-01-01"), ("f", 1, 1, "u", "EUR", 5.001, 1, "2023-01-01"), ("f", 2, 1, "u", None, 5.0, 1, "2023-01-01"),
         ("g", 0, 1, "u", None, 5.0, 1, "2023-01-01"), ("g", 1, 1, "u", "EUR", 7.0, 1, "2023-01-02"), ("g", 2, 1, "w", "EUR", 7.0, 1, "no day")],
        "source_file string, row_idx long, ticket_id long, uid string, currency string, sales double, quantity int, sale_date string",
    )
    five = Decimal("5.00")
    assert rows(snap.dropped_tickets(lines)) == [(1, dt.date(2023, 1, 1), "u", None, 1, five, "f", 2, 2, "f", 0, five)]
