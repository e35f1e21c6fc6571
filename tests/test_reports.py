"""The five reports against totals worked out by hand: ties, unknown colourways and missing amounts."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tillroll.operators import reports
from tillroll.plans.generate import five_reports


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up warehouse rows.  Product totals in category 1: 9, 8, 7, 7, 6; in category 2: null.
    # An unknown colourway sells for 5.
    sales = [("a1", 4), ("a2", 5), ("b1", 8), ("c1", 7), ("d1", 3), ("d1", 4), ("e1", 6), ("f1", None), ("?", 5)]
    fact = [(n, colour, None if amount is None else Decimal(amount)) for n, (colour, amount) in enumerate(sales)]
    return {
        "sales_fact": spark.createDataFrame(fact, "ticket_id bigint, product string, sales decimal(18,2)"),
        "color_dim": spark.createDataFrame([(c, c[0]) for c in ("a1", "a2", "b1", "c1", "d1", "e1", "f1")], "id string, product string"),
        "product_dim": spark.createDataFrame(
            [(p, p.upper(), "sub", 2 if p == "f" else 1) for p in "abcdef"], "id string, title string, subtitle string, category int"
        ),
        "category_dim": spark.createDataFrame([(1, "Shoes"), (2, "Hats")], "id int, name string"),
    }


def rows(df):
    return [tuple(int(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()]


def test_top_products_and_titles(tables):
    assert rows(reports.top_products(tables)) == [("a", "A", 9), ("b", "B", 8), ("c", "C", 7), ("d", "D", 7), ("e", "E", 6)]
    assert rows(reports.top_titles(tables, 2)) == [("A", "sub", 9), ("B", "sub", 8)]


def test_categories_with_unknown_and_missing_amounts(tables):
    assert rows(reports.top_categories(tables)) == [(1, 37), (None, 5), (2, None)]
    assert rows(reports.bottom_categories(tables)) == [(None, 5), (1, 37), (2, None)]


def test_ranks_are_shared_by_ties(tables):
    ranked = {r.product: r.category_rank for r in reports.rank_in_category(tables).collect()}
    assert ranked == {"a": 1, "b": 2, "c": 3, "d": 3, "e": 5, "f": 1, None: 1}
    top = [(r.category_id, r.category_name, r.product_id, r.category_rank) for r in reports.top_products_per_category(tables).collect()]
    assert top == [
        (1, "Shoes", "a", 1), (1, "Shoes", "b", 2), (1, "Shoes", "c", 3), (1, "Shoes", "d", 3), (2, "Hats", "f", 1), (None, None, None, 1),
    ]


def test_stacked_reports_keep_positions(tables):
    found = {}
    for r in five_reports(tables).collect():
        found.setdefault(r.report, []).append((r.position, r.key or r.name))
    assert sorted(found["top_products"]) == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]
    assert sorted(found["bottom_categories"], key=str) == [(1, None), (2, "1"), (3, "2")]
    assert sorted(p for p, _ in found["top_products_per_category"]) == [1, 1, 1, 2, 3, 3]


def test_every_sale_keeps_its_row_when_joined(spark, tables):
    fact = tables["sales_fact"].withColumn("id", tables["sales_fact"]["ticket_id"])
    joined = reports.join_sales_product(tables | {"sales_fact": fact})
    assert sorted((r.ticket_id, r.parent, r.category) for r in joined.collect()) == [
        (0, "a", 1), (1, "a", 1), (2, "b", 1), (3, "c", 1), (4, "d", 1), (5, "d", 1), (6, "e", 1), (7, "f", 2), (8, None, None),
    ]
