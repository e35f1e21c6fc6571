"""First-row picks and row counts: their results, and what they shuffle and hold."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators.ordering import first_rows
from tillroll.operators.warehouse import fact_sales_daily_first

TICKETS = "source_file string, row_idx long, ticket_id long, uid string, currency string, sales double, quantity int, sale_date string"


def plan_of(df, kind: str) -> str:
    return getattr(df._jdf.queryExecution(), kind)().toString()


def test_the_older_fact_deals_rows_out_before_its_pick(spark):
    colour = "c" * 36
    rows = [("b.csv", 0, 1, "p" * 36 + colour, "USD", 9.0, 1, "2024-01-02"), ("a.csv", 7, 2, "p" * 36 + colour, "USD", 2.5, 1, "2024-01-02")]
    fact = fact_sales_daily_first(spark.createDataFrame(rows, TICKETS))
    assert [(float(r.sales), r["product"]) for r in fact.collect()] == [(2.5, colour)]
    assert "Aggregate" not in plan_of(fact, "executedPlan").rpartition("Exchange")[2]


def test_a_first_row_carries_each_column_once(spark):
    rows = spark.createDataFrame([("b", 0, "x", 1.0), ("a", 5, "x", 2.0), ("c", 1, None, 3.0)], "source_file string, row_idx long, k string, v double")
    first = first_rows(rows, ["k"])
    assert first.columns == rows.columns and sorted(map(tuple, first.collect())) == [("a", 5, "x", 2.0), ("c", 1, None, 3.0)]
    carried = plan_of(first, "optimizedPlan").split("min(struct(")[1].split("))")[0]
    assert carried.count("source_file#") == 1 and "k#" not in carried
    latest = first_rows(rows, ["v"], order=[F.col("row_idx")], latest=True)
    assert latest.count() == 3


def test_catalog_rows_are_dealt_out_before_the_first_ones_are_picked(spark, tiny):
    from tillroll.operators import warehouse as wh
    from tillroll.sources.landed import catalog_rows

    for build in (wh.dim_product, wh.dim_color, wh.dim_category):
        plan = build(catalog_rows(spark, tiny))._jdf.queryExecution().optimizedPlan().toString()
        # The plan reads from the bottom up.
        assert 0 <= plan.rindex("Aggregate") < plan.index("RepartitionByExpression"), build.__name__
