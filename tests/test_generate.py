"""Sales generation: rules hold on every row, draws match their odds, and the
result does not depend on partitioning."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from tillroll.operators.generate import catalog_calendar, generate_sales
from tillroll.plans import generate
from tillroll.plans.generate import generate_daily_sales


def made_up_catalog(spark, n=2000):
    # Made-up catalog rows for the test: ids and prices only.
    rows = [(f"uid{i:05d}", "USD", 10.0 + (i % 37) * 2.5) for i in range(n)]
    return spark.createDataFrame(rows, "uid string, currency string, current_price double")


def test_rules_and_odds(spark):
    cat = made_up_catalog(spark)
    first, last = dt.date(2023, 1, 1), dt.date(2023, 2, 19)  # 50 days, 100000 pairs
    tickets = generate_sales(cat, first, last, min_sales=1, max_sales=1, chance=2, seed=11)
    stats = tickets.agg(F.count("*").alias("n"), F.avg("quantity").alias("q"),
                        F.min("quantity").alias("qmin"), F.max("quantity").alias("qmax")).first()
    pairs = 2000 * 50
    assert abs(stats.n / pairs - 0.5) < 0.01
    assert abs(stats.q - 3) < 0.05
    assert (stats.qmin, stats.qmax) == (1, 5)
    checked = tickets.join(cat, "uid").select(
        "ticket_id", "date", "sales", "quantity", "current_price"
    ).collect()
    for r in checked[:5000]:
        text = str(r.ticket_id)
        assert text[:8] == r.date.strftime("%Y%m%d")
        assert 1 <= int(text[8:]) <= 1_000_000 and len(text) == 15
        assert first <= r.date <= last
        assert r.sales == (Decimal(repr(r.current_price)) * r.quantity).quantize(Decimal("0.01"))


def test_same_rows_whatever_the_partitioning(spark):
    cat = made_up_catalog(spark, 300)
    a = generate_sales(cat, dt.date(2023, 1, 1), dt.date(2023, 1, 10), 0, 3, 1, seed=5)
    b = generate_sales(cat.repartition(7), dt.date(2023, 1, 1), dt.date(2023, 1, 10), 0, 3, 1, seed=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = a.groupBy("uid", "date").count().agg(F.min("count"), F.max("count")).first()
    assert counts[0] >= 1 and counts[1] <= 3


def test_calendar_bounds(spark):
    cat = made_up_catalog(spark, 3)
    assert catalog_calendar(cat, dt.date(2023, 1, 1), dt.date(2023, 1, 3)).count() == 9
    assert catalog_calendar(cat, dt.date(2023, 1, 3), dt.date(2023, 1, 1)).count() == 0


def test_only_the_regenerated_days_change(spark, tiny):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/sales"
    first, last, again = dt.date(2023, 1, 1), dt.date(2023, 1, 4), dt.date(2023, 1, 3)
    report = generate.regenerate_sales_days(spark, tiny, first, last, again, last, seeds=(3, 4), output_dir=folder).orderBy("sale_date").collect()
    assert [r.regenerated for r in report] == [False, False, True, True]
    for r in report:
        expected = generate.generate_daily_sales(spark, tiny, r.sale_date, r.sale_date, seed=4 if r.regenerated else 3).agg(F.count("*"), F.sum("quantity"), F.sum("sales")).first()
        assert (r.tickets, r.quantity, r.sales) == tuple(expected) and r.last_row_idx == r.tickets - 1
    header = next(Path(folder, "2023/01/03").glob("*.csv")).read_text().splitlines()[0]
    assert header.split(",")[0].strip('"') == "" and header.split(",")[1] == "ticket_id"
    none = generate.regenerate_sales_days(spark, tiny, first, last, again, last, min_sales=0, max_sales=0).collect()
    assert [tuple(r)[1:5] for r in none] == [(0, None, 0, 0)] * 4
