"""Sinks: CSV snapshots read back field for field, day folders are replaced
one day at a time, and the processed zone keeps every row's file."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tillroll.plans import files
from tillroll.sources import catalog_files as cf
from tillroll.sources.landed import catalog_rows, ticket_lines


def out_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


def test_catalog_csv_round_trip(spark, odd):
    rows = catalog_rows(spark, odd)
    path = out_dir()
    cf.write_snapshots(rows, path)
    back = cf.read_snapshots(spark, path).drop("snapshot").select(*rows.columns)
    assert back.exceptAll(rows).count() == 0
    assert rows.exceptAll(back).count() == 0
    counts = {r.snapshot: r.rows for r in files.write_catalog(spark, odd).collect()}
    expected = {r.s: r.n for r in rows.groupBy(cf.snapshot_label("source_file").alias("s")).agg(F.count("*").alias("n")).collect()}
    assert counts == expected


def test_by_category_counts(spark, sf001):
    rows = catalog_rows(spark, sf001)
    got = {(r.source_file, r.category): r.rows for r in files.write_catalog_by_category(spark, sf001).collect()}
    expected = {(r.source_file, r.category): r["count"] for r in rows.groupBy("source_file", "category").count().collect()}
    assert got == expected


def test_processed_zone_counts(spark, sf001):
    got = {(r.dataset, r.source_file): r.row_count for r in files.publish_processed_zone(spark, sf001).collect()}
    cat, tix = catalog_rows(spark, sf001), ticket_lines(spark, sf001)
    for r in cat.groupBy("source_file").count().collect():
        assert got[("products_staged", r.source_file)] == r["count"]
    for r in tix.groupBy("source_file").count().collect():
        assert got[("sales_staged", r.source_file)] == r["count"]
    assert {d for d, _ in got} == {"products_staged", "sales_staged", "channel", "product_channel"}
