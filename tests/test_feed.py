"""Feed jobs against a brute-force walk of the landed JSON in Python."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from tillroll.plans import catalog
from tillroll.sources.landed import table_path

BASE = "https://www.example.com/us"


def landed_pages(data_dir: str):
    con = duckdb.connect()
    feed = con.execute(
        f"SELECT DISTINCT category, page, fetched_at, payload FROM read_parquet('{table_path(data_dir, 'feed_pages')}')"
    ).fetchall()
    terms = dict(con.execute(f"SELECT term, position FROM read_parquet('{table_path(data_dir, 'search_terms')}')").fetchall())
    return feed, terms


def parsed(feed):
    good, bad = [], []
    for cat, page, ts, payload in feed:
        try:
            good.append((cat, page, ts, json.loads(payload)))
        except json.JSONDecodeError:
            bad.append((cat, page, ts))
    return good, bad


def products_of(doc):
    return (((doc or {}).get("data") or {}).get("products") or {}).get("products")


def money(x):
    return None if x is None else Decimal(repr(float(x))).quantize(Decimal("0.01"), ROUND_HALF_UP)


def selected(good, terms, max_pages=None):
    ends = {}
    for cat, page, _, doc in good:
        if products_of(doc) is None:
            ends[cat] = min(ends.get(cat, page), page)
    keep = []
    for cat, page, ts, doc in good:
        if cat in terms and (cat not in ends or page < ends[cat]) and (max_pages is None or page < max_pages):
            keep.append((cat, page, ts, doc))
    return keep


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_read_feed_items_and_quarantine(spark, folder):
    feed, _ = landed_pages(folder)
    good, bad = parsed(feed)
    expected = []
    for cat, page, ts, doc in good:
        for pos, item in enumerate(products_of(doc) or []):
            price = item.get("price") or {}
            expected.append((cat, page, ts, pos, item.get("id"), item.get("productType"), money(price.get("currentPrice")),
                             len(item.get("colorways") or [])))
    got = [
        (r.category, r.page, r.fetched_at, r.item_pos, r.product_id, r.product_type, r.current_price, r.n_colorways)
        for r in catalog.read_feed(spark, folder).collect()
    ]
    assert sorted(got, key=str) == sorted(expected, key=str)
    quarantined = [(r.category, r.page, r.fetched_at) for r in catalog.feed_quarantine(spark, folder).collect()]
    assert sorted(quarantined) == sorted(bad)


def test_select_feed_pages(spark, folder):
    feed, terms = landed_pages(folder)
    good, _ = parsed(feed)
    expected = sorted((c, p, t, terms[c]) for c, p, t, _ in selected(good, terms))
    got = sorted(tuple(r) for r in catalog.select_feed_pages(spark, folder).collect())
    assert got == expected
    limited = sorted(tuple(r) for r in catalog.select_feed_pages(spark, folder, max_pages=1).collect())
    assert limited == sorted(x for x in expected if x[1] < 1)


def test_flatten_and_dedup(spark, folder):
    feed, terms = landed_pages(folder)
    good, _ = parsed(feed)
    flat = []
    for cat, page, ts, doc in good:
        for pos, item in enumerate(products_of(doc) or []):
            for n, cw in enumerate(item.get("colorways") or [], start=1):
                uid = None if item.get("cloudProductId") is None or cw.get("cloudProductId") is None else item["cloudProductId"] + cw["cloudProductId"]
                url = item.get("url")
                flat.append((cat, page, ts, pos, n, uid, url.replace("{countryLang}", BASE) if url else None))
    got = [(r.category, r.page, r.fetched_at, r.item_pos, r.color_num, r.uid, r.prod_url)
           for r in catalog.flatten_catalog(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(flat, key=str)

    best = {}
    for cat, page, ts, doc in selected(good, terms):
        for pos, item in enumerate(products_of(doc) or []):
            for n, cw in enumerate(item.get("colorways") or [], start=1):
                uid = item["cloudProductId"] + cw["cloudProductId"]
                rank = (terms[cat], page, pos, n, ts)
                if uid not in best or rank < best[uid][0]:
                    best[uid] = (rank, cat)
    dedup = {r.uid: (r.category, r.page, r.item_pos, r.color_num) for r in catalog.dedup_catalog(spark, folder).collect()}
    assert set(dedup) == set(best)
    for uid, (rank, cat) in best.items():
        assert dedup[uid] == (cat, rank[1], rank[2], rank[3])


def test_catalog_counts_law(spark, folder):
    counts = catalog.catalog_counts(spark, folder).first()
    assert counts.distinct_uids <= counts.rows
    snapshot = catalog.crawl_catalog_snapshot(spark, folder)
    assert snapshot.count() == counts.distinct_uids
    assert snapshot.select("uid").distinct().count() == counts.distinct_uids
    plain = catalog.crawl_catalog_snapshot(spark, folder, with_details=False)
    details = ["short_description", "rating"]
    assert plain.where("short_description IS NOT NULL OR rating IS NOT NULL").isEmpty()
    assert plain.columns == snapshot.columns and plain.drop(*details).exceptAll(snapshot.drop(*details)).isEmpty()


def test_single_category(spark, folder):
    feed, terms = landed_pages(folder)
    good, _ = parsed(feed)
    every = {c for c, _, _, _ in good}
    listed = sorted(c for c in every if c in terms)[0]
    got = catalog.select_feed_pages(spark, folder, single_category=listed).collect()
    assert got and all(r.category == listed and r.position == terms[listed] for r in got)
    unlisted = sorted(c for c in every if c not in terms)
    if unlisted:
        rows = catalog.select_feed_pages(spark, folder, single_category=unlisted[0]).collect()
        assert rows and all(r.position is None for r in rows)


def test_only_whole_json_pages_are_read(spark):
    from tillroll.operators.catalog import read_feed

    # Made-up pages: one item each, followed by what a broken fetch may leave.
    page = '{"data": {"products": {"products": [{"id": "p"}]}}}'
    texts = [page, page + "<html>", page + page, page[:-1], page.replace('"id": "p"', '"id": "o", "id": "p"'), None, ""]
    rows = [("shoes", n, None, text) for n, text in enumerate(texts)]
    items, bad = read_feed(spark.createDataFrame(rows, "category string, page int, fetched_at timestamp_ntz, payload string"))
    assert sorted(r.page for r in items.collect()) == [0, 4]
    assert sorted(r.page for r in bad.collect()) == [1, 2, 3, 5, 6]


def test_labels_keep_times_as_written(spark):
    import datetime as dt

    from tillroll.sources.catalog_files import run_label

    # No clock in New York showed this time.
    times = spark.createDataFrame([(dt.datetime(2023, 3, 12, 2, 30),)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert times.select(run_label("t")).first()[0] == "12MAR2023_0230"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_catalog_description_counts_values(spark, sf001):
    snapshot = catalog.crawl_catalog_snapshot(spark, sf001).collect()
    described = catalog.describe_catalog(spark, sf001).orderBy("position").collect()
    assert [r.column_name for r in described] == list(snapshot[0].asDict())
    for r in described:
        assert (r.rows, r.non_null) == (len(snapshot), sum(row[r.column_name] is not None for row in snapshot)), r.column_name
