"""Physical loads: the written tables equal the built ones, reruns add
nothing, arrival batches end where one load ends, and merges never update."""

from __future__ import annotations

import tempfile
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from tillroll.functions.keys import concat_key
from tillroll.operators import warehouse as wh
from tillroll.operators.catalog import CRAWL_ORDER, crawled_rows
from tillroll.operators.merge import merge_into
from tillroll.plans import load, merges
from tillroll.plans.warehouse import landed_tables
from tillroll.sources.landed import catalog_rows, feed_pages, search_terms, ticket_lines


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def data_files(folder: str) -> set[str]:
    return {str(path) for path in Path(folder).rglob("*.parquet") if path.is_file()}


def fresh_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh"


def test_load_equals_build_and_rerun_adds_nothing(spark, tiny):
    target = fresh_dir()
    counts = {r.table_name: r.row_count for r in load.load_warehouse(spark, tiny, target).collect()}
    built = landed_tables(spark, tiny)
    for name in wh.TABLE_NAMES:
        assert rows(load.read_table(spark, target, name)) == rows(built[name]), name
        assert counts[name] == built[name].count()
    files = data_files(target)
    again = {r.table_name: r.row_count for r in load.load_warehouse(spark, tiny, target).collect()}
    assert again == counts
    assert data_files(target) == files


def test_tables_are_written_after_those_they_point_to():
    steps = wh.load_steps(wh.TABLE_NAMES)
    place = {name: n for n, step in enumerate(steps) for name in step}
    assert set(place) == set(wh.TABLE_NAMES) and len(steps) < len(wh.TABLE_NAMES)
    assert all(place[parent] < place[child] for child, _, parent, _ in wh.FOREIGN_KEYS)


def test_new_keys_are_credited_to_the_first_file(spark):
    # Made-up rows of two catalog files and two sales files.
    catalog = spark.createDataFrame(
        [("p/2", "P" * 36 + "c" * 36, "P" * 36, "shoes", "A", "EUR", None, "['Web', 'App', 'Web']"), ("p/1", "P" * 36 + "d" * 36, "P" * 36, "shoes", "A", None, "NEW", "['Web']")],
        "source_file string, uid string, cloud_prod_id string, category string, product_type string, currency string, label string, channel string",
    )
    tickets = spark.createDataFrame([("s/1", 1, "2023-01-01"), ("s/2", 1, "2023-01-01"), ("s/2", 2, "2023-01-01"), ("s/2", 3, "soon")], "source_file string, ticket_id long, sale_date string")
    added = {(r.source_file, r.table_name): r.rows_added for r in wh.rows_added_by_file(catalog, tickets).collect()}
    assert len(added) == 2 * 8 + 2 * 2
    assert {key: n for key, n in added.items() if n} == {
        ("p/1", "product_type_dim"): 1, ("p/1", "category_dim"): 1, ("p/1", "channel_dim"): 1, ("p/1", "label_dim"): 1, ("p/1", "product_dim"): 1,
        ("p/1", "product_channel_dim"): 1, ("p/1", "color_dim"): 1, ("p/2", "currency_dim"): 1, ("p/2", "channel_dim"): 1, ("p/2", "product_channel_dim"): 1,
        ("p/2", "color_dim"): 1, ("s/1", "date_dim"): 1, ("s/1", "sales_fact"): 1, ("s/2", "sales_fact"): 1,
    }


def test_quick_load_takes_each_product_from_its_first_place_in_the_crawl(spark, sf001):
    loaded = load.quick_crawl_load(spark, sf001)
    crawled, _ = crawled_rows(feed_pages(spark, sf001), search_terms(spark, sf001))
    first: dict = {}
    for r in sorted(crawled.collect(), key=lambda r: tuple(r[c] for c in CRAWL_ORDER)):
        first.setdefault(r.cloud_prod_id, r)
    found = {r.id: r for r in loaded.collect()}
    assert set(found) == set(first)
    for key, row in found.items():
        clean = (first[key].title or "").replace("'", "").replace('"', "")
        assert (row.title, row.discount, row.short_description, row.rating) == (clean, first[key].sale, "", None)
    categories = {r[0]: r[1] for r in crawled.select("category", concat_key("category", "product_type")).distinct().collect()}
    assert all(row.category == categories[first[key].category] for key, row in found.items())


def test_csv_folders_load_like_the_landed_tables(spark, tiny):
    root = fresh_dir()
    for table in ("catalog_rows", "ticket_lines"):
        source = f"'{tiny}/{table}.parquet'"
        for (file,) in duckdb.sql(f"SELECT DISTINCT source_file FROM {source}").fetchall():
            Path(root, file).parent.mkdir(parents=True, exist_ok=True)
            duckdb.sql(f"COPY (SELECT * EXCLUDE source_file FROM {source} WHERE source_file = '{file}') TO '{root}/{file}' (HEADER)")
    load.load_warehouse_files(spark, f"{root}/products", f"{root}/sales", f"{root}/warehouse")
    built = landed_tables(spark, tiny)
    for name in wh.TABLE_NAMES:
        assert rows(load.read_table(spark, f"{root}/warehouse", name)) == rows(built[name]), name


def test_batches_end_like_one_load(spark, tiny):
    cat, tix = catalog_rows(spark, tiny), ticket_lines(spark, tiny)
    files = sorted(r[0] for r in tix.select("source_file").distinct().collect())
    cat_files = sorted(r[0] for r in cat.select("source_file").distinct().collect())
    third = len(files) // 3
    batches = [cat_files + files[:third], files[third:2 * third], files[2 * third:], files[:third]]
    target = fresh_dir()
    report = load.load_in_batches(spark, cat, tix, target, batches).collect()
    assert all(r.rows_added == 0 for r in report if r.batch_no == 4)
    one = fresh_dir()
    load.load_warehouse(spark, tiny, one)
    for name in wh.TABLE_NAMES:
        assert rows(load.read_table(spark, target, name)) == rows(load.read_table(spark, one, name)), name
    last = {r.table_name: r.row_count for r in report if r.batch_no == 4}
    added = {}
    for r in report:
        added[r.table_name] = added.get(r.table_name, 0) + r.rows_added
    assert last == added


def test_resume_after_a_stopped_load(spark, tiny):
    full = landed_tables(spark, tiny)
    target = fresh_dir()
    for i, name in enumerate(wh.TABLE_NAMES[:6]):
        part = full[name] if i % 2 else full[name].limit(1)
        writer = part.write
        if name in wh.TABLE_PARTITIONS:
            writer = writer.partitionBy(wh.TABLE_PARTITIONS[name])
        writer.parquet(load.table_location(target, name))
    counts = {r.table_name: r.row_count for r in load.resume_load(spark, tiny, target).collect()}
    for name in wh.TABLE_NAMES:
        assert rows(load.read_table(spark, target, name)) == rows(full[name]), name
        assert counts[name] == full[name].count()


def test_merge_never_updates(spark):
    schema = wh.table_schema("currency_dim")
    path = fresh_dir()
    # Made-up currency rows for the test.
    first = spark.createDataFrame([(Decimal(1), "AAA"), (Decimal(2), "BBB")], "id decimal(38,0), acronym string")
    later = spark.createDataFrame([(Decimal(2), "CHANGED"), (Decimal(3), "CCC")], "id decimal(38,0), acronym string")
    assert merge_into(spark, first, path, ["id"], schema) == 2
    assert merge_into(spark, later, path, ["id"], schema) == 1
    files = data_files(path)
    assert merge_into(spark, later, path, ["id"], schema) == 0
    assert data_files(path) == files
    got = sorted(map(tuple, spark.read.parquet(path).collect()))
    assert [(int(i), a) for i, a in got] == [(1, "AAA"), (2, "BBB"), (3, "CCC")]


def test_merge_insert_new_appends_absent_colours(spark, sf001):
    appended = merges.merge_insert_new(spark, sf001)
    cat = catalog_rows(spark, sf001).withColumn("color_id", F.right("uid", F.lit(36)))
    first_file = cat.agg(F.min("source_file")).first()[0]
    seeded = {r[0] for r in cat.where(F.col("source_file") == first_file).select("color_id").collect()}
    got = appended.collect()
    assert len({r.color_id for r in got}) == len(got)
    assert not {r.color_id for r in got} & seeded
    assert all(r.source_file != first_file for r in got)


def test_reports_over_loaded_tables_equal_landed(spark, tiny):
    from tillroll.plans import reports

    target = fresh_dir()
    load.load_warehouse(spark, tiny, target)
    for job in (reports.top_products, reports.top_products_per_category, reports.sales_by_category,
                reports.rank_in_category, reports.join_sales_colour, reports.sales_reconciliation):
        assert rows(job(spark, tiny, warehouse_dir=target)) == rows(job(spark, tiny)), job.__name__


def test_table_ddl_create_load_truncate(spark, tiny):
    target = fresh_dir()
    report = {r.table_name: r for r in load.warehouse_tables(spark, tiny, target).collect()}
    built = landed_tables(spark, tiny)
    assert set(report) == set(wh.TABLE_NAMES)
    for name, r in report.items():
        assert r.rows_loaded == built[name].count(), name
        assert r.rows_after_truncate == 0, name
        declared = [f.name for f in wh.table_schema(name).fields]
        assert sorted(c.split()[0] for c in r.columns.split(", ")) == sorted(declared), name


def test_truncate_empties_the_fact_under_dynamic_overwrite(spark, tiny):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        report = load.warehouse_tables(spark, tiny).collect()
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert {r.rows_after_truncate for r in report} == {0}
    assert all(r.rows_loaded for r in report)


def test_a_partitioned_merge_works_out_its_rows_once(spark):
    schema = wh.table_schema("date_dim")
    path = fresh_dir()
    days = spark.createDataFrame([(Decimal(n), 2023, 1, n) for n in range(1, 4)], schema)
    assert merge_into(spark, days, path, ["id"], schema, "day", [1, 2, 3]) == 3
    seen = spark.sparkContext.accumulator(0)

    def noted(rows):
        for row in rows:
            seen.add(1)
            yield row

    # Made-up days: one is there already, one is new.
    later = spark.createDataFrame(spark.sparkContext.parallelize([(Decimal(3), 2023, 1, 3), (Decimal(4), 2023, 1, 4)], 1).mapPartitions(noted), schema)
    assert merge_into(spark, later, path, ["id"], schema, "day", [3, 4]) == 1
    assert seen.value == 2
    files = data_files(path)
    assert merge_into(spark, later, path, ["id"], schema, "day", [3, 4]) == 0
    assert data_files(path) == files
