"""Feed and catalog jobs over landed feed pages, product pages and catalog rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import money
from tillroll.operators import catalog as cat
from tillroll.operators import pages as pg
from tillroll.operators.ordering import LOAD_ORDER, first_rows
from tillroll.session import checkpoint_root, scratch_dir, set_aside
from tillroll.sources.catalog_files import channel_literal, run_label, write_by_category, write_snapshots
from tillroll.sources.landed import catalog_rows, feed_pages, product_pages, search_terms


def read_feed(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every listed item of the landed feed pages with its ids, type, price and channels.

    Pages that are not valid JSON go to the quarantine folder."""
    items, bad = cat.read_feed(feed_pages(spark, data_dir))
    set_aside(bad, "feed", quarantine_dir)
    return items


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed pages whose payload is not valid JSON, by fetch key."""
    _, bad = cat.read_feed(feed_pages(spark, data_dir))
    return bad


def select_feed_pages(
    spark: SparkSession, data_dir: str, max_pages: int | None = None, single_category: str | None = None
) -> DataFrame:
    """Fetch keys of the pages a crawl uses: configured categories, page limit, stop at the first null list."""
    return cat.select_feed_pages(feed_pages(spark, data_dir), search_terms(spark, data_dir), max_pages, single_category)


def filter_product_type(spark: SparkSession, data_dir: str, product_type: str = cat.DEFAULT_PRODUCT_TYPE) -> DataFrame:
    """Feed items of one product type (exact match), over every readable page."""
    items, _ = cat.feed_items(feed_pages(spark, data_dir))
    return cat.filter_product_type(items, product_type).select(
        *cat.FEED_KEY,
        "item_pos",
        F.col("item.id").alias("product_id"),
        F.col("item.cloudProductId").alias("cloud_prod_id"),
        F.col("item.productType").alias("product_type"),
    )


def flatten_catalog(spark: SparkSession, data_dir: str, base: str = cat.BASE_URL) -> DataFrame:
    """One catalog row per (item, colourway) over every readable feed page."""
    items, _ = cat.feed_items(feed_pages(spark, data_dir))
    return cat.flatten(items, base).select(*cat.FLATTEN_COLUMNS)


def _selected_rows(spark: SparkSession, data_dir: str, product_type: str | None) -> DataFrame:
    items, _ = cat.selected_items(feed_pages(spark, data_dir), search_terms(spark, data_dir))
    if product_type is not None:
        items = cat.filter_product_type(items, product_type)
    return cat.flatten(items)


def dedup_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One crawled row per uid from the selected pages; the earliest listed category wins."""
    rows = _selected_rows(spark, data_dir, None)
    cols = ["uid", "category", "page", "item_pos", "color_num", "cloud_prod_id", "color_id"]
    return cat.dedup_catalog(rows.select(*cols, "position", "fetched_at"), columns=cols)


def catalog_counts(spark: SparkSession, data_dir: str, product_type: str = cat.DEFAULT_PRODUCT_TYPE) -> DataFrame:
    """Crawled catalog rows of one product type before deduplication, and their distinct uids."""
    rows = _selected_rows(spark, data_dir, product_type)
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("uid").alias("distinct_uids"))


def nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and image fields of every colourway in the feed."""
    items, _ = cat.feed_items(feed_pages(spark, data_dir))
    cw = items.select(*cat.FEED_KEY, "item_pos", F.posexplode("item.colorways").alias("_p", "cw"))
    c = F.col("cw")
    return cw.select(
        *cat.FEED_KEY,
        "item_pos",
        (F.col("_p") + 1).cast("int").alias("color_num"),
        c["price"]["currency"].alias("currency"),
        money(c["price"]["fullPrice"]).alias("full_price"),
        money(c["price"]["currentPrice"]).alias("current_price"),
        c["price"]["discounted"].alias("discounted"),
        c["images"]["portraitURL"].alias("portrait_url"),
    )


def product_url(spark: SparkSession, data_dir: str, base: str = cat.BASE_URL) -> DataFrame:
    """Every distinct item URL with the country-language token expanded."""
    items, _ = cat.feed_items(feed_pages(spark, data_dir))
    urls = items.select(F.col("item.url").alias("url")).where(F.col("url").isNotNull()).distinct()
    return urls.select("url", cat.expand_url("url", base).alias("prod_url"))


def extract_page_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product URL: its latest fetch with the description and rating found there."""
    return pg.extract_page_details(product_pages(spark, data_dir))


def enrich_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed catalog row with the description and rating of its product page."""
    rows = catalog_rows(spark, data_dir).select(*LOAD_ORDER, "prod_url")
    return pg.enrich(rows, product_pages(spark, data_dir), "prod_url")


def catalog_price_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency: the uids of the first catalog row per uid and their summed current prices."""
    firsts = first_rows(catalog_rows(spark, data_dir), ["uid"], columns=["uid", "currency", "current_price"])
    return firsts.groupBy("currency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(money("current_price")).cast("decimal(28,2)").alias("total_current_price"),
    )


def run_time_label(spark: SparkSession, run_time: dt.datetime | None) -> str:
    """The label of a snapshot crawled at ``run_time``, or now."""
    return spark.range(1).select(run_label(F.lit(run_time or dt.datetime.now()).cast("timestamp_ntz"))).first()[0]


def snapshot_for_csv(snapshot: DataFrame) -> DataFrame:
    """A snapshot's rows with their channel lists as text."""
    return snapshot.withColumn("channel", channel_literal("channel"))


def crawl_catalog_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: dt.datetime | None = None,
    product_type: str = cat.DEFAULT_PRODUCT_TYPE,
    max_pages: int | None = None,
    single_category: str | None = None,
    with_details: bool = True,
) -> DataFrame:
    """Crawl landed pages into a catalog snapshot and write it.

    Writes ``<output>/quarantine`` (unreadable feed pages),
    ``<output>/snapshot=<LABEL>/`` (CSV with a header) and
    ``<output>/by_category/`` (the snapshot split by category).  Returns the
    snapshot rows, checkpointed so the writes and the result share one
    computation.  ``with_details=False`` skips the product pages, and leaves
    descriptions and ratings null.
    """
    output_dir = output_dir or scratch_dir(spark, "crawl")
    snapshot, bad = cat.crawl_catalog(
        feed_pages(spark, data_dir),
        search_terms(spark, data_dir),
        product_pages(spark, data_dir) if with_details else None,
        product_type=product_type,
        max_pages=max_pages,
        single_category=single_category,
    )
    checkpoint_root(spark)
    # Index in uid order (range-partitioned, so no single task holds the
    # snapshot), then fix the rows once: both writes and the result share them.
    indexed = snapshot.orderBy("uid").withColumn("row_idx", F.monotonically_increasing_id()).checkpoint()
    bad.write.mode("errorifexists").parquet(f"{output_dir}/quarantine")
    label = run_time_label(spark, run_time)
    csv_rows = snapshot_for_csv(indexed).withColumn("source_file", F.lit(f"catalog_{label}.csv"))
    csv_rows = csv_rows.select("source_file", "row_idx", *cat.SNAPSHOT_COLUMNS)
    write_snapshots(csv_rows, f"{output_dir}/snapshots")
    write_by_category(csv_rows, f"{output_dir}/by_category")
    return indexed.select(*cat.SNAPSHOT_COLUMNS)


def describe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns of a crawled catalog: type, number of rows and number of values, as a first look at it."""
    snapshot, _ = cat.crawl_catalog(feed_pages(spark, data_dir), search_terms(spark, data_dir), product_pages(spark, data_dir))
    counts = snapshot.agg(F.count("*").alias("rows"), *(F.count(c).alias(c) for c in snapshot.columns))
    columns = F.array(*(
        F.struct(F.lit(n).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), "rows", F.col(f.name).alias("non_null"))
        for n, f in enumerate(snapshot.schema)
    ))
    return counts.select(F.inline(columns))
