"""From landed feed pages to catalog rows.

``feed_items``         parse pages (declared schema) into one row per listed item.
``select_feed_pages``  configured categories, page limit, stop at the first null list.
``flatten``            one catalog row per (item, colourway).
``dedup_catalog``      one row per uid; the earliest listed category wins.
``crawl_catalog``      the whole crawl: select, filter, flatten, dedup, enrich.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import is_json, money
from tillroll.operators.ordering import first_rows
from tillroll.operators.pages import enrich

BASE_URL = "https://www.example.com/us"
URL_TOKEN = "{countryLang}"
DEFAULT_PRODUCT_TYPE = "FOOTWEAR"

FEED_KEY = ("category", "page", "fetched_at")

_PRICE = "struct<currency: string, fullPrice: double, currentPrice: double, discounted: boolean, employeePrice: double>"
_COLOURWAY = (
    "struct<cloudProductId: string, colorDescription: string, label: string, inStock: boolean, "
    f"isBestSeller: boolean, isMemberExclusive: boolean, isNew: boolean, price: {_PRICE}, "
    "images: struct<portraitURL: string, squarishURL: string>, pdpUrl: string>"
)
ITEM_TYPE = (
    "struct<id: string, cloudProductId: string, productType: string, title: string, subtitle: string, "
    "colorDescription: string, label: string, prebuildId: string, url: string, customizable: boolean, "
    "hasExtendedSizing: boolean, inStock: boolean, isComingSoon: boolean, isBestSeller: boolean, "
    "isExcluded: boolean, isGiftCard: boolean, isJersey: boolean, isLaunch: boolean, "
    "isMemberExclusive: boolean, isNBA: boolean, isNFL: boolean, isSustainable: boolean, "
    f"price: {_PRICE}, salesChannel: array<string>, colorways: array<{_COLOURWAY}>>"
)
# The declared payload schema; fields the jobs do not use are left out.
FEED_PAYLOAD_SCHEMA = f"data struct<products: struct<products: array<{ITEM_TYPE}>>>"

# Item flags: (catalog column, feed field).
ITEM_FLAGS = (
    ("customizable", "customizable"),
    ("extended_sizing", "hasExtendedSizing"),
    ("in_stock", "inStock"),
    ("coming_soon", "isComingSoon"),
    ("best_seller", "isBestSeller"),
    ("excluded", "isExcluded"),
    ("gift_card", "isGiftCard"),
    ("jersey", "isJersey"),
    ("launch", "isLaunch"),
    ("member_exclusive", "isMemberExclusive"),
    ("nba", "isNBA"),
    ("nfl", "isNFL"),
    ("sustainable", "isSustainable"),
)


def _dedup_pages(feed: DataFrame) -> DataFrame:
    """Identical repeated landings count once (copies agree on the fetch key)."""
    return feed.dropDuplicates(list(FEED_KEY))


def parsed_pages(feed: DataFrame) -> DataFrame:
    """Deduplicated pages, each parsed once: ``_valid`` (the payload is JSON),
    ``_no_list`` (its product list is missing or null) and ``doc`` (the
    payload read with the declared schema; null when not valid)."""
    pages = _dedup_pages(feed).withColumn("_valid", is_json("payload"))
    read = pages.select(*FEED_KEY, "_valid", F.when(F.col("_valid"), F.from_json("payload", FEED_PAYLOAD_SCHEMA)).alias("doc"))
    return read.withColumn("_no_list", F.col("doc.data.products.products").isNull())


def _items_of(pages: DataFrame) -> DataFrame:
    return pages.where("_valid").select(
        *FEED_KEY, F.posexplode("doc.data.products.products").alias("item_pos", "item")
    )


def feed_items(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per listed item: fetch key, ``item_pos`` (0-based) and ``item``."""
    pages = parsed_pages(feed)
    return _items_of(pages), pages.where(~F.col("_valid")).select(*FEED_KEY)


def read_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Items with their ids, type, price and channels; plus the quarantine."""
    items, bad = feed_items(feed)
    i = F.col("item")
    out = items.select(
        *FEED_KEY,
        "item_pos",
        i["id"].alias("product_id"),
        i["cloudProductId"].alias("cloud_prod_id"),
        i["productType"].alias("product_type"),
        i["title"].alias("title"),
        i["subtitle"].alias("subtitle"),
        i["price"]["currency"].alias("currency"),
        money(i["price"]["fullPrice"]).alias("full_price"),
        money(i["price"]["currentPrice"]).alias("current_price"),
        i["price"]["discounted"].alias("discounted"),
        i["salesChannel"].alias("sales_channel"),
        F.when(i["colorways"].isNull(), F.lit(0)).otherwise(F.size(i["colorways"])).alias("n_colorways"),
    )
    return out, bad


def select_feed_pages(
    feed: DataFrame,
    terms: DataFrame,
    max_pages: int | None = None,
    single_category: str | None = None,
) -> DataFrame:
    """Fetch keys of the pages a crawl uses, with the category's position.

    Keeps configured categories (or the one given) and pages below
    ``max_pages``; in each category every page from the first one without a
    product list is dropped (an empty list does not end it).  Pages that are
    not valid JSON are dropped but end nothing.
    """
    return _select(parsed_pages(feed), terms, max_pages, single_category).select(*FEED_KEY, "position")


def _select(pages: DataFrame, terms: DataFrame, max_pages: int | None, single_category: str | None) -> DataFrame:
    config = terms.select(F.col("term").alias("category"), "position")
    if single_category is None:
        pages = pages.join(config, "category")
    else:
        # One category, configured or not; its position is null when it is not listed.
        pages = pages.where(F.col("category") == F.lit(single_category)).join(config, "category", "left")
    ends = (
        pages.where(F.col("_valid") & F.col("_no_list"))
        .groupBy("category")
        .agg(F.min("page").alias("_end"))
    )
    kept = pages.join(ends, "category", "left").where(
        F.col("_valid") & (F.col("_end").isNull() | (F.col("page") < F.col("_end")))
    )
    if max_pages is not None:
        kept = kept.where(F.col("page") < F.lit(max_pages))
    return kept


def filter_product_type(items: DataFrame, product_type: str = DEFAULT_PRODUCT_TYPE) -> DataFrame:
    """Items whose productType equals ``product_type`` exactly (null never matches)."""
    return items.where(F.col("item.productType") == F.lit(product_type))


def expand_url(url: Column | str, base: str = BASE_URL) -> Column:
    """Every ``{countryLang}`` token replaced by the site's base URL."""
    u = F.col(url) if isinstance(url, str) else url
    return F.replace(u, F.lit(URL_TOKEN), F.lit(base))


def flatten(items: DataFrame, base: str = BASE_URL) -> DataFrame:
    """One row per (item, colourway) with every catalog column.

    Items with empty or null colourways give no rows.  ``color_num`` counts
    from 1; ``uid`` is the item id followed by the colourway id.
    """
    exploded = items.select(
        "*", F.posexplode("item.colorways").alias("_cpos", "cw")
    )
    i, c = F.col("item"), F.col("cw")
    return exploded.select(
        *[col for col in items.columns if col != "item"],
        (F.col("_cpos") + 1).cast("int").alias("color_num"),
        F.concat(i["cloudProductId"], c["cloudProductId"]).alias("uid"),
        i["cloudProductId"].alias("cloud_prod_id"),
        i["id"].alias("product_id"),
        F.right(i["id"], F.lit(12)).alias("short_id"),
        i["title"].alias("title"),
        i["subtitle"].alias("subtitle"),
        i["productType"].alias("product_type"),
        i["price"]["currency"].alias("currency"),
        money(i["price"]["fullPrice"]).alias("full_price"),
        money(i["price"]["currentPrice"]).alias("current_price"),
        i["price"]["discounted"].alias("sale"),
        i["colorDescription"].alias("top_color"),
        i["salesChannel"].alias("channel"),
        *[i[field].alias(name) for name, field in ITEM_FLAGS],
        i["label"].alias("label"),
        i["prebuildId"].alias("prebuild_id"),
        expand_url(i["url"], base).alias("prod_url"),
        c["cloudProductId"].alias("color_id"),
        c["colorDescription"].alias("color_description"),
        money(c["price"]["fullPrice"]).alias("color_full_price"),
        money(c["price"]["currentPrice"]).alias("color_current_price"),
        c["price"]["discounted"].alias("color_discount"),
        c["isBestSeller"].alias("color_best_seller"),
        c["inStock"].alias("color_in_stock"),
        c["isMemberExclusive"].alias("color_member_exclusive"),
        c["isNew"].alias("color_new"),
        c["label"].alias("color_label"),
        c["images"]["portraitURL"].alias("color_image_url"),
    )


FLATTEN_COLUMNS = (
    "category", "page", "fetched_at", "item_pos", "color_num", "uid", "cloud_prod_id", "product_id",
    "short_id", "title", "subtitle", "product_type", "currency", "full_price", "current_price", "sale",
    "channel", "color_id", "color_description", "color_full_price", "color_current_price",
    "color_discount", "color_label", "color_image_url", "prod_url",
)

SNAPSHOT_COLUMNS = (
    "uid", "cloud_prod_id", "product_id", "short_id", "color_num", "title", "subtitle", "category",
    "product_type", "currency", "full_price", "current_price", "sale", "top_color", "channel",
    "short_description", "rating", "customizable", "extended_sizing", "in_stock", "coming_soon",
    "best_seller", "excluded", "gift_card", "jersey", "launch", "member_exclusive", "nba", "nfl",
    "sustainable", "label", "prebuild_id", "prod_url", "color_id", "color_description",
    "color_full_price", "color_current_price", "color_discount", "color_best_seller",
    "color_in_stock", "color_member_exclusive", "color_new", "color_label", "color_image_url",
)

CRAWL_ORDER = ("position", "page", "item_pos", "color_num", "fetched_at")


def selected_items(
    feed: DataFrame,
    terms: DataFrame,
    max_pages: int | None = None,
    single_category: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Items of the selected pages, with the category position; plus the quarantine.

    The pages are parsed once; selection and item listing share that parse."""
    pages = parsed_pages(feed)
    chosen = _select(pages, terms, max_pages, single_category)
    items = chosen.select(*FEED_KEY, "position", F.posexplode("doc.data.products.products").alias("item_pos", "item"))
    return items, pages.where(~F.col("_valid")).select(*FEED_KEY)


def dedup_catalog(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per uid: lowest category position, then page, item position,
    colourway number and landing time."""
    return first_rows(rows, ["uid"], order=CRAWL_ORDER, columns=columns)


def crawled_rows(
    feed: DataFrame,
    terms: DataFrame,
    product_type: str = DEFAULT_PRODUCT_TYPE,
    max_pages: int | None = None,
    single_category: str | None = None,
    base: str = BASE_URL,
) -> tuple[DataFrame, DataFrame]:
    """One row per uid without page details, with its place in the crawl
    (``CRAWL_ORDER``), and the quarantine of unreadable feed pages."""
    items, bad = selected_items(feed, terms, max_pages, single_category)
    details = {"short_description": F.lit(None).cast("string"), "rating": F.lit(None).cast("string")}
    return dedup_catalog(flatten(filter_product_type(items, product_type), base)).withColumns(details), bad


def crawl_catalog(
    feed: DataFrame,
    terms: DataFrame,
    pages: DataFrame | None,
    product_type: str = DEFAULT_PRODUCT_TYPE,
    max_pages: int | None = None,
    single_category: str | None = None,
    base: str = BASE_URL,
) -> tuple[DataFrame, DataFrame]:
    """The catalog snapshot (one row per uid, 44 columns) and the quarantine of
    unreadable feed pages.  Without ``pages``, descriptions and ratings are null."""
    kept, bad = crawled_rows(feed, terms, product_type, max_pages, single_category, base)
    if pages is not None:
        kept = enrich(kept.drop("short_description", "rating"), pages, "prod_url").withColumnsRenamed(
            {"page_description": "short_description", "page_rating": "rating"}
        )
    return kept.select(*SNAPSHOT_COLUMNS), bad
