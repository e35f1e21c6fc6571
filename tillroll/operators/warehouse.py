"""Staging and the ten warehouse table builders.

Catalog rows feed eight tables (currency, product type, category, channel,
label, product, product-channel bridge, colour); sales rows feed the date
dimension and the sales fact.  Keys are content hashes computed from the
landed text, so no dimension lookup is needed and table order does not change
any key.  Every builder returns one row per primary key: distinct rows where
the descriptive columns are a function of the key, else the first row in
load order (the insert-only merge's row-by-row effect).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.keys import clean, concat_key, surrogate_key
from tillroll.functions.parsing import (
    colour_id,
    money,
    parse_channels,
    parse_rating,
    round_int,
    valid_date,
)
from tillroll.operators.ordering import LOAD_ORDER, dealt_out, first_rows

# Declared column types of the ten tables, parents before children.
TABLE_DDL = {
    "currency_dim": "id decimal(38,0), acronym string",
    "product_type_dim": "id decimal(38,0), name string",
    "category_dim": "id decimal(38,0), name string, product_type decimal(38,0)",
    "channel_dim": "id decimal(38,0), name string",
    "label_dim": "id decimal(38,0), name string",
    "product_dim": (
        "id string, title string, subtitle string, short_description string, discount boolean, "
        "rating decimal(18,2), customizable boolean, extended_sizing boolean, gift_card boolean, "
        "jersey boolean, nba boolean, nfl boolean, sustainable boolean, url string, "
        "label decimal(38,0), category decimal(38,0)"
    ),
    "product_channel_dim": "channel decimal(38,0), product string",
    "color_dim": (
        "id string, offline_id string, short_id string, is_main boolean, description string, "
        "color_num int, full_price int, current_price decimal(18,2), in_stock boolean, "
        "coming_soon boolean, best_seller boolean, excluded boolean, launch boolean, "
        "member_exclusive boolean, pre_build_id string, is_new boolean, image_url string, "
        "product string, currency decimal(38,0)"
    ),
    "date_dim": "id decimal(38,0), year int, month int, day int",
    "sales_fact": (
        "id decimal(38,0), ticket_id bigint, sales decimal(18,2), quantity int, "
        "currency decimal(38,0), date decimal(38,0), product string"
    ),
}

# The older loader's four-column fact, keyed by (uid, sale date).
DAILY_FIRST_FACT_DDL = "id decimal(38,0), sales decimal(18,2), date decimal(38,0), product string"

TABLE_KEYS = {
    "currency_dim": ("id",),
    "product_type_dim": ("id",),
    "category_dim": ("id",),
    "channel_dim": ("id",),
    "label_dim": ("id",),
    "product_dim": ("id",),
    "product_channel_dim": ("channel", "product"),
    "color_dim": ("id",),
    "date_dim": ("id",),
    "sales_fact": ("id", "ticket_id"),
}

# Tables stored partitioned, by a column their key determines.  The fact is
# split by its date key, so a daily merge reads only the days it brings.
TABLE_PARTITIONS = {"sales_fact": "date"}

TABLE_NAMES = tuple(TABLE_DDL)
CATALOG_TABLES = TABLE_NAMES[:8]
SALES_TABLES = TABLE_NAMES[8:]

# Foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS = (
    ("category_dim", "product_type", "product_type_dim", "id"),
    ("product_dim", "label", "label_dim", "id"),
    ("product_dim", "category", "category_dim", "id"),
    ("product_channel_dim", "channel", "channel_dim", "id"),
    ("product_channel_dim", "product", "product_dim", "id"),
    ("color_dim", "product", "product_dim", "id"),
    ("color_dim", "currency", "currency_dim", "id"),
    ("sales_fact", "currency", "currency_dim", "id"),
    ("sales_fact", "date", "date_dim", "id"),
    ("sales_fact", "product", "color_dim", "id"),
)


def load_steps(names: Iterable[str]) -> list[list[str]]:
    """The tables in the order in which they are written: all tables that one points to are in earlier steps."""
    left, steps = list(names), []
    while left:
        waiting = {child for child, _, parent, _ in FOREIGN_KEYS if parent in left}
        steps.append([name for name in left if name not in waiting])
        left = [name for name in left if name in waiting]
    return steps


def table_schema(name: str) -> StructType:
    """The declared schema of a warehouse table."""
    ddl = DAILY_FIRST_FACT_DDL if name == "sales_fact_daily_first" else TABLE_DDL[name]
    return StructType.fromDDL(ddl)


def _typed(df: DataFrame, name: str, columns=None) -> DataFrame:
    schema = table_schema(name)
    fields = [f for f in schema.fields if columns is None or f.name in columns]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


# --------------------------------------------------------------------------- staging


def product_stage_columns() -> dict:
    """The derived catalog columns, hashed from the landed text before cleaning."""
    return {
        "color_full_uid": colour_id("uid"),
        "currency_id": surrogate_key("currency"),
        "product_type_id": surrogate_key("product_type"),
        "label_id": surrogate_key("label"),
        "type_id": surrogate_key("product_type"),
        "category_id": concat_key("category", "product_type"),
        "is_main": F.col("cloud_prod_id") == colour_id("uid"),
    }


def stage_products(catalog: DataFrame) -> DataFrame:
    """Every catalog row with its colourway id, keys and main-colour flag."""
    return catalog.withColumns(product_stage_columns())


def sales_stage_columns() -> dict:
    """The derived sales columns: colourway id, ticket key, date key and parts, currency key."""
    day = valid_date("sale_date")
    return {
        "product_color_id": colour_id("uid"),
        "sales_id": concat_key(F.col("ticket_id").cast("string"), "sale_date"),
        "date_id": surrogate_key(F.date_format(day, "yyyyMMdd")),
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "currency_id": surrogate_key("currency"),
    }


def stage_sales(tickets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every sales row with its keys and date parts; rows with an invalid
    ``sale_date`` go to the second (quarantine) frame."""
    checked = tickets.withColumn("_day", valid_date("sale_date"))
    good = checked.where(F.col("_day").isNotNull()).drop("_day").withColumns(sales_stage_columns())
    bad = checked.where(F.col("_day").isNull()).drop("_day")
    return good, bad


# --------------------------------------------------------------------------- dimensions


def dim_currency(catalog: DataFrame) -> DataFrame:
    """One row per distinct non-null currency, keyed by its hash."""
    rows = catalog.where(F.col("currency").isNotNull()).select(
        surrogate_key("currency").alias("id"), clean("currency").alias("acronym")
    )
    return _typed(rows.distinct(), "currency_dim")


def dim_product_type(catalog: DataFrame) -> DataFrame:
    """One row per distinct non-null product type, keyed by its hash."""
    rows = catalog.where(F.col("product_type").isNotNull()).select(
        surrogate_key("product_type").alias("id"), clean("product_type").alias("name")
    )
    return _typed(rows.distinct(), "product_type_dim")


def dim_label(catalog: DataFrame) -> DataFrame:
    """One row per distinct non-null parent label, keyed by its hash."""
    rows = catalog.where(F.col("label").isNotNull()).select(
        surrogate_key("label").alias("id"), clean("label").alias("name")
    )
    return _typed(rows.distinct(), "label_dim")


def dim_category(catalog: DataFrame) -> DataFrame:
    """(category, type) pairs; two pairs with one concatenation share an id, and
    the first row in load order wins it."""
    rows = catalog.where(F.col("category").isNotNull() & F.col("product_type").isNotNull()).select(
        *LOAD_ORDER,
        concat_key("category", "product_type").alias("id"),
        clean("category").alias("name"),
        surrogate_key("product_type").alias("product_type"),
    )
    # Pre-distinct on the payload keeps the ordered pick small.
    slim = dealt_out(rows, LOAD_ORDER).groupBy("id", "name", "product_type").agg(
        F.min(F.struct(*LOAD_ORDER)).alias("_o")
    )
    return _typed(first_rows(slim, ["id"], order=["_o"], columns=["id", "name", "product_type"]), "category_dim")


def channel_members(catalog: DataFrame, *extra: str) -> DataFrame:
    """One row per (distinct channel text, extra columns) and list member.

    The distinct is taken before the explode: a few list texts repeat across
    millions of rows, so the explode runs on the small side.
    """
    lists = catalog.select("channel", *extra).distinct()
    return lists.select(*extra, F.explode(parse_channels("channel")).alias("member"))


def dim_channel(catalog: DataFrame) -> DataFrame:
    """One row per distinct channel list member, keyed by its hash."""
    rows = channel_members(catalog).select(
        surrogate_key("member").alias("id"), clean("member").alias("name")
    )
    return _typed(rows.distinct(), "channel_dim")


def bridge_product_channel(catalog: DataFrame) -> DataFrame:
    """Distinct (channel key, cleaned parent id) pairs over all catalog rows."""
    rows = channel_members(catalog, "cloud_prod_id").select(
        surrogate_key("member").alias("channel"), clean("cloud_prod_id").alias("product")
    )
    return _typed(rows.distinct(), "product_channel_dim")


def product_projection(catalog: DataFrame) -> DataFrame:
    """Catalog rows projected onto product_dim's columns, before dedup and cleaning."""
    return catalog.select(
        *LOAD_ORDER,
        F.col("cloud_prod_id").alias("id"),
        "title",
        "subtitle",
        "short_description",
        F.col("sale").alias("discount"),
        parse_rating("rating").alias("rating"),
        "customizable",
        "extended_sizing",
        "gift_card",
        "jersey",
        "nba",
        "nfl",
        "sustainable",
        F.col("prod_url").alias("url"),
        surrogate_key("label").alias("label"),
        concat_key("category", "product_type").alias("category"),
    )


def product_rows(catalog: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The first row per ``keys`` with product_dim's values, cleaned, and its place in the load order."""
    keep = list(LOAD_ORDER) + [c for c in table_schema("product_dim").fieldNames() if columns is None or c in columns or c == "id"]
    first = first_rows(dealt_out(product_projection(catalog).select(*keep), LOAD_ORDER), keys)
    return first.withColumns({c: clean(c) for c in ("title", "subtitle", "short_description", "url") if c in keep})


def dim_product(catalog: DataFrame, columns=None) -> DataFrame:
    """One row per parent product from its first row.  ``columns`` limits the
    output (and what the first-row pick carries) to what a reader needs."""
    return _typed(product_rows(catalog, ["id"], columns), "product_dim", columns)


def color_projection(catalog: DataFrame) -> DataFrame:
    """Catalog rows projected onto color_dim's columns, before dedup."""
    cid = colour_id("uid")
    return catalog.select(
        *LOAD_ORDER,
        cid.alias("id"),
        F.col("product_id").alias("offline_id"),
        "short_id",
        (F.col("cloud_prod_id") == cid).alias("is_main"),
        clean("color_description").alias("description"),
        "color_num",
        round_int("color_full_price").alias("full_price"),
        money("color_current_price").alias("current_price"),
        F.col("color_in_stock").alias("in_stock"),
        "coming_soon",
        "best_seller",
        "excluded",
        "launch",
        "member_exclusive",
        clean("prebuild_id").alias("pre_build_id"),
        F.col("color_new").alias("is_new"),
        clean("color_image_url").alias("image_url"),
        F.col("cloud_prod_id").alias("product"),
        surrogate_key("currency").alias("currency"),
    )


def dim_color(catalog: DataFrame, columns=None) -> DataFrame:
    """One row per colour id from its first row; a colourway listed under a
    second parent keeps the first parent.  ``columns`` limits the output."""
    keep = list(LOAD_ORDER) + [c for c in table_schema("color_dim").fieldNames() if columns is None or c in columns or c == "id"]
    return _typed(first_rows(dealt_out(color_projection(catalog).select(*keep), LOAD_ORDER), ["id"]), "color_dim", columns)


def dim_date(tickets: DataFrame) -> DataFrame:
    """One row per distinct valid sale date."""
    day = valid_date("sale_date")
    rows = (
        tickets.select(day.alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
        .select(
            surrogate_key(F.date_format("d", "yyyyMMdd")).alias("id"),
            F.year("d").alias("year"),
            F.month("d").alias("month"),
            F.dayofmonth("d").alias("day"),
        )
    )
    return _typed(rows, "date_dim")


def _fact_columns() -> dict:
    """Each fact column as an expression over landed sales columns."""
    day = valid_date("sale_date")
    return {
        "id": concat_key(F.col("ticket_id").cast("string"), "sale_date"),
        "ticket_id": F.col("ticket_id"),
        "sales": money("sales"),
        "quantity": F.col("quantity"),
        "currency": surrogate_key("currency"),
        "date": surrogate_key(F.date_format(day, "yyyyMMdd")),
        "product": clean(colour_id("uid")),
    }


# The landed columns each fact column is computed from.
_FACT_SOURCES = {
    "id": ("ticket_id", "sale_date"),
    "ticket_id": ("ticket_id",),
    "sales": ("sales",),
    "quantity": ("quantity",),
    "currency": ("currency",),
    "date": ("sale_date",),
    "product": ("uid",),
}


def fact_projection(tickets: DataFrame, *extra: str) -> DataFrame:
    """Sales rows with a valid date, projected onto the fact's columns (plus
    the load-order columns and any ``extra`` columns)."""
    exprs = _fact_columns()
    return tickets.where(valid_date("sale_date").isNotNull()).select(
        *LOAD_ORDER, *extra, *[e.alias(n) for n, e in exprs.items()]
    )


def fact_sales(tickets: DataFrame, columns=None) -> DataFrame:
    """One row per (id, ticket_id): the first landed row for it.

    The key id hashes ticket_id followed by sale_date, so (ticket_id,
    sale_date) determines (id, ticket_id).  The first row is picked on those
    landed columns and only the surviving rows are hashed, after the shuffle.

    ``columns`` limits the output to some fact columns.  The pick carries
    only the landed columns they need: Spark cannot prune fields out of the
    aggregated row, so a report that needs product and sales should not
    shuffle currency and quantity.
    """
    schema = table_schema("sales_fact")
    columns = list(columns) if columns is not None else schema.fieldNames()
    raw = {"ticket_id", "sale_date"} | {c for col in columns for c in _FACT_SOURCES[col]}
    carried = list(LOAD_ORDER) + [c for c in ("ticket_id", "uid", "currency", "sales", "quantity", "sale_date") if c in raw]
    valid = tickets.where(valid_date("sale_date").isNotNull())
    first = first_rows(valid, ["ticket_id", "sale_date"], columns=carried)
    exprs = _fact_columns()
    types = {f.name: f.dataType for f in schema.fields}
    return first.select(*[exprs[c].cast(types[c]).alias(c) for c in columns])


def quarantined_sales(tickets: DataFrame) -> DataFrame:
    """Sales rows whose sale_date is not a valid yyyy-MM-dd date."""
    return tickets.where(valid_date("sale_date").isNull())


def fact_sales_daily_first(tickets: DataFrame) -> DataFrame:
    """Older fact: per key(uid + sale date) the day's first ticket, not summed.

    Rows are grouped by the key, which is much shorter than the text it stands
    for, and carry only what the fact needs: a task sorts its rows in memory."""
    rows = tickets.where(F.col("uid").isNotNull()).select(
        *LOAD_ORDER, concat_key("uid", "sale_date").alias("id"), colour_id("uid").alias("colour"), "sales", "sale_date"
    )
    first = first_rows(dealt_out(rows, LOAD_ORDER), ["id"], columns=["id", "colour", "sales", "sale_date"])
    day = valid_date("sale_date")
    out = first.select(
        "id",
        money("sales").alias("sales"),
        surrogate_key(F.date_format(day, "yyyyMMdd")).alias("date"),
        clean("colour").alias("product"),
    )
    schema = table_schema("sales_fact_daily_first")
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def dim_date_from_path(tickets: DataFrame) -> DataFrame:
    """Date rows from sales file names: the last three '_' parts of the name
    without folders and '.csv'.  Every landed day file gets a row; names such
    as ``..._resent.csv`` give none."""
    name = F.regexp_replace(F.regexp_extract("source_file", r"([^/]*)$", 1), r"\.csv$", "")
    parts = F.split(name, "_")
    y, m, d = (F.element_at(parts, -3), F.element_at(parts, -2), F.element_at(parts, -1))
    digits = F.size(parts) >= 3
    for p in (y, m, d):
        digits = digits & p.rlike(r"^[0-9]+$")
    text = F.concat(y, m, d)
    stamp = F.when(digits, F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-M-d"))
    files = tickets.select("source_file").distinct()
    rows = (
        files.select(stamp.alias("dt"), text.alias("text"), y.alias("y"), m.alias("m"), d.alias("d"))
        .where(F.col("dt").isNotNull())
        .select(
            surrogate_key("text").alias("id"),
            F.col("y").cast("int").alias("year"),
            F.col("m").cast("int").alias("month"),
            F.col("d").cast("int").alias("day"),
        )
        .distinct()
    )
    return _typed(rows, "date_dim")


# --------------------------------------------------------------------------- all tables


CATALOG_BUILDERS = {
    "currency_dim": dim_currency,
    "product_type_dim": dim_product_type,
    "category_dim": dim_category,
    "channel_dim": dim_channel,
    "label_dim": dim_label,
    "product_dim": dim_product,
    "product_channel_dim": bridge_product_channel,
    "color_dim": dim_color,
}

SALES_BUILDERS = {"date_dim": dim_date, "sales_fact": fact_sales}


def build_tables(catalog: DataFrame, tickets: DataFrame, columns=None) -> dict[str, DataFrame]:
    """All ten tables as lazy DataFrames over the given landed rows.

    ``columns`` maps a table name to the columns a reader needs; the
    first-row tables (product, colour, fact) then carry only those."""
    columns = columns or {}
    tables = {name: build(catalog) for name, build in CATALOG_BUILDERS.items()}
    tables["product_dim"] = dim_product(catalog, columns.get("product_dim"))
    tables["color_dim"] = dim_color(catalog, columns.get("color_dim"))
    tables["date_dim"] = dim_date(tickets)
    tables["sales_fact"] = fact_sales(tickets, columns.get("sales_fact"))
    return tables


def build_older_tables(catalog: DataFrame, tickets: DataFrame) -> dict[str, DataFrame]:
    """The older loader's tables: dates from file names, a four-column fact."""
    tables = {name: build(catalog) for name, build in CATALOG_BUILDERS.items()}
    tables["date_dim"] = dim_date_from_path(tickets)
    tables["sales_fact"] = fact_sales_daily_first(tickets)
    return tables


def rows_added_by_file(catalog: DataFrame, tickets: DataFrame) -> DataFrame:
    """(source_file, table_name, rows_added): the keys of each table that a file holds and no earlier file does.

    Catalog files feed all tables but the date dimension and the fact, and sales
    files feed those two.  Files are taken in binary order of their paths."""

    def key(table: str, *parts: Column | str) -> Column:
        return F.struct(F.lit(table).alias("table_name"), F.array(*parts).alias("key"))

    product = clean("cloud_prod_id")
    plain = F.array(
        key("currency_dim", "currency"), key("product_type_dim", "product_type"), key("label_dim", "label"), key("category_dim", F.concat("category", "product_type")),
        key("product_dim", "cloud_prod_id"), key("color_dim", colour_id("uid")),
    )
    members = F.coalesce(parse_channels("channel"), F.array().cast("array<string>"))
    in_channels = F.flatten(F.transform(members, lambda m: F.array(key("channel_dim", m), key("product_channel_dim", m, product))))
    sold = F.array(key("date_dim", "sale_date"), key("sales_fact", F.col("ticket_id").cast("string"), F.col("sale_date")))
    keys = catalog.select("source_file", F.inline(F.concat(plain, in_channels))).unionByName(
        tickets.where(valid_date("sale_date").isNotNull()).select("source_file", F.inline(sold))
    )
    first = keys.where(F.forall("key", lambda part: part.isNotNull())).groupBy("table_name", "key").agg(F.min("source_file").alias("source_file"))
    added = first.groupBy("source_file", "table_name").agg(F.count("*").alias("rows_added"))

    def fed(rows: DataFrame, tables) -> DataFrame:
        return rows.select("source_file").distinct().withColumn("table_name", F.explode(F.array(*map(F.lit, tables))))

    files = fed(catalog, CATALOG_TABLES).unionByName(fed(tickets, SALES_TABLES))
    return files.join(added, ["source_file", "table_name"], "left").fillna(0, ["rows_added"])
