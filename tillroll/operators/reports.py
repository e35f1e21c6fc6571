"""Revenue reports over the warehouse tables.

The fact is first summed per colourway, then joined to the colour and product
tables.  Summing before the joins collapses every hot colourway (one may hold a
large share of all sales) into one row per map task.  The joins then run over
at most one row per colourway, which adaptive execution broadcasts when the
measured side is small and sort-merges otherwise.  Left joins keep sales of
unknown colourways: they form one null group that competes in every ranking.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import rank_desc

TOTAL_TYPE = "decimal(28,2)"

Tables = Mapping[str, DataFrame]


def sales_per_colour(tables: Tables) -> DataFrame:
    """Sum of fact sales per fact ``product`` (a colourway id)."""
    return tables["sales_fact"].groupBy("product").agg(F.sum("sales").alias("sales"))


def join_sales_colour(tables: Tables) -> DataFrame:
    """Every fact row with the parent product of its colourway (null if unknown)."""
    fact = tables["sales_fact"]
    colour = tables["color_dim"].select(F.col("id").alias("color_id"), F.col("product").alias("parent"))
    return fact.join(colour, fact["product"] == colour["color_id"], "left").select(
        fact["id"], "ticket_id", fact["product"].alias("color_id"), "parent", "sales"
    )


def join_sales_product(tables: Tables) -> DataFrame:
    """Every fact row with its parent product and the product's category key.

    Colours meet their products first, so the fact is joined, and shuffled, once."""
    fact = tables["sales_fact"]
    colour = tables["color_dim"].select(F.col("id").alias("_cid"), F.col("product").alias("parent"))
    product = tables["product_dim"].select(F.col("id").alias("_pid"), "category")
    linked = colour.join(product, colour["parent"] == product["_pid"], "left")
    return fact.join(linked, fact["product"] == linked["_cid"], "left").select(
        fact["id"], "ticket_id", "parent", "category", "sales"
    )


def _colour_totals_with_product(tables: Tables) -> DataFrame:
    colour = tables["color_dim"].select(F.col("id").alias("_cid"), F.col("product").alias("parent"))
    per_colour = sales_per_colour(tables)
    return per_colour.join(colour, per_colour["product"] == colour["_cid"], "left").select("parent", "sales")


def sales_by_product(tables: Tables) -> DataFrame:
    """Total sales per parent product; unknown colourways form the null product."""
    return (
        _colour_totals_with_product(tables)
        .groupBy(F.col("parent").alias("product"))
        .agg(F.sum("sales").cast(TOTAL_TYPE).alias("total_sales"))
    )


def _product_totals_with_dim(tables: Tables, *cols: str) -> DataFrame:
    totals = sales_by_product(tables)
    product = tables["product_dim"].select(F.col("id").alias("_pid"), *cols)
    return totals.join(product, totals["product"] == product["_pid"], "left").drop("_pid")


def sales_by_category(tables: Tables) -> DataFrame:
    """Total sales per category key; missing links form the null category."""
    return (
        _product_totals_with_dim(tables, "category")
        .groupBy("category")
        .agg(F.sum("total_sales").cast(TOTAL_TYPE).alias("sum_category_sales"))
    )


def sales_by_title_subtitle(tables: Tables) -> DataFrame:
    """Total sales per stored (title, subtitle); products sharing both add up."""
    return (
        _product_totals_with_dim(tables, "title", "subtitle")
        .groupBy("title", "subtitle")
        .agg(F.sum("total_sales").cast(TOTAL_TYPE).alias("sum_sales"))
    )


def sales_by_day(tables: Tables) -> DataFrame:
    """Tickets and revenue per sale day.  The fact is summed per date key
    first, so the join to the date dimension sees one row per day."""
    per_day = tables["sales_fact"].groupBy("date").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("sales").cast(TOTAL_TYPE).alias("total_sales")
    )
    days = tables["date_dim"].select(F.col("id").alias("_d"), "year", "month", "day")
    return per_day.join(days, per_day["date"] == days["_d"], "left").select(
        "year", "month", "day", "tickets", "total_sales"
    )


def join_report_labels(tables: Tables) -> DataFrame:
    """Per-product totals with title, subtitle, category key and category name."""
    with_product = _product_totals_with_dim(tables, "title", "subtitle", "category")
    category = tables["category_dim"].select(F.col("id").alias("_cat"), F.col("name").alias("category_name"))
    return with_product.join(category, with_product["category"] == category["_cat"], "left").select(
        "product", "total_sales", "title", "subtitle", "category", "category_name"
    )


def _top(df: DataFrame, value: str, key: str, n: int, ascending: bool = False) -> DataFrame:
    """The ``n`` rows by ``value`` (null values last), ties by ``key`` ascending, nulls last."""
    first = F.col(value).asc_nulls_last() if ascending else F.col(value).desc_nulls_last()
    return df.orderBy(first, F.col(key).asc_nulls_last()).limit(n)


def top_products(tables: Tables, n: int = 5) -> DataFrame:
    """The n products with the most revenue, with their titles."""
    with_title = _product_totals_with_dim(tables, "title")
    return _top(with_title, "total_sales", "product", n).select("product", "title", "total_sales")


def top_titles(tables: Tables, n: int = 5) -> DataFrame:
    """The groups top_products picks, shown by title and subtitle."""
    with_names = _product_totals_with_dim(tables, "title", "subtitle")
    return _top(with_names, "total_sales", "product", n).select(
        "title", "subtitle", F.col("total_sales").alias("sum_product_sales")
    )


def top_categories(tables: Tables, n: int = 5) -> DataFrame:
    """The n category keys with the most revenue."""
    return _top(sales_by_category(tables), "sum_category_sales", "category", n)


def bottom_categories(tables: Tables, n: int = 5) -> DataFrame:
    """The n category keys with the least revenue among those with a sale."""
    return _top(sales_by_category(tables), "sum_category_sales", "category", n, ascending=True)


def _products_with_category(tables: Tables) -> DataFrame:
    return _product_totals_with_dim(tables, "category").select("category", "product", "total_sales")


def rank_in_category(tables: Tables) -> DataFrame:
    """Every product's rank within its category (ties share, gaps follow).

    A category may hold a large share of all products, so the rank is computed
    by ``rank_desc``, which never sorts a whole category in one task.
    """
    ranked = rank_desc(_products_with_category(tables), "category", "total_sales", "category_rank")
    return ranked.select("category", "product", "total_sales", "category_rank")


def top_products_per_category(tables: Tables, k: int = 3) -> DataFrame:
    """Ranks 1..k per category, ties included, with category and product names.

    ``rank() <= k`` lets Spark insert a partial per-group limit before the
    shuffle, so each map task sends at most k rows (plus ties) per category.
    """
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc_nulls_last())
    ranked = (
        _products_with_category(tables)
        .withColumn("category_rank", F.rank().over(w))
        .where(F.col("category_rank") <= k)
    )
    category = tables["category_dim"].select(F.col("id").alias("_cat"), F.col("name").alias("category_name"))
    product = tables["product_dim"].select(F.col("id").alias("product_id"), F.col("title").alias("product_name"))
    joined = ranked.join(category, ranked["category"] == category["_cat"], "left").join(
        product, ranked["product"] == product["product_id"], "left"
    )
    return joined.select(
        F.col("category").alias("category_id"),
        "category_name",
        "product_id",
        "product_name",
        "total_sales",
        F.col("category_rank").cast("int").alias("category_rank"),
    ).orderBy(F.col("category_id").asc_nulls_last(), "category_rank", F.col("product_id").asc_nulls_last())


def sales_by_month(tables: Tables) -> DataFrame:
    """Per month and parent product: its tickets, quantity and revenue in each currency, with its category.

    The fact is summed per colourway and date first, so the joins see no single sales."""
    sums = {"tickets": F.sum("tickets"), "quantity": F.sum("quantity"), "total_sales": F.sum("total_sales")}
    per_day = tables["sales_fact"].groupBy("currency", "date", "product").agg(
        F.count("*").alias("tickets"), F.sum("quantity").alias("quantity"), F.sum("sales").alias("total_sales")
    )
    dates = tables["date_dim"].select(F.col("id").alias("date"), "year", "month")
    colours = tables["color_dim"].select(F.col("id").alias("product"), F.col("product").alias("parent"))
    products = tables["product_dim"].select(F.col("id").alias("parent"), "category")
    per_month = per_day.join(dates, "date", "left").groupBy("currency", "year", "month", "product").agg(*[v.alias(k) for k, v in sums.items()])
    per_parent = per_month.join(colours, "product", "left").groupBy("currency", "year", "month", "parent").agg(*[v.alias(k) for k, v in sums.items()])
    return per_parent.join(products, "parent", "left")


def monthly_reports(tables: Tables, by_month: DataFrame, n: int = 5, k: int = 3) -> DataFrame:
    """The five rankings for every month, one row per report row with its position.

    ``by_month`` holds the rows of ``sales_by_month``, which all rankings read.
    A month's rankings keep ``n`` rows, and ``k`` ranks in each category."""
    month = ["year", "month"]
    products = by_month.groupBy(*month, F.col("parent").alias("product"), "category").agg(F.sum("total_sales").alias("total_sales"))
    categories = products.groupBy(*month, "category").agg(F.sum("total_sales").alias("total_sales"))

    def ranked(rows: DataFrame, names: tuple[str, ...], key: str, ascending: bool = False) -> DataFrame:
        first = F.col("total_sales").asc_nulls_last() if ascending else F.col("total_sales").desc_nulls_last()
        place = F.row_number().over(Window.partitionBy(*month).orderBy(first, F.col(key).asc_nulls_last()))
        return rows.withColumn("position", place).where(F.col("position") <= n).withColumn("report", F.explode(F.array(*map(F.lit, names))))

    in_category = F.rank().over(Window.partitionBy(*month, "category").orderBy(F.col("total_sales").desc_nulls_last()))
    per_category = products.withColumn("position", in_category).where(F.col("position") <= k).withColumn("report", F.lit("top_products_per_category"))
    rows = ranked(products, ("top_products", "top_titles"), "product").unionByName(per_category)
    for name, ascending in (("top_categories", False), ("bottom_categories", True)):
        rows = rows.unionByName(ranked(categories, (name,), "category", ascending), allowMissingColumns=True)
    titles = tables["product_dim"].select(F.col("id").alias("product"), "title", "subtitle")
    names = tables["category_dim"].select(F.col("id").alias("category"), F.col("name").alias("category_name"))
    return rows.join(titles, "product", "left").join(names, "category", "left").select(
        *month, "report", "position", "product", "title", "subtitle", "category", "category_name", F.col("total_sales").cast(TOTAL_TYPE).alias("total_sales")
    )


def sales_cube(tables: Tables, by_month: DataFrame) -> DataFrame:
    """Totals per currency at every combination of month, category and channel, subtotals included.

    ``by_month`` holds the rows of ``sales_by_month``.  By channel, a sale counts
    in each of its product's channels; otherwise it counts once."""
    channels = tables["product_channel_dim"].select(F.col("product").alias("parent"), "channel")
    sets = [["currency", *month, *category] for month in ([], ["year", "month"]) for category in ([], ["category"])]

    def totals(rows: DataFrame, by_channel: bool) -> DataFrame:
        groups = [[*group, "channel"] if by_channel else group for group in sets]
        columns = ["currency", "year", "month", "category", *(["channel"] if by_channel else [])]
        return rows.groupingSets(groups, *columns).agg(
            (F.grouping("month") == 0).alias("by_month"), (F.grouping("category") == 0).alias("by_category"), F.lit(by_channel).alias("by_channel"),
            F.sum("tickets").alias("tickets"), F.sum("quantity").alias("quantity"), F.sum("total_sales").cast(TOTAL_TYPE).alias("total_sales"),
        )

    once = totals(by_month, False)
    return once.unionByName(totals(by_month.join(channels, "parent", "left"), True), allowMissingColumns=True).select(
        "currency", "by_month", "by_category", "by_channel", "year", "month", "category", "channel", "tickets", "quantity", "total_sales"
    )


def one_row(named: Mapping[str, DataFrame]) -> DataFrame:
    """Single-row aggregates side by side, as one row with one column each.

    The frames (each one row, one column ``v``) are stacked and pivoted back,
    which avoids a cross join.
    """
    stacked = None
    for name, df in named.items():
        part = df.select(F.lit(name).alias("k"), F.col("v"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy().agg(*[F.max(F.when(F.col("k") == n, F.col("v"))).alias(n) for n in named])


def sales_reconciliation(tables: Tables) -> DataFrame:
    """One row: the fact total and the product, category and title totals."""
    totals = {
        "fact_total": tables["sales_fact"].agg(F.sum("sales").cast(TOTAL_TYPE).alias("v")),
        "product_total": sales_by_product(tables).agg(F.sum("total_sales").cast(TOTAL_TYPE).alias("v")),
        "category_total": sales_by_category(tables).agg(F.sum("sum_category_sales").cast(TOTAL_TYPE).alias("v")),
        "title_total": sales_by_title_subtitle(tables).agg(F.sum("sum_sales").cast(TOTAL_TYPE).alias("v")),
    }
    row = one_row(totals)
    balanced = F.lit(True)
    for t in list(totals)[1:]:
        balanced = balanced & F.col("fact_total").eqNullSafe(F.col(t))
    return row.select(*[F.col(t).cast(TOTAL_TYPE).alias(t) for t in totals], balanced.alias("balanced"))
