"""Checks the warehouse declares but Parquet does not enforce.

``audit_keys``     duplicate primary keys and foreign keys with no parent row.
``audit_columns``  not-null and text-length violations among candidate rows,
                   before a load.
``row_counts``     one row with the ten table counts.

Every check groups by value first, so a value held by many rows (a hot
colourway, the empty product of sales without a uid) is one row before any
join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.keys import clean, concat_key, surrogate_key
from tillroll.functions.parsing import colour_id, parse_channels, valid_date
from tillroll.operators.reports import one_row
from tillroll.operators.warehouse import FOREIGN_KEYS, TABLE_KEYS, TABLE_NAMES

AUDIT_KEYS_COLUMNS = ("rule", "table_name", "column_name", "value", "rows")


def _as_text(cols: list[str]):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Primary key values held by more than one row, per table."""
    found = []
    for name in TABLE_NAMES:
        keys = list(TABLE_KEYS[name])
        dup = (
            tables[name]
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(
                F.lit("duplicate_key").alias("rule"),
                F.lit(name).alias("table_name"),
                F.lit("|".join(keys)).alias("column_name"),
                _as_text(keys).alias("value"),
                "rows",
            )
        )
        found.append(dup)
    return _union(found)


def orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null foreign key values with no parent row, with the rows holding each."""
    found = []
    for child, column, parent, parent_col in FOREIGN_KEYS:
        values = (
            tables[child]
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("_v"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parents = tables[parent].select(F.col(parent_col).alias("_v"))
        missing = values.join(parents, "_v", "left_anti").select(
            F.lit("orphan_fk").alias("rule"),
            F.lit(child).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("_v").cast("string").alias("value"),
            "rows",
        )
        found.append(missing)
    return _union(found)


def audit_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Duplicate keys and orphan foreign keys of the given tables."""
    return duplicate_keys(tables).unionByName(orphan_keys(tables))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --------------------------------------------------------------------------- column rules

# Per table: (column, expression over the candidate rows, not-null?, max length).
def _catalog_candidates() -> dict[str, list[tuple[str, object, bool, int | None]]]:
    return {
        "currency_dim": [
            ("id", surrogate_key("currency"), True, None),
            ("acronym", F.col("currency"), True, 3),
        ],
        "product_type_dim": [
            ("id", surrogate_key("product_type"), True, None),
            ("name", F.col("product_type"), True, 50),
        ],
        "category_dim": [
            ("id", concat_key("category", "product_type"), True, None),
            ("name", F.col("category"), True, 50),
        ],
        "label_dim": [
            ("id", surrogate_key("label"), True, None),
            ("name", F.col("label"), True, 50),
        ],
        "product_dim": [
            ("id", F.col("cloud_prod_id"), True, 36),
        ],
        "color_dim": [
            ("id", colour_id("uid"), True, 36),
            ("offline_id", F.col("product_id"), True, 36),
            ("short_id", F.col("short_id"), True, 12),
            ("pre_build_id", F.col("prebuild_id"), False, 36),
            ("product", F.col("cloud_prod_id"), True, 36),
        ],
    }


def _member_candidates() -> dict[str, list[tuple[str, object, bool, int | None]]]:
    return {
        "channel_dim": [
            ("id", surrogate_key("member"), True, None),
            ("name", F.col("member"), True, 50),
        ],
        "product_channel_dim": [
            ("channel", surrogate_key("member"), True, None),
            ("product", F.col("cloud_prod_id"), True, 36),
        ],
    }


def _sales_candidates() -> dict[str, list[tuple[str, object, bool, int | None]]]:
    day = valid_date("sale_date")
    return {
        "date_dim": [
            ("id", surrogate_key(F.date_format(day, "yyyyMMdd")), True, None),
            ("year", F.year(day), True, None),
            ("month", F.month(day), True, None),
            ("day", F.dayofmonth(day), True, None),
        ],
        "sales_fact": [
            ("id", concat_key(F.col("ticket_id").cast("string"), "sale_date"), True, None),
            ("sales", F.col("sales"), True, None),
        ],
    }


def _violations(rows: DataFrame, specs: dict) -> list[DataFrame]:
    """One aggregate pass per source: count_if per (table, column, rule)."""
    aggs, labels = [], []
    for table, cols in specs.items():
        for column, expr, not_null, max_len in cols:
            if not_null:
                aggs.append(F.count_if(expr.isNull()).alias(f"c{len(aggs)}"))
                labels.append((table, column, "not_null"))
            if max_len is not None:
                aggs.append(F.count_if(F.length(clean(expr)) > max_len).alias(f"c{len(aggs)}"))
                labels.append((table, column, "too_long"))
    counts = rows.agg(*aggs)
    stack = ", ".join(
        f"'{t}', '{c}', '{r}', c{i}" for i, (t, c, r) in enumerate(labels)
    )
    long = counts.selectExpr(f"stack({len(labels)}, {stack}) as (table_name, column_name, rule, rows)")
    return [long.where(F.col("rows") > 0)]


def audit_columns(catalog: DataFrame, tickets: DataFrame) -> DataFrame:
    """Violations among the rows each builder projects, before dedup and
    before rows with null keys are skipped.  Nulls are counted as landed,
    lengths after cleaning, which turns nulls into empty text."""
    members = catalog.select("cloud_prod_id", F.explode(parse_channels("channel")).alias("member"))
    found = (
        _violations(catalog, _catalog_candidates())
        + _violations(members, _member_candidates())
        + _violations(tickets, _sales_candidates())
    )
    return _union(found).select("table_name", "column_name", "rule", F.col("rows").cast("bigint"))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row, one column per table holding its row count."""
    return one_row({name: tables[name].agg(F.count(F.lit(1)).alias("v")) for name in TABLE_NAMES})
