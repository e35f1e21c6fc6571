"""Audits against brute-force checks in pandas over the built tables."""

from __future__ import annotations

from collections import Counter

from tillroll.operators import warehouse as wh
from tillroll.plans import audit
from tillroll.plans.warehouse import landed_tables


def test_audit_keys_brute_force(spark, odd):
    tables = landed_tables(spark, odd)
    pdf = {n: tables[n].toPandas() for n in wh.TABLE_NAMES}
    expected = set()
    for name in wh.TABLE_NAMES:
        keys = list(wh.TABLE_KEYS[name])
        counts = Counter(tuple("" if v is None else str(v) for v in row) for row in pdf[name][keys].itertuples(index=False))
        for k, n in counts.items():
            if n > 1:
                expected.add(("duplicate_key", name, "|".join(keys), "|".join(k), n))
    for child, col, parent, pcol in wh.FOREIGN_KEYS:
        parents = set(pdf[parent][pcol].dropna().astype(str))
        values = Counter(str(v) for v in pdf[child][col].dropna())
        for v, n in values.items():
            if v not in parents:
                expected.add(("orphan_fk", child, col, v, n))
    got = {tuple(r) for r in audit.audit_keys(spark, odd).collect()}
    assert got == expected
    assert any(r[1] == "sales_fact" and r[2] == "product" for r in got)


def test_audit_columns_brute_force(spark, odd):
    from tillroll.sources.landed import catalog_rows, ticket_lines

    cat = catalog_rows(spark, odd).toPandas()
    tix = ticket_lines(spark, odd).toPandas()

    def clean(s):
        return "" if s is None else str(s).replace("'", "").replace('"', "")

    got = {(r.table_name, r.column_name, r.rule): r.rows for r in audit.audit_columns(spark, odd).collect()}
    for col, table in (("currency", "currency_dim"), ("product_type", "product_type_dim"), ("label", "label_dim")):
        nulls = int(cat[col].isna().sum())
        assert got.get((table, "id", "not_null"), 0) == nulls
        text = "acronym" if col == "currency" else "name"
        assert got.get((table, text, "not_null"), 0) == nulls
    too_long = sum(1 for v in cat["currency"] if len(clean(v)) > 3)
    assert got.get(("currency_dim", "acronym", "too_long"), 0) == too_long
    short_long = sum(1 for v in cat["short_id"] if len(clean(v)) > 12)
    assert got.get(("color_dim", "short_id", "too_long"), 0) == short_long
    assert got.get(("sales_fact", "sales", "not_null"), 0) == int(tix["sales"].isna().sum())
    assert all(v > 0 for v in got.values())
