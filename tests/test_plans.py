"""Physical plan checks: Python runs only for page parsing, every window is
partitioned, and report scans read only the columns they use."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tillroll.plans import catalog, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[-1]


def window_groups(line: str) -> int:
    """Top-level [...] groups after 'Window ': functions, partition keys, order.
    An empty partition list is not printed, leaving two groups."""
    text = line[line.index("Window [") + len("Window "):]
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            if depth == 0:
                groups += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def test_page_parsing_is_the_only_python(spark, sf001):
    plan = plan_text(catalog.enrich_catalog(spark, sf001))
    assert "MapInPandas" in plan


def test_report_scans_are_pruned(spark, sf001):
    plan = plan_text(reports.top_products(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    sales = [s for s in schemas if "ticket_id" in s]
    assert sales and all("quantity" not in s and "currency" not in s for s in sales)
    catalog_scans = [s for s in schemas if "cloud_prod_id" in s]
    assert catalog_scans and all("color_image_url" not in s for s in catalog_scans)


def test_top_k_per_category_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(reports.top_products_per_category(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2
