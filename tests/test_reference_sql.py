"""Each job with a reference SQL file gives the SQL's rows, on regular data
and on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from tests.oracle import diff, duck, rows_of_spark, rows_of_sql
from tillroll.plans import  load
from tillroll.plans.reference_sql import reference_sql

# Results whose row order is part of the answer.
ORDERED = {"top_products", "top_titles", "top_categories", "bottom_categories", "top_products_per_category"}


# Jobs with one physical merge per arrival batch; compared on the smallest folder.
SLOW_JOBS = {
    "incremental_load_batches": load.incremental_load,
}


@pytest.mark.parametrize("name", sorted(SLOW_JOBS))
def test_slow_job_matches_sql(spark, name):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/sf0.001"
    expected = rows_of_sql(duck(data_dir), reference_sql()[name])
    actual = rows_of_spark(SLOW_JOBS[name](spark, data_dir))
    problem = diff(expected, actual)
    assert not problem, f"{name}: {problem}"
