"""File inventory against a brute-force count per file."""

from __future__ import annotations

import datetime as dt

from tillroll.plans import files
from tillroll.sources.landed import catalog_rows, ticket_lines


def test_source_lineage(spark, odd):
    got = {(r.dataset, r.source_file): r for r in files.source_lineage(spark, odd).collect()}
    for dataset, rows in (("catalog", catalog_rows(spark, odd)), ("sales", ticket_lines(spark, odd))):
        per_file = {}
        for r in rows.select("source_file", "row_idx").collect():
            n, lo, hi = per_file.get(r.source_file, (0, r.row_idx, r.row_idx))
            per_file[r.source_file] = (n + 1, min(lo, r.row_idx), max(hi, r.row_idx))
        for rank, name in enumerate(sorted(per_file, key=lambda s: s.encode("utf-8")), start=1):
            row = got[(dataset, name)]
            assert (row.rows, row.min_row_idx, row.max_row_idx) == per_file[name]
            assert row.load_rank == rank
            assert isinstance(row.file_date, dt.date)
    assert len(got) == sum(1 for k in got)
