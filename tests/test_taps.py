"""Tap log parsing on made-up lines, and the CSV it writes."""

from __future__ import annotations

import tempfile

from tillroll.sources.taps import parse_taps, write_taps_csv

# Made-up tap log lines for the test.
LINES = [
    (1, '{"date": "2023-01-05", "user_id": 12, "x_coordinate": 0.25, "y_coordinate": 0.5}', True),
    (2, '{"date": "2023-01-05", "user_id": "12", "x_coordinate": 0.25, "y_coordinate": 0.5}', False),
    (3, '{"date": "01/05/2023", "user_id": 12, "x_coordinate": 0.25, "y_coordinate": 0.5}', False),
    (4, '{"user_id": 12, "x_coordinate": 0.25, "y_coordinate": 0.5}', False),
    (5, '{"date": null, "user_id": 12}', False),
    (6, '{"date": "2023-01-05", "user_id": 7, "x_coordinate": null, "extra": [1]}', True),
    (7, '{"date": "2023-01-05", "user_id": 7, "x_coordinate": "0.3", "y_coordinate": 1}', True),
    (8, '{"date": "2023-01-05", "user_id": 7, "x_coor', False),
    (9, '{"date": "2023-02-30", "user_id": 7}', False),
    (10, '{"date": "2023-01-05", "user_id": 7.5}', False),
    (11, '[1, 2]', False),
    (12, '{"date": "2023-01-05", "user_id": 7} trailing', False),
    (13, '{"date": "2023-01-05", "user_id": 7}{"date": "2023-01-05", "user_id": 7}', False),
    (14, '{"date": "2023-01-04", "user_id": 7, "date": "2023-01-05"}', True),
    (15, '', False),
]


def test_valid_lines_and_quarantine(spark):
    df = spark.createDataFrame([("taps/s/taps_20230105.json", n, raw) for n, raw, _ in LINES],
                               "source_file string, line_no int, raw string")
    good, bad = parse_taps(df)
    kept = {r.line_no: r for r in good.collect()}
    assert set(kept) == {n for n, _, ok in LINES if ok}
    assert {r.line_no for r in bad.collect()} == {n for n, _, ok in LINES if not ok}
    assert (kept[1].user_id, kept[1].x_coordinate, kept[1].y_coordinate) == (12, 0.25, 0.5)
    assert (kept[1].year, kept[1].month, kept[1].day) == (2023, 1, 5)
    assert kept[6].x_coordinate is None and kept[6].y_coordinate is None
    assert kept[7].x_coordinate is None and kept[7].y_coordinate == 1.0
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    write_taps_csv(good, path)
    back = spark.read.option("header", "true").csv(path)
    assert back.columns == ["user_id", "x_coordinate", "y_coordinate", "year", "month", "day"]
    assert back.count() == len(kept)
