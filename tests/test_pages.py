"""The product page parser on small made-up pages, including broken HTML.

Every page below is made up for the test."""

from __future__ import annotations

import datetime as dt

from tillroll.operators.pages import enrich, extract_page_details, make_page_parser

parse = make_page_parser()


def test_description_and_rating():
    html = (
        '<div class="description-preview body-2"><p>Light &amp; fast&#x27;s <b>shoe</b>.</p></div>'
        '<div class="reviews"><p class="d-sm-ib pl4-sm">4.5 Stars</p><p class="d-sm-ib pl4-sm">40 Reviews</p></div>'
    )
    assert parse(html) == ("Light & fast's shoe.", "4.5")


def test_white_space_is_kept():
    html = '<div class="description-preview"><p>  two\n lines  </p></div>'
    assert parse(html) == ("  two\n lines  ", None)


def test_unclosed_paragraph_ends_at_block_or_parent():
    assert parse('<div class="description-preview"><p>open text<ul><li>x</li></ul></div>')[0] == "open text"
    assert parse('<div class="description-preview"><p>open text</div><p>later</p>')[0] == "open text"
    assert parse('<div class="description-preview"><p>first<p>second</p></div>')[0] == "first"


def test_script_contents_are_not_markup_or_text():
    html = (
        '<div class="description-preview"><p>before<script>var s = "</p><p>";</script> after</p></div>'
    )
    assert parse(html)[0] == "before after"


def test_first_matching_div_only():
    html = '<div class="description-preview"><span>no paragraph</span></div><div class="description-preview"><p>late</p></div>'
    assert parse(html)[0] is None
    assert parse('<div class="other"><p>x</p></div>') == (None, None)


def test_rating_class_must_match_exactly():
    assert parse('<p class="d-sm-ib pl4-sm extra">4.1</p>')[1] is None
    assert parse('<p class="pl4-sm d-sm-ib">4.1</p>')[1] is None
    assert parse('<p class="d-sm-ib pl4-sm">   </p><p class="d-sm-ib pl4-sm">3.0</p>')[1] is None
    assert parse('<p class="d-sm-ib pl4-sm"><span>3.9</span> of 5</p>')[1] == "3.9"


def test_latest_fetch_per_url_and_status(spark):
    t0, t1 = dt.datetime(2023, 3, 1), dt.datetime(2023, 3, 2)
    page = '<div class="description-preview"><p>{}</p></div>'
    rows = [
        (1, "u1", t0, 200, page.format("old")),
        (2, "u1", t1, 200, page.format("new")),
        (3, "u2", t0, 404, page.format("missing")),
        (4, "u3", t0, 200, None),
    ]
    df = spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp_ntz, status int, html string")
    got = {r.url: (r.page_id, r.short_description) for r in extract_page_details(df).collect()}
    assert got == {"u1": (2, "new"), "u2": (3, None), "u3": (4, None)}


def test_rows_get_the_details_of_their_page(spark):
    # Made-up pages; the latest fetch of u1 was landed twice.
    page = '<div class="description-preview"><p>{}</p></div><p class="d-sm-ib pl4-sm">4.5 stars</p>'
    t0, t1 = dt.datetime(2023, 3, 1), dt.datetime(2023, 3, 2)
    pages = spark.createDataFrame(
        [(1, "u1", t0, 200, page.format("old")), (2, "u1", t1, 200, page.format("new")), (2, "u1", t1, 200, page.format("new")), (3, "u2", t0, 500, "")],
        "page_id bigint, url string, fetched_at timestamp_ntz, status int, html string",
    )
    rows = spark.createDataFrame([(1, "u1"), (2, "u1"), (3, "u2"), (4, "u9"), (5, None)], "n int, prod_url string")
    got = sorted((r.n, r.page_description, r.page_rating) for r in enrich(rows, pages).collect())
    assert got == [(1, "new", "4.5"), (2, "new", "4.5"), (3, None, None), (4, None, None), (5, None, None)]
