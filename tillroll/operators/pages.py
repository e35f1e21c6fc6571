"""Description and rating from product HTML pages.

The page text is parsed on executors by a small stdlib ``html.parser`` helper
inside ``mapInPandas`` (Arrow batches); XPath functions cannot read HTML that
is not well-formed XML.  Only the latest fetch per URL is parsed, and callers
should semi-join the pages to the URLs they need first, since filters cannot
be pushed through the Python step.

Parsing rules:

* description: the text of the first ``<p>`` inside the first ``<div>`` whose
  classes include ``description-preview``; null when there is no such div or
  it holds no ``<p>``.
* rating: the first whitespace-separated word of the first ``<p>`` whose class
  attribute is exactly ``d-sm-ib pl4-sm``; null when none or empty.

Text is the concatenated descendant text with character references decoded
and white space kept; script and style contents are not text.  An unclosed
``<p>`` ends where HTML ends it: at the start of a block element or another
``<p>``, or when an enclosing element closes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import first_rows

DESCRIPTION_DIV_CLASS = "description-preview"
RATING_P_CLASS = "d-sm-ib pl4-sm"

DETAILS_SCHEMA = "url string, page_id bigint, fetched_at timestamp_ntz, short_description string, rating string"


def make_page_parser(description_class: str = DESCRIPTION_DIV_CLASS, rating_class: str = RATING_P_CLASS):
    """A function html -> (description, rating).

    Everything it needs is defined inside, so the closure is shipped to the
    executors by value and does not require this package on their path.
    """
    from html.parser import HTMLParser

    void = {
        "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
        "param", "source", "track", "wbr",
    }
    # Start tags that close an open <p> (HTML's implied end of a paragraph).
    closes_p = {
        "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset",
        "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
        "header", "hgroup", "hr", "main", "menu", "nav", "ol", "p", "pre", "section",
        "table", "ul",
    }
    raw_text = {"script", "style"}

    class DetailParser(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=True)
            self.stack: list[str] = []
            self.desc_div_depth: int | None = None  # stack depth of the description div
            self.desc_done = False
            self.description: str | None = None
            self.rating_text: str | None = None
            self.rating_done = False
            self.capture: list[tuple[str, int, list[str]]] = []  # (kind, p depth, parts)

        def _pop_to(self, depth: int) -> None:
            while len(self.stack) > depth:
                self.stack.pop()
                self._closed(len(self.stack))

        def _closed(self, depth: int) -> None:
            keep = []
            for kind, d, parts in self.capture:
                if d == depth:
                    text = "".join(parts)
                    if kind == "desc":
                        self.description = text
                    else:
                        self.rating_text = text
                else:
                    keep.append((kind, d, parts))
            self.capture = keep
            if self.desc_div_depth is not None and depth == self.desc_div_depth:
                self.desc_div_depth = None
                self.desc_done = True

        def handle_starttag(self, tag, attrs):
            if tag in closes_p and "p" in self.stack:
                self._pop_to(len(self.stack) - 1 - self.stack[::-1].index("p"))
            if tag in void:
                return
            cls = None
            for k, v in attrs:
                if k == "class":
                    cls = v or ""
                    break
            depth = len(self.stack)
            self.stack.append(tag)
            if tag == "div" and not self.desc_done and self.desc_div_depth is None:
                if cls is not None and description_class in cls.split():
                    self.desc_div_depth = depth
            if tag == "p":
                if self.desc_div_depth is not None and not self.desc_done:
                    self.capture.append(("desc", depth, []))
                    self.desc_done = True
                if not self.rating_done and cls == rating_class:
                    self.capture.append(("rating", depth, []))
                    self.rating_done = True

        def handle_startendtag(self, tag, attrs):
            self.handle_starttag(tag, attrs)
            if tag not in void and self.stack and self.stack[-1] == tag:
                self._pop_to(len(self.stack) - 1)

        def handle_endtag(self, tag):
            if tag in self.stack:
                self._pop_to(len(self.stack) - 1 - self.stack[::-1].index(tag))

        def handle_data(self, data):
            if self.stack and self.stack[-1] in raw_text:
                return
            for _, _, parts in self.capture:
                parts.append(data)

    def parse(html: str):
        parser = DetailParser()
        parser.feed(html)
        parser.close()
        parser._pop_to(0)
        words = (parser.rating_text or "").split()
        return parser.description, (words[0] if words else None)

    return parse


def _details_batches(description_class: str, rating_class: str):
    parse = make_page_parser(description_class, rating_class)

    def run(batches):
        for pdf in batches:
            descs, ratings = [], []
            for status, html in zip(pdf["status"], pdf["html"]):
                if status == 200 and isinstance(html, str):
                    d, r = parse(html)
                else:
                    d, r = None, None
                descs.append(d)
                ratings.append(r)
            out = pdf[["url", "page_id", "fetched_at"]].copy()
            out["short_description"] = descs
            out["rating"] = ratings
            yield out

    return run


def latest_pages(pages: DataFrame) -> DataFrame:
    """Per URL the latest fetch (ties broken by the greater page id).

    The fetch is chosen without the HTML, which never enters an aggregate.  A
    fetch that was landed twice comes back twice."""
    keys = ["url", "fetched_at", "page_id"]
    chosen = first_rows(pages, ["url"], order=keys[1:], columns=keys, latest=True).toDF(*(f"_{k}" for k in keys))
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    return pages.join(chosen, same, "left_semi").select(*keys, "status", "html")


def extract_page_details(
    pages: DataFrame,
    description_class: str = DESCRIPTION_DIV_CLASS,
    rating_class: str = RATING_P_CLASS,
) -> DataFrame:
    """One row per URL: its latest fetch and the description and rating found there."""
    details = latest_pages(pages).mapInPandas(_details_batches(description_class, rating_class), DETAILS_SCHEMA)
    return first_rows(details, ["url"], order=["short_description", "rating"], latest=True)


def enrich(rows: DataFrame, pages: DataFrame, url_col: str = "prod_url") -> DataFrame:
    """``rows`` with ``page_description`` and ``page_rating`` from the page at
    ``url_col`` (nulls when no page matches).  Pages are first cut to the
    URLs the rows name, so only needed pages reach the parser."""
    wanted = rows.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()).distinct()
    needed = pages.join(wanted, "url", "left_semi")
    details = extract_page_details(needed).select(
        F.col("url").alias("_url"),
        F.col("short_description").alias("page_description"),
        F.col("rating").alias("page_rating"),
    )
    return rows.join(details, rows[url_col] == details["_url"], "left").drop("_url")
