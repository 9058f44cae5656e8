"""Extraction jobs over stored pages: one Arrow-batched Python stage per scan.

A page scan is a `mapInPandas` over `pages(page_id, url, html, ...)`: each
task parses its own pages with the lenient reader in `html.py` and emits rows
that keep `page_id` and the position of what was found. Pages are never
shuffled or broadcast to be parsed; a null, empty or broken page simply yields
no rows. Everything after the scan (filters, joins, maps) is ordinary
Catalyst work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tarmac.functions.text import items_to_map
from tarmac.operators import html as _html
from tarmac.operators.rows import ready_clocks

BOARD_TABLE_CLASS = "table table-condensed table-hover data-table m-n-t-15"
AIRPORT_LINK_PREFIX = "https://www.flightboard.example/airports/"
FAMILY_TITLE = "Aircraft family code"
REGISTRATION_CLASS = "regLinks"
# Rows after which what was found is handed back to Spark.
FRAME_ROWS = 2000


def scan_pages(pages: DataFrame, extractor, schema: str, *args, keep=()) -> DataFrame:
    """Run `extractor(root, url, *args)` on every page; output is `page_id`, the `keep` columns, then `schema`.

    Only page_id, url, html and the `keep` columns are sent to Python; the
    `keep` columns are copied onto every row found on the page, so no join
    back to the pages is needed. Rows are handed back in small frames, so a
    task never holds what it found on all pages of an Arrow batch.
    """
    import pandas as pd

    keep = list(keep)
    types = dict((f.name, f.dataType.simpleString()) for f in pages.schema.fields)
    kept = "".join(f"{c} {types[c]}, " for c in keep)
    out_schema = "page_id bigint, " + kept + schema
    names = [f.strip().split(" ")[0] for f in _split_schema(schema)]
    inputs = ["page_id", "url", "html"] + [c for c in keep if c not in ("page_id", "url", "html")]

    def run(batches):
        for pdf in batches:
            rows = []
            extra = [pdf[c] for c in keep]
            for i, (page_id, url, html) in enumerate(zip(pdf["page_id"], pdf["url"], pdf["html"])):
                root = _html.parse(html)
                if root is None:
                    continue
                carried = tuple(col.iat[i] for col in extra)
                for r in extractor(root, url, *args):
                    rows.append((int(page_id), *carried, *r))
                if len(rows) >= FRAME_ROWS:
                    yield pd.DataFrame(rows, columns=["page_id", *keep, *names])
                    rows = []
            yield pd.DataFrame(rows, columns=["page_id", *keep, *names])

    return pages.select(*inputs).mapInPandas(run, out_schema)


def _split_schema(schema: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in schema:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        parts.append(cur)
    return parts


def links_by_prefix(pages: DataFrame, prefix: str = AIRPORT_LINK_PREFIX, keep=()) -> DataFrame:
    """Anchors whose raw href starts with `prefix`: (page_id, pos, text, href); pos counts all anchors."""
    return scan_pages(pages, _html.extract_links_by_prefix, "pos int, text string, href string", prefix, keep=keep)


def links_in_table(pages: DataFrame) -> DataFrame:
    """Anchors with an href in the first tbody of each page, made absolute."""
    return scan_pages(pages, _html.extract_links_in_table, "pos int, text string, href string")


def links_in_marked_rows(pages: DataFrame, keep=()) -> DataFrame:
    """First anchor of each tr containing a span: (page_id, row_idx, href), href made absolute."""
    return scan_pages(pages, _html.extract_links_in_marked_rows, "row_idx int, href string", keep=keep)


def links_by_attribute(pages: DataFrame, name: str = "title", value: str = FAMILY_TITLE) -> DataFrame:
    """Anchors whose attribute `name` equals `value` exactly; pos counts all anchors."""
    return scan_pages(pages, _html.extract_links_by_attribute, "pos int, text string, href string", name, value)


def links_by_class(pages: DataFrame, cls: str = REGISTRATION_CLASS, keep=()) -> DataFrame:
    """Elements carrying the class token `cls`; pos counts all elements with a class attribute."""
    return scan_pages(pages, _html.extract_links_by_class, "pos int, text string, href string", cls, keep=keep)


def board_rows(pages: DataFrame, table_class: str = BOARD_TABLE_CLASS, keep=()) -> DataFrame:
    """Stripped td texts of each row of the first table with exactly this class; rows without td skipped."""
    return scan_pages(pages, _html.extract_board_rows, "row_idx int, cells array<string>", table_class, keep=keep)


def fleet_rows(pages: DataFrame) -> DataFrame:
    """Cell texts (whitespace collapsed) of every row of the first tbody, of any width."""
    return scan_pages(pages, _html.extract_fleet_rows, "row_idx int, cells array<string>")


def observation_list_items(pages: DataFrame) -> DataFrame:
    """Stripped li texts of each ul under a tr classed 'slave': (page_id, list_idx, items)."""
    return scan_pages(pages, _html.extract_observation_lists, "list_idx int, items array<string>")


def observation_lists(pages: DataFrame) -> DataFrame:
    """Each weather detail list as a map of label to value (colon-less items skipped, last repeat wins)."""
    return observation_list_items(pages).select("page_id", "list_idx", items_to_map("items").alias("record"))


def page_date(pages: DataFrame) -> DataFrame:
    """Second cell of the first 'master expandable' row of each page, as text."""
    return scan_pages(pages, _html.extract_page_date, "date string")


def weather_page_lists(pages: DataFrame, keep=()) -> DataFrame:
    """Observation maps together with their page's date, from one parse of each page."""
    found = scan_pages(pages, _html.extract_weather_page, "list_idx int, items array<string>, date string",
                       keep=keep)
    return found.select("page_id", *keep, "list_idx", items_to_map("items").alias("record"), "date")


def review_rating(pages: DataFrame) -> DataFrame:
    """Title of the first div with class token 'stars' (null without title): (page_id, url, rating)."""
    return scan_pages(pages, _html.extract_review_rating, "url string, rating string")


def airport_stats(pages: DataFrame, ready_only: bool = True) -> DataFrame:
    """Statistics texts, UTC and local clocks and code of airport pages; unrendered clocks dropped."""
    found = scan_pages(pages, _html.extract_airport_stats,
                       "stats array<string>, utc string, local string, airport string")
    return ready_clocks(found, "utc", "local") if ready_only else found


def link_targets(pages: DataFrame, keep=()) -> DataFrame:
    """Distinct link targets of each page (resolved, without fragment): (page_id, target)."""
    return scan_pages(pages, _html.extract_link_targets, "target string", keep=keep)
