"""Departure boards from stored pages: dated rows, the raw flight layout and CSV messages.

A board page lists rows under day headers ('Friday, May 17'); the date of a
row is the nearest header strictly before it on the same page. The page scan
carries it along, so dating the rows costs no shuffle and works on streams.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.text import pad_cells
from tarmac.operators import html
from tarmac.operators import pages as pg
from tarmac.plans.places import airport_countries
from tarmac.session import run_dir
from tarmac.sources.files import BOARD_HEADER

# Full English weekday names; a day header starts with one followed by a comma.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
BOARD_WIDTH = 7
CELLS = [f"c{i}" for i in range(1, BOARD_WIDTH + 1)]
# Rows per board message.
CHUNK_ROWS = 1000


# The first run of characters that are not Unicode white space.
_TOKEN = re.compile("[^\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def is_day_header(text: str) -> bool:
    """Whether the first white-space-separated token is a full weekday followed by a comma."""
    token = _TOKEN.search(text)
    return token is not None and token[0] in [d + "," for d in WEEKDAYS]


def _dated_rows(root, url, table_class):
    """Board rows with the day header above them, so that no page has to be sorted again after its scan."""
    header = None
    for row_idx, cells in html.extract_board_rows(root, url, table_class):
        is_header = is_day_header(cells[0])
        yield row_idx, cells, is_header, header
        if is_header:
            header = cells[0]


def departure_pages(pages: DataFrame) -> DataFrame:
    """Stored departure pages, with the airport code from the URL."""
    return pages.filter(F.col("url").endswith("/departures")).withColumn(
        "airport", F.element_at(F.split("url", "/"), -2))


def dated_board_rows(pages: DataFrame, year=2024) -> DataFrame:
    """Board rows of departure pages padded to seven cells, with the date of the preceding header.

    Columns: airport, page_id, row_idx, c1..c7, is_header, date.
    """
    rows = pg.scan_pages(departure_pages(pages), _dated_rows, "row_idx int, cells array<string>, is_header boolean, header string",
                         pg.BOARD_TABLE_CLASS, keep=["airport"])
    padded = pad_cells("cells", BOARD_WIDTH)
    return rows.select(
        "airport", "page_id", "row_idx", *[F.get(padded, i).alias(c) for i, c in enumerate(CELLS)], "is_header",
        F.concat("header", F.lit(" "), F.lit(year).cast("string")).alias("date"))


def departure_boards(pages: DataFrame, airport_lists: DataFrame, year=2024) -> DataFrame:
    """Dated seven-cell board rows per country and airport.

    An airport listed in several countries gives its rows once per country;
    an unlisted one gets a null country.
    """
    rows = dated_board_rows(pages, year)
    return rows.join(airport_countries(airport_lists), "airport", "left").select(
        "country", "airport", "page_id", "row_idx", *CELLS, "date")


def boards_as_flight_feed(pages: DataFrame, year=2024) -> DataFrame:
    """Dated non-header board rows in the raw flight row layout (type 'departure')."""
    rows = dated_board_rows(pages, year).filter(~F.col("is_header") & F.col("date").isNotNull())
    day = F.regexp_replace(F.regexp_replace("date", r"^(\S+),", "$1"), r" \d{4}$", "")
    return rows.select(
        "page_id", "row_idx", "airport",
        F.col("c1").alias("time"), F.col("c2").alias("flight_code"), F.col("c3").alias("destination"),
        F.col("c4").alias("airline"), F.col("c5").alias("aircraft"), F.lit(None).cast("string").alias("color"),
        F.col("c7").alias("status"), day.alias("date"), F.lit("departure").alias("type"),
    )


def csv_field(c) -> Column:
    """A CSV field: null as empty, quoted with doubled quotes when it holds a comma, quote or line break."""
    c = F.col(c) if isinstance(c, str) else c
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.rlike('[,"\r\n]'), quoted).otherwise(F.coalesce(c, F.lit("")))


def csv_line(cols) -> Column:
    """A CSV line ending with a line feed."""
    return F.concat(F.concat_ws(",", *[csv_field(c) for c in cols]), F.lit("\n"))


BOARD_HEADER_LINE = ",".join(BOARD_HEADER) + "\n"


def board_csv_messages(boards: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each airport's board as CSV messages of at most `chunk_rows` rows, with a header line.

    Rows are numbered per (country, airport) in (page_id, row_idx) order
    without a window over the whole airport: row counts per page (one row per
    page) give each page's offset, and each row adds its place in its page.
    A message therefore collects at most `chunk_rows` rows, however large an
    airport's board history grows. The rows are written once to the shared
    folder, as they are read for the counts and again for the messages.
    """
    key_cols = ["country", "airport"]
    path = f"{run_dir(boards.sparkSession, 'boards')}/rows"
    boards.write.parquet(path)
    boards = boards.sparkSession.read.parquet(path)
    per_page = boards.groupBy(*key_cols, "page_id").agg(F.count(F.lit(1)).alias("n"))
    offsets = per_page.select(
        *key_cols, "page_id",
        (F.sum("n").over(Window.partitionBy(*key_cols).orderBy("page_id")
                         .rowsBetween(Window.unboundedPreceding, -1))).alias("offset"))
    in_page = F.row_number().over(Window.partitionBy(*key_cols, "page_id").orderBy("row_idx")) - 1
    numbered = boards.withColumn("in_page", in_page)
    same_page = [numbered[c].eqNullSafe(offsets[c]) for c in [*key_cols, "page_id"]]
    numbered = numbered.join(offsets, same_page, "left").drop(*[offsets[c] for c in [*key_cols, "page_id"]])
    numbered = numbered.withColumn("idx", F.coalesce("offset", F.lit(0)) + F.col("in_page"))
    lines = numbered.select(
        *key_cols, (F.col("idx") / chunk_rows).cast("int").alias("chunk"), "idx",
        csv_line(CELLS + ["date"]).alias("line"))
    grouped = lines.groupBy(*key_cols, "chunk").agg(F.collect_list(F.struct("idx", "line")).alias("rows"))
    body = F.array_join(F.transform(F.array_sort("rows"), lambda r: r["line"]), "")
    return grouped.select(
        F.concat(F.coalesce("country", F.lit("")), F.lit("/"), F.coalesce("airport", F.lit(""))).alias("key"),
        "chunk",
        F.concat(F.lit(BOARD_HEADER_LINE), body).alias("value"),
    )


def page_csv_messages(rows: DataFrame) -> DataFrame:
    """One CSV message per departure page (country ignored): key airport, page_id and the board text."""
    lines = rows.select("airport", "page_id", "row_idx", csv_line(CELLS + ["date"]).alias("line"))
    grouped = lines.groupBy("airport", "page_id").agg(F.collect_list(F.struct("row_idx", "line")).alias("rows"))
    body = F.array_join(F.transform(F.array_sort("rows"), lambda r: r["line"]), "")
    return grouped.select(F.col("airport").alias("key"), "page_id",
                          F.concat(F.lit(BOARD_HEADER_LINE), body).alias("value"))
