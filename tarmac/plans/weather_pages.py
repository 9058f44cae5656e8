"""Weather pages: observation records, weather lines and messages; airport reviews.

Each weather page holds detail lists of 'Label: value' items under its
summary rows. One parse per page yields the lists together with the page's
own date, so no date ever leaks between pages or airports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators import html
from tarmac.operators import pages as pg

# Labels with their own column in the wide record table, and the column names.
RECORD_LABELS = [
    ("time", "Time"),
    ("wind_direction", "Wind direction"),
    ("wind_speed", "Wind speed"),
    ("temperature", "Temperature"),
    ("dew_point", "Dew point"),
    ("pressure", "Pressure"),
    ("visibility", "Visibility"),
    ("clouds", "Clouds"),
    ("remarks", "Remarks"),
]
# Labels written into a raw weather line, in line order.
LINE_LABELS = ["Wind direction", "Wind speed", "Temperature", "Dew point", "Pressure", "Visibility"]
# Members of an observation message besides the record's own labels.
MESSAGE_FIELDS = ["airport", "page_id", "list_idx", "Date"]


def weather_pages(pages: DataFrame) -> DataFrame:
    """Stored weather pages, with the airport code from the URL."""
    return pages.filter(F.col("url").endswith("/weather")).withColumn(
        "airport", F.element_at(F.split("url", "/"), -2))


def weather_records(pages: DataFrame) -> DataFrame:
    """One wide row per observation list: known labels as columns, the rest in `extra`."""
    lists = pg.weather_page_lists(weather_pages(pages), keep=["airport"])
    known = [label for _, label in RECORD_LABELS]
    extra = F.map_filter("record", lambda k, v: ~k.isin(known))
    return lists.select(
        "page_id", "list_idx", "airport", "date",
        *[F.col("record").getItem(label).alias(name) for name, label in RECORD_LABELS],
        extra.alias("extra"),
    )


def record_map(records: DataFrame) -> Column:
    """The record of a wide row as a map of original label to value, nulls left out."""
    pairs = [F.lit(label) for _, label in RECORD_LABELS]
    known = F.map_from_arrays(F.array(*pairs), F.array(*[F.col(n) for n, _ in RECORD_LABELS]))
    return F.map_filter(F.map_concat(known, F.col("extra")), lambda k, v: v.isNotNull())


def weather_records_as_lines(records: DataFrame) -> DataFrame:
    """Records written as raw weather lines, so stored pages feed the hourly weather job."""
    ok = F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}$") & F.col("time").rlike(r"^\d{2}:\d{2}$")
    day = F.substring("date", 9, 2).cast("int").cast("string")
    parts = [F.concat(F.lit("Day: "), day, F.lit(",Time: "), F.col("time"))]
    for label in LINE_LABELS:
        name = dict((lab, n) for n, lab in RECORD_LABELS)[label]
        parts.append(F.when(F.col(name).isNotNull(), F.concat(F.lit("," + label + ": "), F.col(name)))
                     .otherwise(F.lit("")))
    parts.append(F.concat(F.lit(","), F.col("time"), F.lit(":00 "), F.col("date"), F.lit(","), F.col("airport")))
    return records.filter(ok).select("page_id", "list_idx", F.concat(*parts).alias("value"))


def observation_messages(records: DataFrame) -> DataFrame:
    """One keyed JSON message per record: airport, page_id, list_idx, Date and every label, as strings."""
    fixed = F.create_map(
        F.lit("airport"), F.col("airport"),
        F.lit("page_id"), F.col("page_id").cast("string"),
        F.lit("list_idx"), F.col("list_idx").cast("string"),
        F.lit("Date"), F.col("date"),
    )
    labels = F.map_filter(record_map(records), lambda k, v: ~k.isin(MESSAGE_FIELDS))
    body = F.map_filter(F.map_concat(fixed, labels), lambda k, v: v.isNotNull())
    return records.select(F.col("airport").alias("key"), F.to_json(body).alias("value"))


_ESCAPES = str.maketrans({"\n": r"\n", "\r": r"\r", "\t": r"\t"})


def aligned_table(records: list[dict[str, str]]) -> str:
    """Records as lines of right-aligned cells under their labels, in order of first appearance.

    A label that a record lacks reads NaN. Line breaks and tabs are spelled out,
    so that every record stays one line.
    """
    labels = list(dict.fromkeys(label for record in records for label in record))
    lines = [labels] + [[record.get(label, "NaN") for label in labels] for record in records]
    cells = [[cell.translate(_ESCAPES) for cell in line] for line in lines]
    widths = [max(map(len, column)) for column in zip(*cells)]
    return "\n".join(" ".join(cell.rjust(width) for cell, width in zip(line, widths)) for line in cells)


def _observation_table(root, url):
    """The observation lists of a page as one text; the page's date is the last item of each."""
    records = []
    for _, items, date in html.extract_weather_page(root, url):
        record = {}
        for item in items:
            label, colon, value = item.partition(":")
            if colon:
                record[label.strip()] = value.strip()
        record["Date"] = "NaN" if date is None else date
        records.append(record)
    return [(aligned_table(records),)] if records else []


def observation_tables(pages: DataFrame) -> DataFrame:
    """One message per airport weather page: its observations as a text table with aligned columns.

    A page is one fetch of one airport, so each message is bounded by page
    size, and is made where the page is read.
    """
    found = pg.scan_pages(weather_pages(pages), _observation_table, "value string", keep=["airport"])
    return found.select("page_id", F.col("airport").alias("key"), "value")


def reviews_by_link(lists: DataFrame, pages: DataFrame) -> DataFrame:
    """Star rating title of each listed airport's stored review page(s), keeping the list link.

    List rows come from '.csv' list files with a link, each distinct row once;
    a review page is the link followed by '/reviews'. Only those pages are parsed.
    """
    listed = (
        lists.filter(F.col("link").isNotNull() & F.col("file_name").endswith(".csv"))
        .select("file_name", "name", "link").dropDuplicates()
        .withColumn("url", F.concat(F.col("link"), F.lit("/reviews")))
    )
    review_pages = pages.join(listed.select("url").dropDuplicates(), "url", "left_semi")
    ratings = pg.review_rating(review_pages)
    return listed.join(ratings, "url").select("file_name", "name", "link", "page_id", "rating")


def airport_reviews(lists: DataFrame, pages: DataFrame) -> DataFrame:
    """Rating of each listed airport per review page: (file_name, name, page_id, rating)."""
    return reviews_by_link(lists, pages).select("file_name", "name", "page_id", "rating")


def review_records(reviews: DataFrame) -> DataFrame:
    """Reviews as the records written per line: Airport and Review Rating."""
    return reviews.select(F.col("name").alias("Airport"), F.col("rating").alias("Review Rating"))


def rating_comparison(info: DataFrame, reviews: DataFrame) -> DataFrame:
    """Statistics rating next to review stars, both as percentages, per airport.

    `reviews` is the output of `reviews_by_link`. A statistics rating of 5 or
    less is read as stars (times 20); a review 'N of 5' counts as 20 * N and
    other titles are ignored. The review airport is the last segment of the
    list link. Ratings without an airport code belong to no row.
    """
    stats = (
        info.filter(F.col("rating").isNotNull())
        .groupBy("airport")
        .agg(F.avg(F.when(F.col("rating") <= 5, F.col("rating") * 20).otherwise(F.col("rating")))
             .alias("stats_rating"))
    )
    stars = F.regexp_extract("rating", r"(\d+(\.\d+)?) of 5", 1).try_cast("double")
    rev = (
        reviews.select(F.substring_index("link", "/", -1).alias("airport"), (stars * 20).alias("pct"))
        .groupBy("airport").agg(F.avg("pct").alias("review_rating"))
    )
    return (
        stats.join(rev, "airport", "full")
        .filter(F.col("airport").isNotNull())
        .filter(F.col("stats_rating").isNotNull() | F.col("review_rating").isNotNull())
        .select("airport", "stats_rating", "review_rating",
                (F.col("review_rating") - F.col("stats_rating")).alias("difference"))
    )
