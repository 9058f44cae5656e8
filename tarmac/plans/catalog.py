"""Country, airport and aircraft catalogues built from stored pages.

The crawl that once clicked through the site becomes joins: a link found on
one page is matched to the stored page with that URL (`follow_links`), and
only then is the target page parsed. The small lists (countries, airport
list files) are joined without a broadcast hint: adaptive execution measures
them at run time and broadcasts them only under the configured size limit,
falling back to a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import last_segment, url_slug
from tarmac.operators import pages as pg
from tarmac.operators.rows import require_key
from tarmac.operators.tables import first_n_per_group

INDEX_URL = "https://www.flightboard.example/airports"
AIRCRAFT_INDEX_URL = "https://www.flightboard.example/data/aircraft"


def allowed_countries(index_links: DataFrame, countries: DataFrame) -> DataFrame:
    """Index links whose slug equals the last URL segment of a listed country (a semi-join)."""
    allowed = countries.select(last_segment("url").alias("slug")).filter(F.col("slug").isNotNull())
    return (
        index_links.withColumn("slug", url_slug("href"))
        .join(allowed, "slug", "left_semi")
        .select("page_id", "pos", "text", "href", "slug")
    )


def distinct_links(links: DataFrame) -> DataFrame:
    """Each href once, at its first (page_id, pos), with the text found there."""
    first = F.min(F.struct("page_id", "pos", "text"))
    return links.groupBy("href").agg(first.alias("f")).select(
        "href", F.col("f.page_id").alias("first_page_id"), F.col("f.pos").alias("first_pos"),
        F.col("f.text").alias("text"))


def count_links(links: DataFrame) -> DataFrame:
    """Number of links, as one row."""
    return links.agg(F.count(F.lit(1)).alias("links"))


def pages_at(pages: DataFrame, urls: DataFrame, url_col: str = "url") -> DataFrame:
    """The stored pages whose URL equals one of `urls` (a semi-join, so pages are never multiplied)."""
    return pages.join(urls.select(F.col(url_col).alias("url")).dropDuplicates(), "url", "left_semi")


def airport_catalog(catalog_pages: DataFrame, countries: DataFrame) -> DataFrame:
    """Airport page links of each listed country found on the country index page.

    Only the index page is parsed first; only the country pages that are
    linked from it and allowed are parsed next.
    """
    index = catalog_pages.filter(F.col("url") == INDEX_URL)
    links = allowed_countries(pg.links_in_table(index), countries)
    country_links = links.select("href", "slug").dropDuplicates()
    targets = pages_at(catalog_pages, country_links, "href")
    airports = pg.links_in_marked_rows(targets, keep=["url"]).filter(F.col("href").isNotNull())
    return (
        airports.join(country_links.withColumnRenamed("href", "url"), "url")
        .select(F.col("slug").alias("country"), F.col("href").alias("airport_url"),
                last_segment("href").alias("airport"))
        .dropDuplicates(["country", "airport_url"])
    )


def clean_country_list(countries: DataFrame) -> DataFrame:
    """Country rows with a name (neither null nor ''); names of spaces and repeats stay."""
    return require_key(countries, "name")


def airport_lists_by_country(countries: DataFrame, catalog_pages: DataFrame,
                             prefix: str = pg.AIRPORT_LINK_PREFIX) -> DataFrame:
    """For each named country, the airport anchors of its stored page(s): name and link."""
    named = clean_country_list(countries).select("name", "url").dropDuplicates()
    targets = pages_at(catalog_pages, named)
    anchors = pg.links_by_prefix(targets, prefix, keep=["url"])
    return (
        anchors.join(named, "url")
        .select(F.col("name").alias("country"), "url", "page_id", "pos",
                F.col("text").alias("name"), F.col("href").alias("link"))
    )


def first_airports_per_country(lists: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` airports of each (country, url) in page order, ranked from 1.

    The window filter is planned as a per-group limit, applied before the
    shuffle, so at most `n` rows per group per task move.
    """
    return first_n_per_group(lists, ["country", "url"], ["page_id", "pos"], n).select(
        "country", "url", "page_id", "pos", "name", "link", "rank")


def aircraft_catalog(catalog_pages: DataFrame) -> DataFrame:
    """Registration links per aircraft family: family links followed to the family pages.

    One row per (family link, registration element); repeats are kept.
    """
    families = pg.links_by_attribute(catalog_pages).filter(F.col("href").isNotNull()).select(
        F.col("text").alias("family"), F.col("href").alias("family_url"))
    targets = pages_at(catalog_pages, families, "family_url")
    regs = pg.links_by_class(targets, keep=["url"]).select(
        F.col("url").alias("family_url"), "pos", F.col("text").alias("registration"), F.col("href").alias("registration_url"))
    return families.join(regs, "family_url").select(
        "family", "family_url", "pos", "registration", "registration_url")


def follow_links(lists: DataFrame, pages: DataFrame) -> DataFrame:
    """Pair each listed link with the stored pages at it or under it ('link/...').

    Each page URL is expanded into its candidate parents (the URL cut at each
    '/'), so the prefix match becomes an equi-join on the link; a page yields
    as many candidates as its URL has slashes.
    """
    parts = F.split(F.col("url"), "/")
    n = F.size(parts)
    cands = F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda k: F.struct(F.array_join(F.slice(parts, 1, k), "/").alias("link"),
                           F.array_join(F.slice(parts, k + 1, n), "/").alias("section")),
    )
    exact = F.array(F.struct(F.col("url").alias("link"), F.lit("").alias("section")))
    keyed = pages.select("page_id", "fetched_at", F.explode(
        F.when(n > 1, F.concat(exact, cands)).otherwise(exact)).alias("c")).select(
        "page_id", "fetched_at", "c.link", "c.section")
    return (
        lists.filter(F.col("link").isNotNull()).select("file_name", "name", "link")
        .join(keyed, "link")
        .select("file_name", "name", "link", "page_id", "section", "fetched_at")
    )


def airport_stats_history(pages: DataFrame, lists: DataFrame) -> DataFrame:
    """Raw statistics rows, in the seven-field layout of the statistics files, for listed airports.

    Fields are the statistics texts followed by the UTC clock, the local clock
    and the airport code; the first seven become the columns, so a page with
    three statistics shifts every later field one to the left.
    """
    listed = pages_at(pages, lists.filter(F.col("link").isNotNull()), "link")
    stats = pg.airport_stats(listed)
    fields = F.concat("stats", F.array("utc", "local", "airport"))
    names = ["rating", "temp", "arrival_delay_index", "departure_delay_index", "utc", "local", "airport"]
    return stats.select("page_id", *[F.get(fields, i).alias(name) for i, name in enumerate(names)])


# The pages of a listed airport, by what follows its link.
TARGET_SECTIONS = ["", "departures", "weather", "reviews"]


def scrape_targets(lists: DataFrame, pages: DataFrame) -> DataFrame:
    """Every page to scrape for the listed airports, with how often it was fetched and when it was last stored.

    Each distinct link stands for its own page and its sections; pages never
    fetched are listed as well. A fetch that brought a null or empty page counts
    as a fetch but stores nothing, so a target with fetches and no
    `last_stored_at` keeps failing. Fetches are counted by URL before they meet
    the targets.
    """
    targets = lists.where(F.col("link").isNotNull()).select("link").distinct().select(
        "link", F.explode(F.array(*map(F.lit, TARGET_SECTIONS))).alias("section")).withColumn(
        "url", F.when(F.col("section") == "", F.col("link")).otherwise(F.concat("link", F.lit("/"), "section")))
    stored = F.when(F.col("html") != "", F.col("fetched_at"))
    fetched = pages.groupBy("url").agg(F.count("*").alias("fetches"), F.max(stored).alias("last_stored_at"))
    return targets.join(fetched, "url", "left").select(
        "link", "section", "url", F.coalesce("fetches", F.lit(0)).alias("fetches"), "last_stored_at")
