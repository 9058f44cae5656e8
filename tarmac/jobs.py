"""File-to-file jobs: the pipelines with their sources and sinks.

Each job reads the scrapers' files (or stored page tables), runs the plans
of `tarmac.plans` and writes its outputs. Paths, years and targets are
arguments; nothing is fixed to a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import pages as pg
from tarmac.plans import airports as ap
from tarmac.plans import boards as bd
from tarmac.plans import catalog as cat
from tarmac.plans import departures as dep
from tarmac.plans import flight_weather as fw
from tarmac.plans import flights as fl
from tarmac.plans import prediction as pr
from tarmac.plans import weather as wx
from tarmac.plans import weather_pages as wp
from tarmac.plans.places import airport_countries
from tarmac.sources import files, sinks
from tarmac.sources.messages import deliver


def clean_flights_job(spark: SparkSession, flight_files: str, out: str, year: int = fl.DEFAULT_YEAR) -> DataFrame:
    """Flight CSV files (ten declared string columns) to the flights table, as Parquet."""
    flights = fl.clean_flights(files.scan_csv(spark, flight_files, files.FLIGHT_FEED_SCHEMA), year)
    sinks.sink_parquet(flights, out, mode="overwrite")
    return spark.read.parquet(out)


def quarantine_job(spark: SparkSession, flight_files: str, quarantine: str, out: str,
                   year: int = fl.DEFAULT_YEAR) -> DataFrame:
    """Set aside rows that cannot become a flight (with the reason), clean the rest."""
    raw = files.scan_csv(spark, flight_files, files.FLIGHT_FEED_SCHEMA, with_file="src_file")
    good, bad = fl.quarantine_flight_rows(raw, year)
    sinks.sink_parquet(bad, quarantine, mode="overwrite")
    sinks.sink_parquet(fl.clean_flights(good.drop("src_file"), year), out, mode="overwrite")
    return spark.read.parquet(quarantine)


def airport_info_job(spark: SparkSession, stats_files: str, out: str) -> DataFrame:
    """Statistics CSV files (seven declared string columns) to the airport info table."""
    info = ap.clean_airport_info(files.scan_csv(spark, stats_files, files.SNAPSHOT_SCHEMA))
    sinks.sink_parquet(info, out, mode="overwrite")
    return spark.read.parquet(out)


def hourly_weather_job(spark: SparkSession, weather_lines: str, stats_files: str, out: str) -> DataFrame:
    """Weather text lines and statistics files to the hourly weather table.

    The airport info is built from the statistics files first; its offsets
    move each observation to local time.
    """
    info = ap.clean_airport_info(files.scan_csv(spark, stats_files, files.SNAPSHOT_SCHEMA))
    obs = wx.weather_observations(files.scan_lines(spark, weather_lines), ap.airport_offsets(info))
    sinks.sink_parquet(wx.hourly_weather(obs), out, mode="overwrite")
    return spark.read.parquet(out)


def flight_weather_job(spark: SparkSession, flight_files: str, hourly_weather: str, table: str, days=None,
                       year: int = fl.DEFAULT_YEAR) -> DataFrame:
    """Flight CSV files and the hourly weather table to the stored flights with weather.

    With `days`, only these scheduled days of the table are replaced.
    """
    flights = fl.clean_flights(files.scan_csv(spark, flight_files, files.FLIGHT_FEED_SCHEMA), year)
    fw.store_flight_weather(fl.flights_with_weather(flights, spark.read.parquet(hourly_weather)), table, days)
    return fw.read_flight_weather(spark, table)


def weather_bands_job(spark: SparkSession, flight_weather: str, out: str) -> DataFrame:
    """The stored flights with weather to delays by wind-speed and visibility band."""
    sinks.sink_parquet(fl.delay_by_weather(fw.read_flight_weather(spark, flight_weather)), out, mode="overwrite")
    return spark.read.parquet(out)


def weather_delay_model_job(spark: SparkSession, flight_weather: str, model_path: str, out: str) -> DataFrame:
    """The stored flights with weather to a saved delay model and the scored later flights."""
    return delay_prediction_job(fw.read_flight_weather(spark, flight_weather), model_path, out, with_weather=True)


def read_board_files(spark: SparkSession, board_files: str) -> DataFrame:
    """Board CSV files with their file name and line number, by the declared eight-column schema."""
    ddl = ", ".join(f"{f.name} string" for f in files.BOARD_SCHEMA.fields)
    lines = files.scan_numbered_lines(spark, board_files)
    return lines.select(F.from_csv("value", ddl, {"escape": '"'}).alias("r"), F.col("file_name").alias("board_file"),
                        F.col("line_no").cast("int").alias("line_no")).select("r.*", "board_file", "line_no")


def clean_board_job(spark: SparkSession, board_files: str, out: str, n: int = bd.SPARSE_THRESHOLD) -> DataFrame:
    """Board files to the cleaned seven-column board, written as headerless CSV."""
    cleaned = bd.clean_board(read_board_files(spark, board_files), n)
    sinks.sink_csv(cleaned.select(*files.BOARD_FIELDS), out, header=False, mode="overwrite")
    return cleaned


def load_board_job(cleaned: DataFrame, url: str, table: str = "data_vols", properties: dict | None = None) -> None:
    """Append cleaned board rows to the database table in one transaction, nulls as ''."""
    sinks.sink_jdbc_atomic(bd.board_table_rows(cleaned), url, table, properties)


def departure_boards_job(spark: SparkSession, pages: DataFrame, airport_lists: DataFrame, out: str,
                         target: str, topic: str | None = None) -> DataFrame:
    """Dated board rows written as CSV per country and airport, and published as CSV messages."""
    boards = dep.departure_boards(pages, airport_lists).persist()
    try:
        sinks.sink_csv_partitioned(boards.withColumn("country", F.coalesce("country", F.lit("unlisted"))),
                                   out, ["country", "airport"])
        deliver(dep.board_csv_messages(boards), target, topic)
    finally:
        boards.unpersist()
    return spark.read.option("header", False).csv(out)


def airport_catalog_job(spark: SparkSession, catalog_pages: DataFrame, countries: DataFrame, out: str) -> int:
    """Write the airport URL list (one per line); return the number of selected country links."""
    index = catalog_pages.filter(F.col("url") == cat.INDEX_URL)
    selected = cat.count_links(cat.distinct_links(
        cat.allowed_countries(pg.links_in_table(index), countries))).first()[0]
    sinks.sink_lines(cat.airport_catalog(catalog_pages, countries), "airport_url", out, mode="overwrite")
    return selected


def airport_lists_job(spark: SparkSession, country_file: str, catalog_pages: DataFrame, out: str) -> DataFrame:
    """Drop nameless countries from the list (in place), then write one name,link CSV per country."""
    sinks.rewrite_dataset(spark, country_file, cat.clean_country_list,
                          read=lambda p: files.scan_csv_header(spark, p),
                          write=lambda df, p: sinks.sink_csv(df, p, header=True))
    countries = files.scan_csv_header(spark, country_file)
    lists = cat.airport_lists_by_country(countries, catalog_pages)
    sinks.sink_csv_partitioned(lists.select("country", "name", "link"), out, ["country"])
    return lists


def airport_stats_history_job(pages: DataFrame, airport_lists: DataFrame, history: str) -> DataFrame:
    """Append raw statistics rows of listed airports to the statistics history, with named columns."""
    rows = cat.airport_stats_history(pages, airport_lists).drop("page_id")
    sinks.sink_csv_append(rows, history, header=True)
    return rows


def aircraft_catalog_job(catalog_pages: DataFrame, out: str) -> DataFrame:
    """Write the registration URLs, one per line."""
    regs = cat.aircraft_catalog(catalog_pages)
    sinks.sink_lines(regs, "registration_url", out, mode="overwrite")
    return regs


def fleet_rows_job(catalog_pages: DataFrame, history: str) -> DataFrame:
    """Append fleet rows of the aircraft family pages to the aircraft history (JSON lines)."""
    rows = pg.fleet_rows(catalog_pages.filter(F.col("url").contains("/data/aircraft/")))
    rows.write.mode("append").json(history)
    return rows


def weather_records_job(pages: DataFrame, airport_lists: DataFrame, out: str) -> DataFrame:
    """Write the wide weather records as one CSV folder per country and airport."""
    records = wp.weather_records(pages)
    placed = records.join(airport_countries(airport_lists), "airport", "left").withColumn(
        "country", F.coalesce("country", F.lit("unlisted"))).withColumn("extra", F.to_json("extra"))
    sinks.sink_csv_partitioned(placed, out, ["country", "airport"], header=True)
    return records


def airport_reviews_job(airport_lists: DataFrame, pages: DataFrame, out: str) -> DataFrame:
    """Write one JSON record per line with Airport and Review Rating."""
    records = wp.review_records(wp.airport_reviews(airport_lists, pages))
    sinks.sink_records(records, out, mode="overwrite")
    return records


def publish_weather_job(pages: DataFrame, target: str, topic: str | None = None, tables: bool = False) -> None:
    """Publish weather records as keyed JSON messages, or as text tables per page (`tables=True`)."""
    frame = wp.observation_tables(pages) if tables else wp.observation_messages(wp.weather_records(pages))
    deliver(frame.select("key", "value"), target, topic)


def scrape_targets_job(spark: SparkSession, list_folder: str, pages: DataFrame, out: str) -> DataFrame:
    """The '.csv' airport list files of a folder to the table of pages to scrape."""
    sinks.sink_parquet(cat.scrape_targets(files.scan_csv_directory(spark, list_folder), pages), out, mode="overwrite")
    return spark.read.parquet(out)


def delay_prediction_job(flights: DataFrame, model_path: str, out: str, with_weather: bool = False) -> DataFrame:
    """Train on flights before May, save the model and write the scored later flights."""
    scored = pr.train_and_score(flights, with_weather=with_weather, model_path=model_path)
    cols = ["airport", "flight_code", "type", "expected_time", "actual_time"]
    if with_weather:
        cols.append("wind_speed")
    result = scored.select(*cols, "delayed", "probability")
    sinks.sink_parquet(result, out, mode="overwrite")
    return result
