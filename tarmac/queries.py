"""Named queries over a folder of stored tables.

Each function takes a session and the folder that holds the tables (one
Parquet dataset per table, named after it) and returns a lazy DataFrame.
They compose the plans of `tarmac.plans` on the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.flights import is_completed
from tarmac.operators import pages as pg
from tarmac.plans import aircraft as ac
from tarmac.plans import airports as ap
from tarmac.plans import catalog as cat
from tarmac.plans import departures as dep
from tarmac.plans import flight_weather as fw
from tarmac.plans import history as hist
from tarmac.plans import legs as lg
from tarmac.plans import overview as ov
from tarmac.plans import upcoming as up
from tarmac.plans import weather_pages as wp
from tarmac.plans import flights as fl
from tarmac.plans import prediction as pr
from tarmac.plans import routes as rt
from tarmac.session import run_dir
from tarmac.plans import weather as wx
from tarmac.sources.tables import airport_snapshots, flight_feed, read_table, weather_feed


# ---------------------------------------------------------------- flights

def clean_flights(spark: SparkSession, tables: str) -> DataFrame:
    """Typed, distinct completed flights (year 2024)."""
    return fl.clean_flights(flight_feed(spark, tables))


def flight_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Delay in minutes of each completed flight."""
    return fl.flight_delays(fl.clean_flights(flight_feed(spark, tables), timed_only=True))


def airport_daily_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Daily delay statistics per airport."""
    return fl.airport_daily_delays(flight_delays(spark, tables))


def airline_on_time_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly on-time rate per airline."""
    return fl.airline_on_time_rate(flight_delays(spark, tables))


def cancellation_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Share of scheduled flights canceled per airport and day."""
    return fl.cancellation_rates(flight_feed(spark, tables))


def busiest_routes(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty busiest routes by completed departures."""
    return fl.busiest_routes(clean_flights(spark, tables))


def hourly_departure_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Completed departures and arrivals per airport and rounded hour."""
    return fl.hourly_departure_counts(clean_flights(spark, tables))


def aircraft_rotations(spark: SparkSession, tables: str) -> DataFrame:
    """Each aircraft's flights in time order with the previous flight."""
    return fl.aircraft_rotations(flight_feed(spark, tables))


def recommend_flights(spark: SparkSession, tables: str) -> DataFrame:
    """The three most punctual flight codes of each route."""
    return fl.recommend_flights(flight_delays(spark, tables))


def flights_per_country(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly completed flights per country."""
    return fl.flights_per_country(clean_flights(spark, tables), read_table(spark, tables, "airport_lists"))


def flight_status_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each flight's successive schedules and statuses, with the period in which each held."""
    return hist.flight_status_history(flight_feed(spark, tables))


def delay_history_features(spark: SparkSession, tables: str) -> DataFrame:
    """Flights with how often their airport, airline and route ran late in the seven days before."""
    return hist.delay_history_features(
        fl.flight_delays(fl.clean_flights(flight_feed(spark, tables), timed_only=True)))


def late_aircraft_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Whether aircraft that arrive late also leave late, per airport."""
    return ac.late_aircraft_effect(flight_feed(spark, tables))


def fleet_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Which aircraft of the catalogue fly, and which flying ones it lacks."""
    return ac.fleet_activity(fleet_rows(spark, tables), flight_feed(spark, tables))


# ---------------------------------------------------------------- airports

def clean_airport_info(spark: SparkSession, tables: str) -> DataFrame:
    """Typed, distinct airport statistics with their UTC offset."""
    return ap.clean_airport_info(airport_snapshots(spark, tables))


def airport_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """One UTC offset per airport."""
    return ap.airport_offsets(clean_airport_info(spark, tables))


def offset_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Airports whose UTC offset changed, with each offset's share."""
    return ap.offset_changes(clean_airport_info(spark, tables))


# ---------------------------------------------------------------- weather

def weather_observations(spark: SparkSession, tables: str) -> DataFrame:
    """Typed weather observations with UTC and local time."""
    return wx.weather_observations(weather_feed(spark, tables), airport_offsets(spark, tables))


def hourly_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Mean weather per airport and local hour."""
    return wx.hourly_weather(weather_observations(spark, tables))


def circular_wind_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly circular-mean wind direction per airport."""
    return wx.circular_wind_hourly(weather_observations(spark, tables))


def daily_weather_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """Daily weather extremes per airport in local time."""
    return wx.daily_weather_extremes(weather_observations(spark, tables))


def weather_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """UTC hours without a report between each airport's first and last report."""
    return wx.weather_gaps(weather_observations(spark, tables))


def late_weather_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Weather lines that arrived more than two hours late."""
    return wx.late_weather_lines(weather_feed(spark, tables))


# ---------------------------------------------------------------- stored pages

def _web(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "web_pages")


def _catalog(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "catalog_pages")


def _all_pages(spark: SparkSession, tables: str) -> DataFrame:
    cols = ["page_id", "url", "html", "fetched_at"]
    return _catalog(spark, tables).select(*cols).unionByName(_web(spark, tables).select(*cols))


def links_by_prefix(spark: SparkSession, tables: str) -> DataFrame:
    """Anchors whose raw href starts with the airport link prefix, on every stored page."""
    return pg.links_by_prefix(_all_pages(spark, tables))


def links_in_table(spark: SparkSession, tables: str) -> DataFrame:
    """Links of the first table body of every stored page, made absolute."""
    return pg.links_in_table(_all_pages(spark, tables))


def links_in_marked_rows(spark: SparkSession, tables: str) -> DataFrame:
    """First link of each table row containing a span, on every stored page."""
    return pg.links_in_marked_rows(_all_pages(spark, tables))


def links_by_attribute(spark: SparkSession, tables: str) -> DataFrame:
    """Aircraft family links on every stored page."""
    return pg.links_by_attribute(_all_pages(spark, tables))


def links_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Aircraft registration links on every stored page."""
    return pg.links_by_class(_all_pages(spark, tables))


def board_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Departure table rows of every stored web page."""
    return pg.board_rows(_web(spark, tables))


def fleet_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Fleet rows of the aircraft family pages."""
    cat = _catalog(spark, tables)
    return pg.fleet_rows(cat.filter(F.col("url").contains("/data/aircraft/")))


def observation_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Weather detail lists of every stored web page, as label-to-value maps."""
    return pg.observation_lists(_web(spark, tables))


def page_date(spark: SparkSession, tables: str) -> DataFrame:
    """Date of each weather page."""
    return pg.page_date(_web(spark, tables))


def review_rating(spark: SparkSession, tables: str) -> DataFrame:
    """Star rating title of each stored page that has one."""
    return pg.review_rating(_web(spark, tables))


def airport_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics and clocks of each rendered airport page."""
    return pg.airport_stats(_web(spark, tables))


def allowed_countries(spark: SparkSession, tables: str) -> DataFrame:
    """Country index links whose country is on the country list."""
    return cat.allowed_countries(pg.links_in_table(_catalog(spark, tables)),
                                 read_table(spark, tables, "country_list"))


def distinct_links(spark: SparkSession, tables: str) -> DataFrame:
    """Each allowed country link once, at its first position."""
    return cat.distinct_links(allowed_countries(spark, tables))


def count_links(spark: SparkSession, tables: str) -> DataFrame:
    """Number of distinct allowed country links."""
    return cat.count_links(distinct_links(spark, tables))


def airport_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Airport page links of each listed country, from the country index."""
    return cat.airport_catalog(_catalog(spark, tables), read_table(spark, tables, "country_list"))


def airport_lists_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Airport names and links on each named country's page."""
    return cat.airport_lists_by_country(read_table(spark, tables, "country_list"), _catalog(spark, tables))


def first_airports_per_country(spark: SparkSession, tables: str) -> DataFrame:
    """The first five airports of each country's list."""
    return cat.first_airports_per_country(airport_lists_by_country(spark, tables))


def aircraft_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Registration links per aircraft family."""
    return cat.aircraft_catalog(_catalog(spark, tables))


def follow_links(spark: SparkSession, tables: str) -> DataFrame:
    """Listed airport links paired with the stored pages under them."""
    return cat.follow_links(read_table(spark, tables, "airport_lists"), _web(spark, tables))


def airport_stats_history(spark: SparkSession, tables: str) -> DataFrame:
    """Raw statistics rows read from the stored pages of listed airports."""
    return cat.airport_stats_history(_web(spark, tables), read_table(spark, tables, "airport_lists"))


def departure_boards(spark: SparkSession, tables: str) -> DataFrame:
    """Dated board rows per country and airport from stored departure pages."""
    return dep.departure_boards(_web(spark, tables), read_table(spark, tables, "airport_lists"))


def boards_as_flight_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Board rows reshaped into raw flight rows."""
    return dep.boards_as_flight_feed(_web(spark, tables))


def publish_board_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Each airport's dated board as CSV messages in bounded chunks."""
    return dep.board_csv_messages(departure_boards(spark, tables))


def weather_records(spark: SparkSession, tables: str) -> DataFrame:
    """Wide weather records of stored weather pages, with each page's date."""
    return wp.weather_records(_web(spark, tables))


def weather_records_as_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Stored weather records written as raw weather lines."""
    return wp.weather_records_as_lines(weather_records(spark, tables))


def publish_weather_observations(spark: SparkSession, tables: str) -> DataFrame:
    """One keyed JSON message per weather record."""
    return wp.observation_messages(weather_records(spark, tables))


def publish_weather_tables(spark: SparkSession, tables: str) -> DataFrame:
    """One aligned text table message per airport weather page."""
    return wp.observation_tables(_web(spark, tables))


def airport_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Star rating of listed airports from their stored review pages."""
    return wp.airport_reviews(read_table(spark, tables, "airport_lists"), _web(spark, tables))


def rating_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics rating against review stars, per airport."""
    reviews = wp.reviews_by_link(read_table(spark, tables, "airport_lists"), _web(spark, tables))
    return wp.rating_comparison(clean_airport_info(spark, tables), reviews)


# ---------------------------------------------------------------- flights and weather together

def flights_with_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Each completed flight with its airport's mean weather in that local hour."""
    return fl.flights_with_weather(clean_flights(spark, tables), hourly_weather(spark, tables))


def flight_weather_hourly_table(spark: SparkSession, tables: str) -> DataFrame:
    """Completed flights with hourly weather, read back from a table stored by day."""
    table = run_dir(spark, "flight_weather_hourly") + "/table"
    fw.store_flight_weather(flights_with_weather(spark, tables), table)
    return fw.read_flight_weather(spark, table)


def delay_by_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Delay by wind-speed and visibility band."""
    timed = fl.clean_flights(flight_feed(spark, tables), timed_only=True)
    return fl.delay_by_weather(fl.flights_with_weather(timed, hourly_weather(spark, tables)), timed=True)


def quarantine_flight_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Raw flight rows that cannot become a flight, with the reason."""
    return fl.quarantine_flight_rows(flight_feed(spark, tables))[1]


def feed_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Row, repeat and defect counts per delivered flight file."""
    return fl.feed_quality_report(flight_feed(spark, tables))


def approx_distinct_flights(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct flight codes per airport and day."""
    raw = flight_feed(spark, tables)
    return fl.approx_distinct_flights(fl.typed_flights(raw.filter(is_completed("status"))))


def approx_delay_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate delay percentiles per airport."""
    return fl.approx_delay_percentiles(flight_delays(spark, tables))


def approx_top_destinations(spark: SparkSession, tables: str) -> DataFrame:
    """Destinations with more than one percent of completed departures."""
    return fl.top_destinations(clean_flights(spark, tables))


# ---------------------------------------------------------------- graphs

def route_reachability(spark: SparkSession, tables: str) -> DataFrame:
    """Airports reachable over departure routes, with the fewest flights."""
    return rt.route_reachability(clean_flights(spark, tables))


def route_networks(spark: SparkSession, tables: str) -> DataFrame:
    """Connected route networks of airports."""
    return rt.route_networks(clean_flights(spark, tables))


def crawl_reachable_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Stored pages reachable from the airport index, with the fewest clicks."""
    return rt.crawl_reachable_pages(_all_pages(spark, tables))


# ---------------------------------------------------------------- prediction

PREDICTION_COLUMNS = ["airport", "flight_code", "type", "expected_time", "actual_time"]


def delay_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """Late-departure probability of each flight from May on, learned from earlier flights."""
    model_dir = run_dir(spark, "delay_prediction") + "/model"
    scored = pr.train_and_score(clean_flights(spark, tables), model_path=model_dir)
    return scored.select(*PREDICTION_COLUMNS, "delayed", "probability")


def delay_prediction_with_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Late-departure probability using the airport's hourly weather as well."""
    model_dir = run_dir(spark, "delay_prediction_with_weather") + "/model"
    scored = pr.train_and_score(flights_with_weather(spark, tables), with_weather=True, model_path=model_dir)
    return scored.select(*PREDICTION_COLUMNS, "wind_speed", "delayed", "probability")


def weekly_route_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly departure delay per route, for routes with at least five flights that week."""
    return fl.weekly_route_delays(flight_delays(spark, tables))


def upcoming_flight_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Delay risk of flights that have not left or arrived, ranked within their route and day."""
    risk = up.upcoming_flight_risk(flight_feed(spark, tables), run_dir(spark, "upcoming_flight_risk") + "/model")
    return risk.select("airport", "flight_code", "type", "expected_time", "destination", "probability", "rank")


# ---------------------------------------------------------------- both ends of a flight, and airports as a whole

def flight_legs(spark: SparkSession, tables: str) -> DataFrame:
    """Each flight's departure with its arrival, and the minutes recovered between them."""
    return lg.flight_legs(read_table(spark, tables, "flight_boards"))


def knock_on_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Each late departure with the earlier flight of the aircraft where the delay began."""
    return lg.knock_on_delays(flight_legs(spark, tables))


def airport_profile(spark: SparkSession, tables: str) -> DataFrame:
    """One overview row per listed airport."""
    return ov.airport_profile(
        read_table(spark, tables, "airport_lists"), airport_offsets(spark, tables), flight_delays(spark, tables),
        rating_comparison(spark, tables), weather_observations(spark, tables))


def airport_disruptions(spark: SparkSession, tables: str) -> DataFrame:
    """Periods in which an airport's traffic broke down, with the weather at the time."""
    return ov.airport_disruptions(flight_feed(spark, tables), hourly_weather(spark, tables))


def fill_weather_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Hours without a report, filled with the weather of the nearest airport that did report."""
    return wx.fill_weather_gaps(weather_observations(spark, tables), read_table(spark, tables, "airport_positions"))
