"""Flight legs, knock-on delays, disruptions, filled weather gaps and airport profiles."""

import datetime as dt

import pytest

from support import assert_matches_sql, tables_dir
from tarmac import queries
from tarmac.plans import legs, legs_sql, overview, weather_sql

CASES = {
    "flight_legs": legs_sql.FLIGHT_LEGS_SQL,
    "knock_on_delays": legs_sql.KNOCK_ON_DELAYS_SQL,
    "airport_disruptions": legs_sql.AIRPORT_DISRUPTIONS_SQL,
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", CASES)
def test_report_matches_reference_sql(spark, folder, name):
    folder = tables_dir(folder)
    assert_matches_sql(getattr(queries, name)(spark, folder), CASES[name], folder)


def test_gaps_are_filled_from_the_nearest_airport(spark):
    folder = tables_dir("sf0.01")
    filled = queries.fill_weather_gaps(spark, folder).where("airport < 'd'")  # compared in Python, row by row
    assert_matches_sql(filled, f"SELECT * FROM ({weather_sql.FILL_WEATHER_GAPS_SQL}) WHERE airport < 'd'", folder)


def test_delays_are_traced_to_their_root_unless_they_run_in_a_circle(spark):
    at = lambda hour: dt.datetime(2024, 3, 8) + dt.timedelta(hours=hour)
    flights = [  # id, aircraft, origin, left at, minutes late, destination, arrived at, minutes late
        (1, "ZQ-A", "aaa", 1, 0, "bbb", 2, 30), (2, "ZQ-A", "bbb", 3, 20, "ccc", 4, 20), (3, "ZQ-A", "ccc", 16, 15, "ddd", 17, 15),
        (4, "ZQ-A", "ddd", 30, 40, "aaa", 31, 40),  # thirteen hours after the arrival before
        (5, "ZQ-A", "aaa", 31, 16, "aaa", 31, 16),  # returns at once; is not its own inbound flight
        (6, "ZQ-B", "aaa", 5, 20, "bbb", 4, 20), (7, "ZQ-B", "bbb", 5, 20, "aaa", 4, 20),  # clocks that run in a circle
        (8, None, "ccc", 5, 20, "bbb", 6, 20),
    ]
    rows = [(i, r, o, at(a), d, to, at(b), e) for i, r, o, a, d, to, b, e in flights]
    frame = spark.createDataFrame(rows, "flight_id long, registration string, origin string, departed_at timestamp_ntz, "
                                  "departure_delay int, destination string, arrived_at timestamp_ntz, arrival_delay int")
    found = {r.flight_id: (r.inbound_id, r.root_id, r.steps) for r in legs.knock_on_delays(frame).collect()}
    assert found == {2: (1, 1, 1), 3: (2, 1, 2), 4: (None, 4, 0), 5: (4, 4, 1), 6: (7, None, None), 7: (6, None, None)}
    assert legs.knock_on_delays(frame.limit(0)).count() == 0


def test_profiles_list_each_airport_once(spark):
    lists = [("airport_liste_north.csv", "\tKalo International (KLO)", "https://x/klo"), ("airport_liste_east.csv", "Kalo", "https://x/klo"),
             ("airport_liste_east.csv", None, "https://x/tun"), ("notes.txt", "No", "https://x/non"), ("airport_liste_east.csv", "No link", None)]
    noon = dt.datetime(2024, 3, 8, 12)
    found = overview.airport_profile(
        spark.createDataFrame(lists + lists[:1], "file_name string, name string, link string"),
        spark.createDataFrame([("klo", -60), ("zzz", 0)], "airport string, time_diff int"),
        spark.createDataFrame([("klo", 0), ("klo", 30), ("zzz", 1)], "airport string, delay_minutes int"),
        spark.createDataFrame([("klo", 80.0, None)], "airport string, stats_rating double, review_rating double"),
        spark.createDataFrame([("klo", noon), ("klo", noon - dt.timedelta(1))], "airport string, observed_at timestamp_ntz"),
    ).orderBy("airport").collect()
    assert [tuple(r) for r in found] == [
        ("klo", "Kalo", ["east", "north"], 60, 2, 15.0, 0.5, 80.0, None, noon), ("tun", None, ["east"], None, 0, *[None] * 5)]
