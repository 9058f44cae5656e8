"""Status histories, delay histories and aircraft reports against reference SQL and hand-made flights."""

import datetime as dt

import pytest

from support import assert_matches_sql, duck, tables_dir
from tarmac import queries
from tarmac.plans import aircraft, aircraft_sql, history, history_sql

CASES = {
    "flight_status_history": history_sql.FLIGHT_STATUS_HISTORY_SQL,
    "delay_history_features": history_sql.DELAY_HISTORY_FEATURES_SQL,
    "late_aircraft_effect": aircraft_sql.LATE_AIRCRAFT_EFFECT_SQL,
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", CASES)
def test_report_matches_reference_sql(spark, folder, name):
    folder = tables_dir(folder)
    assert_matches_sql(getattr(queries, name)(spark, folder), CASES[name], folder)


def test_delay_history_knows_nothing_of_the_same_day(spark):
    start = dt.datetime(2024, 3, 1, 9)
    flights = [("tun", "F1", "departure", "klo", "Air", day, minutes)
               for day, minutes in [(0, 20), (0, 0), (1, 30), (7, 15), (8, 0), (20, 0)]]
    flights += [("bco", "F2", "departure", "klo", "Air", 7, 0), ("bco", "F3", "departure", None, None, 8, 0)]
    delays = spark.createDataFrame(
        [(a, c, t, d, al, start + dt.timedelta(day), start + dt.timedelta(day, minutes=m), m) for a, c, t, d, al, day, m in flights],
        "airport string, flight_code string, type string, destination string, airline string, expected_time timestamp_ntz, "
        "actual_time timestamp_ntz, delay_minutes int")
    rows = history.delay_history_features(delays).collect()
    found = {(r.airport, r.flight_code, r.expected_time.day, r.delay_minutes): tuple(r)[8:] for r in rows}
    assert len(rows) == len(flights)
    assert found["tun", "F1", 1, 20] == found["tun", "F1", 1, 0] == (0, None, 0, None, 0, None)
    assert found["tun", "F1", 2, 30] == (2, 0.5, 2, 0.5, 2, 0.5)
    assert found["tun", "F1", 8, 15] == (3, 2 / 3, 3, 2 / 3, 3, 2 / 3)
    assert found["tun", "F1", 9, 0] == (2, 1.0, 3, 2 / 3, 2, 1.0)  # the first day is eight days ago
    assert found["bco", "F3", 9, 0] == (1, 0.0, 0, None, 0, None)


def test_fleet_activity_counts_every_rotation(spark):
    folder = tables_dir("odd")
    rows = {r.registration: r for r in queries.fleet_activity(spark, folder).collect()}
    from tarmac.plans.flights_sql import AIRCRAFT_ROTATIONS_SQL
    seen = duck(folder).execute(f"""WITH r AS ({AIRCRAFT_ROTATIONS_SQL}) SELECT registration, count(*), count(DISTINCT airport),
        min(actual_time), max(actual_time) FROM r WHERE registration <> '' GROUP BY 1""").fetchall()
    assert {k: v for k, v in rows.items() if v.movements}.keys() == {s[0] for s in seen}
    assert all(tuple(rows[s[0]])[3:] == s[1:] for s in seen) and any(not r.movements for r in rows.values())
