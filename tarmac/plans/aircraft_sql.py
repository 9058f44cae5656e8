"""Reference SQL (DuckDB dialect) for the reports of `aircraft.py`, used by the tests."""

from tarmac.plans.flights_sql import AIRCRAFT_ROTATIONS_SQL, CLEAN_FLIGHTS_SQL, TYPED_FLIGHTS_SQL

_DELAYS = rf"""
  SELECT regexp_extract(aircraft, ' \(([^)]*)\)', 1) AS registration, airport, flight_code, type,
         sched_day + (sched_clock - DATE '1900-01-01') AS expected_time,
         ((CAST(date_diff('minute', sched_clock, status_clock) AS BIGINT) + 360) % 1440 + 1440) % 1440 - 360 AS delay
  FROM ({TYPED_FLIGHTS_SQL})
  WHERE (status LIKE '%Departed%' OR status LIKE '%Arrived%') AND regexp_matches(aircraft, ' \(.*\)')
"""

LATE_AIRCRAFT_EFFECT_SQL = f"""
WITH legs AS ({AIRCRAFT_ROTATIONS_SQL}),
delays AS (
  SELECT registration, airport, flight_code, type, expected_time + to_minutes(delay) AS actual_time, min(delay) AS delay
  FROM ({_DELAYS}) WHERE expected_time IS NOT NULL AND delay IS NOT NULL GROUP BY ALL
),
timed AS (
  SELECT l.*, d.delay, lag(d.delay) OVER (PARTITION BY l.registration ORDER BY l.actual_time, l.airport NULLS FIRST,
                                          l.flight_code NULLS FIRST, l.type NULLS FIRST) AS prev_delay
  FROM legs l JOIN delays d ON l.registration = d.registration AND l.actual_time = d.actual_time
    AND l.airport IS NOT DISTINCT FROM d.airport AND l.flight_code IS NOT DISTINCT FROM d.flight_code
    AND l.type IS NOT DISTINCT FROM d.type
)
SELECT airport, count(*) AS turnarounds, avg(gap_minutes) AS mean_ground_minutes,
       count(*) FILTER (WHERE prev_delay >= 15) AS late_arrivals,
       avg(CAST(delay >= 15 AS INTEGER)) FILTER (WHERE prev_delay >= 15) AS late_after_late,
       avg(CAST(delay >= 15 AS INTEGER)) FILTER (WHERE prev_delay < 15) AS late_after_on_time
FROM timed WHERE type = 'departure' AND prev_type = 'arrival' AND airport = prev_airport GROUP BY airport
"""
