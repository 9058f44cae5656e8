"""Reference SQL (DuckDB dialect) for the reports of `legs.py` and `overview.py`, used by the tests."""

from tarmac.plans.flights_sql import TYPED_FLIGHTS_SQL
from tarmac.plans.weather_sql import HOURLY_WEATHER_SQL

_DELAY = """
  ((CAST(date_diff('minute', sched_clock, status_clock) AS BIGINT) + 360) % 1440 + 1440) % 1440 - 360
"""

FLIGHT_LEGS_SQL = rf"""
WITH timed AS (
  SELECT *, sched_day + (sched_clock - DATE '1900-01-01') AS expected_time, CAST({_DELAY} AS INTEGER) AS delay,
         sched_day + (sched_clock - DATE '1900-01-01') + to_minutes({_DELAY}) AS actual_time,
         nullif(regexp_extract(aircraft, ' \(([^)]*)\)', 1), '') AS registration
  FROM ({TYPED_FLIGHTS_SQL.replace("flight_feed", "flight_boards")})
  WHERE (status LIKE '%Departed%' OR status LIKE '%Arrived%') AND type IN ('departure', 'arrival')
    AND sched_day IS NOT NULL AND sched_clock IS NOT NULL AND status_clock IS NOT NULL
),
side AS (
  SELECT * FROM timed QUALIFY row_number() OVER (PARTITION BY flight_id, type ORDER BY fetched_at DESC,
    actual_time DESC, expected_time DESC, airport DESC NULLS LAST, flight_code DESC NULLS LAST) = 1
),
known AS (SELECT flight_id, min(registration) AS registration FROM timed GROUP BY flight_id)
SELECT k.flight_id, CASE WHEN d.flight_id IS NOT NULL THEN d.flight_code ELSE a.flight_code END AS flight_code, k.registration,
       d.airport AS origin, d.expected_time AS departure_time, d.actual_time AS departed_at, d.delay AS departure_delay,
       a.airport AS destination, a.expected_time AS arrival_time, a.actual_time AS arrived_at, a.delay AS arrival_delay,
       d.delay - a.delay AS recovered
FROM known k LEFT JOIN (FROM side WHERE type = 'departure') d USING (flight_id)
             LEFT JOIN (FROM side WHERE type = 'arrival') a USING (flight_id)
"""

# Follows each way back flight by flight; one of more than 1000 flights runs in a circle.
KNOCK_ON_DELAYS_SQL = f"""
WITH RECURSIVE legs AS MATERIALIZED (
  FROM ({FLIGHT_LEGS_SQL}) WHERE registration IS NOT NULL AND departure_delay IS NOT NULL AND arrival_delay IS NOT NULL
),
inbound AS MATERIALIZED (
  SELECT f.flight_id, b.flight_id AS inbound_id FROM legs f JOIN legs b ON f.registration = b.registration
    AND b.destination = f.origin AND b.flight_id <> f.flight_id
    AND b.arrived_at BETWEEN f.departed_at - INTERVAL 12 HOUR AND f.departed_at
  WHERE f.departure_delay >= 15
  QUALIFY row_number() OVER (PARTITION BY f.flight_id ORDER BY b.arrived_at DESC, b.flight_id) = 1
    AND b.arrival_delay >= 15
),
ways AS (
  SELECT flight_id, flight_id AS root_id, 0 AS steps FROM legs WHERE departure_delay >= 15
  UNION ALL
  SELECT w.flight_id, i.inbound_id, w.steps + 1 FROM ways w JOIN inbound i ON i.flight_id = w.root_id WHERE w.steps <= 1000
),
ends AS (SELECT flight_id, max(steps) AS steps, arg_max(root_id, steps) AS root_id FROM ways GROUP BY flight_id)
SELECT l.flight_id, l.registration, i.inbound_id, CASE WHEN e.steps <= 1000 THEN e.root_id END AS root_id,
       CASE WHEN e.steps <= 1000 THEN e.steps END AS steps
FROM ends e JOIN legs l USING (flight_id) LEFT JOIN inbound i USING (flight_id)
"""

AIRPORT_DISRUPTIONS_SQL = f"""
WITH flights AS (
  SELECT airport, flight_code, type, sched_day + (sched_clock - DATE '1900-01-01') AS expected_time,
         coalesce(bool_or(split_part(status, ' ', 1) = 'Canceled'), false) AS canceled,
         coalesce(bool_or((status LIKE '%Departed%' OR status LIKE '%Arrived%') AND {_DELAY} >= 15), false) AS late
  FROM ({TYPED_FLIGHTS_SQL})
  WHERE airport IS NOT NULL AND flight_code IS NOT NULL AND type IS NOT NULL AND sched_day IS NOT NULL AND sched_clock IS NOT NULL
  GROUP BY ALL
),
hours AS (
  SELECT airport, date_trunc('hour', expected_time + INTERVAL 30 MINUTE) AS hour, count(*) AS flights,
         count(*) FILTER (WHERE canceled) AS canceled, count(*) FILTER (WHERE late AND NOT canceled) AS late
  FROM flights GROUP BY ALL HAVING count(*) >= 3 AND 2 * count(*) FILTER (WHERE canceled OR late) >= count(*)
),
runs AS (SELECT *, hour - to_hours(row_number() OVER (PARTITION BY airport ORDER BY hour)) AS run FROM hours)
SELECT r.airport, min(hour) AS started_at, CAST(count(*) AS INTEGER) AS hours, sum(flights) AS flights, sum(canceled) AS canceled,
       sum(late) AS late, max(wind_speed) AS max_wind_speed, min(visibility) AS min_visibility
FROM runs r LEFT JOIN ({HOURLY_WEATHER_SQL}) w ON w.airport = r.airport AND w.rounded_hour = r.hour
GROUP BY r.airport, run
"""
