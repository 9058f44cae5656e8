"""Reference SQL (DuckDB dialect) for the flight reports, used to test the Spark plans.

Each constant computes, over tables registered as views under their own
names, the same result as the plan of the same name in `flights.py`. It is
written from the stated rules with DuckDB's own date and regex functions, so
it does not share the Spark code's parsing.
"""

# Raw flight rows typed: scheduled date and clocks read with strptime.
TYPED_FLIGHTS_SQL = r"""
  SELECT f.*,
    CASE WHEN regexp_matches(f.date, '[A-Za-z]{3} \d{1,2}(\D|$)') THEN
      try_strptime(regexp_extract(f.date, '([A-Za-z]{3}) (\d{1,2})(\D|$)', 1) || ' '
                   || regexp_extract(f.date, '([A-Za-z]{3}) (\d{1,2})(\D|$)', 2) || ' 2024', '%b %d %Y')
    END AS sched_day,
    try_strptime(f.time, '%I:%M %p') AS sched_clock,
    try_strptime(CASE WHEN strpos(f.status, ' ') > 0 THEN substr(f.status, strpos(f.status, ' ') + 1) END,
                 '%I:%M %p') AS status_clock
  FROM flight_feed f
"""

CLEAN_FLIGHTS_SQL = rf"""
WITH typed AS ({TYPED_FLIGHTS_SQL}),
timed AS (
  SELECT *,
    sched_day + (sched_clock - DATE '1900-01-01') AS expected_time,
    (extract('hour' FROM status_clock) * 60 + extract('minute' FROM status_clock))
      - (extract('hour' FROM sched_clock) * 60 + extract('minute' FROM sched_clock)) AS raw_delay
  FROM typed
  WHERE status LIKE '%Departed%' OR status LIKE '%Arrived%'
)
SELECT DISTINCT
  airport, flight_code,
  CASE WHEN strpos(destination, ' (') > 0
       THEN lower(substr(destination, strpos(destination, ' (') + 2, 3)) END AS destination,
  airline,
  split_part(aircraft, ' (', 1) AS aircraft,
  split_part(status, ' ', 1) AS status,
  type,
  expected_time,
  split_part(destination, ' (', 1) AS dest_city,
  expected_time + to_minutes(CAST((((raw_delay + 360) % 1440 + 1440) % 1440) - 360 AS BIGINT)) AS actual_time,
  date_trunc('hour', expected_time + INTERVAL 30 MINUTE) AS rounded_hour
FROM timed
"""

FLIGHT_DELAYS_SQL = f"""
WITH clean AS ({CLEAN_FLIGHTS_SQL})
SELECT airport, flight_code, type, destination, airline, status, expected_time, actual_time,
       rounded_hour, CAST(date_diff('minute', expected_time, actual_time) AS INTEGER) AS delay_minutes
FROM clean WHERE expected_time IS NOT NULL AND actual_time IS NOT NULL
"""

AIRPORT_DAILY_DELAYS_SQL = f"""
WITH d AS ({FLIGHT_DELAYS_SQL})
SELECT airport, CAST(expected_time AS DATE) AS day, count(*) AS flights,
       avg(delay_minutes) AS mean_delay, quantile_cont(delay_minutes, 0.5) AS median_delay,
       max(delay_minutes) AS max_delay, count(*) FILTER (WHERE delay_minutes >= 15) AS delayed
FROM d GROUP BY ALL
"""

AIRLINE_ON_TIME_RATE_SQL = f"""
WITH d AS ({FLIGHT_DELAYS_SQL})
SELECT airline, CAST(date_trunc('month', expected_time) AS DATE) AS month, count(*) AS flights,
       count(*) FILTER (WHERE delay_minutes < 15) AS on_time,
       (count(*) FILTER (WHERE delay_minutes < 15)) / count(*) AS rate
FROM d GROUP BY ALL
"""

CANCELLATION_RATES_SQL = rf"""
WITH typed AS ({TYPED_FLIGHTS_SQL}),
flights AS (
  SELECT airport, flight_code, type, CAST(sched_day AS DATE) AS day,
         bool_or(coalesce(status = 'Canceled', false)) AS canceled
  FROM typed
  WHERE airport IS NOT NULL AND flight_code IS NOT NULL AND sched_day IS NOT NULL
  GROUP BY ALL
)
SELECT airport, day, count(*) AS flights, count(*) FILTER (WHERE canceled) AS canceled,
       (count(*) FILTER (WHERE canceled)) / count(*) AS rate
FROM flights GROUP BY ALL
"""

BUSIEST_ROUTES_SQL = f"""
WITH clean AS ({CLEAN_FLIGHTS_SQL}),
routes AS (
  SELECT airport, destination, count(DISTINCT (flight_code, expected_time)) AS flights
  FROM clean WHERE type = 'departure' AND airport IS NOT NULL AND destination IS NOT NULL
  GROUP BY ALL
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY flights DESC, airport, destination) AS INTEGER) AS rank,
         airport, destination, flights
  FROM routes) WHERE rank <= 20
"""

HOURLY_DEPARTURE_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_FLIGHTS_SQL})
SELECT airport, rounded_hour, count(*) FILTER (WHERE type = 'departure') AS departures,
       count(*) FILTER (WHERE type = 'arrival') AS arrivals
FROM clean WHERE rounded_hour IS NOT NULL GROUP BY ALL
"""

RECOMMEND_FLIGHTS_SQL = f"""
WITH d AS ({FLIGHT_DELAYS_SQL}),
codes AS (
  SELECT airport, destination, flight_code, count(*) AS flights, avg(delay_minutes) AS mean_delay
  FROM d WHERE type = 'departure' AND airport IS NOT NULL AND destination IS NOT NULL
           AND flight_code IS NOT NULL
  GROUP BY ALL
)
SELECT airport, destination, rank, flight_code, flights, mean_delay FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY airport, destination
                  ORDER BY mean_delay, flights DESC, flight_code) AS INTEGER) AS rank
  FROM codes) WHERE rank <= 3
"""

AIRCRAFT_ROTATIONS_SQL = rf"""
WITH typed AS ({TYPED_FLIGHTS_SQL}),
timed AS (
  SELECT *, sched_day + (sched_clock - DATE '1900-01-01') AS expected_time,
    (extract('hour' FROM status_clock) * 60 + extract('minute' FROM status_clock))
      - (extract('hour' FROM sched_clock) * 60 + extract('minute' FROM sched_clock)) AS raw_delay
  FROM typed WHERE status LIKE '%Departed%' OR status LIKE '%Arrived%'
),
legs AS (
  SELECT DISTINCT
    CASE WHEN regexp_matches(aircraft, ' \(.*\)') THEN regexp_extract(aircraft, ' \(([^)]*)\)', 1) END
      AS registration,
    expected_time + to_minutes(CAST((((raw_delay + 360) % 1440 + 1440) % 1440) - 360 AS BIGINT))
      AS actual_time,
    airport, flight_code, type
  FROM timed
)
SELECT registration, actual_time, airport, flight_code, type,
  lag(airport) OVER w AS prev_airport, lag(type) OVER w AS prev_type,
  lag(actual_time) OVER w AS prev_actual_time,
  date_diff('minute', lag(actual_time) OVER w, actual_time) AS gap_minutes
FROM legs
WHERE registration IS NOT NULL AND actual_time IS NOT NULL
WINDOW w AS (PARTITION BY registration
             ORDER BY actual_time NULLS FIRST, airport NULLS FIRST, flight_code NULLS FIRST,
                      type NULLS FIRST)
"""

FLIGHTS_PER_COUNTRY_SQL = rf"""
WITH clean AS ({CLEAN_FLIGHTS_SQL}),
places AS (
  SELECT DISTINCT regexp_extract(file_name, '^airport_liste_(.*)\.csv$', 1) AS country, link
  FROM airport_lists
  WHERE link IS NOT NULL AND regexp_matches(file_name, '^airport_liste_.*\.csv$')
),
airport_country AS (
  SELECT DISTINCT a.airport, p.country
  FROM (SELECT DISTINCT airport FROM clean WHERE airport IS NOT NULL) a
  JOIN places p ON right(p.link, length(a.airport) + 1) = '/' || a.airport
)
SELECT ac.country, CAST(date_trunc('month', c.expected_time) AS DATE) AS month, count(*) AS flights
FROM clean c LEFT JOIN airport_country ac ON c.airport = ac.airport
GROUP BY ALL
"""

def _flights_with_weather_sql() -> str:
    from tarmac.plans.weather_sql import HOURLY_WEATHER_SQL
    return f"""
WITH c AS ({CLEAN_FLIGHTS_SQL}), h AS ({HOURLY_WEATHER_SQL})
SELECT c.airport, c.flight_code, c.destination, c.airline, c.aircraft, c.status, c.type, c.expected_time,
       c.dest_city, c.actual_time, c.rounded_hour, h.wind_direction, h.wind_speed, h.temperature,
       h.dew_point, h.pressure, h.visibility
FROM c LEFT JOIN h ON c.airport = h.airport AND c.rounded_hour = h.rounded_hour
"""


FLIGHTS_WITH_WEATHER_SQL = _flights_with_weather_sql()

DELAY_BY_WEATHER_SQL = f"""
WITH w AS ({FLIGHTS_WITH_WEATHER_SQL}),
d AS (
  SELECT CAST(floor(wind_speed / 10) * 10 AS DOUBLE) AS wind_band,
    CASE WHEN visibility >= 10000 THEN 'clear' WHEN visibility >= 5000 THEN 'reduced'
         WHEN visibility < 5000 THEN 'low' END AS visibility_band,
    date_diff('minute', expected_time, actual_time) AS delay
  FROM w WHERE actual_time IS NOT NULL AND expected_time IS NOT NULL
)
SELECT wind_band, visibility_band, count(*) AS flights, avg(delay) AS mean_delay,
       avg(CASE WHEN delay >= 15 THEN 1.0 ELSE 0.0 END) AS delayed_share
FROM d GROUP BY ALL
"""

QUARANTINE_FLIGHT_ROWS_SQL = rf"""
WITH t AS ({TYPED_FLIGHTS_SQL})
SELECT airport, time, flight_code, destination, airline, aircraft, color, status, date, type, src_file,
  CASE WHEN NOT coalesce(regexp_full_match(airport, '[a-z]{{3}}'), false) THEN 'airport'
       WHEN flight_code IS NULL OR flight_code = '' THEN 'flight_code'
       WHEN sched_clock IS NULL THEN 'time'
       WHEN sched_day IS NULL THEN 'date'
       WHEN NOT coalesce(type IN ('departure', 'arrival'), false) THEN 'type'
       WHEN status IS NULL OR status = '' THEN 'status' END AS reason
FROM t WHERE reason IS NOT NULL
"""

FEED_QUALITY_REPORT_SQL = rf"""
WITH t AS ({TYPED_FLIGHTS_SQL})
SELECT src_file, count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_feed f2 WHERE f2.src_file = t.src_file)) AS repeated_rows,
  sum((airport IS NULL)::INT + (time IS NULL)::INT + (flight_code IS NULL)::INT + (destination IS NULL)::INT
      + (airline IS NULL)::INT + (aircraft IS NULL)::INT + (color IS NULL)::INT + (status IS NULL)::INT
      + (date IS NULL)::INT + (type IS NULL)::INT)::BIGINT AS null_cells,
  count(*) FILTER (WHERE sched_clock IS NULL) AS bad_time,
  count(*) FILTER (WHERE status LIKE '%Departed%' OR status LIKE '%Arrived%') AS completed,
  count(*) FILTER (WHERE status = 'Canceled') AS canceled,
  count(*) FILTER (WHERE sched_day < try_strptime(regexp_extract(src_file, '_(\d{{8}})_\d{{4}}\.csv$', 1), '%Y%m%d'))
    AS late_rows
FROM t GROUP BY src_file
"""

WEEKLY_ROUTE_DELAYS_SQL = f"""
WITH d AS ({FLIGHT_DELAYS_SQL})
SELECT airport, destination, CAST(date_trunc('week', expected_time) AS DATE) AS week, count(*) AS flights,
       avg(delay_minutes) AS mean_delay, avg(CASE WHEN delay_minutes >= 15 THEN 1.0 ELSE 0.0 END) AS late_share
FROM d WHERE type = 'departure' AND airport IS NOT NULL AND destination IS NOT NULL
GROUP BY ALL HAVING count(*) >= 5
"""
