"""Reference SQL (DuckDB dialect) for airport statistics and weather, used to test the Spark plans.

RE2, DuckDB's regex engine, has no look-around, so grouped thousands are
joined with two capture-and-replace passes instead.
"""

# First signed number of a text after joining digit groups split by one space.
def _number(expr: str) -> str:
    joined = (f"regexp_replace(regexp_replace({expr}, '(\\d) (\\d{{3}})(\\D|$)', '\\1\\2\\3', 'g'),"
              f" '(\\d) (\\d{{3}})(\\D|$)', '\\1\\2\\3', 'g')")
    return f"TRY_CAST(regexp_extract({joined}, '-?\\d+(\\.\\d+)?', 0) AS DOUBLE)"


def _field(label: str) -> str:
    return f"regexp_extract(value, '{label}: ([^,]*)', 1)"


CLEAN_AIRPORT_INFO_SQL = rf"""
WITH t AS (
  SELECT airport, {_number('rating')} AS rating,
    TRY_CAST(arrival_delay_index AS FLOAT) AS arrival_delay_index,
    TRY_CAST(departure_delay_index AS FLOAT) AS departure_delay_index,
    TRY_CAST(regexp_extract(utc, '(\d\d):(\d\d)', 1) AS INT) AS uh,
    TRY_CAST(regexp_extract(utc, '(\d\d):(\d\d)', 2) AS INT) AS um,
    try_strptime(regexp_extract(local, '\d{{1,2}}:\d\d [AP]M', 0), '%I:%M %p') AS lc
  FROM airport_snapshots
), d AS (
  SELECT *, CASE WHEN uh < 24 AND um < 60 AND lc IS NOT NULL
    THEN CAST(round(((uh * 60 + um) - (extract('hour' FROM lc) * 60 + extract('minute' FROM lc))) / 15.0) * 15
              AS INTEGER) END AS r
  FROM t
)
SELECT DISTINCT airport, rating, arrival_delay_index, departure_delay_index,
  CAST(600 - (((600 - r) % 1440) + 1440) % 1440 AS INTEGER) AS time_diff
FROM d
"""

AIRPORT_OFFSETS_SQL = f"""
WITH info AS ({CLEAN_AIRPORT_INFO_SQL}),
c AS (SELECT airport, time_diff, count(*) AS n FROM info
      WHERE airport IS NOT NULL AND time_diff IS NOT NULL GROUP BY ALL)
SELECT airport, arg_max(time_diff, n * 10000 - time_diff) AS time_diff, sum(n)::BIGINT AS rows
FROM c GROUP BY airport
"""

OFFSET_CHANGES_SQL = f"""
WITH info AS ({CLEAN_AIRPORT_INFO_SQL}),
c AS (SELECT airport, time_diff, count(*) AS n FROM info
      WHERE airport IS NOT NULL AND time_diff IS NOT NULL GROUP BY ALL)
SELECT airport, time_diff, n AS rows, n / sum(n) OVER (PARTITION BY airport) AS share
FROM c QUALIFY count(*) OVER (PARTITION BY airport) >= 2
"""

WEATHER_OBSERVATIONS_SQL = rf"""
WITH offs AS ({AIRPORT_OFFSETS_SQL}),
lines AS (SELECT DISTINCT value FROM weather_feed),
p AS (
  SELECT regexp_extract(value, ',([a-z]{{3}})$', 1) AS airport,
    try_strptime(regexp_extract(value, '\d\d:\d\d:\d\d \d{{4}}-\d\d-\d\d', 0), '%H:%M:%S %Y-%m-%d')
      AS observed_at,
    {_number(_field('Wind direction'))} AS wind_direction,
    {_number(_field('Wind speed'))} AS wind_speed,
    {_number(_field('Temperature'))} AS temperature,
    {_number(_field('Dew point'))} AS dew_point,
    {_number(_field('Pressure'))} AS pressure,
    CASE WHEN strpos({_field('Visibility')}, 'Sky and visibility OK') > 0 THEN 10000.0
         ELSE {_number(_field('Visibility'))} END AS visibility
  FROM lines
)
SELECT p.airport, observed_at, observed_at - to_minutes(o.time_diff) AS local_time,
  wind_direction, wind_speed, temperature, dew_point, pressure, visibility
FROM p LEFT JOIN offs o ON o.airport = p.airport
"""

HOURLY_WEATHER_SQL = f"""
WITH o AS ({WEATHER_OBSERVATIONS_SQL})
SELECT airport, date_trunc('hour', local_time + INTERVAL 30 MINUTE) AS rounded_hour,
  avg(wind_direction) AS wind_direction, avg(wind_speed) AS wind_speed,
  avg(temperature) AS temperature, avg(dew_point) AS dew_point, avg(pressure) AS pressure,
  avg(visibility) AS visibility
FROM o GROUP BY ALL
"""

CIRCULAR_WIND_HOURLY_SQL = f"""
WITH o AS ({WEATHER_OBSERVATIONS_SQL}),
g AS (
  SELECT airport, date_trunc('hour', local_time + INTERVAL 30 MINUTE) AS rounded_hour,
    count(wind_direction) AS directions,
    avg(sin(radians(wind_direction))) AS s, avg(cos(radians(wind_direction))) AS c
  FROM o GROUP BY ALL
)
SELECT airport, rounded_hour, directions,
  CASE WHEN directions > 0 AND sqrt(s * s + c * c) >= 1e-9
       THEN ((degrees(atan2(s, c)) % 360) + 360) % 360 END AS wind_direction
FROM g
"""

DAILY_WEATHER_EXTREMES_SQL = f"""
WITH o AS ({WEATHER_OBSERVATIONS_SQL})
SELECT airport, CAST(local_time AS DATE) AS day, count(*) AS observations,
  min(temperature) AS min_temperature, max(temperature) AS max_temperature,
  max(wind_speed) AS max_wind_speed, min(visibility) AS min_visibility
FROM o WHERE local_time IS NOT NULL GROUP BY ALL
"""

WEATHER_GAPS_SQL = f"""
WITH o AS ({WEATHER_OBSERVATIONS_SQL}),
h AS (SELECT DISTINCT airport, date_trunc('hour', observed_at) AS hour
      FROM o WHERE airport <> '' AND observed_at IS NOT NULL),
span AS (SELECT airport, min(hour) AS lo, max(hour) AS hi FROM h GROUP BY airport),
allh AS (SELECT airport, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM span)
SELECT a.airport, a.hour FROM allh a ANTI JOIN h ON h.airport = a.airport AND h.hour = a.hour
"""

LATE_WEATHER_LINES_SQL = r"""
WITH t AS (
  SELECT value, received_at,
    try_strptime(regexp_extract(value, '\d\d:\d\d:\d\d \d{4}-\d\d-\d\d', 0), '%H:%M:%S %Y-%m-%d')
      AS observed_at
  FROM weather_feed
)
SELECT value, observed_at, received_at,
  CAST(floor(date_diff('second', observed_at, received_at) / 60) AS BIGINT) AS lateness_minutes
FROM t WHERE observed_at IS NOT NULL AND received_at > observed_at + INTERVAL 120 MINUTE
"""

FILL_WEATHER_GAPS_SQL = f"""
WITH o AS MATERIALIZED ({WEATHER_OBSERVATIONS_SQL}),
gaps AS MATERIALIZED ({WEATHER_GAPS_SQL}),
h AS MATERIALIZED (
  SELECT airport, date_trunc('hour', observed_at) AS hour, avg(wind_direction) AS wind_direction, avg(wind_speed) AS wind_speed,
         avg(temperature) AS temperature, avg(dew_point) AS dew_point, avg(pressure) AS pressure, avg(visibility) AS visibility
  FROM o WHERE airport <> '' AND observed_at IS NOT NULL GROUP BY ALL
),
place AS (
  SELECT airport, radians(latitude) AS north, radians(longitude) AS east FROM airport_positions
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS MATERIALIZED (
  SELECT a.airport AS at, b.airport AS source, 2 * 6371 * asin(sqrt(least(1.0,
    pow(sin((a.north - b.north) / 2), 2) + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2)))) AS distance_km
  FROM place a, place b
),
near AS (
  SELECT g.airport AS at, g.hour, min(struct_pack(km := p.distance_km, source := p.source)) AS best
  FROM gaps g JOIN h ON h.hour = g.hour JOIN pairs p ON p.at = g.airport AND p.source = h.airport
  GROUP BY ALL
)
SELECT g.airport, g.hour, best.source AS source, best.km AS distance_km, wind_direction, wind_speed, temperature, dew_point, pressure,
       visibility
FROM gaps g LEFT JOIN near n ON n.at = g.airport AND n.hour = g.hour LEFT JOIN h ON h.airport = best.source AND h.hour = g.hour
"""
