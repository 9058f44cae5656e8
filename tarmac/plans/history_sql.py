"""Reference SQL (DuckDB dialect) for the reports of `history.py`, used by the tests."""

from tarmac.plans.flights_sql import FLIGHT_DELAYS_SQL, TYPED_FLIGHTS_SQL

FLIGHT_STATUS_HISTORY_SQL = rf"""
WITH t AS ({TYPED_FLIGHTS_SQL}),
seen AS (
  SELECT airport, flight_code, type, CAST(sched_day AS DATE) AS day, time, status,
         try_strptime(regexp_extract(src_file, '_(\d{{8}}_\d{{4}})\.csv$', 1), '%Y%m%d_%H%M') AS fetched
  FROM t WHERE airport IS NOT NULL AND flight_code IS NOT NULL
),
held AS (
  SELECT * FROM seen WHERE day IS NOT NULL AND fetched IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY airport, flight_code, type, day, fetched
                             ORDER BY status DESC NULLS LAST, time DESC NULLS LAST) = 1
),
changed AS (
  SELECT * FROM held WINDOW w AS (PARTITION BY airport, flight_code, type, day ORDER BY fetched)
  QUALIFY row_number() OVER w = 1 OR lag(status) OVER w IS DISTINCT FROM status OR lag(time) OVER w IS DISTINCT FROM time
)
SELECT airport, flight_code, type, day, CAST(row_number() OVER w AS INTEGER) AS version, time, status,
       fetched AS valid_from, lead(fetched) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY airport, flight_code, type, day ORDER BY fetched)
"""


def _history(name: str, keys: list[str]) -> str:
    same = " AND ".join(f"h.{k} = d.{k}" for k in keys)
    rows = f"FROM per_flight h WHERE {same} AND h.day BETWEEN d.day - 7 AND d.day - 1"
    return f"""(SELECT count(*) {rows}) AS {name}_flights,
       (SELECT avg(CAST(h.delay_minutes >= 15 AS INTEGER)) {rows}) AS {name}_late_share"""


DELAY_HISTORY_FEATURES_SQL = f"""
WITH per_flight AS (SELECT *, CAST(expected_time AS DATE) AS day FROM (
  WITH clean AS ({FLIGHT_DELAYS_SQL}) SELECT * FROM clean))
SELECT d.airport, d.flight_code, d.type, d.destination, d.airline, d.expected_time, d.actual_time, d.delay_minutes,
       {_history("airport", ["airport"])}, {_history("airline", ["airline"])},
       {_history("route", ["airport", "destination", "type"])}
FROM per_flight d
"""
