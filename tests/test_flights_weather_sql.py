"""Flight, airport and weather queries against reference SQL run by DuckDB."""

import pytest

from support import assert_matches_sql, tables_dir
from tarmac import queries
from tarmac.plans import flights_sql, weather_sql

CASES = [
    ("clean_flights", flights_sql.CLEAN_FLIGHTS_SQL),
    ("flight_delays", flights_sql.FLIGHT_DELAYS_SQL),
    ("airport_daily_delays", flights_sql.AIRPORT_DAILY_DELAYS_SQL),
    ("airline_on_time_rate", flights_sql.AIRLINE_ON_TIME_RATE_SQL),
    ("cancellation_rates", flights_sql.CANCELLATION_RATES_SQL),
    ("busiest_routes", flights_sql.BUSIEST_ROUTES_SQL),
    ("hourly_departure_counts", flights_sql.HOURLY_DEPARTURE_COUNTS_SQL),
    ("recommend_flights", flights_sql.RECOMMEND_FLIGHTS_SQL),
    ("aircraft_rotations", flights_sql.AIRCRAFT_ROTATIONS_SQL),
    ("flights_per_country", flights_sql.FLIGHTS_PER_COUNTRY_SQL),
    ("clean_airport_info", weather_sql.CLEAN_AIRPORT_INFO_SQL),
    ("airport_offsets", weather_sql.AIRPORT_OFFSETS_SQL),
    ("offset_changes", weather_sql.OFFSET_CHANGES_SQL),
    ("weather_observations", weather_sql.WEATHER_OBSERVATIONS_SQL),
    ("hourly_weather", weather_sql.HOURLY_WEATHER_SQL),
    ("circular_wind_hourly", weather_sql.CIRCULAR_WIND_HOURLY_SQL),
    ("daily_weather_extremes", weather_sql.DAILY_WEATHER_EXTREMES_SQL),
    ("weather_gaps", weather_sql.WEATHER_GAPS_SQL),
    ("late_weather_lines", weather_sql.LATE_WEATHER_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, folder, name, sql):
    folder = tables_dir(folder)
    df = getattr(queries, name)(spark, folder)
    assert_matches_sql(df, sql, folder)
