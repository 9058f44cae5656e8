"""The stored flights with weather, the flights still to come, and flights from streamed boards."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, tables_dir
from tarmac import jobs, queries
from tarmac.plans import departures, flight_weather, flights, prediction, upcoming
from tarmac.sources.tables import flight_feed, read_table
from tarmac.streaming.boards import run_streaming_board_flights


def test_stored_flights_survive_rebuilds_and_feed_both_reports(spark, tmp_path):
    folder, table = tables_dir("odd"), f"{tmp_path}/table"
    joined = queries.flights_with_weather(spark, folder)
    joined.write.parquet(f"{tmp_path}/joined")
    joined = spark.read.parquet(f"{tmp_path}/joined")
    expected = joined.withColumn("day", F.to_date("expected_time")).toPandas()
    days = [None, dt.date(2024, 3, 5), dt.date(1999, 1, 1)]
    for part in (None, None, days):
        flight_weather.store_flight_weather(joined, table, part)
        stored = flight_weather.read_flight_weather(spark, table)
        assert_same_rows(stored, expected)
    # A shorter feed replaces one day, and leaves the others.
    flight_weather.store_flight_weather(joined.limit(0), table, days)
    assert flight_weather.read_flight_weather(spark, table).count() == len(expected)
    assert_same_rows(jobs.weather_bands_job(spark, table, f"{tmp_path}/bands"), queries.delay_by_weather(spark, folder).toPandas())
    seen = prediction.labelled(stored).drop("day")
    assert_same_rows(seen, prediction.labelled(joined).toPandas())


def test_risk_of_open_flights(spark, tmp_path):
    raw = flight_feed(spark, tables_dir("sf0.01"))
    risk = upcoming.upcoming_flight_risk(raw, f"{tmp_path}/model").persist()
    rows = risk.collect()
    typed = flights.typed_flights(raw).select("airport", "flight_code", "type", "expected_time", "status").distinct().collect()
    words = {}
    for *key, status in typed:
        if None not in key and status is not None and key[3] >= dt.datetime(2024, 5, 1):
            words.setdefault(tuple(key), set()).add(status)
    assert sorted(tuple(r)[:4] for r in rows) == sorted(k for k, s in words.items() if s <= {"Scheduled", "Estimated", "Delayed"})
    assert all(0 <= r.probability <= 1 for r in rows)
    groups = {}
    for r in rows:
        groups.setdefault((r.airport, r.destination, r.type, r.expected_time.date()), []).append(
            (r.probability, r.expected_time, r.flight_code, r["rank"]))
    assert all([g[3] for g in sorted(group)] == list(range(1, len(group) + 1)) for group in groups.values())
    # The saved model scores alone, flight by flight the same.
    again = prediction.apply_model(risk.drop("probability", "rank"), f"{tmp_path}/model")
    assert_same_rows(again.select("airport", "flight_code", "type", "expected_time", "probability"),
                     risk.select("airport", "flight_code", "type", "expected_time", "probability").toPandas())


@pytest.mark.parametrize("batches", [1, 3])
def test_streamed_boards_equal_the_batch_result(spark, tmp_path, batches):
    pages = read_table(spark, tables_dir("odd"), "web_pages").select("page_id", "url", "html", "fetched_at")
    expected = flights.clean_flights(departures.boards_as_flight_feed(pages))
    pages.orderBy("fetched_at").repartitionByRange(6, "fetched_at").write.parquet(f"{tmp_path}/staged")
    (tmp_path / "landing").mkdir()
    files = sorted((tmp_path / "staged").glob("part-*"))
    for i in range(batches):  # the job stops after each delivery
        for file in files[i::batches]:
            shutil.copy(file, tmp_path / "landing" / file.name)
        run_streaming_board_flights(spark, f"{tmp_path}/landing", f"{tmp_path}/flights", f"{tmp_path}/checkpoint", max_files=2 * batches)
    got = spark.read.parquet(f"{tmp_path}/flights")
    assert got.columns == flights.FLIGHT_COLUMNS and got.count() > 0
    assert_same_rows(got, expected.toPandas())
