"""Streaming jobs on small hand-made landing folders, across restarts.

All rows here are made up for the tests.
"""

import os
import tempfile

from pyspark.sql import functions as F

from support import assert_same_rows
from tarmac.plans import airports as ap
from tarmac.plans import weather as wx
from tarmac.streaming import flights as sf
from tarmac.streaming import tables
from tarmac.streaming import weather as sw

DAY1 = """tun,9:05 AM,XA101,Paris (CDG),Alpha Air,A320 (XA-AAA),green,Departed 9:20 AM,Friday Mar 08,departure
tun,10:30 AM,XA102,Rome (FCO),Alpha Air,B738,,Arrived 10:25 AM,Friday Mar 08,arrival
"""
DAY2 = """tun,9:05 AM,XA101,Paris (CDG),Alpha Air,A320 (XA-AAA),red,Departed 9:20 AM,Friday Mar 08,departure
tun,11:45 PM,XA103,Oslo (OSL),Beta Air,A321 (XA-AAB),,Departed 12:10 AM,Friday Mar 08,departure
"""
LATER = """tun,11:45 PM,XA103,Oslo (OSL),Beta Air,A321 (XA-AAB),,Departed 12:25 AM,Friday Mar 08,departure
"""


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_clean_flights_stream_keeps_no_flights_in_state(spark):
    run = tempfile.mkdtemp(prefix="tarmac-stream-")
    _write(f"{run}/landing", "flights_tun_20240308_1000.csv", DAY1 + DAY1)
    sf.run_streaming_clean_flights(spark, f"{run}/landing", f"{run}/flights", f"{run}/ckpt")
    assert spark.read.parquet(f"{run}/flights").count() == 2
    assert os.path.isdir(f"{run}/ckpt/commits") and not os.path.exists(f"{run}/ckpt/state")


def test_appending_rows_again_adds_only_what_is_missing(spark):
    table = tempfile.mkdtemp(prefix="tarmac-append-") + "/rows"
    rows = spark.sql("""SELECT * FROM VALUES (1, timestamp_ntz'2024-03-08 09:00'), (1, timestamp_ntz'2024-03-08 09:00'),
        (2, NULL), (NULL, timestamp_ntz'2024-03-09 09:00'), (3, timestamp_ntz'2024-03-10 09:00') AS (id, at)""")
    untimed = rows.filter("at IS NULL")
    for part in (rows.filter("id < 3"), rows, untimed, rows.filter("id = 3")):
        tables.append_new_rows(spark, table, part, "at")
    assert_same_rows(spark.read.parquet(table), rows.dropDuplicates().toPandas())


def test_ingest_keeps_the_latest_fetch_whatever_the_file_order(spark):
    run = tempfile.mkdtemp(prefix="tarmac-ingest-")
    landing, table, ckpt = f"{run}/landing", f"{run}/flights", f"{run}/ckpt"
    # The later fetch lands first: the earlier one must not overwrite it.
    _write(landing, "flights_tun_20240309_0900.csv", LATER)
    sf.run_ingest_flight_files(spark, landing, table, ckpt)
    _write(landing, "flights_tun_20240309_0100.csv", DAY2)
    sf.run_ingest_flight_files(spark, landing, table, ckpt)
    rows = {r.flight_code: r for r in sf.read_ingested(spark, table).collect()}
    assert set(rows) == {"XA101", "XA103"}
    assert rows["XA103"].src_file == "flights_tun_20240309_0900.csv"
    assert rows["XA103"].actual_time.hour == 0 and rows["XA103"].actual_time.minute == 25


def test_hourly_weather_stream_merges_late_and_repeated_lines(spark):
    run = tempfile.mkdtemp(prefix="tarmac-weather-")
    landing, table, ckpt = f"{run}/landing", f"{run}/hourly", f"{run}/ckpt"
    offsets = spark.createDataFrame([("tun", -60, 1)], "airport string, time_diff int, rows bigint")
    first = ["Temperature: 10°C,08:00:00 2024-03-08,tun", "Temperature: 30°C,12:00:00 2024-03-08,tun"]
    late = ["Temperature: 20°C,08:20:00 2024-03-08,tun", "Temperature: 10°C,08:00:00 2024-03-08,tun"]
    spark.createDataFrame([(v, None) for v in first], "value string, received_at timestamp_ntz") \
        .write.parquet(f"{landing}/a")
    sw.run_streaming_hourly_weather(spark, f"{landing}/*", offsets, table, ckpt)
    spark.createDataFrame([(v, None) for v in late], "value string, received_at timestamp_ntz") \
        .write.parquet(f"{landing}/b")
    sw.run_streaming_hourly_weather(spark, f"{landing}/*", offsets, table, ckpt)
    got = sw.read_hourly_weather(spark, table)
    lines = spark.createDataFrame([(v,) for v in first + late], "value string")
    batch = wx.hourly_weather(wx.weather_observations(lines, ap.joinable_offsets(offsets)))
    assert_same_rows(got, batch.toPandas())
    nine = got.filter(F.hour("rounded_hour") == 9).first()
    assert nine.temperature == 15.0


def test_ingest_reduces_each_batch_once(spark, monkeypatch):
    run = tempfile.mkdtemp(prefix="tarmac-ingest-")
    merges = []
    latest_state = sf.latest_state
    monkeypatch.setattr(sf, "latest_state", lambda rows: merges.append(1) or latest_state(rows))
    _write(f"{run}/landing", "flights_tun_20240308_1000.csv", DAY1 + DAY1)
    sf.run_ingest_flight_files(spark, f"{run}/landing", f"{run}/flights", f"{run}/ckpt")
    assert sf.read_ingested(spark, f"{run}/flights").count() == 2
    assert len(merges) == 1
