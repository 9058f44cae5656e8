"""Operators and column functions: properties, brute-force comparisons and plan shape.

All inputs here are made up for the tests.
"""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac import queries
from tarmac.functions import clocks, measures
from tarmac.functions.text import items_to_map, pad_cells
from tarmac.operators.sequences import lag_within_key
from support import tables_dir


def test_lag_within_key_matches_a_plain_window_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = [("hot", i, rng.choice(["a", "b", None])) for i in range(3000)]
    rows += [(f"k{j}", i, "x") for j in range(50) for i in range(rng.randint(1, 5))]
    rows += [(None, i, "n") for i in range(10)]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = lag_within_key(df, "k", ["t"], ["v", "t"], pieces=7)
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first())
    want = df.select("*", F.lag("v").over(w).alias("prev_v"), F.lag("t").over(w).alias("prev_t"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_offsets_are_recovered_at_every_minute_of_the_day(spark):
    # Every supported offset, every UTC minute: the local clock text is derived from both.
    offsets = spark.range(-825, 601, 15).withColumnRenamed("id", "offset")
    minutes = spark.range(0, 1440).withColumnRenamed("id", "utc")
    local = F.pmod(F.col("utc") - F.col("offset"), F.lit(1440))
    h24 = (local / 60).cast("int")
    h12 = F.when(h24 % 12 == 0, 12).otherwise(h24 % 12)
    local_text = F.format_string("%d:%02d %s", h12, (local % 60).cast("int"),
                                 F.when(h24 < 12, "AM").otherwise("PM"))
    utc_text = F.format_string("%02d:%02d UTC", (F.col("utc") / 60).cast("int"), (F.col("utc") % 60).cast("int"))
    grid = offsets.crossJoin(minutes).select("offset", utc_text.alias("u"), local_text.alias("l"))
    wrong = grid.filter(clocks.clock_difference("u", "l") != F.col("offset").cast("int"))
    assert wrong.count() == 0


@settings(max_examples=25, deadline=None)
@given(st.datetimes(min_value=dt.datetime(2024, 1, 1), max_value=dt.datetime(2024, 12, 31, 23, 59)))
def test_nearest_hour_moves_at_most_thirty_minutes(spark, when):
    when = when.replace(second=0, microsecond=0)
    row = spark.createDataFrame([(when,)], "t timestamp_ntz").select(
        clocks.nearest_hour("t").alias("r")).first()
    assert row.r.minute == 0 and abs((row.r - when).total_seconds()) <= 1800
    assert (row.r - when).total_seconds() != -1800


def test_numbers_clocks_and_fields(spark):
    rows = [("78%",), ("4.5",), ("10 000 m",), ("-5°C",), ("−20°C",), ("N/A",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(measures.number_from_text("c")).collect()]
    assert got == [78.0, 4.5, 10000.0, -5.0, 20.0, None, None, None]
    clock_rows = [("9:05 AM",), ("12:00 AM",), ("12:30 PM",), ("13:05 PM",), ("--:--",), (None,)]
    got = [r[0] for r in spark.createDataFrame(clock_rows, "c string").select(clocks.clock_minutes("c")).collect()]
    assert got == [545, 0, 750, None, None, None]
    line = "Day: 1,Time: 00:00,Wind speed: calm,Visibility: Sky and visibility OK,00:00:00 2024-03-01,abc"
    r = spark.createDataFrame([(line,), ("garbage",), ("x,ABC",)], "v string").select(
        measures.trailing_code("v").alias("a"), clocks.observation_time("v").alias("o"),
        measures.visibility(measures.labelled_field("v", "Visibility")).alias("vis"),
        measures.number_from_text(measures.labelled_field("v", "Wind speed")).alias("ws")).collect()
    assert (r[0].a, r[0].o, r[0].vis, r[0].ws) == ("abc", dt.datetime(2024, 3, 1), 10000.0, None)
    assert (r[1].a, r[1].o) == ("", None) and r[2].a == ""


def test_items_to_map_and_pad_cells(spark):
    df = spark.createDataFrame([(["Time: 08:00", "junk", " Wind : 5 kt ", "Time: 09:00"], ["a"])],
                               "items array<string>, cells array<string>")
    r = df.select(items_to_map("items").alias("m"), pad_cells("cells", 3).alias("p")).first()
    assert r.m == {"Time": "09:00", "Wind": "5 kt"} and r.p == ["a", "", ""]


def test_hourly_weather_plan_broadcasts_offsets_and_runs_no_python(spark):
    plan = queries.hourly_weather(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    for q in (queries.hourly_weather, queries.clean_flights, queries.clean_airport_info):
        text = q(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in text and "ArrowEval" not in text, q.__name__


def test_table_helpers(spark):
    from tarmac.operators.tables import first_n, first_n_per_group, union_batches, widen_records

    a = spark.createDataFrame([("x", 1), ("x", 2), ("x", 3), ("y", 5)], "g string, v int")
    b = spark.createDataFrame([("z", 9)], "g string, v int")
    both = union_batches(a, b, a.limit(1))
    assert both.count() == 6
    assert [r.v for r in first_n(both, ["v"], 2).collect()] == [1, 1]
    top = first_n_per_group(a, "g", [F.desc("v")], 2)
    assert sorted((r.g, r.v, r.rank) for r in top.collect()) == [("x", 2, 2), ("x", 3, 1), ("y", 5, 1)]
    m = spark.createDataFrame([(1, {"A": "1"}), (2, {"B": "2", "A": "3"})], "id int, m map<string,string>")
    wide = widen_records(m, "m", ["A", "B"])
    assert wide.columns == ["id", "A", "B"]
    assert sorted(map(tuple, wide.collect())) == [(1, "1", None), (2, "3", "2")]


def test_results_do_not_depend_on_partitioning(spark):
    from support import assert_same_rows

    folder = tables_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    wide = {n: getattr(queries, n)(spark, folder).toPandas()
            for n in ("hourly_weather", "clean_flights", "aircraft_rotations", "departure_boards")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        for name, expected in wide.items():
            assert_same_rows(getattr(queries, name)(spark, folder), expected)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
