"""Faulty pages, labels without a column, boards without a country, and stops during an upsert."""

import shutil

import pandas as pd
from pyspark.sql import functions as F

from tarmac.operators import html
from tarmac.operators import pages as pg
from tarmac.operators.graph import bfs_levels
from tarmac.plans.departures import CELLS, board_csv_messages
from tarmac.plans.weather_pages import observation_tables
from tarmac.streaming.tables import upsert_partitions


def test_a_bad_link_costs_only_itself():
    root = html.parse('<a href="/one">1</a><a href="http://[bad#x">2</a><a href="/two#part">3</a>')
    assert html.extract_link_targets(root, "https://site.example/") == [
        ("https://site.example/one",), ("https://site.example/two",)]


def test_tags_cut_off_at_the_end_are_left_out():
    assert html.parse('<td>M756 <a href="/data/fl').text() == "M756 "
    assert html.parse("<li>Time: 20:00</li").text() == "Time: 20:00"
    assert html.parse("a < b").text() == "a < b"
    assert html.parse("<p>x<![odd[ y ]]><b>z").text().endswith("z")


def test_searches_follow_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(12)], "src long, dst long")
    starts = spark.createDataFrame([(0, 0)], "source long, node long")
    assert {(r.node, r.hops) for r in bfs_levels(edges, starts).collect()} == {(i, i) for i in range(13)}


def test_weather_tables_of_a_page(spark):
    page = """<table><tr class="master expandable"><td>x</td><td>2024-03-08</td></tr>
        <tr class="slave"><td><ul><li>Time: 08:20</li><li>Wind: 10 kt</li><li>no colon</li></ul>
        <ul><li>Wind: </li><li>Clouds: few&#9;high</li><li>Date: never</li><li>Time: 1</li><li>Time: 08:50</li></ul></td></tr></table>"""
    undated = '<table><tr class="slave"><td><ul><li>Date: 5</li><li>é: ü</li></ul></td></tr></table>'
    address = "https://site.example/airports/{}/{}"
    pages = spark.createDataFrame(
        [(1, address.format("tun", "weather"), page), (2, address.format("klo", "weather"), undated),
         (3, address.format("tun", "reviews"), page), (4, address.format("tun", "weather"), None),
         (5, address.format("tun", "weather"), "<p>none</p>")], "page_id long, url string, html string")
    found = {r.page_id: (r.key, r.value) for r in observation_tables(pages).collect()}
    assert found == {1: ("tun", "\n".join([
        " Time  Wind       Date    Clouds",
        "08:20 10 kt 2024-03-08       NaN",
        r"08:50       2024-03-08 few\thigh"])), 2: ("klo", "Date é\n NaN ü")}


def test_boards_without_a_country_come_in_ordered_chunks(spark):
    rows = [(None, "tun", page, row, *[f"{page}-{row}"] * len(CELLS), "d") for page in (2, 1) for row in range(3)]
    cells = ", ".join(f"{c} string" for c in CELLS)
    boards = spark.createDataFrame(rows, f"country string, airport string, page_id long, row_idx int, {cells}, date string")
    messages = sorted(board_csv_messages(boards, chunk_rows=2).collect(), key=lambda r: r.chunk)
    found = [[line.split(",")[0] for line in r.value.splitlines()[1:]] for r in messages]
    assert found == [["1-0", "1-1"], ["1-2", "2-0"], ["2-1", "2-2"]] and {r.key for r in messages} == {"/tun"}


def test_an_upsert_stopped_while_it_replaces_partitions_loses_nothing(spark, tmp_path):
    merge = lambda rows: rows.groupBy("k", "day").agg(F.sum("n").alias("n")).select("k", "n", "day")
    frame = lambda rows: spark.createDataFrame(rows, "k string, n long, day string")
    for days in (["a"], ["a", "b"]):
        table, staging = f"{tmp_path}/{len(days)}/table", f"{tmp_path}/{len(days)}/staging"
        upsert_partitions(spark, table, frame([("x", 1, d) for d in days]), "day", merge, f"{staging}-0")
        # The second batch was staged, and the stop came after the old partition had gone.
        merge(frame([("x", 1, "a"), ("y", 5, "a")])).write.parquet(staging)
        shutil.rmtree(f"{table}/day=a")
        upsert_partitions(spark, table, frame([("y", 5, "a")]), "day", merge, staging)
        found = {(r.k, r.n, r.day) for r in spark.read.parquet(table).collect()}
        assert found == {("x", 1, d) for d in days} | {("y", 5, "a")}


def test_rows_leave_a_page_scan_in_small_frames(spark, monkeypatch):
    row = "<tr><td>9:05 AM</td></tr>"
    page = f'<table class="{pg.BOARD_TABLE_CLASS}">{row * 100}</table>'  # made up for this test
    pages = spark.createDataFrame([(1, "u", page)], "page_id bigint, url string, html string")
    batch = pd.DataFrame([(i, "u", page) for i in range(100)], columns=["page_id", "url", "html"])
    monkeypatch.setattr(type(pages), "mapInPandas", lambda self, run, schema: run)
    sizes = [len(frame) for frame in pg.board_rows(pages)([batch])]
    assert sum(sizes) == 100 * 100
    assert max(sizes) < pg.FRAME_ROWS + 100
