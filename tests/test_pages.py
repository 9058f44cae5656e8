"""Page extraction jobs on small hand-made pages, including broken ones.

All pages below are made up for the tests.
"""

import datetime as dt

import pytest

from tarmac.operators import pages as pg

BASE = "https://www.flightboard.example"
SCRIPT = "<script>var t = \"<tr class='master expandable'><td>x</td><td>bad</td></tr>\"; if (a < b) {}</script>"


def frame(spark, rows):
    stamp = dt.datetime(2024, 3, 1)
    return spark.createDataFrame(
        [(i, url, html, stamp) for i, (url, html) in enumerate(rows)],
        "page_id bigint, url string, html string, fetched_at timestamp_ntz")


def collect(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(*df.columns[:2]).collect()]


@pytest.fixture
def junk(spark):
    return [(f"{BASE}/x", None), (f"{BASE}/y", ""), (f"{BASE}/z", "<html><body><table><tr><td>cut")]


def test_links_by_prefix_keeps_raw_hrefs_and_joins_stripped_pieces(spark, junk):
    html = (SCRIPT + f'<a href="{BASE}/airports/tun">Tunis <i>(TUN)</i></a><a>x</a>'
            '<a href="/airports/rel">Relative</a>'
            f'<a href="{BASE}/airports/tun">Tunis &amp; Co</a>')
    got = collect(pg.links_by_prefix(frame(spark, [(f"{BASE}/airports/t", html), *junk]), f"{BASE}/airports/"),
                  "page_id", "pos", "text", "href")
    assert got == [(0, 0, "Tunis(TUN)", f"{BASE}/airports/tun"), (0, 3, "Tunis & Co", f"{BASE}/airports/tun")]


def test_links_in_table_and_marked_rows(spark, junk):
    html = ('<table><tbody><tr><td><a href="/a">A</a><span></span></td></tr>'
            '<tr><td><a href="/b"> B </a></td></tr><tr><td><span>no link</span></td></tr></tbody></table>'
            '<table><tbody><tr><td><a href="/c">C</a><span></span></td></tr></tbody></table>')
    pages = frame(spark, [(f"{BASE}/airports/land", html), *junk])
    assert collect(pg.links_in_table(pages), "pos", "text", "href") == [
        (0, "A", f"{BASE}/a"), (1, "B", f"{BASE}/b")]
    assert collect(pg.links_in_marked_rows(pages), "row_idx", "href") == [(0, f"{BASE}/a"), (3, f"{BASE}/c")]


def test_links_by_attribute_and_class(spark, junk):
    html = ('<a title="Aircraft family code" href="/f">F</a><a title="Aircraft family" href="/g">G</a>'
            '<div class="x"></div><a class="btn regLinks" href="/r"> R </a><a class="regLinksx" href="/s">S</a>')
    pages = frame(spark, [(f"{BASE}/data/aircraft", html), *junk])
    assert collect(pg.links_by_attribute(pages), "pos", "text", "href") == [(0, "F", f"{BASE}/f")]
    assert collect(pg.links_by_class(pages), "pos", "text", "href") == [(1, "R", f"{BASE}/r")]


def test_board_rows_takes_the_exact_table_and_survives_truncation(spark, junk):
    board = ('<table class="table table-condensed"><tr><td>Decoy</td></tr></table>'
             '<table class="table table-condensed table-hover data-table m-n-t-15">'
             '<thead><tr><th>Time</th></tr></thead><tbody>'
             '<tr><td colspan="7"> Friday, Mar 08 </td></tr>'
             '<tr><td>9:05 AM</td><td><a href="/f">XA1</a></td><td>Rome&nbsp;(FCO)</td></tr>'
             '<tr><td>9:10 AM</td><td>XA2')
    got = collect(pg.board_rows(frame(spark, [(f"{BASE}/airports/tun/departures", SCRIPT + board), *junk])),
                  "row_idx", "cells")
    assert got == [(1, ["Friday, Mar 08"]), (2, ["9:05 AM", "XA1", "Rome (FCO)"]), (3, ["9:10 AM", "XA2"])]


def test_fleet_rows_collapse_whitespace(spark):
    html = '<table><tbody><tr><td>XA-AAA</td><td>Alpha,\n  Ltd</td></tr><tr></tr></tbody></table>'
    got = collect(pg.fleet_rows(frame(spark, [(f"{BASE}/data/aircraft/a1", html)])), "row_idx", "cells")
    assert got == [(0, ["XA-AAA", "Alpha, Ltd"]), (1, [])]


def test_observation_lists_and_page_date(spark, junk):
    html = (SCRIPT + '<table><tr class="master expandable"><td>08:00</td><td> 2024-03-08 </td></tr>'
            '<tr class="slave"><td><ul><li>Time: 08:00</li><li>no colon</li><li>Note: a: b</li>'
            '<li>Time : 09:00</li></ul><ul><li>junk</li></ul></td></tr>'
            '<tr class="slavery"><td><ul><li>X: 1</li></ul></td></tr></table>')
    pages = frame(spark, [(f"{BASE}/airports/tun/weather", html), *junk])
    got = collect(pg.observation_lists(pages), "list_idx", "record")
    assert got == [(0, {"Time": "09:00", "Note": "a: b"}), (1, {})]
    assert collect(pg.page_date(pages), "page_id", "date") == [(0, "2024-03-08")]


def test_review_rating_and_airport_stats(spark, junk):
    review = '<div class="nostars"></div><div class="stars big" title="4 of 5"></div><div class="stars"></div>'
    untitled = '<div class="stars small"></div>'
    stats = ('<div class="chart-center"> 78% </div><div class="chart-center"></div>'
             '<div class="chart-center">1.5</div><div class="flex items-baseline">10:15\nUTC</div>'
             '<div class="clock-time">11:15 AM</div>')
    not_ready = '<div class="chart-center">1</div><div class="items-baseline">--:--</div>'
    pages = frame(spark, [(f"{BASE}/airports/tun/reviews", review), (f"{BASE}/airports/osl/reviews", untitled),
                          (f"{BASE}/airports/tun", stats), (f"{BASE}/airports/osl", not_ready), *junk])
    assert collect(pg.review_rating(pages), "page_id", "rating") == [(0, "4 of 5"), (1, None)]
    assert collect(pg.airport_stats(pages), "page_id", "stats", "utc", "local", "airport") == [
        (2, ["78%", "", "1.5"], "10:15 UTC", "11:15 AM", "tun")]
