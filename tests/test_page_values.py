"""Values of the page reports on small hand-made pages.

All pages, airports, flights and registrations here are made up for the tests.
"""

from tarmac.operators import pages as pg
from tarmac.plans import catalog as cat
from tarmac.plans import departures as dep
from tarmac.plans import routes as rt
from tarmac.plans import weather_pages as wp

SITE = "https://www.flightboard.example"
TUN, KLO = f"{SITE}/airports/tun", f"{SITE}/airports/klo"


def _pages(spark, *pages):
    """Stored pages numbered from 1, given as (url, html)."""
    rows = [(i, url, html, None) for i, (url, html) in enumerate(pages, 1)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, fetched_at timestamp_ntz")


def _lists(spark, *rows):
    return spark.createDataFrame(list(rows), "file_name string, name string, link string")


def _countries(spark):
    rows = [("North", f"{SITE}/airports/north"), ("", f"{SITE}/airports/south"), ("Far", f"{SITE}/airports/far"), (None, None)]
    return spark.createDataFrame(rows, "name string, url string")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _board(*rows):
    cells = "".join("<tr>" + "".join(f"<td> {c} </td>" for c in row) + "</tr>" for row in rows)
    return ("<table><tr><td>advert</td></tr></table>"
            f'<table class="table table-condensed table-hover data-table m-n-t-15">{cells}</table>')


def test_boards_take_the_date_of_the_header_before_them(spark):
    flight = ["9:05 AM", "XA1", "Rome (FCO)", "Alpha, Air", "A320", "", "Departed 9:20 AM"]
    pages = _pages(
        spark,
        (f"{TUN}/departures", _board(["8:00 AM", "XA0"], ["Friday, Mar 08"], flight, ["Saturday, Mar 09"], ["7:00 AM", "XA2"])),
        (f"{KLO}/departures", _board(["6:00 AM", "XA3"])),
        (f"{TUN}/weather", _board(["5:00 AM", "XA4"])), (f"{TUN}/departures", None))
    lists = _lists(spark, ("airport_liste_north.csv", "Tun(TUN)", TUN), ("airport_liste_north.csv", "Tun(TUN)", TUN),
                   ("airport_liste_south.txt", "Klo(KLO)", KLO))
    pad = lambda *cells: [*cells, *[""] * (7 - len(cells))]
    first, second = "Friday, Mar 08 2024", "Saturday, Mar 09 2024"
    assert _rows(dep.departure_boards(pages, lists)) == sorted([
        ("north", "tun", 1, 0, *pad("8:00 AM", "XA0"), None), ("north", "tun", 1, 1, *pad("Friday, Mar 08"), None),
        ("north", "tun", 1, 2, *flight, first), ("north", "tun", 1, 3, *pad("Saturday, Mar 09"), first),
        ("north", "tun", 1, 4, *pad("7:00 AM", "XA2"), second), (None, "klo", 2, 0, *pad("6:00 AM", "XA3"), None)], key=str)
    assert _rows(dep.boards_as_flight_feed(pages)) == [
        (1, 2, "tun", *flight[:5], None, flight[6], "Friday Mar 08", "departure"),
        (1, 4, "tun", "7:00 AM", "XA2", "", "", "", None, "", "Saturday Mar 09", "departure")]
    messages = {r.key: r.value.splitlines() for r in dep.page_csv_messages(dep.dated_board_rows(pages)).collect()}
    assert messages["tun"][3] == '9:05 AM,XA1,Rome (FCO),"Alpha, Air",A320,,Departed 9:20 AM,"Friday, Mar 08 2024"'
    assert len(messages["tun"]) == 6 and len(messages["klo"]) == 2


def test_weather_records_carry_their_own_page_date(spark):
    items = lambda *texts: "<ul>" + "".join(f"<li>{t}</li>" for t in texts) + "</ul>"
    html = ('<table><tr class="master expandable"><td>x</td><td> 2024-03-08 </td></tr><tr class="slave"><td>'
            + items("Time: 08:20", "Temperature: 9°C", "Temperature: 10°C", "no colon", "Runway: wet: yes")
            + "</td></tr></table>" + items("Time: 09:00"))
    pages = _pages(spark, (f"{TUN}/weather", html),
                   (f"{KLO}/weather", '<tr class="slave"><td>' + items("time: 1", "Time: 10:00") + "</td></tr>"))
    records = wp.weather_records(pages)
    none = [None] * 5
    assert _rows(records) == [
        (1, 0, "tun", "2024-03-08", "08:20", None, None, "10°C", *none, {"Runway": "wet: yes"}),
        (2, 0, "klo", None, "10:00", None, None, None, *none, {"time": "1"})]
    assert _rows(wp.weather_records_as_lines(records)) == [
        (1, 0, "Day: 8,Time: 08:20,Temperature: 10°C,08:20:00 2024-03-08,tun")]
    messages = {r.key: r.value for r in wp.observation_messages(records).collect()}
    assert '"Runway":"wet: yes"' in messages["tun"] and '"Date"' not in messages["klo"]


def test_airports_are_collected_from_listed_countries(spark):
    link = lambda slug: f'<tr><td><a href="/airports/{slug}">{slug.title()}</a></td></tr>'
    index = "<table><tbody>" + link("north") + link("north") + link("other") + link("far") + "</tbody></table>"
    north = (f'<table><tr><td><a href="{TUN}"> Tun(TUN) </a><span>1</span></td></tr>'
             f'<tr><td><a href="{KLO}">Klo(KLO)</a></td></tr></table>')
    pages = _pages(spark, (cat.INDEX_URL, index), (f"{SITE}/airports/north", north), (f"{SITE}/airports/other", north))
    assert _rows(cat.airport_catalog(pages, _countries(spark))) == [("north", TUN, "tun")]

    allowed = cat.allowed_countries(pg.links_in_table(pages.filter("page_id = 1")), _countries(spark))
    assert [r.slug for r in allowed.orderBy("pos").collect()] == ["north", "north", "far"]
    once = cat.distinct_links(allowed)
    first = allowed.orderBy("pos").first()
    assert _rows(once.filter("text = 'North'")) == [(f"{SITE}/airports/north", 1, first.pos, "North")]
    assert cat.count_links(once).first().links == 2

    lists = cat.airport_lists_by_country(_countries(spark), pages)
    assert [(r.country, r.page_id, r.name, r.link) for r in lists.orderBy("pos").collect()] == [
        ("North", 2, "Tun(TUN)", TUN), ("North", 2, "Klo(KLO)", KLO)]
    assert [(r.name, r.rank) for r in cat.first_airports_per_country(lists, 1).collect()] == [("Tun(TUN)", 1)]


def test_registrations_are_found_through_their_family(spark):
    family = f"{SITE}/data/aircraft/a32"
    pages = _pages(
        spark, (cat.AIRCRAFT_INDEX_URL, '<a title="Aircraft family code" href="/data/aircraft/a32">A32</a><a href="/x">x</a>'),
        (family, '<a class="big regLinks" href="/data/aircraft/xa-aaa"> XA-AAA </a><a class="regLinksOld" href="/y">y</a>'))
    assert [(r.family, r.family_url, r.registration, r.registration_url) for r in cat.aircraft_catalog(pages).collect()] == [
        ("A32", family, "XA-AAA", f"{SITE}/data/aircraft/xa-aaa")]


def test_statistics_with_a_missing_field_shift_left(spark):
    page = lambda *stats: ("".join(f'<div class="chart-center">{s}</div>' for s in stats)
                           + '<p class="items-baseline">10:15 UTC</p><p class="clock-time">11:15 AM</p>')
    pages = _pages(spark, (TUN, page("78%", "", "1.5", "0.25")), (KLO, page("N/A", "", "2.0")), (f"{SITE}/airports/zzz", page("1")))
    lists = _lists(spark, ("a.csv", "Tun", TUN), ("b.csv", "Tun", TUN), ("b.csv", "Klo", KLO), ("b.csv", "none", None))
    assert _rows(cat.airport_stats_history(pages, lists)) == [
        (1, "78%", "", "1.5", "0.25", "10:15 UTC", "11:15 AM", "tun"),
        (2, "N/A", "", "2.0", "10:15 UTC", "11:15 AM", "klo", None)]


def test_reviews_and_ratings_share_a_scale(spark):
    pages = _pages(spark, (f"{TUN}/reviews", '<div class="stars big" title="4 of 5"></div><div class="stars" title="1 of 5"></div>'),
                   (f"{TUN}/reviews", '<div class="stars big" title="3 of 5"></div>'),
                   (f"{KLO}/reviews", '<div class="stars"></div>'), (f"{KLO}/reviews", "<div>none</div>"))
    lists = _lists(spark, ("a.csv", "Tun", TUN), ("a.csv", "Tun", TUN), ("a.csv", "Klo", KLO), ("a.txt", "Klo", KLO))
    assert _rows(wp.airport_reviews(lists, pages)) == [
        ("a.csv", "Klo", 3, None), ("a.csv", "Tun", 1, "4 of 5"), ("a.csv", "Tun", 2, "3 of 5")]
    info = spark.createDataFrame([("tun", 4.5), ("tun", 80.0), ("klo", 50.0), (None, 10.0)], "airport string, rating double")
    assert _rows(wp.rating_comparison(info, wp.reviews_by_link(lists, pages))) == [
        ("klo", 50.0, None, None), ("tun", 85.0, 70.0, -15.0)]


def test_crawl_counts_the_fewest_clicks(spark):
    pages = _pages(
        spark, (rt.CRAWL_START, '<a href="airports/tun#top">t</a><a href="http://[bad#x">b</a><a href="/gone">g</a>'),
        (TUN, '<a href="klo">k</a><a href="/airports">back</a>'), (TUN, None), (KLO, '<a href="/airports/tun">t</a>'),
        (f"{SITE}/airports/alone", f'<a href="{TUN}">t</a>'))
    assert _rows(rt.crawl_reachable_pages(pages)) == sorted([(rt.CRAWL_START, 0, 1), (TUN, 1, 2), (KLO, 2, 1)], key=str)
