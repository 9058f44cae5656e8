"""Joined, quarantine, quality, approximate and graph queries on the stored tables."""

import math
from collections import defaultdict, deque

import pytest

from support import assert_matches_sql, duck, tables_dir
from tarmac import queries
from tarmac.plans import flights_sql

CASES = [
    ("flights_with_weather", flights_sql.FLIGHTS_WITH_WEATHER_SQL),
    ("delay_by_weather", flights_sql.DELAY_BY_WEATHER_SQL),
    ("quarantine_flight_rows", flights_sql.QUARANTINE_FLIGHT_ROWS_SQL),
    ("feed_quality_report", flights_sql.FEED_QUALITY_REPORT_SQL),
    ("weekly_route_delays", flights_sql.WEEKLY_ROUTE_DELAYS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, folder, name, sql):
    folder = tables_dir(folder)
    assert_matches_sql(getattr(queries, name)(spark, folder), sql, folder)


def test_approx_distinct_flights_within_tolerance(spark):
    folder = tables_dir("sf0.01")
    exact = duck(folder).execute(f"""
        WITH c AS ({flights_sql.CLEAN_FLIGHTS_SQL})
        SELECT airport, CAST(expected_time AS DATE) AS day, count(DISTINCT flight_code) AS n
        FROM c WHERE airport IS NOT NULL AND flight_code IS NOT NULL AND expected_time IS NOT NULL
        GROUP BY ALL""").fetchall()
    want = {(a, d): n for a, d, n in exact}
    got = {(r.airport, r.day): r.distinct_codes for r in queries.approx_distinct_flights(spark, folder).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        tol = 0.05 if n <= 100 else 0.10
        assert abs(got[k] - n) <= round(tol * n), (k, got[k], n)


def test_approx_delay_percentiles_rank_within_one_percent(spark):
    folder = tables_dir("sf0.01")
    rows = duck(folder).execute(f"WITH d AS ({flights_sql.FLIGHT_DELAYS_SQL}) "
                                "SELECT airport, delay_minutes FROM d WHERE airport IS NOT NULL").fetchall()
    delays = defaultdict(list)
    for a, d in rows:
        delays[a].append(d)
    out = {r.airport: r for r in queries.approx_delay_percentiles(spark, folder).collect()}
    assert set(out) == set(delays)
    for a, values in delays.items():
        values.sort()
        n = len(values)
        assert out[a].flights == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, out[a].p50), (0.9, out[a].p90), (0.99, out[a].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (a, q, v)


def test_top_destinations_thresholds(spark):
    folder = tables_dir("sf0.01")
    rows = duck(folder).execute(f"WITH c AS ({flights_sql.CLEAN_FLIGHTS_SQL}) "
                                "SELECT destination, count(*) FROM c WHERE type = 'departure' GROUP BY ALL").fetchall()
    total = sum(n for _, n in rows)
    exact = {d: n for d, n in rows if d is not None}
    got = {r.destination: r.flights for r in queries.approx_top_destinations(spark, folder).collect()}
    for d, n in exact.items():
        if n > 0.01 * total:
            assert d in got
        if n < 0.005 * total:
            assert d not in got
    for d, n in got.items():
        assert abs(n - exact[d]) <= 0.005 * total


def _bfs(adj, start):
    dist = {start: 0}
    todo = deque([start])
    while todo:
        u = todo.popleft()
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                todo.append(v)
    return dist


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_route_graphs_match_brute_force(spark, folder):
    folder = tables_dir(folder)
    edges = duck(folder).execute(f"WITH c AS ({flights_sql.CLEAN_FLIGHTS_SQL}) SELECT DISTINCT airport, destination, "
                                 "type = 'departure' FROM c WHERE airport IS NOT NULL AND destination IS NOT NULL"
                                 ).fetchall()
    directed, undirected = defaultdict(set), defaultdict(set)
    for a, d, dep in edges:
        if dep:
            directed[a].add(d)
        undirected[a].add(d)
        undirected[d].add(a)
    want = {(s, t, h) for s in directed for t, h in _bfs(directed, s).items() if t != s}
    got = {(r.source, r.target, r.hops) for r in queries.route_reachability(spark, folder).collect()}
    assert got == want
    want_net = {}
    for node in undirected:
        comp = _bfs(undirected, node)
        want_net[node] = (min(comp), len(comp))
    got_net = {r.airport: (r.network, r.size) for r in queries.route_networks(spark, folder).collect()}
    assert got_net == want_net
