"""Iterative and approximate jobs against brute-force versions computed in the test."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from strata.jobs import racing, trips
from strata.operators.graph import component_sizes, connected_components, pagerank


def test_connected_components_small_graph(spark):
    edges = spark.createDataFrame([("b", "c"), ("c", "d"), ("d", "b"), ("x", "y"), ("e", "e"), ("z", "c")],
                                  "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in "bcdxyez"] + [("q",)], "node string")
    got = {r.node: (r.component, r.size) for r in component_sizes(connected_components(nodes, edges)).collect()}
    assert got == {"b": ("b", 4), "c": ("b", 4), "d": ("b", 4), "z": ("b", 4), "x": ("x", 2), "y": ("x", 2),
                   "e": ("e", 1), "q": ("q", 1)}


def test_connected_components_long_chain(spark):
    # The smallest id sits beside the largest, so its label has the whole chain to travel.
    order = [0, *range(299, 0, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in order], "node long")
    labels = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert set(labels.values()) == {0} and len(labels) == 300


def _pagerank_numpy(nodes, edges, d=0.85):
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        dangling = r[out == 0].sum()
        flow = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0.0)
        new = (1 - d) / n + d * (flow + dangling / n)
        if np.abs(new - r).sum() < 1e-15:
            break
        r = new
    return dict(zip(nodes, new))


def test_pagerank_matches_dense_iteration(spark):
    edge_rows = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "c", 3.0),
                 ("c", "e", 0.5)]
    nodes = ["a", "b", "c", "d", "e", "f"]
    want = _pagerank_numpy(nodes, edge_rows)
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame([(v,) for v in nodes], "node string"),
                                            spark.createDataFrame(edge_rows, "src string, dst string, weight double")
                                            ).collect()}
    assert set(got) == set(want)
    assert all(abs(got[v] - want[v]) < 1e-10 for v in nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-12


def _elo_python(entries, k=32.0):
    ratings, rated = {}, {}
    events = {}
    for event, order, player, place in entries:
        events.setdefault((order, event), []).append((player, place))
        ratings.setdefault(player, 1500.0)
        rated.setdefault(player, 0)
    for key in sorted(events):
        field = events[key]
        n = len(field)
        if n < 2:
            continue
        before = {p: ratings[p] for p, _ in field}
        for p, place in field:
            total = 0.0
            for q, other in field:
                if q == p:
                    continue
                s = 1.0 if place < other else 0.0
                e = 1.0 / (1.0 + 10 ** ((before[q] - before[p]) / 400.0))
                total += s - e
            ratings[p] += k / (n - 1) * total
            rated[p] += 1
    return ratings, rated


def test_driver_elo_on_archive(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    res = pd.read_parquet(os.path.join(source, "results.parquet"))
    races = pd.read_parquet(os.path.join(source, "races.parquet"))
    res = res.sort_values("resultId").groupby(["raceId", "driverId"], dropna=False).tail(1)
    latest = races.sort_values("file_date").groupby("raceId").tail(1)[["raceId", "date"]]
    j = res.merge(latest, on="raceId")
    j = j[j["position"].notna()]
    entries = [(r.raceId, (r.date, r.raceId), r.driverId, r.position) for r in j.itertuples()]
    want, want_rated = _elo_python(entries)
    got = {r.driver_id: (r.rating, r.races_rated) for r in racing.driver_elo_ratings(spark, source).collect()}
    assert set(got) == set(want)
    for p in want:
        assert abs(got[p][0] - want[p]) < 1e-6 and got[p][1] == want_rated[p]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_driver_and_car_ratings_solve_the_least_squares(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    res = pd.read_parquet(os.path.join(source, "results.parquet"))
    races = pd.read_parquet(os.path.join(source, "races.parquet"))
    res = res.sort_values("resultId").groupby(["raceId", "driverId"]).tail(1)
    res = res.merge(races.sort_values("file_date").groupby("raceId").tail(1)[["raceId", "year"]], on="raceId")
    res["n"] = res.groupby("raceId").raceId.transform("size")
    res = res[res.n >= 2]
    place = res.groupby("raceId").positionOrder
    res["score"] = (res.n - (place.rank(method="average"))) / (res.n - 1)
    driver, drivers = pd.factorize(res.driverId)
    car, cars = pd.factorize(pd.MultiIndex.from_frame(res[["year", "constructorId"]]))
    design = np.zeros((len(res), len(drivers) + len(cars)))
    design[np.arange(len(res)), driver] = 1
    design[np.arange(len(res)), len(drivers) + car] = 1
    effects = np.linalg.solve(design.T @ design + np.eye(design.shape[1]), design.T @ (res.score.to_numpy() - 0.5))
    res["car"] = effects[len(drivers) + car]
    want = res.groupby("driverId").agg(n=("score", "size"), car=("car", "mean"), mean=("score", "mean"))
    got = {r.driver_id: r[1:] for r in racing.driver_and_car_ratings(spark, source).collect()}
    assert set(got) == set(drivers)
    for k, d in enumerate(drivers):
        row = want.loc[d]
        assert got[d] == pytest.approx((row.n, 0.5 + effects[k], 0.5 + row.car, row["mean"]), abs=2e-5)


def test_trip_duration_quantiles_rank_error(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    t = pd.read_parquet(os.path.join(source, "trips.parquet"))
    t = pd.concat([t[t.ride_id.notna()].drop_duplicates("ride_id"), t[t.ride_id.isna()]])
    def whole(ts):
        return ts.map(lambda x: math.floor(x.timestamp()) if pd.notna(x) else np.nan)

    t = t.assign(s=whole(t.ended_at) - whole(t.started_at), day=t.started_at.dt.tz_convert("UTC").dt.date)
    got = {r.day: r for r in trips.trip_duration_quantiles(spark, source).collect()}
    for day, grp in t[t.s.notna()].groupby("day"):
        vals = np.sort(grp.s.values)
        n = len(vals)
        row = got[day]
        assert row.n == n
        for q, v in ((0.5, row.p50_mins), (0.9, row.p90_mins), (0.99, row.p99_mins)):
            target = math.ceil(q * n)
            s = round(v * 60)
            lo = np.searchsorted(vals, s, "left") + 1
            hi = np.searchsorted(vals, s, "right")
            assert hi >= lo, "value is not a duration of that day"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_routes_within_five_percent(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    t = pd.read_parquet(os.path.join(source, "trips.parquet"))
    t = t[t.start_station_id.notna() & t.end_station_id.notna()]
    t = t.assign(day=t.started_at.dt.tz_convert("UTC").dt.date)
    exact = t.drop_duplicates(["day", "start_station_id", "end_station_id"]).groupby("day").size()
    got = {r.day: r.routes for r in trips.approx_distinct_routes(spark, source).collect()}
    assert set(got) == set(exact.index)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n
