"""Results compared row by row with plain Python over the archive tables."""

import os
import re
from collections import Counter, defaultdict

import pytest

from strata.functions.columns import flatten_name
from strata.jobs import racing, trips
from strata.sources.archive import raw_table

HOUR = 3_600_000_000


@pytest.fixture(params=["odd", "sf0.001"])
def source(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("feed", ["pit_stops", "lap_times", "qualifying"])
def test_silver_facts_keep_every_row(spark, source, feed):
    names = {"race_id": "raceId", "driver_id": "driverId", "constructor_id": "constructorId", "qualify_id": "qualifyId"}
    got = getattr(racing, f"{feed}_silver")(spark, source).drop("ingestion_date")
    raw = raw_table(spark, source, feed).select(*(names.get(c, c) for c in got.columns))
    assert got.count() and Counter(map(tuple, got.collect())) == Counter(map(tuple, raw.collect()))
    assert len(got.columns) == len(raw_table(spark, source, feed).columns)


def test_race_trace(spark, source):
    laps = defaultdict(dict)
    for r in raw_table(spark, source, "lap_times").collect():
        text = re.fullmatch(r"(\d+):([0-5]\d)\.(\d{3})", r.time or "")
        parsed = int(text[1]) * 60000 + int(text[2]) * 1000 + int(text[3]) if text else None
        laps[r.raceId, r.driverId][r.lap] = parsed if r.milliseconds is None else r.milliseconds
    elapsed = {}
    for (race, driver), own in laps.items():
        for lap in own:
            times = [own.get(k) for k in range(1, lap + 1)]
            elapsed[race, driver, lap] = None if None in times or lap < 1 else sum(times)
    by_lap = defaultdict(list)
    for (race, _, lap), ms in elapsed.items():
        if ms is not None:
            by_lap[race, lap].append(ms)
    want = set()
    for (race, driver, lap), ms in elapsed.items():
        ahead = [] if ms is None else [x for x in by_lap[race, lap] if x < ms]
        want.add((race, driver, lap, ms, None if ms is None else ms - min(by_lap[race, lap]), ms - max(ahead) if ahead else None))
    got = list(map(tuple, racing.race_trace(spark, source).collect()))
    assert len(got) == len(want) and set(got) == want


def test_driver_history(spark, source):
    raw = raw_table(spark, source, "drivers")
    rows = {(r.driverId, r.file_date): tuple(r)[2:] for r in raw.select(
        "driverId", "file_date", "driverRef", "number", "code", flatten_name("name"), "dob", "nationality").collect()}
    batches, want = sorted({d for _, d in rows}), set()
    for driver in {d for d, _ in rows}:
        first = None
        for k, batch in enumerate(batches):
            now, then = rows.get((driver, batch)), rows.get((driver, batches[k + 1])) if k + 1 < len(batches) else None
            first = first or (now and batch)
            if now and (now != then):
                want.add((driver, *now, first, batches[k + 1] if k + 1 < len(batches) else None))
                first = None
    got = list(map(tuple, racing.driver_history(spark, source).collect()))
    assert len(got) == len(want) and set(got) == want


def _rides(spark, source):
    """Distinct rides as (start, end in microseconds, start station, end station)."""
    rows = raw_table(spark, source, "trips").selectExpr(
        "ride_id", "unix_micros(started_at) a", "unix_micros(ended_at) b", "start_station_id s", "end_station_id e").collect()
    return [tuple(r)[1:] for r in {r.ride_id if r.ride_id is not None else k: r for k, r in enumerate(rows)}.values()]


def test_station_stock_needs(spark, source):
    changes = defaultdict(Counter)
    for a, b, s, e in _rides(spark, source):
        for station, at, change in ((s, a, -1), (e, b, 1)):
            if station is not None and at is not None:
                changes[station, at // (24 * HOUR)][at] += change
    want = {}
    for key, own in changes.items():
        total, seen = 0, [0]
        for at in sorted(own):
            total += own[at]
            seen.append(total)
        want[key] = (-min(seen), max(seen), total)
    got = {(r.station_id, r.day.toordinal() - 719163): (r.bikes_needed, r.docks_needed, r.net)
           for r in trips.station_stock_needs(spark, source).collect()}
    assert got == want


def test_bikes_in_use(spark, source):
    changes, used = defaultdict(Counter), Counter()
    for a, b, *_ in _rides(spark, source):
        if b is not None and b > a:
            for hour in range(a // HOUR, (b - 1) // HOUR + 1):
                lo, hi = max(a, hour * HOUR), min(b, (hour + 1) * HOUR)
                changes[hour][lo] += 1
                changes[hour][hi] -= 1
                used[hour] += hi - lo
    want = {}
    for hour, own in changes.items():
        total = peak = 0
        for at in sorted(own):
            total += own[at]
            peak = max(peak, total)
        want[hour] = (peak, used[hour] / HOUR)
    got = {r.h // HOUR: (r.peak_bikes, r.mean_bikes) for r in trips.bikes_in_use(spark, source).selectExpr(
        "unix_micros(hour_start) h", "*").collect()}
    assert got == want
