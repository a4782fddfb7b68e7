"""Edge-case rows built in the test, run through the trip and racing datasets."""

import datetime as dt

from strata.functions.lineage import RunContext
from strata.plans import racing as R
from strata.plans import trips as T
from strata.sources.schemas import TRIPS_DDL

RUN = RunContext("p", "r", "t", "x")


def _trip(ride, start, end, station):
    return (ride, "classic_bike", start, end, station, "s", None, "e", 1.0, 1.0, None, None, "member")


def trips_fixture(spark):
    d = dt.datetime
    rows = [
        _trip("r1", d(2025, 4, 10, 10, 0), d(2025, 4, 10, 10, 10), "A"),
        _trip("r2", d(2025, 4, 10, 10, 0, 0, 900000), d(2025, 4, 10, 10, 1, 0, 100000), "A"),
        _trip("r3", d(2025, 4, 10, 23, 50), d(2025, 4, 11, 0, 20), "B"),
        _trip("r4", d(2025, 4, 10, 12, 0), None, None),
        _trip(None, d(2025, 4, 10, 13, 0), d(2025, 4, 10, 13, 0, 20), "B"),
        _trip("r6", d(2025, 4, 11, 9, 0), d(2025, 4, 11, 8, 55), "A"),
    ]
    return spark.createDataFrame(rows, TRIPS_DDL)


def test_daily_ride_summary_fixture(spark):
    silver = T.trips_silver(T.trips_bronze(trips_fixture(spark), RUN), RUN)
    got = {r[0].isoformat(): tuple(r[1:]) for r in T.daily_ride_summary(silver).collect()}
    assert got == {"2025-04-10": (30.0, 0.33, 10.33, 4), "2025-04-11": (-5.0, -5.0, -5.0, 1)}


def test_station_directory_fixture(spark):
    at = dt.datetime(2025, 4, 10, 10)

    def ride(ride_id, start, end):
        (a, name_a, lat_a, lng_a), (b, name_b, lat_b, lng_b) = start, end
        return (ride_id, "classic_bike", at, at, name_a, a, name_b, b, lat_a, lng_a, lat_b, lng_b, "member")

    nowhere = (None, "Depot", 9.0, 9.0)
    rows = [
        ride("r1", ("s1", " Caf\u00e9", 1.0, 5.0), ("s1", "Cafe\u0301 ", 2.0, None)),
        ride("r2", ("s1", "Bar", 4.0, 7.0), ("s2", None, None, None)),
        ride("r2", ("s1", "Bar", 4.0, 7.0), ("s2", None, None, None)),
        ride(None, ("s2", "", 3.0, 3.0), ("s3", "b", 1.0, 1.0)),
        ride(None, ("s2", "  ", 3.0, 3.0), ("s3", "B", 2.0, 4.0)),
        ride("r3", nowhere, ("s4", "Pier", None, None)),
        ride("r4", nowhere, ("s4", None, None, None)),
    ]
    got = {tuple(r) for r in T.station_directory(spark.createDataFrame(rows, TRIPS_DDL)).collect()}
    assert got == {("s1", "Caf\u00e9", 2.0, 6.0, 3), ("s2", None, 3.0, 3.0, 3), ("s3", "B", 1.5, 2.5, 2),
                   ("s4", "Pier", None, None, 2)}
    assert T.station_directory(spark.createDataFrame([], TRIPS_DDL)).count() == 0


def test_daily_station_performance_fixture(spark):
    silver = T.trips_silver(T.trips_bronze(trips_fixture(spark), RUN), RUN)
    got = {(r[0].isoformat(), r[1]): (r[2], r[3]) for r in T.daily_station_performance(silver).collect()}
    assert got == {("2025-04-10", "A"): (5.5, 2), ("2025-04-10", "B"): (15.17, 1),
                   ("2025-04-10", None): (None, 1), ("2025-04-11", "A"): (-5.0, 1)}


def race_results_fixture(spark):
    rows = [(2021, "Ann", "Red", 25.0, 1), (2021, "Ann", "Red", 0.0, None), (2021, "Bo", "Red", 15.0, 2),
            (2021, "Bo", "Red", 10.0, 3), (2021, "Cy", "Blue", 10.0, 3), (2021, "Cy", "Blue", 15.0, 2),
            (2021, "Di", "Blue", 0.5, 9), (2021, "Ed", "Green", None, None), (2020, "Bo", "Blue", 25.0, 1)]
    return spark.createDataFrame(rows, "race_year int, driver_name string, team string, points float, position int") \
        .selectExpr("*", "'X' AS driver_nationality")


def test_driver_standings_fixture(spark):
    got = {(r.race_year, r.driver_name): (r.total_points, r.wins, r.rank)
           for r in R.driver_standings(race_results_fixture(spark)).collect()}
    assert got == {(2021, "Ann"): (25.0, 1, 1), (2021, "Bo"): (25.0, 0, 2), (2021, "Cy"): (25.0, 0, 2),
                   (2021, "Di"): (0.5, 0, 4), (2021, "Ed"): (None, 0, 5), (2020, "Bo"): (25.0, 1, 1)}


def test_constructor_standings_fixture(spark):
    got = {(r.race_year, r.team): (r.total_points, r.wins, r.rank)
           for r in R.constructor_standings(race_results_fixture(spark)).collect()}
    assert got == {(2021, "Red"): (50.0, 1, 1), (2021, "Blue"): (25.5, 0, 2),
                   (2021, "Green"): (None, 0, 3), (2020, "Blue"): (25.0, 1, 1)}


RESULT_COLS = ("resultId bigint, raceId bigint, driverId bigint, constructorId bigint, number int, grid int, "
               "position int, positionText string, positionOrder int, points float, laps int, time string, "
               "milliseconds int, fastestLap int, rank int, fastestLapTime string, fastestLapSpeed float, "
               "statusId string, file_date string")


def _result(rid, race, driver, team, points=1.0, fd="2021-03-28"):
    return (rid, race, driver, team, 1, 1, 1, "1", 1, points, 50, "\\N", None, None, None, None, None, "1", fd)


def test_results_dedupe_keeps_highest_id(spark):
    df = spark.createDataFrame([_result(1, 10, 7, 3, 8.0), _result(2, 10, 7, 3, 6.0),
                                _result(2, 10, 7, 3, 6.0), _result(3, None, None, 3)], RESULT_COLS)
    got = sorted((r.result_id, r.points) for r in R.results_silver(df).collect())
    assert got == [(2, 6.0), (3, 1.0)]


def test_race_results_drop_orphans(spark):
    results = R.results_silver(spark.createDataFrame(
        [_result(1, 10, 7, 3), _result(2, 10, 99, 3), _result(3, 11, 7, 3)], RESULT_COLS))
    races = R.races_silver(spark.createDataFrame(
        [(10, 2021, 1, 5, "GP", dt.date(2021, 3, 28), "15:00:00", "u", "2021-03-28"),
         (11, 2021, 2, 404, "GP2", dt.date(2021, 4, 4), "\\N", "u", "2021-03-28")],
        "raceId bigint, year int, round int, circuitId bigint, name string, date date, time string, "
        "url string, file_date string"))
    circuits = R.circuits_silver(spark.createDataFrame(
        [(5, "c", "Circuit", "Town", "Land", 1.0, 2.0, None, "u", "2021-03-28")],
        "circuitId bigint, circuitRef string, name string, location string, country string, lat double, "
        "lng double, alt int, url string, file_date string"))
    drivers = R.drivers_silver(spark.createDataFrame(
        [(7, "ann", 44, "ANN", ("Ann", None), None, "X", "u", "2021-03-28")],
        "driverId bigint, driverRef string, number int, code string, "
        "name struct<forename:string,surname:string>, dob date, nationality string, url string, "
        "file_date string"))
    teams = R.constructors_silver(spark.createDataFrame(
        [(3, "red", "Red", "X", "u", "2021-03-28")],
        "constructorId bigint, constructorRef string, name string, nationality string, url string, "
        "file_date string"))
    out = R.race_results(results, races, circuits, drivers, teams).collect()
    assert [(r.race_id, r.driver_name, r.driver_number, r.circuit_location, r.team) for r in out] == \
        [(10, None, 44, "Town", "Red")]
    assert out[0].race_date == dt.datetime(2021, 3, 28, 15, 0)
