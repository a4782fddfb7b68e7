"""Batches that arrive late, move races or are sent again, on small archives and landing areas made up for the tests."""

import json
import os

from pyspark.sql import functions as F

from strata.jobs import loads, racing
from strata.session import TableStore
from strata.sinks.tables import read_table
from tests.test_layers import _archive

DRIVERS = {1: "Ann One", 2: "Ben Two"}


def _land(root, date, results=None, races=None, drivers=None):
    """One batch of a landing area; ``results`` holds (id, race, driver, position, points), ``races`` (id, year)."""
    os.makedirs(f"{root}/{date}", exist_ok=True)

    def lines(name, rows):
        with open(f"{root}/{date}/{name}.json", "w") as f:
            f.writelines(json.dumps(r) + "\n" for r in rows)

    if results is not None:
        lines("results", [dict(resultId=i, raceId=r, driverId=d, constructorId=1, position=p, points=n)
                          for i, r, d, p, n in results])
    lines("drivers", [dict(driverId=d, name=dict(zip(("forename", "surname"), n.split())), nationality="X")
                      for d, n in (drivers or DRIVERS).items()])
    lines("constructors", [dict(constructorId=1, name="team")])
    with open(f"{root}/{date}/circuits.csv", "w") as f:
        f.write("circuitId,circuitRef,name,location\n1,ring,ring,town\n")
    with open(f"{root}/{date}/races.csv", "w") as f:
        f.write("raceId,year,round,circuitId,name,date,time\n" + "".join(
            f"{r},{y},{r},1,race {r},{y}-05-01,12:00:00\n" for r, y in (races or {1: 2020, 2: 2021}).items()))


def _standings(spark, store):
    rows = read_table(spark, store.path("gold", "driver_standings"), racing.R.DRIVER_STANDINGS_DDL, racing.BY_SEASON)
    return sorted((r.race_year, r.driver_name, r.total_points) for r in rows.collect())


def test_backfill_follows_late_moved_and_corrected_batches(spark, scratch_dir):
    root, store = f"{scratch_dir}/landing", TableStore(f"{scratch_dir}/store")
    won = [(1, 1, 1, 1, 25), (2, 1, 2, 2, 18)]
    renamed = DRIVERS | {1: "Ann New"}
    _land(root, "2020-01-01", won)
    _land(root, "2020-01-15", [(3, 2, 1, 1, 25)], drivers=renamed)
    loads.backfill_batches(spark, root, store)
    assert _standings(spark, store) == [(2020, "Ann New", 25.0), (2020, "Ben Two", 18.0), (2021, "Ann New", 25.0)]
    # An older batch lands late together with one that takes the name back and moves race 2 to 2020.
    _land(root, "2020-01-08")
    _land(root, "2020-01-22", races={1: 2020, 2: 2020})
    loads.backfill_batches(spark, root, store)
    assert _standings(spark, store) == [(2020, "Ann One", 50.0), (2020, "Ben Two", 18.0)]
    # A batch sent again without its winner; the rest is not touched by a further run.
    _land(root, "2020-01-01", won[1:])
    loads.backfill_batches(spark, root, store)
    assert _standings(spark, store) == [(2020, "Ann One", 25.0), (2020, "Ben Two", 18.0)]
    silver = read_table(spark, store.path("silver", "results"), racing.R.SILVER_DDL["results"], racing.BY_RACE)
    assert sorted(r.result_id for r in silver.collect()) == [2, 3]
    loaded = silver.agg(F.max("ingestion_date")).first()[0]
    loads.backfill_batches(spark, root, store)
    assert silver.sparkSession.read.parquet(store.path("silver", "results")).agg(
        F.max("ingestion_date")).first()[0] == loaded
    # A batch sent again with an empty file leaves nothing of it.
    _land(root, "2020-01-01", [])
    rows = {(r.file_date, r.feed) for r in loads.backfill_batches(spark, root, store).collect()}
    assert ("2020-01-01", "results") not in rows and ("2020-01-01", "drivers") in rows
    assert _standings(spark, store) == [(2020, "Ann One", 25.0)]


def test_incremental_tables_equal_full_ones(spark, scratch_dir):
    first, second, third = "2020-01-01", "2020-01-08", "2020-01-15"
    _archive(spark, scratch_dir, [(1, 1, 1, 1, 25, first), (2, 1, 2, 2, 18, first), (3, 2, 1, 1, 25, first),
                                  (4, 1, 1, 1, 20, second)])
    races = spark.read.parquet(f"{scratch_dir}/races.parquet").collect()
    moved = [r.asDict() | {"file_date": d, "year": 2019 if d == first and r.raceId == 2 else 2020}
             for r in races for d in (first, second, third)]
    schema = spark.read.parquet(f"{scratch_dir}/races.parquet").schema
    spark.createDataFrame([tuple(r.values()) for r in moved], schema).write.mode("overwrite").parquet(
        f"{scratch_dir}/races.parquet")
    got = racing.incremental_standings_refresh(spark, scratch_dir).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, racing.driver_standings(spark, scratch_dir).collect()))
    assert {r.race_year for r in got} == {2020}
    table = racing.incremental_race_results(spark, scratch_dir)
    assert sorted((r.race_id, r.race_year, r.driver_name, r.points, r.file_date) for r in table.collect()) == [
        (1, 2020, "D 1", 20.0, second), (1, 2020, "D 2", 18.0, first), (2, 2020, "D 1", 25.0, first)]
    # The last batch changed nothing, so every race keeps the load time of the batch before.
    assert table.select("created_date").distinct().count() == 1


def test_each_batch_merges_with_stored_rows(spark, scratch_dir):
    first, second, third = "2020-01-01", "2020-01-08", "2020-01-15"
    # The second batch brings an outdated row of driver 1 and amends driver 2; the third only renames driver 2.
    results = [(5, 1, 1, 1, 25, first), (6, 1, 2, 2, 18, first), (4, 1, 1, 9, 2, second), (7, 1, 2, 3, 15, second)]
    _archive(spark, scratch_dir, results)
    path = f"{scratch_dir}/drivers.parquet"
    drivers = spark.read.parquet(path)
    renamed = (drivers.where("driverId = 2").limit(1).withColumn("file_date", F.lit(third))
               .withColumn("name", F.struct(F.lit("New").alias("forename"), F.lit("Name").alias("surname"))))
    rows = drivers.unionByName(renamed).collect()
    spark.createDataFrame(rows, drivers.schema).write.mode("overwrite").parquet(path)
    want = {("D 1", 25.0), ("New Name", 15.0)}
    standings = racing.incremental_standings_refresh(spark, scratch_dir).collect()
    assert {(r.driver_name, r.total_points) for r in standings} == want and len(standings) == 2
    table = racing.incremental_race_results(spark, scratch_dir).collect()
    assert {(r.driver_name, r.points) for r in table} == want and len(table) == 2
