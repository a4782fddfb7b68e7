"""Publishing by batch and checks between layers, on tables made up for the tests."""

import glob

from pyspark.sql import functions as F

from strata.jobs import racing
from strata.operators.quality import reconcile_layers
from strata.sources.archive import ARCHIVE_SCHEMAS


def _archive(spark, folder, results):
    """One season of two races between two drivers; ``results`` holds (id, race, driver, position, points, batch)."""
    rows = {
        "races": [dict(raceId=r, year=2020, round=r, circuitId=1, name=f"race {r}", time="12:00:00", file_date="2020-01-01")
                  for r in (1, 2)],
        "circuits": [dict(circuitId=1, name="ring", location="town", file_date="2020-01-01")],
        "drivers": [dict(driverId=d, name=dict(forename="D", surname=str(d)), file_date="2020-01-01") for d in (1, 2)],
        "constructors": [dict(constructorId=1, name="team", file_date="2020-01-01")],
        "results": [dict(resultId=i, raceId=r, driverId=d, constructorId=1, position=p, points=float(n), file_date=b)
                    for i, r, d, p, n, b in results],
        "pit_stops": [], "lap_times": [], "qualifying": [],
    }
    for name, values in rows.items():
        schema = spark.createDataFrame([], ARCHIVE_SCHEMAS[name]).schema
        full = [tuple(v.get(f.name) if f.name != "name" or name != "drivers" else tuple(v["name"].values())
                      for f in schema) for v in values]
        spark.createDataFrame(full, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_amended_driver_leaves_the_rest_of_the_race(spark, scratch_dir):
    first = [(1, 1, 1, 1, 25, "2020-01-01"), (2, 1, 2, 2, 18, "2020-01-01"), (3, 2, 1, 1, 25, "2020-01-01")]
    _archive(spark, scratch_dir, first)
    racing.race_results_for_batch_of(spark, scratch_dir, "2020-01-01")
    _archive(spark, scratch_dir, first + [(4, 1, 1, 1, 20, "2020-01-08")])
    own = racing.race_results_for_batch_of(spark, scratch_dir, "2020-01-08")
    assert [(r.race_id, r.driver_name, r.points) for r in own.collect()] == [(1, "D 1", 20.0)]
    store = racing.store_for(spark, scratch_dir, "race_results_for_batch")
    table = spark.read.parquet(store.path("gold", "race_results"))
    assert sorted((r.race_id, r.driver_name, r.points) for r in table.collect()) == [
        (1, "D 1", 20.0), (1, "D 2", 18.0), (2, "D 1", 25.0)]


def test_missing_and_damaged_tables_are_reported(spark, scratch_dir):
    for name in ("good", "bad"):
        spark.range(3).withColumn("k", F.lit(1)).write.parquet(f"{scratch_dir}/{name}")
    for path in glob.glob(f"{scratch_dir}/bad/part-*"):
        with open(path, "r+b") as file:  # damaged on purpose: the data pages, not the footer
            file.write(b"\0" * 40)
    good, bad, none = (f"{scratch_dir}/{n}" for n in ("good", "bad", "none"))
    rows = {r.source_table: r for r in reconcile_layers(spark, [
        ("same", good, "t", good, ["id"]), ("repeated", good, "t", good, ["k"]),
        ("missing", none, "t", good, ["id"]), ("damaged", good, "t", bad, ["id"])]).collect()}
    assert rows["same"].row_match and not rows["same"].has_duplicates and rows["same"].error is None
    assert rows["repeated"].has_duplicates
    assert rows["missing"].error and rows["damaged"].error and not rows["damaged"].row_match
