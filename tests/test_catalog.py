"""Tables published by name."""

import os

from strata.jobs.catalog import publish_catalog_under
from strata.sources.archive import raw_table


def test_every_table_answers_by_name(spark, data_root, scratch_dir):
    source, names = os.path.join(data_root, "odd"), {layer: f"test_{layer}" for layer in ("bronze", "silver", "gold")}
    spark.sql(f"CREATE DATABASE test_gold LOCATION '{scratch_dir}/elsewhere'")
    spark.range(3).write.saveAsTable("test_gold.other")
    first = {(r.layer, r.table): r.rows for r in publish_catalog_under(spark, source, scratch_dir, names).collect()}
    again = {(r.layer, r.table): r.rows for r in publish_catalog_under(spark, source, scratch_dir, names).collect()}
    assert len(first) == 23 and first == again
    assert first["bronze", "lap_times"] == raw_table(spark, source, "lap_times").count()
    assert spark.sql("SELECT count(*) FROM test_gold.other").first()[0] == 3
    assert spark.sql("SELECT sum(total_points) FROM test_gold.driver_standings").first()[0] == spark.sql(
        "SELECT sum(points) FROM test_gold.race_results").first()[0]
    assert spark.sql("SHOW PARTITIONS test_gold.driver_standings").count() == spark.sql(
        "SELECT DISTINCT race_year FROM test_gold.driver_standings").count()
    # Facts bucketed by race join where they lie.
    joined = spark.table("test_silver.lap_times").hint("merge").join(spark.table("test_silver.pit_stops"), "race_id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    for layer in names.values():
        spark.sql(f"DROP DATABASE {layer} CASCADE")
