"""Batch-scoped publishing equals the same rows cut from a full build."""

import os

from pyspark.sql import functions as F

from strata.jobs import racing as J


def test_race_results_for_batch_equals_full_build_cut(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    frames = J.feeds(spark, source)
    silver = J.silver_frames(frames)
    batch = J.latest_results_batch(spark, source)
    got = J.race_results_for_batch_of(spark, source, batch).drop("created_date")
    full = J.race_results_frame(dict(silver, results=silver["results"].where(F.col("file_date") == batch)),
                                file_date=batch).drop("created_date")
    assert got.count() > 0
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
