"""Running balances against sums made by hand."""

from strata.operators.balance import running_extremes

MINUTE = 60_000_000


def _extremes(spark, rows, **step):
    changes = spark.createDataFrame(rows, "station STRING, micros BIGINT, change INT").selectExpr(
        "station", "timestamp_micros(micros) AS at", "change")
    return {tuple(r) for r in running_extremes(changes, ["station"], **step).collect()}


def test_extremes_do_not_depend_on_the_step(spark):
    rows = [("a", 0, -1), ("a", 10, -1), ("a", MINUTE, 3), ("a", 59 * MINUTE, 1), ("a", 61 * MINUTE, -4), ("a", 200 * MINUTE, 2),
            ("b", 5, 1), ("b", -90 * MINUTE, -1), (None, 7, 1), (None, 3 * MINUTE, 1)]
    want = {("a", -2, 2, 0), ("b", -1, 0, 0), (None, 0, 2, 2)}
    assert _extremes(spark, rows) == want
    assert _extremes(spark, rows, step_minutes=60) == want


def test_changes_of_one_moment_count_together(spark):
    rows = [("a", 10, -1), ("a", 10, 1), ("a", 10, -1), ("a", 10, 1), ("a", 20, 1)]
    assert _extremes(spark, rows) == {("a", 0, 1, 1)}


def test_no_changes_give_no_rows(spark):
    assert _extremes(spark, []) == set()
