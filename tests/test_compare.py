"""Comparing two tables without moving the rows they share."""

from __future__ import annotations

from starmart.plans.compare import row_differences, rows_that_may_differ


def test_equal_rows_are_left_out_before_they_are_compared(spark):
    rows = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, NULL, concat('row ', id)) text")
    expected = rows.union(rows.where("id < 2"))
    actual = rows.where("id != 7").union(spark.sql("SELECT -1L, CAST(NULL AS string)"))
    sides = rows_that_may_differ(expected, actual)
    found = sorted(map(tuple, row_differences(*sides).collect()))
    assert found == [(-1, None, 0, 1), (0, None, 1, 0), (1, "row 1", 1, 0), (7, "row 7", 1, 0)]
    assert found == sorted(map(tuple, row_differences(expected, actual).collect()))
    assert [side.count() for side in sides] == [5, 3]
