"""Inserts into a table that is stored in a global order."""

import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tradebook import jobs
from tradebook.reference_sql import reference_sql
from tradebook.sources.sorted_table import SortedTable

SCHEMA = "id long, day date, note string"


def _table(spark, path, rows=50):
    schema = spark.createDataFrame([], SCHEMA).schema
    return SortedTable(spark, path, schema, F.struct("day", "id"), rows)


def test_positions_equal_a_full_sort(spark, scratch_dir):
    """Also with null keys, equal days, rows before all others, rows that come twice and empty inserts."""
    day = F.when(F.col("id") % 11 > 0, F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") * 37 % 90).cast("int")))
    rows = spark.range(600).select("id", day.alias("day"), F.lit("made up").alias("note"))
    table = _table(spark, os.path.join(scratch_dir, "sorted"))
    assert table.read().count() == 0
    for part in (rows.where("id % 3 = 1"), rows.where("id < 40"), rows.where("id < 0"), rows, rows.where("id % 2 = 0")):
        table.insert(part)
    expected = sorted(((r.day is not None, r.day, r.id) for r in rows.collect()), key=lambda r: (r[0], r[1] or 0, r[2]))
    got = sorted(table.read().collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, 601))
    assert [r.id for r in got] == [r[2] for r in expected]


def test_an_insert_leaves_other_ranges_alone(spark, scratch_dir):
    rows = spark.range(0, 1000, 2).selectExpr("id", "date'2024-01-01' AS day", "'made up' AS note")
    table = _table(spark, os.path.join(scratch_dir, "ranges"), rows=100)
    table.insert(rows)
    folders = lambda: {os.path.dirname(file) for file in table.read().inputFiles()}
    before = folders()
    assert len(before) == 5
    table.insert(spark.createDataFrame([(501, None, "new"), (500, None, "new")], SCHEMA).withColumn("day", F.lit("2024-01-01").cast("date")))
    assert len(before & folders()) == 4
    got = {r.id: (r.position, r.note) for r in table.read().collect()}
    assert got[498] == (250, "made up") and got[500] == (251, "new") and got[501] == (252, "new") and got[998] == (501, "made up")


def test_growing_register_equals_the_sorted_one(spark, data_dir):
    for name in ("sf0.001", "odd"):
        root = os.path.join(data_dir, name)
        assert_same_rows(jobs.growing_job_register(spark, root), root, reference_sql("sorted_report_snapshot"), ["position"])
