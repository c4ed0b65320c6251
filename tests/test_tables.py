"""Published tables: whole replacement, appends, partition swaps and
staged writes that stay invisible until published."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from sokoni.sources.published import (
    append_table,
    day_layout,
    month_layout,
    read_table,
    replace_partitions,
    replace_table,
    stage_table,
    table_exists,
)


def table_dir() -> str:
    return tempfile.mkdtemp(prefix="sokoni-table-") + "/t"


def frame(spark, rows):
    return spark.createDataFrame(rows, "id string, d date, v bigint")


D = dt.date


def test_replace_and_append(spark):
    path = table_dir()
    assert not table_exists(spark, path)
    replace_table(frame(spark, [("a", D(2026, 1, 1), 1)]), path)
    replace_table(frame(spark, [("b", D(2026, 1, 2), 2), ("c", D(2026, 1, 3), 3)]), path)
    assert sorted(r["id"] for r in read_table(spark, path).collect()) == ["b", "c"]
    append_table(frame(spark, [("d", D(2026, 1, 4), 4)]), path)
    assert sorted(r["id"] for r in read_table(spark, path).collect()) == ["b", "c", "d"]


def test_staged_write_is_invisible_until_published(spark):
    path = table_dir()
    replace_table(frame(spark, [("old", D(2026, 1, 1), 1)]), path)
    staged = stage_table(frame(spark, [("new", D(2026, 1, 1), 1)]), path)
    assert [r["id"] for r in read_table(spark, path).collect()] == ["old"]
    assert [r["id"] for r in staged.read().collect()] == ["new"]
    staged.publish()
    assert [r["id"] for r in read_table(spark, path).collect()] == ["new"]


def test_failed_write_keeps_previous_table(spark):
    path = table_dir()
    replace_table(frame(spark, [("old", D(2026, 1, 1), 1)]), path)
    broken = frame(spark, [("x", D(2026, 1, 1), 0)]).select("id", "d", (F.lit(1) / F.col("v")).cast("bigint").alias("v"))
    with pytest.raises(Exception):
        replace_table(broken.select("id", "d", F.assert_true(F.col("v") > 0).cast("bigint").alias("v")), path)
    assert [r["id"] for r in read_table(spark, path).collect()] == ["old"]


def test_replace_partitions_keeps_other_months(spark):
    path = table_dir()
    layout = month_layout("d")
    replace_table(frame(spark, [("a", D(2026, 1, 5), 1), ("b", D(2026, 2, 5), 2), ("c", None, 3)]), path, layout)
    replace_partitions(frame(spark, [("b2", D(2026, 2, 6), 5)]), path, layout, ["2026M02", "2026M03"])
    assert sorted(r["id"] for r in read_table(spark, path).collect()) == ["a", "b2", "c"]
    replace_partitions(frame(spark, []), path, layout, ["2026M02"])
    assert sorted(r["id"] for r in read_table(spark, path).collect()) == ["a", "c"]
    with pytest.raises(ValueError):
        replace_partitions(frame(spark, [("z", D(2026, 5, 1), 1)]), path, layout, ["2026M02"])


def test_append_keeps_the_layout(spark):
    path = table_dir()
    layout = month_layout("d")
    replace_table(frame(spark, [("a", D(2026, 1, 5), 1)]), path, layout)
    append_table(frame(spark, [("b", D(2026, 1, 6), 2), ("c", D(2026, 2, 6), 3)]), path, layout)
    replace_partitions(frame(spark, [("a2", D(2026, 1, 7), 4)]), path, layout, ["2026M01"])
    assert sorted(r["id"] for r in read_table(spark, path).collect()) == ["a2", "c"]


def test_other_layout_is_refused(spark):
    path = table_dir()
    replace_table(frame(spark, [("a", D(2026, 1, 5), 1)]), path)
    with pytest.raises(ValueError, match="laid out"):
        replace_partitions(frame(spark, [("b", D(2026, 1, 5), 1)]), path, month_layout("d"), ["2026M01"])
    assert [r["id"] for r in read_table(spark, path).collect()] == ["a"]


def test_stored_months_without_new_rows_are_emptied(spark):
    path = table_dir()
    layout = month_layout("d")
    replace_table(frame(spark, [("a", D(2026, 1, 5), 1), ("b", D(2026, 2, 5), 2), ("c", None, 3)]), path, layout)
    replace_table(read_table(spark, path).filter("id = 'b'"), path, layout)
    assert [r["id"] for r in read_table(spark, path).collect()] == ["b"]
    replace_table(frame(spark, []), path, layout)
    assert read_table(spark, path).count() == 0 and read_table(spark, path).columns == ["id", "d", "v"]


def test_a_stopped_swap_leaves_other_months_and_a_rerun_completes_it(spark):
    path = table_dir()
    layout = month_layout("d")
    replace_table(frame(spark, [("a", D(2026, 1, 5), 1), ("b", D(2026, 2, 5), 2)]), path, layout)
    new = frame(spark, [("b2", D(2026, 2, 6), 5)])
    failing = new.withColumn("v", F.raise_error(F.lit("stopped")).cast("bigint"))
    with pytest.raises(Exception, match="stopped"):
        replace_partitions(failing, path, layout, ["2026M02"])
    assert sorted(r["id"] for r in read_table(spark, path).collect()) == ["a", "b"]
    for _ in range(2):
        replace_partitions(new, path, layout, ["2026M02"])
        assert sorted(r["id"] for r in read_table(spark, path).collect()) == ["a", "b2"]


def test_derived_columns_keep_their_place_and_values(spark):
    path = table_dir()
    layout = day_layout("d", {"v": F.length("id").cast("bigint")})
    replace_table(frame(spark, [("a", D(2026, 1, 5), 1), ("bb", None, 2)]), path, layout)
    replace_partitions(frame(spark, [("ccc", D(2026, 1, 5), 3)]), path, layout, ["2026M01D05"])
    assert read_table(spark, path).columns == ["id", "d", "v"]
    assert sorted(tuple(r) for r in read_table(spark, path).collect()) == [("bb", None, 2), ("ccc", D(2026, 1, 5), 3)]
