"""The refresh of changed days: its report against a plain comparison, untouched files and reruns."""

from __future__ import annotations

import glob
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from sokoni.plans.models import Models
from sokoni.plans.refresh import DAY_COLUMNS, refresh_changed_days, refresh_table
from sokoni.session import shared_dir
from sokoni.sources.published import read_table


def rows(spark, *values):
    return spark.createDataFrame(values, "day string, a string, b string, n int").withColumn("day", F.col("day").cast("date"))


def by_day(df):
    out = defaultdict(Counter)
    for r in df.collect():
        out[r["day"]][tuple(r)] += 1
    return out


def files(table):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table}/*/*.parquet")}


def test_only_changed_days_are_written(spark, tmp_path):
    table = str(tmp_path / "t")
    before = rows(spark, ("2026-01-01", "x", None, 1), ("2026-01-02", "x", "y", 1), ("2026-01-02", "x", "y", 1), ("2026-01-03", "x", None, 3),
                  ("2026-01-04", "p", "q", 4), (None, "x", "y", 5), ("2026-01-06", None, None, None))
    # Moved NULL, one copy fewer and another value on the same number of rows, a day that goes and one that comes.
    after = rows(spark, ("2026-01-01", None, "x", 1), ("2026-01-02", "x", "y", 1), ("2026-01-02", "x", "z", 1), ("2026-01-03", "x", None, 3),
                 ("2026-01-05", "p", "q", 4), (None, "x", "y", 5), (None, "x", "y", 5), ("2026-01-06", None, None, None))
    assert {r["action"] for r in refresh_table(before, table, "day").collect()} == {"added"}
    old_files = files(table)
    found = {r["day"]: (r["rows_before"], r["rows_after"], r["action"]) for r in refresh_table(after, table, "day").collect()}
    old, new = by_day(before), by_day(after)
    assert found == {d: (old[d].total(), new[d].total(), "added" if not old[d] else "removed" if not new[d] else
                         "unchanged" if old[d] == new[d] else "rewritten") for d in {*old, *new}}
    assert by_day(read_table(spark, table)) == {d: c for d, c in new.items() if c}
    kept = {f for f in old_files if "D03" in f or "D06" in f}
    assert kept and all(files(table).get(f) == old_files[f] for f in kept)
    assert {r["action"] for r in refresh_table(after, table, "day").collect()} == {"unchanged"}


def test_empty_tables(spark, tmp_path):
    table, none = str(tmp_path / "t"), rows(spark, ("2026-01-01", "x", "y", 1)).limit(0)
    assert refresh_table(none, table, "day").collect() == []
    assert [r["action"] for r in refresh_table(rows(spark, ("2026-01-01", "x", "y", 1)), table, "day").collect()] == ["added"]
    assert [r["action"] for r in refresh_table(none, table, "day").collect()] == ["removed"]
    assert read_table(spark, table).isEmpty()


def test_stored_tables_equal_a_full_build(spark, sf0001, tmp_path):
    refresh_changed_days(spark, sf0001, str(tmp_path))
    for name in DAY_COLUMNS:
        stored, built = read_table(spark, f"{tmp_path}/{name}"), getattr(Models(spark, sf0001), name)()
        assert stored.exceptAll(built.select(*stored.columns)).isEmpty() and stored.count() == built.count()
    again = refresh_changed_days(spark, sf0001, str(tmp_path))
    assert {r["action"] for r in again.select("action").distinct().collect()} == {"unchanged"}


def test_new_tables_are_written_without_a_second_copy(spark, sf0001, tmp_path):
    def copies():
        return set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/sokoni/refresh_build/*/*"))

    before = copies()
    refresh_changed_days(spark, sf0001, str(tmp_path))
    assert copies() == before
    refresh_changed_days(spark, sf0001, str(tmp_path))
    assert {os.path.basename(f) for f in copies() - before} == {*DAY_COLUMNS} - {"fct_deliveries"}
