"""Writing jobs on small stored tables built by the tests: backfill keeps
rows outside its range, upsert replaces by key, append adds only later
dates, gated publication keeps the old table on failure, and a tab load
with no data rows leaves its target alone."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from sokoni.operators.intermediate import int_inventory_movements
from sokoni.operators.quality import RULES, SUITE_SCHEMA, failing_models
from sokoni.operators.staging import stg_inventory_snapshots
from sokoni.plans import jobs
from sokoni.plans.models import Models
from sokoni.schemas import RAW_SCHEMAS, SHEET_ROWS_SCHEMA
from sokoni.sources.published import read_table, replace_table


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="sokoni-job-")


def same(a, b) -> bool:
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


def test_backfill_replaces_only_the_range(spark, sf0001):
    m = Models(spark, sf0001)
    full = m.fct_orders()
    table = fresh_dir() + "/fct_orders"
    # The stored table is stale: every row outside the range has a changed
    # subtotal, and a made-up order sits inside the range.
    stale = full.withColumn("items_subtotal", F.col("items_subtotal") + F.lit(1).cast("decimal(38,2)"))
    ghost = full.limit(1).withColumn("order_id", F.lit("ORD-GHOST")).withColumn(
        "order_date", F.lit("2026-03-15").cast("date"))
    replace_table(stale.unionByName(ghost), table, jobs.TABLE_LAYOUTS["fct_orders"])
    start, end = dt.date(2026, 3, 10), dt.date(2026, 4, 20)
    out = jobs.backfill_fct_orders(spark, sf0001, table, start, end)
    in_range = F.col("order_date").between(F.lit(start), F.lit(end))
    assert same(out.filter(in_range), full.filter(in_range))
    assert same(out.filter(~in_range | F.col("order_date").isNull()),
                stale.filter(~in_range | F.col("order_date").isNull()))
    assert out.filter(F.col("order_id") == "ORD-GHOST").isEmpty()
    once = out.collect()
    again = jobs.backfill_fct_orders(spark, sf0001, table, start, end)
    assert sorted(map(str, once)) == sorted(map(str, again.collect()))
    with pytest.raises(ValueError):
        jobs.backfill_fct_orders(spark, sf0001, table, end, start)
    assert same(read_table(spark, table), again)


def test_upsert_updates_inserts_and_keeps(spark, sf0001):
    m = Models(spark, sf0001)
    raw = m.raw.shop_orders
    ids = [r["order_id"] for r in raw.select("order_id").distinct().orderBy("order_id").limit(3).collect()]
    table = fresh_dir() + "/fct_orders"
    jobs.upsert_fct_orders(spark, sf0001, table, raw.filter(F.col("order_id").isin(ids[0], ids[1])))
    changed = raw.filter(F.col("order_id").isin(ids[1], ids[2])).withColumn("order_status", F.lit("returned"))
    out = jobs.upsert_fct_orders(spark, sf0001, table, changed)
    got = {r["order_id"]: r["order_status"] for r in out.collect()}
    assert set(got) == set(ids)
    assert got[ids[1]] == "returned" and got[ids[2]] == "returned"
    assert got[ids[0]] == raw.filter(F.col("order_id") == ids[0]).first()["order_status"]
    once = out.collect()
    assert sorted(map(str, once)) == sorted(map(str, jobs.upsert_fct_orders(spark, sf0001, table, changed).collect()))


def test_append_takes_only_later_dates(spark, sf0001):
    snaps = Models(spark, sf0001).raw.inventory_snapshots
    cut = dt.date(2026, 3, 1)
    table = fresh_dir() + "/movements"
    replace_table(int_inventory_movements(stg_inventory_snapshots(snaps.filter(F.col("snapshot_date") <= cut))), table)
    before = read_table(spark, table)
    out = jobs.append_inventory_movements(spark, table, snaps)
    assert same(out, int_inventory_movements(stg_inventory_snapshots(snaps)))
    assert same(out.filter(F.col("snapshot_date") <= cut), before)
    assert same(jobs.append_inventory_movements(spark, table, snaps), out)


def test_failed_release_checks_keep_the_published_table(spark, sf0001):
    good = Models(spark, sf0001).metrics_daily()
    table = fresh_dir() + "/metrics_daily"
    report = {r["check_name"]: r["status"] for r in jobs.publish_if_valid(good, table).collect()}
    assert set(report.values()) == {"pass"}
    bad = good.withColumn("gmv", F.when(F.col("total_orders") > 0, -F.col("gmv")).otherwise(F.col("gmv")))
    report = {r["check_name"]: (r["status"], r["value"]) for r in jobs.publish_if_valid(bad, table).collect()}
    assert report["within_bounds"][0] == "fail" and report["within_bounds"][1] > 0
    assert same(read_table(spark, table), good)
    doubled = good.unionByName(good.limit(1))
    report = {r["check_name"]: r["status"] for r in jobs.publish_if_valid(doubled, table).collect()}
    assert report["unique_metric_date"] == "fail"
    assert same(read_table(spark, table), good)


def test_tab_load_without_data_rows_leaves_target(spark):
    v = "Vehicle Log"
    header = ("e1", v, 0, ["Vehicle Reg", "Description", "Last Service", "Cost", "Remarks"])
    with_data = spark.createDataFrame([header, ("e1", v, 1, ["KDA1", "van", "", "", ""])], SHEET_ROWS_SCHEMA)
    no_data = spark.createDataFrame([header, ("e1", v, 2, ["", " "])], SHEET_ROWS_SCHEMA)
    table = fresh_dir() + "/raw_vehicle_log"
    first = jobs.load_sheet_tab(with_data, v, table)
    assert [r["vehicle_reg"] for r in first.collect()] == ["KDA1"]
    kept = jobs.load_sheet_tab(no_data, v, table)
    assert [r["vehicle_reg"] for r in kept.collect()] == ["KDA1"]


def test_load_raw_tables_skips_missing_and_stops_on_bad_file(spark, tmp_path):
    from sokoni.sources.csv_exports import load_raw_tables

    src = tmp_path / "csv"
    (src / "suppliers.csv").mkdir(parents=True)
    (src / "suppliers.csv" / "part-0.csv").write_text(
        "supplier_id,supplier_name,lead_time_days,payment_terms,country\nSUP1,Acme,3,net_30,Kenya\n")
    (src / "products.csv").mkdir()
    (src / "products.csv" / "part-0.csv").write_text(
        "product_id,product_name,category,brand,unit_cost,unit_price,supplier_id,perishable_flag\n"
        "P1,Milk,dairy,B,1.0,not-a-number,SUP1,true\n")
    dest = str(tmp_path / "raw")
    report = load_raw_tables(spark, str(src), dest, ["suppliers", "customers"]).collect()
    assert [(r["table_name"], r["status"], r["row_count"]) for r in report] == [
        ("suppliers", "loaded", 1), ("customers", "skipped", None)]
    with pytest.raises(Exception):
        load_raw_tables(spark, str(src), dest, ["products"])
    assert RAW_SCHEMAS["suppliers"].fieldNames() == read_table(spark, dest + "/suppliers").columns


def test_loaded_values_keep_their_line_breaks(spark, tmp_path):
    from sokoni.sources.csv_exports import load_raw_tables, write_csv_table

    rows = spark.createDataFrame([("SUP1", 'A\n"B"\r\n,C', 3, "net_30", None), ("SUP2", "plain", 4, "net_15", "Kenya\n")], RAW_SCHEMAS["suppliers"])
    write_csv_table(rows, str(tmp_path / "csv" / "suppliers.csv"))
    for _ in range(2):
        assert load_raw_tables(spark, str(tmp_path / "csv"), str(tmp_path / "raw"), ["suppliers"]).first()["row_count"] == 2
        assert same(read_table(spark, str(tmp_path / "raw" / "suppliers")), rows)


def test_csv_keeps_empty_strings_quotes_and_checks_the_header(spark, tmp_path):
    from sokoni.sources.csv_exports import read_csv_table, write_csv_table

    schema = "id string, note string, n bigint"
    rows = [("a", "", 1), ("b", None, None), ("c", 'say "hi", \\ twice', 2), ("d", " blank ", 3)]
    path = str(tmp_path / "t.csv")
    write_csv_table(spark.createDataFrame(rows, schema).coalesce(1), path)
    wanted = spark.createDataFrame([], schema).schema
    assert sorted(tuple(r) for r in read_csv_table(spark, path, wanted).collect()) == sorted(rows)
    lines = spark.createDataFrame([("a", "line\nbreak", 1)], schema)
    write_csv_table(lines, str(tmp_path / "lines.csv"))
    assert read_csv_table(spark, str(tmp_path / "lines.csv"), wanted).first()["note"] == "line\nbreak"
    with pytest.raises(Exception):
        read_csv_table(spark, path, spark.createDataFrame([], "note string, id string, n bigint").schema).collect()


@pytest.mark.parametrize("breaks", [False, True])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_large_csv_file_is_read_by_many_tasks(spark, tmp_path, breaks, end):
    from sokoni.sources.csv_exports import read_csv_table

    notes = ['two\nlines, "quoted"', "\n\n", "a\r\nb\n\nc", " ", "", None, 'say "hi"', "x,y"] if breaks else [" ", "", None, 'say "hi"', "x,y"]
    rows = [(f"id{i}", i, notes[i % len(notes)]) for i in range(400)]
    path = tmp_path / "t.csv"
    quoted = ["" if note is None else '"' + note.replace('"', '""') + '"' for _, _, note in rows]
    path.write_bytes("".join(line + end for line in ["id,n,note", *(f"{i},{n},{q}" for (i, n, _), q in zip(rows, quoted))]).encode())
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        table = read_csv_table(spark, str(path), spark.createDataFrame([], "id string, n bigint, note string").schema)
        assert sorted(map(tuple, table.collect()), key=lambda r: r[1]) == rows
        assert table.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)


def test_csv_keeps_carriage_returns(spark, tmp_path):
    from sokoni.sources.csv_exports import read_csv_table, write_csv_table

    rows = spark.createDataFrame([("a\rb", 1, "x"), ("c", 2, "y\r"), ("d", 3, "\r"), ("e", 4, "z\n")], "id string, n bigint, note string")
    write_csv_table(rows, str(tmp_path / "t.csv"))
    assert same(read_csv_table(spark, str(tmp_path / "t.csv"), rows.schema), rows)


def test_append_after_an_empty_batch(spark, sf0001):
    snaps = Models(spark, sf0001).raw.inventory_snapshots
    table = fresh_dir() + "/movements"
    for before in (dt.date(2000, 1, 1), dt.date(2026, 1, 10), dt.date(2026, 1, 10), dt.date(2100, 1, 1)):
        out = jobs.append_inventory_movements(spark, table, snaps.filter(F.col("snapshot_date") <= before))
    assert same(out, int_inventory_movements(stg_inventory_snapshots(snaps)))


@pytest.mark.parametrize("rule", sorted(RULES))
def test_a_failed_rule_withholds_what_it_read(spark, rule):
    report = spark.createDataFrame([(rule, "rule", rule, None, 3, "fail")], SUITE_SCHEMA)
    blocked = jobs.downstream_of(failing_models(report))
    assert set(RULES[rule][1]) <= blocked
    assert "dim_products" not in blocked
    assert ("metrics_daily" in blocked) == (rule != "check_supplier_receipts")
