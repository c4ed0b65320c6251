"""Quarantine of raw rows with broken keys."""

from __future__ import annotations

import contextlib
import io

from sokoni.plans.jobs import _judged_rows, quarantine_raw_exports
from sokoni.plans.models import Models
from sokoni.schemas import RAW_EXPORTS
from sokoni.sources.published import read_table


def plain_counts(tables):
    """The report worked out row by row."""
    parents = {"products": {"supplier_id": "suppliers"}, "shop_orders": {"customer_id": "customers"},
               "order_items": {"order_id": "shop_orders", "product_id": "products"}, "payments": {"order_id": "shop_orders"},
               "deliveries": {"order_id": "shop_orders"}, "inventory_snapshots": {"product_id": "products"},
               "supplier_orders": {"supplier_id": "suppliers", "product_id": "products"}}
    ids, report = {}, {}
    for name in RAW_EXPORTS:
        key = None if name == "inventory_snapshots" else tables[name].columns[0]
        needed, seen, n = parents.get(name, {}), set(), [0, 0, 0, 0]
        for row in tables[name].select(*{*needed, *([key] if key else [])}).collect():
            if None in tuple(row):
                n[0] += 1
            elif any(row[c] not in ids[p] for c, p in needed.items()):
                n[1] += 1
            elif key and row[key] in seen:
                n[2] += 1
            else:
                n[3] += 1
                seen.add(row[key] if key else None)
        ids[name] = seen
        report[name] = (sum(n), *n)
    return report


def test_accepted_rows_pass_their_key_tests(spark, odd_dir, tmp_path):
    root, raw = odd_dir, Models(spark, odd_dir).raw
    dest = str(tmp_path / "a")
    report = {r["table_name"]: tuple(r)[1:] for r in quarantine_raw_exports(spark, root, dest).collect()}
    assert report == plain_counts({name: raw.table(name) for name in RAW_EXPORTS})
    assert sum(r[4] for r in report.values()) < sum(r[0] for r in report.values())

    m = Models(spark, f"{dest}/accepted")
    assert m.duplicate_keys_report().isEmpty() and m.orphan_keys_report().isEmpty()
    assert {r["status"] for r in m.missing_keys_report().collect()} == {"pass"}
    for name in ("shop_orders", "inventory_snapshots"):
        both = m.raw.table(name).unionByName(read_table(spark, f"{dest}/quarantined/{name}").drop("reason"))
        assert both.exceptAll(raw.table(name)).isEmpty() and raw.table(name).exceptAll(both).isEmpty()

    again = quarantine_raw_exports(spark, f"{dest}/accepted", str(tmp_path / "b")).collect()
    assert all(r["input_rows"] == r["accepted_rows"] == report[r["table_name"]][4] for r in again)
    rerun = quarantine_raw_exports(spark, root, dest).collect()
    assert {r["table_name"]: tuple(r)[1:] for r in rerun} == report


def test_rows_are_not_shuffled_for_a_few_faulty_keys(spark, sf0001):
    raw = Models(spark, sf0001).raw
    rows = _judged_rows(raw.order_items, "order_items", {"shop_orders": raw.shop_orders, "products": raw.products})
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        rows.filter("reason IS NULL").explain()
    assert "SortMergeJoin" not in out.getvalue() and "BroadcastHashJoin" in out.getvalue()
