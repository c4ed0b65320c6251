"""The delivery metrics stream: batches in any order and a restart from
the checkpoint give the batch answer, each row counted once."""

from __future__ import annotations

import datetime as dt
import tempfile

from sokoni.operators.intermediate import int_delivery_times
from sokoni.operators.metrics import deliveries_by_day
from sokoni.operators.staging import stg_deliveries
from sokoni.schemas import RAW_SCHEMAS
from sokoni.streaming.delivery_metrics import run_delivery_metrics_until_caught_up

T = dt.datetime


def batch(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["deliveries"])


def expected(spark, rows):
    return deliveries_by_day(int_delivery_times(stg_deliveries(batch(spark, rows))))


def same(a, b) -> bool:
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


def test_stream_restart_counts_each_row_once(spark):
    base = tempfile.mkdtemp(prefix="sokoni-stream-")
    landing, output, checkpoint = f"{base}/landing", f"{base}/out", f"{base}/checkpoint"
    first = [
        ("d1", "o1", T(2026, 9, 2, 10), T(2026, 9, 2, 11), T(2026, 9, 2, 11), "delivered", "DRV1", "ZN001"),
        ("d2", "o2", T(2026, 9, 2, 10), T(2026, 9, 2, 12), T(2026, 9, 2, 11), "delivered_late", "DRV1", "ZN001"),
        ("d3", "o3", T(2026, 9, 2, 10), None, T(2026, 9, 2, 11), "failed", "DRV1", "ZN001"),
    ]
    late = [
        ("d4", "o4", T(2026, 9, 1, 10), T(2026, 9, 1, 10, 30), T(2026, 9, 1, 11), "delivered", "DRV2", "ZN002"),
        ("d5", "o5", T(2026, 9, 2, 9), T(2026, 9, 2, 9, 45), T(2026, 9, 2, 10), "delivered", "DRV2", None),
        ("d6", "o6", T(2026, 9, 3, 9), None, T(2026, 9, 3, 10), "delivered", "DRV2", "ZN003"),
    ]
    batch(spark, first).coalesce(1).write.mode("append").parquet(landing)
    out1 = run_delivery_metrics_until_caught_up(spark, landing, output, checkpoint)
    assert same(out1, expected(spark, first))
    # Rows for earlier dates arrive after a stop; the restart resumes from the checkpoint.
    batch(spark, late[:1]).coalesce(1).write.mode("append").parquet(landing)
    batch(spark, late[1:]).coalesce(1).write.mode("append").parquet(landing)
    out2 = run_delivery_metrics_until_caught_up(spark, landing, output, checkpoint, max_files_per_trigger=1)
    assert same(out2, expected(spark, first + late))
    out3 = run_delivery_metrics_until_caught_up(spark, landing, output, checkpoint)
    assert same(out3, out2)
