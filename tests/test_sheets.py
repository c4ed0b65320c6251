"""Sheet-tab ingestion, header names and the cleaned ops tabs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sokoni.operators import ops_sheets as O
from sokoni.schemas import SHEET_ROWS_SCHEMA
from sokoni.sources.sheets import ingest_sheet_tab, sanitize_columns, sheet_header_names


def rows(spark, lines):
    return spark.createDataFrame(lines, SHEET_ROWS_SCHEMA)


def zone_lines():
    z = "Zone Master"
    return [
        ("e1", z, 0, ["Zones", "", "weekly"]),
        ("e1", z, 1, []),
        ("e1", z, 2, ["Zone ID", "Zone Name", "County", "Dispatch Hub", "Active?"]),
        ("e1", z, 3, ["Z028", "kileleshwa", "NBO", "Hub A", "Y"]),
        ("e1", z, 4, ["Z028", "Kileleswa", "nbo", "Hub A", "yes"]),
        ("e1", z, 5, ["Z001", "karen", " kia ", "Hub B"]),
        ("e1", z, 6, ["", " ", "\t", "", ""]),
        ("e1", z, 7, ["Z002", "south-b", "machakos", "Hub C", "maybe", "extra", "more"]),
        ("e1", z, 8, ["Zone_ID", "Zone Name", "County", "Dispatch Hub", "Active?"]),
        ("e1", z, 9, [" ", "no id", "NBO", "Hub D", "1"]),
        ("e1", z, 7, ["Z002", "south-b", "machakos", "Hub C", "maybe", "extra", "more"]),
    ]


def test_ingest_pads_cuts_and_drops_blank_lines(spark):
    out = ingest_sheet_tab(rows(spark, zone_lines()), "Zone Master").orderBy("row_idx").collect()
    assert [r["row_idx"] for r in out] == [3, 4, 5, 7, 8, 9]
    assert out[2].asDict() == {"export_id": "e1", "row_idx": 5, "zone_id": "Z001", "zone_name": "karen",
                               "county": " kia ", "dispatch_hub": "Hub B", "active": ""}
    assert out[3]["active"] == "maybe"
    assert list(out[0].asDict()) == ["export_id", "row_idx", "zone_id", "zone_name", "county", "dispatch_hub",
                                     "active"]


def test_zone_master_dedupe_and_cleaning(spark):
    zones = O.stg_ops_zone_master(ingest_sheet_tab(rows(spark, zone_lines()), "Zone Master"))
    got = {r["zone_id"]: r.asDict() for r in zones.collect()}
    assert sorted(got) == ["Z001", "Z002", "Z028"]
    assert got["Z028"]["zone_name"] == "Kileleshwa" and got["Z028"]["county"] == "Nairobi"
    assert got["Z001"] == {"zone_id": "Z001", "zone_name": "Karen", "county": "Kiambu", "dispatch_hub": "Hub B",
                           "is_active": None}
    assert got["Z002"]["zone_name"] == "South-B" and got["Z002"]["is_active"] is False


def test_zone_master_prefers_more_complete_row(spark):
    z = "Zone Master"
    lines = [("e1", z, 2, ["Zone ID", "Zone Name", "County", "Dispatch Hub", "Active?"]),
             ("e1", z, 3, ["Z028", "Kileleshwa", "NBO", "Hub A", ""]),
             ("e1", z, 4, ["Z028", "Kileleswa", "NBO", "Hub A", "Y"])]
    zones = O.stg_ops_zone_master(ingest_sheet_tab(rows(spark, lines), z)).collect()
    assert [(r["zone_name"], r["is_active"]) for r in zones] == [("Kileleswa", True)]


def test_header_names_suffixes(spark):
    lines = [("e1", "Vehicle Log", 0, ["a", "A ", "a_2", "???", "Cost (KES)", " "]),
             ("e1", "Vehicle Log", 1, ["x"])]
    got = [r["column_name"] for r in sheet_header_names(rows(spark, lines)).orderBy("position").collect()]
    assert got == ["a", "a_2", "a_2_2", "col", "cost__kes", "col_2"]


def test_sanitize_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Zone ID` int, `Active?` int, `Zone ID ` int")
    assert sanitize_columns(df).columns == ["zone_id", "active", "zone_id_2"]


def roster_lines():
    r = "Driver Roster"
    # Driver names and phone numbers below are made up for the test.
    return [
        ("e1", r, 0, ["Date", "Driver Name", "Phone", "Zone", "Status"]),
        ("e1", r, 1, ["2026-10-05", " Asha  Mwangi ", "0712 345 678", "karen", "On Leave"]),
        ("e1", r, 2, ["Oct 6", "asha  mwangi", "+2540712345678", "Z001", ""]),
        ("e1", r, 3, ["TBC", "ASHA  MWANGI", "712345678", "", "Active"]),
        ("e1", r, 4, ["05/10/2026", "", "", "", ""]),
        ("e1", r, 5, ["2026-10-07", "asha mwangi", "", "KAREN", "active"]),
    ]


def test_roster_and_drivers(spark):
    lines = zone_lines() + roster_lines()
    sheet = rows(spark, lines)
    zones = O.stg_ops_zone_master(ingest_sheet_tab(sheet, "Zone Master"))
    roster = O.stg_ops_driver_roster(ingest_sheet_tab(sheet, "Driver Roster"), zones)
    got = {r["row_idx"]: r.asDict() for r in roster.collect()}
    assert sorted(got) == [1, 2, 3, 5]
    assert got[1]["zone_unknown_flag"] is False and got[1]["zone_raw"] == "KAREN"
    assert got[2]["zone_unknown_flag"] is True and got[2]["phone_e164"] is None
    assert got[2]["roster_date"] == dt.date(2026, 10, 6) and got[2]["status"] == "unknown"
    assert got[1]["status"] == "on_leave"
    drivers = {r["driver_name"]: r.asDict() for r in O.dim_drivers(roster).collect()}
    assert sorted(drivers) == ["asha  mwangi", "asha mwangi"]
    d = drivers["asha  mwangi"]
    assert (d["roster_assignments"], d["active_assignments"], d["phone_e164"]) == (3, 1, "+254712345678")
    assert (d["first_assignment"], d["last_assignment"]) == (dt.date(2026, 10, 5), dt.date(2026, 10, 6))
    unmatched = {r["zone_raw"]: r["roster_rows"] for r in O.unmatched_roster_zones(roster).collect()}
    assert unmatched == {"Z001": 1, "": 1}


def test_vehicle_log_and_dimension(spark):
    v = "Vehicle Log"
    lines = [
        ("e1", v, 0, ["Vehicle Reg", "Description", "Last Service", "Cost", "Remarks"]),
        ("e1", v, 1, ["kda 123-a", "white HIACE van", "2026-03-16", "KES 12,000", ""]),
        ("e1", v, 2, ["KDA-123A", "pickup", "14-11-25", "28K", " long note "]),
        ("e1", v, 3, ["VEHICLE REG", "DESCRIPTION", "LAST SERVICE", "COST", "REMARKS"]),
        ("e1", v, 4, ["KDA123A", "canter", "31/02/2026", "n/a", ""]),
    ]
    log = O.stg_ops_vehicle_log(ingest_sheet_tab(rows(spark, lines), v))
    got = {r["row_idx"]: r.asDict() for r in log.collect()}
    assert sorted(got) == [1, 2, 4]
    assert got[2]["last_service_date"] == dt.date(2025, 11, 14) and got[2]["cost_kes"] == Decimal("28000.00")
    assert got[2]["remarks"] == "long note" and got[1]["remarks"] is None
    dim = O.dim_vehicles(log).collect()[0].asDict()
    assert dim == {"vehicle_reg": "KDA123A", "vehicle_type": "Unknown", "service_count": 3,
                   "first_service_date": dt.date(2025, 11, 14), "last_service_date": dt.date(2026, 3, 16),
                   "last_service_cost_kes": Decimal("12000.00"), "total_cost_kes": Decimal("40000.00")}
    bad = O.drop_junk_keys(log, "vehicle_reg", "VEHICLE%").filter(F.col("vehicle_reg").startswith("VEH")).count()
    assert bad == 0


def test_shared_zone_names_never_multiply_roster_rows(spark):
    z, r = "Zone Master", "Driver Roster"
    lines = [
        ("e1", z, 2, ["Zone ID", "Zone Name", "County", "Dispatch Hub", "Active?"]),
        ("e1", z, 3, ["Z001", "Karen", "NBO", "Hub A", "Y"]),
        ("e1", z, 4, ["Z009", "KAREN", "NBO", "Hub B", "Y"]),
        ("e1", r, 0, ["Date", "Driver Name", "Phone", "Zone", "Status"]),
        ("e1", r, 1, ["2026-10-05", "asha", "", "karen", "active"]),
        ("e1", r, 2, ["2026-10-06", "asha", "", "Z009", "active"]),
    ]
    sheet = rows(spark, lines)
    zones = O.stg_ops_zone_master(ingest_sheet_tab(sheet, z))
    roster = O.stg_ops_driver_roster(ingest_sheet_tab(sheet, r), zones).collect()
    assert sorted((x["row_idx"], x["zone_unknown_flag"]) for x in roster) == [(1, False), (2, True)]


def test_single_grid_without_exports(spark):
    grid = spark.createDataFrame([(0, ["Plate", "Cost (KES)"]), (1, ["KDA1"]), (2, [" ", ""]), (3, ["KDA2", "5", "x"])],
                                 "row_idx bigint, cells array<string>")
    from sokoni.sources.sheets import ingest_sheet_grid

    out = ingest_sheet_grid(grid, 0).orderBy("row_idx").collect()
    assert [r.asDict() for r in out] == [{"row_idx": 1, "plate": "KDA1", "cost__kes": ""},
                                         {"row_idx": 3, "plate": "KDA2", "cost__kes": "5"}]
    assert ingest_sheet_grid(grid.filter("row_idx > 0"), 0, ["plate"]).isEmpty()
