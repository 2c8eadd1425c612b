"""Small hand-built cases: ties, edges, pooled keys, odd text, empty inputs.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest

from sitescore.plans import counts, ingest, reports, scores
from tests.tables import sf_crime, sf_rack, write_exports

SCORING_ROWS = [
    ("A ST", "A", 100, 2, 1),
    ("B ST", "B", 20, 10, 1),
    ("C ST", "C", 9, 2, 3),
    ("D ST", "D", 20, 0, 0),
]


def _by_name(rows, key="location"):
    return {r[key]: r for r in rows}


def test_numeric_ranks_and_scores(spark, scratch):
    data = write_exports(spark, scratch, {"sf_rack_counts": SCORING_ROWS})
    got = _by_name(scores.sf_upload_scores_numeric(spark, data).collect())
    assert [(got[k]["larc_rank"], got[k]["robb_rank"], got[k]["veh_rank"]) for k in "ABCD"] == [
        (1, 2, 2), (2, 1, 2), (4, 2, 1), (2, 4, 4)
    ]
    assert [got[k]["score"] for k in "ABCD"] == pytest.approx([5, 5, 7, 10])


def test_text_ranks_reproduce_character_order(spark, scratch):
    data = write_exports(spark, scratch, {"sf_rack_counts": SCORING_ROWS})
    got = _by_name(scores.sf_upload_scores(spark, data).collect())
    assert [(got[k]["larc_rank"], got[k]["robb_rank"], got[k]["veh_rank"]) for k in "ABCD"] == [
        (4, 1, 2), (2, 3, 2), (1, 1, 1), (2, 4, 4)
    ]
    assert [got[k]["score"] for k in "ABCD"] == pytest.approx([7, 7, 3, 10])


def test_identical_count_rows_are_scored_separately(spark, scratch):
    rows = SCORING_ROWS + [SCORING_ROWS[0]]
    data = write_exports(spark, scratch, {"sf_rack_counts": rows})
    out = scores.sf_upload_scores(spark, data).collect()
    assert len(out) == 5
    a_rows = [r for r in out if r["location"] == "A"]
    assert len(a_rows) == 2 and a_rows[0] == a_rows[1]


def test_most_exposed_racks_keep_ties_and_repeats(spark, scratch):
    rows = [(f"{i} ST", "R", 100 - i, 0, 0) for i in range(9)]
    tied = [("T ST", "A", 50, 0, 0), ("T ST", "B", 50, 0, 0), ("T ST", "B", 50, 0, 0)]
    data = write_exports(spark, scratch, {"sf_rack_counts": [*rows, *tied, ("Z ST", "Z", 49, 0, 0)]})
    got = sorted((r["rank"], r["address"], r["location"], r["larceny"]) for r in scores.sf_top_racks_by_larceny(spark, data).collect())
    assert got == [(i + 1, f"{i} ST", "R", 100 - i) for i in range(9)] + [(10, a, b, n) for a, b, n, *_ in tied]


RECENT = "06/01/2014"
RACK = (37.77, -122.42)


def _near(dlat, dlon):
    return RACK[0] + dlat, RACK[1] + dlon


def test_box_counts_inside_points_and_pool_keys(spark, scratch):
    racks = [
        sf_rack("1 MAIN ST", "Shop", 150, *RACK),
        sf_rack("1 MAIN ST", "Shop", 150, RACK[0] + 0.0005, RACK[1]),  # same key, second rack
        sf_rack("9 FAR ST", "Far", 150, 37.80, -122.45),  # no incident near
        sf_rack("2 MAIN ST", "Small", 50, *RACK),  # under the coded capacity
    ]
    crimes = [
        sf_crime(100, "LARCENY/THEFT", "X", RECENT, *RACK),  # in both Shop boxes
        sf_crime(200, "ROBBERY", "X", RECENT, *_near(0.0014, 0.0018)),  # near a corner, inside both Shop boxes
        sf_crime(300, "VEHICLE THEFT", "X", RECENT, *_near(0.0030, 0.0)),  # outside both
        sf_crime(400, "LARCENY/THEFT", "X", "01/01/2013", *RACK),  # not after the cutoff
        sf_crime(500, "LARCENY/THEFT", "X", "01/02/2013", *RACK),  # first day that counts
        sf_crime(600, "LARCENY/THEFT", "X", "13/45/2014", *RACK),  # not a date
        sf_crime(700, "Larceny/Theft", "X", RECENT, *RACK),  # case differs: not counted
        sf_crime(800, "LARCENY/THEFT", "X", RECENT, None, None),  # no point
    ]
    data = write_exports(spark, scratch, {"sf_racks": racks, "sf_crimes": crimes})
    rows = counts.sf_rack_crime_counts(spark, data).collect()
    assert [(r["address"], r["name"], r["larceny"], r["robbery"], r["vehicle"]) for r in rows] == [
        ("1 MAIN ST", "Shop", 4, 2, 0)
    ]
    empty = {(r["address"], r["name"]): r for r in counts.sf_counts_keep_empty(spark, data).collect()}
    assert (empty[("9 FAR ST", "Far")]["larceny"], empty[("9 FAR ST", "Far")]["robbery"]) == (0, 0)
    assert empty[("2 MAIN ST", "Small")]["larceny"] == 2


def test_incident_in_two_boxes_counts_for_both(spark, scratch):
    racks = [sf_rack("1 A ST", "One", 150, *RACK), sf_rack("2 A ST", "Two", 150, RACK[0] + 0.002, RACK[1])]
    crimes = [sf_crime(100, "ROBBERY", "X", RECENT, RACK[0] + 0.001, RACK[1])]
    data = write_exports(spark, scratch, {"sf_racks": racks, "sf_crimes": crimes})
    got = {r["address"]: r["robbery"] for r in counts.sf_rack_crime_counts(spark, data).collect()}
    assert got == {"1 A ST": 1, "2 A ST": 1}


def test_search_box_half_widths(spark, scratch):
    data = write_exports(spark, scratch, {"sf_racks": [sf_rack("1 A ST", "One", 5, *RACK)]})
    box = counts.sf_rack_search_boxes(spark, data).first()
    assert box["max_lat"] - box["lat"] == pytest.approx(0.00144928, abs=1e-8)
    assert box["max_lon"] - box["lon"] == pytest.approx(0.00183342, abs=1e-8)


def test_non_ascii_is_deleted_and_spaces_survive_csv(spark, scratch):
    racks = [
        sf_rack("1 A ST", "Café ", 150, *RACK),
        sf_rack('2 "Q" ST', " lead, comma", 150, *RACK),
        sf_rack("3 A ST", "", 150, *RACK),
    ]
    crimes = [sf_crime(100, "ROBBERY", "X", RECENT, *RACK)]
    data = write_exports(spark, scratch, {"sf_racks": racks, "sf_crimes": crimes})
    got = {(r["address"], r["name"]) for r in counts.sf_counts_csv_roundtrip(spark, data).collect()}
    assert got == {("1 A ST", "Caf "), ('2 "Q" ST', " lead, comma"), ("3 A ST", "")}


def test_null_and_blank_districts_in_reports(spark, scratch):
    crimes = [
        sf_crime(100, "LARCENY/THEFT", "GRAND THEFT BICYCLE", RECENT, *RACK, district=None),
        sf_crime(200, "LARCENY/THEFT", "GRAND THEFT BICYCLE", RECENT, *RACK, district=""),
        sf_crime(300, "LARCENY/THEFT", "PETTY THEFT BICYCLE", RECENT, *RACK, district="PARK"),
    ]
    data = write_exports(spark, scratch, {"sf_crimes": crimes})
    got = {r["district"]: r["ct_pddist"] for r in reports.sf_bike_theft_by_district(spark, data).collect()}
    assert got == {None: 0, "": 1, "PARK": 1}


def test_malformed_chi_lines_are_quarantined(spark, scratch):
    fields = ["1", "HX1", "01/01/2015 01:00:00 PM", "0 W A ST", "0820", "THEFT", "$500 AND UNDER",
              '"SCHOOL, PUBLIC"', "false", "false", "1", "1", "1", "1", "06", "", "", "2015", "",
              "41.88", "-87.63", '"(41.88, -87.63)"']
    good = ",".join(fields)
    short = ",".join(fields[:4] + fields[5:])
    long = good + ",extra"
    blank = ",".join(fields[:19] + ["", ""] + fields[21:])
    header = "ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,Latitude,Longitude,Location"
    lines = [(0, header), (1, good), (2, short), (3, long), (4, blank)]
    data = write_exports(spark, scratch, {"chi_crime_lines": lines})
    typed = ingest.chi_ingest_crimes(spark, data).collect()
    assert [(r["line_no"], r["location_description"], r["year"], r["lat"]) for r in typed] == [
        (1, "SCHOOL, PUBLIC", 2015, 41.88)
    ]
    reasons = {r["line_no"]: r["reason"] for r in ingest.chi_rejected_crime_lines(spark, data).collect()}
    assert reasons == {0: "header", 2: "field_count", 3: "field_count", 4: "missing_coordinates"}
