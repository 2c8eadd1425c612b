"""Raw CSV exports read straight into the canonical tables.

The file contents below are made up for the tests, in the exports' layouts.
"""

from __future__ import annotations

import csv
import io
import os
import random
import uuid

import pytest

from sitescore.plans.raw_files import rack_sites_from_raw_exports
from sitescore.plans.scores import score_uploaded_counts
from sitescore.sources import chi_incidents, typed_chi_racks, typed_sf_crimes, typed_sf_racks
from sitescore.sources.csv_exports import (
    read_chi_crime_lines_text,
    read_chi_racks_csv,
    read_sf_crimes_csv,
    read_sf_racks_csv,
    external_csv_table,
    sql_over_views,
    whole_records,
    write_escaped_csv,
)

SF_RACKS_CSV = (
    "ADDRESS,LOCATION NAME,STREET NAME,RACKS,SPACES,PLACEMENT,MO_INSTALLED,YR_INSTALLED,LOCATION\n"
    '10 ALDER ST,"Kettle, The",ALDER,2,4,SIDEWALK,6,2012,"10 ALDER ST\n(37.77, -122.42)"\n'
    '11 ALDER ST,Café ,ALDER,1,2,SIDEWALK,,,"11 ALDER ST\n(37.7701, -122.4201)"\n'
    "None,No Point,ALDER,1,2,SIDEWALK,,,\n"
)

SF_CRIMES_CSV = (
    "IncidntNum,Category,Descript,DayOfWeek,Date,Time,PdDistrict,Resolution,Address,X,Y,Location,PdId\n"
    '1001,LARCENY/THEFT,GRAND THEFT BICYCLE,Monday,03/03/2014,14:30,MISSION,NONE,0 Block of ALDER ST,'
    '-122.42,37.77,"(37.77, -122.42)",100101\n'
    "1002,ROBBERY,ROBBERY ON THE STREET,Tuesday,13/45/2014,01:00,,NONE,0 Block of ALDER ST,,,,100201\n"
)

CHI_RACKS_CSV = (
    "RACK ID,ADDRESS,WARD,COMMUNITY AREA,COMMUNITY NAME,TOTINSTALL,LATITUDE,LONGITUDE,HISTORICAL,F12,F13,LOCATION\n"
    '7,20 W Birch St,42,32,Central,20,41.88,-87.63,1,,,"(41.88, -87.63)"\n'
)

CHI_LINES = (
    "ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,Beat,"
    "District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,Latitude,Longitude,Location\n"
    '2001,,,000XX W BIRCH ST,,THEFT,FROM BUILDING,"SCHOOL, PUBLIC",,,,,,,,,,2015,,41.88,-87.63,"(41.88, -87.63)"\n'
    "2002,,,000XX W BIRCH ST,,THEFT,FROM BUILDING,STREET,,,,,,,,,,2015,,,,\n"
)


def _file(root, name, text):
    folder = os.path.join(root, f"csv-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_two_line_rack_records(spark, scratch):
    racks = typed_sf_racks(read_sf_racks_csv(spark, _file(scratch, "racks.csv", SF_RACKS_CSV))).collect()
    got = [(r["address"], r["name"], r["capacity"], r["lat"], r["lon"]) for r in racks]
    assert got == [
        ("10 ALDER ST", "Kettle, The", 4, 37.77, -122.42),
        ("11 ALDER ST", "Caf ", 2, 37.7701, -122.4201),
        ("None", "No Point", 2, None, None),
    ]


def test_crime_export_with_header(spark, scratch):
    rows = typed_sf_crimes(read_sf_crimes_csv(spark, _file(scratch, "crimes.csv", SF_CRIMES_CSV))).collect()
    assert [(r["incident_id"], r["incident_date"] is not None, r["lat"], r["lon"]) for r in rows] == [
        (1001, True, 37.77, -122.42),
        (1002, False, None, None),
    ]


def test_chi_racks_and_lines(spark, scratch):
    racks = typed_chi_racks(read_chi_racks_csv(spark, _file(scratch, "racks.csv", CHI_RACKS_CSV))).collect()
    assert [(r["site_id"], r["capacity"], r["lat"]) for r in racks] == [(7, 20, 41.88)]
    lines = read_chi_crime_lines_text(spark, _file(scratch, "crimes.csv", CHI_LINES))
    valid = chi_incidents(lines).collect()
    assert [(r["incident_id"], r["location_description"], r["year"]) for r in valid] == [(2001, "SCHOOL, PUBLIC", 2015)]


def test_external_table_and_sql_over_views(spark, scratch):
    folder = _file(scratch, "counts.csv", 'a,"x, y",3,2,1\nb,z,1,1,1\n')
    table = external_csv_table(
        spark, "uploaded_counts", folder, "address string, location string, larceny bigint, robbery bigint, vehicle bigint"
    )
    assert table.count() == 2
    out = sql_over_views(spark, {"c": table}, "SELECT location, larceny FROM c WHERE robbery > 1").collect()
    assert [(r["location"], r["larceny"]) for r in out] == [("x, y", 3)]


def test_scoring_an_uploaded_counts_folder_reads_every_file(spark, scratch):
    folder = os.path.join(scratch, f"upload-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-a.csv"), "w", encoding="utf-8") as fh:
        fh.write('A ST,"A, one",100,2,1\nB ST,B,20,10,1\n')
    with open(os.path.join(folder, "part-b.csv"), "w", encoding="utf-8") as fh:
        fh.write("C ST,C,9,2,3\nD ST,D,20,0,0\n")
    got = {r["location"]: r["score"] for r in score_uploaded_counts(spark, folder, "sf", "text").collect()}
    assert got == {"A, one": pytest.approx(7.0), "B": pytest.approx(7.0), "C": pytest.approx(3.0), "D": pytest.approx(10.0)}


def test_escaped_csv_keeps_any_text(spark, scratch):
    rng = random.Random(5)
    rows = [(i, rng.choice([None, "", "".join(rng.choices('ab",\\ \n\r#', k=6))]), "".join(rng.choices(' "\\,\n', k=3))) for i in range(2000)]
    path = os.path.join(scratch, f"escaped-{uuid.uuid4().hex[:8]}")
    write_escaped_csv(spark.createDataFrame(rows, "i int, a string, b string"), path)
    table = external_csv_table(spark, "any_text", path, "i int, a string, b string")
    assert sorted(tuple(r) for r in table.collect()) == rows


def test_records_split_across_lines_and_blocks(spark, monkeypatch):
    monkeypatch.setattr("sitescore.sources.csv_exports.LINES_PER_BLOCK", 3)
    records = ["h,i", 'a,"b', 'c""', "", 'd",e', "f,g", '"x', "1", "2", "3", "4", "5", "6", '7"', '"",""', "last,"]
    lines = list(enumerate(records))
    random.Random(3).shuffle(lines)
    found = whole_records(spark.createDataFrame(lines, "line_no long, line string").repartition(4)).collect()
    assert sorted(r["record"] for r in found) == sorted(
        ['a,"b\nc""\n\nd",e', "f,g", '"x\n1\n2\n3\n4\n5\n6\n7"', '"",""', "last,"]
    )
    assert whole_records(spark.createDataFrame([], "line_no long, line string")).count() == 0


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_sites_from_raw_files_equal_a_plain_csv_reader(spark, request, tables):
    data_dir = request.getfixturevalue(tables)

    def records(table):
        lines = spark.read.parquet(f"{data_dir}/{table}.parquet").orderBy("line_no").collect()
        return list(csv.reader(io.StringIO("\n".join(r["line"] for r in lines), newline="")))[1:]

    def ascii_only(text):
        return text.encode("ascii", "ignore").decode()

    expected = [("sf", "", ascii_only(f[0]), ascii_only(f[1]), f[4]) for f in records("sf_racks_csv")]
    expected += [("chi", f[0], ascii_only(f[1]), "", f[5]) for f in records("chi_racks_csv")]
    sites = rack_sites_from_raw_exports(spark, data_dir).collect()
    found = [tuple("" if r[c] is None else str(r[c]) for c in ("city", "site_id", "address", "name", "capacity")) for r in sites]
    assert sorted(found) == sorted(expected)
    with_point = sum("(" in f[8] for f in records("sf_racks_csv")) + sum(f[6] != "" for f in records("chi_racks_csv"))
    assert sum(r["lat"] is not None for r in sites) == with_point
