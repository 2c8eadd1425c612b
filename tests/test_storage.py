"""Exports stored as folders of part files, long CSV fields, and outputs that outlive later runs."""

from pyspark.sql import functions as F

from sitescore.functions import csv_fields
from sitescore.plans import ingest
from sitescore.sources import typed_chi_incidents
from sitescore.sources.sinks import replace_parquet
from tests.tables import write_exports


def test_long_quoted_field_is_one_field(spark):
    line = '1,"' + 'a,""b' * 25_000 + '",3'  # a long field made up for this test
    fields = spark.createDataFrame([(line,)], "line string").select(csv_fields("line").alias("f")).first()["f"]
    assert [len(f) for f in fields] == [1, 100_000, 1]


def test_later_ingest_leaves_earlier_result_and_undated_years_are_numbers(spark, sf001, tmp_path):
    first = ingest.sf_ingest_crimes(spark, sf001)
    rows = first.count()
    undated = spark.read.parquet(f"{sf001}/sf_crimes.parquet").limit(5).withColumn("date", F.lit("13/45/2014"))
    undated.write.parquet(str(tmp_path / "undated" / "sf_crimes.parquet"))
    undated.limit(0).write.parquet(str(tmp_path / "empty" / "sf_crimes.parquet"))
    second = ingest.sf_ingest_crimes(spark, str(tmp_path / "undated"))
    assert dict(second.dtypes)["year"] == "int" and second.where("year IS NULL").count() == 5
    assert ingest.sf_ingest_crimes(spark, str(tmp_path / "empty")).count() == 0
    assert first.count() == rows > 0


def test_chi_ingest_keeps_each_line_in_the_one_form_that_its_output_needs(spark, scratch, monkeypatch):
    # lines made up for this test: a header, two equal records, a short line, one without coordinates and none at all
    record = '7,HX1,d,0 W A ST,i,THEFT,"OVER ""$500""",é STREET,,,,,,,,,,2015,,41.88,-87.63,"(41.88, -87.63)"'
    blank = record.replace("41.88,-87.63,", ",,", 1)
    lines = [(0, "ID" + "," * 21), (1, record), (2, record), (3, "é,short"), (4, blank), (5, None)]
    kept, stored = [], []
    monkeypatch.setattr(ingest, "typed_chi_incidents", lambda split: kept.append(split) or typed_chi_incidents(split))
    monkeypatch.setattr(ingest, "replace_parquet", lambda df, path: stored.append(replace_parquet(df, path)) or stored[-1])
    typed = ingest.chi_ingest_crimes(spark, write_exports(spark, scratch, {"chi_crime_lines": lines}))

    row = (7, "0 W A ST", "THEFT", 'OVER "$500"', " STREET", 2015, 41.88, -87.63)
    assert sorted(tuple(r) for r in typed.collect()) == [(1, *row), (2, *row), (5, *[None] * 8)]
    assert sorted(tuple(r) for r in stored[0].collect()) == [
        (0, "header", 22, lines[0][1]), (3, "field_count", 2, "é,short"), (4, "missing_coordinates", 22, blank)
    ]
    assert kept[0].where("line IS NOT NULL AND fields IS NOT NULL").count() == 0
