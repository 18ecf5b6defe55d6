"""CSV exports: missing values, types and texts that need quotes."""

import pytest
from pyspark.errors import AnalysisException

from cargolens.sources.files import csv_scan, csv_scan_dates


def test_csv_types_follow_the_values_that_are_left(spark, scratch):
    with open(f"{scratch}/export.csv", "w", encoding="utf-8", newline="") as f:
        f.write('id,weight,note,day,unused\n'
                'a,NA,"one, ""two""\nthree",1/6/20,-\n'
                'b,-2.5e1, padded ,bad,""\n'
                'c,-,Ü-,null,N/A\n'
                'd,.5,12,NaN,nan\n')
    table = csv_scan(spark, f"{scratch}/export.csv")
    assert [t for _, t in table.dtypes] == ["string", "double", "string", "string", "double"]
    assert sorted(tuple(r) for r in table.collect()) == [
        ("a", None, 'one, "two"\nthree', "1/6/20", None), ("b", -25.0, " padded ", "bad", None),
        ("c", None, "Ü-", None, None), ("d", 0.5, "12", None, None)]
    days = {r["id"]: str(r["day"]) for r in csv_scan_dates(spark, f"{scratch}/export.csv", ["day"]).collect()}
    assert days == {"a": "2020-01-06", "b": "None", "c": "None", "d": "None"}


def test_missing_csv_is_named(spark, scratch):
    with pytest.raises(AnalysisException, match="absent.csv"):
        csv_scan(spark, f"{scratch}/absent.csv")
