"""Small fleets and edge cases of the donor rule, from small CSV files written by the test."""

import os
import tempfile

import pytest
from pyspark.sql import Row

from fleetfx.operators import incidents as inc
from fleetfx.schemas import INCIDENTS
from fleetfx.sources.incident_csv import read_incident_csv

# Records made up for the test.  The van's accident was filed before its sale,
# the car was never sold here, and the taxi's first full record is a repair.
FLEET = """70,A,VAN-7,,,,2011-09-14,hail on the roof
71,R,VAN-7,,,,2011-09-30,new roof panel
72,I,VAN-7,Quokka,Hopper,2009,2009-05-02,sold to a bakery
73,I,BUS-2,Wombat,Stretch,2012,2012-01-20,sold to a school
74,A,BUS-2,,,,2013-02-11,slid into a ditch
75,A,BUS-2,,,,2013-02-12,hit again while being towed
76,A,BUS-2,,,,2018-10-01,mirror torn off
77,A,CAR-9,,,,2019-03-03,stone on the windscreen
78,R,TAXI-4,Quokka,Hopper,2009,2015-06-06,new clutch
79,A,TAXI-4,Wombat,,2020,2016-07-07,bumped at a light
"""

# Made-up edge cases of the donor rule, one vehicle per case.
EDGE = """1,A,E1,,,,2020-01-01,no donor
2,A,E2,,,,2020-01-01,accident before donor
3,R,E2,Elm,,2010,2020-02-01,donor is a repair
4,I,E3,Fir,,2011,2020-01-01,first donor
5,A,E3,Gum,,2012,2020-02-01,own values overwritten
6,I,E4,Hazel,,,2020-01-01,make only
7,A,E4,,,2013,2020-02-01,year only
8,I,E5,Ivy,,0,2020-01-01,first donor has year zero
9,A,E5,Ivy,,2014,2020-02-01,later donor is not tried
10,I,,Juniper,,2015,2020-01-01,null vehicle key
11,A,,,,,2020-02-01,null vehicle key
12,I,E6,Koa,,2016,2020-01-01,donor
13,a,E6,,,,2020-02-01,lower case is not an accident
14,,E6,,,,2020-03-01,null type
15,A,E7,Larch,,2017,2020-01-01,repeated row
15,A,E7,Larch,,2017,2020-01-01,repeated row
"""


def _read(spark, text):
    folder = tempfile.mkdtemp(prefix="incidents-")
    with open(os.path.join(folder, "batch.csv"), "w") as fh:
        fh.write(text)
    return read_incident_csv(spark, folder).drop("file_name", "line_no")


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_accidents_of_each_vehicle(spark):
    report = inc.accidents_per_vehicle(_read(spark, FLEET))
    assert _bag(report) == [("Quokka-2009", 1), ("Quokka-2009", 1), ("Wombat-2012", 3)]


def test_accidents_of_each_make_and_year(spark):
    merged = inc.accidents_by_make_year(inc.accidents_per_vehicle(_read(spark, FLEET)))
    assert _bag(merged) == [("Quokka-2009", 2), ("Wombat-2012", 3)]


def test_edge_cases(spark):
    report = inc.accidents_per_vehicle(_read(spark, EDGE))
    assert _bag(report) == [("Elm-2010", 1), ("Fir-2011", 1), ("Juniper-2015", 1), ("Larch-2017", 2)]


def test_empty_make_drops_vehicle(spark):
    # Spark's CSV conventions turn "" into null, so the empty make is built in memory.
    rows = [
        Row(1, "I", "X1", "", None, 2001, None, "empty make donor"),
        Row(2, "A", "X1", "Oak", None, 2002, None, "later donor is not tried"),
        Row(3, "I", "X2", "Oak", None, 2003, None, "donor"),
        Row(4, "A", "X2", None, None, None, None, "accident"),
    ]
    df = spark.createDataFrame(rows, INCIDENTS)
    assert _bag(inc.accidents_per_vehicle(df)) == [("Oak-2003", 1)]
    assert _bag(inc.resolved_vehicles(df).select("vin_number")) == [("X2",)]


def test_overwrite_and_model_untouched(spark):
    df = _read(spark, EDGE)
    out = inc.propagate_make_year(df).where("vin_number = 'E3'").orderBy("incident_id").collect()
    assert [(r.make, r.year) for r in out] == [("Fir", 2011), ("Fir", 2011)]


def test_donor_ties_break_by_make_then_year(spark):
    rows = [
        Row(5, "I", "T1", "Beech", None, 2001, None, "tie"),
        Row(5, "I", "T1", "Ash", None, 2009, None, "tie"),
        Row(5, "I", "T1", "Ash", None, 2002, None, "tie"),
    ]
    df = spark.createDataFrame(rows, INCIDENTS)
    donor = inc.vehicle_donors(df).collect()
    assert [(r.donor_incident_id, r.make, r.year) for r in donor] == [(5, "Ash", 2002)]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_result_independent_of_partitioning(spark, partitions):
    df = _read(spark, EDGE).repartition(partitions)
    report = inc.accidents_per_vehicle(df)
    assert _bag(report) == [("Elm-2010", 1), ("Fir-2011", 1), ("Juniper-2015", 1), ("Larch-2017", 2)]


def test_per_vehicle_and_merged_totals_agree(spark, tables_dir):
    from fleetfx.plans import incident_reports as ir

    per_vehicle = ir.accidents_per_vehicle(spark, tables_dir).agg({"accident_count": "sum"}).first()[0]
    merged = ir.accidents_by_make_year(spark, tables_dir).agg({"accident_count": "sum"}).first()[0]
    assert per_vehicle == merged
