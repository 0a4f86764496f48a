"""The traffic study on small files that the test makes up."""

import os

import pytest

from sparkgrid.__main__ import parser, run
from sparkgrid.plans import sensors
from sparkgrid.sources.tables import TRAFFIC
from sparkgrid.sources.text import read_header_csv

TITLES = "state,travel_time_mean,speed_mean,segment_ref,travel_time_median,TIMESTAMP,vehicle_count,entry_seq,report_id"


@pytest.fixture()
def folder(tmp_out):
    path = os.path.join(tmp_out, "files")
    os.makedirs(path)
    files = {
        "a.csv": [TITLES, '"OK, ""new""",1,2,3,4,2014-08-18T08:00:00,5,1,a', "OK,1,2,3,4,2014-08-19T08:59:59,7,2,a", "OK,1,2,3,4,2014-08-20T08:00:00,9,3,a"],
        "b.csv": ["report_id,vehicle_count,TIMESTAMP", "b,40,2014-08-18T08:30:00", "b,1,2014-08-18T09:00:00"],
        "c.csv": ["TIMESTAMP,vehicle_count,report_id", "2014-01-01T08:00:00,3,c"],
    }
    for name, lines in files.items():
        with open(os.path.join(path, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    return path


def test_study_extracts_and_ranks_by_given_dates(spark, folder, tmp_out):
    out = os.path.join(tmp_out, "study")
    dates = ["--from", "2014-08-18 00:00:00", "--to", "2014-08-19 23:59:59"]
    run(spark, parser().parse_args(["traffic-study", folder, out, "--format", "titled-csv", *dates]))
    ranking = sorted(tuple(r) for r in spark.read.parquet(f"{out}/ranking").collect())
    assert ranking == [(1, "b", 40, 20.0), (2, "a", 12, 6.0)]
    manifest = {r.file_name: (r.rows, r.kept) for r in spark.read.parquet(f"{out}/manifest").collect()}
    assert manifest == {"a.csv": (3, 2), "b.csv": (2, 2), "c.csv": (1, 0)}
    lines = [r.value for r in spark.read.text(f"{out}/files/file_name=a.csv").collect()]
    assert lines[0] == TITLES and len(lines) == 3
    back = sensors.load_raw(spark, f"{out}/files/file_name=a.csv", TRAFFIC, "quoted-csv")
    assert sorted(r.vehicle_count for r in back.collect()) == ["5", "7", "vehicle_count"]
    assert back.where("state = 'OK, \"new\"'").count() == 1


def test_extract_follows_the_month(spark, folder, tmp_out):
    out = os.path.join(tmp_out, "january")
    run(spark, parser().parse_args(["range-extract", folder, out, "--format", "titled-csv", "--month", "2014-01"]))
    assert {r.file_name: r.kept for r in spark.read.parquet(f"{out}/manifest").collect()} == {"a.csv": 0, "b.csv": 0, "c.csv": 1}


def test_columns_default_to_those_of_any_file(spark, folder):
    found = read_header_csv(spark, folder)
    assert set(found.columns) == {*TITLES.split(","), "file_name"}
    assert found.where("file_name = 'b.csv' AND state IS NULL").count() == 2
