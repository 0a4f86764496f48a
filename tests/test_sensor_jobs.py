"""Sensor jobs on small CSV files built here (made-up rows) and edge cases of the rules."""

import os

import pytest
from pyspark.sql import functions as F

from sparkgrid.functions.text import decimal_text, in_slot, integer_text, lenient_timestamp, strict_timestamp
from sparkgrid.operators import slots
from sparkgrid.plans import sensors
from sparkgrid.sources.tables import POLLUTION, TRAFFIC
from sparkgrid.sources.text import read_header_csv

TRAFFIC_HEADER = "state,travel_time_mean,speed_mean,segment_ref,travel_time_median,TIMESTAMP,vehicle_count,entry_seq,report_id"
# Invented traffic rows: (file, time, count, sensor).
TRAFFIC_ROWS = [
    ("t10.csv", "2014-07-31T08:00:00", "99", "10"),
    ("t10.csv", "2014-08-01T00:00:00", "99", "10"),
    ("t10.csv", "2014-08-01T08:00:00", "20", "10"),
    ("t10.csv", "2014-08-31T08:59:59", "11", "10"),
    ("t10.csv", "2014-08-31T23:59:59", "99", "10"),
    ("t9.csv", "2014-08-15T07:59:59", "99", "9"),
    ("t9.csv", "2014-08-15T08:30:00", "31", "9"),
    ("t9.csv", "2014-08-15T09:00:00", "99", "9"),
    ("t7.csv", "2014-09-01T08:00:00", "99", "7"),
]
POLLUTION_HEADER = "ozone,particulates,carbon_monoxide,sulfure_dioxide,nitrogen_dioxide,longitude,latitude,timestamp"
# Invented pollution rows: (file, time, measure); the last has the wrong separator.
POLLUTION_ROWS = [
    ("pollutionData100.csv", "2014-08-01 08:00:00", "40"),
    ("pollutionData100.csv", "2014-08-02 08:55:00", "60"),
    ("pollutionData200.csv", "2014-08-01 08:05:00", "70"),
    ("pollutionData200.csv", "2014-08-01T08:10:00", "500"),
]


def _write_csv(folder, rows_by_file, header):
    os.makedirs(folder, exist_ok=True)
    for name, lines in rows_by_file.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(header + "\n" + "".join(line + "\n" for line in lines))


@pytest.fixture()
def traffic_dir(tmp_out):
    by_file = {}
    for fname, ts, count, sensor in TRAFFIC_ROWS:
        by_file.setdefault(fname, []).append(f"x,x,x,x,x,{ts},{count},x,{sensor}")
    folder = os.path.join(tmp_out, "traffic")
    _write_csv(folder, by_file, TRAFFIC_HEADER)
    return folder


@pytest.fixture()
def pollution_dir(tmp_out):
    by_file = {}
    for fname, ts, value in POLLUTION_ROWS:
        by_file.setdefault(fname, []).append(f"x,x,{value},x,x,x,x,{ts}")
    folder = os.path.join(tmp_out, "pollution")
    _write_csv(folder, by_file, POLLUTION_HEADER)
    return folder


def _lines(spark, path):
    return sorted(r[0] for r in spark.read.text(path).collect())


def test_busiest_sensor_job_on_csv(spark, traffic_dir, tmp_out):
    out = os.path.join(tmp_out, "busiest")
    sensors.run_top_sensor_job(spark, traffic_dir, out, TRAFFIC, input_format="csv")
    assert _lines(spark, out + "/result") == ["10\t31"]
    with pytest.raises(FileExistsError):
        sensors.run_top_sensor_job(spark, traffic_dir, out, TRAFFIC, input_format="csv")


def test_busiest_sensor_with_nothing_in_slot(spark, traffic_dir, tmp_out):
    out = os.path.join(tmp_out, "busiest7")
    sensors.run_top_sensor_job(spark, os.path.join(traffic_dir, "t7.csv"), out, TRAFFIC, input_format="csv")
    assert _lines(spark, out + "/result") == ["\t0"]


def test_pollution_top_source_on_csv(spark, pollution_dir, tmp_out):
    out = os.path.join(tmp_out, "polluted")
    sensors.run_top_sensor_job(spark, pollution_dir, out, POLLUTION, input_format="csv")
    assert _lines(spark, out + "/result") == ["100.csv\t100"]


def test_daily_averages_on_csv(spark, traffic_dir, pollution_dir):
    raw = sensors.load_raw(spark, traffic_dir, TRAFFIC, "csv")
    got = {r["file_name"]: r["average"] for r in slots.period_average(raw, TRAFFIC).collect()}
    assert got == {"t10.csv": 1.0, "t9.csv": 1.0, "t7.csv": 0.0}
    raw = sensors.load_raw(spark, pollution_dir, POLLUTION, "csv")
    got = {r["file_name"]: r["average"] for r in slots.period_average(raw, POLLUTION).collect()}
    assert got == {"pollutionData100.csv": 3.23, "pollutionData200.csv": 2.26}


def test_range_extract_job(spark, traffic_dir, tmp_out):
    out = os.path.join(tmp_out, "extract")
    sensors.run_range_extract_job(spark, traffic_dir, out, TRAFFIC, input_format="csv")
    manifest = {r["file_name"]: (r["rows"], r["kept"]) for r in spark.read.parquet(out + "/manifest").collect()}
    assert manifest == {"t10.csv": (5, 4), "t9.csv": (3, 3), "t7.csv": (1, 0)}
    back = read_header_csv(spark, out + "/files/*")
    assert back.count() == 7
    assert set(back.columns) >= {"TIMESTAMP", "vehicle_count", "report_id"}


def test_header_csv_reader_matches_by_name(spark, tmp_out):
    folder = os.path.join(tmp_out, "mixed")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("TIMESTAMP,vehicle_count\n2014-08-01T08:00:00,5\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("vehicle_count,TIMESTAMP\n7,2014-08-01T08:05:00\n,2014-08-01T08:10:00\n")
    got = sorted(tuple(r) for r in read_header_csv(spark, folder, ["TIMESTAMP", "vehicle_count"]).collect())
    assert got == [
        ("2014-08-01T08:00:00", "5", "a.csv"),
        ("2014-08-01T08:05:00", "7", "b.csv"),
        ("2014-08-01T08:10:00", "", "b.csv"),
    ]


def test_tie_goes_to_smallest_key_and_no_wrap(spark):
    totals = spark.createDataFrame([("9", 18), ("10", 18), ("a", -5)], "k string, total bigint")
    assert slots.top_group(totals, "k", "total").collect()[0] == ("10", 18)
    neg = spark.createDataFrame([("a", -5)], "k string, total bigint")
    assert tuple(slots.top_group(neg, "k", "total").collect()[0]) == ("", 0)
    rows = spark.createDataFrame(
        [("r", "2014-08-01T08:00:00", "2147483647"), ("r", "2014-08-01T08:01:00", "1")],
        "report_id string, ts_text string, vehicle_count string",
    )
    got = slots.slot_totals(rows.withColumn("file_name", F.lit("f")), TRAFFIC).collect()
    assert got[0]["total"] == 2147483648


def test_text_rules(spark):
    df = spark.createDataFrame(
        [
            ("2014-08-99T08:00:00", " 12", "12.0"),
            ("2014-08-01T08:00:00Z", "-3", "NA"),
            ("2014-08-01T08:00:00\n", "99999999999999999999", ""),
            ("2014-09-31 08:00:00", "12", "-"),
            ("2014-08-31 23:59:59.5", "0012", " 7 "),
        ],
        "t string, i string, d string",
    )
    rows = df.select(
        in_slot("t", "2014-08", 8, "T").alias("slot"),
        integer_text("i").alias("i"),
        decimal_text("d").alias("d"),
        strict_timestamp("t", "T").isNotNull().alias("strict"),
        lenient_timestamp("t").isNotNull().alias("lenient"),
    ).collect()
    assert [r["slot"] for r in rows] == [True, False, False, False, False]
    assert [r["i"] for r in rows] == [None, -3, None, 12, 12]
    assert [r["d"] for r in rows] == [12.0, None, None, None, 7.0]
    assert [r["strict"] for r in rows] == [False, False, False, False, False]
    assert [r["lenient"] for r in rows] == [False, False, True, False, True]


def test_command_line_jobs(spark, data_root, tmp_out):
    from sparkgrid.__main__ import parser, run

    tables = os.path.join(data_root, "sf0.001")
    out = os.path.join(tmp_out, "cli-busiest")
    run(spark, parser().parse_args(["busiest-sensor", f"{tables}/traffic_readings.parquet", out]))
    want = sensors.busiest_traffic_sensor(spark, tables).first()
    assert _lines(spark, out + "/result") == [f"{want['report_id']}\t{want['total']}"]
    summary = run(spark, parser().parse_args(["pagerank", f"{tables}/link_lists.parquet", os.path.join(tmp_out, "pr")]))
    assert summary.startswith("rounds=") and "converged=True" in summary
    with pytest.raises(ValueError):
        run(spark, parser().parse_args(["no-such-job", "a", "b"]))
