"""Per-source files: own headers, unchanged fields and order."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from sparkgrid.__main__ import parser, run
from sparkgrid.plans import files, sensors
from sparkgrid.sources.tables import POLLUTION, SCHEMAS, TRAFFIC
from tests.helpers import assert_same, duck


def written(out: str) -> dict[str, list[list[str]]]:
    """Rows of each source; its files follow each other by name."""
    found = {}
    for path in sorted(glob.glob(f"{out}/files/file_name=*/part-*")):
        with open(path, newline="") as f:
            found.setdefault(path.split("file_name=")[1].split("/")[0], []).extend(csv.reader(f))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rebuilt_files_match_sql(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    assert_same(files.traffic_files_rebuild(spark, tables), duck(tables), files.TRAFFIC_FILES_REBUILD_SQL)


def test_rebuilt_files_read_back_the_same(spark, tmp_out):
    # Made-up lines with commas, quotes, padding and empty fields.
    notes = ["OK", 'he said "stop", twice', " padded ", "", "back\\slash\\", '"']
    rows = [(n, "1", "", "3", " 4", f"2014-08-0{k % 3 + 1}T0{k}:00:00", "12 ", str(k), str(k % 2), "old.csv", None) for k, n in enumerate(notes)]
    spark.createDataFrame(rows * 2, SCHEMAS[TRAFFIC.table]).write.parquet(f"{tmp_out}/in")
    run(spark, parser().parse_args(["rebuild-files", f"{tmp_out}/in", f"{tmp_out}/out"]))
    want = {}
    for r in sorted(rows * 2, key=lambda r: (r[5], r[:9])):
        want.setdefault(f"trafficData{r[8]}.csv", [[TRAFFIC.header_time if f == "ts_text" else f for f in TRAFFIC.fields]]).append(list(r[:9]))
    assert written(f"{tmp_out}/out") == want
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_out}/out/moved").collect()] == [("old.csv", 12)]


def test_extract_keeps_own_headers_and_padding(spark, tmp_out):
    os.makedirs(f"{tmp_out}/in")
    for name, title in (("a.csv", "carbon_monoxide"), ("b.csv", "co")):
        with open(f"{tmp_out}/in/{name}", "w") as f:
            f.write(f"ozone,particullate_matter,{title},so2,no2,longitude,latitude,timestamp\n")
            f.write("1,2, 3 ,4,5,6.0,7.0,2014-08-02 08:00:00\n1,2,3,4,5,6.0,7.0,2014-10-02 08:00:00\n")
    sensors.run_range_extract_job(spark, f"{tmp_out}/in", f"{tmp_out}/out", POLLUTION, input_format="csv")
    for name, title in (("a.csv", "carbon_monoxide"), ("b.csv", "co")):
        header, row = written(f"{tmp_out}/out")[name]
        assert header[2] == title and row[2] == " 3 "


def test_number_of_files_follows_the_sources_not_the_tasks(spark, sf_small, tmp_out):
    raw = spark.read.parquet(f"{sf_small}/traffic_readings.parquet").repartition(40)
    raw.write.parquet(f"{tmp_out}/in")
    sensors.run_range_extract_job(spark, f"{tmp_out}/in", f"{tmp_out}/out")
    sources = raw.select(F.count_distinct("file_name")).first()[0]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(glob.glob(f"{tmp_out}/out/files/*/part-*")) <= sources + parts
