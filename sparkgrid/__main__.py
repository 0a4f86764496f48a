"""Command line: ``python -m sparkgrid <job> <input> <output> [options]``.

Jobs:
  busiest-sensor     traffic rows -> busiest sensor of the slot (--month, --hour)
  polluted-source    pollution rows -> source with the highest slot total
  daily-average      sensor rows -> file_name,average lines (--feed traffic|pollution,
                     --days to divide by another number than the month's days)
  range-extract      sensor rows -> per-file CSV folders, quarantine and manifest (--from, --to,
                     else the whole of --month)
  traffic-study      traffic rows -> the extract of a date range and a ranking of its sensors
                     by their totals at --hour (--from, --to, else the whole of --month)
  monthly-average    sensor rows -> file_name,month,hour,average lines for --month, all hours
  rebuild-files      traffic rows -> a CSV folder per sensor in time order, and lines moved
  ingest             sensor rows -> typed readings and quarantine
  matrix-multiply    tagged cells -> i,j<TAB>v lines (--dense for the full grid,
                     --shape ROWS COLUMNS for a grid of that size)
  matrix-vector      cells and vector -> b,i,0,<TAB>y lines (input "cells,vector")
  coo-ingest         tagged cells -> operands, quarantine and duplicates
  adjacency-ingest   adjacency lists -> merged nodes and reports
  pagerank           adjacency lists -> round snapshots (--resume to continue, --lines for
                     a folder that gets each round as text)
  power-iteration    cells and start vector -> round snapshots (input "cells,vector",
                     --resume, --lines, --order for the number of rows)

Several inputs are given with commas between them.  Inputs are parquet tables
unless ``--format csv``, ``quoted-csv`` or ``titled-csv`` (sensor files by position, with quoted
fields, or by the names in their first lines) or ``--format text`` (cell lines and
adjacency lists) says otherwise; matrix-multiply and coo-ingest read text by default.
"""

from __future__ import annotations

import argparse
from calendar import monthrange

from sparkgrid.plans import files, graphs, matrices, ranking, sensors, series, study
from sparkgrid.session import build_session
from sparkgrid.sources.tables import POLLUTION, TRAFFIC


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="sparkgrid", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--format", default=None, choices=["parquet", "csv", "quoted-csv", "titled-csv", "text"])
    p.add_argument("--month", default=sensors.MONTH)
    p.add_argument("--hour", type=int, default=sensors.HOUR)
    p.add_argument("--from", dest="lo", default=None, help="first time, as 2014-08-01 00:00:00")
    p.add_argument("--to", dest="hi", default=None, help="last time, included")
    p.add_argument("--days", type=int, default=None)
    p.add_argument("--feed", default="traffic", choices=["traffic", "pollution"])
    p.add_argument("--dense", action="store_true")
    p.add_argument("--shape", type=int, nargs=2, metavar=("ROWS", "COLUMNS"), default=None)
    p.add_argument("--lines", default=None)
    p.add_argument("--order", type=int, default=None)
    p.add_argument("--resume", action="store_true")
    p.add_argument("--master", default=None)
    return p


#: Options that only some jobs use.
JOB_OPTIONS = {
    "lo": {"range-extract", "traffic-study"},
    "hi": {"range-extract", "traffic-study"},
    "days": {"daily-average"},
    "dense": {"matrix-multiply"},
    "shape": {"matrix-multiply"},
    "lines": {"pagerank", "power-iteration"},
    "order": {"power-iteration"},
    "resume": {"pagerank", "power-iteration"},
}


def refuse_unused(a: argparse.Namespace) -> None:
    """Fail if an option was given that the job would ignore."""
    unused = [name for name, jobs in JOB_OPTIONS.items() if getattr(a, name) not in (None, False) and a.job not in jobs]
    if unused:
        names = ", ".join({"lo": "--from", "hi": "--to"}.get(name, f"--{name}") for name in unused)
        raise ValueError(f"{a.job} doesn't use {names}")


def date_range(a: argparse.Namespace) -> tuple[str, str]:
    """First and last time to keep: the given ones, else those of the month."""
    last = monthrange(*map(int, a.month.split("-")))[1]
    return a.lo or f"{a.month}-01 00:00:00", a.hi or f"{a.month}-{last} 23:59:59"


def run(spark, a: argparse.Namespace) -> str:
    """Run one job on an existing session; returns a one-line summary."""
    refuse_unused(a)
    feed = TRAFFIC if a.feed == "traffic" else POLLUTION
    fmt = a.format or "parquet"
    inputs = a.input.split(",")
    if a.job == "busiest-sensor":
        sensors.run_top_sensor_job(spark, inputs, a.output, TRAFFIC, fmt, a.month, a.hour)
    elif a.job == "polluted-source":
        sensors.run_top_sensor_job(spark, inputs, a.output, POLLUTION, fmt, a.month, a.hour)
    elif a.job == "daily-average":
        sensors.run_daily_average_job(spark, inputs, a.output, feed, fmt, a.month, a.hour, a.days)
    elif a.job == "range-extract":
        sensors.run_range_extract_job(spark, inputs, a.output, feed, *date_range(a), fmt)
    elif a.job == "traffic-study":
        study.run_traffic_study_job(spark, inputs, a.output, *date_range(a), a.hour, fmt)
    elif a.job == "monthly-average":
        series.run_monthly_averages_job(spark, inputs, a.output, feed, fmt, tuple(a.month.split(",")))
    elif a.job == "rebuild-files":
        files.run_files_rebuild_job(spark, inputs, a.output, fmt)
    elif a.job == "ingest":
        sensors.run_ingest_job(spark, inputs, f"{a.output}/readings", f"{a.output}/quarantine", feed, fmt)
    elif a.job == "matrix-multiply":
        matrices.run_matrix_multiply_job(spark, inputs, a.output, a.format or "text", a.dense or a.shape is not None, shape=a.shape and tuple(a.shape))
    elif a.job == "matrix-vector":
        matrices.run_matrix_vector_job(spark, *inputs, a.output, input_format=fmt)
    elif a.job == "coo-ingest":
        matrices.run_coo_ingest_job(spark, inputs, a.output, a.format or "text")
    elif a.job == "adjacency-ingest":
        graphs.run_adjacency_ingest_job(spark, inputs, a.output, fmt)
    elif a.job == "pagerank":
        r = ranking.run_pagerank_job(spark, inputs, a.output, fmt, a.lines, resume=a.resume)
        return f"rounds={r.rounds} converged={r.converged} run={r.run}"
    elif a.job == "power-iteration":
        r = ranking.run_power_iteration_job(spark, *inputs, a.output, fmt, a.lines, order=a.order, resume=a.resume)
        return f"rounds={r.rounds} converged={r.converged} run={r.run}"
    else:
        raise ValueError(f"unknown job {a.job!r}")
    return f"{a.job}: written to {a.output}"


def main(argv: list[str] | None = None) -> None:
    a = parser().parse_args(argv)
    spark = build_session(master=a.master)
    try:
        print(run(spark, a))
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
