"""Matrix samples, text round trips, keyed upserts, bucketed gaps and sessions,
and plan shape checks."""

import os

import pytest
from pyspark.sql import functions as F

from sparkgrid.operators import graph, matrix, timeline
from sparkgrid.operators.upsert import CuratedTable
from sparkgrid.plans import ranking, readings, sensors
from sparkgrid.sources import sinks
from sparkgrid.sources.text import parse_adjacency_lines, parse_coo_lines, parse_rank_state_lines
from tests.helpers import duck, rows_of, sql_rows


def _cells(spark, rows):
    return spark.createDataFrame(rows, "tag string, i bigint, j bigint, v bigint")


def _dense(rows):
    return {(r["i"], r["j"]): r["v"] for r in rows}


def test_sample_product(spark):
    a = [[0, -1, 2], [4, 11, 2]]
    b = [[3, -1], [1, 2], [6, 1]]
    cells = [("a", i, j, v) for i, r in enumerate(a) for j, v in enumerate(r)]
    cells += [(" b", i, j, v) for i, r in enumerate(b) for j, v in enumerate(r)]
    cells += [("A", 0, 0, 100), ("c", 0, 0, 7)]
    A, B = matrix.operands(_cells(spark, cells))
    got = _dense(matrix.multiply(A, B).collect())
    assert got == {(0, 0): 11, (0, 1): 0, (1, 0): 35, (1, 1): 20}


def test_dense_grid_adds_unpaired_cells(spark):
    A, B = matrix.operands(_cells(spark, [("a", 0, 0, 2), ("b", 1, 1, 3)]))
    assert matrix.multiply(A, B).count() == 0
    got = _dense(matrix.dense_multiply(A, B).collect())
    # The shape comes from the data: 1 + largest row of A by 1 + largest column of B.
    assert got == {(0, 0): 0, (0, 1): 0}


def test_repeated_cells_are_summed(spark):
    A, B = matrix.operands(_cells(spark, [("a", 0, 0, 2), ("a", 0, 0, 2), ("b", 0, 0, 5)]))
    assert _dense(matrix.multiply(A, B).collect()) == {(0, 0): 20}


def test_duplicates_can_be_refused(spark):
    cells = _cells(spark, [("a", 0, 0, 2), ("a", 0, 0, 2), ("b", 0, 0, 5)])
    A, B = matrix.operands(cells, duplicates="error")
    with pytest.raises(Exception):
        matrix.multiply(A, B).collect()


def test_overflow_fails_instead_of_wrapping(spark):
    big = 2**62
    A, B = matrix.operands(_cells(spark, [("a", 0, 0, big), ("b", 0, 0, 4)]))
    with pytest.raises(Exception):
        matrix.multiply(A, B).collect()


def test_identity_and_transpose_properties(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    A, B = matrix.operands(spark.read.parquet(f"{tables}/int_cells.parquet"))
    n = A.agg(F.max("k")).first()[0] + 1
    eye = spark.range(n).select(F.col("id").alias("k"), F.col("id").alias("j"), F.lit(1).cast("long").alias("bv"))
    same = matrix.multiply(A, eye)
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, A.select("i", F.col("k").alias("j"), "av").collect()))
    ab = {(r["i"], r["j"]): r["v"] for r in matrix.multiply(A, B).collect()}
    bt = B.select(F.col("j").alias("i"), F.col("k"), F.col("bv").alias("av"))
    at = A.select(F.col("k"), F.col("i").alias("j"), F.col("av").alias("bv"))
    btat = {(r["j"], r["i"]): r["v"] for r in matrix.multiply(bt, at).collect()}
    assert ab == btat


def test_coo_lines_round_trip(spark, tmp_out):
    cells = spark.createDataFrame([(0, 1, 35), (11, 0, -2), (1, 10, 0)], "i bigint, j bigint, v bigint")
    path = os.path.join(tmp_out, "coo")
    sinks.write_lines(sinks.coo_lines(cells), path)
    back = parse_coo_lines(spark.read.text(path))
    assert sorted(map(tuple, back.collect())) == sorted(("b", *r) for r in map(tuple, cells.collect()))


def test_rank_state_round_trip_keeps_null_and_empty_apart(spark, tmp_out):
    state = spark.createDataFrame(
        [("1", 1.0e-4, ["2", "2", "3"]), ("2", 1 / 3, []), ("3", 2.5, None)],
        "node string, rank double, neighbors array<string>",
    )
    path = os.path.join(tmp_out, "state")
    sinks.write_lines(sinks.rank_state_lines(state), path)
    back = {r["node"]: (r["rank"], r["neighbors"]) for r in parse_rank_state_lines(spark.read.text(path)).collect()}
    assert back == {"1": (1.0e-4, ["2", "2", "3"]), "2": (1 / 3, []), "3": (2.5, None)}


def test_adjacency_lines(spark):
    lines = spark.createDataFrame([("1\t2\t3",), ("2\t",), ("3",)], "value string")
    got = {r["node"]: r["neighbors"] for r in parse_adjacency_lines(lines).collect()}
    assert got == {"1": ["2", "3"], "2": [], "3": []}


def test_merged_adjacency_trims_and_merges(spark):
    # Made-up adjacency lines with padded ids and a node on two lines.
    links = spark.createDataFrame(
        [("1 ", ["2\r", " 3", "2"]), ("1", ["1"]), ("4", [])], "node string, neighbors array<string>"
    )
    merged = {r["node"]: r for r in graph.merged_adjacency(graph.clean_lines(links)).collect()}
    assert sorted(merged["1"]["neighbors"]) == ["1", "2", "2", "3"]
    assert merged["1"]["links"] == 4 and merged["1"]["lines"] == 2
    assert merged["4"]["links"] == 0
    nodes = {r["node"]: (r["links"], r["declared"]) for r in graph.nodes(graph.clean_lines(links)).collect()}
    assert nodes == {"1": (4, True), "4": (0, True), "2": (0, False), "3": (0, False)}


@pytest.mark.parametrize("layout", ["copy_on_write", "merge_on_read"])
def test_upsert_equals_dedup_whatever_the_order(spark, data_root, tmp_out, layout):
    tables = os.path.join(data_root, "sf0.001")
    valid = sensors.traffic_readings_ingest(spark, tables).withColumn("part", F.pmod(F.hash("received_at"), F.lit(3)))
    want = sorted(map(tuple, readings.sensor_readings_dedup(spark, tables).drop("versions").collect()))
    for order in ([0, 1, 2], [2, 0, 1]):
        table = CuratedTable(spark, os.path.join(tmp_out, f"{layout}{order[0]}"), layout=layout)
        for p in order:
            assert table.merge(f"b{p}", valid.where(F.col("part") == p))
        assert not table.merge(f"b{order[0]}", valid.where(F.col("part") == order[0]))
        assert sorted(map(tuple, table.read().collect())) == want


def _ts(spark, rows):
    return spark.createDataFrame(rows, "k string, ts string, v bigint").withColumn(
        "ts", F.col("ts").cast("timestamp_ntz")
    )


def test_gaps_and_sessions_at_the_boundary(spark):
    df = _ts(
        spark,
        [
            ("s", "2014-08-01 08:00:00", 1),
            ("s", "2014-08-01 08:30:00", 2),
            ("s", "2014-08-01 08:30:00", 3),
            ("s", "2014-08-01 09:00:00.000001", 4),
            ("s", "2014-08-01 12:00:00", 5),
            ("t", "2014-08-01 08:59:00", 6),
        ],
    )
    gaps = timeline.gaps(df.select("k", "ts").distinct(), "k", "ts", 1800).collect()
    assert sorted((g["gap_start"].strftime("%H:%M:%S.%f"), g["gap_end"].strftime("%H:%M:%S.%f")) for g in gaps) == [
        ("08:30:00.000000", "09:00:00.000001"),
        ("09:00:00.000001", "12:00:00.000000"),
    ]
    sess = sorted((r["k"], r["readings"], r["total"]) for r in timeline.sessions(df, "k", "ts", "v", 1800).collect())
    assert sess == [("s", 1, 4), ("s", 1, 5), ("s", 3, 6), ("t", 1, 6)]


def test_sessions_match_sql(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    valid = sensors.traffic_readings_ingest(spark, tables)
    got = timeline.sessions(valid, "report_id", "ts", "vehicle_count", 1800, bucket_seconds=900)
    sql = """
    WITH v AS (SELECT report_id, CAST(ts_text AS TIMESTAMP) AS ts, CAST(vehicle_count AS BIGINT) AS c
               FROM traffic_readings
               WHERE regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND TRY_CAST(ts_text AS TIMESTAMP) IS NOT NULL AND regexp_full_match(vehicle_count, '-?[0-9]+')),
    t AS (SELECT report_id, ts, COUNT(*) n, SUM(c) s FROM v GROUP BY 1, 2),
    m AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000
                    THEN 1 ELSE 0 END st FROM t WINDOW w AS (PARTITION BY report_id ORDER BY ts)),
    g AS (SELECT *, SUM(st) OVER (PARTITION BY report_id ORDER BY ts) sid FROM m)
    SELECT report_id, MIN(ts), MAX(ts), CAST(SUM(n) AS BIGINT), CAST(SUM(s) AS BIGINT) FROM g GROUP BY report_id, sid
    """
    assert rows_of(got) == sql_rows(duck(tables), sql)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_hot_inner_index_is_split(spark):
    a = spark.range(3000).selectExpr("id AS i", "IF(id % 10 = 0, id, 7) AS k", "id AS av")
    b = spark.range(60).selectExpr("IF(id < 40, 7, id) AS k", "id AS j", "id AS bv")
    plain = a.join(b, "k").select("i", "k", "j")
    split = matrix.paired(a, b, most_pairs=10_000)
    assert split.select("i", "k", "j").exceptAll(plain).count() == 0 and split.count() == plain.count()
    assert max(r["count"] for r in split.groupBy("k", "part").count().collect()) < 15_000


def test_round_lines_are_the_next_start_vector(spark, tmp_out):
    with open(f"{tmp_out}/cells", "w") as f:
        f.write("a,0,1,0.5\na, 1,0, 1.0\na,0,0,0.25\nb,0,0,1\nb,1,0,2.5\n")
    source = f"{tmp_out}/cells"
    two = ranking.run_power_iteration_job(spark, source, source, f"{tmp_out}/two", "text", f"{tmp_out}/lines", order=3, max_rounds=2)
    one = ranking.run_power_iteration_job(spark, source, f"{tmp_out}/lines/round=1", f"{tmp_out}/one", "text", order=3, max_rounds=1)
    assert {r.i: r.x for r in one.state.collect()} == {r.i: r.x for r in two.state.collect()} == {0: 0.875, 1: 1.5, 2: 0.0}
    with pytest.raises(ValueError, match="outside"):
        ranking.run_power_iteration_job(spark, source, source, f"{tmp_out}/bad", "text", order=1)


def test_tasks_of_a_product_follow_its_pairs(spark, monkeypatch):
    monkeypatch.setattr(matrix, "PAIRS_TOGETHER", 500)
    a = spark.range(3000).selectExpr("id AS i", "id % 300 AS k", "id AS av")
    b = spark.range(600).selectExpr("id % 300 AS k", "id AS j", "id AS bv")
    made = matrix.paired(a, b).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in made) == 6000 and len(made) > 8


def test_dense_rows_are_filled_across_stretches_of_columns(spark):
    product = spark.createDataFrame([(0, 1, 5), (0, 4, 6), (2, 6, 7)], "i long, j long, v long")
    filled = matrix.filled_rows(product, spark.range(3).toDF("i"), 7, together=3)
    want = {(i, j): 0 for i in range(3) for j in range(7)} | {(0, 1): 5, (0, 4): 6, (2, 6): 7}
    assert filled.count() == 21 and _dense(filled.collect()) == want
