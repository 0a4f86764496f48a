"""PageRank and power iteration against plain-Python loops and worked examples."""

import math
import os
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from sparkgrid.__main__ import parser, run
from sparkgrid.operators import graph
from sparkgrid.plans import ranking
from sparkgrid.sources.text import read_coo_text

WS = " \t\r\n"


def brute_pagerank(rows, tol=0.01, max_rounds=100):
    """Plain-Python undamped PageRank with retained rank on nodes without links."""
    links = defaultdict(list)
    for node, nbrs in rows:
        links[node.strip(WS)].extend(x.strip(WS) for x in nbrs)
    declared = set(links)
    allnodes = declared | {d for v in links.values() for d in v}
    n = len(declared)
    rank = {v: (1.0 if v in declared else 0.0) for v in allnodes}
    history = []
    for t in range(1, max_rounds + 1):
        new = {v: 0.0 for v in allnodes}
        for u, out in links.items():
            for v in out:
                new[v] += rank[u] / len(out)
        for v in allnodes:
            if not links.get(v):
                new[v] += rank[v]
        d = sum(math.floor(1000 * abs(new[v] - rank[v])) for v in allnodes) / 1000 / n
        rank = new
        history.append(d)
        if d < tol:
            return rank, t, True, history
    return rank, max_rounds, False, history


def brute_power(cells, start, tol=0.01, first_test=2, max_rounds=21):
    m = defaultdict(float)
    for i, j, w in cells:
        m[(i, j)] += w
    nodes = {i for i, _ in m} | {j for _, j in m} | {i for i, _ in start}
    x = {v: 0.0 for v in nodes}
    for i, v in start:
        x[i] += v
    n = len(nodes)
    for t in range(1, max_rounds + 1):
        y = {v: 0.0 for v in nodes}
        for (i, j), w in m.items():
            y[i] += w * x[j]
        d = sum(math.floor(1000 * abs(y[v] - x[v])) for v in nodes) / 1000 / n
        x = y
        if t >= first_test and d < tol:
            return x, t, True
    return x, max_rounds, False


def _links_df(spark, rows):
    return spark.createDataFrame(rows, "node string, neighbors array<string>")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pagerank_matches_brute_force(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    rows = duckdb.sql(f"SELECT node, neighbors FROM '{tables}/link_lists.parquet'").fetchall()
    want, rounds, conv, _ = brute_pagerank(rows)
    got = {r["node"]: r for r in ranking.adjacency_pagerank(spark, tables).collect()}
    assert set(got) == set(want)
    for v, r in want.items():
        assert got[v]["rank"] == pytest.approx(r, rel=1e-9, abs=1e-9)
        assert got[v]["rounds"] == rounds and got[v]["converged"] == conv


def test_sample_graph_stops_at_round_eight(spark, tmp_out):
    rows = [("1", ["2", "3", "4"]), ("2", ["3", "4"]), ("3", ["1"]), ("4", ["1", "3"])]
    res = ranking.run_pagerank(spark, _links_df(spark, rows), tmp_out)
    assert res.rounds == 8 and res.converged
    got = {r["node"]: r["rank"] for r in res.state.collect()}
    for node, val in {"1": 1.546875, "2": 0.519675926, "3": 1.159143519, "4": 0.774305556}.items():
        assert got[node] == pytest.approx(val, abs=1e-8)
    hist = {r["round"]: r for r in res.history().collect()}
    assert hist[1]["delta"] == pytest.approx(0.41625, abs=1e-3)
    assert hist[8]["delta"] == pytest.approx(0.007, abs=1e-3)
    assert all(h["total"] == pytest.approx(4.0) for h in hist.values())


def test_target_only_node_keeps_rank(spark, tmp_out):
    res = ranking.run_pagerank(spark, _links_df(spark, [("1", ["2"]), ("2", ["3"])]), tmp_out)
    got = {r["node"]: r["rank"] for r in res.state.collect()}
    assert got == {"1": 0.0, "2": 0.0, "3": 2.0} and res.rounds == 3 and res.converged


def test_node_without_links_keeps_rank(spark, tmp_out):
    res = ranking.run_pagerank(spark, _links_df(spark, [("1", ["2"]), ("2", [])]), tmp_out)
    got = {r["node"]: r["rank"] for r in res.state.collect()}
    assert got == {"1": 0.0, "2": 2.0} and res.rounds == 2


def test_periodic_graph_hits_the_cap(spark, tmp_out):
    rows = [("1", ["2", "3"]), ("2", ["1"]), ("3", ["1"])]
    res = ranking.run_pagerank(spark, _links_df(spark, rows), tmp_out, max_rounds=12)
    assert res.rounds == 12 and not res.converged


def test_several_rounds_in_one_job_give_the_same_ranks(spark, data_root, tmp_out):
    links = spark.read.parquet(os.path.join(data_root, "sf0.001", "link_lists.parquet"))
    ranks = []
    for size in (1, 5):
        res = ranking.run_pagerank(spark, links, f"{tmp_out}/{size}", tol=-1, max_rounds=7, rounds_per_write=size)
        assert res.rounds == 7
        ranks.append({r["node"]: r["rank"] for r in res.state.collect()})
    assert ranks[0] == ranks[1]


def _fixed_point(spark, folder, rows):
    _links_df(spark, rows).write.parquet(f"{folder}/link_lists.parquet")
    return {r["node"]: r for r in ranking.pagerank_fixed_point_check(spark, folder).collect()}


def test_fixed_point_is_found_after_many_rounds(spark, tmp_out):
    # A tenth of the rank of 1 leaves it in each round.
    got = _fixed_point(spark, tmp_out, [("1", ["1"] * 9 + ["2"])])
    assert got["1"]["fixed_point"] and got["1"]["rounds"] > 100
    assert got["2"]["rank"] == pytest.approx(1.0, abs=1e-4)


def test_ranks_that_go_round_have_no_fixed_point(spark, tmp_out):
    got = _fixed_point(spark, tmp_out, [("1", ["2"]), ("2", ["3"]), ("3", ["1"]), ("4", ["1"])])
    assert got["1"]["fixed_point"] is False


def test_foreseeable_rounds_are_passed_over(spark, tmp_out):
    # Rank leaves two nodes slowly, and one of them also feeds a node in between.
    rows = [("1", ["1"] * 19 + ["2"]), ("2", ["2"] * 9 + ["3"]), ("3", ["4", "1"]), ("4", [])]
    res = ranking.run_pagerank(
        spark, _links_df(spark, rows), tmp_out, tol=1e-6, max_rounds=None,
        stop_on="max_change", rounds_per_write=8, leaps=True,
    )
    want, _, _, _ = brute_pagerank(rows, tol=-1, max_rounds=res.rounds)
    assert {r["node"]: r["rank"] for r in res.state.collect()} == pytest.approx(want, abs=1e-5)
    assert res.converged and res.rounds > 500 and len(res.store.completed_rounds(res.run)) < 15


def test_passing_over_rounds_keeps_ranks_that_go_round(spark, tmp_out):
    # Rank flows into a ring of three, where it goes round for ever.
    got = _fixed_point(spark, tmp_out, [("1", ["1", "2"]), ("2", ["3"]), ("3", ["4"]), ("4", ["2"]), ("5", ["2"])])
    assert got["2"]["fixed_point"] is False
    assert sum(r["rank"] for r in got.values()) == pytest.approx(5.0)


def test_repeated_entries_add_shares(spark, tmp_out):
    rows = [("1", ["2", "2", "3"]), ("2", ["1"]), ("3", ["3"])]
    res = ranking.run_pagerank(spark, _links_df(spark, rows), tmp_out, max_rounds=1)
    got = {r["node"]: r["rank"] for r in res.state.collect()}
    assert got["1"] == pytest.approx(1.0) and got["2"] == pytest.approx(2 / 3)
    assert got["3"] == pytest.approx(4 / 3)


def test_resume_after_stop_gives_same_answer(spark, data_root, tmp_out):
    tables = os.path.join(data_root, "sf0.001")
    links = spark.read.parquet(f"{tables}/link_lists.parquet")
    full = ranking.run_pagerank(spark, links, tmp_out + "/full")
    part = ranking.run_pagerank(spark, links, tmp_out + "/part", stop_after=2)
    assert part.rounds == 2 and not part.finished
    resumed = ranking.resume_pagerank(spark, links, tmp_out + "/part")
    assert resumed.run == part.run and resumed.rounds == full.rounds
    a = {r["node"]: r["rank"] for r in full.state.collect()}
    b = {r["node"]: r["rank"] for r in resumed.state.collect()}
    assert a == b


def _cells(spark, m):
    rows = [(i, j, float(w)) for i, row in enumerate(m) for j, w in enumerate(row) if w]
    return spark.createDataFrame(rows, "i bigint, j bigint, w double")


def test_power_iteration_sample(spark, tmp_out):
    m = [[0, 0, 1, 0.5], [0.33, 0, 0, 0], [0.33, 0.5, 0, 0.5], [0.33, 0.5, 0, 0]]
    start = spark.createDataFrame([(i, 1.0) for i in range(4)], "i bigint, v double")
    res = ranking.run_power_iteration(spark, _cells(spark, m), start, tmp_out)
    assert res.rounds == 8 and res.converged
    got = {r["i"]: r["x"] for r in res.state.collect()}
    for i, val in enumerate([1.505582657, 0.502691929, 1.124072606, 0.749896971]):
        assert got[i] == pytest.approx(val, abs=1e-8)
    hist = {r["round"]: r["delta"] for r in res.history().collect()}
    assert hist[1] is None and hist[2] == pytest.approx(0.2085, abs=1e-3)


def test_power_iteration_diverges_to_cap(spark, tmp_out):
    start = spark.createDataFrame([(i, 1.0) for i in range(4)], "i bigint, v double")
    res = ranking.run_power_iteration(spark, _cells(spark, [[1] * 4] * 4), start, tmp_out)
    assert res.rounds == 21 and not res.converged
    assert all(r["x"] == 4.0**21 for r in res.state.collect())


def test_fast_growing_vector_runs_all_rounds(spark, tmp_out):
    start = spark.createDataFrame([(i, 1.0) for i in range(10)], "i bigint, v double")
    res = ranking.run_power_iteration(spark, _cells(spark, [[1] * 10] * 10), start, tmp_out)
    assert res.rounds == 21 and not res.converged
    assert all(r["x"] == pytest.approx(1e21) for r in res.state.collect())


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def _job(spark, *args):
    return run(spark, parser().parse_args(args))


def test_command_line_reads_text_graphs_and_vectors(spark, tmp_out):
    graph_file = _write(tmp_out, "graph.txt", "1\t2\t3\t4\n2\t3\t4\n3\t1\n4\t1\t3\n")
    assert _job(spark, "pagerank", graph_file, tmp_out + "/pr", "--format", "text").startswith("rounds=8 converged=True")
    m = [[0, 0, 1, 0.5], [0.33, 0, 0, 0], [0.33, 0.5, 0, 0.5], [0.33, 0.5, 0, 0]]
    cells = _write(tmp_out, "m.txt", "".join(f"a,{i},{j},{w}\n" for i, row in enumerate(m) for j, w in enumerate(row)))
    start = _write(tmp_out, "x.txt", "".join(f"b,{i},0,1\n" for i in range(4)))
    summary = _job(spark, "power-iteration", f"{cells},{start}", tmp_out + "/pi", "--format", "text")
    assert summary.startswith("rounds=8 converged=True")
    # A product's output is the next product's vector.
    _job(spark, "matrix-vector", f"{cells},{start}", tmp_out + "/y1", "--format", "text")
    _job(spark, "matrix-vector", f"{cells},{tmp_out}/y1", tmp_out + "/y2", "--format", "text")
    y = [1.0] * 4
    for _ in range(2):
        y = [sum(w * x for w, x in zip(row, y, strict=True)) for row in m]
    got = {r["i"]: r["v"] for r in read_coo_text(spark, tmp_out + "/y2", "double").collect()}
    assert [got[i] for i in range(4)] == pytest.approx(y)
    with pytest.raises(ValueError):
        _job(spark, "pagerank", graph_file, tmp_out + "/no", "--format", "csv")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_power_iteration_matches_brute_force(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    cells = duckdb.sql(f"SELECT i, j, w FROM '{tables}/transition_cells.parquet'").fetchall()
    start = duckdb.sql(f"SELECT i, v FROM '{tables}/start_vector.parquet'").fetchall()
    want, rounds, conv = brute_power(cells, start)
    got = {r["i"]: r for r in ranking.matrix_power_iteration(spark, tables).collect()}
    assert set(got) == set(want)
    for i, x in want.items():
        assert got[i]["x"] == pytest.approx(x, rel=1e-9, abs=1e-12)
        assert got[i]["rounds"] == rounds and got[i]["converged"] == conv


def test_transition_iteration_agrees_with_pagerank(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rows = duckdb.sql(f"SELECT node, neighbors FROM '{tables}/link_lists.parquet'").fetchall()
    agree = ranking.transition_pagerank_agreement(spark, tables).collect()
    for t in (1, 2, 3):
        want, _, _, _ = brute_pagerank(rows, tol=-1, max_rounds=t)
        got = {r["node"]: r["x"] for r in agree if r["round"] == t}
        assert set(got) == set(want)
        for v, r in want.items():
            assert got[v] == pytest.approx(r, rel=1e-9, abs=1e-9)


def test_contributions_are_partition_independent(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    lines = graph.clean_lines(spark.read.parquet(f"{tables}/link_lists.parquet"))
    nodes = graph.nodes(lines)
    routes = graph.routes(lines, nodes)
    a = graph.rank_round(routes, graph.initial_ranks(nodes))
    b = graph.rank_round(routes.repartition(3), graph.initial_ranks(nodes).repartition(2))
    ra = {r["node"]: r["rank"] for r in a.collect()}
    rb = {r["node"]: r["rank"] for r in b.collect()}
    assert ra.keys() == rb.keys()
    assert all(ra[k] == pytest.approx(rb[k]) for k in ra)
    assert sum(ra.values()) == pytest.approx(nodes.where(F.col("declared")).count())


def test_sink_mode_sends_rank_of_empty_lists_to_the_empty_node(spark, tmp_out):
    res = ranking.run_pagerank(spark, _links_df(spark, [("1", ["2"]), ("2", [])]), tmp_out, dangling="sink")
    got = {r["node"]: r["rank"] for r in res.state.collect()}
    assert got == {"1": 0.0, "2": 0.0, "": 2.0} and res.converged
