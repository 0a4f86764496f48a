"""Iterative ranking jobs: undamped PageRank over adjacency lists and power
iteration ``x <- M x`` over weighted cells, with round snapshots, history,
resume after a stop, and the reports built on them.

Both loops keep the loop-invariant graph partitioned by its join key and
persisted once, write each round's state through :class:`RoundStore` (which
cuts lineage and makes every round restartable), and bring one row of
measures per round to the driver.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgrid.functions.numeric import stable_sum
from sparkgrid.operators import graph, matrix
from sparkgrid.operators.leaps import change_products, leap
from sparkgrid.operators.rounds import RoundStore
from sparkgrid.operators.slots import top_k
from sparkgrid.operators.walks import surf
from sparkgrid.session import scratch_path
from sparkgrid.sources import sinks
from sparkgrid.sources.tables import read_table
from sparkgrid.sources.text import read_adjacency, read_weights

log = logging.getLogger(__name__)

#: Ranks that differ by less than this from those of an earlier round repeat them.
CYCLE_GAP = 1e-12


@dataclass
class IterationResult:
    """Outcome of an iterative run: where it lives, how it ended, and its state."""

    store: RoundStore
    run: str
    rounds: int
    converged: bool
    finished: bool
    state: DataFrame
    n: int
    value: str
    first_test: int
    cycle: bool = False

    def history(self) -> DataFrame:
        """One row per completed round: ``round, delta, total, nodes, changed``.

        Rebuilt from the snapshots in one grouped job; ``delta`` is null for
        rounds before the first tested one.
        """
        snaps = self.store.read_all_rounds(self.run, self.rounds)
        per = snaps.groupBy(F.col("round").cast("int").alias("round")).agg(
            F.sum("d").alias("d"),
            stable_sum(self.value).alias("total"),
            F.count(F.lit(1)).alias("nodes"),
            F.count_if(F.col("d") >= 1).alias("changed"),
        )
        delta = F.col("d") / F.lit(1000.0) / F.lit(float(self.n)) if self.n else F.lit(0.0)
        return per.select(
            "round",
            F.when(F.col("round") >= self.first_test, delta).cast("double").alias("delta"),
            "total",
            "nodes",
            "changed",
        )


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _persist(df: DataFrame, key: str, n: int) -> DataFrame:
    return df.repartition(n, key).persist(StorageLevel.MEMORY_AND_DISK)


def _start(store: RoundStore, resume: bool) -> tuple[str, int]:
    latest = store.latest_run() if resume else None
    if latest is None:
        return RoundStore.new_run_id(), 0
    return latest


# --- adjacency PageRank -----------------------------------------------------


def run_pagerank(
    spark: SparkSession,
    link_lists: DataFrame,
    output_path: str,
    tol: float = 0.01,
    max_rounds: int | None = 100,
    resume: bool = False,
    stop_after: int | None = None,
    stop_on: str = "delta",
    dangling: str = "retain",
    rounds_per_write: int = 1,
    leaps: bool = False,
) -> IterationResult:
    """Undamped PageRank from rank 1 until the mean truncated change is below ``tol``
    (or, with ``stop_on="max_change"``, until no rank moves by ``tol`` or more, or the
    ranks repeat those of an earlier round: a cycle).

    ``dangling="retain"`` lets nodes without links keep their rank;
    ``dangling="sink"`` sends the rank of declared nodes without links to a node
    with an empty id instead (see :func:`graph.sink_empty_lists`).

    Tested from round 1; stops after ``max_rounds`` without converging (None: never).
    Every round is written under ``output_path`` and its delta logged; with a higher
    ``rounds_per_write`` so many rounds run in one job, and only the last is written and tested.  With
    ``leaps`` such rounds also tell how ranks go on, and many later rounds are passed over (see
    :mod:`sparkgrid.operators.leaps`): they count, but each time all ranks together may be off by ``tol``.  With
    ``resume`` the latest run continues from its last complete round (a
    finished run is returned as it is); ``stop_after`` ends the loop early,
    leaving the run unfinished so it can be resumed.
    """
    store = RoundStore(spark, output_path)
    run, done = _start(store, resume)
    graph_path = store.side_path(run, "graph")
    nodes_path = store.side_path(run, "nodes")
    if dangling not in ("retain", "sink"):
        raise ValueError(f"unknown dangling mode {dangling!r}")
    if done == 0:
        lines = graph.clean_lines(link_lists)
        if dangling == "sink":
            lines = graph.sink_empty_lists(lines)
        lines.write.mode("overwrite").parquet(graph_path)
        graph.nodes(spark.read.parquet(graph_path)).write.mode("overwrite").parquet(nodes_path)
    node_table = spark.read.parquet(nodes_path)
    routes = _persist(graph.routes(spark.read.parquet(graph_path), node_table), "src", _partitions(spark))
    max_rounds = math.inf if max_rounds is None else max_rounds
    n = node_table.where(F.col("declared")).count()
    t, converged, cycle, finished = done, False, False, False
    if done:
        state = store.read_round(run, done)
        last = state.agg(F.sum("d"), F.max(F.abs(F.col("rank") - F.col("old_rank")))).first()
        converged = graph.delta_of(last[0], n) < tol if stop_on == "delta" else (last[1] or 0.0) < tol
        finished = converged or done >= max_rounds
        state = state.select("node", "links", "rank")
    else:
        state = graph.initial_ranks(node_table)
    measures = graph.round_measures()
    earlier, earlier_round = state, t
    try:
        while not finished and t < max_rounds:
            before: list[str] = []
            for k in range(min(rounds_per_write, max_rounds - t)):
                t += 1
                if leaps:
                    before.append(f"rank{k}")
                    state = state.withColumn(before[-1], F.col("rank"))
                state = graph.rank_round(routes, state, before)
            products = change_products([*before, "rank"])
            written, m = store.write_round(run, t, state, measures | products)
            delta = graph.delta_of(m["d"], n)
            log.info("pagerank %s round %d delta %.6f max change %s", run, t, delta, m["max_change"])
            converged = delta < tol if stop_on == "delta" else (m["max_change"] or 0.0) < tol
            state = written.select("node", "links", "rank")
            ahead = None
            if leaps and not converged:
                most = min(max_rounds, stop_after or math.inf) - t - 1  # the last round is never passed over
                ahead = leap(written, [*before, "rank"], m, tol, most)
            if ahead:
                t += ahead[0]
                state = written.select("node", "links", ahead[1].alias("rank"))
                earlier, earlier_round = state, t
            elif stop_on == "max_change" and not converged:
                cycle = graph.greatest_gap(state, earlier) < CYCLE_GAP
                if t >= 2 * earlier_round:  # looking back ever further finds cycles of any length
                    earlier, earlier_round = state, t
            finished = converged or cycle or t >= max_rounds
            if stop_after is not None and t >= stop_after:
                break
    finally:
        routes.unpersist()
    return IterationResult(store, run, t, converged, finished, store.read_round(run, t), n, "rank", 1, cycle)


def pagerank_result(result: IterationResult) -> DataFrame:
    """``node, rank, rounds, converged`` rows of a finished run."""
    return result.state.select(
        "node",
        "rank",
        F.lit(result.rounds).cast("int").alias("rounds"),
        F.lit(result.converged).alias("converged"),
    )


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "link_lists")


def adjacency_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undamped PageRank of the link graph, to delta < 0.01 or 100 rounds."""
    out = scratch_path(spark, "pagerank")
    return pagerank_result(run_pagerank(spark, _links(spark, tables_dir), out))


def run_pagerank_job(
    spark: SparkSession,
    input_path: str | list[str],
    output_path: str,
    input_format: str = "parquet",
    lines_path: str | None = None,
    **kw,
) -> IterationResult:
    """Job entry: adjacency lists (parquet or tab-separated text) in, round snapshots and log out.

    With ``lines_path``, ``node<TAB>rank<TAB>neighbours`` lines of each round are written there
    under ``round=<t>``.
    """
    links = read_adjacency(spark, input_path, input_format)
    result = run_pagerank(spark, links, output_path, **kw)
    if lines_path:
        merged = graph.merged_adjacency(graph.clean_lines(links)).select("node", "neighbors")
        states = result.store.read_all_rounds(result.run, result.rounds).select("round", "node", "rank")
        lines = sinks.rank_state_lines(states.join(merged, "node", "left"), keep=("round",))
        lines.write.partitionBy("round").text(lines_path)
    return result


def resume_pagerank(spark: SparkSession, link_lists: DataFrame, output_path: str, **kw) -> IterationResult:
    """Continue the latest unfinished run under ``output_path`` from its last round."""
    return run_pagerank(spark, link_lists, output_path, resume=True, **kw)


def pagerank_round_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round of a full run: delta, rank total, ranked nodes and changed nodes."""
    result = run_pagerank(spark, _links(spark, tables_dir), scratch_path(spark, "pagerank"))
    return result.history().select("round", "delta", F.col("total").alias("rank_total"), "nodes", "changed")


def iteration_snapshot_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every round's ranks of a full run, read back from the snapshots."""
    result = run_pagerank(spark, _links(spark, tables_dir), scratch_path(spark, "pagerank"))
    return result.store.read_all_rounds(result.run, result.rounds).select(
        F.col("round").cast("int").alias("round"), "node", "rank"
    )


def top_ranked_nodes(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked nodes after PageRank, numbered from 1."""
    ranks = adjacency_pagerank(spark, tables_dir)
    return top_k(ranks, "node", "rank", k, "position").select("position", "node", "rank")


def pagerank_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One round from rank 1: new rank, old rank and the job-wide delta per node."""
    result = run_pagerank(
        spark, _links(spark, tables_dir), scratch_path(spark, "pagerank"), max_rounds=1
    )
    delta = graph.delta_of(result.state.agg(F.sum("d")).first()[0], result.n)
    return result.state.select("node", "rank", "old_rank", F.lit(delta).cast("double").alias("delta"))


def run_pagerank_round_job(spark: SparkSession, input_path: str, output_path: str) -> float:
    """Job entry: one round from rank 1 over adjacency lists (parquet).  Writes the
    new state as ``node<TAB>rank<TAB>neighbours`` lines under ``<output>/state``
    (no neighbour part for nodes known only as targets) and returns the delta;
    the round's snapshot stays under ``<output>/rounds``."""
    sinks.refuse_existing(spark, f"{output_path}/state")
    links = spark.read.parquet(input_path)
    result = run_pagerank(spark, links, f"{output_path}/rounds", max_rounds=1)
    merged = graph.merged_adjacency(graph.clean_lines(links)).select("node", "neighbors")
    state = result.state.select("node", "rank").join(merged, "node", "left")
    sinks.write_lines(sinks.rank_state_lines(state), f"{output_path}/state")
    return graph.delta_of(result.state.agg(F.sum("d")).first()[0], result.n)


def convergence_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stopping measure between the states before and after round 1:
    ``delta``, nodes compared and N (declared nodes)."""
    result = run_pagerank(
        spark, _links(spark, tables_dir), scratch_path(spark, "pagerank"), max_rounds=1
    )
    # Declared nodes are exactly those that start from rank 1.0.
    return result.state.agg(
        (F.sum("d") / F.lit(1000.0) / F.count_if(F.col("old_rank") > 0).cast("double")).alias("delta"),
        F.count(F.lit(1)).alias("nodes"),
        F.count_if(F.col("old_rank") > 0).alias("n"),
    )


# --- power iteration --------------------------------------------------------


def run_power_iteration(
    spark: SparkSession,
    cells: DataFrame,
    start: DataFrame,
    output_path: str,
    tol: float = 0.01,
    first_test: int = 2,
    max_rounds: int = 21,
    resume: bool = False,
    stop_after: int | None = None,
    order: int | None = None,
) -> IterationResult:
    """Repeat ``x <- M x`` from the start vector, without normalising.

    The delta is tested from round ``first_test``; the loop stops after the
    first tested round below ``tol`` or after ``max_rounds``.  ``cells`` has
    ``i, j, w`` (repeats summed) and ``start`` has ``i, v``.  With the matrix ``order``, the
    vector has all indices below it, and cells outside fail the job; without it, the
    vector has the indices that occur.
    """
    store = RoundStore(spark, output_path)
    run, done = _start(store, resume)
    m_path = store.side_path(run, "matrix")
    nodes_path = store.side_path(run, "nodes")
    if done == 0:
        matrix.merge_weights(cells).write.mode("overwrite").parquet(m_path)
        found = matrix.vector_nodes(spark.read.parquet(m_path), start)
        if order is not None:
            if outside := found.where((F.col("i") < 0) | (F.col("i") >= order)).first():
                raise ValueError(f"index {outside['i']} lies outside a matrix of order {order}")
            found = spark.range(order).select(F.col("id").alias("i"))
        found.write.mode("overwrite").parquet(nodes_path)
    m_p = _persist(spark.read.parquet(m_path), "j", _partitions(spark))
    node_table = spark.read.parquet(nodes_path)
    n = node_table.count()
    measures = {"d": F.sum("d")}
    t, converged, finished = done, False, False
    if done:
        state = store.read_round(run, done)
        delta = graph.delta_of(state.agg(F.sum("d")).first()[0], n)
        converged = done >= first_test and delta < tol
        finished = converged or done >= max_rounds
        state = state.select("i", "x")
    else:
        state = matrix.start_state(node_table, start)
    try:
        while not finished and t < max_rounds:
            t += 1
            written, m = store.write_round(run, t, matrix.power_round(m_p, state), measures)
            delta = graph.delta_of(m["d"], n)
            log.info("power iteration %s round %d delta %.6f", run, t, delta)
            converged = t >= first_test and delta < tol
            finished = converged or t >= max_rounds
            state = written.select("i", "x")
            if stop_after is not None and t >= stop_after:
                break
    finally:
        m_p.unpersist()
    return IterationResult(store, run, t, converged, finished, store.read_round(run, t), n, "x", first_test)


def power_result(result: IterationResult) -> DataFrame:
    """``i, x, rounds, converged`` rows of a finished run."""
    return result.state.select(
        "i",
        "x",
        F.lit(result.rounds).cast("int").alias("rounds"),
        F.lit(result.converged).alias("converged"),
    )


def _transition(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "transition_cells"), read_table(spark, tables_dir, "start_vector")


def matrix_power_iteration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``x <- M x`` from the start vector, tested from round 2, at most 21 rounds."""
    cells, start = _transition(spark, tables_dir)
    return power_result(run_power_iteration(spark, cells, start, scratch_path(spark, "power")))


def power_iteration_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round of the power iteration: tested delta (null in round 1) and vector total."""
    cells, start = _transition(spark, tables_dir)
    result = run_power_iteration(spark, cells, start, scratch_path(spark, "power"))
    return result.history().select("round", "delta", "total")


def run_power_iteration_job(
    spark: SparkSession,
    matrix_path: str,
    vector_path: str,
    output_path: str,
    input_format: str = "parquet",
    lines_path: str | None = None,
    **kw,
) -> IterationResult:
    """Job entry: weighted cells and start vector (parquet or cell lines) in, round vectors out.

    With ``lines_path``, each round's vector is written there under ``round=<t>`` as
    ``b,i,0,<TAB>x`` lines, which this job reads as a start vector.
    """
    cells, start = read_weights(spark, matrix_path, vector_path, input_format)
    result = run_power_iteration(spark, cells, start, output_path, **kw)
    if lines_path:
        vectors = result.store.read_all_rounds(result.run, result.rounds).withColumn("j", F.lit(0))
        sinks.coo_lines(vectors, v="x", keep=("round",)).write.partitionBy("round").text(lines_path)
    return result


# --- transition matrix of the link graph -------------------------------------


def retaining_transition(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells ``i = dst, j = src, w`` of the link graph plus a weight-1 cell on the
    diagonal of every node without links, and the start vector (1.0 for
    declared nodes).  Power iteration on these equals undamped PageRank that
    lets nodes without links keep their rank."""
    cells = graph.transition_cells(lines).select(
        F.col("dst").alias("i"), F.col("src").alias("j"), "w"
    )
    node_table = graph.nodes(lines)
    keep = node_table.where(F.col("links") == 0).select(
        F.col("node").alias("i"), F.col("node").alias("j"), F.lit(1.0).alias("w")
    )
    start = node_table.where(F.col("declared")).select(F.col("node").alias("i"), F.lit(1.0).alias("v"))
    return cells.unionByName(keep), start


def transition_pagerank_agreement(spark: SparkSession, tables_dir: str, rounds: int = 3) -> DataFrame:
    """Power iteration on the link graph's transition cells for ``rounds`` rounds:
    ``round, node, x``, which equal the PageRank ranks round for round."""
    lines = graph.clean_lines(_links(spark, tables_dir))
    cells, start = retaining_transition(lines)
    result = run_power_iteration(
        spark, cells, start, scratch_path(spark, "agreement"), tol=-1.0, first_test=1, max_rounds=rounds
    )
    return result.store.read_all_rounds(result.run, result.rounds).select(
        F.col("round").cast("int").alias("round"), F.col("i").alias("node"), "x"
    )


# --- fixed point and random walks ---------------------------------------------


def pagerank_fixed_point_check(
    spark: SparkSession, tables_dir: str, tol: float = 1e-6, max_rounds: int | None = None
) -> DataFrame:
    """Whether undamped PageRank settles: rounds go on until no rank moves by ``tol`` or
    the ranks go round in a cycle.  Rounds that can be foretold are passed over, but count.
    Per node: the last rank (the limit estimate), its change in the last round, whether it
    settled, and whether the whole graph did (null: undecided, as the caller's ``max_rounds``
    ran out first)."""
    result = run_pagerank(
        spark, _links(spark, tables_dir), scratch_path(spark, "fixed-point"), tol=tol, max_rounds=max_rounds,
        stop_on="max_change", rounds_per_write=8, leaps=True,
    )
    change = F.abs(F.col("rank") - F.col("old_rank"))
    return result.state.select(
        "node",
        "rank",
        change.alias("last_change"),
        (change < tol).alias("settled"),
        F.lit(result.rounds).cast("int").alias("rounds"),
        F.lit(True if result.converged else False if result.cycle else None).cast("boolean").alias("fixed_point"),
    )


def run_random_walks(
    spark: SparkSession,
    link_lists: DataFrame,
    output_path: str,
    walkers_per_node: int = 16,
    steps: int = 64,
    seed: int = 42,
) -> DataFrame:
    """Estimate the undamped ranks after ``steps`` rounds from sampled walks.

    Every declared node starts ``walkers_per_node`` walkers.  The expected number of walkers on a
    node after t steps is ``walkers_per_node`` times its rank after t rounds, so
    ``visits / walkers_per_node`` estimates the rank.  The last places are written under ``output_path``.
    """
    lines = graph.clean_lines(link_lists).withColumn("neighbors", F.filter("neighbors", lambda x: x.isNotNull()))
    node_table = graph.nodes(lines)
    starts = node_table.where(F.col("declared")).select(
        "node", F.explode(F.sequence(F.lit(0), F.lit(walkers_per_node - 1))).alias("k")
    )
    ends, _ = surf(lines, starts.select(F.struct("node", "k").alias("surfer"), "node"), steps, seed)
    walkers, _ = RoundStore(spark, output_path).write_round(
        RoundStore.new_run_id(), steps, ends, {"walkers": F.count(F.lit(1))}
    )
    counts = walkers.groupBy("node").agg(F.count(F.lit(1)).alias("visits"))
    visits = F.coalesce("visits", F.lit(0)).cast("long")
    return node_table.select("node").join(counts, "node", "left").select(
        "node", visits.alias("visits"), (visits / F.lit(float(walkers_per_node))).alias("estimate")
    )


def approx_pagerank_random_walks(spark: SparkSession, tables_dir: str, steps: int = 64) -> DataFrame:
    """Random-walk estimate of undamped PageRank, from walks longer than its rounds usually last."""
    return run_random_walks(spark, _links(spark, tables_dir), scratch_path(spark, "walks"), steps=steps)
