"""Link graphs from adjacency lists: cleaning, degrees, transition cells and
undamped PageRank rounds.

Ids are trimmed of spaces, tabs, CR and LF and compared as binary text.  Lines
naming the same node merge; each list entry is one link, repeats and
self-links included.  Rank moves along the raw lines: a rank row is joined to
the (few) lines of its own node, then the lines are exploded into shares and
summed per target with partial aggregation, so neither a node with a huge list
nor a node receiving a large share of links puts its whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkgrid.functions.numeric import stable_sum, thousandths
from sparkgrid.functions.text import trim_ws


def clean_lines(link_lists: DataFrame) -> DataFrame:
    """Adjacency lines with trimmed ids: ``src``, ``neighbors`` (entry order kept)."""
    return link_lists.select(
        trim_ws("node").alias("src"),
        F.transform(F.coalesce("neighbors", F.array().cast("array<string>")), lambda x: trim_ws(x)).alias(
            "neighbors"
        ),
    )


def sink_empty_lists(lines: DataFrame, sink: str = "") -> DataFrame:
    """Give every declared node without any link one link to the node ``sink``.

    This reproduces the original text format's behaviour, where a node written
    with an empty list reads back with a single empty-named neighbour that then
    collects its rank.
    """
    totals = lines.groupBy("src").agg(F.sum(F.size("neighbors")).alias("n"))
    empty = totals.where(F.col("n") == 0).select("src", F.array(F.lit(sink)).alias("neighbors"))
    return lines.join(empty.select("src"), "src", "left_anti").unionByName(empty)


def entries(lines: DataFrame) -> DataFrame:
    """One row per link entry: ``src``, ``dst``."""
    return lines.select("src", F.explode("neighbors").alias("dst"))


def nodes(lines: DataFrame) -> DataFrame:
    """Every node with its out-link count: declared nodes (``declared`` true, ``links``
    the merged list length) and target-only nodes (``links`` 0)."""
    declared = lines.groupBy(F.col("src").alias("node")).agg(
        F.sum(F.size("neighbors")).cast("long").alias("links"),
        F.count(F.lit(1)).alias("lines"),
    )
    targets = entries(lines).select(F.col("dst").alias("node")).distinct()
    only_targets = targets.join(declared, "node", "left_anti")
    return declared.select("node", "links", F.lit(True).alias("declared")).unionByName(
        only_targets.select("node", F.lit(0).cast("long").alias("links"), F.lit(False).alias("declared"))
    )


def merged_adjacency(lines: DataFrame) -> DataFrame:
    """One row per declared node: its lists concatenated, link and line counts.

    The merged list is the output itself, so each node's entries are gathered
    into its row; the lines of one node are few, whatever their lengths.
    """
    return lines.groupBy(F.col("src").alias("node")).agg(
        F.flatten(F.collect_list("neighbors")).alias("neighbors"),
        F.count(F.lit(1)).cast("int").alias("lines"),
    ).select("node", "neighbors", F.size("neighbors").cast("int").alias("links"), "lines")


def repeated_nodes(link_lists: DataFrame) -> DataFrame:
    """Nodes (trimmed) declared on more than one line, with their line count."""
    return (
        clean_lines(link_lists)
        .groupBy(F.col("src").alias("node"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") > 1)
    )


def trimmed_ids(link_lists: DataFrame) -> DataFrame:
    """Node and neighbour texts that change when trimmed: ``kind``, ``raw``, ``id``."""
    node_ids = link_lists.select(F.lit("node").alias("kind"), F.col("node").alias("raw"))
    nbr_ids = link_lists.select(F.lit("neighbor").alias("kind"), F.explode("neighbors").alias("raw"))
    both = node_ids.unionByName(nbr_ids).withColumn("id", trim_ws("raw"))
    return both.where(F.col("id") != F.col("raw"))


def link_counts(lines: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs with their entry count."""
    return entries(lines).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def transition_cells(lines: DataFrame) -> DataFrame:
    """Column-stochastic cells: ``w = entries src->dst / links of src`` per (dst, src)."""
    out = nodes(lines).where(F.col("links") > 0).select(F.col("node").alias("src"), "links")
    return link_counts(lines).join(out, "src").select(
        "dst", "src", F.try_divide(F.col("n"), F.col("links")).alias("w")
    )


def initial_ranks(node_table: DataFrame) -> DataFrame:
    """Start state: every node with its link count, rank 1.0 for declared nodes and
    0.0 for nodes known only as targets."""
    return node_table.select(
        "node", "links", F.when(F.col("declared"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("rank")
    )


def contributions(lines: DataFrame, state: DataFrame) -> DataFrame:
    """The share ``rank / links`` each node sends along each of its entries: ``src, dst, share``.

    ``state`` carries ``node, links, rank``; only nodes with links send.
    """
    # try_divide: the filter removes nodes without links, but the optimizer may
    # fold the division for them first (links is a literal 0 for target-only nodes).
    senders = state.where(F.col("links") > 0).select(
        F.col("node").alias("src"), F.try_divide(F.col("rank"), F.col("links")).alias("share")
    )
    return lines.join(senders, "src").select("src", F.explode("neighbors").alias("dst"), "share")


def routes(lines: DataFrame, node_table: DataFrame) -> DataFrame:
    """Where a round sends each node's values: its lines, and a line of its ``own`` to itself."""
    own = node_table.select(F.col("node").alias("src"), F.array("node").alias("neighbors"), F.lit(True).alias("own"))
    return lines.select("src", "neighbors", F.lit(False).alias("own")).unionByName(own)


def rank_round(routes: DataFrame, state: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """One undamped round: ``r'(v) = sum of shares into v``, plus ``r(v)`` when v has
    no links.

    ``state`` holds every node (declared and target-only) with ``links`` and
    ``rank``.  The line to the node itself carries its link count and old rank
    along, so the round is one join and one grouped sum, and rounds can follow
    each other in one plan.  Returns ``node, links, rank, old_rank, d`` where
    ``d`` is the truncated change in thousandths, and the numeric columns ``carried`` as they were.
    """
    own, rank, links = F.col("own"), F.col("rank"), F.col("links")
    kept = F.when(links == 0, rank).otherwise(F.lit(0.0))
    sent = routes.join(state.select(F.col("node").alias("src"), "links", "rank", *carried), "src").select(
        F.when(own, kept).otherwise(F.try_divide(rank, links)).alias("share"),
        F.when(own, links).alias("links"),
        F.when(own, rank).alias("old_rank"),
        *(F.when(own, F.col(c)).alias(c) for c in carried),
        F.explode("neighbors").alias("node"),
    )
    return (
        sent.groupBy("node")
        .agg(
            F.max("links").alias("links"),
            stable_sum("share").alias("rank"),
            F.max("old_rank").alias("old_rank"),
            *(F.max(c).alias(c) for c in carried),
        )
        .withColumn("d", thousandths("old_rank", "rank"))
    )


def greatest_gap(a: DataFrame, b: DataFrame) -> float:
    """The greatest difference of a node's ranks in two states, relative for ranks above 1."""
    both = a.select("node", F.col("rank").alias("x")).join(b.select("node", F.col("rank").alias("y")), "node")
    return both.agg(F.max(F.abs(F.col("x") - F.col("y")) / F.greatest(F.lit(1.0), F.abs("x")))).first()[0] or 0.0


def round_measures() -> dict:
    """Measures of a rank round, as aggregates over its state rows."""
    return {
        "d": F.sum("d"),
        "total": stable_sum("rank"),
        "nodes": F.count(F.lit(1)),
        "changed": F.count_if(F.col("d") >= 1),
        "max_change": F.max(F.abs(F.col("rank") - F.col("old_rank"))),
    }


def delta_of(thousandths_sum, n: int) -> float:
    """Mean truncated change: summed thousandths / 1000 / N."""
    return (float(thousandths_sum or 0) / 1000.0 / n) if n else 0.0


def indexed_entries(lines: DataFrame) -> DataFrame:
    """Link entries numbered 0..links-1 within their source: ``src, idx, dst``.

    Each line gets the offset of the entries of the node's earlier lines (a
    node has few lines, so the window per node is small), then its own entries
    are numbered with ``posexplode``.
    """
    from pyspark.sql import Window

    numbered = lines.withColumn("line_id", F.monotonically_increasing_id())
    w = Window.partitionBy("src").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.withColumn("offset", F.coalesce(F.sum(F.size("neighbors")).over(w), F.lit(0)))
    return offsets.select("src", "offset", F.posexplode("neighbors").alias("pos", "dst")).select(
        "src", (F.col("offset") + F.col("pos")).cast("long").alias("idx"), "dst"
    )


def uniform(seed: int, *cols) -> "F.Column":
    """A deterministic uniform number in [0, 1) from a hash of ``cols`` and ``seed``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
