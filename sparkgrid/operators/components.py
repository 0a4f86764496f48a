"""Connected parts and traps of large graphs, by joins alone.

Every round's state is written to the shared scratch folder and read back, so plans
stay short and a lost executor costs no more than the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkgrid.session import written


def _print_of(df: DataFrame) -> tuple:
    """Number of rows and a checksum that doesn't depend on their order."""
    return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*df.columns))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node of the links (a, b) but the roots; a root is its component's least node.

    Each round hangs neighbours on the least node in sight, which at least halves long chains.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state = None
    while True:
        links = written(links, "links")
        new = _print_of(links)
        if new == state or not new[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = small.where("a > b").distinct()


def least_reached(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, low): the least node that links a -> b lead to from each node, itself included.

    A node also takes over what its own ``low`` has reached, so a long chain needs few rounds.
    """
    reached = written(nodes.select("node", F.col("node").alias("low")), "reached")
    state = None
    while (new := _print_of(reached)) != state:
        state = new
        along = links.join(reached.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "low")
        further = reached.select("node", F.col("low").alias("via")).join(
            reached.select(F.col("node").alias("via"), "low"), "via"
        )
        both = along.unionByName(further.select("node", "low"))
        reached = written(both.groupBy("node").agg(F.min("low").alias("low")), "reached")
    return reached


def traps(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Groups of nodes that reach each other and nothing else: ``node, trap, size, entries``.

    A trap goes by its least node; ``entries`` are the nodes outside that link into it.  All
    of a trap reaches the same least node, and is reached from there.  Groups
    with these two properties are traps if no link leaves them.
    """
    links = written(links.where("a <> b").distinct(), "links")
    low = least_reached(nodes, links)
    ends = links.join(low.select(F.col("node").alias("a"), F.col("low").alias("low_a")), "a").join(
        low.select(F.col("node").alias("b"), F.col("low").alias("low_b")), "b"
    )
    backwards = ends.where("low_a = low_b").select(F.col("b").alias("a"), F.col("a").alias("b"))
    source = least_reached(nodes, written(backwards, "links")).withColumnRenamed("low", "source")
    groups = written(low.join(source, "node").where("low = source").select("node", F.col("low").alias("trap")), "groups")
    crossing = (
        links.join(groups.select(F.col("node").alias("a"), F.col("trap").alias("out_of")), "a", "left")
        .join(groups.select(F.col("node").alias("b"), F.col("trap").alias("into")), "b", "left")
        .where("NOT out_of <=> into")
    )
    left = crossing.where("out_of IS NOT NULL").select(F.col("out_of").alias("trap")).distinct()
    closed = groups.join(left, "trap", "left_anti")
    entries = crossing.select(F.col("into").alias("trap"), "a").distinct().groupBy("trap").agg(F.count("a").alias("entries"))
    sizes = closed.groupBy("trap").agg(F.count(F.lit(1)).alias("size")).join(entries, "trap", "left")
    return closed.join(sizes, "trap").select("node", "trap", "size", F.coalesce("entries", F.lit(0)).alias("entries"))
