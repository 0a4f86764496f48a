"""Link graph queries: cleaned adjacency, profile, degrees, transition cells,
dangling nodes, first-round contributions and distinct-target sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgrid.functions.text import trim_ws
from sparkgrid.operators import graph
from sparkgrid.operators.components import connected_components, traps
from sparkgrid.sources import sinks
from sparkgrid.sources.tables import read_table
from sparkgrid.sources.text import read_adjacency

# Trimmed ids and merged lines as DuckDB views, for the SQL below.
_CLEAN = """
lines AS (
  SELECT trim(node, ' ' || chr(9) || chr(13) || chr(10)) AS src,
         list_transform(neighbors, lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS neighbors
  FROM link_lists
),
entries AS (SELECT src, unnest(neighbors) AS dst FROM lines),
declared AS (SELECT src AS node, SUM(len(neighbors)) AS links, COUNT(*) AS lines FROM lines GROUP BY 1),
targets AS (SELECT DISTINCT dst AS node FROM entries WHERE dst NOT IN (SELECT node FROM declared)),
all_nodes AS (
  SELECT node, links, TRUE AS declared FROM declared
  UNION ALL SELECT node, 0, FALSE FROM targets
)
"""

LINK_GRAPH_PROFILE_SQL = f"""
WITH {_CLEAN}
SELECT (SELECT COUNT(*) FROM link_lists) AS lines,
       (SELECT COUNT(*) FROM declared) AS declared,
       (SELECT COUNT(*) FROM link_lists) - (SELECT COUNT(*) FROM declared) AS repeated_lines,
       (SELECT COUNT(*) FROM targets) AS target_only,
       (SELECT COUNT(*) FROM entries) AS links,
       (SELECT COUNT(*) FROM entries WHERE src = dst) AS self_links,
       (SELECT COUNT(*) FROM entries) - (SELECT COUNT(*) FROM (SELECT DISTINCT src, dst FROM entries)) AS repeated_links,
       (SELECT COUNT(*) FROM declared WHERE links = 0) AS no_links,
       (SELECT COUNT(*) FROM link_lists WHERE node <> trim(node, ' ' || chr(9) || chr(13) || chr(10)))
       + (SELECT COUNT(*) FROM (SELECT unnest(neighbors) AS x FROM link_lists)
          WHERE x <> trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS trimmed_ids
"""

LINK_DEGREE_DISTRIBUTION_SQL = f"""
WITH {_CLEAN},
indeg AS (SELECT dst AS node, COUNT(*) AS d FROM entries GROUP BY 1)
SELECT 'out' AS kind, CAST(links AS BIGINT) AS degree, COUNT(*) AS nodes FROM all_nodes GROUP BY 1, 2
UNION ALL
SELECT 'in', CAST(COALESCE(indeg.d, 0) AS BIGINT), COUNT(*) FROM all_nodes LEFT JOIN indeg USING (node) GROUP BY 1, 2
"""

ADJACENCY_TO_TRANSITION_SQL = f"""
WITH {_CLEAN}
SELECT e.dst, e.src, COUNT(*) / ANY_VALUE(d.links) AS w
FROM entries e JOIN declared d ON e.src = d.node GROUP BY e.dst, e.src
"""

RANK_CONTRIBUTIONS_SQL = f"""
WITH {_CLEAN}
SELECT e.src, e.dst, COUNT(*) * 1.0 / ANY_VALUE(d.links) AS share
FROM entries e JOIN declared d ON e.src = d.node GROUP BY e.src, e.dst
"""

DANGLING_NODES_REPORT_SQL = f"""
WITH {_CLEAN},
indeg AS (SELECT dst AS node, COUNT(*) AS d FROM entries GROUP BY 1)
SELECT n.node, CASE WHEN n.declared THEN 'no_links' ELSE 'target_only' END AS kind,
       COALESCE(indeg.d, 0) AS in_links
FROM all_nodes n LEFT JOIN indeg USING (node) WHERE n.links = 0
"""

APPROX_DISTINCT_LINK_TARGETS_SQL = f"""
WITH {_CLEAN}
SELECT d.node, COUNT(DISTINCT e.dst) AS targets
FROM declared d LEFT JOIN entries e ON e.src = d.node GROUP BY d.node
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.clean_lines(read_table(spark, tables_dir, "link_lists"))


def adjacency_list_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per declared node: merged neighbour list, link count and line count."""
    return graph.merged_adjacency(_lines(spark, tables_dir))


def repeated_node_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes declared on more than one line."""
    return graph.repeated_nodes(read_table(spark, tables_dir, "link_lists"))


def trimmed_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that changed when trimmed."""
    return graph.trimmed_ids(read_table(spark, tables_dir, "link_lists"))


def link_graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and dirt of the link graph in one row.

    Line counts, link counts, self-links and trimmed ids come from one pass
    over the raw lines with array functions (no explode); declared nodes,
    target-only nodes and distinct links need their own grouped passes.  The
    global aggregates are stacked as (name, value) rows and pivoted into one
    row, so no join puts them side by side.
    """
    raw = read_table(spark, tables_dir, "link_lists")
    node_id = trim_ws("node")
    nbrs = F.coalesce(F.col("neighbors"), F.array().cast("array<string>"))
    per_line = raw.agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum(F.size(nbrs)).cast("long").alias("links"),
        F.sum(F.size(F.filter(nbrs, lambda x: trim_ws(x) == node_id))).cast("long").alias("self_links"),
        (
            F.count_if(F.col("node") != node_id)
            + F.coalesce(F.sum(F.size(F.filter(nbrs, lambda x: trim_ws(x) != x))), F.lit(0))
        ).cast("long").alias("trimmed_ids"),
    )
    names = ["lines", "links", "self_links", "trimmed_ids"]
    stacked = per_line.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("value")) for n in names])).alias("m")
    ).select("m.name", "m.value")
    lines = graph.clean_lines(raw)
    node_table = graph.nodes(lines)

    def one(name: str, df: DataFrame, value) -> DataFrame:
        return df.agg(value.cast("long").alias("value")).select(F.lit(name).alias("name"), "value")

    for part in (
        one("declared", node_table, F.count_if(F.col("declared"))),
        one("target_only", node_table, F.count_if(~F.col("declared"))),
        one("no_links", node_table, F.count_if(F.col("declared") & (F.col("links") == 0))),
        one("distinct_links", graph.link_counts(lines), F.count(F.lit(1))),
    ):
        stacked = stacked.unionByName(part)
    all_names = names + ["declared", "target_only", "no_links", "distinct_links"]
    wide = stacked.groupBy().pivot("name", all_names).agg(F.first("value"))
    return wide.select(
        "lines",
        "declared",
        (F.col("lines") - F.col("declared")).alias("repeated_lines"),
        "target_only",
        "links",
        "self_links",
        (F.col("links") - F.col("distinct_links")).alias("repeated_links"),
        "no_links",
        "trimmed_ids",
    )


def link_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many nodes have each out-degree and each in-degree."""
    lines = _lines(spark, tables_dir)
    node_table = graph.nodes(lines)
    indeg = graph.entries(lines).groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("d"))
    out_d = node_table.groupBy(F.col("links").alias("degree")).agg(F.count(F.lit(1)).alias("nodes"))
    in_d = (
        node_table.join(indeg, "node", "left")
        .groupBy(F.coalesce("d", F.lit(0)).cast("long").alias("degree"))
        .agg(F.count(F.lit(1)).alias("nodes"))
    )
    return out_d.select(F.lit("out").alias("kind"), "degree", "nodes").unionByName(
        in_d.select(F.lit("in").alias("kind"), "degree", "nodes")
    )


def adjacency_to_transition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column-stochastic transition cells ``dst, src, w`` of the link graph."""
    return graph.transition_cells(_lines(spark, tables_dir))


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares sent along each distinct link in round 1, when every declared node holds 1.0."""
    lines = _lines(spark, tables_dir)
    node_table = graph.nodes(lines)
    shares = graph.contributions(lines, graph.initial_ranks(node_table))
    return shares.groupBy("src", "dst").agg(F.sum("share").alias("share"))


def dangling_nodes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes that keep their rank: declared without links, or only ever a target."""
    lines = _lines(spark, tables_dir)
    node_table = graph.nodes(lines).where(F.col("links") == 0)
    indeg = graph.entries(lines).groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("d"))
    return node_table.join(indeg, "node", "left").select(
        "node",
        F.when(F.col("declared"), F.lit("no_links")).otherwise(F.lit("target_only")).alias("kind"),
        F.coalesce("d", F.lit(0)).cast("long").alias("in_links"),
    )


def approx_distinct_link_targets(
    spark: SparkSession, tables_dir: str, method: str = "exact", rsd: float = 0.01
) -> DataFrame:
    """Distinct neighbours per declared node (0 for a node without links).

    ``exact`` (the default) counts distinct (node, target) pairs in two
    aggregation steps: the pairs are spread over tasks by both ids, so a node
    with a huge list is split across tasks and only its pair count meets
    again.  ``sketch`` merges HyperLogLog++ sketches instead; it uses less
    shuffle for very long lists but can miss by more than 5% on short ones.
    """
    lines = _lines(spark, tables_dir)
    declared = lines.select(F.col("src").alias("node")).distinct()
    ent = graph.entries(lines)
    if method == "exact":
        est = ent.select("src", "dst").distinct().groupBy(F.col("src").alias("node")).agg(
            F.count(F.lit(1)).alias("targets")
        )
    elif method == "sketch":
        est = ent.groupBy(F.col("src").alias("node")).agg(F.approx_count_distinct("dst", rsd).alias("targets"))
    else:
        raise ValueError(f"unknown method {method!r}")
    return declared.join(est, "node", "left").select(
        "node", F.coalesce("targets", F.lit(0)).cast("long").alias("targets")
    )


def _links_and_nodes(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) between known ids, and every node, declared or not."""
    lines = _lines(spark, tables_dir)
    links = graph.entries(lines).dropna().select(F.col("src").alias("a"), F.col("dst").alias("b"))
    nodes = lines.select(F.col("src").alias("node")).unionByName(links.select(F.col("b").alias("node")))
    return links, nodes.distinct()


def link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The connected part of each node, named by its least id, and the part's size."""
    links, nodes = _links_and_nodes(spark, tables_dir)
    named = nodes.join(connected_components(links), "node", "left").select(
        "node", F.coalesce("root", "node").alias("component")
    )
    return named.join(named.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component").select(
        "node", "component", "size"
    )


def rank_traps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nodes that undamped rank enters but never leaves, and how many nodes lead into each."""
    links, nodes = _links_and_nodes(spark, tables_dir)
    return traps(nodes, links)


def run_adjacency_ingest_job(
    spark: SparkSession, input_path: str | list[str], output_path: str, input_format: str = "parquet"
) -> None:
    """Job entry: adjacency lists (parquet or tab-separated text) in; ``<output>/nodes`` (one row per
    declared node with its merged list), ``<output>/repeated_nodes`` (nodes on
    more than one line) and ``<output>/trimmed_ids`` (ids changed by trimming)."""
    sinks.refuse_existing(spark, output_path)
    raw = read_adjacency(spark, input_path, input_format)
    graph.merged_adjacency(graph.clean_lines(raw)).write.parquet(f"{output_path}/nodes")
    graph.repeated_nodes(raw).write.parquet(f"{output_path}/repeated_nodes")
    graph.trimmed_ids(raw).write.parquet(f"{output_path}/trimmed_ids")
