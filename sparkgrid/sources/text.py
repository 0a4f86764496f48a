"""Readers for the text formats: sensor CSV files, matrix cells, adjacency lists
and rank states.  Each reader is a plain DataFrame scan plus column expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkgrid.functions.text import trim_ws


def _paths(paths: str | list[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_positional_csv(
    spark: SparkSession, paths: str | list[str], fields: list[str], quoted: bool = False
) -> DataFrame:
    """Comma-split lines addressed by position, every field text.

    Quotes are ordinary characters unless ``quoted``: then a quoted field may hold commas,
    and quotes inside it are doubled.

    Header lines are not skipped: they are ordinary rows whose time field holds
    the column title, so time filters reject them.  ``file_name`` is the name of
    the file each line came from.
    """
    schema = T.StructType([T.StructField(f, T.StringType(), True) for f in fields])
    df = (
        spark.read.schema(schema)
        .option("header", False)
        .option("quote", '"' if quoted else "")
        .option("escape", '"' if quoted else "\\")
        .option("mode", "PERMISSIVE")
        .csv(_paths(paths))
    )
    return df.select(*fields, F.col("_metadata.file_name").alias("file_name"))


def file_headers(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """First line of every file, found without reading any file on the driver.

    Within a scan task lines keep their file order, so the first line of a file
    is the line with the smallest row id among those of the split that starts
    at offset 0.  One row per file: ``file_path``, ``file_name``, ``header``.
    """
    lines = spark.read.text(_paths(paths)).select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )
    first = lines.where(F.col("block_start") == 0).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    return first.groupBy("file_path", "file_name").agg(
        F.min_by("value", "row_id").alias("header")
    )


def read_header_csv(
    spark: SparkSession,
    paths: str | list[str],
    columns: list[str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files whose first line names their columns, resolving names per file.

    Fields are read by position and each file's header line is joined to its rows, so files
    with columns in another order still line up by name, and neither paths nor headers pass
    through the driver.  Quotes inside quoted fields are doubled.  ``columns`` picks and orders
    the columns to return, by default every column that some file has (all text; an empty field
    is an empty string); a file without one of them gives nulls there.  ``file_name`` is
    added.  ``multiline`` allows quoted fields that span lines, at the cost of reading each file
    in one task.
    """
    headers = file_headers(spark, paths).where("header <> ''")
    commas = F.length("header") - F.length(F.replace("header", F.lit(",")))
    width = (headers.agg(F.max(commas)).first()[0] or 0) + 1
    fields = [f"c{k}" for k in range(width)]
    schema = ", ".join(f"{f} string" for f in fields)
    parsed = headers.select("file_path", F.from_csv("header", schema, {"escape": '"'}).alias("h"))
    titles = parsed.select("file_path", F.array(*(f"h.{f}" for f in fields)).alias("titles"))
    if columns is None:
        named = titles.select(F.posexplode("titles").alias("place", "title")).where("title IS NOT NULL")
        columns = [r.title for r in named.groupBy("title").agg(F.min("place").alias("place")).orderBy("place", "title").collect()]
    rows = (
        spark.read.schema(schema)
        .options(header=True, enforceSchema=True, multiLine=multiline, escape='"')
        .csv(_paths(paths))
        .select(
            F.array(*fields).alias("fields"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("file_name"),
        )
    )
    places = titles.select("file_path", F.array(*(F.array_position("titles", c) for c in columns)).alias("places"))
    found = [
        F.when(F.col("places")[k] > 0, F.coalesce(F.get("fields", (F.col("places")[k] - 1).cast("int")), F.lit(""))).alias(c)
        for k, c in enumerate(columns)
    ]
    return rows.join(places, "file_path").select(*found, "file_name")


def parse_coo_lines(lines: DataFrame, value_type: str = "bigint") -> DataFrame:
    """Tagged cells from ``tag,i,j,value`` lines; white space around numbers is allowed.

    Also reads the product form ``b,i,j,<TAB>v``.  Unparsable numbers give nulls,
    which the matrix ingest step sets aside.
    """
    parts = F.split(F.col("value"), ",", -1)
    return lines.select(
        parts.getItem(0).alias("tag"),
        trim_ws(parts.getItem(1)).try_cast("bigint").alias("i"),
        trim_ws(parts.getItem(2)).try_cast("bigint").alias("j"),
        trim_ws(parts.getItem(3)).try_cast(value_type).alias("v"),
    )


def read_coo_text(
    spark: SparkSession, paths: str | list[str], value_type: str = "bigint"
) -> DataFrame:
    """Read coordinate-form matrix cells written as text lines."""
    return parse_coo_lines(spark.read.text(_paths(paths)), value_type)


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """``node<TAB>n1<TAB>n2...`` lines as ``node, neighbors``; trailing tabs are dropped,
    so a node written with a bare trailing tab has no neighbours."""
    body = F.regexp_replace(F.col("value"), "\t+\\z", "")
    parts = F.split(body, "\t", -1)
    return lines.select(
        parts.getItem(0).alias("node"),
        F.when(F.size(parts) > 1, F.slice(parts, 2, F.size(parts) - 1))
        .otherwise(F.array().cast("array<string>"))
        .alias("neighbors"),
    )


def read_adjacency_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read adjacency lists written one node per line, tab-separated."""
    return parse_adjacency_lines(spark.read.text(_paths(paths)))


def read_adjacency(spark: SparkSession, paths: str | list[str], input_format: str = "parquet") -> DataFrame:
    """Adjacency lists from parquet tables or from tab-separated ``text``."""
    if input_format == "text":
        return read_adjacency_text(spark, paths)
    if input_format == "parquet":
        return spark.read.parquet(*_paths(paths))
    raise ValueError(f"unknown input format {input_format!r}")


def read_weights(
    spark: SparkSession, matrix_path: str, vector_path: str, input_format: str = "parquet"
) -> tuple[DataFrame, DataFrame]:
    """Weighted cells ``i, j, w`` and a vector ``i, v``, from parquet tables or from cell lines.

    As ``text``, the matrix is made of the lines tagged ``a`` and the vector of column 0 of
    those tagged ``b``, so both may lie in one file.  Lines with unreadable numbers are left out.
    """
    if input_format == "parquet":
        return spark.read.parquet(matrix_path), spark.read.parquet(vector_path)
    if input_format != "text":
        raise ValueError(f"unknown input format {input_format!r}")

    def tagged(path: str, tag: str) -> DataFrame:
        return read_coo_text(spark, path, "double").where(F.trim("tag") == tag).dropna()

    cells = tagged(matrix_path, "a").select("i", "j", F.col("v").alias("w"))
    return cells, tagged(vector_path, "b").where("j = 0").select("i", "v")


def parse_rank_state_lines(lines: DataFrame) -> DataFrame:
    """``node<TAB>rank[<TAB>n1<TAB>n2...]`` lines as ``node, rank, neighbors``.

    A line that ends after the rank has null neighbours (a node known only as a
    link target); a line with a tab after the rank and nothing more has an
    empty list (a node declared without links).
    """
    parts = F.split(F.col("value"), "\t", -1)
    n = F.size(parts)
    neighbors = (
        F.when(n <= 2, F.lit(None).cast("array<string>"))
        .when((n == 3) & (parts.getItem(2) == ""), F.array().cast("array<string>"))
        .otherwise(F.slice(parts, 3, n - 2))
    )
    return lines.select(
        parts.getItem(0).alias("node"),
        parts.getItem(1).cast("double").alias("rank"),
        neighbors.alias("neighbors"),
    )


def read_rank_state_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read a rank state written by :func:`sparkgrid.sources.sinks.rank_state_lines`."""
    return parse_rank_state_lines(spark.read.text(_paths(paths)))
