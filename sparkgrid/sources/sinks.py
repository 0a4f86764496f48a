"""Writers for the text outputs, per-source extracts and round snapshots.

Text outputs carry one column, ``line``; the helpers that build those lines are
separate from the writes so a job can return or test the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkgrid.session import path_exists


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_value_lines(df: DataFrame, key: str, value: str, sep: str = "\t") -> DataFrame:
    """One headerless ``key<sep>value`` line per row; an empty key stays empty."""
    return df.select(
        F.concat(
            F.coalesce(F.col(key).cast("string"), F.lit("")),
            F.lit(sep),
            F.col(value).cast("string"),
        ).alias("line")
    )


def coo_lines(
    df: DataFrame, tag: str = "b", i: str = "i", j: str = "j", v: str = "v", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Cells as ``<tag>,i,j,<TAB>v`` lines, readable again as a right operand; ``keep`` names columns that stay."""
    return df.select(
        *keep,
        F.concat(
            F.lit(f"{tag},"),
            F.col(i).cast("string"),
            F.lit(","),
            F.col(j).cast("string"),
            F.lit(",\t"),
            F.col(v).cast("string"),
        ).alias("line")
    )


def product_cell_lines(df: DataFrame) -> DataFrame:
    """Product cells as ``i,j<TAB>v`` lines."""
    return df.select(
        F.concat(
            F.col("i").cast("string"), F.lit(","), F.col("j").cast("string"),
            F.lit("\t"), F.col("v").cast("string"),
        ).alias("line")
    )


def rank_state_lines(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``node<TAB>rank`` plus ``<TAB>`` and the neighbours when the list is not null.

    The rank is printed in the shortest form that reads back as the same double; ``keep``
    names columns that stay beside the line.
    """
    base = F.concat(F.col("node"), F.lit("\t"), F.col("rank").cast("string"))
    return df.select(
        *keep,
        F.when(F.col("neighbors").isNull(), base)
        .otherwise(F.concat(base, F.lit("\t"), F.array_join(F.col("neighbors"), "\t")))
        .alias("line")
    )


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column ``line`` frame as text.  The default refuses an existing path."""
    lines.select("line").write.mode(mode).text(path)


def refuse_existing(spark, path: str) -> None:
    """Fail before any work when an output location already exists."""
    if path_exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")


def write_per_source(
    rows: DataFrame, fields: list[str], is_header: Column, path: str, order: list[str] | None = None,
    source: str = "file_name",
) -> None:
    """One folder of CSV files per source value, the source's own header line first.

    Header lines are among the rows, where ``is_header`` holds; ``order`` sorts the others.
    Rows are dealt out by ranges of source and order, so a source has one file, or a few
    consecutive ones if it is large, and fields are written as they are, padding included.
    """
    options = {"escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    by = ["source_", "data_", *(f"`{c}`" for c in order or fields)]
    ranged = rows.withColumns({"source_": F.coalesce(source, F.lit("")), "data_": ~is_header}).repartitionByRange(*by)
    lines = ranged.sortWithinPartitions(*by).select(
        F.col("source_").alias(source), F.to_csv(F.struct(*fields), options).alias("line")
    )
    lines.write.partitionBy(source).text(path)
