"""Sparse matrices in coordinate form: operand split, duplicate handling, products.

A product is an equi-join on the inner index followed by a grouped sum; the
sum aggregates partially in each task, so pairs don't cross the shuffle one by
one.  An inner index with many pairs is split over tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkgrid.functions.numeric import exact_product, exact_sum, stable_sum, thousandths
from sparkgrid.session import written

OPERANDS = ("a", "b")
#: About the most pairs of one inner index that a task of a product makes.
MOST_PAIRS = 10_000_000
#: About the pairs that a task of a product makes of several inner indices.
PAIRS_TOGETHER = 2_000_000
#: Columns of a dense row that are filled together.
COLUMNS_TOGETHER = 1 << 16
#: Rows without cells that are paired with a column at once.
ROWS_TOGETHER = 1024


def usable_cells(cells: DataFrame) -> DataFrame:
    """Cells with a trimmed tag of exactly ``a`` or ``b`` and non-negative indices.

    Adds ``operand``; case counts, so ``A`` is not usable.
    """
    op = F.trim(F.col("tag"))
    return cells.withColumn("operand", op).where(
        op.isin(*OPERANDS)
        & F.col("i").isNotNull()
        & F.col("j").isNotNull()
        & F.col("v").isNotNull()
        & (F.col("i") >= 0)
        & (F.col("j") >= 0)
    )


def unusable_cells(cells: DataFrame) -> DataFrame:
    """Cells set aside by :func:`usable_cells`, unchanged."""
    op = F.trim(F.col("tag"))
    ok = (
        op.isin(*OPERANDS)
        & F.col("i").isNotNull()
        & F.col("j").isNotNull()
        & F.col("v").isNotNull()
        & (F.col("i") >= 0)
        & (F.col("j") >= 0)
    )
    return cells.where(~F.coalesce(ok, F.lit(False)))


def merged_cells(cells: DataFrame, duplicates: str = "sum") -> DataFrame:
    """One row per (operand, i, j): the exact sum of its values and its copy count.

    ``duplicates="error"`` fails the job instead when a cell is given more than once.
    """
    if duplicates not in ("sum", "error"):
        raise ValueError(f"unknown duplicates mode {duplicates!r}")
    merged = (
        usable_cells(cells)
        .groupBy("operand", "i", "j")
        .agg(exact_sum("v", "cell sum").alias("v"), F.count(F.lit(1)).alias("copies"))
    )
    if duplicates == "error":
        merged = merged.withColumn(
            "v",
            F.when(F.col("copies") > 1, F.raise_error(F.lit("a matrix cell is given more than once"))).otherwise(
                F.col("v")
            ),
        )
    return merged


def operands(cells: DataFrame, duplicates: str = "sum") -> tuple[DataFrame, DataFrame]:
    """Left operand ``A(i, k, av)`` and right operand ``B(k, j, bv)`` after merging copies."""
    merged = merged_cells(cells, duplicates)
    a = merged.where(F.col("operand") == "a").select("i", F.col("j").alias("k"), F.col("v").alias("av"))
    b = merged.where(F.col("operand") == "b").select(F.col("i").alias("k"), "j", F.col("v").alias("bv"))
    return a, b


def paired(a: DataFrame, b: DataFrame, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """Join of A(i, k) and B(k, j) on k, where an index with many pairs is split over tasks.

    Cells of A with such a k are dealt out by their row to parts of about ``most_pairs``
    pairs, and each part gets a copy of B's cells with that k.  The number of tasks follows that
    of the pairs, which are counted first: small matrices can have very many.
    """
    pairs = a.groupBy("k").agg(F.count(F.lit(1)).alias("na")).join(b.groupBy("k").agg(F.count(F.lit(1)).alias("nb")), "k")
    total = pairs.agg(F.sum(F.col("na").cast("double") * F.col("nb"))).first()[0] or 0.0
    tasks = max(int(a.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / PAIRS_TOGETHER))
    parts = F.least(F.col("na"), F.ceil(F.col("na") * F.col("nb").cast("double") / most_pairs))
    heavy = pairs.select("k", parts.cast("int").alias("parts")).where("parts > 1")
    dealt = a.join(heavy, "k", "left").withColumn("part", F.pmod(F.xxhash64("i"), F.coalesce("parts", F.lit(1))).cast("int"))
    copied = b.join(heavy, "k", "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    )
    dealt, copied = (side.drop("parts").repartition(tasks, "k", "part") for side in (dealt, copied))
    return dealt.join(copied, ["k", "part"])


def pair_terms(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every pairing of ``A(i, k)`` with ``B(k, j)`` and its 64-bit term."""
    return paired(a, b).select("i", "k", "j", "av", "bv", exact_product("av", "bv", "matrix term").alias("term"))


def multiply(a: DataFrame, b: DataFrame) -> DataFrame:
    """Sparse product: one cell per (i, j) with at least one pairing, even if its sum is 0.

    Single terms may pass 64 bits; only a cell's total has to fit.
    """
    wide = F.col("av").cast("decimal(19,0)") * F.col("bv").cast("decimal(19,0)")
    term = F.coalesce(F.try_multiply("av", "bv").cast("decimal(38,0)"), wide)
    return (
        paired(a, b)
        .select("i", "j", term.alias("term"))
        .groupBy("i", "j")
        .agg(exact_sum("term", "matrix product", "decimal(38,0)").alias("v"))
    )


def wide_cells(cells: DataFrame, tag: str) -> DataFrame:
    """Cells (i, j, v) of one matrix by its trimmed tag; copies of a cell add up, beyond 64 bits too."""
    own = cells.where((F.trim("tag") == tag) & F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("v").isNotNull())
    return own.groupBy("i", "j").agg(F.sum(F.col("v").cast("decimal(28,0)")).cast("decimal(38,0)").alias("v"))


def _terms(a: DataFrame, b: DataFrame) -> int:
    """How many terms the product of two matrices has."""
    left = a.groupBy(F.col("j").alias("k")).agg(F.count(F.lit(1)).cast("decimal(19,0)").alias("n"))
    right = b.groupBy(F.col("i").alias("k")).agg(F.count(F.lit(1)).cast("decimal(19,0)").alias("m"))
    return int(left.join(right, "k").agg(F.sum(F.col("n") * F.col("m"))).first()[0] or 0)


def multiply_chain(matrices: list[DataFrame]) -> DataFrame:
    """Exact product of two or more matrices (i, j, v) with values of up to 38 digits.

    The two neighbours with the fewest terms are multiplied first, then the counts are taken anew,
    so a large product in the middle is put off for as long as it can be.  The job fails if a term or total
    has more than 38 digits.
    """
    too_long = F.raise_error(F.lit("a matrix product has more than 38 digits"))
    chain = [written(m, "factor") for m in matrices]
    while len(chain) > 1:
        at = min(range(len(chain) - 1), key=lambda k: _terms(chain[k], chain[k + 1])) if len(chain) > 2 else 0
        a = chain[at].select("i", F.col("j").alias("k"), F.col("v").alias("av"))
        b = chain[at + 1].select(F.col("i").alias("k"), "j", F.col("v").alias("bv"))
        terms = paired(a, b).select("i", "j", F.coalesce(F.try_multiply("av", "bv"), too_long).alias("term"))
        total = terms.groupBy("i", "j").agg(F.coalesce(F.try_sum("term"), too_long).cast("decimal(38,0)").alias("v"))
        chain[at : at + 2] = [written(total, "factor") if len(chain) > 2 else total]
    return chain[0]


def filled_rows(product: DataFrame, rows: DataFrame, n_cols: int, together: int = COLUMNS_TOGETHER) -> DataFrame:
    """All cells (i, j, v) with i in ``rows`` and 0 <= j < n_cols, 0 where ``product`` has none.

    Each cell makes the zeros between the cell before it and itself, and the end of each stretch of
    columns makes the last ones, so zeros are never moved between tasks.
    """
    if not n_cols:
        return product.limit(0)
    stretches = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit((n_cols - 1) // together).cast("bigint")))
    ends = rows.select("i").distinct().select("i", stretches.alias("stretch")).select(
        "i", "stretch", F.least((F.col("stretch") + 1) * together, F.lit(n_cols)).alias("j"), F.lit(None).cast("bigint").alias("v")
    )
    cells = product.select("i", F.floor(F.col("j") / together).alias("stretch"), "j", "v").unionByName(ends)
    before = F.lag("j").over(Window.partitionBy("i", "stretch").orderBy("j"))
    first = F.coalesce(before + 1, F.col("stretch") * together)
    last = F.when(F.col("v").isNull(), F.col("j") - 1).otherwise(F.col("j"))
    spans = cells.select("i", F.col("j").alias("at"), "v", first.alias("first"), last.alias("last")).where("first <= last")
    return spans.select("i", F.explode(F.sequence("first", "last")).alias("j"), "at", "v").select(
        "i", "j", F.when(F.col("j") == F.col("at"), F.col("v")).otherwise(F.lit(0)).cast("bigint").alias("v")
    )


def dense_multiply(a: DataFrame, b: DataFrame, shape: tuple[int, int] | None = None) -> DataFrame:
    """Product with a cell (i, j) for each row of A with all columns, and each column of B with all
    rows, 0 where nothing pairs.

    Rows and columns reach to the last row of A and the last column of B; these two scalars are,
    with the number of pairs, the only values brought to the driver.  A ``shape`` (rows, columns) gives every
    cell of that shape instead, empty last rows and columns included, and must hold all cells of A and B.
    """
    last_row, last_col = a.agg(F.max("i")).first()[0], b.agg(F.max("j")).first()[0]
    n_rows, n_cols = (0 if last is None else int(last) + 1 for last in (last_row, last_col))
    if shape is not None:
        if n_rows > shape[0] or n_cols > shape[1]:
            raise ValueError(f"cells lie outside the shape {shape}: {n_rows} rows and {n_cols} columns are in use")
        return filled_rows(multiply(a, b), a.sparkSession.range(shape[0]).toDF("i"), shape[1])
    rows = a.select("i").distinct()
    missing = a.sparkSession.range(n_rows).toDF("i").join(rows, "i", "left_anti")
    missing = missing.groupBy(F.floor(F.col("i") / ROWS_TOGETHER)).agg(F.collect_list("i").alias("rows"))
    zeros = missing.crossJoin(b.select("j").distinct()).select(F.explode("rows").alias("i"), "j", F.lit(0).cast("bigint").alias("v"))
    return filled_rows(multiply(a, b), rows, n_cols).unionByName(zeros)


def merge_weights(cells: DataFrame, i: str = "i", j: str = "j", w: str = "w") -> DataFrame:
    """Weighted cells with repeated (i, j) summed (independently of row order)."""
    return cells.groupBy(i, j).agg(stable_sum(w).alias(w))


def matrix_vector(m: DataFrame, x: DataFrame) -> DataFrame:
    """``y = M x`` for every row index of M; 0.0 when no column of the row has an x entry.

    ``m`` has ``i, j, w`` and ``x`` has ``i, v``; repeated entries are summed.
    """
    mm = merge_weights(m)
    xv = x.groupBy("i").agg(F.sum("v").alias("x")).withColumnRenamed("i", "j")
    return (
        mm.join(xv, "j", "left")
        .groupBy("i")
        .agg(F.coalesce(F.sum(F.col("w") * F.col("x")), F.lit(0.0)).alias("y"))
    )


def square(m: DataFrame) -> DataFrame:
    """Two-step weights ``M x M`` over the (i, j) pairs joined by some k."""
    mm = merge_weights(m)
    left = mm.select("i", F.col("j").alias("k"), F.col("w").alias("w1"))
    right = mm.select(F.col("i").alias("k"), "j", F.col("w").alias("w2"))
    return paired(left, right).groupBy("i", "j").agg(F.sum(F.col("w1") * F.col("w2")).alias("w2"))


def column_check(m: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per source column j: cells, distinct targets, weight sum and whether it is off stochastic."""
    return (
        m.groupBy("j")
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.count_distinct("i").alias("targets"),
            F.sum("w").alias("weight_sum"),
        )
        .withColumn("off", F.abs(F.col("weight_sum") - F.lit(1.0)) > F.lit(tolerance))
    )


def duplicate_cells(cells: DataFrame) -> DataFrame:
    """Cells of tags ``a``/``b`` (trimmed) given more than once, with their values' spread."""
    tagged = cells.withColumn("tag", F.trim("tag")).where(F.col("tag").isin(*OPERANDS))
    return (
        tagged.groupBy("tag", "i", "j")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("v").alias("distinct_values"),
            exact_sum("v").alias("v_sum"),
            F.min("v").alias("v_min"),
            F.max("v").alias("v_max"),
        )
        .where(F.col("copies") > 1)
    )


def row_sums(product: DataFrame) -> DataFrame:
    """Per row of a product: cell count, nonzero count and exact row sum."""
    return product.groupBy("i").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("v") != 0).alias("nonzero"),
        exact_sum("v", "row sum").alias("row_sum"),
    )


def vector_nodes(m: DataFrame, x0: DataFrame) -> DataFrame:
    """Every index occurring as a row or column of M or in the start vector: ``i``."""
    return (
        m.select("i")
        .unionByName(m.select(F.col("j").alias("i")))
        .unionByName(x0.select("i"))
        .distinct()
    )


def start_state(node_table: DataFrame, x0: DataFrame) -> DataFrame:
    """The start vector over all nodes (repeated entries summed, absent ones 0): ``i, x``."""
    xv = x0.groupBy("i").agg(F.sum("v").alias("x0"))
    return node_table.join(xv, "i", "left").select("i", F.coalesce("x0", F.lit(0.0)).alias("x"))


def power_round(m: DataFrame, state: DataFrame) -> DataFrame:
    """One round ``x_t(i) = sum_j M(i, j) x_{t-1}(j)`` over every node (0 if nothing pairs).

    ``m`` has merged ``i, j, w``; ``state`` has ``i, x`` for every node.
    Returns ``i, x, old_x, d`` with ``d`` the truncated change in thousandths.
    """
    prev = state.select(F.col("i").alias("j"), F.col("x").alias("xj"))
    sums = m.join(prev, "j").groupBy("i").agg(stable_sum(F.col("w") * F.col("xj")).alias("y"))
    return (
        state.join(sums, "i", "left")
        .select("i", F.coalesce("y", F.lit(0.0)).alias("x"), F.col("x").alias("old_x"))
        .withColumn("d", thousandths("old_x", "x"))
    )


def align_vectors(old: DataFrame, new: DataFrame, key: str = "i", value: str = "x") -> DataFrame:
    """Two vectors side by side over the union of their keys: ``key, old, new``,
    with 0 where a side has no entry (full outer join on the key)."""
    a = old.select(key, F.col(value).alias("old"))
    b = new.select(key, F.col(value).alias("new"))
    return a.join(b, key, "full").select(
        key, F.coalesce("old", F.lit(0.0)).alias("old"), F.coalesce("new", F.lit(0.0)).alias("new")
    )


def mean_truncated_change(old: DataFrame, new: DataFrame, n: int, key: str = "i", value: str = "x") -> DataFrame:
    """One row: ``delta`` = sum of per-key changes truncated to thousandths / 1000 / n,
    and the number of keys compared."""
    aligned = align_vectors(old, new, key, value)
    return aligned.agg(
        (F.sum(thousandths("old", "new")) / F.lit(1000.0) / F.lit(float(n))).alias("delta"),
        F.count(F.lit(1)).alias("nodes"),
    )
