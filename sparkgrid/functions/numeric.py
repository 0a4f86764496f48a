"""Arithmetic rules: exact 64-bit sums, half-up rounding and truncated change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str, what: str = "sum", kind: str = "decimal(20,0)") -> Column:
    """Aggregate: 64-bit sum that fails the job only if the total itself doesn't fit.

    Values are added as decimals, so running sums may leave 64 bits in between
    and the order of the rows doesn't matter.  ``kind`` must hold each value.
    """
    c = _col(c)
    s = F.sum(c.cast(kind)).try_cast("bigint")
    return F.when(
        s.isNull() & (F.count(c) > 0), F.raise_error(F.lit(f"64-bit overflow in {what}"))
    ).otherwise(s)


def exact_long(total: Column | str, what: str = "total") -> Column:
    """A decimal total as BIGINT; fails the job if it doesn't fit."""
    total = _col(total)
    found = total.try_cast("bigint")
    return F.when(
        found.isNull() & total.isNotNull(), F.raise_error(F.lit(f"64-bit overflow in {what}"))
    ).otherwise(found)


def exact_product(a: Column | str, b: Column | str, what: str = "product") -> Column:
    """64-bit product that fails instead of wrapping; null when an operand is null."""
    a, b = _col(a), _col(b)
    p = F.try_multiply(a, b)
    return F.when(
        p.isNull() & a.isNotNull() & b.isNotNull(),
        F.raise_error(F.lit(f"64-bit overflow in {what}")),
    ).otherwise(p)


def half_up(x: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` decimals with halves going up: ``floor(x * 10^d + 0.5) / 10^d``.

    Spark's ``round`` rounds halves away from zero after a decimal conversion,
    which differs for negative halves and for values such as 1.005.
    """
    scale = float(10**digits)
    return _whole(_col(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def _whole(x: Column) -> Column:
    """Floor as DOUBLE.  Doubles from 2^53 on are whole already, and some don't fit the BIGINT of ``floor``."""
    return F.when(F.abs(x) < F.lit(2.0**53), F.floor(x).cast("double")).otherwise(x)


def thousandths(old: Column | str, new: Column | str) -> Column:
    """Whole thousandths in the change ``|new - old|``, truncated, as DOUBLE.

    Sums of them are exact up to 2^53 and don't overflow for fast-growing vectors.
    """
    return _whole(F.abs(_col(new) - _col(old)) * F.lit(1000.0))


def stable_sum(c: Column | str) -> Column:
    """Aggregate: sum of doubles that does not depend on the order rows arrive in.

    Each value is rounded to 18 decimals and added exactly as DECIMAL(38, 18),
    so every run, partitioning and retry gives the same bits; the result is
    converted back to DOUBLE.  Sums with values beyond 10^20 in size are added as doubles.
    """
    c = _col(c)
    as_dec = c.try_cast("decimal(38,18)")
    s = F.try_sum(as_dec)
    bad = (F.count(c) > 0) & (s.isNull() | (F.count(c) != F.count(as_dec)))
    return F.when(bad, F.sum(c)).otherwise(s.cast("double"))
