"""Sums and rounding at the edge of their types, on values made for the tests."""

import itertools

import pytest
from pyspark.sql import functions as F

from sparkgrid.functions.numeric import exact_sum, half_up, stable_sum
from sparkgrid.operators import matrix

TOP = 2**63 - 1


def test_a_total_that_fits_is_given_in_any_order(spark):
    for values in itertools.permutations([TOP, 5, -10]):
        rows = spark.createDataFrame([(v,) for v in values], "v long").coalesce(1)
        assert rows.agg(exact_sum("v").alias("s")).first().s == TOP - 5
    with pytest.raises(Exception, match="overflow"):
        spark.createDataFrame([(TOP,), (1,)], "v long").agg(exact_sum("v")).collect()


def test_large_values_are_rounded_and_added_whole(spark):
    one = spark.range(1)
    assert one.select(half_up(F.lit(1e20 / 31)).alias("x")).first().x == pytest.approx(1e20 / 31)
    assert one.select(half_up(F.lit(2.675001)).alias("x")).first().x == 2.68
    rows = spark.createDataFrame([(1e21,), (2.5e21,)], "v double")
    assert rows.agg(stable_sum("v").alias("s")).first().s == pytest.approx(3.5e21)


def test_copies_of_a_cell_are_merged_before_they_are_multiplied(spark):
    cells = spark.createDataFrame([("a", 0, 0, TOP), ("a", 0, 0, 1 - TOP), ("b", 0, 0, 7)], "tag string, i long, j long, v long")
    assert matrix.multiply(*matrix.operands(cells)).first().v == 7
