"""Options of the commands, on small inputs that the tests make up."""

import pytest

from sparkgrid.__main__ import parser, run


def _run(spark, *words):
    return run(spark, parser().parse_args([str(w) for w in words]))


def _lines(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_a_given_shape_has_its_empty_rows_and_columns(spark, tmp_out):
    with open(f"{tmp_out}/cells", "w") as f:
        f.write("a,0,0,2\nb,0,1,3\n")
    _run(spark, "matrix-multiply", f"{tmp_out}/cells", f"{tmp_out}/grid", "--shape", 3, 4)
    assert _lines(spark, f"{tmp_out}/grid") == sorted(f"{i},{j}\t{6 if (i, j) == (0, 1) else 0}" for i in range(3) for j in range(4))
    with pytest.raises(ValueError, match="outside the shape"):
        _run(spark, "matrix-multiply", f"{tmp_out}/cells", f"{tmp_out}/small", "--shape", 1, 1)


def test_ranking_commands_write_rounds_as_lines(spark, tmp_out):
    with open(f"{tmp_out}/cells", "w") as f:
        f.write("a,0,1,1\na,1,0,1\nb,0,0,1\nb,1,0,1\n")
    inputs = f"{tmp_out}/cells,{tmp_out}/cells"
    _run(spark, "power-iteration", inputs, f"{tmp_out}/power", "--format", "text", "--lines", f"{tmp_out}/vectors", "--order", 3)
    assert len(_lines(spark, f"{tmp_out}/vectors/round=1")) == 3
    with open(f"{tmp_out}/links", "w") as f:
        f.write("x\ty\ny\tx\n")
    _run(spark, "pagerank", f"{tmp_out}/links", f"{tmp_out}/ranks", "--format", "text", "--lines", f"{tmp_out}/states")
    assert _lines(spark, f"{tmp_out}/states/round=1") == ["x\t1.0\ty", "y\t1.0\tx"]


def test_unused_options_are_refused(spark):
    with pytest.raises(ValueError, match="busiest-sensor doesn't use --from, --order"):
        _run(spark, "busiest-sensor", "in", "out", "--from", "2014-08-01 00:00:00", "--order", 3)
