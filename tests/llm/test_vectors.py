"""Vector search against a comparison with all rows."""

import numpy as np
from pyspark.sql import functions as F

from sparkgrid.llm.vectors import nearest


def test_search_finds_nearly_all_neighbours(spark):
    random = np.random.default_rng(3)
    values = random.normal(size=(3000, 24)) * random.uniform(0.5, 1.5, (3000, 1))
    values[100:140] = values[100]  # ties
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [1.0])]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(values)), *odd], "vec_id long, embedding array<double>")
    found = nearest(table, F.col("vec_id") % 50 == 0, top=10).collect()
    hits = 0
    for q in range(0, 3000, 50):
        scores = values @ values[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:10].tolist()
        got = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])]
        assert len(got) == 10
        hits += len(set(best) & set(got))
    assert hits >= 0.9 * 600
    assert {r.query_id for r in found} == set(range(0, 3000, 50))
    assert nearest(table.limit(0), F.lit(True)).count() == 0
