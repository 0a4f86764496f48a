"""Connected parts and rank traps against plain searches on small graphs."""

import random

import pytest

from sparkgrid.plans import graphs


def reach(start, out):
    seen, todo = {start}, [start]
    while todo:
        for x in out.get(todo.pop(), ()):
            if x not in seen:
                seen.add(x)
                todo.append(x)
    return seen


def lists(seed):
    draw = random.Random(seed)
    ids = [str(i) for i in range(1, 60)]
    rows = [(n, [draw.choice(ids) for _ in range(draw.choice([0, 1, 1, 2]))]) for n in draw.sample(ids, 45)]
    chain = [(f"c{i:03d}", [f"c{(i * 7 + 7) // 7 % 40:03d}"]) for i in range(40)]  # one long ring
    return [*rows, *chain, ("c005", ["c006 ", None]), ("alone", []), ("into", ["c001", "alone", "into"]), (rows[0][0] + " ", ["2\r"])]


@pytest.mark.parametrize("seed", [1, 2])
def test_parts_and_traps(spark, tmp_out, seed):
    table = lists(seed)
    spark.createDataFrame(table, "node string, neighbors array<string>").write.parquet(f"{tmp_out}/link_lists.parquet")
    out = {}
    for node, near in table:
        out.setdefault(node.strip(), set()).update(x.strip() for x in near if x)
    nodes = set(out).union(*out.values())
    both = {n: set(out.get(n, ())) for n in nodes}
    for n in out:
        for x in out[n]:
            both[x].add(n)
    parts = {n: reach(n, both) for n in nodes}
    got = {r.node: (r.component, r["size"]) for r in graphs.link_components(spark, tmp_out).collect()}
    assert got == {n: (min(p), len(p)) for n, p in parts.items()}
    ahead = {n: reach(n, out) for n in nodes}
    want = {}
    for n, r in ahead.items():
        if all(n in ahead[x] for x in r):
            want[n] = (min(r), len(r), sum(1 for x in out if x not in r and out[x] & r))
    assert {r.node: (r.trap, r["size"], r.entries) for r in graphs.rank_traps(spark, tmp_out).collect()} == want
