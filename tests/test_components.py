"""Connected components against union-find."""

from __future__ import annotations

import random

from nearspark.operators import candidates, components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: min(y for y in parent if find(y) == find(x)) for x in parent}


def test_long_chain_and_random_graph(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 160)]
    rng.shuffle(chain)
    extra = [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(80)]
    edges = chain + extra
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in components.connected_components(df).collect()}
    assert got == _union_find(edges)


def test_groups_to_components_per_scope(spark):
    groups = spark.createDataFrame(
        [(1, [2, 9]), (1, [9, 10]), (1, [5, 5]), (2, [2, 3])], "batch_id bigint, doc_ids array<bigint>"
    )
    links = candidates.group_links(groups, ["batch_id"])
    got = {(r.batch_id, r.node): r.component for r in components.connected_components(links, ["batch_id"]).collect()}
    assert got == {(1, 2): 2, (1, 9): 2, (1, 10): 2, (1, 5): 5, (2, 2): 2, (2, 3): 2}
