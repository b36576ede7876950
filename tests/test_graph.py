"""Connected components against a union-find over the same small graphs."""

import os
import random

import pytest

from ordermart import jobs
from ordermart.operators.graph import connected_components


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graph(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(120)]
    # A long chain, a few random edges, a self loop and isolated nodes.
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 40)]
    edges += [(rnd.choice(nodes[50:]), rnd.choice(nodes[50:])) for _ in range(30)]
    edges.append((nodes[45], nodes[45]))
    n_df = spark.createDataFrame([(n,) for n in nodes], "id string")
    e_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in connected_components(n_df, e_df).collect()}
    assert got == union_find(nodes, [e for e in edges if e[0] != e[1]])


def test_co_purchase_components(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    items = jobs.clean_order_items(spark, root).select("order_id", "product_id").collect()
    by_order = {}
    for r in items:
        by_order.setdefault(r.order_id, set()).add(r.product_id)
    nodes = {r.product_id for r in items}
    edges = [(a, b) for ps in by_order.values() for a in ps for b in ps if a < b]
    want = union_find(sorted(nodes), edges)
    sizes = {}
    for n, c in want.items():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r.product_id: (r.component_id, r.component_size) for r in jobs.co_purchase_components(spark, root).collect()}
    assert got == {n: (c, sizes[c]) for n, c in want.items()}
