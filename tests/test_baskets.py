"""Basket pair counts against a brute-force count, with baskets that fill one
block and baskets that are cut into many."""

import itertools
import random

import pytest

from ordermart.operators.baskets import association_rules, pair_counts


def brute_pairs(rows, min_count):
    baskets = {}
    for b, i in rows:
        if i is not None:
            baskets.setdefault(b, set()).add(i)
    counts = {}
    for items in baskets.values():
        for a, c in itertools.combinations(sorted(items), 2):
            counts[(a, c)] = counts.get((a, c), 0) + 1
    return {k: v for k, v in counts.items() if v >= min_count}


@pytest.mark.parametrize("block_items", [3, 500])
def test_pair_counts_brute_force(spark, block_items):
    rnd = random.Random(3)
    items = [f"p{i:02d}" for i in range(25)]
    rows = []
    for b in range(60):
        for _ in range(rnd.randint(1, 5)):
            rows.append((f"o{b:03d}", rnd.choice(items)))
    # Three huge baskets holding most items, repeated lines and a null item.
    for b in ("big1", "big2", "big3"):
        rows += [(b, i) for i in items if rnd.random() < 0.8]
    rows += [("o000", "p01"), ("o000", "p01"), ("o001", None)]
    df = spark.createDataFrame(rows, "order_id string, product_id string")
    got = {(r.a, r.b): r["count"] for r in pair_counts(df, "order_id", "product_id", 2, block_items).collect()}
    assert got == brute_pairs(rows, 2)


def test_pair_counts_of_an_item_in_many_large_baskets(spark):
    rows = [(f"o{b}", i) for b in range(40) for i in ["hot", *(f"p{(7 * b + k) % 90}" for k in range(30)), f"only{b}"]]
    df = spark.createDataFrame(rows, "order_id string, product_id string")
    got = {(r.a, r.b): r["count"] for r in pair_counts(df, "order_id", "product_id", 3, block_items=8).collect()}
    assert got == brute_pairs(rows, 3)


def test_association_rules_brute_force(spark):
    rnd = random.Random(9)
    cats = ["a", "b", "c", "d", "e"]
    rows = [(f"o{b}", rnd.choice(cats + [None])) for b in range(80) for _ in range(rnd.randint(1, 4))]
    df = spark.createDataFrame(rows, "order_id string, cat string")
    got = {(r.a, r.b): (r.both, r.support, r.confidence, r.lift) for r in association_rules(df, "order_id", "cat", 5).collect()}
    baskets = {}
    for b, c in rows:
        if c is not None:
            baskets.setdefault(b, set()).add(c)
    n = len(baskets)
    hold = {c: sum(c in s for s in baskets.values()) for c in cats}
    want = {}
    for x in cats:
        for y in cats:
            if x != y:
                both = sum(x in s and y in s for s in baskets.values())
                if both >= 5:
                    conf = both / hold[x]
                    want[(x, y)] = (both, both / n, conf, conf / (hold[y] / n))
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        for g, w in zip(got[k][1:], want[k][1:]):
            assert abs(g - w) < 1e-12
