"""Ranked search against scores of all documents, on made-up texts with ties and odd rows."""

import math
import random
import re
from collections import Counter

import pytest

from ordermart.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]


def best_by_full_scan(docs, queries, k):
    counts = {d: Counter(terms(t)) for d, t in docs if terms(t)}
    lengths = {d: sum(c.values()) for d, c in counts.items()}
    n, total = len(counts), sum(lengths.values())
    df = Counter(t for c in counts.values() for t in c)
    for query, text in queries:
        scores = []
        for d, c in counts.items():
            damping = 50 + 50 * lengths[d] * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * damping))
                        for t in set(terms(text)) & c.keys())
            if score:
                scores.append((-score, d))
        yield from ((query, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("block_postings", [40, 2_000_000])
def test_search_equals_a_full_scan(spark, block_postings):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choice("abcdeéü7") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    text = lambda n: " ".join(vocabulary[min(int(rng.expovariate(0.02)), 299)] for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(400)]
    docs += [(400 + i, docs[7][1]) for i in range(60)]  # more equal scores than places
    docs += [(500, None), (501, ""), (502, "... -- !"), (503, "A-b_C,É É"), (504, text(20_000))]
    queries = [(i, text(rng.randint(1, 30))) for i in range(12)]
    queries += [(20, docs[7][1]), (21, None), (22, "?!"), (23, "unknownword"), (24, "a A É é c")]
    frame = spark.createDataFrame([(d, t, "clash", "clash") for d, t in docs], "doc_id long, text string, query string, score string")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = ranked_search.search_documents(frame.repartition(3), asked, k=20, block_postings=block_postings)
    assert found.columns == ["query", "rank", "id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(best_by_full_scan(docs, queries, 20))


def test_search_in_query_blocks_with_text_ids(spark):
    docs = [(f"d{i}", f"word{i % 7} common{'' if i % 3 else ' common'}") for i in range(50)]
    queries = [(f"q{i}", f"word{i} common") for i in range(7)]
    found = ranked_search.search_documents(
        spark.createDataFrame(docs, "doc_id string, text string"), spark.createDataFrame(queries, "item_id string, text string"),
        k=5, query_block_bytes=20)
    assert sorted(map(tuple, found.collect())) == sorted(best_by_full_scan(docs, queries, 5))


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.search_documents(docs.where("false"), queries).collect() == []
    assert ranked_search.search_documents(docs, queries.where("false")).collect() == []


def test_search_stops_before_the_end_of_the_lists():
    import numpy as np
    n = 20_000
    ids, docs = np.arange(n), np.tile(np.arange(n), 2)
    impacts = np.concatenate([np.arange(n)[::-1] ** 2, np.arange(n)[::-1]])
    lists = ranked_search.ImpactLists(ids, docs, np.repeat([0, 1], n), impacts, 2)
    looked_up = []
    merge = lists._merge
    lists._merge = lambda best, new, scores, k: looked_up.append(len(new)) or merge(best, new, scores, k)
    assert [d for _, d in lists.search([0, 1], [], 10)] == list(range(10))
    assert sum(looked_up) < 1000
