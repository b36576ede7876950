"""The prefix trie against one that is built turn by turn, on made-up conversations."""

import hashlib
import random
from collections import defaultdict

from ordermart.llm.jobs import shared_prefixes

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def trie_by_turns(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])
        ends[turns].append(c)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[p] for p in children[path]) or 1
        words = len(path[-1][1].split()) if path else 0
        saved[path] = (len(members[path]) - 1) * words + sum(saved[p] for p in children[path])
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, m in members.items())


def built(turns, ids):
    return sorted(tuple(-1 if v is None else v for v in row) for row in shared_prefixes(turns, ids).collect())


def test_trie_equals_one_built_turn_by_turn(spark):
    rng = random.Random(4)
    conversations = {}
    for c in range(300):
        opening = [("user", "hello there"), ("bot", "hi  how\nare you")][:rng.randint(0, 2)]
        conversations[c * 37] = tuple(opening + [(rng.choice(["user", "bot", ""]), rng.choice(["", "yes", "no no"])) for _ in range(rng.randint(0, 6))])
    long = tuple(("user", f"turn {i} of many") for i in range(70))
    conversations |= {90_001: long, 90_002: long[:33], 90_003: long[:64] + (("user", "other end"),)}
    conversations |= {100_000 + i: (("user", "the same question"),) for i in range(200)}
    rows = [(c, i or None, role or None, text or None, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert built(spark.createDataFrame([*rows, (None, 1, "user", "no conversation", None)], SCHEMA).repartition(3), ids) == trie_by_turns(conversations)


def test_small_and_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert built(none, none.select("conv_id")) == []
    ids = spark.createDataFrame([(5,), (3,)], "conv_id long")
    assert built(none, ids) == trie_by_turns({5: (), 3: ()})
    twice = spark.createDataFrame([(3, 1, "user", "a b", None)] * 2, SCHEMA)
    assert built(twice, ids) == trie_by_turns({5: (), 3: (("user", "a b"),) * 2})
