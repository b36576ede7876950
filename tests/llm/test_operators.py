"""Corpus operators against brute force, exact round trips and held-out accuracy, on small
made-up documents. Each table holds nulls, empty and blank texts, repeats and a clashing column."""

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import (
    decontamination, line_dedup, near_duplicates, outliers, packing, quality_compression,
    secret_scan, sharding, substring_dedup, toxicity,
)
from ordermart.llm.jobs import rank_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, score string, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(text or "")


def prose(rng, n):
    return " ".join("".join(rng.choice(["ta", "ri", "mo", "len", "su", "ka"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    base = [prose(rng, rng.randint(60, 200)) for _ in range(30)]
    passage = prose(rng, 70)
    near = []
    for text in base[:8]:
        changed = text.split()
        changed[rng.randrange(len(changed))] = "other"
        near.append(" ".join(changed))
    shared = [f"{prose(rng, 20)} {passage}\n{prose(rng, 15)}" for _ in range(6)]
    odd = [None, "", "  \n\t ", "one", "One", base[3], base[3], "é" * 300, prose(rng, 6000), "x" * 200_000]
    return base + near + shared + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", 0, "clash", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id here", None, None, None, None, None, None)], SCHEMA).repartition(3)


def test_packing_is_an_exact_round_trip(docs, texts):
    tokenizer = packing.load_tokenizer(rank_file())
    rows = packing.sequence_pieces(packing.pack_sequences(docs.where("doc_id != 4"), rank_file(), buffer_pieces=8)).collect()
    for i, text in enumerate(texts):
        if i != 4:
            pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
            ids = np.concatenate([np.frombuffer(r["token_ids"], "<u4") for r in pieces]).tolist()
            assert ids[-1] == 0 and tokenizer.decode(ids[:-1]) == (text or "")
            assert [r["start"] for r in pieces] == [0, *itertools.accumulate(r["length"] for r in pieces)][:-1]
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), key=lambda r: r["sequence_id"]):
        own = list(own)
        assert [r["offset"] for r in own] == [0, *itertools.accumulate(r["length"] for r in own)][:-1]
        assert sum(r["length"] for r in own) <= own[0]["window_tokens"]


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = []
    for t in texts:
        w = words_of((t or "").lower())
        sets.append({tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set())
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    found = near_duplicates.near_duplicate_components(docs, shingle_words=2).collect()
    assert len(found) == len(texts) + 2
    assert all(r["component_id"] == root(r["id"]) and r["n_shingles"] == len(sets[r["id"]]) for r in found if r["id"] is not None)
    left = near_duplicates.drop_near_duplicates(docs.where("doc_id IS NOT NULL"), shingle_words=2)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({root(i) for i in range(len(texts))})


def test_repeated_windows_match_brute_force(docs, texts):
    window, first = 50, {}
    for i, t in enumerate(texts):
        w = words_of(t)
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k:k + window]), i)
    found = {r["id"]: r for r in substring_dedup.remove_repeats(docs, window=window).collect()}
    for i, t in enumerate(texts):
        w = words_of(t)
        gone = {j for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i for j in range(k, k + window)}
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), len(gone))
        assert found[i]["kept_text"] == " ".join(x for j, x in enumerate(w) if j not in gone)


def test_shards_are_even_and_keep_groups(docs):
    rows = sharding.assign_shards(sharding.text_sizes(docs), "text_hash", ["bytes", "tokens"], 3).collect()
    assert len(rows) == docs.count()
    for shard in range(3):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    small = [r for r in rows if r["bytes"] < 1000]
    assert len({(r["text_hash"], r["shard"]) for r in small}) == len({r["text_hash"] for r in small})
    even = sharding.place(np.random.default_rng(1).lognormal(size=(2000, 3)), 8)
    assert len(set(even)) == 8


def test_site_lines(spark):
    pages = [(f"s{i % 2}", f"Menu\nstory {i}\n\n  Menu  " if i % 2 else f"story {i}\nMenu") for i in range(40)]
    pages += [("s0", None), (None, "Menu"), ("s0", "")]
    frame = spark.createDataFrame(pages, "source string, text string").withColumn("site", F.lit("clash"))
    left = line_dedup.drop_boilerplate(frame, max_ratio=0.5, min_pages=5)
    assert left.columns == ["source", "text", "site", "lines_dropped"]
    assert line_dedup.drop_boilerplate(left).columns == left.columns
    found = {(r["source"], r["text"], r["lines_dropped"]) for r in left.collect()}
    assert found == {(s, f"story {i}\n" if i % 2 else f"story {i}", 2 if i % 2 else 1) for i, (s, _) in enumerate(pages[:40])} | {
        ("s0", None, 0), (None, "Menu", 0), ("s0", "", 0)}


def test_statistics_and_outliers(spark, docs, texts):
    counts = {r["id"]: r for r in outliers.text_statistics(docs, "doc_id", "text", ["lang", "source"]).collect()}
    for i, t in enumerate(texts):
        w = words_of(t)
        runs = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        again = {j for k, x in enumerate(runs) if runs.count(x) > 1 for j in (k, k + 1, k + 2)} if len(w) < 1000 else None
        assert (counts[i]["n_words"], counts[i]["word_chars"]) == (len(w), sum(map(len, w)))
        assert again is None or counts[i]["n_repeat_words"] == len(again)
    lines = spark.createDataFrame([(1, "f\nf\nff\nff\n\f\n\f\nend")], "doc_id long, text string")  # letters f, and page breaks
    assert outliers.text_statistics(lines, "doc_id", "text", []).first()["n_dup_lines"] == 2
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randint(80, 300)), "en", "a") for i in range(300)]
    rows += [(1000 + i, " ".join(f"{w}***" for w in prose(rng, 150).split()), "en", "a") for i in range(10)]
    found = outliers.reject_outliers(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r["id"] for r in found if not r["kept"]} == set(range(1000, 1010))


def test_reparameterised_questions_are_found(spark):
    item = "Tom buys 12 apples and then Anna gives Tom 30 kg of fresh pears from the old farm"
    rows = [(1, f"before this. {item} and after"), (2, item.replace("Tom", "Tim").replace("12", "15").replace("Anna", "Rosa")),
            (3, item.replace("gives Tom", "gives Anna").replace("Tom", "Tim")), (4, "quite another text about pears"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item", F.lit("clash"))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    for block_bytes in (1_000_000, 10):  # one block, and several
        found = decontamination.benchmark_matches(docs, benchmark, block_bytes=block_bytes).collect()
        assert {(r["id"], r["item"], r["verbatim"]) for r in found} == {(1, 7, True), (2, 7, False)}


def leaks(spark, texts, items):
    """Numbers of the texts and items that match, and whether they are exact."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.benchmark_matches(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return {(r["id"], r["item"], r["verbatim"]) for r in found.collect()}


def test_questions_of_mostly_numbers_are_found_as_exact_copies(spark):
    items = ["What is 12 + 30 - 4?", "Add 3 5 8 13 21 34 55 89 144 233 377"]
    texts = [f"so: {items[0]} said he", "What is 15 + 31 - 2?", f"{items[1]} now", "Add 4 6 9 14 22 35 56 90 145 234 378"]
    assert leaks(spark, texts, items) == {(0, 0, True), (2, 1, True)}


def test_questions_are_found_in_other_letter_case(spark):
    items = ["Then Tom met Anna and Rosa near Paris while Peter drove Maria from London to Madrid with 12 dogs",
             "Der alte Bauer gibt dem Kind im Garten einen Apfel und der Frau im Haus eine Birne"]
    texts = [items[0].lower(), items[0].upper(), items[0].lower().replace("12", "15"), items[1].lower(), items[1]]
    assert leaks(spark, texts, items) == {(0, 0, True), (1, 0, True), (2, 0, False), (3, 1, True), (4, 1, True)}


def test_a_conflict_between_values_leaves_out_only_its_windows(spark):
    item = ("On the farm Tom picks 12 ripe apples before noon and puts them all into a large wooden box near the gate "
            "and then sells 30 of them to a friend of Tom at the market")
    texts = [item.replace("friend of Tom", "friend of Tim"), item.replace("12", "15").replace("30", "15")]
    assert leaks(spark, texts, [item]) == {(0, 0, False), (1, 0, False)}


def test_long_passages_of_long_questions_are_found(spark):
    words = prose(random.Random(8), 400).split()
    texts = [" ".join(words[150:250]), " ".join(words[150:170])]
    assert leaks(spark, texts, [" ".join(words)]) == {(0, 0, True)}


@pytest.mark.parametrize("kind", ["toxicity", "quality"])
def test_held_out_accuracy(spark, data_dir, kind):
    root = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    if kind == "toxicity":
        model = toxicity.fit_toxicity(docs, labels.where(~held))
        scored, label = toxicity.score_toxicity(docs, model), "toxic"
        scorer = toxicity.Scorer(model)
        for disguised in ("such an 1d10t he is", "what a s t u p i d thing", "moooron", "p@thet1c",
                          "how stuupid", "an idio7", "so stu-pid", "s  t  u  p  i  d"):  # made up for the test
            assert scorer.score(disguised) > 0.3 > scorer.score("a plain sentence")
    else:
        scored, label = quality_compression.score_quality(docs, quality_compression.fit_quality(docs, labels.where(~held))), "quality"
    rows = scored.join(labels, "doc_id").where(held).select(((F.col("score") >= 0.3).cast("int") == F.col(label)).cast("int")).collect()
    assert np.mean([r[0] for r in rows]) > 0.95


def test_doubled_marks_are_restored_with_and_without_repeats():
    scorer = toxicity.Scorer(toxicity.ToxicityModel(np.ones((28, 28, 28)), {}))
    assert scorer.restore_word(b"a$$").split() == ["as", "ass"]
    assert scorer.restore_word(b"plain") == ""


def test_rare_insults_are_learned(spark):
    rng = random.Random(4)  # the insults are made up for the test
    rows = [(i, f"{prose(rng, 8)} {'zorvelt' if i < 12 else 'grumbok' if i < 2000 else 'gentle'}", int(i < 2000)) for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert {" zorvelt ", " grumbok "} <= set(toxicity.fit_toxicity(docs, docs).evidence)


def test_models_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert {r[0] for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)).select("score").collect()} == {0.5}
    assert {r[0] for r in quality_compression.score_quality(docs, quality_compression.fit_quality(docs, none)).select("score").collect()} == {0.5}


def test_a_text_that_a_twentieth_of_all_rows_hold_stays_in_one_shard(spark):
    rows = [(i, "the same text" if i % 20 == 0 else f"text {i} " * (i % 9)) for i in range(4000)]
    sizes = sharding.text_sizes(spark.createDataFrame(rows, "doc_id long, text string"))
    placed = sharding.assign_shards(sizes, "text_hash", ["bytes", "tokens"], 8).collect()
    assert len({r["shard"] for r in placed if r["id"] % 20 == 0}) == 1
    loads = [sum(r["bytes"] for r in placed if r["shard"] == s) for s in range(8)]
    assert max(loads) < 1.02 * min(loads)


def test_secrets_are_told_from_lookalikes(spark):
    rng = random.Random(3)  # credentials and numbers below are made up for the test
    rows = [(i, f'tari mo token = "{rng.getrandbits(160):040x}" len su' if i % 2 else f"tari card {rng.randrange(10**15, 10**16)} su") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    found = secret_scan.find_candidates(docs, "doc_id", "text", None)
    labelled = found.where("id < 100").withColumn("label", (F.col("id") % 2).cast("int"))
    scanned = secret_scan.scan_secrets(docs, labelled).collect()
    assert len(scanned) == 200 and all(r["is_secret"] == bool(r["id"] % 2) for r in scanned)


def test_short_and_digitless_secrets_are_candidates(spark):
    texts = ["password is hunter2. ok", "pwd=s3cr3t!", "the token 'qWxZpL' now", "use AKQZWJXPLMVBTRNCYHDG here", "a plain text, ----------------"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")  # the credentials are made up for the test
    found = {(r["id"], r["candidate"]) for r in secret_scan.find_candidates(docs, "doc_id", "text", None).collect()}
    assert found == {(0, "hunter2"), (1, "s3cr3t!"), (2, "qWxZpL"), (3, "AKQZWJXPLMVBTRNCYHDG")}


def test_empty_tables(spark, docs):
    empty = docs.where("doc_id < 0")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        packing.pack_sequences(empty, rank_file()), near_duplicates.near_duplicate_components(empty),
        substring_dedup.remove_repeats(empty), line_dedup.drop_boilerplate(empty), outliers.reject_outliers(empty),
        decontamination.benchmark_matches(empty, benchmark), decontamination.benchmark_matches(docs, benchmark),
        sharding.assign_shards(sharding.text_sizes(empty), "text_hash", ["bytes"], 4),
    ]
    assert [r.count() for r in results] == [0] * len(results)
