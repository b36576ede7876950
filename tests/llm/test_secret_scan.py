"""The secret scan without reviewed findings. All credentials here are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from ordermart.llm import secret_scan

SCHEMA = "doc_id long, text string, source string, candidate string, label string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice(["ta", "ri", "mo", "len", "su"]) for _ in range(rng.randint(2, 4))) for _ in range(80)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    rows = [(i, prose(40), "site", None, "clash") for i in range(600)]
    rows += [(1000 + i, f'{prose(9)} token = "{rng.getrandbits(160):040x}" {prose(9)}', None, None, None) for i in range(30)]
    rows += [(2000 + i, f"{prose(9)} card {rng.randrange(10**15, 10**16)} {prose(9)}", None, None, None) for i in range(30)]
    return spark.createDataFrame([*rows, rows[0], (3000, None, None, None, None), (3001, "", "", "", "")], SCHEMA).repartition(3)


def secrets(found):
    return {r["id"] for r in found.where("is_secret").collect()}


def test_a_format_held_back_from_training_is_found(docs):
    others = tuple(e for e in secret_scan.EXAMPLES if "substring(h, 1, 40)" not in e[2])
    assert len(others) == len(secret_scan.EXAMPLES) - 3
    found = secrets(secret_scan.scan_secrets(docs, secret_scan.made_up_findings(docs, examples=others)))
    assert len(found & set(range(1000, 1030))) >= 27
    assert len(found & set(range(2000, 2030))) <= 3


def test_made_up_findings_are_of_both_kinds(docs):
    labelled = secret_scan.made_up_findings(docs)
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    assert counts[0] > 100 and counts[1] > 100


def test_tables_that_teach_nothing(spark, docs):
    empty = docs.where("false")
    assert secret_scan.scan_secrets(empty).collect() == []
    bare = spark.createDataFrame([(1, "7 password: hunter2x"), (2, None)], "doc_id long, text string")
    assert [tuple(r) for r in secret_scan.scan_secrets(bare, secret_scan.find_candidates(
        bare, "doc_id", "text", None).withColumn("label", F.lit(1))).collect()] == [(1, 2, "hunter2x", None, True)]
