"""Payment shares, repairs of unreadable values, change feeds and filled entry tables, on rows made up for the tests."""

import random
import tempfile
from decimal import Decimal
from fractions import Fraction

import pytest

from ordermart.plans import accounting, build, repair
from ordermart.plans.change_feed import ChangeFeed
from ordermart.sources.tables import STAR_INPUTS, RawTables

LINES = "order_id string, order_item_id int, product_id string, seller_id string, item_total decimal(19,2)"
PAID = "order_id string, total_payment_value decimal(28,2)"


def test_shares_add_up_and_are_within_a_cent(spark):
    rng = random.Random(11)
    lines, paid = [], []
    for n in range(300):
        size = 10 ** rng.choice([1, 4, 17])
        lines += [(f"o{n}", i % 3, "p", "s", rng.choice([None, Decimal(rng.randint(-2, size)) / 100, Decimal(0)])) for i in range(rng.randint(1, 7))]
        paid.append((f"o{n}", Decimal(rng.randint(-size, 10 * size)) / 100))
    found = {}
    shares = accounting.line_payment_allocation(spark.createDataFrame(lines, LINES), spark.createDataFrame(paid, PAID))
    for row in shares.collect():
        found.setdefault(row["order_id"], []).append((row["item_total"], row["paid_share"]))
    for order, total in paid:
        parts = found[order]
        assert sum(share for _, share in parts) == total
        weights = [max(t or 0, 0) for t, _ in parts]
        weights = weights if sum(weights) else [1] * len(parts)
        for weight, (_, share) in zip(weights, parts, strict=True):
            assert abs(Fraction(share) - Fraction(total) * Fraction(weight) / Fraction(sum(weights))) < Fraction(1, 100)


def test_leftover_cents_and_missing_sides(spark):
    lines = [("tie", 2, "a", "s", Decimal(5)), ("tie", 1, "b", "s", Decimal(5)), ("tie", 1, "a", "s", Decimal(5)),
             ("unpaid", 1, "a", "s", Decimal(5)), ("unreadable", 1, "a", "s", Decimal(5))]
    paid = [("tie", Decimal("-0.02")), ("unreadable", None), ("no lines", Decimal(7)), ("nothing", None)]
    found = accounting.line_payment_allocation(spark.createDataFrame(lines, LINES), spark.createDataFrame(paid, PAID)).collect()
    assert {(r["order_id"], r["order_item_id"], r["product_id"], r["paid_share"]) for r in found} == {
        ("tie", 1, "a", Decimal("-0.01")), ("tie", 1, "b", Decimal("-0.01")), ("tie", 2, "a", Decimal(0)),
        ("unpaid", 1, "a", None), ("unreadable", 1, "a", None), ("no lines", None, None, Decimal(7))}


@pytest.mark.parametrize(("rule", "text", "repaired"), [
    ("bad_money", "1.234,56", "1234.56"), ("bad_money", "-12,5", "-12.5"), ("bad_money", " 7.10\n", "7.10"),
    ("bad_money", "1.234", None), ("bad_money", "12.34,56", None), ("bad_money", "1,234", None), ("bad_money", "", None),
    ("bad_time", "2018-02-03T10:00:00", "2018-02-03 10:00:00"), ("bad_time", "2018-02-30T10:00:00", None),
    ("bad_score", "4.0", "4"), ("bad_score", "4.5", None), ("bad_score", "five", None),
])
def test_only_plain_values_are_repaired(spark, rule, text, repaired):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(repair.repaired_text("v", rule)).first()[0] == repaired


def test_repaired_tables_differ_only_in_repaired_values(spark, odd):
    raw, root = RawTables(spark, odd), tempfile.mkdtemp(prefix="repaired-") + "/raw"
    repair.write_repaired({t: raw[t] for t in STAR_INPUTS}, root)
    again = RawTables(spark, root)
    for table in ("shop_customers", "zip_geo"):
        assert again[table].exceptAll(raw[table]).isEmpty() and raw[table].exceptAll(again[table]).isEmpty()
    before, after = (repair.unread_values({t: tables[t] for t in repair.READ_COLUMNS}) for tables in (raw, again))
    key = ["table_name", "column_name", "original_value", "cells"]
    left = before.where("repaired_value IS NULL").select(key)
    assert before.where("repaired_value IS NOT NULL").count() > 0
    assert sorted(after.select(key).collect()) == sorted(left.collect())
    out = tempfile.mkdtemp(prefix="star-")
    build.build_star_schema(spark, root, out)
    assert build.table_counts(spark, out).count() == 5


def test_change_feed_leads_from_one_state_to_the_next(spark):
    columns = "k string, b int, a array<string>"
    before = spark.createDataFrame([("same", None, ["x"]), ("gone", 1, None), ("new value", None, []), ("both", 1, ["x"])], columns)
    after = spark.createDataFrame([("same", None, ["x"]), ("added", None, None), ("new value", 2, []), ("both", 2, None)], columns)
    feed = ChangeFeed(spark, tempfile.mkdtemp(prefix="feed-") + "/feed")
    assert feed.publish("1", before, after, ["k"])
    assert not feed.publish("1", before, after, ["k"])
    assert feed.publish("2", after, after, ["k"])
    assert feed.read("2").isEmpty()
    changes = {r["k"]: tuple(r)[1:] for r in feed.read("1").collect()}
    assert changes == {
        "gone": (1, None, "delete", []), "added": (None, None, "insert", []),
        "new value": (2, [], "update", ["b"]), "both": (2, None, "update", ["a", "b"])}
    with pytest.raises(FileNotFoundError):
        feed.read("3")
