"""Entered orders become fact lines only where the shop's own tables lack the order (made-up rows)."""

from decimal import Decimal

from ordermart.plans.facts import entered_lines, fact_order_items_with_entries

ENTRY = ("order_id string, order_item_id bigint, product_id string, seller_id string, price double, freight_value double,"
         " order_status string, order_purchase_timestamp string, seller_city string")
BOUGHT = "2018-10-05 10:00:00"


def known(spark):
    return spark.createDataFrame([("stored",)], "order_id string"), spark.createDataFrame([("lines only",)], "order_id string")


def test_amounts_are_rounded_from_their_shortest_form(spark):
    amounts = [(2.675, 1.005), (-2.675, 0.125), (float("nan"), 1.0), (float("inf"), 2.0), (1e16, 3.0), (None, 4.0), (9e15, 0.004999)]
    entries = spark.createDataFrame([(f"o{i}", i, "p", "s", *pair, "new", BOUGHT, "x") for i, pair in enumerate(amounts)], ENTRY)
    items, orders = known(spark)
    found = {r.order_item_id: (r.price, r.freight_value, r.item_total) for r in entered_lines(entries, items, orders).collect()}
    money = [("2.68", "1.01", "3.69"), ("-2.68", "0.13", "-2.55"), (None, "1.00", None), (None, "2.00", None), (None, "3.00", None),
             (None, "4.00", None), ("9000000000000000.00", "0.00", "9000000000000000.00")]
    assert found == {i: tuple(v and Decimal(v) for v in row) for i, row in enumerate(money)}


def test_known_orders_and_missing_keys_are_left_out_and_repeats_stay(spark):
    rows = [(order, 1, product, seller, 1.0, 1.0, " new ", when, "typed") for order, product, seller, when in [
        ("stored", "p", "s", BOUGHT), ("lines only", "p", "s", BOUGHT), (None, "p", "s", BOUGHT), ("a", None, "s", BOUGHT),
        ("a", "p", None, BOUGHT), ("a", "p", "s", BOUGHT), ("a", "p", "s", BOUGHT), ("b", "?", "?", "2018-02-30 10:00:00")]]
    orders = spark.createDataFrame([("stored", "c", "delivered", None)], "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz")
    items = spark.createDataFrame(
        [("lines only", 1, "p", "s", None, None, None, None)],
        "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date string,"
        " price decimal(18,2), freight_value decimal(18,2), item_total decimal(19,2)")
    products = spark.createDataFrame([("p", "toys")], "product_id string, product_category_name_english string")
    sellers = spark.createDataFrame([("s", "recife", "PE", -8.0, -34.9)], "seller_id string, seller_city string, seller_state string, geolocation_lat double, geolocation_lng double")
    fact = fact_order_items_with_entries(items, orders, products, sellers, spark.createDataFrame(rows, ENTRY))
    found = sorted((r.order_id, r.entered, r.order_status, r.product_category_name_english, r.seller_city, r.purchase_year) for r in fact.collect())
    assert found == [("a", True, " new ", "toys", "recife", 2018), ("a", True, " new ", "toys", "recife", 2018),
                     ("b", True, " new ", None, None, None), ("lines only", False, None, "toys", "recife", None)]
