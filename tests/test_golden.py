"""Golden rows worked out by hand: a tiny marketplace (made up for the test)
through cleaning, both facts and the saved layout, and intake typing cases."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ordermart.plans import entities, facts, intake
from ordermart.operators.flatten import flatten_arrays
from ordermart.sources.tables import RAW_SCHEMAS

N = None


def T(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def frame(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def marketplace(spark):
    orders = frame(spark, "shop_orders", [
        ("o1", "c1", "delivered", "2020-01-01 23:59:00", N, N, "2020-01-10 08:00:00", "2020-01-10 00:00:00"),
        ("o1", "c1", "shipped", "2020-01-01 23:59:00", N, N, N, "2020-01-10 00:00:00"),
        ("o2", "c2", "delivered", "2020-02-01 10:00:00", N, N, "2020-02-05 10:00:00", "2020-02-10 00:00:00"),
        ("o3", "c3", "shipped", "2020-03-01 00:00:00", N, N, "bad", "2020-03-15 00:00:00"),
        ("o4", N, "created", "2020-04-01 00:00:00", N, N, N, N),
    ])
    customers = frame(spark, "shop_customers", [
        ("c1", "u1", "01000", " Sao Paulo ", " sp"),
        ("c1", "u1", "01000", " Sao Paulo ", " sp"),
        ("c2", "u1", "20000", "Rio", "rj"),
        ("c3", N, "59000", "Natal", "rn"),
        ("c4", N, "50000", "Recife", "pe"),
        (N, "u9", "66000", "Belem", "pa"),
    ])
    payments = frame(spark, "order_payments", [
        ("o1", 1, "voucher", 1, "5.05"), ("o1", 2, "card", 3, "10.10"), ("o1", 3, "card", 2, N),
        (N, 1, "card", 1, "9.99"),
    ])
    reviews = frame(spark, "order_reviews", [
        ("r1", "o1", "2", N, N, N, N), ("r2", "o1", "5", "great", N, N, N),
        ("r3", "o3", "bad", "slow", N, N, N), (N, "o3", "4", "fine", N, N, N),
    ])
    items = frame(spark, "order_lines", [
        ("o1", 1, "p1", "s1", N, "10.00", "2.50"), ("o1", 1, "p1", "s1", N, "10.00", "2.50"),
        ("o2", 1, "p2", "s2", N, "20.00", N), ("o9", 1, "p9", "s9", N, "1.00", "1.00"),
        ("o1", 2, N, "s1", N, "3.00", "1.00"),
    ])
    products = frame(spark, "shop_products", [("p1", "livros", N, N, N, N, N, N, N), ("p2", "outros", N, N, N, N, N, N, N)])
    names = frame(spark, "category_names", [("livros", "books")])
    sellers = frame(spark, "shop_sellers", [("s1", "01234", "Campinas", "SP"), ("s2", "99999", "Natal", "RN")])
    geo = frame(spark, "zip_geo", [("01234", -22.9, -47.1, N, N), ("1234", -23.5, -46.6, N, N)])
    return orders, customers, payments, reviews, items, products, names, sellers, geo


def test_star_schema_golden(spark):
    orders, customers, payments, reviews, items, products, names, sellers, geo = marketplace(spark)
    o = entities.clean_orders(orders)
    dim = entities.clean_customers(customers)
    assert sorted(tuple(r) for r in dim.select("customer_id", "customer_unique_id", "customer_city", "customer_state").collect()) == [
        ("c1", "u1", "sao paulo", "SP"), ("c3", None, "natal", "RN")]

    fo = facts.fact_orders(o, dim, entities.clean_payments(payments), entities.clean_reviews(reviews))
    saved = {r.order_id: r for r in flatten_arrays(fo).collect()}
    assert set(saved) == {"o1", "o3"}
    o1, o3 = saved["o1"], saved["o3"]
    assert (o1.order_status, o1.total_payment_value, o1.payment_types, o1.max_installments) == (
        "delivered", Decimal("15.15"), "card,voucher", 3)
    assert (o1.review_score, o1.review_comment_title, o1.delivery_days, o1.estimated_days, o1.is_late_delivery) == (
        5, None, 9, 9, True)
    assert (o1.purchase_year, o1.purchase_month) == (2020, 1)
    assert (o3.total_payment_value, o3.payment_types, o3.max_installments, o3.review_score, o3.review_comment_title) == (
        None, "", None, None, "slow")
    assert (o3.delivery_days, o3.estimated_days, o3.is_late_delivery) == (None, 14, None)

    keep = facts.fact_orders(o, entities.clean_customers(customers, keep_repeat=True),
                             entities.clean_payments(payments), entities.clean_reviews(reviews))
    o2 = keep.where("order_id = 'o2'").first()
    assert (o2.delivery_days, o2.estimated_days, o2.is_late_delivery) == (4, 9, False)
    assert keep.count() == 3

    fi = facts.fact_order_items(entities.clean_order_items(items), o,
                                entities.clean_products(products, names), entities.clean_sellers(sellers, geo))
    rows = fi.select("order_id", "item_total", "customer_id", "product_category_name_english", "seller_city",
                     "geolocation_lat", "geolocation_lng", "purchase_year", "purchase_month").collect()
    assert sorted((tuple(r) for r in rows), key=repr) == sorted([
        ("o1", Decimal("12.50"), "c1", "books", "Campinas", -23.5, -46.6, 2020, 1),
        ("o1", Decimal("12.50"), "c1", "books", "Campinas", -23.5, -46.6, 2020, 1),
        ("o2", None, "c2", None, "Natal", None, None, 2020, 2),
        ("o9", Decimal("2.00"), None, None, None, None, None, None, None),
    ], key=repr)


def test_repeated_lookup_key_repeats_products(spark):
    _, _, _, _, _, products, _, _, _ = marketplace(spark)
    names = frame(spark, "category_names", [("livros", "books"), ("livros", "livres")])
    assert entities.clean_products(products, names).where("product_id = 'p1'").count() == 2


def test_empty_inputs(spark):
    orders, customers, payments, reviews, items, products, names, sellers, geo = [
        df.limit(0) for df in marketplace(spark)]
    fo = facts.fact_orders(entities.clean_orders(orders), entities.clean_customers(customers),
                           entities.clean_payments(payments), entities.clean_reviews(reviews))
    fi = facts.fact_order_items(entities.clean_order_items(items), entities.clean_orders(orders),
                                entities.clean_products(products, names), entities.clean_sellers(sellers, geo))
    assert fo.count() == 0 and fi.count() == 0
    assert fo.columns == facts.FACT_ORDER_COLUMNS


def test_name_rule_typing(spark):
    cols = ["price", "price2", "price3", "box_length_cm", "name_length", "payment_installments",
            "seller_zip_code_prefix", "is_late_delivery", "order_status"]
    row = [("12.5", "12,5", " \t", "10", "10", "2.0", "01234", "true", " new ")]
    df = spark.createDataFrame(row, ", ".join(f"{c} string" for c in cols))
    out = intake.coerce_fields(df, cols).first()
    assert out.price == 12.5 and out.price2 is None and out.price3 is None
    assert out.box_length_cm == 10.0 and isinstance(out.box_length_cm, float)
    assert out.name_length == 10 and isinstance(out.name_length, int)
    assert out.payment_installments is None and out.seller_zip_code_prefix == 1234
    assert out.is_late_delivery is None and out.order_status == " new "
    assert out._unparsed == {"price2": "12,5", "payment_installments": "2.0", "is_late_delivery": "true"}
    # The name rule is case-sensitive: "Price" is text. Spark resolves column
    # names case-insensitively, so it gets a frame of its own.
    upper = intake.coerce_fields(spark.createDataFrame([("3",)], "Price string"), ["Price"]).first()
    assert upper.Price == "3" and upper._unparsed == {}


def test_autofill_and_append(spark):
    table = spark.createDataFrame(
        [("s1", "Campinas", "SP", 1.0), ("s1", None, None, 2.0)],
        "seller_id string, seller_city string, seller_state string, price double")
    directory = intake.seller_directory(table)
    assert directory.count() == 2
    subs = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 1), "s1", "", "", "5", "x"),
         (2, dt.datetime(2020, 1, 1), "s7", "Natal", "RN", "6", N),
         (3, dt.datetime(2020, 1, 1), "s1", "", "", "5", "x")],
        "submission_id bigint, submitted_at timestamp_ntz, seller_id string, seller_city string, "
        "seller_state string, price string, coupon_code string")
    filled = {r.submission_id: r for r in intake.autofill_seller(subs, directory).collect()}
    assert (filled[1].seller_city, filled[1].seller_state, filled[1].known_seller) == ("Campinas", "SP", True)
    assert (filled[2].seller_city, filled[2].seller_state, filled[2].known_seller) == ("Natal", "RN", False)

    store = tempfile.mkdtemp(prefix="entries-") + "/t"
    table.write.parquet(store)
    rows = intake.intake_rows(subs, table.schema, directory)
    back = intake.append_records(spark, store, rows)
    assert back.count() == 5
    assert back.where(F.col("price").isin(1.0, 2.0) & F.col("coupon_code").isNull()).count() == 2
    assert back.where("seller_id = 's1' AND seller_city = 'Campinas' AND price = 5.0").count() == 2
