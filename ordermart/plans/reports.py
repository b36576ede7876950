"""Reports over the cleaned tables and facts.

Each function takes cleaned (or raw) DataFrames and returns one report. All of
them are grouped aggregations, joins and windows that Spark runs partially
before each shuffle; none collects rows to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.scalars import (
    haversine_km,
    normalise_city,
    pad_zip,
    parse_money,
    parse_score,
    parse_time,
    seconds_between,
)
from ordermart.operators.calendar import daily_counts_with_trailing_mean, month_index, with_previous_month
from ordermart.operators.keys import keep_lowest_per_key, require_keys
from ordermart.operators.ranking import top_k_per_group


def _ratio(num, den):
    """``num / den`` as double, null when the denominator is null or 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _count_true(c):
    return F.count(F.when(c, True))


# Sellers, orders and lines ------------------------------------------------------

def sellers_without_coordinates(sellers: DataFrame) -> DataFrame:
    """Cleaned sellers whose zip prefix has no known latitude."""
    return sellers.where(F.col("geolocation_lat").isNull()).select("seller_id", "seller_zip_code_prefix")


def daily_orders_rolling(orders: DataFrame) -> DataFrame:
    """Orders per purchase day (gaps filled with 0) and a seven-day trailing mean."""
    daily = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return daily_counts_with_trailing_mean(daily, "purchase_date", "orders", 7, "rolling_7d")


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Cleaned orders per status text exactly as stored."""
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))


def unpaid_orders(orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Cleaned orders with no payment row at all (an anti-join on order_id)."""
    paid = raw_payments.where(F.col("order_id").isNotNull()).select("order_id")
    return orders.join(paid, "order_id", "left_anti").select(
        "order_id", "order_status", "order_purchase_timestamp"
    )


def orphan_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Cleaned lines whose order is not among the cleaned orders, per order id."""
    return (
        items.join(orders.select("order_id"), "order_id", "left_anti")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    )


def basket_size_histogram(items: DataFrame) -> DataFrame:
    """How many orders have one, two, three or more cleaned lines."""
    per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines_per_order"))
    return per_order.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("orders"))


def payment_item_reconciliation(fact_orders_df: DataFrame, items: DataFrame) -> DataFrame:
    """What each order paid against the value of its lines, exactly."""
    lines = (
        items.where(F.col("item_total").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("item_total").alias("lines_total"))
    )
    paid = fact_orders_df.where(F.col("total_payment_value").isNotNull()).select(
        "order_id", F.col("total_payment_value").alias("paid")
    )
    return lines.join(paid, "order_id", "inner").select(
        "order_id", "lines_total", "paid", (F.col("paid") - F.col("lines_total")).alias("difference")
    )


def untranslated_categories(products: DataFrame) -> DataFrame:
    """Product categories without an English name, with their product counts."""
    return (
        products.where(
            F.col("product_category_name").isNotNull() & F.col("product_category_name_english").isNull()
        )
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("products"))
    )


def order_version_history(raw_orders: DataFrame) -> DataFrame:
    """Orders that arrived more than once: versions, statuses and whether copies differ.

    Copies differ when the lowest and highest whole rows (nulls as values) are
    not equal, which is a two-value aggregate rather than a set of rows.
    """
    cols = raw_orders.columns
    row = F.struct(*[F.struct(F.col(c).isNull(), F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in cols])
    return (
        raw_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sort_array(F.collect_set("order_status")).alias("statuses"),
            F.min(row).alias("_lo"),
            F.max(row).alias("_hi"),
        )
        .where(F.col("versions") >= 2)
        .select("order_id", "versions", "statuses", (F.col("_lo") != F.col("_hi")).alias("differs"))
    )


# Sales -----------------------------------------------------------------------

def monthly_revenue(items_fact: DataFrame) -> DataFrame:
    """Lines, distinct orders, merchandise value and freight per purchase month."""
    return (
        items_fact.where(F.col("purchase_year").isNotNull())
        .groupBy("purchase_year", "purchase_month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("price").alias("revenue"),
            F.sum("freight_value").alias("freight"),
        )
    )


def revenue_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per English category; untranslated and unknown products form the null row.

    Lines are summed per product before they meet the products. Only the count of orders
    needs the single lines, as an order may hold several products of a category.
    """
    key = "product_category_name_english"
    category = products.select("product_id", key)
    sales = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    sales = sales.join(category, "product_id", "left").groupBy(key).agg(
        F.sum("lines").alias("lines"), F.count("product_id").alias("products"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    orders = items.select("product_id", "order_id").join(category, "product_id", "left").select(key, "order_id").distinct()
    orders = orders.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("orders"))
    return sales.join(orders, F.col(key).eqNullSafe(F.col("_key"))).select(key, "lines", "products", "orders", "revenue")


def category_monthly_growth(items_fact: DataFrame) -> DataFrame:
    """Monthly value per English category and its change from the month before."""
    key = "product_category_name_english"
    monthly = (
        items_fact.where(
            F.col("purchase_year").isNotNull() & F.col("price").isNotNull() & F.col(key).isNotNull()
        )
        .groupBy(key, "purchase_year", "purchase_month")
        .agg(F.sum("price").alias("revenue"))
    )
    out = with_previous_month(monthly, [key], "revenue", "prev_revenue")
    return out.select(
        key, "purchase_year", "purchase_month", "revenue", "prev_revenue",
        (_ratio(F.col("revenue"), F.col("prev_revenue")) - 1).alias("growth"),
    )


def seller_monthly_rank(items_fact: DataFrame, top: int = 10) -> DataFrame:
    """Top sellers by monthly value (shared ranks that skip) with last month's value."""
    monthly = (
        items_fact.where(F.col("purchase_year").isNotNull() & F.col("price").isNotNull())
        .groupBy("purchase_year", "purchase_month", "seller_id")
        .agg(F.sum("price").alias("revenue"))
    )
    ranked = top_k_per_group(
        monthly, ["purchase_year", "purchase_month"], [F.col("revenue").desc()], top, "rank", ties="rank"
    )
    out = with_previous_month_from(ranked, monthly)
    return out.select(
        "purchase_year", "purchase_month", "seller_id", "revenue", F.col("rank").cast("int"), "prev_revenue"
    )


def with_previous_month_from(ranked: DataFrame, monthly: DataFrame) -> DataFrame:
    """Attach each ranked seller's revenue of the previous month from ``monthly``."""
    prev = monthly.select(
        "seller_id",
        (month_index("purchase_year", "purchase_month") + 1).alias("_m"),
        F.col("revenue").alias("prev_revenue"),
    )
    return ranked.withColumn("_m", month_index("purchase_year", "purchase_month")).join(
        prev, ["seller_id", "_m"], "left"
    ).drop("_m")


def top_sellers_per_state(items_fact: DataFrame, top: int = 3) -> DataFrame:
    """The sellers with the highest merchandise value in each seller state."""
    rev = (
        items_fact.where(F.col("seller_state").isNotNull())
        .groupBy("seller_state", "seller_id")
        .agg(F.sum("price").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    ranked = top_k_per_group(
        rev, ["seller_state"], [F.col("revenue").desc(), F.col("seller_id").asc()], top, "rank"
    )
    return ranked.select("seller_state", F.col("rank").cast("int"), "seller_id", "revenue")


def top_products_per_category(items_fact: DataFrame, top: int = 5) -> DataFrame:
    """The most sold products (by lines) in each English category."""
    key = "product_category_name_english"
    lines = (
        items_fact.where(F.col(key).isNotNull())
        .groupBy(key, "product_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    ranked = top_k_per_group(lines, [key], [F.col("lines").desc(), F.col("product_id").asc()], top, "rank")
    return ranked.select(key, F.col("rank").cast("int"), "product_id", "lines")


def price_outliers_by_category(items_fact: DataFrame, k: float = 3.0) -> DataFrame:
    """Lines priced more than ``k`` population deviations above their category mean."""
    key = "product_category_name_english"
    rows = items_fact.where(F.col("price").isNotNull() & F.col(key).isNotNull())
    stats = rows.groupBy(key).agg(
        F.avg(F.col("price").cast("double")).alias("category_mean"),
        F.stddev_pop(F.col("price").cast("double")).alias("category_sd"),
        F.sum("price").alias("_total"), F.count(F.lit(1)).alias("_n"),
    )
    # exact decimals, so that equal prices never exceed their own rounded mean
    excess = (F.col("price") * F.col("_n") - F.col("_total")).cast("double")
    return (
        rows.join(stats, key, "inner")
        .where((excess > 0) & (excess > F.lit(k) * F.col("category_sd") * F.col("_n")))
        .select("order_id", "order_item_id", "product_id", "seller_id", key, "price", "category_mean", "category_sd")
    )


def sales_rollup(items_fact: DataFrame) -> DataFrame:
    """Value by seller state and year with state subtotals and a grand total."""
    g = (
        items_fact.rollup("seller_state", "purchase_year")
        .agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2).cast("int")
    return g.select(level.alias("level"), "seller_state", "purchase_year", "lines", "revenue")


def seller_scorecard(items: DataFrame, fact_orders_df: DataFrame) -> DataFrame:
    """Per seller: lines, orders, value, and review score and late share of its orders.

    Lines are summed once, per seller and order. A hot seller's orders are spread over all tasks.
    """
    per_order = items.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    judged = per_order.join(fact_orders_df.select("order_id", "review_score", "is_late_delivery"), "order_id", "left")
    return judged.groupBy("seller_id").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.avg("review_score").alias("avg_review_score"),
        _ratio(_count_true(F.col("is_late_delivery")), F.count("is_late_delivery")).alias("late_share"),
    )


def seller_buyer_distance(
    items_fact: DataFrame, customers_keep_repeat: DataFrame, geo_points: DataFrame
) -> DataFrame:
    """Haversine distance between seller and buyer zip points, per seller."""
    buyer_points = customers_keep_repeat.select(
        "customer_id", pad_zip("customer_zip_code_prefix").alias("geolocation_zip_code_prefix")
    ).join(
        geo_points.select(
            "geolocation_zip_code_prefix",
            F.col("geolocation_lat").alias("buyer_lat"),
            F.col("geolocation_lng").alias("buyer_lng"),
        ),
        "geolocation_zip_code_prefix",
        "inner",
    ).select("customer_id", "buyer_lat", "buyer_lng")
    lines = items_fact.where(
        F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull()
    ).select("seller_id", "customer_id", "geolocation_lat", "geolocation_lng")
    d = lines.join(buyer_points, "customer_id", "inner").where(
        F.col("buyer_lat").isNotNull() & F.col("buyer_lng").isNotNull()
    ).select(
        "seller_id",
        haversine_km(F.col("geolocation_lat"), F.col("geolocation_lng"), F.col("buyer_lat"), F.col("buyer_lng")).alias("km"),
    )
    return d.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.avg("km").alias("mean_km"), F.max("km").alias("max_km")
    )


def freight_share_by_route(items_fact: DataFrame, customers_keep_repeat: DataFrame) -> DataFrame:
    """Freight over merchandise value per seller-state to buyer-state route."""
    rows = items_fact.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull()).select(
        "customer_id", "seller_state", "price", "freight_value"
    )
    states = customers_keep_repeat.select("customer_id", "customer_state")
    return (
        rows.join(states, "customer_id", "left")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _ratio(F.sum("freight_value"), F.sum("price")).alias("freight_share"),
        )
    )


# Payments --------------------------------------------------------------------

def _typed_payments(raw_payments: DataFrame) -> DataFrame:
    return require_keys(raw_payments, ["order_id"]).withColumn("payment_value", parse_money("payment_value"))


def payment_type_mix(raw_payments: DataFrame) -> DataFrame:
    """Rows, orders, amount and mean instalments per payment type as stored."""
    return _typed_payments(raw_payments).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("amount"),
        F.avg("payment_installments").alias("avg_installments"),
    )


PAYMENT_TYPES = ["credit_card", "boleto", "voucher", "debit_card", "not_defined"]


def payment_type_pivot(raw_payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly amount paid, one column per known payment type."""
    months = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id",
        F.year("order_purchase_timestamp").alias("purchase_year"),
        F.month("order_purchase_timestamp").alias("purchase_month"),
    )
    joined = _typed_payments(raw_payments).join(months, "order_id", "inner")
    return (
        joined.groupBy("purchase_year", "purchase_month")
        .pivot("payment_type", PAYMENT_TYPES)
        .agg(F.sum("payment_value"))
        .select("purchase_year", "purchase_month", *PAYMENT_TYPES)
    )


def installments_profile(fact_orders_df: DataFrame) -> DataFrame:
    """Orders and amounts paid by the largest number of instalments used."""
    return fact_orders_df.groupBy("max_installments").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_payment_value").alias("paid"),
        F.avg(F.col("total_payment_value").cast("double")).alias("avg_paid"),
    )


# Delivery and reviews ------------------------------------------------------------

def late_delivery_by_state(fact_orders_df: DataFrame) -> DataFrame:
    """Share of judged orders that arrived after the estimate, per buyer state."""
    late = _count_true(F.col("is_late_delivery"))
    judged = F.count("is_late_delivery")
    return fact_orders_df.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        judged.alias("judged"),
        late.alias("late"),
        _ratio(late, judged).alias("late_rate"),
    )


def delivery_days_by_state(fact_orders_df: DataFrame) -> DataFrame:
    """Delivery day statistics per buyer state (sample deviation, null for one row)."""
    return (
        fact_orders_df.where(F.col("delivery_days").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("delivery_days").alias("mean_days"),
            F.min("delivery_days").alias("min_days"),
            F.max("delivery_days").alias("max_days"),
            F.stddev_samp("delivery_days").alias("sd_days"),
        )
    )


def review_score_vs_delay(fact_orders_df: DataFrame) -> DataFrame:
    """Delivery time and lateness for each review score."""
    return (
        fact_orders_df.where(F.col("review_score").isNotNull())
        .groupBy("review_score")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("delivery_days").alias("mean_delivery_days"),
            _ratio(_count_true(F.col("is_late_delivery")), F.count("is_late_delivery")).alias("late_share"),
        )
    )


def score_delay_correlation(fact_orders_df: DataFrame) -> DataFrame:
    """Pearson correlation of delivery days and review score per buyer state."""
    x, y = F.col("delivery_days").cast("double"), F.col("review_score").cast("double")
    g = (
        fact_orders_df.where(F.col("delivery_days").isNotNull() & F.col("review_score").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.corr(x, y).alias("_r"),
            F.var_pop(x).alias("_vx"),
            F.var_pop(y).alias("_vy"),
        )
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return g.select("customer_state", "n", F.when(ok, F.col("_r")).alias("correlation"))


def review_response_time(raw_reviews: DataFrame) -> DataFrame:
    """Hours from review creation to answer, by creation month."""
    r = require_keys(raw_reviews, ["review_id", "order_id"]).select(
        parse_time("review_creation_date").alias("c"), parse_time("review_answer_timestamp").alias("a")
    ).where(F.col("c").isNotNull() & F.col("a").isNotNull())
    hours = seconds_between("c", "a") / F.lit(3600.0)
    return (
        r.withColumn("h", hours)
        .groupBy(F.year("c").alias("creation_year"), F.month("c").alias("creation_month"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("h").alias("mean_hours"), F.max("h").alias("max_hours"))
    )


# Word runs: maximal sequences of Unicode letters and decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def review_word_counts(raw_reviews: DataFrame) -> DataFrame:
    """Word occurrences and reviews containing each word, per review score.

    Words are extracted in the JVM with a Unicode regex and lower-cased one by
    one. Each review's words are sorted, so the first of equal words marks the
    review, and one partial aggregate reduces hot words before the shuffle.
    """
    rows = require_keys(raw_reviews, ["review_id", "order_id", "review_comment_message"]).select(
        parse_score("review_score").alias("review_score"),
        F.sort_array(F.transform(
            F.regexp_extract_all("review_comment_message", F.lit(WORD_PATTERN), 0), lambda w: F.lower(w)
        )).alias("words"),
    ).where(F.col("review_score").isNotNull())
    marked = F.transform("words", lambda w, i: F.struct(
        w.alias("word"), (~w.eqNullSafe(F.get("words", i - 1))).alias("first")))
    return rows.select("review_score", F.inline(marked)).groupBy("review_score", "word").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if("first").alias("reviews"))


# Customers -------------------------------------------------------------------

def city_spelling_variants(raw_customers: DataFrame) -> DataFrame:
    """Cities typed in several ways that the normalisation merges into one name."""
    spellings = (
        raw_customers.where(F.col("customer_city").isNotNull())
        .groupBy(normalise_city("customer_city").alias("city"), F.col("customer_city").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        spellings.groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("n").alias("rows"),
            F.sort_array(F.collect_list("spelling")).alias("spellings"),
        )
        .where(F.col("variants") >= 2)
    )


def _buyers(fact_keep_repeat: DataFrame) -> DataFrame:
    return fact_keep_repeat.where(
        F.col("customer_unique_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull()
    )


def repeat_buyer_rate(fact_keep_repeat: DataFrame) -> DataFrame:
    """Persons, persons with two or more orders, and their share."""
    per_person = (
        fact_keep_repeat.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    persons = F.count(F.lit(1))
    repeat = F.count(F.when(F.col("n") >= 2, True))
    return per_person.agg(persons.alias("persons"), repeat.alias("repeat_persons")).select(
        "persons", "repeat_persons", _ratio(F.col("repeat_persons"), F.col("persons")).alias("repeat_rate")
    )


def customer_rfm(fact_keep_repeat: DataFrame, as_of: dt.date | str = "2018-10-01") -> DataFrame:
    """Recency (days before ``as_of``), frequency and money spent per person."""
    as_of_col = F.to_date(F.lit(str(as_of)))
    return (
        _buyers(fact_keep_repeat)
        .groupBy("customer_unique_id")
        .agg(
            F.max("order_purchase_timestamp").alias("last_purchase"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("total_payment_value").cast("decimal(38,2)").alias("monetary"),
        )
        .select(
            "customer_unique_id", "last_purchase",
            F.datediff(as_of_col, F.to_date("last_purchase")).alias("recency_days"),
            "frequency", "monetary",
        )
    )


def cohort_retention(fact_keep_repeat: DataFrame) -> DataFrame:
    """Persons of each first-purchase month active in each later month."""
    person_months = _buyers(fact_keep_repeat).select(
        "customer_unique_id",
        month_index(F.year("order_purchase_timestamp"), F.month("order_purchase_timestamp")).alias("m"),
    ).distinct()
    cohorts = person_months.groupBy("customer_unique_id").agg(F.min("m").alias("c"))
    sizes = cohorts.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        person_months.join(cohorts, "customer_unique_id")
        .groupBy("c", (F.col("m") - F.col("c")).cast("int").alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_persons"))
    )
    label = F.format_string("%04d-%02d", (F.col("c") / 12).cast("int"), (F.col("c") % 12 + 1).cast("int"))
    return active.join(sizes, "c").select(
        label.alias("cohort_month"), "month_offset", "active_persons", "cohort_size"
    )


# Geography -------------------------------------------------------------------

def zip_centroids(raw_geo: DataFrame) -> DataFrame:
    """Plain mean of all observed points per padded zip prefix."""
    z = "geolocation_zip_code_prefix"
    return (
        require_keys(raw_geo, [z, "geolocation_lat", "geolocation_lng"])
        .groupBy(pad_zip(z).alias(z))
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.avg("geolocation_lat").alias("lat_mean"),
            F.avg("geolocation_lng").alias("lng_mean"),
        )
    )


def repeat_buyer_dropped_orders(fact_keep_repeat: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders the default order fact leaves out because their customer id is
    not the one kept for the person, with the id that was kept.

    These are exactly the rows by which the order fact and the item fact fail
    to reconcile; the person's other orders stay in the item fact.
    """
    kept = customers.select(
        F.col("customer_unique_id").alias("_person"), F.col("customer_id").alias("kept_customer_id")
    )
    dropped = fact_keep_repeat.join(
        customers.select("customer_id"), "customer_id", "left_anti"
    ).select("order_id", "customer_id", "customer_unique_id", "order_purchase_timestamp")
    return dropped.join(kept, dropped["customer_unique_id"].eqNullSafe(kept["_person"]), "left").select(
        "order_id", "customer_id", "customer_unique_id", "kept_customer_id", "order_purchase_timestamp"
    )


def seller_delivery_performance(items_fact: DataFrame, fact_keep_repeat: DataFrame) -> DataFrame:
    """Per seller and purchase month: lines, orders and value, and for the
    seller's distinct orders how many were judged, how many arrived late, the
    late share and the mean delivery days (each order counted once)."""
    keys = ["seller_id", "purchase_year", "purchase_month"]
    lines = items_fact.where(F.col("purchase_year").isNotNull())
    volume = lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").alias("revenue"),
    )
    per_order = lines.select(*keys, "order_id").distinct().join(
        fact_keep_repeat.select("order_id", "delivery_days", "is_late_delivery"), "order_id", "left"
    )
    judged = F.count("is_late_delivery")
    late = _count_true(F.col("is_late_delivery"))
    delivery = per_order.groupBy(*keys).agg(
        judged.alias("judged_orders"),
        late.alias("late_orders"),
        _ratio(late, judged).alias("late_share"),
        F.avg("delivery_days").alias("mean_delivery_days"),
    )
    return volume.join(delivery, keys, "inner").select(
        *keys, "lines", "orders", "revenue", "judged_orders", "late_orders", "late_share", "mean_delivery_days"
    )


def customer_first_order_basket(fact_keep_repeat: DataFrame, items_fact: DataFrame) -> DataFrame:
    """Each person's first order (earliest purchase, then lowest order id):
    its lines, merchandise value and sorted English categories, against the
    number and mean value of the person's later orders."""
    orders = _buyers(fact_keep_repeat).select("customer_unique_id", "order_id", "order_purchase_timestamp")
    first = keep_lowest_per_key(
        orders, ["customer_unique_id"], order_by=["order_purchase_timestamp", "order_id"]
    )
    per_order = items_fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("value"),
        F.sort_array(F.collect_set("product_category_name_english")).alias("categories"),
    )
    later = (
        orders.join(first.select("order_id"), "order_id", "left_anti")
        .join(per_order.select("order_id", "value"), "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("later_orders"), F.avg(F.col("value").cast("double")).alias("later_mean_value"))
    )
    return (
        first.join(per_order, "order_id", "left")
        .join(later, "customer_unique_id", "left")
        .select(
            "customer_unique_id",
            F.col("order_id").alias("first_order_id"),
            F.col("order_purchase_timestamp").alias("first_purchase"),
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("first_lines"),
            F.col("value").alias("first_value"),
            F.coalesce(F.col("categories"), F.array().cast("array<string>")).alias("first_categories"),
            F.coalesce(F.col("later_orders"), F.lit(0)).cast("bigint").alias("later_orders"),
            "later_mean_value",
        )
    )


def review_answer_backlog(order_reviews: DataFrame) -> DataFrame:
    """Per calendar day: reviews created, reviews answered, and those still open at its end.

    An answer dated before its review's creation counts on the creation date. Days are
    counted before the running total, so the total runs over a few thousand rows.
    """
    rows = order_reviews.where("review_id IS NOT NULL AND order_id IS NOT NULL").select(
        F.to_date(parse_time("review_creation_date")).alias("created"),
        F.to_date(parse_time("review_answer_timestamp")).alias("answered"),
    ).where("created IS NOT NULL")
    events = rows.select(F.explode(F.array(
        F.struct(F.col("created").alias("day"), F.lit(1).alias("c"), F.lit(0).alias("a")),
        F.struct(F.greatest("created", "answered").alias("day"),
                 F.lit(0).alias("c"), F.when(F.col("answered").isNotNull(), 1).otherwise(0).alias("a")),
    )).alias("e")).select("e.*")
    daily = events.groupBy("day").agg(F.sum("c").alias("created"), F.sum("a").alias("answered"))
    days = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where("lo IS NOT NULL").select(
        F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = days.join(daily, "day", "left").select(
        "day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("created", "answered")])
    return filled.withColumn("open_reviews", F.sum(F.col("created") - F.col("answered")).over(Window.orderBy("day")))


def category_price_bands(items: DataFrame, products: DataFrame) -> DataFrame:
    """Price quartiles that occur, per English category, and the share of lines in each band.

    Lines are counted per price first and quartiles read from running totals, so a
    category's raw lines are never gathered. Lines without a category form one of their own.
    """
    key = "product_category_name_english"
    prices = items.where("price IS NOT NULL").join(products.select("product_id", key), "product_id", "left").groupBy(
        key, "price").agg(F.count(F.lit(1)).alias("n"))
    up_to = Window.partitionBy(key).orderBy("price")
    runs = prices.withColumn("upto", F.sum("n").over(up_to)).withColumn("lines", F.sum("n").over(Window.partitionBy(key)))
    quarters = [F.min(F.when(4 * F.col("upto") >= q * F.col("lines"), F.struct("price", "upto"))).alias(f"q{q}") for q in (1, 2, 3)]
    bands = runs.groupBy(key).agg(F.max("lines").alias("lines"), *quarters)
    ends = [F.lit(0), *[F.col(f"q{q}.upto") for q in (1, 2, 3)], F.col("lines")]
    return bands.select(
        key, "lines", F.col("q1.price").alias("price_q1"), F.col("q2.price").alias("price_median"),
        F.col("q3.price").alias("price_q3"),
        *[((ends[b] - ends[b - 1]) / F.col("lines")).alias(f"share_band{b}") for b in (1, 2, 3, 4)])


def late_delivery_handover(orders: DataFrame, items: DataFrame) -> DataFrame:
    """For each late order of the order fact: how late it was, when the carrier got it, how long
    it was on its way, and the sellers that handed it over after their shipping limit.

    ``late_sellers`` is null, not empty, where the handover time or every limit is unreadable.
    """
    limits = items.select("order_id", "seller_id", parse_time("shipping_limit_date").alias("due")).where("due IS NOT NULL")
    by_order = limits.groupBy("order_id").agg(F.collect_set(F.struct("seller_id", "due")).alias("limits"))
    late = orders.where("is_late_delivery").select(
        "order_id", "order_delivered_customer_date", "order_estimated_delivery_date",
        parse_time("order_delivered_carrier_date").alias("handed_over_at"))
    missed = F.expr("sort_array(array_distinct(transform(filter(limits, l -> l.due < handed_over_at), l -> l.seller_id)))")
    return late.join(by_order, "order_id", "left").select(
        "order_id",
        (seconds_between("order_estimated_delivery_date", "order_delivered_customer_date") / 3600).alias("hours_late"),
        "handed_over_at",
        (seconds_between("handed_over_at", "order_delivered_customer_date") / 3600).alias("transit_hours"),
        F.when(F.col("handed_over_at").isNotNull(), missed).alias("late_sellers"))
