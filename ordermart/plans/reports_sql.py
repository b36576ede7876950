"""Reports restated as DuckDB SQL over the raw tables, used to test the Spark jobs."""

from __future__ import annotations

from ordermart.plans.entities_sql import (
    over_cleaned,
    pad_zip_sql,
    parse_money_sql,
    parse_score_sql,
    parse_time_sql,
    strip_sql,
)

SELLERS_WITHOUT_COORDINATES_SQL = over_cleaned(
    "SELECT seller_id, seller_zip_code_prefix FROM clean_sellers WHERE geolocation_lat IS NULL"
)

DAILY_ORDERS_ROLLING_SQL = over_cleaned("""
, d AS (SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, count(*) AS orders
        FROM clean_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY)) AS DATE) AS purchase_date FROM d),
f AS (SELECT cal.purchase_date, coalesce(d.orders, 0) AS orders FROM cal LEFT JOIN d USING (purchase_date))
SELECT purchase_date, CAST(orders AS BIGINT) AS orders,
  sum(orders) OVER (ORDER BY purchase_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS rolling_7d
FROM f""")

SELLER_MONTHLY_RANK_SQL = over_cleaned("""
, m AS (SELECT purchase_year, purchase_month, seller_id, sum(price) AS revenue,
          purchase_year * 12 + purchase_month - 1 AS mi
        FROM fact_order_items WHERE purchase_year IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY purchase_year, purchase_month ORDER BY revenue DESC) AS INTEGER) AS rank FROM m)
SELECT r.purchase_year, r.purchase_month, r.seller_id, r.revenue, r.rank, p.revenue AS prev_revenue
FROM r LEFT JOIN m p ON p.seller_id = r.seller_id AND p.mi = r.mi - 1
WHERE r.rank <= 10""")

BASKET_SIZE_HISTOGRAM_SQL = over_cleaned("""
SELECT lines_per_order, count(*) AS orders FROM (
  SELECT order_id, count(*) AS lines_per_order FROM clean_order_items GROUP BY order_id
) GROUP BY lines_per_order""")

PRODUCT_PAIR_COUNTS_SQL = over_cleaned("""
, b AS (SELECT DISTINCT order_id, product_id FROM clean_order_items)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY ALL HAVING count(*) >= 2""")

CATEGORY_ASSOCIATION_SQL = over_cleaned("""
, b AS (SELECT DISTINCT order_id, product_category_name_english AS c FROM fact_order_items
        WHERE product_category_name_english IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
h AS (SELECT c, count(*) AS k FROM b GROUP BY c),
p AS (SELECT x.c AS a, y.c AS b2, count(*) AS both_orders FROM b x JOIN b y
      ON x.order_id = y.order_id AND x.c <> y.c GROUP BY ALL HAVING count(*) >= 5)
SELECT p.a AS antecedent, p.b2 AS consequent, p.both_orders,
  p.both_orders / n.n AS support, p.both_orders / ha.k AS confidence,
  (p.both_orders / ha.k) / (hb.k / n.n) AS lift
FROM p, n, h ha, h hb WHERE ha.c = p.a AND hb.c = p.b2""")

REVIEW_WORD_COUNTS_SQL = over_cleaned(f"""
, r AS (SELECT row_number() OVER () AS rid, {parse_score_sql('review_score')} AS review_score,
          regexp_extract_all(review_comment_message, '[\\p{{L}}\\p{{Nd}}]+') AS words
        FROM order_reviews
        WHERE review_id IS NOT NULL AND order_id IS NOT NULL AND review_comment_message IS NOT NULL),
w AS (SELECT rid, review_score, lower(unnest(words)) AS word FROM r WHERE review_score IS NOT NULL)
SELECT review_score, word, count(*) AS occurrences, count(DISTINCT rid) AS reviews
FROM w GROUP BY ALL""")

CITY_SPELLING_VARIANTS_SQL = """
SELECT lower(trim(customer_city)) AS city, count(DISTINCT customer_city) AS variants,
  count(*) AS rows, list_sort(list_distinct(list(customer_city))) AS spellings
FROM shop_customers WHERE customer_city IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT customer_city) >= 2"""

PRICE_OUTLIERS_BY_CATEGORY_SQL = over_cleaned("""
, r AS (SELECT * FROM fact_order_items WHERE price IS NOT NULL AND product_category_name_english IS NOT NULL),
s AS (SELECT product_category_name_english, avg(CAST(price AS DOUBLE)) AS category_mean,
        stddev_pop(CAST(price AS DOUBLE)) AS category_sd FROM r GROUP BY 1)
SELECT r.order_id, r.order_item_id, r.product_id, r.seller_id, r.product_category_name_english,
  r.price, s.category_mean, s.category_sd
FROM r JOIN s USING (product_category_name_english)
WHERE CAST(r.price AS DOUBLE) > s.category_mean + 3 * s.category_sd""")

PAYMENT_TYPE_PIVOT_SQL = over_cleaned(f"""
, p AS (SELECT order_id, payment_type, {parse_money_sql('payment_value')} AS v FROM order_payments
        WHERE order_id IS NOT NULL),
j AS (SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS purchase_year,
        CAST(month(o.order_purchase_timestamp) AS INTEGER) AS purchase_month, p.payment_type, p.v
      FROM p JOIN clean_orders o USING (order_id) WHERE o.order_purchase_timestamp IS NOT NULL)
SELECT purchase_year, purchase_month,
  sum(v) FILTER (WHERE payment_type = 'credit_card') AS credit_card,
  sum(v) FILTER (WHERE payment_type = 'boleto') AS boleto,
  sum(v) FILTER (WHERE payment_type = 'voucher') AS voucher,
  sum(v) FILTER (WHERE payment_type = 'debit_card') AS debit_card,
  sum(v) FILTER (WHERE payment_type = 'not_defined') AS not_defined
FROM j GROUP BY ALL""")

COHORT_RETENTION_SQL = over_cleaned("""
, pm AS (SELECT DISTINCT customer_unique_id,
           year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) - 1 AS m
         FROM fact_orders_keep_repeat
         WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
c AS (SELECT customer_unique_id, min(m) AS c FROM pm GROUP BY 1),
s AS (SELECT c, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT printf('%04d-%02d', c.c // 12, c.c % 12 + 1) AS cohort_month,
  CAST(pm.m - c.c AS INTEGER) AS month_offset, count(*) AS active_persons, any_value(s.cohort_size) AS cohort_size
FROM pm JOIN c USING (customer_unique_id) JOIN s ON s.c = c.c
GROUP BY c.c, pm.m - c.c""")

TOP_SELLERS_PER_STATE_SQL = over_cleaned("""
, r AS (SELECT seller_state, seller_id, sum(price) AS revenue FROM fact_order_items
        WHERE seller_state IS NOT NULL GROUP BY ALL HAVING sum(price) IS NOT NULL),
k AS (SELECT seller_state, CAST(row_number() OVER (PARTITION BY seller_state ORDER BY revenue DESC, seller_id) AS INTEGER) AS rank,
        seller_id, revenue FROM r)
SELECT * FROM k WHERE rank <= 3""")

TOP_PRODUCTS_PER_CATEGORY_SQL = over_cleaned("""
, r AS (SELECT product_category_name_english, product_id, count(*) AS lines FROM fact_order_items
        WHERE product_category_name_english IS NOT NULL GROUP BY ALL),
k AS (SELECT product_category_name_english,
        CAST(row_number() OVER (PARTITION BY product_category_name_english ORDER BY lines DESC, product_id) AS INTEGER) AS rank,
        product_id, lines FROM r)
SELECT * FROM k WHERE rank <= 5""")

SELLER_BUYER_DISTANCE_SQL = over_cleaned(f"""
, b AS (SELECT c.customer_id, g.geolocation_lat AS blat, g.geolocation_lng AS blng
        FROM clean_customers_keep_repeat c JOIN geo_point_per_zip g
        ON {pad_zip_sql('c.customer_zip_code_prefix')} = g.geolocation_zip_code_prefix),
d AS (SELECT f.seller_id,
        2 * 6371.0 * asin(least(1.0, sqrt(
          pow(sin((radians(b.blat) - radians(f.geolocation_lat)) / 2), 2) +
          cos(radians(f.geolocation_lat)) * cos(radians(b.blat)) *
          pow(sin((radians(b.blng) - radians(f.geolocation_lng)) / 2), 2)))) AS km
      FROM fact_order_items f JOIN b USING (customer_id)
      WHERE f.geolocation_lat IS NOT NULL AND f.geolocation_lng IS NOT NULL
        AND b.blat IS NOT NULL AND b.blng IS NOT NULL)
SELECT seller_id, count(*) AS lines, avg(km) AS mean_km, max(km) AS max_km FROM d GROUP BY 1""")

FREIGHT_SHARE_BY_ROUTE_SQL = over_cleaned("""
SELECT f.seller_state, c.customer_state, count(*) AS lines,
  CASE WHEN sum(f.price) <> 0 THEN CAST(sum(f.freight_value) AS DOUBLE) / CAST(sum(f.price) AS DOUBLE) END AS freight_share
FROM fact_order_items f LEFT JOIN clean_customers_keep_repeat c USING (customer_id)
WHERE f.price IS NOT NULL AND f.freight_value IS NOT NULL
GROUP BY ALL""")

ORDER_STATUS_COUNTS_SQL = over_cleaned("SELECT order_status, count(*) AS orders FROM clean_orders GROUP BY 1")

UNPAID_ORDERS_SQL = over_cleaned("""
SELECT order_id, order_status, order_purchase_timestamp FROM clean_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id)""")

ORPHAN_ORDER_ITEMS_SQL = over_cleaned("""
SELECT order_id, count(*) AS lines, sum(price) AS revenue FROM clean_order_items i
WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id = i.order_id)
GROUP BY 1""")

PAYMENT_ITEM_RECONCILIATION_SQL = over_cleaned("""
, l AS (SELECT order_id, sum(item_total) AS lines_total FROM clean_order_items
        WHERE item_total IS NOT NULL GROUP BY 1)
SELECT l.order_id, l.lines_total, f.total_payment_value AS paid, f.total_payment_value - l.lines_total AS difference
FROM l JOIN fact_orders_keep_repeat f USING (order_id) WHERE f.total_payment_value IS NOT NULL""")

UNTRANSLATED_CATEGORIES_SQL = over_cleaned("""
SELECT product_category_name, count(*) AS products FROM clean_products
WHERE product_category_name IS NOT NULL AND product_category_name_english IS NULL GROUP BY 1""")

MONTHLY_REVENUE_SQL = over_cleaned("""
SELECT purchase_year, purchase_month, count(*) AS lines, count(DISTINCT order_id) AS orders,
  sum(price) AS revenue, sum(freight_value) AS freight
FROM fact_order_items WHERE purchase_year IS NOT NULL GROUP BY ALL""")

REVENUE_BY_CATEGORY_SQL = over_cleaned("""
SELECT product_category_name_english, count(*) AS lines, count(DISTINCT product_id) AS products,
  count(DISTINCT order_id) AS orders, sum(price) AS revenue
FROM fact_order_items GROUP BY ALL""")

SELLER_SCORECARD_SQL = over_cleaned("""
, v AS (SELECT seller_id, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(price) AS revenue
        FROM fact_order_items GROUP BY 1),
so AS (SELECT DISTINCT seller_id, order_id FROM fact_order_items),
j AS (SELECT so.seller_id, avg(f.review_score) AS avg_review_score,
        CASE WHEN count(f.is_late_delivery) > 0 THEN
          count(*) FILTER (WHERE f.is_late_delivery) / count(f.is_late_delivery) END AS late_share
      FROM so JOIN fact_orders f USING (order_id) GROUP BY 1)
SELECT v.seller_id, v.lines, v.orders, v.revenue, j.avg_review_score, j.late_share
FROM v LEFT JOIN j USING (seller_id)""")

LATE_DELIVERY_BY_STATE_SQL = over_cleaned("""
SELECT customer_state, count(*) AS orders, count(is_late_delivery) AS judged,
  count(*) FILTER (WHERE is_late_delivery) AS late,
  CASE WHEN count(is_late_delivery) > 0 THEN
    count(*) FILTER (WHERE is_late_delivery) / count(is_late_delivery) END AS late_rate
FROM fact_orders GROUP BY 1""")

DELIVERY_DAYS_BY_STATE_SQL = over_cleaned("""
SELECT customer_state, count(*) AS n, avg(delivery_days) AS mean_days, min(delivery_days) AS min_days,
  max(delivery_days) AS max_days, stddev_samp(delivery_days) AS sd_days
FROM fact_orders WHERE delivery_days IS NOT NULL GROUP BY 1""")

PAYMENT_TYPE_MIX_SQL = f"""
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
  sum({parse_money_sql('payment_value')}) AS amount, avg(payment_installments) AS avg_installments
FROM order_payments WHERE order_id IS NOT NULL GROUP BY 1"""

INSTALLMENTS_PROFILE_SQL = over_cleaned("""
SELECT max_installments, count(*) AS orders, sum(total_payment_value) AS paid,
  avg(CAST(total_payment_value AS DOUBLE)) AS avg_paid
FROM fact_orders GROUP BY 1""")

REVIEW_SCORE_VS_DELAY_SQL = over_cleaned("""
SELECT review_score, count(*) AS orders, avg(delivery_days) AS mean_delivery_days,
  CASE WHEN count(is_late_delivery) > 0 THEN
    count(*) FILTER (WHERE is_late_delivery) / count(is_late_delivery) END AS late_share
FROM fact_orders WHERE review_score IS NOT NULL GROUP BY 1""")

REPEAT_BUYER_RATE_SQL = over_cleaned("""
, p AS (SELECT customer_unique_id, count(*) AS n FROM fact_orders_keep_repeat
        WHERE customer_unique_id IS NOT NULL GROUP BY 1)
SELECT count(*) AS persons, count(*) FILTER (WHERE n >= 2) AS repeat_persons,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE n >= 2) / count(*) END AS repeat_rate FROM p""")

CUSTOMER_RFM_SQL = over_cleaned("""
SELECT customer_unique_id, max(order_purchase_timestamp) AS last_purchase,
  CAST(date_diff('day', CAST(max(order_purchase_timestamp) AS DATE), DATE '2018-10-01') AS INTEGER) AS recency_days,
  count(*) AS frequency, sum(total_payment_value) AS monetary
FROM fact_orders_keep_repeat
WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY 1""")

REVIEW_RESPONSE_TIME_SQL = f"""
WITH r AS (SELECT {parse_time_sql('review_creation_date')} AS c, {parse_time_sql('review_answer_timestamp')} AS a
           FROM order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL)
SELECT CAST(year(c) AS INTEGER) AS creation_year, CAST(month(c) AS INTEGER) AS creation_month, count(*) AS reviews,
  avg(date_diff('second', c, a) / 3600.0) AS mean_hours, max(date_diff('second', c, a) / 3600.0) AS max_hours
FROM r WHERE c IS NOT NULL AND a IS NOT NULL GROUP BY ALL"""

CATEGORY_MONTHLY_GROWTH_SQL = over_cleaned("""
, m AS (SELECT product_category_name_english, purchase_year, purchase_month, sum(price) AS revenue,
          purchase_year * 12 + purchase_month - 1 AS mi FROM fact_order_items
        WHERE purchase_year IS NOT NULL AND price IS NOT NULL AND product_category_name_english IS NOT NULL
        GROUP BY ALL)
SELECT m.product_category_name_english, m.purchase_year, m.purchase_month, m.revenue, p.revenue AS prev_revenue,
  CASE WHEN p.revenue <> 0 THEN CAST(m.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS growth
FROM m LEFT JOIN m p ON p.product_category_name_english = m.product_category_name_english AND p.mi = m.mi - 1""")

ZIP_CENTROIDS_SQL = f"""
SELECT {pad_zip_sql('geolocation_zip_code_prefix')} AS geolocation_zip_code_prefix, count(*) AS points,
  avg(geolocation_lat) AS lat_mean, avg(geolocation_lng) AS lng_mean
FROM zip_geo WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL
  AND geolocation_lng IS NOT NULL GROUP BY 1"""

SALES_ROLLUP_SQL = over_cleaned("""
SELECT CAST(CASE grouping(seller_state, purchase_year) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
  seller_state, purchase_year, count(*) AS lines, sum(price) AS revenue
FROM fact_order_items GROUP BY ROLLUP (seller_state, purchase_year)""")

SCORE_DELAY_CORRELATION_SQL = over_cleaned("""
SELECT customer_state, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(delivery_days) > 0 AND var_pop(review_score) > 0
    THEN corr(delivery_days, review_score) END AS correlation
FROM fact_orders WHERE delivery_days IS NOT NULL AND review_score IS NOT NULL GROUP BY 1""")

ORDER_VERSION_HISTORY_SQL = """
SELECT order_id, count(*) AS versions,
  coalesce(list_sort(list_distinct(list(order_status))), []) AS statuses,
  count(DISTINCT (customer_id, order_status, order_purchase_timestamp, order_approved_at,
    order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date)) > 1 AS differs
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

RAW_INPUT_AUDIT_SQL = f"""
SELECT * FROM (VALUES
 ('shop_orders', 'null_key', (SELECT count(*) FROM shop_orders WHERE order_id IS NULL OR customer_id IS NULL)),
 ('shop_orders', 'repeated_key', (SELECT count(order_id) - count(DISTINCT order_id) FROM shop_orders)),
 ('shop_orders', 'bad_time', (SELECT count(*) FROM shop_orders WHERE
    (order_purchase_timestamp IS NOT NULL AND {parse_time_sql('order_purchase_timestamp')} IS NULL) OR
    (order_delivered_customer_date IS NOT NULL AND {parse_time_sql('order_delivered_customer_date')} IS NULL) OR
    (order_estimated_delivery_date IS NOT NULL AND {parse_time_sql('order_estimated_delivery_date')} IS NULL))),
 ('shop_customers', 'null_key', (SELECT count(*) FROM shop_customers WHERE customer_id IS NULL)),
 ('shop_customers', 'repeated_key', (SELECT count(customer_id) - count(DISTINCT customer_id) FROM shop_customers)),
 ('order_lines', 'null_key', (SELECT count(*) FROM order_lines WHERE order_id IS NULL OR product_id IS NULL OR seller_id IS NULL)),
 ('order_lines', 'bad_money', (SELECT count(*) FROM order_lines WHERE
    (price IS NOT NULL AND {parse_money_sql('price')} IS NULL) OR
    (freight_value IS NOT NULL AND {parse_money_sql('freight_value')} IS NULL))),
 ('shop_products', 'null_key', (SELECT count(*) FROM shop_products WHERE product_id IS NULL)),
 ('shop_products', 'repeated_key', (SELECT count(product_id) - count(DISTINCT product_id) FROM shop_products)),
 ('order_payments', 'null_key', (SELECT count(*) FROM order_payments WHERE order_id IS NULL)),
 ('order_payments', 'bad_money', (SELECT count(*) FROM order_payments WHERE
    payment_value IS NOT NULL AND {parse_money_sql('payment_value')} IS NULL)),
 ('order_reviews', 'null_key', (SELECT count(*) FROM order_reviews WHERE review_id IS NULL OR order_id IS NULL)),
 ('order_reviews', 'bad_score', (SELECT count(*) FROM order_reviews WHERE
    review_score IS NOT NULL AND {parse_score_sql('review_score')} IS NULL)),
 ('shop_sellers', 'null_key', (SELECT count(*) FROM shop_sellers WHERE seller_id IS NULL)),
 ('shop_sellers', 'repeated_key', (SELECT count(seller_id) - count(DISTINCT seller_id) FROM shop_sellers)),
 ('zip_geo', 'null_key', (SELECT count(*) FROM zip_geo WHERE geolocation_zip_code_prefix IS NULL))
) t(table_name, rule, bad_rows)"""

UNORDERED = {
    "sellers_without_coordinates": SELLERS_WITHOUT_COORDINATES_SQL,
    "daily_orders_rolling": DAILY_ORDERS_ROLLING_SQL,
    "seller_monthly_rank": SELLER_MONTHLY_RANK_SQL,
    "basket_size_histogram": BASKET_SIZE_HISTOGRAM_SQL,
    "product_pair_counts": PRODUCT_PAIR_COUNTS_SQL,
    "category_association": CATEGORY_ASSOCIATION_SQL,
    "review_word_counts": REVIEW_WORD_COUNTS_SQL,
    "city_spelling_variants": CITY_SPELLING_VARIANTS_SQL,
    "price_outliers_by_category": PRICE_OUTLIERS_BY_CATEGORY_SQL,
    "payment_type_pivot": PAYMENT_TYPE_PIVOT_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "top_sellers_per_state": TOP_SELLERS_PER_STATE_SQL,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
    "seller_buyer_distance": SELLER_BUYER_DISTANCE_SQL,
    "freight_share_by_route": FREIGHT_SHARE_BY_ROUTE_SQL,
    "order_status_counts": ORDER_STATUS_COUNTS_SQL,
    "unpaid_orders": UNPAID_ORDERS_SQL,
    "orphan_order_items": ORPHAN_ORDER_ITEMS_SQL,
    "payment_item_reconciliation": PAYMENT_ITEM_RECONCILIATION_SQL,
    "untranslated_categories": UNTRANSLATED_CATEGORIES_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "seller_scorecard": SELLER_SCORECARD_SQL,
    "late_delivery_by_state": LATE_DELIVERY_BY_STATE_SQL,
    "delivery_days_by_state": DELIVERY_DAYS_BY_STATE_SQL,
    "payment_type_mix": PAYMENT_TYPE_MIX_SQL,
    "installments_profile": INSTALLMENTS_PROFILE_SQL,
    "review_score_vs_delay": REVIEW_SCORE_VS_DELAY_SQL,
    "repeat_buyer_rate": REPEAT_BUYER_RATE_SQL,
    "customer_rfm": CUSTOMER_RFM_SQL,
    "review_response_time": REVIEW_RESPONSE_TIME_SQL,
    "category_monthly_growth": CATEGORY_MONTHLY_GROWTH_SQL,
    "zip_centroids": ZIP_CENTROIDS_SQL,
    "sales_rollup": SALES_ROLLUP_SQL,
    "score_delay_correlation": SCORE_DELAY_CORRELATION_SQL,
    "order_version_history": ORDER_VERSION_HISTORY_SQL,
    "raw_input_audit": RAW_INPUT_AUDIT_SQL,
}

REPEAT_BUYER_DROPPED_ORDERS_SQL = over_cleaned("""
SELECT f.order_id, f.customer_id, f.customer_unique_id, c.customer_id AS kept_customer_id, f.order_purchase_timestamp
FROM fact_orders_keep_repeat f
LEFT JOIN clean_customers c ON f.customer_unique_id IS NOT DISTINCT FROM c.customer_unique_id
WHERE f.customer_id NOT IN (SELECT customer_id FROM clean_customers)""")
UNORDERED["repeat_buyer_dropped_orders"] = REPEAT_BUYER_DROPPED_ORDERS_SQL

SELLER_DELIVERY_PERFORMANCE_SQL = over_cleaned("""
, v AS (SELECT seller_id, purchase_year, purchase_month, count(*) AS lines, count(DISTINCT order_id) AS orders,
          sum(price) AS revenue FROM fact_order_items WHERE purchase_year IS NOT NULL GROUP BY ALL),
so AS (SELECT DISTINCT seller_id, purchase_year, purchase_month, order_id FROM fact_order_items
       WHERE purchase_year IS NOT NULL),
d AS (SELECT so.seller_id, so.purchase_year, so.purchase_month, count(f.is_late_delivery) AS judged_orders,
        count(*) FILTER (WHERE f.is_late_delivery) AS late_orders,
        CASE WHEN count(f.is_late_delivery) > 0 THEN
          count(*) FILTER (WHERE f.is_late_delivery) / count(f.is_late_delivery) END AS late_share,
        avg(f.delivery_days) AS mean_delivery_days
      FROM so LEFT JOIN fact_orders_keep_repeat f USING (order_id) GROUP BY ALL)
SELECT v.seller_id, v.purchase_year, v.purchase_month, v.lines, v.orders, v.revenue,
  d.judged_orders, d.late_orders, d.late_share, d.mean_delivery_days
FROM v JOIN d USING (seller_id, purchase_year, purchase_month)""")
UNORDERED["seller_delivery_performance"] = SELLER_DELIVERY_PERFORMANCE_SQL

CUSTOMER_FIRST_ORDER_BASKET_SQL = over_cleaned("""
, o AS (SELECT customer_unique_id, order_id, order_purchase_timestamp FROM fact_orders_keep_repeat
        WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS rn FROM o),
po AS (SELECT order_id, count(*) AS lines, sum(price) AS value,
         coalesce(list_sort(list_distinct(list(product_category_name_english))), []) AS categories
       FROM fact_order_items GROUP BY 1),
l AS (SELECT r.customer_unique_id, count(*) AS later_orders, avg(CAST(po.value AS DOUBLE)) AS later_mean_value
      FROM r LEFT JOIN po USING (order_id) WHERE r.rn > 1 GROUP BY 1)
SELECT r.customer_unique_id, r.order_id AS first_order_id, r.order_purchase_timestamp AS first_purchase,
  coalesce(po.lines, 0) AS first_lines, po.value AS first_value, coalesce(po.categories, []) AS first_categories,
  coalesce(l.later_orders, 0) AS later_orders, l.later_mean_value
FROM r LEFT JOIN po USING (order_id) LEFT JOIN l USING (customer_unique_id) WHERE r.rn = 1""")
UNORDERED["customer_first_order_basket"] = CUSTOMER_FIRST_ORDER_BASKET_SQL

CUSTOMER_ADDRESS_HISTORY_SQL = over_cleaned(f"""
, o AS (SELECT c.customer_unique_id AS person, {pad_zip_sql('c.customer_zip_code_prefix')} AS zip, c.customer_city AS city,
          c.customer_state AS state, o.order_purchase_timestamp AS bought_at, o.order_id
        FROM clean_orders o JOIN clean_customers_keep_repeat c USING (customer_id)
        WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY person ORDER BY bought_at, order_id) AS i FROM o),
m AS (SELECT a.*, b.i IS NULL OR a.zip IS DISTINCT FROM b.zip AS moved FROM n a LEFT JOIN n b ON a.person = b.person AND a.i = b.i + 1),
s AS (SELECT *, (SELECT count(*) FROM m e WHERE e.person = m.person AND e.i <= m.i AND e.moved) AS stay FROM m),
g AS (SELECT person, stay, min(i) AS i, count(*) AS orders FROM s GROUP BY ALL)
SELECT g.person AS customer_unique_id, CAST(g.stay AS INTEGER) AS stay, s.zip AS customer_zip_code_prefix, s.city AS customer_city,
  s.state AS customer_state, s.bought_at AS valid_from,
  lead(s.bought_at) OVER (PARTITION BY g.person ORDER BY g.stay) AS valid_to, g.orders
FROM g JOIN s ON s.person = g.person AND s.i = g.i""")
UNORDERED["customer_address_history"] = CUSTOMER_ADDRESS_HISTORY_SQL

LATE_DELIVERY_HANDOVER_SQL = over_cleaned(f"""
, f AS (SELECT order_id, order_delivered_customer_date AS delivered, order_estimated_delivery_date AS estimated,
          {parse_time_sql('order_delivered_carrier_date')} AS handed_over_at
        FROM fact_orders_keep_repeat WHERE is_late_delivery),
l AS (SELECT order_id, seller_id, {parse_time_sql('shipping_limit_date')} AS due FROM clean_order_items),
s AS (SELECT f.order_id, list_sort(coalesce(list(DISTINCT l.seller_id) FILTER (WHERE l.due < f.handed_over_at), [])) AS late_sellers
      FROM f JOIN l USING (order_id) WHERE l.due IS NOT NULL AND f.handed_over_at IS NOT NULL GROUP BY 1)
SELECT f.order_id, date_diff('second', estimated, delivered) / 3600.0 AS hours_late, f.handed_over_at,
  date_diff('second', f.handed_over_at, delivered) / 3600.0 AS transit_hours, s.late_sellers
FROM f LEFT JOIN s USING (order_id)""")
UNORDERED["late_delivery_handover"] = LATE_DELIVERY_HANDOVER_SQL

ORDER_FACT_RECONCILIATION_SQL = over_cleaned(f"""
, f AS (SELECT o.order_id, CASE WHEN o.customer_id NOT IN (SELECT customer_id FROM clean_customers_keep_repeat) THEN 'no_customer'
          WHEN o.customer_id NOT IN (SELECT customer_id FROM clean_customers) THEN 'repeat_buyer' ELSE 'in_fact' END AS fate
        FROM clean_orders o),
r AS (
  SELECT 'shop_orders' AS table_name, order_id IS NULL OR customer_id IS NULL AS unkeyed, order_id,
    row_number() OVER (PARTITION BY order_id, customer_id IS NULL) AS copy, NULL AS amount FROM shop_orders
  UNION ALL SELECT 'order_lines', order_id IS NULL OR product_id IS NULL OR seller_id IS NULL, order_id, 1,
    {parse_money_sql('price')} + {parse_money_sql('freight_value')} FROM order_lines
  UNION ALL SELECT 'order_payments', order_id IS NULL, order_id, 1, {parse_money_sql('payment_value')} FROM order_payments
  UNION ALL SELECT 'order_reviews', order_id IS NULL OR review_id IS NULL, order_id, 1, NULL FROM order_reviews)
SELECT r.table_name, CASE WHEN r.unkeyed THEN 'null_key' WHEN r.copy > 1 THEN 'superseded' ELSE coalesce(f.fate, 'no_order') END AS fate,
  count(*) AS raw_rows, sum(r.amount) AS amount
FROM r LEFT JOIN f USING (order_id) GROUP BY 1, 2""")
UNORDERED["order_fact_reconciliation"] = ORDER_FACT_RECONCILIATION_SQL

LINE_PAYMENT_ALLOCATION_SQL = over_cleaned("""
, l AS (SELECT *, CASE WHEN item_total > 0 THEN CAST(item_total * 100 AS HUGEINT) ELSE 0 END AS own FROM clean_order_items),
w AS (SELECT *, CASE WHEN sum(own) OVER o > 0 THEN own ELSE 1 END AS weight FROM l WINDOW o AS (PARTITION BY order_id)),
p AS (SELECT w.*, CAST(abs(total_payment_value) * 100 AS HUGEINT) AS cents, total_payment_value < 0 AS refund,
        CAST(sum(weight) OVER (PARTITION BY order_id) AS HUGEINT) AS weights FROM w LEFT JOIN clean_payments USING (order_id)),
s AS (SELECT *, cents * weight // weights AS share, row_number() OVER (PARTITION BY order_id ORDER BY cents * weight % weights DESC,
        order_item_id NULLS LAST, product_id NULLS LAST, seller_id NULLS LAST, item_total NULLS LAST) AS turn FROM p),
e AS (SELECT *, share + CASE WHEN turn <= cents - sum(share) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END AS whole FROM s)
SELECT order_id, order_item_id, product_id, seller_id, item_total,
  CAST(CAST(CASE WHEN refund THEN -whole ELSE whole END AS DECIMAL(30,0)) * 0.01 AS DECIMAL(28,2)) AS paid_share FROM e
UNION ALL SELECT order_id, NULL, NULL, NULL, NULL, total_payment_value FROM clean_payments
WHERE total_payment_value IS NOT NULL AND order_id NOT IN (SELECT order_id FROM clean_order_items)""")
UNORDERED["line_payment_allocation"] = LINE_PAYMENT_ALLOCATION_SQL


def _unread_sql(table: str, column: str, parse, repair: str) -> str:
    text = f"(SELECT {column} AS v, {strip_sql(column)} AS s FROM {table} WHERE {column} IS NOT NULL AND {parse(column)} IS NULL)"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, v AS original_value, "
            f"CASE WHEN {parse('r')} IS NOT NULL THEN r END AS repaired_value, count(*) AS cells "
            f"FROM (SELECT v, {repair} AS r FROM {text}) GROUP BY ALL")


_AMOUNT_REPAIR = r"""CASE WHEN regexp_full_match(s, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]{1,2}')
  THEN replace(replace(s, '.', ''), ',', '.') ELSE s END"""
_TIME_REPAIR = "CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN replace(s, 'T', ' ') ELSE s END"
_SCORE_REPAIR = r"CASE WHEN regexp_full_match(s, '[+-]?[0-9]+\.0+') THEN split_part(s, '.', 1) ELSE s END"

RAW_VALUE_REPAIR_SQL = "\nUNION ALL ".join([
    _unread_sql("order_lines", "price", parse_money_sql, _AMOUNT_REPAIR),
    _unread_sql("order_lines", "freight_value", parse_money_sql, _AMOUNT_REPAIR),
    _unread_sql("order_payments", "payment_value", parse_money_sql, _AMOUNT_REPAIR),
    _unread_sql("shop_orders", "order_purchase_timestamp", parse_time_sql, _TIME_REPAIR),
    _unread_sql("shop_orders", "order_delivered_customer_date", parse_time_sql, _TIME_REPAIR),
    _unread_sql("shop_orders", "order_estimated_delivery_date", parse_time_sql, _TIME_REPAIR),
    _unread_sql("order_reviews", "review_score", parse_score_sql, _SCORE_REPAIR),
])
UNORDERED["raw_value_repair"] = RAW_VALUE_REPAIR_SQL


def _nested_sql(name: str, source: str, fields: list[str]) -> str:
    order = ", ".join(f"{f} NULLS FIRST" for f in fields)
    return f"{name} AS (SELECT order_id, list(row({', '.join(fields)}) ORDER BY {order}) AS {name} FROM {source} GROUP BY 1)"


ORDER_DOCUMENTS_SQL = over_cleaned(", " + ",\n".join([
    _nested_sql("lines", "(SELECT * FROM clean_order_items LEFT JOIN clean_products USING (product_id))", [
        "order_item_id", "product_id", "seller_id", "product_category_name_english", "price", "freight_value"]),
    _nested_sql("payments", f"(SELECT * REPLACE ({parse_money_sql('payment_value')} AS payment_value) FROM order_payments)", [
        "payment_sequential", "payment_type", "payment_installments", "payment_value"]),
    _nested_sql("reviews", f"""(SELECT * REPLACE ({parse_score_sql('review_score')} AS review_score,
        {parse_time_sql('review_creation_date')} AS review_creation_date) FROM order_reviews WHERE review_id IS NOT NULL)""", [
        "review_creation_date", "review_id", "review_score", "review_comment_title", "review_comment_message"]),
]) + """
SELECT o.order_id, o.order_status, o.order_purchase_timestamp, o.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
  coalesce(lines, []) AS lines, coalesce(payments, []) AS payments, coalesce(reviews, []) AS reviews
FROM clean_orders o LEFT JOIN clean_customers_keep_repeat c USING (customer_id)
LEFT JOIN lines USING (order_id) LEFT JOIN payments USING (order_id) LEFT JOIN reviews USING (order_id)""")
UNORDERED["order_documents"] = ORDER_DOCUMENTS_SQL
