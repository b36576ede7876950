"""The cleaning rules restated as DuckDB SQL, used to test the Spark jobs.

``CLEANED_CTES`` defines every cleaned table as a common table expression over
the raw tables registered as views under their own names; each query's SQL is
those definitions followed by one SELECT.
"""

from __future__ import annotations

TIME_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
MONEY_SHAPE = r"-?[0-9]+(\.[0-9]{0,2})?"


def parse_time_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{TIME_SHAPE}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"
    )


def parse_money_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{MONEY_SHAPE}') THEN TRY_CAST({col} AS DECIMAL(18,2)) END"


def strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"


def parse_score_sql(col: str) -> str:
    s = strip_sql(col)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END"


def pad_zip_sql(col: str) -> str:
    return f"CASE WHEN length({col}) < 5 THEN lpad({col}, 5, '0') ELSE {col} END"


def _nulls_last(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


ORDER_REST = [
    "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
CUSTOMER_REST = ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
PRODUCT_REST = [
    "product_category_name", "product_name_length", "product_description_length",
    "product_photos_qty", "product_weight_g", "product_length_cm",
    "product_height_cm", "product_width_cm",
]
SELLER_REST = ["seller_zip_code_prefix", "seller_city", "seller_state"]

CLEAN_ORDERS_CTE = f"""
clean_orders AS (
  SELECT order_id, customer_id, order_status,
    {parse_time_sql('order_purchase_timestamp')} AS order_purchase_timestamp,
    order_approved_at, order_delivered_carrier_date,
    {parse_time_sql('order_delivered_customer_date')} AS order_delivered_customer_date,
    {parse_time_sql('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_nulls_last(ORDER_REST)}) AS rn
    FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
  ) WHERE rn = 1
)"""

CUSTOMERS_PER_ID_CTE = f"""
customers_per_id AS (
  SELECT customer_id, {', '.join(CUSTOMER_REST)} FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_nulls_last(CUSTOMER_REST)}) AS rn
    FROM shop_customers WHERE customer_id IS NOT NULL
  ) WHERE rn = 1
)"""

CLEAN_CUSTOMERS_CTE = """
clean_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
    lower(trim(customer_city)) AS customer_city, upper(trim(customer_state)) AS customer_state
  FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY customer_id) AS rn
    FROM customers_per_id
  ) WHERE rn = 1
)"""

CLEAN_CUSTOMERS_KEEP_REPEAT_CTE = """
clean_customers_keep_repeat AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
    lower(trim(customer_city)) AS customer_city, upper(trim(customer_state)) AS customer_state
  FROM customers_per_id
)"""

CLEAN_ORDER_ITEMS_CTE = f"""
clean_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
    {parse_money_sql('price')} AS price,
    {parse_money_sql('freight_value')} AS freight_value,
    {parse_money_sql('price')} + {parse_money_sql('freight_value')} AS item_total
  FROM order_lines
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
)"""

CLEAN_PRODUCTS_CTE = f"""
clean_products AS (
  SELECT p.product_id, {', '.join('p.' + c for c in PRODUCT_REST)}, t.product_category_name_english
  FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {_nulls_last(PRODUCT_REST)}) AS rn
    FROM shop_products WHERE product_id IS NOT NULL
  ) p
  LEFT JOIN category_names t ON p.product_category_name = t.product_category_name
  WHERE p.rn = 1
)"""

CLEAN_PAYMENTS_CTE = f"""
clean_payments AS (
  SELECT order_id,
    sum({parse_money_sql('payment_value')}) AS total_payment_value,
    coalesce(list_sort(list_distinct(list(payment_type))), []) AS payment_types,
    max(payment_installments) AS max_installments
  FROM order_payments WHERE order_id IS NOT NULL
  GROUP BY order_id
)"""

CLEAN_REVIEWS_CTE = f"""
clean_reviews AS (
  SELECT order_id,
    max({parse_score_sql('review_score')}) AS review_score,
    arg_min_null(review_comment_title, rk) AS review_comment_title
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id ORDER BY review_id, review_comment_title ASC NULLS FIRST) AS rk
    FROM order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL
  )
  GROUP BY order_id
)"""

GEO_POINT_PER_ZIP_CTE = f"""
geo_point_per_zip AS (
  SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM (
    SELECT {pad_zip_sql('geolocation_zip_code_prefix')} AS geolocation_zip_code_prefix,
      geolocation_lat, geolocation_lng,
      row_number() OVER (
        PARTITION BY {pad_zip_sql('geolocation_zip_code_prefix')}
        ORDER BY geolocation_lat ASC NULLS LAST, geolocation_lng ASC NULLS LAST) AS rn
    FROM zip_geo WHERE geolocation_zip_code_prefix IS NOT NULL
  ) WHERE rn = 1
)"""

CLEAN_SELLERS_CTE = f"""
clean_sellers AS (
  SELECT s.seller_id, s.seller_zip_code_prefix, s.seller_city, s.seller_state,
    g.geolocation_lat, g.geolocation_lng
  FROM (
    SELECT seller_id, {pad_zip_sql('seller_zip_code_prefix')} AS seller_zip_code_prefix,
      seller_city, seller_state FROM (
      SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY {_nulls_last(SELLER_REST)}) AS rn
      FROM shop_sellers WHERE seller_id IS NOT NULL
    ) WHERE rn = 1
  ) s
  LEFT JOIN geo_point_per_zip g ON s.seller_zip_code_prefix = g.geolocation_zip_code_prefix
)"""


def _fact_orders_cte(name: str, customers: str) -> str:
    return f"""
{name} AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
    o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
    o.order_estimated_delivery_date, c.customer_unique_id, c.customer_city, c.customer_state,
    p.total_payment_value, p.payment_types, p.max_installments,
    r.review_score, r.review_comment_title,
    CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days,
    CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_estimated_delivery_date AS DATE)) AS INTEGER) AS estimated_days,
    o.order_delivered_customer_date > o.order_estimated_delivery_date AS is_late_delivery,
    CAST(year(o.order_purchase_timestamp) AS INTEGER) AS purchase_year,
    CAST(month(o.order_purchase_timestamp) AS INTEGER) AS purchase_month
  FROM clean_orders o
  JOIN {customers} c ON o.customer_id = c.customer_id
  LEFT JOIN clean_payments p ON o.order_id = p.order_id
  LEFT JOIN clean_reviews r ON o.order_id = r.order_id
)"""


FACT_ORDERS_CTE = _fact_orders_cte("fact_orders", "clean_customers")
FACT_ORDERS_KEEP_REPEAT_CTE = _fact_orders_cte("fact_orders_keep_repeat", "clean_customers_keep_repeat")

FACT_ORDER_ITEMS_CTE = f"""
fact_order_items AS (
  SELECT i.*, o.customer_id, o.order_status, o.order_purchase_timestamp,
    {', '.join('p.' + c for c in PRODUCT_REST)}, p.product_category_name_english,
    s.seller_city, s.seller_state, s.geolocation_lat, s.geolocation_lng,
    CAST(year(o.order_purchase_timestamp) AS INTEGER) AS purchase_year,
    CAST(month(o.order_purchase_timestamp) AS INTEGER) AS purchase_month
  FROM clean_order_items i
  LEFT JOIN clean_orders o ON i.order_id = o.order_id
  LEFT JOIN clean_products p ON i.product_id = p.product_id
  LEFT JOIN clean_sellers s ON i.seller_id = s.seller_id
)"""

CLEANED_CTES = "WITH " + ",".join(
    [
        CLEAN_ORDERS_CTE, CUSTOMERS_PER_ID_CTE, CLEAN_CUSTOMERS_CTE,
        CLEAN_CUSTOMERS_KEEP_REPEAT_CTE, CLEAN_ORDER_ITEMS_CTE, CLEAN_PRODUCTS_CTE,
        CLEAN_PAYMENTS_CTE, CLEAN_REVIEWS_CTE, GEO_POINT_PER_ZIP_CTE, CLEAN_SELLERS_CTE,
        FACT_ORDERS_CTE, FACT_ORDERS_KEEP_REPEAT_CTE, FACT_ORDER_ITEMS_CTE,
    ]
)


def over_cleaned(select: str) -> str:
    """A full statement: the cleaned-table definitions, then ``select``."""
    return f"{CLEANED_CTES}\n{select}"


CLEAN_ORDERS_SQL = over_cleaned("SELECT * FROM clean_orders")
CLEAN_CUSTOMERS_SQL = over_cleaned("SELECT * FROM clean_customers")
CLEAN_CUSTOMERS_KEEP_REPEAT_SQL = over_cleaned("SELECT * FROM clean_customers_keep_repeat")
CLEAN_ORDER_ITEMS_SQL = over_cleaned("SELECT * FROM clean_order_items")
CLEAN_PRODUCTS_SQL = over_cleaned("SELECT * FROM clean_products")
CLEAN_PAYMENTS_SQL = over_cleaned("SELECT * FROM clean_payments")
CLEAN_REVIEWS_SQL = over_cleaned("SELECT * FROM clean_reviews")
GEO_POINT_PER_ZIP_SQL = over_cleaned("SELECT * FROM geo_point_per_zip")
CLEAN_SELLERS_SQL = over_cleaned("SELECT * FROM clean_sellers")
FACT_ORDERS_SQL = over_cleaned("SELECT * FROM fact_orders")
FACT_ORDERS_KEEP_REPEAT_SQL = over_cleaned("SELECT * FROM fact_orders_keep_repeat")
FACT_ORDER_ITEMS_SQL = over_cleaned("SELECT * FROM fact_order_items")
FACT_ORDERS_SAVED_SQL = over_cleaned(
    "SELECT * REPLACE (coalesce(array_to_string(payment_types, ','), '') AS payment_types) FROM fact_orders"
)
FACT_PREVIEW_SQL = over_cleaned("""
SELECT * FROM (
  SELECT 'orders' AS fact, CAST(row_number() OVER (ORDER BY order_id) AS INTEGER) AS position,
    order_id, CAST(NULL AS INTEGER) AS order_item_id, CAST(NULL AS VARCHAR) AS product_id,
    CAST(NULL AS VARCHAR) AS seller_id
  FROM fact_orders
) WHERE position <= 5
UNION ALL
SELECT * FROM (
  SELECT 'order_items' AS fact, CAST(row_number() OVER (ORDER BY order_id ASC NULLS LAST,
    order_item_id ASC NULLS LAST, product_id ASC NULLS LAST, seller_id ASC NULLS LAST,
    price ASC NULLS LAST, freight_value ASC NULLS LAST, shipping_limit_date ASC NULLS LAST) AS INTEGER) AS position,
    order_id, order_item_id, product_id, seller_id
  FROM fact_order_items
) WHERE position <= 5
""")
