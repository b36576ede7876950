"""Ready-to-run jobs: each takes a session and the folder holding the raw tables
and returns the job's result as a DataFrame (lazy unless the job writes files).

These are the entry points a scheduler or notebook calls; the transforms they
compose live in ``ordermart.plans`` and ``ordermart.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import baskets as _baskets
from ordermart.operators import graph as _graph
from ordermart.plans import accounting as _accounting
from ordermart.plans import approx as _approx
from ordermart.plans import build as _build
from ordermart.plans import audit as _audit
from ordermart.plans import entities, facts
from ordermart.plans import entry_table as _entries
from ordermart.plans import forecast as _forecast
from ordermart.plans import history as _history
from ordermart.plans import intake as _intake
from ordermart.plans import models as _models
from ordermart.plans import order_documents as _documents
from ordermart.plans import repair as _repair
from ordermart.plans import reports as _reports
from ordermart.session import fresh_dir
from ordermart.sources import files as _files
from ordermart.sources.tables import RAW_SCHEMAS, STAR_INPUTS, RawTables
from ordermart.streaming import jobs as _stream


class Cleaned:
    """The cleaned tables of one raw root, built lazily from the raw reads."""

    def __init__(self, spark: SparkSession, root: str):
        self.raw = RawTables(spark, root)

    def orders(self) -> DataFrame:
        return entities.clean_orders(self.raw.shop_orders)

    def customers(self, keep_repeat: bool = False) -> DataFrame:
        return entities.clean_customers(self.raw.shop_customers, keep_repeat=keep_repeat)

    def items(self) -> DataFrame:
        return entities.clean_order_items(self.raw.order_lines)

    def products(self) -> DataFrame:
        return entities.clean_products(self.raw.shop_products, self.raw.category_names)

    def payments(self) -> DataFrame:
        return entities.clean_payments(self.raw.order_payments)

    def reviews(self) -> DataFrame:
        return entities.clean_reviews(self.raw.order_reviews)

    def geo_points(self) -> DataFrame:
        return entities.geo_point_per_zip(self.raw.zip_geo)

    def sellers(self) -> DataFrame:
        return entities.clean_sellers(self.raw.shop_sellers, self.raw.zip_geo)

    def fact_orders(self, keep_repeat: bool = False) -> DataFrame:
        return facts.fact_orders(
            self.orders(), self.customers(keep_repeat), self.payments(), self.reviews()
        )

    def fact_order_items(self) -> DataFrame:
        return facts.fact_order_items(self.items(), self.orders(), self.products(), self.sellers())

    def seller_lines(self) -> DataFrame:
        """The item fact without product columns, which spares the product join."""
        return facts.fact_order_items(self.items(), self.orders(), None, self.sellers())


# Cleaned entities -----------------------------------------------------------

def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders with keys, one row per order, times parsed."""
    return Cleaned(spark, root).orders()


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """dim_customers: one row per customer id and then per person."""
    return Cleaned(spark, root).customers()


def clean_customers_keep_repeat(spark: SparkSession, root: str) -> DataFrame:
    """Customers keeping every customer id of repeat buyers."""
    return Cleaned(spark, root).customers(keep_repeat=True)


def clean_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with keys, money typed, line totals."""
    return Cleaned(spark, root).items()


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """dim_products: one row per product with its English category."""
    return Cleaned(spark, root).products()


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments summarised per order."""
    return Cleaned(spark, root).payments()


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews summarised per order."""
    return Cleaned(spark, root).reviews()


def geo_point_per_zip(spark: SparkSession, root: str) -> DataFrame:
    """One coordinate pair per zip prefix."""
    return Cleaned(spark, root).geo_points()


def clean_sellers(spark: SparkSession, root: str) -> DataFrame:
    """dim_sellers: one row per seller with zip coordinates."""
    return Cleaned(spark, root).sellers()


# Facts ---------------------------------------------------------------------

def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order fact: buyer, payment, review and delivery measures per order."""
    return Cleaned(spark, root).fact_orders()


def fact_orders_keep_repeat(spark: SparkSession, root: str) -> DataFrame:
    """Order fact keeping repeat buyers' orders (reconciles with the item fact)."""
    return Cleaned(spark, root).fact_orders(keep_repeat=True)


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Item fact: one row per cleaned order line with its attributes."""
    return Cleaned(spark, root).fact_order_items()


def fact_preview(spark: SparkSession, root: str) -> DataFrame:
    """First five rows of each fact in a fixed order."""
    c = Cleaned(spark, root)
    return facts.fact_preview(c.fact_orders(), c.items())


# Reports -------------------------------------------------------------------



def sellers_without_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sellers whose zip has no known point."""
    return _reports.sellers_without_coordinates(Cleaned(spark, root).sellers())


def daily_orders_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Orders per purchase day with a seven-day trailing mean."""
    return _reports.daily_orders_rolling(Cleaned(spark, root).orders())


def seller_monthly_rank(spark: SparkSession, root: str) -> DataFrame:
    """Top ten sellers per month with their previous month's value."""
    return _reports.seller_monthly_rank(Cleaned(spark, root).seller_lines())


def basket_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Orders by number of cleaned lines."""
    return _reports.basket_size_histogram(Cleaned(spark, root).items())


def product_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together in at least two orders."""
    pairs = _baskets.pair_counts(Cleaned(spark, root).items(), "order_id", "product_id", 2)
    return pairs.select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("count").alias("orders"))


def category_association(spark: SparkSession, root: str) -> DataFrame:
    """Association rules between English categories of the same order."""
    rules = _baskets.association_rules(
        Cleaned(spark, root).fact_order_items(), "order_id", "product_category_name_english", 5
    )
    return rules.select(
        F.col("a").alias("antecedent"), F.col("b").alias("consequent"),
        F.col("both").alias("both_orders"), "support", "confidence", "lift",
    )


def review_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word frequencies in review messages per score."""
    return _reports.review_word_counts(RawTables(spark, root).order_reviews)


def city_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Customer cities typed in several ways that normalise to one name."""
    return _reports.city_spelling_variants(RawTables(spark, root).shop_customers)


def price_outliers_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Lines priced more than three deviations above their category mean."""
    return _reports.price_outliers_by_category(Cleaned(spark, root).fact_order_items())


def payment_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Monthly amount paid per payment type, one column each."""
    c = Cleaned(spark, root)
    return _reports.payment_type_pivot(c.raw.order_payments, c.orders())


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohorts of first-time buyers and their later activity."""
    return _reports.cohort_retention(Cleaned(spark, root).fact_orders(keep_repeat=True))


def top_sellers_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Three highest-value sellers per seller state."""
    return _reports.top_sellers_per_state(Cleaned(spark, root).seller_lines())


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Five most sold products per English category."""
    return _reports.top_products_per_category(Cleaned(spark, root).fact_order_items())


def seller_buyer_distance(spark: SparkSession, root: str) -> DataFrame:
    """Seller-to-buyer great-circle distance per seller."""
    c = Cleaned(spark, root)
    return _reports.seller_buyer_distance(c.seller_lines(), c.customers(keep_repeat=True), c.geo_points())


def freight_share_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Freight share of merchandise value per state-to-state route."""
    c = Cleaned(spark, root)
    return _reports.freight_share_by_route(c.seller_lines(), c.customers(keep_repeat=True))


def order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders per status."""
    return _reports.order_status_counts(Cleaned(spark, root).orders())


def unpaid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders without any payment row."""
    c = Cleaned(spark, root)
    return _reports.unpaid_orders(c.orders(), c.raw.order_payments)


def orphan_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose order the cleaned orders lack."""
    c = Cleaned(spark, root)
    return _reports.orphan_order_items(c.items(), c.orders())


def payment_item_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Paid amount against line value per order."""
    c = Cleaned(spark, root)
    return _reports.payment_item_reconciliation(c.fact_orders(keep_repeat=True), c.items())


def untranslated_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categories without an English name."""
    return _reports.untranslated_categories(Cleaned(spark, root).products())


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly lines, orders, value and freight."""
    return _reports.monthly_revenue(Cleaned(spark, root).seller_lines())


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Sales per English category."""
    c = Cleaned(spark, root)
    return _reports.revenue_by_category(c.items(), c.products())


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per-seller volume, value, review score and late share."""
    c = Cleaned(spark, root)
    return _reports.seller_scorecard(c.items(), c.fact_orders())


def late_delivery_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Late share of delivered orders per buyer state."""
    return _reports.late_delivery_by_state(Cleaned(spark, root).fact_orders())


def delivery_days_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Delivery day statistics per buyer state."""
    return _reports.delivery_days_by_state(Cleaned(spark, root).fact_orders())


def payment_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Rows, orders, amount and instalments per payment type."""
    return _reports.payment_type_mix(RawTables(spark, root).order_payments)


def installments_profile(spark: SparkSession, root: str) -> DataFrame:
    """Orders and amounts by the largest instalment count."""
    return _reports.installments_profile(Cleaned(spark, root).fact_orders())


def review_score_vs_delay(spark: SparkSession, root: str) -> DataFrame:
    """Delivery time and lateness per review score."""
    return _reports.review_score_vs_delay(Cleaned(spark, root).fact_orders())


def repeat_buyer_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of persons who bought more than once."""
    return _reports.repeat_buyer_rate(Cleaned(spark, root).fact_orders(keep_repeat=True))


def customer_rfm(spark: SparkSession, root: str, as_of: str = "2018-10-01") -> DataFrame:
    """Recency, frequency and money spent per person."""
    return _reports.customer_rfm(Cleaned(spark, root).fact_orders(keep_repeat=True), as_of)


def review_response_time(spark: SparkSession, root: str) -> DataFrame:
    """Review answer times by creation month."""
    return _reports.review_response_time(RawTables(spark, root).order_reviews)


def category_monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly category value and change from the previous month."""
    return _reports.category_monthly_growth(Cleaned(spark, root).fact_order_items())


def zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Mean coordinates of all points per zip."""
    return _reports.zip_centroids(RawTables(spark, root).zip_geo)


def sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Value by seller state and year with subtotals and total."""
    return _reports.sales_rollup(Cleaned(spark, root).seller_lines())


def score_delay_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of delivery days and score per buyer state."""
    return _reports.score_delay_correlation(Cleaned(spark, root).fact_orders())


def order_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Orders that arrived more than once."""
    return _reports.order_version_history(RawTables(spark, root).shop_orders)


def approx_top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers holding at least one percent of all lines."""
    return _approx.heavy_sellers(Cleaned(spark, root).seller_lines(), 0.01)


def stratified_order_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A repeatable ten-percent sample of orders within each buyer state."""
    return _approx.stratified_order_sample(Cleaned(spark, root).fact_orders(), fraction, seed)


def approx_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct persons per purchase month."""
    return _approx.approx_distinct_buyers_by_month(Cleaned(spark, root).fact_orders(keep_repeat=True))


def approx_delivery_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state."""
    return _approx.approx_delivery_quantiles(Cleaned(spark, root).fact_orders())


def raw_input_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows each cleaning rule drops or cannot read, per raw table."""
    raw = RawTables(spark, root)
    return _audit.raw_input_audit({t: raw[t] for t, *_ in _audit.AUDIT_RULES})


def raw_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that cleaning drops or cannot fully read, stored with reasons and original values."""
    raw, path = RawTables(spark, root), fresh_dir(spark, "quarantine")
    _audit.quarantine({t: raw[t] for t, *_ in _audit.AUDIT_RULES}).write.parquet(path)
    return spark.read.parquet(path)


def raw_value_repair(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable values and their repairs; the star schema is built from the repaired raw tables."""
    raw, repaired = RawTables(spark, root), fresh_dir(spark, "repaired_tables")
    tables = {t: raw[t] for t in STAR_INPUTS}
    _repair.write_repaired(tables, repaired)
    _build.build_star_schema(spark, repaired, fresh_dir(spark, "repaired_star_schema"))
    return _repair.unread_values(tables)


def order_fact_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows and amounts that reach the order fact or do not, by reason."""
    c = Cleaned(spark, root)
    return _accounting.order_fact_reconciliation(
        {t: c.raw[t] for t in _accounting.ORDER_TABLES}, c.orders(), c.customers(keep_repeat=True), c.customers())


def line_payment_allocation(spark: SparkSession, root: str) -> DataFrame:
    """What each order paid, spread over its lines to the cent."""
    c = Cleaned(spark, root)
    return _accounting.line_payment_allocation(c.items(), c.payments())


def order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each order as one JSON document with its buyer, lines, payments and reviews, read back."""
    c, path = Cleaned(spark, root), fresh_dir(spark, "order_documents")
    documents = _documents.order_documents(
        c.orders(), c.customers(keep_repeat=True), c.items(), c.products(), c.raw.order_payments, c.raw.order_reviews)
    _documents.write_documents(documents, path)
    return _documents.read_documents(spark, path, documents.schema)


def customer_address_history(spark: SparkSession, root: str) -> DataFrame:
    """Where each person lived when they bought, from when to when."""
    c = Cleaned(spark, root)
    return _history.customer_address_history(c.orders(), c.customers(keep_repeat=True))


def late_delivery_handover(spark: SparkSession, root: str) -> DataFrame:
    """Late orders, and the sellers that missed their shipping limit."""
    c = Cleaned(spark, root)
    return _reports.late_delivery_handover(c.fact_orders(keep_repeat=True), c.items())


# Record intake ---------------------------------------------------------------



def seller_directory(spark: SparkSession, root: str) -> DataFrame:
    """Known sellers of the entry table with a display label."""
    return _intake.seller_directory(RawTables(spark, root).merged_entries)


def seller_shortlist(spark: SparkSession, root: str) -> DataFrame:
    """The first fifty directory sellers, numbered for selection."""
    return _intake.seller_shortlist(_intake.seller_directory(RawTables(spark, root).merged_entries))


def conform_records(spark: SparkSession, root: str) -> DataFrame:
    """Submissions laid out in the entry table's column order."""
    raw = RawTables(spark, root)
    return _intake.conform_records(raw.entry_submissions, raw.merged_entries.columns)


def coerce_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Submissions typed by the name rule, unreadable text kept aside."""
    return _intake.coerce_by_name(RawTables(spark, root).entry_submissions)


def autofill_seller(spark: SparkSession, root: str) -> DataFrame:
    """Seller city and state of submissions filled from the directory."""
    raw = RawTables(spark, root)
    return _intake.autofill_seller(raw.entry_submissions, _intake.seller_directory(raw.merged_entries))


def entry_intake_rows(spark: SparkSession, root: str) -> DataFrame:
    """Submissions as typed, seller-filled rows of the entry table."""
    raw = RawTables(spark, root)
    entries = raw.merged_entries
    return _intake.intake_rows(
        raw.entry_submissions, RAW_SCHEMAS["merged_entries"], _intake.seller_directory(entries)
    )


def record_intake_batch(spark: SparkSession, root: str) -> DataFrame:
    """Store the entry table, append the submitted batch, read the table back."""
    raw = RawTables(spark, root)
    store = fresh_dir(spark, "entry_table")
    raw.merged_entries.write.parquet(store)
    table = _intake.append_records(spark, store, entry_intake_rows(spark, root))
    cols = [*RAW_SCHEMAS["merged_entries"].fieldNames(), "coupon_code", "_unparsed"]
    return table.select(*cols)


def item_fact_with_entered_orders(spark: SparkSession, root: str) -> DataFrame:
    """The item fact with manually entered orders that the shop's own tables lack."""
    c = Cleaned(spark, root)
    return facts.fact_order_items_with_entries(
        c.items(), c.orders(), c.products(), c.sellers(), record_intake_batch(spark, root))


def entry_table_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the wide table that order entry reads its columns and sellers from."""
    c, table = Cleaned(spark, root), _entries.EntryTable(spark, fresh_dir(spark, "entry_table"))
    table.replace(_entries.build_entry_table(c.items(), c.orders(), c.products(), c.payments(), c.reviews(), c.sellers()))
    return table.read()


def entry_table_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Fill gaps in the stored entry table from its seller directory and the shop's own tables."""
    c, table = Cleaned(spark, root), _entries.EntryTable(spark, fresh_dir(spark, "entry_table"))
    table.replace(c.raw.merged_entries)
    table.fill_gaps(c.orders(), c.products(), c.sellers())
    return table.read()


def entry_table_weekly_intake(spark: SparkSession, root: str) -> DataFrame:
    """Take submissions into the stored entry table week by week; sellers entered in one week are known in the next."""
    raw, folder = RawTables(spark, root), fresh_dir(spark, "entry_table")
    _entries.EntryTable(spark, folder).replace(raw.merged_entries)
    _entries.take_in_by_week(spark, folder, raw.entry_submissions)
    return _entries.EntryTable(spark, folder).read()


def entry_csv_append(spark: SparkSession, root: str) -> DataFrame:
    """Append all submissions to the entry table kept as CSV, and read the whole table back."""
    path = fresh_dir(spark, "entry_csv")
    _entries.create_entry_csv(RawTables(spark, root).merged_entries, path)
    _entries.append_entry_csv(entry_intake_rows(spark, root), path)
    return _entries.read_entry_csv(spark, path)


def merged_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the entry table as headered CSV and read it back with its types."""
    path = fresh_dir(spark, "entry_csv")
    _files.write_csv(RawTables(spark, root).merged_entries, path)
    return _files.read_csv_typed(spark, path, RAW_SCHEMAS["merged_entries"], multi_line=True, table="merged_entries")


def review_answer_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Reviews created but not answered by the end of each day."""
    return _reports.review_answer_backlog(RawTables(spark, root).order_reviews)


def category_price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Exact price quartiles per English category, with the share of lines in each band."""
    c = Cleaned(spark, root)
    return _reports.category_price_bands(c.items(), c.products())


# Streaming -----------------------------------------------------------------------



def _state_partitions(spark: SparkSession) -> int:
    """State partitions for stateful streams: the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def _table_stream(root: str, name: str) -> _stream.FileStream:
    """New files of a table. The path is a pattern because a stream's plain path must
    be a folder; the pattern takes a single file and a folder of part files alike."""
    return _stream.FileStream(f"{root.rstrip('/')}/{name}.parque[t]", RAW_SCHEMAS[name])


def stream_intake(spark: SparkSession, root: str) -> DataFrame:
    """Stream the submissions into their own entry-table folder and read it back."""
    work = fresh_dir(spark, "stream_intake")
    entries = RawTables(spark, root).merged_entries
    _stream.run(_stream.start_intake(
        spark, _table_stream(root, "entry_submissions"), entries, f"{work}/rows", f"{work}/checkpoint"
    ))
    cols = [*RAW_SCHEMAS["merged_entries"].fieldNames(), "coupon_code", "_unparsed"]
    return spark.read.parquet(f"{work}/rows").select(*cols)


def stream_orders_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream raw order rows into a current-state table keyed by order id."""
    work = fresh_dir(spark, "stream_orders")
    _stream.run(_stream.start_orders_upsert(
        spark, _table_stream(root, "shop_orders"), f"{work}/orders", f"{work}/checkpoint"
    ))
    return _stream.current_orders(spark, f"{work}/orders")


def stream_seller_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running submissions and price total per seller over the submission stream."""
    work = fresh_dir(spark, "stream_sellers")
    _stream.run(_stream.start_seller_totals(
        spark, _table_stream(root, "entry_submissions"), f"{work}/totals", f"{work}/checkpoint",
        partitions=_state_partitions(spark),
    ))
    return _stream.read_upserted(spark, f"{work}/totals").select(
        "seller_id", "submissions", "price_total", "last_submitted_at"
    )


def stream_submission_windows(spark: SparkSession, root: str) -> DataFrame:
    """Submissions and distinct sellers per calendar hour, late rows included."""
    work = fresh_dir(spark, "stream_hours")
    _stream.run(_stream.start_hourly_sellers(
        spark, _table_stream(root, "entry_submissions"), f"{work}/hours", f"{work}/checkpoint",
        partitions=_state_partitions(spark),
    ))
    return _stream.hourly_submissions(spark, f"{work}/hours")


def stream_submission_windows_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Hourly submissions with a two-hour lateness bound."""
    work = fresh_dir(spark, "stream_hours_wm")
    _stream.run(_stream.start_hourly_watermarked(
        spark, _table_stream(root, "entry_submissions"), f"{work}/hours", f"{work}/checkpoint",
        partitions=_state_partitions(spark),
    ))
    return spark.read.parquet(f"{work}/hours")


def stream_distinct_submissions(spark: SparkSession, root: str) -> DataFrame:
    """First copy of every form sent more than once, with the number of copies."""
    work = fresh_dir(spark, "stream_distinct")
    _stream.run(_stream.start_distinct_submissions(
        spark, _table_stream(root, "entry_submissions"), f"{work}/forms", f"{work}/checkpoint",
        partitions=_state_partitions(spark),
    ))
    return _stream.distinct_submissions(spark, f"{work}/forms")


# Star schema and stored facts -------------------------------------------------------

def star_schema_build(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh into a fresh output root; row counts read back per table."""
    out = fresh_dir(spark, "star_schema")
    _build.build_star_schema(spark, root, out)
    return _build.table_counts(spark, out)


def fact_orders_saved(spark: SparkSession, root: str) -> DataFrame:
    """The order fact written as flat Parquet (arrays as comma-joined text), read back."""
    path = fresh_dir(spark, "fact_orders_saved")
    _files.write_flat_parquet(Cleaned(spark, root).fact_orders(), path)
    return spark.read.parquet(path)


def fact_items_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the item fact partitioned by purchase month; rows per partition read back."""
    path = fresh_dir(spark, "fact_items_by_month")
    _files.write_partitioned(
        Cleaned(spark, root).fact_order_items(), path, ["purchase_year", "purchase_month"],
    )
    back = spark.read.parquet(path)
    return back.groupBy(
        F.col("purchase_year").cast("int").alias("purchase_year"),
        F.col("purchase_month").cast("int").alias("purchase_month"),
    ).agg(F.count(F.lit(1)).alias("rows"))


# Graph ------------------------------------------------------------------------------

def co_purchase_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of products linked by shared orders."""
    items = Cleaned(spark, root).items()
    nodes = items.select(F.col("product_id").alias("id"))
    comps = _graph.connected_components(nodes, _graph.basket_star_edges(items, "order_id", "product_id"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias("product_id"), F.col("component").alias("component_id"), "component_size"
    )


# Models -----------------------------------------------------------------------------

def _purchase_frame(c: Cleaned) -> DataFrame:
    customers = c.customers(keep_repeat=True)
    return _models.purchase_time_frame(
        c.fact_orders(keep_repeat=True),
        _models.basket_features(c.fact_order_items(), customers, c.geo_points()),
    )


def late_delivery_model(spark: SparkSession, root: str) -> DataFrame:
    """Late-delivery probability for orders from 2018 on, trained on earlier ones."""
    return _models.late_delivery_model(_purchase_frame(Cleaned(spark, root)))


def delivery_days_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted delivery days for orders from 2018 on, trained on earlier ones."""
    return _models.delivery_days_model(_purchase_frame(Cleaned(spark, root)))


def review_score_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted review score of held-out orders from delivery and basket features."""
    return _models.review_score_model(_purchase_frame(Cleaned(spark, root)))


def category_demand_forecast(spark: SparkSession, root: str, start: str = "2018-07-02") -> DataFrame:
    """Weekly lines per category forecast for the quarter from ``start`` on, beside those sold."""
    c = Cleaned(spark, root)
    return _forecast.demand_forecast(_forecast.weekly_lines(c.items(), c.orders(), c.products()), start)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """K-means segments of persons by recency, frequency and money spent."""
    return _models.customer_segments(customer_rfm(spark, root))


def repeat_buyer_dropped_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders the order fact drops under the one-id-per-person rule."""
    c = Cleaned(spark, root)
    return _reports.repeat_buyer_dropped_orders(c.fact_orders(keep_repeat=True), c.customers())


def seller_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per seller and month: volume, late share and mean delivery days of its orders."""
    c = Cleaned(spark, root)
    return _reports.seller_delivery_performance(c.seller_lines(), c.fact_orders(keep_repeat=True))


def customer_first_order_basket(spark: SparkSession, root: str) -> DataFrame:
    """Each person's first order against their later orders."""
    c = Cleaned(spark, root)
    return _reports.customer_first_order_basket(c.fact_orders(keep_repeat=True), c.fact_order_items())
