"""The full refresh: nine raw tables in, two facts and three dimensions out.

Each run writes under its own folder ``{out_root}/runs/{run_id}``, every table
attempt into a new subfolder. A table counts as done once its write has
committed and a progress row naming its folder was appended; a restarted run
with the same id skips finished tables and writes the rest into new folders
(a stopped attempt's files are left alone and never read). Only when all five are done does the run append a commit
row to ``{out_root}/_commits``; readers take the latest committed run, so they
never see tables of two runs as the current set, and earlier complete output
stays readable until a newer run commits.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans import entities, facts
from ordermart.sources.files import write_flat_parquet
from ordermart.sources.tables import RawTables

STAR_TABLES = ("dim_customers", "dim_products", "dim_sellers", "fact_orders", "fact_order_items")
# Facts are built from this run's written dimensions.
DEPENDS_ON = {"fact_orders": ("dim_customers",), "fact_order_items": ("dim_products", "dim_sellers")}
# Up to so many sellers (some 150 MB in memory) go to every executor, which spares moving all order lines once more.
BROADCAST_SELLERS = 1_000_000


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def _rows_or_empty(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def table_folders(spark: SparkSession, run_dir: str) -> dict[str, str]:
    """Finished tables of a run and the folder each was written to (at most
    five small progress rows)."""
    progress = _rows_or_empty(spark, f"{run_dir}/_progress")
    if progress is None:
        return {}
    rows = progress.groupBy("table_name").agg(F.min("path").alias("path")).collect()
    return {r.table_name: r.path for r in rows}


def finished_tables(spark: SparkSession, run_dir: str) -> set[str]:
    return set(table_folders(spark, run_dir))


def _mark_done(spark: SparkSession, run_dir: str, table: str, path: str) -> None:
    spark.createDataFrame([(table, path)], "table_name string, path string").write.mode("append").parquet(
        f"{run_dir}/_progress"
    )


def star_tables(spark: SparkSession, raw_root: str, run_dir: str, fmt: str = "parquet") -> dict[str, callable]:
    """Builders for the five tables. Facts read the dimensions back from this
    run's written tables. Each fact cleans the orders itself: they then join where
    the cleaning has grouped them, which moves less data than storing them once
    and dealing them out by order id again for each fact."""
    raw = RawTables(spark, raw_root, fmt)

    def orders() -> DataFrame:
        return entities.clean_orders(raw.shop_orders)

    def dim(name: str) -> DataFrame:
        return spark.read.parquet(table_folders(spark, run_dir)[name])

    def sellers() -> DataFrame:
        found = dim("dim_sellers")
        return F.broadcast(found) if found.count() <= BROADCAST_SELLERS else found

    return {
        "dim_customers": lambda: entities.clean_customers(raw.shop_customers),
        "dim_products": lambda: entities.clean_products(raw.shop_products, raw.category_names),
        "dim_sellers": lambda: entities.clean_sellers(raw.shop_sellers, raw.zip_geo),
        "fact_orders": lambda: facts.fact_orders(
            orders(), dim("dim_customers"), entities.clean_payments(raw.order_payments),
            entities.clean_reviews(raw.order_reviews),
        ),
        "fact_order_items": lambda: facts.fact_order_items(
            entities.clean_order_items(raw.order_lines), orders(), dim("dim_products"), sellers()
        ),
    }


def build_star_schema(
    spark: SparkSession,
    raw_root: str,
    out_root: str,
    run_id: str | None = None,
    tables: Iterable[str] | None = None,
    commit: bool = True,
    fmt: str = "parquet",
) -> str:
    """Run (or resume) the full refresh with id ``run_id``; return the id.

    ``tables`` limits this invocation to some of the five, plus the
    dimensions a requested fact is built from (the rest can be written by a
    later call with the same id); the run commits only when all five are
    finished and ``commit`` is true. ``fmt='csv'`` reads raw tables landed
    as headered CSV instead of Parquet.
    """
    run_id = run_id or new_run_id()
    run_dir = f"{out_root}/runs/{run_id}"
    wanted = set(tables) if tables is not None else set(STAR_TABLES)
    wanted |= {d for t in wanted for d in DEPENDS_ON.get(t, ())}
    done = finished_tables(spark, run_dir)
    builders = star_tables(spark, raw_root, run_dir, fmt)
    for name in STAR_TABLES:
        if name in done or name not in wanted:
            continue
        path = f"{run_dir}/{name}/attempt-{uuid.uuid4().hex}"
        write_flat_parquet(builders[name](), path)
        _mark_done(spark, run_dir, name, path)
        done.add(name)
    if commit and done >= set(STAR_TABLES):
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        spark.createDataFrame([(run_id, stamp)], "run_id string, committed_at timestamp_ntz").write.mode(
            "append"
        ).parquet(f"{out_root}/_commits")
    return run_id


def current_run(spark: SparkSession, out_root: str) -> str | None:
    """Id of the latest committed run, or None before the first commit."""
    commits = _rows_or_empty(spark, f"{out_root}/_commits")
    if commits is None:
        return None
    row = commits.orderBy(F.col("committed_at").desc(), F.col("run_id").desc()).select("run_id").first()
    return row[0] if row else None


def read_current(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    run_id = current_run(spark, out_root)
    if run_id is None:
        raise FileNotFoundError(f"no committed star schema under {out_root}")
    return spark.read.parquet(table_folders(spark, f"{out_root}/runs/{run_id}")[table])


def table_counts(spark: SparkSession, out_root: str, with_run_id: bool = False) -> DataFrame:
    """One row per current table with the rows read back from it."""
    run_id = current_run(spark, out_root)
    folders = table_folders(spark, f"{out_root}/runs/{run_id}")
    parts = []
    for name in STAR_TABLES:
        df = spark.read.parquet(folders[name]).agg(F.count(F.lit(1)).alias("row_count"))
        cols = [F.lit(name).alias("table_name"), "row_count"]
        if with_run_id:
            cols.append(F.lit(run_id).alias("run_id"))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
