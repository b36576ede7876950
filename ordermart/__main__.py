"""Command line: run the full refresh or any job and store its result.

    python -m ordermart build RAW_ROOT OUT_ROOT [--run-id ID]
    python -m ordermart run JOB RAW_ROOT OUT_PATH [--format parquet|csv]
    python -m ordermart stream-intake LANDING RAW_ROOT SINK CHECKPOINT
    python -m ordermart stream-orders LANDING TARGET CHECKPOINT
    python -m ordermart merge BATCH_ROOT STORE BATCH_ID
    python -m ordermart load LOAD_ROOT STORE LOAD_ID [--tables NAME ...]
    python -m ordermart take-in FORMS_ROOT TABLE BEFORE
    python -m ordermart list

The streams take the files that landed since their last run and stop; run them on a
schedule with the same folders. ``merge`` brings new raw rows into a stored order fact,
``load`` into a stored star schema, and ``take-in`` new forms into a stored entry table.
Submit with spark-submit on a cluster; the master comes from there.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from ordermart import jobs
from ordermart.plans import build
from ordermart.plans.entry_table import EntryTable
from ordermart.plans.incremental import OrderFactStore, RawBatch
from ordermart.plans.star_loads import StarSchemaStore
from ordermart.session import build_session
from ordermart.sources.files import write_csv, write_flat_parquet
from ordermart.sources.tables import RAW_SCHEMAS, STAR_INPUTS, read_table
from ordermart.streaming import jobs as streaming


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ordermart")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="full refresh of the star schema")
    b.add_argument("raw_root")
    b.add_argument("out_root")
    b.add_argument("--run-id")
    b.add_argument("--input-format", choices=["parquet", "csv"], default="parquet")
    r = sub.add_parser("run", help="run one job and store its result")
    r.add_argument("job", choices=job_names())
    r.add_argument("raw_root")
    r.add_argument("out_path")
    r.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    i = sub.add_parser("stream-intake", help="append newly landed submissions to an entry table")
    i.add_argument("landing", help="folder of submission files")
    i.add_argument("raw_root", help="folder with merged_entries, which names the known sellers")
    i.add_argument("sink")
    i.add_argument("checkpoint")
    o = sub.add_parser("stream-orders", help="upsert newly landed orders into a current-state table")
    o.add_argument("landing", help="folder of raw order files")
    o.add_argument("target")
    o.add_argument("checkpoint")
    m = sub.add_parser("merge", help="merge a batch of raw rows into a stored order fact")
    m.add_argument("batch_root", help="folder with the batch's orders, customers, payments and reviews")
    m.add_argument("store")
    m.add_argument("batch_id", help="name of the batch; merging it again changes nothing")
    n = sub.add_parser("load", help="bring new raw rows into a stored star schema")
    n.add_argument("load_root", help="folder with the new rows, one Parquet table per raw table")
    n.add_argument("store")
    n.add_argument("load_id", help="name of the load; loading it again changes nothing")
    n.add_argument("--tables", nargs="+", choices=STAR_INPUTS, default=STAR_INPUTS, help="the raw tables that have new rows")
    t = sub.add_parser("take-in", help="append the forms that a stored entry table does not have yet")
    t.add_argument("forms_root", help="folder with entry_submissions")
    t.add_argument("table")
    t.add_argument("before", type=dt.date.fromisoformat, help="take forms that arrived before this day")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    spark = build_session("ordermart")
    if args.command == "build":
        run_id = build.build_star_schema(
            spark, args.raw_root, args.out_root, run_id=args.run_id, fmt=args.input_format
        )
        print(run_id)
    elif args.command == "stream-intake":
        source = streaming.FileStream(args.landing, RAW_SCHEMAS["entry_submissions"])
        entries = read_table(spark, args.raw_root, "merged_entries")
        streaming.run(streaming.start_intake(spark, source, entries, args.sink, args.checkpoint))
    elif args.command == "stream-orders":
        source = streaming.FileStream(args.landing, RAW_SCHEMAS["shop_orders"])
        streaming.run(streaming.start_orders_upsert(spark, source, args.target, args.checkpoint))
    elif args.command == "merge":
        tables = ("shop_orders", "shop_customers", "order_payments", "order_reviews")
        batch = RawBatch(*(read_table(spark, args.batch_root, name) for name in tables))
        OrderFactStore(spark, args.store).merge(batch, args.batch_id)
    elif args.command == "load":
        StarSchemaStore(spark, args.store).load({t: read_table(spark, args.load_root, t) for t in args.tables}, args.load_id)
    elif args.command == "take-in":
        EntryTable(spark, args.table).take_in(read_table(spark, args.forms_root, "entry_submissions"), args.before)
    else:
        df = getattr(jobs, args.job)(spark, args.raw_root)
        (write_csv if args.format == "csv" else write_flat_parquet)(df, args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
