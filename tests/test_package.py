"""The library imports on its own and its command line lists and runs jobs."""

import os
import pkgutil
import subprocess
import sys
import tempfile

import ordermart
from ordermart import jobs
from ordermart.__main__ import job_names, main
from ordermart.plans.incremental import OrderFactStore
from ordermart.sources.tables import read_table
from ordermart.streaming.jobs import current_orders


def test_every_module_imports_without_runner_code():
    names = [mod.name for mod in pkgutil.walk_packages(ordermart.__path__, "ordermart.")]
    code = (
        "import importlib, sys\n"
        f"for name in {names!r}: importlib.import_module(name)\n"
        "print([m for m in sys.modules if m.split('.')[0] in ('_checks', '__spark_entry__')])"
    )
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True)
    assert done.stdout.strip() == "[]"


def test_command_line_runs_a_job(spark, data_dir):
    assert "fact_orders" in job_names() and "stream_intake" in job_names()
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "status")
    assert main(["run", "order_status_counts", os.path.join(data_dir, "odd"), out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_streams_continue_between_commands(spark, data_dir):
    root, work = os.path.join(data_dir, "odd"), tempfile.mkdtemp(prefix="cli-streams-")
    orders = spark.read.parquet(os.path.join(root, "shop_orders.parquet"))
    forms = spark.read.parquet(os.path.join(root, "entry_submissions.parquet"))
    halves = zip(orders.randomSplit([1.0, 1.0], seed=5), forms.randomSplit([1.0, 1.0], seed=5), strict=True)
    for some_orders, some_forms in halves:
        some_orders.write.mode("append").parquet(f"{work}/orders")
        some_forms.write.mode("append").parquet(f"{work}/forms")
        assert main(["stream-orders", f"{work}/orders", f"{work}/current", f"{work}/ck-orders"]) == 0
        assert main(["stream-intake", f"{work}/forms", root, f"{work}/entries", f"{work}/ck-forms"]) == 0
    got, want = current_orders(spark, f"{work}/current"), jobs.clean_orders(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.read.parquet(f"{work}/entries").count() == forms.count()


def test_merge_command_builds_the_order_fact(spark, data_dir):
    root, store = os.path.join(data_dir, "odd"), tempfile.mkdtemp(prefix="cli-merge-")
    assert main(["merge", root, store, "first"]) == 0
    got, want = OrderFactStore(spark, store).read_fact(), jobs.fact_orders(spark, root)
    assert got.count() == want.count() > 0
    assert got.select("order_id").exceptAll(want.select("order_id")).count() == 0
