"""Remove lines that a site repeats on many of its pages.

Menus, notices and footers are frequent within their site, whatever their frequency
elsewhere. For each site and line, the pages that hold the line are divided by all
pages of the site, and lines above a ratio are dropped. Exact copies of a page count
as one page, so mirrored articles are not taken for templates.

Everything is a DataFrame expression. Lines travel as hashes, counted before each
shuffle. A site's list of dropped lines is bounded by its mean number of lines per
page divided by the ratio, and it is joined to whole texts by site; if the lists are
small, Spark sends them to every executor, else it splits the pages of a large site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import stored


def site_boilerplate(docs: DataFrame, site_column: str, text_column: str, max_ratio: float, min_pages: int) -> DataFrame:
    """Per site, the hashes of its boilerplate lines: ``site, dropped``."""
    pages = docs.where(F.col(site_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(site_column).alias("site"), F.xxhash64(text_column).alias("page"), F.col(text_column).alias("text"))
    totals = pages.groupBy("site").agg(F.countDistinct("page").alias("pages"))
    lines = pages.select("site", "page", F.explode(F.expr(
        "array_distinct(transform(filter(split(text, '\\n'), x -> trim(x) != ''), x -> xxhash64(trim(x))))")).alias("line"))
    holding = lines.groupBy("site", "line").agg(F.countDistinct("page").alias("holding")).where(F.col("holding") >= min_pages)
    frequent = holding.join(totals, "site").where(F.col("holding") > max_ratio * F.col("pages"))
    return frequent.groupBy("site").agg(F.collect_set("line").alias("dropped"))


def drop_boilerplate(
    docs: DataFrame,
    site_column: str = "source",
    text_column: str = "text",
    max_ratio: float = 0.05,
    min_pages: int = 10,
) -> DataFrame:
    """Remove boilerplate lines from every text; all rows and columns stay, and
    ``lines_dropped`` is added, or replaced.

    A line is boilerplate if at least ``min_pages`` distinct pages of its site hold it
    and they are more than ``max_ratio`` of them. Outer spaces do not matter, and blank
    lines are never dropped. Pages without a site, and null texts, stay as they are.
    A page that is boilerplate throughout keeps its row with an empty text.
    """
    found = stored(site_boilerplate(docs, site_column, text_column, max_ratio, min_pages), "boilerplate").select(
        F.col("site").alias("_site"), F.col("dropped").alias("_dropped"))
    joined = docs.join(found, docs[site_column] == found["_site"], "left")
    lines = F.split(docs[text_column], "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("_dropped", F.xxhash64(F.trim(x))))
    changed = F.col("_dropped").isNotNull() & docs[text_column].isNotNull()
    joined = joined.withColumn("_kept", F.when(changed, kept))
    columns = [
        F.when(F.col("_kept").isNotNull(), F.array_join("_kept", "\n")).otherwise(docs[c]).alias(c) if c == text_column else docs[c]
        for c in docs.columns if c != "lines_dropped"
    ]
    dropped = F.when(F.col("_kept").isNotNull(), F.size(lines) - F.size("_kept")).otherwise(0).cast("long")
    return joined.select(*columns, dropped.alias("lines_dropped"))
