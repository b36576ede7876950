"""Reject documents whose text statistics are outliers for their language and source.

Simple rules come first (too short, too repetitive). The others are judged by several
statistics together: each document is a vector of transformed statistics, and its
Mahalanobis distance is measured from a robust centre and covariance, so the junk in a
source does not widen what counts as normal there. The estimate is the minimum
covariance determinant: starting from medians, mean and covariance are taken again and
again from the three quarters of the documents that are closest so far.

All of it is DataFrame expressions. A round sends one row of sums per task and group,
and a group's matrix is factored in the columns of its row, whatever the number of
groups. Groups with few documents are judged with the rest of their language, and
languages with few with all others of that kind.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import stored

WORDS = r"filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w != '')"
SYMBOLS = "#*$%&|<>"
STATISTICS = ("length", "word_length", "symbols", "capitals", "repeats", "lines")
CORE = 0.75  # share of a group's documents that the estimate is taken from


def text_statistics(docs: DataFrame, id_column: str, text_column: str, group_columns: list[str]) -> DataFrame:
    """Counts per row: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_capitals``, beside the id and group columns. A null text counts as an empty one.

    ``n_repeat_words`` are the words in runs of three that the text has twice or more:
    hashes of the runs are sorted with their positions, so equal runs stand together."""
    frame = docs.select(F.col(id_column).alias("id"), *[F.col(c).alias(f"group_{i}") for i, c in enumerate(group_columns)],
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    frame = frame.withColumn("words", F.expr(WORDS)).withColumn("runs", F.expr(
        "if(size(words) < 3, array(), array_sort(transform(slice(words, 1, greatest(size(words) - 2, 0)),"
        " (w, i) -> named_struct('run', xxhash64(w, words[i + 1], words[i + 2]), 'at', i))))"))
    frame = frame.withColumn("again", F.expr(
        "transform(filter(runs, (r, i) -> r.run <=> get(runs, i - 1).run OR r.run <=> get(runs, i + 1).run), r -> r.at)"))
    lines = "transform(filter(split(text, '\\n'), x -> translate(x, ' \\t\\r\\u000b\\u000c', '') != ''), x -> xxhash64(x))"
    return frame.withColumn("lines", F.expr(lines)).select(
        "id", *[f"group_{i}" for i in range(len(group_columns))],
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\r\u000b\f", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("size(array_distinct(flatten(transform(again, i -> array(i, i + 1, i + 2)))))").cast("long").alias("n_repeat_words"),
        (F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).cast("long").alias("n_capitals"),
    )


def _transformed() -> dict[str, Column]:
    """Statistics on scales where most texts spread evenly."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {
        "length": F.log(words) / 2,
        "word_length": F.log1p(F.col("word_chars") / words) * 4,
        "symbols": F.log1p(20 * F.col("n_symbols") / words),
        "capitals": F.log1p(10 * F.col("n_capitals") / words),
        "repeats": F.log1p(10 * F.col("n_repeat_words") / words),
        "lines": F.log1p(F.col("n_dup_lines")),
    }


def _with_cells(rows: DataFrame, n_groups: int, min_rows: int) -> DataFrame:
    """Add ``cell``: the finest group, from all columns to none, that has ``min_rows`` rows of its own."""
    rows = rows.withColumn("cell", F.lit(None).cast("string"))
    for depth in range(n_groups, 0, -1):
        names = [f"group_{i}" for i in range(depth)]
        key = F.to_json(F.array(*[F.coalesce(F.col(n).cast("string"), F.lit("")) for n in names]))
        open_rows = rows.where("cell IS NULL").groupBy(key.alias("_key")).count().where(F.col("count") >= min_rows).select("_key")
        rows = rows.join(open_rows, key == F.col("_key"), "left").withColumn("cell", F.coalesce("cell", "_key")).drop("_key")
    return rows.withColumn("cell", F.coalesce("cell", F.lit("")))


def _factor(estimates: DataFrame, least_variance: float) -> DataFrame:
    """Per cell: means ``m_*`` and the Cholesky factor ``l_*`` of the covariance, from sums."""
    d = len(STATISTICS)
    for i in range(d):
        estimates = estimates.withColumn(f"m_{i}", F.col(f"s_{i}") / F.col("n"))
    for i in range(d):
        for j in range(i + 1):
            value = F.col(f"s_{i}_{j}") / F.col("n") - F.col(f"m_{i}") * F.col(f"m_{j}")
            value = value + (least_variance if i == j else 0.0)
            value = reduce(lambda v, k, i=i, j=j: v - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j), value)
            value = F.sqrt(F.greatest(value, F.lit(least_variance / 2))) if i == j else value / F.col(f"l_{j}_{j}")
            estimates = estimates.withColumn(f"l_{i}_{j}", value)
    return estimates.select("cell", *[f"m_{i}" for i in range(d)], *[f"l_{i}_{j}" for i in range(d) for j in range(i + 1)])


def _with_distance(rows: DataFrame, factored: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance, by forward substitution."""
    rows = rows.join(factored, "cell")
    for i, name in enumerate(STATISTICS):
        rest = reduce(lambda v, k, i=i: v - F.col(f"l_{i}_{k}") * F.col(f"z_{k}"), range(i), F.col(name) - F.col(f"m_{i}"))
        rows = rows.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    distance = reduce(lambda a, b: a + b, [F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(STATISTICS))])
    return rows.withColumn("distance", distance).drop(*[f"z_{i}" for i in range(len(STATISTICS))], *factored.drop("cell").columns)


def _sums(rows: DataFrame) -> DataFrame:
    d = len(STATISTICS)
    return rows.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(STATISTICS[i]).alias(f"s_{i}") for i in range(d)],
        *[F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])).alias(f"s_{i}_{j}") for i in range(d) for j in range(i + 1)])


def _start(rows: DataFrame) -> DataFrame:
    """Medians as the first centre, spreads between quantiles as the first, diagonal factor."""
    d = len(STATISTICS)
    quantiles = rows.groupBy("cell").agg(*[F.percentile_approx(s, [0.5, 0.15, 0.85], 10_000).alias(f"q_{i}") for i, s in enumerate(STATISTICS)])
    return quantiles.select(
        "cell", *[F.col(f"q_{i}")[0].alias(f"m_{i}") for i in range(d)],
        *[(F.greatest((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[1]) / 2, F.lit(0.2)) if i == j else F.lit(0.0)).alias(f"l_{i}_{j}")
          for i in range(d) for j in range(i + 1)])


def reject_outliers(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_columns: tuple[str, ...] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    cutoff: float = 95.0,
    least_variance: float = 0.04,
    rounds: int = 3,
    min_rows: int = 200,
) -> DataFrame:
    """Judge every document by simple rules and by its distance from its group.

    Returns per row the counts of ``text_statistics``, ``base_failed`` (fewer than
    ``min_words`` words, or more than ``max_repeat_percent`` of them in repeated runs),
    ``distance`` (squared, scaled so that a group's median is what a normal
    distribution has) and ``kept``: neither failed nor further than ``cutoff``.
    The default cutoff is far out because text statistics have long tails.
    ``least_variance`` is added to each variance, so that a statistic which is constant
    in a group cannot reject a text for a trifle. Rows that fail the rules take no part
    in the estimate and have no distance. Null groups are groups of their own.
    """
    counts = stored(text_statistics(docs, id_column, text_column, list(group_columns)), "text-statistics")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    counts = counts.withColumn("base_failed", failed)
    judged = counts.where(~failed)
    for name, value in _transformed().items():
        judged = judged.withColumn(name, value)
    judged = stored(_with_cells(judged, len(group_columns), min_rows), "outlier-vectors")

    factored = stored(_start(judged), "outlier-start")
    for _ in range(rounds):
        measured = _with_distance(judged, factored)
        core = measured.groupBy("cell").agg(F.percentile_approx("distance", CORE, 10_000).alias("limit"))
        factored = stored(_factor(_sums(measured.join(core, "cell").where("distance <= limit")), least_variance), "outlier-estimate")
    measured = _with_distance(judged, factored)
    d = len(STATISTICS)
    usual = d * (1 - 2 / (9 * d)) ** 3  # the median of a chi-squared variable
    scale = measured.groupBy("cell").agg((F.percentile_approx("distance", 0.5, 10_000) / usual).alias("scale"))
    measured = measured.join(scale, "cell").withColumn("distance", F.col("distance") / F.greatest(F.col("scale"), F.lit(1.0)))
    columns = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance"]
    rejected = counts.where(failed).withColumn("distance", F.lit(None).cast("double"))
    result = measured.select(columns).unionByName(rejected.select(columns))
    kept = ~F.col("base_failed") & (F.col("distance") <= cutoff)
    return result.select(*columns[:-1], kept.alias("kept"), "distance")
