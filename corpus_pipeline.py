"""Prepare a document corpus for language-model training, stage by stage.

Toxic documents go, boilerplate lines go, one document of each group of near
duplicates stays, documents that contain benchmark questions go, and the rest is
packed into training sequences. Every stage is a function of the session, the
documents that the stage before it kept, and the folder of the corpus, which also
holds the labels and the benchmark. Its result is written as Parquet and read again,
so a failed stage starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import decontamination, line_dedup, near_duplicates, packing, toxicity
from ordermart.llm.jobs import ACCEPT, rank_file, read_table
from ordermart.llm.storage import only_ids, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose deobfuscated text scores as toxic, by a model fitted to the labels.

    Null texts count as empty ones. If the labels cannot teach a model, because there are
    none or only of one kind, every document stays.
    """
    model = toxicity.fit_toxicity(docs, read_table(spark, root, "labels"))
    if not model.is_fitted:
        return docs
    scored = toxicity.score_toxicity(docs, model, score_column="_toxicity")
    return scored.where(F.col("_toxicity") < ACCEPT).select(*docs.columns)


def drop_site_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove each source's boilerplate lines; every document stays, with its length renewed."""
    left = line_dedup.drop_boilerplate(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, percent=80)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark question."""
    leaks = decontamination.benchmark_matches(docs, read_table(spark, root, "benchmark"))
    leaking = stored(leaks.where("id IS NOT NULL").select("id").distinct(), "leaking-ids")
    return only_ids(docs, "doc_id", leaking, keep=False)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into sequences; one row per piece of a document, with its token ids."""
    return packing.sequence_pieces(packing.pack_sequences(docs, rank_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_site_lines),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"stage-{name}")
    return docs
