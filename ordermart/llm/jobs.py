"""Corpus jobs: each takes a session and a folder with the tables ``documents``,
``labels`` and ``benchmark``, applies one operator to all documents, and returns a
result that can be checked row by row (counts, hashes and scores, not texts)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (
    byte_tokens,
    decontamination,
    line_dedup,
    near_duplicates,
    outliers,
    packing,
    prefix_trie,
    quality_compression,
    ranked_search,
    secret_scan,
    sharding,
    substring_dedup,
    toxicity,
)

ACCEPT = 0.3  # scores from here on count as label 1


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def rank_file(tokenizer_dir: str | None = None) -> str:
    """The byte-level vocabulary in ``tokenizer_dir``, by default that of TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _fold(folds: int) -> Column:
    """A stable fold number of each document, from its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def _scores(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into 1024-token sequences; one row per piece of a document."""
    sequences = packing.pack_sequences(read_table(spark, root, "documents"), rank_file())
    return packing.sequence_pieces(sequences).drop("token_ids")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality with a model learned from four fifths of the labels."""
    docs, held_out = read_table(spark, root, "documents"), _fold(5) == 0
    model = quality_compression.fit_quality(docs, read_table(spark, root, "labels").where(~held_out))
    return _scores(quality_compression.score_quality(docs.select("doc_id", "text"), model), held_out)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's toxicity with a model learned from three quarters of the labels."""
    docs, held_out = read_table(spark, root, "documents"), _fold(4) == 2
    model = toxicity.fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    return _scores(toxicity.score_toxicity(docs.select("doc_id", "text"), model), held_out)


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Put all documents into eight shards of near-equal bytes, tokens and rows, equal texts together."""
    sizes = sharding.text_sizes(read_table(spark, root, "documents"))
    placed = sharding.assign_shards(sizes, "text_hash", ["bytes", "tokens"], n_shards=8)
    return placed.select(
        F.col("id").alias("doc_id"), F.col("bytes").alias("size"), "text_crc32", F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Remove 50-word passages that an earlier document has; counts and a hash of what is left."""
    left = substring_dedup.remove_repeats(read_table(spark, root, "documents"), window=50)
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed",
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def boilerplate_removed(spark: SparkSession, root: str) -> DataFrame:
    """Drop lines that many pages of the same source repeat; the texts that are left."""
    return line_dedup.drop_boilerplate(read_table(spark, root, "documents")).select(
        "doc_id", "source", "lines_dropped", "text")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share at least 80 % of their two-word shingles."""
    return near_duplicates.near_duplicate_components(
        read_table(spark, root, "documents"), shingle_words=2, percent=80).withColumnRenamed("id", "doc_id")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Reject documents by simple rules and as outliers of their language and source."""
    return outliers.reject_outliers(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of documents and benchmark items they contain, verbatim or with other values."""
    found = decontamination.benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Strings in all documents that look like credentials, with the probability that they are."""
    return secret_scan.scan_secrets(read_table(spark, root, "documents"), path_column="source").withColumnRenamed("id", "doc_id")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    found = ranked_search.search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=50)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the ids again, and give hashes of both."""
    encoded = byte_tokens.encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), rank_file())
    decoded = byte_tokens.decode_texts(encoded, rank_file())
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def shared_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the given conversations, named by the smallest conversation
    that has it, with what sharing it saves and a hash of the conversations that end there."""
    trie = prefix_trie.build_prefix_trie(turns, conversations)
    ended = trie.nodes.join(prefix_trie.end_digests(trie.ends), "node", "left")
    return ended.select(
        F.col("first_id").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
        F.col("parent_first_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
