"""Near-duplicate documents by b-bit MinHash.

1. Each document becomes its set of word shingles. A sketch keeps bands of minima under
   many hash functions to find candidates. It also deals the shingles into cells by their
   hash and packs two bits of each cell's minimum, to tell how alike two sets are.
2. Documents with equal sets form one class, so thousands of copies cost one row.
3. Each band's bucket has a centre, its smallest id, and every class is paired with a
   few of its centres only. Buckets that still hold several groups after that are
   searched once more: classes outside the centre's group meet the members of every
   other group, in blocks of bounded size. A pair is made in the first bucket that it
   shares, and only if its packed bits agree well enough. Together the two passes
   leave out only pairs that are already connected.
4. The similarity of a pair is estimated from equal bit fields, corrected for
   those that agree by chance. Pairs near or above the threshold are confirmed on
   their full shingle sets, and the confirmed links are joined into components.

With the default sketch a pair exactly at similarity 0.8 shares no bucket with
probability 6e-5, and estimates may fall five standard errors below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import only_ids, stored
from ordermart.llm.words import MULTIPLIER, as_long, mix, powers, window_hashes, word_groups
from ordermart.operators.graph import connected_components

BANDS, ROWS = 32, 6
CELL_BITS = 10  # a sketch packs the minima of 2**10 cells, two bits each
STANDARD_ERRORS = 5  # that an estimate may lie below the threshold
BLOCK = 1024  # members on each side of a block of comparisons, on average
PAIRS_AT_ONCE = 1 << 15
FIRST_CENTRES = 4  # per class in the first pass; the second pass covers the others
_UPPER_TO_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def shingle_sets(texts: list[bytes], shingle_words: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text; one shingle if it has fewer words."""
    for _, words, offsets in word_groups([t.translate(_UPPER_TO_LOWER) for t in texts]):
        runs = window_hashes(words, shingle_words)
        for begin, end in zip(offsets[:-1], offsets[1:], strict=True):
            if end - begin >= shingle_words:
                yield np.unique(runs[begin:end - shingle_words + 1])
            else:
                yield window_hashes(words[begin:end], end - begin) if end > begin else words[:0]


def _minima(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    found = np.full(len(multipliers), np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):  # keeps the work of a very long text small
        np.minimum(found, np.multiply.outer(multipliers, shingles[i:i + 4096]).min(axis=1), out=found)
    return found


def cell_bits(shingles: np.ndarray) -> bytes:
    """Two bits per cell for a sorted shingle set: 0 if the cell is empty, else 1 to 3 by its minimum."""
    cells = (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    codes = np.zeros(2**CELL_BITS, dtype=np.uint8)
    codes[cells[first]] = 1 + mix(shingles[first]) % np.uint64(3)
    return np.bitwise_or.reduce(codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8), axis=1).tobytes()


def sketch(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """Per row: ``id``, ``n_shingles``, a 128-bit key of the set, band keys and packed bits of minima."""
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, n_shingles long, key_1 long, key_2 long, bands array<long>, bits binary"

    def sketches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        multipliers = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        band_of = np.arange(BANDS, dtype=np.uint64) * MULTIPLIER
        for frame in frames:
            for at in range(0, len(frame), 1000):
                part = frame.iloc[at:at + 1000]
                sets = list(shingle_sets([t or b"" for t in part["text"]], shingle_words))
                minima = np.stack([_minima(s, multipliers) for s in sets])
                bands = mix((minima.reshape(-1, BANDS, ROWS) * powers(ROWS)).sum(axis=2, dtype=np.uint64) + band_of)
                yield pd.DataFrame({
                    "id": part["id"].to_numpy(),
                    "n_shingles": [len(s) for s in sets],
                    "key_1": as_long(np.array([s.sum(dtype=np.uint64) for s in sets])),
                    "key_2": as_long(np.array([mix(s).sum(dtype=np.uint64) for s in sets])),
                    "bands": list(as_long(bands)),
                    "bits": [cell_bits(s) for s in sets],
                })

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    return texts.where("id IS NOT NULL").mapInPandas(sketches, schema)


def _unpack(bits: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bits), dtype=np.uint64).reshape(len(bits), -1)


def estimated_similarity(left: np.ndarray, right: np.ndarray, shingles: np.ndarray, near: float) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity of pairs from their packed cells, and its standard error at similarity ``near``.

    Every cell that either set fills samples one shingle of their union. Unequal minima
    keep equal bits in one case of three, which the estimate corrects. ``shingles`` is
    the summed size of both sets: small sets are sampled almost whole, with little error.
    """
    def filled(x: np.ndarray) -> np.ndarray:
        return (x | x >> np.uint64(1)) & np.uint64(0x5555555555555555)

    def count(x: np.ndarray) -> np.ndarray:
        return np.bitwise_count(x).sum(axis=1, dtype=np.int64)

    in_left, in_right = filled(left), filled(right)
    either, one_side = count(in_left | in_right), count(in_left ^ in_right)
    both_unequal = 1.5 * (count(filled(left ^ right)) - one_side)
    unsampled = np.clip(1 - either * (1 + near) / shingles, 0, 1)
    variance = near * (1 - near) * unsampled / either + both_unequal / (2.0 * either**2)
    return 1 - (one_side + both_unequal) / either, np.sqrt(variance)


def _sizes_allow(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    return np.minimum(left, right) >= (threshold - 1e-9) * np.maximum(left, right)


def _near_threshold(left: np.ndarray, right: np.ndarray, shingles: np.ndarray, threshold: float) -> np.ndarray:
    estimate, error = estimated_similarity(left, right, shingles, threshold)
    return estimate >= threshold - STANDARD_ERRORS * error - 1e-9


def likely_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``src, dst`` whose set sizes allow the threshold and whose estimate is near it."""
    def select(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame[_sizes_allow(frame["n_left"].to_numpy(), frame["n_right"].to_numpy(), threshold)]
            if len(frame):
                near = _near_threshold(_unpack(frame["bits_left"]), _unpack(frame["bits_right"]),
                                       (frame["n_left"] + frame["n_right"]).to_numpy(), threshold)
                yield frame.loc[near, ["src", "dst"]]

    return pairs.mapInPandas(select, pairs.select("src", "dst").schema)


def crossing_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Likely pairs ``src, dst`` of different components within buckets, each pair once.

    ``members`` has ``bucket, id, component, main, n_shingles, bits, bands``. Members outside
    the bucket's ``main`` component are compared with all others. Large buckets are cut
    into blocks, so no task holds a bucket whole, and small ones share a call."""
    calls = members.count() // BLOCK + 1
    sizes = members.groupBy("bucket").agg(
        F.ceil(F.count_if(F.col("component") != F.col("main")) / BLOCK).alias("n_rows"),
        F.ceil(F.count(F.lit(1)) / BLOCK).alias("n_columns"))
    members = members.join(sizes, "bucket").withColumn(
        "call", F.when(F.col("n_columns") > 1, F.col("bucket")).otherwise(F.pmod("bucket", F.lit(calls))))
    at_row, at_column = (F.pmod(F.xxhash64("id"), n) for n in ("n_rows", "n_columns"))
    rest = ["call", "id", "component", "main", "n_shingles", "bits", "bands"]
    rows = members.where("component != main").select(
        "bucket", at_row.alias("row"), F.explode(F.sequence(F.lit(0), F.col("n_columns") - 1)).alias("column"),
        F.lit(True).alias("outside"), *rest)
    columns = members.select(
        "bucket", F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1)).alias("row"), at_column.alias("column"),
        F.lit(False).alias("outside"), *rest)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        left, right = block[block["outside"]], block[~block["outside"]]
        if left.empty or right.empty:  # a block that the hash left without one of its sides
            return pd.DataFrame({"src": left["id"][:0], "dst": right["id"][:0]})
        src, dst = left["id"].to_numpy(), right["id"].to_numpy()
        group, other = left["component"].to_numpy(), right["component"].to_numpy()
        n_left, n_right = left["n_shingles"].to_numpy(), right["n_shingles"].to_numpy()
        bits_left, bits_right = _unpack(left["bits"]), _unpack(right["bits"])
        bands_left, bands_right = np.stack(left["bands"]), np.stack(right["bands"])
        bucket = left["bucket"].to_numpy()
        wanted = (bucket[:, None] == right["bucket"].to_numpy()) & (group[:, None] != other) & ((other == right["main"].to_numpy()) | (src[:, None] < dst))
        rows_at, columns_at = np.nonzero(wanted & _sizes_allow(n_left[:, None], n_right, threshold))
        found = [pd.DataFrame({"src": src[:0], "dst": dst[:0]})]
        for at in range(0, len(rows_at), PAIRS_AT_ONCE):
            i, j = rows_at[at:at + PAIRS_AT_ONCE], columns_at[at:at + PAIRS_AT_ONCE]
            shared = bands_left[i] == bands_right[j]
            first = (shared.argmax(axis=1) == (bands_left[i] == bucket[i, None]).argmax(axis=1)) & shared.any(axis=1)
            i, j = i[first], j[first]
            near = _near_threshold(bits_left[i], bits_right[j], n_left[i] + n_right[j], threshold)
            found.append(pd.DataFrame({"src": src[i[near]], "dst": dst[j[near]]}))
        return pd.concat(found)

    id_type = members.schema["id"].dataType.simpleString()
    return rows.unionByName(columns).groupBy("call", "row", "column").applyInPandas(
        compare, f"src {id_type}, dst {id_type}")


def confirm(pairs: DataFrame, docs: DataFrame, id_column: str, text_column: str,
            shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``src, dst`` whose full shingle sets reach ``percent`` similarity."""
    id_type = pairs.schema["src"].dataType.simpleString()

    def to_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = shingle_sets([t or b"" for t in frame["text"]], shingle_words)
            yield pd.DataFrame({"id": frame["id"], "shingles": [s.tobytes() for s in sets]})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            linked = []
            for left, right in zip(frame["left"], frame["right"], strict=True):
                a, b = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
            yield frame.loc[np.array(linked, dtype=bool), ["src", "dst"]]

    ids = stored(pairs.select(F.col("src").alias("id")).union(pairs.select("dst")).distinct(), "pair-ids")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    sets = only_ids(texts, "id", ids).mapInPandas(to_sets, f"id {id_type}, shingles binary")
    both = pairs.join(sets.select(F.col("id").alias("src"), F.col("shingles").alias("left")), "src").join(
        sets.select(F.col("id").alias("dst"), F.col("shingles").alias("right")), "dst")
    return both.select("src", "dst", "left", "right").mapInPandas(compare, f"src {id_type}, dst {id_type}").distinct()


def near_duplicate_components(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent``.

    Words are runs of non-white-space with A-Z lower-cased. Returns ``id,
    n_shingles, component_id, kept`` for every row: the smallest id that can be
    reached over links, and whether that is the row's own. A null or blank text has
    no shingles and no links. Rows without an id are returned as kept, with a null
    component. Rows that share an id count as one document with all of their links.
    """
    threshold = percent / 100
    sketches = stored(sketch(docs, id_column, text_column, shingle_words), "sketches")
    filled = sketches.where("n_shingles > 0")
    keys = ["key_1", "key_2"]
    classes = stored(filled.groupBy(*keys).agg(F.min("id").alias("rep")), "set-classes")
    reps = stored(
        filled.join(classes, keys).where("id = rep").dropDuplicates(["id", *keys])
        .select("id", "n_shingles", "bits", "bands"), "set-sketches")

    members = reps.select(F.explode("bands").alias("bucket"), "id")
    centres = members.groupBy("bucket").agg(F.min("id").alias("centre"), F.max("id").alias("last"))
    members = stored(members.join(centres.where("centre < last").drop("last"), "bucket"), "buckets")

    def side(name: str) -> DataFrame:
        return reps.select(F.col("id").alias("src" if name == "left" else "dst"),
                           F.col("n_shingles").alias(f"n_{name}"), F.col("bits").alias(f"bits_{name}"))

    nearest = members.where("id > centre").groupBy("id").agg(F.array_sort(F.collect_set("centre")).alias("centres"))
    stars = nearest.select(F.col("id").alias("src"), F.explode(F.slice("centres", 1, FIRST_CENTRES)).alias("dst"))
    stars = stars.join(side("left"), "src").join(side("right"), "dst")
    stars = stored(likely_pairs(stars, threshold).distinct(), "star-pairs")
    links = stored(confirm(stars, docs, id_column, text_column, shingle_words, percent), "star-links")

    # buckets whose members are not connected yet
    grouped = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links)
    grouped = stored(grouped, "star-groups")
    placed = members.join(grouped, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.min(F.when(F.col("id") == F.col("centre"), F.col("component"))).alias("main"))
    placed = placed.join(mixed.where("low < high").select("bucket", "main"), "bucket").join(
        reps.select("id", "n_shingles", "bits", "bands"), "id")
    placed = stored(placed.select("bucket", "id", "component", "main", "n_shingles", "bits", "bands"), "mixed-buckets")
    crossing = stored(crossing_pairs(placed, threshold).distinct(), "crossing-pairs")
    more = confirm(crossing, docs, id_column, text_column, shingle_words, percent)
    links = stored(links.unionByName(more), "links")

    linked = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links)
    # equal sets share their representative's component, and so does every row with the same id
    label = classes.join(linked.withColumnRenamed("id", "rep"), "rep", "left").select(
        *keys, F.coalesce("component", "rep").alias("component"))
    rows = sketches.select("id", "n_shingles", *keys).join(label, keys, "left")
    rows = rows.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))
    unnamed = docs.where(F.col(id_column).isNull()).select(
        F.col(id_column).alias("id"), F.lit(None).cast("long").alias("n_shingles"), F.col(id_column).alias("component_id"))
    return rows.unionByName(unnamed).withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    All columns stay. Of rows that repeat both id and text, one stays. Blank texts and
    rows without an id are not duplicates of anything."""
    groups = near_duplicate_components(docs, id_column, text_column, shingle_words, percent)
    groups = stored(groups.where("id IS NOT NULL"), "near-duplicates")
    dropped = stored(groups.where("NOT kept").select("id").distinct(), "dropped-ids")
    docs = only_ids(docs, id_column, dropped, keep=False)
    repeated = stored(groups.where("kept").groupBy("id").count().where("count > 1").select("id"), "repeated-ids")
    once = only_ids(docs, id_column, repeated).dropDuplicates([id_column, text_column])
    return only_ids(docs, id_column, repeated, keep=False).unionByName(once)
