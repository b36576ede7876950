"""Ranked lexical search that stops early, by the Best Position Algorithm.

A document's score for a query is a sum over the query's terms, each weighted by its
rarity and damped by the document's length. For every term there is an impact list:
its documents, those with the highest contribution first. The search reads the lists of
a query side by side and looks each new document up in all of them, which also tells its
position there. In every list the positions seen without a gap from the top are known to
hold no new document, so no unseen document can score more than the sum of the
contributions just below them. Once that sum falls strictly below the kth best score,
nothing that is left can enter the result, not even by a tie.

Documents are dealt into blocks, each with its own lists, and a task takes its best
scores from block to block, so later blocks stop sooner. All scores are whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ordermart.llm.storage import stored

LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
FOLD = bytes(c + 32 if c in LETTERS else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
SCALE = 1_000_000_000


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(FOLD).split()


def count_terms(docs: DataFrame, id_column: str, text_column: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with any term: ``id, n_terms``, and the numbers and counts of its terms in ``vocabulary``."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text")).where(
        "id IS NOT NULL AND text IS NOT NULL")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            rows, lengths, found = [], [], []
            for i, text in enumerate(batch.column("text")):
                terms = terms_of(text.as_py())
                if terms:
                    counts = Counter(map(number, terms))
                    counts.pop(None, None)
                    rows.append(i)
                    lengths.append(len(terms))
                    found.append(counts)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(rows, pa.int64())), pa.array(lengths, pa.int64()),
                pa.array([list(c) for c in found], pa.list_(pa.int32())),
                pa.array([list(c.values()) for c in found], pa.list_(pa.int32())),
            ], names=["id", "n_terms", "terms", "counts"])

    return texts.mapInArrow(count, f"id {texts.schema['id'].dataType.simpleString()}, n_terms long, terms array<int>, counts array<int>")


class ImpactLists:
    """The impact lists of one block of documents.

    Postings are sorted by term and document for direct access; ``ranked`` holds each
    term's postings from the highest impact down, ``place`` each posting's position there.
    """

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_vocabulary: int):
        order = np.lexsort((docs, terms))
        self.ids, self.docs, self.impacts = ids, docs[order], impacts[order]
        self.bounds = np.searchsorted(terms[order], np.arange(n_vocabulary + 1))
        self.ranked = np.lexsort((-self.impacts, terms[order]))
        self.place = np.empty(len(order), dtype=np.int64)
        self.place[self.ranked] = np.arange(len(order))

    def search(self, terms: list[int], best: list[tuple[int, object]], k: int, step: int = 128) -> list[tuple[int, object]]:
        """Merge the block's best documents for ``terms`` into ``best``, pairs of negated score and id."""
        lists = [(begin, end) for begin, end in ((self.bounds[t], self.bounds[t + 1]) for t in terms) if end > begin]
        seen = [np.zeros(end - begin + 1, dtype=bool) for begin, end in lists]  # the last entry stays unseen
        unseen_from = [0] * len(lists)  # the first position not seen, in each list
        known = np.zeros(len(self.ids), dtype=bool)
        depth = 0
        while lists:
            read = np.unique(np.concatenate([self.docs[self.ranked[begin + depth:min(begin + depth + step, end)]] for begin, end in lists]))
            new = read[~known[read]]
            known[new] = True
            scores = np.zeros(len(new), dtype=np.int64)
            limit = 0
            for i, (begin, end) in enumerate(lists):
                at = begin + np.searchsorted(self.docs[begin:end], new)
                hit = np.flatnonzero(self.docs[np.minimum(at, end - 1)] == new)
                at = at[hit]
                scores[hit] += self.impacts[at]
                seen[i][self.place[at] - begin] = True
                unseen_from[i] += int(np.argmin(seen[i][unseen_from[i]:]))
                if begin + unseen_from[i] < end:
                    limit += int(self.impacts[self.ranked[begin + unseen_from[i]]])
            best = self._merge(best, new, scores, k)
            if limit == 0 or (len(best) == k and limit < -best[-1][0]):
                break
            depth += step
            step *= 2
        return best

    def _merge(self, best: list[tuple[int, object]], docs: np.ndarray, scores: np.ndarray, k: int) -> list[tuple[int, object]]:
        least = -best[-1][0] if len(best) == k else 1
        if len(scores) > k:
            least = max(least, int(np.partition(scores, -k)[-k]))
        good = np.flatnonzero(scores >= least)
        if not len(good):
            return best
        return sorted([*best, *zip((-scores[good]).tolist(), self.ids[docs[good]].tolist(), strict=True)])[:k]


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_column: str = "item_id",
    query_text_column: str = "text",
    query_block_bytes: int = 16_000_000,
    block_postings: int = 2_000_000,
) -> DataFrame:
    """The ``k`` best documents of every query: ``query, rank, id, score``.

    With N documents that have a term, of which df hold this one, a term weighs
    ln((2N + 2) / (2df + 1)); its occurrences saturate, the later the longer the document.
    Equal scores rank by ascending id. Queries and documents without a common term of any
    weight do not pair. Null and empty texts have no terms, rows without an id are left
    out, repeated documents rank once each, and queries with one id are one query.
    ``query_block_bytes`` bounds the query text sent out at a time, ``block_postings`` the
    postings a task sorts at a time.
    """
    asked = queries.select(F.col(query_column).alias("query"), F.col(query_text_column).cast("binary").alias("text")).where(
        "query IS NOT NULL AND text IS NOT NULL")
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_block_bytes + 1
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block)
        hits = _search_block(docs, part, k, id_column, text_column, block_postings)
        found = hits if found is None else found.unionByName(hits)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", "id", "score")


def _search_block(docs: DataFrame, queries: DataFrame, k: int, id_column: str, text_column: str, block_postings: int) -> DataFrame:
    """Each task's best documents for each query: ``query, id, score``."""
    spark = docs.sparkSession
    vocabulary: dict[bytes, int] = {}
    wanted: dict[object, set[int]] = {}
    for row in queries.collect():
        wanted.setdefault(row["query"], set()).update(
            vocabulary.setdefault(term, len(vocabulary)) for term in terms_of(bytes(row["text"])))
    counted = stored(count_terms(docs, id_column, text_column, vocabulary), "term-counts")
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    query_type = queries.schema["query"].dataType
    id_type = counted.schema["id"].dataType.simpleString()
    shared = spark.sparkContext.broadcast((weights, {q: sorted(t for t in terms if weights[t] > 0) for q, terms in wanted.items()}))

    def lists_of(batches: list[pa.RecordBatch]) -> ImpactLists:
        table = pa.Table.from_batches(batches).combine_chunks()
        terms, counts = (table.column(c).combine_chunks() for c in ("terms", "counts"))
        sizes = np.diff(terms.offsets.to_numpy())
        number, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        length = table.column("n_terms").to_numpy()
        damping = 100 - 50 + (50 * length * n_docs) // n_terms
        impacts = shared.value[0][number] * ((SCALE * tf) // (1000 * tf + 20 * np.repeat(damping, sizes)))
        return ImpactLists(table.column("id").to_numpy(), np.repeat(np.arange(len(sizes)), sizes), number, impacts, len(shared.value[0]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value[1]
        best: dict[object, list[tuple[int, object]]] = {query: [] for query in asked}
        waiting, size, schema = [], 0, None

        def take() -> None:
            lists = lists_of(waiting)
            for query, terms in asked.items():
                best[query] = lists.search(terms, best[query], k)

        for batch in batches:
            schema = batch.schema
            waiting.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= block_postings:
                take()
                waiting, size = [], 0
        if waiting:
            take()
        if schema:
            rows = [(query, doc, -score) for query, found in best.items() for score, doc in found]
            yield pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows], to_arrow_type(query_type)),
                pa.array([r[1] for r in rows], schema.field("id").type), pa.array([r[2] for r in rows], pa.int64()),
            ], names=["query", "id", "score"])

    return counted.mapInArrow(search, f"query {query_type.simpleString()}, id {id_type}, score long")
