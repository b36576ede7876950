"""Remove long word sequences that an earlier document already has.

Comparing every 50-word window of a corpus would shuffle one row per word. A
difference cover makes most of them unnecessary: a set of positions modulo a
period such that, for any two alignments of a match, some shift puts both sides
on a cover position. So only short runs ("anchors") that start at cover positions
are hashed and counted, about a fifth of all positions, and every match of a whole
window still shares an anchor.

1. Anchors are counted over all documents. Those in one document only are dropped.
2. Around each shared anchor the match is extended: the windows that hold the
   anchor are hashed in full.
3. A window whose hash also occurs in a document with a smaller id marks its words,
   and marked words are removed.

Counts and minima are taken before each shuffle, so a passage that a third of all
documents share costs one row per task there. Joins have a unique key on one side,
so Spark can split a frequent anchor or window over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import only_ids, stored
from ordermart.llm.words import as_long, window_hashes, word_groups

#: Perfect difference sets by period: every difference modulo the period occurs.
COVERS = {7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}


def cover_for(window: int) -> tuple[int, np.ndarray, int]:
    """The period, its cover and the anchor length for matches of ``window`` words."""
    fitting = [p for p in COVERS if p <= max(7, 2 * window // 3)]
    period = max(fitting)
    if window <= period:
        raise ValueError("the window must be longer than 7 words")
    return period, np.array(COVERS[period]), window - period + 1


def _anchors(texts: list[bytes], window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Index, positions and hashes of each text's anchors; only texts that hold a window."""
    period, cover, width = cover_for(window)
    for first, words, offsets in word_groups(texts):
        runs = window_hashes(words, width)
        for i, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            if end - begin >= window:
                n = end - begin - width + 1
                at = (np.arange(0, n, period)[:, None] + cover).ravel()
                at = at[at < n]
                yield first + i, at, runs[begin + at]


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))


def shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Hashes of the anchors that more than one row has."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [np.unique(h) for _, _, h in _anchors([t or b"" for t in frame["text"]], window)]
            if found:
                anchors, rows = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"anchor": as_long(anchors), "rows": np.minimum(rows, 2)})

    counts = texts.select("text").mapInPandas(count, "anchor long, rows long")
    return counts.groupBy("anchor").agg(F.sum("rows").alias("rows")).where("rows > 1").select("anchor")


def anchor_places(texts: DataFrame, window: int, id_type: str) -> DataFrame:
    """Every anchor with its row's id and position."""

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = frame["id"].to_numpy()
            for i, at, hashes in _anchors([t or b"" for t in frame["text"]], window):
                yield pd.DataFrame({"anchor": as_long(hashes), "id": ids[i], "at": at})

    return texts.mapInPandas(place, f"anchor long, id {id_type}, at int")


def _runs(positions: np.ndarray, length: int) -> np.ndarray:
    """Every position covered by a run of ``length`` from one of ``positions``, once."""
    return np.unique((np.asarray(positions)[:, None] + np.arange(length)).ravel())


def remove_repeats(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 50,
) -> DataFrame:
    """Remove each word covered by a ``window``-word sequence that a document with a
    smaller id also has.

    Returns ``id, n_words, n_removed, kept_text`` per row; the kept words are joined
    by one space. Words are runs of non-white-space, compared as they are, and windows
    are judged on the texts as given. A null text has no words. Rows without an id
    keep all their words. Repeated ids are judged by each row's own words.
    """
    texts = _texts(docs, id_column, text_column)
    id_type = texts.schema["id"].dataType.simpleString()
    named = texts.where("id IS NOT NULL")
    period = cover_for(window)[0]

    places = anchor_places(named, window, id_type).join(shared_anchors(named, window), "anchor", "left_semi")
    candidates = stored(places.groupBy("id").agg(F.array_sort(F.collect_set("at")).alias("at")), "anchor-places")

    def extend(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, anchors = frame["id"].to_numpy(), frame["at"].to_numpy()
            for first, words, offsets in word_groups([t or b"" for t in frame["text"]]):
                hashes = window_hashes(words, window)
                for i, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                    starts = _runs(np.asarray(anchors[first + i]) - (period - 1), period)
                    starts = starts[(starts >= 0) & (starts <= end - begin - window)]
                    if len(starts):
                        yield pd.DataFrame({"window": as_long(hashes[begin + starts]), "id": ids[first + i], "at": starts})

    near = only_ids(named, "id", candidates.select("id")).join(candidates, "id")
    windows = stored(near.select("id", "text", "at").mapInPandas(extend, f"window long, id {id_type}, at int"), "windows")
    firsts = windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    repeated = windows.join(firsts.select("window", "first"), "window").where("id > first")
    repeated = stored(repeated.groupBy("id").agg(F.collect_set("at").alias("at")), "repeated-windows")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for text, starts in zip(frame["text"], frame["at"], strict=True):
                words = (text or b"").split()
                n = len(words)
                if starts is not None:
                    gone = _runs(starts, window)
                    keep = np.ones(n, dtype=bool)
                    keep[gone[gone < n]] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                out.append((n, n - len(words), b" ".join(words).decode("utf-8", "replace")))
            yield pd.DataFrame({"id": frame["id"], "n_words": [x[0] for x in out],
                                "n_removed": [x[1] for x in out], "kept_text": [x[2] for x in out]})

    schema = f"id {id_type}, n_words long, n_removed long, kept_text string"
    return texts.join(repeated, "id", "left").select("id", "text", "at").mapInPandas(cut, schema)
