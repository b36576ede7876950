"""Find benchmark questions in documents, also when their numbers or names were changed.

Both sides are brought to a template: numbers, units after numbers, and names
(capitalised words inside a sentence) become typed placeholders; case and
punctuation go. Windows of template words are hashed and joined. Where windows
match, the words behind the placeholders are compared: one question value must
always stand for one document value, and two names for two names. Windows where they
do not only share a pattern and are left out. Windows
of the plain words are looked up too, so that an exact copy is found even where a
question is mostly numbers, and windows with names left in, for copies that are all
in lower or upper case.

The benchmark is read in blocks of bounded size, each sent to every executor, so
documents are filtered where they are read and never shuffled. A larger benchmark
means more blocks, each one more pass over the documents.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.words import window_hashes, word_groups

NUMBER, UNIT, NAME = b"\x01", b"\x02", b"\x03"
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml l gal s sec min h hr hours minutes days weeks months years "
    "percent dollars euros cents usd eur miles meters metres grams liters litres"
)
# both begin with a fixed set of bytes, which lets the search skip the rest of a text quickly
_number = re.compile(rb"[$\xe2\x82\xac0-9](?:(?<=\d)|[$\xe2\x82\xac]*\d)(?:[\d.,:/]*\d)?%?")
_unit = re.compile(rb"\x01(\s*)(?i:" + b"|".join(u.encode() for u in sorted(UNITS.split(), key=len, reverse=True)) + rb")\b")
_name = re.compile(rb"(?<=[a-z0-9,;\x01\x80-\xbf] )(?:[A-Z]|\xc3[\x80-\x9e])(?:[a-z'-]|[\xc3-\xf4][\x80-\xbf]+)+")
_punctuation = bytes(b for b in range(4, 128) if not chr(b).isalnum() and b not in (9, 10, 11, 12, 13, 32))


def _plain(text: bytes) -> bytes:
    """Lower case (in any script) without punctuation."""
    return text.decode("utf-8", "replace").lower().encode().translate(None, _punctuation)


def _without_numbers(text: bytes) -> bytes:
    text = _number.sub(NUMBER, text.translate(None, b"\x00\x01\x02\x03"))
    return _unit.sub(lambda m: NUMBER + m[1] + UNIT, text)


def forms(text: bytes) -> tuple[bytes, bytes, bytes]:
    """The text's plain words, its template with names kept as words (which does not
    depend on capital letters), and its template. The words of all three stand one for
    one; words of punctuation alone are left out."""
    numberless = _without_numbers(text)
    return _plain(text.translate(None, b"\x00\x01\x02\x03")), _plain(numberless), _plain(_name.sub(NAME, numberless))


def hashed_forms(texts: list[tuple[bytes, bytes, bytes]]) -> Iterator[list[np.ndarray]]:
    """For each text the word hashes of all its forms."""
    hashes = []
    for form in range(3):
        own = []
        for _, words, offsets in word_groups([t[form] for t in texts]):
            own += [words[begin:end] for begin, end in zip(offsets[:-1], offsets[1:], strict=True)]
        hashes.append(own)
    return map(list, zip(*hashes, strict=True))


class QuestionIndex:
    """Windows of a block of benchmark items in all forms, sorted by hash."""

    def __init__(self, items: list[tuple[object, bytes]], window: int, min_coverage: float, min_run: int):
        self.items, self.min_coverage, self.min_run = [i for i, _ in items], min_coverage, min_run
        self.values, self.slots, self.widths, self.usable = [], [], [], []
        rows = defaultdict(list)  # form, width -> hashes, items, positions
        texts = [forms(t) for _, t in items]
        for i, hashes in enumerate(hashed_forms(texts)):
            self.values.append(texts[i][0].split())
            named, full = (np.array([w[0] if w[0] < 4 else 0 for w in form.split()], dtype=np.uint8) for form in texts[i][1:])
            self.slots.append(np.maximum(named, full))
            width = min(window, len(self.slots[i]))
            self.widths.append(width)
            filled = np.convolve(self.slots[i] > 0, np.ones(width), "valid") if width else np.empty(0)
            self.usable.append(filled <= width / 2)  # other windows say nothing unless their values are equal
            numbers = np.convolve(named > 0, np.ones(width), "valid") if width else filled
            for form, words in enumerate(hashes if width else []):
                at = np.flatnonzero((np.zeros(len(filled)), numbers, filled)[form] <= width / 2)
                rows[form, width].append((window_hashes(words, width)[at], np.full(len(at), i), at))
        self.tables = {}
        for key, found in rows.items():
            hashes, owners, positions = map(np.concatenate, zip(*found, strict=True))
            order = np.argsort(hashes, kind="stable")
            if len(order):
                self.tables[key] = hashes[order], owners[order], positions[order]

    def matches(self, plain: bytes, hashed: list[np.ndarray]) -> Iterator[tuple[object, int, int, bool]]:
        """``item, matched windows, all windows, verbatim`` of each item found in a text."""
        places = defaultdict(lambda: defaultdict(dict))  # item -> shift -> position in the item -> whether it is an exact copy
        for (form, width), (hashes, owners, positions) in self.tables.items():
            runs = window_hashes(hashed[form], width)
            low = np.searchsorted(hashes, runs)
            hits = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == runs)
            for at, begin, end in zip(hits, low[hits], np.searchsorted(hashes, runs[hits], "right"), strict=True):
                for item, position in zip(owners[begin:end].tolist(), positions[begin:end].tolist(), strict=True):
                    places[item][int(at) - position].setdefault(position, form == 0)
        if not places:
            return
        values = plain.split()
        for item, shifts in places.items():
            covered, seen, exact, passage = set(), set(), set(), False
            for shift, found in shifts.items():
                kept = self._consistent(item, found, values, shift)
                covered.update(kept)
                seen.update(found if kept else [])
                at = np.sort(kept)
                if len(at) >= self.min_run:
                    passage |= bool((at[self.min_run - 1:] - at[:len(at) - self.min_run + 1] == self.min_run - 1).any())
                exact.update(position for position in kept if found[position])
            usable = self.usable[item]
            if covered and (passage or len(covered) >= self.min_coverage * len(usable)
                            or sum(usable[k] for k in covered) >= self.min_coverage * usable.sum() > 0):
                yield self.items[item], len(covered), len(usable), seen == exact

    def _consistent(self, item: int, found: dict[int, bool], values: list[bytes], shift: int) -> list[int]:
        """The positions of matched windows that are exact or whose values stand for each other."""
        width, own, slots = self.widths[item], self.values[item], self.slots[item]
        inside = sorted({k for position in found for k in range(position, position + width) if slots[k]})
        pairs = Counter((own[k], values[k + shift], slots[k] == NAME[0]) for k in inside)
        stands_for, taken = {}, set()
        for (a, b, name), _ in sorted(pairs.items(), key=lambda x: (-x[1], x[0][0] != x[0][1])):  # the commonest, then equal values
            if a not in stands_for and not (name and b in taken):
                stands_for[a] = b
                if name:
                    taken.add(b)
        conflicts = {k for k in inside if stands_for.get(own[k]) != values[k + shift]}
        return [position for position, exact in found.items() if exact or conflicts.isdisjoint(range(position, position + width))]


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 8,
    min_coverage: float = 0.3,
    min_run: int = 20,
    block_bytes: int = 16_000_000,
) -> DataFrame:
    """Pairs of a document and a benchmark item whose windows it repeats.

    A pair is returned if consistent matches cover at least ``min_coverage`` of the
    item's windows of ``window`` words (a shorter item is one window), or of those that
    are not mostly placeholders, or if ``min_run`` consecutive windows match, so that a
    long passage counts however long the item is. Columns: ``id, item, matched_windows, item_windows,
    verbatim``; ``verbatim`` is false if numbers, units or names differ. Null or blank texts on either side match nothing; repeated
    rows count once. ``block_bytes`` bounds the benchmark text sent out at a time.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text")).where("text IS NOT NULL")
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).cast("binary").alias("text")).where(
        "text IS NOT NULL").distinct()
    schema = (f"id {texts.schema['id'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}, "
              "matched_windows long, item_windows long, verbatim boolean")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1

    def search(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        questions = spark.sparkContext.broadcast([(r["item"], bytes(r["text"])) for r in part])

        def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = QuestionIndex(questions.value, window, min_coverage, min_run)
            for frame in frames:
                ids, rows = frame["id"].to_numpy(), []
                for at in range(0, len(frame), 200):  # few templates at a time beside the texts
                    part = [forms(t) for t in frame["text"].iloc[at:at + 200]]
                    for i, hashed in enumerate(hashed_forms(part)):
                        rows += [(ids[at + i], *m) for m in index.matches(part[i][0], hashed)]
                yield pd.DataFrame(rows, columns=["id", "item", "matched_windows", "item_windows", "verbatim"])

        return texts.mapInPandas(find, schema)

    found = search(0)
    for block in range(1, blocks):
        found = found.unionByName(search(block))
    return found.distinct()
