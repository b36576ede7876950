"""Toxicity scores that see through disguised spelling.

Writers hide insults as ``1d10t``, ``s t u p i d`` or ``moooron``. Such spans are
treated as a noisy channel's output: each character could have been one or more
letters, a separator or a repetition. A Viterbi search over that lattice picks the
likeliest letters under a character trigram model, and the restored words are
scored together with the plain ones. Words that have one path through the lattice are
not decoded; the others hold a doubled letter, a digit or symbol beside a letter, or a
separator between letters. Letters spaced apart are decoded as one span.

Training:

1. Character trigrams are counted over every document of the corpus.
2. A lexicon of words and word beginnings is chosen by how much oftener labelled
   toxic documents hold them than others. Word beginnings cover inflected forms.
3. A second part of the labelled documents calibrates the score: a logistic
   regression on the strongest evidence in a document and the evidence in total.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import only_ids, stored
from ordermart.llm.words import as_long, window_hashes, word_groups

LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: What a digit or symbol may stand for inside a word.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
SEPARATORS = " .-_*"
_LETTER, _MARK, _SEPARATOR = 1, 2, 3
_kinds = np.zeros(256, dtype=np.uint8)
_kinds[[*map(ord, LETTERS), *range(128, 256)]] = _LETTER
_kinds[[ord(c) for c in STANDS_FOR if ord(c) < 128]] = _MARK
_kinds[[ord(c) for c in SEPARATORS]] = _SEPARATOR
_mark = re.escape("".join(c for c in STANDS_FOR if ord(c) < 128)).encode()
_any_mark, _doubled = re.compile(b"[%b]" % _mark), re.compile(rb"([^.\-_*])\1")
_any_letter = rb"[a-z\x80-\xff]"
_ambiguous = re.compile(
    rb"([a-z]|[\xc3-\xdf][\x80-\xbf])\1|[%b]%b|%b(?:[%b]|\xe2\x82\xac|[.\-_*]+%b)" % (_mark, _any_letter, _any_letter, _mark, _any_letter))
_spaced = re.compile(rb"[a-z0-9@$!](?:[ .\-_*]{1,2}[a-z0-9@$!](?![a-z0-9@$!]))+")
_symbols = 28  # the letters, a gap, and everything else
_letter_codes = np.full(256, 27, dtype=np.int64)
_letter_codes[[ord(c) for c in LETTERS]] = np.arange(26)
_letter_codes[[ord(c) - 32 for c in LETTERS]] = np.arange(26)
_letter_codes[[9, 10, 11, 12, 13, 32]] = 26
_to_gaps = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigram_counts(texts: DataFrame) -> np.ndarray:
    """Counts of character trigrams over all texts, 28 x 28 x 28 (the column is ``text``)."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_symbols**3, dtype=np.int64)
        for frame in frames:
            for text in frame["text"]:
                for at in range(0, len(text or b""), 1 << 20):
                    codes = _letter_codes[np.frombuffer(b" " + text[at:at + (1 << 20)] + b" ", np.uint8)]
                    total += np.bincount((codes[:-2] * _symbols + codes[1:-1]) * _symbols + codes[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"trigram": seen, "n": total[seen]})

    rows = texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "trigram int, n long")
    counts = np.zeros(_symbols**3)
    for trigram, n in rows.groupBy("trigram").agg(F.sum("n")).collect():  # at most 28**3 rows
        counts[trigram] = n
    return counts.reshape((_symbols,) * 3)


def ambiguous_part(word: bytes) -> bytes:
    """A lower-case word without the punctuation around it, or nothing if its spelling hides no other letters."""
    word = word.rstrip(b"!|(.,;:?)&%#*").lstrip(b"(|+")
    return word if _ambiguous.search(word) else b""


def spaced_spans(low: bytes) -> list[bytes]:
    """Spans of a lower-case text with three or more single letters, one or two separators apart."""
    kinds = _kinds[np.frombuffer(low, dtype=np.uint8)]
    if len(kinds) < 3:
        return []
    apart = kinds == _SEPARATOR
    alone = np.flatnonzero(((kinds == _LETTER) | (kinds == _MARK)) & np.append(True, apart[:-1]) & np.append(apart[1:], True))
    near = np.diff(alone) <= 3
    found, done = [], -1
    for at in alone[:-2][near[:-1] & near[1:]] if len(alone) > 2 else []:
        if at >= done and (span := _spaced.match(low, at)):
            done = span.end()
            found.append(span[0])
    return found


def _code(letter: str) -> int:
    return LETTERS.index(letter) if letter in LETTERS else 26 if letter == " " else 27


@dataclass
class ToxicityModel:
    """A fitted model: trigram costs, evidence by word beginning, and the calibration."""

    trigram_costs: np.ndarray
    evidence: dict[str, float]
    weights: list[float] = field(default_factory=lambda: [0.0, 0.0, 0.0])

    @property
    def is_fitted(self) -> bool:
        """False if there were too few labels of one kind to tell texts apart; all scores are then 0.5."""
        return any(self.weights)


class Scorer:
    """A model made ready for one task."""

    def __init__(self, model: ToxicityModel):
        self.model, self.restored, self.words = model, {}, {}
        self.costs = model.trigram_costs.tolist()
        self.lexicon = ahocorasick.Automaton()
        for entry, weight in model.evidence.items():
            key = entry.encode().decode("latin-1")
            self.lexicon.add_word(key, (len(key), weight))
        if model.evidence:
            self.lexicon.make_automaton()

    def restore(self, span: bytes) -> str:
        """The likeliest letters behind a disguised span."""
        if span not in self.restored:
            if len(self.restored) > 100_000:
                self.restored.clear()
            self.restored[span] = self._decode(span.decode("utf-8", "replace"))
        return self.restored[span]

    def restore_word(self, word: bytes) -> str:
        """The likeliest letters behind a word, or nothing if they are the word's own."""
        if len(self.words) > 1_000_000:
            self.words.clear()
        part = ambiguous_part(word)
        text = part.decode("utf-8", "replace")
        found = [self._decode(text)] if part else []
        if _doubled.search(part) and _any_mark.search(part):  # doubled characters may be meant, as in "a$$"
            found.append(self._decode(text, repeats=False))
        self.words[word] = restored = " ".join(x for x in dict.fromkeys(found) if x != text)
        return restored

    def _decode(self, span: str, repeats: bool = True) -> str:
        spaced = any(c in SEPARATORS for c in span)
        states = {(26, 26): (0.0, None)}  # the last two letters -> cost, chain of letters
        before = ""
        for c in span:
            nothing = 0.1 if spaced and c in SEPARATORS else 0.4 if repeats and c == before else None
            letters = [(x, 0.7) for x in STANDS_FOR.get(c, "")] or [(" ", 1.0) if c in SEPARATORS else (c, 0.0)]
            following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, chain) in states.items():
                if nothing is not None:
                    kept = following.get((a, b))
                    if kept is None or cost + nothing < kept[0]:
                        following[a, b] = (cost + nothing, chain)
                for letter, extra in letters:
                    code = _code(letter)
                    total = cost + extra + self.costs[a][b][code]
                    kept = following.get((b, code))
                    if kept is None or total < kept[0]:
                        following[b, code] = (total, (chain, letter))
            states, before = following, c
        _, chain = min(((cost + self.costs[a][b][26], chain) for (a, b), (cost, chain) in states.items()), key=lambda x: x[0])
        letters = []
        while chain:
            chain, letter = chain
            letters.append(letter)
        word = "".join(reversed(letters))
        # a spaced-out word may follow the one-letter word "a" or "i"
        return f"{word} {word[1:]}" if spaced and word[:1] in ("a", "i") else word

    def plain(self, text: str) -> bytes:
        """The text in lower case with single-byte non-letters as gaps, then its restored spans."""
        low = text.lower().encode("utf-8", "replace")
        known = self.words
        found = [r for w in low.split() if (r := known[w] if w in known else self.restore_word(w))]
        restored = " ".join([*found, *map(self.restore, spaced_spans(low))]).encode()
        return b" %b %b " % (low.translate(_to_gaps), restored.translate(_to_gaps))

    def features(self, text: str) -> tuple[float, float]:
        """The strongest evidence of a text, and the logarithm of all evidence."""
        if not self.model.evidence:
            return 0.0, 0.0
        by_word: dict[int, float] = {}
        for end, (length, weight) in self.lexicon.iter(self.plain(text).decode("latin-1")):
            start = end - length
            by_word[start] = max(weight, by_word.get(start, 0.0))
        return max(by_word.values(), default=0.0), math.log1p(sum(by_word.values()))

    def score(self, text: str) -> float:
        strongest, total = self.features(text)
        a, b, c = self.model.weights
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * strongest + c * total))))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> list[float]:
    """Ridge logistic regression by Newton steps; the first weight is the constant."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w.tolist()


def _lexicon(examples: DataFrame, draft: ToxicityModel, max_entries: int, min_documents: int) -> dict[str, float]:
    """Words and word beginnings that speak for toxicity, with their log odds less one standard error."""

    def entries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer, counts, documents = Scorer(draft), Counter(), [0, 0]
        for frame in frames:
            for text, label in zip(frame["text"], frame["label"], strict=True):
                documents[label] += 1
                found = set()
                for word in set(scorer.plain(text or "").decode("utf-8", "replace").split()):
                    found.add(f" {word} ")
                    found.update(f" {word[:n]}" for n in (4, 5, 6) if len(word) > n)
                counts.update((entry, label) for entry in found)
        counts.update({("", label): n for label, n in enumerate(documents)})
        yield pd.DataFrame([(e, label, n) for (e, label), n in counts.items()], columns=["entry", "label", "n"])

    counts = examples.select("text", "label").mapInPandas(entries, "entry string, label int, n long")
    counts = stored(counts.groupBy("entry").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("other"),
    ).where(f"entry = '' OR toxic >= {min_documents}"), "toxic-entries")
    total = counts.where("entry = ''").first()
    if total is None or not total["toxic"] or not total["other"]:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / total["toxic"]) - F.log((F.col("other") + 0.5) / total["other"])
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5))
    best = counts.where("entry != ''").withColumn("odds", odds - error).where(
        F.col("odds") > 2.5).orderBy(
        (F.col("odds") * F.col("toxic")).desc(), "entry").limit(max_entries)
    return {r["entry"]: r["odds"] for r in best.collect()}


def fit_toxicity(
    corpus: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_labelled: int = 20_000,
    max_entries: int = 20_000,
    min_documents: int = 3,
) -> ToxicityModel:
    """Learn the character model from ``corpus`` and the rest from ``labels``.

    At most ``max_labelled`` labelled documents are read, chosen by a hash of their
    id: two thirds give the lexicon, one third the calibration. Near copies among them
    count once. An entry of the lexicon occurs in at least ``min_documents`` toxic
    documents. Without labels of both kinds every text scores 0.5.
    """
    texts = corpus.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = trigram_counts(texts)
    chosen = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where(
        "id IS NOT NULL AND label IN (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    chosen = stored(chosen.orderBy(F.xxhash64("id"), "id").limit(max_labelled), "labelled-ids")
    examples = only_ids(texts, "id", chosen.select("id")).join(F.broadcast(chosen), "id")

    def with_sample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            likeness = np.zeros(len(frame), dtype=np.uint64)  # the least hash of three words: near copies mostly share it
            for first, words, offsets in word_groups([(t or "").encode("utf-8", "replace") for t in frame["text"]]):
                runs = window_hashes(words, 3)
                for i, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True), first):
                    likeness[i] = runs[begin:end - 2].min() if end - begin > 2 else words[begin:end].sum(dtype=np.uint64)
            yield frame.assign(likeness=as_long(likeness))

    examples = stored(examples.select("text", "label").mapInPandas(
        with_sample, "text string, label int, likeness long"), "labelled-texts").dropDuplicates(["likeness"])
    half = F.pmod(F.xxhash64("likeness"), F.lit(3))

    smoothed = counts + 0.5 * counts.sum(axis=(0, 1)) / max(1.0, counts.sum()) + 1e-3
    corpus_odds = smoothed / smoothed.sum(axis=2, keepdims=True)
    draft = ToxicityModel(-np.log(corpus_odds), {})
    evidence = _lexicon(examples.where(half < 2), draft, max_entries, min_documents)

    # disguised words are likelier to be in the lexicon than in the corpus at large
    hidden = np.full((_symbols,) * 3, 1e-3)
    for entry, odds in evidence.items():
        codes = [26, *(_code(c) for c in entry.strip()), 26] if entry.endswith(" ") else [26, *(_code(c) for c in entry.strip())]
        for a, b, c in zip([26, *codes], codes, codes[1:], strict=False):
            hidden[a, b, c] += odds
    hidden /= hidden.sum(axis=2, keepdims=True)
    model = ToxicityModel(-np.log(0.5 * corpus_odds + 0.5 * hidden), evidence)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for frame in frames:
            found = [scorer.features(t or "") for t in frame["text"]]
            yield pd.DataFrame({"strongest": [x[0] for x in found], "total": [x[1] for x in found], "label": frame["label"]})

    rows = examples.where(half == 2).select("text", "label").mapInPandas(
        measure, "strongest double, total double, label int").toPandas()  # at most max_labelled rows of three numbers
    if rows["label"].nunique() == 2:
        model.weights = fit_logistic(rows[["strongest", "total"]].to_numpy(), rows["label"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add each text's probability of being toxic, 0 to 1; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pd.Series([scorer.score(t or "") for t in texts], dtype=float)

    return docs.withColumn(score_column, score(F.col(text_column)))
