"""A text-quality classifier built from compression.

A Zstandard dictionary trained on good text makes good text compress better, one
trained on bad text does the same for bad text. The difference between the two
compressed sizes, divided by their sum, is the classifier's only view of a text
besides how far the text compresses on its own. A logistic regression on a second
part of the labelled rows turns it into a probability.

Texts are compressed whole, in pieces short enough for a dictionary to matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import only_ids, stored
from ordermart.llm.toxicity import fit_logistic

PIECE_BYTES = 2048


def pieces(text: bytes) -> list[bytes]:
    """The text cut into pieces of one size; an empty text is one empty piece."""
    return [text[i:i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)] or [b""]


@dataclass
class CompressionModel:
    """Two trained dictionaries and the calibration weights."""

    good: bytes
    bad: bytes
    weights: list[float] = field(default_factory=lambda: [0.0] * 4)


class Scorer:
    """A model with its compressors, for one task."""

    def __init__(self, model: CompressionModel):
        def compressor(content: bytes | None) -> zstandard.ZstdCompressor:
            options = {"level": 3, "write_content_size": False, "write_dict_id": False}
            if content:
                options["dict_data"] = zstandard.ZstdCompressionDict(content)
                options["dict_data"].precompute_compress(level=3)
            return zstandard.ZstdCompressor(**options)

        self.good, self.bad, self.alone = compressor(model.good), compressor(model.bad), compressor(None)
        self.weights = model.weights

    def features(self, text: bytes) -> tuple[float, float, float]:
        """Normalised size difference (higher: closer to good text), how far the text
        compresses on its own, and the logarithm of its length."""
        parts = pieces(text)
        good = sum(len(self.good.compress(p)) for p in parts)
        bad = sum(len(self.bad.compress(p)) for p in parts)
        alone = sum(len(self.alone.compress(p)) for p in parts)
        return (bad - good) / (bad + good), alone / (len(text) + 32), math.log1p(len(text)) / 10

    def score(self, text: bytes) -> float:
        z = self.weights[0] + sum(w * x for w, x in zip(self.weights[1:], self.features(text), strict=True))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _train(samples: list[bytes], dictionary_bytes: int) -> bytes:
    """A dictionary from sample pieces; too few for training serve as its raw content."""
    try:
        return zstandard.train_dictionary(dictionary_bytes, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-dictionary_bytes:]


def fit_quality(
    corpus: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_labelled: int = 20_000,
    sample_bytes: int = 12_000_000,
    dictionary_bytes: int = 112_640,
) -> CompressionModel:
    """Train both dictionaries and the calibration from labelled rows.

    At most ``max_labelled`` labelled documents are used, chosen by a hash of their id,
    and of each label at most ``sample_bytes`` of pieces, chosen by hash from whole
    texts. Half of the documents give the dictionaries, half the calibration. Without
    labels of both kinds every text scores 0.5.
    """
    texts = corpus.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    chosen = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where(
        "id IS NOT NULL AND label IN (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    chosen = stored(chosen.orderBy(F.xxhash64("id"), "id").limit(max_labelled), "labelled-ids")
    examples = only_ids(texts, "id", chosen.select("id")).join(F.broadcast(chosen), "id").select("text", "label")
    examples = stored(examples.where("text IS NOT NULL").distinct(), "labelled-texts")
    half = F.pmod(F.xxhash64("text"), F.lit(2))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text, label in zip(frame["text"], frame["label"], strict=True):
                yield pd.DataFrame({"piece": pieces(text), "label": label})

    # at most as many pieces as the sample holds come to the driver
    cuts = stored(examples.where(half == 0).mapInPandas(cut, "piece binary, label int"), "labelled-pieces")
    most = sample_bytes // PIECE_BYTES
    model = CompressionModel(*(
        _train([bytes(r[0]) for r in cuts.where(F.col("label") == label).orderBy(F.xxhash64("piece")).limit(most)
                .select("piece").collect()], dictionary_bytes)
        for label in (1, 0)
    ))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for frame in frames:
            found = [scorer.features(t) for t in frame["text"]]
            yield pd.DataFrame(found, columns=["a", "b", "c"]).assign(label=frame["label"].to_numpy())

    rows = examples.where(half == 1).mapInPandas(measure, "a double, b double, c double, label int").toPandas()
    if rows["label"].nunique() == 2:
        model.weights = fit_logistic(rows[["a", "b", "c"]].to_numpy(), rows["label"].to_numpy(), ridge=0.01)
    return model


def score_quality(docs: DataFrame, model: CompressionModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add each text's probability of being good, 0 to 1; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pd.Series([scorer.score(t or b"") for t in texts], dtype=float)

    return docs.withColumn(score_column, score(F.col(text_column).cast("binary")))
