"""Language identification with hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed character pieces; a linear layer turns
that average into one score per language. As both steps are linear, a trained model is a single
table of scores per hashed piece, small enough to go with every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 1 << 14
DIMENSIONS = 16
PIECE_BYTES = (2, 3, 4)
# Labelled documents that a model learns from: at most about this many of each language.
SAMPLE_PER_LANGUAGE = 1_000
# Share of the sample kept for calibration, and of its right answers that may be rejected.
CALIBRATION_SHARE = 0.2
MAY_REJECT = 0.001
# Confidence that no text needs more than to be accepted.
SURE = 0.5
UNKNOWN = "und"

# Letters lowered, other ASCII characters as one space, further bytes as they are.
_FOLD = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower()], dtype=np.uint32)


def piece_counts(text: bytes) -> np.ndarray:
    """How often each hashed piece of 2, 3 and 4 bytes occurs in a text."""
    data = _FOLD[np.frombuffer(b" " + text + b" ", dtype=np.uint8)]
    total = np.zeros(BUCKETS, dtype=np.int64)
    hashed = data
    for size in range(2, max(PIECE_BYTES) + 1):
        if len(hashed) < 2:
            break
        hashed = hashed[:-1] * np.uint32(0x01000193) ^ data[size - 1:]
        if size in PIECE_BYTES:
            total += np.bincount((hashed * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14), minlength=BUCKETS)
    return total


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Scores per hashed piece, the bias, the calibrated sharpness and the least accepted confidence."""

    languages: list[str]
    piece_scores: np.ndarray
    bias: np.ndarray
    sharpness: float
    least: float

    def scores(self, text: bytes) -> np.ndarray:
        counts = piece_counts(text)
        return counts.astype(float) @ self.piece_scores / max(1, counts.sum()) + self.bias

    def predict(self, text: bytes) -> tuple[str, float]:
        """The most likely language and its calibrated probability; a model without languages knows none."""
        if not self.languages:
            return UNKNOWN, 0.0
        chances = _softmax(self.scores(text) * self.sharpness)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def fit(texts: list[bytes], labels: list[str], steps: int = 1_000, batch: int = 32, rate: float = 50.0, seed: int = 7) -> LanguageModel:
    """Train on labelled texts by stochastic gradient descent; a part held back calibrates."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 0.0)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    kept = order[:int(len(texts) * CALIBRATION_SHARE)]
    learned = order[len(kept):]
    target = np.array([languages.index(x) for x in labels])
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    pieces = {}
    for i in learned:
        counts = piece_counts(texts[i])
        pieces[i] = (found := np.flatnonzero(counts), counts[found] / counts.sum())
    for step in range(steps):
        rows = rng.choice(learned, size=min(batch, len(learned)), replace=False)
        shares = np.zeros((len(rows), BUCKETS))
        for row, i in zip(shares, rows):
            row[pieces[i][0]] = pieces[i][1]
        average = shares @ embeddings
        error = _softmax(average @ weights + bias)
        error[np.arange(len(rows)), target[rows]] -= 1
        error *= rate * (1 - step / steps) / len(rows)
        back = error @ weights.T
        weights -= 0.05 * average.T @ error
        bias -= 0.01 * error.sum(axis=0)
        embeddings -= shares.T @ back
    model = LanguageModel(languages, embeddings @ weights, bias, 1.0, 0.0)
    if not len(kept):
        return model
    scores = np.stack([model.scores(texts[i]) for i in kept])
    # The sharpness under which the held-back labels are most likely.
    tried = np.geomspace(0.1, 100, 61)
    loss = [-np.log(_softmax(scores * s)[np.arange(len(kept)), target[kept]] + 1e-12).mean() for s in tried]
    sharpness = float(tried[int(np.argmin(loss))])
    chances = _softmax(scores * sharpness)
    right = chances.max(axis=1)[chances.argmax(axis=1) == target[kept]]
    least = min(SURE, float(np.quantile(right, MAY_REJECT))) if len(right) else 0.0
    return LanguageModel(languages, model.piece_scores, bias, sharpness, least)


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on a bounded sample of (doc_id, text, lang), drawn by a hash of doc_id and text.

    Rows without text or label are left out. The sample has about ``per_language`` whole texts
    of each language and never more, whatever the size of the table and however often a row repeats.
    Without any labelled text the model knows no language and accepts no document.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return fit([], [])
    drawn, place = F.lit(False), F.xxhash64("doc_id", "text")
    for lang, count in counts.items():
        drawn = drawn | ((F.col("lang") == lang) & (F.pmod(place, F.lit(1 << 30)) < int(per_language / count * (1 << 30)) + 1))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    few = known.where(drawn).select("doc_id", F.col("text").cast("binary").alias("text"), "lang", place.alias("place")).withColumn("rank", rank)
    sample = few.where(F.col("rank") <= per_language).select("doc_id", "text", "lang").collect()
    sample.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["text"]))
    return fit([bytes(r["text"]) for r in sample], [r["lang"] for r in sample])


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with lang_pred, score and accepted added, for every whole text.

    A null text or one without a letter is ``und`` with score 0 and not accepted. Any other
    text gets a learned language, and is accepted if its calibrated probability reaches the
    model's least confidence. Columns of these names in ``documents`` are replaced.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) if has_letter else (UNKNOWN, 0.0)
                     for text, has_letter in zip(batch.column(len(kept)), batch.column(len(kept) + 1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                 pa.array([f[0] != UNKNOWN and f[1] >= model.least for f in found], pa.bool_())],
                names=[*kept, "lang_pred", "score", "accepted"],
            )

    rest = documents.drop("lang_pred", "score", "accepted")
    kept = rest.columns
    # A name longer than any other cannot clash.
    spare = "_" * (1 + max(map(len, kept)))
    prepared = rest.select(
        "*", F.col("text").cast("binary").alias(f"{spare}text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias(f"{spare}has_letter")
    )
    added = StructType.fromDDL("lang_pred string, score double, accepted boolean")
    return prepared.mapInArrow(predict, StructType([*rest.schema.fields, *added.fields]))
