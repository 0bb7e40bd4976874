"""Identify languages by character n-grams.

A sparse multinomial logistic regression on TF-IDF weighted n-grams of one to
three characters, hashed into a fixed number of features.  It is fitted online
by follow-the-regularised-leader with L1 and L2 penalties; a temperature fitted
on texts kept apart turns its scores into calibrated probabilities.

Document frequencies cover every labelled text.  The fit itself uses a bounded
number of texts per language; the model has a fixed size and is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import first_texts, in_slices

FEATURES = 1 << 16
UNDETERMINED = "und"
_SLICE = 1 << 20  # characters hashed at a time


def gram_features(text: str) -> Iterator[np.ndarray]:
    """Feature numbers of all n-grams of ``text``, lower-cased, in slices."""
    padded = f" {text.lower()}  "
    for start in range(0, len(padded) - 2, _SLICE):
        piece = padded[start:start + _SLICE + 2].encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(piece, np.uint32)
        one = (codes[:-2] + np.uint32(1)) * np.uint32(0x9E3779B1)
        two = (one ^ codes[1:-1]) * np.uint32(0x85EBCA77)
        three = (two ^ codes[2:]) * np.uint32(0xC2B2AE3D)
        yield np.concatenate([one, two, three]) >> np.uint32(16)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass
class LanguageModel:
    """Languages, one weight per feature and language, a bias each, a temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for features in gram_features(text):
            total += self.weights.take(features, axis=0).sum(0, dtype=np.float64)
            n += len(features)
        return total / n + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        chances = softmax(self.scores(text) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, np.int64)  # the last counts texts
        for batch in batches:
            for value in batch.column(0):
                seen = np.zeros(FEATURES + 1, bool)
                seen[FEATURES] = True
                for features in gram_features(value.as_py()):
                    seen[features] = True
                total += seen
        found = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])],
                                         ["feature", "texts"])

    rows = (texts.where(F.col(text).isNotNull()).select(text)
            .mapInArrow(count, "feature long, texts long")
            .groupBy("feature").agg(F.sum("texts").alias("texts")).toPandas())
    total = np.zeros(FEATURES + 1, np.int64)
    total[rows["feature"]] = rows["texts"]
    return total[:FEATURES], int(total[FEATURES])


def fit(texts: list[str], languages: list[str], inverse_frequency: np.ndarray,
        passes: int = 4, rate: float = 1.0, l1: float = 1e-4, l2: float = 1e-4) -> LanguageModel:
    """Fit a model to texts and their languages, in the order given.

    Every fifth text is kept apart to fit the temperature.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    target = np.array([names.index(x) for x in languages])
    rows = []
    for text in texts:
        counts = sum(np.bincount(f, minlength=FEATURES) for f in gram_features(text))
        at = counts.nonzero()[0]
        rows.append((at, (counts[at] / counts.sum() * inverse_frequency[at])[:, None]))
    # Scaled to unit length on average, so that penalties mean the same for any text length.
    scale = 1 / np.mean([np.sqrt((x ** 2).sum()) for _, x in rows])
    z = np.zeros((FEATURES + 1, len(names)))  # the last feature is the bias
    squares = np.zeros_like(z)

    def weights(at: np.ndarray) -> np.ndarray:
        lean = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -lean / ((1 + np.sqrt(squares[at])) / rate + l2)

    fitted = [i for i in range(len(rows)) if i % 5 or len(rows) < 5]
    for _ in range(passes):
        for i in fitted:
            at = np.append(rows[i][0], FEATURES)
            x = np.append(rows[i][1] * scale, [[1.0]], axis=0)
            w = weights(at)
            error = softmax((x * w).sum(0))
            error[target[i]] -= 1
            gradient = x * error
            step = (np.sqrt(squares[at] + gradient ** 2) - np.sqrt(squares[at])) / rate
            z[at] += gradient - step * w
            squares[at] += gradient ** 2
    w = weights(np.arange(FEATURES + 1))
    model = LanguageModel(names, (w[:-1] * scale * inverse_frequency[:, None]).astype(np.float32),
                          w[-1])
    apart = [i for i in range(len(rows)) if not i % 5]
    scores = np.array([model.scores(texts[i]) for i in apart])
    # Between the bounds, the temperature under which the texts kept apart are likeliest.
    choices = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores / t)[np.arange(len(apart)), target[apart]] + 1e-12).mean()
            for t in choices]
    model.temperature = float(choices[int(np.argmin(loss))])
    return model


def train(labelled: DataFrame, texts_per_language: int = 300, text: str = "text",
          language: str = "lang") -> LanguageModel:
    """Fit a model to a table of labelled texts.

    Rows without a label or without a letter in the text teach nothing.
    Document frequencies come from all other rows; the weights from the
    ``texts_per_language`` distinct texts of each language that come first by hash.
    An empty table gives a model that calls every text undetermined.
    """
    usable = labelled.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(text).alias("text"), F.col(language).alias("language"))
    frequencies, n = document_frequencies(usable, "text")
    sample = first_texts(usable, texts_per_language, "language").toPandas()
    return fit(list(sample["text"]), list(sample["language"]),
               np.log((1 + n) / (1 + frequencies)) + 1)


def predict(spark, model: LanguageModel, text: str | Column) -> Column:
    """A struct of ``language`` and ``score`` (0 to 1) for a text column.

    NULL texts and texts without a letter are ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    def judge(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()),
             pa.array([x[1] for x in found], pa.float64())], ["language", "score"])

    @F.arrow_udf("struct<language:string,score:double>")
    def of(texts: pa.Array) -> pa.Array:
        return in_slices(judge)(texts)

    return of(F.col(text) if isinstance(text, str) else text)
