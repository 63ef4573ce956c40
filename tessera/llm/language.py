"""Language identification with a string kernel.

The kernel of two texts is the number of character n-grams (of all orders up to three,
the blended spectrum) that both hold, divided by the root of the product of their own
numbers.  It is approximated with Nystrom landmarks, and one kernel ridge regression per
language separates that language from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.ngrams import ngram_presence
from tessera.llm.support import labelled_texts, text_function

ORDERS, BITS = (1, 2, 3), 14
UNDETERMINED = "und"
BATCH = 256  # texts per matrix product
RESULT = "lang_pred string, score double"
LETTER = regex.compile(r"\p{L}")


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # n-gram bucket x language: landmark rows times ridge coefficients


def _kernel_rows(present: np.ndarray) -> np.ndarray:
    rows = present.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


def fit_language_model(docs: DataFrame, label: str = "lang", doc_id: str = "doc_id",
                       text: str = "text", per_language: int = 400, landmarks: int = 256,
                       ridge: float = 1e-2) -> LanguageModel:
    """Learn from at most ``per_language`` texts of each language in ``docs``.

    Executors turn whole texts into n-gram flags of a fixed size, so the driver holds at
    most 2 kB for each sampled text.  Rows without a language teach nothing; without any
    labelled row the model knows no language and every text is undetermined."""
    flags = text_function(lambda: lambda t: np.packbits(ngram_presence(t.lower(), ORDERS, BITS)).tobytes(),
                          "binary", pa.binary())
    sample = labelled_texts(docs, docs, label, per_language, doc_id, text)
    rows = sample.where(F.length("text") > 0).select(flags("text").alias("flags"), "label").collect()
    rows.sort(key=lambda row: (row.label, row.flags))
    languages = sorted({row.label for row in rows})
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    present = _kernel_rows(np.unpackbits(
        np.frombuffer(b"".join(row.flags for row in rows), np.uint8).reshape(len(rows), -1), axis=1))
    target = np.array([[1.0 if row.label == name else -1.0 for name in languages] for row in rows])
    marks = present[np.random.default_rng(0).permutation(len(rows))[:landmarks]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    kept = values > 1e-6 * values[-1]
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = (present @ marks.T) @ whiten
    solved = np.linalg.solve(features.T @ features + ridge * len(rows) * np.eye(features.shape[1]) / 100,
                             features.T @ target)
    return LanguageModel(languages, (marks.T @ (whiten @ solved)).astype(np.float32))


def identify_language(model: LanguageModel, text: str | Column = "text") -> Column:
    """Struct (lang_pred, score) for each whole text.

    The score is half of one plus the winning regression's value, kept within 0..1; equal
    values go to the language first in order.  A null text, a text without any letter and
    every text under a model without languages get ``und`` and score 0."""

    @F.arrow_udf(RESULT)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [], []
            for start in range(0, len(batch), BATCH):
                texts = [t.as_py() or "" for t in batch[start:start + BATCH]]
                present = np.stack([ngram_presence(t.lower(), ORDERS, BITS) for t in texts])
                values = _kernel_rows(present) @ model.weights
                for t, row in zip(texts, values):
                    known = bool(model.languages) and LETTER.search(t) is not None
                    best = int(row.argmax()) if known else 0
                    names.append(model.languages[best] if known else UNDETERMINED)
                    scores.append(float(min(max((1 + row[best]) / 2, 0), 1)) if known else 0.0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang_pred", "score"])

    return predict(text)


def drop_unidentified(docs: DataFrame, model: LanguageModel, text: str = "text", least: float = 0.2) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the model's languages.

    Texts without letters go, and those that score under ``least``, as they resemble no
    language learned.  A model without languages can only tell texts without letters."""
    if not model.languages:
        return docs.where(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    found = identify_language(model, text)
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= least))
