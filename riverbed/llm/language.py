"""Language identification with string kernels.

Two texts are as alike as the n-grams that occur in both (one to three letters, each counted once):
a blended-spectrum presence kernel. A bounded sample of landmark texts stands for the whole training
set (Nystroem approximation), and one ridge regression per language, one against the rest, learns
from the kernel values. A batch of texts is scored by two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.storage import sample_ids

UNKNOWN = "und"
# Letters are folded to lower case and into 97 symbols, which keeps all Latin-1 letters apart; all
# else is symbol 0, once for each run.
SYMBOLS = 98
GRAMS = SYMBOLS ** 3 + SYMBOLS ** 2 + SYMBOLS
TEXTS_PER_PRODUCT = 64


@lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """Symbol of every code point."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            table[point] = 1 + ord(letter.lower()[0]) % (SYMBOLS - 1)
    return table


def text_grams(text: str | None) -> np.ndarray:
    """Numbers of the n-grams of a text, with repeats; none if it has no letter."""
    symbols = symbol_table()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    if not symbols.any():
        return np.empty(0, np.int32)
    symbols = np.concatenate([[0], symbols, [0]]).astype(np.int32)
    kept = symbols > 0
    kept[1:] |= kept[:-1]
    kept[0] = True
    ones = symbols[kept]
    twos = ones[:-1] * SYMBOLS + ones[1:]
    threes = twos[:-1] * SYMBOLS + ones[2:]
    return np.concatenate([threes, twos + SYMBOLS ** 3, ones + SYMBOLS ** 3 + SYMBOLS ** 2])


@dataclass
class LanguageModel:
    languages: list[str]
    column: np.ndarray     # n-gram -> row of `landmarks`, or their number if no landmark has it
    landmarks: np.ndarray  # n-grams x landmark texts: 1 / norm where the text has the n-gram
    weights: np.ndarray    # landmark texts x languages

    def kernel(self, grams: list[np.ndarray]) -> np.ndarray:
        """Normalised kernel values of texts against the landmarks."""
        size = len(self.landmarks)
        present = np.zeros((len(grams), size + 1), np.float32)
        for row, found in zip(present, grams):
            row[self.column[found]] = 1
        present = present[:, :size]
        norms = np.sqrt(np.maximum(present.sum(axis=1), 1))
        return present @ self.landmarks / norms[:, None]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each text; `und` and 0 without letters or languages."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        for start in range(0, len(texts) if self.languages else 0, TEXTS_PER_PRODUCT):
            grams = [text_grams(text) for text in texts[start:start + TEXTS_PER_PRODUCT]]
            values = self.kernel(grams) @ self.weights
            for i, (found, row) in enumerate(zip(grams, values), start):
                if len(found):
                    best = int(row.argmax())
                    names[i], scores[i] = self.languages[best], float(min(1.0, max(0.0, row[best])))
        return names, scores


def fit(languages: list[str], grams: list[np.ndarray], landmarks: int, ridge: float = 1e-3) -> LanguageModel:
    """Fit on the distinct n-grams of training texts and their languages."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros(GRAMS, np.int32), np.zeros((0, 0), np.float32), np.zeros((0, 0)))
    chosen = np.linspace(0, len(grams) - 1, min(landmarks, len(grams))).astype(int)
    known = np.unique(np.concatenate([grams[i] for i in chosen]))
    column = np.full(GRAMS, len(known), np.int32)
    column[known] = np.arange(len(known))
    table = np.zeros((len(known), len(chosen)), np.float32)
    for j, i in enumerate(chosen):
        table[column[grams[i]], j] = 1 / np.sqrt(len(grams[i]))
    model = LanguageModel(names, column, table, np.zeros((len(chosen), len(names))))
    values = np.vstack([model.kernel(grams[i:i + TEXTS_PER_PRODUCT])
                        for i in range(0, len(grams), TEXTS_PER_PRODUCT)]).astype(float)
    # Features whose inner products are the kernel values: K_nm K_mm^(-1/2).
    size, axes = np.linalg.eigh(values[chosen])
    kept = size > 1e-6 * size[-1]
    root = axes[:, kept] / np.sqrt(size[kept])
    features = values @ root
    wanted = np.array(languages)[:, None] == np.array(names)[None, :]
    gram = features.T @ features + ridge * len(grams) * np.eye(features.shape[1])
    model.weights = (root @ np.linalg.solve(gram, features.T @ wanted)).astype(np.float32)
    return model


def train(docs: DataFrame, per_language: int = 300, landmarks: int = 128) -> LanguageModel:
    """Learn from (doc_id, text, lang) rows; rows without a text or lang are left out.

    At most `per_language` texts of each language are used, chosen by a hash of doc_id. They are
    reduced to distinct n-grams on the executors.
    """
    @F.pandas_udf("array<int>")
    def distinct_grams(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: np.unique(text_grams(text)))

    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = sample_ids(labelled, "lang", "doc_id", per_language)
    rows = (docs.select("doc_id", "lang", "text").join(F.broadcast(chosen.distinct()), ["doc_id", "lang"])
            .select("lang", "doc_id", distinct_grams("text").alias("grams")).toPandas())
    rows = rows[rows["grams"].map(len) > 0].sort_values(["doc_id", "lang"])
    # Interleave the languages, so that evenly spaced landmarks cover each of them.
    rows = rows.assign(turn=rows.groupby("lang").cumcount()).sort_values(["turn", "lang"])
    return fit(rows["lang"].tolist(), [np.asarray(g, np.int32) for g in rows["grams"]], landmarks)


def predict(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Predicted language and score of a text column: struct<lang_pred, score>."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def languages(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return languages(text)
