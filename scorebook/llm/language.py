"""Language identification in two steps: the language family, then the language within it.

Texts are byte-trigram frequencies. One linear support vector machine per
family pair picks the family; one per pair of languages of a family then tells
those close relatives apart by voting.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from scorebook.llm.samples import class_sample, held_out, label_counts, training_piece
from scorebook.llm.storage import read

UNDETERMINED = "und"
TRAINING_DOCS_PER_LANGUAGE = 500
# shared among the languages if there are many, down to a few for each
TRAINING_DOCS = 20_000
FEATURES = 1 << 12
_ROWS_AT_ONCE = 256

# ISO 639-1 codes of languages that are written alike, by family; any other language is its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "celtic": ("br", "cy", "ga", "gd"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "tr", "uz"),
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}


def features(texts: list[str]) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams of each lower-cased text, with a constant."""
    out = np.ones((len(texts), FEATURES + 1), np.float32)
    for row, text in enumerate(texts):
        b = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
        code = (b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA6B + b[2:] * 0xC2B2AE35) >> 20
        counts = np.bincount(code, minlength=FEATURES)
        out[row, :-1] = np.sqrt(counts / max(1, len(code)))
    return out


def linear_svm(x: np.ndarray, positive: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights minimising the squared hinge loss, both classes weighted alike, by accelerated descent."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (2 * float((weight * (x * x).sum(1)).sum()) + penalty)
    for step in range(1, steps + 1):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * (x.T @ (weight * y * slack)))
        ahead, w = new + (step - 1) / (step + 2) * (new - w), new
    return w


@dataclass
class OneVersusOne:
    """Votes between classes, each pair decided by one linear machine."""

    classes: list[str]
    weights: np.ndarray  # one row per pair of classes

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> OneVersusOne:
        classes = sorted(set(labels))
        rows = []
        for a, b in combinations(classes, 2):
            pair = (labels == a) | (labels == b)
            rows.append(linear_svm(x[pair], labels[pair] == a))
        return cls(classes, np.array(rows, np.float32).reshape(len(rows), x.shape[1]))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class indexes and confidences: the winner's mean chance in its pairs (1 with one class)."""
        chance = np.zeros((len(x), len(self.classes)))
        votes = np.zeros_like(chance)
        margins = x @ self.weights.T
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            p = 1 / (1 + np.exp(-4 * np.clip(margins[:, k], -10, 10)))
            chance[:, a] += p
            chance[:, b] += 1 - p
            votes[:, a] += p >= 0.5
            votes[:, b] += p < 0.5
        pairs = max(1, len(self.classes) - 1)
        best = np.argmax(votes + chance / (pairs + 1), axis=1)
        sure = chance[np.arange(len(x)), best] / pairs if len(self.classes) > 1 else np.ones(len(x))
        return best, sure


@dataclass
class LanguageModel:
    families: OneVersusOne
    languages: dict[str, OneVersusOne]

    @classmethod
    def fit(cls, texts: list[str], labels: list[str]) -> LanguageModel:
        x, langs = features(texts), np.array(labels, object)
        family = np.array([_FAMILY.get(code, code) for code in labels], object)
        return cls(OneVersusOne.fit(x, family),
                   {f: OneVersusOne.fit(x[family == f], langs[family == f]) for f in set(family)})

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        x = features(texts)
        family, score = self.families.predict(x)
        labels = np.empty(len(texts), object)
        for k, name in enumerate(self.families.classes):
            rows = np.flatnonzero(family == k)
            if len(rows):
                within, sure = self.languages[name].predict(x[rows])
                labels[rows] = np.array(self.languages[name].classes, object)[within]
                score[rows] *= sure
        return list(labels), score


def fit_language_model(docs: DataFrame) -> LanguageModel | None:
    """Learn from a bounded sample of documents with a known ``lang``; None without any.

    At most about ``TRAINING_DOCS`` texts of ``TRAINING_CHARS`` characters reach the
    driver, whatever the size of the table; equal texts under one id count once.
    """
    known = docs.where(has_letters("text")).select("doc_id", "text", "lang")
    counts = label_counts(known, "lang")
    each = min(TRAINING_DOCS_PER_LANGUAGE, max(20, TRAINING_DOCS // max(1, len(counts))))
    rows = (class_sample(known, "lang", counts, each, by=("doc_id", "text"))
            .select(training_piece("text").alias("text"), "lang").orderBy("doc_id", "text").collect())
    return LanguageModel.fit([r.text for r in rows], [r.lang for r in rows]) if rows else None


def has_letters(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def language(text: str, model: LanguageModel | None) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for each text.

    Null texts, texts without a letter and all texts without a model are
    ``und`` with score 0. Texts are read whole, however long; repeated rows get
    equal results.
    """
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        labels, scores = [], []
        for start in range(0, len(texts), _ROWS_AT_ONCE):
            some, sure = model.predict([t or "" for t in texts.iloc[start:start + _ROWS_AT_ONCE]])
            labels += some
            scores.append(sure)
        return pd.DataFrame({"lang_pred": labels, "score": np.concatenate(scores or [np.empty(0)])})

    return F.when(has_letters(text), predict(text)).otherwise(unknown)


def document_languages(spark, root: str) -> DataFrame:
    """The predicted language of every document, learnt from the documents that are not held out."""
    docs = read(spark, root, "documents")
    found = language("text", fit_language_model(docs))
    return (docs.select("doc_id", held_out().alias("held_out"), found.alias("_found"))
            .select("doc_id", "held_out", "_found.lang_pred", "_found.score"))
