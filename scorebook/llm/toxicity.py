"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags each word of a line as toxic or clean. It learns from labelled
words; where only whole documents are labelled, words of toxic documents are
labelled by how surely their form occurs in toxic documents alone. A document
scores as its most surely toxic word does.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from scorebook.llm.samples import class_sample, held_out, label_counts, training_piece
from scorebook.llm.storage import read

TRAINING_DOCS = {0: 3000, 1: 1000}  # by label; clean ones are needed to tell chance from evidence
TRAINING_WORDS = 1_000_000
FEATURES = 1 << 18
REMEMBERED_WORDS = 300_000
_LONGEST_REMEMBERED = 64
EVIDENCE = 10.0  # nats by which a form's documents must speak against chance
_STEPS = 60
_WORDS_AT_ONCE = 500_000
_WORD = re.compile(r"\S+")


def forms(word: str) -> tuple[str, ...]:
    """What the field sees of a lower-cased word: itself without punctuation, and its beginnings."""
    bare = word.strip(".,;:!?\"'()[]*$%#") or word
    return ("w" + bare, "4" + bare[:4], "5" + bare[:5], "6" + bare[:6], "7" + bare[:7])


def _feature_ids(word: str) -> list[int]:
    # FNV-like mix: Python's own string hash differs between processes
    ids = []
    for form in forms(word):
        h = 2166136261
        for byte in form.encode():
            h = (h ^ byte) * 16777619 & 0xFFFFFFFF
        ids.append((h ^ h >> 15) % FEATURES)
    return ids


class Chain:
    """Exact forward-backward over many two-state sequences at once, longest first.

    Only the ratio toxic : clean is carried, so nothing under- or overflows.
    ``link`` holds the weights clean-clean, clean-toxic, toxic-clean, toxic-toxic.
    """

    def __init__(self, lengths: np.ndarray):
        starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        order = np.argsort(-lengths, kind="stable")
        self.first = starts[order]
        self.last = self.first + lengths[order] - 1
        longest = int(lengths.max(initial=0))
        self.active = len(lengths) - np.cumsum(np.bincount(lengths, minlength=longest + 1))[:longest]

    def marginals(self, toxic: np.ndarray, link: tuple[float, float, float, float]):
        """Chance of toxic per word, and the forward and backward ratios, for the words' own ratios."""
        cc, ct, tc, tt = link
        forward, backward = np.empty_like(toxic), np.empty_like(toxic)
        ratio = np.full(len(self.first), ct / cc)
        for step, n in enumerate(self.active):
            at = self.first[:n] + step
            ratio = ratio[:n]
            if step:
                ratio = (ct + tt * ratio) / (cc + tc * ratio)
            ratio = np.clip(ratio * toxic[at], 1e-30, 1e30)
            forward[at] = ratio
        ratio = np.ones(len(self.last))
        for step, n in enumerate(self.active):
            at = self.last[:n] - step
            ratio = ratio[:n]
            backward[at] = ratio
            seen = toxic[at] * ratio
            ratio = (tc + tt * seen) / (cc + ct * seen)
        both = forward * backward
        return both / (1 + both), forward, backward


@dataclass
class ToxicityModel:
    weights: np.ndarray
    link: tuple[float, float, float, float]

    @classmethod
    def fit(cls, lines: list[list[str]], toxic: list[list[bool]]) -> ToxicityModel:
        """Learn from lower-cased words of lines and whether each is toxic."""
        words = [w for line in lines for w in line]
        y = np.array([t for line in toxic for t in line], float)
        lengths = np.array([len(line) for line in lines], np.int64)
        number = {w: k for k, w in enumerate(dict.fromkeys(words))}
        at = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        ids = np.array([_feature_ids(w) for w in number], np.int64)
        chain = Chain(lengths)
        inner = np.ones(len(words), bool)  # words with one before them in the line
        inner[np.concatenate(([0], np.cumsum(lengths)[:-1]))] = False
        now = np.flatnonzero(inner)
        before = now - 1
        seen = np.array([y[now].sum(), y[before].sum(), (y[now] * y[before]).sum()])
        # last three parameters: log weights of entering, leaving and staying toxic
        theta = np.concatenate((np.zeros(FEATURES), [-3.0, -1.0, 0.0]))
        mean, square = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, _STEPS + 1):
            enter, leave, stay = np.exp(np.clip(theta[FEATURES:], -8, 8))
            link = (1.0, enter, leave, stay)
            score = np.exp(np.clip(theta[ids].sum(1), -30, 30))
            own = score[at]
            p, forward, backward = chain.marginals(own, link)
            f, g = forward[before], own[now] * backward[now]
            total = 1 + enter * g + leave * f + stay * f * g
            pair = np.array([(enter * g / total).sum(), (leave * f / total).sum(), (stay * f * g / total).sum()])
            both = seen[2]
            observed = np.array([seen[0] - both, seen[1] - both, both])
            per_word = np.bincount(at, y - p, len(number))
            gradient = np.concatenate((
                np.bincount(ids.ravel(), np.repeat(per_word, ids.shape[1]), FEATURES) - 0.02 * theta[:FEATURES],
                observed - pair - 0.1 * theta[FEATURES:]))
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.99 * square + 0.01 * gradient ** 2
            theta += 0.25 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        return cls(theta[:FEATURES].astype(np.float32), (1.0, *map(float, np.exp(np.clip(theta[FEATURES:], -8, 8)))))


class Tagger(dict):
    """Chances of toxic for the words of texts; remembers the weight of a bounded number of words."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ratio = math.exp(max(-30.0, min(30.0, float(self.model.weights[_feature_ids(word)].sum()))))
        if len(word) <= _LONGEST_REMEMBERED:  # a text without spaces is one word
            self[word] = ratio
        return ratio

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """One array per text with the chance of each of its words in order."""
        lengths, per_text, own = [], [], []
        for text in texts:
            n = 0
            for line in text.lower().split("\n"):
                words = line.split()
                if words:
                    lengths.append(len(words))
                    own.append(np.fromiter(map(self.__getitem__, words), float, len(words)))
                    n += len(words)
            per_text.append(n)
        if not own:
            return [np.empty(0) for _ in texts]
        p, _, _ = Chain(np.array(lengths, np.int64)).marginals(np.concatenate(own), self.model.link)
        return np.split(p, np.cumsum(per_text)[:-1])


def label_words(texts: list[str], toxic: list[int]) -> tuple[list[list[str]], list[list[bool]]]:
    """Lines of words with word labels from document labels.

    A word of a toxic document is toxic if one of its forms occurs in toxic
    documents far more often than chance allows and hardly in clean ones. Toxic
    documents without any such word say nothing certain and are left out. Lines
    of toxic documents come first, then clean ones up to ``TRAINING_WORDS``.
    """
    documents = [[line.split() for line in text.lower().split("\n")] for text in texts]
    found, total = Counter(), Counter()
    for lines, label in zip(documents, toxic):
        seen = {form for word in {w for line in lines for w in line} for form in forms(word)}
        total.update(seen)
        if label:
            found.update(seen)
    chance = sum(map(bool, toxic)) / max(1, len(toxic))

    def evidence(form: str) -> float:
        n, k = total[form], found[form]
        share = k / n
        if share < 0.95 or share <= chance:
            return 0.0
        rest = (1 - share) * math.log((1 - share) / (1 - chance)) if share < 1 else 0.0
        return n * (share * math.log(share / chance) + rest)

    telling = {form for form in found if evidence(form) >= EVIDENCE}
    lines_out, labels_out, room = [], [], TRAINING_WORDS
    for lines, label in sorted(zip(documents, toxic), key=lambda d: -bool(d[1])):
        tags = [[bool(label) and not telling.isdisjoint(forms(w)) for w in line] for line in lines]
        if not label or any(map(any, tags)):
            for line, tag in zip(lines, tags):
                if line and room > 0:
                    room -= len(line)
                    lines_out.append(line)
                    labels_out.append(tag)
    return lines_out, labels_out


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from a bounded sample of ``labels`` (doc_id, toxic 0/1) and its texts; None without both labels.

    The sample is drawn from the labels alone, so only its few thousand ids are
    broadcast to the documents and no text is shuffled for a join. An id that
    repeats, in either table, counts once.
    """
    labels = labels.select("doc_id", "toxic")
    sample = class_sample(labels, "toxic", label_counts(labels, "toxic"), TRAINING_DOCS)
    rows = (docs.where(F.col("text").isNotNull()).select("doc_id", training_piece("text").alias("text"))
            .join(F.broadcast(sample), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.min("toxic").alias("toxic"))
            .orderBy("doc_id").collect())
    lines, labels = label_words([r.text for r in rows], [r.toxic for r in rows])
    if not any(map(any, labels)) or all(map(all, labels)):
        return None
    return ToxicityModel.fit(lines, labels)


def toxicity(text: str, model: ToxicityModel | None) -> Column:
    """Struct of ``score`` (0 to 1) and ``spans`` for each text.

    ``spans`` lists start and end (exclusive, in code points) of the words
    tagged toxic. Null and empty texts, and all texts without a model, score 0.
    Texts are tagged whole, however long; repeated rows get equal results.
    """
    if model is None:
        return F.struct(F.lit(0.0).alias("score"), F.array().cast("array<array<int>>").alias("spans"))

    @F.pandas_udf("score double, spans array<array<int>>")
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tagger = Tagger(model)
        for texts in batches:
            scores, spans = [], []
            for some in _portions(texts):
                for text, p in zip(some, tagger.tag(some)):
                    scores.append(float(p.max(initial=0.0)))
                    spans.append(_spans(text, p) if scores[-1] >= 0.5 else [])
            yield pd.DataFrame({"score": scores, "spans": spans})

    return tag(text)


def _portions(texts):
    """Lists of whole texts of a bounded total length (a longer text stands alone)."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= 6 * _WORDS_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def _spans(text: str, chances: np.ndarray) -> list[list[int]]:
    toxic = set(np.flatnonzero(chances >= 0.5).tolist())
    words = (m.span() for line in re.finditer(r"[^\n]+", text) for m in _WORD.finditer(text, *line.span()))
    return [list(span) for k, span in enumerate(words) if k in toxic]


def document_toxicity(spark, root: str) -> DataFrame:
    """A toxicity score of every document, learnt from labelled documents that are not held out."""
    docs = read(spark, root, "documents")
    found = toxicity("text", fit_toxicity_model(docs, read(spark, root, "labels")))
    return (docs.select("doc_id", held_out().alias("held_out"), found.alias("_found"))
            .select("doc_id", "held_out", "_found.score",
                    (F.col("_found.score") >= 0.5).cast("int").alias("predicted"), "_found.spans"))
