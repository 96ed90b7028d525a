"""Document quality by co-training a text and a metadata classifier.

One classifier reads the words and their shapes, the other where a document
comes from and how it is laid out. Both start from the labelled documents. In
every round each names the unlabelled documents it is surest of, and the other
learns from them. Their outputs are calibrated on documents kept aside and
combined into one score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..sources.tables import read_table
from .common import Memory, about, stored

TEXT_BITS, META_BITS = 12, 8
#: Words whose features a worker remembers before it starts afresh.
REMEMBERED = 500_000
SHAPES = ((re.compile(r"[A-Z]+"), "A"), (re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"\d+"), "0"),
          (re.compile(r"(.)\1+"), r"\1"))


class TextView:
    """Unit vectors of a text's words and of their shapes: capitals, small letters, digits and signs."""

    def __init__(self):
        self.features = Memory(self._features, REMEMBERED)

    @staticmethod
    def _features(word: str) -> int:
        """Places of the word and of its shape, in one number."""
        shape = word
        for pattern, sign in SHAPES:
            shape = pattern.sub(sign, shape)
        half = 1 << (TEXT_BITS - 1)
        return (zlib.crc32(word.encode()) % half) << TEXT_BITS | half + zlib.crc32(shape.encode()) % half

    def vector(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        both = np.fromiter(map(self.features.__getitem__, words), np.int64, len(words))
        size = 1 << TEXT_BITS
        counts = np.bincount(both >> TEXT_BITS, minlength=size) + np.bincount(both & (size - 1), minlength=size)
        values = np.log1p(counts)
        return (values / (np.linalg.norm(values) or 1)).astype(np.float32)


def meta_vector(source: str | None, lang: str | None, length: int, lines: int, capitals: int, signs: int) -> np.ndarray:
    """Source, language, length and layout of a document."""
    out = np.zeros((1 << META_BITS) + 6, np.float32)
    for kind, value in (("source", source), ("lang", lang)):
        out[zlib.crc32(f"{kind}:{value}".encode()) % (1 << META_BITS)] = 0.3
    length = max(length, 1)
    out[-6:] = (1, np.log(length) / 10, np.log1p(lines) / 5, np.log(length / max(lines, 1)) / 10,
                4 * capitals / length, 4 * signs / length)
    return out


class Classifier:
    """Logistic regression with a calibrated output."""

    def __init__(self, size: int):
        self.weights, self.shift, self.slope, self.offset = np.zeros(size, np.float32), 0.0, 1.0, 0.0

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 100, rate: float = 0.1, decay: float = 1e-5) -> None:
        """Learns with both classes of equal weight."""
        share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)).astype(np.float32)
        mean, square = np.zeros(len(self.weights) + 1), np.zeros(len(self.weights) + 1)
        for step in range(1, steps + 1):
            error = share * (_chance(x @ self.weights + np.float32(self.shift)) - y).astype(np.float32)
            gradient = np.append(error @ x + decay * self.weights, error.sum())
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient ** 2 - square)
            move = rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-9)
            self.weights -= move[:-1].astype(np.float32)
            self.shift -= move[-1]

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self.slope * (x @ self.weights + self.shift) + self.offset

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Scales and shifts the output so that it gives probabilities on these documents."""
        raw = x @ self.weights + self.shift
        self.slope, self.offset = logistic_line(raw[:, None], y)


def _chance(logits):
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def logistic_line(x: np.ndarray, y: np.ndarray, steps: int = 30) -> np.ndarray:
    """Coefficients and intercept of a lightly penalised logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _chance(x @ w)
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(len(w)), x.T @ (p - y) + 1e-3 * w)
    return w


class CoTrained:
    """Both views' classifiers and how they are combined."""

    def __init__(self, text: np.ndarray, meta: np.ndarray, labels: np.ndarray, rounds: int = 4, share: float = 0.1):
        """``labels``: 1 good, 0 bad, -1 unlabelled. ``share`` of the unlabelled documents is taught in each round."""
        views = (text, meta)
        known = np.flatnonzero(labels >= 0)
        held = known[::4]
        taught = [labels.copy(), labels.copy()]
        for of_view in taught:
            of_view[held] = -2
        self.views = [Classifier(text.shape[1]), Classifier(meta.shape[1])]
        good = (labels[known] == 1).mean() if len(known) else 1.0
        for turn in range(rounds + 1):
            for view, x, y in zip(self.views, views, taught, strict=True):
                view.fit(x[y >= 0], y[y >= 0], steps=80 if turn else 300)
            if turn == rounds:
                break
            for view, x, mine, other in ((self.views[0], text, *taught), (self.views[1], meta, *taught[::-1])):
                free = np.flatnonzero((labels == -1) & (other == -1))
                chance = _chance(view.logits(x[free]))
                order, n = np.argsort(chance), share * len(free)
                low, high = order[:int(n * (1 - good))], order[len(order) - int(n * good):]
                other[free[low[chance[low] < 0.05]]] = 0
                other[free[high[chance[high] > 0.95]]] = 1
        self.combination = np.array([0.5, 0.5, 0.0])
        if len(set(labels[held])) == 2:
            for view, x in zip(self.views, views, strict=True):
                view.calibrate(x[held], labels[held])
            self.combination = logistic_line(np.column_stack(
                [v.logits(x[held]) for v, x in zip(self.views, views, strict=True)]), labels[held])

    def scores(self, text: np.ndarray, meta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Combined, text and metadata probabilities of good quality."""
        by_view = [v.logits(x) for v, x in zip(self.views, (text, meta), strict=True)]
        return (_chance(np.column_stack([*by_view, np.ones(len(text))]) @ self.combination), *map(_chance, by_view))


META = ("source", "lang", "length", "lines", "capitals", "signs")


def _with_layout(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """The documents' id, text and metadata; layout is counted by built-in functions."""
    text = F.coalesce(F.col(columns["text"]), F.lit(""))
    return docs.select(
        F.col(columns["doc_id"]).alias("id"), F.col(columns["text"]).alias("text"),
        F.col(columns["source"]).cast("string").alias("source"), F.col(columns["lang"]).cast("string").alias("lang"),
        F.char_length(text).alias("length"), F.regexp_count(text, F.lit("\n")).alias("lines"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("capitals"),
        F.regexp_count(text, F.lit(r"[^\p{L}\s]")).alias("signs"))


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000, threshold: float = 0.5,
                  text: str = "text", doc_id: str = "doc_id", source: str = "source", lang: str = "lang",
                  label: str = "quality") -> DataFrame:
    """One row for each document: its id, ``score``, ``text_score``, ``meta_score`` and ``kept``.

    ``labels`` gives 1 (good) or 0 for some ids. The classifiers are trained on
    about ``sample`` labelled and ``sample`` unlabelled documents; every
    document is scored on its whole text. Nulls are values like others, and a
    null text counts as empty. Repeated rows come out alike. Without labels of
    both kinds nothing is learnt and scores are 0.5.
    """
    columns = {"text": text, "doc_id": doc_id, "source": source, "lang": lang}
    rows = _with_layout(docs, columns)
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("id")).agg(F.max(label).alias("label"))
    marked = docs.select(F.col(doc_id).alias("id")).join(known, "id", "left").distinct()
    chosen = stored(about(marked.where("label IS NOT NULL"), sample, "id").union(
        about(marked.where("label IS NULL"), sample, "id")).withColumnRenamed("id", "chosen"), "chosen")
    lessons = _with_layout(docs.join(chosen, F.col(doc_id) == F.col("chosen"), "left_semi"), columns).join(
        chosen, F.col("id") == F.col("chosen")).toPandas().sort_values("id", kind="stable")
    reader = TextView()
    answer = lessons["label"].fillna(-1).to_numpy(np.int64)
    model = CoTrained(np.array([reader.vector(t) for t in lessons["text"]], np.float32).reshape(-1, 1 << TEXT_BITS),
                      np.array([meta_vector(*r) for r in lessons[list(META)].itertuples(index=False)],
                               np.float32).reshape(-1, (1 << META_BITS) + 6), answer)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("score double, text_score double, meta_score double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        view = TextView()
        for texts, *meta in batches:
            out = []
            for start in range(0, len(texts), 256):
                part = slice(start, start + 256)
                out.append(np.column_stack(shared.value.scores(
                    np.array([view.vector(t) for t in texts[part]]),
                    np.array([meta_vector(*r) for r in zip(*[m[part] for m in meta], strict=True)]))))
            yield pd.DataFrame(np.concatenate(out), columns=["score", "text_score", "meta_score"])

    return rows.select(F.col("id").alias(doc_id), score("text", *META).alias("s")).select(
        doc_id, "s.*", (F.col("s.score") >= threshold).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document of ``documents``, learnt from ``labels``."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
