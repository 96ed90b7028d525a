"""Language of texts: sparse multinomial logistic regression on character n-grams.

Texts are vectors of TF-IDF weighted, hashed n-grams of one to three
characters. Weights are learnt online by following the regularised leader with
an elastic-net penalty, which keeps most of them at zero; a temperature then
makes the probabilities honest on texts kept aside.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..sources.tables import read_table
from .common import stored

BITS = 14
LETTER = regex.compile(r"\p{L}")


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of one to three characters occurs in the lower-case text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    factors = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))
    counts = np.zeros(1 << BITS, np.int64)
    for n in range(1, 4):
        if len(codes) >= n:
            grams = sum(codes[i:len(codes) - n + 1 + i] * factors[i] for i in range(n)) + np.uint32(n)
            grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            counts += np.bincount(grams >> np.uint32(32 - BITS), minlength=1 << BITS)
    return counts


class LanguageModel:
    """Weights for each language, document frequencies' weights, and the temperature."""

    def __init__(self, languages: list[str], idf: np.ndarray):
        self.languages, self.idf, self.temperature = languages, idf, 1.0
        self.weights = np.zeros((1 << BITS, len(languages)))

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Places and values of the text's unit vector."""
        counts = ngram_counts(text)
        at = counts.nonzero()[0]
        values = np.log1p(counts[at]) * self.idf[at]
        return at, values / (np.linalg.norm(values) or 1.0)

    def fit(self, texts: list[str], labels: np.ndarray, passes: int = 3, rate: float = 0.5,
            l1: float = 2e-3, l2: float = 1e-3) -> None:
        """Learns from nine tenths of the texts and sets the temperature on the rest."""
        vectors = [self.vector(t) for t in texts]
        order = np.random.default_rng(1).permutation(len(texts))
        held, learnt = order[::10], np.delete(order, np.s_[::10])
        gathered, squares = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for _ in range(passes):
            for i in learnt:
                at, values = vectors[i]
                weights = self._leader(gathered[at], squares[at], rate, l1, l2)
                error = _softmax(values @ weights)
                error[labels[i]] -= 1
                gradient = values[:, None] * error
                grown = squares[at] + gradient ** 2
                gathered[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * weights
                squares[at] = grown
        self.weights = self._leader(gathered, squares, rate, l1, l2)
        if len(held):
            logits = np.array([v @ self.weights[at] for at, v in (vectors[i] for i in held)])
            self.temperature = min(np.geomspace(0.05, 10, 60), key=lambda t: -np.log(
                _softmax(logits / t)[np.arange(len(held)), labels[held]] + 1e-12).mean())

    @staticmethod
    def _leader(gathered, squares, rate, l1, l2):
        slack = np.sign(gathered) * np.maximum(np.abs(gathered) - l1, 0)
        return -slack / ((1 + np.sqrt(squares)) / rate + l2)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not LETTER.search(text):
            return "und", 0.0
        at, values = self.vector(text)
        chances = _softmax(values @ self.weights[at] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and in how many of them each hashed n-gram occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            n += len(batch)
            for text in batch["text"]:
                found += ngram_counts(text) > 0
        yield pd.DataFrame({"gram": np.arange(-1, 1 << BITS), "n": np.concatenate([[n], found])})

    sums = texts.select("text").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    by_gram = {r["gram"]: r["n"] for r in sums.collect()}
    return by_gram.get(-1, 0), np.array([by_gram.get(i, 0) for i in range(1 << BITS)])


def train(docs: DataFrame, per_language: int) -> LanguageModel:
    """A model of the languages of ``docs`` (id, text, lang).

    Document frequencies come from all texts, weights from about
    ``per_language`` texts of each language, chosen by the hash of their id.
    """
    docs = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = stored(docs.groupBy("lang").count(), "languages")
    n, frequencies = document_frequencies(docs)
    share = F.pmod(F.xxhash64(F.lit("language"), "id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rows = docs.join(counts, "lang").where(share * F.col("count") < per_language).select("text", "lang").collect()
    languages = sorted({r["lang"] for r in rows})
    model = LanguageModel(languages, np.log((1 + n) / (1 + frequencies)) + 1)
    if rows:
        model.fit([r["text"] for r in rows], np.array([languages.index(r["lang"]) for r in rows]))
    return model


def identify_languages(docs: DataFrame, learnt_from: Column, text: str = "text", lang: str = "lang",
                       doc_id: str = "doc_id", per_language: int = 1000) -> DataFrame:
    """One row for each document: its id, ``lang_pred`` and ``score``, from its text alone.

    Only rows where ``learnt_from`` holds, with a text and a language, teach
    the model. Texts that are null or have no letter are ``und`` with score 0;
    so are all texts if nothing could be learnt. Repeated rows come out alike.
    """
    lessons = docs.where(learnt_from).select(
        F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    model = docs.sparkSession.sparkContext.broadcast(train(lessons, per_language))

    @pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.value.predict(t) for t in batch], columns=["lang_pred", "score"])

    return docs.select(doc_id, predict(text).alias("p")).select(doc_id, "p.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document of ``documents``; every fifth, by its id's checksum, is held out of learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify_languages(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
