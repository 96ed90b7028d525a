"""Secrets in texts: patterns of known kinds, and a character network for the rest.

Patterns find assignments, access keys and hexadecimal strings. Every other
long run of key-like characters is a candidate; a small convolutional network
reads its characters and those around it and adds the likely secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..sources.tables import read_table
from .common import about

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Characters read before, in and after a candidate; a longer one is read in windows that overlap by half.
BEFORE, INSIDE, AFTER = 24, 48, 8

Span = tuple[int, int, str]


def known_secrets(text: str) -> list[Span]:
    """Start, end and kind of the secrets that the patterns find."""
    found = []
    if "=" in text or ":" in text:
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return found


def candidates(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Long runs of key-like characters with a letter and a digit, but for those within a known secret."""
    return [m.span() for m in CANDIDATE.finditer(text)
            if re.search(r"[0-9]", m[0]) and re.search(r"[A-Za-z]", m[0])
            and not any(start <= m.start() and m.end() <= end for start, end, _ in known)]


def window(text: str, start: int, end: int) -> np.ndarray:
    """Codes of up to ``INSIDE`` characters of a candidate and those around; 0 where there is none, 127 for any beyond ASCII."""
    end = min(end, start + INSIDE)
    chars = text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + text[start:end].ljust(INSIDE, "\0") \
        + text[end:end + AFTER].ljust(AFTER, "\0")
    return np.minimum(np.frombuffer(chars.encode("utf-32-le"), np.uint32), 127).astype(np.uint8)


def windows(text: str, start: int, end: int) -> list[np.ndarray]:
    """Windows over a whole candidate, the last of them at its end."""
    last = max(start, end - INSIDE)
    return [window(text, at, end) for at in [*range(start, last, INSIDE // 2), last]]


class CharacterNetwork:
    """Character vectors, one layer of filters over five characters, their maxima, and a logistic output."""

    WIDTH = 5

    def __init__(self, vector: int = 8, filters: int = 24, seed: int = 3):
        random = np.random.default_rng(seed)
        self.weights = [random.normal(0, 0.3, (128, vector)), random.normal(0, 0.2, (self.WIDTH * vector, filters)),
                        np.zeros(filters), random.normal(0, 0.2, filters), np.zeros(1)]
        self.threshold, self.temperature = 0.5, 1.0

    def _forward(self, codes: np.ndarray):
        vectors, filters, bias, out, shift = self.weights
        n, length = codes.shape[0], codes.shape[1] - self.WIDTH + 1
        places = np.arange(length)[:, None] + np.arange(self.WIDTH)
        seen = codes[:, places]
        read = vectors[seen].reshape(n, length, -1)
        raised = np.maximum(read @ filters + bias, 0)
        at = raised.argmax(axis=1)
        most = np.take_along_axis(raised, at[:, None, :], 1)[:, 0]
        return most @ out + shift[0], most, at, read, seen

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probabilities that candidates are secrets."""
        return 1 / (1 + np.exp(-np.clip(self._forward(codes)[0] / self.temperature, -30, 30)))

    def fit(self, codes: np.ndarray, labels: np.ndarray, recall: float = 0.98, passes: int = 12) -> None:
        """Trains on four fifths; calibrates on the rest; the threshold is 0.5, or lower if that recall needs it."""
        random = np.random.default_rng(5)
        order = random.permutation(len(codes))
        held, learnt = order[::5], np.delete(order, np.s_[::5])
        mean, square, step = [0 * w for w in self.weights], [0 * w for w in self.weights], 0
        for _ in range(passes):
            random.shuffle(learnt)
            for batch in np.array_split(learnt, max(1, len(learnt) // 64)):
                step += 1
                for w, g, m, s in zip(self.weights, self._gradients(codes[batch], labels[batch]), mean, square,
                                      strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
        logits, truth = self._forward(codes[held])[0], labels[held]
        self.temperature = min(np.geomspace(0.25, 8, 40), key=lambda t: np.logaddexp(
            0, np.where(truth == 1, -logits, logits) / t).mean())
        secret = np.sort(self.scores(codes[held])[truth == 1])
        if len(secret):
            self.threshold = float(min(0.5, secret[int((1 - recall) * len(secret))]))

    def _gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        vectors, filters, _, out, _ = self.weights
        logits, most, at, read, seen = self._forward(codes)
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) / len(codes)
        through = error[:, None] * out * (most > 0)
        rows = np.arange(len(codes))[:, None]
        reached = read[rows, at]
        of_filters = np.einsum("nf,nfd->df", through, reached)
        back = (through[:, :, None] * filters.T).reshape(*at.shape, self.WIDTH, -1)
        of_vectors = np.zeros_like(vectors)
        np.add.at(of_vectors, seen[rows, at], back)
        return [of_vectors, of_filters, through.sum(0), most.T @ error, np.array([error.sum()])]


def labelled_findings(texts: list[str], made_up: int = 1500) -> tuple[np.ndarray, np.ndarray]:
    """Windows of findings with labels: 1 for secrets, 0 for other long strings.

    Known secrets are labelled by their patterns, long words beside them as
    harmless. Invented keys of other shapes, and harmless names, paths and
    numbers, are set into the same texts so that the network meets them too.
    """
    random = np.random.default_rng(11)
    windows, labels = [], []

    def add(text: str, start: int, end: int, label: int) -> None:
        windows.append(window(text, start, end))
        labels.append(label)

    letters = "abcdefghijklmnopqrstuvwxyz"
    alphabets = [letters + letters.upper() + "0123456789", letters.upper() + "0123456789",
                 letters + letters.upper() + "0123456789+/", letters + "0123456789"]
    words = [w for t in texts[:2000] for w in t.split()[:50] if w.isalpha() and w.isascii()] or ["word"]
    some = lambda things, n: [things[i] for i in random.integers(0, len(things), n)]
    for text in texts:
        for start, end, kind in known_secrets(text):
            if not text[start:end].isdigit():
                add(text, end - min(end - start, 40) if kind == "assign" else start, end, 1)
        for m in list(re.finditer(r"[A-Za-z0-9+/_=-]{14,}", text))[:3]:
            if m[0].isalpha() or m[0].isdigit():
                add(text, *m.span(), 0)
    for i in range(made_up):
        text = texts[int(random.integers(len(texts)))] if texts else ""
        key = some(["", "", "sk-", "ghp_", "key-", "xoxb-"], 1)[0] + "".join(
            some(alphabets[i % len(alphabets)], int(random.integers(18, 60))))
        plain = some(["-", "_", "/", ""], 1)[0].join([*some(words, int(random.integers(2, 6))),
                                                     str(random.integers(1, 2030))])
        at = text.find(" ", int(random.integers(len(text) + 1))) + 1
        for value, label in ((key, 1), (plain, 0)):
            add(text[:at] + value + " " + text[at:], at, at + len(value), label)
    return np.array(windows), np.array(labels)


def trained_network(docs: DataFrame, sample: int) -> CharacterNetwork:
    """A network trained on the findings of about ``sample`` documents."""
    texts = [r["text"] for r in about(docs.where("text IS NOT NULL"), sample, "doc").select("text").collect()]
    network = CharacterNetwork()
    network.fit(*labelled_findings(texts))
    return network


def joined(spans: list[Span]) -> str:
    """kind:start:end of spans by start, then kind, with commas between."""
    return ",".join(f"{k}:{s}:{e}" for s, e, k in sorted(spans, key=lambda x: (x[0], KINDS.index(x[2]), x[1])))


def scan_secrets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", sample: int = 3000) -> DataFrame:
    """One row for each document: its id, counts by kind, the ``known`` spans, and all ``spans``.

    Spans are texts of kind:start:end in code points, the end exclusive.
    The network learns from about ``sample`` documents, chosen by their id. A
    null text counts as empty; repeated rows come out alike.
    """
    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    network = docs.sparkSession.sparkContext.broadcast(trained_network(docs, sample))

    @pandas_udf("n_assign long, n_access long, n_hex long, known string, spans string")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            texts_ = [t or "" for t in batch]
            known = [known_secrets(t) for t in texts_]
            others = [(i, *c) for i, (t, k) in enumerate(zip(texts_, known, strict=True)) for c in candidates(t, k)]
            spans = [list(k) for k in known]
            for i, s, e in others:
                read = windows(texts_[i], s, e)
                scores = (network.value.scores(np.array(read[k:k + 1024])).max() for k in range(0, len(read), 1024))
                if max(scores) >= network.value.threshold:
                    spans[i].append((s, e, "model"))
            yield pd.DataFrame({f"n_{kind}": [sum(x[2] == kind for x in k) for k in known] for kind in KINDS[:3]}
                               | {"known": [joined(k) for k in known], "spans": [joined(s) for s in spans]})

    return docs.select(F.col("doc").alias(doc_id), scan("text").alias("s")).select(doc_id, "s.*")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document of ``documents``: counts by kind, a digest of the known spans, and all spans."""
    return scan_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("known", 256).alias("base_sha256"), "spans")
