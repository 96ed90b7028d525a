"""Word phrases that stand together more often than chance would have it, by language.

Phrases grow word by word from their first one. All that a phrase can score is
bounded by the count of the prefix it begins with, so growth starts with the
first words of the highest bounds (the rare ones), and goes on to others only
where their bound reaches the last score listed so far.

A pass over the corpus counts the phrases of one length. Texts are read once
and stored as word codes; later passes read only those. Which phrases are
worth counting is told by a bit table of fixed size, so what is sent to the
tasks does not grow with the corpus. The table may let others pass; exact
counts decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ..sources.tables import read_table
from .common import batches_of, stored

LONGEST = 5
#: Bits of a table of codes, and of the part of it that one row holds.
TABLE_BITS, ROW_BITS = 26, 15
#: First words up to so many times the least count are grown before any score is known.
RARE = 16
#: Words a task counts at a time.
BATCH_WORDS = 1 << 19
#: Texts a task is handed at a time.
BATCH_TEXTS = 1000
#: Languages a worker remembers words of, and words of each.
LANGUAGES, REMEMBERED = 8, 100_000
#: Joins the code of a phrase and of the word behind it.
STEP = np.uint64(0x9E3779B97F4A7C15)

#: What ends a piece becomes a byte that no text holds; only spaces and tabs separate words.
_ENDS = bytes(0xFF if chr(b) in ".,;:!?\n\x0b\x0c\r" else b for b in range(256))


class Words:
    """Codes of a language's words; 0 stands for the end of a piece."""

    def __init__(self, lang: str):
        self.seed = xxhash.xxh64_intdigest(lang)
        self.known = {b"\xff": 0}

    def split(self, text: str | None) -> list[bytes]:
        """The text's words in lower case (A to Z only), with an end behind each piece."""
        return ((text or "").encode().lower().translate(_ENDS) + b"\xff").replace(b"\xff", b" \xff ").split()

    def codes(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known = {b"\xff": 0}
        for w in set(words).difference(self.known):
            self.known[w] = xxhash.xxh3_64_intdigest(w, self.seed) or 1
        return np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))


class CodeTable:
    """A set of codes as bits; codes outside it are sometimes taken for members, never the other way round."""

    def __init__(self, rows: list[tuple[int, bytes]]):
        self.bits = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
        size = 1 << (ROW_BITS - 3)
        for row, bits in rows:
            self.bits[(row - 1) * size:row * size] = np.frombuffer(bits, np.uint8)

    def holds(self, codes: np.ndarray) -> np.ndarray:
        place = (codes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        return (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0


def code_table(codes: DataFrame):
    """The codes in column ``code`` as a broadcast table; its size is fixed, however many there are."""
    place = F.shiftrightunsigned("code", 64 - TABLE_BITS) + 1
    rows = codes.groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place))).collect()
    return codes.sparkSession.sparkContext.broadcast(CodeTable([tuple(r) for r in rows]))


def _encoded(docs: DataFrame) -> DataFrame:
    """Language and word codes of every text."""
    @pandas_udf("binary")
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        words: dict[str, Words] = {}
        for langs, texts in batches:
            found = []
            for lang, text in zip(langs, texts, strict=True):
                if lang not in words:
                    if len(words) == LANGUAGES:
                        words.clear()
                    words[lang] = Words(lang)
                found.append(words[lang].codes(words[lang].split(text)).tobytes())
            yield pd.Series(found, dtype=object)

    return docs.select("lang", encode("lang", "text").alias("codes"))


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Codes of many texts in a row, where each text ends, and the texts' languages; read in place, without a copy."""
    for batch in batches:
        codes = batch.column("codes")
        ends = np.frombuffer(codes.buffers()[1], np.int32)[codes.offset:codes.offset + len(codes) + 1] // 8
        words = np.frombuffer(codes.buffers()[2] or b"", np.uint64, ends[-1])
        start = 0
        while start < len(codes):
            end = max(start + 1, int(np.searchsorted(ends, ends[start] + BATCH_WORDS, "right")) - 1)
            yield words[ends[start]:ends[end]], ends[start + 1:end + 1] - ends[start], batch.column("lang")[start:end]
            start = end


def _runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal codes side by side, and where each run of them starts."""
    order = np.argsort(codes)
    ordered = codes[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(codes) else order


def _signed(codes: np.ndarray) -> np.ndarray:
    return codes.view(np.int64)


def _word_counts(encoded: DataFrame) -> DataFrame:
    """How often each word occurs, by language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, ends, langs in _batches(batches):
            order, starts = _runs(codes)
            first = order[starts]
            yield pa.record_batch({"lang": langs.take(pa.array(np.searchsorted(ends, first, "right"))),
                                   "code": _signed(codes[first]), "n": np.diff(np.append(starts, len(codes)))})

    return encoded.mapInArrow(count, "lang string, code long, n long").where("code != 0").groupBy("lang", "code").agg(F.sum("n").alias("n"))


def _phrase_codes(words: np.ndarray, length: int) -> np.ndarray:
    """The code of the phrase that starts at each word, whether or not a piece ends within it."""
    codes = words
    for i in range(1, length):
        codes = codes[:-1] * STEP + words[i:]
    return codes


def _within(words: np.ndarray, length: int) -> np.ndarray:
    """Whether a phrase starting at each word stays within its piece."""
    inside = words != 0
    return np.logical_and.reduce([inside[i:len(words) - length + 1 + i] for i in range(length)])


def _grown(encoded: DataFrame, length: int, prefixes, last_words) -> DataFrame:
    """Counts of the phrases of that length that begin with one of ``prefixes``.

    ``left`` and ``right`` are the words before and behind a phrase if they are the same at every occurrence, else 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _, _ in _batches(batches):
            if len(words) < length:
                continue
            prefix = _phrase_codes(words, length - 1)[:len(words) - length + 1]
            last = words[length - 1:]
            at = np.flatnonzero(_within(words, length))
            at = at[prefixes.value.holds(prefix[at])]
            at = at[last_words.value.holds(last[at])]
            codes = prefix[at] * STEP + last[at]
            order, starts = _runs(codes)
            if not len(order):
                continue
            around = np.concatenate([np.zeros(1, np.uint64), words, np.zeros(1, np.uint64)])
            first = at[order[starts]]
            found = {"prefix": _signed(prefix[first]), "last": _signed(last[first]),
                     "n": np.diff(np.append(starts, len(order)))}
            for name, places in (("left", at), ("right", at + length + 1)):
                near = around[places][order]
                low, high = np.minimum.reduceat(near, starts), np.maximum.reduceat(near, starts)
                found[name] = _signed(np.where(low == high, low, np.uint64(0)))
            yield pa.record_batch(found)

    same = lambda side: F.when(F.min(side) == F.max(side), F.min(side)).otherwise(0).alias(side)
    counted = encoded.mapInArrow(count, "prefix long, last long, n long, left long, right long")
    return counted.groupBy("prefix", "last").agg(F.sum("n").alias("n"), same("left"), same("right"))


def _counted(encoded: DataFrame, wanted) -> DataFrame:
    """Counts of the phrases of two words or more whose codes are in the table ``wanted``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _, _ in _batches(batches):
            for length in range(2, LONGEST):
                if len(words) < length:
                    continue
                codes = _phrase_codes(words, length)[_within(words, length)]
                codes = codes[wanted.value.holds(codes)]
                order, starts = _runs(codes)
                if len(order):
                    yield pa.record_batch({"code": _signed(codes[order[starts]]), "n": np.diff(np.append(starts, len(order)))})

    return encoded.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


@pandas_udf(T.LongType())
def _joined(prefix: pd.Series, last: pd.Series) -> pd.Series:
    """The code of a prefix and the word behind it."""
    return pd.Series(_signed(prefix.to_numpy(np.int64).view(np.uint64) * STEP + last.to_numpy(np.int64).view(np.uint64)))


@pandas_udf(T.ArrayType(T.LongType()))
def _rests(words: pd.Series) -> pd.Series:
    """The codes of what is left of a phrase without its first word, its first two, and so on."""
    return words.map(lambda w: [_signed(_phrase_codes(np.array(w[k:], np.int64).view(np.uint64), len(w) - k))[0]
                                for k in range(1, len(w))])


def _phrases(encoded: DataFrame, words: DataFrame, first: DataFrame, min_count: int) -> DataFrame:
    """Every phrase that begins with one of the words ``first``, with the counts of its prefixes."""
    last_words = code_table(words)
    none = F.array().cast("array<long>")
    known = first.select("lang", "total", "code", "n", F.array("code").alias("words"), none.alias("prefixes"))
    levels = []
    for length in range(2, LONGEST + 1):
        grown = _grown(encoded, length, code_table(known), last_words).where(F.col("n") >= min_count)
        before = known.select(F.col("code").alias("prefix"), "lang", "total", "words",
                              F.concat("prefixes", F.array("n")).alias("prefixes"))
        known = stored(grown.join(before, "prefix").select(
            "lang", "total", _joined("prefix", "last").alias("code"), "n", F.concat("words", F.array("last")).alias("words"),
            "prefixes", "left", "right"), f"phrases-of-{length}")
        levels.append(known)
    return reduce(DataFrame.union, levels)


def _scored(encoded: DataFrame, words: DataFrame, first: DataFrame, min_count: int) -> DataFrame:
    """Phrases that begin with one of the words ``first`` and that no longer one stands for, each with its worst cut."""
    phrases = _phrases(encoded, words, first, min_count)
    cuts = stored(phrases.where((F.size("words") == LONGEST) | (F.col("left") == 0) & (F.col("right") == 0)).select(
        "lang", "total", "code", "n", "words", "prefixes", F.posexplode(_rests("words")).alias("cut", "rest")), "cuts")
    longer = cuts.where(F.col("cut") < F.size("words") - 2).select(F.col("rest").alias("code"))
    counts = words.select("code", "n").union(_counted(encoded, code_table(longer))).select(
        F.col("code").alias("rest"), F.col("n").alias("r"))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    part = cuts.join(counts, "rest").withColumn("l", F.get("prefixes", "cut"))
    score = F.call_function("div", 1000 * whole("n") * whole("total"), whole("l") * whole("r"))
    return stored(part.groupBy("lang", "code").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"), F.first("n").alias("a"),
        F.first("total").alias("n"), F.first("words").alias("words")).select(
        "lang", "code", "words", "a", "worst.l", "worst.r", "n", "worst.score"), "scored-phrases")


def _last_scores(scored: DataFrame, top: int) -> DataFrame:
    """The score at place ``top`` of each language that has so many phrases."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
    return scored.withColumn("place", place).where(F.col("place") <= top).where(F.col("place") == top).select(
        "lang", F.col("score").alias("last"))


def _spelt(docs: DataFrame, codes: DataFrame) -> DataFrame:
    """The texts of the words with these codes."""
    wanted = code_table(codes)

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                tool, words = Words(lang), set()
                for i, text in enumerate(texts, 1):
                    words.update(tool.split(text))
                    if len(words) >= REMEMBERED or i == len(texts):
                        order = list(words)
                        codes = tool.codes(order)
                        at = np.flatnonzero(wanted.value.holds(codes) & (codes != 0))
                        new = {c: order[i].decode() for c, i in zip(_signed(codes[at]).tolist(), at, strict=True) if c not in seen}
                        seen.update(new)
                        words.clear()
                        yield pd.DataFrame({"code": np.array(list(new), np.int64), "word": np.array(list(new.values()), object)},
                                           dtype=object)

    return docs.mapInPandas(spell, "code long, word string").join(codes.distinct(), "code", "left_semi").distinct()


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", top: int = 2000,
                 min_count: int = 100) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are lower-cased (A to Z only) and end a piece at . , ; : ! ? and line
    ends; spaces and tabs separate words. A phrase has two to five words of one
    piece and occurs ``a`` times, ``min_count`` or more. Cut in two, of which
    the parts occur l and r times among the language's n words, it scores
    1000 * a * n / (l * r), rounded down; its lowest cut counts, the first of
    equals. Phrases that only ever occur within a longer one, of five words at most, are left out.
    Order is by score, then a, both descending, then phrase.

    A null language counts as ``und``, null and empty texts have no words, and
    repeated rows count each time. Texts may be of any length. An empty table
    gives no phrases. Other columns, whatever their names, play no part. Words
    and phrases are told apart by 64-bit codes.
    """
    with batches_of(docs.sparkSession, BATCH_TEXTS):
        return _listed(docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text")), top, min_count)


def _listed(docs: DataFrame, top: int, min_count: int) -> DataFrame:
    """The phrases of texts with a language."""
    encoded = stored(_encoded(docs), "word-codes")
    counts = stored(_word_counts(encoded), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    words = stored(counts.where(F.col("n") >= min_count).join(totals, "lang"), "frequent-words")

    rare = F.col("n") <= RARE * min_count
    scored = _scored(encoded, words, words.where(rare), min_count)
    # What begins with a word scores at most 1000 * total / n, so words below the last score can add nothing.
    reach = F.call_function("div", F.lit(1000) * F.col("total"), F.col("n")) >= F.coalesce("last", F.lit(0))
    others = stored(words.where(~rare).join(_last_scores(scored, top), "lang", "left").where(reach).drop("last"), "frontier")
    if not others.isEmpty():
        scored = scored.union(_scored(encoded, words, others, min_count))

    listed = stored(scored.join(_last_scores(scored, top), "lang", "left").where(
        F.col("score") >= F.coalesce("last", F.lit(0))).drop("last"), "listed-phrases")
    parts = listed.select("code", F.posexplode("words").alias("at", "word_code"))
    spelt = _spelt(docs, parts.select(F.col("word_code").alias("code"))).withColumnRenamed("code", "word_code")
    phrases = stored(parts.join(spelt, "word_code").groupBy("code").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase")), "phrase-texts")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return listed.join(phrases, "code").withColumn("rank", F.row_number().over(order).cast("long")).where(
        F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of every language in ``documents`` that score highest."""
    return collocations(read_table(spark, tables_dir, "documents"))
