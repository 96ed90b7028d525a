"""Removal of lines that repeat, or nearly repeat, an earlier line of the corpus.

Equal lines are found by their hash. Near copies may differ by one word in
twenty (added, dropped or exchanged), and by one word at least.

A line's marks are hashes of which it shares one at least with each near copy:

* Of a line that allows one edit, each mark leaves out a quarter. Lines that share one are
  compared through keys that leave out one word of that quarter, or name a place where a word
  could be added, so that the earliest line of each key settles all others.
* Of a line that allows more, k edits leave one of k + 1 pieces intact, and for some piece as
  many edits at most lie before it as there are pieces before it, and likewise behind. So it has moved by a few words
  at most, counted from the nearer end, and marks of a few windows in each piece are enough.
* The longest lines have too many pieces. Their marks are runs of words: those two near
  copies share first, in one fixed order, are among the first few of each.

Lines that share a mark of the last two kinds are compared by the edit distance of the whole lines, with one
character standing for each word, until an earlier near copy is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import bind, packed, stored, with_results, words_of

#: A row's identity: its id, and its text's hash where an id repeats.
DOCUMENT = ["doc", "text_hash"]
#: So many words of a line allow one edit; lines of twice as many are long.
WORDS_PER_EDIT = 20
LONG = 2 * WORDS_PER_EDIT
#: Lines that allow so many edits are marked by runs of so many words.
MANY_EDITS, RUN = 20, 5
#: Parts of a short line, one of which each of its marks leaves out.
PARTS = 4
#: Places of which two rows, one of them moved by up to so many words, always have one in common.
RULERS = {0: (0,), 1: (0, 1), 3: (0, 1, 3), 6: (0, 1, 4, 6), 9: (0, 1, 2, 6, 9)}


def _windows(edits: int) -> list[tuple[int, int, int]]:
    """Piece, start (as ``slice`` counts, from the nearer end) and length of each window that marks a line of so many edits."""
    size = edits * WORDS_PER_EDIT // (edits + 1)
    found = []
    for piece in range(edits + 1):
        before, behind = piece, edits - piece
        ruler = next(r for most, r in RULERS.items() if min(before, behind) <= most)
        start = before * size + 1 if before <= behind else -(behind + 1) * size
        found += [(piece, start + at, size - ruler[-1]) for at in ruler]
    return found


def _shared_size(n: Column) -> Column:
    """The size by which short lines of about as many words are cut into parts."""
    return n - F.when(n < 12, 0).when(n < 20, n % 2).otherwise(n % 4)


def _parts(words: Column, n: Column, near_words: int, with_rest: bool) -> Column:
    """Each part of a line, as partners one edit away see it: the mark of all other words and, if asked for, the part's own.

    ``longest`` tells that no partner in view is shorter.
    """
    # Words before and behind each part, by the size that cuts the line.
    cuts = F.expr("array(" + ", ".join("array(" + ", ".join(
        f"({part}, {part * size // PARTS}, {size - (part + 1) * size // PARTS})" for part in range(PARTS)) + ")"
        for size in range(LONG)) + ")")
    own, shorter = _shared_size(n), _shared_size(n - 1)
    sizes = F.filter(F.array(F.when(n < LONG, own), F.when((n > near_words) & ((n == LONG) | (shorter != own)), shorter)),
                     lambda s: s.isNotNull())

    def part(size: Column, cut: Column) -> Column:
        mark = F.xxhash64(size, cut["col1"], F.slice(words, F.lit(1), cut["col2"]), F.slice(words, n - cut["col3"] + 1, cut["col3"]))
        return F.struct(mark.alias("mark"), F.slice(words, cut["col2"] + 1, n - cut["col3"] - cut["col2"]).alias("rest"),
                        ((size != own) | (n == LONG)).alias("longest")) if with_rest else mark

    return F.flatten(F.transform(sizes, lambda s: F.transform(F.get(cuts, s), lambda cut: part(s, cut))))


def _long_marks(words: Column, n: Column) -> Column:
    """The marks of a line for partners that may be more than one edit away."""
    windows = F.expr("array(" + ", ".join(
        f"array({', '.join(map(str, _windows(edits)))})" for edits in range(2, MANY_EDITS)) + ")")
    most = F.floor(n / WORDS_PER_EDIT).cast("int")
    # A partner may be so much shorter that it allows one edit less.
    edits = F.filter(F.array(most, F.when(n - most + 1 < most * WORDS_PER_EDIT, most - 1)), lambda e: (e >= 2) & (e < MANY_EDITS))
    pieces = F.flatten(F.transform(edits, lambda e: F.transform(F.get(windows, e - 2), lambda w: F.xxhash64(
        e, w["col1"], F.slice(words, w["col2"], w["col3"])))))
    runs = F.transform(F.sequence(F.lit(0), n - RUN), lambda i: F.xxhash64(*[F.get(words, i + at) for at in range(RUN)]))
    return F.when(most < MANY_EDITS, pieces).otherwise(
        F.concat(pieces, F.slice(F.sort_array(F.array_distinct(runs)), F.lit(1), most * RUN + 1)))


def _line_table(docs: DataFrame, min_words: int, near_words: int) -> DataFrame:
    """The lines of at least ``min_words`` words: place, hash and number of words; from ``near_words`` on marks."""
    def marks(w: Column, n: Column) -> Column:
        short = _parts(w, n, near_words, with_rest=False)
        return (F.when(n < near_words, F.array().cast("array<bigint>")).when(n < LONG, short)
                .when(n == LONG, F.concat(short, _long_marks(w, n))).otherwise(_long_marks(w, n)))

    def measured(line: Column, i: Column) -> Column:
        return bind(words_of(line), lambda w: F.struct(
            i.alias("line_no"), F.xxhash64(w).alias("h"), F.size(w).alias("n"), marks(w, F.size(w)).alias("marks")))

    lines = F.filter(F.transform(F.split("text", "\n"), measured), lambda x: x["n"] >= max(min_words, 1))
    return docs.select(*DOCUMENT, F.inline(lines)).select(F.struct(*DOCUMENT, "line_no").alias("place"), "h", "n", "marks")


def _likely_lines(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (h, n, place, shared) with the ``words`` of each line."""
    of_doc = wanted.groupBy(F.col("place.doc").alias("of_doc"), F.col("place.text_hash").alias("of_hash")).agg(
        F.collect_list(F.struct("h", "n", "place", "shared")).alias("wanted"))
    same = F.col("doc").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_hash"))
    found = bind(F.split("text", "\n"), lambda parts: F.transform("wanted", lambda w: F.struct(
        *[w[c].alias(c) for c in ("h", "n", "place", "shared")], words_of(F.get(parts, w["place"]["line_no"])).alias("words"))))
    return docs.join(of_doc, same).select(F.inline(found))


def _signs(words: Column) -> Column:
    """One character for each word, chosen by its hash from the planes above the first."""
    code = lambda w: F.concat(F.lit("000"), F.hex(F.pmod(F.xxhash64(w), F.lit(0xF0000)) + 0x10000))
    return F.decode(F.unhex(F.array_join(F.transform(words, code), "")), "UTF-32")


def _one_edit_away(lines: DataFrame, near_words: int) -> DataFrame:
    """Hashes of the lines that are one edit away from an earlier one."""
    def keys(p: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(p["rest"]))
        without = F.transform(F.filter(places, lambda i: i < F.size(p["rest"])), lambda i: F.xxhash64(
            p["mark"], i, F.slice(p["rest"], F.lit(1), i), F.slice(p["rest"], i + 2, F.size(p["rest"]))))
        return F.when(p["longest"], without).otherwise(F.concat(without, F.transform(places, lambda i: F.xxhash64(p["mark"], i, p["rest"]))))

    parts = F.filter(_parts(F.col("words"), F.col("n"), near_words, with_rest=True), lambda p: F.array_contains("shared", p["mark"]))
    keyed = lines.where(F.col("n") <= LONG).select("h", "place", F.explode(F.flatten(F.transform(parts, keys))).alias("key"))
    first = keyed.groupBy("key").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    return keyed.join(first.select("key", "first"), "key").where("first < place").select("h")


def _more_edits_away(lines: DataFrame) -> DataFrame:
    """Hashes of the long lines that are near copies of an earlier one."""
    marked = stored(lines.where(F.col("n") >= LONG).select("h", "n", "place", _signs(F.col("words")).alias("signs"), "shared"), "long-lines")
    marked = marked.withColumn("key", F.explode("shared")).drop("shared")
    earlier = marked.select("key", *[F.col(c).alias(f"first_{c}") for c in ("n", "place", "signs")])
    edits = F.floor(F.least("n", "first_n") / WORDS_PER_EDIT).cast("int")
    # A semi join stops at the first near copy, so large groups of them form no pairs.
    return marked.join(earlier, (marked["key"] == earlier["key"]) & (F.col("first_place") < F.col("place"))
                       & (F.abs(F.col("n") - F.col("first_n")) <= edits)
                       & (F.call_function("levenshtein", F.col("signs"), F.col("first_signs"), edits) >= 0), "left_semi").select("h")


def _near_copies(docs: DataFrame, lines: DataFrame, distinct: DataFrame, near_words: int) -> DataFrame:
    """Hashes of the distinct lines that are near copies of an earlier line."""
    # Both uses of the marks read the same exchange.
    marks = lines.select("h", F.explode("marks").alias("key")).repartition("key")
    several = marks.groupBy("key").agg(F.min("h").alias("low"), F.max("h").alias("high")).where("low < high").select("key")
    shared = stored(marks.join(several, "key", "left_semi").groupBy("h").agg(F.collect_set("key").alias("shared")), "shared-marks")
    likely = stored(_likely_lines(docs, shared.join(distinct.select("h", "n", "place"), "h")), "likely-lines")
    return _one_edit_away(likely, near_words).union(_more_edits_away(likely)).distinct()


def dedupe_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 min_words: int = 1, near_words: int = 5) -> DataFrame:
    """The documents without lines that repeat an earlier line, and ``n_removed``, their number.

    Lines of at least ``min_words`` words count, by default all but blank ones;
    white space between words doesn't. A line of at least ``near_words`` words
    also goes if an earlier one is a single word away (added, dropped or
    exchanged), or one word for every twenty of the shorter line. Earlier means a smaller document id (null
    first), then a smaller line number; the first of equal lines stays.

    All rows stay, in which null texts stay null and a text whose lines all
    went is empty. Rows repeated whole are one document and come out alike.
    """
    rows = packed(docs, doc=F.col(doc_id), text=F.col(text), text_hash=F.xxhash64(text))
    texts = rows.where("text IS NOT NULL").select(*DOCUMENT, "text")
    lines = stored(_line_table(texts, min_words, near_words), "lines")
    distinct = stored(lines.groupBy("h").agg(
        F.min("place").alias("place"), F.first("n").alias("n"), F.count("*").alias("times")), "distinct-lines")
    near = stored(_near_copies(texts, lines, distinct, near_words), "near-lines").withColumn("near", F.lit(True))
    repeated = distinct.select("h", "times", F.col("place").alias("first")).join(near, "h", "left").where("times > 1 OR near")
    removed = (lines.select("place", "h").join(repeated, "h").where("near OR place != first")
               .groupBy(F.col("place.doc").alias("of_doc"), F.col("place.text_hash").alias("of_hash"))
               .agg(F.collect_set("place.line_no").alias("removed")))
    same = F.col("doc").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_hash"))
    rest = bind(F.split("text", "\n"), lambda parts: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "removed"), lambda i: F.get(parts, i)), "\n"))
    return with_results(rows.join(removed, same, "left"), "row", **{
        text: F.when(F.col("removed").isNull(), F.col("text")).otherwise(rest),
        "n_removed": F.coalesce(F.size("removed"), F.lit(0))})


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` without its repeated and nearly repeated lines."""
    return dedupe_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
