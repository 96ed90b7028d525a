"""Quality rules judged for each document and for the host it comes from.

Each document is measured with built-in functions. Rule failures are then
counted by host, each host's failure rates are shrunk towards the rate of all
hosts with an empirical beta prior, and the host's verdict is joined back to
its documents. A host with few documents is therefore not condemned by them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import bind, packed, stored, with_results, words_of

#: The rules: when a document with measures ``m`` fails.
RULES = {
    "short": "m.n_words < 50",
    "repetitive": "100 * m.n_repeat_words > 50 * m.n_words",
    "symbols": "5 * m.n_symbols > m.word_chars",
    "repeated_lines": "3 * m.n_dup_lines > m.n_lines",
}
#: Failures that reject a document whatever its host.
BASE_RULES = ("short", "repetitive")


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows found at least twice among ``words``."""
    def windows_of(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))),
                           lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def twice(windows: Column) -> Column:
        return bind(F.sort_array(windows), lambda s: F.array_distinct(
            F.filter(s, lambda h, k: h == F.get(s, k - 1))))

    def sought(windows: Column, repeated: Column) -> Column:
        return F.array_compact(F.transform(
            windows, lambda h, i: F.when(F.array_contains(repeated, h), i)))

    def sorted_out(windows: Column) -> Column:
        # Equal windows are neighbours once sorted; no search through a long list of hashes.
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.transform(bind(ordered, lambda s: F.filter(s, lambda x, k: (
            F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))))), lambda x: x["i"])

    def covered(starts: Column) -> Column:
        places = F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))
        return F.size(F.array_distinct(places))

    def count(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            bind(twice(windows), lambda r: covered(
                F.when(F.size(r) <= 16, sought(windows, r)).otherwise(sorted_out(windows)))))

    return bind(bind(F.transform(words, lambda w: F.xxhash64(w)), windows_of), count)


def measures(text: Column) -> Column:
    """A struct of counts of a text: words, their characters, symbols, repeated lines and words."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_lines = bind(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")))
    of_words = bind(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), F.char_length(F.array_join(w, "")).cast("long").alias("chars"),
        _repeated_words(w).cast("long").alias("repeat")))
    return bind(F.struct(of_words.alias("w"), of_lines.alias("l")), lambda m: F.struct(
        m["w"]["n"].alias("n_words"), m["w"]["chars"].alias("word_chars"),
        F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        m["l"]["dup"].alias("n_dup_lines"), m["w"]["repeat"].alias("n_repeat_words"),
        m["l"]["n"].alias("n_lines")))


def host_rates(measured: DataFrame) -> DataFrame:
    """Each host's documents and, per rule, its failure rate shrunk by a beta prior.

    The prior's mean is the rate over all documents. Its strength follows from
    how much more the hosts' rates differ than chance explains (the moments of
    a beta-binomial), so alike hosts are pulled together and unlike ones kept.
    """
    hosts = stored(measured.groupBy("host").agg(
        F.count("*").alias("n"), *[F.count_if(F.expr(c)).alias(rule) for rule, c in RULES.items()]), "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.count("*").alias("hosts"),
                      F.sum(F.col("n").cast("double") * F.col("n")).alias("squares"),
                      *[F.sum(r).alias(r) for r in RULES],
                      *[F.sum(F.col(r).cast("double") * F.col(r) / F.col("n")).alias(f"{r}_squares")
                        for r in RULES]).first()
    rates = []
    for rule in RULES:
        mean, strength = _beta_prior(total["n"] or 0, total["hosts"], total["squares"] or 0.0,
                                     total[rule] or 0, total[f"{rule}_squares"] or 0.0)
        rates.append(((F.col(rule) + mean * strength) / (F.col("n") + strength)).alias(rule))
    return hosts.select("host", F.col("n").alias("host_documents"), *rates)


def _beta_prior(n: int, hosts: int, squares: float, failed: int, failed_squares: float) -> tuple[float, float]:
    """Mean and strength (in documents) of the prior, from sums over hosts."""
    mean = failed / n if n else 0.0
    spread = mean * (1 - mean)
    room = n - squares / n - (hosts - 1) if n else 0.0
    if spread <= 0 or room <= 0:
        return mean, float(max(n, 1))
    excess = (failed_squares - n * mean * mean) / spread - (hosts - 1)
    share = min(max(excess / room, 1e-6), 1 - 1e-6)
    return mean, 1 / share - 1


def host_rules(docs: DataFrame, text: str = "text", host: str = "source", host_limit: float = 0.5) -> DataFrame:
    """The documents with their measures, ``base_failed``, ``host_rate`` and ``kept``.

    ``kept`` is false for a document that fails a base rule, and for every
    document of a host where one rule's shrunk failure rate exceeds
    ``host_limit``. A null text has no words and fails. Documents without a
    host form one host of their own. Repeated rows are judged alike; an empty
    table gives an empty result. Result columns replace columns of their name.
    """
    measured = stored(packed(docs, host=F.col(host), m=measures(F.col(text))), "measured")
    rates = stored(host_rates(measured), "host-rates").withColumnRenamed("host", "of_host")
    worst = F.greatest(*[F.col(r) for r in RULES])
    base = F.expr(" OR ".join(f"({RULES[r]})" for r in BASE_RULES))
    judged = measured.join(rates, F.col("host").eqNullSafe(F.col("of_host")), "left")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return with_results(judged, "row", **{n: F.col(f"m.{n}") for n in names}, base_failed=base,
                        kept=~base & (worst <= host_limit), host_rate=worst)


def host_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document of ``documents``, with sources as hosts."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return host_rules(docs).drop("source", "text")
