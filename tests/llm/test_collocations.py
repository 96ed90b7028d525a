"""Collocations of small invented texts, compared with a count of every phrase."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from datasieve.llm import collocations as module
from datasieve.llm.collocations import collocations


def brute_force(rows, top, min_count):
    counts, totals = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        able = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inside = {q for p, a in able.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if own[q := p[i:i + k]] == a}
        rows = []
        for p in able.keys() - inside:
            cuts = [(1000 * own[p] * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            rows.append((-score, -own[p], " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, totals[lang], -s)
                  for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return found


@pytest.fixture(scope="module")
def rows():
    """Words of very different frequency, fixed phrases, repeats, odd characters, null and empty texts."""
    rnd = random.Random(8)
    words = [f"w{i}" for i in range(40)] + ["Été", "漢字", "x-y", "A", "a", "\x1c", "don't"]
    weights = [1 / (i + 1) for i in range(len(words))]
    phrases = ["New York City Hall Park Zoo", "a a a a a a", "once upon a time"]
    texts = []
    for i in range(240):
        parts = rnd.choices(words, weights, k=rnd.choice([3, 40, 200])) + rnd.choices(phrases, k=rnd.randint(0, 3))
        rnd.shuffle(parts)
        texts.append(("".join(p + rnd.choice([" "] * 8 + [". ", "\n", "\t", "! ", "  "]) for p in parts),
                      rnd.choice(["en", "en", "fr", None])))
    return [*texts, texts[0], texts[0], (None, "en"), ("", "de"), (" . ", None), ("only once", "it")]


@pytest.mark.parametrize(("top", "min_count", "rare"), [(2000, 4, 16), (25, 4, 2), (5, 10, 1), (3, 3, 40)])
def test_phrases_are_those_of_brute_force(spark, monkeypatch, rows, top, min_count, rare):
    monkeypatch.setattr(module, "RARE", rare)
    docs = spark.createDataFrame(rows, "text string, lang string").withColumns({"code": F.lit("c"), "n": F.lit(1)})
    found = sorted(tuple(r) for r in collocations(docs.repartition(5), top=top, min_count=min_count).collect())
    assert found == sorted(brute_force(rows, top, min_count))


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
