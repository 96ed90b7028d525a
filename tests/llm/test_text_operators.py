"""Corpus operators on small invented texts, compared with brute force, with odd rows among them."""

import base64
import os
import random
import re
import uuid
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F
from datasieve.llm import byte_bpe
from datasieve.llm.byte_bpe import ByteBpe, decoder, tokenize
from datasieve.llm.host_rules import host_rules
from datasieve.llm.line_dedup import dedupe_lines
from datasieve.llm.ngram_join import ngram_join
from datasieve.llm.source_mixing import emit_copies, mix_sources

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns whose names the operators use themselves.
CLASHING = {"row": "1", "key": "'k'", "doc": "2.5", "host": "'h'", "m": "1", "line": "'l'", "id": "7", "size_": "1"}


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of few words, so that lines, n-grams and windows repeat; some edited, null, empty or repeated whole."""
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(30)]
    lines = [" ".join(rnd.choices(words, k=rnd.randint(1, 14))) for _ in range(60)]
    texts = ["\n".join(rnd.choices(lines, k=rnd.randint(1, 12))) for _ in range(60)]
    for t in texts[:25]:
        parts = t.split(" ")
        parts[rnd.randrange(len(parts))] = "edited"
        texts.append(" ".join(parts))
    texts += [None, "", " \n\t ", "one", texts[0], texts[3], "x " * 3000, "🙂 é #tag $5 | a b"]
    rows = [(i, t, rnd.choice(["a", "b", None])) for i, t in enumerate(texts)]
    rows += [rows[2], rows[2]]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {c: F.expr(v) for c, v in CLASHING.items()}).cache()


def rows_of(df):
    return [(r["doc_id"], r["text"]) for r in df.collect()]


def test_host_rules_count_as_brute_force(docs):
    found = host_rules(docs)
    assert set(CLASHING) <= set(found.columns)
    for r in found.collect():
        text = r["text"] or ""
        words = WORD.findall(text)
        times = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i in range(len(words) - 2) if times[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r["kept"] and r["base_failed"])


def test_a_failing_host_takes_its_documents_along(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "short"
    rows = [(i, good if i % 10 else bad, "fine") for i in range(200)] + [(i, bad if i % 10 else good, "poor")
                                                                        for i in range(200, 400)]
    kept = host_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept")
    assert {r["source"] for r in kept.collect()} == {"fine"}
    assert kept.count() == 180


def test_line_dedup_keeps_the_earliest_line_as_brute_force_does(docs):
    def without_repeats(rows):
        seen, out = set(), {}
        for i, text in sorted(set(rows)):
            kept = []
            for line in (text or "").split("\n"):
                w = tuple(WORD.findall(line))
                edits = {(i, w[:i] + w[i + 1:]) for i in range(len(w))} | {(i, w) for i in range(len(w) + 1)}
                repeated = bool(w) and (w in seen or len(w) >= 5 and bool(edits & seen))
                if w:
                    seen |= {w} | (edits if len(w) >= 5 else set())
                if not repeated:
                    kept.append(line)
            out[i] = None if text is None else "\n".join(kept)
        return out

    expected = without_repeats(rows_of(docs))
    found = rows_of(dedupe_lines(docs))
    assert len(found) == docs.count()
    assert dict(found) == expected


def test_line_dedup_drops_repeats_of_short_lines_but_no_blank_ones(spark):
    rows = [(1, "Notice\n\nAll rights reserved.\nfirst"), (2, "Notice\n\nAll  rights reserved.\nsecond\n\nfirst of all")]
    found = dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert dict(rows_of(found)) == {1: rows[0][1], 2: "\nsecond\n\nfirst of all"}


def test_line_dedup_lets_long_lines_differ_by_one_word_in_twenty(spark):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
        return row[-1]

    rnd = random.Random(3)
    passage = [f"p{i}" for i in range(25)]
    lines = []
    for n in (38, 39, 40, 41, 60, 106):
        line = [f"w{rnd.randrange(400)}" for _ in range(n)]
        line[5:5] = passage if n == 60 else []
        for edits in (0, 1, 2, 2, 3, 4, 5, 6, 7):
            copy = list(line)
            for _ in range(edits):
                at = rnd.randrange(len(copy))
                copy[at:at + rnd.randrange(2)] = ["new"] * rnd.randrange(2)
            lines.append(copy)
    lines += [passage + [f"v{rnd.randrange(400)}" for _ in range(40)] for _ in range(5)] + [["x"] * 90, ["x"] * 93]
    rnd.shuffle(lines)
    expected = {i: "" if any(distance(a, b) <= max(1, min(len(a), len(b)) // 20) for b in lines[:i]) else " ".join(a)
                for i, a in enumerate(lines)}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(lines)], "doc_id long, text string")
    assert dict(rows_of(dedupe_lines(docs))) == expected


def test_line_dedup_finds_the_one_near_copy_among_many_lines_that_share_a_passage(spark):
    passage = [f"passage{i}" for i in range(75)]
    lines = [passage[:40] + [f"own{i}x{j}" for j in range(5)] + passage[40:] for i in range(300)]
    copies = [line[:at] + ["other"] + line[at + 1:] for at, line in enumerate(lines[200:230])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(lines + copies)], "doc_id long, text string")
    assert {i for i, text in rows_of(dedupe_lines(docs)) if not text} == set(range(300, 330))


def test_line_dedup_needs_no_python_workers(docs, monkeypatch):
    monkeypatch.setattr(type(docs), "mapInArrow", None)
    assert dedupe_lines(docs).count() == docs.count()


def test_ngram_join_finds_the_links_of_brute_force(docs):
    def grams(text):
        w = (text or "").split()
        return {tuple(w[i:i + min(5, len(w))]) for i in range(len(w) - min(5, len(w)) + 1)} if w else set()

    rows = [(i, grams(t)) for i, t in rows_of(docs)]
    linked = lambda a, b: bool(a) and bool(b) and len(a & b) >= 0.8 * len(a | b)
    expected = {i: sum(linked(s, t) for _, t in rows) - bool(s) for i, s in rows}
    found = ngram_join(docs).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["n_links"] for r in found} == expected
    assert all(r["class_id"] <= r["doc_id"] and (r["n_links"] > 0 or r["class_id"] == r["doc_id"]) for r in found)


def test_bpe_encodes_as_tiktoken_does_and_round_trips(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        bpe = ByteBpe(f.read())
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    known = tiktoken.Encoding("t", pat_str=pattern, mergeable_ranks=bpe.ranks, special_tokens={})
    rnd = random.Random(2)
    signs = [*"ab cd  \n\t\r'é漢1!\x1c\x85 ", "the ", "'ll", "🙂", "<|endoftext|>", "abcdefgh" * 12]
    texts = ["".join(rnd.choices(signs, k=rnd.randint(0, 50))) for _ in range(800)]
    for text, ids in zip(texts, bpe.encode_all(texts), strict=True):
        assert list(memoryview(ids).cast("I")) == known.encode_ordinary(text)
    found = tokenize(docs, path).withColumn("again", decoder(spark, path)("ids"))
    for r in found.collect():
        assert r["decoded"] == r["again"] == (r["text"] or "").encode()
        assert r["n_tokens"] * 4 == len(r["ids"])


def test_mixing_meets_targets_without_exceeding_twice_a_source(spark):
    rows = [(i, s, 20 + i % 37) for i, s in enumerate(["a"] * 4000 + ["b"] * 900 + ["c"] * 500 + [None] * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words int")
    mixed = mix_sources(docs, F.col("words")).cache()
    total = sum(w for *_, w in rows)
    by_source = {r["source"]: r for r in mixed.groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"),
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()}
    assert sum(r["target"] for r in by_source.values()) == pytest.approx(1.5 * total)
    for r in by_source.values():
        assert r["target"] <= 2 * r["size"] and r["most"] <= 2
        assert r["taken"] == pytest.approx(r["target"], abs=60)
    again = mix_sources(docs.repartition(7), F.col("words"))
    assert again.select("doc_id", "copies").exceptAll(mixed.select("doc_id", "copies")).count() == 0
    assert emit_copies(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


@pytest.mark.parametrize("operator", [
    host_rules, dedupe_lines, ngram_join, lambda d: mix_sources(d, F.length("text"))])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.where("false")).count() == 0


def test_bpe_reads_vocabularies_beyond_65536_ids():
    ranks = {bytes([b]): 70_000 + b for b in range(256)}
    # Packed in 16 bits, the pair "cb" would pass for "ab".
    ranks |= {b"a": 0x20000, b"c": 0x20001, b"b": 0x10005, b"ab": 300_000, b"abc": 300_001}
    bpe = ByteBpe(b"\n".join(base64.b64encode(t) + b" %d" % r for t, r in ranks.items()))
    known = tiktoken.Encoding("t", pat_str=r"\S+|\s+", mergeable_ranks=ranks, special_tokens={})
    for text in ("ab", "cb", "cbab", "abcb", "bcdabc" * 20, "dcba"):
        assert memoryview(bpe.encode_all([text])[0]).cast("I").tolist() == known.encode_ordinary(text)


def test_bpe_forgets_long_words_before_they_fill_the_memory(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        bpe = ByteBpe(f.read())
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 200_000)
    rnd = random.Random(8)
    for _ in range(12):
        text = "".join(rnd.choices("漢字仮名交文", k=2000))
        assert bpe.decode(bpe.encode_all([text])[0]).decode() == text
        assert sum(map(len, bpe.runs.values())) < 300_000
