"""Packing of small invented examples: every token once, no gaps, no limit exceeded."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from datasieve.llm.packing import Limits, WordEncoder, pack_examples, packed_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = "array<struct<text: string, bears_loss: boolean>>"


def sequences(rows):
    """Pieces by sequence, in order, after checking that they leave no gap."""
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sum(p["length"] for p in found[r["sequence_id"]])
        found[r["sequence_id"]].append(r)
    return found


def test_words_encode_as_the_whole_text_does():
    with open(PATH, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    rnd = random.Random(2)
    signs = [*"ab CD  \t\n\r'sé漢1!\x1c\x85 ̈ÅİßΣñ", "'ll", "don't ", "<|endoftext|>", "é", "🙂", "...", "x" * 60]
    texts = ["".join(rnd.choices(signs, k=rnd.randint(0, 30))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode_all(texts), strict=True):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_every_token_of_every_document_is_placed_once(spark, tmp_path):
    rnd = random.Random(4)
    texts = [" ".join(rnd.choices(["one", "two", "three's", "vier,"], k=rnd.choice([1, 30, 700, 5000]))) for _ in range(60)]
    rows = [(i, t, "x") for i, t in enumerate([*texts, None, "", " \n ", "漢字" * 3000])]
    spark.createDataFrame(rows, "doc_id long, text string, start string").write.parquet(f"{tmp_path}/documents.parquet")
    pieces = packed_documents(spark, str(tmp_path)).collect()
    whole = Tokenizer.from_file(PATH)
    for i, text, _ in rows:
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        n = len(whole.encode(text or "", add_special_tokens=False).ids) + 1
        assert [p["start"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        assert sum(p["length"] for p in own) == n == own[0]["doc_tokens"]
    lengths = [sum(p["length"] for p in s) for s in sequences(pieces).values()]
    assert max(lengths) == 2048 and all(n & (n - 1) == 0 for n in lengths)


def test_conversations_keep_all_limits_and_their_ids(spark):
    # Made-up chat turns: only the answers bear loss.
    rnd = random.Random(6)
    talk = lambda: [("why " * rnd.randint(1, 90), False), ("so " * rnd.randint(1, 200), True)] * rnd.randint(1, 3)
    rows = [(i, talk()) for i in range(150)] + [(150, None), (151, []), (152, [(None, None)]), (3, [("again", True)])]
    limits = Limits(tokens=512, segments=4, loss_tokens=300)
    found = pack_examples(spark.createDataFrame(rows, f"length long, turns {PARTS}").withColumnRenamed("length", "key"),
                          "key", F.col("turns"), PATH, limits, end_id=7).collect()
    whole = Tokenizer.from_file(PATH)
    expected = sorted([*sum((whole.encode(t or "", add_special_tokens=False).ids for t, _ in turns or []), []), 7]
                      for _, turns in rows)
    by_example = defaultdict(list)
    for p in sorted(found, key=lambda p: p["start"]):
        if p["key"] != 3:
            by_example[p["key"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert all(ids in expected for ids in by_example.values()) and len(by_example) == 152
    assert sum(p["length"] for p in found) == sum(map(len, expected))
    for pieces in sequences(found).values():
        assert sum(p["length"] for p in pieces) <= 512 and len(pieces) <= 4
        assert sum(p["loss_tokens"] for p in pieces) <= 300
    answers = sum(len(whole.encode(t or "", add_special_tokens=False).ids) for _, turns in rows for t, b in turns or [] if b)
    ends = sum(not turns or bool(turns[-1][1]) for _, turns in rows)
    assert sum(p["loss_tokens"] for p in found) == answers + ends


def test_an_empty_table_gives_no_pieces(spark):
    empty = spark.createDataFrame([], f"id string, turns {PARTS}")
    assert pack_examples(empty, "id", F.col("turns"), PATH).count() == 0


@pytest.mark.parametrize("name", ["ids", "offset"])
def test_the_key_may_have_any_name_of_its_own(spark, name):
    rows = spark.createDataFrame([("a", [("b", True)])], f"{name}_ string, turns {PARTS}")
    assert pack_examples(rows, f"{name}_", F.col("turns"), PATH).first()[f"{name}_"] == "a"
