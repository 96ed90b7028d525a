"""Hard negatives of small invented vectors, compared with every pair's score; odd rows among them."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from datasieve.llm import hard_negatives as module
from datasieve.llm.hard_negatives import embedding_negatives, hard_negatives, product

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows):
    able = {i: (label, np.floor(256 * np.array(v, np.float32).astype(np.float64)).astype(int).tolist())
            for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    able = {i: ((label + 1) % 10 if i % 7 == 0 else label, v) for i, (label, v) in able.items()}
    found = []
    for a, (label, v) in able.items():
        if a % 50:
            continue
        order = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i, other) for i, (other, w) in able.items()
                       if len(w) == len(v))
        for p, positive, _ in [x for x in order if x[2] == label and x[1] != a][:5]:
            near = [(s, i) for s, i, other in order if other != label and 50 * -p <= 100 * -s <= 95 * -p][:3]
            found += [(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("sides", [(1, 1, 1), (33, 65, 47), (70, 64, 130), (40, 0, 50), (100, 37, 200)])
def test_products_are_exact(sides):
    m, k, n = sides
    random_ = np.random.default_rng(3)
    a, b = random_.integers(-1 << 26, 1 << 26, (m, k)), random_.integers(-1 << 26, 1 << 26, (k, n))
    assert (product(a, b) == a @ b).all()


def test_negatives_are_those_of_brute_force(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(module, "ANCHORS", 5)
    monkeypatch.setattr(module, "ROWS", 90)
    rnd = random.Random(9)
    point = lambda n: [rnd.gauss(0.02, 0.1) for _ in range(n)]
    rows = [(i, point(40), rnd.randrange(10)) for i in range(700)]
    rows += [(i, rows[i % 40][1], rnd.randrange(3)) for i in range(700, 900)]
    rows += [(i, point(3), 1) for i in range(900, 960)] + [(1000, None, 1), (1050, point(40), None), (1100, [0.0] * 40, 2)]
    rows += [(1150, [0.1, None, *point(38)], 1), (1200, [float("nan"), *point(39)], 1), (1250, [math.inf] * 40, 1)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = embedding_negatives(spark, str(tmp_path))
    assert dict(found.dtypes)["rank"] == "int"
    found = sorted(tuple(r) for r in found.collect())
    assert found == brute_force(rows) and len(found) > 50


def test_repeated_rows_and_clashing_columns_change_nothing(spark):
    rows = [(i, [float(i % 5), 1.0], i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    odd = docs.union(docs).withColumns({"id": F.lit("x"), "tile": F.lit(1), "bounds": F.lit(None).cast("int")})
    once, twice = (sorted(map(tuple, hard_negatives(d, F.col("vec_id") < 9).collect())) for d in (docs, odd))
    assert once == twice and once


def test_an_empty_table_has_no_negatives(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
