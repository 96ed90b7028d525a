"""Rule verdicts on edge values, with ANSI mode on and off."""

import pytest
from pyspark.sql import functions as F

from datasieve.functions import rules as R

A32 = "a" * 32
# (rule, kept values, rejected values); None is a null value.
VECTORS = [
    (R.ID32, [A32, "Z9" * 16], ["a" * 31, "a" * 33, "a" * 31 + "-", "a" * 31 + "é",
                                A32 + "\n", "", None]),
    (R.DATETIME, ["2018-01-02 03:04:05", "2020-02-29 00:00:00"],
     ["2018-1-2 3:04:05", "2018-02-30 00:00:00", "2018-01-02", "2018-01-02T03:04:05",
      "2018-01-02 03:04:05.123", "02-01-2018 03:04:05", "2018-01-02 24:00:00",
      " 2018-01-02 03:04:05", "2018-01-02 03:04:05\n", None]),
    (R.MONEY, ["0.01", "19.99", "1e2", " 2 ", "1e-9", "23.930"],
     ["0", "-1", "1.005", "abc", "NaN", "Infinity", "12,50", "R$ 5.00", "1d", "", None]),
    (R.POSITIVE_INT, ["1", "3.0", "1e2"], ["0", "-1", "1.5", "abc", "NaN", "Infinity", None]),
    (R.ZIP, ["12345", "01310"], ["123", "123456", "1234a", "12345\n", "12345-000", None]),
    (R.STATE, ["SP", "sp"], ["XX", " SP", "São Paulo", "", None]),
    (R.COORDINATE, ["-90", "0", "90", "-23.5505199"], ["90.0001", "-120", "abc", "NaN", "1,5", None]),
    (R.CATEGORY, ["pc_gamer", "PERFUMARIA", None], ["unknown", "industria_comercio_negocios", ""]),
    (R.ORDER_STATUS, ["delivered", "SHIPPED", None], ["cancelled", "lost", " delivered"]),
    (R.PAYMENT_TYPE, ["boleto", "NOT_DEFINED", None], ["cash", "pix"]),
    (R.SCORE, ["0", "5", "4.0", " 5"], ["-1", "6", "4.5", "NaN", "five", "", None]),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rule,kept,rejected", VECTORS, ids=[v[0].name for v in VECTORS])
def test_rule_vectors(spark, ansi, rule, kept, rejected):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        values = [(v, True) for v in kept] + [(v, False) for v in rejected]
        df = spark.createDataFrame(values, "v string, expected boolean")
        got = df.select("v", "expected", rule.passes("v").alias("got")).collect()
        wrong = [(r["v"], r["expected"]) for r in got if r["got"] is not r["expected"]]
        assert not wrong
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_verdict_labels(spark):
    df = spark.createDataFrame([("delivered",), ("lost",), (None,)], "v string")
    got = [r[0] for r in df.select(R.ORDER_STATUS.verdict("v")).collect()]
    assert got == ["valid", "invalid", "null_skipped"]
    got = [r[0] for r in df.select(R.ID32.verdict("v")).collect()]
    assert got == ["invalid", "invalid", "invalid"]
