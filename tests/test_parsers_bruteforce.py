"""The number and date-time parsers against plain Python versions on generated text."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from datasieve.functions.parsing import is_datetime, parse_number

NUMBER = re.compile(r"\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*")
LAYOUT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]")


def python_number(text):
    m = NUMBER.fullmatch(text)
    return float(m.group(1)) if m else None


def python_datetime_ok(text):
    if not LAYOUT.fullmatch(text):
        return False
    try:
        dt.date(int(text[0:4]), int(text[5:7]), int(text[8:10]))
        return True
    except ValueError:
        return False


number_text = st.text(alphabet="0123456789+-.eE \tNa,", max_size=10)
datetime_text = st.builds(
    lambda y, mo, d, h, mi, s, sep: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}",
    st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
    st.integers(0, 61), st.integers(0, 61), st.sampled_from([" ", "T", "  "]))


@settings(max_examples=20, deadline=None)
@given(st.lists(number_text, min_size=50, max_size=200))
def test_parse_number_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_number("v")).collect()]
    for v, g in zip(values, got):
        want = python_number(v)
        if want is None:
            assert g is None, v
        else:
            assert g == want or (math.isinf(want) and math.isinf(g)), (v, g, want)


@settings(max_examples=20, deadline=None)
@given(st.lists(datetime_text | st.text(max_size=20), min_size=50, max_size=200))
def test_datetime_rule_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(is_datetime("v")).collect()]
    for v, g in zip(values, got):
        assert g == python_datetime_ok(v), v
