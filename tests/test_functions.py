"""Column functions against Python's own string rules on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailflow.functions import parse_number, strip_space, title_case

SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 　"
WORDS = st.lists(st.sampled_from(list("abcXYZ-'3 éÉ") + ["And", "and", "AND", " and "]), max_size=12).map("".join)
PADDED = st.builds(lambda a, w, b: a + w + b, st.text(alphabet=SPACES, max_size=3), WORDS, st.text(alphabet=SPACES, max_size=3))
NUMBERS = st.one_of(
    st.from_regex(r"\A[+-]?([0-9]{1,4}(\.[0-9]{0,3})?|\.[0-9]{1,3})([eE][+-]?[0-9]{1,2})?\Z"),
    st.sampled_from(["1,000", "$4.50", "4,50", "5d", "nan", "inf", "4.50 EUR", "abc", "--1", "1e", ".", "+", "1.2.3", ""]),
)


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


@settings(max_examples=30, deadline=None)
@given(st.lists(PADDED, min_size=1, max_size=40))
def test_strip_matches_python(spark, values):
    assert _apply(spark, values, strip_space) == [v.strip() for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(WORDS, min_size=1, max_size=40))
def test_title_case_matches_python(spark, values):
    expected = [re.sub(r"\bAnd\b", "and", v.strip().title()) for v in values]
    assert _apply(spark, values, lambda c: title_case(strip_space(c))) == expected


@settings(max_examples=30, deadline=None)
@given(st.lists(NUMBERS, min_size=1, max_size=40))
def test_numbers_match_a_plain_decimal_rule(spark, values):
    plain = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
    expected = [float(v.strip()) if plain.fullmatch(v.strip()) else None for v in values]
    assert _apply(spark, values, parse_number) == expected


def test_title_case_keeps_unusual_characters(spark):
    """Zero characters, with and without a space after them, come out as they went in (text made up for the test)."""
    values = ["a\x00 b", "a\x00\x00  b-c", "\x00 ", "x\x00y", "- a", "--  a"]
    assert _apply(spark, values, title_case) == [v.title() for v in values]
