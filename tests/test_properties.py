"""Property tests: column functions agree with plain-Python definitions on random text."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.functions.parsing import finite_double_from_text, int_from_text, long_from_text
from tessera.functions.text import split_every_space, words

ALPHABET = "0123456789+-.eE aZ\t\u000b\f\r\n,é٣"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=60)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
BLANK = "[ \t\n\u000b\f\r]"


def py_int(s, signs, bits):
    if s is None or not re.fullmatch(f"[{signs}]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(1 << (bits - 1)) <= v < (1 << (bits - 1)) else None


def py_double(s):
    if s is None or not DECIMAL.fullmatch(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def _frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


@SETTINGS
@given(values=texts)
def test_numeric_parsers_match_python(spark, values):
    rows = _frame(spark, values).select(
        "s", int_from_text("s").alias("i"), long_from_text("s").alias("l"),
        finite_double_from_text("s").alias("d")).collect()
    for r in rows:
        assert r.i == py_int(r.s, "-", 32), r.s
        assert r.l == py_int(r.s, "+-", 64), r.s
        assert r.d == py_double(r.s), r.s


@SETTINGS
@given(values=texts)
def test_splitting_matches_python(spark, values):
    rows = _frame(spark, values).select("s", words("s").alias("w"), split_every_space("s").alias("t")).collect()
    for r in rows:
        assert list(r.w) == [w for w in re.split(BLANK + "+", r.s) if w], r.s
        assert list(r.t) == re.split(BLANK, r.s), r.s


rating_rows = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, 3, 3]),  # key 3 is hot
              st.sampled_from([0.5, 1.0, 3.0, 5.0]),
              st.one_of(st.none(), st.integers(0, 4))),
    min_size=1, max_size=80)


prices = st.lists(st.one_of(st.none(), st.integers(-5, 10**7)), min_size=1, max_size=60)


@SETTINGS
@given(values=prices, bins=st.integers(1, 6))
def test_log_histogram_matches_brute_force(spark, values, bins):
    from tessera.operators.profiling import log10_histogram
    df = spark.createDataFrame([(v,) for v in values], "p bigint")
    got = {r.bin: r.n for r in log10_histogram(df, "p", bins).collect()}
    logs = [math.log10(v) for v in values if v is not None and v > 0]
    assert sorted(got) == list(range(1, bins + 1))
    assert sum(got.values()) == len(logs)
    if logs:
        lo, hi = min(logs), max(logs)
        want = [0] * bins
        for x in logs:
            b = 1 if hi == lo else min(max(int(math.floor((x - lo) / ((hi - lo) / bins))) + 1, 1), bins)
            want[b - 1] += 1
        edge = (hi - lo) / bins if hi > lo else 0.0
        near_edge = any(abs((x - lo) - k * edge) < 1e-9 for x in logs for k in range(1, bins)) if edge else False
        if not near_edge:
            assert [got[b] for b in range(1, bins + 1)] == want
