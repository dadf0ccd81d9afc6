"""Column functions on small hand-made rows, including awkward ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions.hashing import hashed_counts
from tessera.functions.parsing import finite_double_from_text, int_from_text, long_from_text
from tessera.functions.text import all_but_last_joined, first_token, last_token, split_every_space, words


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_int_from_text_accepts_only_minus_and_digits(spark):
    cases = {"12": 12, "-3": -3, "007": 7, "-0": 0, "2147483647": 2147483647, "2147483648": None,
             "+3": None, " 12": None, "12 ": None, "12\n": None, "1.5": None, "NA": None, "": None,
             "1e3": None, "٣": None, None: None}
    df = _one_col(spark, list(cases)).select("x", int_from_text("x").alias("v"))
    got = {r.x: r.v for r in df.collect()}
    assert got == cases


def test_long_from_text_takes_an_optional_sign(spark):
    cases = {"+5": 5, "-5": -5, "9223372036854775807": 9223372036854775807,
             "9223372036854775808": None, "5.0": None, "x5": None}
    df = _one_col(spark, list(cases)).select("x", long_from_text("x").alias("v"))
    assert {r.x: r.v for r in df.collect()} == cases


def test_finite_double_from_text(spark):
    cases = {"3": 3.0, "-2.5": -2.5, ".5": 0.5, "1.": 1.0, "1e2": 100.0, "2.5E-1": 0.25,
             "NaN": None, "Infinity": None, "1e999": None, "NA": None, "1d": None, "0x10": None, "": None}
    df = _one_col(spark, list(cases)).select("x", finite_double_from_text("x").alias("v"))
    assert {r.x: r.v for r in df.collect()} == cases


def test_name_parts_keep_empty_tokens(spark):
    # Made-up names for the test, one per awkward shape: doubled and trailing blanks, a tab,
    # one token, empty, accents, a vertical tab.
    names = ["Ann  Lee ", "Jo\tAnn Smith", "Cher", "", "Zoë Ñúñez", "a\u000bb"]
    df = _one_col(spark, names)
    t = split_every_space("x")
    rows = df.select("x", first_token(t).alias("f"), last_token(t).alias("l"),
                     all_but_last_joined(t).alias("fm")).collect()
    got = {r.x: (r.f, r.l, r.fm) for r in rows}
    assert got["Ann  Lee "] == ("Ann", "", "Ann  Lee")
    assert got["Jo\tAnn Smith"] == ("Jo", "Smith", "Jo Ann")
    assert got["Cher"] == ("Cher", "Cher", "")
    assert got[""] == ("", "", "")
    assert got["Zoë Ñúñez"] == ("Zoë", "Ñúñez", "Zoë")
    assert got["a\u000bb"] == ("a", "b", "a")


def test_words_split_on_ascii_blanks_only(spark):
    # Made-up mail lines for the test.
    df = _one_col(spark, ["  FREE money\r\n", "a\tb\u000bc\fd", "", "   ", "x y"])
    got = [r.w for r in df.select(words("x").alias("w")).collect()]
    assert got == [["FREE", "money"], ["a", "b", "c", "d"], [], [], ["x y"]]


def murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 (x86, 32-bit) as a signed integer."""
    c1, c2, m = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed & m
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & m
        k = ((k << 15) | (k >> 17)) & m
        k = (k * c2) & m
        h ^= k
        h = ((h << 13) | (h >> 19)) & m
        h = (h * 5 + 0xE6546B64) & m
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & m
        k = ((k << 15) | (k >> 17)) & m
        k = (k * c2) & m
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & m
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & m
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_counts_use_murmur3_slots(spark):
    # Made-up mail lines for the test, including accented letters and an emoji.
    lines = ["free money free", "héllo wörld 🙂", "", "ab abc abcd abcde"]
    df = spark.createDataFrame([(s,) for s in lines], "line string").select("line", words("line").alias("w"))
    out = hashed_counts(df, "w", "tf", 200).collect()
    for r in out:
        want = [0.0] * 200
        for w in r.w:
            want[murmur3_x86_32(w.encode("utf-8")) % 200] += 1.0
        assert list(r.tf) == want
        assert sum(r.tf) == len(r.w)
