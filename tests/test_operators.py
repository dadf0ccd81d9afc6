"""Operators checked against brute-force computations on small rows built here."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.aggregates import latest_per_key, sorted_value_lists, top_k, top_k_per_group
from tessera.operators.profiling import describe_columns, linear_fit, log10_histogram, schema_profile


def test_sorted_value_lists_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 2, 3]), rng.choice([0.5, 1.0, 4.5, 5.0])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k int, v double")
    got = {r.k: (list(r.vs), r.n) for r in sorted_value_lists(df, "k", "v", "vs", "n").collect()}
    want = {}
    for k, v in rows:
        want.setdefault(k, []).append(v)
    assert got == {k: (sorted(v), len(v)) for k, v in want.items()}


def test_latest_per_key_orders_nulls_first_then_value(spark):
    rows = [(1, 3.0, None), (1, 4.0, None), (2, 1.0, 10), (2, 5.0, None), (3, 2.0, 7), (3, 1.0, 7)]
    df = spark.createDataFrame(rows, "k int, r double, ts bigint")
    out = latest_per_key(df, ["k"], [F.col("ts").isNotNull(), F.col("ts"), F.col("r")], ["r", "ts"], "n")
    assert sorted(tuple(x) for x in out.collect()) == [(1, 4.0, None, 2), (2, 1.0, 10, 2), (3, 2.0, 7, 2)]


def test_top_k_and_top_k_per_group(spark):
    rows = [("a", i, f"w{i % 7}") for i in range(50)] + [("b", i % 3, f"v{i}") for i in range(10)]
    df = spark.createDataFrame(rows, "g string, n int, w string")
    order = [F.col("n").desc(), F.col("w").asc()]
    top = [(r["rank"], r.n, r.w) for r in top_k(df, order, 3).orderBy("rank").collect()]
    assert top == [(1, 49, "w0"), (2, 48, "w6"), (3, 47, "w5")]
    per = top_k_per_group(df, ["g"], order, 2).collect()
    assert sorted((r.g, r["rank"], r.n, r.w) for r in per) == [
        ("a", 1, 49, "w0"), ("a", 2, 48, "w6"), ("b", 1, 2, "v2"), ("b", 2, 2, "v5")]


def test_log10_histogram_bins_and_edges(spark):
    vals = [10.0, 100.0, 1000.0, 1000.0, None, 0.0, -5.0]
    df = spark.createDataFrame([(v,) for v in vals], "p double")
    out = {r.bin: (r.bin_lo, r.bin_hi, r.n) for r in log10_histogram(df, "p", 2).collect()}
    assert out[1][2] == 1 and out[2][2] == 3
    assert out[1][0] == pytest.approx(1.0) and out[2][1] == pytest.approx(3.0)
    same = spark.createDataFrame([(7.0,), (7.0,)], "p double")
    h = {r.bin: r.n for r in log10_histogram(same, "p", 3).collect()}
    assert h == {1: 2, 2: 0, 3: 0}


def test_describe_columns_typed(spark):
    df = spark.createDataFrame([(1, 2.0), (3, None), (None, None)], "a int, b double")
    got = {r.column_name: tuple(r)[1:] for r in describe_columns(df, ["a", "b"]).collect()}
    assert got["a"] == (2, 2.0, pytest.approx(math.sqrt(2.0)), 1.0, 3.0)
    assert got["b"] == (1, 2.0, None, 2.0, 2.0)


def test_schema_profile(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a bigint, `No.` string")
    got = [tuple(r) for r in schema_profile(df).orderBy("position").collect()]
    assert got == [(1, "a", "bigint", 2, 2), (2, "No.", "string", 2, 1)]


def test_linear_fit_exact_line(spark):
    df = spark.createDataFrame([(x, 3 * x + 2) for x in range(10)] + [(None, 1)], "x int, y int")
    r = linear_fit(df, "x", "y").first()
    assert (r.n, r.slope, r.intercept, r.r2) == (10, pytest.approx(3.0), pytest.approx(2.0), pytest.approx(1.0))
    flat = spark.createDataFrame([(1, 2), (1, 3)], "x int, y int").transform(lambda d: linear_fit(d, "x", "y")).first()
    assert flat.slope is None and flat.r2 is None


def _brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_label_and_union_concatenates_both_corpora(spark):
    from tessera.plans.mail import label_and_union
    # Made-up messages for the test.
    spam = spark.createDataFrame([("win now",), ("win now",)], "line string")
    ham = spark.createDataFrame([("see you",)], "line string")
    rows = sorted((r.label, r.line) for r in label_and_union(spam, ham).collect())
    assert rows == [(0.0, "see you"), (1.0, "win now"), (1.0, "win now")]


def test_dedup_is_idempotent(spark):
    rows = [("a", None), ("a", None), ("b", "x"), ("b", "x "), (None, None), (None, None)]
    df = spark.createDataFrame(rows, "k string, v string")
    once = df.dropDuplicates()
    assert once.count() == 4
    assert once.exceptAll(once.dropDuplicates()).isEmpty() and once.dropDuplicates().count() == 4


def test_wide_ids_get_dense_numbers(spark):
    from tessera.operators.recommend import dense_ids
    df = spark.createDataFrame([(2**40 + i % 50, i) for i in range(200)], "user long, n int")
    got = {(r.user, r.k) for r in dense_ids(df, "user", "k", groups=7).collect()}
    assert len(got) == 50 and {k for _, k in got} == set(range(50))
