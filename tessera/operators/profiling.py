"""Profiling: descriptive statistics, shape, histograms and trends.

Each profile is one aggregate over the table, reshaped afterwards; the
reshaping touches only the one-row result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.names import column


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: count of non-NULL values, mean, sample deviation, min and max (doubles).

    Unlike ``DataFrame.describe`` the result is typed, and all columns share one scan.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = column(c).cast("double")
        aggs += [
            F.count(column(c)).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"), F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"), F.col(f"mean{i}").alias("mean"),
                 F.col(f"sd{i}").alias("stddev"), F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
        for i, c in enumerate(cols)
    ])
    return one.select(F.inline(rows))


def skewness_of(df: DataFrame, col: str) -> DataFrame:
    """Population skewness of the non-NULL values of ``col`` and how many there are."""
    return df.agg(F.count(column(col)).alias("n"), F.skewness(column(col).cast("double")).alias("skewness"))


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: 1-based position, name, type, row count, non-NULL count."""
    fields = df.schema.fields
    one = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(column(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("__rows").alias("n_rows"), F.col(f"__nn{i}").alias("n_non_null"))
        for i, f in enumerate(fields)
    ])
    return one.select(F.inline(rows))


def log10_histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Counts of ``log10(col)`` in ``bins`` equal-width bins over its observed range.

    Non-positive and NULL values are left out.  Bin ``b`` covers
    ``[lo + (b-1)w, lo + bw)``; the last bin also holds the maximum; when all
    values are equal they fall in bin 1.  Empty bins are reported with n = 0.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    spark = df.sparkSession
    v = df.filter(column(col) > 0).select(F.log10(column(col).cast("double")).alias("v"))
    rng = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo = rng.select("lo").scalar()
    hi = rng.select("hi").scalar()
    w = (hi - lo) / F.lit(float(bins))
    raw = F.floor((F.col("v") - lo) / w).cast("int") + 1
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))
    counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = edges.select(
        "bin",
        (lo + (F.col("bin") - 1).cast("double") * F.coalesce(w, F.lit(0.0))).alias("bin_lo"),
        (lo + F.col("bin").cast("double") * F.coalesce(w, F.lit(0.0))).alias("bin_hi"),
    )
    return (edges.join(F.broadcast(counts), "bin", "left")
            .select("bin", "bin_lo", "bin_hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` over rows with both present: n, slope, intercept, r2."""
    both = df.filter(column(x).isNotNull() & column(y).isNotNull())
    xd, yd = column(x).cast("double"), column(y).cast("double")
    return both.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(yd, xd).alias("slope"),
        F.regr_intercept(yd, xd).alias("intercept"),
        F.regr_r2(yd, xd).alias("r2"),
    )
