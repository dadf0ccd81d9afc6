"""Keyed aggregation: per-key statistics, sorted value lists, latest values, top-k.

All of these aggregate partially before the shuffle (map-side combine), so a
key holding a large share of the rows costs one partial row per task, not one
shuffled row per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.names import column


def sorted_value_lists(df: DataFrame, key: str, value: str, list_col: str, count_col: str) -> DataFrame:
    """One row per ``key`` with every ``value`` of the key, duplicates kept, ascending.

    Values are first counted per (key, value), so only distinct pairs reach the
    final grouping; the long list is expanded from (value, count) pairs after
    the shuffle.  The output row of a key still holds its whole list.
    """
    pairs = df.groupBy(column(key), column(value)).agg(F.count(F.lit(1)).alias("__n"))
    grouped = pairs.groupBy(column(key)).agg(
        F.sort_array(F.collect_list(F.struct(column(value).alias("v"), F.col("__n").alias("n")))).alias("__vc"),
        F.sum("__n").alias(count_col),
    )
    expanded = F.flatten(F.transform("__vc", lambda s: F.array_repeat(s["v"], s["n"].cast("int"))))
    return grouped.select(column(key), expanded.alias(list_col), column(count_col))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """For each key, the ``values`` of the row greatest by ``order`` (compared left to right).

    Uses ``max`` over a struct of the ordering followed by the values, which is
    a partial aggregate; rows equal on the whole struct are interchangeable.
    """
    best = F.max(F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], *[column(v) for v in values]))
    aggs = [best.alias("__best")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*[column(k) for k in keys]).agg(*aggs)
    cols = [column(k) for k in keys] + [F.col("__best")[v].alias(v) for v in values]
    if count_col:
        cols.append(column(count_col))
    return out.select(*cols)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which should be total), numbered 1..k.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition; the numbering window sees only those k.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k within the group.

    The rank filter lets Spark insert a partial per-group limit before the
    shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*[column(g) for g in group]).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(column(rank_col) <= k)


def share(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL on a zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
