"""Explicit-rating matrix factorisation by alternating least squares."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.aggregates import top_k_per_group


def fit_als(
    ratings: DataFrame,
    user: str,
    item: str,
    rating: str,
    rank: int = 10,
    max_iter: int = 10,
    reg: float = 0.01,
    seed: int = 0,
) -> ALSModel:
    """Fit ALS on explicit ratings.  Ids must fit in 32-bit integers.

    Predictions for users or items absent from ``ratings`` are dropped
    (``coldStartStrategy='drop'``).  When the session has a checkpoint folder,
    ALS cuts its lineage there every few iterations.
    """
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol=user, itemCol=item, ratingCol=rating,
              coldStartStrategy="drop", implicitPrefs=False, seed=seed)
    return als.fit(ratings)


def dense_ids(df: DataFrame, column: str, name: str, groups: int = 1000) -> DataFrame:
    """``df`` with ``name``, a number from 0 for each distinct value of ``column``, without gaps.

    Values are numbered within hashed groups, which start where the groups before them end.
    """
    values = df.select(column).distinct().withColumn("__group", F.pmod(F.xxhash64(column), F.lit(groups)))
    before = Window.orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (values.groupBy("__group").count()
              .select("__group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start")))
    place = F.row_number().over(Window.partitionBy("__group").orderBy(column)) - 1
    numbers = values.withColumn("__place", place).join(starts, "__group")
    return df.join(numbers.select(column, (F.col("__start") + F.col("__place")).cast("int").alias(name)), column)


def top_unrated(users: DataFrame, items: DataFrame, rated: DataFrame, k: int = 10, users_per_block: int = 20_000,
                items_per_block: int = 50_000) -> DataFrame:
    """For each user, the ``k`` items of highest predicted rating that the user has not rated.

    ``users`` (``user, features``) and ``items`` (``item, features``) hold the factors of a fitted model
    and ``rated`` the pairs ``user, item`` to leave out.  Columns: ``user, rank, item, predicted``; equal
    predictions are ranked by item.  A user with fewer than ``k`` unrated items gets all of them.

    Every block of users meets every block of items, and only the best ``k`` of each meeting leave the
    task, so neither all pairs nor all items are ever in one place.
    """
    parallel = users.sparkSession.sparkContext.defaultParallelism
    user_blocks = max(parallel, -(-users.count() // users_per_block))
    item_blocks = max(1, -(-items.count() // items_per_block))
    dealt = lambda column, blocks: F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")
    numbers = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    seen = (rated.select("user", "item").distinct().groupBy("user", dealt("item", item_blocks).alias("item_block"))
            .agg(F.collect_list("item").alias("seen")))
    left = (users.select("user", "features", numbers(item_blocks).alias("item_block")).join(seen, ["user", "item_block"], "left")
            .withColumn("user_block", dealt("user", user_blocks)))
    right = items.select("item", "features", dealt("item", item_blocks).alias("item_block"), numbers(user_blocks).alias("user_block"))

    def best(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"user": np.zeros(0, np.int64), "item": np.zeros(0, np.int64), "predicted": np.zeros(0)})]
        if len(mine) and len(theirs):
            theirs = theirs.sort_values("item")
            ids, factors = theirs["item"].to_numpy(), np.stack(theirs["features"]).astype(np.float64).T
            for user, own, out in zip(mine["user"], mine["features"], mine["seen"]):
                scores = np.asarray(own, np.float64) @ factors
                if out is not None:
                    scores[np.searchsorted(ids, out)] = -np.inf
                least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                kept = np.flatnonzero((scores >= least) & (scores > -np.inf))
                kept = kept[np.argsort(-scores[kept], kind="stable")[:k]]
                found.append(pd.DataFrame({"user": user, "item": ids[kept], "predicted": scores[kept]}))
        return pd.concat(found)

    keys = ["user_block", "item_block"]
    each = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(best, "user long, item long, predicted double")
    return top_k_per_group(each, ["user"], [F.col("predicted").desc(), F.col("item")], k).select("user", "rank", "item", "predicted")
