"""Similar items from ratings: adjusted cosine over the users that two items share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.aggregates import top_k_per_group

#: Users whose ratings are held as a dense matrix at a time.
USERS_AT_ONCE = 2048


def centred_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings (``user, item, rating``, one per pair) minus their item's mean, with each item scaled to length 1.

    Items whose ratings are all equal say nothing about taste and are left out.
    """
    # Squares are summed after centring: a sum of squares minus a squared mean would lose digits.
    means = ratings.groupBy("item").agg(F.avg("rating").alias("mean"), F.min("rating").alias("low"), F.max("rating").alias("high"))
    centred = ratings.join(means.filter("low < high"), "item").select("user", "item", (F.col("rating") - F.col("mean")).alias("weight"))
    norms = centred.groupBy("item").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return centred.join(norms, "item").select("user", "item", (F.col("weight") / F.col("norm")).alias("weight"))


def block_products(cells: pd.DataFrame) -> pd.DataFrame:
    """Products and shared users of the item pairs between two blocks of items, over one block of users.

    ``cells`` holds ``user, item, weight, block, left, right``; each pair comes once, smaller item first.
    """
    user = np.unique(cells["user"], return_inverse=True)[1]
    cells = cells.assign(user=user).sort_values("user", kind="stable")
    left, right = cells["left"].iloc[0], cells["right"].iloc[0]
    sides = [cells[cells["block"] == block] for block in (left, right)]
    items, places = zip(*(np.unique(side["item"], return_inverse=True) for side in sides))
    products = np.zeros((len(items[0]), len(items[1])))
    shared = np.zeros(products.shape)
    for first in range(0, int(user.max()) + 1, USERS_AT_ONCE):
        weights, known = [], []
        for side, ids, place in zip(sides, items, places):
            begin, end = np.searchsorted(side["user"], [first, first + USERS_AT_ONCE])
            at = place[begin:end], side["user"].to_numpy()[begin:end] - first
            for matrices, values in ((weights, side["weight"].to_numpy()[begin:end]), (known, 1.0)):
                matrices.append(np.zeros((len(ids), USERS_AT_ONCE)))
                matrices[-1][at] = values
        products += weights[0] @ weights[1].T
        shared += known[0] @ known[1].T
    a, b = np.nonzero(np.triu(shared, 1) if left == right else shared)
    one, two = items[0][a], items[1][b]
    return pd.DataFrame({"low": np.minimum(one, two), "high": np.maximum(one, two), "product": products[a, b],
                         "shared": shared[a, b].astype(np.int64)})


def similar_items(ratings: DataFrame, k: int = 10, min_common: int = 5, items_per_block: int = 1000,
                  users_per_block: int = 20_000) -> DataFrame:
    """For each item, the ``k`` most similar others among those with ``min_common`` users in common.

    Columns: ``item, rank, similar_item, similarity, n_common``.  Similarity is the cosine of the two items'
    centred ratings, rounded to 6 decimals; only items above 0 are listed, and equal ones by id.

    Pairs are never listed user by user, which would take the square of a busy user's ratings.  Blocks of
    items meet as matrices over a block of users; what leaves a task is one sum for each pair of items.
    """
    sizes = ratings.agg(F.approx_count_distinct("item"), F.approx_count_distinct("user")).first()
    item_blocks, user_blocks = (int(-(-n // most)) or 1 for n, most in zip(sizes, (items_per_block, users_per_block)))
    dealt = lambda column, blocks: F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")
    cells = centred_ratings(ratings).withColumns({"block": dealt("item", item_blocks), "users": dealt("user", user_blocks)})
    other = F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1)))
    met = (cells.withColumn("other", other)
           .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}))
    sums = (met.select("user", "item", "weight", "block", "left", "right", "users").groupBy("users", "left", "right")
            .applyInPandas(block_products, "low long, high long, product double, shared long")
            .groupBy("low", "high").agg(F.sum("product").alias("product"), F.sum("shared").alias("n_common")))
    near = sums.withColumn("similarity", F.round("product", 6)).filter((F.col("n_common") >= min_common) & (F.col("similarity") > 0))
    sides = F.explode(F.array(F.struct(F.col("low").alias("item"), F.col("high").alias("similar_item")),
                              F.struct(F.col("high").alias("item"), F.col("low").alias("similar_item"))))
    both = near.select(sides.alias("pair"), "similarity", "n_common").select("pair.*", "similarity", "n_common")
    ranked = top_k_per_group(both, ["item"], [F.col("similarity").desc(), F.col("similar_item")], k)
    return ranked.select("item", "rank", "similar_item", "similarity", "n_common")
