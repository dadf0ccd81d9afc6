"""Ratings: parse rating lines, keyed reports per user and item, and an ALS recommender.

Rating lines are 'user,item,rating[,timestamp]' text with a header line and a
share of malformed lines.  Parsing is strict; lines that fail are kept, with
their raw text, in a quarantine instead of being dropped silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.parsing import finite_double_from_text, long_from_text, trimmed_fields
from tessera.operators.aggregates import latest_per_key, sorted_value_lists, top_k
from tessera.operators.metrics import mean_squared_error
from tessera.operators.recommend import dense_ids, fit_als, top_unrated
from tessera.operators.sampling import random_split
from tessera.operators.similarity import similar_items as most_similar
from tessera.session import cached, run_folder, spread
from tessera.sources.tables import read_table

FIELD_BLANKS = " \t\r\n"

RATINGS_SCHEMA = T.StructType([
    T.StructField("user", T.LongType()), T.StructField("item", T.LongType()),
    T.StructField("rating", T.DoubleType()), T.StructField("ts", T.LongType()),
])


@dataclass
class ParsedRatings:
    """Valid ratings, quarantined lines, and both in one flagged frame."""

    valid: DataFrame
    quarantine: DataFrame
    flagged: DataFrame


def parse_rating_lines(lines: DataFrame, line_col: str = "line") -> ParsedRatings:
    """Split lines on commas, trim each field, and keep lines whose first three fields are valid.

    user and item are 64-bit integers, rating a finite decimal number, ts the
    fourth field as an integer when it is one (else NULL).  Other lines go to
    the quarantine with their raw text.  ``flagged`` holds both in one frame:
    parsed fields for valid lines, raw text for the others, and a ``valid`` flag.
    """
    fields = lines.select(F.col(line_col).alias("line"),
                          trimmed_fields(F.col(line_col), ",", FIELD_BLANKS).alias("__f"))
    parsed = fields.select(
        "line",
        F.size("__f").alias("__n"),
        long_from_text(F.get("__f", 0)).alias("user"),
        long_from_text(F.get("__f", 1)).alias("item"),
        finite_double_from_text(F.get("__f", 2)).alias("rating"),
        long_from_text(F.get("__f", 3)).alias("ts"),
    )
    ok = (F.col("__n") >= 3) & F.col("user").isNotNull() & F.col("item").isNotNull() & F.col("rating").isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    flagged = parsed.select(
        *[F.when(ok, F.col(c)).alias(c) for c in RATINGS_SCHEMA.names],
        F.when(~ok, F.col("line")).alias("line"), ok.alias("valid"))
    return ParsedRatings(valid=parsed.filter(ok).select(*RATINGS_SCHEMA.names),
                         quarantine=parsed.filter(~ok).select("line"), flagged=flagged)


def parsed_ratings(spark: SparkSession, root: str) -> ParsedRatings:
    """Rating lines below ``root``, parsed."""
    return parse_rating_lines(read_table(spark, root, "rating_lines"))


STORED_SCHEMA = T.StructType([*RATINGS_SCHEMA.fields, T.StructField("line", T.StringType()),
                              T.StructField("valid", T.BooleanType())])


def ratings_parse(spark: SparkSession, root: str) -> DataFrame:
    """Parse rating lines once and store ratings and quarantined lines together, split by validity.

    One pass writes ``valid=true`` (the parsed ratings) and ``valid=false``
    (the raw text of every malformed line) below a fresh run folder; the
    parsed ratings are read back from their partition.
    """
    out = run_folder(spark, "ratings_parse") + "/lines"
    parsed_ratings(spark, root).flagged.write.partitionBy("valid").parquet(out)
    stored = spark.read.schema(STORED_SCHEMA).parquet(out)
    return stored.filter(F.col("valid")).select(*RATINGS_SCHEMA.names)


def valid_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The valid parsed ratings below ``root``."""
    return parsed_ratings(spark, root).valid


def ratings_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Ratings per user, repeats and re-ratings included."""
    return valid_ratings(spark, root).groupBy("user").agg(F.count(F.lit(1)).alias("n_ratings"))


def item_rating_lists(spark: SparkSession, root: str) -> DataFrame:
    """Every rating of each item as one ascending list, with its length."""
    return sorted_value_lists(valid_ratings(spark, root), "item", "rating", "ratings", "n_ratings")


def item_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each item got each rating: one row per item and rating, however popular the item."""
    return valid_ratings(spark, root).groupBy("item", "rating").agg(F.count(F.lit(1)).alias("n_ratings"))


def rating_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every rating beside the current rating of the same user and item."""
    current = latest_rating_per_pair(spark, root).select(
        "user", "item", F.col("rating").alias("current_rating"), F.col("ts").alias("current_ts"))
    return valid_ratings(spark, root).select("user", "item", "rating", "ts").join(current, ["user", "item"])


def latest_rating_per_pair(spark: SparkSession, root: str) -> DataFrame:
    """The current rating of each (user, item): latest timestamp, then highest rating."""
    r = valid_ratings(spark, root)
    order = [F.col("ts").isNotNull(), F.col("ts"), F.col("rating")]
    out = latest_per_key(r, ["user", "item"], order, ["rating", "ts"], count_col="n_lines")
    return out.select("user", "item", "rating", "ts", "n_lines")


def item_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per item: count, mean, sample standard deviation, minimum and maximum rating."""
    r = valid_ratings(spark, root)
    return r.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"), F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"))


def most_rated_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` items with the most ratings (ties by item id), with their mean rating."""
    r = valid_ratings(spark, root)
    per_item = r.groupBy("item").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    ranked = top_k(per_item, [F.col("n_ratings").desc(), F.col("item").asc()], k)
    return ranked.select("rank", "item", "n_ratings", "mean_rating")


def rating_split(spark: SparkSession, root: str, seed: int = 7) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Valid ratings with ids numbered from 0, and their seeded 80/20 train and test parts."""
    r = valid_ratings(spark, root).select(F.col("user").alias("user_id"), F.col("item").alias("item_id"), "rating")
    r = dense_ids(dense_ids(r, "user_id", "user"), "item_id", "item").select("user", "item", "rating")
    r = spread(r)
    train, test = random_split(r, [0.8, 0.2], seed)
    return r, train, test


def recommender_eval(spark: SparkSession, root: str, seed: int = 7, rank: int = 10,
                     iterations: int = 10, reg: float = 0.01) -> DataFrame:
    """Split ratings 80/20, fit ALS on train, report the MSE of held-out ratings it can score.

    Test rows whose user or item never occurs in train are not scored and are
    counted out; every scored test row is compared with its own prediction.
    """
    r, train, test = rating_split(spark, root, seed)
    with cached(r):
        with cached(train):
            model = fit_als(train, "user", "item", "rating", rank=rank, max_iter=iterations, reg=reg, seed=seed)
            scored = model.transform(test).filter(~F.isnan("prediction"))
            res = scored.agg(F.count(F.lit(1)).alias("n_scored"),
                             mean_squared_error(scored, "rating", "prediction").alias("mse")).first()
            n_train, n_test = train.count(), test.count()
    schema = T.StructType([T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()),
                           T.StructField("n_scored", T.LongType()), T.StructField("mse", T.DoubleType())])
    return spark.createDataFrame([(n_train, n_test, int(res["n_scored"]), res["mse"])], schema)


def recommend_items_to_users(spark: SparkSession, root: str, k: int = 10, rank: int = 10, iterations: int = 10,
                             reg: float = 0.01, seed: int = 7) -> DataFrame:
    """For every user the ``k`` items with the highest predicted ratings that the user has not rated.

    The factorisation is fitted on all valid ratings, repeats included.
    """
    r = valid_ratings(spark, root).select(F.col("user").alias("user_id"), F.col("item").alias("item_id"), "rating")
    r = spread(dense_ids(dense_ids(r, "user_id", "user"), "item_id", "item"))
    with cached(r):
        model = fit_als(r, "user", "item", "rating", rank=rank, max_iter=iterations, reg=reg, seed=seed)
        factors = {side: r.select(side, f"{side}_id").distinct().join(found.withColumnRenamed("id", side), side)
                   .select(F.col(f"{side}_id").alias(side), "features")
                   for side, found in (("user", model.userFactors), ("item", model.itemFactors))}
        rated = r.select(F.col("user_id").alias("user"), F.col("item_id").alias("item"))
        out = run_folder(spark, "recommendations")
        top_unrated(factors["user"], factors["item"], rated, k).write.parquet(out)
    return spark.read.parquet(out)


def similar_items(spark: SparkSession, root: str, k: int = 10, min_common: int = 5) -> DataFrame:
    """For every item the ``k`` items most similar to it by how the same users currently rate both."""
    current = run_folder(spark, "current_ratings")
    latest_rating_per_pair(spark, root).select("user", "item", "rating").write.parquet(current)
    return most_similar(spark.read.parquet(current), k, min_common)
