"""Jobs that score rows: recommendations, prices, missing delays and spam, and merged spellings of names."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.operators.recommend import top_unrated
from tessera.operators.similarity import similar_items
from tessera.plans import listings, ratings, voters
from tessera.sources.tables import read_table


@pytest.mark.parametrize("items_per_block", [7, 1000])
def test_best_unrated_items_equal_brute_force(spark, items_per_block):
    rng = np.random.default_rng(3)
    big = 2**40  # ids beyond 32 bits
    users = {big + i: rng.integers(-2, 3, 3).astype(float) for i in range(30)}  # whole numbers, so that predictions tie
    items = {big - i: rng.integers(-2, 3, 3).astype(float) for i in range(25)}
    rated = {(u, i) for u in users for i in items if rng.random() < 0.3} | {(big, i) for i in items} | {(big + 1, i) for i in list(items)[:22]}
    frame = lambda factors, name: spark.createDataFrame([(k, v.tolist()) for k, v in factors.items()], f"{name} long, features array<float>")
    got = defaultdict(list)
    pairs = spark.createDataFrame([*rated, next(iter(rated))], "user long, item long")
    for r in top_unrated(frame(users, "user"), frame(items, "item"), pairs, 5, users_per_block=4, items_per_block=items_per_block).collect():
        got[r.user].append((r.rank, r.item, r.predicted))
    for u, own in users.items():
        best = sorted((-own @ f, i) for i, f in items.items() if (u, i) not in rated)[:5]
        assert sorted(got[u]) == [(n, i, -p) for n, (p, i) in enumerate(best, 1)]


def test_recommendations(spark, sf001):
    found = ratings.recommend_items_to_users(spark, sf001).cache()
    known = ratings.valid_ratings(spark, sf001).cache()
    assert found.columns == ["user", "rank", "item", "predicted"]
    assert found.join(known, ["user", "item"]).isEmpty() and found.dropDuplicates(["user", "item"]).count() == found.count()
    counts = found.groupBy("user").count().collect()
    assert {r["count"] for r in counts} == {10} and len(counts) == known.select("user").distinct().count()
    assert found.filter("predicted is null or isnan(predicted)").isEmpty()
    means = known.groupBy("item").agg(F.avg("rating").alias("mean"))
    assert found.join(means, "item").agg(F.avg("mean")).first()[0] > known.agg(F.avg("rating")).first()[0]


def test_price_model(spark, sf001):
    root = sf001.replace("sf0.01", "sf0.1")
    cleaned = listings.clean_listings(spark, root).cache()
    got = listings.listing_price_model(spark, root).cache()
    assert abs(got.count() / cleaned.count() - 0.2) < 0.04
    assert got.select("MLSID", "SALESCLOSEPRICE").exceptAll(cleaned.select("MLSID", "SALESCLOSEPRICE")).isEmpty()
    rows = got.select("SALESCLOSEPRICE", "predicted_price").toPandas().astype(float)
    price, error = rows["SALESCLOSEPRICE"], rows["SALESCLOSEPRICE"] - rows["predicted_price"]
    assert 1 - (error ** 2).sum() / ((price - price.mean()) ** 2).sum() > 0.8


def test_unseen_city_gets_a_price(spark, tmp_path, sf001):
    # Every listing gets a city of its own, so all cities of the test part are new to the model.
    table = listings.listings(spark, sf001)
    table.withColumn("CITY", F.concat(F.lit("City "), F.col("ROW_NO"))).write.parquet(f"{tmp_path}/listings.parquet")
    got = listings.listing_price_model(spark, str(tmp_path)).collect()
    assert got and all(r.predicted_price > 0 for r in got)


def test_service_periods_equal_brute_force(spark, odd, sf001):
    for root in (odd, sf001):
        def merged(text):
            plain = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if unicodedata.category(c) != "Mn")
            return " ".join(plain.replace("\xa0", "\0").split()).replace("\0", "\xa0")

        def day(text):
            try:
                return datetime.strptime(text, "%m/%d/%Y").date() if len(text) == 10 else None
            except (TypeError, ValueError):
                return None

        names, periods = defaultdict(Counter), defaultdict(list)
        for r in read_table(spark, root, "voters").collect():
            if r.VOTER_NAME is not None and merged(r.VOTER_NAME):
                names[merged(r.VOTER_NAME)][r.VOTER_NAME] += 1
                periods[merged(r.VOTER_NAME), None if r.TITLE is None else merged(r.TITLE)].append(day(r.DATE))
        want = set()
        for (person, title), dates in periods.items():
            known = [d for d in dates if d]
            name = min(names[person], key=lambda n: (-names[person][n], n.encode()))
            want.add((person, title, name, len(dates), min(known, default=None), max(known, default=None)))
        got = voters.council_service_periods(spark, root).collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want


def test_similar_items_do_not_depend_on_blocks(spark):
    rng = np.random.default_rng(5)
    big = 2**40
    rated = {(big + u, big - i): float(rng.integers(1, 6)) for u in range(60) for i in range(30) if rng.random() < 0.4}
    rated |= {(big + u, 7): 3.3 for u in range(60)}  # one opinion of all: no similarity
    rated |= {(u, 8): r for (u, i), r in rated.items() if i == big}  # a twin
    frame = spark.createDataFrame([(u, i, r) for (u, i), r in rated.items()], "user long, item long, rating double")
    whole = {tuple(r) for r in similar_items(frame, 5, 3).collect()}
    assert whole == {tuple(r) for r in similar_items(frame, 5, 3, items_per_block=7, users_per_block=9).collect()}
    assert not any(7 in (r[0], r[2]) for r in whole)
    assert any(r[:4] == (8, 1, big, 1.0) for r in whole) and all(0 < r[3] <= 1 for r in whole)
    assert similar_items(frame.filter("false")).count() == 0
