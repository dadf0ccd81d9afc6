"""Model jobs meet their quality bars at sf0.01, and their reports are consistent."""

from __future__ import annotations

import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from tessera.operators.clustering import fit_kmeans_each
from tessera.plans import  mail, points, ratings
from tessera.session import spread
from tessera.sources.tables import read_table


def test_spam_classifier(spark, sf001):
    r = mail.spam_classifier(spark, sf001).first()
    n = read_table(spark, sf001, "mail_lines").count()
    assert r.n_train + r.n_test == n
    assert abs(r.n_test / n - 0.2) <= 0.03
    assert r.accuracy >= 0.85


def test_recommender_eval(spark, sf001):
    r = ratings.recommender_eval(spark, sf001).first()
    assert r.n_train + r.n_test == ratings.valid_ratings(spark, sf001).count()
    assert abs(r.n_test / (r.n_train + r.n_test) - 0.2) <= 0.02
    assert r.n_scored >= 0.9 * r.n_test
    assert r.mse == r.mse
    _, train, test = ratings.rating_split(spark, sf001)
    known = test.join(train.select("user").distinct(), "user").join(train.select("item").distinct(), "item")
    assert known.count() == r.n_scored
    assert r.mse < known.agg(F.var_pop("rating")).first()[0]


def test_kmeans_jobs(spark, sf001):
    sweep = {r.k: r.wssse for r in points.kmeans_sweep(spark, sf001).collect()}
    assert sorted(sweep) == [13, 14, 15, 16]
    assert all(v > 0 for v in sweep.values())
    assert sweep[15] <= 0.5 * sweep[14]
    centres = points.kmeans_centers(spark, sf001).collect()
    n = points.parsed_points(spark, sf001).valid.count()
    assert len(centres) == 15 and sum(c.size for c in centres) == n
    assign = points.cluster_assignments(spark, sf001)
    means = {r.cluster_id: (r.m1, r.m2, r.n) for r in
             assign.groupBy("cluster_id").agg(F.avg("col1").alias("m1"), F.avg("col2").alias("m2"),
                                             F.count("*").alias("n")).collect()}
    for c in centres:
        m1, m2, size = means[c.cluster_id]
        assert size == c.size
        assert abs(m1 - c.col1) <= 1e-3 * abs(c.col1) and abs(m2 - c.col2) <= 1e-3 * abs(c.col2)
    assert len({(c.col1, c.col2) for c in centres}) == 15
    total = assign.agg(F.sum("distance_sq")).first()[0]
    own = points.wssse(points.parsed_points(spark, sf001).valid, [(c.col1, c.col2) for c in centres])
    assert abs(total - own) <= 1e-9 * own


def test_clustering_starts_share_their_passes(spark, monkeypatch):
    searches, fit = [], KMeans.fit
    monkeypatch.setattr(KMeans, "fit", lambda self, *args: searches.append(self) or fit(self, *args))
    middles = [(0, 0), (1000, 0), (0, 1000), (5000, 5000)]
    rows = [(x + i % 7 - 3, y + i % 5 - 2) for x, y in middles for i in range(35)]
    table = spark.createDataFrame(rows, "x long, y long")
    fits = fit_kmeans_each(table, ["x", "y"], [1, 4], seed=1, restarts=5)
    assert len(searches) == 1
    assert fits == {1: [(1500.0, 1500.0)], 4: sorted((float(x), float(y)) for x, y in middles)}


def test_small_input_is_not_cut_into_many_parts(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert spread(spark.range(1000)).rdd.getNumPartitions() == 8
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
