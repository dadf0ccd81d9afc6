"""Laws of the jobs whose results are random, written to storage, or quarantined."""

from __future__ import annotations

import glob
import gzip
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.plans import flights, listings, mail, points, ratings, sms, voters
from tessera.sources.tables import read_table
from tests.conftest import rows_equal_multiset


def test_typed_flights_null_exactly_where_text_is_not_integer(spark, odd):
    raw = read_table(spark, odd, "flights")
    typed = flights.type_flights(raw)
    for c in flights.TEXT_INT_COLUMNS:
        bad = raw.filter(~F.col(c).rlike(r"\A-?[0-9]+\z")).count()
        assert typed.filter(F.col(c).isNull()).count() == bad


def test_quarantines_account_for_every_line(spark, odd):
    r = ratings.parsed_ratings(spark, odd)
    assert r.valid.count() + r.quarantine.count() == read_table(spark, odd, "rating_lines").count()
    p = points.parsed_points(spark, odd)
    assert p.valid.count() + p.quarantine.count() == read_table(spark, odd, "point_lines").count()
    assert p.quarantine.filter(F.col("line") == "").count() > 0
    m = sms.split_readable(read_table(spark, odd, "sms"))
    assert m.valid.count() + m.quarantine.count() == read_table(spark, odd, "sms").count()
    assert m.valid.filter(F.col("id").isNull() | F.col("label").isNull()).count() == 0


def test_voter_title_values(spark, sf001):
    df = voters.voter_title_values(spark, sf001).cache()
    council = df.filter(F.col("TITLE") == "Councilmember")
    stats = council.agg(F.min("random_val"), F.max("random_val"), F.avg("random_val"), F.count("*")).first()
    assert 0.0 <= stats[0] and stats[1] < 1.0
    assert abs(stats[2] - 0.5) < 0.05
    assert df.filter((F.col("TITLE") == "Mayor") & (F.col("random_val") != 2.0)).count() == 0
    others = df.filter(~F.coalesce(F.col("TITLE").isin("Mayor", "Councilmember"), F.lit(False)))
    assert others.filter(F.col("random_val") != 0.0).count() == 0
    assert df.count() == read_table(spark, sf001, "voters").filter(F.col("VOTER_NAME").isNotNull()).count()
    df.unpersist()


def test_listing_sample_laws(spark, sf001):
    all_rows = listings.listings(spark, sf001)
    n = all_rows.count()
    a = listings.listing_sample(spark, sf001)
    b = listings.listing_sample(spark, sf001)
    c = listings.listing_sample(spark, sf001, seed=43)
    k = a.count()
    assert abs(k - n * 0.5) <= 4 * math.sqrt(n * 0.25) + 1
    assert rows_equal_multiset(a, b)
    assert not rows_equal_multiset(a, c)
    assert a.exceptAll(all_rows).isEmpty()


def test_mail_term_hashing_counts_words(spark, odd):
    df = mail.mail_term_hashing(spark, odd)
    assert df.count() == read_table(spark, odd, "mail_lines").count()
    bad = df.filter(F.abs(F.aggregate("tf", F.lit(0.0), lambda a, x: a + x) - F.col("n_words")) > 0)
    assert bad.count() == 0
    assert df.filter(F.size("tf") != 200).count() == 0


def test_rating_lines_flagged_in_one_pass(spark, odd):
    p = ratings.parsed_ratings(spark, odd)
    f = p.flagged.cache()
    bad = f.filter(~F.col("valid"))
    assert bad.count() == p.quarantine.count()
    assert bad.filter(F.col("line").isNull() | F.col("user").isNotNull()).count() == 0
    assert f.filter(F.col("valid") & F.col("line").isNotNull()).count() == 0
    assert rows_equal_multiset(ratings.ratings_parse(spark, odd), p.valid)
    f.unpersist()


def test_traffic_revisions_and_date_order(spark, odd):
    from tessera.plans import flights, ratings
    from tests.conftest import rows_equal_multiset
    traffic = flights.airport_traffic(spark, odd).collect()
    raw = spark.read.parquet(f"{odd}/flights.parquet")
    origins, dests = ({r[0]: r[1] for r in raw.groupBy(c).count().collect()} for c in ("origin", "dest"))
    assert {r.airport: (r.n_departures, r.n_arrivals) for r in traffic} == {a: (origins.get(a, 0), dests.get(a, 0)) for a in {*origins, *dests}}
    latest = {(r.user, r.item): (r.rating, r.ts) for r in ratings.latest_rating_per_pair(spark, odd).collect()}
    revised = ratings.rating_revisions(spark, odd)
    assert all(latest[r.user, r.item] == (r.current_rating, r.current_ts) for r in revised.collect())
    assert revised.count() == ratings.valid_ratings(spark, odd).count() == ratings.item_rating_counts(spark, odd).groupBy().sum("n_ratings").first()[0]
    assert rows_equal_multiset(flights.flights_in_date_order(spark, odd), flights.typed_flights(spark, odd))


def test_files_follow_dates_and_one_date_may_fill_several(spark, tmp_path):
    # Made-up flights: most leave on one date.
    flight = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "flights.parquet")).limit(1)
    many = flight.drop("day", "flight").crossJoin(spark.range(20_000).select(
        F.when(F.col("id") % 10 == 0, F.col("id") % 28 + 1).otherwise(15).cast("int").alias("day"), F.col("id").cast("int").alias("flight")))
    many.select(*flight.columns).repartition(6).write.parquet(f"{tmp_path}/flights.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = flights.flights_in_date_order(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = [pq.read_table(f.removeprefix("file://"), columns=["year", "month", "day"]).to_pydict() for f in sorted(stored.inputFiles())]
    dates = [list(zip(p["year"], p["month"], p["day"])) for p in parts]
    assert sum(dates, []) == sorted(sum(dates, [])) and sum(map(len, dates)) == 20_000
    assert sum(any(d[2] == 15 for d in part) for part in dates) > 2


def test_shortest_flight_from_an_origin_in_the_data(spark, odd):
    from tessera.plans import flights
    raw = spark.read.parquet(f"{odd}/flights.parquet")
    origin = raw.groupBy("origin").count().orderBy("count", ascending=False).first()[0]
    want = min(r.distance for r in raw.filter(raw.origin == origin).select("distance").collect() if r.distance is not None)
    assert want in tuple(flights.shortest_flight_from_origin(spark, odd, origin).first())


def test_table_without_a_declared_column_is_refused(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/sms.parquet")
    with pytest.raises(ValueError, match="text, label"):
        read_table(spark, str(tmp_path), "sms")
