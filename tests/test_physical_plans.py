"""The physical plans are the ones wanted at scale: pruned scans, pushed filters, bounded broadcasts."""

from __future__ import annotations

import time

from tessera.llm.frames import stored
from tessera.plans import flights, listings, mail, ratings, voters


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan_and_columns_are_pruned(spark, sf001):
    p = plan(flights.shortest_flight_from_origin(spark, sf001))
    assert "PushedFilters: [IsNotNull(origin), EqualTo(origin,PDX)]" in p
    assert "ReadSchema: struct<origin:string,distance:int>" in p


def test_jobs_stay_on_the_jvm(spark, sf001):
    for df in [voters.clean_voter_names(spark, sf001), mail.mail_word_counts(spark, sf001),
               ratings.item_rating_lists(spark, sf001), listings.clean_listings(spark, sf001)]:
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_keyed_aggregates_combine_before_the_shuffle(spark, sf001):
    p = plan(ratings.latest_rating_per_pair(spark, sf001))
    assert "partial_max" in p
    p = plan(listings.listing_dedup_by_address(spark, sf001))
    assert "partial_min" in p


def test_top_words_limit_per_group_before_shuffle(spark, sf001):
    p = plan(mail.mail_top_words(spark, sf001))
    assert "WindowGroupLimit" in p


def test_rating_lists_are_pre_aggregated(spark, sf001):
    p = plan(ratings.item_rating_lists(spark, sf001))
    assert "partial_count" in p and "partial_collect_list" in p


def test_sigma_bounds_are_a_subquery_not_a_join(spark, sf001):
    p = plan(listings.clean_listings(spark, sf001))
    assert "Subquery" in p
    assert "Join" not in p and "CartesianProduct" not in p


def test_stored_rows_leave_no_shuffled_files(spark):
    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffled()
    written = stored(spark.range(1000).repartition(4, "id"), "test-rows")
    late = time.monotonic() + 20  # files are deleted in the background
    while shuffled() - before and time.monotonic() < late:
        time.sleep(0.2)
    assert not shuffled() - before
    assert written.count() == 1000
