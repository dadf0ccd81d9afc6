"""The departure board is the same however its records arrive."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.plans import departure_board
from tessera.plans.flights_sql import DAILY_DEPARTURE_BOARD
from tessera.sources.tables import read_table
from tests.conftest import assert_same_rows, duck, rows_equal_multiset


def test_order_batches_and_repeats_do_not_matter(spark, odd, tmp_path):
    records = read_table(spark, odd, "flights")
    folder = str(tmp_path / "sent")
    records.repartition(5, F.rand(3)).write.parquet(folder)
    records.sample(0.5, seed=4).coalesce(1).write.mode("append").parquet(folder)  # sent a second time
    board = departure_board.board_of_files(spark, folder, files_per_batch=2)
    assert_same_rows(board, duck(odd), DAILY_DEPARTURE_BOARD)
    again = departure_board.board_of_files(spark, folder, files_per_batch=100)
    assert rows_equal_multiset(board, again)


def test_settings_of_the_session_stay(spark, odd):
    before = spark.conf.get(departure_board.STATE_STORE)
    departure_board.daily_departure_board(spark, odd)
    assert spark.conf.get(departure_board.STATE_STORE) == before
