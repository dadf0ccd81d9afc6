"""The daily departure board: flights per origin and date, kept up to date from a stream of records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans.flights import type_flights
from tessera.session import run_folder
from tessera.sources.tables import FLIGHTS_SCHEMA, table_path
from tessera.streaming.boards import keep_sums, stored_sums

LATE_MINUTES = 15
KEYS = ["origin", "year", "month", "day"]
SUMS = {
    "n_flights": "1",
    "n_departed": "CAST(dep_time IS NOT NULL AS BIGINT)",
    "n_late": f"CAST(coalesce(dep_delay >= {LATE_MINUTES}, false) AS BIGINT)",
    "delay_minutes": "dep_delay",
    "n_delays": "CAST(dep_delay IS NOT NULL AS BIGINT)",
}
STORED_SCHEMA = T.StructType([*[f for f in FLIGHTS_SCHEMA.fields if f.name in KEYS], *[T.StructField(n, T.LongType()) for n in SUMS]])

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def daily_departure_board(spark: SparkSession, root: str, files_per_batch: int = 16) -> DataFrame:
    """Flights, departed and late flights and mean delay per origin and date, from flights read as a stream.

    Records may come late, in any order and more than once; each different flight counts once, for its own date.
    """
    return board_of_files(spark, table_path(root, "flights"), files_per_batch)


def board_of_files(spark: SparkSession, path: str, files_per_batch: int = 16) -> DataFrame:
    """The board after all flight records in the Parquet files at ``path``, read ``files_per_batch`` at a time."""
    folder = run_folder(spark, "departure_board")
    session = spark.newSession()  # so that the caller's settings stay as they are
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set(STATE_STORE, ON_DISK)  # flights seen so far outgrow the executors' memory
    parent, name = path.rsplit("/", 1)
    records = (session.readStream.schema(FLIGHTS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
               .parquet(f"{parent}/{{{name}}}"))  # a stream takes a single file only as a match of a pattern
    keep_sums(type_flights(records), KEYS, SUMS, folder)
    stored = spark.read.schema(STORED_SCHEMA).parquet(f"{folder}/sums")
    return stored_sums(stored, KEYS, list(SUMS)).select(
        *KEYS, "n_flights", "n_departed", "n_late", F.try_divide("delay_minutes", "n_delays").alias("avg_dep_delay"))
