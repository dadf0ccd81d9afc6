"""Flight records: typed loading, storage layouts and flight-level reports.

Raw flight records carry their numeric fields as text with an 'NA' token for
cancelled or incomplete flights.  ``type_flights`` turns that text into
integers (NULL where the text is not an integer); the reports below either use
the raw records (counts by code, exactly as sent) or the typed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.parsing import int_from_text
from tessera.operators.aggregates import share, top_k
from tessera.session import run_folder
from tessera.sources import files
from tessera.sources.tables import FLIGHTS_SCHEMA, read_table

TEXT_INT_COLUMNS = ["dep_time", "dep_delay", "arr_time", "arr_delay", "air_time", "hour", "minute"]

TYPED_FLIGHTS_SCHEMA = T.StructType([
    T.StructField(f.name, T.IntegerType() if f.name in TEXT_INT_COLUMNS else f.dataType)
    for f in FLIGHTS_SCHEMA.fields
])


def type_flights(raw: DataFrame) -> DataFrame:
    """Typed flights: the numeric text columns become int, NULL where not an integer."""
    return raw.select(*[
        int_from_text(c).alias(c) if c in TEXT_INT_COLUMNS else F.col(c) for c in FLIGHTS_SCHEMA.names
    ])


def typed_flights(spark: SparkSession, root: str) -> DataFrame:
    """Raw flights below ``root`` with their numeric text typed."""
    return type_flights(read_table(spark, root, "flights"))


# --- storage ---------------------------------------------------------------

def flights_typed_load(spark: SparkSession, root: str) -> DataFrame:
    """Read raw flights with the declared schema, type them, store the typed table, read it back."""
    path = run_folder(spark, "flights_typed") + "/flights_typed"
    typed_flights(spark, root).write.parquet(path)
    return files.read_parquet(spark, path, TYPED_FLIGHTS_SCHEMA)


def flights_parquet_folder(spark: SparkSession, root: str, files_per_partition: int | None = None) -> DataFrame:
    """Store typed flights as Parquet partitioned by (year, month) and read the folder back."""
    path = run_folder(spark, "flights_by_month") + "/flights"
    files.write_partitioned_parquet(typed_flights(spark, root), path, ["year", "month"], files_per_partition)
    back = files.read_parquet(spark, path)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in TYPED_FLIGHTS_SCHEMA.fields])


def flights_compact_files(spark: SparkSession, root: str, n_files: int = 8) -> DataFrame:
    """Rewrite typed flights as exactly ``n_files`` evenly sized Parquet files and read them back."""
    path = run_folder(spark, "flights_compact") + "/flights"
    files.write_even_parquet(typed_flights(spark, root), path, n_files)
    return files.read_parquet(spark, path, TYPED_FLIGHTS_SCHEMA)


def flights_in_date_order(spark: SparkSession, root: str) -> DataFrame:
    """Store typed flights in files sorted by date over the whole table, and read them back.

    Flights of one date are ordered by a hash of the row, so a date with many of them can fill several files.
    """
    path = run_folder(spark, "flights_by_date") + "/flights"
    flown = typed_flights(spark, root)
    flown.orderBy("year", "month", "day", F.xxhash64(*flown.columns)).write.parquet(path)
    return files.read_parquet(spark, path, TYPED_FLIGHTS_SCHEMA)


def flights_gzip_csv_read(spark: SparkSession, root: str, n_files: int | None = None) -> DataFrame:
    """Export raw flights as gzip CSV files with headers, then read them through one pattern.

    A gzip file is read by one task, so by default there are at least as many
    files as cores (and 8), and more for tables of many records.
    """
    path = run_folder(spark, "flights_csv") + "/flights"
    n = n_files or max(8, spark.sparkContext.defaultParallelism)
    files.write_gzip_csv(read_table(spark, root, "flights"), path, n)
    return files.read_csv(spark, path + "/*.csv.gz", FLIGHTS_SCHEMA, header=True)


# --- reports on raw records --------------------------------------------------

FLIGHT_ROUTE_COUNTS_QUERY = "SELECT origin, dest, COUNT(*) AS N FROM {view} GROUP BY origin, dest"


def flight_route_counts(spark: SparkSession, root: str, view: str = "flights") -> DataFrame:
    """Flights per (origin, dest), as SQL over the flights registered as a temporary view."""
    read_table(spark, root, "flights").createOrReplaceTempView(view)
    return spark.sql(FLIGHT_ROUTE_COUNTS_QUERY.format(view=view))


def flights_per_plane(spark: SparkSession, root: str) -> DataFrame:
    """Flights per tail number ('NA' is a group of its own)."""
    f = read_table(spark, root, "flights")
    return f.groupBy("tailnum").agg(F.count(F.lit(1)).alias("n_flights"))


def carrier_distance_totals(spark: SparkSession, root: str) -> DataFrame:
    """Miles flown and flights per carrier."""
    f = read_table(spark, root, "flights")
    return f.groupBy("carrier").agg(F.sum(F.col("distance").cast("bigint")).alias("total_distance"),
                                    F.count(F.lit(1)).alias("n_flights"))


def flight_totals(spark: SparkSession, root: str) -> DataFrame:
    """Row count and the sum, minimum and maximum of distance over all flights."""
    f = read_table(spark, root, "flights")
    return f.agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(F.col("distance").cast("bigint")).alias("total_distance"),
                 F.min("distance").alias("min_distance"), F.max("distance").alias("max_distance"))


def shortest_flight_from_origin(spark: SparkSession, root: str, origin: str = "PDX") -> DataFrame:
    """Least distance and number of flights from ``origin`` (one row, NULL distance when none)."""
    f = read_table(spark, root, "flights").filter(F.col("origin") == F.lit(origin))
    return f.agg(F.lit(origin).alias("origin"), F.min("distance").alias("min_distance"),
                 F.count(F.lit(1)).alias("n_flights"))


LONGEST_ORDER = ["year", "month", "day", "carrier", "flight", "tailnum", "origin", "dest", "dep_time"]


def longest_flights_top(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` longest flights, ranked by distance then a fixed tie order."""
    f = read_table(spark, root, "flights").select("distance", *LONGEST_ORDER)
    order = [F.col("distance").desc()] + [F.col(c).asc() for c in LONGEST_ORDER]
    ranked = top_k(f, order, k)
    return ranked.select("rank", "distance", "year", "month", "day", "carrier", "flight", "tailnum",
                         "origin", "dest", "dep_time")


def airports_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Airports keyed by ``dest`` for joining to flight destinations."""
    return read_table(spark, root, "airports").withColumnRenamed("faa", "dest")


def flights_with_airports(spark: SparkSession, root: str) -> DataFrame:
    """Every flight with its destination airport's attributes (NULL when the airport is unknown)."""
    f = read_table(spark, root, "flights").select(
        "dest", "year", "month", "day", "carrier", "tailnum", "flight", "origin", "distance")
    return f.join(airports_by_code(spark, root), "dest", "left")


def airport_arrival_counts(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per destination with the airport name, keeping unknown destinations.

    Flights are counted per destination first, so the join sees one row per code.
    """
    per_dest = read_table(spark, root, "flights").groupBy("dest").agg(F.count(F.lit(1)).alias("n_flights"))
    names = airports_by_code(spark, root).select("dest", "name")
    return per_dest.join(names, "dest", "left").select("dest", "name", "n_flights")


def long_flights(spark: SparkSession, root: str, min_miles: int = 1000) -> DataFrame:
    """Typed flights longer than ``min_miles`` with air time in hours."""
    f = typed_flights(spark, root).filter(F.col("distance") > F.lit(min_miles))
    return f.select("year", "month", "day", "carrier", "tailnum", "flight", "origin", "dest", "distance",
                    "air_time", (F.col("air_time").cast("double") / F.lit(60.0)).alias("duration_hours"))


def airport_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Departures and arrivals of every airport that flights use, with its name where it is known.

    Each direction is counted per airport before the two are put together.
    """
    flown = read_table(spark, root, "flights")
    counts = [flown.groupBy(F.col(end).alias("airport")).agg(F.count(F.lit(1)).alias(name)) for end, name in
              (("origin", "n_departures"), ("dest", "n_arrivals"))]
    both = counts[0].unionByName(counts[1], allowMissingColumns=True).groupBy("airport").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_departures", "n_arrivals")])
    names = read_table(spark, root, "airports").select(F.col("faa").alias("airport"), "name")
    return both.join(names, "airport", "left").select(
        "airport", "name", "n_departures", "n_arrivals", (F.col("n_departures") + F.col("n_arrivals")).alias("n_total"))


LATE_DEPARTURE_MINUTES = 15


def delay_carryover(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier, how often planes leave late after a late and after a punctual arrival earlier that day.

    A flight's previous one is the last that the same plane left on before it on that date.  Records sent
    again count once; flights of unknown planes and those that never left are no part of the sequence.
    """
    flown = typed_flights(spark, root).filter("tailnum <> 'NA' and dep_time is not null").distinct()
    day = ["tailnum", "year", "month", "day"]
    rest = [c for c in flown.columns if c not in (*day, "dep_time")]
    order = Window.partitionBy(*day).orderBy("dep_time", *rest)
    legs = flown.withColumn("before", F.lag("arr_delay").over(order)).filter("before is not null and dep_delay is not null")
    late = F.count_if(F.col("dep_delay") >= LATE_DEPARTURE_MINUTES)
    return (legs.groupBy("carrier", (F.col("before") > 0).alias("previous_late"))
            .agg(F.count(F.lit(1)).alias("n_flights"), late.alias("n_late"), F.avg("dep_delay").alias("avg_dep_delay"))
            .select("carrier", "previous_late", "n_flights", "n_late", share(F.col("n_late"), F.col("n_flights")).alias("late_share"), "avg_dep_delay"))
