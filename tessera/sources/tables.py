"""Raw input tables and their declared schemas.

Every raw table is one Parquet dataset ``<root>/<name>.parquet``.  Readers
declare the schema and refuse a table that lacks one of its columns; unused
columns are pruned by Catalyst before the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Flight records as the operator sent them: numeric fields that may hold 'NA' are text.
FLIGHTS_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("dep_time", T.StringType()),
    T.StructField("dep_delay", T.StringType()),
    T.StructField("arr_time", T.StringType()),
    T.StructField("arr_delay", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("tailnum", T.StringType()),
    T.StructField("flight", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("air_time", T.StringType()),
    T.StructField("distance", T.IntegerType()),
    T.StructField("hour", T.StringType()),
    T.StructField("minute", T.StringType()),
])

PLANES_SCHEMA = T.StructType([
    T.StructField("tailnum", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("manufacturer", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("engines", T.IntegerType()),
    T.StructField("seats", T.IntegerType()),
    T.StructField("speed", T.StringType()),
    T.StructField("engine", T.StringType()),
])

AIRPORTS_SCHEMA = T.StructType([
    T.StructField("faa", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("alt", T.IntegerType()),
    T.StructField("tz", T.IntegerType()),
    T.StructField("dst", T.StringType()),
])

DEPARTURES_SCHEMA = T.StructType([
    T.StructField("mon", T.IntegerType()),
    T.StructField("dom", T.IntegerType()),
    T.StructField("dow", T.IntegerType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("flight", T.IntegerType()),
    T.StructField("org", T.StringType()),
    T.StructField("mile", T.IntegerType()),
    T.StructField("depart", T.DoubleType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("delay", T.IntegerType()),
])

# Text messages: id, free text (may contain ';'), and a 0/1 spam label.
SMS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.IntegerType()),
])

VOTERS_SCHEMA = T.StructType([
    T.StructField("DATE", T.StringType()),
    T.StructField("TITLE", T.StringType()),
    T.StructField("VOTER_NAME", T.StringType()),
])

LISTINGS_SCHEMA = T.StructType([
    T.StructField("ROW_NO", T.LongType()),
    T.StructField("MLSID", T.StringType()),
    T.StructField("STREETNUMBERNUMERIC", T.IntegerType()),
    T.StructField("STREETADDRESS", T.StringType()),
    T.StructField("STREETNAME", T.StringType()),
    T.StructField("POSTALCODE", T.IntegerType()),
    T.StructField("CITY", T.StringType()),
    T.StructField("LISTDATE", T.StringType()),
    T.StructField("LISTPRICE", T.LongType()),
    T.StructField("SALESCLOSEPRICE", T.LongType()),
    T.StructField("LIVINGAREA", T.IntegerType()),
    T.StructField("ASSUMABLEMORTGAGE", T.StringType()),
    T.StructField("UNITNUMBER", T.StringType()),
    T.StructField("CLASS", T.StringType()),
    T.StructField("YEARBUILT", T.IntegerType()),
    T.StructField("BEDROOMS", T.IntegerType()),
    T.StructField("BATHSTOTAL", T.DoubleType()),
    T.StructField("ACRES", T.DoubleType()),
    T.StructField("DAYSONMARKET", T.IntegerType()),
    T.StructField("REMARKS", T.StringType()),
])

MAIL_LINES_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("line", T.StringType()),
])

LINES_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "flights": FLIGHTS_SCHEMA,
    "planes": PLANES_SCHEMA,
    "airports": AIRPORTS_SCHEMA,
    "departures": DEPARTURES_SCHEMA,
    "sms": SMS_SCHEMA,
    "voters": VOTERS_SCHEMA,
    "listings": LISTINGS_SCHEMA,
    "mail_lines": MAIL_LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "point_lines": LINES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` below ``root`` with its declared schema.

    Spark would fill a column that the files lack with NULLs, so a missing one is an error here.
    """
    path, schema = table_path(root, name), SCHEMAS.get(name)
    found = spark.read.parquet(path)
    if schema is None:
        return found
    missing = [c for c in schema.names if c not in found.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)
