"""Home listings: profiling, missing-value handling, outliers, duplicates and summaries."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.encoding import frequency_indexes
from tessera.operators.cleaning import (drop_missing, drop_sparse_rows, exclude_values, first_per_key,
                                        sigma_filter)
from tessera.operators.profiling import (describe_columns, linear_fit, log10_histogram, schema_profile,
                                         skewness_of)
from tessera.operators.sampling import bernoulli_sample, random_split
from tessera.session import cached, spread
from tessera.sources.tables import read_table

UNUSED_COLUMNS = ["ROW_NO", "UNITNUMBER", "CLASS", "STREETNUMBERNUMERIC"]
# Mortgage terms that mark a listing as assumable.
ASSUMABLE = ["Yes w/ Qualifying", "Yes w/No Qualifying"]


def listings(spark: SparkSession, root: str) -> DataFrame:
    """The raw listings below ``root``."""
    return read_table(spark, root, "listings")


def clean(df: DataFrame) -> DataFrame:
    """Drop unused columns, assumable mortgages, log-price outliers, incomplete rows, duplicates."""
    d = df.drop(*UNUSED_COLUMNS)
    d = exclude_values(d, "ASSUMABLEMORTGAGE", ASSUMABLE)
    d = d.withColumn("log_SalesClosePrice", F.log(F.col("SALESCLOSEPRICE").cast("double")))
    d = sigma_filter(d, "log_SalesClosePrice", 3.0)
    return drop_missing(d).dropDuplicates()


def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings cleaned for modelling (see ``clean``)."""
    return clean(listings(spark, root))


def listing_sample(spark: SparkSession, root: str, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of the listings."""
    return bernoulli_sample(listings(spark, root), fraction, seed)


def listing_dedup_by_address(spark: SparkSession, root: str) -> DataFrame:
    """One listing per street address: the one first in the file (least ROW_NO)."""
    return first_per_key(listings(spark, root), ["STREETADDRESS"], "ROW_NO")


def listing_dropna_thresh(spark: SparkSession, root: str, max_missing: int = 1) -> DataFrame:
    """Listings with at most ``max_missing`` missing values."""
    return drop_sparse_rows(listings(spark, root), max_missing)


def listing_dropna_all(spark: SparkSession, root: str) -> DataFrame:
    """Listings with a list price or a sale price."""
    return drop_missing(listings(spark, root), how="all", subset=["LISTPRICE", "SALESCLOSEPRICE"])


def listing_city_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per city: cleaned listings, mean sale price, mean living area, mean price per square foot."""
    c = clean_listings(spark, root)
    per_sqft = F.when(F.col("LIVINGAREA") != 0, F.col("SALESCLOSEPRICE").cast("double") / F.col("LIVINGAREA"))
    return c.groupBy("CITY").agg(
        F.count(F.lit(1)).alias("n_listings"), F.avg("SALESCLOSEPRICE").alias("avg_price"),
        F.avg("LIVINGAREA").alias("avg_area"), F.avg(per_sqft).alias("avg_price_per_sqft"))


def listing_price_profile(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min and max of numeric listing columns."""
    return describe_columns(listings(spark, root), cols or ["SALESCLOSEPRICE"])


def listing_price_skewness(spark: SparkSession, root: str) -> DataFrame:
    """Population skewness of list prices."""
    return skewness_of(listings(spark, root), "LISTPRICE")


def listing_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Position, name, type, row count and non-NULL count of each listing column."""
    return schema_profile(listings(spark, root))


def listing_log_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Sale prices in equal-width bins of log10(price)."""
    return log10_histogram(listings(spark, root), "SALESCLOSEPRICE", bins)


def listing_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of sale price on living area."""
    return linear_fit(listings(spark, root), "LIVINGAREA", "SALESCLOSEPRICE")


PRICE_INPUTS = ["LISTPRICE", "LIVINGAREA", "YEARBUILT", "BEDROOMS", "BATHSTOTAL", "ACRES", "DAYSONMARKET", "POSTALCODE", "city_index"]


def listing_price_model(spark: SparkSession, root: str, seed: int = 5) -> DataFrame:
    """Sale prices of held-out cleaned listings, predicted by boosted trees from the other columns.

    The trees learn the logarithm of the price, so an error counts by its share of the price.  Cities
    are numbered by their frequency in the train part; one that does not occur there gets the next number.
    """
    cleaned = spread(clean_listings(spark, root))
    with cached(cleaned):
        train, test = random_split(cleaned, [0.8, 0.2], seed)
        encoding = Pipeline(stages=[frequency_indexes(["CITY"], ["city_index"]),
                                    VectorAssembler(inputCols=PRICE_INPUTS, outputCol="inputs")]).fit(train)
        # Without the city column's metadata, trees split cities by their number, however many there are.
        numbered = lambda part: encoding.transform(part).withColumn("features", F.col("inputs").alias("features", metadata={}))
        model = GBTRegressor(labelCol="log_SalesClosePrice", maxIter=20, maxDepth=5, seed=seed).fit(numbered(train))
    return model.transform(numbered(test)).select("MLSID", "SALESCLOSEPRICE", F.exp("prediction").alias("predicted_price"))


def home_resale_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every two sales of one home on different dates, the earlier one first, with the change of price.

    A home has few sales, so the groups that are joined with themselves stay small.  Copies of a
    listing count once; the time of day is ignored and sales without a valid date are left out.
    """
    date = F.try_to_timestamp(F.regexp_extract("LISTDATE", r"\A([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?![0-9])", 1), F.lit("M/d/yyyy")).cast("date")
    sales = (listings(spark, root).filter("SALESCLOSEPRICE > 0").select("STREETADDRESS", "ROW_NO", date.alias("date"), "SALESCLOSEPRICE")
             .filter(F.col("date").isNotNull()).dropDuplicates(["ROW_NO"]))
    side = lambda name: sales.select("STREETADDRESS", F.col("ROW_NO").alias(f"{name}_row_no"), F.col("date").alias(f"{name}_date"),
                                     F.col("SALESCLOSEPRICE").alias(f"{name}_price"))
    pairs = side("first").join(side("second"), "STREETADDRESS").filter("first_date < second_date")
    return pairs.select("STREETADDRESS", "first_row_no", "second_row_no", "first_date", "second_date", "first_price", "second_price",
                        F.date_diff("second_date", "first_date").alias("days_between"),
                        (F.col("second_price").cast("double") / F.col("first_price")).alias("price_ratio"))
