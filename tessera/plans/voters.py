"""Council vote records: name parts, title-dependent values, duplicates, yearly counts."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import all_but_last_joined, first_token, last_token, split_every_space
from tessera.sources.tables import read_table


def named(voters: DataFrame) -> DataFrame:
    """Vote records that carry a voter name."""
    return voters.dropna(subset=["VOTER_NAME"])


def name_parts(voters: DataFrame) -> DataFrame:
    """First, last and first-plus-middle names from tokens split at every white-space character."""
    tokens = split_every_space("VOTER_NAME")
    return named(voters).select(
        "DATE", "TITLE", "VOTER_NAME",
        first_token(tokens).alias("first_name"), last_token(tokens).alias("last_name"),
        all_but_last_joined(tokens).alias("first_and_middle_name"),
        F.monotonically_increasing_id().alias("ROW_ID"),
    )


def clean_voter_names(spark: SparkSession, root: str) -> DataFrame:
    """Named vote records with name parts and a unique row id."""
    return name_parts(read_table(spark, root, "voters"))


def voter_title_values(spark: SparkSession, root: str, seed: int = 3) -> DataFrame:
    """A uniform draw for council members, 2 for the mayor, 0 for every other or missing title."""
    v = named(read_table(spark, root, "voters"))
    title = F.col("TITLE")
    val = (F.when(title == "Councilmember", F.rand(seed))
           .when(title == "Mayor", F.lit(2.0))
           .otherwise(F.lit(0.0)))
    return v.select("DATE", "TITLE", "VOTER_NAME", val.alias("random_val"))


def voters_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vote records (NULLs compare equal)."""
    return read_table(spark, root, "voters").select("DATE", "TITLE", "VOTER_NAME").dropDuplicates()


def voter_yearly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per (year, voter): vote records and distinct meeting dates."""
    v = named(read_table(spark, root, "voters"))
    year = F.substring("DATE", -4, 4).try_cast("int")
    return v.groupBy(year.alias("year"), "VOTER_NAME").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("DATE").alias("n_dates"))


def merged_spelling(text: Column) -> Column:
    """Lower case without accents, with single spaces and none at the ends."""
    @F.pandas_udf("string")
    def without_accents(texts: pd.Series) -> pd.Series:
        plain = lambda t: "".join(c for c in unicodedata.normalize("NFD", t.lower()) if unicodedata.category(c) != "Mn")
        return texts.map(plain, na_action="ignore")

    return F.btrim(F.regexp_replace(without_accents(text), r"\s+", " "))


def council_service_periods(spark: SparkSession, root: str) -> DataFrame:
    """Who appears under which title, from when to when, with spelling variants of names and titles merged.

    Records are counted per original spelling first, so each spelling is merged once however often it occurs.
    """
    valid = F.when(F.col("DATE").rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_timestamp("DATE", F.lit("MM/dd/yyyy"))).cast("date")
    spelled = (named(read_table(spark, root, "voters")).groupBy("VOTER_NAME", "TITLE")
               .agg(F.count(F.lit(1)).alias("n"), F.min(valid).alias("first"), F.max(valid).alias("last"))
               .select("VOTER_NAME", merged_spelling(F.col("VOTER_NAME")).alias("person"), merged_spelling(F.col("TITLE")).alias("title"), "n", "first", "last")
               .filter("person <> ''"))
    usual = (spelled.groupBy("person", "VOTER_NAME").agg(F.sum("n").alias("n"))
             .groupBy("person").agg(F.min(F.struct(-F.col("n"), "VOTER_NAME"))["VOTER_NAME"].alias("name")))
    periods = spelled.groupBy("person", "title").agg(F.sum("n").alias("n_records"), F.min("first").alias("first_date"), F.max("last").alias("last_date"))
    return periods.join(usual, "person").select("person", "title", "name", "n_records", "first_date", "last_date")
