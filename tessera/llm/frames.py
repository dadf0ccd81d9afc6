"""Helpers for the DataFrames that corpus operators exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import run_folder, shuffles_freed


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost.  Every call writes a folder of its own.  What was shuffled
    on the way is not needed again and leaves the disk at once.
    """
    folder = run_folder(df.sparkSession, job)
    with shuffles_freed(df) as once:
        once.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def dealt(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join of two tables that both grow with the corpus.

    Both are dealt out by key.  Spark judges a table by its files, where ids and lists can
    take a fiftieth of their size in memory, and would else send it whole through the
    driver to every executor.
    """
    return df.hint("merge")


def fresh(df: DataFrame, name: str) -> str:
    """A column name based on ``name`` that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def documents(spark, root: str) -> DataFrame:
    """The documents table below ``root``."""
    return spark.read.parquet(f"{root}/documents.parquet")


def pages(spark, root: str) -> DataFrame:
    """The web pages table below ``root``."""
    return spark.read.parquet(f"{root}/pages.parquet")
