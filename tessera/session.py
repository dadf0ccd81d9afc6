"""Session-level helpers: where jobs may write, and how they keep work reusable."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    It is read from the session (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting).  On a cluster a missing setting is an
    error: a machine-local temporary folder would not be visible to every
    executor.  Only a local-mode session, where driver and executors share one
    machine, gets a fresh temporary folder of its own when none is set.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "No shared output folder: set spark.checkpoint.dir or call "
                "spark.sparkContext.setCheckpointDir(...) before running jobs that write."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root.

    Each run gets its own folder, so a run never touches files of another run.
    """
    return f"{checkpoint_root(spark)}/tessera/{job}/{uuid.uuid4().hex}"


@contextlib.contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` for several actions, then release it.

    A lost executor only loses cached blocks; Spark recomputes them from the
    lineage, so caching never makes a job fragile.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextlib.contextmanager
def shuffles_freed(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` for a single action, after which Spark deletes the files shuffled for it.

    By default they stay until the driver collects the plan as garbage.  A job of many
    steps would hold the shuffled rows of all of them at once.
    """
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, None)
    conf.set(FREE_SHUFFLES, "true")
    try:
        yield df.select("*")  # a DataFrame keeps the setting that it was made under
    finally:
        if before is None:
            conf.unset(FREE_SHUFFLES)
        else:
            conf.set(FREE_SHUFFLES, before)


#: Rows of model input that are worth a task of their own, and into how many parts smaller input is dealt.
ROWS_PER_PART, LEAST_PARTS = 250_000, 8


def parts_worth(df: DataFrame) -> int:
    """How many tasks the rows of ``df`` are worth in each pass of a model fit."""
    return max(1, -(-df.count() // ROWS_PER_PART))


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt out over as many parts as its rows are worth, at most the session's number of shuffle partitions.

    Iterative model fitting reads its cached input many times, so the rows are
    spread once before caching.  Each pass starts a task per part, and with parts
    of a few rows starting them takes longer than the work.  Number, places and
    order follow from the rows' values, so a seeded fit sees the same input
    whatever the layout was.
    """
    row = F.xxhash64(*[F.col("`" + c.replace("`", "``") + "`") for c in df.columns])
    most = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = most if most <= LEAST_PARTS else min(most, max(LEAST_PARTS, parts_worth(df)))
    return df.repartition(parts, row).sortWithinPartitions(row)
