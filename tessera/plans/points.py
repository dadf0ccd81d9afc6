"""Points: parse tab-separated coordinates, cluster them with k-means, assign centres."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.parsing import long_from_text, trimmed_fields
from tessera.operators.clustering import centres_frame, centres_of, fit_kmeans, fit_kmeans_each, nearest_centre
from tessera.session import cached, run_folder, spread
from tessera.sources.tables import read_table

FIELD_BLANKS = " \r\n"
SEED = 1
MAX_ITER = 100
BEST_K = 15
SWEEP = [13, 14, 15, 16]


@dataclass
class ParsedPoints:
    """Valid points, quarantined lines, and both in one flagged frame."""

    valid: DataFrame
    quarantine: DataFrame
    flagged: DataFrame


def parse_point_lines(lines: DataFrame, line_col: str = "line") -> ParsedPoints:
    """Lines with at least two tab-separated integer fields become (col1, col2)."""
    fields = lines.select(F.col(line_col).alias("line"),
                          trimmed_fields(F.col(line_col), "\t", FIELD_BLANKS).alias("__f"))
    parsed = fields.select(
        "line", F.size("__f").alias("__n"),
        long_from_text(F.get("__f", 0)).alias("col1"),
        long_from_text(F.get("__f", 1)).alias("col2"),
    )
    ok = F.coalesce((F.col("__n") >= 2) & F.col("col1").isNotNull() & F.col("col2").isNotNull(), F.lit(False))
    flagged = parsed.select(F.when(ok, F.col("col1")).alias("col1"), F.when(ok, F.col("col2")).alias("col2"),
                            F.when(~ok, F.col("line")).alias("line"), ok.alias("valid"))
    return ParsedPoints(valid=parsed.filter(ok).select("col1", "col2"), quarantine=parsed.filter(~ok).select("line"),
                        flagged=flagged)


def parsed_points(spark: SparkSession, root: str) -> ParsedPoints:
    """Point lines below ``root``, parsed."""
    return parse_point_lines(read_table(spark, root, "point_lines"))


STORED_SCHEMA = T.StructType([T.StructField("col1", T.LongType()), T.StructField("col2", T.LongType()),
                              T.StructField("line", T.StringType()), T.StructField("valid", T.BooleanType())])


def points_parse(spark: SparkSession, root: str) -> DataFrame:
    """Valid points; unreadable lines are stored aside with their raw text.

    One pass writes both below a fresh run folder, split by validity
    (``valid=false`` is the quarantine); the points are read back.
    """
    out = run_folder(spark, "points_parse") + "/lines"
    parsed_points(spark, root).flagged.write.partitionBy("valid").parquet(out)
    return spark.read.schema(STORED_SCHEMA).parquet(out).filter(F.col("valid")).select("col1", "col2")


def _assign(points: DataFrame, centres) -> DataFrame:
    near = nearest_centre([F.col("col1"), F.col("col2")], centres)
    return points.select("col1", "col2", near["cluster_id"].alias("cluster_id"),
                         near["distance_sq"].alias("distance_sq"))


def wssse(points: DataFrame, centres) -> float:
    """Sum over points of the squared distance to the nearest centre."""
    return float(_assign(points, centres).agg(F.sum("distance_sq")).first()[0])


def kmeans_sweep(spark: SparkSession, root: str, ks: list[int] | None = None, restarts: int = 10) -> DataFrame:
    """Within-cluster sum of squared errors of the best of ``restarts`` k-means fits for each k."""
    pts = spread(parsed_points(spark, root).valid)
    with cached(pts):
        fits = fit_kmeans_each(pts, ["col1", "col2"], ks or SWEEP, SEED, MAX_ITER, restarts)
        rows = [(k, wssse(pts, centres)) for k, centres in sorted(fits.items())]
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("wssse", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def fitted_centres(spark: SparkSession, pts: DataFrame, k: int = BEST_K) -> list[tuple[float, ...]]:
    """Centres of one seeded k-means fit on ``pts``."""
    return centres_of(fit_kmeans(pts, ["col1", "col2"], k, SEED, MAX_ITER))


def kmeans_centers(spark: SparkSession, root: str, k: int = BEST_K) -> DataFrame:
    """The k centres with the number of points nearest to each."""
    pts = spread(parsed_points(spark, root).valid)
    with cached(pts):
        centres = fitted_centres(spark, pts, k)
    sizes = _assign(pts, centres).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    table = centres_frame(spark, centres, ["col1", "col2"])
    return (table.join(F.broadcast(sizes), "cluster_id", "left")
            .select("cluster_id", "col1", "col2", F.coalesce("size", F.lit(0)).cast("bigint").alias("size")))


def cluster_assignments(spark: SparkSession, root: str, k: int = BEST_K) -> DataFrame:
    """Every point with its nearest centre of the k-means fit and the squared distance."""
    pts = spread(parsed_points(spark, root).valid)
    with cached(pts):
        centres = fitted_centres(spark, pts, k)
    return _assign(pts, centres)
