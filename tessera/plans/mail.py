"""Mail: label two mail folders, count their words, hash words into vectors, classify spam."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.hashing import hashed_counts
from tessera.functions.text import words
from tessera.operators.aggregates import top_k_per_group
from tessera.operators.models import predicted_one
from tessera.operators.sampling import random_split
from tessera.session import cached, spread
from tessera.sources.tables import read_table

SPAM, NOT_SPAM = "spam", "non_spam"
SLOTS = 200


def label_folders(lines: DataFrame) -> DataFrame:
    """Each line with label 1.0 when it comes from the spam folder, 0.0 from the other.

    Both folders live in one table, so tagging is a projection over a single
    scan; lines of any other folder get a NULL label.
    """
    label = F.when(F.col("folder") == SPAM, F.lit(1.0)).when(F.col("folder") == NOT_SPAM, F.lit(0.0))
    return lines.select(label.alias("label"), "line")


def label_and_union(spam: DataFrame, not_spam: DataFrame, line_col: str = "line") -> DataFrame:
    """Tag two separately read corpora with labels 1.0 and 0.0 and concatenate them."""
    return (spam.select(F.lit(1.0).alias("label"), F.col(line_col).alias("line"))
            .unionByName(not_spam.select(F.lit(0.0).alias("label"), F.col(line_col).alias("line"))))


def mail_load(spark: SparkSession, root: str) -> DataFrame:
    """Both mail folders as one labelled table of lines."""
    return label_folders(read_table(spark, root, "mail_lines"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each word per folder (case kept)."""
    w = lines.select("folder", F.explode(words("line")).alias("word"))
    return w.groupBy("folder", "word").agg(F.count(F.lit(1)).alias("n"))


def mail_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each word occurs in each folder."""
    return word_counts(read_table(spark, root, "mail_lines"))


def mail_top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of each folder, ties by word."""
    c = word_counts(read_table(spark, root, "mail_lines"))
    ranked = top_k_per_group(c, ["folder"], [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select("folder", "rank", "word", "n")


def mail_term_hashing(spark: SparkSession, root: str, slots: int = SLOTS) -> DataFrame:
    """Each line as ``slots`` hashed word counts, with its word count."""
    m = read_table(spark, root, "mail_lines").select("folder", "line", words("line").alias("__words"))
    m = m.withColumn("n_words", F.size("__words").cast("int"))
    return hashed_counts(m, "__words", "tf", slots).select("folder", "line", "n_words", "tf")


def spam_classifier(spark: SparkSession, root: str, seed: int = 11, slots: int = SLOTS) -> DataFrame:
    """Hash words, split 80/20, fit logistic regression (no intercept, no penalty), report test accuracy."""
    m = mail_load(spark, root).filter(F.col("label").isNotNull()).select("label", words("line").alias("words"))
    feats = HashingTF(numFeatures=slots, inputCol="words", outputCol="features").transform(m).select("label", "features")
    feats = spread(feats)
    with cached(feats):
        train, test = random_split(feats, [0.8, 0.2], seed)
        with cached(train):
            model = LogisticRegression(fitIntercept=False, regParam=0.0, maxIter=100).fit(train)
            scored = model.transform(test).select("label", predicted_one().alias("prediction"))
            res = scored.agg(F.avg((F.col("prediction") == F.col("label").cast("int")).cast("double")).alias("acc")).first()
            n_train, n_test = train.count(), test.count()
    schema = T.StructType([T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()),
                           T.StructField("accuracy", T.DoubleType())])
    return spark.createDataFrame([(n_train, n_test, res["acc"])], schema)
