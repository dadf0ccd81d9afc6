"""Text messages: apply the declared schema and quarantine unreadable rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import words
from tessera.operators.models import predicted_one, probability_of_one
from tessera.operators.sampling import random_split
from tessera.session import cached, run_folder, spread
from tessera.sources.tables import SMS_SCHEMA, read_table


@dataclass
class LoadedMessages:
    """Readable messages and the quarantined rest."""

    valid: DataFrame
    quarantine: DataFrame


def split_readable(messages: DataFrame) -> LoadedMessages:
    """Rows with both id and label present, and the rest."""
    ok = F.col("id").isNotNull() & F.col("label").isNotNull()
    return LoadedMessages(valid=messages.filter(ok), quarantine=messages.filter(~ok))


def sms_load(spark: SparkSession, root: str) -> DataFrame:
    """Messages with the declared (id, text, label) schema; unreadable rows are stored aside."""
    loaded = split_readable(read_table(spark, root, "sms").select(*SMS_SCHEMA.names))
    loaded.quarantine.write.parquet(run_folder(spark, "sms_quarantine") + "/rows")
    return loaded.valid


def spam_filter(slots: int = 1 << 18) -> Pipeline:
    """Hashed word counts, weighted by how few messages hold a word, and a logistic regression on them."""
    return Pipeline(stages=[HashingTF(inputCol="words", outputCol="counts", numFeatures=slots),
                            IDF(inputCol="counts", outputCol="features"),
                            LogisticRegression(regParam=0.01, maxIter=50)])


def sms_spam_scores(spark: SparkSession, root: str, seed: int = 13) -> DataFrame:
    """Held-out messages with their chance of being spam, by a filter learned from the other 80 %."""
    messages = split_readable(read_table(spark, root, "sms").select(*SMS_SCHEMA.names)).valid
    messages = spread(messages)
    with cached(messages):
        train, test = random_split(messages, [0.8, 0.2], seed)
        split = lambda part: part.withColumn("words", words(F.lower("text")))
        model = spam_filter().fit(split(train))
    return model.transform(split(test)).select("id", "text", "label", probability_of_one().alias("probability"),
                                               predicted_one().alias("prediction"))
