"""Themes of short texts: a topic model over their words."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPICS = 20
# Words in fewer texts tell no theme, and neither do those in more than this share of them.
LEAST_TEXTS, LARGEST_SHARE = 5, 0.2
# Every round learns from a new fifth of the texts.
ROUNDS, ROUND_SHARE = 60, 0.2


def fit_topics(texts: DataFrame, topics: int = TOPICS, seed: int = 3) -> PipelineModel:
    """Fit on ``words``, a list of words per text."""
    counts = CountVectorizer(inputCol="words", outputCol="counts", minDF=LEAST_TEXTS, maxDF=LARGEST_SHARE)
    themes = LDA(k=topics, featuresCol="counts", topicDistributionCol="topics", optimizer="online",
                 maxIter=ROUNDS, subsamplingRate=ROUND_SHARE, seed=seed)
    return Pipeline(stages=[counts, themes]).fit(texts)


def main_topics(model: PipelineModel, texts: DataFrame, key: str) -> DataFrame:
    """``key`` and ``topic``, the strongest topic of each text, the first one for a text of unknown words."""
    shares = vector_to_array("topics")
    return model.transform(texts).select(key, (F.array_position(shares, F.array_max(shares)) - 1).cast("int").alias("topic"))


def strongest_words(model: PipelineModel, n: int = 20) -> DataFrame:
    """topic, rank, word and weight of each topic's ``n`` strongest words."""
    vocabulary = model.stages[0].vocabulary
    rows = [(r["topic"], rank, vocabulary[i], weight) for r in model.stages[1].describeTopics(n).collect()
            for rank, (i, weight) in enumerate(zip(r["termIndices"], r["termWeights"]), 1)]
    return SparkSession.active().createDataFrame(rows, "topic int, rank int, word string, weight double")
