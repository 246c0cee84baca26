"""Topics of conversations learned from what users write, per agent.

Each conversation (latest transcript version) becomes one document of its users' messages.
A Spark ML pipeline tokenises, drops stop words, counts terms over a bounded vocabulary,
weights them by IDF and clusters the documents with k-means; every stage fits and transforms
on the executors. Each topic is described by the terms with the largest centre weights.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.reports.common import current_messages


def conversation_documents(msgs: DataFrame) -> DataFrame:
    """One text per conversation: its user messages in order, joined by new lines."""
    users = msgs.where((F.col("from_role") == 1) & F.col("text").isNotNull())
    per = users.groupBy("id", "bot_conversationtranscriptId").agg(
        F.array_sort(F.collect_list(F.struct("part_index", "text"))).alias("parts"))
    return per.select("id", F.col("bot_conversationtranscriptId").alias("bot_conversationtranscriptid"),
                      F.array_join(F.transform("parts", lambda p: p.getField("text")), "\n").alias("doc"))


def topic_model(k: int = 8, vocabulary: int = 4096, seed: int = 7) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="doc", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        StopWordsRemover(inputCol="tokens", outputCol="words"),
        CountVectorizer(inputCol="words", outputCol="tf", vocabSize=vocabulary, minDF=2.0),
        IDF(inputCol="tf", outputCol="features"),
        KMeans(featuresCol="features", predictionCol="topic", k=k, seed=seed, maxIter=20),
    ])


def _share_a_word(docs: DataFrame) -> bool:
    """Whether any word that can tell topics apart occurs in two documents."""
    tokenizer, remover = topic_model().getStages()[:2]
    words = remover.transform(tokenizer.transform(docs)).select(F.explode(F.array_distinct("words")).alias("word"))
    return not words.groupBy("word").count().where("count > 1").isEmpty()


def topic_clusters(docs: DataFrame, k: int = 8, top_terms: int = 8) -> DataFrame:
    """Per agent and topic: conversations and the topic's leading terms.

    Conversations that have no word in common form one topic without terms.
    """
    if not _share_a_word(docs):
        return docs.groupBy("bot_conversationtranscriptid").agg(F.count(F.lit(1)).alias("conversations")).select(
            "bot_conversationtranscriptid", F.lit(0).alias("topic"), "conversations",
            F.array().cast("array<string>").alias("top_terms"))
    model = topic_model(k).fit(docs)
    vocab = model.stages[2].vocabulary
    centers = model.stages[-1].clusterCenters()
    labels = [(i, [vocab[j] for j in c.argsort()[::-1][:top_terms] if c[j] > 0]) for i, c in enumerate(centers)]
    spark = docs.sparkSession
    # k rows: one label per cluster centre.
    names = spark.createDataFrame(labels, "topic int, top_terms array<string>")
    assigned = model.transform(docs).select("id", "bot_conversationtranscriptid", "topic")
    per = assigned.groupBy("bot_conversationtranscriptid", "topic").agg(F.count(F.lit(1)).alias("conversations"))
    return per.join(F.broadcast(names), "topic").select(
        "bot_conversationtranscriptid", "topic", "conversations", "top_terms")


def conversation_topic_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics of conversations per agent, learned from user messages."""
    return topic_clusters(conversation_documents(current_messages(spark, tables_dir)))
