"""Toxic texts: a word classifier learned from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monokey.llm import pu
from monokey.llm.texts import ALNUM, map_texts

#: Standard errors by which a word's toxic texts must exceed the number expected from unlabelled ones.
LIFT = 4.0
#: Highest share of toxic texts that few examples may suggest.
MOST_TOXIC = 0.25


def distinct_words(text: bytes | None) -> set[bytes]:
    return set((text or b"").translate(ALNUM).split())


def telling_words(texts: DataFrame) -> list[bytes]:
    """All words whose share of toxic texts surely exceeds their share of unlabelled texts."""

    def split(rows):
        import pyarrow as pa

        for batch in rows:
            for positive, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = list(distinct_words(text))
                yield pa.RecordBatch.from_arrays([pa.array([positive] * len(words), pa.bool_()), pa.array(words, pa.binary())], ["positive", "word"])

    totals = texts.agg(F.count_if("positive").alias("p"), F.count_if(~F.col("positive")).alias("u")).first()
    words = texts.select("positive", F.col("text").cast("binary").alias("text")).mapInArrow(split, "positive boolean, word binary")
    counts = words.groupBy("word").agg(F.count_if("positive").alias("p"), F.count_if(~F.col("positive")).alias("u"))
    expected = (F.col("u") + 1) * max(totals.p, 1) / max(totals.u, 1)
    lift = (F.col("p") - expected) / F.sqrt(expected + 1)
    best = counts.filter(lift > LIFT).orderBy(lift.desc(), "word")
    return [bytes(r.word) for r in best.select("word").collect()]


def learn_weights(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> dict[bytes, float]:
    """A weight for each telling word, and for b"" the constant.

    Without positives to learn from, every text scores near 0.
    """
    texts = pu.training_texts(docs, labels, label, once=True)
    words = telling_words(texts)
    place = {w: i for i, w in enumerate(words)}

    def make():
        return lambda batch: [[[place[w] for w in distinct_words(t) & place.keys()] for t in batch]]

    rows = map_texts(texts, "positive", "text", "found array<int>", make).collect()
    toxic, unlabelled = (pu.Ones([np.array(r.found, np.int32) for r in rows if r.positive == kind], len(words)) for kind in (True, False))
    weights = pu.learn(toxic, unlabelled, MOST_TOXIC)
    return {b"": -10.0} if weights is None else dict(zip([*words, b""], map(float, weights), strict=True))


def toxic_scores(docs: DataFrame, weights: dict[bytes, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``score``, the chance that the whole text is toxic; null and empty texts get the constant's."""

    def make():
        constant, known = weights[b""], weights.keys() - {b""}
        one = lambda text: 1 / (1 + math.exp(-max(-30.0, min(30.0, constant + sum(weights[w] for w in distinct_words(text) & known)))))
        return lambda texts: [list(map(one, texts))]

    return map_texts(docs, id_col, text_col, "score double", make)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fold."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    weights = learn_weights(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return toxic_scores(docs, weights).select("doc_id", pu.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
