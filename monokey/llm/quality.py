"""Text quality: a classifier of text shape learned from trusted good texts and unlabelled web text."""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monokey.llm import pu
from monokey.llm.texts import map_texts, stored

UPPER, DIGITS, SYMBOLS, MARKS, STOPS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>=_~^{}[]\\/@", b"!?", b".,;:"
#: Steps at which a measure of a text is compared with values seen in unlabelled texts.
STEPS = 16


def shape(text: bytes | None) -> list[float]:
    """Measures of a whole text: its length and the shares of letters, marks, repeats and lines."""
    text = text or b""
    words, size = text.split(), max(1, len(text))
    n, lower = max(1, len(words)), text.lower().split()
    share = lambda letters: (len(text) - len(text.translate(None, letters))) / size
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        math.log1p(len(words)),
        share(UPPER), share(DIGITS), share(SYMBOLS), share(MARKS), share(STOPS), share(b"|"),
        len(text) / n,
        len(set(lower)) / n**0.8,
        sum(map(eq, lower, lower[1:])) / n,
        len(set(zip(lower, lower[1:]))) / n,
        len(set(lines)) / max(1, len(lines)),
        len(lines) / n,
        max(map(len, words), default=0) / 100,
    ]


def steps(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """For each measure whether it exceeds each of its cuts, as one row a text."""
    return (values[:, :, None] > cuts[None]).reshape(len(values), cuts.size).astype(np.float32)


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``shape`` of every whole text; null and empty texts have no words."""
    return stored(map_texts(docs, id_col, text_col, "shape array<double>", lambda: lambda texts: [list(map(shape, texts))]), "text-shapes")


def stacked(shapes: list) -> np.ndarray:
    return np.array(shapes, float).reshape(len(shapes), len(shape(b"")))


def learn_shape(shapes: DataFrame, labels: DataFrame, label: str = "quality") -> tuple[np.ndarray, np.ndarray | None]:
    """Cuts of the measures and weights of the steps; no weights without positives to learn from.

    The cuts and the estimated share of good texts come from all texts outside the held-out
    fold; the weights are fitted on at most ``pu.POSITIVES`` and ``pu.UNLABELLED`` of them.
    """
    known = shapes.filter(~pu.held_out())
    good = labels.filter(F.col(label) == 1).select("doc_id")
    pick = lambda rows, n: stacked([r["shape"] for r in rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n).collect()])
    positive, unlabelled = pick(known.join(good, "doc_id", "left_semi"), pu.POSITIVES), pick(known, pu.UNLABELLED)
    if not len(unlabelled):
        return np.zeros((unlabelled.shape[1], STEPS)), None
    at = [float(q) for q in np.linspace(0.01, 0.99, STEPS)]
    cuts = np.array(known.agg(*(F.percentile_approx(F.col("shape")[i], at, 10_000) for i in range(unlabelled.shape[1]))).first())

    def count(halves: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = steps(stacked(batch.column(0).to_pylist()), cuts)
                found = [pu.count_above(pu.score(x, weights), least) for weights, least in halves]
                places = [(half, place) for half, counts in enumerate(found) for place in range(len(counts))]
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*places, strict=True)), pa.array(np.concatenate(found))], ["half", "place", "n"])

        rows = known.select("shape").mapInArrow(run, "half bigint, place bigint, n bigint").groupBy("half", "place").agg(F.sum("n").alias("n"))
        return list(np.array([r.n for r in rows.orderBy("half", "place").collect()], float).reshape(len(halves), -1))

    return cuts, pu.learn(steps(positive, cuts), steps(unlabelled, cuts), count=count)


def quality_scores(shapes: DataFrame, model: tuple[np.ndarray, np.ndarray | None], id_col: str = "doc_id") -> DataFrame:
    """Id and ``score``, the chance that the whole text is good, one row per text.

    Null and empty texts are scored as texts without words.  Without weights all score 0.5.
    """
    cuts, weights = model
    id_type = shapes.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = stacked(batch.column(1).to_pylist())
            scores = np.full(len(batch), 0.5) if weights is None else pu.score(steps(values, cuts), weights).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    return shapes.select(F.col(id_col).alias("id"), "shape").mapInArrow(run, f"id {id_type}, score double").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out fold."""
    shapes = measured(spark.read.parquet(f"{tables}/documents.parquet"))
    model = learn_shape(shapes, spark.read.parquet(f"{tables}/labels.parquet"))
    return quality_scores(shapes, model).select("doc_id", pu.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
