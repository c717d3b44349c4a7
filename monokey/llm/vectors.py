"""Integer vectors: reading them from embeddings, scoring them exactly and keeping each query's best rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Steps of a component between 0 and 1.
STEPS = 256
#: Components beyond this size count as this size, so that scores fit a long.
LARGEST = 2**20
#: Query components that a pass over the table sends to every task (four bytes each).
PASS = 2**23
#: Scores that a task holds at once.
SCORES = 2**21
#: Below every score.
NONE = -(2**62)


def integer_vectors(table: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Replace the vector column by ``vector``, its components times 256, rounded down.

    Rows without an id (``vec_id``) or vector, and vectors that hold a null or a
    component that is not finite, are left out.
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    step = lambda x: F.greatest(F.least(F.floor(x.cast("double") * STEPS), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    others = [c for c in table.columns if c not in (vector_col, "vector")]
    return table.filter(F.col("vec_id").isNotNull() & whole).select(*others, F.transform(vector_col, step).alias("vector"))


def matrix(column: pa.ListArray | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """The lists as rows of at least ``width`` numbers; shorter lists end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths, flat = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
    width = max(width, int(lengths.max(initial=0)))
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    rows = np.zeros((len(lengths), width), flat.dtype)
    rows[np.arange(width) < lengths[:, None]] = flat
    return rows


def lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.astype(np.int32).ravel())


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices, in the fastest type that holds them."""
    most = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return left.astype(kind) @ right.astype(kind).T


def component_ranges(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest value of every component; shorter vectors end in zeros."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column(0))
            if rows.size:
                yield pa.RecordBatch.from_pydict({"place": np.arange(rows.shape[1]), "lo": rows.min(0), "hi": rows.max(0)})

    found = vectors.select("vector").mapInArrow(run, "place bigint, lo int, hi int").groupBy("place").agg(F.min("lo"), F.max("hi"))
    places = np.array(sorted(map(tuple, found.collect())), np.int64).reshape(-1, 3)
    return np.minimum(places[:, 1], 0), np.maximum(places[:, 2], 0)


def passes(queries: DataFrame, width: int) -> Iterator[pa.Table]:
    """The queries in parts small enough to be sent to every task; an id that occurs again counts once."""
    once = queries.groupBy("vec_id").agg(F.min(F.struct("vector", *[c for c in queries.columns if c not in ("vec_id", "vector")])).alias("row"))
    number = -(-once.count() * max(width, 1) // PASS)
    for part in range(number):
        yield once.filter(F.pmod(F.xxhash64("vec_id"), F.lit(number)) == part).select("vec_id", "row.*").toArrow()


class Best:
    """The highest scores of each of several queries, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), NONE, np.int64)
        self.ids = np.zeros((queries, k), np.int64)

    def least(self) -> np.ndarray:
        """The score that a row must reach to be among a query's best."""
        return self.scores[:, -1]

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Put further rows before the given queries: one row of scores and ids each; ``NONE`` marks no row."""
        k = self.scores.shape[1]
        if scores.shape[1] > 4 * k:
            # Ids rise along the row, so of equal scores the leftmost come first.
            ordered = np.where(scores > NONE, scores.astype(np.int64) * scores.shape[1] - np.arange(scores.shape[1]), NONE)
            first = np.argpartition(-ordered, k, axis=1)[:, :k]
            scores, ids = np.take_along_axis(scores, first, 1), np.take_along_axis(np.broadcast_to(ids, ordered.shape), first, 1)
        scores = np.concatenate([self.scores[queries], scores], 1, dtype=np.int64, casting="unsafe")
        ids = np.concatenate([self.ids[queries], np.broadcast_to(ids, (len(queries), scores.shape[1] - k))], 1)
        order = np.lexsort((ids, -scores))[:, :k]
        self.scores[queries], self.ids[queries] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the query, id and score of every row kept."""
        query, place = np.nonzero(self.scores > NONE)
        return query, self.ids[query, place], self.scores[query, place]


def best_rows(found: DataFrame, by: list[str], k: int, id_col: str = "vec_id") -> DataFrame:
    """Merge what the tasks found: the ``k`` highest scores of each group with their ``rank`` from 1."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), id_col)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
