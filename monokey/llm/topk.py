"""Exact search for the vectors with the highest inner products, through a vector-approximation file.

The table is written once with two columns a vector: its cells, one byte a component, and
its exact components.  A task scans the cells, which bound every score from above, and
reads exact vectors in the order of their bounds until no other vector can enter the
query's best rows.  The best rows found so far carry over from batch to batch, so later
batches need few exact vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from monokey.llm.texts import stored
from monokey.llm.vectors import NONE, SCORES, Best, best_rows, component_ranges, integer_vectors, lists, matrix, passes, products

#: Cells that the range of a component is cut into; a cell fits a byte.
CELLS = 256
#: Exact vectors that a query reads first from a batch, those with the highest bounds.
FIRST = 16
#: Vectors that are scanned at once.
BATCH = 4096


class Grid:
    """Equal cells for every component, from its range over all vectors."""

    def __init__(self, lo: np.ndarray, hi: np.ndarray):
        self.lo, self.width = lo, np.maximum(-(-(hi - lo + 1) // CELLS), 1)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.lo) // self.width).astype(np.uint8)

    def highest(self, queries: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """The highest score that each query can have with any vector of the given cells."""
        corner = queries @ self.lo + np.maximum(queries, 0) @ (self.width - 1)
        return products(queries * self.width, cells) + corner[:, None]


def approximations(vectors: DataFrame, grid: Grid) -> DataFrame:
    """Add each vector's ``cells`` and write the table; a shorter vector ends in zeros."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column(1), len(grid.lo))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column(0), "cells": [row.tobytes() for row in grid.cells(rows)], "vector": lists(rows),
            })

    return stored(vectors.select("vec_id", "vector").mapInArrow(run, "vec_id bigint, cells binary, vector array<int>"), "approximations")


def search_batch(best: Best, names: np.ndarray, queries: np.ndarray, ids: np.ndarray, cells: np.ndarray, vectors: np.ndarray, grid: Grid) -> None:
    """Offer each query the rows of one batch (ids rising) that can be among its best; its own id is none of them."""
    size = max(SCORES // len(ids), 1)
    for start in range(0, len(queries), size):
        part = np.arange(start, min(start + size, len(queries)))
        bounds = grid.highest(queries[part], cells)
        own = names[part, None] == ids
        bounds[own] = NONE
        open_ = bounds.max(1) >= best.least()[part]
        part, bounds, own = part[open_], bounds[open_], own[open_]
        if len(part) and len(ids) > FIRST:
            first = np.sort(np.argpartition(-bounds, FIRST, axis=1)[:, :FIRST], axis=1)
            scores = np.einsum("qd,qnd->qn", queries[part], vectors[first].astype(np.int64))
            scores[np.take_along_axis(own, first, 1)] = NONE
            best.offer(part, scores, ids[first])
            np.put_along_axis(bounds, first, NONE, 1)
        # A query whose bounds still reach its best rows reads all that could enter them.
        reach = (bounds >= best.least()[part, None]) & (bounds > NONE)
        part, reach = part[reach.any(1)], reach[reach.any(1)]
        if len(part):
            read = reach.any(0)
            best.offer(part, np.where(reach[:, read], products(queries[part], vectors[read]), NONE), ids[read])


def highest_products(table: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``table`` with the highest inner product for every row of ``queries``.

    Both need ``vec_id`` and ``vector`` (integers).  Returns ``query_id, rank, vec_id,
    score``; equal scores go by the smaller id, and fewer rows come back where there are
    fewer.  Rows with the query's own id are never among its results; other repeated rows
    each count.  Of queries that share an id, the one with the least vector is asked.
    """
    spark = table.sparkSession
    grid = Grid(*component_ranges(table))
    scanned = approximations(table, grid)
    results = [spark.createDataFrame([], "query_id bigint, vec_id bigint, score bigint, rank int")]
    for asked in passes(queries, len(grid.lo)):
        sent = spark.sparkContext.broadcast((asked["vec_id"].to_numpy(), matrix(asked["vector"], len(grid.lo))[:, : len(grid.lo)].astype(np.int64)))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            names, wanted = sent.value
            best = Best(len(names), k)
            for batch in batches:
                for start in range(0, len(batch), BATCH):
                    part = batch.slice(start, BATCH)
                    part = part.take(np.argsort(part.column(0).to_numpy()))
                    cells = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint8).reshape(len(part), len(grid.lo))
                    search_batch(best, names, wanted, part.column(0).to_numpy(), cells, matrix(part.column(2)), grid)
            query, ids, scores = best.rows()
            yield pa.RecordBatch.from_pydict({"query_id": names[query], "vec_id": ids, "score": scores})

        found = scanned.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
        results.append(stored(best_rows(found, ["query_id"], k), "highest-products"))
        sent.destroy()
    return reduce(DataFrame.union, results).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = stored(integer_vectors(spark.read.parquet(f"{tables}/embeddings.parquet")).select("vec_id", "vector"), "vectors")
    return highest_products(vectors, vectors.filter("vec_id % 50 = 0"), 5)
