"""Hard negatives: rows of another label that score almost as high as an anchor's own positives.

Vectors are written in the order of a Hilbert curve, in blocks of neighbours that carry a
zone map: the least and the greatest value of every component.  Interval arithmetic over
a zone map bounds all scores that an anchor can have in the block, so that an anchor reads
only blocks that can meet one of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monokey.llm.texts import stored
from monokey.llm.vectors import NONE, SCORES, Best, best_rows, component_ranges, lists, matrix, passes, products

#: Vectors in a block.
BLOCK = 1024
#: Bits of a component that the curve follows.
BITS = 4
#: Bounds of a window without limits.
FREE = 2**61

FOUND = "anchor_id bigint, slot int, vec_id bigint, score bigint"


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each row of cells on a Hilbert curve through all dimensions, as bytes that sort like it.

    Skilling's method (2004): undo the turns of every level, from the coarsest to the
    finest, then turn the Gray code into a number.
    """
    axes = np.ascontiguousarray(cells.T, np.int64)
    if not len(axes):
        return np.zeros((len(cells), 0), np.uint8)
    for level in reversed(range(1, bits)):
        below = 2**level - 1
        for axis in axes:
            high = (axis >> level & 1).astype(bool)
            swapped = np.where(high, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(high, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turns = np.zeros_like(axes[0])
    for level in range(1, bits):
        turns ^= np.where(axes[-1] >> level & 1, 2**level - 1, 0)
    planes = (axes ^ turns) >> np.arange(bits)[::-1, None, None] & 1
    return np.packbits(planes.reshape(-1, len(cells)).astype(np.uint8), axis=0).T


def curve_blocks(rows: DataFrame) -> DataFrame:
    """Write the rows (``vec_id, label, vector``) in blocks along the curve, one row a block, with zone maps."""
    lo, hi = component_ranges(rows)
    width = np.maximum(-(-(hi - lo + 1) // 2**BITS), 1)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(2), len(lo))
            key = [k.tobytes() for k in hilbert_keys((vectors - lo) // width)]
            yield pa.RecordBatch.from_pydict({"key": pa.array(key, pa.binary()), "vec_id": batch.column(0), "label": batch.column(1), "vector": lists(vectors)})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                part = part.take(np.argsort(part.column(0).to_numpy()))
                vectors = matrix(part.column(2))
                ids, labels = ([part.column(c).to_pylist()] for c in (0, 1))
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array(ids, pa.list_(pa.int64())), "labels": pa.array(labels, pa.list_(pa.int32())), "vectors": lists(vectors.reshape(1, -1)),
                    "lo": lists(vectors.min(0)[None]), "hi": lists(vectors.max(0)[None]),
                })

    placed = rows.select("vec_id", "label", "vector").mapInArrow(keys, "key binary, vec_id bigint, label int, vector array<int>")
    # Equal vectors share a place on the curve; the id spreads them over tasks.
    ordered = placed.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id").select("vec_id", "label", "vector")
    return stored(ordered.mapInArrow(pack, "ids array<bigint>, labels array<int>, vectors array<int>, lo array<int>, hi array<int>"), "curve-blocks")


def read_block(best: list[Best], anchors: dict, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> None:
    """Offer every anchor the rows of a block that lie in its windows, if the zone map lets any lie there."""
    up, down = np.maximum(anchors["vector"], 0), np.minimum(anchors["vector"], 0)
    highest, lowest = up @ hi + down @ lo, up @ lo + down @ hi
    least = np.stack([b.least() for b in best], 1)
    wanted = (highest[:, None] >= np.maximum(anchors["from"], least)) & (lowest[:, None] <= anchors["to"])
    reading = np.flatnonzero(wanted.any(1))
    size = max(SCORES // len(ids), 1)
    for start in range(0, len(reading), size):
        part = reading[start : start + size]
        scores = products(anchors["vector"][part], vectors).astype(np.int64)
        same = anchors["label"][part, None] == labels
        scores[(same != anchors["same"]) | (anchors["id"][part, None] == ids)] = NONE
        for slot, b in enumerate(best):
            inside = (scores >= np.maximum(anchors["from"][part, slot], b.least()[part])[:, None]) & (scores <= anchors["to"][part, slot, None]) & (scores > NONE)
            some = inside.any(1)
            if some.any():
                b.offer(part[some], np.where(inside[some], scores[some], NONE), ids)


def search_blocks(blocks: DataFrame, anchors: dict, k: int) -> DataFrame:
    """The ``k`` best rows in every window (``slot``) of every anchor."""
    spark = blocks.sparkSession
    sent = spark.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = sent.value
        best = [Best(len(anchors["id"]), k) for _ in range(anchors["from"].shape[1])]
        for batch in batches:
            for row in range(len(batch)):
                ids, labels, flat, lo, hi = (batch.column(c)[row].values.to_numpy().astype(np.int64) for c in range(5))
                read_block(best, anchors, ids, labels, flat.reshape(len(ids), -1), lo, hi)
        for slot, b in enumerate(best):
            anchor, ids, scores = b.rows()
            yield pa.RecordBatch.from_pydict({"anchor_id": anchors["id"][anchor], "slot": np.full(len(ids), slot, np.int32), "vec_id": ids, "score": scores})

    found = stored(best_rows(blocks.mapInArrow(run, FOUND), ["anchor_id", "slot"], k), "in-windows")
    sent.destroy()
    return found


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
) -> DataFrame:
    """For every anchor and each of its best rows of the same label, the best rows of other labels in its window.

    Both tables need ``vec_id``, ``label`` and ``vector`` (integers); rows without a label
    take no part.  A negative's score lies between ``least`` and ``most`` percent of the
    positive's.  Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; equal scores go by the smaller id.  Rows with the anchor's own id are
    never its positives; other repeated rows each count.
    """
    rows, anchors = (t.filter("label is not null").withColumn("label", F.col("label").cast("int")) for t in (rows, anchors))
    blocks = curve_blocks(rows)
    width = len(blocks.select("lo").first().lo) if not blocks.isEmpty() else 0
    results = [rows.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")]
    for asked in passes(anchors.select("vec_id", "label", "vector"), width) if width else ():
        ids = asked["vec_id"].to_numpy()
        order = np.argsort(ids)
        sent = {"id": ids[order], "label": asked["label"].to_numpy()[order], "vector": matrix(asked["vector"], width)[order, :width].astype(np.int64)}
        free = np.full((len(ids), 1), FREE)
        near = search_blocks(blocks, sent | {"same": True, "from": -free, "to": free}, positives)
        found = near.toArrow()
        scores = np.full((len(ids), positives), -1)
        scores[np.searchsorted(sent["id"], found["anchor_id"].to_numpy()), found["rank"].to_numpy() - 1] = found["score"].to_numpy()
        # A window below a negative score is empty: its lower end lies above its upper one.
        windows = {"from": -(-least * scores // 100), "to": most * scores // 100}
        far = search_blocks(blocks, sent | {"same": False} | windows, negatives)
        pair = near.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        far = far.select("anchor_id", "slot", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
        results.append(pair.join(far, ["anchor_id", "slot"]).select(results[0].columns))
    return reduce(DataFrame.union, results)
