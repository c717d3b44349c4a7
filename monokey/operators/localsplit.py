"""Finishing small segments of the split tree inside one task each.

Once a segment holds at most ``local_limit`` points, the rest of its subtree
fits comfortably in one task's memory.  Splitting it level by level with
Spark jobs would cost one job per level for very little data, so such
segments are grouped by segment (a bounded group) and their subtrees are
grown with NumPy.  The arithmetic and the tie-break are the same as in
``splittree``: chord through the end points, residual ``abs(g*id + b - v)``,
largest residual first, then nearest the middle, then lowest rank.

Groups arrive and results leave as Arrow batches, and only the three columns that
differ between points are kept, so a task holds a few numbers for each point.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# The grouped-map functions below run in Python workers; ship their code with
# the task so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Schema of the segment rows a finished subtree yields.
SEGMENT_SCHEMA = (
    "dataset string, lo bigint, hi bigint, lo_value double, hi_value double, lo_cnt bigint, hi_cnt bigint, "
    "depth int, is_leaf boolean, n bigint, pivot_id bigint, pivot_value double, pivot_cnt bigint, "
    "pivot_diff double, threshold int"
)
_ARROW = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_()}
#: Segment rows in one batch of results.
BATCH_ROWS = 10_000


def _read(batches: Iterator[pa.RecordBatch]) -> tuple[dict, np.ndarray, np.ndarray, np.ndarray]:
    """A group's first row, and its ids, values and counts by ascending id."""
    first, parts = None, []
    for batch in batches:
        if batch.num_rows:
            first = first or batch.slice(0, 1).to_pylist()[0]
            # Copies, so that the batch with all its columns can be freed.
            parts.append([np.array(batch.column(batch.schema.get_field_index(c))) for c in ("id", "value", "cnt")])
    ids, vals, cnts = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(ids, kind="stable")
    return first, ids[order], vals[order], cnts[order]


def _write(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Segment rows as Arrow batches."""
    fields = [c.split(" ") for c in SEGMENT_SCHEMA.split(", ")]
    while some := list(islice(rows, BATCH_ROWS)):
        columns = [pa.array(column, _ARROW[kind]) for column, (_, kind) in zip(zip(*some), fields)]
        yield pa.RecordBatch.from_arrays(columns, names=[name for name, _ in fields])


def _pivot(ids: np.ndarray, vals: np.ndarray, i: int, j: int) -> tuple[int, float]:
    """Position (between i and j, exclusive) of the worst-fit point, and its residual."""
    lo, hi = int(ids[i]), int(ids[j])
    g = (vals[j] - vals[i]) / float(hi - lo)
    b = vals[i] - g * float(lo)
    inner_ids = ids[i + 1 : j]
    diff = np.abs(g * inner_ids.astype(np.float64) + b - vals[i + 1 : j])
    tie = np.abs(2 * inner_ids - lo - hi)
    order = np.lexsort((inner_ids, tie, -diff))
    k = int(order[0])
    return i + 1 + k, float(diff[k])


def finish_subtree(seg: dict, ids: np.ndarray, vals: np.ndarray, cnts: np.ndarray, threshold: int) -> Iterator[tuple]:
    """All descendant segments of one split segment, as segment rows.

    ``ids``/``vals``/``cnts`` cover the whole segment, end points included,
    sorted by rank.  The segment itself is not emitted (its own row already
    exists); its pivot is recomputed here and must match.
    """
    ds = seg["dataset"]
    prefix = np.concatenate([[0], np.cumsum(cnts, dtype=np.int64)])
    root_p, _ = _pivot(ids, vals, 0, len(ids) - 1)
    stack = [(0, root_p, seg["depth"] + 1), (root_p, len(ids) - 1, seg["depth"] + 1)]
    while stack:
        i, j, depth = stack.pop()
        lo, hi = int(ids[i]), int(ids[j])
        base = (ds, lo, hi, float(vals[i]), float(vals[j]), int(cnts[i]), int(cnts[j]), depth)
        n = int(prefix[j + 1] - prefix[i])
        if hi - lo + 1 <= threshold:
            yield (*base, True, n, None, None, None, None, threshold)
            continue
        p, d = _pivot(ids, vals, i, j)
        yield (*base, False, n, int(ids[p]), float(vals[p]), int(cnts[p]), d, threshold)
        stack.append((i, p, depth + 1))
        stack.append((p, j, depth + 1))


def root_finisher():
    """A grouped-map function: all points of one dataset in, its whole tree out.

    Used when a dataset's root segment is small enough for one task; the
    root's own row is emitted too.  Every row carries the dataset's threshold.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, ids, vals, cnts = _read(batches)
        ds, threshold = first["dataset"], int(first["threshold"])
        base = (ds, int(ids[0]), int(ids[-1]), float(vals[0]), float(vals[-1]), int(cnts[0]), int(cnts[-1]), 0)
        if len(ids) <= threshold:
            yield from _write(iter([(*base, True, int(cnts.sum()), None, None, None, None, threshold)]))
            return
        p, d = _pivot(ids, vals, 0, len(ids) - 1)
        root = (*base, False, int(cnts.sum()), int(ids[p]), float(vals[p]), int(cnts[p]), d, threshold)
        yield from _write(chain([root], finish_subtree({"dataset": ds, "depth": 0}, ids, vals, cnts, threshold)))

    return run


def finisher():
    """A grouped-map function: one split segment's points in, its subtree out.

    Each group holds the interior points of one segment, every row carrying
    the segment's end points.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, ids, vals, cnts = _read(batches)
        ids = np.concatenate([[first["lo"]], ids, [first["hi"]]]).astype(np.int64)
        vals = np.concatenate([[first["lo_value"]], vals, [first["hi_value"]]])
        cnts = np.concatenate([[first["lo_cnt"]], cnts, [first["hi_cnt"]]]).astype(np.int64)
        seg = {"dataset": first["dataset"], "depth": int(first["depth"])}
        yield from _write(finish_subtree(seg, ids, vals, cnts, int(first["threshold"])))

    return run
