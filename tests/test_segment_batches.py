"""Finishing a segment of the split tree batch by batch."""

from __future__ import annotations

import pyarrow as pa

from monokey.operators import localsplit


def test_segments_are_read_and_returned_in_batches(monkeypatch):
    monkeypatch.setattr(localsplit, "BATCH_ROWS", 7)
    rows = [{"dataset": "d", "id": i, "value": float(i * i), "cnt": 1, "threshold": 3} for i in range(60)]
    finish = lambda parts: list(localsplit.root_finisher()(pa.RecordBatch.from_pylist(p) for p in parts))
    some, whole = finish([rows[40:], rows[:25], rows[25:40]]), finish([rows])
    found = [r for batch in some for r in batch.to_pylist()]
    assert found == [r for batch in whole for r in batch.to_pylist()]
    assert len(some) > 1 and max(b.num_rows for b in some) == 7
    leaves = sorted((r["lo"], r["hi"]) for r in found if r["is_leaf"])
    assert leaves[0][0] == 0 and leaves[-1][1] == 59 and all(a[1] == b[0] for a, b in zip(leaves, leaves[1:]))
