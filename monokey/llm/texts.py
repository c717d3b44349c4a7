"""Shared helpers: text columns as Arrow batches, and tables written between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monokey.operators.store import scratch_store

#: Texts that a task turns into Python objects at once.
AT_ONCE = 1000
#: A-Z to a-z on UTF-8 bytes; other bytes stay.
LOWER = bytes(range(256)).lower()
#: Lower-cases A-Z and turns every other ASCII byte that is not a letter or digit into a space.
ALNUM = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in LOWER)


def map_texts(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    schema: str,
    make: Callable[[], Callable[[list[bytes | None]], list]],
) -> DataFrame:
    """Apply a function to every text, in Arrow batches, keeping each row's id.

    ``make`` runs once a task and returns a function from a batch of UTF-8 texts
    (None for null) to one list or array for each column of ``schema``.  The result
    has the id column under its own name, then those columns, one row per input row.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    out = docs.sparkSession.createDataFrame([], f"id {id_type}, {schema}").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        fields, apply = to_arrow_schema(out), make()
        for batch in batches:
            for start in range(0, len(batch), AT_ONCE):
                part = batch.slice(start, AT_ONCE)
                columns = apply(part.column(1).to_pylist())
                arrays = [pa.array(c, type=f.type) for c, f in zip(columns, list(fields)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(fields[0].type), *arrays], schema=fields)

    return source.mapInArrow(run, out).withColumnRenamed("id", id_col)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into a new shared folder and read it back: cuts lineage and survives lost executors."""
    return scratch_store(df.sparkSession, name).save(name, df)
