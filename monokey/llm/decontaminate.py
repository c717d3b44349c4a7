"""Benchmark passages in documents: Wu-Manber search for many word windows at once.

Symbols are words.  A table gives, for each pair of neighbouring words, how far the
search may jump ahead without missing a window; pairs that end a window lead to a bucket
of windows, which are then compared word by word.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monokey.llm.texts import ALNUM, AT_ONCE, stored

#: Words of a window.
WINDOW = 13
#: Benchmark text searched for at once; a larger benchmark takes several passes.  Its tables take about 170 times as much memory in each task.
PASS_BYTES = 6_000_000


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or b"").translate(ALNUM).split()


class WindowSearch:
    """Searches windows of one length."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.jump = length - self.block + 1
        self.jumps: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[bytes, list]] = {}
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                pair = window[end - self.block : end]
                self.jumps[pair] = min(self.jumps.get(pair, self.jump), length - end)
            self.buckets.setdefault(window[-self.block :], {}).setdefault(window[0], []).append((list(window), items))

    def find(self, words: list[bytes], hit: bytearray, items: set[str]) -> None:
        """Mark the words of every occurrence and add the items that hold it."""
        length, block, far, jumps = self.length, self.block, self.jump, self.jumps
        end, n = length, len(words)
        while end <= n:
            pair = (words[end - 2], words[end - 1]) if block == 2 else (words[end - 1],)
            if jump := jumps.get(pair, far):
                end += jump
                continue
            start = end - length
            for window, named in self.buckets[pair].get(words[start], ()):
                if words[start:end] == window:
                    hit[start:end] = b"\1" * length
                    items |= named
            end += 1


def searches(benchmark: list[tuple[str | None, bytes | None]], length: int) -> list[WindowSearch]:
    """One search for full windows and one for each length of shorter items."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item, text in benchmark:
        words = words_of(text)
        size = min(length, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            by_length.setdefault(size, {}).setdefault(tuple(words[i : i + size]), set()).update([] if item is None else [item])
    return [WindowSearch(size, windows) for size, windows in by_length.items()]


def overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    length: int = WINDOW,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Words of each document that lie in benchmark windows.

    Returns the id, ``n_words``, ``n_hit`` and ``items``, the sorted ids (as strings) of
    benchmark items with a window in the document; one row per input row.  An item of
    fewer than ``length`` words is one window; null or empty texts have no words and no
    windows.  An item without an id marks words but is not listed.  A benchmark of over
    ``pass_bytes`` is searched in several passes, each written before the next.
    """
    spark = docs.sparkSession
    tests = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // pass_bytes))
    found = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).cast("binary").alias("text"),
        F.lit(None).cast("binary").alias("hit"),
        F.array().cast("array<string>").alias("items"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.lit(0).cast("bigint").alias("n_hit"),
    )
    for k in range(passes):
        part = tests.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        shared = spark.sparkContext.broadcast([(r.item, bytes(r.text or b"")) for r in part])

        def run(batches, shared=shared, last=k == passes - 1):
            tables = searches(shared.value, length)
            for batch in (b.slice(start, AT_ONCE) for b in batches for start in range(0, len(b), AT_ONCE)):
                hits, items = [], []
                for text, hit, named in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                    words = words_of(text)
                    marks, names = bytearray(hit or bytes(len(words))), set(named)
                    for table in tables:
                        table.find(words, marks, names)
                    hits.append(bytes(marks))
                    items.append(sorted(names))
                counts = [list(map(len, hits)), [h.count(1) for h in hits]]
                texts = pa.nulls(len(hits), pa.binary()) if last else batch.column(1)
                marks = pa.nulls(len(hits), pa.binary()) if last else pa.array(hits, pa.binary())
                arrays = [batch.column(0), texts, marks, pa.array(items, pa.list_(pa.string())), *(pa.array(c, pa.int64()) for c in counts)]
                yield pa.RecordBatch.from_arrays(arrays, names=["id", "text", "hit", "items", "n_words", "n_hit"])

        found = found.mapInArrow(run, found.schema)
        if k < passes - 1:
            found = stored(found, "benchmark-pass")
    return found.select(F.col("id").alias(id_col), "n_words", "n_hit", "items")


def is_contaminated(share: int = 20) -> F.Column:
    """At least one word in ``share`` is hit."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark overlap of every document, with a digest of the items found."""
    found = overlaps(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )
