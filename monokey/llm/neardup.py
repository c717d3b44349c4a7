"""Near-duplicate texts: an exact Jaccard join of word shingles through a token-group matrix.

Texts with equal shingle sets form a class and are compared once.  Two similar classes
must share several of their rarest shingles, so only these are exchanged.  Classes that
share some are partitioned into groups of bounded size.  The matrix lists which groups hold
which shingle; a class visits the groups that hold enough of its own.  There, the union of
the group's shingles bounds the overlap with any member, and only classes that reach the
bound are compared with the members.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monokey.llm.components import components
from monokey.llm.texts import stored

#: Words of a shingle, and the least similarity in percent.
SHINGLE, PERCENT = 5, 80
#: Share of a class's shingles that is exchanged, rarest first, and the share of them that a similar class must
#: have among its own: at least 0.077 for any two sizes that 80 percent similarity allows.
RAREST, COMMON = 0.3, 0.07
#: Members of a group, and visitors compared with them at once.
MEMBERS, VISITORS = 256, 2048
#: Frequent shingles that are put last; which ones only affects speed.
FREQUENT, FREQUENT_FROM = 200_000, 20
#: Shingles in which a task looks for frequent ones at once, and bytes hashed at once.
LOOKED_AT, PIECE = 1_000_000, 1 << 18
#: Rows that a join may send to every task.
SENT_IDS = 1_000_000

MASK, BASE = (1 << 64) - 1, 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    powers = np.full(PIECE + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class Shingler:
    """Sets of 64-bit shingle hashes, sorted."""

    def __init__(self):
        self.letters = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
        self.powers, self.inverse = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))

    def hashes(self, words: list[bytes], size: int) -> np.ndarray:
        """A hash of the letters of each run of ``size`` words, from running sums over all letters."""
        text = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        if len(text) > PIECE:
            if len(words) > 2 * size:
                half = len(words) // 2
                return np.concatenate([self.hashes(words[: half + size - 1], size), self.hashes(words[half:], size)])
            digests = (blake2b(b" ".join(words[i : i + size]), digest_size=8).digest() for i in range(len(words) - size + 1))
            return np.array([int.from_bytes(d, "little") for d in digests], np.uint64)
        ends = np.flatnonzero(text == 32)
        starts = np.concatenate([ends[:1] * 0, ends[:-1] + 1])[: len(words) - size + 1]
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.letters[text] * self.powers[: len(text)], out=sums[1:])
        mixed = (sums[ends[size - 1 :]] - sums[starts]) * self.inverse[starts]
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0x94D049BB133111EB)
        return mixed ^ (mixed >> np.uint64(29))

    def shingles(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").lower().split()
        if not words:
            return np.zeros(0, np.int64)
        return np.unique(self.hashes(words, min(SHINGLE, len(words))).view(np.int64))


def class_of(shingles: np.ndarray) -> int:
    """A 64-bit name of a shingle set."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))


def classes_and_frequent(texts: DataFrame) -> DataFrame:
    """Two kinds of rows from one pass over all texts.

    Each text gives (id, n, class), with a null class if it has no words.  Each shingle
    found in three texts of different classes near each other gives (frequent, n).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, seen, held = Shingler(), set(), []

        def rows(ids, n, names, frequent) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([ids, pa.array(n, pa.int64()), pa.array(names, pa.int64()), pa.array(frequent, pa.int64())], ["id", "n", "class", "frequent"])

        def often(id_type: pa.DataType) -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            found, counts = found[counts > 2], counts[counts > 2]
            return rows(pa.nulls(len(found), id_type), counts, pa.nulls(len(found), pa.int64()), found)

        for batch in batches:
            n, names = [], []
            for text in batch.column(1):
                shingles = shingler.shingles(text.as_py())
                n.append(len(shingles))
                names.append(class_of(shingles) if len(shingles) else None)
                if names[-1] not in seen and len(shingles):
                    seen.add(names[-1])
                    held.append(shingles)
                    if sum(map(len, held[-1:])) and len(held) % 64 == 0 and sum(map(len, held)) > LOOKED_AT:
                        yield often(batch.schema.field(0).type)
            yield rows(batch.column(0), n, names, pa.nulls(len(n), pa.int64()))
        if held:
            yield often(batch.schema.field(0).type)

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n bigint, class bigint, frequent bigint")


def rarest_shingles(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(shingle, class, n, common) for as many of a class's rarest shingles as a similar one can't miss.

    ``frequent`` holds shingles by rising frequency; they come last, marked as common.
    All texts agree on this order, which is all that the join's result depends on.
    """
    order = np.argsort(frequent)
    shared = texts.sparkSession.sparkContext.broadcast((frequent[order], order))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, rank), shingler, seen = shared.value, Shingler(), set()
        for batch in batches:
            for start in range(0, len(batch), 500):
                parts, names, sizes, marks = [], [], [], []
                for text in batch.column(1).slice(start, 500):
                    shingles = shingler.shingles(text.as_py())
                    n = len(shingles)
                    if not n or (name := class_of(shingles)) in seen:
                        continue
                    seen.add(name)
                    keep = int(RAREST * n) + 2
                    at = np.minimum(np.searchsorted(known, shingles), max(0, len(known) - 1))
                    common = known[at] == shingles if len(known) else np.zeros(n, bool)
                    last = shingles[common][np.argsort(rank[at[common]])] if common.any() else shingles[:0]
                    chosen = np.concatenate([shingles[~common], last])[:keep]
                    parts.append(chosen)
                    marks.append(np.arange(len(chosen)) >= n - len(last))
                    names.append(name)
                    sizes.append(n)
                if parts:
                    times = list(map(len, parts))
                    columns = np.concatenate(parts), np.repeat(names, times), np.repeat(sizes, times), np.concatenate(marks)
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["shingle", "class", "n", "common"])

    return texts.mapInArrow(run, "shingle bigint, class bigint, n bigint, common boolean")


def shared_shingles(rare: DataFrame) -> DataFrame:
    """Rows whose shingle is among the rarest of another class too, without repeats."""
    inside = Window.partitionBy("shingle").orderBy("class")
    last = F.max("class").over(Window.partitionBy("shingle"))
    rows = rare.withColumn("before", F.lag("class").over(inside)).withColumn("last", last)
    first = F.col("before").isNull() | (F.col("before") != F.col("class"))
    return rows.filter(first & (F.col("before").isNotNull() | (F.col("last") != F.col("class")))).drop("before", "last")


def visits(shared: DataFrame) -> DataFrame:
    """(class, group, part, member): where each class is compared, with groups and visitors split to bounded sizes."""
    home = F.coalesce(F.min(F.when(F.col("common"), F.col("shingle"))), F.min("shingle"))
    enough = F.count("*") >= COMMON * F.first("n")
    homes = shared.groupBy("class").agg(home.alias("home"), enough.alias("enough")).filter("enough").drop("enough")
    splits = homes.groupBy("home").agg(F.ceil(F.count("*") / MEMBERS).alias("splits"))
    members = homes.join(splits, "home").select("class", F.struct("home", F.pmod(F.xxhash64("class"), "splits").alias("split")).alias("group"))
    members = stored(members, "groups")
    matrix = shared.join(members, "class").groupBy("shingle", "group").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    fits = (100 * F.col("most") >= PERCENT * F.col("n")) & (100 * F.col("n") >= PERCENT * F.col("least"))
    meetings = shared.join(matrix, "shingle").filter(fits).groupBy("class", "group").agg(enough.alias("enough"))
    visitors = stored(meetings.filter("enough").select("class", "group"), "visits")
    parts = visitors.groupBy("group").agg(F.count("*").alias("visitors"), F.ceil(F.count("*") / VISITORS).cast("int").alias("parts")).filter("visitors > 1")
    coming = visitors.join(parts, "group").select("class", "group", F.pmod(F.xxhash64("class", F.lit(1)), "parts").cast("int").alias("part"), F.lit(False).alias("member"))
    inside = members.join(parts, "group").select("class", "group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("member"))
    return coming.union(inside)


def linked(names: np.ndarray, sets: list[np.ndarray], member: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all similar (visitor, member) pairs of a group."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    inside, coming = np.flatnonzero(member), np.flatnonzero(~member)
    union = np.unique(np.concatenate([sets[i] for i in inside]))
    known = [s[union[np.minimum(np.searchsorted(union, s), len(union) - 1)] == s] for s in sets]
    coming = coming[[100 * len(known[i]) >= PERCENT * sizes[i] for i in coming]]
    if not len(coming):
        return []
    common = np.zeros((len(coming), len(inside)), np.float32)
    for start in range(0, len(union), 4096):
        columns = union[start : start + 4096]

        def table(rows: np.ndarray, columns=columns) -> np.ndarray:
            out = np.zeros((len(rows), len(columns)), np.float32)
            for k, i in enumerate(rows):
                low, high = np.searchsorted(known[i], [columns[0], columns[-1] + (columns[-1] < np.iinfo(np.int64).max)])
                out[k, np.searchsorted(columns, known[i][low:high])] = 1
            return out

        common += table(coming) @ table(inside).T
    total = sizes[coming][:, None] + sizes[inside][None] - common
    similar = (100 * common >= PERCENT * total) & (names[coming][:, None] != names[inside][None])
    links = []
    while similar.any():
        rows, columns = np.zeros(len(coming), bool), np.zeros(len(inside), bool)
        rows[np.flatnonzero(similar.any(1))[0]] = True
        while (now := similar[rows].any(0)).sum() > columns.sum():
            columns = now
            rows |= similar[:, columns].any(1)
        nodes = np.unique(np.concatenate([names[coming][rows], names[inside][columns]]))
        links += [(int(nodes[0]), int(node)) for node in nodes[1:]]
        similar[rows] = False
    return links


def compare(visitors: DataFrame) -> DataFrame:
    """Links (a, b) between classes from rows (home, split, part, member, class, shingles)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> pa.RecordBatch:
            found = linked(np.array(names), sets, np.array(member))
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        now, names, sets, member = None, [], [], []
        for batch in batches:
            keys = zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True)
            for i, (home, split, part, inside, name) in enumerate(keys):
                if (home, split, part) != now:
                    if sets:
                        yield links()
                    now, names, sets, member = (home, split, part), [], [], []
                names.append(name)
                sets.append(batch.column(5)[i].values.to_numpy())
                member.append(inside)
        if sets:
            yield links()

    keys = ["home", "split", "part"]
    return visitors.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a bigint, b bigint")


def send_sets(texts: DataFrame) -> DataFrame:
    """A row (home, split, part, member, class, shingles) for every place in a text's ``places``."""
    names = ["home", "split", "part", "member"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            for start in range(0, len(batch), 100):
                part = batch.slice(start, 100)
                sets = pa.array([shingler.shingles(t.as_py()) for t in part.column(0)], pa.list_(pa.int64()))
                classes = pa.array([class_of(s.values.to_numpy()) for s in sets], pa.int64())
                places, owner = part.column(1).flatten(), pa.array(np.repeat(np.arange(len(part)), part.column(1).value_lengths()))
                yield pa.RecordBatch.from_arrays([*(places.field(n) for n in names), classes.take(owner), sets.take(owner)], [*names, "class", "shingles"])

    schema = "home bigint, split bigint, part int, member boolean, class bigint, shingles array<bigint>"
    return texts.select("text", "places").mapInArrow(run, schema)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``n_shingles`` and ``component_id`` of every row.

    Texts are linked if at least 80 percent of their joint distinct 5-word shingles are
    common; a text of fewer words is one shingle.  A component is named by its least id.
    Null texts and texts without words have no shingles and stay alone.  Every row is
    returned, repeated ids included.
    """
    texts = _texts(docs, id_col, text_col)
    first = stored(classes_and_frequent(texts), "classes")
    rows = first.filter("frequent is null").select("id", "n", "class")
    often = first.filter("frequent is not null").groupBy("frequent").agg(F.sum("n").alias("n")).filter(F.col("n") >= FREQUENT_FROM)
    top = often.orderBy(F.desc("n"), "frequent").limit(FREQUENT).collect()
    frequent = np.array([r.frequent for r in reversed(top)], np.int64)

    classes = rows.filter("class is not null").groupBy("class").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    shared = stored(shared_shingles(rarest_shingles(texts, frequent)), "shared-shingles")
    visited = stored(visits(shared), "comparisons")
    chosen = stored(classes.join(visited.select("class").distinct(), "class").select("id", "class"), "compared")
    place = F.struct("group.home", "group.split", "part", "member")
    places = stored(visited.join(chosen, "class").groupBy("id").agg(F.collect_list(place).alias("places")), "places")
    small = visited.count() <= SENT_IDS
    links = stored(compare(send_sets(texts.join(F.broadcast(places) if small else places, "id"))), "class-links")

    named = lambda column: chosen.select(F.col("id").alias(f"id_{column}"), F.col("class").alias(column))
    groups = components(links.join(named("a"), "a").join(named("b"), "b").select("id_a", "id_b"))
    joined = classes.join(groups, classes["id"] == groups["node"], "left").filter("copies > 1 or component is not null")
    joined = joined.select("class", F.coalesce("component", "id").alias("component"))
    return rows.join(joined, "class", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
