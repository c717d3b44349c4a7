"""Language-model scores from a probabilistic suffix tree over words and their letters.

Among words, the longest state is the word before, where that is a context of its own.
Within a word, states are endings of what was read so far, up to DEPTH bytes.
A longer ending becomes a state only if it is frequent and its next-letter distribution
diverges from that of the ending one byte shorter.  Each letter is predicted from the
longest state that fits; distributions are smoothed with those of shorter endings.
A word is read as a space, its UTF-8 bytes and a space; a lone space ends a text.

The tree spells any word, but has no memory for long ones.  A word's chance is therefore
a mixture of its own frequency and its spelling; the spelling gets the share of tokens
that occur once, which estimates how often a new word turns up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monokey.llm.texts import stored

#: Longest state in bytes.
DEPTH = 5
#: Least share of all letters that follow a state, and its least divergence in nats; both bound the number of states.
STATE_SHARE, DIVERGENCE = 2e-6, 0.01
#: Weight of the shorter state's distribution, in letters.
SMOOTHING = 2.0
#: Words and pairs of words with at least this share of all tokens are sent to every task: a million of each at most.
COMMON = 1e-6
#: Taken off each pair's count for pairs not seen.
PAIR_DISCOUNT = 0.5
#: Bytes of text that a task splits into words at once; a longer text is split alone.
TEXT_AT_ONCE = 1 << 24
#: Letter chances that a task keeps.
KEPT = 300_000


def portions(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded text; ``column`` has the texts."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_AT_ONCE, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts' words in a row, and how many each text has.

    A-Z are lower-cased and ASCII white space separates words.  Each text's words stand
    between two empty ones, for its start and its end; null counts as empty.
    """
    spaced = pc.binary_join_element_wise(b" ", texts.fill_null(b""), b" ", b"")
    words = pc.ascii_split_whitespace(pc.ascii_lower(spaced.view(pa.string())))
    return words.flatten().view(pa.binary()), words.value_lengths().to_numpy().astype(np.int64)


def count_words(docs: DataFrame, learned: Column, text_col: str = "text") -> DataFrame:
    """Each distinct word of all texts and its occurrences in those that are ``learned`` from, 0 if in none.

    The empty word counts the texts' ends.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            words, sizes = split_words(part.column(0))
            counted = np.repeat(part.column(1).fill_null(False).to_numpy(zero_copy_only=False), sizes)
            counted[np.cumsum(sizes) - sizes] = False  # the texts' starts
            found = words.dictionary_encode()
            n = np.bincount(found.indices.to_numpy(), counted, len(found.dictionary)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([found.dictionary, pa.array(n)], ["word", "n"])

    texts = docs.select(F.col(text_col).cast("binary").alias("text"), learned.alias("learned"))
    return texts.mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(state, letter, n) for every ending of up to ``depth`` bytes, packed into numbers.

    ``state`` has the ending's bytes, the last one lowest, below a leading 1 byte that
    tells its length; zero bytes count as 1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = [b" " + w.replace(b"\0", b"\1") + b" " for w in batch.column(0).to_pylist()]
            letters = np.frombuffer(b"".join(spelled), np.uint8).astype(np.int64)
            sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
            starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
            weight = np.repeat(batch.column(1).to_numpy(), sizes)
            at = np.flatnonzero(np.arange(len(letters)) > starts)
            key = letters[at]
            for back in range(1, depth + 1):
                inside = at - back >= starts[at]
                key = key | np.where(inside, letters[np.maximum(at - back, 0)], 0) << (8 * back)
            found, place = np.unique(key, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.bincount(place, weight[at]).astype(np.int64))], ["key", "n"])

    whole = words.select("word", "n").mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    endings = []
    for length in range(depth + 1):
        low = (1 << (8 * (length + 1))) - 1
        exists = F.shiftright("key", 8 * length).bitwiseAND(F.lit(255)) > 0 if length else F.lit(True)
        state = F.shiftright(F.col("key").bitwiseAND(F.lit(low)), 8) + F.lit(1 << (8 * length))
        endings.append(F.when(exists, state.cast("bigint")))
    split = whole.select(F.explode(F.array_compact(F.array(*endings))).alias("state"), F.col("key").bitwiseAND(F.lit(255)).alias("letter"), "n")
    return split.groupBy("state", "letter").agg(F.sum("n").alias("n"))


def shorter(state: Column, depth: int = DEPTH) -> Column:
    """The state without its first byte; null for the empty one."""
    cases = F.lit(None).cast("bigint")
    for length in range(depth, 0, -1):
        lead = 1 << (8 * length)
        rest = state.bitwiseAND(F.lit((1 << (8 * (length - 1))) - 1)) + F.lit(1 << (8 * (length - 1)))
        cases = F.when((state >= lead) & (state < 2 * lead), rest).otherwise(cases)
    return cases


def grow_tree(words: DataFrame, share: float = STATE_SHARE, divergence: float = DIVERGENCE) -> DataFrame:
    """(state, letter, n) of the retained states; the empty state is always among them."""
    counts = stored(letter_counts(words), "letter-counts")
    totals = counts.groupBy("state").agg(F.sum("n").alias("total"))
    letters = totals.filter("state = 1").first()
    frequent = totals.filter(F.col("total") >= share * (letters.total if letters else 0))
    known = stored(counts.join(frequent, "state").withColumn("shorter", shorter(F.col("state"))), "frequent-states")
    above = known.select(F.col("state").alias("shorter"), "letter", (F.col("n") / F.col("total")).alias("p_shorter"))
    p = F.col("n") / F.col("total")
    far = known.join(above, ["shorter", "letter"]).groupBy("state").agg(F.sum(p * F.log(p / F.col("p_shorter"))).alias("d")).filter(F.col("d") >= divergence)
    return known.join(far, "state", "left_semi").unionByName(known.filter("state = 1")).select("state", "letter", "n")


class SuffixTree:
    """Log10 chances of words from retained states."""

    def __init__(self, rows: list[tuple[int, int, int]], depth: int = DEPTH):
        self.depth, self.states = depth, {}
        for state, letter, n in rows:
            ending = state.to_bytes(depth + 1, "big").lstrip(b"\0")[1:]
            self.states.setdefault(ending, {})[letter] = n
        self.totals = {ending: sum(letters.values()) for ending, letters in self.states.items()}
        self.logs: dict[bytes, float] = {}

    def chance(self, ending: bytes, letter: int) -> float:
        """Chance of the letter after the longest state that ends what was read."""
        while ending and ending not in self.states:
            ending = ending[1:]
        # 250 bytes can stand in a word, and the space after it.
        base = self.chance(ending[1:], letter) if ending else 1 / 251
        return (self.states.get(ending, {}).get(letter, 0) + SMOOTHING * base) / (self.totals.get(ending, 0) + SMOOTHING)

    def log10(self, word: bytes) -> float:
        spelled, depth, logs, total = b" " + word.replace(b"\0", b"\1") + b" ", self.depth, self.logs, 0.0
        if len(logs) > KEPT:
            logs.clear()
        for i in range(1, len(spelled)):
            seen = spelled[max(0, i - depth) : i + 1]
            if (log := logs.get(seen)) is None:
                log = logs[seen] = math.log10(self.chance(seen[:-1], seen[-1]))
            total += log
        return total


def word_chances(words: DataFrame, tree: DataFrame) -> DataFrame:
    """Add ``own`` to (word, n): the log10 chance of each word, mixed from its frequency and its spelling."""
    total, once = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1)).first()
    spelling = min(0.99, (once + 1) / (total + 1))
    frequency = (1 - spelling) / max(1, total)
    shared = words.sparkSession.sparkContext.broadcast(SuffixTree([tuple(r) for r in tree.collect()]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = np.array([shared.value.log10(w) for w in batch.column(0).to_pylist()]) + math.log10(spelling)
            often = np.log10(np.maximum(frequency * batch.column(1).to_numpy(), 1e-300))
            own = np.logaddexp(spelled * math.log(10), often * math.log(10)) / math.log(10)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.where(often > -300, own, spelled))], ["word", "n", "own"])

    return words.select("word", "n").mapInArrow(run, "word binary, n bigint, own double")


class Contexts:
    """Chances of common words after the common word before them.

    ``words`` has (word, n, own) of the common words, ``pairs`` (pair, n) of frequent pairs
    of them, where ``pair`` is the first word's place times the number of words plus the
    second's.  A word is a context of its own only if what follows it diverges from the
    words' own chances.  After a context, words that no pair names share what the pairs
    leave, in proportion to their own chances; the sum over all words stays 1.
    """

    def __init__(self, words: pa.Table, pairs: pa.Table | None = None):
        self.words = words["word"].combine_chunks()
        counts, self.own = words["n"].to_numpy(), words["own"].to_numpy()
        self.base, size = np.log10(counts + 0.1), len(counts)
        self.pairs, self.gain, self.rest = pa.array([], pa.int64()), np.zeros(0), np.zeros(size)
        if pairs is None or not len(pairs):
            return
        keys, n = pairs["pair"].to_numpy(), pairs["n"].to_numpy() - PAIR_DISCOUNT
        first, own = keys // size, 10 ** self.own[keys % size]
        total = lambda of_pairs: np.bincount(first, of_pairs, size)
        left = 1 - total(n) / counts
        chance = n / counts[first] + left[first] * own
        gain = np.log10(chance / own)
        diverges = (total(chance * gain) + left * (1 - total(own)) * np.log10(left)) * math.log(10) >= DIVERGENCE
        self.rest = np.where(diverges, np.log10(left), 0.0)
        self.pairs, self.gain = pa.array(keys[diverges[first]]), gain[diverges[first]]

    def places(self, words: pa.Array) -> np.ndarray:
        """Each word's place among the common ones, -1 for others."""
        return pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy().astype(np.int64)

    def follow(self, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The code of each word and the one before it, -1 unless both are common and of one text."""
        pairs = np.full(len(at), -1)
        pairs[1:] = np.where((at[:-1] >= 0) & (at[1:] >= 0), at[:-1] * len(self.words) + at[1:], -1)
        pairs[np.cumsum(sizes) - sizes] = -1
        return pairs

    def gains(self, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What the word before adds to the log10 chance of each word, 0 for the texts' starts."""
        gains = np.zeros(len(at))
        if len(self.rest):
            gains[1:] = np.where(at[:-1] >= 0, self.rest[at[:-1]], 0.0)
            gains[np.cumsum(sizes) - sizes] = 0
        if len(self.pairs):
            spot = pc.index_in(pa.array(self.follow(at, sizes)), value_set=self.pairs).fill_null(-1).to_numpy()
            gains = np.where(spot >= 0, self.gain[spot], gains)
        return gains


def count_pairs(docs: DataFrame, common: Broadcast, text_col: str = "text") -> DataFrame:
    """(pair, n): how often one common word follows another in all texts, coded as in ``Contexts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            words, sizes = split_words(part.column(0))
            pairs = common.value.follow(common.value.places(words), sizes)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(pairs[pairs >= 0], return_counts=True))), ["pair", "n"])

    return docs.select(F.col(text_col).cast("binary")).mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))


def learn_contexts(docs: DataFrame, words: DataFrame, text_col: str = "text") -> Contexts:
    """Contexts from the texts that ``words`` (word, n, own) was counted in.

    A pair is no more frequent than its words, so pairs of common words are all that can
    reach the least share; both tables have at most ``1 / COMMON`` rows.
    """
    least = COMMON * words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = words.filter(F.col("n") >= max(1, least)).select("word", "n", "own").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(Contexts(common))
    return Contexts(common, count_pairs(docs, shared, text_col).filter(F.col("n") >= max(2, least)).toArrow())


def score_texts(docs: DataFrame, words: DataFrame, contexts: Contexts, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of whole texts from the words' counts and chances, and their contexts.

    ``words`` has (word, n, own) for every word of these texts, with n = 0 for those not
    learned from.  Returns the id, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (word frequencies with 0.1 added) and ``score`` (the model).  A null text
    counts as empty and has its end as only token.  Rows that share an id are scored as
    one text with several ends.
    """
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("v")).first()
    shared = docs.sparkSession.sparkContext.broadcast(contexts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, known = ["id", "word", "k", "n_tokens", "n_known", "base", "score"], shared.value
        for part in portions(batches, 1):
            words, sizes = split_words(part.column(1))
            places, owner = known.places(words), np.repeat(np.arange(len(part)), sizes)
            total = lambda of, values=None: np.bincount(of, values, len(part))
            gains = total(owner, known.gains(places, sizes))
            token = np.ones(len(owner), bool)
            token[np.cumsum(sizes) - sizes] = False  # the texts' starts
            found, others = token & (places >= 0), token & (places < 0)
            own, at = owner[found], places[found]
            sums = sizes - 1, total(own), total(own, known.base[at]), total(own, known.own[at]) + gains
            # No word has a space: these rows only carry the sums of the texts' common words.
            carrier = pa.array([b" %d" % i for i in range(len(part))], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), carrier, pa.array(np.zeros(len(part), np.int64)), *map(pa.array, sums)], names)
            rare = pa.table({"at": owner[others], "word": words.filter(pa.array(others))})
            for rows in rare.group_by(["at", "word"], use_threads=False).aggregate([([], "count_all")]).to_batches():
                nothing = [pa.array(np.zeros(len(rows), t)) for t in (np.int64, np.int64, float, float)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(rows["at"]), rows["word"], rows["count_all"], *nothing], names)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    parts = source.mapInArrow(run, f"id {id_type}, word binary, k bigint, n_tokens bigint, n_known bigint, base double, score double")
    seen = F.coalesce("n", F.lit(0))
    sums = parts.join(words, "word", "left").groupBy("id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(seen > 0, F.col("k")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.col("k") * F.log10(seen + 0.1)).alias("base"),
        F.sum(F.col("score") + F.col("k") * F.coalesce("own", F.lit(0.0))).alias("score"),
    )
    norm = math.log10(totals.n + 0.1 * (totals.v + 1))
    return sums.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(totals.n).cast("bigint").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * norm).alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents, learned from nine of ten by a hash of the id."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    words = stored(count_words(docs, ~held_out), "word-counts")
    chances = stored(word_chances(words, grow_tree(words.filter("n > 0"))), "word-chances")
    scores = score_texts(docs, chances, learn_contexts(docs.filter(~held_out), chances))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
