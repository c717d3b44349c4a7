"""Quality rules whose cutoffs are tested, so that they reject few good texts of any length.

A text's severity is the largest of its measures (share of symbols, repeated words and the
like), each in units of what is suspicious.  One cutoff on the severity is the joint verdict
of all rules.  For each stratum of text lengths, cutoffs are tested from the laxest to the
strictest on labelled good texts: an exact binomial test must show that a cutoff rejects at
most a stated share of them.  The first that fails ends the sequence, so the order needs no
correction; the error rate is divided by the number of strata (Bonferroni).
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monokey.llm.texts import stored

WHITE = r"[ \t\n\x0B\f\r]+"
#: Measures that the rules compare, and the value of each from which a text is suspicious.
MEASURES = {
    "n_symbols / greatest(word_chars, 1)": 0.05,
    "n_shouts / greatest(n_words, 1)": 0.05,
    "n_repeat_words / greatest(n_words, 1)": 0.25,
    "n_dup_lines / greatest(n_lines, 1)": 0.25,
}
#: Cutoffs on the severity in the order of their tests.
CUTOFFS = (8.0, 6.0, 5.0, 4.0, 3.0, 2.5, 2.0, 1.6, 1.3, 1.0)
#: Upper word counts of the length classes; the last class is open.
CLASSES = (150, 500, 2000)
#: Share of good texts that the rules may reject in a stratum, and the chance that this fails in any stratum.
REJECTED, ERROR = 0.02, 0.05


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window found at least twice in the text, the first one included.

    Windows are sorted by their hash, so equal ones are neighbours; then the places of
    those with an equal neighbour are sorted, and each adds the words up to the next, at most 3.
    """

    def places(windows: Column) -> Column:
        same = lambda w, i: F.get(windows, i - 1)["h"].eqNullSafe(w["h"]) | F.get(windows, i + 1)["h"].eqNullSafe(w["h"])
        return F.array_sort(F.transform(F.filter(windows, same), lambda w: w["at"]))

    def window(words: Column) -> Callable[[Column], Column]:
        return lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("at"))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    windows = let(words, lambda w: F.array_sort(F.transform(F.sequence(F.lit(0), F.size(w) - 3), window(w))))
    return F.when(F.size(words) > 2, let(let(windows, places), covered)).otherwise(F.lit(0).cast("bigint"))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and word statistics of every whole text; null and empty texts have all counts 0."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.filter(F.split("text", WHITE), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        )

    def line_counts(all_lines: Column) -> Column:
        n = F.size(all_lines)
        return F.struct(n.cast("bigint").alias("n_lines"), (n - F.size(F.array_distinct(all_lines))).cast("bigint").alias("n_dup_lines"))

    rows = docs.select(F.col(id_col), text.alias("text"))
    return rows.select(
        id_col,
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count("text", F.lit("!")).cast("bigint").alias("n_shouts"),
        let(words, counts).alias("w"),
        let(lines, line_counts).alias("l"),
    ).select(id_col, "w.*", "l.*", "n_symbols", "n_shouts")


def length_class() -> Column:
    return sum((F.when(F.col("n_words") >= n, 1).otherwise(0) for n in CLASSES), F.lit(0))


def severity() -> Column:
    return F.greatest(*(F.expr(value) / unit for value, unit in MEASURES.items()))


def base_failed() -> Column:
    """Too short, or mostly repeats."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def at_most(k: Column, n: Column, share: float) -> Column:
    """Natural logarithm of the chance of at most k successes in n trials that each succeed with the given share."""
    odds = F.log(F.lit(share / (1 - share)))
    none = n * F.log(F.lit(1 - share))

    def add(done: Column, j: Column) -> Column:
        term = done["term"] + F.log((n - j + 1) / j) + odds
        high, low = F.greatest(done["total"], term), F.least(done["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, F.struct(none.alias("term"), none.alias("total")), add, lambda done: done["total"])


def merge_classes(sizes: list[int], least: int) -> list[int]:
    """The stratum of each length class: neighbours are merged until each stratum has ``least`` texts, if all have."""
    strata, stratum, texts = [], 0, 0
    for i, size in enumerate(sizes):
        strata.append(stratum)
        texts += size
        if texts >= least and sum(sizes[i + 1 :]) >= least:
            stratum, texts = stratum + 1, 0
    return strata


def safe_cutoffs(good: DataFrame, rejected: float = REJECTED, error: float = ERROR) -> DataFrame:
    """(class, most): the highest severity that each length class allows, null if no cutoff passes its test.

    ``good`` has the statistics of labelled good texts.  Even a cutoff that rejects none of
    them needs a few hundred to pass, so classes with fewer share a cutoff with their neighbours.
    """
    classes = len(CLASSES) + 1
    level = error / classes
    sizes = dict(good.groupBy(length_class()).count().collect())
    strata = merge_classes([sizes.get(c, 0) for c in range(classes)], math.ceil(math.log(level) / math.log(1 - rejected)))
    of_class = F.array(*map(F.lit, strata))
    over = [F.struct(F.lit(i).alias("place"), F.count_if(severity() > c).alias("k")) for i, c in enumerate(CUTOFFS)]
    counts = good.groupBy(F.get(of_class, length_class()).alias("stratum")).agg(F.count("*").alias("n"), F.array(*over).alias("over"))
    tests = counts.select("stratum", "n", F.inline("over"))
    passed = (F.col("k") < rejected * F.col("n")) & (at_most(F.col("k"), F.col("n"), rejected) <= math.log(level))
    steps = tests.groupBy("stratum").agg(F.coalesce(F.min(F.when(~passed, F.col("place"))), F.lit(len(CUTOFFS))).alias("steps"))
    most = F.get(F.array(*map(F.lit, CUTOFFS)), F.col("steps") - 1)
    every = good.sparkSession.range(classes).select(F.col("id").cast("int").alias("class"), F.get(of_class, F.col("id").cast("int")).alias("stratum"))
    return every.join(steps, "stratum", "left").select("class", most.alias("most"))


def apply_rules(stats: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept``; where a class has no cutoff, only the base rule rejects.

    ``cutoffs`` has one row for each length class.
    """
    rows = stats.withColumn("class", length_class()).join(F.broadcast(cutoffs), "class", "left")
    fine = F.coalesce(severity() <= F.col("most"), F.lit(True))
    return rows.select(*stats.columns, base_failed().alias("base_failed"), (~base_failed() & fine).alias("kept"))


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics and verdict for every document; labelled good documents that pass the base rule are the holdout of the tests."""
    stats = stored(measure(spark.read.parquet(f"{tables}/documents.parquet")), "text-statistics")
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter("quality = 1").select("doc_id")
    cutoffs = safe_cutoffs(stats.filter(~base_failed()).join(labels, "doc_id", "left_semi"))
    return apply_rules(stats, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
