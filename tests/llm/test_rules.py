"""Tested cutoffs of the quality rules, compared with a plain binomial test."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from monokey.llm import rules

STATS = "doc_id bigint, n_words bigint, word_chars bigint, n_repeat_words bigint, n_lines bigint, n_dup_lines bigint, n_symbols bigint, n_shouts bigint"


def text_stats(spark, rows):
    """Statistics of texts given as (words, share of symbols), with nothing else suspicious."""
    made = [(i, words, 1000, 0, 10, 0, round(1000 * symbols), 0) for i, (words, symbols) in enumerate(rows)]
    return spark.createDataFrame(made, STATS)


def strictest(shares, rejected=rules.REJECTED, level=rules.ERROR / 4):
    """The last cutoff before one whose rejections are too many to be sure."""
    best, n = None, len(shares)
    for cutoff in rules.CUTOFFS:
        k = sum(s / 0.05 > cutoff for s in shares)
        if sum(math.comb(n, j) * rejected**j * (1 - rejected) ** (n - j) for j in range(k + 1)) > level:
            return best
        best = cutoff
    return best


def test_cutoffs_equal_a_plain_binomial_test(spark):
    short = [0.0] * 240 + [0.21] + [0.0] * 60
    middle = [0.0] * 500 + [0.12] * 3 + [0.07] * 4
    long = [0.01] * 300
    rows = [(100, s) for s in short] + [(200, s) for s in middle] + [(900, s) for s in long]
    found = dict(rules.safe_cutoffs(text_stats(spark, rows)).collect())
    assert found == {0: strictest(short), 1: strictest(middle), 2: strictest(long), 3: strictest(long)}
    assert len({*found.values()}) == 3


@pytest.mark.parametrize(
    "sizes, strata",
    [([300, 300, 300, 300], [0, 1, 2, 3]), ([300, 300, 300, 9], [0, 1, 2, 2]), ([9, 300, 9, 300], [0, 0, 1, 1]), ([50, 50, 50, 70], [0] * 4), ([0] * 4, [0] * 4)],
)
def test_small_classes_are_merged(sizes, strata):
    assert rules.merge_classes(sizes, 217) == strata


def test_verdicts(spark):
    stats = text_stats(spark, [(100, 0.2), (100, 0.0), (10, 0.0), (200, 0.2), (0, 0.0)])
    cutoffs = spark.createDataFrame([(0, 1.0), (1, None), (2, None), (3, None)], "class int, most double")
    found = {r.doc_id: (r.base_failed, r.kept) for r in rules.apply_rules(stats, cutoffs).collect()}
    assert found == {0: (False, False), 1: (False, True), 2: (True, False), 3: (False, True), 4: (True, False)}


def test_without_good_texts_only_the_base_rule_rejects(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a # b " * 9), (3, " ".join(f"w{i}#" for i in range(60)))], "doc_id bigint, text string")
    stats = rules.measure(docs)
    found = rules.apply_rules(stats, rules.safe_cutoffs(stats.limit(0)))
    assert found.count() == 4 and found.filter(F.col("kept") == F.col("base_failed")).count() == 0
    assert rules.apply_rules(stats.limit(0), rules.safe_cutoffs(stats.limit(0))).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_labelled_texts(spark, data_dir, size):
    """Few good texts are rejected, and most junk that passes the base rule is."""
    tables = f"{data_dir}/{size}"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    found = rules.rule_verdicts(spark, tables).filter("not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.share for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] >= 0.98 and kept[0] < 0.2
