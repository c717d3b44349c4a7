"""Positive-unlabelled learning: a linear classifier from trusted positives and unlabelled texts.

The risk of a classifier over positives and negatives is written with positives and
unlabelled examples only; its negative part is kept from falling below zero, which
would mean overfitting (non-negative risk estimator).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monokey.llm.texts import stored

#: Most labelled positives and unlabelled texts that a classifier is fitted on.
POSITIVES, UNLABELLED = 4000, 8000
#: From pairs of weights and cuts to the numbers of unlabelled texts that reach each cut, and of all.
Count = Callable[[list[tuple[np.ndarray, np.ndarray]]], list[np.ndarray]]


class Ones:
    """Rows of zeros and ones, kept as the places of their ones; products are those of the dense matrix."""

    __array_ufunc__ = None

    def __init__(self, rows: list[np.ndarray], width: int):
        self.rows, self.shape = rows, (len(rows), width)
        self.places = np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64)
        self.owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])

    def __len__(self) -> int:
        return len(self.rows)

    def __getitem__(self, part: slice) -> Ones:
        return Ones(self.rows[part], self.shape[1])

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights[self.places], len(self))

    def __rmatmul__(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.places, values[self.owner], self.shape[1])


def with_constant(x: np.ndarray | Ones) -> np.ndarray | Ones:
    """The rows with a 1 at their end."""
    if isinstance(x, Ones):
        return Ones([np.append(row, x.shape[1]) for row in x.rows], x.shape[1] + 1)
    return np.hstack([x, np.ones((len(x), 1), x.dtype)])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document's labels are kept from training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0


def first_copies(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The least id of each distinct text outside the held-out fold, and whether any of its copies is ``labelled``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    copies = docs.filter(~held_out()).select("doc_id", F.md5(text).alias("copy"))
    known = labelled.distinct().withColumn("labelled", F.lit(True))
    groups = copies.join(known, "doc_id", "left").groupBy("copy")
    return groups.agg(F.min("doc_id").alias("doc_id"), F.coalesce(F.max("labelled"), F.lit(False)).alias("labelled"))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, positives: int = POSITIVES, unlabelled: int = UNLABELLED, once: bool = False) -> DataFrame:
    """Texts to learn from: (positive, text).

    Positives are labelled 1 outside the held-out fold.  Unlabelled ones come from all
    documents outside it, whatever their label.  Both are picked by a hash of the id.
    With ``once``, copies of a text count as one.
    """
    pick = lambda rows, n: rows.filter(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    labelled, known = labels.filter(F.col(label) == 1).select("doc_id"), docs.select("doc_id")
    if once:
        texts = stored(first_copies(docs, labelled), "distinct-texts")
        labelled, known = texts.filter("labelled").select("doc_id"), texts.select("doc_id")
    chosen = pick(labelled, positives).withColumn("positive", F.lit(True))
    others = pick(known, unlabelled).withColumn("positive", F.lit(False))
    picked = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen.union(others)), "doc_id")
    texts = picked.select("positive", F.coalesce("text", F.lit("")).alias("text"))
    return stored(texts.distinct() if once else texts, "training-texts")


def fit(positive: np.ndarray | Ones, unlabelled: np.ndarray | Ones, prior: float, steps: int = 600, rate: float = 0.05, decay: float = 1e-5) -> np.ndarray:
    """Weights, the last one a constant, that minimise the non-negative risk with logistic loss."""
    xp, xu = map(with_constant, (positive, unlabelled))
    w = np.zeros(xp.shape[1], np.float32)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        fp, fu = xp @ w, xu @ w
        as_negative = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        negative_part = sigmoid(fu) @ xu / len(xu) - prior * (sigmoid(fp) @ xp) / len(xp)
        if as_negative >= 0:
            gradient = negative_part - prior * (sigmoid(-fp) @ xp) / len(xp)
        else:
            gradient = -negative_part
        gradient[:-1] += decay * w[:-1]
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w


def score(x: np.ndarray | Ones, weights: np.ndarray) -> np.ndarray:
    return sigmoid(x @ weights[:-1] + weights[-1])


def count_above(scores: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """How many scores reach each cut, and last how many there are."""
    return len(scores) - np.searchsorted(np.sort(scores), np.append(cuts, -np.inf))


def estimate_prior(positive: np.ndarray | Ones, unlabelled: np.ndarray | Ones, count: Count | None = None) -> float:
    """Share of positives among the unlabelled.

    A classifier of positives against unlabelled ranks the half of the examples that it
    has not seen.  Above any rank, the unlabelled share is at least the prior times the
    positive share, and equals it where no negatives rank that high.

    ``count`` takes the weights and cuts learned from each half and returns ``count_above``
    for each; without it the given unlabelled rows are counted.
    """
    halves = []
    for k in (0, 1):
        w = fit(positive[k::2], unlabelled[k::2], 0.5, steps=150, decay=1e-3)
        held = score(positive[1 - k :: 2], w)
        halves.append((w, held, np.quantile(held, np.linspace(0.1, 0.7, 13))))
    if count:
        counts = count([(w, cuts) for w, _, cuts in halves])
    else:
        counts = [count_above(score(unlabelled[1 - k :: 2], w), cuts) for k, (w, _, cuts) in enumerate(halves)]
    estimates = []
    for (_, held, cuts), found in zip(halves, counts, strict=True):
        above_p, above_u = count_above(held, cuts)[:-1] / len(held), found[:-1] / found[-1]
        # A third of the sampling error makes up for taking the least of noisy ratios.
        estimates.append(np.min((above_u + np.sqrt(above_u / found[-1]) / 3) / above_p))
    return float(np.clip(np.mean(estimates), 0.005, 0.98))


def learn(positive: np.ndarray | Ones, unlabelled: np.ndarray | Ones, most: float = 0.98, count: Count | None = None) -> np.ndarray | None:
    """Weights from feature rows, with an estimated prior of ``most`` at the highest.

    None without features or without at least two rows of both kinds.
    """
    if min(len(positive), len(unlabelled)) < 2 or not positive.shape[1]:
        return None
    return fit(positive, unlabelled, min(most, estimate_prior(positive, unlabelled, count)))
