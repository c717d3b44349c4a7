"""Main text of web pages: a recurrent network labels every text block with the whole page in view.

The network reads a page's blocks forwards and backwards (bidirectional LSTM).  A block
is a vector of its surrounding elements' names, its hashed words and its length and links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from random import Random
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monokey.llm.blocks import Block, blocks, layout
from monokey.llm.texts import map_texts

#: Sizes of the vectors of element names, of words and of the network's state in each direction.
PATH, WORDS, STATE = 160, 200, 16
SIZE = PATH + WORDS + 4
#: Made-up pages learned from, rounds over them, and blocks labelled at once.
PAGES, ROUNDS, AT_ONCE = 2000, 8, 20_000


@lru_cache(100_000)
def place(name: str, size: int) -> int:
    return crc32(name.encode()) % size


def vector(block: Block, out: np.ndarray) -> None:
    """Fill a row of zeros with the block's features."""
    for name in block.path:
        out[place(name, PATH)] = 1
    words = block.text.lower().split()
    # All words count, but a long block weighs no more than a short one, nor does a word repeated in it.
    counts = np.bincount([place(word, WORDS) for word in words], minlength=WORDS)
    out[PATH:-4] = counts * 0.3 / np.sqrt(counts @ counts)
    size = len(block.text)
    out[-4:] = np.log1p(size) / 5, min(1, block.linked / size), np.log1p(len(words)) / 4, block.text[-1] in ".!?"


def padded(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Features (step, page, feature) and which steps are real (step, page)."""
    x = np.zeros((max(map(len, pages)), len(pages), SIZE), np.float32)
    real = np.zeros(x.shape[:2], np.float32)
    for i, page in enumerate(pages):
        real[: len(page), i] = 1
        for t, block in enumerate(page):
            vector(block, x[t, i])
    return x, real


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def read(x: np.ndarray, real: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
    """States of one direction; padding leaves the state at zero.  Also what learning needs, if asked for."""
    drive, h = x @ w + b, np.zeros((x.shape[1], STATE), np.float32)
    c, states, kept = h, [], []
    for step, mask in zip(drive, real[:, :, None], strict=True):
        gates = step + h @ u
        i, f, o = (sigmoid(gates[:, k * STATE : (k + 1) * STATE]) for k in range(3))
        g, old, before = np.tanh(gates[:, 3 * STATE :]), c, h
        c = (f * old + i * g) * mask
        h = o * np.tanh(c)
        states.append(h)
        if learning:
            kept.append((i, f, o, g, old, c, before))
    return np.array(states), kept


def unread(x: np.ndarray, real: np.ndarray, u: np.ndarray, kept: list, error: np.ndarray) -> list[np.ndarray]:
    """Gradients of one direction's weights from the error at its states."""
    slopes, dh, dc, du = np.zeros((*real.shape, 4 * STATE), np.float32), 0, 0, np.zeros_like(u)
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, old, c, before = kept[t]
        dh, tc = error[t] + dh, np.tanh(c)
        dc = (dc + dh * o * (1 - tc**2)) * real[t][:, None]
        slopes[t] = np.hstack([dc * g * i * (1 - i), dc * old * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g**2)])
        du += before.T @ slopes[t]
        dh, dc = slopes[t] @ u.T, dc * f
    flat = slopes.reshape(-1, 4 * STATE)
    return [x.reshape(-1, SIZE).T @ flat, du, flat.sum(0)]


def forward(x: np.ndarray, real: np.ndarray, weights: list[np.ndarray], learning: bool = False) -> tuple[np.ndarray, np.ndarray, list, list]:
    ahead, kept_ahead = read(x, real, *weights[:3], learning)
    back, kept_back = read(x[::-1], real[::-1], *weights[3:6], learning)
    states = np.concatenate([ahead, back[::-1]], 2)
    return sigmoid(states @ weights[6] + x @ weights[7] + weights[8]), states, kept_ahead, kept_back


def learn(pages: int = PAGES, rounds: int = ROUNDS, seed: int = 7) -> list[np.ndarray]:
    """Weights of a network trained on made-up layouts."""
    random, rng = Random(seed), np.random.default_rng(seed)
    examples = []
    for _ in range(pages):
        page, main = layout(random)
        found = blocks(page)
        examples.append((found, [b.text in main for b in found]))
    shapes = [(SIZE, 4 * STATE), (STATE, 4 * STATE), (4 * STATE,)] * 2 + [(2 * STATE,), (SIZE,), (1,)]
    weights = [(rng.normal(size=s) * (0.1 if len(s) > 1 or s == (2 * STATE,) else 0)).astype(np.float32) for s in shapes]
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    examples.sort(key=lambda e: len(e[0]))
    groups, step = [padded([e[0] for e in examples[i : i + 50]]) + (examples[i : i + 50],) for i in range(0, pages, 50)], 0
    for _ in range(rounds):
        for k in rng.permutation(len(groups)):
            x, real, group = groups[k]
            truth = np.zeros_like(real)
            for i, (_, labels) in enumerate(group):
                truth[: len(labels), i] = labels
            chance, states, ahead, back = forward(x, real, weights, learning=True)
            error = (chance - truth) * real / real.sum()
            spread = error[:, :, None] * weights[6]
            gradients = [
                *unread(x, real, weights[1], ahead, spread[:, :, :STATE]),
                *unread(x[::-1], real[::-1], weights[4], back, spread[::-1, :, STATE:]),
                np.tensordot(error, states, ([0, 1], [0, 1])), np.tensordot(error, x, ([0, 1], [0, 1])), error.sum(keepdims=True)[0],
            ]
            step += 1
            rate = 0.03 * (1 - step / (rounds * len(groups) + 1))
            for w, g, m, s in zip(weights, gradients, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g**2 - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return weights


def main_texts(pages: list[list[Block]], weights: list[np.ndarray]) -> Iterator[str]:
    """The blocks of each page that are labelled as its article, joined by blank lines."""
    order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
    texts, group = [""] * len(pages), []
    for n, i in enumerate(order):
        group.append(i)
        after = len(pages[order[n + 1]]) if n + 1 < len(order) else 0
        if not after or after * (len(group) + 1) > AT_ONCE:
            if pages[group[-1]]:
                chance = forward(*padded([pages[j] for j in group]), weights)[0]
                for k, j in enumerate(group):
                    texts[j] = "\n\n".join(b.text for b, p in zip(pages[j], chance[:, k]) if p >= 0.5)
            group = []
    yield from texts


def extract(pages: DataFrame, weights: list[np.ndarray], id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Id and ``text``, the page's main text; empty for null or empty pages and pages without any."""
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def make():
        def apply(batch: list[bytes | None]) -> list:
            groups = (batch[i : i + 500] for i in range(0, len(batch), 500))
            return [[t for g in groups for t in main_texts([blocks((p or b"").decode()) for p in g], shared.value)]]

        return apply

    return map_texts(pages, id_col, html_col, "text string", make)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").withColumn("page", F.struct("page_id", "url"))
    texts = extract(pages, learn(), "page")
    return texts.select("page.page_id", "page.url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
