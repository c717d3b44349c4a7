"""BPE encoding and decoding by speculation: propose greedily, verify pairs, merge only where that fails.

A word's greedy longest-match tokens are its BPE tokens exactly when no merge would
cross a boundary between two neighbours before both neighbours are complete.  That test
needs only the two tokens, so it runs over all new words of a batch at once in numpy.
Words that fail it are merged step by step.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from monokey.llm.texts import map_texts

#: Encodings of distinct words kept by a task; beyond it the task starts over with an empty store.
KEPT_WORDS = 150_000
#: The vocabulary's split pattern for lower-cased ASCII text.
ASCII_WORDS = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
#: Words of more bytes are merged through a heap; for shorter ones a plain search is faster.
LONG = 500
NO_RANK = 2**62
NEVER = np.int64(NO_RANK)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, inverted."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordBpe:
    """A BPE vocabulary with word ends; inside it a word is its bytes and one final space."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(spec)
        raw, self.letters = json.loads(spec), byte_letters()
        end = raw["model"]["end_of_word_suffix"]

        def as_bytes(token: str) -> bytes:
            ended = token.endswith(end)
            return bytes(self.letters[c] for c in token.removesuffix(end)) + b" " * ended

        vocab = raw["model"]["vocab"]
        self.ids = {as_bytes(t): i for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in raw["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.codes = [i.to_bytes(4, "little") for i in range(size)]
        self.names = [b""] * size
        for t, i in [*vocab.items(), *self.special.items()]:
            self.names[i] = t.encode() + b" "
        #: Length of the longest token that starts with the given three bytes or is that short.
        self.reach: dict[bytes, int] = {}
        for t in self.ids:
            self.reach[t[:3]] = max(self.reach.get(t[:3], 1), len(t))
        self.rank = np.full(size, -1, np.int64)
        self.left = np.arange(size)
        self.right = np.arange(size)
        self.merges: dict[tuple[int, int], int] = {}
        self.made: list[int] = []
        for rank, pair in enumerate(raw["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            whole, x, y = vocab[a + b.removesuffix(end) + end * b.endswith(end)], vocab[a], vocab[b]
            self.merges[x, y] = rank
            self.made.append(whole)
            self.rank[whole], self.left[whole], self.right[whole] = rank, x, y
        keys = np.array([x * size + y for x, y in self.merges], np.int64)
        order = np.argsort(keys)
        self.pairs = keys[order]
        self.pair_ranks = np.array(list(self.merges.values()), np.int64)[order]
        self.sound = self._sound_tokens()
        self.words: dict[bytes, tuple[bytes, bytes]] = {}

    def _merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * len(self.names) + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.pair_ranks[at], NEVER)

    def compatible(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether neighbours stay apart: no merge joins their touching parts before both are complete.

        The touching parts are undone from the finished tokens back to single letters,
        latest merge first.  ``until`` only counts merges of a lower rank.
        """
        x, y = left.copy(), right.copy()
        x_ends = np.full(len(x), NEVER) if until is None else until.copy()
        y_ends = x_ends.copy()
        apart, live = np.ones(len(x), bool), np.arange(len(x))
        while len(live):
            a, b = x[live], y[live]
            meet = self._merge_rank(a, b)
            # Of equal ranks the leftmost pair merges first.
            apart[live[(meet < x_ends[live]) & (meet <= y_ends[live]) & (meet < NEVER)]] = False
            ra, rb = self.rank[a], self.rank[b]
            undo_left = ra > rb
            x_ends[live] = np.where(undo_left, ra, x_ends[live])
            y_ends[live] = np.where(undo_left, y_ends[live], rb)
            x[live], y[live] = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
            live = live[apart[live] & ((ra >= 0) | (rb >= 0))]
        return apart

    def _sound_tokens(self) -> np.ndarray:
        """Tokens that merging their own letters yields; only those may be proposed."""
        made = np.flatnonzero(self.rank >= 0)
        good = np.ones(len(self.names), bool)
        good[made] = self.compatible(self.left[made], self.right[made], self.rank[made])
        for t in made[np.argsort(self.rank[made])]:
            good[t] &= good[self.left[t]] and good[self.right[t]]
        return good

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest match from the left."""
        tokens, i, n = [], 0, len(word)
        while i < n:
            for j in range(min(n, i + self.reach.get(word[i : i + 3], 2)), i, -1):
                if j != n - 1 and (t := self.ids.get(word[i:j])) is not None:
                    break
            tokens.append(t)
            i = j
        return tokens

    def merge(self, word: bytes) -> list[int]:
        """Exact merging: lowest rank first, leftmost first."""
        if len(word) > LONG:
            return self.merge_long(word)
        tokens, rank = [self.ids[word[i : i + 1]] for i in range(len(word) - 2)] + [self.ids[word[-2:]]], self.merges.get
        ranks = [rank(pair, NO_RANK) for pair in zip(tokens, tokens[1:])]
        while ranks and (least := min(ranks)) < NO_RANK:
            at = ranks.index(least)
            tokens[at : at + 2] = [self.made[least]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((tokens[at - 1], tokens[at]), NO_RANK)
            if at < len(ranks):
                ranks[at] = rank((tokens[at], tokens[at + 1]), NO_RANK)
        return tokens

    def merge_long(self, word: bytes) -> list[int]:
        """The same for words of any length: pairs wait in a heap, so that no merge reads the whole word."""
        tokens, rank = [self.ids[word[i : i + 1]] for i in range(len(word) - 2)] + [self.ids[word[-2:]]], self.merges.get
        size = len(tokens)
        ranks = [rank(pair, NO_RANK) for pair in zip(tokens, tokens[1:])] + [NO_RANK]
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        waiting = [(r, at) for at, r in enumerate(ranks) if r < NO_RANK]
        heapify(waiting)
        while waiting:
            least, at = heappop(waiting)
            if ranks[at] != least:
                continue
            gone = after[at]
            tokens[at], tokens[gone], ranks[gone] = self.made[least], -1, NO_RANK
            after[at] = after[gone]
            if after[at] < size:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0:
                    right = after[left]
                    ranks[left] = rank((tokens[left], tokens[right]), NO_RANK) if right < size else NO_RANK
                    if ranks[left] < NO_RANK:
                        heappush(waiting, (ranks[left], left))
        return [token for token in tokens if token >= 0]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Tokens of each word; a word is its bytes and a final space."""
        proposed = [self.propose(w) for w in words]
        sizes = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter(chain.from_iterable(proposed), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = owner[:-1] == owner[1:]
        pairs, place = np.unique(flat[:-1][inner] * len(self.names) + flat[1:][inner], return_inverse=True)
        apart = self.compatible(*np.divmod(pairs, len(self.names)))[place]
        bad = np.zeros(len(words), bool)
        bad[owner[:-1][inner][~apart]] = True
        bad[owner[~self.sound[flat]]] = True
        for i in np.flatnonzero(bad):
            proposed[i] = self.merge(words[i])
        return proposed

    def split(self, chunk: bytes) -> list[bytes | int]:
        """A piece of text without ASCII white space as words, and ids of special tokens named in it."""
        if chunk.isascii() and b"<|" not in chunk:
            return [w + b" " for w in ASCII_WORDS.findall(chunk.lower())]
        parts, text = [], chunk.decode("utf-8", "replace")
        # Latin letters and closing marks need no normal form: the common case outside ASCII.
        word = text.rstrip(".,;:!?")
        if word.isalpha() and max(word) < "\u0250" and (lower := word.lower()).isalpha():
            return [w.encode() + b" " for w in (lower, text[len(word) :]) if w]
        while text:
            at, name = min(((p, s) for s in self.special if (p := text.find(s)) >= 0), default=(len(text), ""))
            if at:
                plain = self.library.normalizer.normalize_str(text[:at])
                for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(plain):
                    parts.append(bytes(self.letters[c] for c in piece) + b" ")
            if name:
                parts.append(self.special[name])
            text = text[at + len(name) :]
        return parts

    def encode_chunks(self, chunks: list[bytes]) -> dict[bytes, tuple[bytes, bytes]]:
        """For each piece of text its ids (little-endian, 4 bytes each) and its decoded text with a final space."""
        split = {c: self.split(c) for c in chunks}
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        known, codes, names = self.words, self.codes, self.names
        new = list({w for parts in split.values() for w in parts if w not in known and isinstance(w, bytes)})
        for word, tokens in zip(new, self.encode_words(new) if new else [], strict=True):
            known[word] = b"".join([codes[t] for t in tokens]), b"".join([names[t] for t in tokens])
        done = {}
        for c, parts in split.items():
            found = [known[w] if isinstance(w, bytes) else (codes[w], names[w]) for w in parts]
            done[c] = found[0] if len(found) == 1 else (b"".join([f[0] for f in found]), b"".join([f[1] for f in found]))
        return done


def tokenizer_spec(path: str | None = None) -> str:
    """Text of a tokenizer file; by default the word-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text", digests: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns the id, ``n_tokens``, ``ids`` (binary: little-endian unsigned 32-bit) and
    ``decoded`` (string).  With ``digests`` the last two are replaced by their SHA-256
    values, ``ids_sha256`` and ``decoded_sha256``.  A null text counts as empty and has
    no tokens.  Each input row gives one row, repeated ids included.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def make():
        bpe, known = WordBpe(shared.value), {}
        digest = lambda data: hashlib.sha256(data).hexdigest()

        def apply(texts: list[bytes | None]) -> list:
            counts, ids, decoded = [], [], []
            split = [(t or b"").split() for t in texts]
            if len(known) > KEPT_WORDS:
                known.clear()
            new = set().union(*split).difference(known)
            known.update(bpe.encode_chunks(list(new)))
            for chunks in split:
                found = [known[c] for c in chunks]
                data, text = b"".join([f[0] for f in found]), b"".join([f[1] for f in found])[:-1]
                counts.append(len(data) // 4)
                ids.append(digest(data) if digests else data)
                decoded.append(digest(text) if digests else text.decode())
            return [counts, ids, decoded]

        return apply

    columns = "ids_sha256 string, decoded_sha256 string" if digests else "ids binary, decoded string"
    return map_texts(docs, id_col, text_col, f"n_tokens bigint, {columns}", make)


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return encode(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_spec(), digests=True)
