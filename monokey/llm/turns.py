"""Repair of conversations at the least cost: an optional system turn, then user and assistant in alternation.

Every turn can be kept, given another role or deleted, and empty turns can be inserted.
The edits of a conversation are a path through a lattice: its nodes are the number of
turns read and the role written last, its arcs are the edits with their integer costs.
An auction finds the shortest path.  A node's price never exceeds its distance to the end;
the path grows while its last node's price is met by an arc, and else the price rises and
the path shrinks.  Arcs whose cost equals the fall in price are tight, and a shortest path
has no others.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b, sha256
from itertools import groupby
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cost of each edit; a truncated turn that stays adds ``TRUNCATED``.
DELETE, INSERT, KEEP, REROLE, TRUNCATED = 3, 2, 0, 2, 1
SPACE = " \t\n\v\f\r"
#: What was written last: nothing, or a role's initial.  Only these two may end a conversation.
STATES, ENDS = "-sua", "-a"
#: Pairs of neighbouring initials that are in order.
LEGAL = {"su", "ua", "au"}
#: Prices are settled from the end in stretches of so many turns, each starting from the next one's: the work grows with the length.
STRETCH = 16
#: Bytes of a conversation that a task holds before it moves them to its disk.
IN_MEMORY = 2**24

REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


class Lattice:
    """All ways to edit one conversation, given a letter a turn.

    ``d`` marks a turn that must go, any other letter is the role's initial, in upper case
    if the turn is truncated.
    """

    def __init__(self, turns: str):
        self.turns = turns
        self.prices = {(len(turns), state): 0 for state in STATES}
        self.settled = {(len(turns), state) for state in ENDS}

    def arcs(self, node: tuple[int, str]) -> list[tuple[str, int, tuple[int, str]]]:
        """Edits that can follow, by initial: the letter, its cost and the node it leads to."""
        row, last = node
        following = "a" if last == "u" else "u"
        insert = ("I", INSERT, (row, following))
        if row == len(self.turns):
            return [insert]
        turn, found = self.turns[row], [("D", DELETE, (row + 1, last)), insert]
        if turn != "d":
            extra, role = TRUNCATED * turn.isupper(), turn.lower()
            if role == following or role == "s" and last == "-":
                found.append(("K", KEEP + extra, (row + 1, role)))
            found.append(("R", REROLE + extra, (row + 1, following)))
        return found

    def settle(self, node: tuple[int, str]) -> None:
        """Raise prices until those from ``node`` to the end equal the distances."""
        path = [node]
        while (here := path[-1]) not in self.settled:
            bid, following = min((cost + self.prices[to], to) for _, cost, to in self.arcs(here))
            if self.prices[here] == bid:
                path.append(following)
            else:
                self.prices[here] = bid
                if len(path) > 1:
                    path.pop()
        self.settled.update(path)

    def cheapest(self) -> tuple[int, str]:
        """The least cost and its edits' initials; of equally cheap edits the first in ASCII order."""
        for end in range(len(self.turns), 0, -STRETCH):
            for state in STATES:
                self.settle((end, state))
            price = min(self.prices[end, state] for state in STATES)
            for row in reversed(range(max(end - STRETCH, 0), end)):
                turn = self.turns[row]
                price += DELETE if turn == "d" else TRUNCATED * turn.isupper()
                self.prices.update({(row, state): price for state in STATES})
        node, letters = (0, "-"), []
        self.settle(node)
        while self.prices[node] or node[0] < len(self.turns):
            for letter, cost, following in self.arcs(node):
                if self.prices[node] == cost + self.prices[following]:
                    self.settle(following)
                    if self.prices[node] == cost + self.prices[following]:
                        break
            letters.append(letter)
            node = following
        return self.prices[0, "-"], "".join(letters)


@lru_cache(2**16)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """``Lattice.cheapest``; most conversations share their pattern of roles and faults with others."""
    return Lattice(turns).cheapest()


def edited(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str, str]]:
    """Role, text and edit of every turn that the edits leave."""
    last = ""
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        if letter != "K":
            role = "assistant" if last == "u" else "user"
        last = role[:1]
        yield role, text, letter


class Conversation:
    """One conversation, read turn by turn: its faults, and its texts for the repair."""

    def __init__(self, rows: Iterator[tuple]):
        self.texts, seen, letters, places = SpooledTemporaryFile(IN_MEMORY), set(), [], []
        self.blank = self.duplicate = self.truncated = self.illegal = self.gaps = 0
        before = None
        for _, turn, role, text in rows:
            pickle.dump((role, text), self.texts)
            if turn is not None and turn not in places[-1:]:
                places = [*places[:1], turn]
                self.gaps += 1
            if before is not None and before + role[:1] not in LEGAL:
                self.illegal += 1
            before, trimmed = role[:1], text.rstrip(SPACE)
            key = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
            fault = "blank" if not trimmed else "duplicate" if key in seen else "truncated" if trimmed[-1] not in ".!?" else None
            seen.add(key)
            if fault:
                setattr(self, fault, getattr(self, fault) + 1)
            initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
            letters.append("d" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
        # So far the number of different turns: what their range has beyond it is missing.
        self.gaps = places[-1] - places[0] + 1 - self.gaps if places else 0
        self.cost, self.audit = cheapest_edits("".join(letters))

    def repaired(self) -> Iterator[tuple[str, str, str]]:
        self.texts.seek(0)
        return edited(iter(lambda: pickle.load(self.texts), None), self.audit)

    def report(self) -> tuple:
        digest = sha256()
        for place, (role, text, _) in enumerate(self.repaired()):
            digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
        return self.gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost, self.audit, digest.hexdigest()


def _each_conversation(turns: DataFrame, schema: str, rows_of) -> DataFrame:
    """Apply a function from a conversation to rows, one conversation at a time, in the order of its turns."""
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    ordered = turns.select("conv_id", F.col("turn").cast("bigint"), *filled).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    out = turns.sparkSession.createDataFrame([], f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {schema}").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        fields, rows = to_arrow_schema(out), []
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)
        every = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for conv_id, group in groupby(every, key=lambda row: row[0]):
            for row in rows_of(Conversation(group)):
                rows.append((conv_id, *row))
                if len(rows) == 1000:
                    yield pack()
                    rows.clear()
        if rows:
            yield pack()

    return ordered.mapInArrow(run, out)


def repair_report(turns: DataFrame, every: DataFrame | None = None) -> DataFrame:
    """Faults, least cost and edits of each conversation, and a digest of its repaired ``role:text`` lines.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are read by ``turn`` (null first),
    then role and text; a null role or text counts as one space, and turns without a
    ``conv_id`` form one conversation.  A turn's first fault counts: blank, duplicate (role
    and text seen earlier) or truncated (no ``.``, ``!`` or ``?`` at its end).  ``illegal``
    counts neighbours whose roles do not follow each other, ``gaps`` the missing numbers
    between the first and last turn.  ``audit`` has an initial for each edit: Delete,
    Insert, Keep, Rerole.  Conversations of ``every`` that have no turns are reported
    without faults.  A task keeps about 100 bytes a turn of one conversation in memory.
    """
    found = _each_conversation(turns, REPORT, lambda talk: [talk.report()])
    if every is None:
        return found
    ids = every.select(F.col("conv_id").alias("id")).distinct()
    joined = ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    empty = {"audit": "", "repaired_sha256": sha256().hexdigest()}
    return joined.select(F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in found.columns[1:]])


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, new ``turn`` from 0, ``role``, ``text`` and the initial of its ``edit``."""
    return _each_conversation(turns, "turn bigint, role string, text string, edit string", lambda talk: ((i, *row) for i, row in enumerate(talk.repaired())))
