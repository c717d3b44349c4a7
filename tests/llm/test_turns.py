"""Conversation repair against a plain search over all edits, on made-up turns."""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256
from random import Random

import pytest

from monokey.llm import turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string, audit int"


def least_edits(letters: str) -> tuple[int, str]:
    """Least cost and first audit, trying every edit at every turn."""

    @lru_cache(None)
    def rest(row: int, last: str, inserted: int) -> tuple[int, str]:
        following = "a" if last == "u" else "u"
        found = [(0, "")] if row == len(letters) and last in "-a" else []
        options = [("I", 2, row, following, inserted + 1)] if inserted < 2 else []
        if row < len(letters):
            letter, extra = letters[row].lower(), letters[row].isupper()
            options.append(("D", 3, row + 1, last, 0))
            if letters[row] != "d":
                options.append(("R", 2 + extra, row + 1, following, 0))
                if letter == following or letter == "s" and last == "-":
                    options.append(("K", extra, row + 1, letter, 0))
        for edit, cost, *node in options:
            more, audit = rest(*node)
            found.append((cost + more, edit + audit))
        return min(found, default=(10**6, ""))

    return rest(0, "-", 0)


@pytest.mark.parametrize("longest, number", [(8, 3000), (60, 100)])
def test_cheapest_edits(longest, number):
    random = Random(2)
    for _ in range(number):
        letters = "".join(random.choices("uaUAsSdxX", [6, 6, 1, 1, 2, 1, 2, 1, 1], k=random.randint(0, longest)))
        assert turns.cheapest_edits(letters) == least_edits(letters), letters


def test_report_and_repaired_turns(spark):
    # Made-up chat turns: sound, faulty and odd ones.
    talks = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
        2: [(0, "user", "Hi!"), (0, "user", "Hi!"), (5, "assistant", "cut off"), (None, "user", " \n")],
        3: [(7, None, "Who?"), (8, "assistant", None)],
        None: [(1, "assistant", "First."), (2, "user", "Then.")],
    }
    rows = [(i, *turn, "x", 1) for i, talk in talks.items() for turn in talk]
    table = spark.createDataFrame(rows, SCHEMA)
    every = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,), (None,)], "conv_id bigint")
    found = {r.conv_id: tuple(r)[1:] for r in turns.repair_report(table, every).collect()}
    digest = lambda *lines: sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (4, 1, 1, 1, 2, 7, "DKDK", digest("user:Hi!", "assistant:cut off")),
        3: (0, 1, 0, 0, 1, 6, "DD", digest("")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 4, "IKKI", digest("user:", "assistant:First.", "user:Then.", "assistant:")),
    }
    kept = sorted(tuple(r)[1:] for r in turns.repaired_turns(table).filter("conv_id = 2").collect())
    assert kept == [(0, "user", "Hi!", "K"), (1, "assistant", "cut off", "K")]
    assert turns.repair_report(table.limit(0)).isEmpty() and turns.repair_report(table.limit(0), every).count() == 5


def test_long_conversation_moves_to_disk(spark, monkeypatch):
    monkeypatch.setattr(turns, "IN_MEMORY", 100)
    talk = [(0, i, ("user", "assistant")[i % 2], f"Made-up turn {i}.") for i in range(3000)]
    lines = [f"{role}:{text}" for _, _, role, text in talk]
    conversation = turns.Conversation(iter(talk))
    assert conversation.report() == (0, 0, 0, 0, 0, 0, "K" * 3000, sha256("\n".join(lines).encode()).hexdigest())
