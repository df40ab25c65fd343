"""Conversation repair against a search over all edit sequences, on invented turns."""

import hashlib
import heapq
import random
import re

import pytest

from strata.llm.conversations import Transitions, cheapest_edits, repair_digests

LEGAL = re.compile("(s?(ua)+)?")


def brute_force(symbols: str) -> tuple[int, str]:
    """Dijkstra over (turns used, initials so far), cheapest and then ASCII-least edits first."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(symbols) and LEGAL.fullmatch(roles):
            return cost, audit
        if len(roles) <= 2 * len(symbols) + 2:
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + "u"))
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + "a"))
        if at < len(symbols):
            s = symbols[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles))
            if s != "x":
                extra = 3 * s.isupper()
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + s.lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + 3 + extra, audit + "R", at + 1, roles + role))


def test_edits_are_the_cheapest_and_ascii_least():
    rng = random.Random(5)
    transitions = Transitions()
    cases = ["", "s", "ss", "u", "uuuu", "aaaaa", "xxxxx", "UUUU", "sUaxo"]
    cases += ["".join(rng.choice("suaoUAx") for _ in range(rng.randint(1, 5))) for _ in range(60)]
    for symbols in cases:
        assert cheapest_edits(symbols, transitions) == brute_force(symbols), symbols


def test_long_runs_cost_the_same_as_turn_by_turn():
    transitions = Transitions()
    cost, audit = cheapest_edits("u" * 1001, transitions)
    assert len(audit.replace("I", "")) == 1001
    assert cost == sum({"D": 4, "I": 3, "R": 3, "K": 0}[e] for e in audit)
    assert cost == 500 * 3 + 3


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_repair_of_small_conversations(spark):
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 5, "user", "Bye."),
        (2, None, None, None), (2, 3, "user", " \t"),
        (3, 0, "user", "One?"), (3, 1, "assistant", "Two"), (3, 1, "assistant", "Two"),
        (4, 0, "system", "Be kind."), (4, 1, "user", "Why?"), (4, 2, "assistant", "x" * 100_000 + "!\n"),
        (None, 0, "user", "Nobody."),
    ]
    df = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn long, role string, text string, fault string")
    rows = {r["conv_id"]: r for r in repair_digests(df).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert (rows[1]["gaps"], rows[1]["cost"], rows[1]["audit"]) == (3, 3, "KKKI")
    assert rows[1]["repaired_sha256"] == sha("user:Hi.\nassistant:Hello.\nuser:Bye.\nassistant:")
    assert (rows[2]["blank"], rows[2]["audit"], rows[2]["repaired_sha256"]) == (2, "DD", sha(""))
    assert (rows[3]["duplicate"], rows[3]["truncated"], rows[3]["illegal"]) == (1, 1, 1)
    assert (rows[3]["audit"], rows[3]["cost"]) == ("KKD", 7)
    assert (rows[4]["audit"], rows[4]["cost"]) == ("KKK", 0)


@pytest.mark.parametrize("partitions", [1, 7])
def test_empty_table_and_partitions(spark, partitions):
    schema = "conv_id long, turn long, role string, text string"
    assert repair_digests(spark.createDataFrame([], schema)).count() == 0
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", f"{c} {t}.") for c in range(20) for t in range(4)]
    df = spark.createDataFrame(turns, schema).repartition(partitions)
    assert {r["audit"] for r in repair_digests(df).collect()} == {"KKKK"}
