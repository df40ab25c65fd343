"""Repair of conversations whose turns are missing, repeated or out of order.

A conversation should be an optional system turn and then pairs of a user and an assistant turn.
The cheapest edits that make it one are found by dynamic programming over four states: nothing
kept yet, and after a system, a user or an assistant turn.  Equal neighbouring turns are one run.
A run of n turns is crossed by the binary powers of its symbol's min-plus transition, which are
computed once.  The edits are then read off turn by turn, halving each run on the way, so that no
more than a few cost vectors are held at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, REROLE = 4, 3, 3
TRUNCATED = 3  # for each truncated turn that stays
WHITE = " \t\n\x0b\x0c\r"

# States: 0 nothing kept yet, 1 after a system turn, 2 after a user turn, 3 after an assistant turn.
_NEVER = 1 << 60
_NEXT = (2, 2, 3, 2)  # the state after a user or assistant turn that fits
_FITS = "uuau"  # its initial
_ENDS = (0, _NEVER, _NEVER, 0)
_ROLES = {"u": "user", "a": "assistant"}

Costs = tuple[int, int, int, int]


def _with_inserts(costs: Costs) -> Costs:
    """Costs from each state if turns may be inserted first."""
    for _ in range(3):
        costs = tuple(min(c, INSERT + costs[_NEXT[q]]) for q, c in enumerate(costs))
    return costs


def _kept_state(symbol: str, state: int) -> int | None:
    """The state after keeping a turn, or None if it doesn't fit."""
    initial = symbol.lower()
    if initial == "s":
        return 1 if state == 0 else None
    return _NEXT[state] if initial == _FITS[state] else None


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, its cost, the state after it) of one turn, in the order of the edits' initials."""
    yield "D", DELETE, state
    if symbol != "x":
        extra = TRUNCATED if symbol.isupper() else 0
        kept = _kept_state(symbol, state)
        if kept is not None:
            yield "K", extra, kept
        yield "R", REROLE + extra, _NEXT[state]


class Transitions:
    """Min-plus transitions of runs of equal symbols, with their binary powers."""

    def __init__(self) -> None:
        self._powers: dict[str, list[list[Costs]]] = {}

    def _power(self, symbol: str, k: int) -> list[Costs]:
        """Columns of the transition over 2^k turns: costs from every state to each one."""
        powers = self._powers.setdefault(symbol, [])
        while len(powers) <= k:
            if not powers:
                columns = []
                for end in range(4):
                    columns.append(_with_inserts(tuple(
                        min((cost for _, cost, to in _edits(symbol, q) if to == end), default=_NEVER)
                        for q in range(4))))
                powers.append(columns)
            else:
                last = len(powers) - 1
                powers.append([self.cross(symbol, last, column) for column in powers[last]])
        return powers[k]

    def cross(self, symbol: str, k: int, after: Costs) -> Costs:
        """Costs before 2^k turns, given those after them."""
        columns = self._power(symbol, k)
        return tuple(min(min(columns[end][q] + after[end] for end in range(4)), _NEVER) for q in range(4))


def cheapest_edits(symbols: str, transitions: Transitions) -> tuple[int, str]:
    """The least cost of repairing the turns, and the ASCII-least edits that have it.

    One symbol for each turn: its role's initial s, u or a, o for any other role, in upper case
    if the turn is truncated, and x if it must go.  Edits: Delete, Insert, Keep, Rerole.
    """
    # Blocks of 2^k equal turns, the last turns first, with the costs after each block.
    after = _with_inserts(_ENDS)
    blocks = []
    for symbol, run in reversed([(s, sum(1 for _ in g)) for s, g in groupby(symbols)]):
        for k in range(run.bit_length()):
            if run >> k & 1:
                blocks.append((symbol, k, after))
                after = transitions.cross(symbol, k, after)
    total, state, audit = after[0], 0, []
    here = after
    while blocks:
        symbol, k, after = blocks.pop()
        if k:
            blocks.append((symbol, k - 1, after))
            blocks.append((symbol, k - 1, transitions.cross(symbol, k - 1, after)))
            continue
        done = False
        while not done:
            left = here[state]
            choices = {edit: to for edit, cost, to in _edits(symbol, state) if cost + after[to] == left}
            if "D" not in choices and INSERT + here[_NEXT[state]] == left:
                audit.append("I")
                state = _NEXT[state]
                continue
            edit = min(choices)
            audit.append(edit)
            state, done = choices[edit], True
        here = after
    while _ENDS[state]:
        audit.append("I")
        state = _NEXT[state]
    return total, "".join(audit)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation from its turns in order: counts, cost and edits."""
    transitions = Transitions()
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    schema = pa.schema([(n, pa.string() if n == "audit" else pa.int64()) for n in names])

    def finished(conv) -> dict:
        spread = conv["last"] - conv["first"] + 1 - conv["turns"] if conv["turns"] else 0
        cost, audit = cheapest_edits("".join(conv["symbols"]), transitions)
        return {**{n: conv.get(n) for n in names}, "gaps": spread, "cost": cost, "audit": audit}

    conv = None
    for batch in batches:
        out = []
        columns = [batch.column(n).to_pylist() for n in ("conv_id", "turn", "symbol", "fault", "illegal")]
        for conv_id, turn, symbol, fault, illegal in zip(*columns):
            if conv is None or conv["conv_id"] != conv_id:
                if conv is not None:
                    out.append(finished(conv))
                conv = {"conv_id": conv_id, "turns": 0, "first": None, "last": None, "symbols": [],
                        "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
            if turn is not None and turn != conv["last"]:
                conv["first"] = turn if conv["first"] is None else conv["first"]
                conv["last"] = turn
                conv["turns"] += 1
            conv["symbols"].append(symbol)
            conv["illegal"] += illegal
            if fault is not None:
                conv[fault] += 1
        yield pa.RecordBatch.from_pylist(out, schema)
    if conv is not None:
        yield pa.RecordBatch.from_pylist([finished(conv)], schema)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns.  Each conversation's edits come before its turns."""
    schema = pa.schema([("conv_id", pa.int64()), ("line", pa.int64()), ("edit", pa.string()),
                        ("role", pa.string()), ("text", pa.string())])
    conv_id, audit, at, line, state = None, "", 0, 0, 0

    def inserted(out: list) -> None:
        nonlocal at, line, state
        while at < len(audit) and audit[at] == "I":
            out.append((conv_id, line, "I", _ROLES[_FITS[state]], ""))
            at, line, state = at + 1, line + 1, _NEXT[state]

    def table(out: list) -> pa.RecordBatch:
        columns = zip(*out) if out else [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for batch in batches:
        out = []
        for conv, edits, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "audit", "role", "text"))):
            if edits is not None:
                inserted(out)
                conv_id, audit, at, line, state = conv, edits, 0, 0, 0
                continue
            inserted(out)
            edit, at = audit[at], at + 1
            if edit == "D":
                continue
            if edit == "R":
                role = _ROLES[_FITS[state]]
            out.append((conv_id, line, edit, role, text))
            line, state = line + 1, 1 if role[:1] == "s" else _NEXT[state]
        yield table(out)
    out = []
    inserted(out)
    yield table(out)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conv_id, SHA-256 of its `role:text` lines) from repaired turns in order."""
    conv_id, digest = None, None
    for batch in batches:
        ids, hashes = [], []
        for conv, line, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "line", "role", "text"))):
            if not line:
                if digest is not None:
                    ids.append(conv_id)
                    hashes.append(digest.hexdigest())
                conv_id, digest = conv, hashlib.sha256()
            digest.update(f"{chr(10) if line else ''}{role}:{text}".encode())
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array(ids, pa.int64()), "repaired_sha256": pa.array(hashes, pa.string())})
    if digest is not None:
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array([conv_id], pa.int64()), "repaired_sha256": [digest.hexdigest()]})


def judged_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation, first fault and symbol."""
    text = F.coalesce(F.col("text"), F.lit(" "))
    role = F.coalesce(F.col("role"), F.lit(" "))
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text")
    ).repartition("conv_id")
    in_order = [F.col("turn").asc_nulls_first(), "role", "text"]
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(in_order[0])
    whole = Window.partitionBy("conv_id").orderBy(*in_order)
    end = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    fault = (F.when(end == "", "blank").when(F.row_number().over(copies) > 1, "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(whole)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return turns.withColumn("fault", fault).select(
        "*", F.row_number().over(whole).alias("place"),
        F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known))
        .otherwise(known).alias("symbol"),
        (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).cast("int").alias("illegal"))


def plan_repairs(judged: DataFrame) -> DataFrame:
    """One row for each conversation: gaps, faults by kind, illegal neighbours, cost and edits.

    gaps: turn numbers missing between the first and the last one.  audit: the initials of the
    cheapest edits in order, the ASCII-least of equally cheap ones.
    """
    ordered = judged.select("conv_id", "place", "turn", "symbol", "fault", "illegal").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(_plans, "conv_id long, gaps long, blank long, duplicate long, truncated long, "
                                      "illegal long, cost long, audit string")


def apply_repairs(judged: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, line (from 0), edit, role, text.

    The turns of one conversation follow each other, in order, in one partition.
    """
    none = F.lit(None).cast("string")
    edits = plans.select("conv_id", F.lit(0).alias("place"), "audit", none.alias("role"), none.alias("text"))
    turns = judged.select("conv_id", "place", none.alias("audit"), "role", "text")
    return (edits.union(turns).repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(_apply, "conv_id long, line long, edit string, role string, text string"))


def repair_digests(turns: DataFrame) -> DataFrame:
    """Repair every conversation and return its counts, cost, edits and a digest of the result.

    turns: conv_id, turn, role, text; other columns are ignored.  Turns are taken by turn number
    (null first), then role and text.  A turn's first fault counts: blank (only white space),
    duplicate (role and text seen earlier), truncated (doesn't end in . ! or ?).  A null role or
    text counts as one space.  Rows without a conv_id are left out; no rows give no rows.  A
    conversation of which nothing is left has the digest of an empty text.

    The digest is one running hash, so a conversation's turns pass one task, as a sorted stream;
    only one character for each turn is held in memory.
    """
    judged = judged_turns(turns)
    plans = plan_repairs(judged)
    digests = apply_repairs(judged, plans).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    return plans.join(digests, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
