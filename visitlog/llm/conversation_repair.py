"""Repair of conversations whose turns were lost, repeated, emptied or mislabelled.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in pairs.  The cheapest edits that make one sound are found by
interval parsing:

* The grammar has a symbol for every pair of states that a conversation can be
  in.  The symbol (p, r) derives (p, q) (q, r) for any q, or a single turn.
* A cell holds, for a span of turns and a symbol, the least cost and the
  edits; among equally cheap ones those first in the alphabet.  Every cell
  allows insertions at both ends.
* Spans of one turn come first, and neighbours are combined into longer ones.
  As symbols name the states on both sides, one split of each span is enough.

A conversation is parsed in runs of turns that different tasks may hold; only
the edits of a whole conversation, a letter for each turn, come together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlog.sources.storage import materialize

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
START, SYSTEM, USER, ASSISTANT = range(4)
#: The states after which a turn may follow, by what the turn is.
FOLLOWS = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND = (START, ASSISTANT)
#: Faults of a turn, in the order in which they are looked for. Turns with either of the first two must go.
FAULTS = ["blank", "duplicate", "truncated"]
#: Neighbouring turns parsed together are those whose numbers differ only in so many bits.
RUN_BITS = 8

Cells = dict[tuple[int, int], tuple[int, str]]


def _combined(left: Cells, right: Cells) -> Cells:
    cells: Cells = {}
    for (p, q), (cost, edits) in left.items():
        for (other, r), (more, further) in right.items():
            if q == other:
                both = (cost + more, edits + further)
                if (p, r) not in cells or both < cells[p, r]:
                    cells[p, r] = both
    return cells


def _insertions() -> Cells:
    """Cells of a span without turns."""
    stay = {(p, p): (0, "") for p in range(4)}
    one = stay | {(p, q): (INSERT, "I") for q in ROLES for p in FOLLOWS[q]}
    return _combined(one, one)


INSERTIONS = _insertions()


@lru_cache(maxsize=None)
def _turn(code: int) -> Cells:
    """Cells of one turn. ``code`` is 4 * fault (0: none) + role (0: one that no sound conversation has)."""
    fault, role = divmod(code, 4)
    cells = {(p, p): (DELETE, "D") for p in range(4)}
    if fault not in (1, 2):
        kept = TRUNCATED if fault else 0
        cells |= {(p, q): (kept + REROLE, "R") for q in ROLES for p in FOLLOWS[q]}
        cells |= {(p, role): (kept, "K") for p in FOLLOWS.get(role, ())}
    return _combined(_combined(INSERTIONS, cells), INSERTIONS)


def _joined(spans: list[Cells]) -> Cells:
    """Cells of several spans in a row, combined from the shortest to the longest."""
    while len(spans) > 1:
        odd = spans[-1:] if len(spans) % 2 else []
        spans = [_combined(a, b) for a, b in zip(spans[::2], spans[1::2])] + odd
    return spans[0]


@lru_cache(maxsize=1 << 14)
def parse_turns(codes: bytes) -> Cells:
    """Cells of a run of turns."""
    return _joined([_turn(code) for code in codes])


def cheapest(cells: Cells) -> tuple[int, str]:
    """Cost and edits of a whole conversation."""
    return min(cells[START, end] for end in SOUND if (START, end) in cells)


class Repair(NamedTuple):
    """``report`` has one row per conversation, ``turns`` the repaired conversations."""

    report: DataFrame
    turns: DataFrame


def _coded(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` and ``code`` of each numbered turn."""
    content = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    same = turns.groupBy("conv_id", "role", F.md5("text").alias("text")).agg(F.min("place").alias("place"), F.count("*").alias("n"))
    first = same.filter("n > 1").select("conv_id", "role", "text", F.col("place").alias("first"))
    again = turns.select("conv_id", "role", F.md5("text").alias("text"), "place").join(first, ["conv_id", "role", "text"])
    again = again.filter("place > first").select("place", F.lit(True).alias("again"))
    fault = F.when(content == "", 1).when(F.col("again"), 2).when(~F.right(content, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0)
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    return turns.join(again, "place", "left").select("conv_id", "place", (fault * 4 + role).cast("byte").alias("code"))


def repair_conversations(turns: DataFrame) -> Repair:
    """The cheapest repair of each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken in the order of ``turn``, null first, then of ``role`` and
    ``text``.  A turn is *blank* without any character but white space, else a
    *duplicate* if role and text stood earlier in its conversation, else
    *truncated* if it doesn't end in ``.``, ``!`` or ``?``.  Edits are K (keep),
    R (make it a user or assistant turn, cost 1), D (delete, cost 2; blank
    turns and duplicates must go) and I (insert an empty turn, cost 5);
    truncated turns that stay add 5.

    The report has ``conv_id``, ``gaps`` (whole numbers missing between the
    smallest and largest ``turn``), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbours that no sound conversation has), ``cost`` and
    ``audit`` (the edits, in order).  The repaired turns have ``conv_id``,
    ``place`` and ``step`` (their order), ``role``, ``text`` and ``edit``.

    A null role or text counts as one space.  Rows without a conversation are
    left out, repeated rows are repeated turns, other columns are ignored, and
    an empty table gives two empty ones.
    """
    filled = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(x).cast("string"), F.lit(" ")).alias(x) for x in ("role", "text"))
    )
    ranges = filled.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32)))
    numbered = materialize(ranges.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()), "turns")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for turns in batch.column("turns").to_pylist():
                codes = bytes(x["code"] for x in turns)
                cells = [{"before": p, "after": q, "cost": cost, "edits": edits} for (p, q), (cost, edits) in parse_turns(codes).items()]
                found.append({"first": turns[0]["place"], "codes": codes, "cells": cells})
            columns = [batch.column("conv_id"), *(pa.array([x[name] for x in found], run_schema.field(name).type) for name in run_schema.names)]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", *run_schema.names])

    cell = pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
    run_schema = pa.schema([("first", pa.int64()), ("codes", pa.binary()), ("cells", pa.list_(cell))])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for runs in batch.column("runs").to_pylist():
                cells = _joined([{(x["before"], x["after"]): (x["cost"], x["edits"]) for x in run["cells"]} for run in runs])
                cost, audit = cheapest(cells)
                codes = np.frombuffer(b"".join(run["codes"] for run in runs), dtype=np.uint8)
                role, faults = codes % 4, np.bincount(codes // 4, minlength=4)
                legal = np.isin(role[:-1] * 4 + role[1:], [4 * p + q for q, before in FOLLOWS.items() for p in before if p != START])
                counts = dict(zip(FAULTS, faults[1:])) | {"illegal": int((~legal).sum()), "cost": cost, "audit": audit}
                rows.append(counts | {"places": [run["first"] for run in runs], "sizes": [len(run["codes"]) for run in runs], "codes": codes.tobytes()})
            columns = [batch.column("conv_id"), *(pa.array([x[name] for x in rows], kind) for name, kind in kinds.items())]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", *kinds])

    kinds = {name: pa.int64() for name in [*FAULTS, "illegal", "cost"]} | {"audit": pa.string(), "places": pa.list_(pa.int64()), "sizes": pa.list_(pa.int32()), "codes": pa.binary()}

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                places = np.concatenate([np.arange(a, a + n) for a, n in zip(row["places"], row["sizes"])])
                turn, step, state, out = -1, 0, START, []
                for edit in row["audit"]:
                    turn, step = (turn, step + 1) if edit == "I" else (turn + 1, 0)
                    if edit == "D":
                        continue
                    state = row["codes"][turn] % 4 if edit == "K" else ASSISTANT if state == USER else USER
                    out.append((places[max(turn, 0)], step if turn >= 0 else step - len(row["audit"]), edit, None if edit == "K" else ROLES[state]))
                for start in range(0, len(out), 10_000):
                    part = list(zip(*out[start : start + 10_000]))
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(part, (pa.int64(), pa.int32(), pa.string(), pa.string()))], names=["place", "step", "edit", "new_role"])

    conv_id = numbered.schema["conv_id"].dataType.simpleString()
    runs = _coded(numbered).groupBy("conv_id", F.shiftright("place", RUN_BITS).alias("run")).agg(F.sort_array(F.collect_list(F.struct("place", "code"))).alias("turns"))
    cells = "array<struct<before: int, after: int, cost: long, edits: string>>"
    parsed = runs.select("conv_id", "turns").mapInArrow(parse, f"conv_id {conv_id}, first long, codes binary, cells {cells}")
    # A run is a bounded number of turns. Its cells hold a few letters for each turn, so a conversation's runs are about as long as its answer.
    whole = parsed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "codes", "cells"))).alias("runs"))
    counts = ", ".join(f"{name} long" for name in [*FAULTS, "illegal", "cost"])
    solved = materialize(whole.mapInArrow(finish, f"conv_id {conv_id}, {counts}, audit string, places array<long>, sizes array<int>, codes binary"), "repairs")

    spread = numbered.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    report = solved.join(spread, "conv_id").select("conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), *FAULTS, "illegal", "cost", "audit")
    made = solved.select("audit", "places", "sizes", "codes").mapInArrow(edits, "place long, step int, edit string, new_role string")
    inserted = F.col("edit") == "I"
    repaired = made.join(numbered, "place").select(
        "conv_id", "place", "step", F.coalesce("new_role", "role").alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"), "edit"
    )
    return Repair(report, repaired)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256``, that of the lines ``role:text`` of its repaired ``turns``.

    Turns are hashed as they pass, so that a long conversation is never held as a whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, hashed = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text"))):
                if hashed is None or conv_id != own:
                    if hashed is not None:
                        done.append((own, hashed.hexdigest()))
                    own, hashed = conv_id, hashlib.sha256()
                else:
                    hashed.update(b"\n")
                hashed.update(f"{role}:{text}".encode())
            yield rows(done, batch.schema.field("conv_id").type)
        if hashed is not None:
            yield rows([(own, hashed.hexdigest())], batch.schema.field("conv_id").type)

    def rows(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], kind), pa.array([x[1] for x in done], pa.string())], names=["conv_id", "sha256"])

    order = ["conv_id", "place", "step"]
    ordered = turns.select(*order, "role", "text").repartition("conv_id").sortWithinPartitions(*order)
    return ordered.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
