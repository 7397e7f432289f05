"""Repairing the order of speakers in conversations with the fewest, cheapest edits.

A sound conversation is empty, or an optional system message and then user and
assistant in turn, ending with the assistant. Every row of a broken one is kept,
given another role or deleted, and missing rows are inserted. The cheapest way is a
shortest path in a lattice whose nodes are (rows read, last role written). It is
searched from both ends at once; where the two searches meet, every crossing of least
cost counts, and of all cheapest ways the one whose edits come first in the alphabet
is taken.

The search needs no texts, only a sign for each row, so long texts are moved once, to
write the repaired rows, and are never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cohortflow.llm.shared import written

# Edits as they stand in an audit: delete, insert, keep, change the role.
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST = 4, 3, 3
# What each row costs more that is kept although its text breaks off.
TRUNCATED_COST = 3

# What was written last: nothing, a system message, a user's, an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# The role that may follow, apart from a system message at the start.
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_NAMES = {USER: "user", ASSISTANT: "assistant"}

# Signs of rows: their role's initial, as a capital if the text breaks off, or that
# it must go, or its role is none of these.
_FAULTY, _UNKNOWN = "-", "o"

_WHITE = " \t\n\x0b\x0c\r"


def _forward(rows: str, node: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """(edit, cost, next node) of every edit possible at ``node``."""
    read, last = node
    after = _NEXT[last]
    yield INSERT, INSERT_COST, (read, after)
    if read == len(rows):
        return
    row = rows[read]
    yield DELETE, DELETE_COST, (read + 1, last)
    if row == _FAULTY:
        return
    more = TRUNCATED_COST if row.isupper() else 0
    yield REROLE, REROLE_COST + more, (read + 1, after)
    role = _AFTER.get(row.lower())
    if role == after or (role == SYSTEM and last == NOTHING):
        yield KEEP, more, (read + 1, role)


def _backward(rows: str, node: tuple[int, int]) -> Iterator[tuple[int, tuple[int, int]]]:
    """(cost, earlier node) of every edit that leads to ``node``."""
    read, last = node
    earlier = [(read, before) for before in _NEXT] + ([(read - 1, before) for before in _NEXT] if read else [])
    for start in earlier:
        for _, cost, end in _forward(rows, start):
            if end == node:
                yield cost, start


@lru_cache(maxsize=100_000)
def cheapest_edits(rows: str) -> tuple[int, str]:
    """(cost, audit) of the cheapest repair of rows given by their signs."""
    first, ends = (0, NOTHING), [(len(rows), NOTHING), (len(rows), ASSISTANT)]
    reached = {first: 0}, dict.fromkeys(ends, 0)
    heaps = [(0, first)], [(0, end) for end in ends]
    final: tuple[dict, dict] = {first: 0}, dict.fromkeys(ends, 0)
    best = 0 if first in reached[1] else float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0] or
                   heaps[1][0][0] == heaps[0][0][0] and len(final[1]) < len(final[0]))
        cost, node = heappop(heaps[side])
        if cost > reached[side][node]:
            continue
        final[side][node] = cost
        steps = _backward(rows, node) if side else ((c, end) for _, c, end in _forward(rows, node))
        for more, other in steps:
            total = cost + more
            if total < reached[side].get(other, float("inf")):
                reached[side][other] = total
                heappush(heaps[side], (total, other))
            best = min(best, total + reached[1 - side].get(other, float("inf")))

    # From the nodes where cheapest ways cross into the other search, back to the start.
    ahead, behind = final

    def crosses(node: tuple[int, int]) -> bool:
        cost = ahead[node]
        return cost + behind.get(node, float("inf")) == best or any(
            cost + more + behind.get(end, float("inf")) == best for _, more, end in _forward(rows, node))

    open_nodes = [node for node in ahead if crosses(node)]
    on_way = set(open_nodes)
    while open_nodes:
        node = open_nodes.pop()
        for more, start in _backward(rows, node):
            if start not in on_way and ahead.get(start, float("inf")) + more == ahead[node]:
                on_way.add(start)
                open_nodes.append(start)

    # An edit leads to one node only, so the first possible letter is always right.
    node, cost, audit = first, 0, []
    while not (cost == best and node in ends):
        edit, cost, node = min(
            (edit, cost + more, end) for edit, more, end in _forward(rows, node)
            if cost + more + behind.get(end, float("inf")) == best
            or end in on_way and cost + more == ahead[end])
        audit.append(edit)
    return best, "".join(audit)


def _in_order(rows: DataFrame, *before: str) -> DataFrame:
    """Each conversation in one partition, sorted by turn; rows of one turn by role and text."""
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", *before, F.col("turn").asc_nulls_first(), "role", "digest")


def _readable(turns: DataFrame) -> DataFrame:
    """The columns used, with a missing role or text as one space."""
    return turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                        *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
                        ).withColumn("digest", F.unhex(F.sha2("text", 256)))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and which edits repair it.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Returns
    one row per conv_id: gaps (turn numbers missing between the least and the
    greatest), how many rows are blank, duplicate (role and text seen earlier) or
    truncated (no full stop, question or exclamation mark at the end), where only the
    first fault of a row counts, illegal (neighbours whose roles may not follow each
    other), the cost of the cheapest repair and its audit, one letter an edit. Rows
    without a turn come first; rows of one turn are ordered by role and text.
    """
    last = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    signs = _readable(turns).select("conv_id", "turn", "role", "digest", last.alias("last"))
    fields = "gaps", "blank", "duplicate", "truncated", "illegal", "cost"
    schema = T.StructType([signs.schema["conv_id"], *(T.StructField(f, T.LongType()) for f in fields),
                           T.StructField("audit", T.StringType())])

    def summary(conv_id, rows: list[str], found: dict, numbers: list[int]) -> dict:
        cost, audit = cheapest_edits("".join(rows))
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        return {"conv_id": conv_id, "gaps": gaps, **found, "cost": cost, "audit": audit}

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, turn, role, digest, last in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != current[0]:
                    if current:
                        done.append(summary(*current))
                    found = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
                    # numbers: least turn, greatest turn, how many different ones.
                    rows, numbers, seen, before = [], [], set(), None
                    current = conv_id, rows, found, numbers
                if turn is not None and not numbers:
                    numbers += [turn, turn, 1]
                elif turn is not None and turn != numbers[1]:
                    numbers[1:] = turn, numbers[2] + 1
                initial = role[:1]
                found["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                row = initial if initial in _AFTER else _UNKNOWN
                if not last:
                    found["blank"] += 1
                    row = _FAULTY
                elif (role, digest) in seen:
                    found["duplicate"] += 1
                    row = _FAULTY
                elif last not in ".!?":
                    found["truncated"] += 1
                    row = row.upper()
                seen.add((role, digest))
                rows.append(row)
            yield pa.RecordBatch.from_pylist(done, schema=arrow)
        if current:
            yield pa.RecordBatch.from_pylist([summary(*current)], schema=arrow)

    arrow = to_arrow_schema(schema)
    return _in_order(signs).mapInArrow(plan, schema)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Repaired rows (conv_id, position, edit, turn, role, text) from conversations
    whose first row holds the audit."""
    conv_id, audit, at, last, position = None, "", 0, NOTHING, 0

    def write(edit: str, turn: int | None, role: str, text: str) -> tuple:
        nonlocal last, position
        last = _AFTER[role[:1]]
        position += 1
        return conv_id, position, edit, turn, role, text

    def inserted() -> Iterator[tuple]:
        nonlocal at
        while audit[at:at + 1] == INSERT:
            at += 1
            yield write(INSERT, None, _NAMES[_NEXT[last]], "")

    for batch in batches:
        out = []
        for row_id, plan, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if plan is not None:
                out += inserted()
                conv_id, audit, at, last, position = row_id, plan, 0, NOTHING, 0
                continue
            out += inserted()
            edit = audit[at]
            at += 1
            if edit != DELETE:
                out.append(write(edit, turn, role if edit == KEEP else _NAMES[_NEXT[last]], text))
        yield out
    yield list(inserted())


def _with_audits(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The rows of each conversation in order, after a row with its audit."""
    rows = _readable(turns).withColumn("audit", F.lit(None).cast("string"))
    return _in_order(rows.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True),
                     F.col("audit").isNull()).select("conv_id", "audit", "turn", "role", "text")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The rows of all conversations after the edits of ``plans``, from
    :func:`plan_repairs`: conv_id, position from 1, edit (I, K or R), turn, role and
    text. Inserted rows have no turn and an empty text."""
    ordered = _with_audits(turns, plans)
    schema = T.StructType([
        ordered.schema["conv_id"], T.StructField("position", T.LongType()), T.StructField("edit", T.StringType()),
        *(ordered.schema[c] for c in ("turn", "role", "text"))])
    arrow = to_arrow_schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _repair(batches):
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, row)) for row in found], schema=arrow)

    return ordered.mapInArrow(rows, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """The plan of each conversation, and repaired_sha256: the hash of its repaired
    rows as ``role:text`` lines."""
    plans = written(plan_repairs(turns), "repairs")
    ordered = _with_audits(turns, plans)
    schema = T.StructType([ordered.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
    arrow = to_arrow_schema(schema)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, digest = None, None
        for found in _repair(batches):
            done = []
            for row_id, position, _, _, role, text in found:
                if position == 1:
                    if digest:
                        done.append({"conv_id": conv_id, "repaired_sha256": digest.hexdigest()})
                    conv_id, digest = row_id, hashlib.sha256()
                digest.update(f"{role}:{text}".encode() if position == 1 else f"\n{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist(done, schema=arrow)
        if digest:
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}], schema=arrow)

    # A conversation of which nothing is left has no repaired row.
    digests = ordered.mapInArrow(hashes, schema).withColumnRenamed("conv_id", "of")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
