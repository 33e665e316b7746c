"""Repair of conversations whose turns are missing, doubled, empty, cut short or in the wrong role.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  The repair grammar is in Chomsky normal form: a symbol ``(p, q)`` stands for
turns that take that pattern from state p to state q, and is either one edited turn or two
symbols ``(p, r) (r, q)``.  A chart cell of a span of turns holds the cheapest edits for every
symbol, as (cost, audit), where the audit has one letter for each edit.  Missing turns may be
inserted before any turn and at the end: the insertion closure of the grammar.  Cells are
combined bottom-up by span length.  As a symbol is its two states, every way to halve a span
derives the same symbols, so one way is enough and a chart has two cells a turn.

Edits: Keep costs 0, Rerole (to user or assistant) 3, Delete 4, Insert an empty turn 3; an
unfinished turn that stays costs 3 more.  Empty and repeated turns must go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.numbering import numbered
from cartcast.llm.tables import stored

#: The pattern's steps: start, after system, after user, after assistant.  It may end in the first and the last.
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
FINAL = (0, 3)
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3

Cell = dict[tuple[int, int], tuple[int, str]]


def _cheapest(options: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    """The cheapest edits of each symbol, ties to the smallest audit.

    Equally dear edits of the same turns are never the start of one another (one has more
    insertions, which cost), so the smallest audit of a span is part of the smallest whole.
    """
    cell: Cell = {}
    for symbol, edits in options:
        if symbol not in cell or edits < cell[symbol]:
            cell[symbol] = edits
    return cell


def combined(left: Cell, right: Cell) -> Cell:
    return _cheapest(((p, q), (cost + more, audit + rest))
                     for (p, r), (cost, audit) in left.items() for (s, q), (more, rest) in right.items() if r == s)


def _inserted() -> Cell:
    """Nothing, or any number of inserted turns."""
    step = {(p, q): (INSERT, "I") for (p, role), q in STEPS.items() if role != "s"}
    nothing = {(p, p): (0, "") for p in range(4)}
    one = _cheapest([*nothing.items(), *step.items()])
    return combined(combined(one, one), one)


INSERTED = _inserted()


@lru_cache(maxsize=256)
def turn_cell(role: str, fault: str) -> Cell:
    """Edits of one turn, with insertions before it; ``role`` is its initial, ``fault`` one of ``FAULTS`` or ``-``."""
    options = [((p, p), (DELETE, "D")) for p in range(4)]
    if fault not in "bd":
        more = UNFINISHED if fault == "t" else 0
        options += [((p, q), (more, "K")) for (p, own), q in STEPS.items() if own == role]
        options += [((p, q), (REROLE + more, "R")) for (p, own), q in STEPS.items() if own != "s"]
    return combined(INSERTED, _cheapest(options))


@lru_cache(maxsize=20_000)
def _short_span(roles: str, faults: str) -> Cell:
    if len(roles) == 1:
        return turn_cell(roles, faults)
    half = (len(roles) + 1) // 2
    return combined(_short_span(roles[:half], faults[:half]), _short_span(roles[half:], faults[half:]))


def span_cell(roles: str, faults: str, short: int = 4) -> Cell:
    """The chart's top cell over some turns, given their roles' initials and their faults."""
    cells = [_short_span(roles[i:i + short], faults[i:i + short]) for i in range(0, len(roles), short)]
    while len(cells) > 1:
        cells = [combined(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


def best_edits(cells: list[Cell]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of neighbouring spans that make up a conversation."""
    whole = reduce(combined, [*cells, INSERTED])
    return min(whole[0, q] for q in FINAL if (0, q) in whole)


SPAN = "array<struct<from:int,to:int,cost:bigint,audit:string>>"


def _spans(turns: DataFrame, most_turns: int) -> DataFrame:
    """Top cells and illegal neighbours of runs of at most ``most_turns`` turns."""
    own = F.sort_array(F.collect_list(F.struct("at", "initial", "fault")))
    runs = turns.groupBy("conv_id", F.floor(F.col("at") / most_turns).alias("run")).agg(own.alias("own")).select(
        "conv_id", "run", F.array_join("own.initial", "").alias("roles"), F.array_join("own.fault", "").alias("faults"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
        for batch in batches:
            roles, faults = batch.column("roles").to_pylist(), batch.column("faults").to_pylist()
            cells = [[{"from": p, "to": q, "cost": cost, "audit": audit} for (p, q), (cost, audit) in span_cell(r, f).items()]
                     for r, f in zip(roles, faults, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(cells, cell)], names=["conv_id", "run", "roles", "cell"])

    return runs.mapInArrow(parse, f"conv_id bigint, run bigint, roles string, cell {SPAN}")


def _edits(spans: DataFrame) -> DataFrame:
    """conv_id, roles (initials of all turns), cost and audit of every conversation."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [best_edits([{(c["from"], c["to"]): (c["cost"], c["audit"]) for c in run["cell"]} for run in runs])
                     for runs in batch.column("runs").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string()),
                 pa.array(["".join(run["roles"] for run in runs) for runs in batch.column("runs").to_pylist()], pa.string())],
                names=["conv_id", "cost", "audit", "roles"])

    runs = spans.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("run", "roles", "cell"))).alias("runs"))
    return runs.mapInArrow(join, "conv_id bigint, cost bigint, audit string, roles string")


def checked_turns(turns: DataFrame) -> DataFrame:
    """Stored turns in order: conv_id, at (0, 1, ...), turn, role, text, initial and fault.

    Null roles and texts count as one space; turns of no conversation (null) are left out.  Turns stand by ``turn``, nulls first, and then by
    role and text.  fault: ``b`` no visible letter, ``d`` role and text seen earlier in the
    conversation, ``t`` the last visible letter ends no sentence, ``-`` none.
    """
    space = F.lit(" ")
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
        F.coalesce(F.col("role").cast("string"), space).alias("role"),
        F.coalesce(F.col("text").cast("string"), space).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    # A range of the order is a task's work, so a very long conversation is spread over several.
    ranged = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id())
                    .withColumn("bucket", F.spark_partition_id()), "conversations-ordered")
    placed = stored(numbered(ranged, ["conv_id"], "bucket", [F.col("place")], "at")
                    .select("conv_id", "at", "turn", "role", "text", F.md5("text").alias("digest")), "conversations-placed")
    same = ["conv_id", "role", "digest"]
    seen = placed.groupBy(*same).agg(F.min("at").alias("first"), F.count("*").alias("times")).where("times > 1")
    last = F.right(F.rtrim(F.col("text"), F.lit(" \t\n\x0b\f\r")), F.lit(1))
    fault = (F.when(last == "", "b").when(F.col("at") > F.col("first"), "d")
             .when(~last.isin(".", "!", "?"), "t").otherwise("-"))
    initial = F.substring("role", 1, 1)
    return stored(placed.join(seen, same, "left").select(
        "conv_id", "at", "turn", "role", "text", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        fault.alias("fault")), "conversations-checked")


def repair_plan(checked: DataFrame, most_turns: int = 2048) -> DataFrame:
    """One row per conversation of :func:`checked_turns`: gaps, blank, duplicate, truncated, illegal, cost and audit.

    gaps: numbers missing between the smallest and the largest turn; illegal: neighbours whose
    roles may not follow each other; audit: the first letters of the edits in order.
    """
    missing = F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")
    faults = checked.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")])
    followers = F.expr("filter(sequence(1, length(roles) - 1), i -> substring(roles, i, 2) not in ('su', 'ua', 'au'))")
    illegal = F.when(F.length("roles") > 1, F.size(followers)).otherwise(0).cast("bigint")
    return faults.join(_edits(_spans(checked, most_turns)), "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", illegal.alias("illegal"), "cost", "audit")


def repaired_turns(checked: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, step (place in the audit), edit, role and text.

    The k-th edit other than an insertion belongs to the k-th turn; an inserted turn has an empty text.
    """

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv_id, audit, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                at = said = 0
                rows = []
                for step, edit in enumerate(audit):
                    if edit != "D":
                        # A kept system turn can only be the first; behind it user and assistant take turns.
                        rows.append((step, edit, None if edit == "I" else at, ("user", "assistant")[(said + first) % 2]))
                        said += 1
                    at += edit != "I"
                if rows:
                    columns = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([conv_id] * len(rows), pa.int64()),
                         *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.string()), strict=True))],
                        names=["conv_id", "step", "edit", "at", "new_role"])

    # A kept system turn stands first in the result: it is the first turn not deleted, and no insertion comes before it.
    first_kept = F.length(F.regexp_extract("audit", "^(D*)K", 1)).cast("bigint")
    opening = plan.where(F.col("audit").rlike("^D*K")).select("conv_id", first_kept.alias("at")).join(
        checked.where("initial = 's'").select("conv_id", "at"), ["conv_id", "at"]).select("conv_id", F.lit(1).alias("system"))
    listed = plan.join(opening, "conv_id", "left").select("conv_id", "audit", F.coalesce("system", F.lit(0)).alias("system"))
    edits = listed.mapInArrow(steps, "conv_id bigint, step bigint, edit string, at bigint, new_role string")
    return edits.join(checked.select("conv_id", "at", "role", "text"), ["conv_id", "at"], "left").select(
        "conv_id", "step", "edit", F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def digests(turns: DataFrame, order: str, line: Column) -> DataFrame:
    """conv_id and sha256 of its newline-joined lines, in order, without holding a whole conversation."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(conv_id: int | None, state) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"conv_id": pa.array([conv_id], pa.int64()), "sha256": [state.hexdigest()]})

        current, state = None, None
        for batch in batches:
            done: dict[str, list] = {"conv_id": [], "sha256": []}
            for conv_id, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if state is None or conv_id != current:
                    if state is not None:
                        done["conv_id"].append(current)
                        done["sha256"].append(state.hexdigest())
                    current, state = conv_id, hashlib.sha256(own.encode())
                else:
                    state.update(f"\n{own}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(done["conv_id"], pa.int64()), pa.array(done["sha256"], pa.string())],
                                             names=["conv_id", "sha256"])
        if state is not None:
            yield row(current, state)

    rows = turns.select("conv_id", order, line.alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", order)
    return rows.select("conv_id", "line").mapInArrow(digest, "conv_id bigint, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The plan of every conversation of ``turns`` (conv_id, turn, role, text) and a checksum of its repaired turns.

    A conversation of which nothing is left has the checksum of an empty text.  Other columns
    are left out, and an empty table gives an empty one.
    """
    checked = checked_turns(turns)
    plan = stored(repair_plan(checked), "conversations-plan")
    sums = digests(repaired_turns(checked, plan), "step", F.concat_ws(":", "role", "text"))
    return plan.join(sums, "conv_id", "left").select(
        *plan.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
