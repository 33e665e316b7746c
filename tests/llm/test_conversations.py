"""Repaired conversations against trying every way to edit them.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from cartcast.llm import conversations as repair

SCHEMA = "conv_id long, turn long, role string, text string, at long, fault int"


def _cheapest(turns):
    """(cost, audit, repaired turns) by trying all edits; ``turns`` has (role, text, fault)."""
    best = []

    def go(left, cost, audit, out):
        if best and cost > best[0][0] or len(re.findall("I", audit)) > 4:
            return
        if not re.fullmatch("(s|s?(ua)*u?)?", "".join(r[0] for r, _ in out)):
            return
        if not left and re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in out)):
            best[:] = [min([*best, (cost, audit, out)], key=lambda b: b[:2])]
        if left:
            (role, text, fault), rest = left[0], left[1:]
            if fault not in "bd":
                more = 3 * (fault == "t")
                go(rest, cost + more, audit + "K", [*out, (role, text)])
                for new in ("user", "assistant"):
                    go(rest, cost + 3 + more, audit + "R", [*out, (new, text)])
            go(rest, cost + 4, audit + "D", out)
        for new in ("user", "assistant"):
            go(left, cost + 3, audit + "I", [*out, (new, "")])

    go(turns, 0, "", [])
    return best[0]


def _faults(turns):
    seen, found = set(), []
    for role, text in turns:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        found.append("b" if not visible else "d" if (role, text) in seen else "t" if visible[-1] not in ".!?" else "-")
        seen.add((role, text))
    return found


def test_repairs_are_the_cheapest_of_all(spark):
    random.seed(1)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Yes.", "No!", "Well", " \n", "", None, "Why? ", "Ünd 1."]
    rows = []
    for conv in range(400):
        turns = random.choices([None, 0, 1, 2, 3, 7], k=random.randint(1, 5))
        rows += [(conv, t, random.choice(roles), random.choice(texts), 5, None) for t in turns]
    rows += [(400, 1, "user", "Hello.", 1, 1)] * 3 + [(None, 1, "user", "Hello.", 1, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r.conv_id: r for r in repair.repair_report(docs).collect()}
    assert sorted(found) == list(range(401))
    for conv, r in found.items():
        own = sorted(((t is not None, t or 0, role or " ", " " if text is None else text)
                      for c, t, role, text, _, _ in rows if c == conv))
        plain = [(role, text) for _, _, role, text in own]
        faults = _faults(plain)
        cost, audit, out = _cheapest([(role, text, f) for (role, text), f in zip(plain, faults, strict=True)])
        known = [t for there, t, _, _ in own if there]
        gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
        illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(plain, plain[1:]))
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) == (
            gaps, *(faults.count(f) for f in "bdt"), illegal), plain
        assert (r.cost, r.audit) == (cost, audit), plain
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest(), (plain, audit)


@pytest.mark.parametrize("short", [1, 4])
def test_spans_can_be_halved_anywhere(short):
    random.seed(2)
    for _ in range(300):
        roles, faults = ("".join(random.choices(letters, k=9)) for letters in ("sssuuuuaaaax", "----tbd"))
        cut = random.randint(1, 8)
        parts = [repair.span_cell(roles[:cut], faults[:cut]), repair.span_cell(roles[cut:], faults[cut:])]
        assert repair.best_edits(parts) == repair.best_edits([repair.span_cell(roles, faults, short)])


def test_a_very_long_conversation_is_parsed_in_parts(spark):
    turns = spark.range(6000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat(F.lit("Turn "), "id", F.lit(".")).alias("text"))
    checked = repair.checked_turns(turns.where("turn != 3001"))
    (plan,) = repair.repair_plan(checked, most_turns=100).collect()
    assert (plan.gaps, plan.illegal, plan.cost, plan.audit) == (1, 1, 3, "K" * 3001 + "I" + "K" * 2998)
    assert repair.repaired_turns(checked, repair.repair_plan(checked)).where("edit = 'I'").select("step", "role", "text").collect() == [
        (3001, "assistant", "")]


def test_no_conversations_give_no_repairs(spark):
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
