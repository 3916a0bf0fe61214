"""Repair of conversations against a search over all edits; all turns are made up for the test."""

import hashlib
import random
import re
from functools import cache

import pytest

from gustline.llm import turn_repair

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """Cost, audit and turns of the best repair of (role, text) pairs, from all ways to edit one turn after another."""
    seen, must_go = set(), []
    for role, text in turns:
        must_go.append(not text.strip(" \t\n\x0b\x0c\r") or (role, text) in seen)
        seen.add((role, text))

    @cache
    def best(i, state, inserted=0):  # states: "" at the start, or the last role's initial
        options = []
        following = "a" if state == "u" else "u"
        if i == len(turns):
            if state in ("", "a"):
                return 0, "", ()
        else:
            role, text = turns[i]
            cost, audit, left = best(i + 1, state)
            options.append((cost + 4, "D" + audit, left))
            if not must_go[i]:
                cut_off = 3 * (text.rstrip(" \t\n\x0b\x0c\r")[-1] not in ".!?")
                if role[:1] == following or role[:1] == "s" and state == "":
                    cost, audit, left = best(i + 1, role[:1])
                    options.append((cost + cut_off, "K" + audit, ((role, text), *left)))
                else:
                    cost, audit, left = best(i + 1, following)
                    options.append((cost + 3 + cut_off, "R" + audit, ((turn_repair.NAMES[following], text), *left)))
        if inserted < 3:  # more in a row never helps
            cost, audit, left = best(i, following, inserted + 1)
            options.append((cost + 3, "I" + audit, ((turn_repair.NAMES[following], ""), *left)))
        return min(options, default=(10**9, "", ()))

    return best(0, "")


def made_up(rng, n):
    roles, ends = ["system", "user", "assistant", "user", "assistant", "tool", " "], [".", "!", "? ", "", ".\n"]
    turns = []
    for i in range(n):
        role = ("user", "assistant")[i % 2] if rng.random() < 0.6 else rng.choice(roles)
        turns.append((role, rng.choice(["", " ", "a."]) if rng.random() < 0.2 else f"t{i}{rng.choice(ends)}"))
    return turns


def report(turns):
    cost, audit, left = cheapest(turns)
    return cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()


def test_alignment_matches_all_ways_to_edit():
    rng = random.Random(4)
    for n in [1, 2, 3, 4, 5, 6, 7, 8] * 40:
        turns = made_up(rng, n)
        roles, texts = map(list, zip(*turns))
        codes, _ = turn_repair.turn_codes(roles, texts, [False] * n)
        found = turn_repair.align(codes)
        ending = turn_repair.ENDINGS[found.state]
        left = turn_repair.edited(roles, texts, found.audit + "I" * len(ending), found.roles + ending)
        cost, audit, want = cheapest(turns)
        assert (found.cost, found.audit + "I" * len(ending), tuple(zip(*left))) == (cost, audit, want), turns
        assert SOUND.fullmatch("".join(r[:1] for r in left[0]))


@pytest.mark.parametrize("size", [1, 2, 5])
def test_parts_of_a_conversation_join_to_the_best_repair(size):
    rng = random.Random(size)
    for _ in range(150):
        codes = "".join(rng.choice("uauauauaUAsxoO") for _ in range(12))
        parts = [codes[i : i + size] for i in range(0, 12, size)]
        found = [turn_repair.align(part, state, after) for part, (state, after) in zip(parts, turn_repair.through_parts(parts))]
        whole = turn_repair.align(codes)
        assert ("".join(f.audit for f in found), "".join(f.roles for f in found)) == (whole.audit, whole.roles)


def test_reports_of_short_and_long_conversations(spark):
    rng, rows, want = random.Random(9), [], {}
    for conv_id, n in enumerate([1, 2, 3, 5, 8, 150, 200]):
        turns = made_up(rng, n)
        numbers = [3 * i for i in range(n)]
        rows += [(conv_id, t, r if r != " " else None, x if x != " " else None, 1) for t, (r, x) in zip(numbers, turns)]
        pairs = ["".join(r[:1] for r, _ in two) for two in zip(turns, turns[1:])]
        want[conv_id] = (2 * (n - 1), sum(p not in ("su", "ua", "au") for p in pairs), *report(turns))
    rows += [(None, None, "user", "Hello.", 1), (None, 70, "assistant", "Yes.", 1), (None, 5, "user", "Hello.", 1)]  # a repeated turn in another part
    want[None] = (64, 1, 4, "KDK", hashlib.sha256(b"user:Hello.\nassistant:Yes.").hexdigest())
    rng.shuffle(rows)
    told = turn_repair.repair_reports(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, cost int")).collect()
    assert {r["conv_id"]: (r["gaps"], r["illegal"], r["cost"], r["audit"], r["repaired_sha256"]) for r in told} == want


def test_repaired_turns_and_empty_tables(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    turns = [(1, 0, "user", "Hello."), (1, 0, "user", "Hello."), (1, 1, "user", "And?"), (2, 0, None, None), (3, None, "user", "One."), (3, 1, "assistant", "Two" + " long" * 20_000 + ".")]
    left = turn_repair.repaired_turns(spark.createDataFrame(turns, schema)).orderBy("conv_id", "part", "place").collect()
    assert [(r["conv_id"], r["role"], r["text"][:6]) for r in left] == [(1, "user", "Hello."), (1, "assistant", "And?"), (3, "user", "One."), (3, "assistant", "Two lo")]
    empty = spark.createDataFrame([], schema)
    assert turn_repair.repaired_turns(empty).count() == turn_repair.repair_reports(empty).count() == 0
