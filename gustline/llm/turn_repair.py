"""Repair of conversations with turns that are missing, repeated, empty, cut off or in the wrong role.

A sound conversation has an optional system turn, then user and assistant turns in
alternation, ending with an assistant's.  The roles of such a conversation, as initials, are a string like
``uaua`` or ``sua``: one or two for each length.  A damaged conversation is aligned with every one of these
targets that can still win, by the Wagner-Fischer table of edit costs, and takes the cheapest
edits.  After Ukkonen, only the band of the table is filled in which a path can cost no more than the best target so far.
The edits of a target are traced back as a string of initials, its audit, and equal costs go to the least audit.

Turns are aligned in parts of ``PART`` turn numbers.  Nearly every conversation is one part.  Of a longer one,
only a letter for each turn is brought together, from which follow the state in which each part begins and what its end costs the
parts after it; its texts stay apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.llm.storage import stored

PART = 64
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3  # what edits cost, and a turn kept although it is cut off
NEVER = 1 << 40
SPACE = " \t\n\x0b\x0c\r"
NAMES = {"u": "user", "a": "assistant"}
# Where a conversation stands: at its start, or after a turn of the role.
START, SYSTEM, USER, ASSISTANT = range(4)
# What each state still lacks at the end, and what that costs.
ENDINGS = ("", "ua", "a", "")
END = tuple(INSERT * len(lacking) for lacking in ENDINGS)
FIRST_PART = -(1 << 63)  # that of turns without a number


@dataclass(frozen=True)
class Alignment:
    """The cheapest edits of some turns: cost (with what the state reached costs later), audit, roles left, state reached."""

    cost: int
    audit: str
    roles: str
    state: int


def _apart(more: int) -> int:
    """The least cost of making a sequence longer by so many turns, or shorter."""
    return more * INSERT if more > 0 else -more * DELETE


def _table(codes: str, target: str, most: int) -> list[list[int]] | None:
    """Costs of aligning what follows each turn with what follows each role of the target; None above ``most``."""
    n, m = len(codes), len(target)
    band = [d for d in range(-n, m + 1) if _apart(d) + _apart(m - n - d) <= most]
    if not band:
        return None
    low, high = band[0], band[-1]
    table = [[NEVER] * (m + 2) for _ in range(n + 1)]
    table[n][m] = 0
    for i in range(n - 1, -1, -1):
        code, row, below = codes[i], table[i], table[i + 1]
        role, cut_off = code.lower(), CUT_OFF if code.isupper() else 0
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            cost = below[j] + DELETE
            if j < m:
                if target[j] != "s":
                    cost = min(cost, row[j + 1] + INSERT)
                if code != "x" and (role == target[j] or target[j] != "s"):
                    cost = min(cost, below[j + 1] + cut_off + (0 if role == target[j] else REROLE))
            row[j] = cost
    return table if table[0][0] <= most else None


def _trace(codes: str, target: str, table: list[list[int]]) -> str:
    """The least audit among the cheapest ones: at each step the first letter that keeps to the least cost."""
    i = j = 0
    audit = []
    while i < len(codes):
        here, next_row = table[i][j], table[i + 1]
        if next_row[j] + DELETE == here:
            audit.append("D")
            i += 1
        elif j < len(target) and target[j] != "s" and table[i][j + 1] + INSERT == here:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if codes[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return "".join(audit)


def _targets(state: int, length: int) -> Iterator[tuple[str, int]]:
    """The role strings of a length that may follow a state, and the states that they lead to."""
    alternating = ("au" if state == USER else "ua") * (length // 2 + 1)
    options = [alternating[:length]] + ([("s" + alternating)[:length]] if state == START and length else [])
    for roles in options:
        yield roles, "sua".index(roles[-1]) + 1 if roles else state


@lru_cache(maxsize=1 << 15)
def align(codes: str, state: int = START, after: tuple[int, ...] = END) -> Alignment:
    """The cheapest edits that let turns follow a state.

    ``codes`` has a letter for each turn: its role's initial, or ``o`` for another role, as a capital if the
    turn is cut off, or ``x`` if it has to go.  ``after`` is what it costs to go on from each state.
    Edits end with the last turn; what is added after it belongs to what follows.
    """
    usable = len(codes) - codes.count("x")
    best = Alignment(NEVER, "", "", state)
    for away in range(2 * len(codes) + 2):
        lengths = {usable - away, usable + away}
        if all(_apart(n - usable) + DELETE * codes.count("x") > best.cost for n in lengths if n >= 0):
            break
        for length in sorted(n for n in lengths if n >= 0):
            for roles, reached in _targets(state, length):
                table = _table(codes, roles, best.cost - after[reached])
                if table:
                    found = Alignment(table[0][0] + after[reached], _trace(codes, roles, table), roles, reached)
                    best = min(best, found, key=lambda a: (a.cost, a.audit))
    return best


def through_parts(codes: list[str]) -> list[tuple[int, tuple[int, ...]]]:
    """For the parts of one conversation: the state in which each begins, and what the states at its end cost later."""
    after = [END]
    for part in reversed(codes[1:]):
        after.append(tuple(align(part, state, after[-1]).cost for state in range(4)))
    after.reverse()
    states = [START]
    for part, later in zip(codes[:-1], after):
        states.append(align(part, states[-1], later).state)
    return list(zip(states, after))


def turn_codes(roles: list[str], texts: list[str], known: list[bool]) -> tuple[str, list[int]]:
    """A letter for each turn, as ``align`` takes them, and how many are blank, repeated and cut off.

    ``known`` marks turns that an earlier part of the conversation holds already.
    """
    seen, codes, faults = set(), [], [0, 0, 0]
    for role, text, earlier in zip(roles, texts, known):
        body = text.rstrip(SPACE)
        if not body or earlier or (role, text) in seen:
            faults[1 if body else 0] += 1
            codes.append("x")
            continue
        seen.add((role, text))
        code = role[:1] if role[:1] in ("s", "u", "a") else "o"
        if body[-1] not in ".!?":
            faults[2] += 1
            code = code.upper()
        codes.append(code)
    return "".join(codes), faults


def edited(roles: list[str], texts: list[str], audit: str, wanted: str) -> tuple[list[str], list[str]]:
    """The turns after the edits of an audit; ``wanted`` has the initials of the roles that are left."""
    out, turns, left = ([], []), iter(zip(roles, texts)), iter(wanted)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            initial = next(left)
            out[0].append(role if edit == "K" else NAMES[initial])
            out[1].append(text)
    return out


TURNS = "array<struct<turn:bigint,role:string,text:string,known:boolean>>"
REPAIRED = (
    "distinct_turns bigint, first_turn bigint, last_turn bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, begins string, ends string, repaired array<struct<role:string,text:string>>"
)


def _columns(batch: pa.RecordBatch) -> Iterator[tuple[list, list, list, list]]:
    """The turn numbers, roles, texts and marks of each row's turns."""
    turns = batch.column("turns")
    fields = [turns.flatten().field(name).to_pylist() for name in ("turn", "role", "text", "known")]
    ends = np.cumsum(turns.value_lengths().to_numpy()).tolist()
    for lo, hi in zip([0, *ends], ends):
        yield tuple(f[lo:hi] for f in fields)


def _repair_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for lo in range(0, whole.num_rows, 500):
            batch = whole.slice(lo, 500)
            rows, roles_left, texts_left, offsets = [], [], [], [0]
            places = zip(*(batch.column(c).to_pylist() for c in ("state", "after", "last")))
            for (turns, roles, texts, known), (state, after, last) in zip(_columns(batch), places):
                codes, faults = turn_codes(roles, texts, known)
                found = align(codes, state, tuple(after))
                ending = ENDINGS[found.state] if last else ""
                audit, initials = found.audit + "I" * len(ending), [r[:1] for r in roles]
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                left = edited(roles, texts, audit, found.roles + ending)
                roles_left += left[0]
                texts_left += left[1]
                offsets.append(len(roles_left))
                numbers = {t for t in turns if t is not None}
                cost = found.cost - after[found.state] + INSERT * len(ending)
                rows.append((len(numbers), min(numbers, default=None), max(numbers, default=None), *faults, illegal, cost, audit, initials[0], initials[-1]))
            repaired = pa.StructArray.from_arrays([pa.array(roles_left, pa.string()), pa.array(texts_left, pa.string())], names=["role", "text"])
            own = [pa.array(c, t) for c, t in zip(zip(*rows), schema.types[2:])] + [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), repaired)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("part"), *own], names=schema.names)


def _repair(parts: DataFrame) -> DataFrame:
    """Repairs parts (conv_id, part, turns, state, after, last)."""
    from pyspark.sql.pandas.types import to_arrow_schema

    kind = T.StructType([parts.schema["conv_id"], parts.schema["part"]])
    schema = to_arrow_schema(T.StructType([*kind, *T.StructType.fromDDL(REPAIRED)]))
    return parts.mapInArrow(lambda batches: _repair_batches(batches, schema), T.StructType([*kind, *T.StructType.fromDDL(REPAIRED)]))


def _gathered(rows: DataFrame) -> DataFrame:
    """Rows of turns as one row for each part, in order: turns without a number first, equal numbers by role and text."""
    return rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "known"))).alias("turns"))


def _long_parts(rows: DataFrame) -> DataFrame:
    """The parts of conversations that have several, each with the state in which it begins and what follows it."""
    key = F.xxhash64("role", "text").alias("key")
    firsts = rows.groupBy(F.col("conv_id").alias("of"), key).agg(F.min("part").alias("first_part"))
    marked = rows.withColumn("hash", F.xxhash64("role", "text")).join(firsts, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("key")))
    parts = stored(_gathered(marked.withColumn("known", F.col("part") > F.col("first_part"))), "long-conversations")

    @F.pandas_udf("string")
    def codes(turns):
        import pandas as pd

        return pd.Series([turn_codes(*zip(*[(t["role"], t["text"], t["known"]) for t in some]))[0] for some in turns])

    @F.pandas_udf("array<struct<state:int,after:array<bigint>>>")
    def placed(letters):
        import pandas as pd

        return pd.Series([[{"state": s, "after": list(a)} for s, a in through_parts(list(some))] for some in letters])

    lettered = parts.select("conv_id", "part", codes("turns").alias("codes"))
    ordered = lettered.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "codes"))).alias("parts"))
    states = ordered.select(F.col("conv_id").alias("of"), F.col("parts.part").alias("numbers"), placed("parts.codes").alias("states"))
    each = states.select("of", F.element_at("numbers", -1).alias("last_part"), F.explode(F.arrays_zip("numbers", "states")).alias("at"))
    each = stored(each.select("of", "last_part", F.col("at.numbers").alias("number"), F.col("at.states.state").alias("state"), F.col("at.states.after").alias("after")), "part-states")
    found = parts.join(each, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("number")))
    return found.select("conv_id", "part", "turns", "state", "after", (F.col("part") == F.col("last_part")).alias("last"))


def _repaired_parts(conversations: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Repaired conversations of one part, and the repaired parts of longer ones, if there are any."""
    blank = F.lit(" ")
    part = F.coalesce(F.floor(F.col("turn") / PART).cast("long"), F.lit(FIRST_PART)).alias("part")
    rows = conversations.select("conv_id", part, F.col("turn").cast("long").alias("turn"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    rows = rows.withColumn("known", F.lit(False))
    long = stored(rows.groupBy(F.col("conv_id").alias("long")).agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b").select("long"), "long-ids")
    any_long, is_long = not long.isEmpty(), F.col("conv_id").eqNullSafe(F.col("long"))
    short = rows.join(long, is_long, "left_anti") if any_long else rows
    alone = _gathered(short).select("conv_id", "part", "turns", F.lit(START).alias("state"), F.array(*map(F.lit, END)).cast("array<bigint>").alias("after"), F.lit(True).alias("last"))
    return _repair(alone), _repair(_long_parts(rows.join(long, is_long, "left_semi"))) if any_long else None


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns of conversations (conv_id, turn, role, text) after repair: conv_id, part, place, role, text.

    Turns are in order by part and place.  A null role or text is taken as a space, so the turn is
    removed as blank or gets another role.  Repeated rows are repeated turns, of which the first stays.  Conversations of which nothing is left have no rows.
    """
    short, long = _repaired_parts(conversations)
    parts = short.unionAll(long) if long else short
    return parts.select("conv_id", "part", F.posexplode("repaired").alias("place", "turn")).select("conv_id", "part", "place", "turn.role", "turn.text")


COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")


def repair_reports(conversations: DataFrame) -> DataFrame:
    """For each conversation its faults, the cheapest repair, its cost, and a checksum of what is left.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbouring turns
    whose roles may not follow each other, and ``audit`` has a letter for each edit: Keep, Rerole, Delete, Insert.
    ``repaired_sha256`` is that of the lines ``role:text``.  Rows are read as ``repaired_turns`` reads them.
    """
    short, long = _repaired_parts(conversations)
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("distinct_turns"), F.lit(0)).alias("gaps")
    reports = short.select("conv_id", gaps, *COUNTS, "audit", F.sha2(lines, 256).alias("repaired_sha256"))
    if not long:
        return reports
    # A checksum has to read a conversation in order: its parts pass through one task, which holds one at a time.
    rows = long.withColumn("lines", F.when(F.size("repaired") > 0, lines)).drop("repaired")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    names = reports.schema.names

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, types = None, None, None

        def report() -> pa.RecordBatch:
            gaps = 0 if now["last_turn"] is None else now["last_turn"] - now["first_turn"] + 1 - now["distinct_turns"]
            values = [now["conv_id"], gaps, *[now[c] for c in COUNTS], "".join(now["audit"]), digest.hexdigest()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=names)

        for batch in batches:
            types = [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
            for row in batch.to_pylist():
                if now is None or row["conv_id"] != now["conv_id"]:
                    if now is not None:
                        yield report()
                    now, digest, written = row | {"audit": [row["audit"]]}, hashlib.sha256(), False
                else:
                    for c in (*COUNTS, "distinct_turns"):
                        now[c] += row[c]
                    now["illegal"] += now["ends"] + row["begins"] not in ("su", "ua", "au")
                    now["audit"].append(row["audit"])
                    now["first_turn"] = row["first_turn"] if now["first_turn"] is None else now["first_turn"]
                    now["last_turn"], now["ends"] = row["last_turn"], row["ends"]
                if row["lines"] is not None:
                    digest.update(("\n" * written + row["lines"]).encode())
                    written = True
        if now is not None:
            yield report()

    return reports.unionAll(ordered.mapInArrow(joined, reports.schema))
