"""Cheapest repair of broken conversations, by a dynamic program with checkpoints.

A sound conversation alternates between user and assistant, starts with the user, possibly after one
system turn, and ends with the assistant. A repair keeps each turn (free), gives it another role (3), or
deletes it (4), and inserts turns without text (3). Blank turns and repetitions of an earlier turn must go;
a turn that stays although its end is cut off costs 3 more. Among the cheapest repairs, the one whose
initials (D, I, K, R) come first in the alphabet is chosen.

What a repair still costs depends only on the turns ahead and on the last role so far: four numbers,
the state costs. They are computed backwards, but stored only at checkpoints, about as many as there are turns
between two of them. Then each block between checkpoints is computed again while the repair is
walked forward. Blocks are separate rows, so a conversation of any length is spread over
tasks: first each block tells how it turns the costs behind it into those in front, then all walk forward at
once from every role, and one short pass per conversation joins the walks.

Roles count by their initials (s, u, a). Turns are ordered by number (NULL first), then role and text.
Defined results: a NULL text is blank; a turn with a NULL or unknown role is deleted or gets another; rows
without a conversation id form one conversation; repeated rows are repetitions; no rows give no rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viaduct.llm.files import stored

RELABEL, INSERT, DELETE, CUT_OFF = 3, 3, 4, 3
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn. What may follow, and where that leads.
START, SYSTEM, USER, ASSISTANT = range(4)
MISSING = ("u", "u", "a", "u")
AFTER_MISSING = (USER, USER, ASSISTANT, USER)
NEVER = 1 << 60
#: State costs after the last turn, before missing turns are inserted.
SOUND_END = (0, NEVER, NEVER, 0)
#: Blocks have at least so many turns.
LEAST_BLOCK = 1024

BLANK = r"^[ \x09-\x0D]*\z"
SENTENCE_END = r"[.!?][ \x09-\x0D]*\z"


def _kept(state: int, turn: str) -> int | None:
    """The state after an unchanged turn, or None if it may not follow."""
    role = turn.lower()
    if role == MISSING[state]:
        return AFTER_MISSING[state]
    return SYSTEM if role == "s" and state == START else None


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(c, INSERT + costs[AFTER_MISSING[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


def _before(turn: str, ahead: tuple[int, ...]) -> tuple[int, ...]:
    """State costs in front of a turn, from those behind it. Turns are role initials, upper-case if cut off, or '-' if they must go."""
    costs = [DELETE + c for c in ahead]
    if turn != "-":
        extra = CUT_OFF if turn.isupper() else 0
        for state in range(4):
            kept = _kept(state, turn)
            costs[state] = min(costs[state], RELABEL + extra + ahead[AFTER_MISSING[state]], NEVER if kept is None else extra + ahead[kept])
    return _with_inserts(costs)


def _in_front(turns: str, ahead: tuple[int, ...]) -> list[tuple[int, ...]]:
    """State costs in front of every turn of a block and behind the last one."""
    costs = [ahead]
    for turn in reversed(turns):
        costs.append(_before(turn, costs[-1]))
    return costs[::-1]


@lru_cache(maxsize=1 << 14)
def block_costs(turns: str) -> list[int]:
    """For every state behind the block, the state costs in front of it: 16 numbers."""
    ends = [tuple(0 if s == end else NEVER for s in range(4)) for end in range(4)]
    return [min(c, NEVER) for end in ends for c in _in_front(turns, end)[0]]


def checkpoints(blocks: list[list[int]]) -> list[tuple[int, ...]]:
    """The state costs behind each block of a conversation, and those in front of the first."""
    costs = [_with_inserts(list(SOUND_END))]
    for block in reversed(blocks):
        costs.append(tuple(min(block[4 * end + s] + costs[-1][end] for end in range(4)) for s in range(4)))
    return costs[::-1]


@lru_cache(maxsize=1 << 14)
def walk(turns: str, ahead: tuple[int, ...], state: int) -> tuple[list[str], list[str], int]:
    """The first of the cheapest edits from ``state`` on: for each turn its edits (inserts before it, then its own), their roles, and the last state."""
    costs, edits, roles = _in_front(turns, ahead), [], []
    for i, turn in enumerate(turns):
        edit = role = ""
        behind = costs[i + 1]
        while True:
            left, missing = costs[i][state], AFTER_MISSING[state]
            if left == DELETE + behind[state]:
                edit, role = edit + "D", role + "-"
                break
            if left == INSERT + costs[i][missing]:
                edit, role, state = edit + "I", role + MISSING[state], missing
                continue
            kept = _kept(state, turn)
            if kept is not None and left == behind[kept] + (CUT_OFF if turn.isupper() else 0):
                edit, role, state = edit + "K", role + turn.lower(), kept
            else:
                edit, role, state = edit + "R", role + MISSING[state], missing
            break
        edits.append(edit)
        roles.append(role)
    return edits, roles, state


LONGS, STRINGS = pa.list_(pa.int64()), pa.list_(pa.string())
#: What the functions below return, for Spark and for Arrow.
COSTS = "array<bigint>", LONGS
PLAN = (
    "struct<cost:bigint,runs:array<struct<run:bigint,ahead:array<bigint>>>>",
    pa.struct([("cost", pa.int64()), ("runs", pa.list_(pa.struct([("run", pa.int64()), ("ahead", LONGS)])))]),
)
WALKS = (
    "array<struct<edits:array<string>,roles:array<string>,state:int>>",
    pa.list_(pa.struct([("edits", STRINGS), ("roles", STRINGS), ("state", pa.int32())])),
)
CHOSEN = (
    "array<struct<run:bigint,edits:array<string>,roles:array<string>>>",
    pa.list_(pa.struct([("run", pa.int64()), ("edits", STRINGS), ("roles", STRINGS)])),
)


def _mapped(function: Callable, column: Column | str, kinds: tuple[str, pa.DataType]) -> Column:
    """``function`` of every value of a column."""
    kind, arrow = kinds

    @F.arrow_udf(kind)
    def mapped(values: pa.Array) -> pa.Array:
        return pa.array([function(v) for v in values.to_pylist()], arrow)

    return mapped(column)


def _plan(blocks: list[dict]) -> dict:
    """The cost of a conversation's repair, and the state costs behind each of its blocks."""
    costs = checkpoints([b["costs"] for b in blocks])
    return {"cost": costs[0][START], "runs": [{"run": b["run"], "ahead": list(c)} for b, c in zip(blocks, costs[1:], strict=True)]}


def _walks(block: dict) -> list[dict]:
    return [dict(zip(("edits", "roles", "state"), walk(block["turns"], tuple(block["ahead"]), state), strict=True)) for state in range(4)]


def _joined(blocks: list[dict]) -> list[dict]:
    """Follows a conversation's walks from block to block and adds the turns missing at its end."""
    state, chosen = START, []
    for block in blocks:
        step = block["walks"][state]
        chosen.append({"run": block["run"], "edits": step["edits"], "roles": step["roles"]})
        state = step["state"]
    while state in (SYSTEM, USER):
        chosen[-1]["edits"][-1] += "I"
        chosen[-1]["roles"][-1] += MISSING[state]
        state = AFTER_MISSING[state]
    return chosen


def _illegal(first: Column, second: Column) -> Column:
    """How many neighbours may not follow each other, from the initials of each and of the one after it."""
    pairs = F.zip_with(first, F.slice(second, 2, F.greatest(F.size(second), F.lit(1))), lambda a, b: F.concat(a, b))
    return F.size(F.filter(pairs, lambda p: p.isNotNull() & ~p.isin("su", "ua", "au")))


def _in_order(turns: DataFrame) -> DataFrame:
    """``turns`` with ``place``, which ascends along each conversation. Long conversations lie in several partitions."""
    keys = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    # The last key only spreads equal rows, which may take any order among themselves.
    spread = turns.withColumn("any", F.monotonically_increasing_id())
    ordered = spread.repartitionByRange(*keys, "any").sortWithinPartitions(*keys, "any").drop("any")
    return stored(ordered.withColumn("place", F.monotonically_increasing_id()), "turns")


def _faults(placed: DataFrame) -> DataFrame:
    """place, conv_id, turn, the role's initial, and the first fault that applies: blank, duplicate, truncated or NULL."""
    first = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (
        F.when(F.coalesce("text", F.lit("")).rlike(BLANK), "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~F.col("text").rlike(SENTENCE_END), "truncated")
    )
    initial = F.coalesce(F.nullif(F.substring("role", 1, 1), F.lit("")), F.lit(" "))
    return placed.join(first, "place", "left").select("place", "conv_id", "turn", initial.alias("initial"), fault.alias("fault"))


def repair(turns: DataFrame, least_block: int = LEAST_BLOCK) -> tuple[DataFrame, DataFrame]:
    """The edits of all conversations, and a report with one row on each; ``turns`` has conv_id, turn, role and text.

    Edits: conv_id, place and step (their order), edit (K, R, D or I), and role and text of the turn that results
    (NULL if deleted). Report: conv_id, gaps (missing turn numbers), blank, duplicate and truncated turns,
    illegal (neighbours that may not follow each other) and the repair's cost.
    """
    placed = _in_order(turns.select("conv_id", "turn", "role", "text"))
    flags = stored(_faults(placed), "turn-faults")
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    length = max(least_block, math.isqrt(flags.count()))
    members = F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"), "initial")))
    grouped = flags.groupBy("conv_id", F.floor(F.col("place") / length)).agg(members.alias("m"))
    blocks = stored(
        grouped.select(
            "conv_id", F.col("m.place")[0].alias("run"), F.col("m.place").alias("places"), F.array_join("m.letter", "").alias("turns"),
            _illegal(F.col("m.initial"), F.col("m.initial")).alias("illegal"), F.col("m.initial")[0].alias("first"), F.element_at("m.initial", -1).alias("last"),
        ),
        "turn-blocks",
    )
    ends = F.array_sort(F.collect_list(F.struct("run", "costs", "first", "last")))
    per_conversation = blocks.withColumn("costs", _mapped(block_costs, "turns", COSTS)).groupBy("conv_id").agg(ends.alias("blocks"), F.sum("illegal").alias("illegal"))
    between = _illegal(F.col("blocks.last"), F.col("blocks.first"))
    plans = stored(per_conversation.select("conv_id", (F.col("illegal") + between).alias("illegal"), _mapped(_plan, "blocks", PLAN).alias("plan")), "repair-plans")

    ahead = plans.select(F.explode("plan.runs").alias("r")).select("r.run", "r.ahead")
    walked = blocks.join(ahead, "run").select("conv_id", "run", _mapped(_walks, F.struct("turns", "ahead"), WALKS).alias("walks"))
    chosen = walked.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("run", "walks"))).alias("walks"))
    edits = chosen.select(F.explode(_mapped(_joined, "walks", CHOSEN)).alias("r")).select("r.*").join(blocks.select("run", "places"), "run")
    by_turn = edits.select(F.explode(F.arrays_zip("places", "edits", "roles")).alias("e")).select(F.col("e.places").alias("place"), "e.edits", "e.roles")
    steps = by_turn.select("place", "roles", F.posexplode(F.split("edits", "")).alias("step", "edit"))
    full_role = F.when(F.substring("roles", F.col("step") + 1, F.lit(1)) == "u", "user").otherwise("assistant")
    result = placed.join(steps, "place").select(
        "conv_id", "place", "step", "edit",
        F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit") != "D", full_role).alias("role"),
        F.when(F.col("edit") == "I", "").when(F.col("edit") != "D", F.col("text")).alias("text"),
    )
    numbers = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    counts = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    counted = flags.groupBy(F.col("conv_id").alias("of")).agg(numbers.alias("gaps"), *counts)
    report = plans.join(counted, F.col("conv_id").eqNullSafe(F.col("of")))
    return result, report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", F.col("plan.cost").alias("cost"))


def digests(edits: DataFrame) -> DataFrame:
    """conv_id, audit (the initials of a conversation's edits in order) and repaired_sha256, of its ``role:text`` lines.

    Texts stream past in order, so a long conversation needs no more memory than its initials.
    """

    def finished(conversations: list[tuple], ids: pa.DataType) -> pa.RecordBatch:
        columns = [pa.array([c[0] for c in conversations], ids), [c[1].decode() for c in conversations], [c[2].hexdigest() for c in conversations]]
        return pa.RecordBatch.from_pydict(dict(zip(("conv_id", "audit", "repaired_sha256"), columns, strict=True)))

    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_one = []  # the conversation whose edits are streaming past: id, audit and digest
        ids, separator = pa.null(), ""
        for batch in batches:
            ids, done = batch.schema.field(0).type, []
            for conv_id, edit, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not open_one or open_one[0][0] != conv_id:
                    done += open_one
                    open_one, separator = [(conv_id, bytearray(), hashlib.sha256())], ""
                open_one[0][1].extend(edit.encode())
                if line is not None:
                    open_one[0][2].update((separator + line).encode())
                    separator = "\n"
            if done:
                yield finished(done, ids)
        if open_one:
            yield finished(open_one, ids)

    kind = edits.schema["conv_id"].dataType
    order = ("conv_id", "place", "step")
    lines = edits.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "edit", F.concat("role", F.lit(":"), "text"))
    return lines.mapInArrow(streamed, f"conv_id {kind.simpleString()}, audit string, repaired_sha256 string")
