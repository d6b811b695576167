"""Repairs conversations so that users and assistants take turns, with as few edits as possible.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's and an assistant's turn.
Turns are kept (cost 0), given the other speaker (2) or deleted (3), and empty turns may be inserted (2). Blank turns and
repeats of an earlier turn must go; a turn that ends without ``.``, ``!`` or ``?`` costs 1 more unless it is deleted.

The cheapest repair is a shortest path over four states: nothing said yet, and who spoke last. Its costs are worked out
from the end. Long conversations are cut into pieces that Spark handles side by side: each piece begins with a guess of
the cost vector at its end, and is worked out again while the following piece's vector differs from the guess by more
than a constant, since a constant changes no decision. Few pieces need that more than once, as costs soon forget
where they came from. The edits are then traced from the start, for every state in which a piece could be entered.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from ridelens.operators.joins import join_dimension
from ridelens.sources.sinks import store_table

#: Conversations with more turns or bytes than these are cut into pieces of so many turns.
PIECE_TURNS = 1024
WHOLE_BYTES = 16 << 20

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST = 2, 3, 2
#: States: nothing said, system, user or assistant spoke last. An inserted or changed turn leads to the one given here.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ANSWERED_BY = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: State after a kept turn, by the initial of its role and the state before.
KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
OTHER = "?"
LEGAL_PAIRS = {"su", "ua", "au"}
#: Cost of completing the conversation from each state when no turns are left.
END = (0, 2 * INSERT_COST, INSERT_COST, 0)

BLANK, REPEATED, CUT_OFF, SOUND = range(4)
_VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
_WHITE = " \t\n\v\f\r"

REPAIRED = (
    "conv_id {id}, piece bigint, pieces bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, gaps bigint,"
    " cost bigint, audit string, repaired array<struct<role: string, text: string>>"
)

Costs = tuple[int, ...]


@cache
def _costs(fault: int, initial: str, after: Costs) -> Costs:
    """Costs from each state before a turn, given those after it."""
    out = []
    for state in range(4):
        options = [DELETE_COST + after[state]]
        if fault >= CUT_OFF:
            extra = int(fault == CUT_OFF)
            options.append(REROLE_COST + extra + after[ANSWERED_BY[state]])
            if state in KEPT.get(initial, {}):
                options.append(extra + after[KEPT[initial][state]])
        out.append(min(options))
    for _ in range(3):
        out = [min(cost, INSERT_COST + out[ANSWERED_BY[state]]) for state, cost in enumerate(out)]
    return tuple(out)


def _relative(costs: Costs) -> Costs:
    least = min(costs)
    return tuple(c - least for c in costs)


@cache
def _before(fault: int, initial: str, after: Costs) -> Costs:
    return _relative(_costs(fault, initial, after))


@cache
def _edits(fault: int, initial: str, after: Costs, state: int) -> tuple[str, int]:
    """The first edits in order of their letters, up to the one of the turn itself, that cost least; and the state after."""
    before, letters = _costs(fault, initial, after), ""
    while True:
        if DELETE_COST + after[state] == before[state]:
            return letters + DELETE, state
        if INSERT_COST + before[ANSWERED_BY[state]] == before[state]:
            letters, state = letters + INSERT, ANSWERED_BY[state]
            continue
        kept = KEPT.get(initial, {}).get(state)
        if kept is not None and int(fault == CUT_OFF) + after[kept] == before[state]:
            return letters + KEEP, kept
        return letters + REROLE, ANSWERED_BY[state]


def faults(turns: list[dict]) -> list[tuple[int, str]]:
    """Each turn's first fault and the initial of its role. Turns say whether they are ``repeated``, or all are given."""
    seen, out = set(), []
    for turn in turns:
        role, text = turn["role"], turn["text"]
        repeated = turn["repeated"]
        if repeated is None:
            repeated = (role, text) in seen
            seen.add((role, text))
        if not _VISIBLE.search(text):
            fault = BLANK
        elif repeated:
            fault = REPEATED
        else:
            fault = SOUND if text.rstrip(_WHITE)[-1] in ".!?" else CUT_OFF
        out.append((fault, role[:1] if role[:1] in KEPT else OTHER))
    return out


def cost_vectors(marks: list[tuple[int, str]], end: Costs) -> list[Costs]:
    """Costs before each turn and after the last one, each less its smallest."""
    vectors = [end]
    for fault, initial in reversed(marks):
        vectors.append(_before(fault, initial, vectors[-1]))
    return vectors[::-1]


def trace(marks: list[tuple[int, str]], vectors: list[Costs], state: int) -> tuple[list[str], int]:
    """The cheapest edits of each turn from ``state``, and the state in the end."""
    out = []
    for (fault, initial), after in zip(marks, vectors[1:], strict=True):
        letters, state = _edits(fault, initial, after, state)
        out.append(letters)
    return out, state


def repair(turns: list[dict], end: Costs = END, state: int = NOTHING, last: bool = True, before: tuple[int | None, str] | None = None) -> dict:
    """Repairs the turns of a conversation or of a piece of it.

    ``before`` holds number and role's initial of the turn before the piece.
    """
    marks = faults(turns)
    edits, state_after = trace(marks, cost_vectors(marks, end), state)
    repaired, cost = [], 0
    for turn, (fault, initial), letters in zip(turns, marks, edits, strict=True):
        for letter in letters:
            if letter == INSERT:
                state = ANSWERED_BY[state]
                repaired.append({"role": ROLES[state], "text": ""})
                cost += INSERT_COST
            elif letter == DELETE:
                cost += DELETE_COST
            else:
                state = KEPT[initial][state] if letter == KEEP else ANSWERED_BY[state]
                repaired.append({"role": turn["role"] if letter == KEEP else ROLES[state], "text": turn["text"]})
                cost += REROLE_COST * (letter == REROLE) + (fault == CUT_OFF)
    audit = "".join(edits)
    while last and state_after in (SYSTEM, USER):
        state_after = ANSWERED_BY[state_after]
        repaired.append({"role": ROLES[state_after], "text": ""})
        audit, cost = audit + INSERT, cost + INSERT_COST
    initials = ([before[1]] if before else []) + [initial for _, initial in marks]
    numbers = [before[0]] if before and before[0] is not None else []
    numbers += [t["turn"] for t in turns if t["turn"] is not None]
    found = [fault for fault, _ in marks]
    return {
        "blank": found.count(BLANK),
        "duplicate": found.count(REPEATED),
        "truncated": found.count(CUT_OFF),
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:], strict=False)),
        "gaps": sum(max(b - a - 1, 0) for a, b in zip(numbers, numbers[1:], strict=False)),
        "cost": cost,
        "audit": audit,
        "repaired": repaired,
    }


def _by_row(function: Callable[[dict], dict], schema: pa.Schema) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Applies ``function`` to every row of Arrow batches, some rows at a time."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                yield pa.RecordBatch.from_pylist([function(row) for row in batch.slice(start, 64).to_pylist()], schema=schema)

    return apply


def _arrow(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _in_pieces(turns: DataFrame) -> DataFrame:
    """``conv_id, piece, turns`` of long conversations, stored; pieces are numbered in order, with gaps."""
    order = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    placed = turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = store_table(turns.sparkSession, placed, "long_conversations")
    said = ["conv_id", "role", F.sha2("text", 256).alias("digest")]
    first = placed.groupBy(*said).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    # Only turns that are said more than once need to be told from their first copies.
    repeats = placed.select("place", *said).join(first, ["conv_id", "role", "digest"]).where("place > first").select("place", F.lit(True).alias("repeated"))
    marked = placed.join(repeats, "place", "left").withColumn("repeated", F.coalesce("repeated", F.lit(False)))
    piece = F.floor(F.col("place") / PIECE_TURNS).alias("piece")
    listed = F.sort_array(F.collect_list(F.struct("place", "turn", "role", "text", "repeated")))
    fields = ["turn", "role", "text", "repeated"]
    pieces = marked.groupBy("conv_id", piece).agg(F.transform(listed, lambda t: F.struct(*[t[f].alias(f) for f in fields])).alias("turns"))
    return store_table(turns.sparkSession, pieces, "conversation_pieces")


def _repair_pieces(pieces: DataFrame, conv_type: str) -> DataFrame:
    """Repairs long conversations piece by piece, once the costs at the pieces' ends and the states at their starts are known."""
    spark = pieces.sparkSession
    in_order = Window.partitionBy("conv_id").orderBy("piece")
    vectors = f"conv_id {conv_type}, piece bigint, marks array<string>, end array<int>, start array<int>"

    def worked_out(row: dict) -> dict:
        if row["start"] is None:
            marks = [(int(m[0]), m[1:]) for m in row["marks"]]
            row["start"] = list(cost_vectors(marks, tuple(row["end"]))[0])
        return row

    def marked(row: dict) -> dict:
        marks = [f"{fault}{initial}" for fault, initial in faults(row["turns"])]
        return worked_out({"conv_id": row["conv_id"], "piece": row["piece"], "marks": marks, "end": END, "start": None})

    schema = _arrow(vectors)
    costs = store_table(spark, pieces.mapInArrow(_by_row(marked, schema), vectors), "conversation_costs")
    while True:
        following = F.coalesce(F.lead("start").over(in_order), F.array(*map(F.lit, END)))
        linked = costs.withColumn("following", following)
        if linked.where("following != end").isEmpty():
            break
        again = linked.select("conv_id", "piece", "marks", F.col("following").alias("end"), F.when(F.col("following") == F.col("end"), F.col("start")).alias("start"))
        costs = store_table(spark, again.mapInArrow(_by_row(worked_out, schema), vectors), "conversation_costs")

    exits = f"conv_id {conv_type}, piece bigint, end array<int>, exits array<int>, last_initial string"

    def left(row: dict) -> dict:
        marks = [(int(m[0]), m[1:]) for m in row["marks"]]
        found = cost_vectors(marks, tuple(row["end"]))
        return {**{k: row[k] for k in ("conv_id", "piece", "end")}, "exits": [trace(marks, found, s)[1] for s in range(4)], "last_initial": marks[-1][1]}

    entered = f"conv_id {conv_type}, piece bigint, pieces bigint, end array<int>, state int, is_last boolean, initial_before string"
    entered_schema = _arrow(entered)

    def follow(table: pa.Table) -> pa.Table:
        """The state in which each piece of one conversation is entered."""
        rows, state, initial, out = sorted(table.to_pylist(), key=lambda r: r["piece"]), NOTHING, None, []
        for k, row in enumerate(rows):
            out.append({"conv_id": row["conv_id"], "piece": row["piece"], "pieces": len(rows), "end": row["end"], "state": state, "is_last": k + 1 == len(rows), "initial_before": initial})
            state, initial = row["exits"][state], row["last_initial"]
        return pa.Table.from_pylist(out, schema=entered_schema)

    states = costs.mapInArrow(_by_row(left, _arrow(exits)), exits).groupBy("conv_id").applyInArrow(follow, entered)
    numbers = pieces.select("conv_id", "piece", F.array_max(F.col("turns.turn")).alias("number"))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    numbers = numbers.select("conv_id", "piece", F.max("number").over(earlier).alias("number_before"))
    ready = pieces.join(states, ["conv_id", "piece"]).join(numbers, ["conv_id", "piece"])

    def finish(row: dict) -> dict:
        before = None if row["initial_before"] is None else (row["number_before"], row["initial_before"])
        result = repair(row["turns"], tuple(row["end"]), row["state"], row["is_last"], before)
        return {**{k: row[k] for k in ("conv_id", "piece", "pieces")}, **result}

    ddl = REPAIRED.format(id=conv_type)
    return ready.mapInArrow(_by_row(finish, _arrow(ddl)), ddl)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in ``turns`` (``conv_id, turn, role, text``); others of its columns are ignored.

    Turns are taken in order of their number, missing numbers first, then by role and text. Missing roles and texts
    count as empty. Returns a row for each conversation, or one for each of the ``pieces`` of a long one:

    - ``blank``, ``duplicate``, ``truncated``: turns with each fault, by their first; ``illegal``: neighbouring turns
      whose speakers cannot follow one another; ``gaps``: turn numbers that are left out;
    - ``cost`` and ``audit``: the edits' cost and initials in order. Of equally cheap repairs, the one whose audit comes
      first in ASCII order is taken;
    - ``repaired``: the turns after the repair.

    Counts and costs of pieces add up; audits and turns follow one another in the order of ``piece``.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    sizes = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
    long = sizes.where((F.col("n") > PIECE_TURNS) | (F.col("bytes") > WHOLE_BYTES)).select("conv_id")
    long = store_table(turns.sparkSession, long, "long_conversation_ids")
    any_long = not long.isEmpty()
    whole = join_dimension(turns, long, "conv_id", "left_anti") if any_long else turns
    listed = F.sort_array(F.collect_list(F.struct("turn", "role", "text", F.lit(None).cast("boolean").alias("repeated"))))
    ddl = REPAIRED.format(id=conv_type)

    def at_once(row: dict) -> dict:
        return {"conv_id": row["conv_id"], "piece": 0, "pieces": 1, **repair(row["turns"])}

    result = whole.groupBy("conv_id").agg(listed.alias("turns")).mapInArrow(_by_row(at_once, _arrow(ddl)), ddl)
    if any_long:
        result = result.unionByName(_repair_pieces(_in_pieces(join_dimension(turns, long, "conv_id", "left_semi")), conv_type))
    return result
