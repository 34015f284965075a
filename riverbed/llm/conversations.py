"""Repair the structure of chat conversations with the cheapest edits.

A conversation may open with a system turn; then user and assistant take turns, user first and
assistant last:

    conversation = system? pair*        pair = user assistant

A generalised LR parser reads the turns. Where one doesn't fit, or is blank, repeated or cut short, the
parser goes on with every edit that makes sense: delete the turn, give it another role, or insert an
empty one. Its stacks share what they have in common, and of stacks with the same top only the
cheapest goes on, since the same turns can follow.

Long conversations are parsed in segments at once, from every top that the turns before may leave; the
segments are then joined along the cheapest path.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import StructType

from riverbed.llm.storage import saved

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_SHORT = 1  # for a turn that stays although its text is cut short
ROLES = {"u": "user", "a": "assistant"}
FOLLOWERS = {"su", "ua", "au"}
PAIR = "p"
TOPS = ("", "s", "u", PAIR)

SEGMENT_TURNS = 4096
SPACES = r"\x20\x09-\x0D"

Stack = tuple | None  # (symbol on top, stack below); stacks share what lies below
Tops = dict[str, tuple[int, str, Stack]]  # the cheapest (cost, audit, stack) for each top


def shifted(stack: Stack, initial: str) -> Stack | bool:
    """The stack after a turn of that role, a full pair reduced to one symbol; False if it can't follow."""
    top = stack[0] if stack else ""
    if initial == "a" and top == "u":
        below = stack[1]
        return below if below and below[0] == PAIR else (PAIR, below)
    if initial == "u" and top != "u" or initial == "s" and not top:
        return initial, stack
    return False


def offer(tops: Tops, cost: int, audit: str, stack: Stack | bool) -> None:
    """Merge a stack into those with the same top: the least (cost, audit) stays."""
    if stack is not False:
        top = stack[0] if stack else ""
        if top not in tops or (cost, audit) < tops[top][:2]:
            tops[top] = cost, audit, stack


def with_inserts(tops: Tops) -> Tops:
    """The stacks and those that inserted turns make of them. A pair is the most that can be worth it."""
    tops = dict(tops)
    for initial in "ua":
        for cost, audit, stack in list(tops.values()):
            offer(tops, cost + COSTS[INSERT], audit + INSERT, shifted(stack, initial))
    return tops


def parsed(turns: list[tuple[str, str | None]], top: str) -> Tops:
    """The cheapest stacks after (initial, fault) turns that follow a stack with the given top."""
    tops: Tops = {top: (0, "", (top, None) if top else None)}
    for initial, fault in turns:
        before, tops = with_inserts(tops), {}
        extra = CUT_SHORT if fault == "truncated" else 0
        for cost, audit, stack in before.values():
            offer(tops, cost + COSTS[DELETE], audit + DELETE, stack)
            if fault not in ("blank", "duplicate"):
                offer(tops, cost + COSTS[KEEP] + extra, audit + KEEP, shifted(stack, initial))
                for role in ROLES:
                    offer(tops, cost + COSTS[REROLE] + extra, audit + REROLE, shifted(stack, role))
    return with_inserts(tops)


def fault_of(text: Column) -> Column:
    """What is wrong with a text by itself: 'blank', 'truncated' (it doesn't end a sentence) or null."""
    return (F.when(~text.rlike(f"[^{SPACES}]"), "blank")
            .when(~text.rlike(rf"[.!?][{SPACES}]*\z"), "truncated"))


def record(**fields: pa.DataType) -> pa.DataType:
    return pa.struct(list(fields.items()))


TEXT, NUMBER = pa.string(), pa.int64()
SUMMARY = record(blank=NUMBER, duplicate=NUMBER, truncated=NUMBER, illegal=NUMBER, turns=NUMBER, first=TEXT, last=TEXT,
                 moves=pa.list_(record(before=TEXT, after=TEXT, cost=NUMBER, audit=TEXT)))
PLAN = record(illegal=NUMBER, cost=NUMBER, audit=TEXT, parts=pa.list_(record(segment=NUMBER, before=TEXT, audit=TEXT)))
EDITED = pa.list_(record(place=NUMBER, row_id=pa.binary(), role=TEXT))


@F.arrow_udf(from_arrow_type(SUMMARY))
def summary(segments: pa.Array) -> pa.Array:
    """Faults of each segment, and its cheapest edits from every top to every top."""
    found = []
    for rows in segments.to_pylist():
        seen, turns = set(), []
        for row in rows:
            repeated = row["repeated"] or row["said"] in seen
            seen.add(row["said"])
            turns.append((row["initial"], "duplicate" if repeated and row["fault"] != "blank" else row["fault"]))
        faults = [fault for _, fault in turns]
        initials = [initial for initial, _ in turns]
        found.append({fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")} | {
            "illegal": sum(a + b not in FOLLOWERS for a, b in pairwise(initials)),
            "turns": len({row["turn"] for row in rows} - {None}), "first": initials[0], "last": initials[-1],
            "moves": [{"before": top, "after": after, "cost": cost, "audit": audit}
                      for top in TOPS for after, (cost, audit, _) in parsed(turns, top).items()]})
    return pa.array(found, SUMMARY)


@F.arrow_udf(from_arrow_type(PLAN))
def plan(conversations: pa.Array) -> pa.Array:
    """The cheapest way through the segments of each conversation."""
    found = []
    for segments in conversations.to_pylist():
        ways = {"": (0, "", [])}
        for segment in segments:
            new: dict = {}
            for move in segment["moves"]:
                if move["before"] in ways:
                    cost, audit, parts = ways[move["before"]]
                    part = {"segment": segment["segment"], "before": move["before"], "audit": move["audit"]}
                    offer(new, cost + move["cost"], audit + move["audit"], (move["after"], [*parts, part]))
            ways = {top: (cost, audit, parts) for top, (cost, audit, (_, parts)) in new.items()}
        cost, audit, parts = min((ways[top] for top in ("", PAIR) if top in ways), key=lambda way: way[:2])
        found.append({"illegal": sum(a["last"] + b["first"] not in FOLLOWERS for a, b in pairwise(segments)),
                      "cost": cost, "audit": audit, "parts": parts})
    return pa.array(found, PLAN)


@F.arrow_udf(from_arrow_type(EDITED))
def edited(segments: pa.Array, tops: pa.Array, audits: pa.Array) -> pa.Array:
    """The turns that each segment has after its edits: kept ones by row id, with a role if it's new."""
    found = []
    for rows, top, audit in zip(segments.to_pylist(), tops.to_pylist(), audits.to_pylist()):
        rows, turns = iter(rows), []
        for place, edit in enumerate(audit):
            row = None if edit == INSERT else next(rows)
            if edit == DELETE:
                continue
            top = row["initial"] if edit == KEEP else "a" if top == "u" else "u"
            turns.append({"place": place, "row_id": row and row["row_id"], "role": None if edit == KEEP else ROLES[top]})
        found.append(turns)
    return pa.array(found, EDITED)


def repair(conversations: DataFrame, segment_turns: int = SEGMENT_TURNS) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and its cheapest edits; and the turns of the repaired ones.

    `conversations` has conv_id, turn, role and text; turns are read in order of `turn`, null first. Returns

    - (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit), one row per conversation: turn
      numbers missing in between, turns by their first fault, neighbours whose roles can't follow each
      other, and the edits, one letter each (keep, rerole, delete, insert). Of equally cheap edits the
      first in ASCII order are taken;
    - (conv_id, segment, place, role, text), the turns that remain, in order of segment and place.

    Null roles and texts count as a space, so such a text is blank. Roles are told by their first letter. Turns
    with the same number stand in a fixed order, equal ones next to each other. Rows without a conv_id
    are one conversation. An empty table gives two empty ones. Only short digests of the turns meet in
    one place, `segment_turns` turn numbers at a time, so a conversation may hold most of the rows.
    """
    def digest(*columns: str) -> Column:
        return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))

    rows = (conversations.select("conv_id", "turn", *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])
            .withColumn("said", digest("role", "text")).withColumn("row_id", digest("conv_id", "turn", "said")))
    marked = rows.select("conv_id", F.coalesce(F.floor(F.col("turn") / segment_turns), F.lit(-1 << 62)).alias("segment"), "turn",
                         "said", "row_id", F.substring("role", 1, 1).alias("initial"), fault_of(F.col("text")).alias("fault"))
    first = marked.groupBy(F.col("conv_id").alias("_conv_id"), F.col("said").alias("_said")).agg(F.min("segment").alias("_first"))
    segments = saved(
        marked.join(first, F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("said") == F.col("_said")))
        .withColumn("repeated", F.col("segment") > F.col("_first")).groupBy("conv_id", "segment")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "said", "row_id", "initial", "fault", "repeated"))).alias("turns"))
        .withColumn("summary", summary("turns")))
    plans = saved(
        segments.select("conv_id", "segment", "summary", F.array_min("turns.turn").alias("low"), F.array_max("turns.turn").alias("high"))
        .groupBy("conv_id").agg(
            F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("summary.turns"), F.lit(0)).alias("gaps"),
            *[F.sum(f"summary.{name}").alias(name) for name in ("blank", "duplicate", "truncated", "illegal")],
            F.sort_array(F.collect_list(F.struct("segment", "summary.first", "summary.last", "summary.moves"))).alias("segments"))
        .withColumn("plan", plan("segments")).drop("segments"))
    parts = plans.select(F.col("conv_id").alias("_conv_id"), F.inline("plan.parts")).withColumnRenamed("segment", "_segment")
    turns = saved(
        segments.join(parts, F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("segment") == F.col("_segment")))
        .select("conv_id", "segment", F.inline(edited("turns", "before", "audit"))))
    texts = rows.select("row_id", F.col("role").alias("_role"), "text").dropDuplicates(["row_id"])
    kept = turns.join(texts, "row_id").withColumn("role", F.coalesce("role", "_role"))
    inserted = turns.where("row_id is null").withColumn("text", F.lit(""))
    columns = ["conv_id", "segment", "place", "role", "text"]
    return (plans.select("conv_id", "gaps", "blank", "duplicate", "truncated",
                         (F.col("illegal") + F.col("plan.illegal")).alias("illegal"), "plan.cost", "plan.audit"),
            kept.select(*columns).unionByName(inserted.select(*columns)))


def text_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's turns as `role:text`, joined by line feeds.

    A digest is made in one go, but from a stream of sorted rows, so memory doesn't grow with a conversation.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        for conv_id, lines in groupby(rows, key=lambda row: row[0]):
            digest = sha256(next(lines)[1].encode())
            for _, line in lines:
                digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    schema = StructType([turns.schema["conv_id"]]).add("sha256", "string")
    kind = to_arrow_type(turns.schema["conv_id"].dataType)
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "place")
            .select("conv_id", F.concat_ws(":", "role", "text")).mapInArrow(run, schema))
