"""Repair the order of turns in conversations with the cheapest edits.

A well-formed conversation may begin with a system turn; then user and assistant take turns,
and the assistant has the last word. Turns may be kept, given another role, deleted or
inserted, each at a cost. What the rest of a conversation costs depends only on whose turn it
is, so four numbers, less their smallest, describe it. There are few such vectors. Tables that are made once
hold how every block of four turns changes each of them (the method of the Four Russians): a
conversation is read block by block from its end, and then its blocks are expanded to find the edits.

Turns are sorted in ranges that hold about as many each. A conversation that spreads over several is
worked on in parts, joined by the costs between each part's beginning and end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetier.llm.common import stored

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns in one table lookup.
BLOCK = 4
#: Whose turn came last: nobody's, the system's, the user's, the assistant's.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
#: The only role that may be inserted after each of these.
NEXT = (USER, USER, ASSISTANT, USER)
#: First letters of the roles; others stand for no known role.
INITIALS = "sua"
#: Codes of turns: 0 has to go; the others are 1 + 2 * role + truncated.
CODES = 1 + 2 * (len(INITIALS) + 1)
NEVER = 1 << 20
Costs = tuple[int, ...]


def turn_edits(code: int, last: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: (edit, cost, whose turn came last then)."""
    edits = [("D", DELETE, last)]
    if code:
        role, truncated = divmod(code - 1, 2)
        if role + 1 == NEXT[last] or (role + 1, last) == (SYSTEM, NOBODY):
            edits.append(("K", TRUNCATED * truncated, role + 1))
        edits.append(("R", REROLE + TRUNCATED * truncated, NEXT[last]))
    return edits


def costs_before(after: Costs, code: int) -> Costs:
    """The costs from before a turn to the end, given those from after it."""
    costs = [min(cost + after[then] for _, cost, then in turn_edits(code, last)) for last in range(4)]
    for _ in range(2):  # more than two inserted turns never help
        costs = [min(cost, INSERT + costs[NEXT[last]]) for last, cost in enumerate(costs)]
    return tuple(min(c, NEVER) for c in costs)


def first_edits(after: Costs, code: int, last: int) -> tuple[str, str, int]:
    """The cheapest edits up to and with a turn, of equal ones the first in ASCII order.

    Returns the edits, the initials of the turns that they leave (``-`` for a deleted one) and whose turn came last.
    """
    costs = costs_before(after, code)
    if DELETE + after[last] == costs[last]:
        return "D", "-", last
    if INSERT + costs[NEXT[last]] == costs[last]:
        edits, roles, then = first_edits(after, code, NEXT[last])
        return "I" + edits, INITIALS[NEXT[last] - 1] + roles, then
    edit, then = next((e, then) for e, cost, then in turn_edits(code, last) if cost + after[then] == costs[last])
    return edit, INITIALS[then - 1], then


class EditTables:
    """All cost vectors that can occur, and how blocks of turns lead from one to another."""

    #: Costs at the end of a conversation: a missing answer, or question and answer, are inserted.
    END = (0, 2 * INSERT, INSERT, 0)
    #: Edits and roles that this takes.
    END_EDITS = (("", ""), ("II", "ua"), ("I", "a"), ("", ""))

    def __init__(self) -> None:
        self.vectors = [self.END, *(tuple(NEVER * (i != last) for i in range(4)) for last in range(4))]
        self.ids = {v: i for i, v in enumerate(self.vectors)}
        steps = []
        for vector in self.vectors:  # grows on the way
            steps.append([self._step(vector, code) for code in range(CODES)])
        self.next, self.cost = np.array(steps).transpose(2, 0, 1)
        self.block_next, self.block_cost = self.next, self.cost
        for _ in range(BLOCK - 1):  # one more turn before the block
            cost = self.block_cost[:, None, :] + self.cost[self.block_next].transpose(0, 2, 1)
            self.block_next = self.next[self.block_next].transpose(0, 2, 1).reshape(len(steps), -1)
            self.block_cost = cost.reshape(len(steps), -1)
        self.traced: dict[tuple[int, bytes, int], tuple[str, str, int]] = {}

    def _step(self, vector: Costs, code: int) -> tuple[int, int]:
        found, cost = self.normalised(costs_before(vector, code))
        if found not in self.ids:
            self.ids[found] = len(self.vectors)
            self.vectors.append(found)
        return self.ids[found], cost

    @staticmethod
    def normalised(costs: Costs) -> tuple[Costs, int]:
        least = min(costs)
        return tuple(c - least if c < NEVER else NEVER for c in costs), least

    def boundaries(self, codes: np.ndarray, goal: int) -> tuple[list[int], int]:
        """The vectors before each block, from the first block to the end, and the cost taken off them."""
        found, total = [goal], 0
        blocks = codes[len(codes) % BLOCK :].reshape(-1, BLOCK) @ CODES ** np.arange(BLOCK - 1, -1, -1)
        for block in blocks[::-1].tolist():
            total += int(self.block_cost[found[-1], block])
            found.append(int(self.block_next[found[-1], block]))
        for code in codes[: len(codes) % BLOCK][::-1].tolist():
            total += int(self.cost[found[-1], code])
            found.append(int(self.next[found[-1], code]))
        return found[::-1], total

    def costs(self, codes: np.ndarray, goal: int) -> Costs:
        """The costs from before all turns, given the vector after them."""
        found, total = self.boundaries(codes, goal)
        return tuple(min(c + total, NEVER) for c in self.vectors[found[0]])

    def expand(self, after: int, codes: bytes, last: int) -> tuple[str, str, int]:
        """Edits, roles and whose turn came last for a block: costs are worked out backward, edits forward."""
        key = after, codes, last
        if key not in self.traced:
            vectors = [after]
            for code in codes[:0:-1]:
                vectors.append(int(self.next[vectors[-1], code]))
            edits = roles = ""
            for code in codes:
                more, more_roles, last = first_edits(self.vectors[vectors.pop()], code, last)
                edits, roles = edits + more, roles + more_roles
            self.traced[key] = edits, roles, last
        return self.traced[key]

    def trace(self, codes: np.ndarray, goal: int, last: int, ends: bool) -> tuple[str, str, int]:
        """The edits of all turns. ``ends``: the conversation ends here."""
        vectors, _ = self.boundaries(codes, goal)
        single, data, found = len(codes) % BLOCK, codes.astype("u1").tobytes(), []
        parts = [data[i : i + 1] for i in range(single)] + [data[i : i + BLOCK] for i in range(single, len(data), BLOCK)]
        for part, after in zip(parts, vectors[1:]):
            edits, roles, last = self.expand(after, part, last)
            found.append((edits, roles))
        if ends:
            found.append(self.END_EDITS[last])
        return "".join(e for e, _ in found), "".join(r for _, r in found), last


@cache
def edit_tables() -> EditTables:
    """The tables, made once in each worker."""
    return EditTables()


def _codes(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_py().encode(), "u1").astype("i8") - ord("0")


def sorted_turns(conversations: DataFrame) -> DataFrame:
    """The turns in order, numbered by ``place``, with their first fault: blank, duplicate, truncated or null."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.substring(text, 1, 24).alias("prefix"), F.sha2(text, 256).alias("hash"))
    order = ["conv_id", "turn", "role", "prefix", "hash"]
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    moved = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(moved.select("conv_id", "turn", "role", "text", "hash", last.alias("last"), F.monotonically_increasing_id().alias("place")), "turns")
    firsts = placed.groupBy("conv_id", "role", "hash").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    return placed.join(firsts.hint("merge"), "place", "left").select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def turn_code(role: Column, fault: Column) -> Column:
    known = F.instr(F.lit(INITIALS), F.left(role, F.lit(1)))
    number = F.when((known == 0) | (role == ""), len(INITIALS)).otherwise(known - 1)
    return F.when(fault.isin("blank", "duplicate"), 0).otherwise(1 + 2 * number + F.coalesce((fault == "truncated").cast("int"), F.lit(0)))


def join_parts(parts: DataFrame) -> list[tuple[int, int, list[int], bool]]:
    """(first, last, goal, ends) of the parts of conversations that spread over several ranges.

    ``last`` is whose turn came last before the part, ``goal`` the costs after it. A range has two such parts at
    most, so they fit the driver; their turns stay on the executors.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The costs from each beginning to each end of a part."""
        tables = edit_tables()
        for batch in batches:
            costs = [[c for end in range(4) for c in tables.costs(_codes(codes), 1 + end)] for codes in batch.column("codes")]
            yield pa.RecordBatch.from_arrays([batch.column("group"), batch.column("first"), pa.array(costs, pa.list_(pa.int64()))], names=["group", "first", "costs"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whose turn comes last after a part, for each beginning."""
        tables = edit_tables()
        for batch in batches:
            lasts = []
            for codes, goal in zip(batch.column("codes"), batch.column("goal").to_pylist()):
                after = tables.ids[tuple(goal)]
                lasts.append([tables.trace(_codes(codes), after, last, False)[2] for last in range(4)])
            yield pa.RecordBatch.from_arrays([batch.column("first"), pa.array(lasts, pa.list_(pa.int32()))], names=["first", "lasts"])

    groups: dict[int, list[tuple[int, list[int]]]] = {}
    for row in parts.select("group", "first", "codes").mapInArrow(measure, "group bigint, first bigint, costs array<bigint>").collect():
        groups.setdefault(row["group"], []).append((row["first"], row["costs"]))
    if not groups:
        return []
    goals: dict[int, list[int]] = {}
    for members in groups.values():
        after = list(EditTables.END)
        for first, costs in sorted(members, reverse=True):
            goals[first] = list(EditTables.normalised(tuple(after))[0])
            after = [min(costs[4 * end + last] + after[end] for end in range(4)) for last in range(4)]
    known = parts.sparkSession.createDataFrame(list(goals.items()), "first bigint, goal array<int>")
    lasts = dict(parts.join(known, "first").select("first", "codes", "goal").mapInArrow(follow, "first bigint, lasts array<int>").collect())
    found = []
    for members in groups.values():
        last, order = NOBODY, sorted(first for first, _ in members)
        for first in order:
            found.append((first, last, goals[first], first == order[-1]))
            last = lasts[first][last]
    return found


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation well-formed, one row for each turn of it.

    ``conversations`` has conv_id, turn, role and text. Turns go by number, missing numbers first, then by role and text. Blank turns
    and repeats of an earlier role and text have to go. Returns conv_id, at (sorts a conversation's rows), edit (K keep, R another role,
    D delete, I insert), cost, turn, fault (blank, duplicate, truncated or null), old_role (of the given turn),
    and role and text after the edit (null if deleted). Of equally cheap edits those come first in ASCII
    order. A null role or text is empty, rows without a conv_id are one conversation, and other columns are ignored.
    """
    turns = stored(sorted_turns(conversations), "turn-faults")
    code = turn_code(F.col("role"), F.col("fault"))
    # The places of a conversation's turns in one range follow each other.
    ranges = turns.select("conv_id", "place", F.shiftright("place", 33).alias("range"), code.cast("string").alias("code"))
    listed = F.sort_array(F.collect_list(F.struct("place", "code")))
    parts = stored(
        ranges.groupBy("conv_id", "range").agg(F.min("place").alias("first"), F.array_join(F.transform(listed, lambda t: t["code"]), "").alias("codes")),
        "turn-parts",
    )
    spread = parts.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("group")).where("n > 1")
    joined = parts.join(spread.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")))
    plan = turns.sparkSession.createDataFrame(join_parts(joined), "first bigint, last int, goal array<int>, ends boolean")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = edit_tables()
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = []
            columns = [batch.column(c).to_pylist() for c in ("first", "last", "goal", "ends")]
            for i, (codes, first, last, goal, ends) in enumerate(zip(batch.column("codes"), *columns)):
                after = tables.ids[tuple(goal)] if goal else 0
                edits, roles, _ = tables.trace(_codes(codes), after, last or NOBODY, ends is not False)
                letters = np.frombuffer(edits.encode(), "S1")
                given = letters != b"I"
                found.append((np.full(len(letters), i), np.full(len(letters), first), np.arange(len(letters)), first + np.cumsum(given) - given, letters, np.frombuffer(roles.encode(), "S1")))
            if found:
                part, first, number, place, letters, roles = (np.concatenate(c) for c in zip(*found))
                arrays = [batch.column("conv_id").take(pa.array(part)), *(pa.array(c.astype("i8")) for c in (first, number, place)), *(pa.array(c.astype("U1")) for c in (letters, roles))]
                yield pa.RecordBatch.from_arrays(arrays, names=["conv_id", "first", "number", "place", "edit", "initial"])

    id_type = conversations.schema["conv_id"].dataType.simpleString()
    edits = parts.join(F.broadcast(plan), "first", "left").select("conv_id", "first", "codes", "last", "goal", "ends").mapInArrow(
        edit, f"conv_id {id_type}, first bigint, number bigint, place bigint, edit string, initial string"
    )
    # An inserted turn has the place of the turn behind it, but nothing else of it.
    key = F.when(F.col("edit") != "I", F.col("place"))
    given = turns.select(F.col("place").alias("key"), "turn", "fault", F.col("role").alias("old_role"), F.col("text").alias("old_text"))
    both = stored(edits, "turn-edits").withColumn("key", key).join(given.hint("merge"), "key", "left")
    kind, new_role = F.col("edit"), F.when(F.col("initial") == "u", "user").otherwise("assistant")
    stays = F.when((F.col("fault") == "truncated") & (kind != "D"), TRUNCATED).otherwise(0)
    return both.select(
        "conv_id",
        F.struct("first", "number").alias("at"),
        "edit",
        (F.when(kind == "D", DELETE).when(kind == "R", REROLE).when(kind == "I", INSERT).otherwise(0) + stays).alias("cost"),
        "turn",
        "fault",
        "old_role",
        F.when(kind == "K", F.col("old_role")).when(kind.isin("R", "I"), new_role).alias("role"),
        F.when(kind == "I", "").when(kind != "D", F.col("old_text")).alias("text"),
    )


def repair_report(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and its repair.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbouring turns
    whose roles may not follow each other), cost, audit (the edits' letters) and repaired_sha256 (of the repaired
    turns as ``role:text`` lines). With ``conv_ids`` these conversations are listed too if they have no turns.

    A conversation's digest needs all its turns in order. They pass through one task as a sorted stream, of which
    only the letters of the edits are held.
    """
    import hashlib

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    legal = {"su", "ua", "au"}

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, open_group = None, False
        totals, audit, digest, lines, before, turns = {}, [], None, 0, None, (None, None, 0)

        def closed() -> pa.RecordBatch:
            low, high, distinct = turns
            gaps = high - low + 1 - distinct if distinct else 0
            values = [pa.array([current], id_type), *(pa.array([totals.get(c, 0) if c != "gaps" else gaps], pa.int64()) for c in counts)]
            return pa.RecordBatch.from_arrays([*values, pa.array(["".join(audit)]), pa.array([digest.hexdigest()])], names=["conv_id", *counts, "audit", "repaired_sha256"])

        for batch in batches:
            id_type = batch.column("conv_id").type
            for conv_id, edit, cost, turn, fault, old_role, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not open_group or conv_id != current:
                    if open_group:
                        yield closed()
                    current, open_group = conv_id, True
                    totals, audit, digest, lines, before, turns = {}, [], hashlib.sha256(), 0, None, (None, None, 0)
                audit.append(edit)
                totals["cost"] = totals.get("cost", 0) + cost
                if edit != "I":
                    if fault:
                        totals[fault] = totals.get(fault, 0) + 1
                    if before is not None and before + old_role[:1] not in legal:
                        totals["illegal"] = totals.get("illegal", 0) + 1
                    before = old_role[:1]
                    if turn is not None and turn != turns[1]:
                        turns = (turn if turns[0] is None else turns[0], turn, turns[2] + 1)
                if edit != "D":
                    digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
                    lines += 1
        if open_group:
            yield closed()

    repaired = repair_conversations(conversations)
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    stream = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "at").select(
        "conv_id", "edit", F.col("cost").cast("bigint"), F.col("turn").cast("bigint"), "fault", "old_role", "role", "text"
    )
    report = stream.mapInArrow(summarise, f"conv_id {id_type}, {' bigint, '.join(counts)} bigint, audit string, repaired_sha256 string")
    if conv_ids is None:
        return report
    known = conv_ids.select(F.col("conv_id").alias("_id")).distinct()
    joined = known.join(report, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
    return joined.select(
        F.col("_id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
