"""Cheapest repairs of conversations, against a search over all edits."""

import hashlib
import heapq
import re

import numpy as np
import pytest

from placetier.llm.turn_repair import BLOCK, CODES, EditTables, edit_tables, repair_report

GOOD = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """(cost, edits, turns left) of ``turns`` (role initial or None to delete, truncated), trying edits in order of cost and ASCII."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and GOOD.fullmatch(roles):
            return cost, edits, roles
        # Whose turn comes next depends on the last role only.
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        heapq.heappush(heap, (cost + 3, edits + "I", at, roles + ("a" if roles[-1:] == "u" else "u")))
        if at < len(turns):
            role, truncated = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, roles))
            if role:
                for edit, more, new in [("K", 0, role), ("R", 3, "u"), ("R", 3, "a")]:
                    if re.fullmatch(r"s?(ua)*u?", roles + new):
                        heapq.heappush(heap, (cost + more + 3 * truncated, edits + edit, at + 1, roles + new))


def test_tables_find_the_cheapest_edits():
    tables, random = edit_tables(), np.random.default_rng(1)
    assert len(tables.vectors) < 1000
    for length in [*range(9)] * 40:
        codes = random.integers(0, CODES, length)
        turns = [(("sua?"[(c - 1) // 2] if c else None), bool(c and (c - 1) % 2)) for c in codes.tolist()]
        cost, edits, roles = cheapest(turns)
        found = tables.trace(codes, 0, 0, True)
        assert tables.costs(codes, 0)[0] == cost
        assert (found[0], found[1].replace("-", "")) == (edits, roles), turns
    assert EditTables.END == tables.vectors[0] and BLOCK > 1


def plain_report(rows):
    """The report of one conversation's (turn, role, text) rows."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    faults, turns = [], []
    for i, (_, role, text) in enumerate(rows):
        left = text.rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not left else "duplicate" if (role, text) in [r[1:] for r in rows[:i]] else None if left[-1] in ".!?" else "truncated"
        faults.append(fault)
        turns.append((None if fault in ("blank", "duplicate") else role[:1] or "?", fault == "truncated"))
    cost, edits, roles = cheapest(turns)
    numbers = {t for t, *_ in rows if t is not None}
    names, left, given, lines = {"u": "user", "a": "assistant"}, iter(roles), iter(rows), []
    for edit in edits:
        row = next(given) if edit != "I" else None
        if edit != "D":
            role = next(left)
            lines.append(f"{row[1] if edit == 'K' else names[role]}:{row[2] if row else ''}")
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_reports_of_damaged_conversations(spark, partitions):
    """Also of conversations that spread over several ranges of turns, without ids, or without any turn left."""
    random = np.random.default_rng(3)
    # Made-up turns: odd roles, missing values, repeats, gaps; conversation 0 is long.
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "and then", " \n", "", None, "Why? ", "so\x0b"]
    rows = []
    for conv_id in [*range(30), None]:
        for turn in range(400 if conv_id == 0 else int(random.integers(1, 9))):
            number = None if random.random() < 0.05 else turn + int(random.random() < 0.1)
            text = f"{turn}{random.choice(['.', '', '!'])}" if random.random() < 0.8 else texts[random.integers(len(texts))]
            role = roles[turn % 2] if random.random() < 0.7 else roles[random.integers(len(roles))]
            rows.append((conv_id, number, role, text, "x"))
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, place string")
    ids = spark.createDataFrame([(i,) for i in [*range(31), None]], "conv_id bigint")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r[0]: tuple(r)[1:] for r in repair_report(table, ids).collect()}
        assert repair_report(table.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for conv_id in [*range(30), None]:
        assert found[conv_id] == plain_report([r[1:4] for r in rows if r[0] == conv_id]), conv_id
    assert found[30] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
