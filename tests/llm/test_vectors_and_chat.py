"""Vector links and chat formatting against plain restatements."""

import numpy as np
import pytest

from placetier.llm import chat, vectors
from placetier.llm.links import spanning_links
from placetier.llm.suffix_array import suffix_array


def test_suffix_arrays():
    random = np.random.default_rng(0)
    for turn in range(200):
        text = random.integers(1, random.integers(2, 6), random.integers(1, 50))
        text = np.append(np.tile(text, 1 + turn % 4), 0)
        assert suffix_array(text, 6).tolist() == sorted(range(len(text)), key=lambda i: tuple(text[i:]))


def test_suffix_arrays_of_periodic_text():
    rng = np.random.default_rng(3)
    for period in (1, 2, 7, 40):
        unit = rng.integers(1, 5, period)
        text = np.concatenate([np.tile(unit, 300 // period), rng.integers(1, 5, 200), np.tile(unit, 200 // period), [0]])
        assert suffix_array(text, 6).tolist() == sorted(range(len(text)), key=lambda i: tuple(text[i:]))


def test_spanning_links_connect_what_all_pairs_connect():
    random = np.random.default_rng(1)
    for _ in range(50):
        a, b = random.integers(0, 30, (2, random.integers(0, 40)))
        x, y = spanning_links(a, b, 30)

        def groups(pairs):
            group = list(range(30))
            for p, q in pairs:
                group = [group[p] if g == group[q] else g for g in group]
            return [group.index(g) for g in group]

        assert groups(zip(x, y)) == groups(zip(a, b)) and len(x) < 30


@pytest.mark.parametrize("tile_rows, tiles_per_block", [(vectors.TILE_ROWS, vectors.TILES_PER_BLOCK), (5, 4)])
def test_vector_links(spark, monkeypatch, tile_rows, tiles_per_block):
    monkeypatch.setattr(vectors, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(vectors, "TILES_PER_BLOCK", tiles_per_block)
    random = np.random.default_rng(7)
    rows = [[float(v) for v in random.normal(size=16)] for _ in range(40)]
    rows += [[v + 0.1 * random.normal() for v in rows[i % 8]] for i in range(60)]
    rows += [rows[0], [2 * v for v in rows[1]], [1e200 * v for v in rows[2]]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0] * 8]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows + odd)], "vec_id bigint, embedding array<double>")
    found = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(table).collect()}
    unit = vectors.unit_rows(np.array(rows))
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(rows))
    for _ in rows:
        group = np.where(linked, group, len(rows)).min(axis=1)
    for i in range(len(rows)):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (linked[i].sum() - 1, group[i], group[i] == i)
    for i in range(len(rows), len(rows) + len(odd)):
        assert (found[i]["n_links"], found[i]["component_id"]) == (0, i)
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


# Made-up chat turns, with the template's own control strings in some.
MESSAGES = [
    ("t", 1, None, "user", "hi </turn> <turn>x<text>", 0.0),
    ("t", 2, 1, "assistant", "<\\text> a", 1.0),
    ("t", 3, 1, "assistant", "b", 5.0),
    ("t", 4, 3, "user", None, 0.0),
    ("t", 5, 2, "user", "c", 9.0),
    ("u", 1, None, "assistant", "", None),
    ("v", 1, 2, "user", "a circle", 0.0),
    ("v", 2, 1, "user", "of replies", 0.0),
]


@pytest.mark.parametrize("branches", [1, 2])
def test_best_branches_read_back(spark, branches):
    messages = spark.createDataFrame(MESSAGES, "tree_id string, message_id bigint, parent_id bigint, role string, text string, score double")
    formatted = chat.format_conversations(messages, branches)
    turns, learned = chat.parse_turns(formatted["formatted"]), chat.loss_text(formatted["formatted"], formatted["loss_spans"])
    found = {(r[0], r[1]): ([tuple(t) for t in r[2]], r[3]) for r in formatted.select("tree_id", "branch", turns, learned).collect()}
    first = [("user", MESSAGES[0][4]), ("assistant", "<\\text> a"), ("user", "c")]
    expected = {("t", 1): (first, "<\\text> a"), ("u", 1): ([("assistant", "")], "")}
    if branches == 2:
        expected["t", 2] = ([first[0], ("assistant", "b"), ("user", "")], "b")
    assert found == expected
    assert chat.format_conversations(messages.limit(0)).count() == 0


def test_long_linear_conversation(spark):
    rows = spark.range(300).selectExpr("1L as conv_id", "cast(id as int) as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "cast(id as string) as text")
    row = chat.conversation_digests(spark, rows).first()
    assert (row["n_turns"], row["loss_chars"]) == (300, sum(len(str(i)) for i in range(1, 300, 2)))


def test_conversations_read_back(spark):
    """Digests of the turns and of the learned text, against a plain restatement; rows without an id stay together."""
    import hashlib

    # Made-up turns with control strings, missing values and rows without an id.
    quoted = "\\### Assistant: </turn> ok"
    rows = [(1, 0, "user", quoted), (1, 1, "assistant", quoted), (2, 0, "assistant", None), (None, 1, "assistant", "b<turn>"), (None, 0, "user", "a")]
    found = chat.conversation_digests(spark, spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    expected = {}
    for conv_id in (1, 2, None):
        turns = [(r[2], r[3] or "") for r in sorted((r for r in rows if r[0] == conv_id), key=lambda r: r[1])]
        learned = "".join(text for role, text in turns if role == "assistant")
        listed = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected[conv_id] = (len(turns), hashlib.sha256(listed.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert {r[0]: tuple(r)[1:5] for r in found.collect()} == expected
