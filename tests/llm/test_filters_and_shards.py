"""Filter interactions and shards against plain restatements."""

import re
import zlib
from itertools import permutations

import pytest

from placetier.llm import filter_audit, sharding

# Made-up texts that fail different filters; copies across languages, rows without text, language or id.
LONG = " ".join(f"word{i}" for i in range(250))
ROWS = [
    (5, LONG, "en"), (3, LONG, "de"), (None, LONG, "en"), (7, LONG, None), (7, LONG, "en"),
    (1, "short text", "en"), (2, "short text", "en"), (4, "a # b", "de"), (6, "SHOUTING " * 201, "en"),
    (8, "same " * 300, "en"), (9, None, None), (10, "", ""), (11, LONG + " $5", "de"), (12, LONG.upper(), "en"),
    (13, "é" * 100 + "ABC", "fr"), (14, "é" * 100 + "ABCD", "fr"), (15, "a b c\x0bd", "fr"),
]
LABELS = [(1, 1, 0), (2, 0, 1), (3, 1, 1), (5, 1, None), (5, 0, 1), (12, None, 1), (99, 1, 1), (None, 1, 1)]


def failed(text, doc_id, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
    found += "C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
    place = [float("inf") if d is None else d for d, t, _ in rows if (t or "") == text]
    return found + "E" * (min(place) < (float("inf") if doc_id is None else doc_id))


def test_every_order_of_the_filters(spark):
    documents = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id bigint, text string, lang string, mask string")
    labels = spark.createDataFrame(LABELS, "doc_id bigint, quality int, toxic int")
    good = {d for d, q, _ in LABELS if q == 1 and d}
    toxic = {d for d, _, t in LABELS if t == 1 and d}
    expected = {}
    for part in {lang or "" for *_, lang in ROWS}:
        rows = [(d, failed(t or "", d, ROWS)) for d, t, lang in ROWS if (lang or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                removed = [d for d, faults in left if f in faults]
                left = [r for r in left if f not in r[1]]
                shapley[f] += len(removed)
                fails = sum(f in faults for _, faults in rows)
                expected[part, order, step] = [
                    len(left), len(removed), fails - len(removed), sum(faults == f for _, faults in rows),
                    sum(d in good for d in removed), sum(d in toxic for d in removed), f,
                ]
        for (p, *_), counts in expected.items():
            if p == part:
                counts[-1] = shapley[counts[-1]]
    found = filter_audit.filter_interactions(documents, labels)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r)[:3]: list(r)[3:] for r in found.collect()} == expected
    assert filter_audit.filter_interactions(documents.limit(0), labels).count() == 0


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_shards_hold_equal_bytes(spark, coalesce):
    # Made-up documents: a third share one text, some are long, some have no text.
    rows = [(i, "the same text" if i % 3 == 0 else None if i % 50 == 1 else f"text {i} " * (1 + i % 7 + 40 * (i % 100 == 2)), "x") for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, shard string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        found = sharding.shard_documents(documents, shards=7).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(tuple(r["document"]) for r in found) == rows
    assert all(r["size"] == len((r["document"]["text"] or "").encode()) + 1 for r in found)
    total = sum(r["size"] for r in found)
    for shard in range(7):
        own = [r for r in found if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 7) <= max(r["size"] for r in found)
    assert sharding.shard_documents(documents.limit(0)).count() == 0


def test_boundaries_of_few_documents(spark):
    """Fewer documents than shards, and many rows that share text and id, still give whole results."""
    few = spark.createDataFrame([(1, "a"), (2, None), (None, "a")], "doc_id bigint, text string")
    found = sharding.shard_documents(few, shards=16).collect()
    assert len(found) == 3 and all(0 <= r["shard"] < 16 for r in found)
    same = spark.range(50).selectExpr("1L as doc_id", "'b' as text")
    assert {(r["shard"], r["slot"]) for r in sharding.shard_documents(same, shards=4).collect()} == {(found, i) for i in range(50) for found in [
        sharding.shard_documents(same, shards=4).first()["shard"]]}


def test_written_shards_read_back(spark, sf0001, scratch):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    sharding.write_shards(documents, f"{scratch}/shards", shards=4)
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted(map(tuple, back.select("document.*").collect())) == sorted(map(tuple, documents.collect()))
    rows = sharding.run_sharding(spark, sf0001).collect()
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in documents.collect()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {d: (len(t) + 1, zlib.crc32(t)) for d, t in texts.items()}
