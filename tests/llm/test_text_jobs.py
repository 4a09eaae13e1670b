"""Jobs over whole texts against plain restatements, on small rows with odd ones among them."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from placetier.llm import exact_dedup, licences, mixing, packing, quality, repeats, simhash, token_files
from placetier.llm.tokens import PieceEncoder, vocabulary

SCHEMA = "doc_id bigint, text string, source string, part int, run string"
LONG = " ".join(f"word{i % 977} Straße été," for i in range(9000))
# Made-up texts: empty, white space only, copies, near copies, repeats inside one text, and one very long.
ROWS = [
    (1, "The quick brown fox jumps over the lazy dog.", "a", 1, "x"),
    (2, "The  quick brown\nfox jumps over the lazy dog.", "a", 1, "x"),
    (3, None, None, None, None),
    (4, "", "b", 1, "x"),
    (5, " \t\n", "b", 1, "x"),
    (6, LONG, "b", 1, "x"),
    (7, "prefix " + LONG[5000:5600] + " suffix", "c", 1, "x"),
    (8, "na " * 400, "c", 1, "x"),
    (9, "one two", None, 1, "x"),
    (10, "ONE TWO", "d", 1, "x"),
    (11, LONG + " end", "a", 1, "x"),
    (12, "Licensed under the Apache License, Version 2.0. CC-BY; all rights reserved, ALL rights-reserved", "a", 1, "x"),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def encoded(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_encoder_equals_the_tokenizer(tokenizer):
    encoder = PieceEncoder(vocabulary(), capacity=50)
    letters = "aAbéÉßþÿµªºİıſ'st 're\n\t\x1c　.,!<|>_-09²½́한ΣΑς☃\x00"
    random = np.random.default_rng(3)
    texts = ["".join(random.choice(list(letters), random.integers(0, 14))) + end for end in ("", "<|endoftext|>", "don't") for _ in range(700)]
    for text in texts + [r[1] or "" for r in ROWS]:
        assert encoder.encode(text) == packed(encoded(tokenizer, text)), repr(text)


def test_token_files_read_back(spark, documents, nothing, tokenizer, scratch):
    token_files.write_token_files(documents, f"{scratch}/tokens", vocabulary(), end_id=2)
    found, start = by_id(token_files.read_token_files(spark, f"{scratch}/tokens")), 0
    for doc_id, text, *_ in ROWS:
        ids = [*encoded(tokenizer, text), 2]
        assert (found[doc_id]["start"], found[doc_id]["ids"]) == (start, ids)
        start += len(ids)
    token_files.write_token_files(nothing, f"{scratch}/none", vocabulary(), end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_exact_duplicates(documents, nothing):
    again = documents.unionByName(documents.where("doc_id = 1"))
    groups = {}
    for doc_id, text, *_ in [*ROWS, ROWS[0]]:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    expected = sorted((d, min(g), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g)
    found = exact_dedup.duplicate_groups(again).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == expected
    assert sorted(r["doc_id"] for r in found if r["kept"]) == sorted(min(g) for g in groups.values())
    kept = exact_dedup.drop_duplicates(again)
    assert kept.columns == documents.columns and kept.count() == len(groups)
    assert exact_dedup.duplicate_groups(nothing).count() == 0


def test_copies_spread_over_many_partitions(spark):
    rows = spark.range(600).selectExpr("id as doc_id", "if(id % 3 = 0, 'the same text', concat('text ', id)) as text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = by_id(exact_dedup.duplicate_groups(rows))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert all((r["keep_id"], r["group_size"]) == ((0, 200) if d % 3 == 0 else (d, 1)) for d, r in found.items())


def test_packing_places_every_piece(documents, nothing, tokenizer):
    found = packing.pack_documents(documents, vocabulary(), end_id=1, capacity=256).collect()
    expected = set()
    for doc_id, text, *_ in ROWS:
        ids = [*encoded(tokenizer, text), 1]
        expected |= {(doc_id, i // 256, i, len(ids[i : i + 256]), zlib.crc32(packed(ids[i : i + 256]))) for i in range(0, len(ids), 256)}
    assert {tuple(r[:5]) for r in found} == expected and len(found) == len(expected)
    sequences = {}
    for r in sorted(found, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 256
    assert packing.pack_documents(nothing, vocabulary()).count() == 0


def test_groups_with_gaps_are_packed_again(spark):
    sizes = np.random.default_rng(5).integers(1, 60, 800)
    pieces = spark.createDataFrame([(i, 0, int(n)) for i, n in enumerate(sizes)], "doc_id bigint, piece int, length bigint")
    found = packing.pack(pieces, capacity=100, group_pieces=100).collect()
    assert len(found) == 800
    assert len({r["sequence_id"] for r in found}) <= packing.fewest_bins(sizes, 100) + 2


def test_lower_bound_never_exceeds_a_packing():
    random = np.random.default_rng(2)
    for _ in range(200):
        lengths = random.integers(1, 21, random.integers(1, 12))
        bins, _ = packing.best_fit_decreasing(lengths, 20)
        assert np.bincount(bins, lengths).max() <= 20
        assert -(-lengths.sum() // 20) <= packing.fewest_bins(lengths, 20) <= bins.max() + 1


def test_mix_meets_each_target(spark, documents, nothing):
    sizes = {d: len((t or "").encode().split()) for d, t, *_ in ROWS}
    plan = by_id(mixing.mix_plan(documents))
    assert {d: r["size"] for d, r in plan.items()} == sizes
    by_source = {}
    for doc_id, _, source, *_ in ROWS:
        by_source.setdefault(source, []).append(doc_id)
    names = sorted(filter(None, by_source)) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    limits = {s: 3 * sum(sizes[d] for d in ids) for s, ids in by_source.items()}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(limits[s] for s in full)
        share = rest / sum(w for s, w in weights.items() if s not in full)
        over = {s for s in weights if s not in full and share * weights[s] > limits[s]}
        if not over:
            break
        full |= over
    assert full  # the rows are made so that some source is too small for its weight
    for source, ids in by_source.items():
        target = limits[source] if source in full else share * weights[source]
        assert plan[ids[0]]["target"] == pytest.approx(target)
        assert abs(sum(plan[d]["taken"] for d in ids) - target) <= 1
        assert all(plan[d]["taken"] <= 3 * sizes[d] for d in ids)
    mixed = mixing.mix(documents)
    assert mixed.columns == documents.columns
    assert sum(len(r["text"].encode().split()) for r in mixed.collect()) == sum(r["taken"] for r in plan.values())
    assert mixing.mix_plan(nothing).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(documents, nothing):
    prints = {d: plain_fingerprint(t) for d, t, *_ in ROWS}
    groups = {d: d for d in prints}
    for _ in prints:
        groups = {d: min(groups[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 2) for d in prints}
    found = by_id(simhash.near_duplicate_groups(documents))
    assert {d: (int(r["fingerprint"], 16), r["component_id"]) for d, r in found.items()} == {d: (prints[d], groups[d]) for d in prints}
    assert sorted(r["doc_id"] for r in simhash.drop_near_duplicates(documents).collect()) == sorted(set(groups.values()))
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_close_fingerprints_are_linked_in_blocks(spark):
    random = np.random.default_rng(4)
    values = {int(v) for v in random.integers(0, 1 << 62, 60)}
    values |= {v ^ (1 << int(a)) ^ (1 << int(b)) for v in list(values) for a, b in random.integers(0, 62, (6, 2))}
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp bigint"), block=3).collect()
    group = {v: v for v in values}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v

    for link in links:
        assert (link["src"] ^ link["dst"]).bit_count() <= 2
        group[root(link["src"])] = root(link["dst"])
    assert all(root(a) == root(b) for a in values for b in values if (a ^ b).bit_count() <= 2)


def without_repeats(texts, width):
    """Each text's number of removed bytes and the rest, by counting all strings of ``width`` bytes."""
    seen = {}
    for text in texts:
        for i in range(len(text) - width + 1):
            seen[text[i : i + width]] = seen.get(text[i : i + width], 0) + 1
    for text in texts:
        removed = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if seen[text[i : i + width]] > 1:
                removed[i : i + width] = b"\1" * width
        yield sum(removed), bytes(b for b, r in zip(text, removed) if not r)


@pytest.mark.parametrize("shard_bytes", [2 << 20, 2000])
def test_repeated_passages_go(spark, nothing, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    rows = [(d, (t or "")[:3000]) for d, t, *_ in ROWS] + [(20 + i, f"{i} before {LONG[300 + i : 900]} after {i}") for i in range(12)]
    rows[2] = (3, None)
    found = by_id(repeats.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")))
    expected = without_repeats([(t or "").encode() for _, t in rows], 400)
    for (doc_id, text), (n_removed, kept) in zip(rows, expected):
        r = found[doc_id]
        assert (r["n_bytes"], r["n_removed"], bytes(r["kept"])) == (len((text or "").encode()), n_removed, kept), doc_id
    assert repeats.without_repeats(nothing).count() == 0


@pytest.mark.parametrize("shard_bytes", [2 << 20, 2000])
def test_repeated_rows_repeat_each_other(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    rows = [(1, LONG[:700])] * 5 + [(None, LONG[1000:1500])] * 2 + [(2, LONG[2000:2600])]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"] - r["n_removed"]) for r in found) == [(0, 0)] * 2 + [(1, 0)] * 5 + [(2, len(LONG[2000:2600].encode()))]


def test_licence_places(documents, nothing):
    found = by_id(licences.licence_notices(documents))
    notice = found[12]
    assert (notice["n_words"], notice["n_base"], notice["first_word"], notice["last_word"]) == (16, 3, 8, 13)
    assert (notice["base_labels"], notice["labels"]) == ("cc-by,reserved", "apache-2.0,cc-by,reserved")
    assert found[3]["n_words"] == 0 and found[3]["labels"] == "" and found[3]["first_word"] is None
    assert licences.licence_notices(nothing).count() == 0


def test_templates_accept_exactly_their_wordings():
    automaton = licences.compile_template("under <<opt>> the <<end>> x <<var:2>> license")
    accepted = ["under x license", "under the x license", "under x a license", "under the x a b license"]
    refused = ["under license", "under the license", "under x a b c license", "under a x license", "x license"]
    for text in accepted + refused:
        words = text.encode().split()
        assert (automaton.match(words, 0) == len(words)) == (text in accepted), text
    for wrong in ("<<opt>> a", "a <<end>>", "<<var:1>> a", "<<opt>> a <<end>>"):
        with pytest.raises(ValueError):
            licences.compile_template(wrong)


def wording(label):
    """A template's text without its markup; replaceable parts hold one made-up holder."""
    text = re.sub(r"<<(opt|end)>>", "", licences.TEMPLATES[label])
    return re.sub(r"<<var:(\d+)>>", lambda m: "1." if m[1] == "1" else "Example Holder, Inc.", text)


def test_whole_licences_need_their_mandatory_words(spark):
    scanner = licences.LicenceScanner(licences.PHRASES, licences.TEMPLATES)

    def labels(text):
        return scanner.scan(text.encode())[3]

    for label in ("mit-grant", "bsd"):
        text = wording(label)
        assert label in labels(text)
        words = text.split()
        for at in range(1, len(words), 9):
            if words[at] not in ("1.", "Example", "Holder,", "Inc.") and "Example" not in words[at - 1 : at + 2]:
                changed = " ".join([*words[:at], "otherwise-not", *words[at + 1 :]])
                # A changed word within an optional part is no part of it either.
                assert label not in labels(changed), words[at]
    first = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files. You may NOT sell it."
    assert "mit-grant" not in labels(first)
    assert "copyright-notice" in labels("Copyright (c) 2015, The Regents of the University of California. All rights reserved.")


def test_phrases_against_a_plain_search(spark):
    random = np.random.default_rng(13)
    parts = ["CC", "by", "cc", "-BY", "general", "Public", "license", "all", "rights", "RESERVED", "é", "reservedé", ",", "\n", "_", "0"]
    rows = [(i, "".join(str(random.choice(parts)) + str(random.choice([" ", "", ". "])) for _ in range(60))) for i in range(150)]
    found = by_id(licences.licence_notices(spark.createDataFrame(rows, "doc_id bigint, text string")))
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = {(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()}
        starts = [i for i, _ in places]
        r = found[doc_id]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(words), len(starts), min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))


def test_quality_on_held_out_rows(spark, nothing):
    random = np.random.default_rng(6)
    words = ["".join(random.choice(list("aeioustrnl"), 5)) for _ in range(300)]
    rows = []
    for i in range(240):
        text = [str(w) for w in random.choice(words, 60)]
        rows.append((i, " ".join(text) + "." if i % 3 else " ".join(f"{w}!!!" for w in text), i % 3 and 1))
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.fit_quality(labelled.where("doc_id < 160"))
    scores = by_id(quality.quality_scores(labelled.where("doc_id >= 160"), model))
    assert all((scores[d]["score"] >= quality.ACCEPT) == (good == 1) for d, _, good in rows[160:])
    odd = by_id(quality.quality_scores(spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string"), model))
    assert odd[1]["score"] == odd[2]["score"] and 0 <= odd[1]["score"] <= 1
    one_class = quality.fit_quality(labelled.where("quality = 1"))
    assert one_class.scorer()("any text") > quality.ACCEPT
    assert quality.quality_scores(nothing, one_class).count() == 0


def test_quality_of_very_long_texts(spark):
    """Long texts are told apart by what they say, all through, not by how much they hold."""
    random = np.random.default_rng(8)
    words = ["".join(w) for w in random.choice(list("abcdefghijklmnopqrstuvwxyz"), (6000, 6))]

    # Made-up texts: good and bad ones use different words.
    def text(n, good):
        return " ".join(random.choice(words[good::2], n))

    rows = [(i, text(100, i % 2), i % 2) for i in range(400)]
    model = quality.fit_quality(spark.createDataFrame(rows, "doc_id bigint, text string, quality int"))
    good, bad = text(300000, 1), text(300000, 0)
    score = model.scorer()
    assert score(good) > 0.9 and score(bad) < 0.1
    assert score(f"{bad} {good}") == pytest.approx(score(f"{good} {bad}"), abs=0.1)


def test_whole_texts_fit_the_quality_model(spark, monkeypatch):
    """What only the end of a long text says still teaches; a smaller budget of cells keeps both classes."""
    monkeypatch.setattr(quality, "WINDOW_TOKENS", 50)
    # Made-up texts: they differ in their last words alone.
    rows = [(i, f"{'same words all over ' * 60} {'fine thanks' if i % 2 else 'buy now'} {i}", i % 2) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    for cells in (quality.SAMPLE_CELLS, 20000):
        score = quality.fit_quality(labelled, sample_cells=cells).scorer()
        assert score(rows[1][1]) > 0.5 > score(rows[0][1])


def test_rows_that_share_an_id_or_have_none(spark):
    """Every row is judged, kept and mixed by itself."""
    random = np.random.default_rng(9)
    # Made-up texts; eight rows have no id and eight share one.
    texts = [" ".join(f"w{n}" for n in random.integers(0, 10**6, 50 + i)) for i in range(16)]
    rows = [(7 if i % 2 else None, t, "ab"[i % 3 == 0], i, "x") for i, t in enumerate(texts)]
    copies = [(7, texts[1] + " ", "a", 16, "x"), (None, texts[1] + "  ", "a", 17, "x")]
    documents = spark.createDataFrame(rows, SCHEMA)

    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows + copies, SCHEMA)).collect()
    assert sorted(r["text"].strip() for r in kept) == sorted(texts)

    mixed = mixing.mix(documents, weights=(1,)).collect()
    taken = {s: sum(len(r["text"].split()) for r in mixed if r["source"] == s) for s in "ab"}
    plan = mixing.mix_plan(documents, weights=(1,)).collect()
    assert sum(taken.values()) == sum(r["taken"] for r in plan)
    assert max(taken.values()) - min(taken.values()) <= 1

    cells = {i: np.concatenate(quality.ngram_cells(texts[i])) for i in (2, 3)}
    worse, better = np.setdiff1d(cells[2], cells[3]), np.setdiff1d(cells[3], cells[2])
    weights = np.repeat(np.array([-1, 1], "f4"), [len(worse), len(better)])
    model = quality.QualityModel(np.concatenate([worse, better]), weights, 0.0, 100.0, 0.0)
    judged = quality.drop_low_quality(documents.where("part in (2, 3)"), model).collect()
    assert [r["part"] for r in judged] == [3]
    by_part = {r["part"] for r in quality.drop_low_quality(documents, model, accept=0.0).collect()}
    assert by_part == set(range(16))


def test_columns_of_any_name_come_back(spark):
    """Names that a job might use itself, and structs, stay as they are."""
    names = ["_row", "row", "document", "_own_hash", "hash", "size", "taken", "epoch", "kept_id", "range", "key"]
    # Made-up texts without copies among them.
    rows = [(i, " ".join(f"w{i * 100 + j}" for j in range(30)), "a", *[f"{n}{i}" for n in names]) for i in range(1, 9)]
    documents = spark.createDataFrame(rows, f"doc_id bigint, text string, source string, {' string, '.join(names)} string")
    for result in (mixing.mix(documents), exact_dedup.drop_duplicates(documents), simhash.drop_near_duplicates(documents, distance=0)):
        assert result.columns == documents.columns
        assert sorted(map(tuple, result.collect())) == rows


def test_quality_stage_learns_from_the_tables(spark, scratch):
    """Documents without labels are judged by what the tables teach; without both classes all stay."""
    # Made-up texts: good ones end in full stops, bad ones shout.
    rows = [(i, f"item {i} " + ("is fine." if i % 2 else "BUY NOW!!!"), "a", 1, "x") for i in range(200)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/taught/documents.parquet")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/untaught/documents.parquet")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, quality int")
    labels.write.parquet(f"{scratch}/taught/labels.parquet")
    labels.where("doc_id = 1").write.parquet(f"{scratch}/untaught/labels.parquet")
    fresh = spark.createDataFrame([(i + 1000, *row) for i, *row in rows[:20]], SCHEMA)
    kept = corpus_pipeline.keep_good_documents(spark, fresh, f"{scratch}/taught").collect()
    assert sorted(r["doc_id"] for r in kept) == list(range(1001, 1020, 2))
    with pytest.warns(UserWarning, match="both good and bad"):
        assert corpus_pipeline.keep_good_documents(spark, fresh, f"{scratch}/untaught").count() == 20


def test_pipeline_from_documents_to_sequences(spark, scratch, tokenizer):
    """Bad texts, exact and near copies go; all that the mix takes is packed."""
    random = np.random.default_rng(12)

    # Made-up texts: good ones end in full stops, bad ones shout.
    def text(i, n):
        return " ".join(f"w{v}" + ("." if i % 4 else "!!!") for v in random.integers(0, 5000, n))

    rows = [(i, text(i, 40 + i % 7), "ab"[i % 2], "x") for i in range(160)]
    rows += [(i + 1000, rows[i][1].replace(" ", "  "), "a", "x") for i in range(1, 20)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string, _row string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(160)], "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")
    packed_rows = corpus_pipeline.run(spark, scratch).collect()
    good = {i for i in range(160) if i % 4}
    assert {r["doc_id"] for r in packed_rows} <= good
    assert len({r["doc_id"] for r in packed_rows}) > 0.4 * len(good)
    lengths = {}
    for r in packed_rows:
        lengths[r["sequence_id"]] = lengths.get(r["sequence_id"], 0) + r["length"]
    assert max(lengths.values()) <= 4096
