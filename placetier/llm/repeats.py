"""Remove passages that repeat anywhere in the corpus, found with suffix arrays.

A passage repeats if its ``width`` bytes also start somewhere else. Equal passages hold the same
smallest hash of short byte strings, so that hash brings them to the same shard: each text is cut
into segments of neighbouring starts that share their smallest hash. Segments whose hash occurs nowhere
else are dropped at once. For each shard of the others a suffix array with common prefixes tells which
starts repeat. Equal segments take part once, with their number; what is found in one holds for all copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetier.llm.common import read_table, stored, text_job, whole_text
from placetier.llm.suffix_array import common_prefixes, suffix_array

WIDTH = 400
#: Bytes that are hashed together; a passage holds WIDTH - GRAM + 1 such strings.
GRAM = 32
#: Starts of one segment at most.
SEGMENT_STARTS = 512
#: Bytes of one suffix array, about. Hashes whose segments hold more are compared by passage.
SHARD_BYTES = 2 << 20
_SLICE = 1 << 16
_MIX = np.random.default_rng(1).integers(1, 1 << 63, 264, "u8") | np.uint64(1)


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` neighbouring values."""
    out = np.empty(max(len(values) - width + 1, 0), values.dtype)
    for at in range(0, len(out), _SLICE):  # slices that fit the processor's cache
        found, covered = values[at : at + _SLICE + width - 1], 1
        while covered < width:
            step = min(covered, width - covered)
            found = pick(found[:-step], found[step:])
            covered += step
        out[at : at + _SLICE] = found
    return out


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each start."""
    out = np.empty(max(len(data) - GRAM + 1, 0), "u8")
    for at in range(0, len(out), _SLICE):
        found, step = _MIX[data[at : at + _SLICE + GRAM - 1]], 1
        while step < GRAM:
            found = found[:-step] * _MIX[256 + step.bit_length()] + found[step:]
            step *= 2
        found ^= found >> np.uint64(32)
        found *= _MIX[256]
        out[at : at + _SLICE] = found ^ (found >> np.uint64(29))
    return out


def smallest_hashes(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each start of ``width`` bytes the smallest hash within them; and pairs of places, one after the
    other, that have the same smallest hash (two rows: first and second place)."""
    grams, reach = gram_hashes(data), width - GRAM + 1
    keys = _sliding(np.minimum, grams, reach)
    beyond = np.zeros(reach - 1, "u8")
    places = np.flatnonzero(grams == _sliding(np.maximum, np.concatenate([beyond, keys, beyond]), reach)) if len(keys) else np.zeros(0, "i8")
    same = grams[places[1:]] == grams[places[:-1]]
    return keys, np.array([places[:-1][same], places[1:][same]])


def text_segments(texts: DataFrame, width: int) -> DataFrame:
    """Segments of (row, text): row, key (smallest hash), first start, number of starts and content hash.

    ``twice`` marks segments that hold their smallest hash more than once and so may repeat themselves.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            offsets = np.frombuffer(column.buffers()[1], "i4")[column.offset : column.offset + len(column) + 1].astype("i8")
            data = np.frombuffer(column.buffers()[2] or b"", "u1")[offsets[0] : offsets[-1]]
            offsets -= offsets[0]
            keys, pairs = smallest_hashes(data, width)
            new = np.ones(len(keys), bool)
            new[1:] = keys[1:] != keys[:-1]
            new[offsets[:-1][offsets[:-1] < len(keys)]] = True
            starts = np.flatnonzero(new)
            n = np.diff(np.append(starts, len(keys)))
            pieces = -(-n // SEGMENT_STARTS)
            piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts = np.repeat(starts, pieces) + piece * SEGMENT_STARTS
            n = np.minimum(np.repeat(n, pieces) - piece * SEGMENT_STARTS, SEGMENT_STARTS)
            document = np.searchsorted(offsets, starts, "right") - 1
            n = np.minimum(n, offsets[document + 1] - width + 1 - starts)  # passages end within the document
            starts, n, document = (x[n > 0] for x in (starts, n, document))
            pair = np.searchsorted(pairs[0], starts)
            second = np.append(pairs[1], len(data))[pair]
            view = memoryview(data)
            content = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), (starts + n + width - 1).tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(pa.array(document)),
                    pa.array(keys[starts].view("i8")),
                    pa.array((starts - offsets[document]).astype("i4")),
                    pa.array(n.astype("i4")),
                    pa.array(np.array(content, "u8").view("i8")),
                    pa.array(second <= starts + n - 1 + width - GRAM),
                ],
                names=["row", "key", "start", "n", "content", "twice"],
            )

    kind = texts.schema["row"].dataType.simpleString()
    return texts.mapInArrow(cut, f"row {kind}, key bigint, start int, n int, content bigint, twice boolean")


def repeated_starts(data: np.ndarray, ends: np.ndarray, times: np.ndarray, width: int) -> np.ndarray:
    """Which starts have ``width`` bytes that occur several times.

    ``times`` tells how often the bytes from each start occur there, 0 for starts that do not count. ``data`` is the segments' bytes, each followed by one byte that belongs to none; ``ends`` tells for each
    byte where its segment ends.
    """
    text = data.astype("i8") + 2
    text[ends == np.arange(len(data))] = 1
    suffixes = suffix_array(np.append(text, 0), 258)[1:]
    shared = common_prefixes(data, ends, suffixes)[suffixes]
    group = np.cumsum(shared < width)
    several = np.bincount(group, weights=times[suffixes]) > 1
    found = np.zeros(len(data), bool)
    found[suffixes] = several[group]
    return found & (times > 0)


def shared_parts(segments: list[bytes], keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where in each segment a repeated passage can lie: from ``low`` up to ``high``.

    Each passage of a segment holds the string whose hash is the segment's key. So a repeated one lies within
    what the segment has in common with others around that string: at most as far to each side as with
    its neighbours when these are sorted by that side. Keys of segments that hold the string several
    times are left whole.
    """
    sizes = np.fromiter(map(len, segments), "i8", len(segments)) + 1
    data = np.frombuffer(b"\0".join(segments) + b"\0", "u1")
    first, segment = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
    grams = gram_hashes(data)
    places = np.flatnonzero(grams == keys.view("u8")[segment[: len(grams)]])
    times = np.bincount(segment[places], minlength=len(sizes))
    number = np.unique(keys, return_inverse=True)[1]
    single = np.bincount(number, weights=times != 1)[number] == 0
    places = places[single[segment[places]]]
    low, high = np.zeros(len(sizes), "i8"), sizes - 1
    if not len(places):
        return low, high
    ours, reach = segment[places], width - GRAM
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([np.zeros(reach, "u1"), data, np.zeros(width, "u1")]), width)
    own_key = np.ascontiguousarray(keys[ours]).view("u1").reshape(-1, 8)
    common = []
    for side in (windows[places][:, :reach][:, ::-1], windows[places + reach]):
        strings = np.ascontiguousarray(np.hstack([own_key, side, np.zeros_like(own_key[:, :1])]))
        order = np.argsort(strings.view(f"S{strings.shape[1]}").ravel(), kind="stable")
        differ = strings[order[1:]] != strings[order[:-1]]
        differ[:, -1] = True
        shared = np.concatenate([[0], np.maximum(differ.argmax(axis=1) - 8, 0), [0]])
        longest = np.empty(len(order), "i8")
        longest[order] = np.maximum(shared[1:], shared[:-1])
        common.append(longest)
    place = places - first[ours]
    low[ours] = np.maximum(place - common[0], 0)
    high[ours] = np.minimum(place + common[1], high[ours])
    return low, high


def compared_segments(segments: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Compare segments (row, key, content, copies, start, n, large) with the same key.

    Returns their repeated starts: (key, content, place, n), with places counted from the segment's start.
    Keys marked ``large`` have more segments than one task should hold: their passages are counted by hash.
    """
    wanted = segments.groupBy("row").agg(F.collect_list(F.struct("key", "content", "copies", "start", "n", "large")).alias("wanted"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The wanted segments' bytes; for large keys each passage's hash instead."""
        last = None
        for batch in batches:
            found = []
            for row, text, wanted in zip(batch.column("row").to_pylist(), batch.column("text"), batch.column("wanted").to_pylist()):
                if row == last:  # the join sorts by row, so repeated rows follow each other
                    continue
                last = row
                view = memoryview(text.as_buffer())
                for s in wanted:
                    one, at = (s["key"], s["content"], s["copies"]), s["start"]
                    if not s["large"]:
                        found.append((*one, 0, s["n"], bytes(view[at : at + s["n"] + width - 1]), None))
                    else:
                        found += [(*one, i, 1, None, xxhash.xxh3_128_digest(view[at + i : at + i + width])) for i in range(s["n"])]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*found)) or [[]] * len(types), types)],
                names=["key", "content", "copies", "place", "n", "bytes", "passage"],
            )

    def compare(group: pa.Table) -> pa.Table:
        """Repeated starts of one shard, as stretches."""
        segments = group["bytes"].to_pylist()
        low, high = shared_parts(segments, group["key"].to_numpy(), width)
        copies = group["copies"].to_numpy()
        low = np.where(copies > 1, 0, low)
        high = np.where(copies > 1, np.fromiter(map(len, segments), "i8", len(segments)), high)
        kept = np.flatnonzero(high - low >= width)
        if not len(kept):
            return group.select(["key", "content", "place", "n"]).slice(0, 0)
        n = (high - low)[kept] - width + 1
        data = np.frombuffer(b"\0".join(segments[i][low[i] : high[i]] for i in kept) + b"\0", "u1")
        sizes = n + width  # with the byte between
        first = np.cumsum(sizes) - sizes
        segment = np.repeat(np.arange(len(n)), sizes)
        place = np.arange(len(data)) - first[segment]
        times = np.where(place < n[segment], copies[kept][segment], 0)
        marked = repeated_starts(data, (first + sizes - 1)[segment], times, width)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype("i1")))
        begin, end = edges[::2], edges[1::2]
        source = kept[segment[begin]]
        return pa.table(
            {
                "key": group["key"].take(pa.array(source)),
                "content": group["content"].take(pa.array(source)),
                "place": pa.array((low[source] + place[begin]).astype("i4")),
                "n": pa.array((end - begin).astype("i4")),
            }
        )

    kind = "key bigint, content bigint, copies bigint, place int, n int, bytes binary, passage binary"
    fetched = stored(texts.join(wanted.hint("merge"), "row").mapInArrow(fetch, kind), "repeats-segments")
    small = fetched.where("passage is null")
    total = small.agg(F.sum(F.col("n") + width)).first()[0] or 0
    shard = F.pmod(F.xxhash64("key"), F.lit(2 * total // SHARD_BYTES + 1))
    result = small.withColumn("shard", shard).groupBy("shard").applyInArrow(compare, "key bigint, content bigint, place int, n int")
    passages = fetched.where("passage is not null")
    repeated = passages.groupBy("key", "passage").agg(F.sum("copies").alias("times")).where("times > 1").hint("merge")
    return result.unionByName(passages.join(repeated, ["key", "passage"], "left_semi").select("key", "content", "place", "n"))


def repeated_passages(texts: DataFrame, width: int = WIDTH) -> DataFrame:
    """(row, start, n): starts in the texts (row, text as bytes) whose ``width`` bytes also start elsewhere."""
    segments = stored(text_segments(texts, width), "repeats")
    keys = segments.groupBy("key").agg(F.count(F.lit(1)).alias("times"), F.max("twice").alias("twice"))
    repeated = stored(keys.where("times > 1 or twice").select("key"), "repeats-keys")
    shared = stored(segments.join(repeated.hint("merge"), "key").select("row", "key", "start", "n", "content"), "repeats-shared")
    one = F.min(F.struct("row", "start", "n")).alias("one")
    contents = stored(shared.groupBy("key", "content").agg(F.count(F.lit(1)).alias("copies"), one), "repeats-contents")
    sizes = contents.groupBy("key").agg((F.sum(F.col("one.n") + width) > SHARD_BYTES).alias("large"))
    compared = contents.join(sizes.hint("merge"), "key").select("one.*", "key", "content", "copies", "large")
    found = compared_segments(compared, texts, width)
    copies = shared.select("row", "key", "content", "start").join(found.hint("merge"), ["key", "content"])
    return copies.select("row", (F.col("start") + F.col("place")).alias("start"), "n")


def without_repeats(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Every document without its repeated passages.

    A byte is removed if it lies in ``width`` bytes that also start anywhere else in the table, in the
    same document too; all is judged on the texts as given. Returns doc_id, n_bytes, n_removed, n_spans
    (removed runs) and kept (the other bytes, joined). A null text is empty; shorter texts are kept whole.
    Of repeated rows, each is a repeat of the others. Other columns are ignored.
    """
    texts = documents.select("doc_id", F.encode(whole_text(), "UTF-8").alias("text"))
    texts = texts.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("row"), "text")
    found = repeated_passages(texts.where(F.length("text") >= width), width)
    spans = found.groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = np.frombuffer(text.as_buffer(), "u1")
                change = np.zeros(len(data) + 1, "i8")
                if spans.is_valid:
                    starts, n = (spans.values.field(k).to_numpy() for k in ("start", "n"))
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + n + width - 1, -1)
                removed = np.cumsum(change[:-1]) > 0
                runs = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
                result.append((len(data), int(removed.sum()), runs, data[~removed].tobytes()))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*result), types))] if result else [batch.column("doc_id"), *(pa.array([], t) for t in types)],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    marked = texts.join(spans.hint("merge"), "row", "left").select(F.col("row.doc_id").alias("doc_id"), "text", "spans")
    return marked.mapInArrow(remove, f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


@text_job
def run_repeat_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without repeated passages of 400 bytes."""
    left = without_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
