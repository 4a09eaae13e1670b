"""Near duplicates by SimHash fingerprints that differ in few bits.

Fingerprints within ``distance`` bits of each other are found by the general pigeonhole
principle: split the 64 bits into m parts with thresholds that add up to distance - m + 1;
then two such fingerprints differ by at most its threshold in at least one part.
Correlated bits go into the same part, which leaves the other parts selective. The
thresholds are chosen by dynamic programming on the candidates that they let through,
estimated from all fingerprints; a part with threshold -1 is not probed at all. Candidates
are compared in full, in blocks, and only links that join something leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetier.llm.common import read_table, stored, text_job, whole_text
from placetier.llm.links import spanning_links
from placetier.operators.clusters import connected_components

BITS = 64
SHINGLE_WORDS = 3
DISTANCE = 2
#: Fingerprints of one block; two blocks are compared in one task.
BLOCK = 4096


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text's word shingles (ASCII lower case), repeats included.

    A bit is 1 if it is set in over half of the shingles' hashes. A text with fewer words
    is one shingle; without words the fingerprint is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], "<u8")
    counts = np.zeros(BITS, "i8")
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at : at + (1 << 16)].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): each whole text's fingerprint as a signed 64-bit integer."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, "u8").view("i8"))], names=["doc_id", "fp"]
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.encode(whole_text(), "UTF-8").alias("text"))
    return texts.mapInArrow(compute, f"doc_id {id_type}, fp bigint")


def bit_agreement(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have both bit i and bit j set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch.column("fp").to_numpy().view("u1").reshape(-1, 8), axis=1, bitorder="little").astype("f4")
            total += bits.T @ bits
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel().astype("i8")) for a in (i, j, total)], names=["i", "j", "both"])

    sums = distinct.mapInArrow(count, "i bigint, j bigint, both bigint").groupBy("i", "j").agg(F.sum("both").alias("both"))
    both = np.zeros((BITS, BITS))
    for row in sums.collect():  # 64 x 64 numbers
        both[row["i"], row["j"]] = row["both"]
    return distinct.count(), both


def correlated_parts(n: int, both: np.ndarray, m: int) -> list[list[int]]:
    """The bits in ``m`` parts of about the same width, correlated bits together."""
    share = both / max(n, 1)
    single = np.diag(share)
    spread = np.sqrt(np.maximum(single * (1 - single), 1e-9))
    alike = np.abs(share - np.outer(single, single)) / np.outer(spread, spread)
    left, parts = list(range(BITS)), []
    for k in range(m):
        width = -(-len(left) // (m - k))
        part = [max(left, key=lambda b: alike[b, left].sum())]
        left.remove(part[0])
        while len(part) < width:
            part.append(max(left, key=lambda b: alike[b, part].sum()))
            left.remove(part[-1])
        parts.append(sorted(part))
    return parts


def part_costs(n: int, both: np.ndarray, part: list[int], distance: int) -> list[float]:
    """Estimated work to probe a part with threshold -1, 0, ... ``distance``: probes and candidates.

    Two random fingerprints' differences within the part follow from the joint counts of
    neighbouring pairs of bits, taken as independent of the other pairs.
    """
    share, differ = both / max(n, 1), np.array([1.0])
    for a, b in zip(part[::2], part[1::2] + [None] * (len(part) % 2)):
        if b is None:
            same = share[a, a] ** 2 + (1 - share[a, a]) ** 2
            step = [same, 1 - same]
        else:
            p11 = share[a, b]
            p10, p01 = share[a, a] - p11, share[b, b] - p11
            p00 = 1 - p11 - p10 - p01
            both_differ = 2 * (p11 * p00 + p10 * p01)
            same = p11**2 + p10**2 + p01**2 + p00**2
            step = [same, 1 - same - both_differ, both_differ]
        differ = np.convolve(differ, step)
    probes = np.cumsum([comb(len(part), t) for t in range(distance + 1)])
    return [0.0] + [float(n * probes[t] + n * n / 2 * differ[: t + 1].sum()) for t in range(distance + 1)]


def choose_thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds (each at least -1) that add up to ``total`` at the least cost, by dynamic programming."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for so_far, (cost, chosen) in best.items():
            for t, more in enumerate(part, -1):
                if so_far + t not in step or cost + more < step[so_far + t][0]:
                    step[so_far + t] = (cost + more, [*chosen, t])
        best = step
    return best[total]


def plan_probes(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The parts to probe and their thresholds, for the number of parts that costs least."""
    plans = []
    for m in range(1, distance + 3):
        parts = correlated_parts(n, both, m)
        cost, chosen = choose_thresholds([part_costs(n, both, p, distance) for p in parts], distance - m + 1)
        plans.append((cost, [(p, t) for p, t in zip(parts, chosen) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def fingerprint_links(distinct: DataFrame, distance: int = DISTANCE, block: int = BLOCK) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints within ``distance`` bits.

    The links join the same groups as all such pairs would, but are not all pairs.
    """
    probes = plan_probes(*bit_agreement(distinct), distance)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each probed part, the key of the fingerprint itself and of its neighbours within the threshold."""
        for batch in batches:
            fps = batch.column("fp").to_numpy().view("u8")
            for k, (part, threshold) in enumerate(probes):
                mask = np.uint64(sum(1 << b for b in part))
                for t in range(threshold + 1):
                    for flipped in combinations(part, t):
                        keys = (fps & mask) ^ np.uint64(sum(1 << b for b in flipped))
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(np.full(len(fps), k, "i4")),
                                pa.array(keys.view("i8")),
                                batch.column("fp"),
                                pa.array(np.full(len(fps), t == 0)),
                            ],
                            names=["part", "key", "fp", "own"],
                        )

    signed = distinct.mapInArrow(sign, "part int, key bigint, fp bigint, own boolean")
    # Keys with one fingerprint link nothing; large ones are split into blocks, and every two blocks meet.
    sizes = signed.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own_block = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    meets = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda b: F.struct(F.least(b, "own_block").alias("low"), F.greatest(b, "own_block").alias("high")),
    )
    tiles = (
        signed.join(sizes, ["part", "key"])
        .withColumn("blocks", blocks)
        .withColumn("own_block", own_block)
        .select("part", "key", "fp", "own", F.explode(meets).alias("tile"))
        .select("part", "key", "tile.low", "tile.high", "fp", "own")
        .repartition("part", "key", "low", "high")
        .sortWithinPartitions("part", "key", "low", "high")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the fingerprints of each tile; the rows of a tile may span batches."""
        columns, held = ("part", "key", "low", "high"), None
        for batch in chain(batches, [None]):
            if batch is not None:
                held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if held is None or not held.num_rows:
                continue
            ids = [held[c].to_numpy() for c in columns]
            new = np.ones(held.num_rows, bool)
            new[1:] = np.any([x[1:] != x[:-1] for x in ids], axis=0)
            starts = np.flatnonzero(new)
            end = held.num_rows if batch is None else starts[-1]
            tile, fps, own = np.cumsum(new)[:end], held["fp"].to_numpy()[:end].view("u8"), held["own"].to_numpy()[:end]
            held = held.slice(end)
            found = [np.zeros((2, 0), "i8")]
            at, apart = np.arange(end), 1
            while len(at := at[at + apart < end]) and len(at := at[tile[at] == tile[at + apart]]):
                close = (own[at] | own[at + apart]) & (np.bitwise_count(fps[at] ^ fps[at + apart]) <= distance)
                found.append(np.array([at[close], at[close] + apart]))
                apart += 1
            links = spanning_links(*np.concatenate(found, axis=1), end)
            yield pa.RecordBatch.from_arrays([pa.array(fps[x].view("i8")) for x in links], names=["src", "dst"])

    return tiles.mapInArrow(compare, "src bigint, dst bigint")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id: the smallest doc_id reachable by links.

    Fingerprints that differ in at most ``distance`` bits are linked. Null and empty texts
    have fingerprint 0. Repeated rows stay repeated. An empty table gives no rows.
    """
    hashed = stored(fingerprints(documents, shingle_words), "simhash")
    groups = hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    distinct = stored(groups, "simhash-distinct")
    labels = connected_components(stored(fingerprint_links(distinct.select("fp"), distance), "simhash-links"))
    labelled = distinct.join(labels.withColumnRenamed("node", "fp"), "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    smallest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    components = stored(labelled.join(smallest, "label").select("fp", "component_id"), "simhash-components")
    return hashed.join(components, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """One document of each group, that with the smallest doc_id, with all its columns.

    Rows may share a doc_id or have none: they are told apart by their texts. A null doc_id
    sorts after all others.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.sha2(whole_text(), 256).alias("text_sha256"))
    own = documents.select(F.struct("*").alias("document"), row.alias("row"))
    groups = near_duplicate_groups(own.select(F.col("row").alias("doc_id"), "document.text"), shingle_words, distance)
    kept = groups.select(F.col("component_id").alias("row")).distinct()
    return own.join(kept, "row").dropDuplicates(["row"]).select("document.*")


@text_job
def run_simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and group of near duplicates."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
