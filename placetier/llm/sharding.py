"""Deal documents to shards of nearly equal size in bytes, each in the order of a random key.

A histogram sort: the bytes below evenly spaced candidate keys are counted exactly, and the
candidates are refined around each shard's ideal boundary until the counted bytes are
close enough. Only then do the documents move, once, each straight to its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placetier.llm.common import read_table, stored, text_job, whole_text

SHARDS = 16
#: Boundaries may be off by this share of a shard.
TOLERANCE = 0.001
#: Keys have so many bits: the first ones come from the text, so that equal texts are neighbours, the last ones from the doc_id too.
KEY_BITS, TEXT_BITS = 62, 40
#: Each count tries 2 ** PROBE_BITS candidates around each boundary.
PROBE_BITS = 10


def size_in_bytes() -> Column:
    """A document's UTF-8 bytes and one for its end."""
    return (F.octet_length(whole_text()) + 1).cast("bigint")


def shard_key() -> Column:
    text = F.shiftrightunsigned(F.xxhash64(F.lit(11), whole_text()), 64 - TEXT_BITS)
    rest = F.shiftrightunsigned(F.xxhash64(F.lit(12), whole_text(), "doc_id"), 64 - KEY_BITS + TEXT_BITS)
    return F.shiftleft(text, KEY_BITS - TEXT_BITS) + rest


def find_splitters(sizes: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """The first keys of all shards but the first, so that each shard holds about the same bytes.

    ``sizes`` has key and size. Each round counts the bytes of equal ranges of keys, at first over all
    keys, then within the ranges that hold a boundary. The driver sees ``shards`` times 2 ** PROBE_BITS sums at most.
    A boundary is settled when it is within the tolerance or its range is a single key.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    goals = {i: total * i / shards for i in range(1, shards)}
    settled: dict[int, int] = {}
    # The boundary's range: its first key, and the bytes before it.
    open_ranges = {i: (0, 0) for i in goals}
    bits = KEY_BITS
    while open_ranges:
        step = min(PROBE_BITS, bits)
        starts = sorted({start for start, _ in open_ranges.values()})
        part = F.shiftright("key", bits - step)
        within = F.shiftright("key", bits).isin([start >> bits for start in starts])
        sums: dict[int, list[tuple[int, int]]] = {}
        for cell, n in sizes.where(within).groupBy(part.alias("cell")).agg(F.sum("size")).orderBy("cell").collect():
            sums.setdefault(cell >> step, []).append((cell << (bits - step), n))
        bits -= step
        for i, (start, before) in list(open_ranges.items()):
            for key, n in sums.get(start >> (bits + step), []):
                if before + n >= goals[i]:
                    break
                before += n
            else:
                key, n = start, 0
            low, high = goals[i] - before, before + n - goals[i]
            if not bits or min(low, high) <= tolerance * total / shards:
                settled[i] = key if low <= high else key + (1 << bits)
                del open_ranges[i]
            else:
                open_ranges[i] = (key, before)
    return [settled[i] for i in sorted(settled)]


def shard_documents(documents: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """The rows of ``documents`` with their shard (from 0), slot (place in the shard, gapless from 0) and size.

    Returns document (a struct of the row's own columns), size (bytes of the text and one more), shard and slot. Shards hold nearly
    equal bytes, as far as single documents allow. Equal texts are neighbours and share a shard unless a
    boundary has to split them. The same rows get the same shards. A null text is empty; rows that share both text and
    doc_id stay together; an empty table gives no rows.
    """
    keyed = documents.select(F.struct("*").alias("document"), size_in_bytes().alias("size"), shard_key().alias("key"))
    splitters = find_splitters(stored(keyed.select("key", "size"), "shard-sizes"), shards, tolerance)
    shard = sum(((F.col("key") >= s).cast("int") for s in splitters), F.lit(0)) if splitters else F.lit(0)
    # A shard takes as many partitions as it needs. Within one, rows are numbered as they lie.
    moved = (
        keyed.repartitionByRange("key")
        .sortWithinPartitions("key")
        .select("document", "size", shard.alias("shard"), F.monotonically_increasing_id().alias("place"))
    )
    placed = stored(moved, "shards")
    part = F.shiftright("place", 33)
    runs = placed.groupBy("shard", part.alias("part")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(
        F.col("shard").alias("_shard"), F.col("part").alias("_part"), (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")
    )
    # One row for each partition and shard at most.
    numbered = placed.join(F.broadcast(starts), (F.col("shard") == F.col("_shard")) & (part == F.col("_part")))
    return numbered.select("document", "size", "shard", (F.col("place") + F.col("shift")).alias("slot"))


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS, tolerance: float = TOLERANCE) -> None:
    """Write the documents to one folder ``shard=<n>`` each under ``path``, with their slots."""
    placed = shard_documents(documents, shards, tolerance)
    placed.write.partitionBy("shard").option("compression", "zstd").parquet(path)


@text_job
def run_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with the checksum of the text that lies there."""
    return shard_documents(read_table(spark, tables_dir, "documents")).select(
        "document.doc_id",
        "size",
        F.crc32(F.coalesce("document.text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
