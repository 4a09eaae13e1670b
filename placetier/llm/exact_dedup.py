"""Exact duplicates of whole texts, found by sorting the texts.

Texts are equal when they are identical after every run of white space became
one space. Sampled splitters range-partition the normalised texts, each partition
is sorted (spilling to disk when needed), equal texts are then neighbours and are
compared in full. The sort goes on by ``doc_id``, so a group of copies may spread
over many partitions; runs that touch a partition's edge are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placetier.llm.common import read_table, stored, text_job, whole_text

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised_text(column: str = "text") -> Column:
    return F.regexp_replace(whole_text(column), WHITE_SPACE, " ")


def _run_rows(part: int, runs, ids: pa.Array, hashes: pa.Array, heads: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids, hashes, pa.array(np.full(len(runs), part, "i4")), pa.array(runs, pa.int64()), heads, texts],
        names=["doc_id", "text_sha256", "part", "run", "head", "edge_text"],
    )


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbouring texts of one sorted partition.

    Runs with the splitter key of the partition's first or last row may go on in
    another partition: one more row for each carries their text.
    """
    part = TaskContext.get().partitionId()
    run, text, key, first_key = -1, None, None, None
    open_runs: dict[int, str] = {}  # those with the key of the last row
    id_type = pa.int64()

    def edge_rows(found: dict[int, str]) -> pa.RecordBatch:
        n = len(found)
        nothing = pa.nulls(n, pa.string())
        return _run_rows(part, list(found), pa.nulls(n, id_type), nothing, pa.nulls(n, pa.bool_()), pa.array(found.values(), pa.string()))

    for batch in batches:
        if not batch.num_rows:
            continue
        texts, keys = batch.column("text"), batch.column("key").to_numpy(zero_copy_only=False)
        id_type = batch.column("doc_id").type
        new = np.ones(len(keys), bool)
        new[0] = texts[0].as_py() != text
        new[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        runs = run + np.cumsum(new)
        yield _run_rows(part, runs, batch.column("doc_id"), batch.column("text_sha256"), pa.array(new), pa.nulls(len(keys), pa.string()))

        first_key = keys[0] if first_key is None else first_key
        starts = np.flatnonzero(new)
        if found := {int(runs[i]): texts[int(i)].as_py() for i in starts[keys[starts] == first_key]}:
            yield edge_rows(found)
        last = {int(runs[i]): texts[int(i)].as_py() for i in starts[keys[starts] == keys[-1]]}
        open_runs = open_runs | last if keys[-1] == key else last
        run, text, key = int(runs[-1]), texts[len(keys) - 1].as_py(), keys[-1]
    if open_runs:
        yield edge_rows(open_runs)


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """For every row of (doc_id, text): the row of equal text that stays.

    Returns doc_id, keep_id (smallest doc_id of the group), group_size, kept and
    text_sha256 (of the normalised text). A null text is the empty text, and empty
    texts are copies of each other. Of repeated rows with the same doc_id and
    text, exactly one is kept. A null doc_id sorts before all others. An empty
    table gives no rows; other columns are ignored.
    """
    texts = documents.select("doc_id", normalised_text().alias("text"))
    # A short prefix and a hash as splitters keep the sample that Spark gathers small.
    keyed = texts.select("doc_id", "text", F.substring("text", 1, 24).alias("prefix"), F.xxhash64("text").alias("key"))
    ordered = (
        keyed.repartitionByRange("prefix", "key", "doc_id")
        .sortWithinPartitions("prefix", "key", "text", "doc_id")
        .select("doc_id", "key", "text", F.sha2("text", 256).alias("text_sha256"))
    )
    id_type = documents.schema["doc_id"].dataType.simpleString()
    numbered = stored(
        ordered.mapInArrow(_number_runs, f"doc_id {id_type}, text_sha256 string, part int, run bigint, head boolean, edge_text string"),
        "exact-dedup",
    )
    members = numbered.where("edge_text is null").drop("edge_text")
    runs = members.groupBy("part", "run").agg(
        F.min(F.struct("doc_id", "part", "run")).alias("first"), F.count(F.lit(1)).alias("n")
    )
    # At most a few runs for each partition.
    edges = numbered.where("edge_text is not null").select("part", "run", "edge_text").distinct().join(runs, ["part", "run"])
    joined = edges.groupBy("edge_text").agg(F.min("first").alias("all_first"), F.sum("n").alias("all_n"))
    edges = edges.join(joined, "edge_text").select("part", "run", "all_first", "all_n")
    groups = runs.join(edges, ["part", "run"], "left").select(
        "part", "run", F.coalesce("all_first", "first").alias("first"), F.coalesce("all_n", "n").alias("group_size")
    )
    return members.join(groups, ["part", "run"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("head") & (F.col("first.part") == F.col("part")) & (F.col("first.run") == F.col("run"))).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that stay, with all their columns."""
    kept = duplicate_groups(documents).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_hash"))
    own = documents.select(F.struct("*").alias("document"), "doc_id", F.sha2(normalised_text(), 256).alias("hash"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("hash") == F.col("kept_hash"))
    return own.join(kept, same).dropDuplicates(["doc_id", "hash"]).select("document.*")


@text_job
def run_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))
