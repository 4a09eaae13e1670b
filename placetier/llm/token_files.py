"""Token ids of a corpus in ORC files that readers can split and prune.

Documents lie in ascending ``doc_id`` order. ORC's run-length encoding packs the ids;
its row indexes and a Bloom filter on ``doc_id`` let a reader skip the stripes that
cannot hold a document, and every stripe can be read by another task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placetier.llm.common import read_table, text_job, whole_text
from placetier.llm.tokens import encoder, vocabulary
from placetier.session import new_work_dir

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.create.index": "true",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(documents: DataFrame, path: str, vocabulary_json: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` and write the ids under ``path``.

    Rows: doc_id, shard (a file's number, ascending with doc_id), shard_start (ids of
    the shard's documents before this one), n_tokens and ids. A null text is empty and
    gives only the end id; rows with the same doc_id are all written, ordered by text;
    null ids come first. An empty table gives files without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, end = encoder(vocabulary_json).encode, end_id.to_bytes(4, "little")
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [encode_text(text.as_py()) + end for text in batch.column("text")]
            lengths = np.fromiter(map(len, ids), "i8", len(ids)) // 4
            ends = np.cumsum(lengths)
            values = pa.Array.from_buffers(pa.int32(), int(lengths.sum()), [None, pa.py_buffer(b"".join(ids))])
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(len(ids), shard, "i4")),
                    pa.array(before + ends - lengths, pa.int64()),
                    pa.array(lengths.astype("i4")),
                    pa.ListArray.from_arrays(offsets, values),
                ],
                names=["doc_id", "shard", "shard_start", "n_tokens", "ids"],
            )
            before += int(lengths.sum())

    id_type = documents.schema["doc_id"].dataType.simpleString()
    (
        documents.select("doc_id", whole_text().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, f"doc_id {id_type}, shard int, shard_start bigint, n_tokens int, ids array<int>")
        .write.options(**ORC_OPTIONS)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' documents: doc_id, start (ids of all documents before), n_tokens and ids.

    A filter on doc_id reaches the files' indexes and Bloom filters.
    """
    rows = spark.read.orc(path)
    sizes = rows.groupBy("shard").agg(F.sum("n_tokens").alias("shard_size"))
    # One row for each file, so one task can add them up and every task can hold them.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("shard_size").over(earlier), F.lit(0)).alias("files_before"))
    return rows.join(F.broadcast(starts), "shard").select(
        "doc_id", (F.col("files_before") + F.col("shard_start")).alias("start"), "n_tokens", "ids"
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and CRC-32 of each row's ids as little-endian 32-bit integers."""
    for batch in batches:
        ids = batch.column("ids")
        ends = ids.offsets.to_numpy()
        values = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends).astype("i8")), pa.array(sums, pa.int64())],
            names=["doc_id", "start", "n_tokens", "ids_crc32"],
        )


@text_job
def run_token_files(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Write all documents' token ids, then list start, length and checksum as read back."""
    path = new_work_dir(spark, "token-files")
    documents = read_table(spark, tables_dir, "documents")
    write_token_files(documents, path, vocabulary(vocabulary_path), end_id=2)
    rows = read_token_files(spark, path).select("doc_id", "start", "ids")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_checksums, f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")
