"""Pack documents into as few token sequences of a fixed length as possible.

Only documents longer than a sequence are cut. Pieces are dealt into groups of bounded
size and each group is packed by best-fit decreasing. Dual-feasible functions give a
lower bound on the sequences that a group needs: where the bound is met, the group's
packing is certified. Groups with gaps exchange the documents of their part-filled
sequences and pack them anew, until one certified group is left or a round saves no
sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetier.llm.common import read_table, stored, text_job, whole_text
from placetier.llm.tokens import encoder, vocabulary

SEQUENCE_TOKENS = 4096
#: Pieces that one task packs together, about.
GROUP_PIECES = 50_000


def token_pieces(documents: DataFrame, vocabulary_json: str, end_id: int = 1, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of each whole text and ``end_id``, cut only where longer than ``capacity``.

    Returns doc_id, piece, start, length and ids_crc32. A null text is empty and gives
    one piece that holds the end id.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, end = encoder(vocabulary_json).encode, end_id.to_bytes(4, "little")
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                ids = memoryview(encode_text(text.as_py()) + end)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(sums, pa.int64()),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", whole_text().alias("text")).mapInArrow(
        encode, f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece: longest first, each into the fullest bin that has room."""
    bins, offsets = np.empty(len(lengths), "i8"), np.empty(len(lengths), "i8")
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free room
    rooms, n_bins = 0, 0  # rooms: bit r is set where a bin has room r
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            b = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, b, n_bins = capacity, n_bins, n_bins + 1
        bins[i], offsets[i] = b, capacity - room
        if room > length:
            open_bins[room - length].append(b)
            rooms |= 1 << (room - length)
    return bins, offsets


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that the pieces need, by two families of dual-feasible functions.

    A dual-feasible function maps sizes so that no full bin exceeds 1; the mapped sizes'
    sum is then a bound. The first family counts pieces over ``capacity - k`` as whole bins and
    drops those under ``k``; the second rounds sizes down to multiples of 1 / k.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    tokens = count * np.arange(capacity + 1)
    pieces_to, tokens_to = np.cumsum(count), np.cumsum(tokens)
    k = np.arange(1, capacity // 2 + 1)
    large = pieces_to[-1] - pieces_to[capacity - k]
    best = int((large + -(-(tokens_to[capacity - k] - tokens_to[k - 1]) // capacity)).max(initial=0))
    sizes = np.flatnonzero(count)
    for k in range(1, 33):
        scaled = (k + 1) * sizes
        mapped = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)  # times k * capacity
        best = max(best, -(-int((mapped * count[sizes]).sum()) // (k * capacity)))
    return best


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (doc_id, piece, length and others) with sequence_id and offset.

    Every row gets its place, repeated rows too; the places of a sequence have no gaps.
    Lengths lie from 1 to ``capacity``. An empty table gives no rows.
    """
    columns = pieces.columns
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id bigint, offset bigint, loose boolean, certified boolean"

    def packed(rows: DataFrame, groups: int, turn: int) -> DataFrame:
        def pack_group(group: pa.Table) -> pa.Table:
            lengths = group["length"].to_numpy()
            bins, offsets = best_fit_decreasing(lengths, capacity)
            filled = np.bincount(bins, weights=lengths)
            certified = len(filled) == fewest_bins(lengths, capacity)
            first = (turn << 57) + (group["_group"][0].as_py() << 28)  # no other group has these numbers
            placed = {"sequence_id": first + bins, "offset": offsets, "loose": filled[bins] < capacity, "certified": np.full(len(bins), certified)}
            return pa.table({c: group[c] for c in columns} | placed)

        dealt = rows.withColumn("_group", F.pmod(F.xxhash64(F.lit(turn), "doc_id", "piece", "length"), F.lit(groups)))
        return stored(dealt.groupBy("_group").applyInArrow(pack_group, schema), "packing")

    def sequences(rows: DataFrame) -> int:
        return rows.where("offset = 0").count()

    turn, groups = 0, pieces.count() // group_pieces + 1
    latest = packed(pieces, groups, turn)
    result, loose = latest.where("not loose"), latest.where("loose")
    before = sequences(loose)
    while before > 1 and (groups > 1 or loose.where("not certified").limit(1).count()):
        turn, groups = turn + 1, loose.count() // group_pieces + 1
        latest = packed(loose.select(columns), groups, turn)
        if sequences(latest) >= before:
            break
        result, loose = result.unionByName(latest.where("not loose")), latest.where("loose")
        before = sequences(loose)
    return result.unionByName(loose).drop("loose", "certified")


def pack_documents(documents: DataFrame, vocabulary_json: str, end_id: int = 1, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every piece of every document lies: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return pack(stored(token_pieces(documents, vocabulary_json, end_id, capacity), "token-pieces"), capacity)


@text_job
def run_packing(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), vocabulary(vocabulary_path))
