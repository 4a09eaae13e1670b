"""Near-duplicate vectors by cosine, from products of 8-bit quantised tiles.

Every vector is scaled to length 1 and rounded to 8-bit integers. The rounding error's
length is known for each vector, so the product of two quantised vectors tells within proven
bounds what their cosine is; only pairs that may reach the threshold are computed again in
double precision. Vectors are dealt into tiles by the reference direction that they are
closest to. By the triangle inequality of angles, two tiles whose angles to some reference
lie too far apart hold no similar pair and are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetier.llm.common import read_table, stored, text_job
from placetier.llm.links import spanning_links
from placetier.operators.clusters import connected_components

THRESHOLD = 0.95
#: Reference directions: the first vectors by hash of vec_id, at most so many.
REFERENCES = 16
#: Vectors of one tile, about.
TILE_ROWS = 4096
#: Tiles whose angles are compared with each other in one task.
TILES_PER_BLOCK = 512
#: Rows compared at once within a task.
BLOCK_ROWS = 2048


def unit_rows(values: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1, in double precision; first by their largest value, so that no square overflows."""
    scaled = values / np.abs(values).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rows, each row's step, and the length of what rounding changed in it."""
    step = np.abs(unit).max(axis=1) / 127
    rounded = np.rint(unit / step[:, None])
    return rounded.astype("i1"), step, np.linalg.norm(unit - rounded * step[:, None], axis=1)


def similar_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of the unit rows ``a`` and ``b`` with cosine >= ``threshold``.

    With a = qa + ea and b = qb + eb, the cosine a.b exceeds qa.qb by at most |ea| + |eb| |qa|, and
    |qa| <= 1 + |ea|. Products of 8-bit integers are exact in single precision up to 1040 dimensions;
    a small margin covers rounding beyond that.
    """
    (qa, step_a, error_a), (qb, step_b, error_b) = quantised(a), quantised(b)
    products = qa.astype("f4") @ qb.astype("f4").T
    # A row's largest possible error, with the largest of the other side, first gives one bound for each row.
    slack = error_a + error_b.max(initial=0) * (1 + error_a) + 1e-5
    i, j = np.nonzero(products * step_b.astype("f4") >= ((threshold - slack) / step_a).astype("f4")[:, None])
    likely = products[i, j].astype("f8") * step_a[i] * step_b[j] + error_a[i] + error_b[j] * (1 + error_a[i]) + 1e-5 >= threshold
    i, j = i[likely], j[likely]
    exact = np.concatenate([np.einsum("ij,ij->i", a[i[k : k + 65536]], b[j[k : k + 65536]]) for k in range(0, len(i), 65536)] or [np.zeros(0)])
    return i[exact >= threshold], j[exact >= threshold]


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column without nulls, all of the same length, in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(column), -1)


def tile_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` (node, embedding, copies) with dims, tile and their angles to the reference directions."""
    chosen = vectors.orderBy(F.xxhash64("node"), "node").limit(REFERENCES).toArrow()["embedding"]
    references: dict[int, np.ndarray] = {}
    for dims in {len(v) for v in chosen}:
        references[dims] = unit_rows(np.array([v.as_py() for v in chosen if len(v) == dims], "f8"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for dims in np.unique(sizes):
                part = batch.filter(pa.array(sizes == dims))
                angles = np.zeros((part.num_rows, REFERENCES))
                if dims in references:
                    cosines = unit_rows(_matrix(part.column("embedding"))) @ references[dims].T
                    angles[:, : cosines.shape[1]] = np.arccos(np.clip(cosines, -1, 1))
                    closest = angles[:, : cosines.shape[1]].argmin(axis=1)
                else:
                    closest = np.zeros(part.num_rows, "i8")
                added = [pa.array(np.full(part.num_rows, dims, "i4")), pa.array(closest.astype("i4")), pa.array(list(angles), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names=[*part.schema.names, "dims", "cell", "angles"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    measured = stored(vectors.mapInArrow(measure, f"{columns}, dims int, cell int, angles array<double>"), "vector-angles")
    cells = measured.groupBy("dims", "cell").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("tiles"))
    part = F.pmod(F.xxhash64("node"), F.col("tiles"))
    return measured.join(cells, ["dims", "cell"]).withColumn("tile", F.format_string("%d-%d-%d", "dims", "cell", part)).drop("cell", "tiles")


def tile_pairs(tiled: DataFrame, threshold: float) -> DataFrame:
    """(left, right, tile, first) for all pairs of tiles that may hold similar vectors, one row for each of the two.

    ``first``: whether ``tile`` is the left one; a tile paired with itself has one row. Tiles are dealt to blocks by hash, and every two blocks meet in a task.
    """
    low, high = (F.array(*[f(F.col("angles")[i]) for i in range(REFERENCES)]) for f in (F.min, F.max))
    tiles = stored(tiled.groupBy("dims", "tile").agg(low.alias("low"), high.alias("high")), "vector-tile-bounds")
    blocks = -(-tiles.count() // TILES_PER_BLOCK)
    own = F.pmod(F.xxhash64("tile"), F.lit(max(blocks, 1))).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1)), lambda b: F.struct(F.least(b, own).alias("a"), F.greatest(b, own).alias("b")))
    dealt = tiles.select("dims", "tile", "low", "high", own.alias("own"), F.explode(meets).alias("meet")).select("*", "meet.a", "meet.b").drop("meet")

    def match(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        low, high = (_matrix(group[c].combine_chunks()) for c in ("low", "high"))
        dims, own, a, b = (group[c].to_numpy() for c in ("dims", "own", "a", "b"))
        left, right = np.flatnonzero(own == a), np.flatnonzero(own == b)
        pairs = [np.zeros((2, 0), "i8")]
        for i in left:
            others = right[right >= i] if a[0] == b[0] else right
            gap = np.maximum(low[others] - high[i], low[i] - high[others]).max(axis=1, initial=-np.inf)
            others = others[(gap <= acos(threshold) + 1e-6) & (dims[others] == dims[i])]
            pairs.append(np.array([np.full(len(others), i), others]))
        i, j = np.concatenate(pairs, axis=1).astype("i8")
        twice = np.concatenate([np.arange(len(i)), np.flatnonzero(i != j)])
        first = np.arange(len(twice)) < len(i)
        names = group["tile"].combine_chunks()
        columns = [names.take(pa.array(x)) for x in (i[twice], j[twice], np.where(first, i[twice], j[twice]))]
        return pa.table([*columns, pa.array(first)], names=["left", "right", "tile", "first"])

    return dealt.groupBy("a", "b").applyInArrow(match, "left string, right string, tile string, first boolean")


def vector_links(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Compare all rows of (node, embedding, copies).

    Returns two kinds of rows. With dst null: n_links of the node ``src`` in one pair of tiles, each link
    counting the other node's copies. Else: links that join the same groups as all pairs would.
    """
    tiled = stored(tile_vectors(vectors), "vector-tiles")
    pairs = stored(tile_pairs(tiled, threshold), "vector-tile-pairs")

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        unit, copies = unit_rows(_matrix(group["embedding"].combine_chunks())), group["copies"].to_numpy()
        first = group["first"].to_numpy(zero_copy_only=False)
        left = np.flatnonzero(first)
        right = left if first.all() else np.flatnonzero(~first)
        counts, links = np.zeros(len(unit), "i8"), [np.zeros((2, 0), "i8")]
        for x in range(0, len(left), BLOCK_ROWS):
            for y in range(x if right is left else 0, len(right), BLOCK_ROWS):
                rows, others = left[x : x + BLOCK_ROWS], right[y : y + BLOCK_ROWS]
                i, j = similar_pairs(unit[rows], unit[others], threshold)
                i, j = rows[i], others[j]
                if right is left and x == y:
                    i, j = i[i < j], j[i < j]
                counts += np.bincount(i, copies[j], len(unit)).astype("i8") + np.bincount(j, copies[i], len(unit)).astype("i8")
                links.append(np.array(spanning_links(i, j, len(unit))))
        src, dst = spanning_links(*np.concatenate(links, axis=1), len(unit))
        node, linked = group["node"].to_numpy(), np.flatnonzero(counts)
        return pa.table(
            {
                "src": np.concatenate([node[linked], node[src]]),
                "dst": pa.concat_arrays([pa.nulls(len(linked), pa.int64()), pa.array(node[dst], pa.int64())]),
                "n_links": np.concatenate([counts[linked], np.zeros(len(src), "i8")]),
            }
        )

    dealt = tiled.select("tile", "node", "embedding", "copies").join(pairs, "tile").drop("tile")
    return stored(dealt.groupBy("left", "right").applyInArrow(compare, "src bigint, dst bigint, n_links bigint"), "vector-links")


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """For each row of (vec_id, embedding): its links and group of near duplicates.

    Vectors are linked at cosine >= ``threshold``. Returns vec_id (as bigint), n_links (other vectors linked directly),
    component_id (smallest vec_id reachable) and kept (whether that is its own). Vectors that are
    null, empty, zero or hold null or non-finite values link with nothing, as do vectors of different
    lengths. Equal vectors are compared once, as one. Other columns are ignored.
    """
    odd = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(~odd & F.exists("embedding", lambda v: v != 0), F.lit(False))
    vectors = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", usable.alias("usable"))
    good = vectors.where("usable")
    classes = stored(good.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors")
    found = vector_links(classes.select("node", "embedding", "copies"), threshold)
    counts = found.where("dst is null").groupBy("src").agg(F.sum("n_links").alias("n"))
    labels = connected_components(found.where("dst is not null").select("src", "dst"))
    members = classes.join(counts, F.col("node") == F.col("src"), "left").join(labels.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left")
    described = stored(
        members.select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("label", "node").alias("component_id")),
        "vector-classes",
    )
    rows = good.join(described, "embedding").select("vec_id", "n_links", "component_id").unionByName(
        vectors.where("not usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    )
    return rows.withColumn("kept", F.col("vec_id") == F.col("component_id"))


@text_job
def run_vector_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings, whatever their labels."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
