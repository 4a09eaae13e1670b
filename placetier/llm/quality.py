"""Quality classifier: Naive Bayes log-count ratios under a linear support vector machine.

Texts are read in windows of bounded length. Every n-gram that a window holds counts once,
scaled by how much more often good windows hold it than bad ones. The ratios come from all
windows of all labelled rows. A linear hinge-loss model over the scaled n-grams is then
fitted by dual coordinate descent on a bounded sample of whole texts. A text's margin is the mean
over all its windows, and a logistic curve turns it into a probability.
"""

from __future__ import annotations

import re
import warnings
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placetier.llm.common import read_table, stored, text_job, whole_text

#: Words, numbers and runs of punctuation.
TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
#: N-grams are counted in so many cells, by hash: several for each n-gram of thousands of texts.
CELLS = 1 << 22
#: A text is cut into equal windows of at most so many tokens, which hold at most four n-grams for each token.
WINDOW_TOKENS = 4096
#: Cells with their counts are handed on in batches of so many.
CELLS_PER_BATCH = 1 << 17
#: At most about so many labelled rows fit the linear model; half of them from each class if there are enough.
SAMPLE_ROWS = 6000
#: Their windows hold at most about so many cells, which the driver keeps in memory; half of them for each class.
SAMPLE_CELLS = 1 << 23
#: Score from which a text is accepted.
ACCEPT = 0.7


def _shape(token: str) -> str:
    """A word's case or a number as a sign; punctuation stands for itself."""
    if token[0].isdigit():
        return "0"
    if not token[0].isalpha():
        return token
    return "AA" if len(token) > 1 and token.isupper() else "Aa" if token[0].isupper() else "a"


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * np.uint64(0x9E3779B97F4A7C15) ^ b * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(20)


def ngram_cells(text: str) -> list[np.ndarray]:
    """For each window of a text the cells of its n-grams, each once. The windows cover the whole text.

    N-grams are single tokens, pairs of neighbours, pairs and triples of their shapes, and
    one for any token that follows itself. Each belongs to the window in which it begins.
    """
    known: dict[str, tuple[int, int]] = {}
    hashes = []
    for token in TOKEN.findall(text):
        found = known.get(token)
        if found is None:
            found = known[token] = tuple(zlib.crc32(t.encode("utf-8", "surrogatepass")) for t in (token, f" {_shape(token)}"))
        hashes.append(found)
    words, shapes = np.array(hashes, "u8").reshape(-1, 2).T
    pairs = _mixed(shapes[:-1], shapes[1:])
    ngrams = [(x % CELLS).astype("i4") for x in (words, _mixed(words[:-1], words[1:]), pairs, _mixed(pairs[:-1], shapes[2:]))]
    # A token that follows itself has cell 0.
    ngrams.append(np.where(words[1:] == words[:-1], 0, ngrams[0][:-1]))
    windows = max(1, -(-len(words) // WINDOW_TOKENS))
    edges = [len(words) * i // windows for i in range(windows + 1)]
    found_cells = []
    for start, end in zip(edges, edges[1:]):
        cells = np.sort(np.concatenate([x[start:end] for x in ngrams]))
        found_cells.append(cells[np.diff(cells, prepend=-1) > 0])
    return found_cells


@dataclass(frozen=True)
class QualityModel:
    """``weights`` of the n-gram ``cells`` that have one; margin * slope + shift is the log-odds of a good text."""

    cells: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def scorer(self) -> Callable[[str], float]:
        """A function that scores texts; it holds a table of all cells, so each task makes its own."""
        table = np.zeros(CELLS, "f4")
        table[self.cells] = self.weights

        def score(text: str) -> float:
            windows = ngram_cells(text)
            margin = self.bias + sum(float(table[w].sum(dtype="f8")) / max(len(w), 1) ** 0.5 for w in windows) / len(windows)
            return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))

        return score


@dataclass(frozen=True)
class Features:
    """A text's cells, as places in the model's list of cells, and their values: the mean over its windows."""

    cells: np.ndarray
    values: np.ndarray


def text_features(windows: list[np.ndarray]) -> Features:
    """A window has the value ``1 / sqrt(its number of cells)`` in each of its cells."""
    values = [np.full(len(w), 1 / max(len(w), 1) ** 0.5 / len(windows), "f4") for w in windows]
    if len(windows) == 1:
        return Features(windows[0], values[0])
    cells, place = np.unique(np.concatenate(windows), return_inverse=True)
    return Features(cells, np.bincount(place, np.concatenate(values), len(cells)).astype("f4"))


def fit_hinge(texts: list[Features], labels: np.ndarray, scale: np.ndarray, cost: float = 1.0, epochs: int = 20) -> tuple[np.ndarray, float]:
    """Linear support vector machine by dual coordinate descent.

    Values are multiplied by the ``scale`` of their cell. Minimises the squared norm of the weights plus
    ``cost`` times the hinge loss. Returns weights for values without the scale.
    """
    weights, bias = np.zeros(len(scale)), 0.0
    norms = np.array([float(np.square(scale[t.cells] * t.values).sum()) + 1 for t in texts])
    balance = np.where(labels > 0, len(labels) / max(2 * (labels > 0).sum(), 1), len(labels) / max(2 * (labels < 0).sum(), 1))
    dual = np.zeros(len(texts))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(texts)):
            cells, values = texts[i].cells, scale[texts[i].cells] * texts[i].values
            gradient = labels[i] * (values @ weights[cells] + bias) - 1
            new = min(max(dual[i] - gradient / norms[i], 0.0), cost * balance[i])
            if new != dual[i]:
                step = (new - dual[i]) * labels[i]
                weights[cells] += step * values
                bias += step
                dual[i] = new
    return weights * scale, bias


def fit_logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to probabilities, by Newton's method.

    Labels are pulled in by one row of the other class, so that separable margins stay finite.
    Both classes weigh the same, however many rows they have.
    """
    good, bad = (labels > 0).sum(), (labels < 0).sum()
    goal = np.where(labels > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    weight = np.where(labels > 0, len(labels) / max(2 * good, 1), len(labels) / max(2 * bad, 1))
    prior, strength = np.array([1.0, 0.0]), 1e-3
    found = prior
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        slope = x.T @ (weight * (p - goal)) + strength * (found - prior)
        found = found - np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + strength * np.eye(2), slope)
    return float(found[0]), float(found[1])


def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sampled texts' windows, then how many good and bad windows hold each cell; cell -1 stands for all windows."""
    held, windows = np.zeros((2, CELLS), "i4"), np.zeros(2, "i8")
    kinds = {
        "quality": pa.int32(), "draw": pa.int64(), "n": pa.int64(), "windows": pa.list_(pa.list_(pa.int32())),
        "cell": pa.int32(), "bad": pa.int64(), "good": pa.int64(),
    }

    def batch_of(**columns: pa.Array) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns.get(k, pa.nulls(n, t)) for k, t in kinds.items()], names=list(kinds))

    for batch in batches:
        for text, quality, draw in zip(batch.column("text"), batch.column("quality").to_pylist(), batch.column("draw").to_pylist()):
            found = ngram_cells(text.as_py())
            windows[quality] += len(found)
            for cells in found:
                held[quality, cells] += 1
            if draw is not None:
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.array(np.concatenate(found)))
                yield batch_of(
                    quality=pa.array([quality], pa.int32()),
                    draw=pa.array([draw], pa.int64()),
                    n=pa.array([len(lists.values)], pa.int64()),
                    windows=pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), lists),
                )
    yield batch_of(cell=pa.array([-1], pa.int32()), bad=pa.array(windows[:1]), good=pa.array(windows[1:]))
    all_cells = np.flatnonzero(held.any(axis=0)).astype("i4")
    for start in range(0, len(all_cells), CELLS_PER_BATCH):
        cells = all_cells[start : start + CELLS_PER_BATCH]
        bad_held, good_held = held[:, cells].astype("i8")
        yield batch_of(cell=pa.array(cells), bad=pa.array(bad_held), good=pa.array(good_held))


def within_budget(drawn: DataFrame, sample_cells: int) -> Column:
    """Which drawn texts fit the linear model: in the order of their draw, as long as their class has cells left."""
    last = {0: -1, 1: -1}
    used = {0: 0, 1: 0}
    for row in drawn.select("quality", "draw", "n").orderBy("draw").collect():  # a few thousand rows of numbers
        if used[row["quality"]] < sample_cells / 2:
            last[row["quality"]] = row["draw"]
        used[row["quality"]] += row["n"]
    return F.col("draw") <= F.when(F.col("quality") == 1, last[1]).otherwise(last[0])


def fit_quality(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_cells: int = SAMPLE_CELLS) -> QualityModel:
    """Fit on rows of (doc_id, text, quality); rows whose quality is not 0 or 1 are left out.

    The log-count ratios cover all windows of all rows. The sample for the linear model is drawn by a hash
    of doc_id and text and sent to the driver as n-gram cells, with the ratios of those cells: whole texts, about
    ``sample_rows`` and ``sample_cells`` at most. With rows of one class
    only, or none, every text scores that class's share, smoothed (0.5 without rows).
    """
    rows = labelled.where("quality in (0, 1)").select("doc_id", whole_text().alias("text"), F.col("quality").cast("int").alias("quality"))
    totals = {r["quality"]: r["n"] for r in rows.select("quality").groupBy("quality").agg(F.count(F.lit(1)).alias("n")).collect()}
    good, bad = totals.get(1, 0), totals.get(0, 0)
    if not good or not bad:
        return QualityModel(np.zeros(0, "i4"), np.zeros(0, "f4"), 0.0, 1.0, float(np.log((good + 1) / (bad + 1))))
    key = F.pmod(F.xxhash64(F.lit(5), "doc_id", "text"), F.lit(1 << 40))
    share = [min(1.0, sample_rows / 2 / n) for n in (bad, good)]
    draw = F.when(key < F.when(F.col("quality") == 1, share[1]).otherwise(share[0]) * (1 << 40), key)
    counted = stored(
        rows.select("text", "quality", draw.alias("draw")).mapInArrow(
            count_cells, "quality int, draw bigint, n bigint, windows array<array<int>>, cell int, bad bigint, good bigint"
        ),
        "quality",
    )
    drawn = counted.where("windows is not null")
    sampled = drawn.where(within_budget(drawn, sample_cells))
    # Only cells of the sample can get a weight: the counts of all others stay where they are.
    wanted = sampled.select(F.explode(F.flatten("windows")).alias("cell")).unionByName(counted.where("cell = -1").select("cell")).distinct()
    sums = counted.where("cell is not null").groupBy("cell").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    held = sums.join(wanted.hint("merge"), "cell", "left_semi").toArrow().sort_by("cell")
    # Cell -1 comes first.
    cells = held["cell"].to_numpy()[1:]
    bad_held, good_held = (held[k].to_numpy() for k in ("bad", "good"))
    ratio = np.log((good_held[1:] + 1) / (good_held[0] + 2)) - np.log((bad_held[1:] + 1) / (bad_held[0] + 2))
    texts, labels = [], []
    for batch in sampled.select("quality", "windows").toArrow().to_batches():
        for quality, windows in zip(batch.column("quality").to_pylist(), batch.column("windows")):
            texts.append(text_features([np.searchsorted(cells, w.values.to_numpy()).astype("i4") for w in windows]))
            labels.append(1.0 if quality else -1.0)
    labels = np.array(labels)
    # A fifth of the sample stays out of the fit and places the logistic curve.
    order = np.argsort([zlib.crc32(t.cells.tobytes()) for t in texts], kind="stable")
    fit, rest = (order, order) if len(order) < 50 else (order[len(order) // 5 :], order[: len(order) // 5])
    weights, bias = fit_hinge([texts[i] for i in fit], labels[fit], ratio)
    margins = np.array([bias + float(texts[i].values @ weights[texts[i].cells]) for i in rest])
    slope, shift = fit_logistic(margins, labels[rest])
    used = np.flatnonzero(weights)
    return QualityModel(cells[used], weights[used].astype("f4"), bias, slope, shift)


def quality_scores(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every whole text: from 0 to 1, higher for likelier good texts.

    Null and empty texts hold no n-grams and get the model's base score. Repeated rows stay
    repeated, other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_text = model.scorer()
        for batch in batches:
            scores = [score_text(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", whole_text().alias("text")).mapInArrow(score, f"doc_id {id_type}, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from the fit: a quarter of all documents, by CRC-32 of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit_on_labels(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on the documents with a label that is not held out."""
    known = labels.where(~held_out()).select(F.col("doc_id").alias("_id"), "quality")
    texts = documents.where(~held_out()).select("doc_id", "text")
    # Labels grow with the corpus, so they are never sent whole to every task.
    return fit_quality(texts.join(known.hint("merge"), F.col("doc_id") == F.col("_id")).drop("_id"), sample_rows)


def drop_low_quality(documents: DataFrame, model: QualityModel, accept: float = ACCEPT) -> DataFrame:
    """The rows of ``documents`` that the model accepts, with all their columns.

    Each row is judged by its own text, whatever its doc_id. A model that has not seen both good
    and bad texts cannot tell them apart: all rows stay, with a warning.
    """
    if not len(model.cells):
        warnings.warn("No document is dropped for its quality: the labels do not hold both good and bad texts.", stacklevel=2)
        return documents

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_text = model.scorer()
        for batch in batches:
            yield batch.filter(pa.array([score_text(text.as_py() or "") >= accept for text in batch.column("text")], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


@text_job
def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, fitted on the labels that are not held out."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scores = quality_scores(documents, fit_on_labels(documents, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
