"""Mix sources to target weights: each source contributes an exact number of words.

Documents get hash-random keys and are sorted by them within their source, in ranges
of keys that hold about as many documents each, however large the source is. Prefix
sums of the word counts, first over ranges and then within them, tell where the
source's budget ends. A source whose budget exceeds its size is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placetier.llm.common import read_table, stored, text_job, whole_text

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order, repeating; null is the last source.
WEIGHTS = (5, 2, 1)
#: A document is taken at most so often.
MAX_EPOCHS = 3
#: Documents in one range of keys, about.
RANGE_ROWS = 5000


def word_count(column: str = "text") -> Column:
    return F.regexp_count(whole_text(column), F.lit(WORD)).cast("bigint")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words of each (source, source_size), one row for each source.

    All sizes together are shared by weight. A target stops at ``max_epochs`` times its
    source's size, and what is over is shared again by weight among the others. Sources
    reach their limit in the order of limit / weight, so with the sources in that order
    one pass finds the share per weight at which nothing is over.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * max_epochs
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, rest, all_rows = (
        fill.rowsBetween(Window.unboundedPreceding, -1),
        fill.rowsBetween(0, Window.unboundedFollowing),
        fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )
    level = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(rest)
    shared = sources.withColumn("weight", weight).withColumn("limit", limit).withColumn("level", level)
    # Before the first source that stays under its limit, every source is at its limit.
    under = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))
    final = F.first(under, ignorenulls=True).over(all_rows)
    return shared.withColumn("final", final).select(
        "source", "source_size", F.least(F.col("limit").cast("double"), F.coalesce(F.col("final") * F.col("weight"), F.col("limit"))).alias("target")
    )


def mix_plan(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Returns doc_id, size (its words), source_size, target (of its source) and taken
    (words taken, repeats counted). Each source's ``taken`` adds up to its target,
    rounded down; at most one document of a source is cut within its text. A null text has no
    words, a null source is a source of its own. The same rows give the same mix. An
    empty table gives no rows; other columns are ignored.
    """
    return _plan_rows(documents, ["doc_id"], weights, max_epochs, seed)


def _plan_rows(documents: DataFrame, names: list[str], weights: tuple[int, ...], max_epochs: int, seed: int) -> DataFrame:
    """The plan of the mix, with the columns ``names`` of each row."""
    # The text spreads rows that share a doc_id or have none.
    key = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), F.lit(1 << 40))
    sized = stored(documents.select(*names, "source", word_count().alias("size"), key.alias("key")), "mixing")
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), (F.floor(F.count(F.lit(1)) / RANGE_ROWS) + 1).alias("ranges")
    )
    targets = source_targets(sources.select("source", "source_size"), weights, max_epochs)
    plan = stored(
        sources.drop("source_size").withColumnRenamed("source", "_source").join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("_source"),
        "mixing-sources",
    )
    # Few rows: one for each source.
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    ranged = sized.join(plan.withColumnRenamed("source", "_source"), same_source).drop("_source").withColumn(
        "range", F.floor(F.col("key") * F.col("ranges") / (1 << 40))
    )
    earlier_ranges = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("source", "range")
        .agg(F.sum("size").alias("range_size"))
        .select(F.col("source").alias("_source"), F.col("range").alias("_range"), F.coalesce(F.sum("range_size").over(earlier_ranges), F.lit(0)).alias("range_start"))
    )
    earlier_rows = Window.partitionBy("source", "range").orderBy("key", *names, "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("start", F.coalesce(F.sum("size").over(earlier_rows), F.lit(0))).join(
        starts, same_source & (F.col("range") == F.col("_range"))
    )
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = budget - epochs * F.col("source_size") - F.col("range_start") - F.col("start")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(last, F.col("size")))
    return placed.select(*names, "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """The mixed documents, with the columns of ``documents``: one row each time a text is taken.

    A source's last text may be cut after a word, to meet the budget; its words are then
    joined by single spaces. Rows may share a doc_id or have none.
    """
    # Numbers stay with their rows only once they are written. The documents' own columns, whatever their names, stay apart.
    rows = stored(documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "mixing-rows")
    plan = _plan_rows(rows.select("row", "document.doc_id", "document.source", "document.text"), ["row"], weights, max_epochs, seed)
    repeats = F.explode(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size")).cast("int")))
    taken = rows.join(plan.where("taken > 0").select("row", "size", "taken"), "row").withColumn("epoch", repeats)
    left, text = F.col("taken") - F.col("epoch") * F.col("size"), F.col("document.text")
    words = F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lit(1), left.cast("int"))
    text = F.when(left >= F.col("size"), text).otherwise(F.array_join(words, " "))
    return taken.select(F.col("document").withField("text", text).alias("document")).select("document.*")


@text_job
def run_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes of each document."""
    return mix_plan(read_table(spark, tables_dir, "documents"))
