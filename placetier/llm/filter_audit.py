"""How a set of document filters interact, for every order in which they may be applied.

A document's failed filters form a mask. A filter removes the documents of a mask where it
is the first of the mask in the order. All orders that begin with the same filters have
neighbouring lexicographic (Lehmer) ranks, so each mask's removals cover intervals of ranks.
The counts are added at the intervals' ends, and running sums over the ranks give the
totals of all orders at once, however many documents there are.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placetier.llm.common import read_table, text_job, whole_text

FILTERS = "ABCDE"
WORD = r"[^\x20\x09-\x0D]+"
#: A document needs at least so many words (A).
MIN_WORDS = 200
#: At least so many in a hundred words must be distinct (B).
MIN_DISTINCT = 50
#: At most so many in a hundred characters may be capitals (C).
MAX_CAPITALS = 3
#: Characters of code and markup (D).
MARKUP = r"[#$%&*|]"


def text_faults(text: Column) -> list[Column]:
    """Whether a text fails the filters A to D."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS * F.length(text),
        text.rlike(MARKUP),
    ]


def fault_masks(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by what they fail: part (language), mask, n, good and toxic (of those, the labelled ones).

    Bit i of the mask is set if filter i fails. The last filter fails for a text that a row with a smaller
    doc_id holds too; a missing doc_id counts as larger than all others, and rows that share a doc_id are not copies of each
    other. Several labels of a doc_id count as one, which is good or toxic if any of them is.
    """
    text = whole_text()
    bits = [F.when(fault, 1 << i).otherwise(0) for i, fault in enumerate(text_faults(text))]
    rows = documents.select(
        "doc_id",
        F.coalesce(F.col("lang"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("text_hash"),
        sum(bits[1:], bits[0]).alias("mask"),
    )
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    labelled = rows.join(marked.hint("merge"), "doc_id", "left").fillna(False, ["good", "toxic"])
    # Equal texts fail the same filters, so a text's rows are counted by part and labels before they meet.
    kind = ["text_hash", "mask", "part", "good", "toxic"]
    by_id = labelled.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")
    kinds = by_id.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct(first.alias("id"), "n")).alias("first"))
    smallest = F.min("first.id").over(Window.partitionBy("text_hash"))
    originals = F.when(F.col("first.id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    split = kinds.withColumn("smallest", smallest).withColumn("originals", originals).select(
        "part", "good", "toxic",
        F.explode(
            F.array(
                F.struct(F.col("mask"), F.col("originals").alias("n")),
                F.struct((F.col("mask") + (1 << (len(FILTERS) - 1))).alias("mask"), (F.col("n") - F.col("originals")).alias("n")),
            )
        ).alias("count"),
    )
    return split.groupBy("part", "count.mask").agg(
        F.sum("count.n").alias("n"),
        F.sum(F.when(F.col("good"), F.col("count.n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("count.n")).otherwise(0)).alias("toxic"),
    )


def rank_intervals(filters: str = FILTERS) -> list[tuple[int, int, int, int, bool]]:
    """(mask, step, low, high, first) for each filter that fails at a step of the orders with ranks from low to high.

    ``first``: no earlier filter of these orders fails, so this one removes the documents.
    """
    size, found = len(filters), []
    for step in range(1, size + 1):
        width = factorial(size - step)
        # The beginnings of orders come in lexicographic order, each with ``width`` orders.
        for i, begin in enumerate(permutations(range(size), step)):
            earlier = sum(1 << f for f in begin[:-1])
            for mask in range(1 << size):
                if mask >> begin[-1] & 1:
                    found.append((mask, step, i * width, (i + 1) * width, not mask & earlier))
    return found


def filter_interactions(documents: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter removes at each step of each order, by language.

    ``documents`` has doc_id, text and lang, ``labels`` has doc_id, quality and toxic. Returns part, filter_order,
    step, and as counts of documents within the part: kept (after the step), removed (here), redundant (failing this filter, removed
    earlier), unique_fails (failing only this filter), good_lost, toxic_lost (removed here) and shapley (removed by
    this filter, over all orders). A null text is empty, a null language is the part "". Without documents there are no rows.
    """
    spark = documents.sparkSession
    masks = fault_masks(documents, labels)
    # A fixed table: its size depends on the number of filters only.
    intervals = spark.createDataFrame(rank_intervals(filters), "mask int, step int, low int, high int, first boolean")
    measures = {
        "removed": F.when(F.col("first"), F.col("n")),
        "redundant": F.when(~F.col("first"), F.col("n")),
        "unique_fails": F.when(F.col("mask").isin([1 << i for i in range(len(filters))]), F.col("n")),
        "good_lost": F.when(F.col("first"), F.col("good")),
        "toxic_lost": F.when(F.col("first"), F.col("toxic")),
    }
    counts = masks.join(F.broadcast(intervals), "mask").select(
        "part", "step", "low", "high", *[F.coalesce(c, F.lit(0)).alias(name) for name, c in measures.items()]
    )
    ends = [F.struct(F.col(at).alias("rank"), *[(F.col(m) * sign).alias(m) for m in measures]) for at, sign in (("low", 1), ("high", -1))]
    changes = counts.select("part", "step", F.explode(F.array(*ends)).alias("end")).groupBy("part", "step", "end.rank").agg(
        *[F.sum(F.col("end")[m]).alias(m) for m in measures]
    )
    orders = ["".join(p) for p in permutations(filters)]
    every_rank = masks.groupBy("part").agg(F.sum("n").alias("total")).select(
        "part", "total", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"), F.lit(len(orders)).alias("orders")
    ).select("part", "total", "step", F.explode(F.sequence(F.lit(0), F.col("orders") - 1)).alias("rank"))
    # Ranks with the same value are peers, so each order's row sees the changes at its own rank.
    so_far = Window.partitionBy("part", "step").orderBy("rank")
    summed = every_rank.unionByName(changes, allowMissingColumns=True).select(
        "part", "step", "rank", "total", *[F.coalesce(F.sum(m).over(so_far), F.lit(0)).alias(m) for m in measures]
    ).where("total is not null")
    order = F.element_at(F.array(*map(F.lit, orders)), F.col("rank") + 1)
    steps_so_far = Window.partitionBy("part", "rank").orderBy("step")
    named = summed.withColumn("filter_order", order).withColumn("kept", F.col("total") - F.sum("removed").over(steps_so_far))
    this_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return named.withColumn("shapley", F.sum("removed").over(this_filter)).select(
        "part", "filter_order", "step", "kept", *measures, "shapley"
    )


@text_job
def run_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interaction of the five document filters, for every order."""
    return filter_interactions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
