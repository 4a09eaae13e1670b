"""Format reply trees as conversations for training.

A message replies to its parent, so a tree's root-to-leaf paths are its possible
conversations. Self-joins that double the distance from each message to its ancestor
find every leaf's path and score in a number of rounds that grows with the logarithm of
the depth. The best branches of each tree are then written out as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placetier.llm.common import read_table, stored, text_job

#: One turn: TURN role TEXT text END.
TURN, TEXT, END = "<turn>", "<text>", "</turn>"
_CONTROL = "(/?turn>|text>)"


def escaped(text: Column) -> Column:
    """``text`` without control strings: a backslash goes in after the ``<`` of each, one more where some are."""
    return F.regexp_replace(text, r"<(\\*)" + _CONTROL, r"<\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)" + _CONTROL, "<$1$2")


def thread_messages(conversations: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as messages of one-branch trees.

    Every row is a reply to the row before it in turn order; rows with the same turn
    are ordered by role and text. Rows without a conv_id form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("bigint").alias("message_id"))
    return numbered.select(
        F.col("conv_id").alias("tree_id"),
        "message_id",
        F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def branch_paths(messages: DataFrame, branches: int) -> DataFrame:
    """The messages on each tree's best ``branches`` paths from root to leaf.

    Returns tree_id, branch (1 is the best), position (from 0 at the root) and message_id.
    A path's score is the mean score of its messages; ties go to the smallest leaf.
    Messages that reply to each other in a circle lead to no root and are left out.
    """
    links = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = links.where("parent_id is not null").select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    # open_jumps[k]: from each message that has one to its ancestor 2^k steps up, with the scores on the way.
    # Sorted ids take few bytes in files but much memory as a broadcast table: hence the merge hints.
    first = links.select("tree_id", "message_id", F.col("parent_id").alias("up"), "score", F.lit(1).alias("steps"))
    jump = stored(first, "chat-jumps")
    whole, open_jumps, n = jump.where("up is null"), [], jump.count()
    while 2 ** len(open_jumps) <= n and jump.where("up is not null").limit(1).count():
        open_jumps.append(jump.where("up is not null"))
        further = open_jumps[-1].unionByName(whole).toDF("tree_id", "up", "next_up", "more", "more_steps").hint("merge")
        joined = open_jumps[-1].join(further, ["tree_id", "up"]).select(
            "tree_id",
            "message_id",
            F.col("next_up").alias("up"),
            (F.col("score") + F.col("more")).alias("score"),
            (F.col("steps") + F.col("more_steps")).alias("steps"),
        )
        jump = stored(joined, "chat-jumps")
        whole = whole.unionByName(jump.where("up is null"))
    leaves = whole.join(parents.hint("merge"), ["tree_id", "message_id"], "left_anti")
    best = Window.partitionBy("tree_id").orderBy(F.desc(F.col("score") / F.col("steps")), "message_id")
    chosen = leaves.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
    path = stored(chosen.select("tree_id", "branch", "message_id", (F.col("steps") - 1).alias("position")), "chat-paths")
    for k, jump in enumerate(open_jumps):
        up = jump.select("tree_id", "message_id", "up").hint("merge")
        above = path.join(up, ["tree_id", "message_id"]).select(
            "tree_id", "branch", F.col("up").alias("message_id"), (F.col("position") - 2**k).alias("position")
        )
        path = path.unionByName(stored(above, "chat-paths"))
    return path


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One text for each chosen path: tree_id, branch, formatted and loss_spans.

    ``messages`` has tree_id, message_id (unique within its tree), parent_id (null at a
    root), role, text and score. Control strings inside roles and texts are escaped. A
    null tree_id is a tree of its own. A null role or text is empty. ``loss_spans`` (start, length in characters, from 0) cover
    the texts of the role "assistant" and nothing else. A message whose parent is missing
    counts as a root. Other columns
    are ignored; an empty table gives no rows.
    """
    # As a struct, the missing id too equals itself in joins.
    tree = F.struct("tree_id").alias("tree_id")
    messages = stored(messages.select(tree, "message_id", "parent_id", "role", "text", "score"), "chat-messages")
    known = messages.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known")).hint("merge")
    links = messages.join(known, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("parent_id"), "score"
    )
    role, text = (escaped(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    turns = messages.select(
        "tree_id",
        "message_id",
        F.concat(F.lit(TURN), role, F.lit(TEXT)).alias("opening"),
        text.alias("text"),
        (F.col("role") == "assistant").alias("learned"),
    )
    paths = branch_paths(links, branches).join(turns.hint("merge"), ["tree_id", "message_id"])
    turn = F.struct("position", "opening", "text", F.coalesce("learned", F.lit(False)).alias("learned"))
    grouped = paths.groupBy("tree_id", "branch").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Add up the turns' lengths to know where each text starts.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add_turn(done: Column, turn: Column) -> Column:
        begins = done["at"] + F.length(turn["opening"])
        span = F.array(F.struct(begins.alias("start"), F.length(turn["text"]).alias("length")))
        return F.struct(
            (begins + F.length(turn["text"]) + len(END)).alias("at"),
            F.when(turn["learned"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    return grouped.select(
        "tree_id.tree_id",
        "branch",
        F.array_join(F.transform("turns", lambda t: F.concat(t["opening"], t["text"], F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", start, add_turn)["spans"].alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    turns = F.filter(F.split(formatted, END), lambda t: t != "")
    split = F.transform(turns, lambda t: F.split(F.substr(t, F.lit(len(TURN) + 1)), TEXT, 2))
    return F.transform(split, lambda t: F.struct(unescaped(t[0]).alias("role"), unescaped(t[1]).alias("text")))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All texts under the loss mask, one after the other, unescaped."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substr(formatted, s["start"] + 1, s["length"]))), "")


@text_job
def conversation_digests(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Format linear conversations and describe them as read back from the output."""
    formatted = stored(format_conversations(thread_messages(conversations)), "chat")
    turns, learned = parse_turns(F.col("formatted")), loss_text(F.col("formatted"), F.col("loss_spans"))
    read = formatted.select("tree_id", "formatted", turns.alias("turns"), learned.alias("learned"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def run_chat_formatting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation formatted for training, with digests of what reads back."""
    return conversation_digests(spark, read_table(spark, tables_dir, "conversations"))
