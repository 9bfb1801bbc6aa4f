"""Conversations from trees of replies.

Messages name the message they answer, so a discussion is a tree and each way from
its root to a leaf is a conversation. Self-joins list the ways: after each round
every message knows an ancestor twice as far up, so a tree of depth n takes log2(n)
rounds. The ways of a tree are ranked by the scores of their messages, and the
chosen ones are written in one template, with the parts to train on marked.

Texts cannot forge the template: control strings inside them get a backslash after
their first character, and backslashes are doubled. :func:`turns` reverses both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from netframe.operators.iterate import Rounds

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: First characters of control strings: any <|...|>, and the <s>, [INST] and <<SYS>> marks of other templates.
_CONTROL = r"(<(?=\||/?s>|<SYS>>|</SYS>>)|\[(?=/?INST\]))"


def escaped(text: Column) -> Column:
    """Text without control strings; null becomes empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def reply_chain(turns: DataFrame, tree: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Plain conversations as trees with one branch: ``tree, id, parent, role, text``.

    Each row answers the one before it by turn. Null turns come first; equal turns
    are ordered by role and text, and repeated rows stay.
    """
    order = W.partitionBy("tree").orderBy("turn", "role", "text")
    numbered = (turns.select(F.col(tree).alias("tree"), F.col(turn).alias("turn"), "role", "text")
                .withColumn("id", F.row_number().over(order).cast("long")))
    return numbered.select("tree", "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), "role", "text")


def branches(messages: DataFrame, tables: Rounds) -> DataFrame:
    """All messages on the way from each leaf to its root: ``tree, leaf, id, up`` (0 at the leaf).

    The ancestors 1, 2, 4, ... steps up are found first, one row per message at most. A way
    can't be longer than its tree has messages; one that is goes round in a circle and raises
    an error before any way is written out.
    """
    nodes = messages.select("tree", "id", "parent")
    answered = nodes.select("tree", F.col("parent").alias("id")).distinct()
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    above = tables.cut(nodes.join(nodes.select("tree", F.col("id").alias("parent")), ["tree", "parent"])
                       .select("tree", "id", "parent"))
    ancestors = []
    while not above.isEmpty():
        if 1 << len(ancestors) >= largest:
            raise ValueError("messages answer each other in a circle")
        tables.step()
        ancestors.append(above)
        above = tables.cut(above.join(above.select("tree", F.col("id").alias("parent"), F.col("parent").alias("top")),
                                      ["tree", "parent"]).select("tree", "id", F.col("top").alias("parent")))
    ways = nodes.join(answered, ["tree", "id"], "left_anti").select(
        "tree", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("up"))
    for n, above in enumerate(ancestors):
        higher = ways.join(above, ["tree", "id"]).select("tree", "leaf", F.col("parent").alias("id"), F.col("up") + (1 << n))
        ways = tables.cut(ways.unionAll(higher))
    return ways


def conversations(messages: DataFrame, score: str | None = None, best: int | None = None,
                  trained_role: str = "assistant") -> DataFrame:
    """Formatted branches of reply trees: ``tree, leaf, score, formatted, loss``.

    ``messages`` has ``tree, id, parent, role, text`` and perhaps a score column; ids
    are unique within a tree. A branch's score is the mean of its messages' scores
    (null counts as 0); ``best`` keeps that many branches per tree, ties going to the
    smaller leaf id. ``loss`` lists ``start`` and ``length`` of the texts of
    ``trained_role`` inside ``formatted``, in code points. A message whose parent is
    missing is a root. Rows with a null tree or id are left out. Messages that answer
    each other in a circle raise an error.
    """
    tables = Rounds(messages.sparkSession, 40, "reply trees")
    value = F.coalesce(F.col(score).cast("double"), F.lit(0.0)) if score else F.lit(0.0)
    rows = tables.cut(messages.filter("tree is not null and id is not null")
                      .select("tree", "id", "parent", F.coalesce("role", F.lit("")).alias("role"), "text",
                              value.alias("value")))
    ways = branches(rows, tables)
    ranked = (ways.join(rows.select("tree", "id", "value"), ["tree", "id"]).groupBy("tree", "leaf")
              .agg(F.avg("value").alias("score")))
    if best is not None:
        order = W.partitionBy("tree").orderBy(F.desc("score"), "leaf")
        ranked = ranked.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= best).drop("_rank")
    head = F.concat(F.lit(START), escaped(F.col("role")), F.lit(MESSAGE))
    shown = rows.select("tree", "id", head.alias("head"), escaped(F.col("text")).alias("body"),
                        (F.col("role") == trained_role).alias("trained"))
    parts = ways.join(ranked, ["tree", "leaf"]).join(shown, ["tree", "id"])
    size = F.length("head") + F.length("body") + len(END)
    before = F.sum(size).over(W.partitionBy("tree", "leaf").orderBy(F.desc("up"))) - size
    part = F.struct((-F.col("up")).alias("at"), F.concat("head", "body", F.lit(END)).alias("turn"), "trained",
                    (before + F.length("head")).cast("int").alias("start"), F.length("body").alias("length"))
    return (parts.select("tree", "leaf", "score", part.alias("part")).groupBy("tree", "leaf")
            .agg(F.first("score").alias("score"), F.sort_array(F.collect_list("part")).alias("parts"))
            .select("tree", "leaf", "score", F.array_join("parts.turn", "").alias("formatted"),
                    F.transform(F.filter("parts", lambda p: p["trained"]),
                                lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"))).alias("loss")))


def turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""
    pieces = F.split(formatted, r"\Q" + END + r"\E", -1)

    def turn(piece: Column) -> Column:
        halves = F.split(F.substring(piece, F.lit(len(START) + 1), F.length(piece)), r"\Q" + MESSAGE + r"\E", -1)
        return F.struct(unescaped(halves[0]).alias("role"), unescaped(halves[1]).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def trained_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def digests(conversations: DataFrame) -> DataFrame:
    """Checksums of formatted conversations, read back from the text that a trainer would see."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (conversations.withColumns({"turns": turns(F.col("formatted")), "trained": trained_text(F.col("formatted"), F.col("loss"))})
            .select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"),
                    F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
