"""Following money from confirmed fraud accounts, as evidence for investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netframe.operators import graph as gr
from netframe.operators.iterate import Rounds
from netframe.operators.queues import first_in_first_out
from netframe.sources.payments import load, settled_payments


def _between_accounts(payments: DataFrame) -> DataFrame:
    return payments.filter(F.col("src") != F.col("dst"))


def fraud_money_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest trail of payments from a confirmed fraud account to every account it reaches.

    A step is as likely as the share of the payer's payments that take it. The likeliest
    trail is the cheapest path when a step costs the negative logarithm of its chance.
    """
    steps = _between_accounts(settled_payments(spark, data_dir)).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    sent = steps.groupBy("src").agg(F.sum("n").alias("sent"))
    edges = steps.join(sent, "src").select("src", "dst", (-F.log(F.col("n") / F.col("sent"))).alias("weight"))
    edges = edges.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    fraud = (load(spark, data_dir, "case_reviews").filter(F.col("outcome") == "fraud")
             .select(F.col("account_id").alias("id")).distinct())
    found = gr.shortest_paths(gr.Graph(fraud, edges, True), fraud, nearest=True)
    return (found.join(gr.traced_paths(found), ["source", "id"]).filter(F.col("via").isNotNull())
            .select(F.col("id").alias("account_id"), F.exp(-F.col("distance")).alias("likelihood"), "path"))


def earliest_arrival(payments: DataFrame, starts: DataFrame, max_iter: int = 10_000) -> DataFrame:
    """When something that travels with payments first reaches each account: ``id, reached_at, via``.

    ``payments`` has ``src, dst, paid_at``; ``starts`` has ``id, start_at``. A payment passes it on only if it is
    made strictly after it reached the payer. ``via`` is the smallest payer that passed it on at that moment, null
    where the account's own start comes first. Each round follows the payments of the accounts whose moment became
    earlier in the round before.
    """
    rounds = Rounds(payments.sparkSession, max_iter, "earliest_arrival")
    payments = rounds.cut(payments.select("src", "dst", "paid_at").distinct())
    starts = rounds.cut(starts.groupBy("id").agg(F.min("start_at").alias("at")))
    frontier = rounds.add("found", starts)
    while not frontier.isEmpty():
        rounds.step()
        passed = (payments.join(frontier.select(F.col("id").alias("src"), "at"), "src").filter(F.col("paid_at") > F.col("at"))
                  .groupBy(F.col("dst").alias("id")).agg(F.min("paid_at").alias("at")))
        known = rounds.table("found").groupBy("id").agg(F.min("at").alias("before"))
        frontier = rounds.add("found", passed.join(known, "id", "left").filter(
            F.col("before").isNull() | (F.col("at") < F.col("before"))).select("id", "at"))
    reached = rounds.cut(rounds.table("found").groupBy("id").agg(F.min("at").alias("reached_at")))
    carried = (payments.join(reached.select(F.col("id").alias("src"), F.col("reached_at").alias("from_at")), "src")
               .filter(F.col("paid_at") > F.col("from_at"))
               .join(reached.select(F.col("id").alias("dst"), F.col("reached_at").alias("paid_at")), ["dst", "paid_at"])
               .groupBy(F.col("dst").alias("id")).agg(F.min("src").alias("payer")))
    own = starts.select("id", F.col("at").alias("own_at"))
    return (reached.join(carried, "id", "left").join(own, "id", "left")
            .select("id", "reached_at", F.when(F.col("own_at").isNull() | (F.col("own_at") != F.col("reached_at")), F.col("payer")).alias("via")))


def tainted_funds_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when on money that fraud accounts sent after coming under review can have reached each account."""
    under_review = (load(spark, data_dir, "case_reviews").filter(F.col("outcome") == "fraud")
                    .select(F.col("account_id").alias("id"), F.col("opened_at").alias("start_at")))
    found = earliest_arrival(_between_accounts(settled_payments(spark, data_dir)), under_review)
    return found.select(F.col("id").alias("account_id"), F.col("reached_at").alias("tainted_at"), F.col("via").alias("paid_by"))


def fifo_fund_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which received payment paid for each sent one, first in, first out per account and currency.

    Payments are named ``T`` or ``I`` and their number, for transfers and instant payments.
    Money sent beyond what an account had received has unknown origin and no row. Fees don't count.
    """
    paid = settled_payments(spark, data_dir, columns=True).filter(
        F.col("currency").isNotNull() & (F.col("amount") > 0) & ~F.col("src").eqNullSafe(F.col("dst")))
    sides = F.array(F.struct(F.col("dst").alias("account_id"), F.lit(False).alias("outgoing")),
                    F.struct(F.col("src").alias("account_id"), F.lit(True).alias("outgoing")))
    moves = paid.select("currency", "name", "paid_at", "amount", F.inline(sides)).filter(F.col("account_id").isNotNull())
    return first_in_first_out(moves, ["account_id", "currency"], "paid_at")
