"""Rank accounts by how much of the network's money ends up with them, influential senders counting more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.operators.flows import account
from ledgerline.workspace import materialize

DAMPING = 0.85

# Iteration ends when no influence grows by more than this share of itself in a pass.
PRECISION = 5e-5
PASSES_PER_WRITE = 8


def account_influence(transfers: DataFrame, precision: float = PRECISION) -> DataFrame:
    """``influence`` of every account (``iban`` without spaces); all add up to 1.

    ``transfers`` has ``sender_iban``, ``receiver_iban``, ``amount`` and the raw
    ``value``; messages with equal values count once.  An account passes 85 % of
    its influence on to those it sends money to, by their shares of it.  The rest,
    and that of accounts that send nothing, is spread evenly.

    What is spread evenly only scales all influences alike.  So every account
    starts with 1, adds what reaches it until nothing grows any more, and the sum
    is made 1 at the end.  Only accounts that send pass anything on, so the passes
    cover these alone, by number, and only the last one covers all.  A few passes at a
    time are written below the checkpoint folder; a failure repeats no more than those.
    """
    known = transfers.select(
        account("sender_iban").alias("source"), account("receiver_iban").alias("target"), "amount", F.sha2("value", 256).alias("payload")
    ).where((F.col("source") != F.col("target")) & (F.col("amount") > 0) & (F.col("amount") < float("inf")))
    sums = known.dropDuplicates(["payload"]).groupBy("source", "target").agg(money.total("amount").alias("amount"))
    sums = materialize(sums, "account-transfers")
    sent = sums.groupBy(F.col("source").alias("iban")).agg(F.sum("amount").alias("sent"))
    senders = materialize(sent.withColumn("id", F.monotonically_increasing_id()), "sending-accounts")
    share = (DAMPING * F.col("amount") / F.col("sent")).alias("share")
    shares = sums.join(senders, sums["source"] == senders["iban"]).select(F.col("id").alias("source"), "target", share)
    shares = materialize(shares, "account-shares")
    onward = shares.join(senders, shares["target"] == senders["iban"]).select("source", F.col("id").alias("target"), "share")
    onward = materialize(onward, "shares-of-senders")
    reached = materialize(senders.select("id", F.lit(1.0).alias("before"), F.lit(1.0).alias("influence")), "sender-influence")
    growth = 0.0 if reached.isEmpty() else 1.0
    while growth > precision:
        for _ in range(PASSES_PER_WRITE):
            given = reached.join(onward, reached["id"] == onward["source"]).groupBy(F.col("target").alias("id"))
            given = given.agg(F.sum(F.col("influence") * F.col("share")).alias("given"))
            before = reached.select("id", F.col("influence").alias("before"))
            reached = before.join(given, "id", "left").select("id", "before", (1 + F.coalesce("given", F.lit(0.0))).alias("influence"))
        reached = materialize(reached, "sender-influence")
        growth = reached.agg(F.max((F.col("influence") - F.col("before")) / F.col("influence"))).first()[0]
    # The last pass once more, for every account.
    given = reached.join(shares, reached["id"] == shares["source"]).select(F.col("target").alias("iban"), (F.col("before") * F.col("share")).alias("given"))
    everyone = given.union(senders.select("iban", F.lit(0.0))).groupBy("iban").agg((1 + F.sum("given")).alias("influence"))
    everyone = materialize(everyone, "account-influence")
    total = everyone.agg(F.sum("influence")).first()[0]
    return everyone.select("iban", (F.col("influence") / F.lit(total)).alias("influence"))
