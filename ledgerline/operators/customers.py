"""Reports that combine the two topics by customer id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.workspace import materialize


def card_prospects(transfers: DataFrame, payments: DataFrame) -> DataFrame:
    """Customers who send transfers but have never made a card payment: targets for a card offer.

    One row per sending customer id (text compared exactly) that appears in no
    payment, with the number of transfers sent and their total amount (null
    when no amount is valid).  Both sides are aggregated per customer first,
    so a customer with a large share of the messages is one row per task
    before the exchange; the anti join then pairs one row per customer on each
    side.
    """
    senders = (
        transfers.where(F.col("sender_oid").isNotNull())
        .groupBy(F.col("sender_oid").alias("oid"))
        .agg(F.count(F.lit(1)).alias("transfers"), money.total("amount").alias("total_volume"))
    )
    card_holders = payments.where(F.col("oid").isNotNull()).select("oid").distinct()
    return senders.join(card_holders, "oid", "left_anti")


def customer_profiles(transfers: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per customer id: accounts, money sent and received, card payments and last activity.

    An account belongs to every customer who sends from it; white space in
    account numbers is ignored.  Each transfer counts once for its sending and
    once for its receiving account.  Both are added up per account in a single
    pass, so a busy customer or account is one row before any join.
    """
    sent = F.struct(F.lit(True).alias("sent"), F.col("sender_oid").alias("oid"), F.replace("sender_iban", F.lit(" "), F.lit("")).alias("iban"))
    nobody = F.lit(None).cast("string")
    received = F.struct(F.lit(False).alias("sent"), nobody.alias("oid"), F.replace("receiver_iban", F.lit(" "), F.lit("")).alias("iban"))
    flows = materialize(
        transfers.select(F.explode(F.array(sent, received)).alias("side"), "amount", "event_time")
        .select("side.*", "amount", "event_time")
        .where(F.when(F.col("sent"), F.col("oid").isNotNull()).otherwise(F.col("iban").isNotNull()))
        .groupBy("sent", "oid", "iban")
        .agg(F.count(F.lit(1)).alias("n"), *money.partial_total("amount", "volume"), F.max("event_time").alias("last"))
    )
    outgoing = flows.where("sent")
    senders = outgoing.groupBy("oid").agg(
        F.count("iban").alias("accounts"),
        F.sum("n").alias("sent_count"),
        money.final_total("volume").alias("sent_volume"),
        F.max("last").alias("last_sent"),
    )
    owners = outgoing.where(F.col("iban").isNotNull()).select("oid", "iban")
    receivers = (
        flows.where("not sent").drop("oid").join(owners, "iban").groupBy("oid")
        .agg(F.sum("n").alias("received_count"), money.final_total("volume").alias("received_volume"))
    )
    cards = (
        payments.where(F.col("oid").isNotNull()).groupBy("oid")
        .agg(F.count(F.lit(1)).alias("card_payments"), F.max("event_time").alias("last_paid"))
    )

    def number(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)

    return senders.join(receivers, "oid", "left").join(cards, "oid", "full").select(
        "oid",
        number("accounts"),
        number("sent_count"),
        "sent_volume",
        number("received_count"),
        "received_volume",
        number("card_payments"),
        F.greatest("last_sent", "last_paid").alias("last_active"),
    )
