"""What customers did over time: active periods, names and the order in which they took up channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import parsing
from ledgerline.schemas import CHANNELS
from ledgerline.workspace import materialize

PAUSE_HOURS = 720
TAKE_UP_HOURS = 2160
_HOUR = 3_600_000_000


def activity_periods(transfers: DataFrame, payments: DataFrame, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """Periods in which each customer sent transfers or paid by card with no pause longer than ``pause_hours``.

    Messages of one day always belong together, as a pause is longer than that.
    They are counted first, so a customer with very many messages has one row a day.
    """
    if pause_hours < 24:
        raise ValueError("a pause lasts a day or more")
    sent = transfers.select(F.col("sender_oid").alias("oid"), "event_time", F.lit(1).alias("sent"))
    paid = payments.select("oid", "event_time", F.lit(0).alias("sent"))
    days = (
        sent.union(paid).where("oid is not null and event_time is not null")
        .groupBy("oid", parsing.utc_date("event_time").alias("day"))
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.sum("sent").alias("sent"), F.count("*").alias("messages"))
    )
    in_order = Window.partitionBy("oid").orderBy("day")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(F.coalesce(pause, F.lit(0)) > pause_hours * _HOUR, 1).otherwise(0)
    numbered = days.withColumn("begins", begins).withColumn("period", F.sum("begins").over(in_order))
    return numbered.groupBy("oid", "period").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
        F.sum("sent").alias("transfers"), (F.sum("messages") - F.sum("sent")).alias("payments"),
    ).drop("period")


def name_history(transfers: DataFrame, payments: DataFrame) -> DataFrame:
    """Under which name each customer was known from when to when (null for the last name).

    Both inputs have ``appended``, ``topic``, ``partition``, ``offset`` and
    ``event_time``.  Of a customer's messages with the same event time the one
    appended last counts, ties going to the larger topic, partition and offset.
    """
    place = F.struct("appended", "topic", "partition", "offset").alias("place")
    named = transfers.select(F.col("sender_oid").alias("oid"), F.col("sender_name").alias("name"), "event_time", place).union(
        payments.select("oid", "name", "event_time", place)
    )
    known = named.where("oid is not null and name is not null and event_time is not null")
    names = known.groupBy("oid", "event_time").agg(F.max_by("name", "place").alias("name"))
    in_order = Window.partitionBy("oid").orderBy("event_time")
    changes = names.withColumn("before", F.lag("name").over(in_order)).where("before is null or before <> name")
    return changes.select("oid", "name", F.col("event_time").alias("valid_from"), F.lead("event_time").over(in_order).alias("valid_to"))


def take_up_orders(payments: DataFrame, most_hours: int = TAKE_UP_HOURS) -> DataFrame:
    """How many customers took up channels in each order, every one at most ``most_hours`` after the one before.

    A customer takes up a channel with its first payment through it.  Orders
    list two or more different channels; others taken up in between don't matter.
    """
    known = payments.where(F.col("oid").isNotNull() & F.col("event_time").isNotNull() & F.col("ptype").isin(*CHANNELS))
    name = F.create_map(*(F.lit(x) for pair in CHANNELS.items() for x in pair))[F.col("ptype")]
    taken = known.groupBy("oid", name.alias("channel")).agg(F.min(F.unix_micros("event_time")).alias("at"))
    taken = materialize(taken, "channel-take-up")
    following = taken.select("oid", F.col("channel").alias("next_channel"), F.col("at").alias("next_at"))
    gap = F.col("next_at") - F.col("at")
    paths, orders = taken.withColumnRenamed("channel", "channels"), None
    for _ in range(1, len(CHANNELS)):
        paths = paths.join(following, "oid").where((gap > 0) & (gap <= most_hours * _HOUR)).select(
            "oid", F.concat_ws(">", "channels", "next_channel").alias("channels"), F.col("next_at").alias("at")
        )
        orders = paths if orders is None else orders.union(paths)
    everyone = taken.select("oid").distinct().count()
    count = F.count("*").alias("customers")
    return orders.groupBy("channels").agg(count).withColumn("share", F.col("customers") / F.lit(everyone))
