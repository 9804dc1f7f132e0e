"""Alerts that compare a customer's messages with each other while they arrive, in any order.

Messages reach their topic up to :data:`LATEST_DAYS` after their event time;
later ones, and those from the future, don't count.  A stream groups what
counts by customer and stretch of two days, one beginning each day, so that
whatever happens within a day of a message lies in one group with it.  A busy
customer is spread over the days.  When a message changes a group, the alerts
of its inner day are worked out again and replace the stored ones.

The watermark trails the event times by the lateness allowed and by
:data:`DISORDER_DAYS`, the furthest that messages may be read out of the order
in which they were appended.  Groups that it has passed can't change any more
and leave the state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.operators import decode

LATEST_DAYS = 14
DISORDER_DAYS = 1
BURST_TRANSFERS = 5

_DAY = 86_400_000_000
_STRETCH = ("2 days", "1 day")


def _timely(decoded: DataFrame) -> DataFrame:
    """Messages that were appended (``timestamp``) at or after their event time and not too late."""
    delay = F.unix_micros("timestamp") - F.unix_micros("event_time")
    return decoded.where((delay >= 0) & (delay <= LATEST_DAYS * _DAY))


def _watermarked(events: DataFrame) -> DataFrame:
    return events.withWatermark("event_time", f"{LATEST_DAYS + DISORDER_DAYS} days")


def _in_day(stretch: Column, time: Column, day: int) -> Column:
    """Whether ``time`` lies in the first (0) or second (1) day of a stretch."""
    since = F.unix_micros(time) - F.unix_micros(stretch["start"])
    return (since >= day * _DAY) & (since < (day + 1) * _DAY)


def counted_transfers(messages: DataFrame) -> DataFrame:
    """The transfers that count for bursts: ``sender_oid``, ``event_time``, ``amount`` and a digest of the payload."""
    decoded = decode.decode_transfers(messages, ["sender_oid", "event_time", "amount"], keep=("timestamp", "value"))
    known = _timely(decoded).where("sender_oid is not null")
    return known.select("sender_oid", "event_time", "amount", F.unhex(F.sha2("value", 256)).alias("payload"))


def sender_days(messages: DataFrame) -> DataFrame:
    """Each sender's different payloads per stretch of two days; a stream's state."""
    stretch = F.window("event_time", *_STRETCH).alias("stretch")
    return _watermarked(counted_transfers(messages)).groupBy("sender_oid", stretch).agg(
        F.collect_set(F.struct("event_time", "amount", "payload")).alias("events")
    )


def sender_bursts(days: DataFrame) -> DataFrame:
    """Times at which a sender made at least five transfers within 24 hours, for the later day of each stretch.

    ``txn_count`` and ``volume`` cover the transfers after 24 hours before that
    time, those at the same time included.
    """
    events = days.select("sender_oid", "stretch", F.inline("events"))
    last_day = Window.partitionBy("sender_oid", "stretch").orderBy(F.unix_micros("event_time")).rangeBetween(1 - _DAY, 0)
    counted = events.select(
        "*", F.count("*").over(last_day).alias("txn_count"), money.total_over("amount", last_day).alias("volume")
    )
    bursts = counted.where((F.col("txn_count") >= BURST_TRANSFERS) & _in_day(F.col("stretch"), F.col("event_time"), 1))
    return bursts.select("sender_oid", "event_time", "txn_count", "volume").dropDuplicates(["sender_oid", "event_time"])


def customer_days(payment_messages: DataFrame, transfer_messages: DataFrame) -> DataFrame:
    """Each customer's payments and transfers per stretch of two days; the state of a stream over both topics."""
    keep = ("timestamp", "partition", "offset")
    paid = _timely(decode.decode_payments(payment_messages, ["oid", "event_time"], keep))
    sent = _timely(decode.decode_transfers(transfer_messages, ["sender_oid", "event_time", "amount"], keep))
    columns = ["oid", "event_time", "pays", "partition", "offset", "amount"]
    paid = _watermarked(paid.where("oid is not null")).withColumns({"pays": F.lit(True), "amount": F.lit(None).cast("double")})
    sent = _watermarked(sent.where("sender_oid is not null").withColumnRenamed("sender_oid", "oid")).withColumn("pays", F.lit(False))
    stretch = F.window("event_time", *_STRETCH).alias("stretch")
    return paid.select(columns).union(sent.select(columns)).groupBy("oid", stretch).agg(
        F.collect_list(F.struct(*columns[1:])).alias("events")
    )


def matched_payments(days: DataFrame) -> DataFrame:
    """Payments whose customer sent transfers in the 24 hours from the payment's time, with their number and volume.

    One sorted pass per customer and stretch; payments and transfers aren't paired.
    """
    both = F.exists("events", lambda e: e["pays"]) & F.exists("events", lambda e: ~e["pays"])
    events = days.where(both).select("oid", "stretch", F.inline("events"))
    next_day = Window.partitionBy("oid", "stretch").orderBy(F.unix_micros("event_time")).rangeBetween(0, _DAY - 1)
    counted = events.select(
        "*", F.count_if(~F.col("pays")).over(next_day).alias("transfers"), money.total_over("amount", next_day).alias("volume")
    )
    matched = counted.where(F.col("pays") & (F.col("transfers") > 0) & _in_day(F.col("stretch"), F.col("event_time"), 0))
    return matched.select("partition", "offset", "oid", "event_time", "transfers", "volume")
