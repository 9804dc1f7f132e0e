"""Reports over decoded transfers: money per bank, date ranges and calendar weeks.

Every report is a single aggregation over the decoded rows.  Groups are few
(receiving banks, weeks), so Spark's partial aggregation collapses each task's
rows before the shuffle and a hot bank or a dominant sender costs nothing
extra.  Conditions on event time are written as conditional aggregates rather
than filters where the rows themselves are not returned, which keeps the JSON
parse to one evaluation per message.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money, parsing


def _date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def by_volume(frame: DataFrame, key: str = "bank") -> DataFrame:
    """Rows ordered by ``total_volume`` descending with nulls last; key text breaks ties."""
    return frame.orderBy(F.desc_nulls_last("total_volume"), F.asc_nulls_last(key))


def bank_volume(transfers: DataFrame) -> DataFrame:
    """Money received per receiving bank, all time and all currencies, largest first.

    Bank names are compared exactly; messages without a bank form the null bank.
    """
    totals = transfers.groupBy(F.col("receiver_bank").alias("bank")).agg(
        money.total("amount").alias("total_volume")
    )
    return by_volume(totals)


def bank_totals(transfers: DataFrame) -> DataFrame:
    """Money received and transfers with an id per receiving bank, largest first."""
    totals = transfers.groupBy(F.col("receiver_bank").alias("bank")).agg(
        money.total("amount").alias("total_volume"), F.count("pid").alias("txn_count")
    )
    return by_volume(totals)


def top_banks(volumes: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` banks with the largest volume, ranked 1..n; ties go to the smaller bank text.

    ``orderBy`` + ``limit`` plans as a top-k: each task keeps ``n`` rows and only
    those reach the final merge.
    """
    order = [F.desc_nulls_last("total_volume"), F.asc_nulls_last("bank")]
    top = volumes.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "bank", "total_volume").orderBy("rank")


def bank_volume_by_transfer_type(transfers: DataFrame) -> DataFrame:
    """Money received and transfer count per receiving bank and transfer kind."""
    return transfers.groupBy(F.col("receiver_bank").alias("bank"), F.col("ptype")).agg(
        money.total("amount").alias("total_volume"), F.count("pid").alias("txn_count")
    )


def transfers_in_range(transfers: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Transfers whose UTC event date lies between ``start`` and ``end``, both inclusive."""
    day = parsing.utc_date("event_time")
    return transfers.where(day.between(_date(start), _date(end)))


def previous_week(as_of: dt.date | str) -> tuple[dt.date, dt.date]:
    """Monday and Sunday of the calendar week before the one containing ``as_of``."""
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    monday = day - dt.timedelta(days=day.weekday() + 7)
    return monday, monday + dt.timedelta(days=6)


def today_utc() -> dt.date:
    """Today's date in UTC, the default reporting date."""
    return dt.datetime.now(dt.timezone.utc).date()


def week_totals(
    transfers: DataFrame,
    as_of: dt.date | str | None = None,
    amount: str = "amount",
    event_time: str = "event_time",
) -> DataFrame:
    """One row: volume and number of transfers in the calendar week before ``as_of``.

    ``as_of`` defaults to today in UTC.  An empty week gives ``(null, 0)``.
    """
    monday, sunday = previous_week(as_of or today_utc())
    in_week = parsing.utc_date(event_time).between(F.lit(monday), F.lit(sunday))
    return transfers.agg(
        money.total(F.when(in_week, F.col(amount))).alias("total_volume"),
        F.count(F.when(in_week, F.col("pid"))).alias("txn_count"),
    )


def previous_week_bounds(transfers: DataFrame) -> DataFrame:
    """For each distinct UTC event date, the Monday and Sunday of the week before it."""
    days = (
        transfers.select(parsing.utc_date("event_time").alias("as_of"))
        .where(F.col("as_of").isNotNull())
        .distinct()
    )
    monday = parsing.previous_week_monday("as_of")
    return days.select("as_of", monday.alias("week_start"), F.date_add(monday, 6).alias("week_end"))


def weekly_stats_for_month(transfers: DataFrame, month: str) -> DataFrame:
    """Volume and count per Monday-to-Sunday week for transfers dated in ``month`` (``yyyy-MM``).

    A week is reported when at least one transfer of the month falls in it; its
    Monday may lie in the previous month.
    """
    first = dt.date.fromisoformat(f"{month}-01")
    following = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    day = F.col("day")
    in_month = (day >= F.lit(first)) & (day < F.lit(following))
    return (
        transfers.select(parsing.utc_date("event_time").alias("day"), "amount", "pid")
        .groupBy(F.when(in_month, parsing.week_monday("day")).alias("week_start"))
        .agg(money.total("amount").alias("total_volume"), F.count("pid").alias("txn_count"))
        .where(F.col("week_start").isNotNull())
        .orderBy("week_start")
    )


# HyperLogLog sketch size: 2^14 buckets, about 0.8 % relative standard error.
HLL_LG_K = 14


def approx_distinct_senders_per_bank(transfers: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct sending customers per receiving bank, 0 for a bank without any.

    Each task builds one HyperLogLog sketch per bank; a sketch stays a short
    list while it has seen few senders, so the partial aggregates that cross
    the shuffle are small, and the final aggregation merges them.
    """
    sketch = F.hll_sketch_agg("sender_oid", lg_k)
    return transfers.groupBy(F.col("receiver_bank").alias("bank")).agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("distinct_senders")
    )


def approx_amount_quantiles_per_bank(transfers: DataFrame, k: int = 1000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of amounts per receiving bank.

    Each task builds one KLL sketch per bank and the sketches merge in the
    final aggregation.  A KLL sketch keeps a few times ``k`` values whatever the
    input size, so the shuffle and the merge stay small even when a bank's
    amounts come from hundreds of thousands of tasks; ``k`` = 1000 bounds the
    rank error near 0.3 %.  Banks whose amounts are all null are left out.
    """
    per_bank = transfers.groupBy(F.col("receiver_bank").alias("bank")).agg(
        F.kll_sketch_agg_double("amount", F.lit(k)).alias("sketch"), F.count("amount").alias("n")
    )
    quantiles = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)))
    return per_bank.where(F.col("n") > 0).select(
        "bank",
        quantiles[0].alias("p50"),
        quantiles[1].alias("p90"),
        quantiles[2].alias("p99"),
    )


def top_senders_per_bank(transfers: DataFrame, n: int = 3) -> DataFrame:
    """For each receiving bank, the ``n`` senders who sent it the most money, and their share of it.

    ``share`` is the sender's volume over the bank's whole received volume and
    ``share_of_transfers`` its transfers over all transfers the bank received.
    Senders without an id or without any valid amount are not ranked; ties go
    to the smaller sender id.  Per ``(bank, sender)`` sums are one aggregation,
    which both the ranking and the bank totals read (its aggregates are listed
    in the order the ranking reads them, so the two plans share its exchange).  The ranking is a
    ``row_number`` window kept to ``rank <= n``, which Spark plans with a
    partial group limit before the window's exchange: each task forwards at most
    ``n`` senders per bank, so a bank with millions of senders never reaches one
    task whole.
    """
    per_sender = (
        transfers.groupBy(F.col("receiver_bank").alias("bank"), "sender_oid")
        .agg(F.count(F.lit(1)).alias("transfers"), *money.partial_total("amount", "sent"))
        .withColumn("volume", money.partial_value("sent"))
    )
    # Unrankable rows sort last and are dropped after the ranking, not before it,
    # so the ranking and the totals read the same aggregate and share its exchange.
    unrankable = F.col("sender_oid").isNull() | F.col("volume").isNull()
    order = Window.partitionBy("bank").orderBy(unrankable, F.desc("volume"), F.asc("sender_oid"))
    ranked = (
        per_sender.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= n)
        .where(~unrankable)
    )
    totals = per_sender.groupBy("bank").agg(
        money.final_total("sent").alias("bank_volume"), F.sum("transfers").alias("bank_transfers")
    )
    joined = ranked.join(totals, ranked["bank"].eqNullSafe(totals["bank"])).drop(totals["bank"])
    return joined.select(
        "bank",
        "rank",
        "sender_oid",
        "volume",
        "transfers",
        F.try_divide("volume", "bank_volume").alias("share"),
        F.try_divide(F.col("transfers").cast("double"), F.col("bank_transfers").cast("double")).alias(
            "share_of_transfers"
        ),
    )


# Arrival-delay buckets: name and upper bound in seconds (exclusive); the last is open.
DELAY_BUCKETS = [
    ("ahead_of_event", 0),
    ("under_1_minute", 60),
    ("under_1_hour", 3_600),
    ("under_1_day", 86_400),
    ("under_3_days", 259_200),
    ("under_7_days", 604_800),
    ("over_7_days", None),
]


def arrival_delay(transfers: DataFrame, appended: str = "timestamp", event_time: str = "event_time") -> DataFrame:
    """How long after their event time messages were appended to the topic, in buckets.

    One row per bucket that holds messages, in bucket order: ``messages`` in
    it, and ``share_within`` = the share of all timed messages appended no
    later than the bucket's upper bound, which is what a watermark allowing
    that much lateness keeps.  Messages without a valid event time are left
    out.  One aggregation of a handful of groups; the running share is a window
    over those few rows.
    """
    delay = F.unix_seconds(F.col(appended)) - F.unix_seconds(F.col(event_time))
    bucket = None
    for order, (name, upper) in enumerate(DELAY_BUCKETS):
        label = F.struct(F.lit(order).alias("order"), F.lit(name).alias("name"), F.lit(upper).cast("long").alias("upper"))
        if upper is None:
            bucket = bucket.otherwise(label)
        elif bucket is None:
            bucket = F.when(delay < upper, label)
        else:
            bucket = bucket.when(delay < upper, label)
    counted = (
        transfers.where(F.col(event_time).isNotNull())
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    running = Window.orderBy("bucket.order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return counted.select(
        F.col("bucket.name").alias("delay"),
        F.col("bucket.upper").alias("upper_bound_seconds"),
        "messages",
        (F.sum("messages").over(running) / F.sum("messages").over(everything)).alias("share_within"),
        F.col("bucket.order").alias("_order"),
    ).orderBy("_order").drop("_order")


def delivered_once(decoded: DataFrame) -> DataFrame:
    """``decoded`` with one row per different payload; digests of ``value`` travel in place of the payloads."""
    return decoded.withColumn("value", F.unhex(F.md5("value"))).dropDuplicates(["value"]).drop("value")


def bank_code(iban: str) -> Column:
    """The five-digit bank code in a Turkish account number, spaces ignored; null for other text."""
    plain = F.replace(iban, F.lit(" "), F.lit(""))
    return F.when(plain.rlike(r"\ATR[0-9]{24}\z"), F.substring(plain, 5, 5))


def interbank_settlement(decoded: DataFrame) -> DataFrame:
    """What every bank paid out, received and has to settle per UTC date, from the transfers between banks.

    ``decoded`` holds ``value``, so that a payload delivered twice counts once.
    Transfers without a valid time, amount or bank code on both sides are left out.
    """
    between = decoded.select(
        "value",
        "amount",
        parsing.utc_date("event_time").alias("settlement_date"),
        bank_code("sender_iban").alias("payer"),
        bank_code("receiver_iban").alias("payee"),
    ).where("settlement_date is not null and amount is not null and payer <> payee")
    sides = F.array(
        F.struct(F.col("payer").alias("bank_code"), F.col("amount").alias("out"), F.lit(None).cast("double").alias("in")),
        F.struct(F.col("payee").alias("bank_code"), F.lit(None).cast("double").alias("out"), F.col("amount").alias("in")),
    )
    legs = delivered_once(between).select("settlement_date", F.inline(sides))
    paid, received = (F.coalesce(money.total(c), F.lit(0.0)) for c in ("out", "in"))
    totals = legs.groupBy("settlement_date", "bank_code").agg(paid.alias("paid"), received.alias("received"))
    return totals.withColumn("net", F.col("received") - F.col("paid"))


# No value lies further from the mean of n values than sqrt(n - 1) standard deviations.
SPREADS = 3


def unusual_sender_days(decoded: DataFrame) -> DataFrame:
    """Days on which a customer sent more than their daily mean plus three standard deviations.

    ``decoded`` holds ``value``, so that a payload delivered twice counts once.
    Only days with a transfer count.  Transfers are added up per customer and
    day first, so the window over a customer holds one row per day.
    """
    valid = decoded.select("value", "sender_oid", "amount", parsing.utc_date("event_time").alias("day")).dropna(
        subset=["sender_oid", "amount", "day"]
    )
    daily = delivered_once(valid).groupBy("sender_oid", "day").agg(
        F.count(F.lit(1)).alias("txn_count"), money.total("amount").alias("volume")
    )
    sender = Window.partitionBy("sender_oid")
    measured = daily.select(
        "*",
        F.avg("volume").over(sender).alias("usual_volume"),
        F.stddev_pop("volume").over(sender).alias("spread"),
        F.count("day").over(sender).alias("days"),
        (F.min("volume").over(sender) < F.max("volume").over(sender)).alias("varies"),
    )
    # The last two conditions keep rounding from deciding where volume and limit are equal.
    unusual = (F.col("volume") > F.col("usual_volume") + SPREADS * F.col("spread")) & F.col("varies") & (F.col("days") - 1 > SPREADS**2)
    return measured.where(unusual).drop("days", "varies")
