"""Card-channel segmentation: the customer-by-channel usage matrix and campaign audiences.

The usage matrix is one aggregation keyed by ``(oid, name)`` with one
``count_if`` per channel, so it needs a single exchange and its schema never
depends on the data.  Partial aggregation folds a customer's payments inside
each task first, so a customer holding a large share of all payments does not
become one oversized shuffle partition.

Audience thresholds are means over the matrix.  They are scalar subqueries:
the plan stays lazy, nothing passes through the Python process, and Spark
reuses the matrix's exchange for both the mean and the filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import money, parsing
from ledgerline.workspace import materialize


def usage_matrix(
    payments: DataFrame,
    channels: Mapping[int, str] = schemas.CHANNELS,
    known_customers_only: bool = False,
) -> DataFrame:
    """Number of payments per ``(oid, name)`` through each channel, 0 when none.

    One row per distinct ``(oid, name)`` text pair; a null oid or name is a value
    of its own, so undecodable messages form the ``(null, null)`` row unless
    ``known_customers_only`` leaves out payments without a customer id.
    Payments with an unknown or missing channel make their pair appear but
    count in no column.
    """
    if known_customers_only:
        payments = payments.where(F.col("oid").isNotNull())
    counts = [F.count_if(F.col("ptype") == F.lit(code)).alias(name) for code, name in channels.items()]
    return payments.groupBy("oid", "name").agg(*counts)


def channel_means(usage: DataFrame) -> DataFrame:
    """Mean chip and mail-order uses over every matrix row, zeros included."""
    return usage.agg(
        F.avg("chip").alias("mean_chip"), F.avg("mail_order").alias("mean_mail_order")
    )


def mean_of(usage: DataFrame, channel: str) -> Column:
    """The mean of one channel column over the whole matrix, as a scalar subquery."""
    return usage.agg(F.avg(channel)).scalar()


def audience_rule(usage: DataFrame, used: str, unused: str, threshold: Column | float | None = None) -> Column:
    """True where ``used`` is strictly above ``threshold`` (default: its mean) and ``unused`` is 0."""
    if threshold is None:
        limit = mean_of(usage, used)
    elif isinstance(threshold, Column):
        limit = threshold
    else:
        limit = F.lit(threshold)
    return (F.col(used) > limit) & (F.col(unused) == 0)


def audience(usage: DataFrame, used: str, unused: str, threshold: Column | float | None = None) -> DataFrame:
    """Matrix rows that use ``used`` more than ``threshold`` and never ``unused``.

    The default threshold reads ``usage`` a second time, so pass a matrix that is
    stored or materialised rather than one still to be aggregated from messages.
    """
    return usage.where(audience_rule(usage, used, unused, threshold))


def qr_audience(usage: DataFrame, threshold: float | None = None) -> DataFrame:
    """Customers paying by chip more than average (or ``threshold``) who never paid by QR."""
    return audience(usage, *schemas.QR_RULE, threshold)


def virtual_card_audience(usage: DataFrame, threshold: float | None = None) -> DataFrame:
    """Customers paying by mail order more than average (or ``threshold``) who never used a virtual card."""
    return audience(usage, *schemas.VIRTUAL_CARD_RULE, threshold)


def with_audience_flags(usage: DataFrame) -> DataFrame:
    """The matrix with ``in_qr_audience`` and ``in_virtual_card_audience`` columns."""
    return usage.withColumns(
        {
            "in_qr_audience": F.coalesce(audience_rule(usage, *schemas.QR_RULE), F.lit(False)),
            "in_virtual_card_audience": F.coalesce(
                audience_rule(usage, *schemas.VIRTUAL_CARD_RULE), F.lit(False)
            ),
        }
    )


def _ranked(flagged: DataFrame, audience: str, share: str, rank: str) -> DataFrame:
    """``flagged`` with the rank of each ``audience`` row by its ``share``, largest first, equal shares alike.

    Rows are counted per share first, so only the different shares are put in order.
    """
    members = flagged.where(F.col(audience)).groupBy(F.col(share).alias("_share")).agg(F.count(F.lit(1)).alias("_n"))
    larger = Window.orderBy(F.col("_share").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = members.select("_share", (F.coalesce(F.sum("_n").over(larger), F.lit(0)) + 1).alias(rank))
    return flagged.join(ranks, F.col(audience) & (F.col(share) == F.col("_share")), "left").drop("_share")


def customer_channel_mix(usage: DataFrame) -> DataFrame:
    """Share of each customer's payments per channel, and their rank within both campaign audiences.

    ``usage`` is read several times and should be stored.  Customers without a
    payment through a known channel have null shares.
    """
    names = list(schemas.CHANNELS.values())
    payments = reduce(lambda a, b: a + b, [F.col(n) for n in names])
    shares = {f"{n}_share": F.try_divide(F.col(n).cast("double"), F.col("payments")) for n in names}
    flagged = materialize(with_audience_flags(usage).withColumn("payments", payments).withColumns(shares))
    ranked = _ranked(flagged, "in_qr_audience", "chip_share", "qr_rank")
    ranked = _ranked(ranked, "in_virtual_card_audience", "mail_order_share", "virtual_card_rank")
    return ranked.select("oid", "name", "payments", *shares, "qr_rank", "virtual_card_rank")


def successor_audiences(payments: DataFrame, catalogue: DataFrame) -> DataFrame:
    """For each channel with a modern successor, customers above its mean who never used the successor.

    Works in long form, so any catalogue works: payments are counted per
    ``(oid, name, code)`` (one exchange, map-side combined), the per-channel mean
    is the channel's payment total divided by the number of customers, and the
    "never used the successor" test is an anti join on ``(oid, name, successor)``.
    Customer keys are compared null-safely because a null id is a customer of
    its own.  The counts are materialised once, since four branches read them.
    """
    counts = materialize(
        payments.groupBy("oid", "name", F.col("ptype").alias("code")).agg(F.count(F.lit(1)).alias("uses"))
    )
    customers = counts.select("oid", "name").distinct().agg(F.count(F.lit(1))).scalar()
    cat = catalogue.select("code", "channel", "successor_code")
    names = catalogue.select(F.col("code").alias("successor_code"), F.col("channel").alias("successor"))
    rules = cat.where(F.col("successor_code").isNotNull()).join(names, "successor_code")
    totals = counts.groupBy("code").agg(F.sum("uses").alias("total"))
    means = rules.join(totals, "code", "left").select(
        "code",
        "channel",
        "successor",
        "successor_code",
        F.try_divide(F.coalesce(F.col("total"), F.lit(0)).cast("double"), customers).alias("mean"),
    )
    above = (
        counts.join(means, "code")
        .where(F.col("uses") > F.col("mean"))
        .select("channel", "successor", "successor_code", "oid", "name", "uses")
    )
    used = counts.select(
        F.col("oid").alias("s_oid"), F.col("name").alias("s_name"), F.col("code").alias("s_code")
    )
    cond = (
        above["oid"].eqNullSafe(used["s_oid"])
        & above["name"].eqNullSafe(used["s_name"])
        & (above["successor_code"] == used["s_code"])
    )
    return above.join(used, cond, "left_anti").select("channel", "successor", "oid", "name", "uses")


def discovered_usage_matrix(payments: DataFrame) -> DataFrame:
    """Usage matrix with one column per channel code present in the payments.

    Columns are named by the code, ``null`` for payments without one, in code
    order.  Payments are counted per ``(oid, name, code)`` once and that long
    table is materialised; the codes are discovered from it and the wide matrix is one more
    aggregation over it, so the messages are parsed a single time.  The list of
    codes is the list of the result's own columns.
    """
    long = materialize(
        payments.groupBy("oid", "name", F.col("ptype").alias("code")).agg(F.count(F.lit(1)).alias("n"))
    )
    found = [r["code"] for r in long.select("code").distinct().collect()]
    codes = sorted(c for c in found if c is not None)

    def cell(hit, name: str):
        return F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).cast("long").alias(name)

    counts = [cell(F.col("code") == F.lit(c), str(c)) for c in codes]
    if None in found:
        counts.append(cell(F.col("code").isNull(), "null"))
    if not counts:
        return long.select("oid", "name").distinct()
    return long.groupBy("oid", "name").agg(*counts)


def volume_by_channel_currency(payments: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Payments and amount per channel code and currency; currencies are never added together.

    The aggregation runs first and the catalogue names are joined to its few rows.
    """
    grouped = payments.groupBy("ptype", "btype").agg(
        F.count(F.lit(1)).alias("payments"), money.total("amount").alias("total_amount")
    )
    names = catalogue.select(F.col("code").alias("_code"), "channel")
    return grouped.join(names, grouped["ptype"] == names["_code"], "left").select(
        "ptype", "channel", "btype", "payments", "total_amount"
    )


def approx_channel_customers(payments: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per channel code (HyperLogLog sketches of 2^``lg_k`` buckets).

    Each task sends one small sketch per code; the final aggregation merges them.
    """
    sketch = F.hll_sketch_agg("oid", lg_k)
    return (
        payments.groupBy("ptype")
        .agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("customers"))
        .where(F.col("ptype").isNotNull())
    )


def monthly_channel_usage(payments: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Payments and distinct paying customers per UTC month of event time and channel code.

    Shows how use moves between channels over time, for example whether chip
    payers take up QR after a campaign.  Payments without a valid event time
    are left out; a null channel code is a group of its own, and ``channel`` is
    the catalogue name (null for unknown codes).  Payments are first counted
    per ``(month, code, customer)``, partially aggregated so a customer with many
    payments is one row per task before the shuffle; the monthly figures then
    add those rows up, and each non-null customer id among them is one distinct
    customer.
    """
    month = F.trunc(parsing.utc_date("event_time"), "month").alias("month")
    per_customer = (
        payments.where(F.col("event_time").isNotNull())
        .groupBy(month, "ptype", "oid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    monthly = per_customer.groupBy("month", "ptype").agg(
        F.sum("n").alias("payments"), F.count("oid").alias("customers")
    )
    names = catalogue.select(F.col("code").alias("_code"), "channel")
    return monthly.join(names, monthly["ptype"] == names["_code"], "left").select(
        "month", "ptype", "channel", "payments", "customers"
    )


def campaign_follow_up(payments: DataFrame, start: dt.datetime) -> DataFrame:
    """Whether the customers picked for each campaign took up its new channel from ``start`` on.

    Audiences are judged on the payments before ``start``, and compared with
    all other customers who had never used the new channel by then.  Always
    four rows: both campaigns, in the audience and not.  Payments without an
    event time are left out.
    """
    before = F.col("event_time") < F.lit(start)
    after = F.col("event_time") >= F.lit(start)
    counts = [F.count_if(before & (F.col("ptype") == code)).alias(name) for code, name in schemas.CHANNELS.items()]
    later = [F.count_if(after & (F.col("ptype") == code)).alias(f"later_{name}") for code, name in schemas.CHANNELS.items()]
    usage = payments.groupBy("oid", "name").agg(
        F.count_if(before).alias("payments_before"), F.count_if(after).alias("payments_after"), *counts, *later
    )
    flagged = with_audience_flags(materialize(usage.where("payments_before > 0")))
    groups = []
    for campaign, (_, channel) in (("qr", schemas.QR_RULE), ("virtual_card", schemas.VIRTUAL_CARD_RULE)):
        for member in (True, False):
            counted = (F.col(f"in_{campaign}_audience") == member) & (F.col(channel) == 0)
            groups.append(
                F.struct(
                    F.lit(campaign).alias("campaign"),
                    F.lit(member).alias("in_audience"),
                    F.count_if(counted).alias("customers"),
                    F.count_if(counted & (F.col("payments_after") > 0)).alias("active"),
                    F.count_if(counted & (F.col(f"later_{channel}") > 0)).alias("adopters"),
                )
            )
    rate = F.try_divide(F.col("adopters").cast("double"), F.col("customers")).alias("adoption_rate")
    return flagged.agg(F.array(*groups).alias("groups")).select(F.inline("groups")).select("*", rate)
