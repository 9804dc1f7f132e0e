"""Follow money from transfer to transfer, and from transfers into card payments.

A customer owns every account it sends from; white space in account numbers is
ignored.  Times are handled as whole microseconds, so that windows can range
over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.workspace import materialize

HOUR = 3_600_000_000

# Money counts as returned within this time, after at most so many transfers.
RETURN_TIME = 168 * HOUR
MOST_TRANSFERS = 5

_LEG = ["sender", "first", "started"]


def account(iban: Column | str) -> Column:
    """An account number without its spaces."""
    return F.replace(F.col(iban) if isinstance(iban, str) else iban, F.lit(" "), F.lit(""))


def owners(transfers: DataFrame) -> DataFrame:
    """Which customer (``owner``) sends from which ``account``, each pair once."""
    sent = transfers.select(F.col("sender_oid").alias("owner"), account("sender_iban").alias("account"))
    return sent.where("owner is not null and account is not null").distinct()


def _week(micros: Column | str) -> Column:
    return F.floor((F.col(micros) if isinstance(micros, str) else micros) / RETURN_TIME)


def _led_on(paths: DataFrame, legs: DataFrame) -> DataFrame:
    """``paths`` continued by one later transfer, with the earliest arrival at each customer.

    Only customers less busy than the path's first one pass money on.
    """
    weeks = F.explode(F.sequence(_week("arrived"), _week(F.col("started") + RETURN_TIME)))
    waiting = paths.where("holder < sender").select("*", weeks.alias("week")).withColumnRenamed("holder", "payer")
    moves = legs.select(F.col("sender").alias("payer"), _week("started").alias("week"), "holder", F.col("started").alias("moved"))
    in_time = (F.col("moved") > F.col("arrived")) & (F.col("moved") <= F.col("started") + RETURN_TIME) & (F.col("holder") != F.col("sender"))
    return waiting.join(moves, ["payer", "week"]).where(in_time).groupBy(*_LEG, "holder").agg(F.min("moved").alias("arrived"))


def _led_to(paths: DataFrame, legs: DataFrame) -> DataFrame:
    """``paths`` preceded by one earlier transfer, with its earliest arrival at each path's last customer.

    Only customers less busy than the path's last one pass money on.
    """
    weeks = F.explode(F.sequence(_week(F.col("arrived") - RETURN_TIME), _week("started")))
    following = paths.where("sender < holder").select(
        F.col("sender").alias("first"), weeks.alias("week"), F.col("started").alias("moved"), "holder", "arrived")
    moves = legs.select(*_LEG, _week("started").alias("week"))
    in_time = (F.col("moved") > F.col("started")) & (F.col("arrived") <= F.col("started") + RETURN_TIME) & (F.col("holder") != F.col("sender"))
    return moves.join(following, ["first", "week"]).where(in_time).groupBy(*_LEG, "holder").agg(F.min("arrived").alias("arrived"))


def circular_transfers(transfers: DataFrame) -> DataFrame:
    """Transfers whose money comes back to a customer's accounts within a week, through at most four others.

    ``transfers`` has ``partition``, ``offset``, ``sender_oid``, both account
    numbers, ``event_time`` and ``amount``.  A chain starts with a transfer to an
    account that the sender doesn't own.  Each further one is later than the one
    before, and comes from an owner of the account that received it.  Per
    starting message: ``hops``, the fewest transfers that bring the money back,
    and ``returned_at``, the earliest time at which any chain does.

    Every chain is put together at the busiest customer that it passes: from the
    transfers that lead there and those that lead on, back to the sender, found in
    one sorted pass per pair of customers.  Both parts pass less busy customers
    only, so what a very busy one receives is never paired with all that it sends.
    """
    known = transfers.where("event_time is not null and sender_oid is not null and sender_iban is not null and receiver_iban is not null")
    sent = materialize(
        known.select("partition", "offset", F.col("sender_oid").alias("sender"), account("sender_iban").alias("from_account"),
                     account("receiver_iban").alias("account"), F.unix_micros("event_time").alias("started"), "amount"),
        "sent-transfers",
    )
    owned = materialize(sent.select(F.col("sender").alias("owner"), F.col("from_account").alias("account")).distinct(), "account-owners")
    received = sent.join(owned, "account").withColumnRenamed("owner", "first")
    moves = materialize(received.where("sender != first").select(*_LEG).distinct(), "customer-transfers")

    # Customers are ordered by how many pairs of an incoming and an outgoing transfer they have. One without can't be in a chain.
    busy = moves.groupBy(F.col("sender").alias("id")).agg(F.count("*").alias("sends"))
    busy = busy.join(moves.groupBy(F.col("first").alias("id")).agg(F.count("*").alias("receives")), "id")
    busy = materialize(busy.select("id", F.struct((F.col("sends") * F.col("receives")).alias("pairs"), "id").alias("customer")), "busy-customers")
    for end in ("sender", "first"):
        moves = moves.join(busy.select(F.col("id").alias(end), F.col("customer").alias(f"{end}_customer")), end)
    legs = materialize(moves.select(F.col("sender_customer").alias("sender"), F.col("first_customer").alias("first"), "started"), "ranked-transfers")
    legs = legs.select("*", F.col("first").alias("holder"), F.col("started").alias("arrived"))

    leading_there, leading_on = [legs], [legs]
    for _ in range(MOST_TRANSFERS - 2):
        leading_there.append(materialize(_led_to(leading_there[-1], legs), "paths-there"))
        leading_on.append(materialize(_led_on(leading_on[-1], legs), "paths-on"))
    together = None
    for length, (there, on) in enumerate(zip(leading_there, leading_on, strict=True), 1):
        asking = there.select(
            F.col("sender.id").alias("home"), F.col("holder.id").alias("holder"), F.col("arrived").alias("at"), F.lit(length).alias("length"),
            F.col("first.id").alias("first"), "started", F.lit(None).cast("long").alias("back"))
        closing = on.select(
            F.col("holder.id").alias("home"), F.col("sender.id").alias("holder"), F.col("started").alias("at"), F.lit(length).alias("length"),
            F.lit(None).cast("string").alias("first"), F.lit(None).cast("long").alias("started"), F.col("arrived").alias("back"))
        together = asking.union(closing) if together is None else together.union(asking).union(closing)
    later = Window.partitionBy("home", "holder").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    lengths = range(1, MOST_TRANSFERS)
    backs = [F.min(F.when(F.col("length") == n, F.col("back"))).over(later).alias(f"back_{n}") for n in lengths]
    found = together.select("*", *backs).where("started is not null")
    ends = F.array(*(F.struct((F.col("length") + n).alias("hops"), F.col(f"back_{n}").alias("returned")) for n in lengths))
    returned = found.select(F.col("home").alias("sender"), "first", "started", F.inline(ends)).where((F.col("returned") <= F.col("started") + RETURN_TIME) & (F.col("hops") <= MOST_TRANSFERS))
    best = [F.min("hops").alias("hops"), F.min("returned").alias("returned")]
    returned = materialize(returned.groupBy(*_LEG).agg(*best), "returned-transfers")

    own = owned.withColumnRenamed("owner", "sender")
    starts = received.join(own, ["sender", "account"], "left_anti").join(returned, _LEG)
    columns = ["partition", "offset", "sender", "started", "amount"]
    return starts.groupBy(columns).agg(*best).select(
        "partition", "offset", F.col("sender").alias("sender_oid"), F.timestamp_micros("started").alias("event_time"), "amount",
        "hops", F.timestamp_micros("returned").alias("returned_at"),
    )


def payments_with_last_incoming(payments: DataFrame, transfers: DataFrame) -> DataFrame:
    """Every card payment with the latest transfer that its customer had received by then.

    ``payments`` has ``partition``, ``offset``, ``oid`` and ``event_time``;
    ``transfers`` also both account numbers, ``sender_oid`` and ``amount``.
    Ties go to the larger partition, then the larger offset.  Payments without
    customer or time have no transfer.

    Payments and incoming transfers are sorted together per customer and week,
    and each payment takes the last transfer before it.  A week begins with the
    latest transfer of all earlier ones, so a busy customer needs no task of its own.
    """
    accounts = materialize(owners(transfers), "account-owners")
    incoming = transfers.where("event_time is not null").select(
        account("receiver_iban").alias("account"),
        F.struct(F.unix_micros("event_time").alias("time"), "partition", "offset", "amount").alias("transfer"),
    )
    week = lambda micros: F.floor(micros / (168 * HOUR))
    received = materialize(
        incoming.join(accounts, "account").select(F.col("owner").alias("oid"), week(F.col("transfer.time")).alias("week"), "transfer").distinct(),
        "incoming-transfers",
    )
    time = F.unix_micros("event_time")
    paid = payments.select("partition", "offset", "oid", "event_time", time.alias("at"))
    dated = F.col("oid").isNotNull() & F.col("at").isNotNull()
    # Payments that can't have a transfer are spread by their offset.
    paid = materialize(paid.withColumn("week", F.when(dated, week(F.col("at"))).otherwise(F.col("offset"))), "dated-payments")

    no_transfer = F.lit(None).cast(received.schema["transfer"].dataType).alias("transfer")
    per_week = received.groupBy("oid", "week").agg(F.max("transfer").alias("transfer"))
    asked = paid.where(dated).select("oid", "week").distinct()
    before = Window.partitionBy("oid").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    weeks = per_week.unionByName(asked.select("oid", "week", no_transfer)).groupBy("oid", "week").agg(F.max("transfer").alias("transfer"))
    carried = weeks.select("oid", "week", F.max("transfer").over(before).alias("transfer")).where("transfer is not null")

    as_row = received.union(carried).select(
        *[F.lit(None).cast(paid.schema[c].dataType).alias(c) for c in ("partition", "offset")],
        "oid", F.lit(None).cast("timestamp").alias("event_time"), F.col("transfer.time").alias("at"), "week", "transfer", F.lit(False).alias("pays"),
    )
    together = as_row.union(paid.select("*", no_transfer, F.lit(True).alias("pays")))
    by_then = Window.partitionBy("oid", "week").orderBy("at", "pays").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.when(dated, F.max("transfer").over(by_then))
    return together.withColumn("last", last).where("pays").select(
        "partition", "offset", "oid", "event_time",
        F.col("last.partition").alias("transfer_partition"), F.col("last.offset").alias("transfer_offset"),
        F.timestamp_micros("last.time").alias("transfer_time"), F.col("last.amount").alias("transfer_amount"),
    )
