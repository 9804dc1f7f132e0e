"""Running totals per bank in which a newer message about a transfer replaces the older one.

The stream's state holds the versions of every transfer, each with the time of
the micro-batch that brought it.  After a micro-batch, a transfer that it
touched takes its earlier newest version out of the totals and puts its present
one in, so the work follows the changes, not the number of transfers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.operators import decode
from ledgerline.sources.documents import DocumentStore

_SUMS = ["txn_count", "amounts", "above_all", "below_all", "volume_exact", "volume_rest"]


def transfer_versions(messages: DataFrame) -> DataFrame:
    """All messages about each transfer id, newest by append time, then partition, then offset."""
    decoded = decode.decode_transfers(messages, ["pid", "receiver_bank", "amount"], keep=("timestamp", "partition", "offset"))
    # In a stream the current time is that of the micro-batch, also when the batch runs again.
    known = decoded.where("pid is not null").withColumn("batch_time", F.current_timestamp())
    version = F.struct("timestamp", "partition", "offset", "receiver_bank", "amount", "batch_time")
    return known.groupBy("pid").agg(F.collect_list(version).alias("versions"))


def total_changes(changed: DataFrame) -> DataFrame:
    """What the changed transfers add to and take from each bank's sums.

    Infinite amounts are counted apart, as they can't be taken out of a sum.
    """
    batch_time = F.array_max(F.transform("versions", lambda v: v["batch_time"]))
    earlier = F.array_max(F.filter("versions", lambda v: v["batch_time"] < F.col("now")))
    entries = changed.withColumn("now", batch_time).select(
        F.array_max("versions").alias("newest"), earlier.alias("earlier")
    ).where("earlier is null or earlier <> newest")
    moved = F.array(F.struct("newest.receiver_bank", "newest.amount", F.lit(1).alias("sign")),
                    F.struct("earlier.receiver_bank", "earlier.amount", F.when(F.col("earlier").isNotNull(), -1).alias("sign")))
    each = entries.select(F.inline(moved)).where("sign is not null")
    endless = float("inf")
    finite = F.when(F.abs("amount") < endless, F.col("amount") * F.col("sign"))
    count = lambda condition, name: F.sum(F.when(condition, F.col("sign")).otherwise(0)).alias(name)
    return each.groupBy(F.col("receiver_bank").alias("bank")).agg(
        F.sum("sign").alias("txn_count"),
        count(F.col("amount").isNotNull(), "amounts"),
        count(F.col("amount") == endless, "above_all"),
        count(F.col("amount") == -endless, "below_all"),
        *money.partial_total(finite, "volume"),
    )


def corrected_totals(sums: DataFrame) -> DataFrame:
    """``bank``, ``total_volume`` and ``txn_count`` from each bank's sums."""
    above, below = F.col("above_all") > 0, F.col("below_all") > 0
    volume = F.when(above & below, float("nan")).when(above, float("inf")).when(below, float("-inf")).otherwise(money.partial_value("volume"))
    return sums.select("bank", F.when(F.col("amounts") > 0, volume).alias("total_volume"), "txn_count")


def advance_totals(changed: DataFrame, batch_id: int, sums: DocumentStore, collection: str) -> DataFrame:
    """The totals after a micro-batch, whose running sums are written as a version of ``sums``, a store on files.

    Sums are kept by batch, so a batch that is run again starts from the same ones.
    """
    changes = total_changes(changed)

    def added(previous: DataFrame | None) -> DataFrame:
        rows = changes if previous is None else previous.unionByName(changes)
        summed = [F.sum(name).cast(changes.schema[name].dataType).alias(name) for name in _SUMS]
        return rows.groupBy("bank").agg(*summed).where("txn_count > 0")

    sums.advance(changed.sparkSession, collection, batch_id, added)
    return corrected_totals(sums.read(changed.sparkSession, collection))
