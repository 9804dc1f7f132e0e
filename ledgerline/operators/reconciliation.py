"""The relational transfer table against the transfer topic it is loaded from.

Transfers match on their id, compared exactly.  Both sides may hold a transfer
several times, so they are compared by the different values each side has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas


def both_sides(topic: DataFrame, table: DataFrame) -> DataFrame:
    """Decoded transfers (``amount``) and normalised table rows (``balance``) as one list with ``in_topic``."""
    ours = topic.select("pid", F.col("amount"), F.col("receiver_bank").alias("bank"), F.lit(True).alias("in_topic"))
    theirs = table.select("pid", F.col("balance").alias("amount"), F.col("receiver_bank").alias("bank"), F.lit(False).alias("in_topic"))
    return ours.unionAll(theirs)


def differences(sides: DataFrame) -> DataFrame:
    """One row per transfer that one side lacks, or whose amounts or banks differ between the sides.

    ``sides`` comes from :func:`both_sides`; rows without an id are left out.
    One aggregation over both sides takes the place of a join.
    """

    def values(column: str, in_topic: bool):
        # Adding 0.0 makes one value of 0.0 and -0.0.
        value = F.col(column) + F.lit(0.0) if column == "amount" else F.col(column)
        return F.sort_array(F.collect_set(F.when(F.col("in_topic") == in_topic, value)))

    found = (
        sides.where(F.col("pid").isNotNull())
        .groupBy("pid")
        .agg(
            F.bool_or("in_topic").alias("has_topic"),
            F.bool_or(~F.col("in_topic")).alias("has_table"),
            values("amount", True).alias("topic_amounts"),
            values("amount", False).alias("warehouse_amounts"),
            values("bank", True).alias("topic_banks"),
            values("bank", False).alias("warehouse_banks"),
        )
    )
    amounts = F.col("topic_amounts") != F.col("warehouse_amounts")
    banks = F.col("topic_banks") != F.col("warehouse_banks")
    finding = (
        F.when(~F.col("has_table"), "not_in_warehouse")
        .when(~F.col("has_topic"), "not_in_topic")
        .when(amounts & banks, "both_differ")
        .when(amounts, "amount_differs")
        .when(banks, "bank_differs")
    )
    lists = [
        F.when(F.col(side), F.col(name)).alias(name)
        for name, side in (
            ("topic_amounts", "has_topic"),
            ("warehouse_amounts", "has_table"),
            ("topic_banks", "has_topic"),
            ("warehouse_banks", "has_table"),
        )
    ]
    return found.select("pid", finding.alias("finding"), *lists).where(F.col("finding").isNotNull())


def updated_table(table: DataFrame, flattened: DataFrame) -> DataFrame:
    """``table`` with the rows of every transfer in the topic replaced by its newest message.

    ``flattened`` holds the table's columns and ``appended``, ``partition`` and
    ``offset`` of each message.  The latest append time wins, then the larger
    partition and offset.  Other rows stay as they are, copies and rows without
    an id included.
    """
    columns = schemas.WAREHOUSE_COLUMNS
    newest = (
        flattened.where(F.col("pid").isNotNull())
        .groupBy(F.col("pid").alias("id"))
        .agg(F.max_by(F.struct(*columns), F.struct("appended", "partition", "offset")).alias("row"))
    )
    kept = table.select(*columns).join(newest.select("id"), F.col("pid") == F.col("id"), "left_anti")
    return kept.unionByName(newest.select("row.*"))
