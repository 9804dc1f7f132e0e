"""Encode decoded records back into UTF-8 JSON message bytes.

Null fields are written as JSON null (Spark drops them unless told otherwise)
and non-ASCII text is written as it is.  Event times go out as
``yyyy-MM-ddTHH:mm:ssZ`` in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.parsing import WIRE_TIME_FORMAT

JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": WIRE_TIME_FORMAT}


def transfer_message(event_time: str = "event_time") -> Column:
    """Nested transfer payload bytes built from the decoded transfer columns."""
    record = F.struct(
        F.col("pid").alias("pid"),
        F.col(event_time).alias("timestamp"),
        F.col("ptype").alias("ptype"),
        F.struct(
            F.col("sender_oid").alias("oid"),
            F.col("sender_name").alias("name"),
            F.col("sender_iban").alias("iban"),
        ).alias("account"),
        F.struct(
            F.col("receiver_name").alias("name"),
            F.col("receiver_iban").alias("iban"),
            F.col("receiver_bank").alias("bank"),
        ).alias("info"),
        F.col("balance").alias("balance"),
        F.col("btype").alias("btype"),
    )
    return F.to_json(record, JSON_OPTIONS).cast("binary")


def payment_message(event_time: str = "event_time") -> Column:
    """Flat card-payment payload bytes; ``ptype`` stays a JSON integer."""
    record = F.struct(
        F.col("pid").alias("pid"),
        F.col(event_time).alias("timestamp"),
        F.col("oid").alias("oid"),
        F.col("name").alias("name"),
        F.col("balance").alias("balance"),
        F.col("btype").alias("btype"),
        F.col("ptype").cast("int").alias("ptype"),
    )
    return F.to_json(record, JSON_OPTIONS).cast("binary")
