"""Data-quality checks: payloads delivered more than once and repeated warehouse rows.

Both find groups of exactly equal rows.  Grouping wide rows directly would
shuffle every row in full, although almost all of them are unique.  Instead a
64-bit fingerprint of the compared columns is counted first; that shuffle
moves a few bytes per row.  Only rows whose fingerprint occurs more than once
are then grouped on the real columns, which settles fingerprint collisions
exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators.decode import decode_transfers
from ledgerline.workspace import materialize

_FINGERPRINT = "_fingerprint"


def repeated_candidates(rows: DataFrame, compared: Sequence[str]) -> DataFrame:
    """Rows whose fingerprint over ``compared`` occurs at least twice (a superset of true repeats).

    The repeated fingerprints are written first.  Their true size then decides
    the join: where Spark broadcasts them, the rows are filtered as they are
    read and never shuffled.
    """
    keyed = rows.withColumn(_FINGERPRINT, F.xxhash64(*[F.col(c) for c in compared]))
    repeated = materialize(
        keyed.groupBy(_FINGERPRINT)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select(_FINGERPRINT)
    )
    return keyed.join(repeated, _FINGERPRINT, "left_semi").drop(_FINGERPRINT)


def repeated_transfer_messages(messages: DataFrame) -> DataFrame:
    """Transfer payloads delivered more than once, with their copy count and first delivery.

    Payloads are compared byte for byte; null and empty values are left out.
    The first delivery is the one with the earliest envelope timestamp, then the
    smaller partition, then the smaller offset.
    """
    present = messages.where(F.col("value").isNotNull() & (F.octet_length("value") > 0)).select(
        "value", "partition", "offset", "timestamp"
    )
    candidates = repeated_candidates(present, ["value"])
    first = F.min(F.struct("timestamp", "partition", "offset"))
    groups = (
        candidates.groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"))
        .where(F.col("copies") >= 2)
    )
    decoded = decode_transfers(groups, ["pid"], keep=("value", "copies", "_first"))
    return decoded.select(
        "value",
        "pid",
        "copies",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
    )


def duplicate_rows(table: DataFrame, compared: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows occurring two or more times, with ``copies`` = number of occurrences.

    Text is compared exactly; two nulls are equal and empty text differs from null.
    """
    compared = list(compared or table.columns)
    candidates = repeated_candidates(table.select(*compared), compared)
    return (
        candidates.groupBy(*compared)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def warehouse_duplicate_rows(table: DataFrame) -> DataFrame:
    """Rows of the relational transfer table that occur more than once, over all eleven columns."""
    return duplicate_rows(table, schemas.WAREHOUSE_COLUMNS)
