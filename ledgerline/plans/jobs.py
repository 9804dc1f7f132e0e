"""The batch jobs: read a source whole, compute, and replace stored results.

Each job refuses to run on an empty source, before anything is written, so a
broken feed cannot wipe earlier results.  Errors are raised, never swallowed.

Results that several writes share are cut from their lineage with
``checkpoint()``: the topic is scanned and parsed once, the small result is
written to the session's checkpoint folder, and the writes read it from there.
A lost executor then costs a re-read of that small table, not a re-scan of
the topic.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import encoding, money, parsing
from ledgerline.operators import channels, decode, flows, masking, reconciliation, timelines, transfers
from ledgerline.sources.documents import DocumentStore
from ledgerline.sources.topics import Topic, publish, read_topic
from ledgerline.sources.warehouse import RelationalTable, export_csv, read_csv
from ledgerline.streaming import alerts
from ledgerline.workspace import materialize

BANK_VOLUME = "bank_volume"
LAST_WEEK_STATS = "last_week_stats"
CHANNEL_USAGE = "channel_usage"
QR_AUDIENCE = "qr_audience"
VIRTUAL_CARD_AUDIENCE = "virtual_card_audience"
WAREHOUSE_TRANSFERS = "warehouse_transfers"
RECONCILIATION = "warehouse_topic_reconciliation"
NAME_HISTORY = "customer_name_history"
FRAUD_CASES = "fraud_cases"
MASKED_TRANSFERS = "masked_transfers"
MASKED_PAYMENTS = "masked_payments"

log = logging.getLogger(__name__)


class EmptySourceError(RuntimeError):
    """The job's source holds no rows, so it stops before replacing any result."""


def require_rows(frame: DataFrame, what: str) -> None:
    """Raise :class:`EmptySourceError` when ``frame`` has no row (reads at most one)."""
    if frame.isEmpty():
        raise EmptySourceError(f"{what} is empty; no result was replaced")


def counted(frame: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``frame`` with its row count observed while a later action reads it, without a pass of its own."""
    observation = Observation(name)
    return frame.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def transfer_batch_report(
    spark: SparkSession, topic: Topic, store: DocumentStore, as_of: dt.date | str | None = None
) -> dict[str, int]:
    """Money received per bank, and the previous week's totals, from the whole transfer topic.

    One scan and one aggregation give, per bank, the all-time volume and the
    week's volume and count; the one-row week result adds up those few rows.
    ``as_of`` defaults to today in UTC.  Returns the number of messages read,
    damaged ones included, counted during that same scan.
    """
    messages = read_topic(spark, topic)
    require_rows(messages, f"topic {topic.name}")
    messages, observed = counted(messages, "transfer_messages_read")
    decoded = decode.decode_transfers(messages, ["pid", "event_time", "receiver_bank", "amount"], keep=())
    monday, sunday = transfers.previous_week(as_of or transfers.today_utc())
    in_week = parsing.utc_date("event_time").between(F.lit(monday), F.lit(sunday))
    per_bank = materialize(
        decoded.groupBy(F.col("receiver_bank").alias("bank")).agg(
            money.total("amount").alias("total_volume"),
            *money.partial_total(F.when(in_week, F.col("amount")), "week"),
            F.count(F.when(in_week, F.col("pid"))).alias("week_count"),
        )
    )
    store.replace(transfers.by_volume(per_bank.select("bank", "total_volume")), BANK_VOLUME)
    week = per_bank.agg(
        money.final_total("week").alias("total_volume"),
        F.coalesce(F.sum("week_count"), F.lit(0)).cast("long").alias("txn_count"),
    )
    store.replace(week, LAST_WEEK_STATS)
    read = observed.get["rows"]
    log.info("transfer report: %d messages read from %s", read, topic.name)
    return {"messages": read}


def channel_segmentation(spark: SparkSession, topic: Topic, store: DocumentStore) -> dict[str, int]:
    """Usage matrix with campaign flags, and the QR and virtual-card audiences, from the payment topic.

    The matrix is checkpointed once; the means, the flags and all three writes
    read the checkpoint.  Returns the number of messages read and of customers
    in the matrix.
    """
    messages = read_topic(spark, topic)
    require_rows(messages, f"topic {topic.name}")
    messages, observed = counted(messages, "payment_messages_read")
    decoded = decode.decode_payments(messages, ["oid", "name", "ptype"], keep=())
    usage = materialize(channels.usage_matrix(decoded))
    flagged = channels.with_audience_flags(usage)
    store.replace(flagged, CHANNEL_USAGE)
    plain = schemas.USAGE_COLUMNS
    store.replace(flagged.where("in_qr_audience").select(*plain), QR_AUDIENCE)
    store.replace(flagged.where("in_virtual_card_audience").select(*plain), VIRTUAL_CARD_AUDIENCE)
    read = observed.get["rows"]
    customers = usage.count()
    log.info("segmentation: %d messages read from %s, %d customers", read, topic.name, customers)
    return {"messages": read, "customers": customers}


def warehouse_migration(
    spark: SparkSession, table: RelationalTable, store: DocumentStore, collection: str = WAREHOUSE_TRANSFERS
) -> None:
    """Copy the relational transfer table into the document store with typed balance and time.

    A JDBC table is read in the parts that its ``split`` names.
    """
    rows = table.read(spark, **table.split)
    require_rows(rows, f"table {table.name}")
    store.replace(decode.normalize_warehouse(rows), collection)


def load_warehouse_csv(spark: SparkSession, csv_path: str, table: RelationalTable) -> None:
    """Load a CSV export of flattened transfers into the relational table, replacing its rows."""
    rows = read_csv(spark, csv_path, schemas.WAREHOUSE)
    table.replace(rows, text_columns=schemas.WAREHOUSE_COLUMNS)


def export_transfers_csv(spark: SparkSession, topic: Topic, path: str) -> None:
    """Flatten the transfer topic into the eleven warehouse columns and write one CSV folder."""
    flat = decode.flatten_transfers(read_topic(spark, topic), keep=())
    export_csv(flat, path, schemas.WAREHOUSE_COLUMNS)


def decoded_objects(messages: DataFrame, kind: decode.MessageKind) -> DataFrame:
    """Decoded rows of the messages whose payload is a JSON object."""
    rows = decode.parse(messages, kind, keep=(), with_state=True)
    return rows.where(F.col("payload_state") == decode.OBJECT).select(*kind.columns)


def publish_transfers(records: DataFrame, topic: Topic, partitions: int | None = None) -> None:
    """Publish decoded transfers as nested JSON messages without a key."""
    publish(records.select(encoding.transfer_message().alias("value")), topic, partitions)


def publish_payments(records: DataFrame, topic: Topic, partitions: int | None = None) -> None:
    """Publish decoded card payments as flat JSON messages without a key."""
    publish(records.select(encoding.payment_message().alias("value")), topic, partitions)


def reconcile_warehouse(spark: SparkSession, topic: Topic, table: RelationalTable, store: DocumentStore) -> dict[str, int]:
    """Store how the relational table and the topic differ; returns how many rows of each side have no id."""
    decoded = decode.decode_transfers(read_topic(spark, topic), ["pid", "amount", "receiver_bank"], keep=())
    sides = reconciliation.both_sides(decoded, decode.normalize_warehouse(table.read(spark, **table.split)))
    observed = Observation("rows_without_id")
    no_id = F.col("pid").isNull()
    sides = sides.observe(
        observed, F.count_if(no_id & F.col("in_topic")).alias("topic"), F.count_if(no_id & ~F.col("in_topic")).alias("table")
    )
    store.replace(reconciliation.differences(sides), RECONCILIATION)
    log.info("reconciliation: without id %d messages, %d table rows", observed.get["topic"], observed.get["table"])
    return {"messages_without_id": observed.get["topic"], "table_rows_without_id": observed.get["table"]}


def update_warehouse(spark: SparkSession, topic: Topic, table: RelationalTable, target: RelationalTable) -> None:
    """Write ``table``, brought up to date from the topic, into ``target``, which may be the same table.

    The result is complete before the first row of ``target`` is replaced.
    """
    messages = read_topic(spark, topic).withColumnRenamed("timestamp", "appended")
    flattened = decode.flatten_transfers(messages, keep=("appended", "partition", "offset"))
    updated = materialize(reconciliation.updated_table(table.read(spark, **table.split), flattened), "updated-warehouse")
    target.replace(updated, text_columns=schemas.WAREHOUSE_COLUMNS)


def store_name_history(spark: SparkSession, transfer_topic: Topic, payment_topic: Topic, store: DocumentStore) -> None:
    """Store under which name each customer was known in which period."""
    place = ("appended", "topic", "partition", "offset")

    def decoded(topic: Topic, decoder, columns: list[str]) -> DataFrame:
        return decoder(read_topic(spark, topic).withColumnRenamed("timestamp", "appended"), columns, keep=place)

    sent = decoded(transfer_topic, decode.decode_transfers, ["sender_oid", "sender_name", "event_time"])
    paid = decoded(payment_topic, decode.decode_payments, ["oid", "name", "event_time"])
    store.replace(timelines.name_history(sent, paid), NAME_HISTORY)


def fraud_cases(spark: SparkSession, topic: Topic, store: DocumentStore) -> None:
    """Store three kinds of suspicious behaviour, and how many findings of each there are per customer.

    Money that returns to its sender, bursts of transfers, and days with unusual
    amounts are collections of their own, under the names of the columns that count them.
    """
    messages = read_topic(spark, topic)
    require_rows(messages, f"topic {topic.name}")
    flow = ["event_time", "sender_oid", "sender_iban", "receiver_iban", "amount"]
    findings = {
        "returned_transfers": flows.circular_transfers(decode.decode_transfers(messages, flow)),
        "burst_alerts": alerts.sender_bursts(alerts.sender_days(messages)),
        "unusual_days": transfers.unusual_sender_days(
            decode.decode_transfers(messages, ["sender_oid", "event_time", "amount"], keep=("value",))
        ),
    }
    found = None
    for kind, frame in findings.items():
        store.replace(frame, kind)
        customers = store.read(spark, kind).select("sender_oid", F.lit(kind).alias("kind"))
        found = customers if found is None else found.union(customers)
    counts = [F.count_if(F.col("kind") == kind).alias(kind) for kind in findings]
    store.replace(found.groupBy("sender_oid").agg(*counts), FRAUD_CASES)


def masked_copy(spark: SparkSession, transfer_topic: Topic, payment_topic: Topic, store: DocumentStore, key: bytes) -> None:
    """Store transfers and card payments for analysts, with every customer's identity replaced by means of ``key``."""
    kept = [c for c in schemas.TRANSFER_COLUMNS if c not in ("pid", "balance")]
    sent = decode.decode_transfers(read_topic(spark, transfer_topic), kept)
    store.replace(masking.masked_transfers(sent, key), MASKED_TRANSFERS)
    kept = [c for c in schemas.PAYMENT_COLUMNS if c not in ("pid", "balance")]
    paid = decode.decode_payments(read_topic(spark, payment_topic), kept)
    store.replace(masking.masked_payments(paid, key), MASKED_PAYMENTS)
