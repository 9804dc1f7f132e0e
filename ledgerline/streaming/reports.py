"""Streaming reports over a data folder: each takes ``(spark, folder)``.

Each starts its stream on the folder's topic with an ``availableNow`` trigger,
waits until every message present has been processed, and returns what the
stream stored, read back.  Checkpoints and stored results go below the
session's checkpoint folder.  In production the same ``start_*`` calls run
with the default 15-second trigger against a live topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline import tables
from ledgerline.operators import transfers
from ledgerline.sources.documents import DocumentStore
from ledgerline.sources.topics import Topic, read_topic_stream
from ledgerline.streaming import alerts, live
from ledgerline.workspace import new_folder

# Micro-batch bounds when a stream starts on a backlog: files of a file topic,
# or offsets of a Kafka topic, per trigger.
FILES_PER_TRIGGER = 1_000
OFFSETS_PER_TRIGGER = 50_000_000


def _stream(spark: SparkSession, topic: Topic, starting_offsets: str = "earliest", start_offsets_path=None):
    return read_topic_stream(
        spark,
        topic,
        starting_offsets,
        start_offsets_path=start_offsets_path,
        max_files_per_trigger=FILES_PER_TRIGGER,
        max_offsets_per_trigger=OFFSETS_PER_TRIGGER,
    )


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _state_partitions(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def run_bank_totals(spark: SparkSession, topic: Topic, work: str, starting_offsets: str = "earliest") -> DataFrame:
    """Drain ``topic`` through the live bank totals stream checkpointed in ``work``; return the snapshot."""
    store = DocumentStore(f"{work}/store")
    stream = _stream(spark, topic, starting_offsets, start_offsets_path=f"{work}/start-offsets")
    _run(
        live.start_snapshot(
            live.running_bank_totals(stream),
            store,
            "live_bank_totals",
            f"{work}/checkpoint",
            available_now=True,
            state_partitions=_state_partitions(spark),
        )
    )
    return transfers.by_volume(store.read(spark, "live_bank_totals"))


def live_bank_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running volume and transfer count per receiving bank, from the stored snapshot."""
    return run_bank_totals(spark, tables.transfer_topic(spark, folder), new_folder(spark, "live-bank-totals"))


def live_bank_totals_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Running bank totals kept in a keyed collection whose document id is the bank."""
    work = new_folder(spark, "live-bank-totals-keyed")
    store = DocumentStore(f"{work}/store")
    stream = _stream(spark, tables.transfer_topic(spark, folder))
    _run(
        live.start_keyed(
            live.running_bank_totals(stream),
            store,
            "bank_totals",
            ["bank"],
            f"{work}/checkpoint",
            available_now=True,
            state_partitions=_state_partitions(spark),
            document_key="_id",
        )
    )
    return store.read(spark, "bank_totals")


def live_channel_usage(spark: SparkSession, folder: str) -> DataFrame:
    """The customer-by-channel usage matrix kept by a stream, from the stored snapshot."""
    work = new_folder(spark, "live-channel-usage")
    store = DocumentStore(f"{work}/store")
    stream = _stream(spark, tables.payment_topic(spark, folder))
    _run(
        live.start_snapshot(
            live.running_channel_usage(stream),
            store,
            "channel_usage",
            f"{work}/checkpoint",
            available_now=True,
            state_partitions=_state_partitions(spark),
        )
    )
    return store.read(spark, "channel_usage")


def live_campaign_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """The flagged usage matrix kept by the streaming segmentation, from the stored snapshot."""
    work = new_folder(spark, "live-campaign")
    store = DocumentStore(f"{work}/store")
    stream = _stream(spark, tables.payment_topic(spark, folder))
    _run(
        live.start_campaign_audiences(
            stream, store, f"{work}/checkpoint", available_now=True, state_partitions=_state_partitions(spark)
        )
    )
    return store.read(spark, "channel_usage")


def live_transfer_input_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming counts of transfer messages read, missing, malformed and incomplete."""
    work = new_folder(spark, "live-input-counts")
    store = DocumentStore(f"{work}/store")
    stream = _stream(spark, tables.transfer_topic(spark, folder))
    _run(
        live.start_snapshot(
            live.running_input_counts(stream), store, "input_counts", f"{work}/checkpoint", available_now=True
        )
    )
    return store.read(spark, "input_counts")


def live_weekly_bank_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming volume and count per receiving bank and event-time week, late messages included."""
    work = new_folder(spark, "live-weekly")
    store = DocumentStore(f"{work}/store")
    stream = _stream(spark, tables.transfer_topic(spark, folder))
    _run(
        live.start_keyed(
            live.weekly_bank_totals(stream),
            store,
            "weekly_bank_totals",
            ["week_start", "bank"],
            f"{work}/checkpoint",
            available_now=True,
            state_partitions=_state_partitions(spark),
        )
    )
    return store.read(spark, "weekly_bank_totals")


def live_weekly_bank_totals_watermarked(spark: SparkSession, folder: str, lateness: str = "10 days") -> DataFrame:
    """Weekly bank totals appended once each week is final; later messages are dropped."""
    work = new_folder(spark, "live-weekly-final")
    stream = _stream(spark, tables.transfer_topic(spark, folder))
    path = f"{work}/weeks"
    _run(
        live.start_append(
            live.watermarked_weekly_bank_totals(stream, lateness), path, f"{work}/checkpoint", available_now=True
        )
    )
    return spark.read.parquet(path)


def live_transfer_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer messages failing validation, appended by a stream to a quarantine folder."""
    work = new_folder(spark, "live-quarantine")
    stream = _stream(spark, tables.transfer_topic(spark, folder))
    path = f"{work}/quarantine"
    _run(live.start_append(live.transfer_quarantine(stream), path, f"{work}/checkpoint", available_now=True))
    return spark.read.parquet(path)


def live_transfer_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every transfer message decoded and appended by a stream to a landing table."""
    work = new_folder(spark, "live-transfer-landing")
    stream = _stream(spark, tables.transfer_topic(spark, folder))
    path = f"{work}/landing"
    _run(live.start_append(live.landing_transfers(stream), path, f"{work}/checkpoint", available_now=True))
    return spark.read.parquet(path)


def live_payment_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every card-payment message decoded and appended by a stream to a landing table."""
    work = new_folder(spark, "live-payment-landing")
    stream = _stream(spark, tables.payment_topic(spark, folder))
    path = f"{work}/landing"
    _run(live.start_append(live.landing_payments(stream), path, f"{work}/checkpoint", available_now=True))
    return spark.read.parquet(path)


def live_sender_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Times at which a customer had made at least five transfers within a day, from the stored alerts."""
    work = new_folder(spark, "live-bursts")
    store = DocumentStore(f"{work}/store")
    stream = _stream(spark, tables.transfer_topic(spark, folder))
    _run(
        live.start_keyed(
            alerts.sender_days(stream),
            store,
            "sender_bursts",
            ["sender_oid", "event_time"],
            f"{work}/checkpoint",
            available_now=True,
            state_partitions=_state_partitions(spark),
            transform=alerts.sender_bursts,
        )
    )
    return store.read(spark, "sender_bursts")


def live_payment_transfer_match(spark: SparkSession, folder: str) -> DataFrame:
    """Card payments whose customer also sent transfers within a day of them, from the stored matches."""
    work = new_folder(spark, "live-matches")
    store = DocumentStore(f"{work}/store")
    payments = _stream(spark, tables.payment_topic(spark, folder))
    transfers_sent = _stream(spark, tables.transfer_topic(spark, folder))
    _run(
        live.start_keyed(
            alerts.customer_days(payments, transfers_sent),
            store,
            "payment_matches",
            ["partition", "offset"],
            f"{work}/checkpoint",
            available_now=True,
            state_partitions=_state_partitions(spark),
            transform=alerts.matched_payments,
        )
    )
    return store.read(spark, "payment_matches")


def live_corrected_bank_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and count per receiving bank over the newest message about each transfer, from the stored totals."""
    work = new_folder(spark, "live-corrected-totals")
    store = DocumentStore(f"{work}/store")
    stream = _stream(spark, tables.transfer_topic(spark, folder))
    _run(
        live.start_corrected_totals(
            stream, store, "corrected_totals", f"{work}/checkpoint", available_now=True, state_partitions=_state_partitions(spark)
        )
    )
    return store.read(spark, "corrected_totals")
