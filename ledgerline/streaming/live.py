"""Structured Streaming jobs over the message topics.

Aggregates are the batch operators applied to a streaming DataFrame, so a
stream and a batch over the same messages agree however the input is split
into micro-batches.  Offsets and aggregation state live in the query's
checkpoint, which makes a restart continue where the last committed batch
ended: nothing is lost and nothing is counted twice.

Sinks:

* snapshot - complete output mode; each micro-batch replaces the stored
  collection whole (one row per group, so this suits small group counts such
  as banks);
* keyed - update output mode; each micro-batch replaces only the documents of
  the groups it changed;
* append - decoded or rejected messages go to a file table; Spark's file sink
  records committed batches in the table's own log, so a replayed batch is
  never added twice.

The default trigger is every 15 seconds; ``available_now`` processes what is
there and stops, for backfills and tests.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import schemas
from ledgerline.functions import money, parsing
from ledgerline.operators import channels, decode
from ledgerline.sources.documents import DocumentStore
from ledgerline.streaming import corrections

DEFAULT_TRIGGER = "15 seconds"


@contextmanager
def _state_partitions(spark: SparkSession, partitions: int | None):
    """Use ``partitions`` shuffle partitions while a query first starts (they fix its state layout)."""
    if partitions is None:
        yield
        return
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)


def running_bank_totals(messages: DataFrame) -> DataFrame:
    """Running volume and count of transfers with an id per receiving bank (event time plays no part)."""
    decoded = decode.decode_transfers(messages, ["pid", "receiver_bank", "amount"], keep=())
    return decoded.groupBy(F.col("receiver_bank").alias("bank")).agg(
        money.total("amount").alias("total_volume"), F.count("pid").alias("txn_count")
    )


def running_channel_usage(messages: DataFrame) -> DataFrame:
    """The customer-by-channel usage matrix, kept up to date."""
    return channels.usage_matrix(decode.decode_payments(messages, ["oid", "name", "ptype"], keep=()))


def running_input_counts(messages: DataFrame) -> DataFrame:
    """Transfer messages read, missing, malformed, and decoded without id, time or amount."""
    return decode.transfer_input_counts(messages)


def weekly_bank_totals(messages: DataFrame) -> DataFrame:
    """Volume and count per receiving bank and Monday-to-Sunday week of event time (UTC).

    Messages without a valid event time are left out.  Without a watermark, a
    late message updates its week whenever it arrives.
    """
    decoded = decode.decode_transfers(messages, ["pid", "event_time", "receiver_bank", "amount"], keep=())
    week = parsing.week_monday(parsing.utc_date("event_time"))
    return (
        decoded.where(F.col("event_time").isNotNull())
        .groupBy(week.alias("week_start"), F.col("receiver_bank").alias("bank"))
        .agg(money.total("amount").alias("total_volume"), F.count("pid").alias("txn_count"))
    )


def watermarked_weekly_bank_totals(messages: DataFrame, lateness: str = "10 days") -> DataFrame:
    """Weekly bank totals that are final once the watermark passes the week's end.

    The watermark trails the largest event time seen by ``lateness``; a message
    for an already final week is dropped.  Transfers reach the topic up to
    about ten days after their event time, hence the default allowance; the
    arrival-delay report shows what share a shorter one would keep.  Weeks are tumbling seven-day windows
    aligned to Monday 00:00 UTC (the Unix epoch was a Thursday, hence the
    four-day offset).
    """
    decoded = decode.decode_transfers(messages, ["pid", "event_time", "receiver_bank", "amount"], keep=())
    week = F.window("event_time", "7 days", "7 days", "4 days")
    return (
        decoded.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", lateness)
        .groupBy(week.alias("week"), F.col("receiver_bank").alias("bank"))
        .agg(money.total("amount").alias("total_volume"), F.count("pid").alias("txn_count"))
        .select(
            parsing.utc_date("week.start").alias("week_start"), "bank", "total_volume", "txn_count"
        )
    )


def start_snapshot(
    aggregate: DataFrame,
    store: DocumentStore,
    collection: str,
    checkpoint: str,
    trigger: str | None = None,
    available_now: bool = False,
    state_partitions: int | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Keep ``collection`` equal to the whole aggregate, replaced after every micro-batch."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        store.replace(transform(batch) if transform else batch, collection)

    writer = aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = _trigger(writer.foreachBatch(replace), trigger, available_now)
    with _state_partitions(aggregate.sparkSession, state_partitions):
        return writer.start()


def start_keyed(
    aggregate: DataFrame,
    store: DocumentStore,
    collection: str,
    key: Sequence[str],
    checkpoint: str,
    trigger: str | None = None,
    available_now: bool = False,
    state_partitions: int | None = None,
    document_key: str | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Replace, after every micro-batch, only the documents of the groups that changed.

    With ``transform`` the documents are worked out from the changed groups.

    With ``document_key`` the group key (a single column) is copied into that
    column, the store's document id.
    """
    keys = list(key)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The merge reads the batch twice (to drop replaced keys and to add the
        # rows); persisting it keeps the stateful aggregation to one run.
        changed = (transform(batch) if transform else batch).persist()
        try:
            rows, ids = changed, keys
            if document_key:
                rows = rows.select(F.col(keys[0]).alias(document_key), *changed.columns)
                ids = [document_key]
            store.replace_by_key(rows, collection, ids, batch_id)
        finally:
            changed.unpersist()

    writer = aggregate.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = _trigger(writer.foreachBatch(upsert), trigger, available_now)
    with _state_partitions(aggregate.sparkSession, state_partitions):
        return writer.start()


def start_corrected_totals(
    messages: DataFrame,
    store: DocumentStore,
    collection: str,
    checkpoint: str,
    trigger: str | None = None,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep ``collection`` equal to each bank's totals over the newest message about every transfer.

    The running sums behind it are kept beside the checkpoint.
    """
    sums = DocumentStore(f"{checkpoint.rstrip('/')}-sums")

    def update(batch: DataFrame, batch_id: int) -> None:
        store.replace(corrections.advance_totals(batch, batch_id, sums, collection), collection)

    versions = corrections.transfer_versions(messages)
    writer = versions.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = _trigger(writer.foreachBatch(update), trigger, available_now)
    with _state_partitions(messages.sparkSession, state_partitions):
        return writer.start()


def start_append(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = None,
    available_now: bool = False,
    output_mode: str = "append",
) -> StreamingQuery:
    """Append ``rows`` to the Parquet table at ``path``, each committed micro-batch exactly once."""
    writer = (
        rows.writeStream.outputMode(output_mode)
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger, available_now).start()


def landing_transfers(messages: DataFrame) -> DataFrame:
    """Every transfer message decoded, with partition and offset, for a landing table."""
    return decode.decode_transfers(messages)


def landing_payments(messages: DataFrame) -> DataFrame:
    """Every card-payment message decoded, with partition and offset, for a landing table."""
    return decode.decode_payments(messages)


def transfer_quarantine(messages: DataFrame) -> DataFrame:
    """Transfer messages failing validation, with the first failing check and the raw value."""
    return decode.transfer_rejects(messages)


def campaign_snapshot(store: DocumentStore, usage_collection: str, qr_collection: str, vc_collection: str):
    """A ``foreachBatch`` body that stores the flagged matrix and both audiences of a complete matrix.

    The matrix of each micro-batch is the whole matrix (complete mode), so the
    means behind the flags are over every customer, never one batch alone.
    """

    def store_all(batch: DataFrame, batch_id: int) -> None:
        usage = batch.persist()
        try:
            flagged = channels.with_audience_flags(usage)
            store.replace(flagged, usage_collection)
            plain = schemas.USAGE_COLUMNS
            store.replace(flagged.where("in_qr_audience").select(*plain), qr_collection)
            store.replace(flagged.where("in_virtual_card_audience").select(*plain), vc_collection)
        finally:
            usage.unpersist()

    return store_all


def start_campaign_audiences(
    messages: DataFrame,
    store: DocumentStore,
    checkpoint: str,
    collections: tuple[str, str, str] = ("channel_usage", "qr_audience", "virtual_card_audience"),
    trigger: str | None = None,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the flagged usage matrix and both campaign audiences current as payments arrive."""
    usage = running_channel_usage(messages)
    writer = usage.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = _trigger(writer.foreachBatch(campaign_snapshot(store, *collections)), trigger, available_now)
    with _state_partitions(usage.sparkSession, state_partitions):
        return writer.start()
