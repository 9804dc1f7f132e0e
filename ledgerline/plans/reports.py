"""Named reports over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each reads the
whole input tables of ``folder`` (see :mod:`ledgerline.tables`), applies the
operators, and returns the result lazily; jobs that store results write them
below the session's checkpoint folder and return what they stored, read back.
Report parameters (reporting date, date range, month, thresholds) are the
keyword arguments with their defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas, tables
from ledgerline.functions import encoding
from ledgerline.operators import channels, customers, decode, flows, influence, quality, timelines, transfers
from ledgerline.plans import jobs
from ledgerline.sources.documents import DocumentStore
from ledgerline.sources.topics import Topic, read_topic
from ledgerline.sources.warehouse import RelationalTable, export_csv, read_csv
from ledgerline.workspace import materialize, new_folder

REPORT_DATE = dt.date(2025, 6, 18)
RANGE_START, RANGE_END = dt.date(2025, 3, 3), dt.date(2025, 3, 9)
REPORT_MONTH = "2025-03"
FIXED_THRESHOLD = 5.0
APPEND_TIME_START = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
CAMPAIGN_START = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)

_RANGE_COLUMNS = ["pid", "event_time", "receiver_bank", "amount"]


def _transfers(spark: SparkSession, folder: str, columns=None, keep=()) -> DataFrame:
    return decode.decode_transfers(read_topic(spark, tables.transfer_topic(spark, folder)), columns, keep)


def _payments(spark: SparkSession, folder: str, columns=None, keep=()) -> DataFrame:
    return decode.decode_payments(read_topic(spark, tables.payment_topic(spark, folder)), columns, keep)


def _usage(spark: SparkSession, folder: str, known_customers_only: bool = False) -> DataFrame:
    payments = _payments(spark, folder, ["oid", "name", "ptype"])
    return channels.usage_matrix(payments, known_customers_only=known_customers_only)


def _warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return tables.warehouse_table(folder).read(spark)


# Transfer reports -----------------------------------------------------------------


def bank_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Money received per receiving bank over all transfers, largest first."""
    return transfers.bank_volume(_transfers(spark, folder, ["receiver_bank", "amount"]))


def top_banks(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The ``n`` receiving banks with the largest total received volume."""
    return transfers.top_banks(bank_volume(spark, folder), n)


def top_senders_per_bank(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The ``n`` senders sending the most money to each receiving bank, with their share of it."""
    return transfers.top_senders_per_bank(_transfers(spark, folder, ["sender_oid", "receiver_bank", "amount"]), n)


def transfer_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How long after their event time transfer messages reach the topic, in buckets."""
    rows = _transfers(spark, folder, ["event_time"], keep=("timestamp",))
    return transfers.arrival_delay(rows)


def bank_volume_by_transfer_type(spark: SparkSession, folder: str) -> DataFrame:
    """Money received and transfer count per receiving bank and transfer kind."""
    rows = _transfers(spark, folder, ["pid", "ptype", "receiver_bank", "amount"])
    return transfers.bank_volume_by_transfer_type(rows)


def transfers_in_range(
    spark: SparkSession, folder: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END
) -> DataFrame:
    """Transfers whose UTC event date lies in ``[start, end]``."""
    rows = _transfers(spark, folder, _RANGE_COLUMNS, keep=("partition", "offset"))
    return transfers.transfers_in_range(rows, start, end)


def last_week_stats(spark: SparkSession, folder: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Volume and number of transfers in the calendar week before ``as_of``."""
    return transfers.week_totals(_transfers(spark, folder, ["pid", "event_time", "amount"]), as_of)


def previous_week_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """For each transfer date, the Monday and Sunday of the previous calendar week."""
    return transfers.previous_week_bounds(_transfers(spark, folder, ["event_time"]))


def weekly_stats_for_month(spark: SparkSession, folder: str, month: str = REPORT_MONTH) -> DataFrame:
    """Weekly transfer counts and volumes for the transfers dated in ``month``."""
    rows = _transfers(spark, folder, ["pid", "event_time", "amount"])
    return transfers.weekly_stats_for_month(rows, month)


def approx_distinct_senders_per_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct sending customers per receiving bank."""
    rows = _transfers(spark, folder, ["sender_oid", "receiver_bank"])
    return transfers.approx_distinct_senders_per_bank(rows)


def approx_amount_quantiles_per_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of transfer amounts per receiving bank."""
    rows = _transfers(spark, folder, ["receiver_bank", "amount"])
    return transfers.approx_amount_quantiles_per_bank(rows)


def interbank_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily net position of every bank from the transfers between banks."""
    rows = _transfers(spark, folder, ["event_time", "amount", "sender_iban", "receiver_iban"], keep=("value",))
    return transfers.interbank_settlement(rows)


def unusual_sender_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a customer sent far more money than is usual for them."""
    return transfers.unusual_sender_days(_transfers(spark, folder, ["sender_oid", "event_time", "amount"], keep=("value",)))


# Decoding and message checks -------------------------------------------------------


def decode_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Every transfer message decoded into typed, flat columns, with partition and offset."""
    return _transfers(spark, folder, keep=("partition", "offset"))


def decode_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Every card-payment message decoded into typed columns, with partition and offset."""
    return _payments(spark, folder, keep=("partition", "offset"))


def flatten_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven warehouse columns of every transfer message with an object payload."""
    return decode.flatten_transfers(read_topic(spark, tables.transfer_topic(spark, folder)))


def transfer_input_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer messages read, and how many are missing, malformed or incomplete."""
    return decode.transfer_input_counts(read_topic(spark, tables.transfer_topic(spark, folder)))


def payment_input_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Payment messages read, and how many are missing, malformed or incomplete."""
    return decode.payment_input_counts(read_topic(spark, tables.payment_topic(spark, folder)))


def _quarantined(spark: SparkSession, rejects: DataFrame, purpose: str) -> DataFrame:
    path = new_folder(spark, purpose)
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def transfer_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer messages that fail validation, written to a quarantine folder and read back."""
    rejects = decode.transfer_rejects(read_topic(spark, tables.transfer_topic(spark, folder)))
    return _quarantined(spark, rejects, "transfer-quarantine")


def payment_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Payment messages that fail validation, written to a quarantine folder and read back."""
    messages = read_topic(spark, tables.payment_topic(spark, folder))
    rejects = decode.payment_rejects(messages, tables.channel_catalogue(spark, folder))
    return _quarantined(spark, rejects, "payment-quarantine")


def repeated_transfer_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer payloads delivered more than once, with copies and first delivery."""
    return quality.repeated_transfer_messages(read_topic(spark, tables.transfer_topic(spark, folder)))


def _roundtrip(spark: SparkSession, folder: str, kind: decode.MessageKind, topic: Topic, encoder) -> DataFrame:
    messages = read_topic(spark, topic)
    built = decode.parse(messages, kind, with_state=True)
    built = built.where(F.col("payload_state") == decode.OBJECT).select("partition", "offset", *kind.columns)
    encoded = built.select("partition", "offset", encoder().alias("value"))
    return decode.parse(encoded, kind)


def transfer_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded transfers encoded as nested JSON message bytes and decoded again."""
    return _roundtrip(spark, folder, decode.TRANSFER, tables.transfer_topic(spark, folder), encoding.transfer_message)


def payment_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded payments encoded as flat JSON message bytes and decoded again."""
    return _roundtrip(spark, folder, decode.PAYMENT, tables.payment_topic(spark, folder), encoding.payment_message)


def transfers_from_offset(spark: SparkSession, folder: str, since: dt.datetime = APPEND_TIME_START) -> DataFrame:
    """Transfer topic from each partition's first message appended at or after ``since``, decoded."""
    messages = read_topic(spark, tables.transfer_topic(spark, folder), since=since)
    return decode.decode_transfers(messages, _RANGE_COLUMNS)


def payments_from_offset(spark: SparkSession, folder: str, since: dt.datetime = APPEND_TIME_START) -> DataFrame:
    """Payment topic from each partition's first message appended at or after ``since``, decoded."""
    return decode.decode_payments(read_topic(spark, tables.payment_topic(spark, folder), since=since))


# Channel analysis -----------------------------------------------------------------


def channel_usage(spark: SparkSession, folder: str) -> DataFrame:
    """How many card payments each customer made through each of the four channels."""
    return _usage(spark, folder)


def channel_usage_known_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The usage matrix over payments that name a customer only."""
    return _usage(spark, folder, known_customers_only=True)


def channel_usage_discovered(spark: SparkSession, folder: str) -> DataFrame:
    """Usage matrix with one column per channel code found in the payments, unknown and missing included."""
    return channels.discovered_usage_matrix(_payments(spark, folder, ["oid", "name", "ptype"]))


def customer_channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each customer's card payments per channel, with ranks within both campaign audiences."""
    return channels.customer_channel_mix(materialize(_usage(spark, folder)))


def channel_means(spark: SparkSession, folder: str) -> DataFrame:
    """Average chip and mail-order payments per customer of the usage matrix."""
    return channels.channel_means(_usage(spark, folder))


def qr_candidates_fixed(spark: SparkSession, folder: str, threshold: float = FIXED_THRESHOLD) -> DataFrame:
    """Customers with more than ``threshold`` chip payments and none by QR."""
    return channels.qr_audience(_usage(spark, folder), threshold)


def virtual_card_candidates_fixed(
    spark: SparkSession, folder: str, threshold: float = FIXED_THRESHOLD
) -> DataFrame:
    """Customers with more than ``threshold`` mail-order payments and none by virtual card."""
    return channels.virtual_card_audience(_usage(spark, folder), threshold)


def qr_audience(spark: SparkSession, folder: str) -> DataFrame:
    """QR campaign audience: above-average chip users who never paid by QR.

    The matrix is written once; its mean and the audience filter both read it.
    """
    return channels.qr_audience(materialize(_usage(spark, folder)))


def virtual_card_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Virtual-card campaign audience: above-average mail-order users who never used a virtual card."""
    return channels.virtual_card_audience(materialize(_usage(spark, folder)))


def successor_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """For every channel with a modern successor, above-average users who never used the successor."""
    payments = _payments(spark, folder, ["oid", "name", "ptype"])
    return channels.successor_audiences(payments, tables.channel_catalogue(spark, folder))


def payment_volume_by_channel_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Number and amount of card payments per channel and currency."""
    payments = _payments(spark, folder, ["ptype", "btype", "amount"])
    return channels.volume_by_channel_currency(payments, tables.channel_catalogue(spark, folder))


def monthly_channel_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Payments and distinct paying customers per month and channel, to follow channel adoption."""
    payments = _payments(spark, folder, ["event_time", "oid", "ptype"])
    return channels.monthly_channel_usage(payments, tables.channel_catalogue(spark, folder))


def approx_channel_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct customers per payment channel."""
    return channels.approx_channel_customers(_payments(spark, folder, ["oid", "ptype"]))


def card_prospects(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who send transfers but have never paid by card, with their transfer count and volume."""
    senders = _transfers(spark, folder, ["sender_oid", "amount"])
    return customers.card_prospects(senders, _payments(spark, folder, ["oid"]))


def campaign_follow_up(spark: SparkSession, folder: str, start: dt.datetime = CAMPAIGN_START) -> DataFrame:
    """Whether the customers picked for the QR and virtual-card campaigns took up the new channel."""
    return channels.campaign_follow_up(_payments(spark, folder, ["event_time", "oid", "name", "ptype"]), start)


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts, money sent and received, card use and last activity of every customer."""
    sent = _transfers(spark, folder, ["event_time", "sender_oid", "sender_iban", "receiver_iban", "amount"])
    return customers.customer_profiles(sent, _payments(spark, folder, ["event_time", "oid"]))


_FLOW_COLUMNS = ["event_time", "sender_oid", "sender_iban", "receiver_iban", "amount"]


def circular_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers whose money returns to the sender within a week through at most four other accounts."""
    return flows.circular_transfers(_transfers(spark, folder, _FLOW_COLUMNS, keep=("partition", "offset")))


def payments_with_last_incoming(spark: SparkSession, folder: str) -> DataFrame:
    """Every card payment with the latest transfer that its customer had received by then."""
    sent = _transfers(spark, folder, _FLOW_COLUMNS, keep=("partition", "offset"))
    return flows.payments_with_last_incoming(_payments(spark, folder, ["oid", "event_time"], keep=("partition", "offset")), sent)


def account_influence(spark: SparkSession, folder: str) -> DataFrame:
    """How influential each account is in the payment network."""
    return influence.account_influence(_transfers(spark, folder, ["sender_iban", "receiver_iban", "amount"], keep=("value",)))


def customer_activity_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which each customer was active without a pause of more than 30 days."""
    return timelines.activity_periods(_transfers(spark, folder, ["sender_oid", "event_time"]), _payments(spark, folder, ["oid", "event_time"]))


def channel_take_up_orders(spark: SparkSession, folder: str) -> DataFrame:
    """In which orders customers take up the payment channels, and how common each order is."""
    return timelines.take_up_orders(_payments(spark, folder, ["oid", "event_time", "ptype"]))


# Warehouse ------------------------------------------------------------------------


def normalize_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The relational transfer table with balance as a number and timestamp as a time."""
    return decode.normalize_warehouse(_warehouse(spark, folder))


def warehouse_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the relational transfer table that occur more than once, with their count."""
    return quality.warehouse_duplicate_rows(_warehouse(spark, folder))


def warehouse_bank_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Money received and transfers per receiving bank, from the normalised relational table."""
    rows = decode.normalize_warehouse(_warehouse(spark, folder)).withColumnRenamed("balance", "amount")
    return transfers.bank_totals(rows)


def warehouse_last_week_stats(spark: SparkSession, folder: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Volume and number of transfers in the week before ``as_of``, from the relational table."""
    rows = decode.normalize_warehouse(_warehouse(spark, folder))
    return transfers.week_totals(rows, as_of, amount="balance", event_time="timestamp")


# Jobs that store results ----------------------------------------------------------


def _store(spark: SparkSession, purpose: str) -> DocumentStore:
    return DocumentStore(new_folder(spark, purpose))


def transfer_batch_report(spark: SparkSession, folder: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Run the transfer batch job and return the stored per-bank result, largest first."""
    store = _store(spark, "transfer-report")
    jobs.transfer_batch_report(spark, tables.transfer_topic(spark, folder), store, as_of)
    return transfers.by_volume(store.read(spark, jobs.BANK_VOLUME))


def channel_segmentation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the segmentation job and return the stored, flagged usage matrix."""
    store = _store(spark, "segmentation")
    jobs.channel_segmentation(spark, tables.payment_topic(spark, folder), store)
    return store.read(spark, jobs.CHANNEL_USAGE)


def warehouse_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Run the warehouse migration and return the migrated documents."""
    store = _store(spark, "migration")
    jobs.warehouse_migration(spark, tables.warehouse_table(folder), store)
    return store.read(spark, jobs.WAREHOUSE_TRANSFERS)


def warehouse_topic_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers that the relational table or the topic lacks, or that differ between them, as stored by the job."""
    store = _store(spark, "reconciliation")
    jobs.reconcile_warehouse(spark, tables.transfer_topic(spark, folder), tables.topic_copy_table(folder), store)
    return store.read(spark, jobs.RECONCILIATION)


def warehouse_update_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The relational table brought up to date from the topic, written to a new table and read back."""
    target = RelationalTable("updated_transfers", path=new_folder(spark, "updated-transfers"))
    jobs.update_warehouse(spark, tables.transfer_topic(spark, folder), tables.topic_copy_table(folder), target)
    return target.read(spark)


def fraud_case_report(spark: SparkSession, folder: str) -> DataFrame:
    """Customers to investigate, with the number of findings of each kind, as stored by the job."""
    store = _store(spark, "fraud-cases")
    jobs.fraud_cases(spark, tables.transfer_topic(spark, folder), store)
    return store.read(spark, jobs.FRAUD_CASES)


def masked_transfers(spark: SparkSession, folder: str, key: bytes) -> DataFrame:
    """The transfers of the copy for analysts, as stored by the job."""
    store = _store(spark, "masked-copy")
    jobs.masked_copy(spark, tables.transfer_topic(spark, folder), tables.payment_topic(spark, folder), store, key)
    return store.read(spark, jobs.MASKED_TRANSFERS)


def customer_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Under which name each customer was known in which period, as stored by the job."""
    store = _store(spark, "name-history")
    jobs.store_name_history(spark, tables.transfer_topic(spark, folder), tables.payment_topic(spark, folder), store)
    return store.read(spark, jobs.NAME_HISTORY)


def transfer_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export flattened transfers as one CSV folder and return the export read back as text."""
    path = new_folder(spark, "transfer-csv")
    jobs.export_transfers_csv(spark, tables.transfer_topic(spark, folder), path)
    return read_csv(spark, path, schemas.WAREHOUSE)


def _published(spark: SparkSession, folder: str, kind: decode.MessageKind, source: Topic, name: str, publisher):
    records = jobs.decoded_objects(read_topic(spark, source), kind)
    target = Topic(name, path=new_folder(spark, name))
    publisher(records, target)
    return decode.parse(read_topic(spark, target), kind, keep=())


def transfer_topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish decoded transfers to a new topic and return the topic read back and decoded."""
    return _published(
        spark, folder, decode.TRANSFER, tables.transfer_topic(spark, folder), "published-transfers", jobs.publish_transfers
    )


def payment_topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish decoded card payments to a new topic and return the topic read back and decoded."""
    return _published(
        spark, folder, decode.PAYMENT, tables.payment_topic(spark, folder), "published-payments", jobs.publish_payments
    )


def export_warehouse_csv(spark: SparkSession, folder: str, path: str) -> None:
    """Write the relational transfer table as a CSV export, the form the loader takes."""
    export_csv(_warehouse(spark, folder), path, schemas.WAREHOUSE_COLUMNS)
