"""Each report against its DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans import duckdb_sql as sql
from ledgerline.plans import reports
from ledgerline.streaming import reports as live

CASES = {
    "decode_transfers": (reports.decode_transfers, sql.DECODED_TRANSFERS),
    "decode_payments": (reports.decode_payments, sql.DECODED_PAYMENTS),
    "flatten_transfers": (reports.flatten_transfers, sql.FLATTENED_TRANSFERS),
    "bank_volume": (reports.bank_volume, sql.BANK_VOLUME),
    "top_banks": (reports.top_banks, sql.TOP_BANKS),
    "top_senders_per_bank": (reports.top_senders_per_bank, sql.TOP_SENDERS_PER_BANK),
    "transfer_arrival_delay": (reports.transfer_arrival_delay, sql.TRANSFER_ARRIVAL_DELAY),
    "bank_volume_by_transfer_type": (reports.bank_volume_by_transfer_type, sql.BANK_VOLUME_BY_TRANSFER_TYPE),
    "transfers_in_range": (reports.transfers_in_range, sql.TRANSFERS_IN_MARCH_FIRST_WEEK),
    "last_week_stats": (reports.last_week_stats, sql.LAST_WEEK_BEFORE_JUNE_18),
    "previous_week_bounds": (reports.previous_week_bounds, sql.PREVIOUS_WEEK_BOUNDS),
    "weekly_stats_for_month": (reports.weekly_stats_for_month, sql.WEEKLY_STATS_FOR_MARCH),
    "transfer_input_counts": (reports.transfer_input_counts, sql.TRANSFER_INPUT_COUNTS),
    "payment_input_counts": (reports.payment_input_counts, sql.PAYMENT_INPUT_COUNTS),
    "transfer_rejects": (reports.transfer_rejects, sql.TRANSFER_REJECTS),
    "payment_rejects": (reports.payment_rejects, sql.PAYMENT_REJECTS),
    "repeated_transfer_messages": (reports.repeated_transfer_messages, sql.REPEATED_TRANSFER_MESSAGES),
    "transfers_from_offset": (reports.transfers_from_offset, sql.TRANSFERS_FROM_JULY),
    "payments_from_offset": (reports.payments_from_offset, sql.PAYMENTS_FROM_JULY),
    "channel_usage": (reports.channel_usage, sql.CHANNEL_USAGE),
    "channel_usage_known_customers": (reports.channel_usage_known_customers, sql.CHANNEL_USAGE_KNOWN_CUSTOMERS),
    "customer_channel_mix": (reports.customer_channel_mix, sql.CUSTOMER_CHANNEL_MIX),
    "channel_means": (reports.channel_means, sql.CHANNEL_MEANS),
    "qr_candidates_fixed": (reports.qr_candidates_fixed, sql.QR_CANDIDATES_ABOVE_FIVE),
    "virtual_card_candidates_fixed": (reports.virtual_card_candidates_fixed, sql.VIRTUAL_CARD_CANDIDATES_ABOVE_FIVE),
    "qr_audience": (reports.qr_audience, sql.QR_AUDIENCE),
    "virtual_card_audience": (reports.virtual_card_audience, sql.VIRTUAL_CARD_AUDIENCE),
    "successor_audiences": (reports.successor_audiences, sql.SUCCESSOR_AUDIENCES),
    "payment_volume_by_channel_currency": (reports.payment_volume_by_channel_currency,
                                           sql.PAYMENT_VOLUME_BY_CHANNEL_CURRENCY),
    "card_prospects": (reports.card_prospects, sql.CARD_PROSPECTS),
    "monthly_channel_usage": (reports.monthly_channel_usage, sql.MONTHLY_CHANNEL_USAGE),
    "normalize_warehouse": (reports.normalize_warehouse, sql.NORMALIZED_WAREHOUSE),
    "warehouse_duplicate_rows": (reports.warehouse_duplicate_rows, sql.WAREHOUSE_DUPLICATE_ROWS),
    "warehouse_bank_volume": (reports.warehouse_bank_volume, sql.WAREHOUSE_BANK_VOLUME),
    "warehouse_last_week_stats": (reports.warehouse_last_week_stats, sql.WAREHOUSE_LAST_WEEK_BEFORE_JUNE_18),
    "transfer_batch_report": (reports.transfer_batch_report, sql.BANK_VOLUME),
    "channel_segmentation_job": (reports.channel_segmentation_job, sql.FLAGGED_USAGE),
    "warehouse_migration": (reports.warehouse_migration, sql.NORMALIZED_WAREHOUSE),
    "transfer_json_roundtrip": (reports.transfer_json_roundtrip, sql.DECODED_TRANSFERS_WITH_OBJECT_PAYLOAD),
    "payment_json_roundtrip": (reports.payment_json_roundtrip, sql.DECODED_PAYMENTS_WITH_OBJECT_PAYLOAD),
    "transfer_topic_publish": (reports.transfer_topic_publish, sql.DECODED_TRANSFER_OBJECTS),
    "payment_topic_publish": (reports.payment_topic_publish, sql.DECODED_PAYMENT_OBJECTS),
    "campaign_follow_up": (reports.campaign_follow_up, sql.CAMPAIGN_FOLLOW_UP_FROM_JULY),
    "customer_profiles": (reports.customer_profiles, sql.CUSTOMER_PROFILES),
    "interbank_settlement": (reports.interbank_settlement, sql.INTERBANK_SETTLEMENT),
    "unusual_sender_days": (reports.unusual_sender_days, sql.UNUSUAL_SENDER_DAYS),
    "warehouse_topic_reconciliation": (reports.warehouse_topic_reconciliation, sql.WAREHOUSE_TOPIC_RECONCILIATION),
    "warehouse_update_from_topic": (reports.warehouse_update_from_topic, sql.WAREHOUSE_UPDATED_FROM_TOPIC),
    "live_bank_totals": (live.live_bank_totals, sql.BANK_TOTALS),
    "live_bank_totals_keyed": (live.live_bank_totals_keyed, sql.KEYED_BANK_TOTALS),
    "live_channel_usage": (live.live_channel_usage, sql.CHANNEL_USAGE),
    "live_campaign_audiences": (live.live_campaign_audiences, sql.FLAGGED_USAGE),
    "live_transfer_input_counts": (live.live_transfer_input_counts, sql.TRANSFER_INPUT_COUNTS),
    "live_weekly_bank_totals": (live.live_weekly_bank_totals, sql.WEEKLY_BANK_TOTALS),
    "live_transfer_rejects": (live.live_transfer_rejects, sql.TRANSFER_REJECTS),
    "live_transfer_landing": (live.live_transfer_landing, sql.DECODED_TRANSFERS),
    "live_payment_landing": (live.live_payment_landing, sql.DECODED_PAYMENTS),
}

EPOCH = dt.datetime(1970, 1, 1)


def norm(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (value - EPOCH) // dt.timedelta(microseconds=1)
    return value


def sort_key(row):
    return tuple((v is None, "" if v is None or isinstance(v, float) else repr(v)) for v in row)


def same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in sql.INPUT_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, folder, duck, name):
    report, statement = CASES[name]
    df = report(spark, folder)
    micros = {f.name: F.unix_micros(f.name).alias(f.name) for f in df.schema.fields
              if isinstance(f.dataType, T.TimestampType)}
    got = [tuple(norm(v) for v in r) for r in df.select(*[micros.get(c, F.col(c)) for c in df.columns]).collect()]
    result = duck.execute(statement)
    columns = [d[0] for d in result.description]
    want = [tuple(norm(v) for v in r) for r in result.fetchall()]
    assert [c for c in df.columns if c not in ("partition", "offset")] == [
        c for c in columns if c not in ("partition", "offset")] or df.columns == columns
    if df.columns != columns:
        keep = [columns.index(c) for c in df.columns]
        want = [tuple(r[i] for i in keep) for r in want]
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=sort_key), sorted(want, key=sort_key)):
        assert all(same(a, b) for a, b in zip(g, w)), (g, w)
