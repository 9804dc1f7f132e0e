"""Streaming jobs: results equal the batch operators however the input is split, across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import channels, decode, transfers
from ledgerline.sources.documents import DocumentStore
from ledgerline.sources.topics import Topic, read_topic, read_topic_stream
from ledgerline.streaming import live


@pytest.fixture(scope="module")
def source(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_dir, "sf0.01")
    return folder


def stage(spark, source, name, topic_path, pieces, where=None):
    """Append a topic table to ``topic_path`` as ``pieces`` files of consecutive offsets."""
    messages = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
    if where is not None:
        messages = messages.where(where)
    low, high = messages.agg(F.min("offset"), F.max("offset")).first()
    if low is None:
        return messages
    step = (high - low) // pieces + 1
    for i in range(pieces):
        start = low + i * step
        part = messages.where((F.col("offset") >= start) & (F.col("offset") < start + step))
        part.coalesce(1).write.mode("append").parquet(topic_path)
    return messages


def totals(df):
    return {r["bank"]: (r["total_volume"], r["txn_count"]) for r in df.collect()}


def assert_same_totals(got, want):
    assert set(got) == set(want)
    for k, (volume, count) in want.items():
        assert got[k][1] == count
        assert (volume is None and got[k][0] is None) or got[k][0] == pytest.approx(volume, rel=1e-9)


def test_bank_totals_over_many_micro_batches(spark, source, scratch):
    topic = Topic("t", path=f"{scratch}/topic")
    messages = stage(spark, source, "transfer_messages", topic.path, 5)
    store = DocumentStore(f"{scratch}/store")
    stream = read_topic_stream(spark, topic, max_files_per_trigger=1)
    query = live.start_snapshot(
        live.running_bank_totals(stream), store, "totals", f"{scratch}/cp", available_now=True, state_partitions=3
    )
    query.awaitTermination()
    assert query.lastProgress is not None
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 5
    want = totals(transfers.bank_totals(decode.decode_transfers(messages)))
    assert_same_totals(totals(store.read(spark, "totals")), want)


def test_restart_neither_loses_nor_repeats(spark, source, scratch):
    topic = Topic("t", path=f"{scratch}/topic")
    store = DocumentStore(f"{scratch}/store")
    landing = f"{scratch}/landing"

    def run():
        stream = read_topic_stream(spark, topic, max_files_per_trigger=1)
        q1 = live.start_snapshot(
            live.running_bank_totals(stream), store, "totals", f"{scratch}/cp-totals", available_now=True
        )
        q2 = live.start_append(live.landing_transfers(stream), landing, f"{scratch}/cp-landing", available_now=True)
        q1.awaitTermination()
        q2.awaitTermination()

    first = F.col("offset") < 800
    stage(spark, source, "transfer_messages", topic.path, 2, where=first)
    run()
    stage(spark, source, "transfer_messages", topic.path, 3, where=~first)
    run()
    run()
    messages = spark.read.parquet(os.path.join(source, "transfer_messages.parquet"))
    decoded = decode.decode_transfers(messages)
    assert_same_totals(totals(store.read(spark, "totals")), totals(transfers.bank_totals(decoded)))
    landed = spark.read.parquet(landing)
    assert landed.count() == messages.count()
    assert landed.groupBy("partition", "offset").count().where("count > 1").count() == 0
    assert landed.exceptAll(decoded.select(*landed.columns)).count() == 0


def test_keyed_sink_replay_changes_nothing(spark, source, scratch):
    topic = Topic("t", path=f"{scratch}/topic")
    stage(spark, source, "transfer_messages", topic.path, 4)
    store = DocumentStore(f"{scratch}/store")
    stream = read_topic_stream(spark, topic, max_files_per_trigger=1)
    query = live.start_keyed(
        live.running_bank_totals(stream), store, "banks", ["bank"], f"{scratch}/cp",
        available_now=True, document_key="_id",
    )
    query.awaitTermination()
    stored = store.read(spark, "banks")
    assert stored.where(~F.col("_id").eqNullSafe(F.col("bank"))).count() == 0
    messages = spark.read.parquet(os.path.join(source, "transfer_messages.parquet"))
    assert_same_totals(totals(stored), totals(transfers.bank_totals(decode.decode_transfers(messages))))

    # Replaying a batch with the same rows must leave the collection as it was.
    fresh = DocumentStore(f"{scratch}/fresh")
    fresh.replace_by_key(stored, "banks", ["_id"], 0)
    changed = stored.orderBy("_id").limit(2).withColumn("txn_count", F.col("txn_count") + 1)
    fresh.replace_by_key(changed, "banks", ["_id"], 1)
    once = sorted(map(tuple, fresh.read(spark, "banks").collect()), key=repr)
    fresh.replace_by_key(changed, "banks", ["_id"], 1)
    twice = sorted(map(tuple, fresh.read(spark, "banks").collect()), key=repr)
    assert once == twice
    assert len(once) == stored.count()
    assert sum(r[3] for r in once) == sum(r["txn_count"] for r in stored.collect()) + 2


def test_start_at_latest_counts_only_later_messages(spark, source, scratch):
    topic = Topic("t", path=f"{scratch}/topic")
    store = DocumentStore(f"{scratch}/store")
    early = F.col("offset") < 600

    def run():
        stream = read_topic_stream(spark, topic, "latest", start_offsets_path=f"{scratch}/starts")
        q = live.start_snapshot(live.running_bank_totals(stream), store, "totals", f"{scratch}/cp", available_now=True)
        q.awaitTermination()

    stage(spark, source, "transfer_messages", topic.path, 1, where=early)
    run()
    assert store.read(spark, "totals").count() == 0
    later = stage(spark, source, "transfer_messages", topic.path, 2, where=~early)
    run()
    assert_same_totals(totals(store.read(spark, "totals")), totals(transfers.bank_totals(decode.decode_transfers(later))))


def test_campaign_flags_use_means_over_whole_matrix(spark, source, scratch):
    topic = Topic("p", path=f"{scratch}/topic")
    messages = stage(spark, source, "payment_messages", topic.path, 4)
    store = DocumentStore(f"{scratch}/store")
    stream = read_topic_stream(spark, topic, max_files_per_trigger=1)
    query = live.start_campaign_audiences(stream, store, f"{scratch}/cp", available_now=True, state_partitions=2)
    query.awaitTermination()
    usage = channels.usage_matrix(decode.decode_payments(messages))
    want = channels.with_audience_flags(usage)
    got = store.read(spark, "channel_usage")
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    qr = store.read(spark, "qr_audience")
    assert qr.exceptAll(channels.qr_audience(usage)).count() == 0
    assert channels.qr_audience(usage).exceptAll(qr).count() == 0


def test_weekly_totals_and_input_counts_stream(spark, source, scratch):
    topic = Topic("t", path=f"{scratch}/topic")
    messages = stage(spark, source, "transfer_messages", topic.path, 3)
    store = DocumentStore(f"{scratch}/store")
    stream = read_topic_stream(spark, topic, max_files_per_trigger=1)
    q1 = live.start_keyed(
        live.weekly_bank_totals(stream), store, "weekly", ["week_start", "bank"], f"{scratch}/cp1", available_now=True
    )
    q2 = live.start_snapshot(live.running_input_counts(stream), store, "counts", f"{scratch}/cp2", available_now=True)
    q1.awaitTermination()
    q2.awaitTermination()
    want = live.weekly_bank_totals(messages)
    got = store.read(spark, "weekly")
    assert got.count() == want.count()
    joined = got.alias("g").join(
        want.alias("w"),
        F.col("g.week_start").eqNullSafe(F.col("w.week_start")) & F.col("g.bank").eqNullSafe(F.col("w.bank")),
    )
    assert joined.count() == want.count()
    assert joined.where(F.col("g.txn_count") != F.col("w.txn_count")).count() == 0
    assert store.read(spark, "counts").collect() == decode.transfer_input_counts(messages).collect()


def test_quarantine_stream_restart(spark, source, scratch):
    topic = Topic("t", path=f"{scratch}/topic")
    path = f"{scratch}/quarantine"

    def run():
        stream = read_topic_stream(spark, topic, max_files_per_trigger=1)
        live.start_append(live.transfer_quarantine(stream), path, f"{scratch}/cp", available_now=True).awaitTermination()

    half = F.col("offset") < 700
    stage(spark, source, "transfer_messages", topic.path, 2, where=half)
    run()
    stage(spark, source, "transfer_messages", topic.path, 2, where=~half)
    run()
    messages = read_topic(spark, Topic("all", path=source, files="transfer_messages.parquet"))
    want = decode.transfer_rejects(messages)
    got = spark.read.parquet(path)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_watermarked_weeks_are_final_weeks(spark, source, scratch):
    topic = Topic("t", path=f"{scratch}/topic")
    stage(spark, source, "transfer_messages", topic.path, 3)
    stream = read_topic_stream(spark, topic, max_files_per_trigger=1)
    path = f"{scratch}/weeks"
    query = live.start_append(
        live.watermarked_weekly_bank_totals(stream, "3 days"), path, f"{scratch}/cp", available_now=True
    )
    query.awaitTermination()
    weeks = spark.read.parquet(path)
    assert weeks.columns == ["week_start", "bank", "total_volume", "txn_count"]
    assert weeks.where(F.dayofweek("week_start") != 2).count() == 0
    assert weeks.groupBy("week_start", "bank").count().where("count > 1").count() == 0


def test_default_trigger_runs_until_stopped(spark, source, scratch):
    topic = Topic("t", path=f"{scratch}/topic")
    messages = stage(spark, source, "transfer_messages", topic.path, 2)
    store = DocumentStore(f"{scratch}/store")
    query = live.start_snapshot(
        live.running_bank_totals(read_topic_stream(spark, topic)), store, "totals", f"{scratch}/cp"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert_same_totals(totals(store.read(spark, "totals")),
                           totals(transfers.bank_totals(decode.decode_transfers(messages))))
    finally:
        query.stop()
    assert not query.isActive


def test_watermark_drops_messages_for_final_weeks(spark, scratch):
    import datetime as dt
    import json

    from ledgerline import schemas

    # Made-up transfers for this test only.
    def message(offset, day, amount):
        body = {"pid": f"p{offset}", "timestamp": f"{day}T12:00:00Z", "info": {"bank": "Test Bankası"},
                "balance": amount}
        stamp = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=offset)
        return (None, json.dumps(body).encode(), "t", 0, offset, stamp, 0)

    topic = Topic("t", path=f"{scratch}/topic")
    early = [message(0, "2025-03-03", "10"), message(1, "2025-03-05", "20"), message(2, "2025-03-20", "40")]
    late = [message(3, "2025-03-04", "1000"), message(4, "2025-03-21", "5")]
    spark.createDataFrame(early, schemas.ENVELOPE).coalesce(1).write.mode("append").parquet(topic.path)
    path = f"{scratch}/weeks"

    def run():
        stream = read_topic_stream(spark, topic, max_files_per_trigger=1)
        live.start_append(
            live.watermarked_weekly_bank_totals(stream, "1 day"), path, f"{scratch}/cp", available_now=True
        ).awaitTermination()

    run()
    spark.createDataFrame(late, schemas.ENVELOPE).coalesce(1).write.mode("append").parquet(topic.path)
    run()
    weeks = {r["week_start"]: (r["total_volume"], r["txn_count"]) for r in spark.read.parquet(path).collect()}
    # The week of 3 March was final before the late 1000 arrived, so it stays at 10 + 20.
    assert weeks[dt.date(2025, 3, 3)] == (30.0, 2)
    assert dt.date(2025, 3, 17) not in weeks or weeks[dt.date(2025, 3, 17)] == (45.0, 2)
