"""Hand-computed cases over small messages built here, including deliberately damaged ones.

Every name, IBAN and amount below is made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import parsing
from ledgerline.operators import channels, decode, transfers
from ledgerline.plans import jobs
from ledgerline.sources.documents import DocumentStore
from ledgerline.sources.topics import Topic

UTC = dt.timezone.utc
IS, ZIRAAT, SEKER, VAKIF = "İş Bankası", "Ziraat Bankası", "Şeker Bankası", "Vakıf Bankası"


def transfer(pid, ts, bank, balance, oid=100000000001):
    payload = {
        "pid": pid,
        "timestamp": ts,
        "ptype": "E",
        "account": {"oid": oid, "name": "Müşteri Bir", "iban": "TR000000000000000000000004"},
        "info": {"name": "Müşteri İki", "iban": "TR000000000000000000000008", "bank": bank},
        "balance": balance,
        "btype": "TL",
    }
    return json.dumps(payload, ensure_ascii=False).encode("utf-8")


def envelope(spark, values):
    stamp = dt.datetime(2025, 3, 1, tzinfo=UTC)
    rows = [(None, v, "t", 0, i, stamp + dt.timedelta(seconds=i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.ENVELOPE)


@pytest.fixture()
def week_messages(spark):
    values = [
        transfer("t1", "2025-03-02T23:59:59Z", IS, "100.00"),
        transfer("t2", "2025-03-03T00:00:00Z", IS, "10.5"),
        transfer("t2", "2025-03-03T00:00:00Z", IS, "10.5"),
        transfer("t3", "2025-03-09T23:59:59Z", ZIRAAT, "25000.0"),
        transfer("t4", "2025-03-10T00:00:00Z", SEKER, "121.00"),
        transfer(None, "2025-03-05T12:00:00Z", ZIRAAT, "20.25"),
        transfer("t6", "2025-03-05T12:00:00Z", VAKIF, "1,50"),
        transfer("t7", "not-a-time", ZIRAAT, "30.00"),
        transfer("t8", "2025-03-06T08:00:00Z", None, "40.00"),
    ]
    return envelope(spark, values)


def test_bank_totals_order_and_nulls(week_messages):
    rows = transfers.bank_totals(decode.decode_transfers(week_messages)).collect()
    got = [(r["bank"], r["total_volume"], r["txn_count"]) for r in rows]
    assert got == [
        (ZIRAAT, pytest.approx(25050.25), 2),
        (IS, pytest.approx(121.0), 3),
        (SEKER, pytest.approx(121.0), 1),
        (None, pytest.approx(40.0), 1),
        (VAKIF, None, 1),
    ]


def test_last_week_and_empty_week(week_messages):
    decoded = decode.decode_transfers(week_messages)
    row = transfers.week_totals(decoded, "2025-03-12").first()
    assert (row["total_volume"], row["txn_count"]) == (pytest.approx(25081.25), 5)
    row = transfers.week_totals(decoded, dt.date(2025, 6, 1)).first()
    assert (row["total_volume"], row["txn_count"]) == (None, 0)


def test_week_bounds(spark):
    days = [dt.date(2025, 3, 10), dt.date(2025, 3, 16), dt.date(2025, 1, 1), dt.date(2024, 3, 4)]
    frame = spark.createDataFrame([(d,) for d in days], "d date")
    monday = parsing.previous_week_monday("d")
    got = [tuple(r) for r in frame.select(monday, F.date_add(monday, 6)).collect()]
    assert got == [
        (dt.date(2025, 3, 3), dt.date(2025, 3, 9)),
        (dt.date(2025, 3, 3), dt.date(2025, 3, 9)),
        (dt.date(2024, 12, 23), dt.date(2024, 12, 29)),
        (dt.date(2024, 2, 26), dt.date(2024, 3, 3)),
    ]
    for d, (start, end) in zip(days, got):
        assert transfers.previous_week(d) == (start, end)


def test_decoder_edge_cases(spark):
    values = [
        b"{bad",
        b'[{"pid": "x"}]',
        b"",
        None,
        b"{}",
        b"   ",
        b'{"PID": "upper", "pid": "p1", "extra": 1}',
        b'{"pid": "p2", "account": {"oid": 104721800395}, "balance": " 7.25 "}',
        '{"pid": "p3", "info": {"bank": "\\u0130\\u015f"}, "balance": "1e3"}'.encode(),
        b'{"pid": "p4", "balance": "NaN", "timestamp": "2025-02-30T00:00:00Z"}',
        b'{"pid": "p5", "balance": "1.005", "timestamp": "2025-03-09"}',
        b'{"pid": "p6", "balance": "", "timestamp": "2025-03-09T10:00:00+03:00"}',
        b'{"pid": "p7", "balance": 18604.19, "timestamp": "2025-03-09T10:00:00.5Z"}',
        b"{'pid': 'single quotes'}",
        b'{"pid": "p9", "balance": NaN}',
        b'{"pid": "tab\there"}',
        b'{"pid": "p11", "timesta',
        b'"just text"',
    ]
    messages = envelope(spark, values)
    rows = decode.parse(messages, decode.TRANSFER, with_state=True).orderBy("offset").collect()
    states = [r["payload_state"] for r in rows]
    assert states == ["malformed_payload", "malformed_payload", "missing_payload", "missing_payload", "object",
                      "malformed_payload", "object", "object", "object", "object", "object", "object", "object",
                      "malformed_payload", "malformed_payload", "malformed_payload", "malformed_payload",
                      "malformed_payload"]
    assert all(r["pid"] is None and r["balance"] is None for r in rows[13:])
    assert all(r["pid"] is None for r in rows[:6])
    assert rows[6]["pid"] == "p1"
    assert rows[7]["sender_oid"] == "104721800395" and rows[7]["amount"] == 7.25
    assert rows[8]["receiver_bank"] == "İş" and rows[8]["amount"] == 1000.0
    assert rows[9]["amount"] is None and rows[9]["event_time"] is None
    assert rows[10]["amount"] == 1.005 and rows[10]["event_time"] is None
    assert rows[11]["amount"] is None and rows[11]["event_time"] is None
    assert rows[12]["balance"] == "18604.19" and rows[12]["event_time"] is None


def test_lenient_payment_times(spark):
    cases = {
        "2025-03-09T00:00:00Z": dt.datetime(2025, 3, 9, tzinfo=UTC),
        "2025-03-09": dt.datetime(2025, 3, 9, tzinfo=UTC),
        "2025-03-09T03:00:00+03:00": dt.datetime(2025, 3, 9, tzinfo=UTC),
        "2025-03-09T10:11:12.5Z": dt.datetime(2025, 3, 9, 10, 11, 12, 500000, tzinfo=UTC),
        "2025-03-09T10:11": dt.datetime(2025, 3, 9, 10, 11, tzinfo=UTC),
        "2025-02-30T00:00:00Z": None,
        "not-a-time": None,
    }
    frame = spark.createDataFrame([(k,) for k in cases], "s string")
    got = frame.select("s", F.unix_micros(parsing.lenient_utc_time("s")).alias("t")).collect()
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    for r in got:
        want = cases[r["s"]]
        assert r["t"] == (None if want is None else (want - epoch) // dt.timedelta(microseconds=1)), r["s"]


def payment(oid, ptype, n, name=None):
    body = {"pid": None, "timestamp": "2025-03-03T00:00:00Z", "oid": oid, "name": name or f"Customer {oid}",
            "balance": "42.75", "btype": "TL", "ptype": ptype}
    return [json.dumps(body).encode()] * n


@pytest.fixture()
def usage_messages(spark):
    counts = {"u1": (6, 0, 0, 0), "u2": (6, 1, 4, 0), "u3": (3, 0, 2, 0), "u4": (0, 2, 4, 1), "u5": (0, 1, 0, 0)}
    values = []
    for oid, per in counts.items():
        for code, n in zip((1000, 1001, 2000, 2001), per):
            values += payment(oid, code, n)
    return values


def test_audiences_at_the_mean(spark, usage_messages):
    decoded = decode.decode_payments(envelope(spark, usage_messages))
    usage = channels.usage_matrix(decoded, known_customers_only=True)
    means = channels.channel_means(usage).first()
    assert (means["mean_chip"], means["mean_mail_order"]) == (3.0, 2.0)
    assert {r["oid"] for r in channels.qr_audience(usage).collect()} == {"u1"}
    assert {r["oid"] for r in channels.virtual_card_audience(usage).collect()} == {"u2"}
    assert {r["oid"] for r in channels.qr_audience(usage, 5).collect()} == {"u1"}
    assert channels.virtual_card_audience(usage, 5).count() == 0


def test_broken_message_forms_a_customer_of_its_own(spark, usage_messages):
    decoded = decode.decode_payments(envelope(spark, usage_messages + [b"{broken"]))
    kept = channels.usage_matrix(decoded)
    means = channels.channel_means(kept).first()
    assert means["mean_chip"] == pytest.approx(2.5) and means["mean_mail_order"] == pytest.approx(10 / 6)
    assert {r["oid"] for r in channels.qr_audience(kept).collect()} == {"u1", "u3"}
    assert {r["oid"] for r in channels.virtual_card_audience(kept).collect()} == {"u2", "u3"}
    known = channels.usage_matrix(decoded, known_customers_only=True)
    assert {r["oid"] for r in channels.qr_audience(known).collect()} == {"u1"}


def test_all_channel_columns_exist_for_one_customer(spark):
    usage = channels.usage_matrix(decode.decode_payments(envelope(spark, payment("u1", 1000, 6))))
    assert usage.columns == schemas.USAGE_COLUMNS
    assert tuple(usage.first())[2:] == (6, 0, 0, 0)


def test_string_channel_code_counts_nowhere(spark):
    body = b'{"oid": "u9", "name": "N", "ptype": "1000"}'
    usage = channels.usage_matrix(decode.decode_payments(envelope(spark, [body])))
    assert tuple(usage.first()) == ("u9", "N", 0, 0, 0, 0)


def test_jobs_refuse_an_empty_topic(spark, tmp_path):
    empty = tmp_path / "topic"
    envelope(spark, [b"{}"]).limit(0).write.parquet(str(empty))
    store = DocumentStore(str(tmp_path / "store"))
    with pytest.raises(jobs.EmptySourceError):
        jobs.transfer_batch_report(spark, Topic("t", path=str(empty)), store, "2025-03-12")
    with pytest.raises(jobs.EmptySourceError):
        jobs.channel_segmentation(spark, Topic("p", path=str(empty)), store)
    assert not (tmp_path / "store").exists()


def test_batch_report_stores_both_results(spark, week_messages, tmp_path):
    topic_path = str(tmp_path / "topic")
    week_messages.write.parquet(topic_path)
    store = DocumentStore(str(tmp_path / "store"))
    jobs.transfer_batch_report(spark, Topic("t", path=topic_path), store, "2025-03-12")
    banks = {r["bank"]: r["total_volume"] for r in store.read(spark, jobs.BANK_VOLUME).collect()}
    assert banks[ZIRAAT] == pytest.approx(25050.25) and banks[VAKIF] is None and None in banks
    week = store.read(spark, jobs.LAST_WEEK_STATS).first()
    assert (week["total_volume"], week["txn_count"]) == (pytest.approx(25081.25), 5)


def test_plans_parse_once_without_python(spark, week_messages):
    decoded = decode.decode_transfers(week_messages)
    in_range = transfers.transfers_in_range(decoded, "2025-03-03", "2025-03-09")
    plan = in_range._jdf.queryExecution().executedPlan().toString()
    # One parse for every payload, and one each for those with number text or a bracket; the filter repeats none.
    assert plan.count("from_json(") == 3
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    usage = channels.usage_matrix(decode.decode_payments(week_messages))
    plan = usage._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_jobs_report_messages_read(spark, week_messages, usage_messages, tmp_path):
    topic_path = str(tmp_path / "transfers")
    week_messages.write.parquet(topic_path)
    summary = jobs.transfer_batch_report(spark, Topic("t", path=topic_path), DocumentStore(str(tmp_path / "a")),
                                         "2025-03-12")
    assert summary == {"messages": 9}
    payments_path = str(tmp_path / "payments")
    envelope(spark, usage_messages + [b"{broken"]).write.parquet(payments_path)
    summary = jobs.channel_segmentation(spark, Topic("p", path=payments_path), DocumentStore(str(tmp_path / "b")))
    assert summary == {"messages": len(usage_messages) + 1, "customers": 6}


def test_empty_topic_leaves_earlier_results(spark, week_messages, tmp_path):
    full, empty = str(tmp_path / "full"), str(tmp_path / "empty")
    week_messages.write.parquet(full)
    week_messages.limit(0).write.parquet(empty)
    store = DocumentStore(str(tmp_path / "store"))
    jobs.transfer_batch_report(spark, Topic("t", path=full), store, "2025-03-12")
    before = sorted(map(tuple, store.read(spark, jobs.BANK_VOLUME).collect()), key=repr)
    with pytest.raises(jobs.EmptySourceError):
        jobs.transfer_batch_report(spark, Topic("t", path=empty), store, "2025-03-12")
    assert sorted(map(tuple, store.read(spark, jobs.BANK_VOLUME).collect()), key=repr) == before
    assert store.read(spark, jobs.LAST_WEEK_STATS).first()["txn_count"] == 5


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_results_do_not_depend_on_session_time_zone(spark, week_messages, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        decoded = decode.decode_transfers(week_messages)
        week = transfers.week_totals(decoded, "2025-03-12").first()
        in_range = transfers.transfers_in_range(decoded, "2025-03-03", "2025-03-09").count()
        days = transfers.previous_week_bounds(decoded).orderBy("as_of").collect()
        micros = [r[0] for r in decoded.select(F.unix_micros("event_time")).orderBy("offset").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (week["total_volume"], week["txn_count"]) == (pytest.approx(25081.25), 5)
    assert in_range == 6
    assert [r["as_of"] for r in days] == [dt.date(2025, 3, d) for d in (2, 3, 5, 6, 9, 10)]
    assert micros[0] == (dt.datetime(2025, 3, 2, 23, 59, 59, tzinfo=UTC) - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)


@pytest.mark.parametrize("partitions", [None, 3])
def test_publishing_twice_continues_offsets(spark, week_messages, tmp_path, partitions):
    from ledgerline.sources.topics import read_topic

    records = jobs.decoded_objects(week_messages, decode.TRANSFER).repartition(2)
    topic = Topic("published", path=str(tmp_path / "topic"))
    jobs.publish_transfers(records, topic, partitions)
    jobs.publish_transfers(records, topic, partitions)
    back = read_topic(spark, topic)
    assert back.count() == 2 * records.count()
    assert back.where(F.col("key").isNotNull()).count() == 0
    offsets = back.groupBy("partition").agg(F.min("offset"), F.max("offset"), F.count(F.lit(1)), F.countDistinct("offset"))
    for _, low, high, n, distinct in offsets.collect():
        assert low == 0 and high == n - 1 and distinct == n
    again = decode.decode_transfers(back, keep=()).drop("partition", "offset")
    once = jobs.decoded_objects(week_messages, decode.TRANSFER)
    assert again.exceptAll(once.unionAll(once)).count() == 0


def test_money_totals_keep_huge_amounts(spark):
    from ledgerline.functions import money

    frame = spark.createDataFrame([("a", 1.005), ("a", 2.0), ("b", 1e300), ("b", 1.0), ("c", None)], "k string, v double")
    got = {r["k"]: r["t"] for r in frame.groupBy("k").agg(money.total("v").alias("t")).collect()}
    assert got["a"] == 3.005 and got["b"] == 1e300 and got["c"] is None


def test_top_senders_parse_once_and_share_the_aggregate(spark, week_messages):
    ranked = transfers.top_senders_per_bank(decode.decode_transfers(week_messages))
    ranked.collect()
    plan = ranked._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "WindowGroupLimit" in plan
    assert "ReusedExchange" in plan
    # One parse for every payload, and one each for those with number text or a bracket; the filter repeats none.
    assert plan.count("from_json(") == 3


def test_repeated_messages_same_without_broadcast(spark, week_messages):
    from ledgerline.operators import quality

    broadcast = sorted(map(tuple, quality.repeated_transfer_messages(week_messages).collect()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = sorted(map(tuple, quality.repeated_transfer_messages(week_messages).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert shuffled == broadcast
    assert [(r[1], r[2], r[4]) for r in broadcast] == [("t2", 2, 1)]


COLUMN_SETS = [["pid"], ["receiver_bank", "amount"], ["sender_oid", "amount"], ["event_time"], None]


@pytest.mark.parametrize("columns", COLUMN_SETS)
def test_a_payload_cut_anywhere_is_all_null(spark, columns):
    # A made-up transfer, cut at every byte.
    whole = (
        '{"pid":"p","timestamp":"2025-01-01T00:00:00Z","ptype":"E","account":{"oid":7,"name":"n","iban":"i"},'
        '"info":{"name":"m","iban":"j","bank":"b"},"balance":"12.5","btype":"TL"}'
    )
    cut = [(bytearray(whole[:i].encode()),) for i in range(len(whole))]
    extra = [(bytearray((whole + more).encode()),) for more in (" xyz", whole, ",", "]")]
    rows = spark.createDataFrame(cut + extra, "value binary")
    assert all(v is None for r in decode.parse(rows, decode.TRANSFER, columns, keep=()).collect() for v in r)
    good = spark.createDataFrame([(bytearray((whole + "  ").encode()),)], "value binary")
    assert all(v is not None for v in decode.parse(good, decode.TRANSFER, columns, keep=()).first())


def test_payloads_that_close_the_envelope_are_malformed(spark):
    # Made-up attempts to end the list or object that payloads are parsed in.
    values = ['{"pid":"a"}],"end":1,"x":[1', '{"pid":"a"}],"end":1}', '{"pid":"a"},"end":1,"x":{}', '{"pid":"a"}],"end":1,"items":[{"pid":"b"}', '[{"pid":"a"}]']
    good = ['{"pid":"a","x":[1,{"y":[]}]}', '{"pid":"a","note":"]}],"}', ' {"pid":"a"} ']
    frame = spark.createDataFrame([(bytearray(v.encode()),) for v in values + good], "value binary")
    rows = decode.parse(frame, decode.TRANSFER, ["pid"], keep=(), with_state=True).collect()
    assert [(r["pid"], r["payload_state"]) for r in rows] == [(None, decode.MALFORMED)] * len(values) + [("a", decode.OBJECT)] * len(good)


@pytest.mark.parametrize("number", ["25.50", "1e3", "12345678901234567.89", "-0.10", "7"])
def test_numbers_keep_their_text(spark, number):
    # Made-up payloads; the note holds text that looks like a field.
    value = '{"note":"a, \\"balance\\": 1.50, b","balance": %s ,"account":{"oid":%s}}' % (number, number)
    row = decode.parse(spark.createDataFrame([(bytearray(value.encode()),)], "value binary"), decode.TRANSFER, keep=()).first()
    assert (row["balance"], row["sender_oid"]) == (number, number)


def test_tiny_normal_and_huge_amounts_all_count(spark):
    from ledgerline.functions import money

    rows = [("tiny", 1e-12), ("tiny", 2e-12), ("mixed", 1e20), ("mixed", 0.5), ("mixed", 1e-12), ("none", None)]
    frame = spark.createDataFrame(rows, "k string, v double").repartition(3)
    got = {r["k"]: r["t"] for r in frame.groupBy("k").agg(money.total("v").alias("t")).collect()}
    assert got["tiny"] == pytest.approx(3e-12) and got["mixed"] == 1e20 and got["none"] is None


def test_discovered_matrix_has_a_column_for_every_code(spark):
    from ledgerline.operators import channels

    payments = spark.range(1001).selectExpr("'c' as oid", "'n' as name", "cast(id as int) as ptype")
    assert len(channels.discovered_usage_matrix(payments).columns) == 1003


def test_both_hours_at_the_end_of_summer_time_survive_encoding(spark):
    from ledgerline.functions import encoding

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        rows = spark.sql("select timestamp_seconds(1761438600 + 3600 * id) as event_time from range(3)")
        empty = {c: F.lit(None).cast("string") for c in ("pid", "oid", "name", "balance", "btype", "ptype")}
        sent = rows.withColumns(empty).select("event_time", encoding.payment_message().alias("value"))
        back = decode.parse(sent, decode.PAYMENT, ["event_time"], keep=("event_time",)).toDF("sent", "back")
        assert back.filter("sent = back").count() == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_csv_export_and_load_keep_awkward_text(spark, tmp_path):
    from ledgerline.sources.warehouse import RelationalTable, export_csv

    # Made-up warehouse rows with awkward text for this test only.
    awkward = ['say "hi", then go', "line one\nline two", "  padded  ", "Işıkdere Bankası", "", None, "x" * 5000]
    rows = [tuple(awkward[(i + j) % len(awkward)] for j in range(11)) for i in range(len(awkward))]
    frame = spark.createDataFrame(rows, schemas.WAREHOUSE)
    path = str(tmp_path / "export")
    export_csv(frame, path, schemas.WAREHOUSE_COLUMNS)
    text = "".join(p.read_text(encoding="utf-8") for p in sorted((tmp_path / "export").glob("part-*.csv")))
    assert '"say ""hi"", then go"' in text
    table = RelationalTable("awkward", path=str(tmp_path / "table"))
    jobs.load_warehouse_csv(spark, path, table)
    back = table.read(spark)

    def blank_to_null(t):
        return tuple(None if v == "" else v for v in t)

    assert sorted(map(blank_to_null, map(tuple, back.collect())), key=repr) == sorted(map(blank_to_null, rows), key=repr)


def test_connector_paths_ask_spark_for_their_sources(spark, tmp_path):
    from ledgerline.sources.topics import read_topic, read_topic_stream
    from ledgerline.sources.warehouse import RelationalTable

    # Neither the Kafka nor the MongoDB source is installed here, and no JDBC driver
    # is either: each call fails when Spark looks up the source, before any connection.
    kafka = Topic("fund-transfers", bootstrap_servers="broker.invalid:9092")
    with pytest.raises(Exception, match="(?i)kafka"):
        read_topic(spark, kafka).schema
    with pytest.raises(Exception, match="(?i)kafka"):
        read_topic_stream(spark, kafka, max_offsets_per_trigger=1000).schema
    with pytest.raises(Exception, match="(?i)mongodb"):
        DocumentStore(format="mongodb", options={"database": "bank"}).read(spark, "bank_volume").schema
    with pytest.raises(Exception, match="(?i)driver"):
        RelationalTable("dwh_transfers", jdbc_url="jdbc:postgresql://db.invalid/bank").read(spark).schema
    with pytest.raises(ValueError):
        read_topic(spark, kafka, starting_offsets="latest")
