"""Money flows, timelines and live alerts against plain Python over whole tables, and in many micro-batches."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import itertools
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import model
from ledgerline import launch
from ledgerline.operators import flows, influence
from ledgerline.plans import jobs, reports
from ledgerline.sources.documents import DocumentStore
from ledgerline.sources.topics import Topic, read_topic_stream
from ledgerline.streaming import alerts, live
from ledgerline.streaming import reports as live_reports
from ledgerline.workspace import materialize

DAY = dt.timedelta(days=1)
WEEK = 7 * DAY


@pytest.fixture(scope="module")
def sent(folder):
    return [{**m, **row} for m, row in zip(model.rows(folder, "transfer_messages"), model.transfers(folder), strict=True) for m in [renamed(m)]]


@pytest.fixture(scope="module")
def paid(folder):
    return [{**m, **row} for m, row in zip(model.rows(folder, "payment_messages"), model.payments(folder), strict=True) for m in [renamed(m)]]


def renamed(message):
    return {"appended": utc(message["timestamp"]), "value": message["value"], "topic": message["topic"]}


def utc(time):
    return time if time is None or time.tzinfo else time.replace(tzinfo=model.UTC)


def collected(frame):
    """Rows as tuples with times as microseconds."""
    times = {name for name, kind in frame.dtypes if kind.startswith("timestamp")}
    return [tuple(r) for r in frame.select(*[F.unix_micros(c) if c in times else F.col(c) for c in frame.columns]).collect()]


def micros(time):
    return None if time is None else (time - dt.datetime(1970, 1, 1, tzinfo=model.UTC)) // dt.timedelta(microseconds=1)


def ordered(rows):
    return sorted(rows, key=lambda r: [(v is None, v) for v in r])


def assert_same(found, wanted):
    found, wanted = ordered(found), ordered(wanted)
    assert len(found) == len(wanted)
    for one, other in zip(found, wanted, strict=True):
        for a, b in zip(one, other, strict=True):
            assert a == (pytest.approx(b, rel=1e-9) if isinstance(b, float) else b), (one, other)


def spaceless(iban):
    return None if iban is None else iban.replace(" ", "")


def circles(messages):
    """Every chain is walked step by step."""
    known = [m for m in messages if None not in (m["event_time"], m["sender_oid"], m["sender_iban"], m["receiver_iban"])]
    owners, by_sender = defaultdict(set), defaultdict(list)
    for m in known:
        owners[spaceless(m["sender_iban"])].add(m["sender_oid"])
        by_sender[m["sender_oid"]].append(m)
    for start in known:
        account, home = spaceless(start["receiver_iban"]), start["sender_oid"]
        if home in owners[account]:
            continue
        ends, reached = [], {(account, start["event_time"])}
        for hops in range(2, 6):
            following = set()
            for at, time in reached:
                for m in (m for owner in owners[at] for m in by_sender[owner]):
                    if time < m["event_time"] <= start["event_time"] + WEEK:
                        to = spaceless(m["receiver_iban"])
                        following.add((to, m["event_time"]))
                        if home in owners[to]:
                            ends.append((hops, m["event_time"]))
            reached = following
        if ends:
            yield (start["partition"], start["offset"], home, micros(start["event_time"]), start["amount"], min(ends)[0], micros(min(e[1] for e in ends)))


def test_circular_transfers(spark, folder, sent):
    assert_same(collected(reports.circular_transfers(spark, folder)), circles(sent))


def test_circles_among_few_busy_customers(spark):
    import random

    rng, names = random.Random(5), "abcdefghijklmnopqrst"
    start = dt.datetime(2025, 1, 1, tzinfo=model.UTC)
    # Made-up transfers: few customers, one of them in most transfers, shared and own accounts, equal times.
    messages = []
    for i in range(400):
        sender = rng.choice(["hub", "hub", *names])
        account = "shared" if sender in "ab" and i % 3 == 0 else f"{sender} {i % 2}"
        receiver = rng.choice(["hub 0", "shared", "outside", *(f"{c} {n}" for c in names for n in (0, 1))])
        time = start + dt.timedelta(hours=rng.randrange(4800))
        messages.append({"partition": 0, "offset": i, "sender_oid": sender, "sender_iban": account, "receiver_iban": receiver, "event_time": time, "amount": 1.0 * i})
    for size, step in itertools.product(range(2, 8), range(7)):
        place = {"partition": size, "offset": step, "event_time": start + dt.timedelta(hours=30 * step), "amount": None}
        names = {"sender_oid": f"{size}/{step % size}", "sender_iban": f"{size} {step % size}", "receiver_iban": f" {size}{(step + 1) % size} "}
        messages.append({k: (place | names)[k] for k in messages[0]})
    schema = "partition int, offset long, sender_oid string, sender_iban string, receiver_iban string, event_time timestamp, amount double"
    frame = spark.createDataFrame([tuple(m.values()) for m in messages], schema)
    wanted = list(circles(messages))
    assert {w[5] for w in wanted} == {2, 3, 4, 5}
    assert_same(collected(flows.circular_transfers(frame)), wanted)
    assert flows.circular_transfers(frame.limit(0)).count() == 0


def test_a_busy_customers_transfers_are_not_paired(spark, monkeypatch):
    start, size, stored = dt.datetime(2025, 1, 1, tzinfo=model.UTC), 600, []
    # Made-up transfers: every customer pays the hub, which later pays each of them.
    there = [(0, i, f"c{i}", f"c{i}", "hub", start + dt.timedelta(minutes=i), 1.0) for i in range(size)]
    back = [(1, i, "hub", "hub", f"c{i}", start + dt.timedelta(minutes=size + i), 1.0) for i in range(size)]
    schema = "partition int, offset long, sender_oid string, sender_iban string, receiver_iban string, event_time timestamp, amount double"

    def counted(frame, purpose, materialize=flows.materialize):
        stored.append(materialize(frame, purpose))
        return stored[-1]

    monkeypatch.setattr(flows, "materialize", counted)
    found = collected(flows.circular_transfers(spark.createDataFrame(there + back, schema)))
    assert_same(found, [(0, i, f"c{i}", micros(m[5]), 1.0, 2, micros(back[i][5])) for i, m in enumerate(there)])
    assert max(table.count() for table in stored) <= 2 * size


def test_payments_with_last_incoming(spark, folder, sent, paid):
    accounts, received = defaultdict(set), defaultdict(list)
    for m in sent:
        if m["sender_oid"] is not None and m["sender_iban"] is not None:
            accounts[m["sender_oid"]].add(spaceless(m["sender_iban"]))
        if m["event_time"] is not None:
            received[spaceless(m["receiver_iban"])].append((m["event_time"], m["partition"], m["offset"], m["amount"]))
    wanted = []
    for p in paid:
        before = [t for a in accounts.get(p["oid"], ()) for t in received[a] if p["event_time"] is not None and t[0] <= p["event_time"]]
        time, *place = max(before, key=lambda t: t[:3], default=(None,) * 4)
        wanted.append((p["partition"], p["offset"], p["oid"], micros(p["event_time"]), *place[:2], micros(time), place[2]))
    assert_same(collected(reports.payments_with_last_incoming(spark, folder)), wanted)


def test_customer_activity_periods(spark, folder, sent, paid):
    by_customer = defaultdict(list)
    for kind, messages, name in (("t", sent, "sender_oid"), ("p", paid, "oid")):
        for m in messages:
            if m[name] is not None and m["event_time"] is not None:
                by_customer[m[name]].append((m["event_time"], kind))
    wanted = []
    for oid, events in by_customer.items():
        periods = []
        for time, kind in sorted(events):
            if not periods or time - periods[-1][-1][0] > 30 * DAY:
                periods.append([])
            periods[-1].append((time, kind))
        for p in periods:
            kinds = Counter(kind for _, kind in p)
            wanted.append((oid, micros(p[0][0]), micros(p[-1][0]), kinds["t"], kinds["p"]))
    assert_same(collected(reports.customer_activity_periods(spark, folder)), wanted)


def test_customer_name_history(spark, folder, sent, paid):
    named = defaultdict(dict)
    for messages, oid, name in ((sent, "sender_oid", "sender_name"), (paid, "oid", "name")):
        for m in messages:
            if None not in (m[oid], m[name], m["event_time"]):
                place = (m["appended"], m["topic"], m["partition"], m["offset"])
                known = named[m[oid]]
                known[m["event_time"]] = max(known.get(m["event_time"], (place, m[name])), (place, m[name]))
    wanted = []
    for oid, known in named.items():
        runs = [(name, next(run)[0]) for name, run in itertools.groupby(sorted(known.items()), key=lambda k: k[1][1])]
        ends = [start for _, start in runs[1:]] + [None]
        wanted += [(oid, name, micros(start), micros(end)) for (name, start), end in zip(runs, ends, strict=True)]
    assert_same(collected(reports.customer_name_history(spark, folder)), wanted)


def test_channel_take_up_orders(spark, folder, paid):
    firsts = defaultdict(dict)
    for p in paid:
        if p["oid"] is not None and p["event_time"] is not None and p["ptype"] in model.CHANNELS:
            channel = model.CHANNELS[p["ptype"]]
            firsts[p["oid"]][channel] = min(p["event_time"], firsts[p["oid"]].get(channel, p["event_time"]))
    count = Counter()
    for taken in firsts.values():
        for order in (o for n in (2, 3, 4) for o in itertools.permutations(taken, n)):
            gaps = [taken[b] - taken[a] for a, b in zip(order, order[1:], strict=False)]
            count[">".join(order)] += all(dt.timedelta(0) < g <= 90 * DAY for g in gaps)
    wanted = [(order, n, n / len(firsts)) for order, n in count.items() if n]
    assert wanted
    assert_same(collected(reports.channel_take_up_orders(spark, folder)), wanted)


def timely(m):
    return m["event_time"] is not None and dt.timedelta(0) <= m["appended"] - m["event_time"] <= 14 * DAY


def bursts(messages):
    by_sender = defaultdict(set)
    for m in messages:
        if m["sender_oid"] is not None and timely(m):
            by_sender[m["sender_oid"]].add((m["event_time"], m["amount"], m["value"]))
    for sender, events in by_sender.items():
        for time in {e[0] for e in events}:
            amounts = [e[1] for e in events if time - DAY < e[0] <= time]
            if len(amounts) >= 5:
                yield sender, micros(time), len(amounts), model.fsum(amounts)


def matches(payments, messages):
    by_sender = defaultdict(list)
    for m in messages:
        if timely(m):
            by_sender[m["sender_oid"]].append(m)
    for p in payments:
        if p["oid"] is not None and timely(p):
            amounts = [m["amount"] for m in by_sender[p["oid"]] if p["event_time"] <= m["event_time"] < p["event_time"] + DAY]
            if amounts:
                yield p["partition"], p["offset"], p["oid"], micros(p["event_time"]), len(amounts), model.fsum(amounts)


def newest_totals(messages):
    newest = {}
    for m in messages:
        if m["pid"] is not None:
            version = ((m["appended"], m["partition"], m["offset"]), m["receiver_bank"], m["amount"])
            newest[m["pid"]] = max(newest.get(m["pid"], version), version, key=lambda v: v[0])
    banks = defaultdict(list)
    for _, bank, amount in newest.values():
        banks[bank].append(amount)
    return [(bank, model.fsum(amounts), len(amounts)) for bank, amounts in banks.items()]


def test_live_reports(spark, folder, sent, paid):
    wanted = list(bursts(sent))
    assert wanted
    assert_same(collected(live_reports.live_sender_bursts(spark, folder)), wanted)
    wanted = list(matches(paid, sent))
    assert wanted
    assert_same(collected(live_reports.live_payment_transfer_match(spark, folder)), wanted)
    assert_same(collected(live_reports.live_corrected_bank_totals(spark, folder)), newest_totals(sent))


def staged(spark, folder, table, path, pieces):
    """A topic whose files hold consecutive stretches of append time, and a repeated file at the end."""
    messages = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    low, high = messages.select(F.unix_seconds(F.min("timestamp")), F.unix_seconds(F.max("timestamp"))).first()
    piece = F.least(F.floor((F.unix_seconds("timestamp") - low) * pieces / (high - low + 1)), F.lit(pieces - 1))
    for i in range(pieces):
        messages.where(piece == i).coalesce(1).write.mode("append").parquet(path)
    return Topic(table, path=path)


def test_alerts_do_not_depend_on_micro_batches(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    transfers = staged(spark, folder, "transfer_messages", f"{scratch}/transfers", 5)
    payments = staged(spark, folder, "payment_messages", f"{scratch}/payments", 3)
    store = DocumentStore(f"{scratch}/store")
    read = lambda topic: read_topic_stream(spark, topic, max_files_per_trigger=1)
    options = {"available_now": True, "state_partitions": 2}
    queries = [
        live.start_keyed(alerts.sender_days(read(transfers)), store, "bursts", ["sender_oid", "event_time"], f"{scratch}/b",
                         transform=alerts.sender_bursts, **options),
        live.start_keyed(alerts.customer_days(read(payments), read(transfers)), store, "matches", ["partition", "offset"], f"{scratch}/m",
                         transform=alerts.matched_payments, **options),
        live.start_corrected_totals(read(transfers), store, "totals", f"{scratch}/t", **options),
    ]
    for query in queries:
        query.awaitTermination()
        assert query.exception() is None and len([p for p in query.recentProgress if p["numInputRows"] > 0]) >= 5
    # Days that the watermark has passed are gone from the state.
    assert sum(s["numRowsRemoved"] for p in queries[0].recentProgress for s in p["stateOperators"]) > 0
    for name, report in (("bursts", live_reports.live_sender_bursts), ("matches", live_reports.live_payment_transfer_match),
                         ("totals", live_reports.live_corrected_bank_totals)):
        assert_same(collected(store.read(spark, name)), collected(report(spark, folder)))


def test_corrections_move_transfers_between_banks(spark, scratch):
    path = f"{scratch}/topic"
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    store = DocumentStore(f"{scratch}/store")
    # Made-up messages: a correction, an older message that comes late, and one that empties a bank.
    steps = [
        ([("a", "X", "1e999", 5), ("b", "X", "2.50", 5), ("c", "Y", "1,5", 5)], {"X": (float("inf"), 2), "Y": (None, 1)}),
        ([("a", "X", "7", 6), ("b", "Z", "9", 4)], {"X": (9.5, 2), "Y": (None, 1)}),
        ([("c", "X", "0.25", 6), ("a", "Z", "7", 7)], {"X": (2.75, 2), "Z": (7.0, 1)}),
    ]
    for number, (messages, wanted) in enumerate(steps):
        rows = [
            (None, bytearray(f'{{"pid":"{pid}","info":{{"bank":"{bank}"}},"balance":"{amount}"}}'.encode()), "t", number, i, dt.datetime(2025, 1, day), 0)
            for i, (pid, bank, amount, day) in enumerate(messages)
        ]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
        stream = read_topic_stream(spark, Topic("t", path=path))
        live.start_corrected_totals(stream, store, "totals", f"{scratch}/cp", available_now=True, state_partitions=2).awaitTermination()
        assert {r["bank"]: (r["total_volume"], r["txn_count"]) for r in store.read(spark, "totals").collect()} == wanted


def test_account_influence(spark, folder, sent):
    shares, payloads = defaultdict(Counter), set()
    for m in sent:
        source, target, amount = spaceless(m["sender_iban"]), spaceless(m["receiver_iban"]), m["amount"]
        if None not in (source, target, amount) and source != target and 0 < amount < float("inf") and m["value"] not in payloads:
            payloads.add(m["value"])
            shares[source][target] += amount
    names = {*shares, *(t for targets in shares.values() for t in targets)}
    wanted = dict.fromkeys(names, 1 / len(names))
    for _ in range(150):
        idle = sum(v for name, v in wanted.items() if name not in shares)
        following = dict.fromkeys(names, (0.15 + 0.85 * idle) / len(names))
        for source, targets in shares.items():
            for target, amount in targets.items():
                following[target] += 0.85 * wanted[source] * amount / targets.total()
        wanted = following
    found = dict(collected(reports.account_influence(spark, folder)))
    assert found.keys() == wanted.keys() and sum(found.values()) == pytest.approx(1)
    assert all(found[name] == pytest.approx(value, rel=5e-4) for name, value in wanted.items())


def test_only_senders_are_ranked_again_and_again(spark, monkeypatch):
    stored = defaultdict(list)

    def counted(frame, purpose, materialize=influence.materialize):
        stored[purpose].append(materialize(frame, purpose))
        return stored[purpose][-1]

    monkeypatch.setattr(influence, "materialize", counted)
    # Made-up transfers: two accounts pay each other, and one of them pays many that send nothing.
    rows = [("a", "b", 50.0, b"1"), ("b", "a", 50.0, b"2"), *(("a", f"c{i}", 1.0, f"c{i}".encode()) for i in range(50))]
    found = dict(collected(influence.account_influence(spark.createDataFrame(rows, "sender_iban string, receiver_iban string, amount double, value binary"))))
    # a = 1 + 0.85 b and b = 1 + 0.85 a / 2; each c = 1 + 0.85 a / 100
    a = 1.85 / (1 - 0.85**2 / 2)
    wanted = {"a": a, "b": 1 + 0.425 * a, **{f"c{i}": 1 + 0.0085 * a for i in range(50)}}
    assert found == {name: pytest.approx(value / sum(wanted.values()), rel=5e-4) for name, value in wanted.items()}
    repeated = [table for tables in stored.values() if len(tables) > 1 for table in tables]
    assert repeated and all(table.count() == 2 for table in repeated)


def test_stored_steps_leave_no_shuffle_files(spark, scratch):
    blocks = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def shuffle_files():
        return {name for name in blocks.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffle_files()
    grouped = spark.range(10_000).groupBy((F.col("id") % 100).alias("key")).count()
    materialize(grouped)
    DocumentStore(scratch).replace(grouped, "grouped")
    assert shuffle_files() <= before
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


def test_fraud_cases_count_stored_findings(spark, folder, sent):
    found = {r["sender_oid"]: r for r in reports.fraud_case_report(spark, folder).collect()}
    unusual = Counter(r["sender_oid"] for r in reports.unusual_sender_days(spark, folder).collect())
    for column, wanted in (("returned_transfers", Counter(c[2] for c in circles(sent))), ("burst_alerts", Counter(b[0] for b in bursts(sent))), ("unusual_days", unusual)):
        assert {oid: r[column] for oid, r in found.items() if r[column]} == wanted
    assert all(sum(r[1:]) for r in found.values())


def test_masked_copy(spark, folder, sent, scratch):
    key = b"made up for this test, longer than one block of the hash function is"
    found = {(r["partition"], r["offset"]): r for r in reports.masked_transfers(spark, folder, key).collect()}

    def mask(kind, value):
        return None if value is None else f"{kind}-" + hmac.new(key, f"{kind}:{value}".encode(), hashlib.sha256).hexdigest()

    assert len(found) == len(sent)
    for m in sent:
        r = found[m["partition"], m["offset"]]
        assert (r["sender_oid"], r["sender_name"], r["receiver_name"]) == (mask("customer", m["sender_oid"]), mask("name", m["sender_name"]), mask("name", m["receiver_name"]))
        assert r["sender_iban"] == mask("account", spaceless(m["sender_iban"])) and r["receiver_iban"] == mask("account", spaceless(m["receiver_iban"]))
        assert (r["ptype"], r["receiver_bank"], r["btype"], r["amount"]) == (m["ptype"], m["receiver_bank"], m["btype"], m["amount"])


def test_jobs_start_by_command(spark, folder, scratch):
    found = {(r["job"], r["result"]): r["row_count"] for r in launch.jobs_from_command_line(spark, folder).collect()}
    assert list(found) == [(job, result) for job, results in launch.RESULTS.items() for result in results]
    assert found["transfer_batch_report", "bank_volume"] == found["live_bank_totals", "live_bank_totals"] == reports.bank_volume(spark, folder).count()
    assert found["transfer_batch_report", "last_week_stats"] == 1
    assert found["channel_segmentation_job", "qr_audience"] == reports.qr_audience(spark, folder).count()
    assert found["warehouse_migration", "warehouse_transfers"] == len(model.rows(folder, "dwh_transfers"))
    spark.read.parquet(f"{folder}/payment_messages.parquet").limit(0).write.parquet(f"{scratch}/empty")
    with pytest.raises(jobs.EmptySourceError):
        launch.main(["channel_segmentation_job", "--topic", f"{scratch}/empty", "--store", f"{scratch}/store"])
    with pytest.raises(SystemExit):
        launch.main(["live_bank_totals", "--topic", f"{scratch}/empty", "--store", f"{scratch}/store"])
