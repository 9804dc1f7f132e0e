"""Every batch report over whole tables, compared with the brute-force model."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import reports

import model

TRANSFER_TEXT = [
    "pid", "ptype", "sender_oid", "sender_name", "sender_iban",
    "receiver_name", "receiver_iban", "receiver_bank", "balance", "btype",
]
PAYMENT_TEXT = ["pid", "oid", "name", "balance", "btype", "ptype"]


@pytest.fixture(scope="module")
def modelled(folder):
    return {"transfers": model.transfers(folder), "payments": model.payments(folder), "folder": folder}


def micros(t):
    if t is None:
        return None
    return int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)


def keyed(df, key, cols):
    out = {}
    for r in df.collect():
        k = tuple(r[c] for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = {c: r[c] for c in cols}
    return out


def with_micros(df):
    return df.withColumn("event_time", F.unix_micros("event_time"))


def test_decode_transfers(spark, modelled):
    got = keyed(with_micros(reports.decode_transfers(spark, modelled["folder"])), ["partition", "offset"],
                TRANSFER_TEXT + ["event_time", "amount"])
    want = modelled["transfers"]
    assert len(got) == len(want)
    for m in want:
        g = got[(m["partition"], m["offset"])]
        for c in TRANSFER_TEXT:
            assert g[c] == m[c], (c, m["partition"], m["offset"], g[c], m[c])
        assert g["event_time"] == micros(m["event_time"]), (m["partition"], m["offset"])
        assert g["amount"] == m["amount"]


def test_decode_payments(spark, modelled):
    got = keyed(with_micros(reports.decode_payments(spark, modelled["folder"])), ["partition", "offset"],
                PAYMENT_TEXT + ["event_time", "amount"])
    want = modelled["payments"]
    assert len(got) == len(want)
    for m in want:
        g = got[(m["partition"], m["offset"])]
        for c in PAYMENT_TEXT:
            assert g[c] == m[c], (c, m["partition"], m["offset"], g[c], m[c])
        assert g["event_time"] == micros(m["event_time"]), (m["partition"], m["offset"])
        assert g["amount"] == m["amount"]


def test_flatten_transfers(spark, modelled):
    cols = ["timestamp"] + TRANSFER_TEXT
    got = keyed(reports.flatten_transfers(spark, modelled["folder"]), ["partition", "offset"], cols)
    want = [m for m in modelled["transfers"] if m["state"] == "object"]
    assert len(got) == len(want)
    for m in want:
        assert got[(m["partition"], m["offset"])] == {c: m[c] for c in cols}


def test_input_counts(spark, modelled):
    got = reports.transfer_input_counts(spark, modelled["folder"]).collect()[0].asDict()
    assert got == model.input_counts(modelled["transfers"])
    got = reports.payment_input_counts(spark, modelled["folder"]).collect()[0].asDict()
    assert got == model.input_counts(modelled["payments"], extra=("ptype",))


def _transfer_reason(m):
    if m["state"] != "object":
        return m["state"]
    for reason, col in [("no_pid", "pid"), ("bad_time", "event_time"), ("bad_amount", "amount"),
                        ("no_bank", "receiver_bank")]:
        if m[col] is None:
            return reason
    return None


def test_transfer_rejects(spark, modelled):
    raw = {(r["partition"], r["offset"]): r["value"] for r in model.rows(modelled["folder"], "transfer_messages")}
    got = keyed(reports.transfer_rejects(spark, modelled["folder"]), ["partition", "offset"], ["reason", "raw_value"])
    want = {(m["partition"], m["offset"]): _transfer_reason(m) for m in modelled["transfers"]}
    want = {k: v for k, v in want.items() if v}
    assert {k: v["reason"] for k, v in got.items()} == want
    for k, v in got.items():
        assert (bytes(v["raw_value"]) if v["raw_value"] is not None else None) == raw[k]


def test_payment_rejects(spark, modelled):
    codes = {r["code"] for r in model.rows(modelled["folder"], "payment_channels")}
    want = {}
    for m in modelled["payments"]:
        reason = m["state"] if m["state"] != "object" else None
        if reason is None:
            for name, failed in [("no_customer", m["oid"] is None), ("bad_channel", m["ptype"] not in codes),
                                 ("bad_time", m["event_time"] is None), ("bad_amount", m["amount"] is None)]:
                if failed:
                    reason = name
                    break
        if reason:
            want[(m["partition"], m["offset"])] = reason
    got = keyed(reports.payment_rejects(spark, modelled["folder"]), ["partition", "offset"], ["reason"])
    assert {k: v["reason"] for k, v in got.items()} == want


def test_bank_volume_and_top_banks(spark, modelled):
    want = model.bank_totals(modelled["transfers"])
    rows = reports.bank_volume(spark, modelled["folder"]).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert close(r["total_volume"], want[r["bank"]][0]), r
    vols = [r["total_volume"] for r in rows]
    non_null = [v for v in vols if v is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert vols[: len(non_null)] == non_null
    order = sorted(want.items(), key=lambda kv: (kv[1][0] is None, -(kv[1][0] or 0), kv[0] is None, kv[0] or ""))
    top = reports.top_banks(spark, modelled["folder"]).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert [r["bank"] for r in top] == [b for b, _ in order[:3]]


def test_bank_volume_by_transfer_type(spark, modelled):
    groups = {}
    for m in modelled["transfers"]:
        groups.setdefault((m["receiver_bank"], m["ptype"]), []).append(m)
    got = keyed(reports.bank_volume_by_transfer_type(spark, modelled["folder"]), ["bank", "ptype"],
                ["total_volume", "txn_count"])
    assert set(got) == set(groups)
    for k, rs in groups.items():
        assert close(got[k]["total_volume"], model.fsum(r["amount"] for r in rs))
        assert got[k]["txn_count"] == sum(r["pid"] is not None for r in rs)


def test_weeks_and_ranges(spark, modelled):
    ts = modelled["transfers"]
    monday, sunday = model.previous_week(dt.date(2025, 6, 18))
    week = [m for m in ts if m["event_time"] and monday <= model.utc_day(m["event_time"]) <= sunday]
    got = reports.last_week_stats(spark, modelled["folder"]).collect()[0]
    assert close(got["total_volume"], model.fsum(m["amount"] for m in week))
    assert got["txn_count"] == sum(m["pid"] is not None for m in week)

    in_range = {(m["partition"], m["offset"]) for m in ts
                if m["event_time"] and dt.date(2025, 3, 3) <= model.utc_day(m["event_time"]) <= dt.date(2025, 3, 9)}
    got = {(r["partition"], r["offset"]) for r in reports.transfers_in_range(spark, modelled["folder"]).collect()}
    assert got == in_range

    days = {model.utc_day(m["event_time"]) for m in ts if m["event_time"]}
    got = {r["as_of"]: (r["week_start"], r["week_end"]) for r in reports.previous_week_bounds(spark, modelled["folder"]).collect()}
    assert got == {d: model.previous_week(d) for d in days}

    weeks = {}
    for m in ts:
        d = model.utc_day(m["event_time"])
        if d and d.year == 2025 and d.month == 3:
            weeks.setdefault(d - dt.timedelta(days=d.weekday()), []).append(m)
    got = keyed(reports.weekly_stats_for_month(spark, modelled["folder"]), ["week_start"], ["total_volume", "txn_count"])
    assert set(got) == {(w,) for w in weeks}
    for w, rs in weeks.items():
        assert close(got[(w,)]["total_volume"], model.fsum(r["amount"] for r in rs))
        assert got[(w,)]["txn_count"] == sum(r["pid"] is not None for r in rs)


def test_usage_and_audiences(spark, modelled):
    matrix = model.usage(modelled["payments"])
    got = keyed(reports.channel_usage(spark, modelled["folder"]), ["oid", "name"],
                ["chip", "qr", "mail_order", "virtual_card"])
    assert {k: tuple(v.values()) for k, v in got.items()} == matrix
    known = model.usage(modelled["payments"], known_only=True)
    got = keyed(reports.channel_usage_known_customers(spark, modelled["folder"]), ["oid", "name"],
                ["chip", "qr", "mail_order", "virtual_card"])
    assert {k: tuple(v.values()) for k, v in got.items()} == known

    mean_chip = sum(v[0] for v in matrix.values()) / len(matrix)
    mean_mail = sum(v[2] for v in matrix.values()) / len(matrix)
    means = reports.channel_means(spark, modelled["folder"]).collect()[0]
    assert close(means["mean_chip"], mean_chip) and close(means["mean_mail_order"], mean_mail)

    def keys(df):
        return {(r["oid"], r["name"]) for r in df.collect()}

    folder = modelled["folder"]
    assert keys(reports.qr_audience(spark, folder)) == {k for k, v in matrix.items() if v[0] > mean_chip and v[1] == 0}
    assert keys(reports.virtual_card_audience(spark, folder)) == {
        k for k, v in matrix.items() if v[2] > mean_mail and v[3] == 0}
    assert keys(reports.qr_candidates_fixed(spark, folder)) == {k for k, v in matrix.items() if v[0] > 5 and v[1] == 0}
    assert keys(reports.virtual_card_candidates_fixed(spark, folder)) == {
        k for k, v in matrix.items() if v[2] > 5 and v[3] == 0}

    flagged = keyed(reports.channel_segmentation_job(spark, folder), ["oid", "name"],
                    ["chip", "qr", "mail_order", "virtual_card", "in_qr_audience", "in_virtual_card_audience"])
    assert set(flagged) == set(matrix)
    for k, v in matrix.items():
        f = flagged[k]
        assert (f["chip"], f["qr"], f["mail_order"], f["virtual_card"]) == v
        assert f["in_qr_audience"] == (v[0] > mean_chip and v[1] == 0)
        assert f["in_virtual_card_audience"] == (v[2] > mean_mail and v[3] == 0)


def test_successor_audiences(spark, modelled):
    catalogue = model.rows(modelled["folder"], "payment_channels")
    names = {r["code"]: r["channel"] for r in catalogue}
    per = {}
    for m in modelled["payments"]:
        per.setdefault((m["oid"], m["name"]), Counter())[m["ptype"]] += 1
    want = set()
    for rule in catalogue:
        if rule["successor_code"] is None:
            continue
        mean = sum(c[rule["code"]] for c in per.values()) / len(per)
        for k, c in per.items():
            if c[rule["code"]] > mean and c[rule["successor_code"]] == 0:
                want.add((rule["channel"], names[rule["successor_code"]], *k, c[rule["code"]]))
    got = {tuple(r) for r in reports.successor_audiences(spark, modelled["folder"]).collect()}
    assert got == want


def test_payment_volume_and_discovery(spark, modelled):
    catalogue = {r["code"]: r["channel"] for r in model.rows(modelled["folder"], "payment_channels")}
    groups = {}
    for m in modelled["payments"]:
        groups.setdefault((m["ptype"], m["btype"]), []).append(m)
    got = keyed(reports.payment_volume_by_channel_currency(spark, modelled["folder"]), ["ptype", "btype"],
                ["channel", "payments", "total_amount"])
    assert set(got) == set(groups)
    for (code, cur), rs in groups.items():
        g = got[(code, cur)]
        assert g["channel"] == catalogue.get(code)
        assert g["payments"] == len(rs)
        assert close(g["total_amount"], model.fsum(r["amount"] for r in rs))

    discovered = reports.channel_usage_discovered(spark, modelled["folder"]).collect()
    per = {}
    for m in modelled["payments"]:
        per.setdefault((m["oid"], m["name"]), Counter())[m["ptype"]] += 1
    assert len(discovered) == len(per)
    for r in discovered:
        counts = per[(r["oid"], r["name"])]
        for col, val in r.asDict().items():
            if col in ("oid", "name"):
                continue
            assert val == counts[None if col == "null" else int(col)]


def test_approximations(spark, modelled):
    senders = {}
    amounts = {}
    for m in modelled["transfers"]:
        senders.setdefault(m["receiver_bank"], set())
        if m["sender_oid"] is not None:
            senders[m["receiver_bank"]].add(m["sender_oid"])
        if m["amount"] is not None:
            amounts.setdefault(m["receiver_bank"], []).append(m["amount"])
    got = keyed(reports.approx_distinct_senders_per_bank(spark, modelled["folder"]), ["bank"], ["distinct_senders"])
    assert set(got) == {(b,) for b in senders}
    for b, s in senders.items():
        assert abs(got[(b,)]["distinct_senders"] - len(s)) <= 0.05 * len(s)

    got = keyed(reports.approx_amount_quantiles_per_bank(spark, modelled["folder"]), ["bank"], ["p50", "p90", "p99"])
    assert set(got) == {(b,) for b in amounts}
    for b, vals in amounts.items():
        vals = sorted(vals)
        for col, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            exact = vals[max(0, math.ceil(q * len(vals)) - 1)]
            assert abs(got[(b,)][col] - exact) <= 0.05 * abs(exact), (b, col)

    customers = {}
    for m in modelled["payments"]:
        if m["ptype"] is not None:
            customers.setdefault(m["ptype"], set())
            if m["oid"] is not None:
                customers[m["ptype"]].add(m["oid"])
    got = keyed(reports.approx_channel_customers(spark, modelled["folder"]), ["ptype"], ["customers"])
    assert set(got) == {(p,) for p in customers}
    for p, s in customers.items():
        assert abs(got[(p,)]["customers"] - len(s)) <= 0.05 * len(s)


def test_repeated_messages(spark, modelled):
    raw = model.rows(modelled["folder"], "transfer_messages")
    groups = {}
    for r in raw:
        if r["value"]:
            groups.setdefault(r["value"], []).append(r)
    want = {}
    for value, rs in groups.items():
        if len(rs) >= 2:
            first = min(rs, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
            pid = model.decode_transfer({"value": value, "partition": 0, "offset": 0})["pid"]
            want[value] = (pid, len(rs), first["partition"], first["offset"])
    got = {bytes(r["value"]): (r["pid"], r["copies"], r["first_partition"], r["first_offset"])
           for r in reports.repeated_transfer_messages(spark, modelled["folder"]).collect()}
    assert got == want


def test_from_offset(spark, modelled):
    since = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    for name, report in [("transfer_messages", reports.transfers_from_offset),
                         ("payment_messages", reports.payments_from_offset)]:
        raw = model.rows(modelled["folder"], name)
        starts = {}
        for r in raw:
            if r["timestamp"] >= since:
                starts[r["partition"]] = min(starts.get(r["partition"], r["offset"]), r["offset"])
        want = {(r["partition"], r["offset"]) for r in raw
                if r["partition"] in starts and r["offset"] >= starts[r["partition"]]}
        got = {(r["partition"], r["offset"]) for r in report(spark, modelled["folder"]).collect()}
        assert got == want


def test_roundtrips(spark, modelled):
    folder = modelled["folder"]
    for report, decoded in [(reports.transfer_json_roundtrip, reports.decode_transfers),
                            (reports.payment_json_roundtrip, reports.decode_payments)]:
        back = report(spark, folder)
        objects = [m for m in (modelled["transfers"] if report is reports.transfer_json_roundtrip
                               else modelled["payments"]) if m["state"] == "object"]
        source = decoded(spark, folder)
        joined = back.alias("b").join(source.alias("s"), ["partition", "offset"])
        assert back.count() == len(objects) == joined.count()
        same = F.lit(True)
        for c in back.columns:
            if c not in ("partition", "offset"):
                same = same & F.col(f"b.{c}").eqNullSafe(F.col(f"s.{c}"))
        assert joined.where(~same).count() == 0


def test_warehouse(spark, folder):
    raw = model.rows(folder, "dwh_transfers")
    cols = list(raw[0].keys())
    norm = reports.normalize_warehouse(spark, folder)
    assert norm.columns == cols
    got = Counter(tuple(r) for r in norm.withColumn("timestamp", F.unix_micros("timestamp")).collect())
    want = Counter(
        tuple(model.amount(r[c]) if c == "balance" else micros(model.strict_time(r[c])) if c == "timestamp" else r[c]
              for c in cols)
        for r in raw
    )
    assert got == want
    migrated = reports.warehouse_migration(spark, folder).withColumn("timestamp", F.unix_micros("timestamp"))
    assert Counter(tuple(r) for r in migrated.select(*cols).collect()) == want

    copies = Counter(tuple(r[c] for c in cols) for r in raw)
    got = {tuple(r)[:-1]: r["copies"] for r in reports.warehouse_duplicate_rows(spark, folder).collect()}
    assert got == {k: n for k, n in copies.items() if n >= 2}

    groups = {}
    for r in raw:
        groups.setdefault(r["receiver_bank"], []).append(r)
    got = keyed(reports.warehouse_bank_volume(spark, folder), ["bank"], ["total_volume", "txn_count"])
    assert set(got) == {(b,) for b in groups}
    for b, rs in groups.items():
        assert close(got[(b,)]["total_volume"], model.fsum(model.amount(r["balance"]) for r in rs))
        assert got[(b,)]["txn_count"] == sum(r["pid"] is not None for r in rs)

    monday, sunday = model.previous_week(dt.date(2025, 6, 18))
    week = [r for r in raw if (t := model.strict_time(r["timestamp"])) and monday <= t.date() <= sunday]
    got = reports.warehouse_last_week_stats(spark, folder).collect()[0]
    assert close(got["total_volume"], model.fsum(model.amount(r["balance"]) for r in week))
    assert got["txn_count"] == sum(r["pid"] is not None for r in week)


def test_exports_and_topics(spark, modelled):
    folder = modelled["folder"]
    cols = ["pid", "timestamp"] + TRANSFER_TEXT[1:]
    flat = Counter(tuple(m[c] for c in cols) for m in modelled["transfers"] if m["state"] == "object")

    def empty_is_null(t):
        return tuple(None if v == "" else v for v in t)

    exported = Counter(empty_is_null(tuple(r[c] for c in cols)) for r in reports.transfer_csv_export(spark, folder).collect())
    assert exported == Counter({empty_is_null(k): n for k, n in flat.items()})

    published = reports.transfer_topic_publish(spark, folder)
    source = reports.decode_transfers(spark, folder).drop("partition", "offset")
    objects = [m for m in modelled["transfers"] if m["state"] == "object"]
    assert published.count() == len(objects)
    assert published.exceptAll(source).count() == 0

    published = reports.payment_topic_publish(spark, folder)
    source = reports.decode_payments(spark, folder).drop("partition", "offset")
    assert published.count() == sum(m["state"] == "object" for m in modelled["payments"])
    assert published.exceptAll(source).count() == 0


def test_top_senders_per_bank(spark, modelled):
    per = {}
    for m in modelled["transfers"]:
        per.setdefault(m["receiver_bank"], {}).setdefault(m["sender_oid"], []).append(m["amount"])
    want = set()
    for bank, senders in per.items():
        volume = {s: model.fsum(a) for s, a in senders.items()}
        count = {s: len(a) for s, a in senders.items()}
        bank_volume = model.fsum(volume.values())
        bank_count = sum(count.values())
        ranked = sorted(((-v, s) for s, v in volume.items() if s is not None and v is not None))
        for rank, (neg, s) in enumerate(ranked[:3], start=1):
            want.add((bank, rank, s, round(-neg, 4), count[s], round(-neg / bank_volume, 9),
                      round(count[s] / bank_count, 9)))
    got = {(r["bank"], r["rank"], r["sender_oid"], round(r["volume"], 4), r["transfers"], round(r["share"], 9),
            round(r["share_of_transfers"], 9))
           for r in reports.top_senders_per_bank(spark, modelled["folder"]).collect()}
    assert got == want


def test_transfer_arrival_delay(spark, modelled):
    appended = {(r["partition"], r["offset"]): r["timestamp"] for r in model.rows(modelled["folder"], "transfer_messages")}
    bounds = [0, 60, 3600, 86400, 259200, 604800]
    counts = Counter()
    for m in modelled["transfers"]:
        if m["event_time"] is None:
            continue
        delay = int(appended[(m["partition"], m["offset"])].timestamp() // 1) - int(m["event_time"].timestamp())
        counts[next((i for i, b in enumerate(bounds) if delay < b), len(bounds))] += 1
    total = sum(counts.values())
    got = reports.transfer_arrival_delay(spark, modelled["folder"]).collect()
    running = 0
    want = []
    for i in sorted(counts):
        running += counts[i]
        want.append((counts[i], running / total))
    assert [(r["messages"], round(r["share_within"], 12)) for r in got] == [(n, round(s, 12)) for n, s in want]


def test_card_prospects(spark, modelled):
    holders = {m["oid"] for m in modelled["payments"] if m["oid"] is not None}
    senders = {}
    for m in modelled["transfers"]:
        if m["sender_oid"] is not None:
            senders.setdefault(m["sender_oid"], []).append(m["amount"])
    want = {oid: (len(a), model.fsum(a)) for oid, a in senders.items() if oid not in holders}
    got = {r["oid"]: (r["transfers"], r["total_volume"]) for r in reports.card_prospects(spark, modelled["folder"]).collect()}
    assert set(got) == set(want)
    for oid, (n, volume) in want.items():
        assert got[oid][0] == n and close(got[oid][1], volume)


def test_segmentation_job_stores_both_audiences(spark, modelled, tmp_path):
    from ledgerline import tables
    from ledgerline.plans import jobs
    from ledgerline.sources.documents import DocumentStore

    store = DocumentStore(str(tmp_path / "store"))
    summary = jobs.channel_segmentation(spark, tables.payment_topic(spark, modelled["folder"]), store)
    matrix = model.usage(modelled["payments"])
    assert summary == {"messages": len(modelled["payments"]), "customers": len(matrix)}
    mean_chip = sum(v[0] for v in matrix.values()) / len(matrix)
    mean_mail = sum(v[2] for v in matrix.values()) / len(matrix)
    qr = {(r["oid"], r["name"]): tuple(r)[2:] for r in store.read(spark, jobs.QR_AUDIENCE).collect()}
    vc = {(r["oid"], r["name"]): tuple(r)[2:] for r in store.read(spark, jobs.VIRTUAL_CARD_AUDIENCE).collect()}
    assert qr == {k: v for k, v in matrix.items() if v[0] > mean_chip and v[1] == 0}
    assert vc == {k: v for k, v in matrix.items() if v[2] > mean_mail and v[3] == 0}


def test_monthly_channel_usage(spark, modelled):
    names = {r["code"]: r["channel"] for r in model.rows(modelled["folder"], "payment_channels")}
    groups = {}
    for m in modelled["payments"]:
        if m["event_time"] is None:
            continue
        key = (m["event_time"].date().replace(day=1), m["ptype"])
        groups.setdefault(key, []).append(m["oid"])
    want = {k: (names.get(k[1]), len(v), len({o for o in v if o is not None})) for k, v in groups.items()}
    got = {(r["month"], r["ptype"]): (r["channel"], r["payments"], r["customers"])
           for r in reports.monthly_channel_usage(spark, modelled["folder"]).collect()}
    assert got == want
