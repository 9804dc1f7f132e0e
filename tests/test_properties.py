"""Properties over generated records: encoding round trips, matrix totals, partition-count independence.

Every record here is generated by Hypothesis and made up for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions import encoding
from ledgerline.operators import channels, decode, transfers

UTC = dt.timezone.utc
TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12),
    st.sampled_from(["İş Bankası", 'quote " and \\ slash', " padded ", "", "Şekeṙ", "1,50"]),
)
AMOUNT_TEXT = st.one_of(
    st.none(),
    st.decimals(min_value=0, max_value=25000, places=2, allow_nan=False).map(str),
    st.sampled_from(["1e3", " 7.25 ", "NaN", "", "1,50", "abc", "-0.5", ".5"]),
)
MOMENT = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(2024, 1, 1), max_value=dt.datetime(2026, 1, 1)).map(
        lambda d: d.replace(microsecond=0, tzinfo=UTC)
    ),
)

TRANSFER_ROW = st.tuples(TEXT, MOMENT, TEXT, TEXT, TEXT, TEXT, TEXT, TEXT, TEXT, AMOUNT_TEXT, TEXT)
PAYMENT_ROW = st.tuples(TEXT, MOMENT, TEXT, TEXT, AMOUNT_TEXT, TEXT, st.one_of(st.none(), st.sampled_from([1000, 1001, 2000, 2001, 3000])))

TRANSFER_INPUT = T.StructType(
    [T.StructField(c, T.TimestampType() if c == "event_time" else T.StringType())
     for c in schemas.TRANSFER_COLUMNS if c != "amount"]
)
PAYMENT_INPUT = T.StructType(
    [T.StructField(c, T.TimestampType() if c == "event_time" else T.IntegerType() if c == "ptype" else T.StringType())
     for c in schemas.PAYMENT_COLUMNS if c != "amount"]
)

FAST = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def with_offsets(frame):
    return frame.withColumns({"partition": F.lit(0), "offset": F.monotonically_increasing_id()})


def assert_round_trip(spark, rows, schema, kind, message):
    built = with_offsets(spark.createDataFrame(rows, schema))
    encoded = built.select("partition", "offset", message().alias("value"))
    decoded = decode.parse(encoded, kind)
    expected = built.withColumn(
        "amount", F.when(F.col("balance").rlike(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"),
                         F.col("balance").try_cast("double"))
    ).select(*decoded.columns)
    assert decoded.count() == len(rows)
    assert decoded.exceptAll(expected).count() == 0
    assert expected.exceptAll(decoded).count() == 0


@FAST
@given(rows=st.lists(TRANSFER_ROW, min_size=1, max_size=20))
def test_transfer_encoding_round_trip(spark, rows):
    assert_round_trip(spark, rows, TRANSFER_INPUT, decode.TRANSFER, encoding.transfer_message)


@FAST
@given(rows=st.lists(PAYMENT_ROW, min_size=1, max_size=20))
def test_payment_encoding_round_trip(spark, rows):
    assert_round_trip(spark, rows, PAYMENT_INPUT, decode.PAYMENT, encoding.payment_message)


@FAST
@given(rows=st.lists(PAYMENT_ROW, min_size=1, max_size=40), parts=st.integers(min_value=1, max_value=7))
def test_matrix_cells_add_up_and_ignore_partitioning(spark, rows, parts):
    built = spark.createDataFrame(rows, PAYMENT_INPUT)
    encoded = with_offsets(built).select("partition", "offset", encoding.payment_message().alias("value"))
    payments = decode.decode_payments(encoded.repartition(parts))
    usage = channels.usage_matrix(payments)
    cells = usage.agg(*[F.sum(c) for c in schemas.CHANNELS.values()]).first()
    assert sum(v or 0 for v in cells) == sum(1 for r in rows if r[6] in schemas.CHANNELS)
    single = channels.usage_matrix(decode.decode_payments(encoded.coalesce(1)))
    assert usage.exceptAll(single).count() == 0 and single.exceptAll(usage).count() == 0


@FAST
@given(rows=st.lists(TRANSFER_ROW, min_size=1, max_size=40), parts=st.integers(min_value=1, max_value=7))
def test_bank_totals_ignore_partitioning(spark, rows, parts):
    built = with_offsets(spark.createDataFrame(rows, TRANSFER_INPUT))
    encoded = built.select("partition", "offset", encoding.transfer_message().alias("value"))
    spread = transfers.bank_totals(decode.decode_transfers(encoded.repartition(parts))).collect()
    single = transfers.bank_totals(decode.decode_transfers(encoded.coalesce(1))).collect()
    # Money totals are exact decimal sums, so they match to the last bit.
    assert [tuple(r) for r in spread] == [tuple(r) for r in single]


TIME_TEXT = st.builds(
    lambda y, mo, d, h, mi, s, frac, sep, zone, shape, tail: {
        "date": f"{y:04d}-{mo:02d}-{d:02d}",
        "minutes": f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}{zone}",
        "seconds": f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}",
    }[shape] + tail,
    st.integers(1990, 2030), st.integers(1, 13), st.integers(1, 31), st.integers(0, 24), st.integers(0, 59),
    st.integers(0, 60), st.sampled_from(["", ".5", ".123456", ".123456789"]), st.sampled_from(["T", " ", "t"]),
    st.sampled_from(["", "Z", "+03:00", "-05:30", "+0300", "+03", "z"]), st.sampled_from(["date", "minutes", "seconds"]),
    st.sampled_from(["", "", "", "\n", " "]),
)
AMOUNT_LIKE = st.one_of(
    st.from_regex(r"\A\s?[+-]?[0-9]{0,6}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?\s?\Z", fullmatch=True),
    st.sampled_from(["NaN", "Infinity", "1d", "0x1p3", "1,50", "", " ", "."]),
)


@FAST
@given(texts=st.lists(TIME_TEXT, min_size=1, max_size=30))
def test_time_rules_match_the_model(spark, texts):
    import model

    from ledgerline.functions import parsing

    frame = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = frame.select(
        "s",
        F.unix_micros(parsing.lenient_utc_time("s")).alias("lenient"),
        F.unix_micros(parsing.strict_utc_time("s")).alias("strict"),
    ).collect()
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)

    def micros(t):
        return None if t is None else (t - epoch) // dt.timedelta(microseconds=1)

    for r in rows:
        assert r["lenient"] == micros(model.lenient_time(r["s"])), r["s"]
        assert r["strict"] == micros(model.strict_time(r["s"])), r["s"]


@FAST
@given(texts=st.lists(AMOUNT_LIKE, min_size=1, max_size=30))
def test_amount_rule_matches_the_model(spark, texts):
    import model

    from ledgerline.functions import parsing

    frame = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in frame.select("s", parsing.amount("s").alias("a")).collect():
        assert r["a"] == model.amount(r["s"]), r["s"]
