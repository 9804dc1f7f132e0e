"""Record schemas, column orders and the card-channel codes."""

from __future__ import annotations

from pyspark.sql import types as T

# The envelope every message topic delivers (the column layout of Spark's Kafka source).
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

_ACCOUNT = T.StructType(
    [
        T.StructField("oid", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("iban", T.StringType()),
    ]
)
_COUNTERPARTY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("iban", T.StringType()),
        T.StructField("bank", T.StringType()),
    ]
)

# Bank-transfer payload: ``account`` is the sender, ``info`` the receiver, ``balance`` the amount.
TRANSFER_PAYLOAD = T.StructType(
    [
        T.StructField("pid", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("ptype", T.StringType()),
        T.StructField("account", _ACCOUNT),
        T.StructField("info", _COUNTERPARTY),
        T.StructField("balance", T.StringType()),
        T.StructField("btype", T.StringType()),
    ]
)

# Card-payment payload: flat, ``ptype`` is the integer channel code.
PAYMENT_PAYLOAD = T.StructType(
    [
        T.StructField("pid", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("oid", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("balance", T.StringType()),
        T.StructField("btype", T.StringType()),
        T.StructField("ptype", T.IntegerType()),
    ]
)

# Flat transfer columns in warehouse order: sender fields first, receiver fields after.
WAREHOUSE_COLUMNS = [
    "pid",
    "timestamp",
    "ptype",
    "sender_oid",
    "sender_name",
    "sender_iban",
    "receiver_name",
    "receiver_iban",
    "receiver_bank",
    "balance",
    "btype",
]

WAREHOUSE = T.StructType([T.StructField(c, T.StringType()) for c in WAREHOUSE_COLUMNS])

# Decoded transfer columns: name -> (path in the payload, how the value is derived).
TRANSFER_COLUMNS = [
    "pid",
    "event_time",
    "ptype",
    "sender_oid",
    "sender_name",
    "sender_iban",
    "receiver_name",
    "receiver_iban",
    "receiver_bank",
    "balance",
    "btype",
    "amount",
]

PAYMENT_COLUMNS = ["pid", "event_time", "oid", "name", "balance", "btype", "ptype", "amount"]

# Card-payment channel codes and the column name each one gets in the usage matrix.
CHANNELS = {1000: "chip", 1001: "qr", 2000: "mail_order", 2001: "virtual_card"}

# Old channel -> its modern replacement, as the campaign rules use them.
QR_RULE = ("chip", "qr")
VIRTUAL_CARD_RULE = ("mail_order", "virtual_card")

USAGE_COLUMNS = ["oid", "name", *CHANNELS.values()]
