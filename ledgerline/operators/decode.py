"""Decode topic messages into typed rows, and the checks that go with decoding.

Every decoder keeps one row per message: repeats and damaged messages stay in,
with all payload columns null when the payload is missing or is not a JSON
object.  Keys match case-sensitively, unknown keys are ignored and JSON
numbers in text fields keep their text as written.

Payloads are read as strict JSON: single-quoted strings, bare ``NaN`` and
unescaped control characters make a payload malformed.  The JSON schema
handed to ``from_json`` is narrowed to the fields a caller asks for, so a
report over two fields does not materialise the rest of a multi-kilobyte
payload.  The same parse settles whether a payload is a JSON object.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions import parsing

MISSING = "missing_payload"
MALFORMED = "malformed_payload"
OBJECT = "object"

_PARSED = "_payload"

# Strict JSON: no single-quoted strings and no bare NaN or Infinity.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class MessageKind:
    """How one message type maps its payload to decoded columns."""

    payload: T.StructType
    # output column -> (path in the payload, conversion of the raw value or None)
    fields: dict[str, tuple[tuple[str, ...], Callable[[Column], Column] | None]]
    columns: Sequence[str]


TRANSFER = MessageKind(
    payload=schemas.TRANSFER_PAYLOAD,
    fields={
        "pid": (("pid",), None),
        "event_time": (("timestamp",), parsing.strict_utc_time),
        "timestamp": (("timestamp",), None),
        "ptype": (("ptype",), None),
        "sender_oid": (("account", "oid"), None),
        "sender_name": (("account", "name"), None),
        "sender_iban": (("account", "iban"), None),
        "receiver_name": (("info", "name"), None),
        "receiver_iban": (("info", "iban"), None),
        "receiver_bank": (("info", "bank"), None),
        "balance": (("balance",), None),
        "btype": (("btype",), None),
        "amount": (("balance",), parsing.amount),
    },
    columns=schemas.TRANSFER_COLUMNS,
)

PAYMENT = MessageKind(
    payload=schemas.PAYMENT_PAYLOAD,
    fields={
        "pid": (("pid",), None),
        "event_time": (("timestamp",), parsing.lenient_utc_time),
        "timestamp": (("timestamp",), None),
        "oid": (("oid",), None),
        "name": (("name",), None),
        "balance": (("balance",), None),
        "btype": (("btype",), None),
        "ptype": (("ptype",), None),
        "amount": (("balance",), parsing.amount),
    },
    columns=schemas.PAYMENT_COLUMNS,
)


def _narrow(schema: T.StructType, paths: Iterable[tuple[str, ...]]) -> T.StructType:
    """The part of ``schema`` that the given field paths touch."""
    wanted: dict[str, set[str]] = {}
    for path in paths:
        wanted.setdefault(path[0], set()).update(path[1:2])
    fields = []
    for field in schema.fields:
        if field.name not in wanted:
            continue
        sub = wanted[field.name]
        if isinstance(field.dataType, T.StructType) and sub:
            inner = [f for f in field.dataType.fields if f.name in sub]
            fields.append(T.StructField(field.name, T.StructType(inner)))
        else:
            fields.append(field)
    return T.StructType(fields)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _text_fields(schema: T.StructType, row: Column) -> list[tuple[str, Column]]:
    """Name and value of the text fields of ``row``, those of nested objects included."""
    found = []
    for field in schema.fields:
        if isinstance(field.dataType, T.StructType):
            found += _text_fields(field.dataType, row[field.name])
        elif isinstance(field.dataType, T.StringType):
            found.append((field.name, row[field.name]))
    return found


def _quoted_numbers(text: Column, names: Iterable[str]) -> Column:
    """``text`` with the numbers of the fields ``names`` in quotes, so that they keep their digits."""
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    return F.regexp_replace(text, rf'([{{,]\s*"(?:{"|".join(sorted(names))})"\s*:\s*)({number})(?=\s*[,}}])', '$1"$2"')


def _payload(value: Column, schema: T.StructType, exact_balance: bool) -> Column:
    """The payload as a struct of ``schema``, null unless the whole value is one JSON object.

    The text is parsed inside an envelope with a closing mark: text that breaks
    off, or goes on after the object, keeps the mark from being read.  Text that
    contains a bracket might close the envelope's list by itself, so it must
    also fit an envelope without a list.

    Parsing changes how fractional numbers in text fields are written.  A payload
    that may hold one is parsed again with such numbers in quotes.  ``balance``
    nearly always is such a number or looks like one, so it counts only with
    ``exact_balance``; its value is the same either way.
    """
    envelope = T.StructType([T.StructField("items", T.ArrayType(schema)), T.StructField("end", T.IntegerType())])
    text = value.cast("string")

    def parsed(payload: Column) -> Column:
        return F.from_json(F.concat(F.lit('{"items":['), payload, F.lit('],"end":1}')), envelope, JSON_OPTIONS)

    def whole(p: Column) -> Column:
        return F.when((p["end"] == 1) & (F.size(p["items"]) == 1), F.get(p["items"], 0))

    def exact(p: Column) -> Column:
        fields = _text_fields(schema, F.get(p["items"], 0))
        rewritten = F.lit(False)
        for name, field in fields:
            if name != "balance":
                rewritten |= field.rlike(r"^-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?\z")
            elif exact_balance:
                rewritten |= text.rlike(r'"balance"\s*:\s*-?[0-9]')
        again = _once(parsed(_quoted_numbers(text, {name for name, _ in fields})), whole)
        return F.when(F.coalesce(rewritten, F.lit(False)), again).otherwise(whole(p)) if fields else whole(p)

    without_list = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), "end int", JSON_OPTIONS)["end"] == 1
    return F.when(~F.contains(text, F.lit("]")) | without_list, _once(parsed(text), exact))


def _state() -> Column:
    """missing_payload, malformed_payload or object."""
    value = F.col("value")
    missing = value.isNull() | (F.octet_length(value) == 0)
    return F.when(missing, F.lit(MISSING)).when(F.col(_PARSED).isNotNull(), F.lit(OBJECT)).otherwise(F.lit(MALFORMED))


def _field(kind: MessageKind, name: str) -> Column:
    path, convert = kind.fields[name]
    raw = F.col(_PARSED)
    for part in path:
        raw = raw[part]
    return (convert(raw) if convert else raw).alias(name)


def parse(
    messages: DataFrame,
    kind: MessageKind,
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = ("partition", "offset"),
    with_state: bool = False,
) -> DataFrame:
    """Decode ``messages`` into ``keep`` + ``columns``, optionally with a ``payload_state``.

    With ``with_state`` the envelope ``value`` is kept as well, for callers that
    quarantine raw messages.
    """
    columns = list(kind.columns if columns is None else columns)
    schema = _narrow(kind.payload, [kind.fields[c][0] for c in columns])
    parsed = _payload(F.col("value"), schema, exact_balance="balance" in columns)
    carried = list(keep) + (["value"] if with_state and "value" not in keep else [])
    # The parsed struct leaves a one-element explode (a Generate node).  A filter on
    # decoded columns cannot be pushed below a generator's output, so the optimizer
    # cannot copy the JSON parse into the filter: each payload is parsed once.
    staged = messages.select(*carried, F.explode(F.array(parsed)).alias(_PARSED))
    out = [F.col(c) for c in carried] + [_field(kind, c) for c in columns]
    if with_state:
        out.append(_state().alias("payload_state"))
    return staged.select(*out)


def decode_transfers(
    messages: DataFrame,
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = ("partition", "offset"),
) -> DataFrame:
    """Typed, flat transfer rows, one per message of the transfer topic."""
    return parse(messages, TRANSFER, columns, keep)


def decode_payments(
    messages: DataFrame,
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = ("partition", "offset"),
) -> DataFrame:
    """Typed card-payment rows, one per message of the payment topic."""
    return parse(messages, PAYMENT, columns, keep)


def flatten_transfers(messages: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """The eleven warehouse columns for every message whose payload is a JSON object.

    ``timestamp`` and ``balance`` stay the payload's original text; account fields
    become ``sender_*`` and info fields ``receiver_*``.
    """
    decoded = parse(messages, TRANSFER, schemas.WAREHOUSE_COLUMNS, keep, with_state=True)
    return decoded.where(F.col("payload_state") == OBJECT).select(*keep, *schemas.WAREHOUSE_COLUMNS)


def normalize_warehouse(table: DataFrame) -> DataFrame:
    """Warehouse rows with ``balance`` as a double and ``timestamp`` as a UTC time, in place.

    Columns that already have the target type pass through; every other column
    is returned unchanged.
    """
    types = dict(table.dtypes)
    balance = F.col("balance")
    if types.get("balance") == "string":
        balance = parsing.amount("balance")
    timestamp = F.col("timestamp")
    if types.get("timestamp") == "string":
        timestamp = parsing.strict_utc_time("timestamp")
    return table.withColumns(
        {"balance": balance.cast("double"), "timestamp": timestamp.cast("timestamp")}
    )


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def input_counts(messages: DataFrame, kind: MessageKind, extra_nulls: Sequence[str] = ()) -> DataFrame:
    """One row: messages read, missing and malformed payloads, and decoded rows lacking fields.

    A single aggregation pass; the partial aggregate leaves each task with one
    row, so the final exchange moves one row per input partition.
    """
    checked = ["pid", "event_time", "amount", *extra_nulls]
    decoded = parse(messages, kind, checked, keep=(), with_state=True)
    state = F.col("payload_state")
    decoded_row = state == OBJECT
    aggs = [
        F.count(F.lit(1)).alias("messages"),
        _count_if(state == MISSING).alias("missing_payload"),
        _count_if(state == MALFORMED).alias("malformed_payload"),
        _count_if(decoded_row).alias("decoded"),
    ]
    aggs += [_count_if(decoded_row & F.col(c).isNull()).alias(f"null_{c}") for c in checked]
    return decoded.agg(*aggs)


def transfer_input_counts(messages: DataFrame) -> DataFrame:
    """Counts of transfer messages read, missing, malformed, and lacking id, time or amount."""
    return input_counts(messages, TRANSFER)


def payment_input_counts(messages: DataFrame) -> DataFrame:
    """As :func:`transfer_input_counts`, plus payments whose channel code is missing."""
    return input_counts(messages, PAYMENT, extra_nulls=("ptype",))


def _first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    reason = None
    for name, failed in checks:
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return reason


def transfer_rejects(messages: DataFrame) -> DataFrame:
    """Transfer messages that cannot feed the reports, with the first failing check.

    Checks in order: missing_payload, malformed_payload, no_pid, bad_time,
    bad_amount, no_bank.  ``raw_value`` is the message value unchanged.
    """
    decoded = parse(
        messages, TRANSFER, ["pid", "event_time", "amount", "receiver_bank"], with_state=True
    )
    state = F.col("payload_state")
    reason = _first_failure(
        [
            (MISSING, state == MISSING),
            (MALFORMED, state == MALFORMED),
            ("no_pid", F.col("pid").isNull()),
            ("bad_time", F.col("event_time").isNull()),
            ("bad_amount", F.col("amount").isNull()),
            ("no_bank", F.col("receiver_bank").isNull()),
        ]
    )
    return (
        decoded.select("partition", "offset", reason.alias("reason"), F.col("value").alias("raw_value"))
        .where(F.col("reason").isNotNull())
    )


def payment_rejects(messages: DataFrame, channels: DataFrame) -> DataFrame:
    """Payment messages that cannot feed the channel analysis, with the first failing check.

    Checks in order: missing_payload, malformed_payload, no_customer,
    bad_channel (code missing or not in the ``channels`` catalogue), bad_time,
    bad_amount.  The catalogue is a dimension of a handful of rows, which
    Spark broadcasts by its size.
    """
    decoded = parse(messages, PAYMENT, ["oid", "ptype", "event_time", "amount"], with_state=True)
    codes = channels.select(F.col("code").alias("_known_code"))
    joined = decoded.join(codes, decoded["ptype"] == codes["_known_code"], "left")
    state = F.col("payload_state")
    reason = _first_failure(
        [
            (MISSING, state == MISSING),
            (MALFORMED, state == MALFORMED),
            ("no_customer", F.col("oid").isNull()),
            ("bad_channel", F.col("_known_code").isNull()),
            ("bad_time", F.col("event_time").isNull()),
            ("bad_amount", F.col("amount").isNull()),
        ]
    )
    return (
        joined.select("partition", "offset", reason.alias("reason"), F.col("value").alias("raw_value"))
        .where(F.col("reason").isNotNull())
    )
