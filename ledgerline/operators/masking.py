"""Replace customers' identities so that reports by customer or account still work.

A replacement is a keyed hash (HMAC-SHA256) of the value and its kind: equal
values get equal replacements, and nobody can recompute one without the key.
Spark's plans and event logs contain two values made from the key, which are
enough to recompute replacements, so keep those from the analysts too.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 64
LEAST_KEY_BYTES = 16


def keyed_hash(text: Column, key: bytes) -> Column:
    """HMAC-SHA256 of ``text`` in UTF-8 as 64 hexadecimal digits; null stays null."""
    if len(key) < LEAST_KEY_BYTES:
        raise ValueError(f"the key needs at least {LEAST_KEY_BYTES} bytes")
    block = (key if len(key) <= BLOCK_BYTES else hashlib.sha256(key).digest()).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def _masked(frame: DataFrame, kinds: dict[str, str], key: bytes) -> DataFrame:
    replaced = {}
    for column, kind in kinds.items():
        value = F.replace(F.col(column), F.lit(" "), F.lit("")) if kind == "account" else F.col(column)
        replaced[column] = F.concat(F.lit(f"{kind}-"), keyed_hash(F.concat(F.lit(f"{kind}:"), value), key))
    return frame.withColumns(replaced)


def masked_transfers(transfers: DataFrame, key: bytes) -> DataFrame:
    """Transfers with customer numbers, names and accounts replaced; spaces in account numbers don't matter."""
    kinds = {"sender_oid": "customer", "sender_name": "name", "receiver_name": "name", "sender_iban": "account", "receiver_iban": "account"}
    return _masked(transfers, kinds, key)


def masked_payments(payments: DataFrame, key: bytes) -> DataFrame:
    """Card payments with customer numbers and names replaced, as in :func:`masked_transfers`."""
    return _masked(payments, {"oid": "customer", "name": "name"}, key)
