"""Scalar column functions: amount and time parsing, calendar weeks, JSON encoding."""

from ledgerline.functions.encoding import payment_message, transfer_message
from ledgerline.functions.parsing import (
    amount,
    lenient_utc_time,
    previous_week_monday,
    strict_utc_time,
    utc_date,
    week_monday,
)

__all__ = [
    "amount",
    "lenient_utc_time",
    "payment_message",
    "previous_week_monday",
    "strict_utc_time",
    "transfer_message",
    "utc_date",
    "week_monday",
]
